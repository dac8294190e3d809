"""Ten synthetic incident records for tests with hand-computed expected results."""

from pathlib import Path

INCIDENT_CSV = """\
eventid,iyear,imonth,iday,region_txt,country_txt,city,latitude,longitude,\
attacktype1_txt,targtype1_txt,gname,gname2,gname3,nkill,nwound
1,2000,1,5,North,Aland,Alpha,10,20,Bombing,Police,G1,G2,,2,3
2,2000,1,5,North,Aland," Alpha ",10,20,Assault,Business,G2,,,,1
3,2001,0,0,North,Bland,Béta,12,22,Bombing,Police,G1,G1,G4,1.0,x
4,2003,2,20,North,Aland,Alpha,11,21,Bombing,Police,G2,,,0,0
5,2003,2,20,North,Bland,Béta,12,22,Assault,Police,,,,5,0
6,2003,12,31,North,Bland,Béta,12,22,Bombing,Business,G1,,,0,4
7,2001,6,1,South,Cland,,0,180,Arson,Business,G3,,,1,1
8,2001,6,1,South,Cland,Gamma,,30,Arson,Business,G3,,,9,9
9,2001,6,1,South,Cland,Gamma,91,30,Arson,Business,G3,,,9,9
1,2000,1,5,North,Aland,Alpha,10,20,Bombing,Police,G1,G2,,2,3
"""

ROWS_PER_TABLE = {
    "dim_date": 5,
    "dim_location": 4,
    "dim_attack_type": 3,
    "dim_target_type": 2,
    "dim_group": 5,
    "fact_events": 7,
}


def write_incident_csv(folder: Path) -> str:
    """Write the records in the source feed's format (Latin-1 CSV) and return the file path."""
    path = folder / "incidents.csv"
    path.write_text(INCIDENT_CSV, encoding="latin-1")
    return str(path)


def read_data_files(folder: Path | str) -> dict[Path, bytes]:
    """Return the contents of every part file under a directory, keyed by path."""
    return {path: path.read_bytes() for path in Path(folder).rglob("part-*")}
