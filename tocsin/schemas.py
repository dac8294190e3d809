"""Schemas for the feeds, the star schema warehouse and the saved requests."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

UNKNOWN = "Unknown"

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
DATE_TYPE = DateType()
TIMESTAMP = TimestampType()


@dataclass(frozen=True)
class Table:
    """A table name and schema. The first column is the key; the rest are value columns."""

    name: str
    schema: StructType = field(compare=False, repr=False)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def values(self) -> list[str]:
        return self.columns[1:]

    def with_only(self, columns: Sequence[str]) -> "Table":
        """Return a copy of this table definition with only the given columns."""
        return Table(self.name, StructType([self.schema[name] for name in columns]))


def define_table(name: str, /, **columns: DataType) -> Table:
    """Define a table in which every column is nullable."""
    return Table(name, StructType([StructField(*column) for column in columns.items()]))


INCIDENTS_RAW = define_table(
    "incidents_raw",
    src_order=BIGINT,
    eventid=BIGINT,
    iyear=STRING,
    imonth=STRING,
    iday=STRING,
    region_txt=STRING,
    country_txt=STRING,
    city=STRING,
    latitude=STRING,
    longitude=STRING,
    attacktype1_txt=STRING,
    targtype1_txt=STRING,
    gname=STRING,
    gname2=STRING,
    gname3=STRING,
    nkill=STRING,
    nwound=STRING,
)
SECONDARY_RAW = define_table(
    "secondary_raw",
    src_order=BIGINT,
    event_date=STRING,
    city=STRING,
    country=STRING,
    perpetrator=STRING,
    weapon=STRING,
    injuries=STRING,
    fatalities=STRING,
    description=STRING,
)
NEWS_PAGES = define_table(
    "news_pages", fetch_id=BIGINT, page_no=INT, fetched_at=TIMESTAMP, payload=STRING
)
GAZETTEER = define_table(
    "gazetteer", place_name=STRING, candidate_rank=INT, lat=DOUBLE, lng=DOUBLE
)

DIM_DATE = define_table("dim_date", date_id=BIGINT, iyear=INT, imonth=INT, iday=INT)
DIM_LOCATION = define_table(
    "dim_location",
    location_id=BIGINT,
    region_txt=STRING,
    country_txt=STRING,
    city=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
)
DIM_ATTACK_TYPE = define_table(
    "dim_attack_type", attacktype_id=BIGINT, attacktype_name=STRING
)
DIM_TARGET_TYPE = define_table(
    "dim_target_type", targettype_id=BIGINT, targettype_name=STRING
)
DIM_GROUP = define_table("dim_group", group_id=BIGINT, group_name=STRING)
FACT_EVENTS = define_table(
    "fact_events",
    event_id=BIGINT,
    date_id=BIGINT,
    location_id=BIGINT,
    attacktype_id=BIGINT,
    targettype_id=BIGINT,
    primary_group_id=BIGINT,
    secondary_group_id=BIGINT,
    tertiary_group_id=BIGINT,
    nkill=INT,
    nwound=INT,
    description=STRING,
)
DIMENSIONS = (DIM_DATE, DIM_LOCATION, DIM_ATTACK_TYPE, DIM_TARGET_TYPE, DIM_GROUP)
STAR_TABLES = (*DIMENSIONS, FACT_EVENTS)

SEARCH_REQUESTS = define_table(
    "search_requests",
    request_id=BIGINT,
    endpoint=STRING,
    keywords=STRING,
    max_rows=INT,
    start_date=STRING,
    end_date=STRING,
)
MAP_REQUESTS = define_table(
    "map_requests",
    request_id=BIGINT,
    layer=STRING,
    region_filter=STRING,
    country_filter=STRING,
    city_filter=STRING,
    top_n=INT,
)

DATE_PART_COLUMNS = ("iyear", "imonth", "iday")
PLACE_COLUMNS = ("region_txt", "country_txt", "city")
COORDINATE_COLUMNS = ("latitude", "longitude")
CASUALTY_COLUMNS = ("nkill", "nwound")


@dataclass(frozen=True)
class ForeignKey:
    """A fact column that references a dimension.

    ``values`` holds the aliases of the dimension's attributes when joined to the facts. They
    differ from the original column names only for role-playing dimensions.
    """

    column: str
    dimension: Table
    values: tuple[str, ...]


DATE_FK = ForeignKey("date_id", DIM_DATE, DATE_PART_COLUMNS)
LOCATION_FK = ForeignKey(
    "location_id", DIM_LOCATION, PLACE_COLUMNS + COORDINATE_COLUMNS
)
ATTACK_TYPE_FK = ForeignKey("attacktype_id", DIM_ATTACK_TYPE, ("attacktype_name",))
TARGET_TYPE_FK = ForeignKey("targettype_id", DIM_TARGET_TYPE, ("targettype_name",))
PRIMARY_GROUP_FK = ForeignKey("primary_group_id", DIM_GROUP, ("group_name",))
SECONDARY_GROUP_FK = ForeignKey("secondary_group_id", DIM_GROUP, ("secondary_group",))
TERTIARY_GROUP_FK = ForeignKey("tertiary_group_id", DIM_GROUP, ("tertiary_group",))

ADDITIONAL_GROUP_FKS = (SECONDARY_GROUP_FK, TERTIARY_GROUP_FK)
GROUP_FKS = (PRIMARY_GROUP_FK, *ADDITIONAL_GROUP_FKS)
GROUP_ID_COLUMNS = tuple(role.column for role in GROUP_FKS)
GROUP_NAME_COLUMNS = tuple(role.values[0] for role in GROUP_FKS)
FOREIGN_KEYS = (DATE_FK, LOCATION_FK, ATTACK_TYPE_FK, TARGET_TYPE_FK, *GROUP_FKS)
