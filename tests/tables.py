"""Small input tables for tests. All records are synthetic, and many are deliberately malformed."""

import csv
import datetime
import json
import random
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tocsin import schemas
from tocsin.schemas import Table

INPUT_TABLES = (
    schemas.INCIDENTS_RAW,
    schemas.SECONDARY_RAW,
    schemas.NEWS_PAGES,
    schemas.GAZETTEER,
    *schemas.STAR_TABLES,
    schemas.SEARCH_REQUESTS,
    schemas.MAP_REQUESTS,
)

Record = dict[str, Any] | tuple


def write_file(path: Path, table: Table, records: Iterable[Record]) -> None:
    """Write dict or tuple records to one Parquet file, filling missing fields with null."""
    rows = [
        row if isinstance(row, dict) else dict(zip(table.columns, row))
        for row in records
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(table.schema)), path)


def write_tables(folder: Path, **records_by_table: Iterable[Record]) -> str:
    """Write all input tables to a directory and return its path. Omitted tables are empty."""
    for table in INPUT_TABLES:
        write_file(
            folder / f"{table.name}.parquet" / "0.parquet",
            table,
            records_by_table.pop(table.name, []),
        )
    assert not records_by_table, f"no such tables: {sorted(records_by_table)}"
    return str(folder)


def write_feed_csv(path: Path, header: Sequence[str], rows: Iterable[Sequence]) -> str:
    """Write rows in the source feeds' format (Latin-1 CSV) and return the file path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="latin-1", newline="") as file:
        csv.writer(file).writerows([header, *rows])
    return str(path)


def make_article(
    uri: str | None, date: str | None, outlet: str | None = None, **text_fields: str
) -> dict:
    """Build an article in the news API's response format."""
    return {"uri": uri, "date": date, "source": {"title": outlet}, **text_fields}


def make_news_page(
    fetch_id: int, *articles: dict | None, payload: str | None = None
) -> dict[str, Any]:
    """Build a raw news page record from the articles, or from ``payload`` if given."""
    start = datetime.datetime(2022, 12, 5, 22, tzinfo=datetime.UTC)
    return {
        "fetch_id": fetch_id,
        "page_no": fetch_id % 3 + 1,
        "fetched_at": start + datetime.timedelta(minutes=fetch_id * 47 % 300),
        "payload": (
            json.dumps({"articles": {"results": articles}})
            if payload is None
            else payload
        ),
    }


_REGIONS = ["North", "North", "north", "Süd", "Unknown", "", None]
_COUNTRIES = ["Aland", "Aland", " ALAND\xa0", "Bléland", "Unknown", "", None, "L" * 101]
_CITIES = [
    "Kelmorath",
    "Kelmorath",
    "kelmorath\t",
    "Old Bridge",
    "Old",
    'Port "A"\\\nNorth',
    "Unknown",
    "--",
    " ",
    "NA",
    " NA ",
    "",
    None,
]
_GROUPS = [
    "Red Front",
    "red-front",
    "Red Fronts",
    "Réd Front",
    "Unknown",
    "None",
    " None ",
    "",
    None,
]
_TEXTS = [
    "Fire at the night market, fire near the old BRIDGE.",
    "A CAFÉ terrace in Kelmorath; cafe terrace too",
    "café t\nrrace",
    "Curfew\nin Kelmorath and Old Bridge, Kelmorath",
    '100% of "box" B\\1\r\nunder_way',
    "...",
    "null",
    "",
    None,
]
_WIDE_TEXTS = [*_TEXTS, "市場 market 🔥 fire", "Листок: curfew in KELMORATH"]
_COUNTS = [
    "0",
    "1",
    "1",
    " 2 ",
    "+3",
    "-2.9",
    "1e1",
    ".5",
    "2147483647",
    "2147483648",
    "1d",
    "NA",
    None,
]
_POINTS = [
    (10.0, 20.0),
    (10.0, 20.0),
    (10.01, 20.01),
    (10.3, 20.3),
    (0.0, 0.0),
    (0.0, 33.0),
    (-17.0, 179.99),
    (-17.0, -179.99),
    (-17.0, 180.0),
    (90.0, 5.0),
    (89.99, -170.0),
    (95.0, 5.0),
    (None, 7.0),
    (None, None),
]
_DATES = [
    *((2022, 12, day) for day in (1, 2, 3, 3, 5)),
    (2022, 11, 1),
    (2010, 6, 15),
    (2010, 6, 25),
    (2019, 2, 10),
    (2019, 2, 30),
    (2010, 0, 0),
    (2010, None, 5),
    (None, 3, 3),
    (0, 1, 1),
    (10000, 1, 1),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[Record]]:
    """Generate records for all input tables by randomly sampling edge-case values."""
    rng = random.Random(seed)
    return {
        **_generate_edge_case_feeds(rng),
        **_generate_edge_case_star(rng),
        **_generate_edge_case_requests(rng),
    }


def _generate_edge_case_feeds(rng: random.Random) -> dict[str, list[Record]]:
    choice = rng.choice
    coordinates = ["10", "10.0", " 1e1", "-0", "0", "90", "-90.5", "x", "inf", None]
    incidents = [
        (
            choice([None, *range(1, 40), 2**53 + 1]),
            *(
                choice([str(part), str(part), f"{part}.7", "?", None])
                for part in choice(_DATES[:10])
            ),
            *map(choice, (_REGIONS, _COUNTRIES, _CITIES, coordinates, coordinates)),
            *(choice(["Arson", " Arson", "Raid", "", None]) for _ in range(2)),
            *map(choice, (_GROUPS, _GROUPS, _GROUPS, _COUNTS, _COUNTS)),
        )
        for _ in range(150)
    ]
    short_dates = [
        "2-Dec-22",
        "03-DEC-22",
        "4-dec-22",
        "31-Dec-68",
        "1-Jan-69",
        "29-Feb-00",
    ]
    short_dates = [
        *short_dates * 3,
        "29-Feb-01",
        "1-Foo-20",
        " 2-Dec-22",
        "2-Dec-22\n",
        "",
        None,
    ]
    weapons = ["Arson", "Blade", "blade", "Unknown", "n/a", None]
    secondary = [
        tuple(
            map(
                choice,
                (
                    short_dates,
                    _CITIES,
                    _COUNTRIES,
                    _GROUPS,
                    weapons,
                    _COUNTS,
                    _COUNTS,
                    _TEXTS,
                ),
            )
        )
        for _ in range(200)
    ]

    uris = [
        *map(str, range(30, 70)),
        " +41 ",
        "-5",
        "007",
        "4.0",
        "x-2",
        "9" * 19,
        "",
        None,
    ]
    dates = [
        *["2022-12-03", "2022-12-5", "2020-2-29"] * 3,
        "2022-02-30",
        "0000-01-01",
        "",
        None,
    ]
    outlets = [*_CITIES, "日报", "日报"]

    def generate_articles() -> list[dict | None]:
        text_fields = {"title": choice(_WIDE_TEXTS), "body": choice(_WIDE_TEXTS)}
        return [
            make_article(choice(uris), choice(dates), choice(outlets), **text_fields),
            choice([None, {}]),
        ]

    pages = [
        make_news_page(
            fetch_id,
            *(article for _ in range(fetch_id % 13) for article in generate_articles()),
        )
        for fetch_id in rng.sample(range(10, 100), 25)
    ]
    valid_payload = make_news_page(0, make_article("99", "2022-12-03"))["payload"]
    malformed_payloads = [
        "",
        "{}",
        "<html>",
        valid_payload[:-1],
        valid_payload + "}",
        valid_payload + " x",
        f"[{valid_payload}]",
    ]
    pages += [
        make_news_page(fetch_id, payload=payload)
        for fetch_id, payload in enumerate(malformed_payloads)
    ]

    def add_duplicates_and_row_numbers(records: list[tuple]) -> list[Record]:
        records = records + records[:10]
        return [
            (row_number, *row)
            for row_number, row in zip(
                rng.sample(range(-5, 900), len(records)), records
            )
        ]

    place_names = [name for name in outlets[2:] if name is not None]
    return {
        "incidents_raw": add_duplicates_and_row_numbers(incidents),
        "secondary_raw": add_duplicates_and_row_numbers(secondary),
        "news_pages": pages,
        "gazetteer": [
            (choice(place_names), choice([2, 2, 5]), *choice(_POINTS[:9]))
            for _ in range(25)
        ],
    }


def _generate_edge_case_star(rng: random.Random) -> dict[str, list[Record]]:
    choice = rng.choice
    locations = [
        (*map(choice, (_REGIONS, _COUNTRIES, _CITIES)), *choice(_POINTS))
        for _ in range(40)
    ]
    locations += [
        ("Unknown", "Unknown", "Kelmorath", *point) for point in _POINTS[1:3]
    ] + locations[:3]
    dimensions = {
        "dim_date": _DATES,
        "dim_location": locations,
        "dim_attack_type": [("Arson",), ("Raid",), ("Arson",), ("Unknown",), (None,)],
        "dim_target_type": [("Farms",), ("Press",), ("Arson",), ("Unknown",), (None,)],
        "dim_group": [
            (name,)
            for name in [*_GROUPS, "Red Front", "Ｚ", "😀", "G" * 300, "G" * 301]
        ],
    }
    tables = {
        name: [(2 * index + 1, *values) for index, values in enumerate(rows)]
        for name, rows in dimensions.items()
    }

    def random_foreign_key(dimension: str, null_weight: int = 1) -> int | None:
        return choice(
            [*(row[0] for row in tables[dimension]), 998, *[None] * null_weight]
        )

    counts = [0, 0, 1, 1, 2, 7, -2, 2**31 - 1, None]
    facts = [
        (
            choice([None, None, *range(20, 45), *range(100, 300)]),
            *map(
                random_foreign_key,
                ("dim_date", "dim_location", "dim_attack_type", "dim_target_type"),
            ),
            *(
                random_foreign_key("dim_group", null_weight)
                for null_weight in (1, 300, 500)
            ),
            *map(choice, (counts, counts, _WIDE_TEXTS)),
        )
        for _ in range(400)
    ]
    return {
        **tables,
        "fact_events": [*facts, *facts[:20], (None,), (5, 1, 1, 1, 1, 1, 19, 3, 1, 1)],
    }


def _generate_edge_case_requests(rng: random.Random) -> dict[str, list[Record]]:
    choice = rng.choice
    phrases = [
        "bridge",
        "CAFÉ t_rrace",
        "fire%fire",
        "B\\1",
        "%",
        "_",
        "🔥 _ire",
        " ",
        "(",
        "",
        None,
    ]
    date_bounds = [
        "2010-6-15",
        "2022-12-03",
        "2022-12-03",
        "2019-02-30",
        "never",
        "",
        None,
    ]
    endpoints = ["keywords", "historic", "combined", "combined", "news", "other"]
    limits = [None, None, 0, 3, 2000, -1]
    layers = [
        "avg_casualties_per_region",
        "yearly_change_per_region",
        "most_active_groups_by_region",
        "groups_with_same_targets_in_region",
        "regions_with_most_unique_groups",
        "regions_with_high_group_diversity",
        "heat",
        None,
    ]
    filters = (
        [None, "", "N_RTH", "SÜ", "%", "a\\b"],
        [None, "land"],
        [None, None, "o", "\\"],
    )
    return {
        "search_requests": [
            (
                request_id,
                *map(choice, (endpoints, phrases, limits, date_bounds, date_bounds)),
            )
            for request_id in range(40)
        ],
        "map_requests": [
            (request_id, layer, *map(choice, filters), choice(limits))
            for request_id, layer in enumerate(layers * 4)
        ],
    }
