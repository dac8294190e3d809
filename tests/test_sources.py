"""Test readers and writers on real files. All records are synthetic, some deliberately corrupt."""

import json
import random
from contextlib import nullcontext

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows
from tests.tables import make_article, make_news_page, write_feed_csv, write_tables
from tocsin.feeds.main_feed import clean, clean_incidents
from tocsin.feeds.news_feed import scan_news_pages
from tocsin.plans.staging import stage_tables
from tocsin.schemas import DIM_GROUP, DIM_LOCATION, INCIDENTS_RAW
from tocsin.sources.csv_files import (
    MissingColumnsError,
    extract_incidents,
    read_incident_csv,
    read_secondary_csv,
    read_staged,
)
from tocsin.sources.csv_quotes import UnclosedQuoteError, require_closed_quotes
from tocsin.sources.news_pages import explode_articles, read_page_files
from tocsin.sources.sinks import publish_json
from tocsin.sources.tables import read_table, repartition_for_parallelism

EDGE_CASE_CELLS = [
    "a,b",
    'say "hi"',
    '"',
    "back\\",
    '\\"',
    "two\nlines",
    " NA ",
    "\tÉ\xa0",
    "#1",
    " ",
]


def test_incident_csv_preserves_values_and_maps_columns_by_name(spark, tmp_path):
    other_columns = [name for name in reversed(INCIDENTS_RAW.values) if name != "city"]
    cities = [*EDGE_CASE_CELLS, "NA", "", "#N/A"]
    rows = [(city, "long\nstory", *["7"] * len(other_columns)) for city in cities]
    incidents_df = read_incident_csv(
        spark,
        write_feed_csv(tmp_path / "a.csv", ["city", "summary", *other_columns], rows),
    )
    assert incidents_df.schema.simpleString() == INCIDENTS_RAW.schema.simpleString()
    assert_same_rows(
        incidents_df.select("src_order", "city"),
        list(enumerate([*EDGE_CASE_CELLS, None, None, None], 1)),
    )


def test_missing_src_order_is_assigned_by_file_name_and_line(
    as_if_large, tmp_path, caplog
):
    event_ids_by_file = {
        "b.csv": range(3, 400),
        "a.csv": range(1, 3),
        "c.csv": range(400, 450),
    }
    for name, ids in event_ids_by_file.items():
        write_feed_csv(
            tmp_path / "feed" / name,
            INCIDENTS_RAW.values,
            [[event_id] for event_id in ids],
        )
    caplog.set_level("INFO", "tocsin")
    incidents_df = extract_incidents(
        as_if_large, str(tmp_path / "feed"), str(tmp_path / "data")
    )
    assert_same_rows(
        incidents_df.select("src_order", "eventid"), [(i, i) for i in range(1, 450)]
    )
    assert "449 records" in caplog.text


def test_missing_columns_are_listed_in_error(spark, tmp_path):
    path = write_feed_csv(tmp_path / "a.csv", INCIDENTS_RAW.values[:-2], [])
    with pytest.raises(MissingColumnsError, match="nkill, nwound"):
        read_incident_csv(spark, path)
    with pytest.raises(MissingColumnsError, match="Date"):
        read_secondary_csv(spark, path)
    with pytest.raises(MissingColumnsError, match="latitude"):
        clean(spark.range(1))
    spark.range(1).toDF("src_order").write.parquet(
        str(tmp_path / "incidents_raw.parquet")
    )
    with pytest.raises(MissingColumnsError, match="eventid"):
        clean_incidents(spark, str(tmp_path))


def test_mismatched_csv_headers_raise_error(spark, tmp_path):
    write_feed_csv(tmp_path / "a.csv", INCIDENTS_RAW.columns, [[1]])
    write_feed_csv(tmp_path / "b.csv", INCIDENTS_RAW.columns[::-1], [[2]])
    with pytest.raises(Exception, match="header does not conform"):
        read_incident_csv(spark, str(tmp_path)).collect()


def test_staging_round_trip_preserves_values(spark, tmp_path):
    rows = [
        (2**53 + i, cell, "日报", "a\r\nb\rc", 0.1 + 0.2, 5e-324)
        for i, cell in enumerate(EDGE_CASE_CELLS)
    ]
    data_dir = write_tables(
        tmp_path, dim_location=[*rows, (1, "", "None", None, None, None)]
    )
    staging_dir = str(tmp_path / "staging")
    stage_tables(
        spark, {DIM_LOCATION: read_table(spark, data_dir, DIM_LOCATION)}, staging_dir
    )
    staged_rows = read_staged(spark, staging_dir, DIM_LOCATION).collect()
    assert sorted(staged_rows) == [(1, None, None, None, None, None), *rows]


def test_malformed_number_in_staged_table_raises_error(spark, tmp_path):
    write_feed_csv(
        tmp_path / "dim_group" / "a.csv", DIM_GROUP.columns, [("one", "Red")]
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_staged(spark, str(tmp_path), DIM_GROUP).collect()


@pytest.mark.parametrize(
    ("rows_per_group", "is_shuffled"), [(100_000, True), (1000, False)]
)
def test_only_unsplittable_scans_are_repartitioned(
    spark, tmp_path, rows_per_group, is_shuffled
):
    path = tmp_path / "with space.parquet"
    pq.write_table(
        pa.table({"id": range(100_000)}), path, row_group_size=rows_per_group
    )
    df = spark.read.parquet(str(path))
    has_spare_cores = spark.sparkContext.defaultParallelism > 2
    assert (repartition_for_parallelism(df, "id") is not df) == (
        is_shuffled and has_spare_cores
    )


def test_json_output_includes_null_fields(spark, tmp_path):
    df = spark.sql(
        "SELECT int(NULL) AS a, struct('é' AS b, string(NULL) AS c) AS inner"
    )
    assert_same_rows(publish_json(df, str(tmp_path / "out")), df)
    (output_file,) = (tmp_path / "out").glob("*.json")
    assert json.loads(output_file.read_bytes()) == {
        "a": None,
        "inner": {"b": "é", "c": None},
    }


def test_unreadable_pages_are_reported_and_valid_pages_parsed(spark, tmp_path):
    valid_page = make_news_page(
        1, make_article("1", "2022-12-05", ""), None, {"uri": "3", "extra": [1]}
    )
    payload = valid_page["payload"]
    invalid_payloads = [
        payload[:-1],
        payload + payload,
        payload.replace('"', "'"),
        '{"error": "quota"}',
        "",
    ]
    pages = [
        valid_page,
        make_news_page(2),
        *(
            make_news_page(i, payload=text)
            for i, text in enumerate(invalid_payloads, 3)
        ),
    ]
    articles_df = scan_news_pages(
        spark, write_tables(tmp_path, news_pages=pages), str(tmp_path)
    )
    assert_same_rows(
        articles_df.select("fetch_id", "article_pos", "uri", "outlet"),
        [(1, 0, "1", ""), (1, 1, None, None), (1, 2, "3", None)],
    )
    unreadable_df = spark.read.parquet(str(tmp_path / "unreadable_pages"))
    assert_same_rows(
        unreadable_df.select("fetch_id", "payload"),
        list(enumerate(invalid_payloads, 3)),
    )


def test_non_object_entries_do_not_invalidate_page(spark, tmp_path):
    pages = [
        make_news_page(
            1, 5, make_article("1", None), "text", [], make_article("2", None)
        )
    ]
    articles_df = scan_news_pages(spark, write_tables(tmp_path, news_pages=pages))
    expected = list(enumerate([None, "1", None, None, "2"]))
    assert_same_rows(articles_df.select("article_pos", "uri"), expected)


def test_fuzzed_pages_are_parsed_if_and_only_if_valid_json(spark, tmp_path):
    def parse_uris(payload):
        try:
            return [
                entry.get("uri") for entry in json.loads(payload)["articles"]["results"]
            ]
        except (ValueError, KeyError):
            return []

    valid_payload = make_news_page(
        0, make_article("1", "é", "a"), make_article("2", None, title="t")
    )["payload"]
    rng = random.Random(1)
    payloads = [
        valid_payload[:offset] + mutation + valid_payload[offset + rng.randrange(2) :]
        for offset in range(len(valid_payload) + 1)
        for mutation in ["", *'{}[],:"\\\n0x ']
    ]
    pages = [
        make_news_page(fetch_id, payload=payload)
        for fetch_id, payload in enumerate(payloads)
    ]
    articles_df = scan_news_pages(spark, write_tables(tmp_path, news_pages=pages))
    expected = [
        (fetch_id, uri)
        for fetch_id, payload in enumerate(payloads)
        for uri in parse_uris(payload)
    ]
    assert_same_rows(articles_df.select("fetch_id", "uri"), expected)


def test_fetch_id_is_derived_from_raw_page_file_name(spark, tmp_path):
    for fetch_id in (9, 10):
        response = {
            "articles": {"page": 2, "results": [make_article(str(fetch_id), None)]}
        }
        (tmp_path / f"2022-page-{fetch_id}.json").write_text(
            json.dumps(response, indent=1)
        )
    articles_df = explode_articles(read_page_files(spark, str(tmp_path)))
    assert_same_rows(
        articles_df.select("fetch_id", "page_no", "uri"), [(9, 2, "9"), (10, 2, "10")]
    )


@pytest.fixture
def small_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    return session


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_quoted_newlines_are_preserved_in_lf_and_crlf_files(spark, tmp_path, line_end):
    header = "Date,Fatalities,Injuries,Country,City"
    lines = [header, ',,,"a\r\nb","c\nd\r"', ",,,e,f", ',,,g,"h"', ""]
    (tmp_path / "a.csv").write_bytes(line_end.join(lines).encode())
    result_df = read_secondary_csv(spark, str(tmp_path)).select("country", "city")
    assert_same_rows(result_df, [("a\r\nb", "c\nd\r"), ("e", "f"), ("g", "h")])


@pytest.mark.parametrize(
    ("lines", "is_closed"),
    [
        (['a,5" pipe', '"é""x",""'], True),
        (['a,"opens', 'goes ""on', 'ends","again', 'ends"'], True),
        (['a,"opens', 'ends","again'], False),
        (['"a","b"', 'c,"d""'], False),
        (['"', '"', '"'], False),
    ],
)
def test_quote_state_is_tracked_across_input_splits(
    small_splits, tmp_path, lines, is_closed
):
    path = tmp_path / "a.csv"
    path.write_text(("\n" + "filler\n" * 100).join(lines), encoding="latin-1")
    with nullcontext() if is_closed else pytest.raises(UnclosedQuoteError):
        require_closed_quotes(small_splits, str(path))


def test_parallel_read_of_single_file_preserves_record_order(small_splits, tmp_path):
    rows = [[event_id, "é, x"] for event_id in range(1, 1000)]
    path = write_feed_csv(tmp_path / "a.csv", INCIDENTS_RAW.values, rows)
    incidents_df = read_incident_csv(small_splits, path, one_line_records=True)
    assert len(incidents_df.inputFiles()) > 10
    assert_same_rows(
        incidents_df.select("src_order", "eventid", "iyear"),
        [(n, n, x) for n, x in rows],
    )
    write_feed_csv(tmp_path / "a.csv", INCIDENTS_RAW.values, [[1, "two\nlines"]])
    with pytest.raises(UnclosedQuoteError):
        read_incident_csv(small_splits, path, one_line_records=True)
