"""Test that streams match batch results regardless of micro-batch boundaries and restarts."""

import os
from pathlib import Path

import pytest

from tests.comparison import assert_same_rows, run_sql_on_parquet
from tests.small_case import read_data_files
from tests.tables import (
    make_article,
    generate_edge_case_tables,
    make_news_page,
    write_feed_csv,
    write_file,
    write_tables,
)
from tocsin.plans.incremental import load_secondary_feed
from tocsin.plans.wide_table import with_dimension_values
from tocsin.schemas import FACT_EVENTS, NEWS_PAGES, SECONDARY_RAW, STAR_TABLES
from tocsin.sources import deliveries
from tocsin.sources.csv_files import SECONDARY_HEADERS, read_secondary_csv
from tocsin.sources.warehouse import Warehouse, copy_warehouse, open_star
from tocsin.sql_definitions import load_sql_definition
from tocsin.streaming import monitors
from tocsin.streaming.alerts import stream_keyword_alerts
from tocsin.streaming.ingest import (
    NEWS_STREAM,
    start_news_ingest,
    start_secondary_ingest,
)
from tocsin.streaming.leaderboard import stream_severity_leaderboard


def sort_by_arrival(table):
    records = generate_edge_case_tables()[table.name]
    return (
        sorted(records, key=lambda page: page["fetch_id"])
        if table == NEWS_PAGES
        else records
    )


def backdate_file(path):
    """Set an old modification time to simulate a backfill that preserves file timestamps."""
    os.utime(path, (1e9, 1e9))


def split_into_thirds(records):
    size = len(records) // 3
    return records[:size], records[size : 2 * size], records[2 * size :]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (monitors.stream_daily_outlet_counts, NEWS_PAGES),
        (monitors.stream_feed_health, NEWS_PAGES),
        (monitors.stream_rolling_country_counts, SECONDARY_RAW),
        (stream_keyword_alerts, NEWS_PAGES),
        (stream_severity_leaderboard, FACT_EVENTS),
    ],
)
def test_streaming_results_match_batch_after_restarts(
    spark, stop_before_completing, stop_after_completing, tmp_path, job, table
):
    first_batch, second_batch, third_batch = split_into_thirds(sort_by_arrival(table))
    data_dir = write_tables(
        tmp_path / "data", **{**generate_edge_case_tables(), table.name: first_batch}
    )
    landing_path = Path(data_dir, f"{table.name}.parquet")
    output_dir = str(tmp_path / "output")

    with stop_before_completing("0"):
        job(spark, data_dir, output_dir)
    write_file(landing_path / "1.parquet", table, second_batch)
    with stop_after_completing("1"):
        job(spark, data_dir, output_dir)
    write_file(landing_path / "2.parquet", table, third_batch)
    backdate_file(landing_path / "2.parquet")
    assert_same_rows(
        job(spark, data_dir, output_dir),
        run_sql_on_parquet(load_sql_definition(job.__name__), data_dir),
    )


def test_leaderboard_reads_only_committed_warehouse_writes(
    spark, awkward_dir, tmp_path
):
    warehouse = copy_warehouse(spark, awkward_dir, str(tmp_path / "warehouse"))
    duplicate_facts = {FACT_EVENTS: open_star(spark, awkward_dir).facts}
    expected = run_sql_on_parquet(
        load_sql_definition("stream_severity_leaderboard"), awkward_dir
    )

    warehouse.write("again", duplicate_facts)
    assert_same_rows(
        stream_severity_leaderboard(spark, warehouse.folder, str(tmp_path)), expected
    )
    warehouse.compact(STAR_TABLES)
    warehouse.append("again", duplicate_facts)
    warehouse.compact(STAR_TABLES)
    doubled_df = stream_severity_leaderboard(spark, warehouse.folder, str(tmp_path))
    halved_df = doubled_df.selectExpr(
        "region_txt",
        "rank",
        "group_name",
        "n_events / 2 AS n_events",
        "severity / 2 AS severity",
    )
    assert_same_rows(halved_df, expected)


def test_news_ingest_is_idempotent_across_restarts_and_replays(
    spark, awkward_dir, stop_before_completing, stop_after_completing, tmp_path
):
    warehouse_dir = copy_warehouse(
        spark, awkward_dir, str(tmp_path / "warehouse")
    ).folder
    initial_files = read_data_files(warehouse_dir)
    pages = sort_by_arrival(NEWS_PAGES)

    def write_and_ingest(name, batch_pages):
        write_file(tmp_path / "landing" / f"{name}.parquet", NEWS_PAGES, batch_pages)
        if name == "third":
            backdate_file(tmp_path / "landing" / "third.parquet")
        landing_dir = str(tmp_path / "landing")
        start_news_ingest(
            spark, landing_dir, warehouse_dir, awkward_dir, None
        ).awaitTermination()

    def get_row_counts():
        return [open_star(spark, warehouse_dir)[table].count() for table in STAR_TABLES]

    first_batch, second_batch, third_batch = split_into_thirds(pages)
    initial_counts = get_row_counts()
    with stop_before_completing("0"):
        write_and_ingest("first", first_batch)
    assert get_row_counts() == initial_counts
    with stop_after_completing("1"):
        write_and_ingest("second", second_batch)
    write_and_ingest("third", third_batch)
    counts_before_replay = get_row_counts()
    write_and_ingest("replay", pages)

    assert get_row_counts() == counts_before_replay
    assert initial_files.items() <= read_data_files(warehouse_dir).items()
    assert_same_rows(
        Warehouse(spark, warehouse_dir).added_by(NEWS_STREAM).facts,
        run_sql_on_parquet(load_sql_definition("insert_new_facts"), awkward_dir),
    )


def test_polling_news_stream_reads_raw_page_files(spark, awkward_dir, tmp_path):
    warehouse_dir = copy_warehouse(
        spark, awkward_dir, str(tmp_path / "warehouse")
    ).folder
    landing_path = tmp_path / "landing"
    landing_path.mkdir()
    for page in sort_by_arrival(NEWS_PAGES):
        (landing_path / f"page-{page['fetch_id']}.json").write_text(page["payload"])
    query = start_news_ingest(
        spark, str(landing_path), warehouse_dir, awkward_dir, 1, "json"
    )
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    assert_same_rows(
        Warehouse(spark, warehouse_dir).added_by(NEWS_STREAM).facts,
        run_sql_on_parquet(load_sql_definition("insert_new_facts"), awkward_dir),
    )


def test_secondary_ingest_loads_files_exactly_once_and_matches_batch(
    spark, awkward_dir, stop_after_completing, tmp_path
):
    landing_path = tmp_path / "landing"
    for i, records in enumerate(split_into_thirds(sort_by_arrival(SECONDARY_RAW))):
        csv_rows = [record[1:] for record in records]
        path = write_feed_csv(
            landing_path / f"{i}.csv", list(SECONDARY_HEADERS.values()), csv_rows
        )
        os.utime(path, (1e9 + i, 1e9 + i))
    batch_warehouse, stream_warehouse = (
        copy_warehouse(spark, awkward_dir, str(tmp_path / name)) for name in "ab"
    )

    def run_ingest():
        query = start_secondary_ingest(
            spark, str(landing_path), stream_warehouse.folder, None, files_per_batch=1
        )
        query.awaitTermination()

    with stop_after_completing("1"):
        run_ingest()
    run_ingest()
    load_secondary_feed(
        batch_warehouse, read_secondary_csv(spark, str(landing_path)), "all"
    )
    for table in STAR_TABLES:
        assert_same_rows(
            open_star(spark, stream_warehouse.folder)[table],
            batch_warehouse.read(table),
        )


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_pages_are_processed_in_fetch_order(
    spark, tmp_path, monkeypatch, files_per_batch
):
    monkeypatch.setattr(deliveries, "ROLL_UP_EVERY", 1)
    data_dir = write_tables(tmp_path / "data", search_requests=[(1, "news", "ferry")])
    landing_path = Path(data_dir, "news_pages.parquet")
    warehouse_dir = str(tmp_path / "warehouse")
    for fetch_id in (1, 9):
        article = make_article(
            "5", "2022-12-05", f"Outlet {fetch_id}", title="Ferry shut"
        )
        write_file(
            landing_path / f"{fetch_id}.parquet",
            NEWS_PAGES,
            [make_news_page(fetch_id, article)],
        )
    backdate_file(landing_path / "9.parquet")

    alerts_df = stream_keyword_alerts(spark, data_dir, files_per_batch=files_per_batch)
    assert_same_rows(alerts_df.select("event_id", "fetch_id"), [(5, 1)])
    start_news_ingest(
        spark,
        str(landing_path),
        warehouse_dir,
        data_dir,
        None,
        files_per_batch=files_per_batch,
    ).awaitTermination()
    facts_df = with_dimension_values(open_star(spark, warehouse_dir))
    assert_same_rows(facts_df.select("event_id", "city"), [(5, "Outlet 1")])


def test_secondary_ingest_loads_backdated_file_and_fails_on_malformed_file(
    spark, tmp_path
):
    landing_path = tmp_path / "landing"
    warehouse_dir = str(tmp_path / "warehouse")

    def write_landing_file(name):
        return write_feed_csv(
            landing_path / name, list(SECONDARY_HEADERS.values()), [["5-Jan-00"]]
        )

    def run_ingest():
        start_secondary_ingest(
            spark, str(landing_path), warehouse_dir, None
        ).awaitTermination()

    write_landing_file("new.csv")
    run_ingest()
    backdate_file(write_landing_file("old one.csv"))
    run_ingest()
    with open(write_landing_file("broken.csv"), "a") as malformed_file:
        malformed_file.write('6-Jan-00,"open\n7-Jan-00\n')
    with pytest.raises(Exception, match="quote is left open"):
        run_ingest()
    assert open_star(spark, warehouse_dir).facts.count() == 2
