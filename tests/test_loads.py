"""Test the output and idempotency of the load and maintenance jobs."""

import os
from pathlib import Path

import pytest

from tests.comparison import assert_same_rows, run_sql_on_parquet
from tests.small_case import ROWS_PER_TABLE, read_data_files, write_incident_csv
from tests.tables import (
    make_article,
    make_news_page,
    write_feed_csv,
    write_file,
    write_tables,
)
from tocsin.feeds.main_feed import clean_incidents
from tocsin.feeds.news_feed import conform_articles
from tocsin.plans.bulk_load import load_incident_csv
from tocsin.plans.dimension_merges import (
    merge_dim_date,
    merge_dim_location,
    merge_name_dimensions,
)
from tocsin.plans.incremental import insert_new_facts, load_secondary_csv
from tocsin.plans.layout import cluster_warehouse_tables
from tocsin.plans.location_repair import (
    backfill_location_gaps,
    compact_duplicate_locations,
)
from tocsin.plans.monthly_summary import refresh_monthly_summary
from tocsin.plans.refresh import refresh_all_feeds
from tocsin.plans.release import upsert_incident_release
from tocsin.plans.staging import load_staged_tables, stage_incident_csv
from tocsin.plans.wide_table import with_dimension_values
from tocsin.quality.constraints import enforce_warehouse_constraints
from tocsin.quality.integrity import IntegrityError, audit_integrity, require_no_orphans
from tocsin.schemas import (
    DIM_GROUP,
    DIM_LOCATION,
    DIMENSIONS,
    INCIDENTS_RAW,
    NEWS_PAGES,
    SECONDARY_RAW,
    STAR_TABLES,
)
from tocsin.sources.csv_quotes import UnclosedQuoteError
from tocsin.sources.deliveries import ChangedInputError
from tocsin.sources.warehouse import Warehouse, copy_warehouse, open_star
from tocsin.sql_definitions import load_sql_definition


def assert_same_tables(spark, left_dir, right_dir):
    for table in STAR_TABLES:
        assert_same_rows(
            open_star(spark, left_dir)[table], open_star(spark, right_dir)[table]
        )


def test_bulk_load_assigns_group_ids_by_role_and_passes_integrity_audit(
    spark, small_warehouse
):
    star = open_star(spark, small_warehouse)
    assert_same_rows(
        star[DIM_GROUP], list(enumerate(["G1", "G2", "Unknown", "G3", "G4"], 1))
    )
    assert audit_integrity(star).where("violations > 0").isEmpty()
    rejected_df = spark.read.parquet(
        Warehouse(spark, small_warehouse).quarantine_path("main")
    )
    assert_same_rows(
        rejected_df.select("eventid", "latitude", "reason"),
        [(8, None, "bad_coordinates"), (9, "91", "bad_coordinates")],
    )


def test_interrupted_bulk_load_can_be_rerun(
    spark, small_warehouse, stop_before_completing, tmp_path
):
    csv_path = write_incident_csv(tmp_path)
    warehouse_dir = str(tmp_path / "warehouse")
    with stop_before_completing("main"):
        load_incident_csv(spark, csv_path, warehouse_dir)
    assert open_star(spark, warehouse_dir).facts.isEmpty()
    report = load_incident_csv(spark, csv_path, warehouse_dir)
    assert (report.n_read, report.n_rejected, report.rows_loaded) == (
        10,
        2,
        ROWS_PER_TABLE,
    )
    assert load_incident_csv(spark, csv_path, warehouse_dir).already_loaded
    assert_same_tables(spark, warehouse_dir, small_warehouse)


def test_staging_overwrites_and_loading_appends(spark, small_warehouse, tmp_path):
    staging_dir = str(tmp_path / "staging")
    warehouse_dir = str(tmp_path / "warehouse")
    for _ in range(2):
        staged_counts = stage_incident_csv(
            spark, write_incident_csv(tmp_path), staging_dir
        )
    assert staged_counts == {"clean_incidents": 8, **ROWS_PER_TABLE}
    assert (
        load_staged_tables(spark, staging_dir, warehouse_dir).rows_loaded
        == ROWS_PER_TABLE
    )
    assert_same_tables(spark, warehouse_dir, small_warehouse)
    second_load = load_staged_tables(spark, staging_dir, warehouse_dir)
    assert load_staged_tables(
        spark, staging_dir, warehouse_dir, second_load.delivery
    ).already_loaded
    assert open_star(spark, warehouse_dir).facts.count() == 14


def test_secondary_feed_loads_without_optional_columns(
    spark, small_warehouse, tmp_path
):
    csv_path = write_feed_csv(
        tmp_path / "second.csv",
        ["Country", "City", "Date", "Fatalities", "Injuries"],
        [
            ("Aland", " Alpha", "5-Jan-00", "2.9", ""),
            ("Dland", "Delta", "31-Feb-01", "1", "1"),
            ("Dland", "Delta", "1-Feb-01", "1", "some"),
            ("NA", "Alpha", "9-feb-68", "NaN", "4"),
        ],
    )
    warehouse = copy_warehouse(spark, small_warehouse, str(tmp_path / "warehouse"))
    files_before = read_data_files(warehouse.folder)
    report = load_secondary_csv(spark, csv_path, warehouse.folder)
    assert (report.n_read, report.n_accepted, report.n_rejected) == (4, 2, 2)
    assert list(report.rows_loaded.values()) == [1, 2, 1, 0, 2]
    assert load_secondary_csv(spark, csv_path, warehouse.folder).already_loaded
    assert files_before.items() <= read_data_files(warehouse.folder).items()

    inserted_df = with_dimension_values(
        Warehouse(spark, warehouse.folder).added_by(report.delivery)
    )
    assert_same_rows(
        inserted_df.drop("region_txt", "latitude", "longitude", "targettype_name"),
        [
            (8, 2000, 1, 5, "Aland", " Alpha", "Unknown", "Unknown", 2, 0),
            (9, 2068, 2, 9, "Unknown", "Alpha", "Unknown", "Unknown", 0, 4),
        ],
    )
    rejected_df = spark.read.parquet(warehouse.quarantine_path("secondary"))
    assert_same_rows(
        rejected_df.select("src_order", "city", "reason", "bad_value"),
        [(2, "Delta", "bad_date", "31-Feb-01"), (3, "Delta", "bad_injuries", "some")],
    )


def test_missing_file_fails_without_writing_output(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        load_secondary_csv(
            spark, str(tmp_path / "absent.csv"), str(tmp_path / "warehouse")
        )
    assert not list(tmp_path.iterdir())


def test_interrupted_refresh_resumes_without_reloading_completed_feeds(
    spark, awkward_dir, stop_before_completing, tmp_path
):
    with stop_before_completing("news"):
        refresh_all_feeds(spark, awkward_dir, str(tmp_path))
    loaded_paths = {
        path
        for path in read_data_files(tmp_path)
        if path.parent.name != "delivery=news"
    }
    facts = refresh_all_feeds(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        facts, run_sql_on_parquet(load_sql_definition("refresh_all_feeds"), awkward_dir)
    )
    assert loaded_paths <= read_data_files(tmp_path).keys()


def test_orphaned_foreign_keys_fail_integrity_check(spark, awkward_dir):
    with pytest.raises(IntegrityError, match="location_id"):
        require_no_orphans(open_star(spark, awkward_dir))


def test_release_upsert_preserves_existing_ids_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    first_dir = str(tmp_path / "once")
    rerun_dir = str(tmp_path / "twice")
    upsert_incident_release(spark, awkward_dir, target_dir=first_dir)
    before = open_star(spark, awkward_dir)
    after = open_star(spark, first_dir)
    for table in DIMENSIONS:
        assert before[table].exceptAll(after[table]).isEmpty()
    rerun_df = upsert_incident_release(
        spark, awkward_dir, warehouse_dir=first_dir, target_dir=rerun_dir
    )
    assert rerun_df.where("action = 'inserted'").isEmpty()
    assert_same_tables(spark, first_dir, rerun_dir)


@pytest.mark.parametrize("job", [cluster_warehouse_tables, compact_duplicate_locations])
def test_rewrite_jobs_are_idempotent(spark, awkward_dir, tmp_path, job):
    first_dir = str(tmp_path / "once")
    rerun_dir = str(tmp_path / "twice")
    job(spark, awkward_dir, first_dir)
    job(spark, first_dir, rerun_dir)
    assert_same_tables(spark, first_dir, rerun_dir)
    assert_same_rows(
        *(
            open_star(spark, path).facts.drop("location_id")
            for path in (first_dir, awkward_dir)
        )
    )


def test_location_backfill_writes_new_warehouse(spark, awkward_dir, tmp_path):
    backfilled_df = backfill_location_gaps(spark, awkward_dir, target_dir=str(tmp_path))
    target_star = open_star(spark, str(tmp_path))
    compare_cols = backfilled_df.columns[:4]
    assert_same_rows(
        target_star[DIM_LOCATION].select(compare_cols),
        backfilled_df.select(compare_cols),
    )
    assert_same_rows(target_star.facts, open_star(spark, awkward_dir).facts)


def test_clustering_sorts_facts_by_given_columns(as_if_large, awkward_dir, tmp_path):
    cluster_warehouse_tables(
        as_if_large, awkward_dir, str(tmp_path), fact_columns=["date_id"]
    )
    parts = sorted(read_data_files(tmp_path / "fact_events.parquet"))
    date_ids = [
        row.date_id or 0
        for part in parts
        for row in as_if_large.read.parquet(str(part)).collect()
    ]
    assert len(parts) > 1
    assert date_ids == sorted(date_ids)


@pytest.mark.parametrize(
    "job",
    [
        merge_dim_date,
        merge_dim_location,
        merge_name_dimensions,
        insert_new_facts,
        refresh_monthly_summary,
    ],
)
def test_merge_jobs_are_idempotent(spark, awkward_dir, tmp_path, job):
    first_result = job(spark, awkward_dir, str(tmp_path)).toArrow()
    assert_same_rows(job(spark, awkward_dir, str(tmp_path)), first_result)


def test_clean_incidents_overwrites_output(spark, awkward_dir, tmp_path):
    for _ in range(2):
        cleaned_df = clean_incidents(spark, awkward_dir, str(tmp_path))
    written_df = spark.read.csv(
        str(tmp_path / "clean_incidents"), header=True, multiLine=True, escape='"'
    )
    assert (written_df.columns, written_df.count()) == (
        cleaned_df.columns,
        cleaned_df.count(),
    )


def test_quarantines_invalid_articles_but_not_undated_articles(
    spark, awkward_dir, tmp_path
):
    articles = conform_articles(spark, awkward_dir, str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path / "news_quarantine"))
    assert_same_rows(
        quarantined_df.select("fetch_id", "article_pos", "reason"),
        articles.where("status LIKE 'bad%'").select(
            "fetch_id", "article_pos", "status"
        ),
    )


SECONDARY_HEADER = "Date,City,Country,Fatalities,Injuries\n"
SECONDARY_LINE = "5-Jan-00,Alpha,Aland,1,1\n"


def test_monthly_summary_ignores_mtime_changes_and_counts_new_files(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "a b", secondary_raw=[(1, "5-Jan-00"), (2, "6-Jan-00")]
    )
    feed_dir = Path(data_dir, "secondary_raw.parquet")

    def refresh_event_count():
        return refresh_monthly_summary(spark, data_dir, str(tmp_path)).first().n_events

    assert refresh_event_count() == 2
    os.utime(feed_dir / "0.parquet", (1e9, 1e9))
    assert refresh_event_count() == 2
    write_file(feed_dir / "[1].parquet", SECONDARY_RAW, [(3, "7-Jan-00")])
    assert refresh_event_count() == 3
    write_file(feed_dir / "[1].parquet", SECONDARY_RAW, [(4, "8-Jan-00")])
    with pytest.raises(ChangedInputError):
        refresh_event_count()


def test_incremental_load_reads_only_new_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    warehouse_dir = str(tmp_path / "warehouse")
    landing_dir.mkdir()
    for name, n_records in (("a.csv", 2), ("b.csv", 1)):
        (landing_dir / name).write_text(SECONDARY_HEADER + SECONDARY_LINE * n_records)
        assert (
            load_secondary_csv(spark, str(landing_dir), warehouse_dir).n_read
            == n_records
        )
        os.utime(landing_dir / name, (1e9, 1e9))
        assert load_secondary_csv(spark, str(landing_dir), warehouse_dir).already_loaded
    assert open_star(spark, warehouse_dir).facts.count() == 3


def test_unclosed_quote_fails_without_writing_output(spark, tmp_path):
    path = tmp_path / "second.csv"
    path.write_text(
        SECONDARY_HEADER + '5-Jan-00,"Alpha,Aland,1,1\n' + SECONDARY_LINE * 50
    )
    with pytest.raises(UnclosedQuoteError, match="second.csv"):
        load_secondary_csv(spark, str(path), str(tmp_path / "warehouse"))
    assert list(tmp_path.iterdir()) == [path]


def test_insert_new_facts_loads_second_backlog(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    for uris in (["1"], ["1", "2"]):
        pages = [make_news_page(1, *(make_article(uri, "2022-12-05") for uri in uris))]
        write_file(Path(data_dir, "news_pages.parquet", "0.parquet"), NEWS_PAGES, pages)
        inserted_df = insert_new_facts(spark, data_dir, str(tmp_path / "warehouse"))
        assert sorted(str(row.event_id) for row in inserted_df.collect()) == uris


def test_reusing_delivery_name_with_different_input_fails(
    spark, small_warehouse, tmp_path
):
    other_csv = write_feed_csv(tmp_path / "other.csv", INCIDENTS_RAW.values, [[1]])
    with pytest.raises(ChangedInputError):
        load_incident_csv(spark, other_csv, small_warehouse)

    cluster_warehouse_tables(spark, small_warehouse, str(tmp_path / "sorted"))
    with pytest.raises(ChangedInputError):
        cluster_warehouse_tables(
            spark, small_warehouse, str(tmp_path / "sorted"), ["date_id"]
        )

    def upsert_release(event_id):
        release_dir = write_tables(tmp_path / "release", incidents_raw=[(1, event_id)])
        upsert_incident_release(
            spark, release_dir, small_warehouse, str(tmp_path / "merged")
        )

    upsert_release(1)
    with pytest.raises(ChangedInputError):
        upsert_release(2)


def test_constraint_enforcement_passes_audit_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    first_dir = str(tmp_path / "once")
    rerun_dir = str(tmp_path / "twice")
    enforce_warehouse_constraints(spark, awkward_dir, first_dir)
    assert (
        audit_integrity(open_star(spark, first_dir)).where("violations > 0").isEmpty()
    )
    quarantined_df = spark.read.parquet(
        Warehouse(spark, first_dir).quarantine_path(DIM_LOCATION.name)
    )
    assert_same_rows(
        quarantined_df.drop("reason").union(open_star(spark, first_dir)[DIM_LOCATION]),
        open_star(spark, awkward_dir)[DIM_LOCATION],
    )
    enforce_warehouse_constraints(spark, first_dir, rerun_dir)
    assert_same_tables(spark, first_dir, rerun_dir)
