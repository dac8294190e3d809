"""Tests that deliveries are committed to stored tables atomically and exactly once."""

import pytest

from tests.comparison import assert_same_rows
from tests.small_case import read_data_files
from tocsin.functions.literals import create_local_df
from tocsin.schemas import BIGINT, DIM_GROUP, STAR_TABLES, STRING, define_table
from tocsin.sources import deliveries
from tocsin.sources.deliveries import (
    ConcurrentWriteError,
    DeliveryLog,
    batch_delivery_name,
    step_delivery_name,
)
from tocsin.sources.summaries import SummaryTable
from tocsin.sources.warehouse import Warehouse, copy_warehouse, open_star

TALLY_TABLE = define_table("tally", name=STRING, n=BIGINT)


def groups(spark, *ids):
    return {
        DIM_GROUP: create_local_df(
            spark, [{"group_id": key} for key in ids], DIM_GROUP.schema
        )
    }


def read_group_ids(spark, folder):
    return sorted(row.group_id for row in open_star(spark, folder)[DIM_GROUP].collect())


def test_uncommitted_delivery_is_invisible_and_overwritten_on_retry(spark, tmp_path):
    Warehouse(spark, tmp_path).write("001", groups(spark, 8, 9))
    assert read_group_ids(spark, tmp_path) == []
    assert Warehouse(spark, tmp_path).append("001", groups(spark, 1, 2)) == {
        "dim_group": 2
    }
    Warehouse(spark, tmp_path).write("1", groups(spark, 3))
    assert read_group_ids(spark, tmp_path) == [1, 2]


@pytest.mark.parametrize("name", ["first", "../elsewhere", "", "it's"])
def test_rejects_duplicate_or_invalid_delivery_name(spark, tmp_path, name):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.append("first", {})
    with pytest.raises(ValueError):
        warehouse.append(name, groups(spark, 1))


def test_detects_concurrent_write(spark, tmp_path):
    slow_writer = Warehouse(spark, tmp_path)
    fast_writer = Warehouse(spark, tmp_path)
    fast_writer.append("fast", groups(spark, 1))
    with pytest.raises(ConcurrentWriteError):
        slow_writer.append("slow", groups(spark, 1))
    assert read_group_ids(spark, tmp_path) == [1]


def test_warehouse_rejects_plain_parquet_tables(spark, awkward_dir):
    with pytest.raises(ValueError, match="copy_warehouse"):
        Warehouse(spark, awkward_dir)


def test_successor_retains_names_of_replayable_deliveries(spark, tmp_path):
    source = Warehouse(spark, tmp_path / "source")
    for group_id, name in enumerate(
        ["file", batch_delivery_name("news", 9), batch_delivery_name("news", 10)], 1
    ):
        source.append(name, groups(spark, group_id))
    copy = copy_warehouse(spark, source.folder, str(tmp_path / "copy"))
    assert read_group_ids(spark, copy.folder) == [1, 2, 3]
    assert copy.deliveries.names & source.deliveries.names == {
        "file",
        batch_delivery_name("news", 10),
    }


def test_successor_excludes_delivery_committed_after_snapshot(spark, tmp_path):
    source = Warehouse(spark, tmp_path / "source")
    source.append("early", groups(spark, 1))
    star = open_star(spark, source.folder)
    tables = star.tables()
    source.append("late", groups(spark, 2))
    successor = star.write_successor(str(tmp_path / "next"), "job", tables)
    assert read_group_ids(spark, successor.folder) == [1]
    assert "late" not in successor.deliveries


def test_successor_does_not_overwrite_existing_warehouse(spark, tmp_path):
    for name in ("source", "other"):
        Warehouse(spark, tmp_path / name).append(name, groups(spark, 1))
    for target in ("source/", "other"):
        with pytest.raises(ValueError, match="already holds"):
            copy_warehouse(spark, f"{tmp_path}/source", f"{tmp_path}/{target}")


def test_stale_successor_is_not_treated_as_complete(spark, tmp_path):
    source = Warehouse(spark, tmp_path / "source")
    target_dir = str(tmp_path / "copy")
    source.append(batch_delivery_name("news", 0), groups(spark, 1))
    for _ in range(2):
        copy_warehouse(spark, source.folder, target_dir)
    source.append(batch_delivery_name("news", 1), groups(spark, 2))
    with pytest.raises(ValueError, match="already holds"):
        copy_warehouse(spark, source.folder, target_dir)


def test_summary_add_is_idempotent_and_expires_old_versions(spark, tmp_path):
    def open_summary():
        return SummaryTable(spark, tmp_path, TALLY_TABLE, ["name"])

    increments_df = spark.sql("VALUES ('a', 1), (NULL, 2) AS t(name, n)")
    for delivery in "0122345":
        open_summary().add(delivery, increments_df)
    assert_same_rows(open_summary().read(), [("a", 6), (None, 12)])
    open_summary().upsert("6", spark.sql("VALUES ('b', 5), (NULL, 0) AS t(name, n)"))
    assert_same_rows(open_summary().read(), [("a", 6), ("b", 5), (None, 0)])
    assert len(list(tmp_path.glob("tally/version=*"))) == SummaryTable.KEPT_VERSIONS


def test_summary_rewrites_only_changed_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tocsin.sources.summaries.ROLL_UP_EVERY", 1)
    summary = SummaryTable(spark, tmp_path, TALLY_TABLE, ["name"], n_buckets=4)
    summary.add("all", spark.range(100).selectExpr("string(id) AS name", "1 AS n"))
    files_before = read_data_files(tmp_path)
    for _ in range(2):
        summary = SummaryTable(spark, tmp_path, TALLY_TABLE, ["name"])
        summary.add("one", spark.sql("VALUES ('7', 1) AS t(name, n)"))
    assert files_before.items() <= read_data_files(tmp_path).items()
    assert (len(files_before), len(read_data_files(tmp_path))) == (4, 5)
    assert_same_rows(summary.read(), [(str(n), 1 + (n == 7)) for n in range(100)])


def test_compaction_limits_file_count_for_long_running_stream(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(deliveries, "ROLL_UP_EVERY", 4)
    for batch_id in range(13):
        warehouse = Warehouse(spark, tmp_path)
        warehouse.append(batch_delivery_name("news", batch_id), groups(spark, batch_id))
        warehouse.compact_if_due(STAR_TABLES)
    warehouse = Warehouse(spark, tmp_path)
    stored_df = warehouse.read(DIM_GROUP, with_delivery=True)
    assert_same_rows(
        stored_df, [(n, None, batch_delivery_name("news", n)) for n in range(13)]
    )
    assert (len(stored_df.inputFiles()), len(warehouse.deliveries.names)) == (2, 2)
    assert warehouse.deliveries.count == 13
    assert [
        n
        for n in range(15)
        if batch_delivery_name("news", n) not in warehouse.deliveries
    ] == [13, 14]


def test_partial_batch_can_resume_after_log_roll_up(spark, tmp_path):
    log = DeliveryLog(spark, tmp_path)
    batch = batch_delivery_name("news", 3)
    log.complete(step_delivery_name(batch, 5))
    log.roll_up({})
    assert [step_delivery_name(batch, bound) in log for bound in (-7, 5, 10)] == [
        True,
        True,
        False,
    ]
    assert batch not in log


def test_compaction_skips_large_deliveries_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.append("bulk", groups(spark, *range(2, 5000)))
    for group_id in range(2):
        warehouse.append(f"small-{group_id}", groups(spark, group_id))
    warehouse.write("unfinished", groups(spark, -1))
    files_before = read_data_files(tmp_path)

    def compact():
        return Warehouse(spark, tmp_path).compact(STAR_TABLES, small_bytes=5000)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(DeliveryLog, "roll_up", lambda *_: 1 / 0)
        compact()
    assert read_group_ids(spark, tmp_path) == list(range(5000))
    assert (compact(), compact()) == (2, 0)
    assert read_group_ids(spark, tmp_path) == list(range(5000))
    assert files_before.items() <= read_data_files(tmp_path).items()
    assert Warehouse(spark, tmp_path).deliveries.names == {"bulk", "small-0", "small-1"}
    with pytest.raises(ConcurrentWriteError):
        warehouse.append("stale", groups(spark, -1))
