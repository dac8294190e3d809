"""Test that the leaderboard stays exact when each batch re-ranks only the changed totals."""

from pathlib import Path

from tests.comparison import assert_same_rows
from tests.tables import write_file, write_tables
from tocsin.functions.literals import create_local_df
from tocsin.schemas import FACT_EVENTS
from tocsin.sources.summaries import SummaryTable
from tocsin.streaming.leaderboard import GROUP_HARM, stream_severity_leaderboard


def make_fact(group_id, wounded):
    return {
        "event_id": group_id,
        "location_id": 1,
        "primary_group_id": group_id,
        "nwound": wounded,
    }


def test_downstream_table_reads_only_changed_buckets(spark, tmp_path):
    def make_severity_df(names):
        records = [
            dict(region_txt="North", group_name=n, n_events=1, severity=1)
            for n in names
        ]
        return create_local_df(spark, records, GROUP_HARM.schema.toDDL())

    totals, downstream = (
        SummaryTable(
            spark, str(tmp_path / name), GROUP_HARM, ["group_name", "region_txt"], 4
        )
        for name in ("totals", "follower")
    )
    totals.add("first", make_severity_df("abcdefghijkl"))
    assert totals.ahead_of(downstream).count() == 12
    downstream.replace("first", totals.ahead_of(downstream))
    assert totals.ahead_of(downstream).isEmpty()
    totals.add("second", make_severity_df("a"))
    changed_rows = totals.ahead_of(downstream).collect()
    assert len({row.bucket for row in changed_rows}) == 1
    assert [row.severity for row in changed_rows if row.group_name == "a"] == [2]


def test_unranked_group_enters_top_n_when_leader_drops_or_limit_increases(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data",
        dim_location=[{"location_id": 1, "region_txt": "North"}],
        dim_group=[
            {"group_id": group, "group_name": f"g{group}"} for group in range(1, 7)
        ],
        fact_events=[make_fact(group, 10 * group) for group in range(1, 7)],
    )

    def run_leaderboard(limit):
        ranked_df = stream_severity_leaderboard(
            spark, data_dir, str(tmp_path / "output"), limit
        )
        return ranked_df.select("rank", "group_name", "severity")

    assert_same_rows(run_leaderboard(2), [(1, "g6", 60), (2, "g5", 50)])
    landing_dir = Path(data_dir, "fact_events.parquet")
    write_file(landing_dir / "1.parquet", FACT_EVENTS, [make_fact(6, -55)])
    assert_same_rows(run_leaderboard(2), [(1, "g5", 50), (2, "g4", 40)])
    write_file(landing_dir / "2.parquet", FACT_EVENTS, [make_fact(1, 1)])
    assert_same_rows(run_leaderboard(3), [(1, "g5", 50), (2, "g4", 40), (3, "g3", 30)])
