"""Test that release upserts avoid shuffling wide rows by event ID. All records are synthetic."""

from collections import Counter

import pytest

from tests.comparison import assert_same_rows
from tests.plan_metrics import recorded
from tests.tables import write_tables
from tocsin.feeds.main_feed import read_records
from tocsin.plans.release import get_latest_records, upsert_incident_release
from tocsin.workspace import materialize

N_EVENTS = 500
CITY = "x" * 2000


@pytest.fixture
def data_dir(tmp_path):
    records = [
        {"src_order": i, "eventid": i % N_EVENTS, "nkill": str(i), "city": CITY}
        | {"latitude": "1" if i <= N_EVENTS else "off the map", "longitude": "2"}
        for i in range(N_EVENTS + 2)
    ]
    return write_tables(
        tmp_path,
        incidents_raw=records + records[5:7],
        fact_events=[(1,), (1,), (-1,), (None,)],
    )


def test_deduplication_shuffles_only_duplicate_ids(spark, data_dir):
    with recorded("dataSize") as data_sizes:
        release_df = materialize(get_latest_records(read_records(spark, data_dir)))
    expected = [(i, i or N_EVENTS) for i in range(N_EVENTS)]
    assert_same_rows(release_df.select("event_id", "nkill"), expected)
    assert sum(data_sizes) < N_EVENTS * len(CITY) / 4


def test_upsert_assigns_actions_before_location_join(as_if_large, data_dir):
    result_df = upsert_incident_release(as_if_large, data_dir)
    action_counts = Counter(row.action for row in result_df.collect())
    assert action_counts == {"inserted": N_EVENTS - 1, "replaced": 1, "kept": 2}
    plan_lines = result_df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    joins = [line for line in plan_lines if "Join LeftOuter" in line]
    location_join_index = next(
        i for i, join in enumerate(joins) if "location_id" in join
    )
    assert not [join for join in joins[:location_join_index] if "event_id" in join]
