"""Test that keyword index jobs keep the rows per task bounded. Descriptions are synthetic."""

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows
from tests.plan_metrics import max_rows_per_task
from tests.tables import write_tables
from tocsin.operators import skew
from tocsin.search.keyword_index import build_keyword_index, events_with_words

N_EVENTS = 6000
ROWS_PER_TASK = 250


@pytest.fixture
def data_dir(tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", ROWS_PER_TASK)
    facts = [
        {"event_id": i, "description": f"The word{i % 7} the"} for i in range(N_EVENTS)
    ]
    return write_tables(tmp_path / "data", fact_events=facts)


def test_index_build_limits_postings_per_task(spark, data_dir, tmp_path):
    summary_df = build_keyword_index(spark, data_dir, str(tmp_path))
    assert summary_df.where("term = 'the'").first()[1:] == (
        N_EVENTS,
        2 * N_EVENTS,
        0,
        N_EVENTS - 1,
    )
    row_counts = [
        pq.read_metadata(part).num_rows
        for part in tmp_path.glob("keyword_index/*.parquet")
    ]
    assert sum(row_counts) == 2 * N_EVENTS
    assert max(row_counts) <= 2 * ROWS_PER_TASK


def test_frequent_term_search_limits_rows_per_task(spark, data_dir):
    result_df = events_with_words(spark, data_dir, ["the"])
    assert_same_rows(result_df, [(0, i, 2) for i in range(N_EVENTS)])
    assert max_rows_per_task(result_df) <= 2 * ROWS_PER_TASK
