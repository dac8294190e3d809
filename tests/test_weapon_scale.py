"""Test weapon prediction at scale on synthetic records where common terms occur in every class."""

import pytest

from tests.comparison import assert_same_rows
from tests.plan_metrics import max_rows_per_task, recorded
from tocsin.learning import weapons
from tocsin.workspace import materialize

N_RECORDS = 2000
N_WEAPONS = 50
EXPECTED = [(i, f"kind {i % N_WEAPONS}") for i in range(N_RECORDS)]


@pytest.fixture(scope="module")
def records(as_if_large):
    return as_if_large.range(N_RECORDS).selectExpr(
        "id AS src_order",
        f"concat('kind ', id % {N_WEAPONS}) AS actual_weapon",
        f"concat('hit with tool', id % {N_WEAPONS}) AS description",
    )


@pytest.fixture(scope="module")
def model(records, tmp_path_factory):
    return weapons.WeaponModel.fit(records, str(tmp_path_factory.mktemp("model")))


def test_scores_are_summed_in_bounded_tasks_and_never_shuffled(
    model, records, monkeypatch
):
    monkeypatch.setattr(weapons, "SCORES_PER_TASK", 100 * N_WEAPONS)
    with recorded("shuffleRecordsWritten") as shuffle_record_counts:
        predictions_df = model.predict(records)
        assert_same_rows(materialize(predictions_df), EXPECTED)
    assert max_rows_per_task(predictions_df) <= 200
    assert max(shuffle_record_counts) <= 3 * N_RECORDS


@pytest.mark.parametrize("n_weights", [0, 2 * N_WEAPONS])
def test_terms_beyond_broadcast_limit_are_still_scored(
    model, records, monkeypatch, n_weights
):
    monkeypatch.setattr(weapons, "BROADCAST_WEIGHTS", n_weights)
    assert_same_rows(model.predict(records), EXPECTED)
