"""Scalability test for attribution in a city with thousands of groups. Events are synthetic."""

import math
import random
from collections import defaultdict

from tests.comparison import assert_same_rows
from tests.plan_metrics import recorded
from tocsin.learning import attribution
from tocsin.learning.attribution import AttributionModel
from tocsin.workspace import materialize

EVENT_SCHEMA = (
    "event_id bigint, group_name string, country_txt string, city string,"
    " attacktype_id bigint, targettype_id bigint, iyear int"
)


def brute_force_attribution(train_rows, event):
    event_id, _, country, city, attack, target, year = event
    local_rows = (
        [row for row in train_rows if row[2:4] == (country, city)]
        or [row for row in train_rows if row[2] == country]
        or train_rows
    )
    global_by_group = defaultdict(list)
    local_by_group = defaultdict(list)
    for rows, by_group in ((train_rows, global_by_group), (local_rows, local_by_group)):
        for row in rows:
            by_group[row[1]].append(row[4:])

    def year_bucket(year, offset):
        return year and (year + offset) // 4

    def score_group(group):
        local_features = local_by_group[group]
        global_features = global_by_group[group]
        activity = sum(
            year_bucket(y, offset) == year_bucket(year, offset)
            for *_, y in local_features
            for offset in (0, 2)
        )
        activity = activity + 0.3 * sum(
            row[:2] == (attack, target) for row in local_features
        )
        likelihoods = (
            (sum(row[feature_index] == value for row in global_features) + 0.5)
            / (len(global_features) + n * 0.5)
            for feature_index, (value, n) in enumerate(zip(event[4:], (10, 15, 25)))
            if value is not None
        )
        return math.prod(likelihoods, start=activity + 0.3 * len(local_features))

    scores = [(score_group(group), group) for group in local_by_group]
    best_score, group = max(scores)
    return event_id, group, best_score / sum(value for value, _ in scores)


def test_scores_all_groups_without_cross_joining_groups_and_events(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(1)

    def generate_features():
        years = [None, *range(2000, 2020)]
        return (
            rng.choice([None, *range(6)]),
            rng.choice([None, *range(6)]),
            rng.choice(years),
        )

    locations = [("Aland", "Alpha")] * 5 + [
        ("Aland", "Beta"),
        ("Bland", None),
        (None, None),
    ]
    unseen_locations = [("Aland", "Gamma"), ("Cland", "Alpha")]
    train_rows = [
        (i, f"Group {i % 3000}", *rng.choice(locations), *generate_features())
        for i in range(6000)
    ]
    test_rows = [
        (i, None, *rng.choice(locations + unseen_locations), *generate_features())
        for i in range(150)
    ]
    model = AttributionModel.fit(
        spark.createDataFrame(train_rows, EVENT_SCHEMA), str(tmp_path)
    )
    with recorded("numOutputRows") as row_counts:
        predictions_df = materialize(
            model.predict(spark.createDataFrame(test_rows, EVENT_SCHEMA))
        )
    expected = [brute_force_attribution(train_rows, event) for event in test_rows]
    assert_same_rows(predictions_df, expected)
    assert max(row_counts) <= 3 * len(train_rows)

    # With more group chunks than tiles, several chunks for the same location share a tile.
    monkeypatch.setattr(attribution, "_GROUPS_PER_PIECE", 10)
    assert_same_rows(
        model.predict(spark.createDataFrame(test_rows, EVENT_SCHEMA)), expected
    )
