"""Test that models beat their baselines on held-out rows, avoid leakage, and can be reloaded.

The incidents and articles generated by these tests are synthetic.
"""

import datetime
import json
import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tests.comparison import (
    assert_same_rows,
    query_facts,
    run_sql_on_parquet,
    sorted_rows,
)
from tests.tables import make_article, make_news_page, write_tables
from tocsin.learning.attribution import (
    HELD_OUT_DAYS,
    AttributionModel,
    attribute_unknown_perpetrators,
    get_labelled_events,
)
from tocsin.learning.fatalities import (
    impute_missing_fatalities,
    predict_fatalities,
    add_features,
)
from tocsin.learning.forecast import forecast_monthly_events
from tocsin.learning.group_families import cluster_groups_by_targets
from tocsin.learning.linkage import resolve_events_across_feeds
from tocsin.learning.topics import description_topics
from tocsin.learning.weapons import WeaponModel, classify_weapon_from_description
from tocsin.schemas import INCIDENTS_RAW, SECONDARY_RAW
from tocsin.sources.tables import read_table
from tocsin.sources.warehouse import open_star
from tocsin.sql_definitions import load_sql_definition

MODELS = [
    attribute_unknown_perpetrators,
    classify_weapon_from_description,
    impute_missing_fatalities,
    forecast_monthly_events,
    cluster_groups_by_targets,
    description_topics,
    resolve_events_across_feeds,
]


def read_quality_report(folder: Path) -> dict:
    (report_path,) = folder.glob("*/quality/*.json")
    return json.loads(report_path.read_text())


def held_out(predictions):
    return predictions.where("subset = 'test'").collect()


@pytest.mark.parametrize("job", MODELS)
def test_models_handle_edge_cases_and_empty_tables(
    spark, as_if_large, awkward_dir, empty_dir, job
):
    edge_case_df = job(as_if_large, awkward_dir)
    empty_df = job(spark, empty_dir)
    assert edge_case_df.dtypes == empty_df.dtypes
    assert edge_case_df.collect()
    assert not empty_df.collect()


def test_attribution_beats_per_country_majority_baseline(spark, sample_dir, tmp_path):
    predictions = attribute_unknown_perpetrators(spark, sample_dir, str(tmp_path))
    expected = query_facts(
        sample_dir,
        f"""SELECT event_id, if(group_name <> 'Unknown', 'test', 'unknown') AS subset,
                   nullif(group_name, 'Unknown')
            FROM facts WHERE event_id IS NOT NULL
            QUALIFY count(*) OVER (PARTITION BY event_id) = 1
                AND (subset = 'unknown' OR iday IN {HELD_OUT_DAYS})""",
    )
    assert_same_rows(predictions.select("event_id", "subset", "actual_group"), expected)
    assert all(
        row.predicted_group and 0 <= row.confidence <= 1
        for row in predictions.collect()
    )
    metrics = read_quality_report(tmp_path)
    accuracy = np.mean(
        [row.actual_group == row.predicted_group for row in held_out(predictions)]
    )
    assert metrics["accuracy"] == pytest.approx(accuracy)
    assert accuracy >= metrics["baseline_accuracy"] + 0.15

    loaded_model = AttributionModel.load(spark, str(tmp_path / "attribution" / "model"))
    rescored_df = loaded_model.predict(
        get_labelled_events(open_star(spark, sample_dir))
    )
    assert_same_rows(
        rescored_df.join(predictions, "event_id", "left_semi"),
        predictions.select(rescored_df.columns),
    )


def test_weapon_classifier_beats_baseline(spark, sample_dir, tmp_path):
    predictions = classify_weapon_from_description(spark, sample_dir, str(tmp_path))
    metrics = read_quality_report(tmp_path)
    accuracy = np.mean(
        [row.actual_weapon == row.predicted_weapon for row in held_out(predictions)]
    )
    assert metrics["accuracy"] == pytest.approx(accuracy)
    assert accuracy >= metrics["baseline_accuracy"] + 0.3

    loaded_model = WeaponModel.load(
        spark, str(tmp_path / "weapon_classifier" / "model")
    )
    records = read_table(spark, sample_dir, SECONDARY_RAW).join(
        predictions, "src_order", "left_semi"
    )
    uppercase_df = loaded_model.predict(
        records.selectExpr("src_order", "upper(description) AS description")
    )
    compare_cols = ["src_order", "predicted_weapon"]
    assert_same_rows(
        uppercase_df.select(compare_cols), predictions.select(compare_cols)
    )


def test_fatality_imputation_beats_constant_baseline(spark, sample_dir, tmp_path):
    predictions = impute_missing_fatalities(spark, sample_dir, str(tmp_path))
    assert all(0 <= row.predicted_nkill < math.inf for row in predictions.collect())
    actual, predicted = np.log1p([row[2:] for row in held_out(predictions)]).T
    log_rmse = np.sqrt(np.mean((actual - predicted) ** 2))
    assert read_quality_report(tmp_path)["log_rmse"] == pytest.approx(log_rmse)
    assert log_rmse <= 0.75 * actual.std()

    loaded_model = PipelineModel.load(str(tmp_path / "fatality_model" / "model"))
    records = read_table(spark, sample_dir, INCIDENTS_RAW).join(
        predictions, "src_order", "left_semi"
    )
    compare_cols = ["src_order", "predicted_nkill"]
    rescored_df = predict_fatalities(loaded_model, add_features(records))
    assert_same_rows(rescored_df.select(compare_cols), predictions.select(compare_cols))


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir, tmp_path):
    rows = forecast_monthly_events(spark, sample_dir, str(tmp_path)).collect()
    counts = Counter(
        query_facts(sample_dir, "SELECT region_txt, iyear, imonth FROM facts")
    )
    assert set(Counter(row.region_txt for row in rows).values()) == {12}
    assert all(row.actual_events == counts[row[:3]] for row in rows)
    baseline_error = sum(
        abs(actual - counts[region, year - 1, month])
        for region, year, month, actual, _ in rows
    )
    assert read_quality_report(tmp_path)["baseline_absolute_error"] == baseline_error
    assert (
        sum(abs(row.forecast_events - row.actual_events) for row in rows)
        <= baseline_error
    )


def write_tables_with_test_labels(folder: Path, label: int) -> str:
    """Write tables in which only the target values of held-out rows depend on `label`."""

    def get_label(row_id):
        return label if row_id % 5 == 0 else row_id % 2 + 1

    row_ids = range(1, 31)
    return write_tables(
        folder / str(label),
        secondary_raw=[
            {
                "src_order": i,
                "weapon": f"kind {get_label(i)}",
                "description": f"word{i % 2}",
            }
            for i in row_ids
        ],
        incidents_raw=[
            {"src_order": i, "nkill": str(get_label(i)), "nwound": str(i % 2)}
            for i in row_ids
        ],
        dim_date=[(i, 2021 if i % 5 == 0 else 2020, i % 12 + 1, i) for i in row_ids],
        dim_location=[(0, "North", "Aland", "Alpha"), (1, "South", "Bland", "Beta")],
        dim_group=[(1, "Red"), (2, "Blue"), (3, "Green")],
        fact_events=[
            *((i, i, i % 2, None, None, get_label(i)) for i in row_ids),
            *[(None, 5, 0)] * label,
        ],
    )


@pytest.mark.parametrize("job", MODELS[:4])
def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path, job):
    first_df, second_df = (
        job(spark, write_tables_with_test_labels(tmp_path, label)) for label in (1, 3)
    )
    non_label_cols = [
        name for name in first_df.columns if not name.startswith("actual_")
    ]
    assert sorted_rows(first_df) != sorted_rows(second_df)
    assert_same_rows(first_df.select(non_label_cols), second_df.select(non_label_cols))


@pytest.mark.parametrize(
    ("position", "group", "weapon", "deaths"),
    [(5, None, None, 0.0), (1, "Red", "Blade", 3.0)],
)
def test_models_handle_zero_or_one_training_row(
    spark, tmp_path, position, group, weapon, deaths
):
    data_dir = write_tables(
        tmp_path,
        secondary_raw=[
            {"src_order": position, "weapon": "Blade", "description": "cut"},
            {"src_order": 7, "description": "?"},
        ],
        incidents_raw=[{"src_order": position, "nkill": "3"}, {"src_order": 7}],
        dim_date=[(1, 2020, 1, position)],
        dim_group=[(1, "Red")],
        fact_events=[(1, 1, None, None, None, 1), (7,)],
    )
    for job, expected in zip(MODELS, (group, weapon, deaths)):
        (unlabelled_row,) = job(spark, data_dir).where("subset = 'unknown'").collect()
        assert unlabelled_row[:4] == (7, "unknown", None, pytest.approx(expected))


def test_group_clustering_has_low_within_cluster_variance(spark, sample_dir, tmp_path):
    counts = defaultdict(Counter)
    for group, target in query_facts(
        sample_dir,
        """SELECT group_name, targettype_name FROM facts
           WHERE group_name <> 'Unknown' AND targettype_name IS NOT NULL""",
    ):
        counts[group][target] += 1
    rows = cluster_groups_by_targets(
        spark, sample_dir, output_dir=str(tmp_path)
    ).collect()
    totals = {
        group: targets.total()
        for group, targets in counts.items()
        if targets.total() >= 10
    }
    assert {row.group_name: row.n_events for row in rows} == totals

    targets = sorted(set().union(*counts.values()))
    shares = np.array(
        [[counts[row.group_name][t] / row.n_events for t in targets] for row in rows]
    )
    clusters = np.array([row.cluster_id for row in rows])
    centroids = np.array(
        [shares[clusters == cluster].mean(axis=0) for cluster in clusters]
    )
    assert set(clusters) <= set(range(8))
    assert [row.distance for row in rows] == pytest.approx(
        np.linalg.norm(shares - centroids, axis=1)
    )
    assert ((shares - centroids) ** 2).sum() <= 0.6 * (
        (shares - shares.mean(axis=0)) ** 2
    ).sum()
    assert spark.read.parquet(str(tmp_path / "cluster_profiles")).count() == len(
        set(clusters)
    )


def test_topic_model_recovers_synthetic_topics(spark, tmp_path):
    rng = random.Random(1)
    topics = [
        ["blaze", "smoke", "ashes", "torch"],
        ["ransom", "hostage", "van", "captive"],
    ]
    topic_events = [
        {
            "event_id": i,
            "description": f"The {' and the '.join(rng.sample(topics[i % 2], 3))} {i}",
        }
        for i in range(100)
    ]
    outliers = [
        {"event_id": 100, "description": "It was unheard of."},
        {"event_id": 101},
    ]
    data_dir = write_tables(tmp_path, fact_events=topic_events + outliers)
    *tagged, untagged = sorted(
        description_topics(spark, data_dir, n_topics=2).collect()
    )
    assert untagged == (100, None, None)
    assert [set(row.topic_terms) for row in tagged] == [
        set(topics[i % 2]) for i in range(100)
    ]


def test_linkage_matches_synthetic_duplicates_across_feeds(spark, tmp_path):
    rng = random.Random(1)

    def make_incident():
        day = datetime.date(2020, 1, 1) + datetime.timedelta(rng.randrange(365))
        details = [
            f"Group {rng.randrange(30)}",
            str(rng.randrange(9)),
            str(rng.randrange(9)),
        ]
        return day, f"Port {rng.randrange(150)}", *details

    incidents = [make_incident() for _ in range(900)]
    main = [
        {"src_order": order, "eventid": order % 900, "city": city, "gname": group}
        | {"nkill": killed, "nwound": wounded}
        | dict(zip(("iyear", "imonth", "iday"), map(str, day.timetuple())))
        for order, (day, city, group, killed, wounded) in enumerate(
            incidents + incidents[:20]
        )
    ]
    unrelated = [make_incident() for _ in range(300)]
    secondary = [
        (order, f"{day:%d-%b-%y}", city.upper(), None, group, None, wounded, killed)
        for order, (day, city, group, killed, wounded) in enumerate(
            incidents[:300] + unrelated * 2
        )
    ]
    articles = [
        make_article(
            str(i), str(day + datetime.timedelta(i % 3)), title=f"Alarm in {city}!"
        )
        for i, (day, city, *_) in enumerate(incidents[:300])
    ]
    data_dir = write_tables(
        tmp_path,
        incidents_raw=main,
        secondary_raw=secondary,
        news_pages=[make_news_page(1, *articles)],
    )
    rows = resolve_events_across_feeds(spark, data_dir).collect()
    master_ids = {(row.feed, row.record_id): row.master_id for row in rows}
    assert len(master_ids) == len(rows) == len(main) + len(secondary) + len(articles)
    assert all(master_ids["main", i] == master_ids["main", 900 + i] for i in range(20))
    assert all(
        master_ids["secondary", i] == master_ids["secondary", 300 + i]
        for i in range(300, 600)
    )
    for feed in ("secondary", "news"):
        assert (
            np.mean([master_ids[feed, i] == master_ids["main", i] for i in range(300)])
            >= 0.9
        )
    assert (
        np.mean(
            [master_ids["secondary", i].startswith("main:") for i in range(300, 600)]
        )
        <= 0.05
    )


def test_linkage_keeps_every_record(spark, sample_dir):
    resolved_df = resolve_events_across_feeds(spark, sample_dir)
    expected_sql = f"""SELECT 'main' AS feed, src_order AS record_id FROM incidents_raw
        UNION ALL SELECT 'secondary', src_order FROM ({load_sql_definition("conform_secondary")})
        UNION ALL SELECT 'news', event_id FROM ({load_sql_definition("first_articles")})"""
    assert_same_rows(
        resolved_df.select("feed", "record_id"),
        run_sql_on_parquet(expected_sql, sample_dir),
    )
    assert resolved_df.where("master_id IS NULL").isEmpty()
    assert not resolved_df.where("confidence >= 0.5").isEmpty()


def test_attribution_supports_100_groups_in_one_city(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        dim_date=[(day, 2020, 1, day) for day in range(1, 11)],
        dim_location=[(1, "North", "Aland", "Alpha")],
        dim_group=[(group, f"Group {group}") for group in range(100)],
        fact_events=[
            (i, i // 100 + 1, 1, i % 10, i // 10 % 10, i % 100) for i in range(1000)
        ],
    )
    rows = held_out(attribute_unknown_perpetrators(spark, data_dir))
    assert [row.predicted_group for row in rows] == [row.actual_group for row in rows]
    assert len(rows) == 200


def test_weapon_classifier_supports_600_classes(spark, tmp_path):
    records = [
        {
            "src_order": i,
            "weapon": f"kind {i // 5}",
            "description": f"hit with tool{i // 5}",
        }
        for i in range(3000)
    ]
    data_dir = write_tables(tmp_path, secondary_raw=records)
    rows = held_out(classify_weapon_from_description(spark, data_dir))
    assert [row.predicted_weapon for row in rows] == [row.actual_weapon for row in rows]
    assert len(rows) == 600


def test_topic_model_detects_rare_topic(spark, tmp_path):
    texts = ["blaze smoke", "hostage ransom"] * 5000 + ["poisoned well"] * 10
    data_dir = write_tables(
        tmp_path, fact_events=[{"description": text} for text in texts]
    )
    rows = description_topics(spark, data_dir, n_topics=3).collect()
    assert Counter(" ".join(row.topic_terms) for row in rows) == Counter(texts)


def test_linkage_does_not_match_same_city_name_in_different_countries(spark, tmp_path):
    main = [
        {
            "src_order": i,
            "eventid": i,
            "city": f"Port {i}",
            "country_txt": "Aland" if i else None,
        }
        | {"iyear": "2020", "imonth": "3", "iday": "9"}
        for i in range(30)
    ]
    countries = ["Bland", "Bland", None, "Unknown", *[" ALAND"] * 26]
    secondary = [
        (i, "9-Mar-20", f"Port {i}", country) for i, country in enumerate(countries)
    ]
    data_dir = write_tables(tmp_path, incidents_raw=main, secondary_raw=secondary)
    resolved_df = resolve_events_across_feeds(spark, data_dir)
    assert_same_rows(
        resolved_df.where("master_id NOT LIKE 'main:%'").select("record_id"), [(1,)]
    )
