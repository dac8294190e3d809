"""Tests that approximate reports match exact results within their documented error bounds."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, query_facts, sorted_rows
from tests.tables import write_tables
from tocsin.analytics.casualties import approx_severity_percentiles
from tocsin.analytics.diversity import approx_group_diversity
from tocsin.analytics.geography import group_median_centres
from tocsin.analytics.targets import approx_similar_groups
from tocsin.maps.points import sample_map_points
from tocsin.operators import neighbours
from tocsin.operators.medians import geometric_medians
from tocsin.operators.sampling import sample_per_group


def test_severity_percentiles(spark, any_dir):
    exact = query_facts(
        any_dir,
        """SELECT region_txt, attacktype_name, list_sort(list(2 * nkill::BIGINT + nwound))
           FROM facts
           WHERE has_location AND has_attack_type AND nkill IS NOT NULL AND nwound IS NOT NULL
           GROUP BY ALL""",
    )
    estimated = sorted_rows(approx_severity_percentiles(spark, any_dir))
    assert [row[:3] for row in estimated] == [
        (*key, len(values)) for *key, values in exact
    ]
    for row, (*_, values) in zip(estimated, exact):
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            ranks = [rank for rank, value in enumerate(values, 1) if value == estimate]
            rank_error = min(abs(rank - quantile * len(values)) for rank in ranks)
            assert rank_error <= 0.002 * len(values) + 1


def test_group_diversity(spark, any_dir):
    exact = query_facts(
        any_dir,
        """SELECT country_txt, span, (floor(iyear / years) * years)::INT, count(*),
                  count(DISTINCT primary_group_id), count(DISTINCT location_id)
           FROM facts, (VALUES ('year', 1), ('decade', 10)) spans(span, years)
           WHERE country_txt IS NOT NULL AND iyear IS NOT NULL
           GROUP BY ALL""",
    )
    estimated = sorted_rows(approx_group_diversity(spark, any_dir))
    assert [row[:4] for row in estimated] == [row[:4] for row in exact]
    for row, exact_row in zip(estimated, exact):
        assert row[4:] == pytest.approx(exact_row[4:], rel=0.05, abs=2)


def assert_high_knn_recall(results, names, vectors, k):
    similarities = vectors @ vectors.T
    np.fill_diagonal(similarities, -1)
    exact_top_k = -np.sort(-similarities, axis=1)[:, : min(k, len(names) - 1)]
    index_by_name = {name: i for i, name in enumerate(names)}
    assert len({(name, neighbour) for name, _, neighbour, _ in results}) == len(results)
    for name, _, neighbour, similarity in results:
        assert similarity == pytest.approx(
            similarities[index_by_name[name], index_by_name[neighbour]]
        )
    hits = sum(
        similarity >= exact_top_k[index_by_name[name], rank - 1] - 0.02
        for name, rank, _, similarity in results
    )
    assert hits >= 0.9 * exact_top_k.size


def test_similar_groups(spark, any_dir):
    counts = query_facts(
        any_dir,
        """SELECT group_name, targettype_name, count(*) FROM facts
           WHERE group_name <> 'Unknown' AND targettype_name IS NOT NULL GROUP BY ALL""",
    )
    counts_pdf = pd.DataFrame(counts, columns=["group", "target", "n"])
    profiles = (
        counts_pdf.pivot(index="group", columns="target", values="n")
        .astype(float)
        .fillna(0)
    )
    profiles = profiles[profiles.sum(axis=1) >= 10]
    vectors = profiles.to_numpy() / np.linalg.norm(profiles, axis=1, keepdims=True)
    assert_high_knn_recall(
        approx_similar_groups(spark, any_dir).collect(), profiles.index, vectors, 5
    )


@pytest.mark.parametrize("cell_size", [600, 100])
def test_knn_recall_with_many_duplicate_vectors(as_if_large, monkeypatch, cell_size):
    monkeypatch.setattr(neighbours, "CELL_SIZE", cell_size)
    monkeypatch.setattr(neighbours, "SEARCHES_PER_TASK", 900)
    vectors = np.random.default_rng(1).dirichlet(np.full(18, 0.2), size=6000)
    vectors[::3] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    names = [f"vector {i}" for i in range(len(vectors))]
    vectors_df = as_if_large.createDataFrame(
        pd.DataFrame({"name": names, "vector": vectors.tolist()})
    )
    result_df = neighbours.cosine_neighbours(vectors_df, 5).select(
        "name", "rank", "neighbour", "similarity"
    )
    assert_high_knn_recall(result_df.collect(), names, vectors, 5)


def test_similar_groups_with_high_cardinality_target_types(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        dim_group=[(0, "Red"), (1, "Blue")],
        dim_target_type=[(target, f"Target {target}") for target in range(1200)],
        fact_events=[(i, None, None, None, i // 2, i % 2) for i in range(2400)],
    )
    expected = [("Red", 1, "Blue", 1.0), ("Blue", 1, "Red", 1.0)]
    assert_same_rows(approx_similar_groups(spark, data_dir), expected)


def mean_distances(points, weights, centres):
    return np.abs(np.atleast_1d(centres)[:, None] - points) @ weights / weights.sum()


def assert_near_median(x, y, weights, centre, reported_distance):
    """Check the mean distance against a coarse-to-fine grid search from the best input point."""
    points = np.array(x) + 1j * np.array(y)
    weights = np.array(weights)
    best = points[mean_distances(points, weights, points).argmin()]
    offsets = np.add.outer(np.arange(-4, 5), 1j * np.arange(-4, 5)).ravel()
    for scale in 100 * 0.7 ** np.arange(60):
        best += (
            scale
            * offsets[mean_distances(points, weights, best + scale * offsets).argmin()]
        )
    assert reported_distance == pytest.approx(
        mean_distances(points, weights, centre)[0], abs=1e-9
    )
    assert reported_distance <= mean_distances(points, weights, best)[0] * 1.01 + 1e-6


def test_group_median_centres(spark, any_dir):
    exact = query_facts(
        any_dir,
        """SELECT group_name, count(*), list(latitude), list(longitude) FROM facts
           WHERE group_name <> 'Unknown' AND is_located GROUP BY ALL""",
    )
    estimated = sorted_rows(group_median_centres(spark, any_dir))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for (_, count, latitude, longitude, distance), (_, _, x, y) in zip(
        estimated, exact
    ):
        assert_near_median(x, y, [1] * count, latitude + 1j * longitude, distance)


def test_geometric_medians_converge_where_naive_iteration_stalls(as_if_large):
    rng = np.random.default_rng(1)
    dense_cluster = [(*point, 50) for point in rng.normal(30, 1e-4, size=(200, 2))]
    shapes = {
        "one point": [(1.1, 2.2, 7)],
        "nearly even pair": [(0, 0, 1000), (10, 0, 985)],
        "mean on a poor point": [(0, 0, 1), (-1, 0, 50), (50, 0, 1)],
        "one stray in a billion": [(5, 5, 10**9), (80, 170, 1)],
        "town and stray": [*dense_cluster, (-80, -170, 1)],
        "town barely outweighed": [*dense_cluster, (0, 0, 10_500)],
        "ring": [(np.cos(angle), np.sin(angle), 1) for angle in range(100)],
        "cloud": [(*point, 1) for point in rng.standard_cauchy((1500, 2))],
    }
    rows = [
        (name, float(x), float(y), w)
        for name, shape in shapes.items()
        for x, y, w in shape
    ]
    points_df = as_if_large.createDataFrame(
        rows, "shape string, x double, y double, weight bigint"
    )
    medians = geometric_medians(points_df, "shape").collect()
    assert sorted(row.shape for row in medians) == sorted(shapes)
    for row in medians:
        centre = row.centre_x + 1j * row.centre_y
        assert_near_median(*zip(*shapes[row.shape]), centre, row.mean_distance)


def test_map_point_sample_is_unbiased(spark, any_dir):
    population = query_facts(
        any_dir,
        """SELECT region_txt, event_id, latitude, longitude, nkill,
                  count(*) OVER (PARTITION BY region_txt)
           FROM facts WHERE latitude <> 0 AND longitude <> 0""",
    )
    sample = sorted_rows(sample_map_points(spark, any_dir))
    assert Counter(sample) <= Counter(population)
    for region in {row[0] for row in population}:
        sample_is_fatal, population_is_fatal = (
            [(row[4] or 0) > 0 for row in rows if row[0] == region]
            for rows in (sample, population)
        )
        assert len(sample_is_fatal) == min(200, len(population_is_fatal))
        assert np.mean(sample_is_fatal) == pytest.approx(
            np.mean(population_is_fatal), abs=0.15
        )


def test_duplicates_are_sampled_proportionally_regardless_of_partitioning(
    spark, as_if_large
):
    def draw_sample(session, num_partitions):
        df = session.range(30_000, numPartitions=num_partitions)
        df = df.selectExpr("'all' AS kind", "if(id % 3 = 0, NULL, id) AS value")
        return sample_per_group(df, ["kind"], 600, "population")

    sample_df = draw_sample(spark, 1)
    assert sample_df.where(F.isnull("value")).count() == pytest.approx(200, abs=40)
    assert_same_rows(draw_sample(as_if_large, 5), sample_df)
