"""Test radius searches against brute-force pairwise distances."""

import datetime

import numpy as np
import pandas as pd
import pytest

from tests.comparison import assert_same_rows
from tocsin.operators import proximity

# A typical location and two edge cases: the antimeridian and the North Pole.
CENTRES = [(36.2, 40.1), (-17.0, 180.0), (89.99, 0.0)]


@pytest.fixture(params=[12, 10_000], ids=["crowded", "sparse"])
def session(request, monkeypatch, spark, as_if_large):
    """Run with a low cell capacity that forces multi-level searches, and one no cell exceeds."""
    monkeypatch.setattr(proximity, "CELL_CAPACITY", request.param)
    return spark if request.param == 12 else as_if_large


def generate_random_points(seed, count, spread):
    rng = np.random.default_rng(seed)
    offsets = rng.normal(size=(count, 2)) * rng.choice(
        [0, spread / 20, spread], size=(count, 1)
    )
    latitude, longitude = (np.array(CENTRES)[rng.integers(3, size=count)] + offsets).T
    return pd.DataFrame(
        {
            "latitude": np.minimum(latitude, 90),
            "longitude": (longitude + 180) % 360 - 180,
        }
    )


def haversine_distances_km(left, right):
    (lat1, lon1), (lat2, lon2) = (
        np.radians(points[["latitude", "longitude"]].to_numpy()).T
        for points in (left, right)
    )
    lat1, lon1 = lat1[:, None], lon1[:, None]
    lon_term = np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * np.arcsin(np.sqrt(np.sin((lat2 - lat1) / 2) ** 2 + lon_term))


def test_count_recent_within_matches_brute_force(session):
    points = generate_random_points(1, 900, 0.05)
    days = np.arange(900) * 7 % 41 - 20
    points = points.assign(
        place=range(900),
        event_date=[
            datetime.date(1970, 1, 1) + datetime.timedelta(int(day)) for day in days
        ],
        n_events=np.arange(900) % 5 + 1,
    )
    lag = days[:, None] - days
    expected = (
        (haversine_distances_km(points, points) <= 5) & (lag >= 1) & (lag <= 14)
    ) @ points["n_events"]
    result_df = proximity.count_recent_within(
        session.createDataFrame(points), 5, 14, "n_prior"
    )
    assert_same_rows(result_df.select("place", "n_prior"), list(enumerate(expected)))


def test_join_nearest_within_matches_brute_force(session):
    queries = generate_random_points(2, 200, 0.8).assign(query=range(200))
    candidates = generate_random_points(3, 600, 0.2).assign(candidate=range(600))
    distances = haversine_distances_km(queries, candidates)
    expected = [
        (
            (query, int(row.round(8).argmin()), row.min())
            if row.min() <= 50
            else (query, None, None)
        )
        for query, row in enumerate(distances)
    ]
    result_df = proximity.join_nearest_within(
        *map(session.createDataFrame, (queries, candidates)), 50
    )
    assert any(candidate is None for _, candidate, _ in expected)
    assert_same_rows(result_df, expected)


def test_join_nearest_within_breaks_ties_by_id(spark):
    coords_ddl = "latitude double, longitude double"
    queries = spark.createDataFrame(
        [(1, 10.0, 20.0), (2, 10.0, 70.0)], f"query int, {coords_ddl}"
    )
    candidates = spark.createDataFrame(
        [(1, 10.0, 19.75), (2, 10.0, 20.25), (3, 10.0, 70.25), (4, 10.0, 69.75)],
        f"candidate int, {coords_ddl}",
    )
    result_df = proximity.join_nearest_within(queries, candidates, 50)
    assert_same_rows(result_df.select("query", "candidate"), [(1, 1), (2, 3)])
