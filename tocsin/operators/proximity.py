"""Exact geospatial radius searches that stay efficient in dense regions.

Points are indexed in a hierarchical grid of cubes. A sparse cell stores its individual points. A
dense cell stores the bounding boxes of its sub-cells, which form the next level. A query accepts or
prunes boxes that are entirely inside or outside its radius and descends only into the rest, so it
is compared with a bounded number of entries in every cell that it visits.
"""

import operator
from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tocsin.functions.geo import chord_to_arc_km, to_cartesian, arc_to_chord_km
from tocsin.operators.skew import skew_aware_join
from tocsin.schemas import COORDINATE_COLUMNS
from tocsin.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

CELL_CAPACITY = 256
_SPATIAL_AXES = ("x", "y", "z")
# Each level splits a cell into this many parts along every axis.
_SPLIT_FACTOR = 4
# Cells at the deepest level are millimetres wide, so they hold few distinct points.
_MAX_LEVEL = 12
# Distance comparison precision in kilometres; smaller differences are floating-point noise.
_PRECISION = 1e-8


def count_recent_within(
    locations: DataFrame, radius_km: float, days: int, name: str
) -> DataFrame:
    """Add column ``name``: the sum of ``n_events`` within the radius, 1 to ``days`` days earlier.

    ``locations`` must have ``latitude``, ``longitude``, ``event_date`` and ``n_events``. The result
    drops the coordinates, so the remaining columns must uniquely identify a row.
    """
    key_columns = [
        column for column in locations.columns if column not in COORDINATE_COLUMNS
    ]
    chord_radius = arc_to_chord_km(radius_km)
    queries = materialize(locations).withColumns(
        {**to_cartesian(), "t": F.unix_date("event_date")}
    )
    queries = queries.drop(*COORDINATE_COLUMNS)
    cell_sizes = {
        **dict.fromkeys(_SPATIAL_AXES, _SPLIT_FACTOR * chord_radius),
        "t": 2.0 * days,
    }
    bounds = {**_bounding_box(chord_radius), "t": (F.col("t") - days, F.col("t") - 1)}
    points = queries.groupBy(*cell_sizes).agg(F.sum("n_events").alias("payload"))

    overlaps = (_min_box_distance() <= chord_radius) & F.expr(
        f"t_low < t AND t_high >= t - {days}"
    )
    is_contained = (_max_box_distance() <= chord_radius) & F.expr(
        f"t_high < t AND t_low >= t - {days}"
    )
    counts = [queries.select(*key_columns, F.lit(0).alias(name))]
    probes = _explode_probe_cells(queries, bounds, cell_sizes)
    for entries, is_last in _iter_grid_levels(points, cell_sizes, F.sum("payload")):
        matches = (
            skew_aware_join(
                probes, entries, "cell", "inner", fan_out=2 ** len(cell_sizes)
            )
            .where(overlaps)
            .groupBy(
                *queries.columns, F.when(~is_contained, F.col("child")).alias("cell")
            )
            .agg(F.sum("payload").alias(name))
        )
        matches, has_pending = (
            (matches, False) if is_last else _materialize_level(matches)
        )
        counts.append(matches.where("cell IS NULL").select(*key_columns, name))
        if not has_pending:
            break
        probes = matches.where("cell IS NOT NULL").drop(name)
    return (
        reduce(DataFrame.union, counts)
        .groupBy(key_columns)
        .agg(F.sum(name).alias(name))
    )


def join_nearest_within(
    queries: DataFrame, candidates: DataFrame, radius_km: float
) -> DataFrame:
    """Left join each query to its nearest candidate within the radius, adding ``distance_km``.

    Both inputs must have ``latitude`` and ``longitude``, which the result drops. The other query
    columns must uniquely identify a query; the other candidate columns break ties, in column order.
    """
    key_columns = [
        column for column in queries.columns if column not in COORDINATE_COLUMNS
    ]
    candidate_columns = [
        column for column in candidates.columns if column not in COORDINATE_COLUMNS
    ]
    chord_radius = arc_to_chord_km(radius_km)
    queries = queries.withColumns(to_cartesian()).drop(*COORDINATE_COLUMNS)
    cell_sizes = dict.fromkeys(_SPATIAL_AXES, 2 * chord_radius)
    points = (
        candidates.withColumns(to_cartesian())
        .groupBy(*_SPATIAL_AXES)
        .agg(F.min(F.struct(*candidate_columns)).alias("payload"))
    )

    # A box's farthest corner bounds the distance to its points; for a single point this is exact.
    chord = F.rint(_max_box_distance() / _PRECISION) * _PRECISION
    neighbor = F.struct(chord.alias("chord"), "payload", F.col("gap").alias("exact"))
    best_upper_bound = F.min("offer.chord").over(Window.partitionBy(key_columns))
    level_results = []
    probes = _explode_probe_cells(queries, _bounding_box(chord_radius), cell_sizes)
    for entries, is_last in _iter_grid_levels(points, cell_sizes, F.min("payload")):
        matches = (
            skew_aware_join(
                probes, entries, "cell", "inner", fan_out=2 ** len(cell_sizes)
            )
            .withColumn("gap", _min_box_distance())
            .where(F.col("gap") <= chord_radius)
            .groupBy(*queries.columns, F.col("child").alias("cell"))
            .agg(F.min(neighbor).alias("offer"), F.min("gap").alias("gap"))
        )
        matches, has_pending = (
            (matches, False) if is_last else _materialize_level(matches)
        )
        level_results.append(
            matches.where("cell IS NULL").select(*key_columns, "offer")
        )
        if not has_pending:
            break
        probes = (
            matches.withColumn("limit", best_upper_bound + _PRECISION)
            .where("cell IS NOT NULL AND gap <= limit")
            .select(*queries.columns, "cell")
        )
    return (
        reduce(DataFrame.union, level_results)
        .unionByName(queries.select(key_columns), allowMissingColumns=True)
        .groupBy(key_columns)
        .agg(F.min("offer").alias("offer"))
        .select(
            *key_columns,
            "offer.payload.*",
            chord_to_arc_km(F.col("offer.exact")).alias("distance_km"),
        )
    )


def _materialize_level(matches: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize one level's matches and report whether any boxes still need expanding."""
    materialized, metrics = materialize_with_metrics(matches, n_boxes=F.count("cell"))
    return materialized, metrics["n_boxes"] > 0


def _iter_grid_levels(
    points: DataFrame, cell_sizes: Mapping[str, float], payload_agg: Column
) -> Iterator[tuple[DataFrame, bool]]:
    """Lazily build the grid, yielding ``(entries, is_last)`` for each level.

    An entry has a ``cell``, a lower and an upper bound per axis and a ``payload``. ``child`` is the
    next-level cell that a bounding box represents, or null for a single point.
    """
    bound_aggs = {"low": F.min, "high": F.max}
    box_bounds = [
        agg(axis).alias(f"{axis}_{bound}")
        for axis in cell_sizes
        for bound, agg in bound_aggs.items()
    ]
    point_bounds = [
        f"{axis} AS {axis}_{bound}" for axis in cell_sizes for bound in bound_aggs
    ]

    def to_point_entries(df: DataFrame) -> DataFrame:
        return df.selectExpr("cell", "bigint(NULL) AS child", *point_bounds, "payload")

    pending = materialize(points.withColumn("cell", _cell_id(cell_sizes, 0)))
    for level in range(1, _MAX_LEVEL + 1):
        dense_cells, n_dense_cells = materialize_with_count(
            pending.groupBy("cell").count().where(F.col("count") > CELL_CAPACITY)
        )
        if not n_dense_cells:
            break
        sparse_points = skew_aware_join(pending, dense_cells, "cell", "left_anti")
        dense_points = materialize(
            skew_aware_join(pending, dense_cells, "cell", "left_semi").withColumn(
                "child", _cell_id(cell_sizes, level)
            )
        )
        boxes = dense_points.groupBy("cell", "child").agg(
            *box_bounds, payload_agg.alias("payload")
        )
        yield boxes.unionByName(to_point_entries(sparse_points)), False
        pending = dense_points.drop("cell").withColumnRenamed("child", "cell")
    yield to_point_entries(pending), True


def _cell_id(cell_sizes: Mapping[str, float], level: int) -> Column:
    """Return a point's hashed cell id. A hash collision only costs an extra distance check."""
    indices = [
        F.floor(F.col(axis) / (size / _SPLIT_FACTOR**level))
        for axis, size in cell_sizes.items()
    ]
    return F.xxhash64(*indices)


def _bounding_box(reach: float) -> dict[str, tuple[Column, Column]]:
    return {axis: (F.col(axis) - reach, F.col(axis) + reach) for axis in _SPATIAL_AXES}


def _explode_probe_cells(
    queries: DataFrame,
    bounds: Mapping[str, tuple[Column, Column]],
    cell_sizes: Mapping[str, float],
) -> DataFrame:
    """Explode each query into one row per overlapping top-level cell (at most two per axis)."""
    probes = queries
    for axis, size in cell_sizes.items():
        low, high = (F.floor(bound / size) for bound in bounds[axis])
        probes = probes.withColumn(f"{axis}_step", F.explode(F.sequence(low, high)))
    cell = F.xxhash64(*(f"{axis}_step" for axis in cell_sizes))
    return probes.select(*queries.columns, cell.alias("cell"))


def _min_box_distance() -> Column:
    return _euclidean_norm(
        f"greatest({axis}_low - {axis}, {axis} - {axis}_high, 0d)"
        for axis in _SPATIAL_AXES
    )


def _max_box_distance() -> Column:
    return _euclidean_norm(
        f"greatest({axis} - {axis}_low, {axis}_high - {axis})" for axis in _SPATIAL_AXES
    )


def _euclidean_norm(offsets: Iterator[str]) -> Column:
    return F.sqrt(
        reduce(operator.add, (F.expr(f"{offset} * {offset}") for offset in offsets))
    )
