"""Geometric medians for groups of any size, with a guaranteed error bound.

Each group's points are aggregated into a bounded number of polar grid cells around its current
centre, and a single task solves the reduced problem. Replacing points with their centroid cannot
increase the mean distance, so that solution also gives a lower bound on the true optimum. A group
converges when the exact mean distance at its centre is close enough to that bound. The remaining
groups iterate from the updated centre, where the grid is finest.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.measures import total
from tocsin.operators.kernels import weighted_geometric_medians
from tocsin.operators.skew import HotKeys, skew_aware_join
from tocsin.workspace import materialize, materialize_with_metrics

# Innermost ring radius and absolute error tolerance. Smaller distances are treated as zero.
RESOLUTION = 2e-7
_MAX_ITERATIONS = 30


def geometric_medians(
    points: DataFrame, key: str, tolerance: float = 0.009
) -> DataFrame:
    """Return ``centre_x``, ``centre_y``, total ``weight`` and ``mean_distance`` for each ``key``.

    ``points`` must have a non-null ``key``, ``x``, ``y`` and an integer ``weight``. Each mean
    distance is within the relative ``tolerance`` of the optimum, plus ``RESOLUTION``.
    """
    points = materialize(points)
    hot_keys = HotKeys(points, [key])
    centroid_aggs = [_weighted_mean(axis).alias(f"centre_{axis}") for axis in "xy"]
    centres = materialize(points.groupBy(key).agg(*centroid_aggs))
    has_converged = (
        F.col("mean_distance") <= F.col("lower_bound") * (1 + tolerance) + RESOLUTION
    )
    converged_dfs = []
    for _ in range(_MAX_ITERATIONS):
        binned = _merge_into_cells(
            skew_aware_join(points, centres, key, "inner", hot=hot_keys), key, tolerance
        )
        estimates, metrics = materialize_with_metrics(
            _solve_medians(binned, tolerance / 10), n_open=F.count_if(~has_converged)
        )
        converged_dfs.append(
            estimates.where(has_converged).drop("next_x", "next_y", "lower_bound")
        )
        if not metrics["n_open"]:
            return reduce(DataFrame.union, converged_dfs)
        centres = estimates.where(~has_converged).selectExpr(
            key, "next_x AS centre_x", "next_y AS centre_y"
        )
    raise RuntimeError(
        f"{metrics['n_open']} medians did not reach the tolerance {tolerance}."
    )


def _weighted_mean(col_name: str) -> Column:
    return F.expr(f"sum({col_name} * weight) / sum(weight)")


def _merge_into_cells(points: DataFrame, key: str, tolerance: float) -> DataFrame:
    # A sector of this angle shortens distances from the centre by an eighth of the tolerance.
    cell_width = math.sqrt(tolerance)
    dx = F.col("x") - F.col("centre_x")
    dy = F.col("y") - F.col("centre_y")
    ring = F.floor(F.log(F.greatest("distance", F.lit(RESOLUTION))) / cell_width)
    sector = F.floor(F.atan2(dy, dx) / cell_width)
    return (
        points.withColumn("distance", F.hypot(dx, dy))
        .groupBy(key, "centre_x", "centre_y", ring, sector)
        .agg(
            total("weight"),
            *(_weighted_mean(name).alias(name) for name in ("x", "y", "distance")),
        )
        .groupBy(key, "centre_x", "centre_y")
        .agg(
            total("weight"),
            _weighted_mean("distance").alias("mean_distance"),
            F.expr("flatten(collect_list(array(x, y, double(weight)))) AS cells"),
        )
    )


def _solve_medians(groups: DataFrame, tolerance: float) -> DataFrame:
    def solve_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cells = batch.pop("cells")
            x, y, weights = np.concatenate(cells.to_numpy()).reshape(-1, 3).T
            initial_centres = (batch["centre_x"] + 1j * batch["centre_y"]).to_numpy()
            sizes = cells.map(len).to_numpy() // 3
            centres, lower_bounds = weighted_geometric_medians(
                x + 1j * y, weights, sizes, initial_centres, tolerance
            )
            yield batch.assign(
                next_x=centres.real, next_y=centres.imag, lower_bound=lower_bounds
            )

    result_cols = {name: F.lit(0.0) for name in ("next_x", "next_y", "lower_bound")}
    return groups.mapInPandas(
        solve_batches, groups.drop("cells").withColumns(result_cols).schema
    )
