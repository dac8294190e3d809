"""Casualty measures and mergeable aggregates shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weight of a death relative to an injury in the severity score.
DEATH_WEIGHT = 2

_CENTROID_ALIASES = {"latitude": "avg_lat", "longitude": "avg_lon"}


def severity(killed: Column, wounded: Column) -> Column:
    """Compute the weighted casualty score as a bigint; null if either count is null."""
    return killed.cast("bigint") * DEATH_WEIGHT + wounded


def total(name: str) -> Column:
    """Sum a column, keeping its name and treating nulls as 0."""
    return F.expr(f"coalesce(sum(`{name}`), 0) AS `{name}`")


def totals(*names: str) -> list[Column]:
    """Apply ``total`` to each column."""
    return [total(name) for name in names]


def centroid(weight: str = "1") -> list[Column]:
    """Compute ``avg_lat`` and ``avg_lon``, counting each row as ``weight`` events.

    Each is the arithmetic mean of the non-null values, or null if there are none.
    """
    return [
        F.expr(
            f"sum({axis} * {weight}) / sum(if({axis} IS NULL, NULL, {weight})) AS {name}"
        )
        for axis, name in _CENTROID_ALIASES.items()
    ]


def centroid_partial_aggs() -> list[Column]:
    """Return coordinate sums and counts, which unlike means can be re-aggregated."""
    return [
        F.expr(f"{agg_func}({axis}) AS {axis}_{agg_func}")
        for axis in _CENTROID_ALIASES
        for agg_func in ("sum", "count")
    ]


def centroid_from_partial_aggs() -> list[Column]:
    """Merge the output of ``centroid_partial_aggs`` into ``avg_lat`` and ``avg_lon``."""
    return [
        F.expr(f"try_divide(sum({axis}_sum), sum({axis}_count)) AS {name}")
        for axis, name in _CENTROID_ALIASES.items()
    ]
