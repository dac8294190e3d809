"""Deterministic, fixed-size uniform sampling per group, based only on row contents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tocsin.operators.ranking import top_per_group
from tocsin.operators.skew import skew_aware_join
from tocsin.workspace import materialize


def sample_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    size: int,
    population_column: str,
    seed: int = 0,
) -> DataFrame:
    """Sample ``size`` rows per group without replacement; ``population_column`` is the group size.

    Each row gets an exponentially distributed sort key derived from a hash of its values, and the
    smallest keys are selected. Duplicates would share a hash, so they are counted and keyed by
    order statistics: among n draws, the gap after the i-th smallest is a new draw divided by n - i.
    """
    if size < 1:
        raise ValueError(f"A sample needs a positive size, not {size}.")
    columns = df.columns
    row_counts = materialize(df.groupBy(columns).agg(F.count("*").alias("_copies")))
    # xxhash64 skips nulls, so hash the row as a string to preserve each value's position.
    row_hash = F.xxhash64(F.struct(columns).cast("string"), "_taken", F.lit(seed))
    uniform = (F.shiftrightunsigned(row_hash, 12) + 0.5) / 2.0**52
    gap = -F.log(uniform) / (F.col("_copies") - F.col("_taken"))

    first_draws = row_counts.withColumn("_taken", F.lit(0).cast("bigint")).withColumn(
        "_time", gap
    )
    candidates = top_per_group(first_draws, group_by, ["_time", *columns], size)
    copy_index = F.expr(f"explode(sequence(0L, least(_copies, {size}) - 1))")
    sort_key = F.sum(gap).over(Window.partitionBy(columns).orderBy("_taken"))
    exploded = candidates.withColumn("_taken", copy_index).withColumn("_time", sort_key)
    sampled = top_per_group(exploded, group_by, ["_time", *columns], size)
    group_sizes = row_counts.groupBy(*group_by).agg(
        F.sum("_copies").alias(population_column)
    )
    return skew_aware_join(
        sampled, group_sizes, group_by, null_safe=True, balanced=True
    ).select(*columns, population_column)
