"""Consecutive row numbering without shuffling all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tocsin.functions.literals import nested_literal
from tocsin.operators.skew import skew_aware_join
from tocsin.workspace import run_concurrently, materialize, materialize_with_metrics

# monotonically_increasing_id stores the row index in this many low bits, and the partition id above.
_ROW_BITS = 33


def add_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number as ``output_col``, ordered by ``order_by``.

    The rows are range-partitioned, sorted and materialized once, which fixes each row's position in
    its partition. The row number is that position plus the sizes of all preceding partitions.
    """
    indexed, metrics = materialize_with_metrics(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_place", F.monotonically_increasing_id()),
        last_place=F.max("_place"),
    )
    if metrics["last_place"] is None:
        return indexed.withColumnRenamed("_place", output_col).limit(0)
    partition_id = F.shiftright("_place", _ROW_BITS).cast("int")
    max_partition_id = metrics["last_place"] >> _ROW_BITS
    partition_sizes = (
        dict(indexed.groupBy(partition_id).count().collect())
        if max_partition_id
        else {}
    )
    offsets = accumulate(
        (partition_sizes.get(index, 0) for index in range(max_partition_id)), initial=1
    )
    row_number = nested_literal(list(offsets), "array<bigint>")[partition_id] + F.col(
        "_place"
    ) % (1 << _ROW_BITS)
    return indexed.withColumn(output_col, row_number).drop("_place")


def add_row_number_in_scan_order(
    df: DataFrame, split_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number as ``output_col``, ordered by input split and then by read order.

    ``split_cols`` must identify and order blocks of rows that a single task reads contiguously.
    Only a summary table with one row per split is sorted.
    """
    indexed = materialize(df.withColumn("_place", F.monotonically_increasing_id()))
    split_stats = indexed.groupBy(*split_cols).agg(
        F.count("*").alias("size"), F.max("_place").alias("last")
    )
    offset = F.sum("size").over(Window.orderBy(*split_cols)) - F.col("last")
    offsets = materialize(split_stats.select(*split_cols, offset.alias("_shift")))
    numbered = skew_aware_join(indexed, offsets, split_cols, balanced=True)
    return numbered.withColumn(output_col, F.col("_place") + F.col("_shift")).drop(
        "_place", "_shift"
    )


def add_row_number_after_max(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    existing: DataFrame,
) -> DataFrame:
    """Apply ``add_row_number``, starting after the maximum ``output_col`` in ``existing``, if any."""
    numbered, max_existing = run_concurrently(
        df.sparkSession,
        lambda: add_row_number(df, order_by, output_col),
        lambda: existing.agg(F.max(output_col)).first()[0],
    )
    return numbered.withColumn(output_col, F.col(output_col) + (max_existing or 0))


def add_row_number_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number as ``output_col``, ordered by ``order_by`` within groups of any size."""
    numbered = add_row_number(df, [*group_cols, *order_by], output_col)
    if not group_cols:
        return numbered
    group_starts = numbered.groupBy(*group_cols).agg(F.min(output_col).alias("_first"))
    return (
        skew_aware_join(numbered, group_starts, group_cols, "inner", null_safe=True)
        .withColumn(output_col, F.col(output_col) - F.col("_first") + 1)
        .drop("_first")
    )
