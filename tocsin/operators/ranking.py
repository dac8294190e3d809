"""Top-N selection, overall and per group. A limit of None or 0 always means no limit."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tocsin.operators.numbering import add_row_number, add_row_number_per_group
from tocsin.operators.skew import fits_broadcast, skew_aware_join
from tocsin.workspace import materialize

# Up to this limit Spark truncates each group before the shuffle, so hot keys cause no skew.
SMALL_LIMIT = 1000


def validate_limit(limit: int | None) -> int | None:
    """Return the limit, or None if unlimited. Raise ``ValueError`` if it is negative."""
    if limit is not None and limit < 0:
        raise ValueError(f"A limit cannot be negative, but it is {limit}.")
    return limit or None


def asc_nulls_last_keys(*columns: str) -> list[Column]:
    """Return sort keys in code point order with nulls last, the standard tie-breaking order."""
    return [F.asc_nulls_last(column) for column in columns]


def top_rows(df: DataFrame, order_by: Sequence[Column], limit: int | None) -> DataFrame:
    """Return the first ``limit`` rows, sorted by ``order_by``."""
    limit = validate_limit(limit)
    if limit is None:
        return df.orderBy(*order_by)
    if limit <= SMALL_LIMIT:
        return df.orderBy(*order_by).limit(limit)
    ranked = add_row_number(df, order_by, "_rank")
    return ranked.where(F.col("_rank") <= limit).orderBy("_rank").drop("_rank")


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int | None,
    rank_column: str = "rank",
) -> DataFrame:
    """Return each group's first ``limit`` rows by ``order_by``, with a 1-based ``rank_column``."""
    limit = validate_limit(limit)
    if limit is not None and limit <= SMALL_LIMIT:
        window = Window.partitionBy(*group_by).orderBy(*order_by)
        ranked = df.withColumn(rank_column, F.row_number().over(window))
    else:
        ranked = add_row_number_per_group(df, group_by, order_by, rank_column)
    return ranked if limit is None else ranked.where(F.col(rank_column) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``."""
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def split_unique_and_duplicates(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` is known to be unique and potential duplicates.

    Only the duplicates need the shuffle in ``first_per_key``; finding them shuffles just the keys.
    If there are too many duplicate keys to broadcast, all rows are treated as potential duplicates.
    """
    duplicate_keys = materialize(df.groupBy(key).count().where("count > 1").select(key))
    if not fits_broadcast(duplicate_keys):
        return df.limit(0), df
    return (
        skew_aware_join(df, duplicate_keys, key, "left_anti", null_safe=True),
        skew_aware_join(df, duplicate_keys, key, "left_semi", null_safe=True),
    )
