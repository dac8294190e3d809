"""Join and repartitioning helpers for data with skewed keys."""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

SAMPLE_FRACTION = 0.01
# A key is hot if it exceeds this share of an average shuffle partition, and is then split into
# salt buckets no larger than that. This also bounds the number of hot keys.
SALT_BUCKET_SHARE = 0.125
# This many narrow rows use a few hundred MB when a task both aggregates and sorts them.
ROWS_PER_TASK = 1_000_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: file size for a scan, an upper bound after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame, fan_out: int = 1) -> bool:
    """Whether ``rows`` is known to be within ``spark.sql.autoBroadcastJoinThreshold``.

    The optimizer sizes an explode like its input; ``fan_out`` says how much larger it may be.
    """
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) * fan_out <= sql_conf.autoBroadcastJoinThreshold()


def compute_num_tasks(
    spark: SparkSession, n_rows: int, rows_per_task: int | None = None
) -> int:
    """Return a task count that uses all cores and bounds the number of rows per task.

    The session's shuffle partition count is fixed, so those partitions grow with the input.
    """
    min_tasks = math.ceil(n_rows / (rows_per_task or ROWS_PER_TASK))
    return max(min_tasks, spark.sparkContext.defaultParallelism)


def deterministic_salt(df: DataFrame) -> Column:
    """Hash the partition id and integer columns. Unlike a random salt, this is stable on retry."""
    integer_columns = [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]
    return F.xxhash64(F.spark_partition_id(), *integer_columns)


class HotKeys:
    """The most frequent keys of a DataFrame, lazily estimated from a sample.

    Share one instance across joins on the same key distribution to sample only once. The sample
    affects only partitioning, never the join result. If ``counts`` provides the row count per key
    as ``n_rows``, sampling is skipped.
    """

    def __init__(
        self,
        df: DataFrame,
        on: Sequence[str],
        fan_out: int = 1,
        counts: DataFrame | None = None,
    ):
        self._counts = counts
        self._rows = df
        self._on = on
        self._fan_out = fan_out

    @cached_property
    def is_small(self) -> bool:
        """Whether the DataFrame is small enough to broadcast, making skew irrelevant."""
        return fits_broadcast(self._rows, self._fan_out)

    @cached_property
    def pieces(self) -> dict[int, int]:
        """A mapping from each hot key's hash to its number of salt buckets."""
        if self.is_small:
            return {}
        n_partitions = int(
            self._rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        key_hash = F.xxhash64(*self._on).alias("key")
        if self._counts is None:
            keys = self._rows.select(key_hash, F.lit(1).alias("n_rows")).sample(
                SAMPLE_FRACTION, seed=1
            )
        else:
            keys = self._counts.select(key_hash, "n_rows")
        key_counts = (
            keys.rollup("key")
            .agg(F.sum("n_rows").alias("count"))
            .orderBy(F.desc("count"), F.asc_nulls_first("key"))
            .take(1 + math.ceil(n_partitions / SALT_BUCKET_SHARE))
        )
        if not key_counts:
            return {}
        (_, total_count), *top_keys = key_counts
        bucket_size = max(total_count / n_partitions * SALT_BUCKET_SHARE, 1)
        return {
            key_hash: math.ceil(count / bucket_size)
            for key_hash, count in top_keys
            if count > bucket_size
        }


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    hot: HotKeys | None = None,
    balanced: bool = False,
    fan_out: int = 1,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup`` table with few rows per key.

    ``how`` is "left", "inner", "left_semi" or "left_anti". The strategy depends on input sizes:

    * if ``lookup`` is small enough, it is broadcast;
    * if only ``df`` is, its keys filter ``lookup`` during the scan, which avoids shuffling it;
    * otherwise hot keys, including null, are salted and their lookup rows replicated to match.

    Pass ``balanced`` to skip hot key detection when the join keys of ``df`` are unique, and
    ``fan_out`` (see ``fits_broadcast``) when ``df`` comes from an explode.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    hot = hot or HotKeys(df, join_keys, fan_out)
    if how == "inner" and hot.is_small:
        return _join(df, lookup, join_keys, how, null_safe)
    # Without a hint, the optimizer might broadcast the exploded side, whose size it underestimates.
    is_exploded = fan_out > 1
    if fits_broadcast(lookup):
        return _join(
            df,
            F.broadcast(lookup) if is_exploded else lookup,
            join_keys,
            how,
            null_safe,
        )

    lookup = (
        lookup.hint("merge")
        if is_exploded
        else prefilter_by_keys(lookup, df, join_keys, null_safe)
    )
    buckets_by_key = {} if balanced else hot.pieces
    if not buckets_by_key:
        return _join(df, lookup, join_keys, how, null_safe)
    typed_keys = [F.col(key).cast(df.schema[key].dataType) for key in join_keys]
    n_buckets = _salt_bucket_count(F.xxhash64(*typed_keys), buckets_by_key)
    salted = df.withColumn("_salt", F.pmod(deterministic_salt(df), n_buckets))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return _join(salted, replicated, [*join_keys, "_salt"], how, null_safe).drop(
        "_salt"
    )


def _salt_bucket_count(key: Column, buckets_by_key: dict[int, int]) -> Column:
    """Return a key's salt bucket count, rounded up to a power of two.

    Uses ``isin``, which Spark can back with a hash set, because map literals are scanned linearly.
    """
    keys_by_bucket_count = defaultdict(list)
    for hot_key, n_buckets in buckets_by_key.items():
        keys_by_bucket_count[1 << (n_buckets - 1).bit_length()].append(hot_key)
    cases = [
        F.when(key.isin(keys), n_buckets)
        for n_buckets, keys in keys_by_bucket_count.items()
    ]
    return F.coalesce(*cases, F.lit(1)).cast("bigint")


def prefilter_by_keys(
    lookup: DataFrame, df: DataFrame, join_keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Semi-join a large ``lookup`` to the keys of a small ``df``; otherwise return it unchanged."""
    if fits_broadcast(lookup) or not fits_broadcast(df):
        return lookup
    return _join(
        lookup,
        df.select(*join_keys).distinct(),
        list(join_keys),
        "left_semi",
        null_safe,
    )


def _join(
    left: DataFrame, right: DataFrame, join_keys: list[str], how: str, null_safe: bool
) -> DataFrame:
    if not null_safe:
        return left.join(right, join_keys, how)
    aliases = {key: f"_other_{key}" for key in join_keys}
    conditions = [F.expr(f"`{key}` <=> `{alias}`") for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
