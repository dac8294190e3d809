"""Materialized aggregates, updated incrementally by each delivery."""

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.literals import nested_literal, create_empty_df
from tocsin.functions.measures import totals
from tocsin.schemas import Table
from tocsin.sources import files
from tocsin.sources.deliveries import ROLL_UP_EVERY, DeliveryLog
from tocsin.workspace import materialize_with_metrics


class SummaryTable:
    """An aggregate hash-bucketed by its first key. A delivery rewrites only the affected buckets.

    Bucket versions rotate through a fixed set of directories, which bounds storage and keeps a
    reader's version available for the next few deliveries. Replaying a delivery is a no-op.
    ``n_buckets`` is fixed when the table is created.
    """

    KEPT_VERSIONS = 4

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table: Table,
        keys: Sequence[str],
        n_buckets: int = 32,
    ):
        self._spark = spark
        self._folder = files.join(folder, table.name)
        self._table = table
        self._keys = list(keys)
        self._measures = [name for name in table.columns if name not in keys]
        self.deliveries = DeliveryLog(spark, self._folder)
        # A bucket's version is the number of times it has been written.
        self._versions = [0] * n_buckets
        if self.deliveries.count:
            self._versions = json.loads(files.read_text(spark, self._versions_path(0)))

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self._read(range(len(self._versions)))

    def ahead_of(self, downstream: "SummaryTable") -> DataFrame:
        """Read the buckets that ``downstream`` has yet to ``replace``, adding a ``bucket`` column.

        ``downstream`` holds a subset of each bucket and must share the first key and bucket count.
        """
        versions = enumerate(zip(self._versions, downstream._versions, strict=True))
        newer_buckets = (
            bucket
            for bucket, (version, downstream_version) in versions
            if version > downstream_version
        )
        return self._read(newer_buckets).withColumn("bucket", self._bucket())

    def replace(self, delivery: str, df: DataFrame) -> None:
        """Overwrite the buckets that the rows of ``df`` hash to."""
        self._update(delivery, df, lambda _, new_df: new_df)

    def add(self, delivery: str, increments: DataFrame) -> None:
        """Add the measures in ``increments`` to the rows with matching keys, inserting new keys."""

        def sum_measures(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return (
                existing_df.union(new_df)
                .groupBy(self._keys)
                .agg(*totals(*self._measures))
            )

        self._update(delivery, increments, sum_measures)

    def upsert(self, delivery: str, updates: DataFrame) -> None:
        """Upsert ``updates``, replacing rows with matching keys and inserting new keys."""

        def keep_latest(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            combined_df = existing_df.withColumn("_age", F.lit(1)).union(
                new_df.withColumn("_age", F.lit(0))
            )
            measures = [F.min_by(name, "_age").alias(name) for name in self._measures]
            return combined_df.groupBy(self._keys).agg(*measures)

        self._update(delivery, updates, keep_latest)

    def _update(
        self,
        delivery: str,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        if delivery in self.deliveries:
            return
        self.deliveries.begin(delivery)
        bucket = self._bucket()
        typed_df = df.to(self._table.schema)
        df, metrics = materialize_with_metrics(typed_df, touched=F.collect_set(bucket))
        affected_buckets = set(metrics["touched"])
        versions = [
            version + (bucket_id in affected_buckets)
            for bucket_id, version in enumerate(self._versions)
        ]
        slot = nested_literal(versions, "array<bigint>")[bucket] % self.KEPT_VERSIONS
        merged_df = merge_fn(self._read(affected_buckets), df).withColumns(
            {"version": slot, "bucket": bucket}
        )
        writer = merged_df.hint("rebalance", "bucket").write.partitionBy(
            "version", "bucket"
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self._folder, mode="overwrite"
        )
        files.write_text(self._spark, self._versions_path(1), json.dumps(versions))
        self.deliveries.complete(delivery)
        self._versions = versions
        if len(self.deliveries.recent) >= ROLL_UP_EVERY:
            self.deliveries.roll_up({})

    def _bucket(self) -> Column:
        return F.pmod(F.hash(self._keys[0]), F.lit(len(self._versions)))

    def _read(self, buckets: Iterable[int]) -> DataFrame:
        paths = [
            files.join(
                self._folder,
                f"version={version % self.KEPT_VERSIONS}",
                f"bucket={bucket}",
            )
            for bucket in buckets
            if (version := self._versions[bucket])
        ]
        if not paths:
            return create_empty_df(self._spark, self._table.schema)
        return self._spark.read.schema(self._table.schema).parquet(*paths)

    def _versions_path(self, offset: int) -> str:
        slot = (self.deliveries.count + offset) % self.KEPT_VERSIONS
        return files.join(self._folder, "_versions", str(slot))
