"""Result writers. Each overwrites its previous output and returns the written data or row count."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

# A Bloom filter, sized per row group, enables data skipping on event_id even for unsorted data.
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#event_id": True,
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.candidates.number#event_id": 12,
    "parquet.bloom.filter.max.bytes": 4 << 20,
}


def write_and_count(df: DataFrame, write_fn: Callable[[DataFrame], object]) -> int:
    """Write ``df`` with ``write_fn`` and return the row count without a second pass."""
    observation = Observation()
    write_fn(df.observe(observation, F.count("*").alias("n_rows")))
    return observation.get["n_rows"]


def save_table(df: DataFrame, path: str) -> int:
    """Write a Parquet table and return its row count without reading it back."""
    return write_and_count(
        df,
        lambda observed_df: observed_df.write.options(**_BLOOM_FILTER_OPTIONS).parquet(
            path, mode="overwrite"
        ),
    )


def publish_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    df.write.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def publish_json(
    df: DataFrame,
    path: str,
    order_by: Sequence[Column] = (),
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write UTF-8 JSON Lines, including null fields, and return a DataFrame that reads them back.

    With ``order_by``, both the files and the returned rows are sorted.
    """
    writer = (df.orderBy(*order_by) if order_by else df).write.partitionBy(
        *partition_by
    )
    writer.json(path, mode="overwrite", ignoreNullFields=False)
    stored_df = df.sparkSession.read.json(path, schema=df.schema, mode="FAILFAST")
    return (stored_df.orderBy(*order_by) if order_by else stored_df).select(df.columns)
