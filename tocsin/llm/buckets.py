"""Bucketed Parquet datasets that can be joined and grouped on the bucket key without a shuffle.

Spark only reads bucketing metadata from the catalog, so each call registers the directory as an
external table and drops it afterwards. Dropping the table leaves the files intact.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tocsin.sources import files


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def _temporary_table(spark: SparkSession, folder: str) -> Iterator[tuple[str, str]]:
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    table_name = f"tocsin_{uuid.uuid4().hex}"
    try:
        yield table_name, fs.makeQualified(hadoop_path).toString()
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_buckets(df: DataFrame, folder: str, key: str, n_buckets: int) -> None:
    """Write a new bucketed dataset with one file per task and bucket, sorted by ``key``."""
    writer = df.write.bucketBy(n_buckets, key).sortBy(key)
    with _temporary_table(df.sparkSession, folder) as (table_name, path):
        writer.saveAsTable(table_name, "parquet", path=path, compression="zstd")


def read_buckets(
    spark: SparkSession, folder: str, schema: str, key: str, n_buckets: int
) -> DataFrame:
    """Read a dataset written by ``write_buckets``, with one task per bucket."""
    with _temporary_table(spark, folder) as (table_name, path):
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet CLUSTERED BY ({key}) "
            f"SORTED BY ({key}) INTO {n_buckets} BUCKETS LOCATION '{escaped_path}'"
        )
        return spark.table(table_name)
