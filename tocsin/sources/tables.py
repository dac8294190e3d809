"""Batch and streaming readers for tables stored as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tocsin.operators.skew import estimate_size_bytes
from tocsin.schemas import Table
from tocsin.sources import files

# Minimum compressed input size that justifies a separate task.
_MIN_BYTES_PER_TASK = 96 << 10
# By default, file streams ignore files over a week older than the newest, which skips backfills.
_UNLIMITED_FILE_AGE = "1000000d"


def table_path(data_dir: str, table: Table) -> str:
    """Return the path of a table within a data directory."""
    return files.join(data_dir, f"{table.name}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(table.schema).parquet(table_path(data_dir, table))


def read_feed(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read raw records, repartitioning if needed because parsing costs far more than reading."""
    return repartition_for_parallelism(read_table(spark, data_dir, table), table.key)


def repartition_for_parallelism(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a Parquet scan with too few row groups before expensive per-row processing.

    Inputs that already have enough splits, as all large ones do, are not shuffled.
    """
    n_tasks = _target_parallelism(df)
    return df.repartition(n_tasks, partition_key) if n_tasks else df


def _target_parallelism(df: DataFrame) -> int | None:
    """Return the target task count if it is over twice the scan's row group count, else None."""
    spark = df.sparkSession
    n_tasks = min(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(df) // _MIN_BYTES_PER_TASK,
    )
    paths = df.inputFiles()
    if 2 * len(paths) >= n_tasks:
        return None
    n_row_groups = sum(files.count_row_groups(spark, path) for path in paths)
    return n_tasks if 2 * n_row_groups < n_tasks else None


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a recursive file stream reader with an optional limit on files per micro-batch."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_UNLIMITED_FILE_AGE
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table as files are added to it."""
    return stream_parquet(
        spark, table_path(data_dir, table), table, files_per_batch
    ).drop("file")


def stream_parquet(
    spark: SparkSession, path: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet file or directory, including each row's source ``file``."""
    file_col = F.col("_metadata.file_path").alias("file")
    reader = file_stream_reader(spark, files_per_batch).schema(table.schema)
    if not files.is_file(spark, path):
        return reader.parquet(str(path)).select("*", file_col)
    # File streams require a directory or glob, so match a single file with a glob pattern.
    folder, separator, name = str(path).rpartition("/")
    df = reader.parquet(f"{folder}{separator}{{{name}}}").select("*", file_col)
    n_tasks = _target_parallelism(spark.read.schema(table.schema).parquet(str(path)))
    return df.repartition(n_tasks, table.key) if n_tasks else df
