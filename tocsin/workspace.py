"""Helpers for intermediate tables, default output directories and concurrent Spark jobs.

Everything is written under the shared directory set by ``spark.checkpoint.dir``, so the data
survives executor loss.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from tocsin.sources import files

K = TypeVar("K")
V = TypeVar("V")

_scoped_tables: ContextVar[list[str] | None] = ContextVar("scoped_tables", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tocsin-"))
    return sc.getCheckpointDir()


def generate_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return files.join(get_shared_dir(spark), "tocsin", f"{prefix}-{uuid.uuid4().hex}")


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path of output ``name`` under ``output_dir``, or a unique directory if unset."""
    return files.join(output_dir or generate_unique_path(spark, "output"), name)


def create_intermediate_dir(spark: SparkSession) -> str:
    """Create an empty directory, deleted when its ``intermediate_scope`` or the application ends."""
    folder = generate_unique_path(spark, "intermediate")
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    scoped_dirs = _scoped_tables.get()
    if scoped_dirs is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scoped_dirs.append(folder)
    return folder


def _write_and_read_parquet(df: DataFrame, folder: str) -> DataFrame:
    df.write.mode("append").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _write_and_read_with_metrics(
    df: DataFrame, folder: str, metrics: dict[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return (
        _write_and_read_parquet(df.observe(observation, *metric_cols), folder),
        observation.get,
    )


def _remove_intermediate_dir(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to an intermediate directory as Parquet and read it back.

    This truncates the lineage and gives the optimizer an accurate table size for planning joins.
    """
    return _write_and_read_parquet(df, create_intermediate_dir(df.sparkSession))


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute the given aggregate metrics in the same pass."""
    return _write_and_read_with_metrics(
        df, create_intermediate_dir(df.sparkSession), metrics
    )


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows in the same pass.

    An empty result is returned with ``limit(0)`` so the optimizer knows it has no rows.
    """
    result_df, metrics = materialize_with_metrics(df, n_rows=F.count("*"))
    return result_df if metrics["n_rows"] else result_df.limit(0), metrics["n_rows"]


class IterationState:
    """Materializes the state of an iterative algorithm, keeping at most two iterations on disk."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def advance(
        self, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize ``df`` with metrics, then delete the table returned by the previous call."""
        folder = create_intermediate_dir(df.sparkSession)
        result = _write_and_read_with_metrics(df, folder, metrics)
        if self._folder:
            _remove_intermediate_dir(df.sparkSession, self._folder)
        self._folder = folder
        return result


@contextmanager
def intermediate_scope(spark: SparkSession) -> Iterator[None]:
    """Track the intermediate tables materialized inside the block and delete them on exit."""
    scoped_dirs: list[str] = []
    token = _scoped_tables.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for folder in scoped_dirs:
            _remove_intermediate_dir(spark, folder)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, make_inheritable(job)) for job in jobs
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, job: Callable[[K], V], items: Iterable[K]
) -> dict[K, V]:
    """Apply ``job`` to each item concurrently and return the results keyed by item."""
    items = list(items)
    return dict(
        zip(items, run_concurrently(spark, *(partial(job, item) for item in items)))
    )


def collect_with_limit(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df``, raising ``ValueError`` instead of truncating if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}, but there are more.")
    return rows
