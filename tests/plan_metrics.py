"""Helpers for capturing Spark physical plan metrics while a block of code runs."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F


def _iter_metric_values(node: Any, metric: str) -> Iterator[int]:
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _iter_metric_values(node.executedPlan(), metric)
    elif node.nodeName().endswith("QueryStage"):
        yield from _iter_metric_values(node.plan(), metric)
    else:
        # Skip broadcasts: their size reflects allocated memory pages, however few rows they hold.
        if node.metrics().contains(metric) and node.nodeName() != "BroadcastExchange":
            yield node.metrics().apply(metric).value()
        for child_index in range(node.children().size()):
            yield from _iter_metric_values(node.children().apply(child_index), metric)


@contextmanager
def recorded(metric: str) -> Iterator[list[int]]:
    """Record the given metric from the plan nodes of every Parquet write in the block."""
    values: list[int] = []
    original_write = DataFrameWriter.parquet

    def measure_and_write(writer: DataFrameWriter, *args: Any, **kwargs: Any) -> None:
        execution = writer._df.select("*")._jdf.queryExecution()
        execution.toRdd().count()
        values.extend(_iter_metric_values(execution.executedPlan(), metric))
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", measure_and_write)
        yield values


def max_rows_per_task(df: DataFrame) -> int:
    """Return the row count of the largest partition."""
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )
