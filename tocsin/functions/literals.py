"""Helpers for embedding small Python values in a query as literals."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def nested_literal(value: Any, data_type: DataType | str) -> Column:
    """Build a single literal from a nested list or dict, avoiding one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def create_local_df(
    spark: SparkSession, records: list[dict[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of known size that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(1, numPartitions=1).select(
        F.inline(nested_literal(records, ArrayType(struct_type)))
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer can prove is empty."""
    return create_local_df(spark, [], schema).limit(0)


def is_known_empty(df: DataFrame) -> bool:
    """Check whether the optimizer can prove the DataFrame is empty, without running a job."""
    max_rows = df._jdf.queryExecution().optimizedPlan().maxRows()
    return max_rows.isDefined() and max_rows.get() == 0


def matching_ids(conditions: Mapping[int, Column]) -> Column:
    """Return the request ids whose conditions match the row, so one scan serves many requests."""
    ids = [
        F.when(condition, request_id) for request_id, condition in conditions.items()
    ]
    return F.array_compact(F.array(*ids).cast("array<bigint>"))
