"""Fixtures for building small test DataFrames."""

from collections.abc import Callable, Iterable

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema


@pytest.fixture(scope="session")
def table(as_if_large: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory for multi-partition DataFrames that exercise the large-data code paths."""

    def create_df(
        rows: Iterable[tuple], schema: str = "doc_id bigint, text string"
    ) -> DataFrame:
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        records = [dict(zip(arrow_schema.names, row)) for row in rows]
        return as_if_large.createDataFrame(
            pa.Table.from_pylist(records, arrow_schema)
        ).repartition(3)

    return create_df
