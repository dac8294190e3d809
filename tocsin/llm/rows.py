"""Column helpers for building document keys and passing input columns through an operator."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"


def pack_rows(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct and add ``extra_columns`` without name clashes."""
    columns = [column.alias(name) for name, column in extra_columns.items()]
    return df.select(F.struct("*").alias("row"), *columns)


def unpack_rows(df: DataFrame, *result_names: str) -> DataFrame:
    """Reverse ``pack_rows`` and add or replace the named result columns, like ``withColumns``."""
    fields = {name: F.col("row")[name] for name in df.schema["row"].dataType.names}
    retained = {
        name: fields[name]
        for name in fields
        if name in result_names or name.lower() not in result_names
    }
    columns = retained | {name: F.col(name) for name in result_names}
    return df.select(*(column.alias(name) for name, column in columns.items()))


def row_without_text(result_name: str) -> Column:
    """Return the ``row`` struct without ``text`` and with a placeholder for ``result_name``."""
    return F.col("row").withField(result_name, F.lit(0)).dropFields("text")


def text_or_empty(column_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column_name).cast("string"), F.lit(""))


def document_key() -> Column:
    """Return a non-null key that distinguishes different texts with the same ``doc_id``."""
    return F.concat_ws(":", "doc_id", F.xxhash64("text"))


def sha256_digest(column: Column) -> Column:
    """Return SHA-256 truncated to 128 bits, enough to avoid collisions in trillions of values."""
    return F.substring(F.unhex(F.sha2(column, 256)), 1, 16)


def deterministic_uniform(*columns: Column | str, seed: int = 0) -> Column:
    """Hash ``columns`` to a pseudorandom number in [0, 1) that is reproducible across runs."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)
