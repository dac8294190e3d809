"""Detect unclosed quotes in CSV files.

Spark parses everything after an unclosed quote as a single field, silently dropping records.
Each line applies one of four transitions to the quote state: an optional *reset* to closed, then
an optional *toggle*. Transitions compose in order, so a file can be split across any number of tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A field is quoted only if it starts with a quote. An escaped (doubled) quote does not close it.
_REST_OF_QUOTED_CELL = r'(?:[^"]++|"")*+"[^,]*+'
_CELL = rf'(?:"{_REST_OF_QUOTED_CELL}|(?!")[^,]*+)'
_MAX_REPORTED_FILES = 5


class UnclosedQuoteError(ValueError):
    """Raised when a quoted CSV field has no closing quote."""


def require_closed_quotes(
    spark: SparkSession, paths: str | list[str], one_line_records: bool = False
) -> None:
    """Raise if a quote is unclosed at the end of a file, or of any line with ``one_line_records``."""
    ends_open_from_closed, ends_open_from_open = (
        ~F.col("value").rlike(rf"\A{first_field_pattern}(?:,{_CELL})*+\z")
        for first_field_pattern in (_CELL, _REST_OF_QUOTED_CELL)
    )
    transitions_df = (
        spark.read.text(paths)
        .where(F.col("value").contains('"'))
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("line"),
            ends_open_from_closed.alias("toggles"),
            ends_open_from_open.alias("stays_open"),
        )
        .withColumn("resets", F.col("toggles") == F.col("stays_open"))
    )
    if not one_line_records:
        transitions_df = _combine_quote_states(
            _combine_quote_states(transitions_df, ["file", "split"], "line"),
            ["file"],
            "split",
        )
    malformed_files = (
        transitions_df.where("toggles")
        .select("file")
        .distinct()
        .take(_MAX_REPORTED_FILES)
    )
    if malformed_files:
        raise UnclosedQuoteError(
            f"A quote is left open in {', '.join(row.file for row in malformed_files)}"
        )


def _combine_quote_states(
    transitions_df: DataFrame, group_columns: Sequence[str], order_column: str
) -> DataFrame:
    """Compose each group's state transitions, counting only toggles at or after the last reset."""
    effective_toggles = F.filter(
        "toggled_at", lambda position: position >= F.coalesce("last_reset", position)
    )
    return (
        transitions_df.groupBy(*group_columns)
        .agg(
            F.max(F.when(F.col("resets"), F.col(order_column))).alias("last_reset"),
            F.collect_list(F.when(F.col("toggles"), F.col(order_column))).alias(
                "toggled_at"
            ),
        )
        .withColumns(
            {
                "resets": F.isnotnull("last_reset"),
                "toggles": F.size(effective_toggles) % 2 == 1,
            }
        )
    )
