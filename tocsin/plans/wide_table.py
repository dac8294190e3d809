"""Denormalize the fact table by joining in dimension attributes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tocsin.functions.dates import try_make_date
from tocsin.operators.star import Star
from tocsin.schemas import (
    ATTACK_TYPE_FK,
    CASUALTY_COLUMNS,
    DATE_FK,
    DATE_PART_COLUMNS,
    FOREIGN_KEYS,
    LOCATION_FK,
    PRIMARY_GROUP_FK,
    TARGET_TYPE_FK,
    ForeignKey,
)
from tocsin.sources.sinks import publish_table
from tocsin.sources.warehouse import open_star
from tocsin.workspace import resolve_output_path

_DEFAULT_KEYS = (DATE_FK, LOCATION_FK, ATTACK_TYPE_FK, TARGET_TYPE_FK, PRIMARY_GROUP_FK)


def with_dimension_values(
    star: Star,
    keys: Sequence[ForeignKey] = _DEFAULT_KEYS,
    leading: Sequence[str] = ("event_id",),
) -> DataFrame:
    """Return each fact's ``leading`` columns, dimension attributes for ``keys`` and casualties.

    Uses left joins, so a null or orphaned foreign key yields nulls and never drops the fact.
    """
    attributes = [name for key in keys for name in key.values]
    return star.events(*leading, *CASUALTY_COLUMNS, left=keys).select(
        *leading, *attributes, *CASUALTY_COLUMNS
    )


def denormalize_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one wide table of all facts, for analysis without joins."""
    wide = with_dimension_values(open_star(spark, data_dir), FOREIGN_KEYS)
    leading = ["event_id", *DATE_PART_COLUMNS]
    with_date = wide.select(
        *leading, try_make_date().alias("event_date"), *wide.drop(*leading).columns
    )
    return publish_table(
        with_date.withColumnRenamed("group_name", "primary_group"),
        resolve_output_path(spark, output_dir, "events_wide"),
    )
