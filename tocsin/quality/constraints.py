"""Publish a warehouse that passes the integrity audit by quarantining invalid rows."""

import logging
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.operators.skew import skew_aware_join
from tocsin.operators.star import Star
from tocsin.quality.integrity import LENGTH_LIMITS
from tocsin.schemas import DIMENSIONS, FACT_EVENTS, FOREIGN_KEYS, Table
from tocsin.sources.sinks import publish_table
from tocsin.sources.warehouse import open_star
from tocsin.workspace import generate_unique_path, map_concurrently, materialize

log = logging.getLogger(__name__)


def _exceeds_length_limit(dimension: Table) -> Column:
    limited_columns = (name for name in dimension.values if name in LENGTH_LIMITS)
    conditions = (
        (F.length(name) > LENGTH_LIMITS[name]).eqNullSafe(True)
        for name in limited_columns
    )
    return reduce(or_, conditions, F.lit(False))


def _with_reference_violations(star: Star) -> DataFrame:
    """Return the facts with their first row-level violation, if any, in ``reason``."""
    # Replace each dimension's first attribute with a flag for rows that exceed a length limit.
    flagged = star.replace(
        {
            table: star[table].select(
                table.key, _exceeds_length_limit(table).alias(table.values[0])
            )
            for table in DIMENSIONS
        }
    )
    orphan_conditions = (
        F.isnotnull(key.column) & F.isnull(key.values[0]) for key in FOREIGN_KEYS
    )
    reason = (
        F.when(F.isnull("event_id"), "null_key")
        .when(reduce(or_, orphan_conditions), "orphan")
        .when(reduce(or_, (F.col(key.values[0]) for key in FOREIGN_KEYS)), "too_long")
    )
    non_fk_columns = star.facts.drop(*(key.column for key in FOREIGN_KEYS)).columns
    events = flagged.events(*non_fk_columns, left=FOREIGN_KEYS)
    return events.select(*FACT_EVENTS.columns, reason.alias("reason"))


def validate_facts(star: Star) -> DataFrame:
    """Return every fact with its first violation in ``reason``, which is null for valid rows.

    If otherwise valid rows share an id, all are marked "conflict" when their values differ. When
    they are identical, all but one are marked "repeat".
    """
    row_id = F.monotonically_increasing_id()
    facts = materialize(_with_reference_violations(star).withColumn("copy", row_id))
    row_hash = F.sha2(F.to_json(F.struct(*FACT_EVENTS.values)), 256)
    duplicate_ids = materialize(
        facts.where("reason IS NULL")
        .groupBy("event_id")
        .agg(
            F.min("copy").alias("first_copy"),
            (F.min(row_hash) != F.max(row_hash)).alias("differ"),
            F.count("*").alias("n_rows"),
        )
        .where("n_rows > 1")
    )
    duplicate_reason = F.expr(
        "CASE WHEN differ THEN 'conflict' WHEN copy != first_copy THEN 'repeat' END"
    )
    reason = F.coalesce("reason", duplicate_reason).alias("reason")
    return materialize(
        skew_aware_join(facts, duplicate_ids, "event_id").select(
            *FACT_EVENTS.columns, reason
        )
    )


def enforce_warehouse_constraints(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write a successor warehouse that satisfies primary key, foreign key and length constraints.

    Invalid rows are written in full to the successor's quarantine, along with the reason.
    Returns every fact with its status.
    """
    source = open_star(spark, data_dir)
    validated = {
        table: source[table].withColumn(
            "reason", F.when(_exceeds_length_limit(table), "too_long")
        )
        for table in DIMENSIONS
    }
    validated[FACT_EVENTS] = validate_facts(source)
    valid_tables = {
        table: df.where("reason IS NULL") for table, df in validated.items()
    }
    target_dir = target_dir or generate_unique_path(spark, "warehouse")
    target = source.write_successor(target_dir, "constraints", valid_tables)

    def quarantine_invalid_rows(table: Table) -> DataFrame:
        invalid_rows = validated[table].where("reason IS NOT NULL")
        published = publish_table(invalid_rows, target.quarantine_path(table.name))
        n_valid = target.read(table).count()
        log.info("%s: kept %d, set aside %d", table.name, n_valid, published.count())
        return published

    quarantined = map_concurrently(spark, quarantine_invalid_rows, validated)
    return (
        target.star()
        .facts.withColumn("status", F.lit("kept"))
        .union(quarantined[FACT_EVENTS])
    )
