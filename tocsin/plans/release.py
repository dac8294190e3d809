"""Upsert a new release of the main feed, which may revise existing events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.feeds import main_feed
from tocsin.functions.measures import totals
from tocsin.operators.dimensions import DimensionUpdate
from tocsin.operators.ranking import first_per_key, split_unique_and_duplicates
from tocsin.operators.skew import HotKeys, skew_aware_join
from tocsin.operators.star import Star
from tocsin.plans.wide_table import with_dimension_values
from tocsin.schemas import (
    ATTACK_TYPE_FK,
    CASUALTY_COLUMNS,
    DATE_FK,
    FACT_EVENTS,
    FOREIGN_KEYS,
    INCIDENTS_RAW,
    LOCATION_FK,
    PRIMARY_GROUP_FK,
    TARGET_TYPE_FK,
    Table,
)
from tocsin.sources import files
from tocsin.sources.sinks import publish_table
from tocsin.sources.tables import table_path
from tocsin.sources.warehouse import open_star
from tocsin.workspace import (
    generate_unique_path,
    intermediate_scope,
    materialize,
    resolve_output_path,
)

_COMPARED_KEYS = (
    DATE_FK,
    LOCATION_FK,
    ATTACK_TYPE_FK,
    TARGET_TYPE_FK,
    PRIMARY_GROUP_FK,
)
# Dimensions that grow with the facts need a shuffle, so join them first while rows are narrow.
_JOIN_ORDER = (PRIMARY_GROUP_FK, LOCATION_FK, DATE_FK, ATTACK_TYPE_FK, TARGET_TYPE_FK)


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest cleaned record for each event id in a release, in the incident schema."""
    unique, duplicates = (
        main_feed.to_incidents(main_feed.clean(df)).where("event_id IS NOT NULL")
        for df in split_unique_and_duplicates(
            main_feed.project_columns(records), "eventid"
        )
    )
    return unique.unionByName(
        first_per_key(duplicates, ["event_id"], [F.desc("arrival")])
    )


def find_existing_ids(star: Star, release: DataFrame) -> DataFrame:
    """Return the distinct ids in ``release`` (from ``get_latest_records``) that already exist."""
    release_ids = release.select("event_id")
    stored_ids = star.facts.select("event_id").distinct()
    return materialize(
        skew_aware_join(release_ids, stored_ids, "event_id", "left_semi", balanced=True)
    )


def upsert_release(
    star: Star, release: DataFrame, existing_ids: DataFrame | None = None
) -> dict[Table, DataFrame]:
    """Upsert ``release`` (from ``get_latest_records``) into the facts and return all six tables.

    Existing dimension rows keep their ids, so the upsert is idempotent.
    Pass ``existing_ids`` to reuse the result of ``find_existing_ids``.
    """
    existing_ids = (
        find_existing_ids(star, release) if existing_ids is None else existing_ids
    )
    update = DimensionUpdate.of(release, star)
    dimensions = {
        table: star[table].unionByName(new_rows)
        for table, new_rows in update.additions.items()
    }
    retained_facts = skew_aware_join(star.facts, existing_ids, "event_id", "left_anti")
    return {
        **dimensions,
        FACT_EVENTS: retained_facts.unionByName(update.facts(release)),
    }


def upsert_incident_release(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    target_dir: str | None = None,
) -> DataFrame:
    """Upsert the main feed into a successor warehouse and return each fact with its merge action.

    The source warehouse is read from ``warehouse_dir``, which defaults to ``data_dir``.
    """
    target_dir = target_dir or generate_unique_path(spark, "warehouse")
    source = open_star(spark, warehouse_dir or data_dir)
    release = materialize(get_latest_records(main_feed.read_records(spark, data_dir)))
    fingerprints = sorted(
        files.fingerprint_files(spark, table_path(data_dir, INCIDENTS_RAW)).values()
    )
    existing_ids = find_existing_ids(source, release)
    with intermediate_scope(spark):
        tables = upsert_release(source, release, existing_ids)
        merged = source.write_successor(
            target_dir, "release", tables, fingerprints
        ).star()

    flagged_ids = existing_ids.withColumn("is_restated", F.lit(True))
    release_ids = skew_aware_join(
        release.select("event_id"), flagged_ids, "event_id", balanced=True
    )
    # Join the release ids before the dimensions, while the fact rows are still narrow.
    facts = skew_aware_join(
        merged.facts, release_ids.fillna(False, ["is_restated"]), "event_id"
    )
    return merged.attach(facts, *_JOIN_ORDER, how="left").selectExpr(
        "event_id",
        "CASE WHEN is_restated THEN 'replaced' WHEN NOT is_restated THEN 'inserted'"
        " ELSE 'kept' END AS action",
        *(name for key in _COMPARED_KEYS for name in key.values),
        *CASUALTY_COLUMNS,
    )


def diff_release(star: Star, release: DataFrame) -> DataFrame:
    """Compare each record in ``release`` (from ``get_latest_records``) with the existing facts."""
    fields = [*(name for key in FOREIGN_KEYS for name in key.values), *CASUALTY_COLUMNS]
    release_ids = release.select("event_id")
    matched_facts = materialize(
        skew_aware_join(star.facts, release_ids, "event_id", "left_semi")
    )
    existing = with_dimension_values(
        star.replace({FACT_EVENTS: matched_facts}), FOREIGN_KEYS
    )
    incoming = release.select("event_id", F.struct(*fields).alias("stated"))
    display_names = {
        name: "primary_group" if name == "group_name" else name for name in fields
    }
    changed_fields = [
        F.when(
            F.bool_or(~F.col(name).eqNullSafe(F.col("stated")[name])),
            display_names[name],
        )
        for name in sorted(fields, key=display_names.get)
    ]
    diffs = (
        skew_aware_join(
            existing,
            incoming,
            "event_id",
            "inner",
            hot=HotKeys(matched_facts, ["event_id"]),
        )
        .groupBy("event_id")
        .agg(
            F.count("*").alias("n_stored"),
            F.array_compact(F.array(*changed_fields)).alias("changed_fields"),
            *totals(*CASUALTY_COLUMNS),
        )
    )
    return incoming.join(diffs, "event_id", "left").selectExpr(
        "event_id",
        "CASE WHEN n_stored IS NULL THEN 'new' WHEN size(changed_fields) > 0 THEN 'revised'"
        " ELSE 'unchanged' END AS status",
        "coalesce(n_stored, 0) AS n_stored",
        "coalesce(changed_fields, array()) AS changed_fields",
        *(
            f"stated.{name} - coalesce({name}, 0) AS {name}_change"
            for name in CASUALTY_COLUMNS
        ),
    )


def diff_incident_release(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Report the events a release would add or revise, with changed fields and casualty deltas.

    This is a dry run of ``upsert_incident_release`` and does not modify the warehouse.
    """
    release = materialize(get_latest_records(main_feed.read_records(spark, data_dir)))
    changes = diff_release(open_star(spark, warehouse_dir or data_dir), release)
    return publish_table(
        changes, resolve_output_path(spark, output_dir, "release_changes")
    )
