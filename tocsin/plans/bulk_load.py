"""Bulk load the main feed into a new star schema warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tocsin.feeds import main_feed
from tocsin.operators.dimensions import DimensionUpdate, new_dimension_rows
from tocsin.plans.report import LoadReport
from tocsin.schemas import (
    DIM_ATTACK_TYPE,
    DIM_DATE,
    DIM_GROUP,
    DIM_LOCATION,
    DIM_TARGET_TYPE,
    FACT_EVENTS,
    Table,
)
from tocsin.sources import files
from tocsin.sources.csv_files import read_incident_csv
from tocsin.sources.warehouse import Warehouse
from tocsin.workspace import (
    run_concurrently,
    intermediate_scope,
    materialize,
    materialize_with_count,
)

MAIN_DELIVERY = "main"


def build_star(cleaned: DataFrame) -> dict[Table, DataFrame]:
    """Split cleaned records into five dimensions with surrogate keys and deduplicated facts.

    ``cleaned`` is read once per table, so it should be materialized.
    """
    incidents = main_feed.to_incidents(cleaned)
    dim_update = DimensionUpdate.of(incidents)
    return {**dim_update.additions, FACT_EVENTS: dim_update.facts(incidents).distinct()}


def load_main_feed(warehouse: Warehouse, records: DataFrame) -> LoadReport:
    """Load raw main-feed records into an empty warehouse. Safe to rerun after an interruption."""
    if MAIN_DELIVERY in warehouse.deliveries:
        return LoadReport(MAIN_DELIVERY, already_loaded=True).logged()
    if warehouse.deliveries.count:
        raise ValueError(
            f"{warehouse.folder} is not empty; merge a release into it instead."
        )
    with intermediate_scope(warehouse.spark):
        validated, n_read = materialize_with_count(main_feed.validate(records))
        n_rejected, tables = run_concurrently(
            warehouse.spark,
            lambda: warehouse.quarantine(
                "main", MAIN_DELIVERY, main_feed.get_rejected_records(validated)
            ),
            lambda: build_star(main_feed.filter_valid_coordinates(validated)),
        )
        loaded_counts = warehouse.append(MAIN_DELIVERY, tables)
    return LoadReport(MAIN_DELIVERY, n_read, n_rejected, loaded_counts).logged()


def load_incident_csv(
    spark: SparkSession,
    csv_path: str,
    warehouse_dir: str,
    one_line_records: bool = False,
) -> LoadReport:
    """Read, clean and model the main incident CSV, and load it into an empty warehouse.

    Rerunning with the same files is a no-op; rerunning with different files raises an error.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    records, _ = run_concurrently(
        spark,
        lambda: read_incident_csv(spark, csv_path, one_line_records),
        lambda: warehouse.deliveries.claim(
            MAIN_DELIVERY, files.fingerprint_files(spark, csv_path)
        ),
    )
    return load_main_feed(warehouse, records)


def _read_cleaned_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return main_feed.clean(main_feed.read_records(spark, data_dir))


def _build_dimension(spark: SparkSession, data_dir: str, dimension: Table) -> DataFrame:
    return new_dimension_rows(
        main_feed.to_incidents(_read_cleaned_records(spark, data_dir)), dimension
    )


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main feed's date dimension, invalid dates included, with ids in arrival order."""
    return _build_dimension(spark, data_dir, DIM_DATE)


def build_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main feed's location dimension, with ids in arrival order."""
    return _build_dimension(spark, data_dir, DIM_LOCATION)


def build_dim_attack_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main feed's attack type dimension, with ids in arrival order."""
    return _build_dimension(spark, data_dir, DIM_ATTACK_TYPE)


def build_dim_target_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main feed's target type dimension, with ids in arrival order."""
    return _build_dimension(spark, data_dir, DIM_TARGET_TYPE)


def build_dim_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main feed's group dimension, with ids by highest role, then arrival in it."""
    return _build_dimension(spark, data_dir, DIM_GROUP)


def build_fact_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main feed's deduplicated fact table, with foreign keys to its five dimensions."""
    return build_star(materialize(_read_cleaned_records(spark, data_dir)))[
        FACT_EVENTS
    ].drop("description")
