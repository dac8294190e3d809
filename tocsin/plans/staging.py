"""Run the bulk load in two steps, staging the data as CSV files that other tools can inspect."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tocsin.feeds import main_feed
from tocsin.plans.bulk_load import build_star
from tocsin.plans.report import LoadReport
from tocsin.schemas import FACT_EVENTS, STAR_TABLES, Table
from tocsin.sources import files
from tocsin.sources.csv_files import read_incident_csv, read_staged, write_csv
from tocsin.sources.warehouse import Warehouse
from tocsin.workspace import (
    run_concurrently,
    generate_unique_path,
    intermediate_scope,
    map_concurrently,
    materialize,
)

CLEAN_TABLE = "clean_incidents"


def stage_tables(
    spark: SparkSession, tables: Mapping[Table, DataFrame], staging_dir: str
) -> dict[str, int]:
    """Overwrite each staged table as UTF-8 CSV with a header and return the row counts."""
    counts = map_concurrently(
        spark,
        lambda table: write_csv(tables[table], files.join(staging_dir, table.name)),
        tables,
    )
    return {table.name: count for table, count in counts.items()}


def stage_main_feed(records: DataFrame, staging_dir: str) -> dict[str, int]:
    """Stage the cleaned table, the five dimensions and the facts from raw main-feed records."""
    spark = records.sparkSession
    with intermediate_scope(spark):
        cleaned = materialize(main_feed.clean(records))
        n_clean, counts = run_concurrently(
            spark,
            lambda: write_csv(cleaned, files.join(staging_dir, CLEAN_TABLE)),
            lambda: stage_tables(spark, build_star(cleaned), staging_dir),
        )
    return {CLEAN_TABLE: n_clean, **counts}


def stage_incident_csv(
    spark: SparkSession, csv_path: str, staging_dir: str
) -> dict[str, int]:
    """Read, clean and model the main incident CSV, and stage the result as CSV."""
    return stage_main_feed(read_incident_csv(spark, csv_path), staging_dir)


def load_staged_tables(
    spark: SparkSession,
    staging_dir: str,
    warehouse_dir: str,
    delivery: str | None = None,
) -> LoadReport:
    """Append the six staged tables to a warehouse as is, without deduplication.

    Every successful run appends them again, unless ``delivery`` matches that of an earlier run.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    delivery = delivery or f"staged-after-{warehouse.deliveries.count}"
    if delivery in warehouse.deliveries:
        return LoadReport(delivery, already_loaded=True).logged()
    staged = {table: read_staged(spark, staging_dir, table) for table in STAR_TABLES}
    row_counts = warehouse.append(delivery, staged)
    return LoadReport(
        delivery, n_read=sum(row_counts.values()), rows_loaded=row_counts
    ).logged()


def transform_incidents_to_star(
    spark: SparkSession, data_dir: str, staging_dir: str | None = None
) -> DataFrame:
    """Stage the main feed as star schema CSV tables and return the staged facts."""
    staging_dir = staging_dir or generate_unique_path(spark, "staging")
    stage_main_feed(main_feed.read_records(spark, data_dir), staging_dir)
    return read_staged(spark, staging_dir, FACT_EVENTS).drop("description")
