"""Cluster and compact warehouse files to improve data skipping."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.operators.skew import deterministic_salt
from tocsin.schemas import DIM_LOCATION, FACT_EVENTS, LOCATION_FK, STAR_TABLES
from tocsin.sources.deliveries import SMALL_DELIVERY_BYTES
from tocsin.sources.warehouse import Warehouse, open_star
from tocsin.workspace import generate_unique_path

log = logging.getLogger(__name__)


def cluster_by(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition and sort by ``columns`` so that Parquet statistics can prune files.

    List low-cardinality columns first. Each combination of their values then fills whole files, so
    a filter on any one column skips data. Salting spreads very frequent values over several files.
    """
    return (
        df.withColumn("_scatter", deterministic_salt(df))
        .repartitionByRange(*columns, "_scatter")
        .drop("_scatter")
        .sortWithinPartitions(*columns)
    )


def cluster_warehouse_tables(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    fact_columns: Sequence[str] = ("attacktype_id", "targettype_id", "location_id"),
    location_columns: Sequence[str] = ("region_txt", "location_id"),
) -> DataFrame:
    """Write a new, clustered version of the warehouse and return its facts with their regions."""
    source = open_star(spark, data_dir)
    tables = source.tables()
    tables[FACT_EVENTS] = cluster_by(source.facts, fact_columns)
    tables[DIM_LOCATION] = cluster_by(source[DIM_LOCATION], location_columns)
    target_dir = target_dir or generate_unique_path(spark, "warehouse")
    layout = list(fact_columns), list(location_columns)
    star = source.write_successor(target_dir, "layout", tables, layout).star()
    return star.attach(star.facts, LOCATION_FK, how="left").select(
        *FACT_EVENTS.columns, "region_txt"
    )


def compact_deliveries(
    spark: SparkSession,
    warehouse_dir: str,
    small_bytes: int = SMALL_DELIVERY_BYTES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compact small deliveries in place and return all facts with a ``compacted`` flag.

    Larger deliveries and those listed in ``keep`` are left unchanged, and compacted ones still
    count as loaded. Streaming loads compact automatically every few dozen batches.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    log.info("Merged %d deliveries", warehouse.compact(STAR_TABLES, small_bytes, keep))
    fact_dfs = [
        df.drop("delivery").withColumn("compacted", F.lit(is_compacted))
        for is_compacted, df in warehouse.scans(FACT_EVENTS).items()
    ]
    return reduce(DataFrame.union, fact_dfs)
