"""Incrementally load the secondary and news feeds into an existing warehouse.

Batch and streaming jobs share these functions; a stream calls them once per micro-batch.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.feeds import news_feed, secondary_feed
from tocsin.feeds.geocoding import geocode
from tocsin.operators.dimensions import (
    PARTIAL_FEED_SPEC,
    DimensionUpdate,
    filter_new_events,
    with_next_event_ids,
)
from tocsin.plans.report import LoadReport
from tocsin.schemas import DIM_LOCATION, FACT_EVENTS, GAZETTEER, NEWS_PAGES
from tocsin.sources import files
from tocsin.sources.csv_files import read_secondary_csv
from tocsin.sources.news_pages import explode_articles
from tocsin.sources.tables import read_feed, read_table
from tocsin.sources.warehouse import Warehouse, open_star, open_or_copy_warehouse
from tocsin.workspace import (
    run_concurrently,
    generate_unique_path,
    intermediate_scope,
    materialize_with_count,
    materialize_with_metrics,
)


def load_secondary_feed(
    warehouse: Warehouse, records: DataFrame, delivery: str
) -> LoadReport:
    """Append one fact per accepted record, assigning event ids after the current maximum."""
    if delivery in warehouse.deliveries:
        return LoadReport(delivery, already_loaded=True).logged()
    existing = warehouse.star()
    with intermediate_scope(warehouse.spark):
        validated, n_read = materialize_with_count(secondary_feed.validate(records))
        incidents = secondary_feed.as_incidents(secondary_feed.accepted(validated))
        n_rejected, dim_update, incidents_with_ids = run_concurrently(
            warehouse.spark,
            lambda: warehouse.quarantine(
                "secondary", delivery, secondary_feed.rejected(validated)
            ),
            lambda: DimensionUpdate.of(incidents, existing, PARTIAL_FEED_SPEC),
            lambda: with_next_event_ids(incidents, existing.facts),
        )
        tables = {
            **dim_update.additions,
            FACT_EVENTS: dim_update.facts(incidents_with_ids),
        }
        loaded_counts = warehouse.append(delivery, tables)
    return LoadReport(delivery, n_read, n_rejected, loaded_counts).logged()


def load_secondary_csv(
    spark: SparkSession,
    csv_path: str,
    warehouse_dir: str,
    delivery: str | None = None,
    one_line_records: bool = False,
) -> LoadReport:
    """Append the secondary-feed CSV files at ``csv_path`` that have not been loaded yet.

    The records have no deduplication key, so loaded files are tracked instead. A file modified
    since it was loaded raises an error. Pass a new ``delivery`` name to force loading all files.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    fingerprints = files.fingerprint_files(spark, csv_path)
    if delivery is None:
        fingerprints = warehouse.deliveries.unseen(fingerprints)
        delivery = f"secondary-{files.short_digest(fingerprints)}"
    if not fingerprints:
        return LoadReport(delivery, already_loaded=True).logged()
    records = read_secondary_csv(spark, list(fingerprints), one_line_records)
    warehouse.deliveries.claim(delivery, fingerprints)
    return load_secondary_feed(warehouse, records, delivery)


def load_news_pages(
    warehouse: Warehouse, pages: DataFrame, gazetteer: DataFrame, delivery: str
) -> LoadReport:
    """Append one fact per accepted article whose id is not already in the warehouse.

    Articles are deduplicated against the fact table, so seen ids never expire. Duplicate articles
    can still add dimension members, and only new outlets are geocoded.
    """
    if delivery in warehouse.deliveries:
        return LoadReport(delivery, already_loaded=True).logged()
    existing = warehouse.star()
    with intermediate_scope(warehouse.spark):
        is_accepted = F.col("status") == "accepted"
        validated, metrics = materialize_with_metrics(
            news_feed.validate(explode_articles(pages.select("fetch_id", "payload"))),
            n_read=F.count("*"),
            n_rejected=F.count_if(~is_accepted),
            lowest_id=F.min("event_id"),
            highest_id=F.max("event_id"),
        )
        incidents = news_feed.to_incidents(news_feed.get_accepted_records(validated))
        # Filtering on the id range lets the scan skip nearly all files of a large fact table.
        in_range = F.col("event_id").between(
            metrics["lowest_id"], metrics["highest_id"]
        )
        _, dim_update, (new_events, _) = run_concurrently(
            warehouse.spark,
            lambda: warehouse.quarantine(
                "news", delivery, news_feed.rejected(validated)
            ),
            lambda: DimensionUpdate.of(incidents, existing, PARTIAL_FEED_SPEC),
            lambda: materialize_with_count(
                filter_new_events(incidents, existing.facts.where(in_range))
            ),
        )
        tables = {**dim_update.additions, FACT_EVENTS: dim_update.facts(new_events)}
        tables[DIM_LOCATION] = geocode(
            tables[DIM_LOCATION], gazetteer, "city", balanced=True
        )
        loaded_counts = warehouse.append(delivery, tables)
    return LoadReport(
        delivery, metrics["n_read"], metrics["n_rejected"], loaded_counts
    ).logged()


def assign_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event id that each accepted secondary-feed record would get if loaded now."""
    incoming = secondary_feed.conform_secondary(spark, data_dir).selectExpr(
        "src_order AS arrival"
    )
    records_with_ids = with_next_event_ids(incoming, open_star(spark, data_dir).facts)
    return records_with_ids.withColumnRenamed("arrival", "src_order")


def insert_new_facts(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Backfill news pages into a copy of the warehouse; return the facts from all backfills."""
    warehouse = open_or_copy_warehouse(
        spark, data_dir, target_dir or generate_unique_path(spark, "warehouse")
    )
    pages = read_feed(spark, data_dir, NEWS_PAGES)
    delivery = f"news-backlog-{uuid.uuid4().hex}"
    load_news_pages(warehouse, pages, read_table(spark, data_dir, GAZETTEER), delivery)
    return warehouse.added_by("news-backlog").facts
