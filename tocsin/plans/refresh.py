"""Rebuild the whole warehouse from the three feeds."""

from pyspark.sql import DataFrame, SparkSession

from tocsin.feeds import main_feed
from tocsin.plans.bulk_load import MAIN_DELIVERY, load_main_feed
from tocsin.plans.incremental import load_news_pages, load_secondary_feed
from tocsin.plans.report import LoadReport
from tocsin.plans.wide_table import with_dimension_values
from tocsin.quality.integrity import require_no_orphans
from tocsin.schemas import (
    FACT_EVENTS,
    GAZETTEER,
    INCIDENTS_RAW,
    NEWS_PAGES,
    SECONDARY_RAW,
)
from tocsin.sources import files
from tocsin.sources.tables import read_feed, read_table, table_path
from tocsin.sources.warehouse import Warehouse
from tocsin.workspace import generate_unique_path


def load_all_feeds(
    warehouse: Warehouse,
    main_records: DataFrame,
    secondary_records: DataFrame,
    news_pages: DataFrame,
    gazetteer: DataFrame,
) -> list[LoadReport]:
    """Load the feeds in order and check the foreign keys. A rerun skips feeds already loaded."""
    reports = [
        load_main_feed(warehouse, main_records),
        load_secondary_feed(warehouse, secondary_records, "secondary"),
        load_news_pages(warehouse, news_pages, gazetteer, "news"),
    ]
    require_no_orphans(warehouse.star())
    return reports


def refresh_all_feeds(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build a warehouse from all three feeds and return each fact with its source feed."""
    warehouse = Warehouse(
        spark, warehouse_dir or generate_unique_path(spark, "warehouse")
    )
    feeds = {
        MAIN_DELIVERY: INCIDENTS_RAW,
        "secondary": SECONDARY_RAW,
        "news": NEWS_PAGES,
    }
    for delivery, feed in feeds.items():
        warehouse.deliveries.claim(
            delivery, files.fingerprint_files(spark, table_path(data_dir, feed))
        )
    load_all_feeds(
        warehouse,
        main_feed.read_records(spark, data_dir),
        read_table(spark, data_dir, SECONDARY_RAW),
        read_feed(spark, data_dir, NEWS_PAGES),
        read_table(spark, data_dir, GAZETTEER),
    )
    facts = warehouse.read(FACT_EVENTS, with_delivery=True).withColumnRenamed(
        "delivery", "feed"
    )
    return with_dimension_values(
        warehouse.star().replace({FACT_EVENTS: facts}), leading=("feed", "event_id")
    )
