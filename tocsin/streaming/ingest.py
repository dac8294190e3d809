"""Stream news pages and secondary feed files from landing directories into the warehouse.

A warehouse supports only one writer at a time, so do not run these jobs concurrently.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tocsin.plans.incremental import load_news_pages, load_secondary_feed
from tocsin.schemas import GAZETTEER, STAR_TABLES
from tocsin.sources.csv_files import (
    SECONDARY_HEADERS,
    read_secondary_batch,
    stream_landed_files,
)
from tocsin.sources.news_pages import stream_pages
from tocsin.sources.tables import read_table
from tocsin.sources.warehouse import Warehouse
from tocsin.streaming.runner import (
    POLL_SECONDS,
    checkpoint_path,
    split_batch_by_fetch_id,
    start_foreach_batch,
)

NEWS_STREAM = "news-stream"
SECONDARY_STREAM = "secondary-stream"


def ingest_pages(
    pages_df: DataFrame,
    warehouse_factory: Callable[[SparkSession], Warehouse],
    gazetteer_dir: str,
    checkpoint_dir: str,
    poll_seconds: int | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Ingest pages from any streaming source, reopening the warehouse and gazetteer per batch."""

    def load_batch(batch_df: DataFrame, delivery: str) -> None:
        session = batch_df.sparkSession
        gazetteer_df = read_table(session, gazetteer_dir, GAZETTEER)
        warehouse = warehouse_factory(session)
        for step_df, step_delivery in split_batch_by_fetch_id(
            batch_df, delivery, files_per_batch
        ):
            load_news_pages(warehouse, step_df, gazetteer_df, step_delivery)
            warehouse.compact_if_due(STAR_TABLES)

    return start_foreach_batch(
        pages_df, checkpoint_dir, NEWS_STREAM, load_batch, poll_seconds
    )


def start_news_ingest(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    gazetteer_dir: str,
    poll_seconds: int | None = POLL_SECONDS,
    page_format: str = "parquet",
    files_per_batch: int | None = None,
    checkpoint_dir: str | None = None,
) -> StreamingQuery:
    """Start a stream that loads incoming news pages as geocoded facts, deduplicated by article.

    If ``poll_seconds`` is None or 0, the stream processes all available pages and stops.
    """
    return ingest_pages(
        stream_pages(spark, landing_dir, page_format),
        lambda session: Warehouse(session, warehouse_dir),
        gazetteer_dir,
        checkpoint_dir or checkpoint_path(warehouse_dir, NEWS_STREAM),
        poll_seconds,
        files_per_batch,
    )


def start_secondary_ingest(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    poll_seconds: int | None = POLL_SECONDS,
    headers: Sequence[str] = tuple(SECONDARY_HEADERS.values()),
    files_per_batch: int | None = None,
    checkpoint_dir: str | None = None,
) -> StreamingQuery:
    """Start a stream that loads secondary feed CSV files with the given ``headers`` exactly once.

    Processed files are tracked only in the checkpoint, so reuse the same ``checkpoint_dir`` when
    migrating to a successor warehouse.
    """

    def load_batch(batch_df: DataFrame, delivery: str) -> None:
        warehouse = Warehouse(batch_df.sparkSession, warehouse_dir)
        load_secondary_feed(
            warehouse, read_secondary_batch(batch_df, headers), delivery
        )
        warehouse.compact_if_due(STAR_TABLES)

    files_df = stream_landed_files(spark, landing_dir, files_per_batch)
    checkpoint_dir = checkpoint_dir or checkpoint_path(warehouse_dir, SECONDARY_STREAM)
    return start_foreach_batch(
        files_df, checkpoint_dir, SECONDARY_STREAM, load_batch, poll_seconds
    )
