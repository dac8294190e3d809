"""Streaming aggregations over the feeds, maintained in summary tables.

Each job streams its source table's files, processes all available input and returns the totals.
Call it again with the same ``output_dir`` to resume, or set ``poll_seconds`` to keep it running.
No job uses a watermark, because records can arrive years late and must still be counted.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.feeds import news_feed, secondary_feed
from tocsin.functions.dates import try_make_date, utc_date, utc_hour
from tocsin.functions.measures import total
from tocsin.schemas import (
    BIGINT,
    DATE_TYPE,
    NEWS_PAGES,
    SECONDARY_RAW,
    STRING,
    Table,
    define_table,
)
from tocsin.sources import files
from tocsin.sources.deliveries import AppendOnlyTables
from tocsin.sources.news_pages import explode_articles
from tocsin.sources.summaries import SummaryTable
from tocsin.sources.tables import stream_table
from tocsin.streaming.runner import filter_new_rows, run_foreach_batch
from tocsin.workspace import generate_unique_path, materialize

LATE_THRESHOLD_DAYS = 2
WINDOW_DAYS = 7

SIGHTINGS = define_table(
    "article_sightings", event_id=BIGINT, article_date=DATE_TYPE, outlet=STRING
)
DAILY_COUNTS = define_table(
    "daily_outlet_counts",
    article_date=DATE_TYPE,
    outlet=STRING,
    n_arrivals=BIGINT,
    n_articles=BIGINT,
    n_late=BIGINT,
)


def run_summary_stream(
    agg_df: DataFrame,
    name: str,
    keys: Sequence[str],
    output_dir: str | None,
    poll_seconds: int | None,
) -> DataFrame:
    """Upsert a streaming aggregation into the summary table ``name`` and return that table."""
    spark = agg_df.sparkSession
    folder = output_dir or generate_unique_path(spark, "output")
    table = Table(name, agg_df.schema.toNullable())

    def upsert_batch(updates_df: DataFrame, delivery: str) -> None:
        summary = SummaryTable(updates_df.sparkSession, folder, table, keys)
        if delivery in summary.deliveries:
            # A replayed batch must still be computed, or the streaming state would not advance.
            updates_df.write.format("noop").mode("append").save()
        else:
            summary.upsert(delivery, updates_df)

    run_foreach_batch(
        agg_df, folder, name, upsert_batch, poll_seconds, output_mode="update"
    )
    return SummaryTable(spark, folder, table, keys).read()


def count_articles(pages: DataFrame, delivery: str, folder: str) -> None:
    """Add a batch of pages to the daily counts, storing seen IDs in a table for deduplication."""
    spark, keys = pages.sparkSession, SIGHTINGS.values
    dedup_store = AppendOnlyTables(spark, files.join(folder, SIGHTINGS.name))
    if delivery in dedup_store.deliveries:
        return
    is_late = F.datediff(utc_date("fetched_at"), "article_date") > LATE_THRESHOLD_DAYS
    arrival_counts_df = materialize(
        news_feed.extract_accepted_articles(pages)
        .groupBy(SIGHTINGS.columns)
        .agg(F.count("*").alias("n_arrivals"), F.count_if(is_late).alias("n_late"))
    )
    keys_df = arrival_counts_df.select(SIGHTINGS.columns)
    new_df = materialize(
        filter_new_rows(keys_df, dedup_store.read(SIGHTINGS), SIGHTINGS.columns)
    )
    increments_df = arrival_counts_df.unionByName(
        new_df.withColumn("n_articles", F.lit(1)), True
    )
    # Write the counts before the IDs, or a retry would find no new articles to count.
    SummaryTable(spark, folder, DAILY_COUNTS, keys).add(delivery, increments_df)
    dedup_store.append(delivery, {SIGHTINGS: new_df})
    dedup_store.compact_if_due([SIGHTINGS])


def compute_feed_health(pages: DataFrame) -> DataFrame:
    """Count pages, poller restarts, empty pages and articles by status for each UTC fetch hour."""
    articles_df = news_feed.validate(explode_articles(pages, keep_empty_pages=True))
    is_page_start = "coalesce(article_pos, 0) = 0"
    metric_conditions = {
        "n_pages": is_page_start,
        "n_restarts": f"{is_page_start} AND page_no = 1",
        "n_empty_pages": "article_pos IS NULL",
        **{
            f"n_{status}": f"article_pos IS NOT NULL AND status = '{status}'"
            for status in news_feed.STATUSES
        },
    }
    return articles_df.groupBy(utc_hour("fetched_at").alias("hour_start")).agg(
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in metric_conditions.items()
        )
    )


def compute_rolling_country_counts(raw_df: DataFrame) -> DataFrame:
    """Count accepted secondary feed records and deaths per country over a window sliding daily."""
    accepted_df = secondary_feed.accepted(secondary_feed.validate(raw_df))
    return (
        accepted_df.select("country_txt", "nkill", try_make_date().alias("day"))
        .withColumn("later", F.expr(f"explode(sequence(0, {WINDOW_DAYS - 1}))"))
        .groupBy("country_txt", F.date_add("day", "later").alias("last_day"))
        .agg(F.count("*").alias("n_events"), total("nkill"))
    )


def stream_daily_outlet_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_seconds: int | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain daily article counts per outlet, including late and duplicate arrivals."""
    folder = output_dir or generate_unique_path(spark, "output")
    pages_df = stream_table(spark, data_dir, NEWS_PAGES, files_per_batch)
    batch_handler = partial(count_articles, folder=folder)
    run_foreach_batch(pages_df, folder, DAILY_COUNTS.name, batch_handler, poll_seconds)
    return SummaryTable(spark, folder, DAILY_COUNTS, SIGHTINGS.values).read()


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_seconds: int | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain hourly news feed metrics on empty pages, poller restarts and rejected articles."""
    health_df = compute_feed_health(
        stream_table(spark, data_dir, NEWS_PAGES, files_per_batch)
    )
    return run_summary_stream(
        health_df, "feed_health", ["hour_start"], output_dir, poll_seconds
    )


def stream_rolling_country_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_seconds: int | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain rolling seven-day incident and death counts per country as records arrive."""
    counts_df = compute_rolling_country_counts(
        stream_table(spark, data_dir, SECONDARY_RAW, files_per_batch)
    )
    keys = ["last_day", "country_txt"]
    return run_summary_stream(
        counts_df, "rolling_country_counts", keys, output_dir, poll_seconds
    )
