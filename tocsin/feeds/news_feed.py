"""News feed ingestion. Each article is mapped to an event located at its outlet."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.feeds.geocoding import geocode
from tocsin.functions.cells import parse_id
from tocsin.functions.dates import date_parts, parse_iso_date
from tocsin.operators.ranking import first_per_key
from tocsin.schemas import (
    COORDINATE_COLUMNS,
    CASUALTY_COLUMNS,
    GAZETTEER,
    NEWS_PAGES,
    UNKNOWN,
)
from tocsin.sources.news_pages import explode_articles, unreadable_pages
from tocsin.sources.sinks import save_table
from tocsin.sources.tables import read_feed, read_table
from tocsin.workspace import materialize, resolve_output_path

log = logging.getLogger(__name__)

NEWS_ATTACK_TYPE = "General"
STATUSES = ("accepted", "bad_uri", "no_date", "bad_date")
ARRIVAL_ORDER = ("fetch_id", "article_pos")


def validate(articles: DataFrame) -> DataFrame:
    """Add the parsed ``event_id`` and ``day`` and a validation ``status`` from ``STATUSES``."""
    status = F.expr("""CASE WHEN event_id IS NULL THEN 'bad_uri'
                WHEN coalesce(article_date, '') = '' THEN 'no_date'
                WHEN day IS NULL THEN 'bad_date'
                ELSE 'accepted' END""")
    parsed = articles.withColumns(
        {"event_id": parse_id("uri"), "day": parse_iso_date("article_date")}
    )
    return parsed.withColumn("status", status)


def get_accepted_records(validated: DataFrame) -> DataFrame:
    """Return accepted articles with a typed ``article_date`` and null outlets set to ``UNKNOWN``.

    Duplicates are retained.
    """
    return (
        validated.where("status = 'accepted'")
        .withColumn("article_date", F.col("day"))
        .fillna(UNKNOWN, ["outlet"])
        .drop("uri", "day", "status")
    )


def rejected(validated: DataFrame) -> DataFrame:
    """Return articles with a malformed id or date.

    Undated articles are expected, so they are skipped rather than rejected.
    """
    return validated.where("status IN ('bad_uri', 'bad_date')").selectExpr(
        *ARRIVAL_ORDER, "uri", "article_date", "outlet", "status AS reason"
    )


def extract_accepted_articles(pages: DataFrame, with_text: bool = False) -> DataFrame:
    """Extract the accepted articles from a batch or streaming DataFrame of pages."""
    return get_accepted_records(validate(explode_articles(pages, with_text)))


def deduplicate_articles(articles: DataFrame) -> DataFrame:
    """Deduplicate accepted articles by ``event_id``, keeping the earliest arrival."""
    return first_per_key(articles, ["event_id"], ARRIVAL_ORDER)


def to_incidents(articles: DataFrame) -> DataFrame:
    """Map accepted articles to the incident schema, with null coordinates and outlet as city."""
    return articles.select(
        F.struct(*ARRIVAL_ORDER).alias("arrival"),
        "event_id",
        *date_parts("article_date"),
        F.lit(UNKNOWN).alias("region_txt"),
        F.lit(UNKNOWN).alias("country_txt"),
        F.col("outlet").alias("city"),
        *(F.lit(None).cast("double").alias(name) for name in COORDINATE_COLUMNS),
        F.lit(NEWS_ATTACK_TYPE).alias("attacktype_name"),
        F.lit(UNKNOWN).alias("group_name"),
        *(F.lit(0).alias(name) for name in CASUALTY_COLUMNS),
    )


def scan_news_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the articles from all landed pages and write a report of unreadable pages."""
    pages = read_feed(spark, data_dir, NEWS_PAGES)
    report_path = resolve_output_path(spark, output_dir, "unreadable_pages")
    n_unreadable = save_table(unreadable_pages(pages), report_path)
    if n_unreadable:
        log.warning("%d news pages are unreadable; see %s", n_unreadable, report_path)
    return explode_articles(pages.select("fetch_id", "payload"), with_text=True)


def conform_articles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every article's status, with conformed values if accepted, and quarantine rejects."""
    pages = read_feed(spark, data_dir, NEWS_PAGES).select("fetch_id", "payload")
    validated = materialize(validate(explode_articles(pages)))
    save_table(
        rejected(validated), resolve_output_path(spark, output_dir, "news_quarantine")
    )
    is_accepted = F.col("status") == "accepted"
    return validated.select(
        *ARRIVAL_ORDER,
        "status",
        F.when(is_accepted, F.col("event_id")).alias("event_id"),
        *date_parts(F.when(is_accepted, F.col("day"))),
        F.when(is_accepted, F.coalesce("outlet", F.lit(UNKNOWN))).alias("city"),
    )


def geocode_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each news outlet with its article count and coordinates."""
    outlets = (
        explode_articles(read_feed(spark, data_dir, NEWS_PAGES))
        .groupBy(F.coalesce("outlet", F.lit(UNKNOWN)).alias("place_name"))
        .agg(F.count("*").alias("n_articles"))
    )
    return geocode(
        outlets, read_table(spark, data_dir, GAZETTEER), "place_name", balanced=True
    )
