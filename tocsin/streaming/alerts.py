"""Streaming keyword alerts for saved news searches."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tocsin.feeds.news_feed import ARRIVAL_ORDER, extract_accepted_articles
from tocsin.functions.literals import matching_ids
from tocsin.functions.text import contains_phrase, fold_case
from tocsin.operators.ranking import first_per_key
from tocsin.schemas import (
    BIGINT,
    DATE_TYPE,
    NEWS_PAGES,
    SEARCH_REQUESTS,
    STRING,
    define_table,
)
from tocsin.sources import files
from tocsin.sources.deliveries import AppendOnlyTables
from tocsin.sources.news_pages import stream_pages
from tocsin.sources.requests import iter_request_chunks
from tocsin.sources.tables import read_table, table_path
from tocsin.streaming.runner import (
    split_batch_by_fetch_id,
    filter_new_rows,
    run_foreach_batch,
)
from tocsin.workspace import generate_unique_path

ALERTS = define_table(
    "alerts",
    request_id=BIGINT,
    event_id=BIGINT,
    fetch_id=BIGINT,
    title=STRING,
    article_date=DATE_TYPE,
)
_ALERT_KEY = ["request_id", "event_id"]


def find_first_matches(pages: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the earliest keyword match in the title or body for each saved search and article."""
    casefolded_cols = {f"folded_{name}": fold_case(name) for name in ("title", "body")}
    articles = extract_accepted_articles(pages, with_text=True).withColumns(
        casefolded_cols
    )
    text_cols = [F.col(name) for name in casefolded_cols]

    def match_articles(chunk: Iterable[Row]) -> DataFrame:
        predicates = {
            search.request_id: contains_phrase(text_cols, search.keywords)
            for search in chunk
        }
        return articles.withColumn("request_id", F.explode(matching_ids(predicates)))

    matches = reduce(
        DataFrame.union, map(match_articles, iter_request_chunks(searches))
    )
    return first_per_key(matches, _ALERT_KEY, ARRIVAL_ORDER).select(ALERTS.columns)


def stream_keyword_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_seconds: int | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream news pages and append one alert per saved news search and matching article.

    Matches are deduplicated against existing alerts, however late a duplicate arrives. Each batch
    reloads the saved searches. Call again with the same ``output_dir`` to resume.
    """
    alerts_dir = files.join(
        output_dir or generate_unique_path(spark, "output"), ALERTS.name
    )

    def append_alerts(batch_df: DataFrame, delivery: str) -> None:
        store = AppendOnlyTables(batch_df.sparkSession, alerts_dir)
        requests = read_table(batch_df.sparkSession, data_dir, SEARCH_REQUESTS)
        searches = requests.where("endpoint = 'news' AND keywords != ''")
        for pages, step_delivery in split_batch_by_fetch_id(
            batch_df, delivery, files_per_batch
        ):
            if step_delivery not in store.deliveries:
                matches = find_first_matches(pages, searches)
                existing_alerts = store.read(ALERTS)
                store.append(
                    step_delivery,
                    {ALERTS: filter_new_rows(matches, existing_alerts, _ALERT_KEY)},
                )
                store.compact_if_due([ALERTS])

    pages = stream_pages(spark, table_path(data_dir, NEWS_PAGES))
    run_foreach_batch(pages, alerts_dir, ALERTS.name, append_alerts, poll_seconds)
    return AppendOnlyTables(spark, alerts_dir).read(ALERTS)
