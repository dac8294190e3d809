"""Search ingested news articles and link them to the incidents they report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.feeds.news_feed import (
    ARRIVAL_ORDER,
    extract_accepted_articles,
    deduplicate_articles,
)
from tocsin.functions.measures import total
from tocsin.functions.text import contains_phrase, fold_case, is_known
from tocsin.operators.mentions import find_mentions, normalize_phrase
from tocsin.operators.ranking import validate_limit, top_rows
from tocsin.operators.skew import skew_aware_join
from tocsin.schemas import (
    DATE_FK,
    DIM_DATE,
    DIM_LOCATION,
    FACT_EVENTS,
    LOCATION_FK,
    NEWS_PAGES,
)
from tocsin.sources.tables import read_feed
from tocsin.sources.warehouse import open_star
from tocsin.workspace import materialize, materialize_with_metrics


def search_news_articles(
    spark: SparkSession,
    data_dir: str,
    phrase: str | None = "curfew%kelmorath",
    limit: int | None = None,
) -> DataFrame:
    """Return articles whose first received version contains a phrase in its title or body."""
    articles_df = extract_accepted_articles(
        read_feed(spark, data_dir, NEWS_PAGES), with_text=True
    )
    # Deduplication needs every version, but only matching rows need their text shuffled.
    hit_payload = F.when(
        contains_phrase([fold_case("title"), fold_case("body")], phrase),
        F.struct("article_date", "outlet", "title", "body"),
    )
    deduplicated_df = deduplicate_articles(
        articles_df.select("event_id", *ARRIVAL_ORDER, hit_payload.alias("hit"))
    )
    hits_df = deduplicated_df.where("hit IS NOT NULL").select("event_id", "hit.*")
    return top_rows(hits_df, ["event_id"], limit) if validate_limit(limit) else hits_df


def link_news_to_incidents(
    spark: SparkSession, data_dir: str, max_lag_days: int = 3
) -> DataFrame:
    """Link each article to incidents up to ``max_lag_days`` earlier in cities named in its title.

    Each row has the count of linked facts and the latest one. Facts are pre-aggregated by city and
    day, so cities with many incidents do not increase the join fan-out.
    """
    articles_df = extract_accepted_articles(
        read_feed(spark, data_dir, NEWS_PAGES), with_text=True
    )
    headlines_df, date_bounds = materialize_with_metrics(
        deduplicate_articles(articles_df).selectExpr(
            "event_id AS article_id", "article_date", "title"
        ),
        first=F.min(F.unix_date("article_date")) - max_lag_days,
        last=F.max(F.unix_date("article_date")),
    )
    star = (
        open_star(spark, data_dir)
        .with_real_dates()
        .where(
            DIM_DATE,
            F.unix_date("event_date").between(
                date_bounds["first"], date_bounds["last"]
            ),
        )
        .where(DIM_LOCATION, is_known("city") & is_known("country_txt"))
        .where(FACT_EVENTS, "event_id IS NOT NULL")
    )
    daily_city_counts_df = materialize(
        star.events("event_id", inner=[DATE_FK, LOCATION_FK])
        .groupBy(normalize_phrase("city").alias("phrase"), "event_date")
        .agg(F.count("*").alias("n_linked"), F.min("event_id").alias("event_id"))
    )
    candidates_df = (
        materialize(find_mentions(headlines_df, "title", daily_city_counts_df))
        .withColumn("lag_days", F.explode(F.sequence(F.lit(0), F.lit(max_lag_days))))
        .withColumn("event_date", F.date_sub("article_date", "lag_days"))
    )
    return (
        skew_aware_join(
            candidates_df,
            daily_city_counts_df,
            ["phrase", "event_date"],
            "inner",
            fan_out=max_lag_days + 1,
        )
        .groupBy("article_id")
        .agg(total("n_linked"), F.min(F.struct("lag_days", "event_id")).alias("latest"))
        .select("article_id", "n_linked", "latest.event_id", "latest.lag_days")
    )
