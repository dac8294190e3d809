"""Record linkage: identify records across the three feeds that describe the same incident.

A *report* can match an incident in the same city within a few days of its date. Match probability
is estimated without labelled pairs: each report is also compared with *control* days, too distant
to contain its incident, so any agreement there is due to chance. For each evidence pattern (day
lag, which fields agree, city activity level), the excess of observed over control matches gives
the share of true matches. Incidents are pre-aggregated by city, day and comparison fields to avoid
generating record pairs.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tocsin.feeds import main_feed, news_feed, secondary_feed
from tocsin.functions.cells import is_missing
from tocsin.functions.dates import try_make_date
from tocsin.functions.text import is_known, normalize_name
from tocsin.operators.mentions import find_mentions, normalize_phrase
from tocsin.operators.ranking import first_per_key, split_unique_and_duplicates
from tocsin.operators.skew import skew_aware_join
from tocsin.schemas import INCIDENTS_RAW, NEWS_PAGES
from tocsin.sources import files
from tocsin.sources.sinks import publish_table
from tocsin.sources.tables import read_feed
from tocsin.workspace import run_concurrently, materialize, resolve_output_path

COMPARISON_COLUMNS = ("group_key", "nkill", "nwound")
# Lag in days from incident to report: secondary feed dates can be slightly off in either
# direction, and news articles follow within three days.
SECONDARY_DAY_LAGS = (-2, -1, 0, 1, 2)
NEWS_DAY_LAGS = (0, 1, 2, 3)
CONTROL_DAY_LAGS = (-9, -8, -7, 7, 8, 9)
# Number of 64-bit words needed to store one bit per day of the year.
_DAY_BITMAP_WORDS = 6


def link_reports(
    reports: DataFrame,
    incidents: DataFrame,
    day_lags: Sequence[int],
    compare_cols: Sequence[str],
    evidence_path: str,
) -> DataFrame:
    """Return the most likely ``match`` and its ``confidence`` per ``record_id`` with a candidate.

    Both inputs need ``phrase`` (the city), ``country``, ``day`` and the ``compare_cols``; incidents
    also need ``master_id``. Records with different known countries are never linked. The estimated
    true-match rate of each evidence pattern is written to ``evidence_path``.
    """
    candidates = materialize(
        _find_candidates(
            reports, incidents, [*day_lags, *CONTROL_DAY_LAGS], compare_cols
        )
    )
    evidence_cols = ["agreement", "busyness", "gap"]
    is_control = F.col("gap").isin(*CONTROL_DAY_LAGS)
    stratum_window = Window.partitionBy("agreement", "busyness")
    baseline = F.sum(F.when(is_control, F.col("count")).otherwise(0)).over(
        stratum_window
    ) / len(CONTROL_DAY_LAGS)
    # Add one to the expected number of chance matches to avoid overconfidence in rare patterns.
    match_rates = publish_table(
        candidates.groupBy(evidence_cols)
        .count()
        .withColumn(
            "true_share", F.greatest(1 - (baseline + 1) / F.col("count"), F.lit(0.0))
        )
        .where(~is_control),
        evidence_path,
    )
    scored = skew_aware_join(
        candidates, match_rates, evidence_cols, "inner"
    ).selectExpr("record_id", "match", "true_share / n_tied AS confidence")
    return first_per_key(scored, ["record_id"], [F.desc("confidence"), "match"])


def _find_candidates(
    reports: DataFrame,
    incidents: DataFrame,
    day_lags: Sequence[int],
    compare_cols: Sequence[str],
) -> DataFrame:
    """For each report and lag, find the incidents on that day that agree on the most fields."""
    blocking_keys = ["phrase", "day"]
    report_days = materialize(
        _expand_to_candidate_days(reports, incidents, day_lags, compare_cols)
    )

    # Index each incident by its country ("" if missing) and by the wildcard "*". The extra "*"
    # entry and "" lookup are only generated on days when the other side of the join needs them.
    index_country = F.expr(
        "explode(array_compact(array(coalesce(country, ''), if(seeks_any, '*', NULL))))"
    )
    probe_country = F.expr(
        "explode(CASE WHEN country IS NULL THEN array('*')"
        " WHEN has_stateless THEN array(country, '') ELSE array(country) END)"
    )
    join_keys = [*blocking_keys, "country", "agreement", "signature"]
    candidate_days = report_days.groupBy(blocking_keys).agg(
        F.expr("bool_or(country IS NULL) AS seeks_any")
    )
    candidate_incidents = skew_aware_join(
        incidents, materialize(candidate_days), blocking_keys, "inner"
    )
    index = (
        _explode_match_keys(
            candidate_incidents.withColumn("country", index_country), compare_cols
        )
        .groupBy(join_keys)
        .agg(F.count("*").alias("n_tied"), F.min("master_id").alias("match"))
    )
    probes = _explode_match_keys(
        report_days.withColumn("country", probe_country), compare_cols
    )
    matches = skew_aware_join(
        probes, index, join_keys, "inner", fan_out=2 << len(compare_cols)
    )
    match_order = [F.bit_count("agreement").desc(), "n_tied", "agreement", "match"]
    return first_per_key(matches, ["record_id", "gap"], match_order).select(
        "record_id", "gap", "agreement", "busyness", "n_tied", "match"
    )


def _expand_to_candidate_days(
    reports: DataFrame,
    incidents: DataFrame,
    day_lags: Sequence[int],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return one row per report and lag (``gap``) whose ``day`` has incidents in the same city.

    Reports are joined to their city's yearly day bitmaps first, and only then exploded by lag.
    ``has_stateless`` is true if any incident on that day has no country.
    """
    years = F.array_distinct(
        F.array(*(F.year(F.date_sub("day", lag)) for lag in day_lags))
    )
    report_cols = ["record_id", "country", "phrase", "day", *compare_cols]
    report_years = reports.select(*report_cols, F.explode(years).alias("year"))
    first_year, last_year = report_years.agg(F.min("year"), F.max("year")).first()
    day_bitmaps = (
        incidents.withColumns({"year": F.year("day"), "nth": F.dayofyear("day")})
        .where(F.col("year").between(first_year, last_year))
        .groupBy("phrase", "year")
        .agg(
            F.floor(F.log2(F.count("*"))).alias("busyness"),
            _day_bitmap("true").alias("active"),
            _day_bitmap("coalesce(country, '') = ''").alias("stateless"),
        )
    )
    return (
        skew_aware_join(
            report_years, day_bitmaps, ["phrase", "year"], "inner", fan_out=2
        )
        .withColumn("gap", F.explode(F.lit(day_lags)))
        .withColumn("day", F.date_sub("day", "gap"))
        .where((F.year("day") == F.col("year")) & _is_day_in_bitmap("active"))
        .select(
            *report_cols,
            "gap",
            "busyness",
            _is_day_in_bitmap("stateless").alias("has_stateless"),
        )
    )


def _day_bitmap(condition: str) -> Column:
    """Aggregate the days of the year (``nth``) that satisfy ``condition`` into a bitmap."""
    word_exprs = (
        f"bit_or(if({condition} AND nth div 64 = {word_idx}, shiftleft(1L, nth % 64), 0L))"
        for word_idx in range(_DAY_BITMAP_WORDS)
    )
    return F.array(*map(F.expr, word_exprs))


def _is_day_in_bitmap(bitmap_col: str) -> Column:
    return F.expr(
        f"getbit({bitmap_col}[int(dayofyear(day) div 64)], dayofyear(day) % 64) = 1"
    )


def _explode_match_keys(df: DataFrame, compare_cols: Sequence[str]) -> DataFrame:
    """Explode each row into a bitmask and value hash per subset of its non-null compared fields."""
    subsets = []
    for mask in range(1 << len(compare_cols)):
        subset_cols = [name for bit, name in enumerate(compare_cols) if mask >> bit & 1]
        all_not_null = " AND ".join(
            ["true", *(f"{name} IS NOT NULL" for name in subset_cols)]
        )
        signature = (
            f"if({all_not_null}, xxhash64({', '.join(['0', *subset_cols])}), NULL)"
        )
        subsets.append(f"struct({mask} AS agreement, {signature} AS signature)")
    expanded = df.selectExpr("*", f"inline(array({', '.join(subsets)}))")
    return expanded.where("signature IS NOT NULL")


def _content_hash_id(prefix: str, columns: Sequence[str]) -> Column:
    """Build an ID from a content hash, so that duplicate records get the same ID."""
    return F.concat(F.lit(prefix), F.md5(F.to_json(F.struct(*columns))))


def _to_linkage_schema(
    records: DataFrame, master_id: Column, group_col: str
) -> DataFrame:
    country = F.nullif(normalize_phrase(normalize_name("country_txt")), F.lit(""))
    return records.select(
        F.col("src_order").alias("record_id"),
        master_id.alias("master_id"),
        F.when(~is_missing("city") & is_known("city"), normalize_phrase("city")).alias(
            "phrase"
        ),
        F.when(~is_missing("country_txt"), country).alias("country"),
        try_make_date().alias("day"),
        F.when(~is_missing(group_col), normalize_name(group_col)).alias("group_key"),
        "nkill",
        "nwound",
    )


def _read_main_records(spark: SparkSession, data_dir: str) -> DataFrame:
    records = main_feed.coerce_numeric(main_feed.read_records(spark, data_dir))
    source_id = F.concat(F.lit("main:"), "eventid")
    master_id = F.coalesce(source_id, _content_hash_id("main:", INCIDENTS_RAW.values))
    return _to_linkage_schema(records, master_id, "gname")


def _read_secondary_records(spark: SparkSession, data_dir: str) -> DataFrame:
    records = secondary_feed.conform_secondary(spark, data_dir)
    return _to_linkage_schema(
        records, _content_hash_id("secondary:", records.columns[1:]), "group_name"
    )


def _read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    articles = news_feed.extract_accepted_articles(
        read_feed(spark, data_dir, NEWS_PAGES), with_text=True
    )
    return news_feed.deduplicate_articles(articles).selectExpr(
        "event_id AS record_id",
        "concat('news:', event_id) AS master_id",
        "string(NULL) AS country",
        "article_date AS day",
        "title",
    )


def _get_latest_incidents(records: DataFrame) -> DataFrame:
    """Return the latest record with a city and date for each master ID."""
    valid_records = records.where("phrase != '' AND day IS NOT NULL")
    unique, duplicates = split_unique_and_duplicates(valid_records, "master_id")
    return unique.unionByName(
        first_per_key(duplicates, ["master_id"], [F.desc("record_id")])
    )


def _resolve_master_ids(
    records: DataFrame, links: DataFrame, min_confidence: float
) -> DataFrame:
    linked = records.join(
        links.where(F.col("confidence") >= min_confidence), "record_id", "left"
    )
    return linked.withColumn("master_id", F.coalesce("match", "master_id")).drop(
        "match"
    )


def resolve_events_across_feeds(
    spark: SparkSession,
    data_dir: str,
    min_confidence: float = 0.5,
    output_dir: str | None = None,
) -> DataFrame:
    """Assign a ``master_id`` to every main record, accepted secondary record and article.

    Records with the same publisher-assigned ID or identical content share a master ID directly.
    Secondary records are then linked to main feed incidents, and articles are linked to incidents
    from both feeds by the city in their title. ``record_id`` is a ``src_order`` or an article ID;
    ``confidence`` is null for unlinked records.
    """
    output_path = resolve_output_path(spark, output_dir, "event_resolution")
    main, secondary, articles = run_concurrently(
        spark,
        lambda: materialize(_read_main_records(spark, data_dir)),
        lambda: materialize(_read_secondary_records(spark, data_dir)),
        lambda: materialize(_read_articles(spark, data_dir)),
    )
    incidents = materialize(_get_latest_incidents(main))
    evidence_path = files.join(output_path, "secondary_evidence")
    links = link_reports(
        secondary, incidents, SECONDARY_DAY_LAGS, COMPARISON_COLUMNS, evidence_path
    )
    secondary = materialize(_resolve_master_ids(secondary, links, min_confidence))

    unlinked = secondary.where("confidence IS NULL").drop("confidence")
    incidents = incidents.unionByName(materialize(_get_latest_incidents(unlinked)))
    mentions = materialize(
        find_mentions(articles.drop("master_id"), "title", incidents)
    )
    links = link_reports(
        mentions, incidents, NEWS_DAY_LAGS, (), files.join(output_path, "news_evidence")
    )

    feeds = {
        "main": main.withColumn("confidence", F.lit(None).cast("double")),
        "secondary": secondary,
        "news": _resolve_master_ids(articles, links, min_confidence),
    }
    id_mappings = [
        df.selectExpr(f"'{feed}' AS feed", "record_id", "master_id", "confidence")
        for feed, df in feeds.items()
    ]
    return publish_table(
        reduce(DataFrame.union, id_mappings), files.join(output_path, "master_ids")
    )
