"""Detect likely duplicate records and names with fuzzy matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.feeds.secondary_feed import conform_secondary
from tocsin.functions.dates import try_make_date
from tocsin.functions.measures import total
from tocsin.functions.text import normalize_name, words
from tocsin.operators.edit_distance import one_edit_apart
from tocsin.operators.skew import skew_aware_join
from tocsin.schemas import DATE_FK, DIM_GROUP, DIM_LOCATION, FACT_EVENTS, LOCATION_FK
from tocsin.sources.warehouse import open_star
from tocsin.workspace import materialize

_PLACE_COLUMNS = ("country_txt", "city")


def _with_place_keys(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: normalize_name(name) for name in _PLACE_COLUMNS}
    ).dropna(subset=_PLACE_COLUMNS)


def match_secondary_to_stored(
    spark: SparkSession, data_dir: str, max_gap_days: int = 1
) -> DataFrame:
    """Match secondary-feed records to facts by place and death count, within ``max_gap_days``.

    Returns the number of candidate facts and the closest by date for each matched record. Facts
    are pre-aggregated by place, date and death count, so a record joins at most one row per day
    regardless of how many events its city has.
    """
    star = (
        open_star(spark, data_dir)
        .with_real_dates()
        .where(FACT_EVENTS, "event_id IS NOT NULL")
    )
    star = star.replace({DIM_LOCATION: _with_place_keys(star[DIM_LOCATION])})
    join_keys = [*_PLACE_COLUMNS, "nkill", "event_date"]
    candidates = (
        star.events("event_id", "nkill", inner=[DATE_FK, LOCATION_FK])
        .groupBy(join_keys)
        .agg(F.count("*").alias("n_candidates"), F.min("event_id").alias("event_id"))
    )
    exploded_records = (
        _with_place_keys(conform_secondary(spark, data_dir))
        .select("src_order", *_PLACE_COLUMNS, "nkill", try_make_date().alias("day"))
        .withColumn(
            "shift", F.explode(F.sequence(F.lit(-max_gap_days), F.lit(max_gap_days)))
        )
        .withColumn("event_date", F.date_add("day", "shift"))
    )
    return (
        skew_aware_join(
            exploded_records,
            candidates,
            join_keys,
            "inner",
            fan_out=2 * max_gap_days + 1,
        )
        .groupBy("src_order")
        .agg(
            total("n_candidates"),
            F.expr("min(struct(abs(shift) AS day_gap, event_id)) AS best"),
        )
        .select("src_order", "n_candidates", "best.event_id", "best.day_gap")
    )


def find_name_variants(groups: DataFrame) -> DataFrame:
    """Return pairs of groups whose lowercase alphanumeric names are within edit distance 1."""
    normalized = materialize(
        groups.withColumn("text", F.array_join(words("group_name"), "")).where(
            "text != ''"
        )
    )
    distinct_names = materialize(
        normalized.groupBy("text").agg(
            F.min("group_id").alias("text_id"), F.count("*").alias("n_ids")
        )
    )
    exact_matches = distinct_names.where("n_ids > 1").selectExpr(
        "text AS text_a", "text AS text_b"
    )
    name_pairs = materialize(exact_matches.unionByName(one_edit_apart(distinct_names)))

    groups_a, groups_b = (
        normalized.selectExpr(
            f"text AS text_{side}", f"struct(group_id, group_name) AS {side}"
        )
        for side in "ab"
    )
    return (
        skew_aware_join(
            groups_b,
            skew_aware_join(groups_a, name_pairs, "text_a", "inner"),
            "text_b",
            "inner",
        )
        .where("text_a != text_b OR a.group_id < b.group_id")
        .selectExpr(
            "least(a, b) AS a",
            "greatest(a, b) AS b",
            "int(text_a != text_b) AS distance",
        )
        .selectExpr(
            "a.group_id AS group_id_a",
            "b.group_id AS group_id_b",
            "a.group_name AS name_a",
            "b.group_name AS name_b",
            "distance",
        )
    )


def group_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name variants in the group dimension, which split a group's totals in rankings."""
    return find_name_variants(open_star(spark, data_dir)[DIM_GROUP])
