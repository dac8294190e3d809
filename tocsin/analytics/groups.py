"""Perpetrator group activity reports. Group ids that share a name are treated as one group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tocsin.functions.measures import (
    centroid_from_partial_aggs,
    centroid_partial_aggs,
    total,
    totals,
)
from tocsin.functions.text import is_known
from tocsin.operators.ranking import asc_nulls_last_keys, top_per_group
from tocsin.operators.star import Star, explode_scope
from tocsin.schemas import (
    CASUALTY_COLUMNS,
    DATE_FK,
    DIM_DATE,
    DIM_LOCATION,
    GROUP_FKS,
    LOCATION_FK,
    PRIMARY_GROUP_FK,
    GROUP_ID_COLUMNS,
    GROUP_NAME_COLUMNS,
    TARGET_TYPE_FK,
)
from tocsin.sources.sinks import publish_json
from tocsin.sources.warehouse import open_star
from tocsin.workspace import resolve_output_path


def rank_most_active_groups(
    star: Star, limit: int | None, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each region's top primary groups by event count, with rank and event centroid."""
    region_keys = [*scope, "region_txt"]
    by_group_id = (
        star.events("event_id", "primary_group_id", inner=[LOCATION_FK])
        .groupBy(*region_keys, "primary_group_id")
        .agg(F.count("event_id").alias("event_count"), *centroid_partial_aggs())
    )
    by_group_name = (
        explode_scope(star.label(by_group_id, PRIMARY_GROUP_FK), scope)
        .groupBy(*region_keys, "group_name")
        .agg(total("event_count"), *centroid_from_partial_aggs())
    )
    sort_order = [F.desc("event_count"), *asc_nulls_last_keys("group_name")]
    return top_per_group(by_group_name, region_keys, sort_order, limit).selectExpr(
        *region_keys,
        "int(rank) AS rank",
        "group_name",
        "event_count",
        "avg_lat",
        "avg_lon",
    )


def most_active_groups_by_region(
    spark: SparkSession, data_dir: str, region: str | None = None, limit: int | None = 5
) -> DataFrame:
    """Return the groups with the most events in each matching region."""
    return rank_most_active_groups(
        open_star(spark, data_dir).in_places(region=region), limit
    )


def groups_in_same_attack(
    spark: SparkSession,
    data_dir: str,
    event_id: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """List the groups involved in any role, for one event or every event, and write as JSON."""
    star = open_star(spark, data_dir).with_spread_facts()
    event_filter = (
        F.isnotnull("event_id") if event_id is None else F.col("event_id") == event_id
    )
    # Keep the primary role even when null, so events without groups still appear in the output.
    roles = (
        star.facts.where(event_filter)
        .select(
            "event_id",
            F.posexplode(F.array(*GROUP_ID_COLUMNS)).alias(
                "role", PRIMARY_GROUP_FK.column
            ),
        )
        .where(f"role = 0 OR {PRIMARY_GROUP_FK.column} IS NOT NULL")
    )
    groups_by_event = (
        star.attach(roles, PRIMARY_GROUP_FK, how="left")
        .groupBy("event_id")
        .agg(F.sort_array(F.collect_set("group_name")).alias("groups_involved"))
    )
    return publish_json(
        groups_by_event, resolve_output_path(spark, output_dir, "groups_in_same_attack")
    )


def group_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each group over all three roles: activity, casualties, countries and top target."""
    star = open_star(spark, data_dir)
    country_target_cols = ["country_txt", "targettype_name"]
    year_range_aggs = [
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    ]
    sum_aggs = totals("n_events", "n_primary", *CASUALTY_COLUMNS)
    by_group_combination = (
        star.events(
            *GROUP_ID_COLUMNS,
            *CASUALTY_COLUMNS,
            left=[DATE_FK, TARGET_TYPE_FK, LOCATION_FK],
        )
        .withColumns({"first_year": F.col("iyear"), "last_year": F.col("iyear")})
        .groupBy(*GROUP_ID_COLUMNS, *country_target_cols)
        .agg(
            F.count("*").alias("n_events"), *totals(*CASUALTY_COLUMNS), *year_range_aggs
        )
    )
    # Aggregate to at most one row per group, country and target type.
    by_country_target = (
        star.attach(by_group_combination, *GROUP_FKS, how="left")
        .withColumn("member", F.explode(F.array_distinct(F.array(*GROUP_NAME_COLUMNS))))
        .where("member IS NOT NULL")
        .withColumn("n_primary", F.expr("if(member = group_name, n_events, 0)"))
        .groupBy(F.col("member").alias("group_name"), *country_target_cols)
        .agg(*sum_aggs, *year_range_aggs)
    )
    target_event_count = F.sum("n_events").over(
        Window.partitionBy("group_name", "targettype_name")
    )
    target_sort_key = F.when(
        F.isnotnull("targettype_name"), F.struct(-target_event_count, "targettype_name")
    )
    return (
        by_country_target.repartition("group_name")
        .withColumn("preference", target_sort_key)
        .groupBy("group_name")
        .agg(
            *sum_aggs,
            *year_range_aggs,
            F.count_distinct("country_txt").alias("n_countries"),
            F.min_by("targettype_name", "preference").alias("top_target"),
        )
    )


def group_attack_waves(
    spark: SparkSession, data_dir: str, quiet_days: int = 30
) -> DataFrame:
    """Sessionize each named group's events into waves split by gaps longer than ``quiet_days``.

    Facts are pre-aggregated by day, so even the largest group's window partition is bounded by the
    number of calendar days.
    """
    star = open_star(spark, data_dir).with_real_dates().with_named_groups()
    daily_totals = (
        star.events("nkill", inner=[DATE_FK, PRIMARY_GROUP_FK])
        .groupBy("group_name", "event_date")
        .agg(F.count("*").alias("n_events"), total("nkill"))
    )
    group_window = Window.partitionBy("group_name").orderBy("event_date")
    is_new_wave = (
        F.datediff("event_date", F.lag("event_date").over(group_window)) > quiet_days
    )
    return (
        daily_totals.withColumn("starts_wave", is_new_wave)
        .withColumn("wave", F.count_if("starts_wave").over(group_window))
        .groupBy("group_name", "wave")
        .agg(
            F.min("event_date").alias("first_day"),
            F.max("event_date").alias("last_day"),
            total("n_events"),
            F.count("*").alias("n_days"),
            F.max("n_events").alias("busiest_day_events"),
            total("nkill"),
        )
        .drop("wave")
    )


def group_spread_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the countries each named group entered, returned to and left in each active year.

    An event in a known country counts once for each group involved, regardless of role. Each year
    is compared with the group's previous active year, regardless of the gap between them.
    """
    star = (
        open_star(spark, data_dir)
        .with_named_groups()
        .where(DIM_DATE, "iyear IS NOT NULL")
        .where(DIM_LOCATION, is_known("country_txt"))
    )
    by_group_combination = (
        star.events(*GROUP_ID_COLUMNS, inner=[DATE_FK, LOCATION_FK])
        .groupBy(*GROUP_ID_COLUMNS, "iyear", "country_txt")
        .agg(F.count("*").alias("n_events"))
    )
    # Aggregate to at most one row per group, year and country.
    by_year_country = (
        star.attach(by_group_combination, *GROUP_FKS, how="left")
        .withColumn(
            "member",
            F.explode(F.array_distinct(F.array_compact(F.array(*GROUP_NAME_COLUMNS)))),
        )
        .groupBy(F.col("member").alias("group_name"), "iyear", "country_txt")
        .agg(total("n_events"))
        .repartition("group_name")
    )
    first_year = F.min("iyear").over(Window.partitionBy("group_name", "country_txt"))
    group_window = Window.partitionBy("group_name").orderBy("iyear")
    return (
        by_year_country.withColumn("is_first", F.col("iyear") == first_year)
        .groupBy("group_name", "iyear")
        .agg(
            total("n_events"),
            F.expr("sort_array(collect_list(country_txt)) AS countries"),
            F.expr(
                "sort_array(collect_list(country_txt) FILTER (WHERE is_first)) AS entered"
            ),
        )
        .withColumn("previous_year", F.lag("iyear").over(group_window))
        .withColumn(
            "before", F.coalesce(F.lag("countries").over(group_window), F.array())
        )
        .selectExpr(
            "group_name",
            "iyear",
            "n_events",
            "bigint(size(countries)) AS n_countries",
            "previous_year",
            "entered",
            "array_except(countries, concat(entered, before)) AS returned",
            "array_except(before, countries) AS departed",
        )
    )
