"""Casualty reports by location, perpetrator group and attack type."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.literals import create_local_df
from tocsin.functions.measures import centroid, severity, totals
from tocsin.operators.ranking import asc_nulls_last_keys, top_rows
from tocsin.operators.star import Star, explode_scope
from tocsin.schemas import (
    ATTACK_TYPE_FK,
    CASUALTY_COLUMNS,
    DATE_FK,
    FACT_EVENTS,
    LOCATION_FK,
    PRIMARY_GROUP_FK,
)
from tocsin.sources.sinks import publish_json
from tocsin.sources.warehouse import open_star
from tocsin.workspace import resolve_output_path

# The rank error of an approximate percentile is at most the row count divided by this value.
PERCENTILE_ACCURACY = 5000


def _fact_severity() -> Column:
    return severity(F.col("nkill"), F.col("nwound"))


def most_lethal_attack_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank attack types by total severity and write the result as JSON.

    Deaths and injuries are summed separately, so a fact row with one null count still contributes
    the other.
    """
    casualty_aggs = [F.sum(name).alias(name) for name in CASUALTY_COLUMNS]
    scores = (
        open_star(spark, data_dir)
        .totals_by(ATTACK_TYPE_FK, *casualty_aggs)
        .groupBy(F.col("attacktype_name").alias("attacktype"))
        .agg(severity(F.sum("nkill"), F.sum("nwound")).alias("severity_score"))
    )
    sort_order = [F.desc("severity_score"), *asc_nulls_last_keys("attacktype")]
    return publish_json(
        scores,
        resolve_output_path(spark, output_dir, "most_lethal_attack_types"),
        sort_order,
    )


def compute_country_severity(star: Star, scope: Sequence[str] = ()) -> DataFrame:
    """Compute the mean event severity and event centroid for each country.

    The mean uses only events with both casualty counts; the centroid uses all events. Here and in
    other reports, ``scope`` produces separate results per scope (see ``explode_scope``).
    """
    location_totals = star.totals_by(
        LOCATION_FK,
        F.count("*").alias("n_rows"),
        F.sum(_fact_severity()).alias("severity"),
        F.count(_fact_severity()).alias("n_counted"),
    )
    return (
        explode_scope(location_totals, scope)
        .groupBy(*scope, "country_txt")
        .agg(
            F.expr("try_divide(sum(severity), sum(n_counted)) AS avg_severity"),
            *centroid("n_rows"),
        )
    )


def severity_sort_order() -> list[Column]:
    """Return the sort order for ``compute_country_severity``: highest severity first."""
    return [F.desc("avg_severity"), *asc_nulls_last_keys("country_txt")]


def avg_casualties_per_region(
    spark: SparkSession,
    data_dir: str,
    region: str | None = None,
    top: int | None = None,
) -> DataFrame:
    """Rank countries in the matching regions by mean event severity."""
    star = open_star(spark, data_dir).in_places(region=region)
    return top_rows(compute_country_severity(star), severity_sort_order(), top)


def top_5_groups_casualties(
    spark: SparkSession,
    data_dir: str,
    limit: int | None = 5,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the top primary groups by total killed and wounded, and write them as JSON."""
    group_totals = (
        open_star(spark, data_dir)
        .totals_by(
            PRIMARY_GROUP_FK, F.expr("sum(bigint(nkill) + nwound) AS casualties")
        )
        .groupBy("group_name")
        .agg(F.sum("casualties").alias("total_casualties"))
    )
    sort_order = [F.desc("total_casualties"), *asc_nulls_last_keys("group_name")]
    path = resolve_output_path(spark, output_dir, "top_groups_by_casualties")
    return publish_json(top_rows(group_totals, sort_order, limit), path, sort_order)


def casualty_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up events, casualties and active groups by region, country and year.

    ``depth`` is the number of leading keys a row is grouped by; 0 is the grand total.
    """
    rollup_cols = ["region_txt", "country_txt", "iyear"]
    additive_cols = ["n_events", "n_fatal", *CASUALTY_COLUMNS]
    depth = len(rollup_cols) - F.bit_count(F.grouping_id())
    subtotals = (
        open_star(spark, data_dir)
        .events("primary_group_id", *CASUALTY_COLUMNS, inner=[DATE_FK, LOCATION_FK])
        .groupBy(*rollup_cols, "primary_group_id")
        .agg(
            F.count("*").alias("n_events"),
            F.expr("count_if(nkill > 0) AS n_fatal"),
            *totals(*CASUALTY_COLUMNS),
        )
        .rollup(rollup_cols)
        .agg(
            depth.alias("depth"),
            *totals(*additive_cols),
            F.count_distinct("primary_group_id").alias("n_groups"),
        )
    )
    # A rollup of empty input has no grand total row, so union in a placeholder.
    return (
        subtotals.unionByName(create_local_df(spark, [{"depth": 0}], subtotals.schema))
        .groupBy("depth", *rollup_cols)
        .agg(*totals(*additive_cols, "n_groups"))
    )


def approx_severity_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of severity per region and attack type."""
    star = open_star(spark, data_dir).where(
        FACT_EVENTS, "nkill IS NOT NULL AND nwound IS NOT NULL"
    )
    percentiles = F.percentile_approx(
        _fact_severity(), [0.5, 0.9, 0.99], PERCENTILE_ACCURACY
    )
    return (
        star.events(*CASUALTY_COLUMNS, inner=[ATTACK_TYPE_FK, LOCATION_FK])
        .groupBy("region_txt", "attacktype_name")
        .agg(F.count("*").alias("n_events"), percentiles.alias("p"))
        .selectExpr("* EXCEPT (p)", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99")
    )
