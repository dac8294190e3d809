"""Monthly and yearly trends in event counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tocsin.functions.measures import (
    centroid_from_partial_aggs,
    centroid_partial_aggs,
    total,
)
from tocsin.operators.ranking import asc_nulls_last_keys, top_rows
from tocsin.operators.star import Star, explode_scope
from tocsin.schemas import DATE_FK, DIM_DATE, LOCATION_FK
from tocsin.sources.sinks import publish_json
from tocsin.sources.warehouse import open_star
from tocsin.workspace import resolve_output_path


def attack_trends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count events with a non-null id per year and month, and write the result as JSON.

    Months without fact rows are omitted.
    """
    monthly_counts = (
        open_star(spark, data_dir)
        .totals_by(DATE_FK, F.count("event_id").alias("num_events"))
        .groupBy(F.col("iyear").alias("year"), F.col("imonth").alias("month"))
        .agg(total("num_events"))
    )
    path = resolve_output_path(spark, output_dir, "attack_trends")
    return publish_json(monthly_counts, path, asc_nulls_last_keys("year", "month"))


def compute_yearly_changes(star: Star, scope: Sequence[str] = ()) -> DataFrame:
    """Compute the event count, its percentage change and the centroid per region and year.

    Only events with a non-null id are counted. The change is relative to the region's previous
    year with fact rows; gaps are not filled.
    """
    region_keys = [*scope, "region_txt"]
    region_window = Window.partitionBy(region_keys).orderBy("iyear")
    pct_change_sql = "try_divide(100 * (n_events - previous_events), previous_events)"
    yearly_totals = (
        star.where(DIM_DATE, "iyear IS NOT NULL")
        .events("event_id", inner=[DATE_FK, LOCATION_FK])
        .groupBy(*region_keys, "iyear")
        .agg(F.count("event_id").alias("n_events"), *centroid_partial_aggs())
    )
    return (
        explode_scope(yearly_totals, scope)
        .groupBy(*region_keys, "iyear")
        .agg(total("n_events"), *centroid_from_partial_aggs())
        .withColumn("previous_year", F.lag("iyear").over(region_window))
        .withColumn("previous_events", F.lag("n_events").over(region_window))
        .withColumn("change_percent", F.expr(pct_change_sql))
    )


def year_over_year_change(
    spark: SparkSession, data_dir: str, region: str | None = None
) -> DataFrame:
    """Return each region's yearly event count and its percentage change from the previous count."""
    star = open_star(spark, data_dir).in_places(region=region)
    return compute_yearly_changes(star).drop("avg_lat", "avg_lon")


def compute_mean_yearly_change(star: Star, scope: Sequence[str] = ()) -> DataFrame:
    """Compute each region's mean yearly change (0 if undefined) and earliest year's centroid."""
    return (
        compute_yearly_changes(star, scope)
        .groupBy(*scope, "region_txt")
        .agg(
            F.expr("coalesce(avg(change_percent), 0) AS avg_change"),
            *(F.min_by(name, "iyear").alias(name) for name in ("avg_lat", "avg_lon")),
        )
    )


def change_sort_order() -> list[Column]:
    """Return the sort order for ``compute_mean_yearly_change``: largest absolute change first."""
    return [F.abs("avg_change").desc(), *asc_nulls_last_keys("region_txt")]


def yearly_change_per_region(
    spark: SparkSession,
    data_dir: str,
    region: str | None = None,
    top: int | None = None,
) -> DataFrame:
    """Return the mean year-over-year percentage change in event count for each matching region."""
    changes = compute_mean_yearly_change(
        open_star(spark, data_dir).in_places(region=region)
    )
    return top_rows(changes, change_sort_order(), top) if top else changes


def monthly_spikes_by_country(
    spark: SparkSession, data_dir: str, history_months: int = 12
) -> DataFrame:
    """Build a gap-filled monthly series per country, with z-scores against the preceding months."""
    star = open_star(spark, data_dir).where(
        DIM_DATE, "iyear BETWEEN 1 AND 9999 AND imonth BETWEEN 1 AND 12"
    )
    country_window = Window.partitionBy("country_txt").orderBy("month_no")
    monthly_counts = (
        star.events(inner=[DATE_FK, LOCATION_FK])
        .groupBy("country_txt", F.expr("iyear * 12 + imonth - 1 AS month_no"))
        .count()
        .withColumn(
            "gap", F.lead("month_no").over(country_window) - F.col("month_no") - 1
        )
    )
    filled_series = monthly_counts.selectExpr(
        "*", "explode(sequence(0, coalesce(gap, 0))) AS later"
    ).selectExpr(
        "country_txt",
        "month_no + later AS month_no",
        "if(later = 0, count, 0) AS n_events",
    )
    trailing_window = country_window.rowsBetween(-history_months, -1)
    has_full_window = F.count("*").over(trailing_window) == history_months
    has_variance = F.max("n_events").over(trailing_window) > F.min("n_events").over(
        trailing_window
    )
    return filled_series.withColumns(
        {
            "baseline": F.when(
                has_full_window, F.avg("n_events").over(trailing_window)
            ),
            "deviation": F.when(
                has_variance, F.stddev_pop("n_events").over(trailing_window)
            ),
        }
    ).selectExpr(
        "country_txt",
        "int(month_no div 12) AS iyear",
        "month_no % 12 + 1 AS imonth",
        "n_events",
        "baseline",
        "(n_events - baseline) / deviation AS z_score",
    )
