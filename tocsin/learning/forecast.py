"""Forecast monthly event counts per region one year ahead, using level and seasonal components."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tocsin.functions.measures import totals
from tocsin.learning.evaluation import report_quality
from tocsin.operators.star import Star
from tocsin.schemas import DATE_FK, DIM_DATE, DIM_LOCATION, LOCATION_FK
from tocsin.sources import files
from tocsin.sources.sinks import publish_table
from tocsin.sources.warehouse import open_star
from tocsin.workspace import materialize_with_metrics, resolve_output_path

# Yearly exponential decay applied to past counts when estimating seasonality.
DECAY_FACTOR = 0.7
# Prior strength, in events, for smoothing a region's seasonality toward the global seasonality.
SEASONAL_PRIOR_EVENTS = 200


def count_monthly_events(star: Star) -> DataFrame:
    """Count facts by region, year and month, excluding null keys and invalid months."""
    return (
        star.where(DIM_DATE, "iyear IS NOT NULL AND imonth BETWEEN 1 AND 12")
        .where(DIM_LOCATION, "region_txt IS NOT NULL")
        .events(inner=[DATE_FK, LOCATION_FK])
        .groupBy("region_txt", "iyear", "imonth")
        .count()
    )


def forecast_year(counts: DataFrame, year: int) -> DataFrame:
    """Forecast all 12 months of ``year`` per region from earlier ``count_monthly_events`` rows.

    The level is the previous year's total. ``forecast_events`` distributes it across the months by
    the region's recent seasonality. ``last_year_events`` is the seasonal naive baseline.
    """
    age = year - 1 - F.col("iyear").cast("bigint")
    monthly_totals = (
        counts.where(F.col("iyear") < year)
        .withColumn("month", F.expr("explode(sequence(1, 12))"))
        .withColumn("count", F.expr("if(month = imonth, count, 0)"))
        .withColumn("recent", F.col("count") * F.pow(DECAY_FACTOR, age))
        .withColumn("last_year_events", F.when(age == 0, F.col("count")))
        .groupBy("region_txt", F.col("month").alias("imonth"))
        .agg(*totals("recent", "last_year_events"))
        .withColumn("everywhere", F.sum("recent").over(Window.partitionBy("imonth")))
    )
    region_window = Window.partitionBy("region_txt")
    global_share = F.try_divide("everywhere", F.sum("everywhere").over(region_window))
    seasonal_share = (
        F.col("recent")
        + F.coalesce(global_share, F.lit(1 / 12)) * SEASONAL_PRIOR_EVENTS
    ) / (F.sum("recent").over(region_window) + SEASONAL_PRIOR_EVENTS)
    return monthly_totals.select(
        "region_txt",
        F.lit(year).alias("iyear"),
        "imonth",
        (F.sum("last_year_events").over(region_window) * seasonal_share).alias(
            "forecast_events"
        ),
        "last_year_events",
    )


def forecast_monthly_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest on the latest stored year using earlier years, returning forecasts and actuals."""
    folder = resolve_output_path(spark, output_dir, "monthly_forecast")
    counts, metrics = materialize_with_metrics(
        count_monthly_events(open_star(spark, data_dir)), last_year=F.max("iyear")
    )
    join_keys = ["region_txt", "iyear", "imonth"]
    backtest = publish_table(
        forecast_year(counts, metrics["last_year"] or 0)
        .join(counts.withColumnRenamed("count", "actual_events"), join_keys, "left")
        .fillna(0, ["actual_events"]),
        files.join(folder, "predictions"),
    )
    report_quality(
        backtest,
        folder,
        absolute_error=F.expr("sum(abs(forecast_events - actual_events))"),
        baseline_absolute_error=F.expr("sum(abs(last_year_events - actual_events))"),
    )
    return backtest.select(*join_keys, "actual_events", "forecast_events")
