"""Incrementally maintain a summary by month and country without rescanning the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.feeds import secondary_feed
from tocsin.functions.measures import totals
from tocsin.operators.star import Star
from tocsin.schemas import (
    BIGINT,
    CASUALTY_COLUMNS,
    DATE_FK,
    INT,
    LOCATION_FK,
    SECONDARY_RAW,
    STRING,
    define_table,
)
from tocsin.sources import files
from tocsin.sources.summaries import SummaryTable
from tocsin.sources.tables import table_path
from tocsin.sources.warehouse import open_star
from tocsin.workspace import generate_unique_path

MONTHLY_SUMMARY = define_table(
    "monthly_summary",
    iyear=INT,
    imonth=INT,
    country_txt=STRING,
    n_events=BIGINT,
    n_added=BIGINT,
    nkill=BIGINT,
    nwound=BIGINT,
)
_GROUP_KEYS = ("iyear", "imonth", "country_txt")


def _summarize(events: DataFrame) -> DataFrame:
    return events.groupBy(*_GROUP_KEYS).agg(
        F.count("*").alias("n_events"), *totals(*CASUALTY_COLUMNS)
    )


def open_monthly_summary(spark: SparkSession, folder: str, star: Star) -> SummaryTable:
    """Open the summary in ``folder``. The facts are read only on first use, to initialize it."""
    summary = SummaryTable(spark, folder, MONTHLY_SUMMARY, _GROUP_KEYS)
    if not summary.deliveries.count:
        baseline = _summarize(
            star.events(*CASUALTY_COLUMNS, inner=[DATE_FK, LOCATION_FK])
        )
        summary.replace("stored-facts", baseline.withColumn("n_added", F.lit(0)))
    return summary


def add_records(summary: SummaryTable, conformed: DataFrame, delivery: str) -> None:
    """Add accepted secondary-feed records to the summary, skipping a delivery already applied."""
    summary.add(
        delivery, _summarize(conformed).withColumn("n_added", F.col("n_events"))
    )


def refresh_monthly_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate new secondary-feed files into the monthly summary and return it.

    Each file is processed once, regardless of its timestamps. Fails if a processed file changed.
    """
    folder = output_dir or generate_unique_path(spark, "output")
    summary = open_monthly_summary(spark, folder, open_star(spark, data_dir))
    new_files = summary.deliveries.unseen(
        files.fingerprint_files(spark, table_path(data_dir, SECONDARY_RAW))
    )
    if new_files:
        delivery = f"secondary-after-{summary.deliveries.count}"
        summary.deliveries.claim(delivery, new_files)
        records = spark.read.schema(SECONDARY_RAW.schema).parquet(
            *map(files.literal, new_files)
        )
        add_records(
            summary, secondary_feed.accepted(secondary_feed.validate(records)), delivery
        )
    return summary.read()
