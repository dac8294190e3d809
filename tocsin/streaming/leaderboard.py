"""Streaming leaderboard of the groups with the highest total severity in each region."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.measures import severity, totals
from tocsin.operators.ranking import asc_nulls_last_keys, top_per_group
from tocsin.operators.star import Star
from tocsin.schemas import (
    BIGINT,
    CASUALTY_COLUMNS,
    INT,
    LOCATION_FK,
    PRIMARY_GROUP_FK,
    STRING,
    define_table,
)
from tocsin.sources import files
from tocsin.sources.summaries import SummaryTable
from tocsin.sources.warehouse import load_batch_star, stream_new_facts
from tocsin.streaming.runner import run_foreach_batch
from tocsin.workspace import generate_unique_path

GROUP_HARM = define_table(
    "group_harm", region_txt=STRING, group_name=STRING, n_events=BIGINT, severity=BIGINT
)
LEADERBOARD = define_table(
    "leaderboard",
    region_txt=STRING,
    rank=INT,
    group_name=STRING,
    n_events=BIGINT,
    severity=BIGINT,
)


def aggregate_group_harm(star: Star) -> DataFrame:
    """Count events and sum severity per region and primary group, treating null casualties as 0."""
    by_id_df = (
        star.events("primary_group_id", *CASUALTY_COLUMNS, inner=[LOCATION_FK])
        .groupBy("region_txt", "primary_group_id")
        .agg(F.count("*").alias("n_events"), *totals(*CASUALTY_COLUMNS))
        .withColumn("severity", severity(F.col("nkill"), F.col("nwound")))
    )
    grouped_by_name = star.label(by_id_df, PRIMARY_GROUP_FK).groupBy(
        "region_txt", "group_name"
    )
    return grouped_by_name.agg(*totals("n_events", "severity"))


def stream_severity_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: int = 5,
    poll_seconds: int | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the fact table and maintain a table of each region's top groups by severity.

    Each batch is joined to the current dimensions, so new locations and groups are included. Totals
    are stored for all groups, since any of them may enter the leaderboard later. Top groups are
    tracked per bucket of totals, so a batch re-ranks only the buckets it changed. Call again with
    the same ``output_dir`` to resume.
    """
    folder = output_dir or generate_unique_path(spark, "output")
    sort_keys = [F.desc("severity"), *asc_nulls_last_keys("group_name")]

    def get_top_groups(harm_df: DataFrame, *partition_cols: str) -> DataFrame:
        return top_per_group(harm_df, [*partition_cols, "region_txt"], sort_keys, limit)

    def open_leaderboard(session: SparkSession) -> SummaryTable:
        return SummaryTable(
            session, folder, LEADERBOARD, ["region_txt", "rank"], n_buckets=1
        )

    def update_leaderboard(batch_df: DataFrame, delivery: str) -> None:
        session = batch_df.sparkSession
        keys = ["group_name", "region_txt"]
        harm_table = SummaryTable(session, folder, GROUP_HARM, keys)
        top_table = SummaryTable(
            session, files.join(folder, f"top-{limit}"), GROUP_HARM, keys
        )
        harm_table.add(
            delivery, aggregate_group_harm(load_batch_star(batch_df, data_dir))
        )
        top_table.replace(
            delivery, get_top_groups(harm_table.ahead_of(top_table), "bucket")
        )
        open_leaderboard(session).replace(delivery, get_top_groups(top_table.read()))

    required_cols = [
        "event_id",
        LOCATION_FK.column,
        PRIMARY_GROUP_FK.column,
        *CASUALTY_COLUMNS,
    ]
    new_facts_df = stream_new_facts(spark, data_dir, required_cols, files_per_batch)
    run_foreach_batch(
        new_facts_df, folder, LEADERBOARD.name, update_leaderboard, poll_seconds
    )
    return open_leaderboard(spark).read()
