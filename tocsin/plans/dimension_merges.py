"""Merge new dimension members from the secondary and news feeds before their facts are loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.feeds import news_feed, secondary_feed
from tocsin.feeds.geocoding import geocode
from tocsin.operators.dimensions import PARTIAL_FEED_SPEC, new_dimension_rows
from tocsin.schemas import (
    DIM_ATTACK_TYPE,
    DIM_DATE,
    DIM_GROUP,
    DIM_LOCATION,
    GAZETTEER,
    NEWS_PAGES,
    Table,
)
from tocsin.sources.tables import read_feed, read_table
from tocsin.sources.warehouse import Warehouse, open_or_copy_warehouse
from tocsin.workspace import (
    run_concurrently,
    generate_unique_path,
    intermediate_scope,
    map_concurrently,
    materialize,
)

_MERGE_DELIVERY = "dimension-merge"


def merge_dimensions(
    warehouse: Warehouse, incoming: DataFrame, *dimensions: Table
) -> dict[str, int]:
    """Append new members from ``incoming`` to the dimensions and return the inserted row counts."""

    def get_new_rows(dimension: Table) -> DataFrame:
        return new_dimension_rows(
            incoming, dimension, warehouse.read(dimension), PARTIAL_FEED_SPEC
        )

    delivery = f"{_MERGE_DELIVERY}-after-{warehouse.deliveries.count}"
    with intermediate_scope(warehouse.spark):
        return warehouse.append(
            delivery, map_concurrently(warehouse.spark, get_new_rows, dimensions)
        )


def _read_first_arrivals(
    spark: SparkSession, data_dir: str, columns: list[str]
) -> DataFrame:
    """Read each feed's first arrival per combination of ``columns``; news arrivals sort last."""

    def get_first_arrivals(incidents: DataFrame) -> DataFrame:
        return incidents.groupBy(columns).agg(F.min("arrival").alias("arrival"))

    records = get_first_arrivals(
        secondary_feed.as_incidents(secondary_feed.conform_secondary(spark, data_dir))
    )
    pages = read_feed(spark, data_dir, NEWS_PAGES)
    articles = get_first_arrivals(
        news_feed.to_incidents(news_feed.extract_accepted_articles(pages))
    )
    if "latitude" in columns:
        articles = geocode(
            articles, read_table(spark, data_dir, GAZETTEER), "city", balanced=True
        )
    record_order = "struct(1 AS feed, arrival AS item, 0 AS part)"
    article_order = (
        "struct(2 AS feed, arrival.fetch_id AS item, arrival.article_pos AS part)"
    )
    return records.withColumn("arrival", F.expr(record_order)).unionByName(
        articles.withColumn("arrival", F.expr(article_order))
    )


def _merge_into_copies(
    spark: SparkSession, data_dir: str, target_dir: str | None, *dimensions: Table
) -> list[DataFrame]:
    """Merge both feeds into copies of the dimensions and return them with an ``is_new`` flag."""
    target_dir = target_dir or generate_unique_path(spark, "dimensions")
    table_names = [dimension.name for dimension in dimensions]
    attribute_columns = [
        column for dimension in dimensions for column in dimension.values
    ]
    with intermediate_scope(spark):
        warehouse, incoming = run_concurrently(
            spark,
            lambda: open_or_copy_warehouse(spark, data_dir, target_dir, table_names),
            lambda: materialize(
                _read_first_arrivals(spark, data_dir, attribute_columns)
            ),
        )
        merge_dimensions(warehouse, incoming, *dimensions)
    is_new = F.col("delivery").startswith(_MERGE_DELIVERY).alias("is_new")
    return [
        warehouse.read(dimension, with_delivery=True).select(*dimension.columns, is_new)
        for dimension in dimensions
    ]


def merge_dim_date(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return the date dimension with new dates from both incremental feeds merged in."""
    return _merge_into_copies(spark, data_dir, target_dir, DIM_DATE)[0]


def merge_dim_location(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return the location dimension with new locations from both feeds, matched by name only."""
    return _merge_into_copies(spark, data_dir, target_dir, DIM_LOCATION)[0]


def merge_name_dimensions(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return the group and attack type dimensions with new names from both feeds merged in."""
    groups, attack_types = _merge_into_copies(
        spark, data_dir, target_dir, DIM_GROUP, DIM_ATTACK_TYPE
    )
    members = groups.selectExpr("'group'", "*").union(
        attack_types.selectExpr("'attack_type'", "*")
    )
    return members.toDF("dimension", "member_id", "member_name", "is_new")
