"""Profile deliveries and warehouses by column and by feed."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.feeds import main_feed, news_feed, secondary_feed
from tocsin.functions.cells import is_missing, is_numeral, fill_missing
from tocsin.functions.literals import create_local_df
from tocsin.functions.measures import total, totals
from tocsin.functions.text import strip
from tocsin.operators.star import Star
from tocsin.schemas import (
    DOUBLE,
    INCIDENTS_RAW,
    NEWS_PAGES,
    SECONDARY_RAW,
    STAR_TABLES,
    STRING,
)
from tocsin.sources.news_pages import explode_articles
from tocsin.sources.tables import read_feed, read_table
from tocsin.sources.warehouse import open_star

_TYPED_NULLS = {
    "value": "string(NULL)",
    "whole": "bigint(NULL)",
    "real": "double(NULL)",
}


def _unpivot_cells(df: DataFrame, columns: list[str]) -> DataFrame:
    """Unpivot ``columns`` into one row per cell, with ``n`` = 1.

    Strings go in ``value``, integers in ``whole`` and doubles in ``real``. Each column also gets a
    placeholder row with ``n`` = 0, so it appears in the output even if the table is empty.
    """

    def build_cell_expr(name: str) -> str:
        target_field = {STRING: "value", DOUBLE: "real"}.get(
            df.schema[name].dataType, "whole"
        )
        fields = (
            f"{source} AS {field}"
            for field, source in {**_TYPED_NULLS, target_field: name}.items()
        )
        return f"struct('{name}' AS column_name, {', '.join(fields)})"

    cells = df.selectExpr(
        f"inline(array({', '.join(map(build_cell_expr, columns))}))", "1 AS n"
    )
    placeholders = [{"column_name": name, "n": 0} for name in columns]
    return cells.union(create_local_df(df.sparkSession, placeholders, cells.schema))


def _count_cells_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("n")).otherwise(0))


def profile_records(records: DataFrame) -> DataFrame:
    """Profile the required columns of raw main-feed records, checking each distinct value once."""
    value_counts = (
        _unpivot_cells(records, [*main_feed.NUMERIC_COLUMNS, *main_feed.TEXT_DEFAULTS])
        .groupBy("column_name", "value")
        .agg(total("n"))
        .withColumn("text", fill_missing("value"))
    )
    is_numeric = F.col("column_name").isin(*main_feed.NUMERIC_COLUMNS)
    return value_counts.groupBy("column_name").agg(
        _count_cells_where(is_missing("value")).alias("n_missing"),
        _count_cells_where(strip("text") != F.col("text")).alias("n_padded"),
        F.count("text").alias("n_distinct"),
        F.max(F.length("text")).alias("max_length"),
        F.when(is_numeric, _count_cells_where(~is_numeral("text"))).alias(
            "n_not_numeral"
        ),
    )


def profile_raw_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, padded and non-numeric values in each column of the raw main feed."""
    return profile_records(main_feed.read_records(spark, data_dir))


def profile_star(star: Star) -> DataFrame:
    """Count rows, nulls and distinct values for every column of the six tables."""
    cells = [
        _unpivot_cells(star[table], table.columns).withColumn(
            "table_name", F.lit(table.name)
        )
        for table in STAR_TABLES
    ]
    return (
        reduce(DataFrame.union, cells)
        .groupBy("table_name", "column_name", *_TYPED_NULLS)
        .agg(total("n"))
        .withColumn(
            "is_null", F.expr("value IS NULL AND whole IS NULL AND real IS NULL")
        )
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("n").alias("n_rows"),
            _count_cells_where(F.col("is_null")).alias("n_null"),
            F.count_if(~F.col("is_null")).alias("n_distinct"),
        )
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the six warehouse tables."""
    star = open_star(spark, data_dir)
    counts = [
        star[table].selectExpr(f"'{table.name}' AS table_name", "count(*) AS n_rows")
        for table in STAR_TABLES
    ]
    return reduce(DataFrame.union, counts)


def _summarize_feed(feed: str, records: DataFrame, dedup_key: Column) -> DataFrame:
    """Count a feed's read, rejected and duplicate records.

    ``dedup_key`` must be equal for duplicates and null for rejected records.
    """
    return (
        records.groupBy(dedup_key.alias("identity"))
        .count()
        .selectExpr(
            "count AS n_read",
            "if(identity IS NULL, count, 0) AS n_rejected",
            "if(identity IS NULL, 0, count - 1) AS n_repeated",
        )
        .agg(F.lit(feed).alias("feed"), *totals("n_read", "n_rejected", "n_repeated"))
    )


def reconcile_feed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each feed's record count into rejected, duplicate and loadable records."""
    main_counts = _summarize_feed(
        "main",
        main_feed.validate(main_feed.read_records(spark, data_dir)),
        F.when(F.isnull("rejected"), F.struct(*INCIDENTS_RAW.values)),
    )
    secondary_counts = secondary_feed.validate(
        read_table(spark, data_dir, SECONDARY_RAW)
    ).selectExpr(
        "'secondary' AS feed",
        "count(*) AS n_read",
        "count(reason) AS n_rejected",
        "0 AS n_repeated",
    )
    news_counts = _summarize_feed(
        "news",
        news_feed.validate(explode_articles(read_feed(spark, data_dir, NEWS_PAGES))),
        F.expr("if(status = 'accepted', event_id, NULL)"),
    )
    return (
        main_counts.unionByName(secondary_counts)
        .unionByName(news_counts)
        .withColumn("n_loadable", F.expr("n_read - n_rejected - n_repeated"))
    )


def reject_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records in all three feeds that a load would quarantine, with the reason for each.

    ``position`` is the record's ``src_order``, or the ``fetch_id`` of an article's page.
    """
    main = main_feed.validate(main_feed.read_records(spark, data_dir))
    secondary = secondary_feed.validate(read_table(spark, data_dir, SECONDARY_RAW))
    news = news_feed.validate(explode_articles(read_feed(spark, data_dir, NEWS_PAGES)))
    rejects = [
        news_feed.rejected(news).selectExpr(
            "'news'", "fetch_id", "article_pos", "reason"
        ),
        main_feed.get_rejected_records(main).selectExpr(
            "'main'", "src_order", "NULL", "reason"
        ),
        secondary_feed.rejected(secondary).selectExpr(
            "'secondary'", "src_order", "NULL", "reason"
        ),
    ]
    return reduce(DataFrame.union, rejects).toDF(
        "feed", "position", "article_pos", "reason"
    )
