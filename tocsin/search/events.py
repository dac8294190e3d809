"""Search events by date and by a phrase in their description or location."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.dates import read_date, try_make_date
from tocsin.functions.text import contains_phrase, fill_template, fold_case
from tocsin.operators.ranking import asc_nulls_last_keys, validate_limit, top_rows
from tocsin.operators.skew import fits_broadcast, skew_aware_join
from tocsin.operators.star import Star
from tocsin.schemas import (
    ATTACK_TYPE_FK,
    CASUALTY_COLUMNS,
    DATE_FK,
    DATE_PART_COLUMNS,
    DIM_ATTACK_TYPE,
    DIM_DATE,
    DIM_GROUP,
    DIM_LOCATION,
    FACT_EVENTS,
    LOCATION_FK,
    PRIMARY_GROUP_FK,
    UNKNOWN,
)
from tocsin.sources.sinks import publish_json
from tocsin.sources.warehouse import open_star
from tocsin.workspace import materialize, resolve_output_path


def within_range(start: date, end: date) -> Column:
    """Return a predicate matching valid dates from ``start`` to ``end``, inclusive."""
    return try_make_date().between(
        *(F.lit(day.isoformat()).cast("date") for day in (start, end))
    )


def within_parts(start: date, end: date) -> Column:
    """Return a predicate that bounds year, month and day separately, e.g. a season across years."""
    bounds = zip(DATE_PART_COLUMNS, start.timetuple(), end.timetuple())
    return reduce(and_, (F.col(part).between(low, high) for part, low, high in bounds))


DATE_PREDICATES = {"range": within_range, "parts": within_parts}


def _filter_by_phrase(star: Star, phrase: str) -> Star:
    """Filter facts by phrase, matching location names once per location rather than per fact."""
    location_predicate = contains_phrase(
        [fold_case("city"), fold_case("country_txt")], phrase
    )
    locations_df = (
        star[DIM_LOCATION]
        .where(location_predicate)
        .selectExpr("location_id", "true AS in_place")
    )
    if not fits_broadcast(locations_df):
        # Usually few locations match. Materialize to get their actual size and avoid a fact shuffle.
        locations_df = materialize(locations_df)
    flagged_df = skew_aware_join(star.facts, locations_df, "location_id")
    matches_df = flagged_df.where(
        F.col("in_place") | contains_phrase([fold_case("description")], phrase)
    )
    return star.replace({FACT_EVENTS: matches_df.drop("in_place")})


def search_events(
    star: Star,
    phrase: str | None = None,
    start_date: date | str | None = None,
    end_date: date | str | None = None,
    limit: int | None = None,
    date_mode: str = "range",
) -> DataFrame:
    """Return matching facts that have a date and a location as nested documents.

    See ``contains_phrase`` for the matching rules. ``date_mode`` selects a filter from
    ``DATE_PREDICATES``, applied only if both bounds are given. ``limit`` keeps the lowest event ids.
    """
    if date_mode not in DATE_PREDICATES:
        raise ValueError(
            f"The date mode is one of {sorted(DATE_PREDICATES)}, not {date_mode!r}."
        )
    start = read_date(start_date)
    end = read_date(end_date)
    if start and end:
        star = star.where(DIM_DATE, DATE_PREDICATES[date_mode](start, end))
    if phrase:
        star = _filter_by_phrase(star, phrase)
    documents_df = build_event_documents(star)
    if validate_limit(limit) is None:
        return documents_df
    return top_rows(documents_df, asc_nulls_last_keys(*documents_df.columns), limit)


def build_event_documents(star: Star, leading_columns: Sequence[str] = ()) -> DataFrame:
    """Build a search document per fact with a date and a location, with ``leading_columns`` first.

    Attack type and group default to ``UNKNOWN`` if no dimension row matches. Stored nulls stay null.
    """
    star = star.replace(
        {
            DIM_DATE: star[DIM_DATE].withColumn(
                "date", fill_template("%s-%s-%s", *DATE_PART_COLUMNS)
            ),
            DIM_ATTACK_TYPE: star[DIM_ATTACK_TYPE].withColumn("has_type", F.lit(True)),
            DIM_GROUP: star[DIM_GROUP].withColumn("has_group", F.lit(True)),
        }
    )
    columns = [*leading_columns, "event_id", *CASUALTY_COLUMNS, "description"]
    events_df = star.events(
        *columns, inner=[DATE_FK, LOCATION_FK], left=[ATTACK_TYPE_FK, PRIMARY_GROUP_FK]
    )
    return events_df.selectExpr(
        *leading_columns,
        "event_id",
        "date",
        "struct(city, country_txt AS country, latitude, longitude) AS location",
        f"if(has_type, attacktype_name, '{UNKNOWN}') AS attack_type",
        f"if(has_group, group_name, '{UNKNOWN}') AS `group`",
        "nkill AS fatalities",
        "nwound AS injuries",
        "description",
    )


def rename_reserved_columns(documents_df: DataFrame) -> DataFrame:
    """Rename document columns that conflict with SQL keywords."""
    return documents_df.withColumnsRenamed(
        {"date": "event_date", "group": "group_name"}
    )


def _flatten_documents(documents_df: DataFrame) -> DataFrame:
    renamed_df = rename_reserved_columns(documents_df)
    return renamed_df.select(
        ["location.*" if name == "location" else name for name in renamed_df.columns]
    )


def export_event_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every event as a nested JSON document and return the documents read from the output."""
    documents_df = build_event_documents(open_star(spark, data_dir).with_spread_facts())
    return rename_reserved_columns(
        publish_json(
            documents_df, resolve_output_path(spark, output_dir, "event_documents")
        )
    )


def search_events_by_keyword(
    spark: SparkSession,
    data_dir: str,
    phrase: str | None = "BRIDGE",
    limit: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return events whose description, city or country contains a phrase, and write them as JSON."""
    hits_df = search_events(open_star(spark, data_dir), phrase, limit=limit)
    return _flatten_documents(
        publish_json(hits_df, resolve_output_path(spark, output_dir, "search_hits"))
    )


def search_events_by_date_parts(
    spark: SparkSession,
    data_dir: str,
    phrase: str | None = "market",
    start_date: str | None = "2005-03-01",
    end_date: str | None = "2020-09-20",
    limit: int | None = None,
) -> DataFrame:
    """Return events matching a phrase, with year, month and day each within its own bounds."""
    star = open_star(spark, data_dir)
    return _flatten_documents(
        search_events(star, phrase, start_date, end_date, limit, "parts")
    )


def search_events_in_date_range(
    spark: SparkSession,
    data_dir: str,
    phrase: str | None = "CAFÉ t_rrace",
    start_date: str | None = "2004-11-15",
    end_date: str | None = "2019-02-10",
    limit: int | None = None,
) -> DataFrame:
    """Return events matching a phrase within a date range."""
    star = open_star(spark, data_dir)
    return _flatten_documents(
        search_events(star, phrase, start_date, end_date, limit, "range")
    )
