"""Execute saved event searches with one fact table scan per chunk of requests."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.dates import read_date
from tocsin.functions.literals import nested_literal, matching_ids, create_local_df
from tocsin.functions.text import contains_phrase, fold_case
from tocsin.operators.ranking import (
    SMALL_LIMIT,
    asc_nulls_last_keys,
    validate_limit,
    top_per_group,
)
from tocsin.operators.star import Star
from tocsin.schemas import (
    DATE_FK,
    DIM_DATE,
    DIM_LOCATION,
    FACT_EVENTS,
    LOCATION_FK,
    SEARCH_REQUESTS,
)
from tocsin.search.events import (
    rename_reserved_columns,
    build_event_documents,
    within_range,
)
from tocsin.sources.requests import iter_request_chunks, report_rejected_requests
from tocsin.sources.sinks import publish_json
from tocsin.sources.tables import read_table
from tocsin.sources.warehouse import open_star
from tocsin.workspace import generate_unique_path, materialize, resolve_output_path

EVENT_ENDPOINTS = ("keywords", "historic", "combined")


@dataclass(frozen=True)
class EventSearch:
    """A validated saved search."""

    request_id: int
    phrase: str | None
    limit: int | None = None
    start: date | None = None
    end: date | None = None

    @classmethod
    def from_request(cls, request: Row) -> "EventSearch":
        """Parse and validate a saved request. Only the ``combined`` endpoint uses date bounds."""
        bounds = (
            (request.start_date, request.end_date)
            if request.endpoint == "combined"
            else ()
        )
        limit = validate_limit(request.max_rows)
        return cls(request.request_id, request.keywords, limit, *map(read_date, bounds))

    def date_test(self) -> Column:
        return (
            within_range(self.start, self.end)
            if self.start and self.end
            else F.lit(True)
        )


def _tag_matching_searches(
    df: DataFrame, searches: list[EventSearch], output_column: str, *text_columns: str
) -> DataFrame:
    """Add ``output_column`` with the ids of searches whose phrase matches any of ``text_columns``."""
    case_folded = {f"_{column}": fold_case(column) for column in text_columns}
    columns = [F.col(column) for column in case_folded]
    predicates = {
        search.request_id: contains_phrase(columns, search.phrase)
        for search in searches
    }
    match_all_ids = [search.request_id for search in searches if not search.phrase]
    ids = F.when(
        F.coalesce(*text_columns).isNull(),
        nested_literal(match_all_ids, "array<bigint>"),
    )
    tagged_df = df.withColumns(case_folded).withColumn(
        output_column, ids.otherwise(matching_ids(predicates))
    )
    return tagged_df.drop(*case_folded)


def _matches(
    star: Star, searches: list[EventSearch], columns: Sequence[str]
) -> DataFrame:
    """Return facts that match at least one search, with the matching request ids."""
    date_match_ids = matching_ids(
        {search.request_id: search.date_test() for search in searches}
    )
    star = star.replace(
        {
            FACT_EVENTS: _tag_matching_searches(
                star.facts, searches, "by_text", "description"
            ),
            DIM_LOCATION: _tag_matching_searches(
                star[DIM_LOCATION], searches, "by_place", "city", "country_txt"
            ),
            DIM_DATE: star[DIM_DATE].withColumn("by_date", date_match_ids),
        }
    )
    request_ids_expr = (
        "array_intersect(concat(by_text, by_place), by_date) AS request_ids"
    )
    hits_df = star.events(*columns, "by_text", inner=[DATE_FK, LOCATION_FK]).selectExpr(
        *columns, request_ids_expr
    )
    return hits_df.where("size(request_ids) > 0")


def execute_searches(
    star: Star, searches: list[EventSearch], columns: Sequence[str]
) -> DataFrame:
    """Return each search's hits up to its limit, with the total hit count before the limit.

    Hits contain the given fact ``columns`` and are numbered in ascending order of those columns.
    """
    spark = star.facts.sparkSession
    matches_df = materialize(_matches(star, searches, columns))

    def explode_hits(selected_searches: list[EventSearch]) -> DataFrame:
        ids = nested_literal(
            [search.request_id for search in selected_searches], "array<bigint>"
        )
        matched_id = F.explode(F.array_intersect("request_ids", ids))
        return matches_df.select(matched_id.alias("request_id"), *columns)

    def rank_hits(selected_searches: list[EventSearch], limit: int | None) -> DataFrame:
        sort_keys = asc_nulls_last_keys(*columns)
        return top_per_group(
            explode_hits(selected_searches), ["request_id"], sort_keys, limit, "hit_no"
        )

    # Rank small-limit searches separately so a broad search for a few rows avoids a full sort.
    small_limit_searches = [
        search for search in searches if search.limit and search.limit <= SMALL_LIMIT
    ]
    other_searches = [
        search for search in searches if search not in small_limit_searches
    ]
    hits_df = rank_hits(
        small_limit_searches,
        max((search.limit for search in small_limit_searches), default=1),
    )
    hits_df = hits_df.unionByName(rank_hits(other_searches, None))
    limits_df = create_local_df(
        spark,
        [
            {"request_id": search.request_id, "max_rows": search.limit}
            for search in searches
        ],
        "request_id bigint, max_rows int",
    )
    counts_df = (
        explode_hits(searches)
        .groupBy("request_id")
        .agg(F.count("*").alias("total_hits"))
    )
    # Safe to broadcast: both tables have one row per search, and the searches fit in driver memory.
    return (
        hits_df.join(F.broadcast(counts_df.join(limits_df, "request_id")), "request_id")
        .where("max_rows IS NULL OR hit_no <= max_rows")
        .select("request_id", "hit_no", *columns, "total_hits")
    )


def _execute_saved_searches(
    star: Star, data_dir: str, output_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Run ``execute_searches`` on all valid saved event searches and report the invalid ones."""
    spark = star.facts.sparkSession
    requests_df = read_table(spark, data_dir, SEARCH_REQUESTS)
    result_dfs, rejection_reasons = [], {}
    for chunk in iter_request_chunks(
        requests_df.where(F.col("endpoint").isin(*EVENT_ENDPOINTS))
    ):
        searches = []
        for request in chunk:
            try:
                searches.append(EventSearch.from_request(request))
            except ValueError as error:
                rejection_reasons[request.request_id] = str(error)
        result_dfs.append(execute_searches(star, searches, columns))
    report_rejected_requests(
        spark,
        rejection_reasons,
        resolve_output_path(spark, output_dir, "void_search_requests"),
    )
    return reduce(DataFrame.union, result_dfs)


def answer_search_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the event ids matching each valid saved event search as JSON; report invalid searches."""
    output_dir = output_dir or generate_unique_path(spark, "output")
    star = open_star(spark, data_dir).with_spread_facts()
    hits_df = _execute_saved_searches(star, data_dir, output_dir, ["event_id"])
    return publish_json(
        hits_df, resolve_output_path(spark, output_dir, "search_answers")
    )


def saved_search_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each valid saved event search's hits as full JSON documents, partitioned by request id."""
    output_dir = output_dir or generate_unique_path(spark, "output")
    star = open_star(spark, data_dir).with_spread_facts()
    hits_df = materialize(
        _execute_saved_searches(star, data_dir, output_dir, FACT_EVENTS.columns)
    )
    documents_df = build_event_documents(
        star.replace({FACT_EVENTS: hits_df}), ["request_id", "hit_no"]
    )
    path = resolve_output_path(spark, output_dir, "search_documents")
    return rename_reserved_columns(
        publish_json(documents_df, path, partition_by=["request_id"])
    )
