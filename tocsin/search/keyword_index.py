"""A persisted inverted index from terms to events, for keyword search without a fact table scan."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.literals import create_local_df
from tocsin.functions.measures import total
from tocsin.functions.text import tokenize_query, words
from tocsin.operators.skew import compute_num_tasks
from tocsin.operators.star import Star
from tocsin.schemas import (
    BIGINT,
    DIM_LOCATION,
    FACT_EVENTS,
    LOCATION_FK,
    SEARCH_REQUESTS,
    STRING,
    define_table,
)
from tocsin.search.saved_searches import EVENT_ENDPOINTS
from tocsin.sources import files
from tocsin.sources.requests import iter_request_chunks
from tocsin.sources.sinks import publish_table
from tocsin.sources.tables import read_table
from tocsin.sources.warehouse import open_star
from tocsin.workspace import (
    generate_unique_path,
    intermediate_scope,
    materialize_with_metrics,
    resolve_output_path,
)

KEYWORD_INDEX = define_table(
    "keyword_index", term=STRING, event_id=BIGINT, n_occurrences=BIGINT
)


def build_postings(star: Star) -> DataFrame:
    """Compute term frequencies per event id across the description, city and country.

    Rows are range-partitioned by term and event id, then aggregated within each partition. The
    partition count scales with the token count, so partitions do not grow with the fact table.
    """
    location_tokens = words(F.concat_ws(" ", "city", "country_txt"))
    star = star.where(FACT_EVENTS, "event_id IS NOT NULL").replace(
        {DIM_LOCATION: star[DIM_LOCATION].withColumn("place_words", location_tokens)}
    )
    token_arrays = [
        F.coalesce(field, F.array()) for field in (words("description"), "place_words")
    ]
    events_df = star.events("event_id", "description", left=[LOCATION_FK])
    tokenized_df, metrics = materialize_with_metrics(
        events_df.select("event_id", F.concat(*token_arrays).alias("terms")),
        n_words=F.sum(F.size("terms")),
    )
    num_partitions = compute_num_tasks(
        tokenized_df.sparkSession, metrics["n_words"] or 0
    )
    return (
        tokenized_df.select(F.explode("terms").alias("term"), "event_id")
        .repartitionByRange(num_partitions, "term", "event_id")
        .groupBy("term", "event_id")
        .agg(F.count("*").alias("n_occurrences"))
        .sortWithinPartitions("term", "event_id")
    )


def build_keyword_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the keyword index and return summary statistics per term.

    The index is range-partitioned and sorted by term and event id, so a lookup reads few files and
    a frequent term such as "the" is spread across many files.
    """
    star = open_star(spark, data_dir).with_spread_facts()
    with intermediate_scope(spark):
        index_df = publish_table(
            build_postings(star),
            resolve_output_path(spark, output_dir, KEYWORD_INDEX.name),
        )
    return index_df.groupBy("term").agg(
        F.count("*").alias("n_events"),
        total("n_occurrences"),
        F.min("event_id").alias("first_event_id"),
        F.max("event_id").alias("last_event_id"),
    )


def search_index(
    spark: SparkSession, index_dir: str, queries: Mapping[int, str]
) -> DataFrame:
    """Return the events containing all query terms, with occurrence counts, per ``request_id``.

    Only the index is read. ``index_dir`` is the output directory of ``build_keyword_index``.
    """
    terms_by_request = {
        request_id: tokenize_query(query) for request_id, query in queries.items()
    }
    query_terms = [
        {"request_id": request_id, "term": term, "n_wanted": len(request_terms)}
        for request_id, request_terms in terms_by_request.items()
        for term in request_terms
    ]
    # The query terms already fit in driver memory, so they are safe to broadcast.
    query_terms_df = F.broadcast(
        create_local_df(
            spark, query_terms, "request_id bigint, term string, n_wanted int"
        )
    )
    hits_df = (
        spark.read.schema(KEYWORD_INDEX.schema)
        .parquet(files.join(index_dir, KEYWORD_INDEX.name))
        .where(F.col("term").isin(sorted({entry["term"] for entry in query_terms})))
        .join(query_terms_df, "term")
    )
    # A frequent term matches most events, so scale the partition count to keep task size bounded.
    return (
        hits_df.repartition(
            compute_num_tasks(spark, hits_df.count()), "request_id", "event_id"
        )
        .groupBy("request_id", "event_id", "n_wanted")
        .agg(F.count("*").alias("n_found"), total("n_occurrences"))
        .where("n_found = n_wanted")
        .select("request_id", "event_id", "n_occurrences")
    )


def events_with_words(
    spark: SparkSession,
    data_dir: str,
    terms: Sequence[str] = (),
    index_dir: str | None = None,
) -> DataFrame:
    """Return events containing all terms of each saved event search, or ``terms`` as request 0.

    A complete index in ``index_dir`` is reused without a refresh. Otherwise, one is built first.
    """
    index_dir = index_dir or generate_unique_path(spark, "output")
    if not files.exists(spark, files.join(index_dir, KEYWORD_INDEX.name, "_SUCCESS")):
        build_keyword_index(spark, data_dir, index_dir)
    if terms:
        return search_index(spark, index_dir, {0: " ".join(terms)})
    requests_df = read_table(spark, data_dir, SEARCH_REQUESTS)
    event_requests_df = requests_df.where(F.col("endpoint").isin(*EVENT_ENDPOINTS))
    chunks = iter_request_chunks(
        event_requests_df.select("request_id", "keywords").dropna()
    )
    result_dfs = (search_index(spark, index_dir, dict(chunk)) for chunk in chunks)
    return reduce(DataFrame.union, result_dfs)
