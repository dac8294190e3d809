"""Process all saved map requests with one scan of the fact table per layer."""

from collections import defaultdict
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.literals import nested_literal, create_empty_df, matching_ids
from tocsin.maps.markers import LAYERS, MARKER_SCHEMA, Layer
from tocsin.operators.ranking import validate_limit
from tocsin.operators.star import Star, place_filter
from tocsin.schemas import DIM_LOCATION, MAP_REQUESTS
from tocsin.sources.requests import iter_request_chunks, report_rejected_requests
from tocsin.sources.sinks import publish_table
from tocsin.sources.tables import read_table
from tocsin.sources.warehouse import open_star
from tocsin.workspace import (
    run_concurrently,
    generate_unique_path,
    intermediate_scope,
    materialize,
    resolve_output_path,
)


def build_layer_markers(star: Star, layer: Layer, requests: list[Row]) -> DataFrame:
    """Build the markers for all requests on one layer, applying each request's location filters.

    Requests with identical filters share a ``form`` id and are computed once.
    """
    request_ids_by_filters = defaultdict(list)
    for request in requests:
        filters = tuple(request[f"{name}_filter"] or None for name in layer.filters)
        request_ids_by_filters[filters].append(request.request_id)
    predicates = (
        place_filter(**dict(zip(layer.filters, filters)))
        for filters in request_ids_by_filters
    )
    form_ids = matching_ids(dict(enumerate(predicates)))
    locations = star[DIM_LOCATION].withColumn("form", form_ids)
    request_ids = nested_literal(
        list(request_ids_by_filters.values()), "array<array<bigint>>"
    )[F.col("form").cast("int")]
    markers = layer.markers(star.replace({DIM_LOCATION: locations}), scope=["form"])
    markers = markers.withColumn("request_id", F.explode(request_ids)).drop("form")
    over_limit_conditions = [
        f"request_id = {request.request_id} AND marker_no > {request.top_n}"
        for request in requests
        if layer.takes_top_n and request.top_n
    ]
    return (
        markers.where(f"NOT ({' OR '.join(over_limit_conditions)})")
        if over_limit_conditions
        else markers
    )


def resolve_layer(request: Row) -> Layer:
    """Return the requested layer, raising ``ValueError`` if the request is invalid."""
    layer = LAYERS.get(request.layer)
    if layer is None:
        raise ValueError(f"There is no layer {request.layer!r}.")
    if layer.takes_top_n:
        validate_limit(request.top_n)
    return layer


def _materialize_layer_markers(
    star: Star, layer: Layer, requests: list[Row]
) -> DataFrame:
    """Run one layer as a separate query, since Spark replans the whole query after each stage."""
    return materialize(build_layer_markers(star, layer, requests))


def answer_map_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write markers for valid requests, partitioned by ``request_id``, and report invalid ones."""
    output_dir = output_dir or generate_unique_path(spark, "output")
    star = open_star(spark, data_dir)
    marker_dfs = [create_empty_df(spark, f"request_id bigint, {MARKER_SCHEMA}")]
    rejected = {}
    with intermediate_scope(spark):
        for chunk in iter_request_chunks(read_table(spark, data_dir, MAP_REQUESTS)):
            requests_by_layer = defaultdict(list)
            for request in chunk:
                try:
                    requests_by_layer[resolve_layer(request)].append(request)
                except ValueError as error:
                    rejected[request.request_id] = str(error)
            jobs = [
                partial(_materialize_layer_markers, star, *item)
                for item in requests_by_layer.items()
            ]
            marker_dfs += run_concurrently(spark, *jobs)
        report_rejected_requests(
            spark,
            rejected,
            resolve_output_path(spark, output_dir, "invalid_map_requests"),
        )
        markers = reduce(DataFrame.unionByName, marker_dfs)
        return publish_table(
            markers,
            resolve_output_path(spark, output_dir, "map_answers"),
            ["request_id"],
        )
