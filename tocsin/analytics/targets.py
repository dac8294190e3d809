"""Reports on target preferences and target similarity between groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.literals import nested_literal
from tocsin.functions.measures import (
    centroid_from_partial_aggs,
    centroid_partial_aggs,
    total,
)
from tocsin.operators.neighbours import top_k_candidates, cosine_neighbours
from tocsin.operators.star import Star, explode_scope
from tocsin.schemas import (
    DATE_FK,
    DIM_DATE,
    DIM_LOCATION,
    DIM_TARGET_TYPE,
    LOCATION_FK,
    PRIMARY_GROUP_FK,
    TARGET_TYPE_FK,
)
from tocsin.sources.sinks import publish_json
from tocsin.sources.warehouse import open_star
from tocsin.workspace import materialize, resolve_output_path

MAX_MAJOR_GROUPS = 1000


def compute_regional_target_centroids(
    star: Star, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute the event centroid for each combination of region, target type and primary group."""
    keys = [*scope, "region_txt", "targettype_name"]
    by_group_id = (
        star.events("primary_group_id", inner=[TARGET_TYPE_FK, LOCATION_FK])
        .groupBy(*keys, "primary_group_id")
        .agg(*centroid_partial_aggs())
    )
    labelled_groups = explode_scope(star.label(by_group_id, PRIMARY_GROUP_FK), scope)
    return labelled_groups.groupBy(*keys, "group_name").agg(
        *centroid_from_partial_aggs()
    )


def groups_with_same_targets_in_region(
    spark: SparkSession,
    data_dir: str,
    region: str | None = None,
    city: str | None = None,
) -> DataFrame:
    """Return event centroids by region, target type and group for the matching locations."""
    return compute_regional_target_centroids(
        open_star(spark, data_dir).in_places(region=region, city=city)
    )


def _aggregate_by_group_and_target(star: Star, count_expr: Column) -> DataFrame:
    counts = star.facts.groupBy("primary_group_id", "targettype_id").agg(count_expr)
    return star.label(counts, TARGET_TYPE_FK, PRIMARY_GROUP_FK)


def groups_with_similar_target_preferences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count events with a non-null id per group and target type, and write the result as JSON."""
    counts = (
        _aggregate_by_group_and_target(
            open_star(spark, data_dir), F.count("event_id").alias("count_events")
        )
        .groupBy("group_name", F.col("targettype_name").alias("target_type"))
        .agg(total("count_events"))
    )
    return publish_json(
        counts, resolve_output_path(spark, output_dir, "target_preferences")
    )


def _filter_named_groups_and_targets(star: Star) -> Star:
    return star.with_named_groups().where(
        DIM_TARGET_TYPE, "targettype_name IS NOT NULL"
    )


def shared_targets_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find target types attacked by two or more named groups in the same country and year."""
    star = (
        _filter_named_groups_and_targets(open_star(spark, data_dir))
        .where(DIM_DATE, "iyear IS NOT NULL")
        .where(DIM_LOCATION, "country_txt IS NOT NULL")
    )
    keys = ["country_txt", "iyear", "targettype_name"]
    by_group_id = (
        star.events("primary_group_id", inner=[TARGET_TYPE_FK, DATE_FK, LOCATION_FK])
        .groupBy(*keys, "primary_group_id")
        .agg(F.count("*").alias("n_events"))
    )
    return (
        star.label(by_group_id, PRIMARY_GROUP_FK)
        .groupBy(keys)
        .agg(
            F.sort_array(F.collect_set("group_name")).alias("group_names"),
            total("n_events"),
        )
        .selectExpr(
            *keys, "bigint(size(group_names)) AS n_groups", "group_names", "n_events"
        )
        .where("n_groups >= 2")
    )


def build_target_profiles(star: Star) -> tuple[list[str], DataFrame]:
    """Return the target names, and each named group's ``n_events`` and ``counts`` by target."""
    star = _filter_named_groups_and_targets(star)
    # Collect the dimensions of the profile vectors: only one row per distinct target type.
    target_rows = star[DIM_TARGET_TYPE].select("targettype_name").distinct().collect()
    target_names = sorted(row.targettype_name for row in target_rows)
    counts_by_target = F.map_from_entries(
        F.collect_list(F.struct("targettype_name", "n_events"))
    )
    count_vector = F.transform(
        nested_literal(target_names, "array<string>"),
        lambda name: F.coalesce(F.try_element_at("by_target", name), F.lit(0.0)),
    )
    profiles = (
        _aggregate_by_group_and_target(star, F.count("*").alias("n_events"))
        .groupBy("group_name", "targettype_name")
        .agg(total("n_events"))
        .groupBy("group_name")
        .agg(total("n_events"), counts_by_target.alias("by_target"))
        .select("group_name", "n_events", count_vector.alias("counts"))
    )
    return target_names, profiles


def _normalize_profiles(profiles: DataFrame) -> DataFrame:
    """L2-normalize the profile vectors so that their dot product equals cosine similarity."""
    l2_norm = F.sqrt(F.aggregate("counts", F.lit(0.0), lambda acc, x: acc + x * x))
    return profiles.withColumn("length", l2_norm).selectExpr(
        "group_name AS name", "n_events", "transform(counts, n -> n / length) AS vector"
    )


def _format_similar_groups(neighbours: DataFrame) -> DataFrame:
    return neighbours.selectExpr(
        "name AS group_name", "rank", "neighbour AS similar_group", "similarity"
    )


def similar_target_groups(
    spark: SparkSession, data_dir: str, major_groups: int = 50, limit: int = 3
) -> DataFrame:
    """Find each group's nearest neighbours by target profile among the most active groups.

    The small candidate set is sent to every task, so groups are scored without a shuffle.
    """
    if not 0 < major_groups <= MAX_MAJOR_GROUPS:
        raise ValueError(f"There can be 1 to {MAX_MAJOR_GROUPS} major groups.")
    group_vectors = materialize(
        _normalize_profiles(build_target_profiles(open_star(spark, data_dir))[1])
    )
    candidates = (
        group_vectors.orderBy(F.desc("n_events"), "name")
        .select("name", "vector")
        .take(major_groups)
    )
    return _format_similar_groups(
        top_k_candidates(group_vectors, dict(candidates), limit)
    )


def approx_similar_groups(
    spark: SparkSession, data_dir: str, min_events: int = 10, limit: int = 5
) -> DataFrame:
    """Find approximate nearest neighbours by target profile among all active groups.

    A group is active if it has at least ``min_events`` events.
    """
    _, profiles = build_target_profiles(open_star(spark, data_dir))
    group_vectors = _normalize_profiles(
        profiles.where(F.col("n_events") >= min_events)
    ).drop("n_events")
    return _format_similar_groups(cosine_neighbours(group_vectors, limit))
