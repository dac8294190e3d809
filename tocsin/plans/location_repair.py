"""Repair the location dimension by imputing missing values and merging duplicates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.feeds.geocoding import select_best_candidates
from tocsin.functions.text import is_known, strip
from tocsin.operators.proximity import join_nearest_within
from tocsin.operators.skew import HotKeys, skew_aware_join
from tocsin.operators.star import Star
from tocsin.schemas import (
    COORDINATE_COLUMNS,
    DIM_LOCATION,
    FACT_EVENTS,
    GAZETTEER,
    PLACE_COLUMNS,
    Table,
)
from tocsin.sources import files
from tocsin.sources.sinks import publish_table
from tocsin.sources.tables import read_table
from tocsin.sources.warehouse import open_star
from tocsin.workspace import generate_unique_path, resolve_output_path


def _replace_when(column: str, replacement_column: str, condition: Column) -> Column:
    return (
        F.when(condition, F.col(replacement_column))
        .otherwise(F.col(column))
        .alias(column)
    )


def impute_locations(locations: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Impute unknown regions and missing coordinates where possible.

    Uses the most frequent region among the country's locations and the city's coordinates from
    the gazetteer. ``region_filled`` and ``coordinates_filled`` flag the imputed values.
    """
    most_common_regions = (
        locations.where(is_known("country_txt") & is_known("region_txt"))
        .groupBy("country_txt", "region_txt")
        .count()
        .groupBy("country_txt")
        .agg(F.expr("min_by(region_txt, struct(-count, region_txt)) AS usual_region"))
    )
    enriched = skew_aware_join(locations, most_common_regions, "country_txt")
    enriched = skew_aware_join(
        enriched,
        select_best_candidates(gazetteer, "city"),
        "city",
        hot=HotKeys(locations, ["city"]),
    )
    can_fill_region = ~is_known("region_txt") & F.isnotnull("usual_region")
    missing_coordinates = F.isnull("latitude") | F.isnull("longitude")
    can_fill_coordinates = missing_coordinates & is_known("city") & F.isnotnull("lat")
    return enriched.select(
        "location_id",
        _replace_when("region_txt", "usual_region", can_fill_region),
        "country_txt",
        "city",
        _replace_when("latitude", "lat", can_fill_coordinates),
        _replace_when("longitude", "lng", can_fill_coordinates),
        can_fill_region.alias("region_filled"),
        can_fill_coordinates.alias("coordinates_filled"),
    )


def backfill_location_gaps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target_dir: str | None = None,
) -> DataFrame:
    """Write the location dimension with missing values imputed, so more events appear on maps.

    If ``target_dir`` is set, also write a successor warehouse with the repaired dimension.
    """
    star = open_star(spark, data_dir)
    repaired = impute_locations(
        star[DIM_LOCATION], read_table(spark, data_dir, GAZETTEER)
    )
    published = publish_table(
        repaired, resolve_output_path(spark, output_dir, "dim_location_repaired")
    )
    if target_dir:
        tables = {**star.tables(), DIM_LOCATION: published}
        star.write_successor(target_dir, "backfill", tables)
    return published.drop("country_txt", "city")


def locate_unknown_countries(
    spark: SparkSession, data_dir: str, radius_km: float = 50.0
) -> DataFrame:
    """Match each geocoded location with no country to the nearest with one within ``radius_km``."""
    locations = open_star(spark, data_dir).with_located_places()[DIM_LOCATION]
    unknown_country = locations.where(~is_known("country_txt")).select(
        "location_id", *COORDINATE_COLUMNS
    )
    known_country = locations.where(is_known("country_txt")).selectExpr(
        "location_id AS nearest_location_id", "country_txt", *COORDINATE_COLUMNS
    )
    return join_nearest_within(unknown_country, known_country, radius_km)


def build_surviving_id_map(locations: DataFrame) -> DataFrame:
    """Map each ``location_id`` to its ``surviving_id``, the lowest id in its duplicate group.

    Rows are duplicates if their coordinates are equal and their names match, ignoring case and
    leading or trailing whitespace. The comparison is null-safe.
    """
    dedup_keys = [*PLACE_COLUMNS, *COORDINATE_COLUMNS]
    normalized = locations.withColumns(
        {name: F.lower(strip(name)) for name in PLACE_COLUMNS}
    )
    surviving_ids = normalized.groupBy(dedup_keys).agg(
        F.min("location_id").alias("surviving_id")
    )
    mapped = skew_aware_join(
        normalized, surviving_ids, dedup_keys, "inner", null_safe=True
    )
    return mapped.select("location_id", "surviving_id")


def merge_locations(star: Star, id_map: DataFrame) -> dict[Table, DataFrame]:
    """Drop duplicate locations, remap their facts to the surviving ids and return all tables."""
    duplicate_ids = id_map.where("location_id != surviving_id")
    remapped_facts = skew_aware_join(
        star.facts, duplicate_ids, "location_id"
    ).withColumn("location_id", F.coalesce("surviving_id", "location_id"))
    return {
        **star.tables(),
        DIM_LOCATION: star[DIM_LOCATION].join(
            duplicate_ids, "location_id", "left_anti"
        ),
        FACT_EVENTS: remapped_facts.select(FACT_EVENTS.columns),
    }


def compact_duplicate_locations(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Deduplicate locations into a successor warehouse; return merge and fact counts for each.

    The mapping from old to surviving ids is saved in the successor as ``location_id_map``.
    """
    target_dir = target_dir or generate_unique_path(spark, "warehouse")
    source = open_star(spark, data_dir)
    id_map = publish_table(
        build_surviving_id_map(source[DIM_LOCATION]),
        files.join(target_dir, "location_id_map"),
    )
    tables = merge_locations(source, id_map)
    star = source.write_successor(target_dir, "compaction", tables).star()
    merge_counts = id_map.groupBy(F.col("surviving_id").alias("location_id")).agg(
        F.count("*").alias("n_merged")
    )
    fact_counts = star.facts.groupBy("location_id").agg(F.count("*").alias("n_facts"))
    return (
        star[DIM_LOCATION]
        .select("location_id", "city")
        .join(merge_counts, "location_id")
        .join(fact_counts, "location_id", "left")
        .fillna(0, ["n_facts"])
    )
