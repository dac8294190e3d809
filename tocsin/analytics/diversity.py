"""Group diversity reports: exact and approximate distinct group counts by location."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.measures import (
    centroid_from_partial_aggs,
    centroid_partial_aggs,
    total,
    totals,
)
from tocsin.operators.ranking import asc_nulls_last_keys, top_per_group, top_rows
from tocsin.operators.skew import skew_aware_join
from tocsin.operators.star import Star, explode_scope
from tocsin.schemas import (
    ATTACK_TYPE_FK,
    DATE_FK,
    DIM_DATE,
    DIM_LOCATION,
    LOCATION_FK,
    PRIMARY_GROUP_FK,
)
from tocsin.sources.sinks import publish_table
from tocsin.sources.warehouse import open_star
from tocsin.workspace import materialize, resolve_output_path

# Log2 of the HyperLogLog register count: about 4 KB per sketch, with a standard error near 1%.
SKETCH_PRECISION = 13


def rank_by_group_diversity(
    star: Star, secondary_col: str, limit: int | None, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the top (region, ``secondary_col``) pairs, ranked by distinct primary group ids.

    ``secondary_col`` is "attacktype_name" or a location column. Group names are collected only for
    the top pairs.
    """
    pair_cols = ["region_txt", secondary_col]
    keys = [*scope, *pair_cols]
    dimensions = (
        [ATTACK_TYPE_FK, LOCATION_FK]
        if secondary_col in ATTACK_TYPE_FK.values
        else [LOCATION_FK]
    )
    by_group_id = (
        star.events("primary_group_id", inner=dimensions)
        .groupBy(*keys, "primary_group_id")
        .agg(*centroid_partial_aggs())
    )
    if scope:
        partial_agg_cols = by_group_id.drop(*keys, "primary_group_id").columns
        by_group_id = (
            explode_scope(by_group_id, scope)
            .groupBy(*keys, "primary_group_id")
            .agg(*totals(*partial_agg_cols))
        )
    labelled_groups = materialize(star.label(by_group_id, PRIMARY_GROUP_FK))
    group_counts = labelled_groups.groupBy(keys).count()
    top_pairs = top_per_group(
        group_counts, scope, [F.desc("count"), *asc_nulls_last_keys(*pair_cols)], limit
    )
    return (
        skew_aware_join(labelled_groups, top_pairs, keys, "inner", null_safe=True)
        .groupBy(*keys, "rank")
        .agg(
            F.count("*").alias("unique_group_count"),
            F.sort_array(F.collect_set("group_name")).alias("group_names"),
            *centroid_from_partial_aggs(),
        )
    )


def regions_with_most_unique_groups(
    spark: SparkSession,
    data_dir: str,
    region: str | None = None,
    city: str | None = None,
    limit: int | None = 20,
) -> DataFrame:
    """Return the (region, attack type) pairs with the most groups in the matching locations."""
    star = open_star(spark, data_dir).in_places(region=region, city=city)
    return top_rows(
        rank_by_group_diversity(star, "attacktype_name", limit), ["rank"], limit
    ).drop("rank")


def regions_with_high_group_diversity(
    spark: SparkSession,
    data_dir: str,
    region: str | None = None,
    country: str | None = None,
    city: str | None = None,
    limit: int | None = 20,
) -> DataFrame:
    """Return the (region, country) pairs with the most groups in the matching locations."""
    star = open_star(spark, data_dir).in_places(region, country, city)
    return top_rows(
        rank_by_group_diversity(star, "country_txt", limit), ["rank"], limit
    ).drop("rank")


def build_diversity_sketches(star: Star) -> DataFrame:
    """Build event counts and HyperLogLog sketches of groups and locations per country and year."""
    return (
        star.where(DIM_DATE, "iyear IS NOT NULL")
        .where(DIM_LOCATION, "country_txt IS NOT NULL")
        .events("primary_group_id", inner=[DATE_FK, LOCATION_FK])
        .groupBy("country_txt", "iyear")
        .agg(
            F.count("*").alias("n_events"),
            F.hll_sketch_agg("primary_group_id", SKETCH_PRECISION).alias("groups"),
            F.hll_sketch_agg("location_id", SKETCH_PRECISION).alias("places"),
        )
    )


def merge_sketches_by_period(
    sketches: DataFrame, period_label: str, period_years: int
) -> DataFrame:
    """Merge ``build_diversity_sketches`` output by period without rescanning the fact table."""
    first_year = F.col("iyear") - F.pmod("iyear", period_years)
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in ("groups", "places")
    ]
    return sketches.groupBy(
        "country_txt", F.lit(period_label).alias("span"), first_year.alias("first_year")
    ).agg(total("n_events"), *estimates)


def approx_group_diversity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the yearly sketches and estimate distinct groups and locations per year and decade."""
    sketches = publish_table(
        build_diversity_sketches(open_star(spark, data_dir)),
        resolve_output_path(spark, output_dir, "diversity_sketches"),
    )
    return merge_sketches_by_period(sketches, "year", 1).union(
        merge_sketches_by_period(sketches, "decade", 10)
    )
