"""Graph analytics on groups that carry out attacks together.

Two named groups are *allies* if both appear among the three group roles of the same fact row.
"""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.measures import total, totals
from tocsin.operators.communities import detect_communities
from tocsin.operators.graph import (
    symmetrize_edges,
    connected_components,
    multi_source_bfs,
    page_rank,
)
from tocsin.operators.ranking import top_rows
from tocsin.operators.skew import HotKeys, skew_aware_join
from tocsin.operators.star import Star
from tocsin.schemas import (
    DATE_FK,
    FACT_EVENTS,
    GROUP_FKS,
    PRIMARY_GROUP_FK,
    GROUP_NAME_COLUMNS,
)
from tocsin.sources.warehouse import open_star
from tocsin.workspace import materialize


def get_allied_pairs(star: Star, with_years: bool = False) -> DataFrame:
    """Return one row per allied pair (``group_a < group_b``) with joint event and death totals."""
    star = star.with_named_groups().where(
        FACT_EVENTS, "secondary_group_id IS NOT NULL OR tertiary_group_id IS NOT NULL"
    )
    pair_structs_sql = ", ".join(
        f"struct(least({left_col}, {right_col}) AS group_a, greatest({left_col}, {right_col}) AS group_b)"
        for left_col, right_col in combinations(GROUP_NAME_COLUMNS, 2)
    )
    year_aggs = [F.min("iyear").alias("first_year"), F.max("iyear").alias("last_year")]
    return (
        star.events("nkill", left=[DATE_FK, *GROUP_FKS] if with_years else GROUP_FKS)
        .selectExpr("*", f"inline(array_distinct(array({pair_structs_sql})))")
        .where("group_a < group_b")
        .groupBy("group_a", "group_b")
        .agg(
            F.count("*").alias("n_events"),
            total("nkill"),
            *(year_aggs if with_years else []),
        )
    )


def alliance_links(star: Star) -> DataFrame:
    """Build a symmetric edge list between group names, weighted by joint event count."""
    return symmetrize_edges(
        get_allied_pairs(star), "group_a", "group_b", "n_events AS weight"
    )


def co_perpetrator_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each allied pair with its joint event count, total deaths, and first and last year."""
    return get_allied_pairs(open_star(spark, data_dir), with_years=True)


def _relabel_by_first_member(
    members_df: DataFrame, label_col: str, output_col: str
) -> DataFrame:
    """Replace each arbitrary cluster label with its minimum node name and add the cluster size."""
    members_df = materialize(members_df)
    labels_df = members_df.groupBy(label_col).agg(
        F.min("node").alias(output_col), F.count("*").alias(f"{output_col}_size")
    )
    return skew_aware_join(members_df, labels_df, label_col, "inner").drop(label_col)


def alliance_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each allied group with its connected component (``network``) and number of allies."""
    edges_df = materialize(alliance_links(open_star(spark, data_dir)))
    degrees_df = edges_df.groupBy("node").agg(F.count("*").alias("n_allies"))
    networks_df = _relabel_by_first_member(
        connected_components(edges_df), "component", "network"
    )
    return networks_df.join(degrees_df, "node").withColumnRenamed("node", "group_name")


def group_influence_rank(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Compute each allied group's PageRank, weighted by joint event count, to within 1%."""
    edges_df = alliance_links(open_star(spark, data_dir))
    return page_rank(edges_df, damping).withColumnRenamed("node", "group_name")


def alliance_hops(spark: SparkSession, data_dir: str, n_origins: int = 5) -> DataFrame:
    """Compute each group's hop distance to the nearest of the top named groups by casualties."""
    star = open_star(spark, data_dir).with_named_groups()
    casualties_df = (
        star.totals_by(PRIMARY_GROUP_FK, *totals("nkill", "nwound"))
        .groupBy(F.col("group_name").alias("node"))
        .agg(F.expr("sum(nkill + nwound) AS casualties"))
    )
    origins_df = top_rows(casualties_df, [F.desc("casualties"), "node"], n_origins)
    return multi_source_bfs(alliance_links(star), origins_df).toDF(
        "group_name", "hops", "nearest_origin"
    )


def alliance_communities(
    spark: SparkSession,
    data_dir: str,
    resolution: float = 1.0,
    tolerance: float = 0.001,
) -> DataFrame:
    """Detect communities (coalitions) of groups that mostly act with each other.

    Each coalition is connected and labelled with its minimum group name. ``loyalty`` is the
    fraction of a group's edge weight (joint events) that falls within its coalition. A higher
    ``resolution`` gives smaller coalitions. Optimisation continues while the modularity gain
    exceeds ``tolerance``.
    """
    edges_df = materialize(alliance_links(open_star(spark, data_dir)))
    communities_df = detect_communities(edges_df, resolution, tolerance)
    members_df = materialize(
        _relabel_by_first_member(communities_df, "community", "coalition")
    )
    neighbour_coalitions_df = members_df.selectExpr(
        "node AS neighbour", "coalition AS their_coalition"
    )
    coalition_weights_df = (
        skew_aware_join(edges_df, neighbour_coalitions_df, "neighbour", "inner")
        .groupBy("node", "their_coalition")
        .agg(total("weight"))
    )
    return (
        skew_aware_join(
            coalition_weights_df,
            members_df,
            "node",
            "inner",
            hot=HotKeys(edges_df, ["node"]),
        )
        .groupBy(F.col("node").alias("group_name"), "coalition", "coalition_size")
        .agg(
            F.sum("weight").alias("total_weight"),
            F.expr(
                "sum(if(their_coalition = coalition, weight, 0)) / sum(weight) AS loyalty"
            ),
        )
    )
