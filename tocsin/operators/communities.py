"""Louvain community detection on undirected graphs, with synchronous node updates."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.functions.measures import total
from tocsin.operators.graph import connected_components
from tocsin.operators.skew import HotKeys, skew_aware_join
from tocsin.workspace import materialize, materialize_with_metrics


def detect_communities(
    edges: DataFrame, resolution: float = 1.0, tolerance: float = 0.001
) -> DataFrame:
    """Assign each ``node`` to a connected ``community``.

    ``edges`` must be weighted and materialized. At each level, nodes move to the neighbouring
    community with the highest modularity gain, then communities are aggregated into the nodes of
    the next level. Both phases repeat while the modularity gain exceeds ``tolerance``.
    """
    if tolerance <= 0:
        raise ValueError(f"The tolerance must be above 0, not {tolerance}.")
    assignments = edges.select("node").distinct().withColumn("community", F.col("node"))
    graph = edges
    while (level_assignments := _move_nodes(graph, resolution, tolerance)) is not None:
        mapping = level_assignments.selectExpr(
            "node AS community", "community AS merged"
        )
        assignments = skew_aware_join(assignments, mapping, "community").selectExpr(
            "node", "merged AS community"
        )
        community_edges = (
            _with_communities(graph, level_assignments)
            .groupBy("own", "other")
            .agg(total("weight"))
        )
        assignments = materialize(assignments)
        graph = materialize(community_edges.toDF("node", "neighbour", "weight"))

    internal_edges = _with_communities(edges, assignments).selectExpr(
        "node", "if(own = other, neighbour, node) AS neighbour"
    )
    return connected_components(internal_edges.distinct()).toDF("node", "community")


def _with_communities(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add the communities of each edge's endpoints as ``own`` and ``other``."""
    hot_keys = HotKeys(edges, ["node"])
    for endpoint, alias in (("node", "own"), ("neighbour", "other")):
        edges = skew_aware_join(
            edges,
            assignments.select("node", "community").toDF(endpoint, alias),
            endpoint,
            hot=hot_keys,
        )
    return edges


def _move_nodes(
    edges: DataFrame, resolution: float, tolerance: float
) -> DataFrame | None:
    """Run the Louvain local moving phase and return each node's ``community``.

    Return None if modularity does not improve by more than ``tolerance``.
    """
    degrees = edges.groupBy("node").agg(F.sum("weight").alias("degree"))
    state, graph_metrics = materialize_with_metrics(
        degrees.withColumn("community", F.col("node")), volume=F.sum("degree")
    )
    hot_keys = HotKeys(edges, ["node"])
    # Zero-weight self-loops keep each node's current community among its candidates.
    self_loops = state.selectExpr("node", "node AS neighbour", "0L AS weight", "degree")
    out_edges = skew_aware_join(
        edges.where("node != neighbour"), state, "node", "inner", hot=hot_keys
    )
    candidate_edges = materialize(out_edges.drop("community").unionByName(self_loops))

    # Simultaneous moves can cancel each other's gains, so measure each state's modularity while
    # computing the next state, and return the best one.
    volume = graph_metrics["volume"] or 1
    states = []
    modularities = []
    for step in count():
        # Alternate between moving down and up a random community ordering to prevent swaps.
        is_downward = F.xxhash64("best", F.lit(step // 2)) < F.xxhash64(
            "own", F.lit(step // 2)
        )
        should_move = (F.col("gain") > 0) & (is_downward == bool(step % 2))
        next_community = (
            F.when(should_move, F.col("best"))
            .otherwise(F.col("own"))
            .alias("community")
        )
        states.append(state)
        state, metrics = materialize_with_metrics(
            _find_best_moves(
                candidate_edges, state, resolution / volume, hot_keys
            ).select("node", "degree", next_community, "gain", "worth"),
            on_offer=2 * F.sum("gain") / volume,
            quality=F.sum("worth") / volume,
        )
        modularities.append(metrics["quality"] or 0)
        has_stalled = (
            step > 1 and max(modularities[-2:]) <= max(modularities[:-2]) + tolerance
        )
        if has_stalled or (metrics["on_offer"] or 0) <= tolerance:
            best = max(modularities)
            return (
                states[modularities.index(best)]
                if best > modularities[0] + tolerance
                else None
            )


def _find_best_moves(
    edges: DataFrame, state: DataFrame, volume_penalty: float, hot_keys: HotKeys
) -> DataFrame:
    """Find each node's ``best`` community and the ``gain`` from moving to it.

    ``own`` is the node's current community and ``worth`` is its unnormalized modularity score there.
    """
    volumes = state.groupBy("community").agg(F.sum("degree").alias("volume"))
    neighbours = state.selectExpr("node AS neighbour", "community")
    neighbours_with_volume = skew_aware_join(neighbours, volumes, "community", "inner")
    volume_without_node = "(volume - if(is_own, degree, 0))"
    return (
        skew_aware_join(
            edges, neighbours_with_volume, "neighbour", "inner", hot=hot_keys
        )
        .groupBy("node", "degree", "community", "volume")
        .agg(total("weight"), F.expr("min(weight) = 0 AS is_own"))
        .withColumn(
            "worth",
            F.expr(f"weight - {volume_penalty!r}d * degree * {volume_without_node}"),
        )
        .groupBy("node", "degree")
        .agg(
            F.expr("max(if(is_own, community, NULL)) AS own"),
            F.expr("max_by(community, struct(worth, community)) AS best"),
            F.expr("max(worth) - max(if(is_own, worth, NULL)) AS gain"),
            F.expr("max(if(is_own, worth, NULL)) AS worth"),
        )
    )
