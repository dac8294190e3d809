"""Algorithms on undirected graphs.

A graph is a symmetric edge list: a table with the columns ``node``, ``neighbour`` and, where needed,
``weight``, holding every edge in both directions. The algorithms run until convergence rather than
for a fixed number of iterations, and materialize their intermediate state.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.operators.kernels import local_roots, local_routes
from tocsin.operators.skew import HotKeys, skew_aware_join
from tocsin.workspace import (
    IterationState,
    run_concurrently,
    materialize,
    materialize_with_metrics,
)

_EDGES_PER_PARTITION = 1_000_000
_PAGE_RANK_CHECK_INTERVAL = 6
_PAGE_RANK_STATE_COLUMNS = ("total_weight", "score", "previous")


def symmetrize_edges(
    edges: DataFrame, src_col: str, dst_col: str, *extra_cols: str
) -> DataFrame:
    """Emit each input edge in both directions, keeping ``extra_cols``."""
    forward = f"struct({src_col} AS node, {dst_col} AS neighbour)"
    reverse = f"struct({dst_col} AS node, {src_col} AS neighbour)"
    return edges.selectExpr(f"inline(array({forward}, {reverse}))", *extra_cols)


def connected_components(edges: DataFrame, n_links: int | None = None) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by a representative node.

    Each iteration splits the sorted edges into chunks and contracts every local component to one
    root. A high-degree node's edges may span many chunks. Roots that share a node are connected in
    the next iteration. Roots are chosen at random, so even a long chain shrinks by a constant
    factor each time. Sorting is skipped if the edge count ``n_links`` is given and the edges fit in
    one partition.
    """
    fits_one_partition = n_links is not None and n_links <= _EDGES_PER_PARTITION
    levels = []
    for seed in count():
        assignments, metrics = materialize_with_metrics(
            _contract_components(edges, seed, fits_one_partition)
            .groupBy("node")
            .agg(
                F.min(F.when(F.col("is_home"), F.col("root"))).alias("component"),
                F.collect_set("root").alias("roots"),
            ),
            n_shared=F.count_if(F.size("roots") > 1),
        )
        levels.append(assignments.drop("roots"))
        if not metrics["n_shared"]:
            break
        root_pairs = assignments.select("component", F.explode("roots").alias("root"))
        edges = symmetrize_edges(
            root_pairs.where("component != root"), "component", "root"
        ).distinct()

    def propagate_labels(coarse: DataFrame, fine: DataFrame) -> DataFrame:
        merged = skew_aware_join(
            fine, coarse.toDF("component", "merged_into"), "component"
        )
        return merged.select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )

    return reduce(propagate_labels, reversed(levels))


def _contract_components(
    edges: DataFrame, seed: int, fits_one_partition: bool
) -> DataFrame:
    node_type = edges.schema["node"].dataType.simpleString()
    endpoint_cols = ("node", "neighbour")
    edges = edges.select(*endpoint_cols)
    if fits_one_partition:
        partitioned = edges.coalesce(1)
    else:
        partitioned = edges.repartitionByRange(*endpoint_cols).sortWithinPartitions(
            *endpoint_cols
        )
    return partitioned.mapInPandas(
        partial(local_roots, seed=seed),
        f"node {node_type}, root {node_type}, is_home boolean",
    )


def multi_source_bfs(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``origin`` and the distance in ``hops``.

    The breadth-first search starts from every ``node`` in ``origins``, and ties go to the lowest
    origin. Each iteration advances at least one hop globally, and as far as possible within each
    chunk of edges.
    """
    edges, distances = run_concurrently(
        edges.sparkSession,
        lambda: materialize(edges.select("node", "neighbour")),
        lambda: materialize(origins.selectExpr("node", "0 AS hops", "node AS origin")),
    )
    hot_keys = HotKeys(edges, ["node"])
    iteration_state = IterationState()
    for depth in count():
        active_edges = (
            skew_aware_join(edges, distances, "node", hot=hot_keys)
            .where(f"hops IS NULL OR hops >= {depth}")
            .withColumn("origin", F.coalesce("origin", "node"))
        )
        candidates = active_edges.mapInPandas(
            local_routes, distances.schema.toNullable()
        )
        distances, metrics = iteration_state.advance(
            distances.withColumn("is_new", F.lit(False))
            .union(candidates.withColumn("is_new", F.lit(True)))
            .groupBy("node")
            .agg(F.min(F.struct("hops", "origin", "is_new")).alias("route"))
            .select("node", "route.*"),
            n_improved=F.count_if("is_new"),
        )
        distances = distances.drop("is_new")
        if not metrics["n_improved"]:
            return distances


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.009
) -> DataFrame:
    """Return each ``node`` with its ``total_weight`` and weighted PageRank ``score``.

    Scores sum to 1. The transition matrix of an undirected graph has real eigenvalues, so Chebyshev
    acceleration applies and needs a third of the steps of power iteration. Iteration stops when no
    node's residual exceeds ``tolerance`` times the teleport term, which bounds every score's
    relative error by ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"The damping must be at least 0 and below 1, not {damping}.")
    edges = materialize(edges)
    degrees = edges.groupBy("node").agg(F.sum("weight").alias("total_weight"))
    # Zero-weight self-loops carry each node's state forward, so each iteration reads the state
    # once and several iterations fit in one query plan.
    self_loops = degrees.selectExpr("node", "node AS neighbour", "0L AS weight")
    edges_with_loops, graph_metrics = materialize_with_metrics(
        edges.unionByName(self_loops), n_nodes=F.count_if(F.col("weight") == 0)
    )
    hot_keys = HotKeys(edges_with_loops, ["node"])
    iteration_state = IterationState()
    state_aggs = [
        F.expr(f"max(if(weight = 0, {name}, NULL)) AS {name}")
        for name in _PAGE_RANK_STATE_COLUMNS
    ]
    incoming_score = F.sum(F.col("score") * F.col("weight") / F.col("total_weight"))
    updated_score = (incoming_score * damping + (1 - damping)).alias("walked")

    # Scores are scaled to a mean of 1 until the final normalization.
    state = degrees.selectExpr("*", "1d AS score", "1d AS previous")
    for step, omega in enumerate(_chebyshev_weights(damping), start=1):
        state = (
            skew_aware_join(edges_with_loops, state, "node", "inner", hot=hot_keys)
            .groupBy(F.col("neighbour").alias("node"))
            .agg(*state_aggs, updated_score)
        )
        if step % _PAGE_RANK_CHECK_INTERVAL == 0:
            state, metrics = iteration_state.advance(
                state, residual=F.expr("max(abs(walked - score))")
            )
            if (metrics["residual"] or 0) <= tolerance * (1 - damping):
                score = F.col("walked") / max(graph_metrics["n_nodes"], 1)
                return state.select("node", "total_weight", score.alias("score"))
        state = state.selectExpr(
            "node",
            "total_weight",
            f"previous + {omega}d * (walked - previous) AS score",
            "score AS previous",
        )


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    yield 1.0
    omega = 2.0
    while True:
        omega = 1 / (1 - spectral_radius**2 * omega / 4)
        yield omega
