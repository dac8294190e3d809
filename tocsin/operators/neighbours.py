"""Cosine nearest neighbour search: exact over a small candidate set, or approximate over all vectors.

The approximate search deduplicates vectors and indexes them in a tree of cells. Oversized cells are
split recursively by similarity to a sample of their members, the *pivots*. Each vector follows its
few nearest pivots down the tree and searches all members of the cells it reaches. The work per
vector is therefore logarithmic in the number of vectors, and task size is bounded.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.operators.kernels import top_k_per_row
from tocsin.operators.ranking import top_per_group
from tocsin.operators.skew import skew_aware_join
from tocsin.workspace import materialize, materialize_with_count

CELL_SIZE = 600
PIVOTS_PER_SPLIT = 32
SEARCHES_PER_TASK = 5000


def top_k_candidates(
    vectors: DataFrame, candidates: Mapping[str, Sequence[float]], k: int
) -> DataFrame:
    """Return the top ``k`` candidates with positive similarity to each ``name``, excluding itself.

    The output schema matches ``cosine_neighbours``. Ties at nine decimal places are broken by name.
    """
    candidate_names = np.array(sorted(candidates), dtype=object)
    candidate_matrix = np.array([candidates[name] for name in candidate_names])

    def rank_candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            query_names = batch["name"].to_numpy()
            scores = (np.stack(batch["vector"]) @ candidate_matrix.T) * (
                query_names[:, None] != candidate_names
            )
            sort_keys = np.where(scores > 0, -scores.round(9), 1)
            top_k_idx = np.argsort(sort_keys, axis=1, kind="stable")[:, :k]
            rows, ranks = np.nonzero(np.take_along_axis(scores, top_k_idx, axis=1) > 0)
            neighbour_idx = top_k_idx[rows, ranks]
            yield pd.DataFrame(
                {
                    "name": query_names[rows],
                    "neighbour": candidate_names[neighbour_idx],
                    "similarity": scores[rows, neighbour_idx],
                    "rank": ranks + 1,
                }
            )

    schema = "name string, neighbour string, similarity double, rank int"
    return vectors.select("name", "vector").mapInPandas(rank_candidates, schema)


def cosine_neighbours(vectors: DataFrame, k: int, n_probes: int = 8) -> DataFrame:
    """Return up to ``k`` ``neighbour`` rows for each ``name``, with ``similarity`` and ``rank``.

    ``vectors`` must have one row per string ``name``, with a unit-length ``vector``. ``n_probes``
    is the number of cells searched per vector; higher values improve recall.
    """
    vector_hash = F.sha2(F.expr("string(transform(vector, x -> round(x, 12)))"), 256)
    hashed = materialize(vectors.withColumn("point", vector_hash))
    # Identical vectors tie, so no result needs more than k + 1 names per distinct vector.
    representatives = materialize(top_per_group(hashed, ["point"], ["name"], k + 1))
    probes = _assign_probe_cells(
        representatives.where("rank = 1").select("point", "vector"), n_probes
    )
    nearest = _top_k_in_cell(probes, probes.where("is_member"), k + 1)
    nearest = materialize(
        top_per_group(nearest, ["point"], [F.desc("similarity"), "other"], k + 1)
    )
    name_lookup = representatives.selectExpr("point AS other", "name AS neighbour")
    order_by = [F.desc("similarity"), "neighbour"]
    candidates = top_per_group(
        skew_aware_join(nearest, name_lookup, "other", "inner"),
        ["point"],
        order_by,
        k + 1,
    )
    matches = skew_aware_join(
        hashed.select("name", "point"), candidates, "point", "inner"
    )
    neighbours = matches.where("name != neighbour").select(
        "name", "neighbour", "similarity"
    )
    return top_per_group(neighbours, ["name"], order_by, k)


def _assign_probe_cells(points: DataFrame, n_probes: int) -> DataFrame:
    """Return one row per point and ``cell`` to probe. ``is_member`` marks the point's own cell."""
    probes = points.selectExpr(
        "*", "0L AS cell", "true AS is_member", "1d AS similarity"
    )
    while True:
        members = probes.where("is_member")
        cell_sizes = members.groupBy("cell").count()
        oversized, n_oversized = materialize_with_count(
            cell_sizes.where(F.col("count") > CELL_SIZE)
        )
        if not n_oversized:
            return probes
        to_reassign = materialize(
            skew_aware_join(probes, oversized, "cell", "left_semi").drop("similarity")
        )
        hash_order = [F.xxhash64("cell", "point")]
        pivots = top_per_group(
            to_reassign.where("is_member"), ["cell"], hash_order, PIVOTS_PER_SPLIT
        )
        nearest_pivots = _top_k_in_cell(to_reassign, pivots, n_probes).join(
            to_reassign, ["point", "cell"]
        )
        child_probes = nearest_pivots.withColumns(
            {
                "cell": F.xxhash64("cell", "other"),
                "is_member": F.expr("is_member AND is_best"),
            }
        )
        candidate_probes = skew_aware_join(
            probes, oversized, "cell", "left_anti"
        ).unionByName(child_probes.select(probes.columns))
        order_by = [F.desc("is_member"), F.desc("similarity"), "cell"]
        probes = materialize(
            top_per_group(candidate_probes, ["point"], order_by, n_probes).drop("rank")
        )


def _top_k_in_cell(probes: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most similar candidates in each probe's cell as ``other``.

    The number of ``candidates`` per cell must be small.
    """
    task_counts = probes.groupBy("cell").agg(
        F.ceil(F.count("*") / SEARCHES_PER_TASK).alias("tasks")
    )
    salted_queries = skew_aware_join(probes, task_counts, "cell").selectExpr(
        "cell", "pmod(xxhash64(point), tasks) AS task", "point", "vector"
    )
    replicated_candidates = candidates.join(task_counts, "cell").selectExpr(
        "cell AS home_cell",
        "explode(sequence(0L, tasks - 1)) AS home_task",
        "point AS other",
        "vector AS other_vector",
    )

    def search_cell(
        query_pdf: pd.DataFrame, candidate_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if query_pdf.empty or candidate_pdf.empty:
            return pd.DataFrame()
        scores = (
            np.stack(query_pdf["vector"]) @ np.stack(candidate_pdf["other_vector"]).T
        )
        # Hash-based jitter breaks ties within rounding error, so every cell can be split.
        hashes = (
            pd.util.hash_array(ids.to_numpy())
            for ids in (query_pdf["point"], candidate_pdf["other"])
        )
        jittered_scores = scores + np.multiply.outer(*hashes) * 1e-32
        rows, columns = top_k_per_row(jittered_scores, k)
        return query_pdf.iloc[rows][["point", "cell"]].assign(
            other=candidate_pdf["other"].to_numpy()[columns],
            similarity=scores[rows, columns],
            is_best=jittered_scores.argmax(axis=1)[rows] == columns,
        )

    schema = (
        "point string, cell bigint, other string, similarity double, is_best boolean"
    )
    cogrouped = salted_queries.groupBy("cell", "task").cogroup(
        replicated_candidates.groupBy("home_cell", "home_task")
    )
    return cogrouped.applyInPandas(search_cell, schema)
