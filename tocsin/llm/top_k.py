"""Exact top-k inner product search using term-at-a-time scoring.

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size. Each task
handles one (block, shard) pair and builds an inverted index of the shard, with a posting list per
term. For each query, it accumulates the weighted postings of the query's terms into a dense score
array and selects the top k with a partial sort. The per-shard results are then merged for each
query. Nothing is broadcast.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tocsin.llm.vectors import is_finite
from tocsin.operators.skew import deterministic_salt

_INT64_INFO = np.iinfo(np.int64)

Postings = dict[int, tuple[np.ndarray | slice, np.ndarray]]


def quantize(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize each ``embedding`` to a sparse vector with weights ``floor(scale * embedding[i])``.

    Term i is component i. Vectors that are null or have a null or non-finite component are dropped.
    """
    vector = F.col("embedding").cast("array<double>")
    dense = F.col("dense")
    terms = F.transform(dense, lambda weight, term: F.when(weight != 0, term))
    return (
        vectors.where(is_finite(vector))
        .select(
            "vec_id", F.transform(vector, lambda x: F.floor(x * scale)).alias("dense")
        )
        .select(
            "vec_id",
            F.array_compact(terms).alias("terms"),
            F.array_remove(dense, 0).alias("weights"),
        )
    )


def _to_coo_arrays(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert sparse vectors to COO arrays of row indices, terms and weights."""
    row_indices = np.repeat(
        np.arange(len(vectors)), pc.list_value_length(vectors["terms"]).to_numpy()
    )
    return row_indices, *(
        pc.list_flatten(vectors[name]).to_numpy() for name in ("terms", "weights")
    )


def _max_norm(vectors: pa.Table) -> float:
    row_indices, _, weights = _to_coo_arrays(vectors)
    return math.sqrt(
        np.bincount(row_indices, weights.astype(float) ** 2).max(initial=1)
    )


def _select_score_dtype(block: pa.Table, shard: pa.Table) -> type:
    """Select the narrowest safe integer type. Partial sums never exceed the product of the norms."""
    bound = _max_norm(block) * _max_norm(shard)
    if bound < 2.0**30:
        return np.int32
    return np.int64 if bound < 2.0**62 else object


def _build_postings(shard: pa.Table, score_dtype: type) -> Postings:
    """Map each term to its rows and weights. Terms in most rows are stored dense to skip indexing."""
    row_indices, terms, weights = _to_coo_arrays(shard)
    order = np.argsort(terms, kind="stable")
    distinct_terms, starts = np.unique(terms[order], return_index=True)
    postings: Postings = {}
    for term, entries in zip(distinct_terms.tolist(), np.split(order, starts[1:])):
        postings[term] = row_indices[entries], weights[entries].astype(score_dtype)
        if 2 * len(entries) > len(shard):
            dense_weights = np.zeros(len(shard), score_dtype)
            dense_weights[row_indices[entries]] = postings[term][1]
            postings[term] = slice(None), dense_weights
    return postings


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    cutoff = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > cutoff), np.flatnonzero(scores == cutoff)]
    )[:k]


def _search_shard(k: int, block: pa.Table, shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    score_dtype = _select_score_dtype(block, shard)
    postings = _build_postings(shard, score_dtype)
    query_indices, terms, weights = _to_coo_arrays(block)
    offsets = np.searchsorted(query_indices, np.arange(len(block) + 1))

    hits = [np.empty((3, 0), np.int64)]
    for query_id, (start, stop) in zip(block["vec_id"].to_numpy(), pairwise(offsets)):
        scores = np.zeros(len(ids), score_dtype)
        for term, weight in zip(
            terms[start:stop].tolist(), weights[start:stop].tolist()
        ):
            if term in postings:
                rows, row_weights = postings[term]
                scores[rows] += weight * row_weights
        if score_dtype is object:
            scores = scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        eligible_rows = np.flatnonzero(ids != query_id)
        scores = scores[eligible_rows]
        top_k = _top_k_indices(scores, k)
        hits.append(
            np.stack(
                [
                    np.full(len(top_k), query_id),
                    ids[eligible_rows[top_k]],
                    scores[top_k],
                ]
            )
        )
    return pa.table(list(np.hstack(hits)), names=["query_id", "vec_id", "score"])


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("bigint"),
        F.col("terms").cast("array<bigint>"),
        F.col("weights").cast("array<bigint>"),
    )
    has_no_nulls = ~F.exists(F.concat("terms", "weights"), F.isnull)
    return typed.dropna().where(has_no_nulls & (F.size("terms") == F.size("weights")))


def _count_partitions(vectors: DataFrame, entries_per_partition: int) -> int:
    n_entries = vectors.agg(F.sum(F.size("terms") + 1)).first()[0]
    return math.ceil((n_entries or 1) / entries_per_partition)


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    entries_per_partition: int = 1 << 19,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id, rank, vec_id, score``.

    Both inputs hold sparse vectors: a ``vec_id``, distinct integer ``terms`` and integer ``weights``
    of the same length. Other columns are ignored. Each shard or block holds about
    ``entries_per_partition`` entries. Scores are exact inner products clamped to the int64 range,
    and are 0 for vectors with no common term. Ties are broken by lowest id, and candidates with the
    query's own id are excluded. Rows containing any null are dropped, and empty input gives no hits.
    Duplicate candidates are ranked separately. Queries are deduplicated, and different queries with
    the same id share one ranking.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}.")
    queries, candidates = _filter_valid_vectors(
        queries
    ).distinct(), _filter_valid_vectors(candidates)
    n_blocks, n_shards = (
        _count_partitions(df, entries_per_partition) for df in (queries, candidates)
    )

    def assign_partition_id(n_partitions: int, df: DataFrame) -> Column:
        return F.pmod(
            F.xxhash64(deterministic_salt(df), "weights"), F.lit(n_partitions)
        ).cast("int")

    def explode_partition_ids(n_partitions: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))

    blocks = queries.withColumn("block", assign_partition_id(n_blocks, queries))
    shards = candidates.withColumn("shard", assign_partition_id(n_shards, candidates))
    hits = (
        blocks.withColumn("shard", explode_partition_ids(n_shards))
        .groupBy("block", "shard")
        .cogroup(
            shards.withColumn("block", explode_partition_ids(n_blocks)).groupBy(
                "block", "shard"
            )
        )
        .applyInArrow(
            lambda block, shard: _search_shard(k, block, shard),
            "query_id bigint, vec_id bigint, score bigint",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )
