"""NumPy kernel that scores candidate groups against queries for the same place, in bounded blocks.

This module has no imports from the package and is pickled by value with the tasks.
"""

import sys
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_GROUP_BATCH_SIZE = 1024
_QUERY_BATCH_SIZE = 256


def find_best_groups(
    queries: pa.Table,
    candidates: pa.Table,
    context_weights: Mapping[str, float],
    cardinalities: Mapping[str, int],
) -> pa.Table:
    """Return the best group, its ``score`` and the ``total`` score per query and candidate block.

    Each query is scored against the groups for its place. ``context_weights`` maps each context
    key column to its weight, and ``cardinalities`` maps each categorical feature to its number of
    distinct values. Ties go to the group name that sorts last.
    """
    results = [
        _score_block(*block, context_weights, cardinalities)
        for block in _iter_blocks(queries, candidates)
    ]
    return pa.concat_tables(results).combine_chunks() if results else pa.table({})


def _iter_blocks(
    queries: pa.Table, candidates: pa.Table
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Yield (queries, candidates) batches matched on place, candidates sorted by place and name."""
    if not (len(queries) and len(candidates)):
        return
    queries = queries.combine_chunks()
    candidates = candidates.filter(pc.is_in(candidates["place"], queries["place"]))
    candidates = candidates.combine_chunks()
    order = pc.sort_indices(
        candidates, [("place", "ascending"), ("group_name", "ascending")]
    )
    for group_offset in range(0, len(order), _GROUP_BATCH_SIZE):
        groups = candidates.take(order.slice(group_offset, _GROUP_BATCH_SIZE))
        matching_queries = queries.filter(pc.is_in(queries["place"], groups["place"]))
        for query_offset in range(0, len(matching_queries), _QUERY_BATCH_SIZE):
            yield matching_queries.slice(query_offset, _QUERY_BATCH_SIZE), groups


def _score_block(
    queries: pa.Table,
    groups: pa.Table,
    context_weights: Mapping[str, float],
    cardinalities: Mapping[str, int],
) -> pa.Table:
    group_places = groups["place"].to_numpy()
    query_places = queries["place"].to_numpy()
    group_offsets = np.searchsorted(group_places, query_places)
    sizes = np.searchsorted(group_places, query_places, "right") - group_offsets
    pair_offsets = np.cumsum(sizes) - sizes
    group_idx = np.arange(sizes.sum()) + np.repeat(group_offsets - pair_offsets, sizes)

    def lookup_counts(map_col: str, key_col: str) -> np.ndarray:
        matrix, row_idx = _maps_to_matrix(
            groups[map_col].combine_chunks(), queries[key_col]
        )
        return matrix.take(np.repeat(row_idx * len(groups), sizes) + group_idx)

    score = sum(
        weight * lookup_counts("counts", name)
        for name, weight in context_weights.items()
    )
    n_events = groups["n_events"].to_numpy()[group_idx]
    for name, n_values in cardinalities.items():
        likelihood = (lookup_counts(f"{name}_counts", name) + 0.5) / (
            n_events + n_values * 0.5
        )
        score *= np.where(
            np.repeat(queries[name].is_null().to_numpy(), sizes), 1, likelihood
        )
    best_score = np.maximum.reduceat(score, pair_offsets)
    best_idx = np.maximum.reduceat(
        np.where(score == np.repeat(best_score, sizes), group_idx, 0), pair_offsets
    )
    return pa.table(
        {
            **{name: queries[name] for name in ("place", *cardinalities)},
            "group_name": groups["group_name"].take(best_idx),
            "score": best_score,
            "total": np.add.reduceat(score, pair_offsets),
        }
    )


def _maps_to_matrix(
    maps: pa.MapArray, keys: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a dense matrix (distinct keys by maps) and the row index of each key."""
    unique_keys = pc.unique(keys)
    row_idx = pc.index_in(maps.keys, unique_keys).fill_null(len(unique_keys)).to_numpy()
    matrix = np.zeros((len(unique_keys) + 1, len(maps)))
    matrix[row_idx, np.repeat(np.arange(len(maps)), np.diff(maps.offsets))] = (
        maps.items.to_numpy()
    )
    return matrix, pc.index_in(keys, unique_keys).to_numpy()
