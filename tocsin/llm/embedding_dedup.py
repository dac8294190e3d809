"""Group near-duplicate embeddings by cosine similarity, using an epsilon grid order join.

Unit vectors with a cosine similarity of at least t lie within epsilon = sqrt(2 - 2t) of each other,
and so do their projections on the leading principal axes. The distinct vectors are sorted by their
cell in a grid of that width. Two intervals of this sequence are joined by splitting them
recursively, pruning pairs whose bounding boxes are more than epsilon apart (Böhm et al., "Epsilon
Grid Order", 2001). Spark runs the recursion down to blocks, and a task continues it for each
candidate block pair. Tasks return link counts and a spanning forest, never all pairs.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.llm.components import find_connected_components
from tocsin.llm.rows import pack_rows, unpack_rows
from tocsin.llm.vectors import to_scaled_matrix, is_finite
from tocsin.operators.numbering import add_row_number
from tocsin.operators.skew import skew_aware_join
from tocsin.workspace import materialize, materialize_with_count

_FAN_OUT = 8
_EPSILON = 256
# Tolerance added to epsilon squared, so that rounding never prunes a pair on the threshold.
_SLACK = 1e-9


def _normalize_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """L2-normalize vectors. Those over ``width`` dimensions are zeroed, so they are never pruned."""
    matrix = to_scaled_matrix(vectors, width)
    matrix[vectors.value_lengths().to_numpy() > width] = 0
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(min=0.25)


def _compute_moments(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the outer products of the unit vectors, each augmented with a trailing constant 1."""
    moments = np.zeros((width + 1, width + 1))
    for batch in batches:
        augmented = np.column_stack(
            [_normalize_vectors(batch["vector"], width), np.ones(len(batch))]
        )
        moments += augmented.T @ augmented
    flat_indices = np.flatnonzero(np.tril(moments))
    yield pa.record_batch(
        {"cell": flat_indices, "value": moments.ravel()[flat_indices]}
    )


def compute_principal_axes(vectors: DataFrame, n_axes: int) -> np.ndarray:
    """Return the leading principal axes of the normalized ``vector`` values, as matrix columns."""
    width = vectors.agg(F.mode(F.size("vector"), True)).first()[0] or 1
    totals = (
        vectors.select("vector")
        .mapInArrow(partial(_compute_moments, width), "cell bigint, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    moments = np.zeros((width + 1, width + 1))
    moments.flat[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    scatter = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1]) / max(
        moments[-1, -1], 1
    )
    return np.linalg.eigh(scatter, UPLO="L").eigenvectors[:, ::-1][:, :n_axes]


def _add_grid_order(vectors: DataFrame, axes: np.ndarray, reach: float) -> DataFrame:
    """Add each vector's projection on the axes (``point``) and grid order position (``node``)."""

    @F.arrow_udf("array<double>")
    def project(batch: pa.Array) -> pa.Array:
        points = _normalize_vectors(batch, len(axes)) @ axes
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * axes.shape[1], points.ravel()
        )

    cell = F.transform("point", lambda x: F.floor(x / math.sqrt(reach)))
    projected = vectors.withColumn("point", project("vector")).withColumn("cell", cell)
    return add_row_number(projected, ["group", "cell", "content"], "node")


def find_candidate_block_pairs(
    ordered: DataFrame, n_blocks: int, n_axes: int, reach: float
) -> DataFrame:
    """Return block pairs ``left <= right`` per ``group`` within squared distance ``reach``."""

    def bounding_box(low_col: str, high_col: str) -> list[Column]:
        return [
            F.array(*(agg_fn(F.col(source)[axis]) for axis in range(n_axes))).alias(
                name
            )
            for agg_fn, source, name in (
                (F.min, low_col, "low"),
                (F.max, high_col, "high"),
            )
        ]

    squared_gaps = (
        f"pow(greatest(left_low[{i}] - right_high[{i}], right_low[{i}] - left_high[{i}], 0), 2)"
        for i in range(n_axes)
    )
    is_candidate = F.expr(" + ".join(squared_gaps)) <= reach
    blocks = materialize(
        ordered.groupBy("group", "block").agg(*bounding_box("point", "point"))
    )
    pairs = blocks.selectExpr("group", "0L AS left", "0L AS right").distinct()
    span = 1
    while span < n_blocks:
        span *= _FAN_OUT
    while span > 1:
        span //= _FAN_OUT
        interval_id = F.expr(f"block div {span}").alias("part")
        intervals = blocks.groupBy("group", interval_id).agg(
            *bounding_box("low", "high")
        )
        for side in ("left", "right"):
            children = intervals.selectExpr(
                "group",
                f"part div {_FAN_OUT} AS {side}",
                "part",
                f"low AS {side}_low",
                f"high AS {side}_high",
            )
            pairs = (
                pairs.join(children, ["group", side])
                .drop(side)
                .withColumnRenamed("part", side)
            )
        candidates = pairs.where("left <= right").where(is_candidate)
        pairs = materialize(candidates.select("group", "left", "right"))
    return pairs


def _iter_candidate_leaf_pairs(
    points: np.ndarray, left: range, right: range, reach: float
) -> Iterator[tuple[range, range]]:
    """Yield pairs of leaf intervals that may contain a match with left row < right row."""
    if not left or not right or left.start >= right.stop - 1:
        return
    left_points = points[left.start : left.stop]
    right_points = points[right.start : right.stop]
    gaps = np.maximum(
        left_points.min(0) - right_points.max(0),
        right_points.min(0) - left_points.max(0),
    ).clip(min=0)
    if gaps @ gaps > reach:
        return
    if max(len(left), len(right)) <= _EPSILON:
        yield left, right
    elif len(left) > len(right):
        for half in (left[: len(left) // 2], left[len(left) // 2 :]):
            yield from _iter_candidate_leaf_pairs(points, half, right, reach)
    else:
        for half in (right[: len(right) // 2], right[len(right) // 2 :]):
            yield from _iter_candidate_leaf_pairs(points, left, half, reach)


def _union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge edges in place into ``roots``, which maps each row to its component's smallest row."""
    while (roots[src] != roots[dst]).any():
        edge_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _join_blocks(threshold: float, reach: float, tile: pa.Table) -> pa.Table:
    """Return the linked rows of a block pair, with ``n_links`` and their root as ``partner``."""
    tile = tile.sort_by("node")
    nodes, n_copies, blocks = (
        tile[name].to_numpy() for name in ("node", "n_copies", "block")
    )
    vectors = to_scaled_matrix(tile["vector"], len(tile["vector"][0]))
    norms = np.linalg.norm(vectors, axis=1)
    points = tile["point"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    block_pair = (tile[side][0].as_py() for side in ("left", "right"))
    intervals = (
        range(*np.searchsorted(blocks, [block, block + 1])) for block in block_pair
    )

    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for left, right in _iter_candidate_leaf_pairs(points, *intervals, reach):
        left_rows = slice(left.start, left.stop)
        right_rows = slice(right.start, right.stop)
        cosines = (
            vectors[left_rows]
            @ vectors[right_rows].T
            / np.outer(norms[left_rows], norms[right_rows])
        )
        pairs = np.argwhere(cosines >= threshold) + (left.start, right.start)
        src, dst = pairs[pairs[:, 0] < pairs[:, 1]].T
        np.add.at(n_links, src, n_copies[dst])
        np.add.at(n_links, dst, n_copies[src])
        _union_components(roots, src, dst)
    links = pa.table({"node": nodes, "n_links": n_links, "partner": nodes[roots]})
    return links.filter(n_links > 0)


def _find_similarity_components(
    vectors: DataFrame, threshold: float, n_axes: int, block_rows: int
) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for each distinct ``content``."""
    vectors, n_vectors = materialize_with_count(vectors)
    reach = 2 - 2 * threshold + _SLACK
    axes = compute_principal_axes(vectors, n_axes)
    ordered = _add_grid_order(vectors, axes, reach)
    ordered = ordered.withColumn("block", F.expr(f"(node - 1) div {block_rows}"))
    pairs = find_candidate_block_pairs(
        ordered, math.ceil(n_vectors / block_rows), axes.shape[1], reach
    )

    def join_blocks(tile: pa.Table) -> pa.Table:
        return _join_blocks(threshold, reach, tile)

    pair_blocks = pairs.withColumn(
        "block", F.explode(F.array_distinct(F.array("left", "right")))
    )
    links = materialize(
        ordered.select("group", "block", "node", "n_copies", "vector", "point")
        .join(pair_blocks, ["group", "block"])
        .groupBy("group", "left", "right")
        .applyInArrow(join_blocks, "node bigint, n_links bigint, partner bigint")
    )
    nodes = materialize(
        ordered.join(
            links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        .join(find_connected_components(links.where("node != partner")), "node", "left")
        .selectExpr(
            "content",
            "first_id",
            "coalesce(n_links, 0) + n_copies - 1 AS n_links",
            "coalesce(component, node) AS component",
        )
    )
    component_ids = nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return skew_aware_join(nodes, component_ids, "component").select(
        "content", "n_links", "component_id"
    )


def group_near_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.98,
    *,
    within: str | None = None,
    n_axes: int = 8,
    block_rows: int = 4096,
) -> DataFrame:
    """Link all rows whose ``embedding`` values have a cosine similarity of at least ``threshold``.

    Adds ``n_links``, the number of other rows linked directly; ``component_id``, the smallest
    ``vec_id`` in the connected component; and ``kept``, whether that is the row's own id. With
    ``within``, only rows with equal, non-null values in that column are compared.

    The result is exact for any ``n_axes`` and ``block_rows``. Null, empty, zero and non-finite
    vectors are never linked, nor are two vectors of different dimensions. Duplicate rows link to
    each other and get identical results. A row with a null id can be linked but is never kept.
    Empty input gives empty output. Other columns pass through unless an output column replaces them.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"A cosine lies between -1 and 1, unlike {threshold}.")
    vector = F.col("embedding").cast("array<double>")
    label = F.col(within).cast("string") if within else F.lit("")
    group = F.concat(F.size(vector).cast("string"), F.lit(":"), label)
    is_valid = (
        group.isNotNull() & is_finite(vector) & F.exists(vector, lambda x: x != 0)
    )
    content_key = F.concat_ws(":", F.xxhash64(vector), F.xxhash64(group, vector), group)
    rows = pack_rows(
        embeddings, group=group, vector=vector, content=F.when(is_valid, content_key)
    )
    distinct_vectors = (
        rows.where("content IS NOT NULL")
        .groupBy("content", "group")
        .agg(
            F.first("vector").alias("vector"),
            F.count("*").alias("n_copies"),
            F.min("row.vec_id").alias("first_id"),
        )
    )
    components = _find_similarity_components(
        distinct_vectors, threshold, n_axes, block_rows
    )
    component_id = F.coalesce("component_id", "row.vec_id")
    output_cols = {
        "n_links": F.coalesce("n_links", F.lit(0)),
        "component_id": component_id,
        "kept": F.coalesce(F.col("row.vec_id") == component_id, F.lit(False)),
    }
    joined = skew_aware_join(rows.select("row", "content"), components, "content")
    return unpack_rows(joined.withColumns(output_cols), *output_cols)
