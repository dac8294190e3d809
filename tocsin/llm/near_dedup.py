"""Group near-duplicate documents using LSH banding on circulant MinHash signatures.

Documents with identical shingle sets collapse into one graph *node*. Nodes that match in a band
share a *bucket*, and every edge is verified against the full shingle sets. Buckets are never
truncated or exploded into all pairs:

1. Each node is compared with the hubs (smallest node ids) of its buckets. This connects a group of
   near-duplicates of any size with a few comparisons per member.
2. Buckets that still span multiple components are split into tiles of bounded size, where only
   cross-component pairs are considered. Tasks prefilter them by signature, load the shingle sets
   of the few remaining candidates, and return only the edges that merge components.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tocsin.llm.circulant_minhash import SimilarityConfig
from tocsin.llm.components import find_connected_components
from tocsin.llm.rows import pack_rows, document_key, unpack_rows
from tocsin.llm.texts import apply_text_udf
from tocsin.operators.skew import HotKeys, skew_aware_join
from tocsin.workspace import materialize, materialize_with_count

# Maximum hubs compared per node, and minimum bands a node must share with a hub. These two
# settings only affect how much work is left for the tile stage.
_HUBS_PER_NODE = 2
_MIN_HUB_BANDS = 3
# Approximate node and shingle limits per chunk (one side of a tile), whichever is reached first.
_CHUNK_NODES = 512
_CHUNK_SHINGLES = 1 << 21
_TILE_KEY_COLUMNS = ("bucket", "left", "right")


class _Tile:
    """Generates and verifies candidate node pairs between two chunks of a bucket."""

    def __init__(self, similarity: SimilarityConfig, members: list[dict]):
        def get_column(name: str) -> np.ndarray:
            return np.array([member[name] for member in members])

        self.similarity = similarity
        self.members = members
        self.components = get_column("component")
        self.sizes = get_column("n_shingles")
        self.lefts = np.flatnonzero(get_column("chunk") == get_column("left"))
        self.rights = np.flatnonzero(get_column("chunk") == get_column("right"))
        packed = np.frombuffer(
            b"".join(member["signature"] for member in members), np.uint8
        )
        self.signatures = packed.reshape(len(members), -1)

    def partners(self, index: int) -> np.ndarray:
        """Return candidate matches after ``index``. Each pair belongs to its first matching band."""
        candidates = self.rights[self.rights > index]
        candidates = candidates[self.components[candidates] != self.components[index]]
        sizes = self.sizes[candidates], self.sizes[index]
        candidates = candidates[
            self.similarity.reaches(np.minimum(*sizes), np.maximum(*sizes))
        ]
        is_equal = self.signatures[candidates] == self.signatures[index]
        is_close = is_equal.sum(axis=1, dtype=np.int32) >= self.similarity.min_agreement
        bands = is_equal[is_close].reshape(
            -1, self.similarity.n_bands, self.similarity.band_rows
        )
        return candidates[is_close][
            ~bands[:, : self.members[index]["band"]].all(axis=2).any(axis=1)
        ]

    def suspects(self) -> list[dict]:
        """Return the members that appear in at least one candidate pair."""
        is_candidate = np.zeros(len(self.members), bool)
        for left_index in self.lefts:
            candidates = self.partners(left_index)
            is_candidate[candidates] = True
            is_candidate[left_index] |= len(candidates) > 0
        return [self.members[index] for index in np.flatnonzero(is_candidate)]

    def links(self) -> list[dict]:
        """Merge matching components and return one verified edge per merge."""
        edges = []
        for left_index in self.lefts:
            candidates, member = self.partners(left_index), self.members[left_index]
            shingle_sets = [self.members[index]["shingles"] for index in candidates]
            matches = candidates[
                self.similarity.confirm(member["shingles"], shingle_sets)
            ]
            merged, first_indices = np.unique(
                self.components[matches], return_index=True
            )
            self.components[np.isin(self.components, merged)] = self.components[
                left_index
            ]
            neighbors = (
                self.members[index]["node"] for index in matches[first_indices]
            )
            edges += [
                {"node": member["node"], "partner": neighbor} for neighbor in neighbors
            ]
        return edges


def _iter_tiles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[_Tile]:
    members = (member for batch in batches for member in batch.to_pylist())
    return (
        _Tile(similarity, list(tile))
        for _, tile in groupby(members, itemgetter(*_TILE_KEY_COLUMNS))
    )


def _map_tiles(
    members: DataFrame, similarity: SimilarityConfig, step, schema
) -> DataFrame:
    """Apply ``step`` to each tile and return the resulting records."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(
            pa.RecordBatch.from_pylist,
            filter(None, map(step, _iter_tiles(similarity, batches))),
        )

    sorted_df = members.repartition(*_TILE_KEY_COLUMNS).sortWithinPartitions(
        *_TILE_KEY_COLUMNS, "chunk", "node"
    )
    return sorted_df.mapInArrow(process_partition, schema)


def _find_shared_buckets(
    nodes_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each ``node`` of each shared ``bucket`` with its ``band`` and ``hub`` (smallest node)."""
    band_width = similarity.band_rows
    bucket_exprs = (
        f"xxhash64({band}, substring(signature, {band * band_width + 1}, {band_width}))"
        for band in range(similarity.n_bands)
    )
    bands_df = nodes_df.selectExpr(
        "node", f"posexplode(array({', '.join(bucket_exprs)})) AS (band, bucket)"
    )
    shared_buckets_df = materialize(
        bands_df.groupBy("bucket")
        .agg(F.min("node").alias("hub"), F.count("*").alias("n_nodes"))
        .where("n_nodes > 1")
        .drop("n_nodes")
    )
    members = skew_aware_join(
        bands_df, shared_buckets_df, "bucket", "inner", fan_out=similarity.n_bands
    )
    return materialize(members.withColumn("band", F.col("band").cast("bigint")))


def _find_hub_edges(
    members: DataFrame, shingles_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges from each node to the hubs it shares the most bands with."""

    @F.arrow_udf("boolean")
    def is_similar(node_shingles: pa.Array, hub_shingles: pa.Array) -> pa.Array:
        pairs = zip(node_shingles.to_pylist(), hub_shingles.to_pylist())
        return pa.array(
            [similarity.confirm(left, [right])[0] for left, right in pairs], pa.bool_()
        )

    hub_rank_window = Window.partitionBy("node").orderBy(F.desc("count"), "partner")
    pairs_df = materialize(
        members.where("node != hub")
        .repartition("node")
        .groupBy("node", F.col("hub").alias("partner"))
        .count()
        .where(F.col("count") >= min(_MIN_HUB_BANDS, similarity.n_bands))
        .withColumn("place", F.row_number().over(hub_rank_window))
        .where(F.col("place") <= _HUBS_PER_NODE)
        .select("node", "partner")
    )
    hub_shingles_df = shingles_df.selectExpr(
        "node AS partner", "shingles AS hub_shingles"
    )
    hot_keys = HotKeys(pairs_df, ["partner"], fan_out=_CHUNK_NODES)
    joined_df = skew_aware_join(
        pairs_df, hub_shingles_df, "partner", hot=hot_keys
    ).join(shingles_df, "node")
    is_edge = is_similar("shingles", "hub_shingles").alias("is_link")
    return (
        materialize(joined_df.select("node", "partner", is_edge))
        .where("is_link")
        .drop("is_link")
    )


def _build_unresolved_tiles(members: DataFrame) -> DataFrame:
    """Return one row per member and tile for buckets that span multiple components.

    A bucket's largest component by load fills the last chunks, which need not be compared with
    each other.
    """
    node_load = F.greatest(F.col("n_shingles"), F.lit(_CHUNK_SHINGLES // _CHUNK_NODES))
    unresolved_buckets_df = materialize(
        members.groupBy("bucket", "component")
        .agg(F.sum(node_load).alias("load"))
        .groupBy("bucket")
        .agg(
            F.max_by("component", "load").alias("main"),
            F.ceil(F.max("load") / _CHUNK_SHINGLES).alias("n_main"),
            F.ceil((F.sum("load") - F.max("load")) / _CHUNK_SHINGLES).alias("n_rest"),
        )
        .where("n_rest > 0")
    )
    chunk_expr = "if(component = main, n_rest + pmod(hash(node), n_main), pmod(hash(node), n_rest))"
    paired_chunk_expr = (
        "explode(sequence(0, n_rest + if(component = main, 0, n_main) - 1))"
    )
    return (
        skew_aware_join(members, unresolved_buckets_df, "bucket", "inner")
        .selectExpr(
            *members.columns,
            f"{chunk_expr} AS chunk",
            f"{paired_chunk_expr} AS opposite",
        )
        .selectExpr(
            *members.columns,
            "chunk",
            "least(chunk, opposite) AS left",
            "greatest(chunk, opposite) AS right",
        )
    )


def _find_components(
    docs: DataFrame, nodes_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has an edge."""
    members = _find_shared_buckets(nodes_df, similarity)
    colliding_nodes_df = materialize(
        nodes_df.join(members.select("node").distinct(), "node", "left_semi")
    )
    shingles_df = materialize(
        docs.select(document_key().alias("document"), "text")
        .dropDuplicates(["document"])
        .join(colliding_nodes_df.select("document", "node"), "document")
        .select(
            "node",
            apply_text_udf(similarity.packed_sets, "binary", F.col("text")).alias(
                "shingles"
            ),
        )
    )
    hub_edges_df = _find_hub_edges(members, shingles_df, similarity)
    components_df = find_connected_components(hub_edges_df)

    node_components_df = colliding_nodes_df.join(components_df, "node", "left").select(
        "node",
        "n_shingles",
        "signature",
        F.coalesce("component", "node").alias("component"),
    )
    tiles_df = _build_unresolved_tiles(
        materialize(members.drop("hub").join(node_components_df, "node"))
    )
    map_tiles = partial(_map_tiles, similarity=similarity)
    candidates_df, n_candidates = materialize_with_count(
        map_tiles(tiles_df, step=_Tile.suspects, schema=tiles_df.schema)
    )
    if not n_candidates:
        return components_df
    tile_edges_df = map_tiles(
        candidates_df.join(shingles_df, "node"),
        step=_Tile.links,
        schema="node bigint, partner bigint",
    )
    return find_connected_components(hub_edges_df.union(tile_edges_df))


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's ``document`` key, ``doc_id``, ``n_shingles`` and group ``leader``."""
    sketch_schema = "content binary, n_shingles bigint, signature binary"
    sketch = apply_text_udf(similarity.sketches, sketch_schema, F.col("text")).alias(
        "sketch"
    )
    keyed_df = docs.select(document_key().alias("document"), "doc_id", sketch)
    sketches_df = materialize(keyed_df.select("document", "doc_id", "sketch.*"))
    leader_sort_key = F.struct(
        F.isnull("doc_id").alias("lacks_id"), "doc_id", "document"
    )
    nodes_df = materialize(
        sketches_df.where("n_shingles > 0")
        .groupBy("content", "n_shingles", "signature")
        .agg(F.min(leader_sort_key).alias("first"))
        .select("*", "first.document", F.monotonically_increasing_id().alias("node"))
    )
    node_components_df = materialize(
        nodes_df.join(
            _find_components(docs, nodes_df, similarity), "node", "left"
        ).select("content", "first", F.coalesce("component", "node").alias("component"))
    )
    leaders_df = node_components_df.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    content_leaders_df = skew_aware_join(
        node_components_df, leaders_df, "component"
    ).select("content", "leader")
    return skew_aware_join(sketches_df, content_leaders_df, "content").select(
        "document",
        "doc_id",
        "n_shingles",
        F.coalesce("leader", leader_sort_key).alias("leader"),
    )


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true when
    it equals ``doc_id``. Texts are compared in full; null texts and texts without words never match.
    Rows that share an id are evaluated on their own text, so duplicate rows get identical results.
    Rows with a null id are grouped but never kept. Columns other than ``doc_id`` and ``text`` are
    ignored, the similarity threshold is inclusive, and empty input produces empty output.
    """
    component_id = F.col("leader.doc_id")
    is_kept = F.coalesce(F.col("doc_id") == component_id, F.lit(False))
    return _assign_duplicate_groups(docs, similarity).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unchanged row per group, preferring the smallest non-null id.

    Groups are the same as in ``group_near_duplicates``. Ties between rows with the same id are
    broken arbitrarily but deterministically. All columns are preserved, regardless of name.
    """
    leaders_df = materialize(
        _assign_duplicate_groups(docs, similarity)
        .where("document = leader.document")
        .select("document")
    )
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    row_number = F.row_number().over(Window.partitionBy("document").orderBy(tiebreaker))
    deduplicated_df = (
        pack_rows(docs, document=document_key())
        .withColumn("place", row_number)
        .where("place = 1")
    )
    return unpack_rows(deduplicated_df.join(leaders_df.distinct(), "document"))
