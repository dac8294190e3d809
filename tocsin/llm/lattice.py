"""Segment words into subword pieces on a relational lattice.

Every substring up to the maximum piece length is joined to the piece table. The matches are the
edges of the word's lattice; they are grouped by word, and a Viterbi fold keeps the lowest-cost path
to each position. A path is an array of integers, its cost followed by its pieces, and paths are
compared lexicographically.

For a unigram model the cost is a scalar, the sum of the negative scores. A BPE model has ranks
rather than probabilities, and summing those would not reproduce the model's token ids. Its cost is
the sorted list of all merges that build the path's pieces. BPE greedily applies the best available
merge, so its result is exactly the lowest-cost such path.
"""

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.literals import nested_literal
from tocsin.llm.piece_model import NO_ID, PIECE_FLAG, POSITION_UNIT, SentencePieceModel


def _extend_path(path: Column, edge: Column, is_unigram: bool) -> Column:
    """Extend a path by one edge. Inside a fold, ``flatten`` is much faster than ``concat``."""
    codes = edge["marks"]
    offset = edge["start"] * POSITION_UNIT
    if is_unigram:
        head = F.array(path[0] + codes[0], codes[1] + offset)
        return F.flatten(F.array(head, F.slice(path, 2, F.size(path))))
    return F.sort_array(
        F.flatten(F.array(path, F.transform(codes, lambda code: code + offset)))
    )


def _viterbi_best_path(is_unigram: bool) -> Column:
    """Find the lowest-cost path through a word's ``edges`` with a Viterbi fold."""

    def viterbi_step(paths: Column, end: Column) -> Column:
        incoming = F.filter("edges", lambda edge: edge["end"] == end)
        candidates = F.transform(
            incoming, lambda edge: _extend_path(paths[edge["start"]], edge, is_unigram)
        )
        return F.array_append(paths, F.array_min(candidates))

    initial = nested_literal([[0] if is_unigram else []], "array<array<bigint>>")
    return F.element_at(
        F.aggregate(F.sequence(F.lit(1), F.length("word")), initial, viterbi_step), -1
    )


def _ids(path: Column, model: SentencePieceModel) -> Column:
    """Return a path's token ids, using byte fallback for out-of-vocabulary characters."""
    byte_ids = nested_literal(model.byte_ids, "array<int>")

    def to_token_ids(code: Column) -> Column:
        piece_id = code % POSITION_UNIT
        start = F.floor((code - PIECE_FLAG) / POSITION_UNIT)
        character = F.substring("word", start.cast("int") + 1, 1)
        hex_bytes = F.regexp_extract_all(F.hex(character), F.lit(".."), 0)
        fallback_ids = F.transform(
            hex_bytes, lambda byte: byte_ids[F.conv(byte, 16, 10).cast("int")]
        )
        return F.when(piece_id == NO_ID, fallback_ids).otherwise(
            F.array(piece_id.cast("int"))
        )

    pieces = F.sort_array(F.filter(path, lambda code: code >= PIECE_FLAG))
    return F.flatten(F.transform(pieces, to_token_ids))


def segment(words: DataFrame, model: SentencePieceModel, payload_col: str) -> DataFrame:
    """Add the token ``ids`` of each ``word``, which must have 1 to ``MAX_WORD_LENGTH`` characters.

    The columns other than ``payload_col`` must form a unique key. If the rows are partitioned by
    some of them, grouping the edges needs no shuffle. The broadcast is no larger than the model.
    """
    table = model.piece_table()
    pieces = F.broadcast(words.sparkSession.createDataFrame(table))
    max_piece_length = pc.max(pc.utf8_length(table["piece"])).as_py()

    start, length = F.col("start"), F.col("length")
    codes = F.coalesce("marks", nested_literal(model.unknown_marks, "array<bigint>"))
    edge = F.struct(start, (start + length).alias("end"), codes.alias("marks"))
    keys = [name for name in words.columns if name != payload_col]
    first_edge_payload = F.when(start + length == 1, F.col(payload_col)).alias(
        payload_col
    )
    return (
        words.withColumn("start", F.explode(F.sequence(F.lit(0), F.length("word") - 1)))
        .withColumn("rest", F.substring("word", start + 1, max_piece_length))
        .withColumn("length", F.explode(F.sequence(F.lit(1), F.length("rest"))))
        .withColumn("piece", F.substring("rest", 1, length))
        .join(pieces, "piece", "left")
        .where(F.col("marks").isNotNull() | (length == 1))
        .select(*keys, edge.alias("edge"), first_edge_payload)
        .groupBy(*keys)
        .agg(
            F.collect_list("edge").alias("edges"),
            F.first(payload_col, True).alias(payload_col),
        )
        .select(
            *words.columns,
            _ids(_viterbi_best_path(model.is_unigram), model).alias("ids")
        )
    )
