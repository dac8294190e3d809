"""Distributed SentencePiece encoding and decoding, with token ids that match the reference library.

Shuffling one row per word would move several times the corpus size. Instead, documents are
materialized once in size-bounded *blocks* and are not shuffled again. Each block is dictionary
encoded: its texts are stored as lists of *slots*, which index its distinct words. The lattice
segments each word once for all blocks that use it, and the token ids are shuffled back to the
blocks as compressed payloads.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tocsin.llm.buckets import read_buckets, get_shuffle_partitions, write_buckets
from tocsin.llm.lattice import segment
from tocsin.llm.piece_model import MAX_WORD_LENGTH, SentencePieceModel
from tocsin.llm.rows import pack_rows, row_without_text, text_or_empty, unpack_rows
from tocsin.llm.texts import hash_strings, prefix_sums, iter_text_slices
from tocsin.workspace import create_intermediate_dir

# A block id is the input partition id followed by this many bits for the index within the partition.
_BLOCK_BITS = 20
# Words are deduplicated across blocks within groups of this many input partitions. This caps the
# number of block references per word, however frequent the word is.
_PARTITIONS_PER_GROUP = 1024
# The lattice edges for this many words fit in a task's memory.
_WORDS_PER_TASK = 60_000
_BATCHES_PER_CHUNK = 8
_ROW_OVERHEAD_BYTES = 64
_DOCUMENT_COLUMNS = {"slots": pa.binary(), "text_hash": pa.int64()}
_WORD_COLUMNS = {"first_slot": pa.int32(), "words": pa.list_(pa.string())}


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple]:
    """Yield ``(block_id, rows, texts)`` for each slice of a partition."""
    first_block_id = TaskContext.get().partitionId() << _BLOCK_BITS
    bytes_read = 0
    for batch in batches:
        rows = batch["row"]
        for texts in iter_text_slices(batch["text"]):
            yield first_block_id + bytes_read // block_bytes, rows[: len(texts)], texts
            rows = rows[len(texts) :]
            bytes_read = bytes_read + texts.nbytes + len(texts) * _ROW_OVERHEAD_BYTES


def _dictionary_encode_blocks(
    model: SentencePieceModel, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each slice, yield one row per document and one with the block's new dictionary entries."""

    def build_batch(block_id: int, rows: pa.Array, **values) -> pa.RecordBatch:
        dtypes = _DOCUMENT_COLUMNS | _WORD_COLUMNS
        nulls = [None] * len(rows)
        columns = {
            name: pa.array(values.get(name, nulls), dtype)
            for name, dtype in dtypes.items()
        }
        return pa.record_batch(
            {"row": rows, "block": pa.repeat(block_id, len(rows)), **columns}
        )

    for block_id, slices in groupby(
        _split_into_blocks(batches, block_bytes), itemgetter(0)
    ):
        word_to_slot: dict[str, int] = {}
        for _, rows, texts in slices:
            words, first_slot = model.words(texts), len(word_to_slot)
            # Sorted words compress better.
            order = pc.sort_indices(words.distinct).to_numpy()
            sorted_words = words.distinct.take(order).to_numpy(zero_copy_only=False)
            slots = np.array(
                [
                    word_to_slot.setdefault(word, len(word_to_slot))
                    for word in sorted_words
                ],
                np.int32,
            )
            flat_slots = slots[np.argsort(order)][words.index]
            slot_buffers = [
                doc_slots.tobytes()
                for doc_slots in np.split(flat_slots, words.bounds[1:])[:-1]
            ]
            yield build_batch(
                block_id,
                rows,
                slots=slot_buffers,
                text_hash=hash_strings(texts).view(np.int64),
            )
            new_words = sorted_words[slots >= first_slot]
            yield build_batch(
                block_id, rows[:1], first_slot=[first_slot], words=[new_words]
            )


def _materialize_blocks(
    docs: DataFrame, model: SentencePieceModel, block_bytes: int
) -> tuple[DataFrame, int]:
    """Write the encoded blocks bucketed by ``block``. Return the table and total dictionary size."""
    spark = docs.sparkSession
    observation = Observation()
    rows = pack_rows(docs, text=text_or_empty()).withColumn(
        "row", row_without_text("ids")
    )
    schema = (
        f"{rows.select('row').schema.toNullable().toDDL()}, block bigint, "
        "slots binary, text_hash bigint, first_slot int, words array<string>"
    )
    blocks = rows.mapInArrow(
        partial(_dictionary_encode_blocks, model, block_bytes), schema
    )
    n_words = F.coalesce(F.sum(F.array_size("words")), F.lit(0)).alias("n_words")
    path = create_intermediate_dir(spark)
    n_buckets = get_shuffle_partitions(spark)
    write_buckets(blocks.observe(observation, n_words), path, "block", n_buckets)
    return (
        read_buckets(spark, path, schema, "block", n_buckets),
        observation.get["n_words"],
    )


def _serialize_token_ids(
    model: SentencePieceModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize ``slot`` and ``ids`` into compressed Arrow IPC payloads, keyed by block.

    Words with null ids were too long for the lattice and are encoded here.
    """
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        words = pa.concat_batches(chunk)
        ids, slot_refs = words["ids"], words["askers"]
        if ids.null_count:
            ids = pa.array(model.encode_outsized(words["word"].to_pylist()), ids.type)
        blocks, slots = slot_refs.flatten().flatten()
        ids_per_ref = ids.take(slot_refs.value_parent_indices())
        token_table = pa.table(
            {"block": blocks, "slot": slots, "ids": ids_per_ref}
        ).sort_by("block")
        block_ids, counts = np.unique(blocks.to_numpy(), return_counts=True)
        payloads = []
        for start, count in zip(prefix_sums(counts), counts):
            block_tokens = token_table.slice(start, count).drop_columns("block")
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(
                sink, block_tokens.schema, options=options
            ) as writer:
                writer.write_table(block_tokens)
            payloads.append(sink.getvalue().to_pybytes())
        yield pa.record_batch({"block": block_ids, "parcel": payloads})


def _encode_block_words(
    blocks: DataFrame, n_words: int, model: SentencePieceModel
) -> DataFrame:
    """Tokenize the dictionary words of every block and return the serialized token ids."""
    spark = blocks.sparkSession
    n_tasks = min(
        math.ceil(n_words / _WORDS_PER_TASK), 8 * get_shuffle_partitions(spark)
    )
    slot_ref = F.struct("block", "slot")
    partition_group = F.expr(
        f"block div {_PARTITIONS_PER_GROUP << _BLOCK_BITS} AS cohort"
    )
    block_words = blocks.select(
        "block", "first_slot", F.posexplode("words").alias("pos", "word")
    )
    block_words = block_words.selectExpr("block", "first_slot + pos AS slot", "word")
    is_short = F.length("word") <= MAX_WORD_LENGTH
    short_words = (
        block_words.where(is_short)
        .select(partition_group, "*")
        .repartition(
            max(n_tasks, spark.sparkContext.defaultParallelism), "word", "cohort"
        )
        .groupBy("word", "cohort")
        .agg(F.collect_list(slot_ref).alias("askers"))
    )
    long_words = block_words.where(~is_short).select(
        "word",
        F.array(slot_ref).alias("askers"),
        F.lit(None).cast("array<int>").alias("ids"),
    )
    short_word_payloads, long_word_payloads = (
        df.mapInArrow(
            partial(_serialize_token_ids, model), "block bigint, parcel binary"
        )
        for df in (
            segment(short_words, model, "askers").select("askers", "ids"),
            long_words,
        )
    )
    return short_word_payloads.union(long_word_payloads)


def _assemble_documents(
    model: SentencePieceModel, verify: bool, block: pa.Table, payloads: pa.Table
) -> pa.Table:
    ids_by_slot = pa.array([], pa.list_(pa.int32()))
    if len(payloads):
        token_tables = (
            pa.ipc.open_stream(payload.as_buffer()).read_all()
            for payload in payloads["parcel"]
        )
        ids_by_slot = (
            pa.concat_tables(token_tables)
            .combine_chunks()
            .sort_by("slot")["ids"]
            .chunk(0)
        )
    encoded = []
    for slot_buffers in (
        part for chunk in block["slots"].chunks for part in iter_text_slices(chunk)
    ):
        slots = np.frombuffer(b"".join(slot_buffers.to_pylist()), np.int32)
        offsets = (
            prefix_sums(pc.binary_length(slot_buffers).to_numpy()) // slots.itemsize
        )
        encoded.append(model.join(ids_by_slot.take(slots), offsets))
    result = pa.table({"row": block["row"], "ids": pa.chunked_array(encoded)})
    if not verify:
        return result
    decoded_hashes = np.concatenate(
        [hash_strings(model.decode(ids)) for ids in encoded]
    ).view(np.int64)
    return result.append_column(
        "round_trips", pc.equal(block["text_hash"], decoded_hashes)
    )


def encode(
    docs: DataFrame,
    model: SentencePieceModel,
    *,
    verify: bool = False,
    block_bytes: int = 36 << 20,
) -> DataFrame:
    """Replace ``text`` with its token ``ids``, without truncation or BOS/EOS tokens.

    Null and empty texts produce no ids, and no other column affects the encoding. Ties between
    segmentations are broken as in SentencePiece. With ``verify``, the ids are decoded in the same
    task and ``round_trips`` reports whether the result matches the original text's hash. The check
    fails if the model normalizes the text, a character is out of vocabulary, or the text contains
    U+2581, which SentencePiece treats as a space. Duplicate rows get identical ids, empty input
    gives empty output, and existing columns with the output names are overwritten.
    """
    blocks, n_words = _materialize_blocks(docs, model, block_bytes)
    output_columns = {"ids": "array<int>"} | (
        {"round_trips": "boolean"} if verify else {}
    )
    schema = ", ".join(
        [blocks.select("row").schema.toDDL(), *map(" ".join, output_columns.items())]
    )
    encoded = (
        blocks.select("block", "row", *_DOCUMENT_COLUMNS)
        .where("slots IS NOT NULL")
        .groupBy("block")
        .cogroup(_encode_block_words(blocks, n_words, model).groupBy("block"))
        .applyInArrow(
            lambda block, payloads: _assemble_documents(model, verify, block, payloads),
            schema,
        )
    )
    return unpack_rows(encoded, *output_columns)


def decode(encoded: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column.

    A null array decodes to null and an empty array to an empty string. Control ids are skipped,
    null or out-of-range ids decode to the model's unknown token, and invalid UTF-8 becomes U+FFFD.
    """

    @F.arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return model.decode(ids)

    return encoded.withColumn("text", decode_ids("ids"))
