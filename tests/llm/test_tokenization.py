"""Test that the lattice tokenizer matches SentencePiece and that decoding restores the text."""

import os
import random
import struct
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from tests.comparison import assert_same_rows
from tests.llm.brute_force import read_sample_rows
from tocsin.llm.piece_model import SentencePieceModel
from tocsin.llm.queries import piece_ids
from tocsin.llm.tokenization import decode, encode


@pytest.fixture(scope="module")
def bpe_file():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


@pytest.fixture(scope="module")
def unigram_file():
    """Return a synthetic unigram model without byte fallback, serialized as protobuf."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type=1):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    scores = {
        "▁": -2,
        "a": -3,
        "b": -3,
        "c": -4,
        "é": -5,
        "ab": -4,
        "bc": -3.5,
        "abc": -7,
    }
    scores |= {"aa": -5, "▁a": -3, "▁ab": -6.5, "cé": -6}
    return encode_piece("<unk>", 0, piece_type=2) + b"".join(
        map(encode_piece, scores, scores.values())
    )


def assert_matches_sentencepiece(table, model_proto, texts):
    reference = SentencePieceProcessor(model_proto=model_proto)
    expected_ids = [reference.encode(text or "") for text in texts]
    round_trips = [
        reference.decode(ids) == (text or "") for ids, text in zip(expected_ids, texts)
    ]
    model = SentencePieceModel(model_proto)
    encoded_df = encode(table(enumerate(texts)), model, verify=True, block_bytes=30_000)
    assert_same_rows(
        encoded_df, list(zip(range(len(texts)), expected_ids, round_trips))
    )


def test_bpe_ids_on_random_and_edge_case_texts(table, bpe_file):
    rng = random.Random(1)
    reference = SentencePieceProcessor(model_proto=bpe_file)
    pieces = [
        piece.replace("▁", " ")
        for piece in reference.id_to_piece(list(range(259, 32_000)))
    ]
    texts = ["".join(rng.choices(pieces, k=12)) for _ in range(1000)]
    texts += ["".join(rng.choices("aab   =-\r\n\té😀𓀀", k=40)) for _ in range(300)]
    texts += [
        unit * count
        for unit in (" ", "a", "=", "ab")
        for count in (*range(1, 40), 128, 257)
    ]
    texts += [None, "", "<s> <unk> <0x0A>", "\0", "a▁b"]
    texts += ["x " + "ab" * 50_000, "some words " * 50_000]
    assert_matches_sentencepiece(table, bpe_file, texts)


def test_unigram_ids_with_ties_and_unknown_characters(table, unigram_file):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aaabbcc é山", k=rng.randint(0, 30))) for _ in range(500)
    ]
    assert_matches_sentencepiece(table, unigram_file, [*texts, "b " + "a" * 1001])


def test_encodes_blocks_with_no_words(table, bpe_file):
    assert_matches_sentencepiece(table, bpe_file, [None, "", None])


def test_decoding(table, bpe_file):
    reference = SentencePieceProcessor(model_proto=bpe_file)
    text = " Two  lines,\nß 𓀀 "
    cases = [
        ([1, *reference.encode(text), 2], text),
        (None, None),
        ([], ""),
        (
            [*reference.encode("a"), None, 99_999, reference.piece_to_id("<0xFF>")],
            "a ⁇  ⁇ �",
        ),
    ]
    df = table([(ids, "replaced") for ids, _ in cases], "ids array<int>, text string")
    assert_same_rows(decode(df, SentencePieceModel(bpe_file)), cases)


def test_report_on_sample_data(spark, sample_dir, bpe_file):
    reference = SentencePieceProcessor(model_proto=bpe_file)
    docs = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    encoded = ((doc_id, reference.encode(text)) for doc_id, text in docs)
    expected = [(doc_id, ids, len(ids), True) for doc_id, ids in encoded]
    assert_same_rows(piece_ids(spark, sample_dir), expected)
