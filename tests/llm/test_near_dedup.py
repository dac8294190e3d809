"""Test that MinHash grouping matches a brute-force pairwise comparison."""

import random

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm.brute_force import (
    ascii_lowercase_text,
    brute_force_components,
    generate_random_words,
    read_sample_rows,
    tokenize,
)
from tocsin.llm import near_dedup
from tocsin.llm.circulant_minhash import SimilarityConfig
from tocsin.llm.near_dedup import drop_near_duplicates, group_near_duplicates
from tocsin.llm.queries import near_duplicate_groups


def brute_force_near_dedup(docs, shingle_size, threshold_pct):
    def get_shingles(text):
        words = tokenize(ascii_lowercase_text(text or ""))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        return {tuple(words[start : start + shingle_size]) for start in starts}

    def is_similar(i, j):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        return overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        )

    ids = [doc[0] for doc in docs]
    shingle_sets = [get_shingles(doc[1]) for doc in docs]
    return [
        (
            doc_id,
            len(shingles),
            component_id,
            doc_id is not None and doc_id == component_id,
        )
        for doc_id, shingles, (_, component_id) in zip(
            ids, shingle_sets, brute_force_components(ids, is_similar)
        )
    ]


def make_edge_case_documents():
    """Build a near-threshold cluster, a long transitive chain, an at-threshold pair and edge cases."""
    rng = random.Random(1)
    base_words, chain_words, boundary_words = (
        generate_random_words(rng, n_words) for n_words in (80, 400, 22)
    )
    texts = []
    for _ in range(120):
        edited = list(base_words)
        for position in rng.sample(range(0, 80, 8), 3):
            edited[position] = rng.choice("xyz")
        texts.append(" ".join(edited))
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:19]),
        " ".join(boundary_words[4:]),
    ]
    texts += [None, None, "", " \n", "Two words", "two\tWORDS ", "É", "é"]
    texts += ["a a a", "a a a a", "a a"]
    long_text = " ".join(generate_random_words(rng, 30_000))
    texts += [long_text, long_text + " more", long_text[:100_000]]
    rng.shuffle(texts)
    docs = list(enumerate(texts, -3))
    return [
        *docs,
        docs[0],
        (docs[1][0], "same id"),
        (None, " ".join(boundary_words)),
        (None, "no id"),
    ]


@pytest.mark.parametrize(("hubs", "chunk_nodes"), [(2, 512), (0, 8)])
def test_matches_brute_force_with_and_without_hubs(
    table, monkeypatch, hubs, chunk_nodes
):
    monkeypatch.setattr(near_dedup, "_HUBS_PER_NODE", hubs)
    monkeypatch.setattr(near_dedup, "_CHUNK_NODES", chunk_nodes)
    docs = make_edge_case_documents()
    grouped_df = group_near_duplicates(table(docs), SimilarityConfig(3, 0.85))
    assert_same_rows(grouped_df, brute_force_near_dedup(docs, 3, 85))


def test_keeps_one_row_per_group(table):
    text = " ".join(generate_random_words(random.Random(1), 200))
    docs = [
        (5, text),
        (2, text + " x"),
        (2, text + " x"),
        (None, text),
        (None, "a"),
        (7, None),
    ]
    assert_same_rows(drop_near_duplicates(table(docs)), [docs[1], docs[4], docs[5]])


def test_signatures_estimate_jaccard_similarity():
    config = SimilarityConfig()
    rng = np.random.default_rng(1)
    match_counts = []
    for _ in range(100):
        shingles = rng.integers(1 << 64, size=500, dtype=np.uint64)
        sig_a, sig_b = (
            config.signature(subset) for subset in (shingles[:450], shingles[50:])
        )
        match_counts.append(sum(a == b for a, b in zip(sig_a, sig_b)))
    assert np.mean(match_counts) / config.n_coordinates == pytest.approx(0.8, abs=0.01)
    assert min(match_counts) > config.min_agreement


def test_report_on_sample_data(spark, sample_dir):
    docs = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert_same_rows(
        near_duplicate_groups(spark, sample_dir), brute_force_near_dedup(docs, 3, 85)
    )
