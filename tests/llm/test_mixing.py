"""Test that source targets respect weights and caps, and that sampling approximates the targets."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm.brute_force import read_sample_rows, tokenize
from tocsin.llm.mixing import allocate_copies, mix, compute_source_rates
from tocsin.llm.queries import source_mix

SCHEMA = "doc_id bigint, text string, source string"


def test_redistributes_excess_budget_from_capped_sources(table):
    sizes = {"B": 10, "a": 40, "é": 150, "😀": 0, None: 200}
    docs = table(
        [(1, "x\xa0y\x0b" * size or None, name) for name, size in sizes.items()], SCHEMA
    )
    # Of the 600-word budget, "B" is capped at 20, then "a" at 80. The remaining 500 are split 1:2.
    expected = {"B": 20, "a": 80, "é": 500 / 3, "😀": 0, None: 1000 / 3}
    assert_same_rows(
        compute_source_rates(docs, (5, 2, 1), budget=1.5, max_epochs=2),
        [
            (name, n, expected[name], expected[name] / (n or 1))
            for name, n in sizes.items()
        ],
    )


def test_named_weights_with_budget_exceeding_all_caps(table):
    docs = table([(1, "a b", "web"), (2, "a b", None), (3, "a b", "spam")], SCHEMA)
    rates_df = compute_source_rates(
        docs, {"web": 3, None: 1}, budget=100, max_epochs=2.5
    )
    assert_same_rows(
        rates_df.select("source", "rate"), [("web", 2.5), (None, 2.5), ("spam", 0)]
    )


def test_copy_counts_match_rates_regardless_of_partitioning(table):
    docs = table(
        [(n, "some words", "hot" if n % 4 else None) for n in range(4000)], SCHEMA
    )
    rates_df = compute_source_rates(docs, {"hot": 3, None: 7})
    copies = {
        row.doc_id: row.n_copies for row in allocate_copies(docs, rates_df).collect()
    }
    for rate, ids in ((2.8, range(0, 4000, 4)), (0.4, range(1, 4000, 2))):
        assert {copies[n] for n in ids} == {int(rate), int(rate) + 1}
        assert sum(copies[n] for n in ids) / len(ids) == pytest.approx(rate, abs=0.04)
    assert Counter(
        row.doc_id for row in mix(docs.coalesce(1), rates_df).collect()
    ) == Counter(copies)
    assert Counter(
        row.doc_id for row in mix(docs, rates_df, seed=1).collect()
    ) != Counter(copies)


def test_report_on_sample_data(spark, sample_dir):
    docs = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    sizes = [(doc_id, len(tokenize(text))) for doc_id, text in docs]
    report_df = source_mix(spark, sample_dir)
    assert_same_rows(report_df.select("doc_id", "size"), sizes)
    assert report_df.where("taken > 2 * size OR target > 2 * source_size").isEmpty()
    n_sampled_words = report_df.agg(F.sum("taken")).first()[0]
    assert n_sampled_words == pytest.approx(
        1.5 * sum(size for _, size in sizes), rel=0.05
    )
