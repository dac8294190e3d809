"""Tests that top-k search exactly matches brute-force scoring of all pairs."""

import math
import random

import pytest

from tests.comparison import assert_same_rows, run_sql_on_parquet
from tocsin.llm.queries import nearest_embeddings
from tocsin.llm.top_k import quantize, search_top_k
from tocsin.sql_definitions import load_sql_definition

SPARSE_SCHEMA = "vec_id bigint, terms array<bigint>, weights array<bigint>"


def brute_force_top_k(queries, candidates, k):
    for query_id, terms, weights in queries:
        query_weights = dict(zip(terms, weights))
        scores = (
            (
                sum(
                    query_weights.get(term, 0) * weight
                    for term, weight in zip(*entries)
                ),
                vec_id,
            )
            for vec_id, *entries in candidates
            if vec_id != query_id
        )
        ranked = sorted(
            (-max(-(2**63), min(score, 2**63 - 1)), vec_id) for score, vec_id in scores
        )
        for rank, (score, vec_id) in enumerate(ranked[:k], 1):
            yield query_id, rank, vec_id, -score


@pytest.mark.parametrize(("k", "entries_per_part"), [(10, 60), (500, 10_000)])
def test_matches_brute_force_on_sparse_vectors_with_ties(table, k, entries_per_part):
    rng = random.Random(1)
    rows = []
    for vec_id in range(-20, 200):
        terms = [10**12, *rng.sample(range(30), 5)][: rng.randint(0, 6)]
        rows.append((vec_id, terms, [rng.randint(-2, 2) for _ in terms]))
    rows += [
        (300, [1, 2], [2**62, 2**62]),
        (301, [1, 2], [2**40 + 1, -(2**40)]),
        rows[0],
        rows[1],
    ]
    queries = rows[:220:7] + rows[220:222]
    invalid_rows = [
        (None, [1], [9]),
        (400, None, None),
        (401, [1], [None]),
        (402, [1, 2], [9]),
    ]
    queries_df = table(queries * 2 + invalid_rows, SPARSE_SCHEMA)
    candidates_df = table(rows + invalid_rows, SPARSE_SCHEMA)
    expected = list(brute_force_top_k(queries, rows, k))
    assert_same_rows(
        search_top_k(queries_df, candidates_df, k, entries_per_part), expected
    )


@pytest.mark.parametrize(
    ("asked", "held"),
    [(23_000, 23_000), (2**15, 2**15), (2**31, 2**31), (2**40, 0), (0, 2**40)],
)
def test_scores_are_exact_at_integer_type_boundaries(table, asked, held):
    queries = [(0, [1, 2], [asked, asked])]
    rows = [
        (1, [1, 2], [-held, -held]),
        (2, [1, 2], [held, -held]),
        (3, [1, 2], [held, held]),
    ]
    result_df = search_top_k(
        table(queries, SPARSE_SCHEMA), table(rows, SPARSE_SCHEMA), 3
    )
    assert sorted(map(tuple, result_df.collect())) == list(
        brute_force_top_k(queries, rows, 3)
    )


def test_quantize_rounds_down_and_drops_invalid_vectors(table):
    vectors = [
        [0.5, 0.0001, -0.0001],
        [],
        None,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [1e30],
    ]
    sparse_df = quantize(
        table(enumerate(vectors), "vec_id bigint, embedding array<float>")
    )
    assert_same_rows(
        sparse_df, [(0, [0, 2], [512, -1]), (1, [], []), (6, [0], [2**63 - 1])]
    )


def test_nearest_embeddings_matches_sql_on_sample_data(spark, sample_dir):
    expected = run_sql_on_parquet(load_sql_definition("nearest_embeddings"), sample_dir)
    assert_same_rows(nearest_embeddings(spark, sample_dir), expected)
