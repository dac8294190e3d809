"""Test that the grid order join matches a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm.brute_force import brute_force_components, read_sample_rows
from tocsin.llm.embedding_dedup import group_near_embeddings, find_candidate_block_pairs
from tocsin.llm.queries import embedding_groups

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_embedding_dedup(rows):
    def normalize(vector):
        if vector and None not in vector and 0 < math.hypot(*vector) < math.inf:
            return np.array(vector) / math.hypot(*vector)

    def is_similar(i, j):
        return (
            group_keys[i] == group_keys[j] is not None
            and unit_vectors[i] @ unit_vectors[j] >= 0.98
        )

    ids = [row[0] for row in rows]
    unit_vectors = [normalize(row[1]) for row in rows]
    group_keys = [
        None if unit_vector is None or label is None else (label, len(unit_vector))
        for unit_vector, (_, _, label) in zip(unit_vectors, rows)
    ]
    return [
        (vec_id, n_links, component_id, vec_id is not None and vec_id == component_id)
        for vec_id, (n_links, component_id) in zip(
            ids, brute_force_components(ids, is_similar)
        )
    ]


@pytest.mark.parametrize("block_rows", [12, 700])
def test_matches_brute_force_on_random_clustered_and_edge_case_vectors(
    table, block_rows
):
    rng = np.random.default_rng(1)
    vectors = [*rng.normal(size=(900, 5)), *(1 + 0.15 * rng.normal(size=(300, 5)))]
    vectors = [vector.tolist() for vector in vectors] + [[1.0] * 5] * 40
    vectors += [
        None,
        [],
        [0.0] * 5,
        [0.0] * 5,
        [1.0, None],
        [math.nan] * 5,
        [math.inf] * 5,
    ]
    vectors += [[1e300] * 5, [1e-300] * 5, [1.0], [2.0], [1.0] * 9, [1.1] + [1.0] * 8]
    rows = [
        (vec_id, vector, int(vec_id % 50 == 1)) for vec_id, vector in enumerate(vectors)
    ]
    rows += [
        rows[7],
        (None, vectors[8], 0),
        (-1, vectors[9], None),
        (-2, vectors[9], None),
    ]
    grouped_df = group_near_embeddings(
        table(rows, SCHEMA), within="label", block_rows=block_rows
    )
    assert_same_rows(
        grouped_df.drop("embedding", "label"), brute_force_embedding_dedup(rows)
    )


def test_distant_blocks_are_never_paired(table):
    points = [("a", block, [float(block)]) for block in range(100)]
    points_df = table(points, "group string, block bigint, point array<double>")
    expected = [
        ("a", block, block + offset)
        for offset in (0, 1)
        for block in range(100 - offset)
    ]
    assert_same_rows(
        find_candidate_block_pairs(points_df, n_blocks=100, n_axes=1, reach=1.0),
        expected,
    )


def test_report_on_sample_data(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding", "label")
    assert_same_rows(
        embedding_groups(spark, sample_dir), brute_force_embedding_dedup(rows)
    )
