"""Test graph algorithms against in-memory reference implementations."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.comparison import assert_same_rows, run_sql_on_parquet, sorted_rows
from tocsin.analytics.alliances import alliance_communities, group_influence_rank
from tocsin.functions.literals import create_local_df
from tocsin.operators.communities import detect_communities
from tocsin.operators.graph import (
    symmetrize_edges,
    connected_components,
    multi_source_bfs,
    page_rank,
)
from tocsin.sql_definitions import load_sql_definition


def make_edges_df(spark, edges):
    records = [dict(zip(("a", "b", "weight"), (*edge, 1))) for edge in edges]
    return symmetrize_edges(
        create_local_df(spark, records, "a bigint, b bigint, weight bigint"),
        "a",
        "b",
        "weight",
    )


def to_node_sets(assignments):
    nodes_by_label = defaultdict(set)
    for node, label in assignments:
        nodes_by_label[label].add(node)
    return {frozenset(nodes) for nodes in nodes_by_label.values()}


def shortest_distances(origin, edges):
    neighbours = defaultdict(set)
    for src, dst, *_ in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    distances, queue = {origin: 0}, [origin]
    for node in queue:
        for dst in neighbours[node] - distances.keys():
            distances[dst] = distances[node] + 1
            queue.append(dst)
    return distances


def components(edges):
    return {frozenset(shortest_distances(edge[0], edges)) for edge in edges}


def exact_page_rank(edges):
    nodes = sorted({node for node, _, _ in edges})
    weights = np.zeros((len(nodes), len(nodes)))
    for node, neighbour, weight in edges:
        weights[nodes.index(neighbour), nodes.index(node)] = weight
    system = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(system, np.full(len(nodes), 0.15)) / max(len(nodes), 1),
        )
    )


def modularity(edges, communities):
    total_weight = sum(weight for _, _, weight in edges)
    return sum(
        sum(weight for a, b, weight in edges if a in nodes and b in nodes)
        / total_weight
        - (sum(weight for a, _, weight in edges if a in nodes) / total_weight) ** 2
        for nodes in communities
    )


def test_connected_components_on_chain_star_and_random_edges(as_if_large):
    rng = random.Random(1)
    chain = rng.sample(range(600), 600)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(1001, 1400)),
        *((rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(90)),
        (2**62, 2**62 + 1),
    ]
    rows = connected_components(make_edges_df(as_if_large, edges)).collect()
    assert len(rows) == len({node for node, _ in rows})
    assert to_node_sets(rows) == components(edges)


@pytest.mark.parametrize(("session", "length"), [("as_if_large", 20), ("spark", 2000)])
def test_bfs_traverses_full_chain_and_breaks_ties_by_origin(request, session, length):
    spark = request.getfixturevalue(session)
    edges = [
        *((node, node + 1) for node in range(length)),
        (2, -30),
        (-30, 3),
        (-50, -51),
    ]
    origins = [0, 4, -99]
    distances = {origin: shortest_distances(origin, edges) for origin in origins}
    expected = [
        (
            node,
            *min(
                (hops[node], origin)
                for origin, hops in distances.items()
                if node in hops
            ),
        )
        for node in set().union(*distances.values())
    ]
    origins_df = create_local_df(
        spark, [{"node": origin} for origin in origins], "node bigint"
    )
    assert_same_rows(
        multi_source_bfs(make_edges_df(spark, edges), origins_df), expected
    )


def test_page_rank_on_star_and_chain_with_skewed_weights(as_if_large):
    star = [(0, leaf, 1) for leaf in range(1, 60)]
    edges_df = make_edges_df(
        as_if_large, [*star, *((i, i + 1, 2 ** (i - 59)) for i in range(59, 80))]
    )
    scores = {row.node: row.score for row in page_rank(edges_df).collect()}
    assert scores == pytest.approx(exact_page_rank(edges_df.collect()), rel=0.01)
    assert sum(scores.values()) == pytest.approx(1)


def test_community_detection_recovers_ring_of_cliques(as_if_large):
    cliques = [range(start, start + 5) for start in range(0, 30, 5)]
    edges = [(*pair, 3) for clique in cliques for pair in combinations(clique, 2)]
    edges += [(clique[-1], (clique[-1] + 1) % 30, 1) for clique in cliques]
    rows = detect_communities(make_edges_df(as_if_large, edges)).collect()
    assert to_node_sets(rows) == set(map(frozenset, cliques))


def test_community_detection_runs_until_no_merge_improves_modularity(spark):
    # Each level merges only a few neighbouring nodes, so this ring needs several levels.
    edges = [(node, (node + 1) % 100, 1) for node in range(100)]
    edges_df = make_edges_df(spark, edges)
    communities = to_node_sets(detect_communities(edges_df).collect())
    edge_rows = edges_df.collect()
    for pair in combinations(communities, 2):
        assert (
            modularity(edge_rows, [pair[0] | pair[1]])
            <= modularity(edge_rows, pair) + 0.001
        )
    # The optimum is ten communities of ten consecutive nodes, with a modularity of 0.9 - 0.1.
    assert modularity(edge_rows, communities) > 0.78


def test_group_influence_rank(spark, any_dir):
    edges = sorted_rows(
        run_sql_on_parquet(load_sql_definition("alliance_links"), any_dir)
    )
    ranks = group_influence_rank(spark, any_dir).collect()
    assert {row.group_name: row.score for row in ranks} == pytest.approx(
        exact_page_rank(edges), rel=0.01
    )
    for row in ranks:
        assert row.total_weight == sum(
            weight for node, _, weight in edges if node == row.group_name
        )


def test_coalitions_are_connected_and_at_least_as_modular_as_components(spark, any_dir):
    edges = sorted_rows(
        run_sql_on_parquet(load_sql_definition("alliance_links"), any_dir)
    )
    members = alliance_communities(spark, any_dir).collect()
    coalition = {row.group_name: row.coalition for row in members}
    assert sorted(row.group_name for row in members) == sorted(
        {node for node, _, _ in edges}
    )
    internal_edges = [
        edge for edge in edges if coalition[edge[0]] == coalition[edge[1]]
    ]
    for row in members:
        reachable = shortest_distances(row.group_name, internal_edges)
        assert (row.coalition, row.coalition_size) == (min(reachable), len(reachable))
        internal_weight = sum(
            weight for node, _, weight in internal_edges if node == row.group_name
        )
        assert row.loyalty * row.total_weight == pytest.approx(internal_weight)
    assert modularity(edges, to_node_sets(coalition.items())) >= modularity(
        edges, components(edges)
    )
