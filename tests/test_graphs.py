"""Tests for graph algorithms, using a pure Python breadth-first search as the reference."""

from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest

from shelfpulse.operators import graphs
from shelfpulse.sources.workspace import materialize
from tests.building import make_df
from tests.comparing import sorted_rows

EDGE_SCHEMA = "src int, dst int"


def make_random_graph(nodes, extra_edges, chain):
    """Return random edges with self-loops, duplicates and a long chain from node 0 to node 1."""
    rng = Random(nodes)
    path = rng.sample(range(1000, 1000 + chain), chain)
    edges = [(rng.randrange(nodes), rng.randrange(nodes)) for _ in range(extra_edges)]
    return [*edges, *edges[:3], (5, 5), *pairwise([0, *path, 1]), (path[9], path[20])]


def shortest_distances(edges, start_nodes):
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    distances, frontier, depth = {}, set(start_nodes), 0
    while frontier:
        distances |= dict.fromkeys(frontier, depth)
        frontier = {
            target for node in frontier for target in adjacency[node]
        } - distances.keys()
        depth += 1
    return distances


@pytest.fixture
def passes(monkeypatch):
    """Return a list that records every DataFrame a graph algorithm materializes."""
    materialized_dfs = []
    original_materialize = graphs.materialize

    def materialize_spy(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(graphs, "materialize", materialize_spy)
    return materialized_dfs


def test_connected_components_of_long_chain_converge_in_few_passes(spark, passes):
    edges = make_random_graph(nodes=200, extra_edges=90, chain=500)
    components = defaultdict(set)
    for node, component in sorted_rows(
        graphs.connected_components(make_df(spark, EDGE_SCHEMA, edges))
    ):
        components[component].add(node)
    undirected_edges = edges + [edge[::-1] for edge in edges]
    assert set().union(*components.values()) == {
        a for a, b in undirected_edges if a != b
    }
    assert all(
        nodes == set(shortest_distances(undirected_edges, [root]))
        for root, nodes in components.items()
    )
    assert len(passes) < 40


def test_hop_distances_on_long_chain_converge_in_few_passes(spark, passes):
    edges = make_random_graph(nodes=60, extra_edges=70, chain=500)
    start_nodes_df = make_df(spark, "node int", [(0,), (999,)])
    distances_df = graphs.compute_hop_distances(
        make_df(spark, EDGE_SCHEMA, edges), start_nodes_df
    )
    assert dict(sorted_rows(distances_df)) == shortest_distances(edges, [0, 999])
    assert len(passes) < 50


def test_hop_distances_on_bidirectional_chain_converge_in_few_passes(spark, passes):
    pages = Random(1).sample(range(1, 5001), 5000)
    cycle = [(-1, -2), (-2, -3), (-3, -1)]
    edges = [
        *pairwise([0, *pages]),
        *pairwise(pages[::-1]),
        *((page, 0) for page in pages),
        *cycle,
    ]
    edges += [(pages[100], pages[4000]), (-1, pages[2500])]
    distances_df = graphs.compute_hop_distances(
        make_df(spark, EDGE_SCHEMA, edges), make_df(spark, "node int", [(0,)])
    )
    assert dict(sorted_rows(distances_df)) == shortest_distances(edges, [0])
    assert len(passes) < 35


def test_transitive_closure_returns_shortest_distances(spark):
    edges = make_random_graph(nodes=30, extra_edges=45, chain=40)
    expected = [
        (source, target, hops)
        for source in {source for source, _ in edges}
        for target, hops in shortest_distances(edges, [source]).items()
        if hops
    ]
    closure_df = graphs.compute_transitive_closure(make_df(spark, EDGE_SCHEMA, edges))
    assert sorted_rows(closure_df.filter("src <> dst")) == sorted(expected)


def test_page_rank_without_edges_is_uniform(spark):
    nodes_df = make_df(spark, "node int", [(1,), (2,)])
    scores_df = graphs.page_rank(
        nodes_df, make_df(spark, "src int, dst int, weight int", []), 2, 0.85
    )
    assert sorted_rows(scores_df) == [(1, 0.5), (2, 0.5)]


def test_page_rank_does_not_broadcast_scores(spark, monkeypatch, capsys):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(graphs, "materialize", explain_and_materialize)
    nodes_df = make_df(spark, "node int", [(1,), (2,)])
    edges_df = make_df(spark, "src int, dst int, weight int", [(1, 2, 3)])
    scores_df = explain_and_materialize(graphs.page_rank(nodes_df, edges_df, 2, 0.5))
    assert sorted_rows(scores_df) == [(1, 13 / 32), (2, 19 / 32)]
    assert "Broadcast" not in capsys.readouterr().out


def test_aggregate_descendants_counts_each_descendant_once(spark):
    edges = sorted(
        {
            *make_random_graph(nodes=80, extra_edges=70, chain=25),
            (2, 90),
            (2, 91),
            (3, 91),
        }
    )
    edges += [
        edge for sibling in (95, 96) for edge in ((94, sibling), (sibling, 97))
    ] + [(97, 94)]
    amounts_df = make_df(
        spark, "node int, amount bigint", [(n, n) for n in {*sum(edges, ())}]
    )
    expected = []
    for source in sorted({source for source, target in edges if source != target}):
        descendants = {
            node: hops
            for node, hops in shortest_distances(edges, [source]).items()
            if hops
        }
        expected.append(
            (source, len(descendants), sum(descendants), max(descendants.values()))
        )
    assert (
        sorted_rows(
            graphs.aggregate_descendants(make_df(spark, EDGE_SCHEMA, edges), amounts_df)
        )
        == expected
    )


def test_aggregate_descendants_does_not_expand_hub_per_parent(spark):
    edges_df = spark.range(1, 200_001).selectExpr(
        "id % 2 * id AS src", "(1 - id % 2) * id AS dst"
    )
    amounts_df = spark.range(200_001).selectExpr("id AS node", "2 AS amount")
    totals_df = graphs.aggregate_descendants(edges_df, amounts_df)
    assert sorted_rows(totals_df.groupBy("descendants", "amount", "depth").count()) == [
        (100_000, 200_000, 1, 1),
        (100_001, 200_002, 2, 100_000),
    ]


def test_aggregate_descendants_avoids_sibling_pairs_in_bidirectional_star(
    spark, passes
):
    edges_df = spark.range(1, 50_001).selectExpr("0L AS src", "id AS dst")
    amounts_df = spark.range(50_001).selectExpr("id AS node", "2 AS amount")
    totals_df = graphs.aggregate_descendants(
        edges_df.union(edges_df.select("dst", "src")), amounts_df
    )
    assert sorted_rows(totals_df.groupBy("descendants", "amount", "depth").count()) == [
        (50_000, 100_000, 1, 1),
        (50_000, 100_000, 2, 50_000),
    ]
    assert sum(df.count() for df in passes) < 160_000


def test_aggregate_descendants_of_deep_hierarchy_converges_in_few_passes(spark, passes):
    chain_df = spark.range(300).selectExpr("id AS src", "id + 1 AS dst")
    totals_df = graphs.aggregate_descendants(
        chain_df, spark.range(301).selectExpr("id AS node", "1 AS amount")
    )
    assert sorted_rows(totals_df) == [(node, *[300 - node] * 3) for node in range(300)]
    assert len(passes) < 16
