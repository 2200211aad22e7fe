"""Test connected components against a union-find reference implementation."""

import random
from itertools import pairwise

from eventweir.operators.components import connected_components
from tests.support import make_df, collect_sorted_rows


def union_find(edges):
    parent = {}

    def find_root(node):
        while node in parent:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted([find_root(src), find_root(dst)])
        if low != high:
            parent[high] = low
    return {node: find_root(node) for node in parent}


def test_matches_union_find_on_chain_star_and_random_edges(spark):
    rng = random.Random(4)
    chain_edges = list(pairwise(rng.sample(range(200), 200)))
    star_edges = [(1500, leaf) for leaf in range(1000, 2000)]
    random_edges = [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(220)
    ]
    edges = [*chain_edges, *chain_edges[:5], *star_edges, *random_edges, (9000, 9000)]
    labels = connected_components(make_df(spark, "a BIGINT, b BIGINT", edges))
    assert collect_sorted_rows(labels) == sorted(union_find(edges).items())


def test_graph_with_only_self_loops_has_no_labels(spark):
    assert (
        collect_sorted_rows(
            connected_components(make_df(spark, "a STRING, b STRING", [("x", "x")]))
        )
        == []
    )
