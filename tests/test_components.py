from __future__ import annotations

import random

from salesmart.operators.components import bipartite_components, connected_components


def _expected(links):
    parent: dict[int, int] = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    return {x: root(x) for x in parent}


def test_random_graph_matches_union_find(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(None, 4), (7, None), (9, 9), (5, 6), (5, 6)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component_id for r in got} == _expected(links)


def test_long_chain_is_one_component(spark):
    links = [(i, i + 1) for i in range(200)]
    got = connected_components(spark.createDataFrame(links, "x long, y long"), "x", "y").collect()
    assert len(got) == 201 and {r.component_id for r in got} == {0}


def test_no_links_give_no_rows(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_chain_of_stores_linked_by_reps(spark):
    edges = [(s, r) for r in range(1, 8) for s in (r, r + 1)] + [(50, 99)]
    got = bipartite_components(spark.createDataFrame(edges, "store long, rep long"), "store", "rep").collect()
    assert {r.store: r.component_id for r in got} == {**{s: 1 for s in range(1, 9)}, 50: 50}
