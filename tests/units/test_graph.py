"""Tests for graph operators, using small block sizes so that most of the work crosses block boundaries."""

import random
from itertools import pairwise

from kerbline.operators.graph import connected_components, find_nearest_sources
from tests.support import assert_rows_equal


def test_connected_components_on_chain_star_and_cliques(table):
    ids = random.Random(1).sample(range(-(2**60), 2**60), 1000)
    chain = ids[:600]
    star = ids[600:900]
    cliques = [ids[start : start + 4] for start in range(900, 1000, 4)]
    edges = [*pairwise(chain), *((star[0], node) for node in star)]
    edges += [(a, b) for clique in cliques for a in clique for b in clique]

    result_df = connected_components(
        table(edges, "a bigint, b bigint"), block_edges=100
    )

    assert_rows_equal(
        result_df,
        [
            (node, min(nodes), len(nodes))
            for nodes in (chain, star, *cliques)
            for node in nodes
        ],
    )


def test_find_nearest_sources_matches_bellman_ford(table):
    rng = random.Random(2)
    links = [(0, [node, node + 1]) for node in range(50)] + [
        (0, rng.sample(range(50), 3)) for _ in range(2)
    ]
    links += [
        (1, list(range(100, 140))),
        (2, [200, 201]),
        (3, [300, 301]),
        (3, [301, 302]),
    ]
    sources = {3, 47, 120, 121, 300, 302}
    rows = [
        (group, link, node, node in sources)
        for link, (group, nodes) in enumerate(links)
        for node in nodes
    ]

    members_df = table(rows, "grp int, link bigint, node bigint, is_source boolean")
    result_df = find_nearest_sources(members_df, "grp", block_members=30)

    nearest = {source: (0, source) for source in sources}
    for _, nodes in links * len(links):
        candidates = [
            (nearest[node][0] + 1, nearest[node][1])
            for node in nodes
            if node in nearest
        ]
        for node in nodes if candidates else ():
            nearest[node] = min(*candidates, nearest.get(node, candidates[0]))
    assert_rows_equal(
        result_df,
        [(node, *match) for node, match in nearest.items() if node not in sources],
    )
