"""Hierarchy traversals compared with plain Python loops on deep chains, long cycles and dangling parents."""

import random
from collections import Counter

import pytest

from fxledger.operators.hierarchy import (
    find_descendants,
    walk_to_roots,
    find_cycle_members,
    aggregate_subtrees,
)
from tests.support.rows import to_sorted_tuples

EDGES_SCHEMA = "node BIGINT, parent BIGINT"


@pytest.fixture(scope="module")
def parents():
    rng = random.Random(5)
    chain = {0: None, **{node: node - 1 for node in range(1, 300)}}
    dangling_chain = {1000: 99_999, **{node: node - 1 for node in range(1001, 1016)}}
    cycles = {
        2000: 2000,
        **{node: 3000 + (node + 1) % 100 for node in range(3000, 3100)},
    }
    chain_into_cycle = {4000: 3050, **{node: node - 1 for node in range(4001, 5200)}}
    edges = {**chain, **dangling_chain, **cycles, **chain_into_cycle}
    for node in range(-1, -200, -1):
        edges[node] = rng.choice(list(edges))
    return edges


def get_ancestor_path(parents, node):
    """Return the node followed by its ancestors, stopping at a root, a missing parent or a cycle."""
    path = {node: None}
    while (node := parents[node]) in parents and node not in path:
        path[node] = None
    return list(path)


def test_traversal_reaches_roots_or_detects_cycles(frame, parents):
    walks_df = walk_to_roots(frame(EDGES_SCHEMA, parents.items()))
    paths = {node: get_ancestor_path(parents, node) for node in parents}
    rooted = [
        (node, path[-1], len(path) - 1)
        for node, path in paths.items()
        if parents[path[-1]] not in parents
    ]
    cycle_members = [
        (node, min(path)) for node, path in paths.items() if parents[path[-1]] == node
    ]
    assert to_sorted_tuples(walks_df.filter("ends"), "node", "top", "hops") == sorted(
        rooted
    )
    assert to_sorted_tuples(find_cycle_members(walks_df)) == sorted(cycle_members)


def test_detects_cycle_longer_than_all_root_paths(frame):
    cycle_edges = [(node, (node + 7) % 50) for node in range(50)]
    members_df = find_cycle_members(
        walk_to_roots(frame(EDGES_SCHEMA, [*cycle_edges, (60, 3), (61, None)]))
    )
    assert to_sorted_tuples(members_df) == [(node, 0) for node in range(50)]


def test_paths_are_ordered_from_root_to_node(frame):
    edges_df = frame(
        f"{EDGES_SCHEMA}, name STRING",
        [(node, node - 1, "" if node == 3 else node) for node in range(20)],
    )
    names = ["" if node == 3 else str(node) for node in range(20)]
    assert to_sorted_tuples(walk_to_roots(edges_df, "name"), "node", "path") == [
        (n, "/".join(names[: n + 1])) for n in range(20)
    ]


def test_subtree_totals_count_every_descendant_once(frame, parents):
    tree = {
        node: parent
        for node, parent in parents.items()
        if get_ancestor_path(parents, node)[-1] == 0
    }
    expected = Counter(
        (ancestor, node % 2)
        for node in tree
        for ancestor in get_ancestor_path(tree, node)
    )
    edges_df = frame(EDGES_SCHEMA, tree.items())
    totals_df = aggregate_subtrees(
        edges_df,
        edges_df.selectExpr("node", "pmod(node, 2) AS odd", "1L AS size"),
        ["odd"],
        ["size"],
    )
    assert to_sorted_tuples(totals_df) == sorted(
        (*key, size) for key, size in expected.items()
    )


def test_descendants_get_their_minimum_level(frame, parents):
    seeds = [
        ("chain", 10, 1),
        ("chain", 200, 5),
        ("chain", 12, 90),
        ("ring", 3099, 1),
        ("unknown", 99_999, 1),
    ]
    expected = {(origin, node): level for origin, node, level in seeds}
    for node in parents:
        path = get_ancestor_path(parents, node)
        path.append(parents[path[-1]])
        for origin, seed, level in seeds:
            if seed in path:
                expected[origin, node] = min(
                    level + path.index(seed), expected.get((origin, node), 10**6)
                )
    descendants_df = find_descendants(
        frame(EDGES_SCHEMA, parents.items()),
        frame("origin STRING, node BIGINT, level INT", seeds),
        ["origin"],
    )
    assert to_sorted_tuples(descendants_df) == sorted(
        (*key, level) for key, level in expected.items()
    )


def test_nodes_with_multiple_parents_use_shortest_path(frame):
    edges = [(node, node - step) for node in range(1, 15) for step in (1, 2)] + [
        (0, 14)
    ]
    descendants_df = find_descendants(
        frame(EDGES_SCHEMA, edges),
        frame("node BIGINT, level INT", [(0, 1)]),
        one_parent=False,
    )
    assert to_sorted_tuples(descendants_df) == [
        (node, 1 + (node + 1) // 2) for node in range(15)
    ]


def test_handles_skewed_parent_when_edges_are_too_large_to_broadcast(
    frame, as_if_large
):
    tree = {
        0: None,
        **{node: node - 1 for node in range(1, 25)},
        **dict.fromkeys(range(100, 300), 3),
    }
    paths = {node: get_ancestor_path(tree, node) for node in tree}
    edges_df = frame(EDGES_SCHEMA, tree.items())
    assert to_sorted_tuples(walk_to_roots(edges_df), "node", "hops") == [
        (node, len(path) - 1) for node, path in paths.items()
    ]
    subtree_sizes_df = aggregate_subtrees(
        edges_df, edges_df.selectExpr("node", "1L AS size"), [], ["size"]
    )
    assert to_sorted_tuples(subtree_sizes_df) == sorted(
        Counter(node for path in paths.values() for node in path).items()
    )
    descendants_df = find_descendants(
        edges_df, frame("node BIGINT, level INT", [(0, 1)])
    )
    assert to_sorted_tuples(descendants_df) == [
        (node, len(path)) for node, path in paths.items()
    ]
