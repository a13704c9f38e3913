"""Test chain resolution, connected components and shortest paths against plain Python graph traversals."""

import random

from crosstally.operators.graphs import (
    resolve_chain_ends,
    find_connected_components,
    group_by_shared_label,
    find_shortest_paths,
)
from tests import brute_force
from tests.support import assert_rows


def test_chain_ends_with_merges_cycles_and_dangling_edges(frame):
    successor = {node: node + 1 for node in range(70)}
    successor |= {node: 5 for node in range(100, 130)}
    successor |= {200: 200, 201: 200, 210: 211, 211: 212, 212: 210, 220: 221, 221: 220}
    successor |= {node: node - 1 for node in range(222, 240)}

    def follow_chain(node):
        visited = []
        while node in successor and node not in visited:
            visited.append(node)
            node = successor[node]
        return (None, None) if node in visited else (node, len(visited))

    edges_df = frame(successor.items(), "node int, successor int")
    assert_rows(
        resolve_chain_ends(edges_df),
        [(node, *follow_chain(node)) for node in successor],
    )


def test_connected_components_with_long_path_and_hub(frame):
    rng = random.Random(7)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((150, node) for node in range(100, 140)),
        (300, 300),
        (301, None),
    ]
    edges += [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)]
    distances = brute_force.shortest_path_lengths(
        edge for x, y in edges if y is not None for edge in ((x, y), (y, x))
    )
    expected = {
        node: min(node, *(target for source, target in distances if source == node))
        for node, _ in distances
    }
    assert_rows(
        find_connected_components(frame(edges * 2, "x int, y int")), expected.items()
    )


def test_label_connects_nodes_only_when_present_on_both_sides(spark, frame):
    def build_side(rows, hot_nodes_df):
        return frame(rows, "label string, node bigint").union(
            hot_nodes_df.selectExpr("'hot'", "id")
        )

    df_a = build_side(
        [("one-sided", -1), ("one-sided", -2), ("same", -3), ("pair", -4), (None, -6)],
        spark.range(50_000),
    )
    df_b = build_side(
        [("same", -3), ("pair", -5), ("one-sided", None), (None, -7)],
        spark.range(40_000, 90_000),
    )
    groups_df = group_by_shared_label(df_a, df_b).groupBy("root", "size").count()
    assert_rows(groups_df, [(-5, 2, 2), (0, 90_000, 90_000)])


def test_shortest_paths_with_cycles_and_shortcuts(frame):
    rng = random.Random(9)
    edges = [*((node, node + 1) for node in range(20)), (3, 9), (20, 15), (4, 4)]
    edges += [(rng.randrange(30, 60), rng.randrange(30, 60)) for _ in range(45)]
    expected = [
        (*pair, hops) for pair, hops in brute_force.shortest_path_lengths(edges).items()
    ]
    assert_rows(find_shortest_paths(frame(edges, "source int, target int")), expected)
