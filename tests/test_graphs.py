from random import Random

from clinlake.operators.graphs import (
    connected_components,
    shortest_path_lengths,
    find_tree_roots,
)
from tests.compare import assert_same_rows
from tests.made_up import make_df


def make_chain_edges(prefix: str, length: int) -> list[tuple[str, str]]:
    return [(f"{prefix}{n}", f"{prefix}{n + 1}") for n in range(length)]


def test_connected_components_of_chains_stars_and_cycles(spark, any_size):
    star = [(f"leaf{n}", "hub") for n in range(60)]
    edges = [
        *make_chain_edges("c", 40),
        *star,
        *star,
        *make_chain_edges("l", 3),
        ("l3", "l0"),
        ("pair", ""),
    ]
    components: list[set[str]] = []
    for edge in map(set, edges):
        overlapping = [nodes for nodes in components if nodes & edge]
        components = [nodes for nodes in components if not nodes & edge] + [
            edge.union(*overlapping)
        ]

    isolated = [("self", "self"), ("unlinked", None)]
    result = connected_components(
        make_df(spark, edges + isolated, "node string, other string")
    )
    assert_same_rows(
        result, [(n, min(nodes), len(nodes)) for nodes in components for n in nodes]
    )


def test_finds_roots_of_deep_trees_and_returns_null_for_cycles(spark, any_size):
    cyclic_edges = [("self", "self"), ("x", "y"), ("y", "x"), ("below", "x")]
    edges_df = make_df(
        spark, make_chain_edges("c", 70) + cyclic_edges, "node string, parent string"
    )
    expected_roots = [(f"c{n}", "c70", 70 - n) for n in range(70)]
    assert_same_rows(
        find_tree_roots(edges_df),
        expected_roots + [(node, None, None) for node, _ in cyclic_edges],
    )


def test_shortest_paths_scale_to_long_chains(spark):
    edges_df = spark.range(20_000).selectExpr(
        "string(id) AS parent", "string(id + 1) AS node"
    )
    distances_df = shortest_path_lengths(edges_df, "0").rows
    assert distances_df.filter("string(steps) = node").count() == 20_001


def test_shortest_paths_scale_with_unreachable_parents_and_alternate_paths(spark):
    edges = make_chain_edges("c", 2000)
    for parent, node in make_chain_edges("c", 2000):
        edges += [
            (f"stray {node}", node),
            (parent, f"via {node}"),
            (f"via {node}", node),
        ]
    distances_df = shortest_path_lengths(
        make_df(spark, edges, "parent string, node string"), "c0"
    ).rows
    expected = [(f"{prefix}c{n}", n) for n in range(1, 2001) for prefix in ("", "via ")]
    assert_same_rows(distances_df, [("c0", 0), *expected])


def test_shortest_paths_match_breadth_first_search(spark, any_size):
    rng = Random(2)
    random_edges = [
        (f"c{rng.randrange(30)}", f"c{rng.randrange(30)}") for _ in range(6)
    ]
    edges = [
        *make_chain_edges("c", 30),
        *random_edges,
        ("c30", "c0"),
        ("x", "y"),
        ("y", "x"),
        ("x", "c9"),
    ]
    distances, frontier = {"c0": 0}, ["c0"]
    for parent in frontier:
        for node in (
            node for source, node in edges if source == parent and node not in distances
        ):
            distances[node] = distances[parent] + 1
            frontier.append(node)
    result = shortest_path_lengths(
        make_df(spark, edges, "parent string, node string"), "c0"
    )
    assert_same_rows(result.rows, distances.items())
