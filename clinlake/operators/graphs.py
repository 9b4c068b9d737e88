"""Graph algorithms whose iteration count is logarithmic in the length of the longest path.

Every iteration is materialized to scratch storage, so losing an executor recomputes at most part of
one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.frames import create_literal_df
from clinlake.operators.skew import is_broadcastable, lookup_join
from clinlake.sources.scratch import MaterializedFrame, materialize_with_metrics

# Broadcast joins need no shuffle, so one iteration can afford several pointer jumps.
_BROADCAST_POINTER_JUMPS = 4

# Repeat tree contraction if the last round left at most this fraction of the edges.
_REPEAT_THRESHOLD = 0.8


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each linked `node`, its `component` and that component's `size`.

    Edges connect `node` and `other`, and a component's id is its smallest node. Uses randomised
    contraction (Bögeholz, Brand and Todor, 2020): each node is relabelled as a nearby node with a
    smaller hash. One iteration shortens a path to well under half its length and contracts a star
    of any size to a single node.
    """
    remaining = materialize_with_metrics(_symmetrize_edges(edges), "links")
    mappings: list[MaterializedFrame] = []
    while remaining.count or not mappings:
        representatives = materialize_with_metrics(
            _find_representatives(remaining.rows, seed=len(mappings)), "leaders"
        )
        mappings.append(representatives)
        contracted = _relabel_nodes(
            _relabel_nodes(remaining.rows, "node", representatives),
            "other",
            representatives,
        )
        remaining = materialize_with_metrics(
            contracted.filter("node != other").distinct(), "links"
        )

    labels = mappings.pop()
    for representatives in reversed(mappings):
        labels = materialize_with_metrics(
            _relabel_nodes(representatives.rows, "leader", labels), "labels"
        )
    components = labels.rows.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(
        labels.rows, materialize_with_metrics(components, "components"), ["leader"]
    ).drop("leader")


def find_tree_roots(edges: DataFrame, length_expr: str = "1L") -> DataFrame:
    """Return the `root` and `depth` of each `node`, given one row per node with its `parent`.

    Depth is the sum of `length_expr` along the path to the root. A parent with no row of its own is
    a root. Nodes in or below a cycle get nulls. Uses pointer jumping: each iteration advances a
    node's pointer to its ancestor's pointer, doubling the distance covered.
    """
    initial = edges.selectExpr(
        "node", "parent AS root", f"{length_expr} AS depth", "false AS arrived"
    )
    state = materialize_with_metrics(initial, "ancestors")
    resolved_count = 0
    while resolved_count < state.count:
        unresolved = state.rows.filter("NOT arrived")
        for _ in range(_jumps_per_iteration(state)):
            unresolved = _jump_pointers(unresolved, state)
        all_nodes = state.rows.filter("arrived").unionByName(unresolved)
        state = materialize_with_metrics(
            all_nodes, "ancestors", arrived=F.count_if("arrived")
        )
        if state.measures["arrived"] == resolved_count:
            break  # No new node reached a root, so the remaining nodes are all in or below cycles.
        resolved_count = state.measures["arrived"]
    return state.rows.selectExpr(
        "node", "IF(arrived, root, NULL) AS root", "IF(arrived, depth, NULL) AS depth"
    )


def shortest_path_lengths(edges: DataFrame, origin: str) -> MaterializedFrame:
    """Return the minimum `steps` from `origin` to each reachable node along `parent` -> `node`."""
    weighted = edges.filter(F.col("node") != origin).selectExpr(
        "parent", "node", "1L AS length"
    )
    return _compute_distances(_deduplicate_edges(weighted), origin)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = "stack(2, node, other, other, node) AS (node, other)"
    return edges.filter("node != other").selectExpr(both_directions).distinct()


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Follow minimum-hash neighbours for a few hops and pick the lowest-hash node visited.

    The hash never increases over two hops, so that node is one of the last two visited.
    """
    min_neighbour = F.min_by("other", F.xxhash64(F.lit(seed), "other")).alias("reached")
    pointers = materialize_with_metrics(
        edges.groupBy("node").agg(min_neighbour), "steps"
    )
    next_hops = pointers.select("node AS passed", "reached")
    walks = pointers.rows
    for _ in range(_jumps_per_iteration(pointers)):
        walks = lookup_join(
            walks.selectExpr("node", "reached AS passed"), next_hops, ["passed"]
        )
    min_hash_node = (
        f"IF(xxhash64({seed}, passed) < xxhash64({seed}, reached), passed, reached)"
    )
    return walks.selectExpr("node", f"{min_hash_node} AS leader")


def _jumps_per_iteration(table: MaterializedFrame) -> int:
    return _BROADCAST_POINTER_JUMPS if is_broadcastable(table) else 1


def _relabel_nodes(
    df: DataFrame, column: str, representatives: MaterializedFrame
) -> DataFrame:
    """Replace each node in `column` with its representative, if it has one."""
    mapping = representatives.select(f"node AS {column}", "leader AS _name")
    joined = lookup_join(df, mapping, [column])
    return joined.withColumn(column, F.coalesce("_name", column)).drop("_name")


def _jump_pointers(unresolved: DataFrame, state: MaterializedFrame) -> DataFrame:
    ancestors = state.select(
        "node AS root",
        "root AS next_root",
        "depth AS next_depth",
        "arrived AS next_arrived",
    )
    return lookup_join(unresolved, ancestors, ["root"]).selectExpr(
        "node",
        "coalesce(next_root, root) AS root",
        "depth + coalesce(next_depth, 0) AS depth",
        "coalesce(next_arrived, true) AS arrived",
    )


def _deduplicate_edges(edges: DataFrame) -> MaterializedFrame:
    """Drop self-loops and keep the shortest edge for each (`parent`, `node`) pair."""
    pairs = edges.filter("parent != node").groupBy("parent", "node")
    return materialize_with_metrics(pairs.agg(F.min("length").alias("length")), "edges")


def _compute_distances(edges: MaterializedFrame, origin: str) -> MaterializedFrame:
    """Compute shortest distances from `origin` by contracting trees.

    Nodes with in-degree 1 form trees, which `find_tree_roots` resolves at any depth. The junctions
    (nodes with several incoming edges) form a smaller graph, which is contracted recursively while
    it keeps shrinking enough. Bellman-Ford runs only on the graph that remains.
    """
    if not edges.count:
        return materialize_with_metrics(_initial_distances(edges, origin), "distances")
    in_degrees = edges.rows.groupBy("node").agg(
        F.min("parent").alias("parent"),
        F.min("length").alias("length"),
        F.count("*").alias("ways"),
    )
    trees = materialize_with_metrics(
        find_tree_roots(in_degrees.filter("ways = 1"), "length"), "trees"
    )

    junction_edges = lookup_join(edges.rows, trees.select("node"), ["node"], "anti")
    with_roots = lookup_join(
        junction_edges, trees.select("node AS parent", "root", "depth"), ["parent"]
    )
    contracted = _deduplicate_edges(
        with_roots.selectExpr(
            "coalesce(root, parent) AS parent",
            "node",
            "coalesce(depth, 0) + length AS length",
        )
    )
    if contracted.count:
        contracted = _prune_unreachable_sources(contracted, origin)
    search = (
        _compute_distances
        if contracted.count <= _REPEAT_THRESHOLD * edges.count
        else _run_bellman_ford
    )
    junction_distances = search(contracted, origin)

    descendants = lookup_join(
        trees.rows,
        junction_distances.select("node AS root", "steps"),
        ["root"],
        "inner",
    )
    distances = junction_distances.rows.unionByName(
        descendants.selectExpr("node", "steps + depth AS steps")
    )
    return materialize_with_metrics(distances, "distances")


def _prune_unreachable_sources(
    edges: MaterializedFrame, origin: str
) -> MaterializedFrame:
    """Drop edges whose source has no incoming edges and is not `origin`."""
    valid_sources = edges.rows.select("node").union(
        _initial_distances(edges, origin).select("node")
    )
    valid_sources = materialize_with_metrics(
        valid_sources.distinct().toDF("parent"), "entered"
    )
    return materialize_with_metrics(
        lookup_join(edges.rows, valid_sources, ["parent"], "semi"), "edges"
    )


def _initial_distances(edges: MaterializedFrame, origin: str) -> DataFrame:
    return create_literal_df(
        edges.rows.sparkSession, [(origin, 0)], {"node": "string", "steps": "long"}
    )


def _run_bellman_ford(edges: MaterializedFrame, origin: str) -> MaterializedFrame:
    """Run Bellman-Ford weighted by `length`, relaxing only edges from nodes that just improved."""
    first_hops = edges.rows.filter(F.col("parent") == origin).selectExpr(
        "node", "length AS steps"
    )
    distances = _initial_distances(edges, origin)
    candidates = first_hops
    while True:
        min_distances = (
            distances.selectExpr("node", "steps", "steps AS before")
            .unionByName(candidates, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.min("steps").alias("steps"),
                F.expr("min(steps) IS DISTINCT FROM min(before) AS improved"),
            )
        )
        state = materialize_with_metrics(
            min_distances, "distances", improved=F.count_if("improved")
        )
        if not state.measures["improved"]:
            return state.select("node", "steps")
        frontier = state.filter("improved").select("node AS parent", "steps")
        out_edges = lookup_join(edges.rows, frontier, ["parent"], "inner")
        distances = state.rows
        candidates = out_edges.selectExpr("node", "steps + length AS steps")
