"""All-pairs comparison within groups, split into tiles of bounded size.

A large group is split into parts, and each tile holds one or two parts. A pair is compared in at
most one tile. Tiles emit counts and spanning edges rather than every matching pair.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.llm.batches import Arrays, Batches, map_batches, iter_sorted_groups
from clinlake.operators.skew import get_shuffle_partitions

_TILES_PER_BATCH = 1_024


def link_members(
    members_df: DataFrame,
    adjacency_fn: Callable[[pa.Array], np.ndarray],
    part: Column,
    comparison_range: tuple[Column, Column],
) -> DataFrame:
    """Link matching rows (`node`, `content`) within each `group`.

    Each row's `part` is compared with the parts in the half-open `comparison_range`.
    `adjacency_fn` maps a tile's contents to a symmetric adjacency matrix.

    Returns one row per `node` and tile in which it has edges. `other` is the smallest node in its
    connected component within the tile, and `linked_weight` is the total `weight` of its neighbours.
    """

    def compare_tiles(batches: Batches) -> Iterator[Arrays]:
        results = []
        for (_, low, high), tile_batches in iter_sorted_groups(
            batches, "group", "low", "high"
        ):
            results.append(_find_links_in_tile(tile_batches, low != high, adjacency_fn))
            if len(results) == _TILES_PER_BATCH:
                yield list(map(np.concatenate, zip(*results)))
                results = []
        if results:
            yield list(map(np.concatenate, zip(*results)))

    start, end = comparison_range
    other_part = F.explode(F.sequence(start, end - 1)).alias("visited")
    exploded_df = members_df.filter(start < end).select(
        "*", part.alias("part"), other_part
    )
    tiled_df = exploded_df.selectExpr(
        *("group", "least(part, visited) AS low", "greatest(part, visited) AS high"),
        *("part", "node", "weight", "content"),
    )
    # Set the partition count explicitly, or AQE would coalesce partitions due to their small input.
    partitioned_df = tiled_df.repartition(
        get_shuffle_partitions(members_df.sparkSession), "group", "low", "high"
    )
    sorted_df = partitioned_df.sortWithinPartitions("group", "low", "high", "node")
    return map_batches(
        sorted_df, compare_tiles, "node long, other long, linked_weight long"
    )


def _find_links_in_tile(
    batches: Iterable[pa.RecordBatch], has_two_parts: bool, adjacency_fn
) -> Arrays:
    tile = pa.concat_batches(list(batches))
    nodes, parts, weights = (
        tile[name].to_numpy() for name in ("node", "part", "weight")
    )
    adjacency = adjacency_fn(tile["content"])
    np.fill_diagonal(adjacency, False)
    if has_two_parts:
        adjacency &= parts[:, None] != parts
    linked_idx = np.flatnonzero(adjacency.any(axis=1))
    component_roots = np.full(len(nodes), -1)
    for start in linked_idx:
        frontier = [start] if component_roots[start] < 0 else []
        while len(frontier):
            component_roots[frontier] = start
            frontier = np.flatnonzero(
                adjacency[frontier].any(axis=0) & (component_roots < 0)
            )
    return (
        nodes[linked_idx],
        nodes[component_roots[linked_idx]],
        adjacency[linked_idx] @ weights,
    )
