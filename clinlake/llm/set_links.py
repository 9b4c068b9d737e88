"""Exact counts of similarity links within groups of sets, pruning unnecessary comparisons.

Each group is split into three tiers. Core members are close enough to the group's centroid to all
be linked to each other, so they are counted without comparison; most of a large group of
near-duplicates falls here. Fringe members have too many unique tokens to be linked to each other;
most of a large group of filled-in templates falls here. The remaining members form the rim. All
pairs other than core-core and fringe-fringe are compared in tiles.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.llm.arrays import changes
from clinlake.llm.batches import Arrays, with_computed_columns
from clinlake.llm.documents import checkpoint_stage, broadcast_if_small
from clinlake.llm.texts import Texts
from clinlake.llm.tiles import link_members
from clinlake.operators.ranking import top_per_group

# Approximate maximum number of tokens in each partition of a group.
_PART_TOKENS = 1 << 20

_CELLS_AT_ONCE = 1 << 22

# Members sampled to build a centroid by majority vote. Any centroid would give the same links.
_CONSENSUS_SAMPLE_SIZE = 15


def link_sets(
    members: DataFrame, threshold: float, sets_per_partition: int
) -> DataFrame:
    """Compute links as `link_members` does, for rows that also have their group's `size`.

    `content` holds a set's distinct 64-bit tokens. Sets are linked if their Jaccard similarity is
    at least `threshold`.
    """
    flagged = _flag_core_members(checkpoint_stage(members, "sets").rows, threshold)
    flagged = _flag_fringe_members(flagged, threshold, sets_per_partition)

    def count_partitions(in_tier: Column) -> Column:
        n_tokens = F.sum(F.when(in_tier, F.length("content") / 8).otherwise(0))
        return F.ceil(
            F.greatest(
                F.count_if(in_tier) / sets_per_partition, n_tokens / _PART_TOKENS
            )
        )

    in_core = F.col("in_core")
    in_fringe = F.col("in_fringe")
    # Number partitions in fringe, rim, core order so each is compared against a contiguous range.
    groups = flagged.groupBy("group").agg(
        count_partitions(in_fringe).alias("rim_start"),
        (count_partitions(in_fringe) + count_partitions(~in_fringe & ~in_core)).alias(
            "core_start"
        ),
        count_partitions(in_core).alias("core_parts"),
        F.sum(F.when(in_core, F.col("weight"))).alias("core_weight"),
        F.min(F.when(in_core, F.col("node"))).alias("core_node"),
    )
    partitioned_groups = checkpoint_stage(
        groups.filter("core_start > 1 OR rim_start + core_parts > 0"), "groups"
    )
    default_layout = {"rim_start": 0, "core_start": 1, "core_parts": 0}
    with_layout = flagged.join(
        broadcast_if_small(partitioned_groups), "group", "left"
    ).fillna(default_layout)

    def hash_partition(start: Column | int, end: Column) -> Column:
        return start + F.pmod(F.xxhash64("node"), end - start)

    rim_start = F.col("rim_start")
    core_start = F.col("core_start")
    end = F.expr("core_start + core_parts")
    partition = F.when(in_fringe, hash_partition(0, rim_start)).when(
        in_core, hash_partition(core_start, end)
    )
    partition = partition.otherwise(hash_partition(rim_start, core_start))
    comparison_range = F.when(in_fringe, rim_start).otherwise(0), F.when(
        in_core, core_start
    ).otherwise(end)
    pairwise_links = link_members(
        with_layout,
        lambda sets: _similarities(sets) >= threshold,
        partition,
        comparison_range,
    )
    core_links = with_layout.filter(in_core).selectExpr(
        "node", "core_node AS other", "core_weight - weight AS linked_weight"
    )
    return pairwise_links.unionByName(core_links)


def _flag_core_members(members: DataFrame, threshold: float) -> DataFrame:
    """Add `in_core`, always false where pairwise comparison is cheaper than building a centroid.

    In the worst case, two members are missing different centroid tokens and have different extra
    tokens. A member is in the core if it would still be linked to another with the same number of
    missing and extra tokens.
    """

    def find_core(sets: pa.Array, centroids: pa.Array) -> Arrays:
        def is_core_member(tokens: np.ndarray, centroid: np.ndarray) -> bool:
            n_common = len(np.intersect1d(tokens, centroid, assume_unique=True))
            n_missing = len(centroid) - n_common
            n_extra = len(tokens) - n_common
            return (len(centroid) - 2 * n_missing) / (
                len(centroid) + 2 * n_extra
            ) >= threshold

        return [
            list(
                map(
                    is_core_member,
                    _decode_token_sets(sets),
                    _decode_token_sets(centroids),
                )
            )
        ]

    in_large_group = F.col("size") > 2 * _CONSENSUS_SAMPLE_SIZE
    large_groups = members.filter(in_large_group)
    samples = top_per_group(
        large_groups, ["group"], [F.xxhash64("node")], _CONSENSUS_SAMPLE_SIZE
    ).groupBy("group")
    sampled_tokens = samples.agg(
        F.listagg("content").alias("votes"), F.count("*").alias("voters")
    )
    centroids = with_computed_columns(
        sampled_tokens, _count_votes, ["votes", "voters"], "centre binary"
    )
    with_centroids = large_groups.join(
        broadcast_if_small(
            checkpoint_stage(centroids.select("group", "centre"), "centres")
        ),
        "group",
    )
    flagged = with_computed_columns(
        with_centroids, find_core, ["content", "centre"], "in_core boolean"
    )
    small_groups = members.filter(~in_large_group).withColumn("in_core", F.lit(False))
    return small_groups.unionByName(
        checkpoint_stage(flagged.drop("centre"), "cores").rows
    )


def _flag_fringe_members(
    members: DataFrame, threshold: float, sets_per_partition: int
) -> DataFrame:
    """Add `in_fringe`, always false for groups with at most `sets_per_partition` members.

    In the best case, two non-core members share all tokens except those that no other non-core
    member has. A member is in the fringe if it would still not be linked to another with the same
    number of unique tokens.
    """

    def decode_tokens(sets: pa.Array) -> Arrays:
        data, offsets = Texts.of(sets)
        return [
            pa.ListArray.from_arrays(offsets // 8, data.view(np.int64)),
            np.diff(offsets) // 8,
        ]

    non_core = members.filter((F.col("size") > sets_per_partition) & ~F.col("in_core"))
    unique_tokens = (
        with_computed_columns(
            non_core, decode_tokens, ["content"], "tokens array<long>, total long"
        )
        .select("group", "node", "total", F.explode("tokens").alias("token"))
        .groupBy("group", "token")
        .agg(
            F.count("*").alias("owners"),
            *(F.min(name).alias(name) for name in ("node", "total"))
        )
        .filter("owners = 1")
    )
    unique_counts = unique_tokens.groupBy("node", "total").agg(
        F.count("*").alias("own")
    )
    fringe = unique_counts.filter(F.expr("(total - own) / (total + own)") < threshold)
    flags = checkpoint_stage(
        fringe.select("node", F.lit(True).alias("in_fringe")), "fringe"
    )
    return members.join(broadcast_if_small(flags), "node", "left").fillna(
        False, "in_fringe"
    )


def _count_votes(votes: pa.Array, voters: pa.Array) -> Arrays:
    def select_majority(tokens: np.ndarray, sample_size: int) -> bytes:
        distinct, counts = np.unique(tokens, return_counts=True)
        return distinct[2 * counts > sample_size].tobytes()

    return [list(map(select_majority, _decode_token_sets(votes), voters.to_pylist()))]


def _decode_token_sets(sets: pa.Array) -> list[np.ndarray]:
    data, offsets = Texts.of(sets)
    return np.split(data.view(np.uint64), offsets[1:-1] // 8)


def _similarities(sets: pa.Array) -> np.ndarray:
    """Compute pairwise Jaccard similarities by blockwise products of the set membership matrix."""
    packed = Texts.of(sets)
    sizes = np.diff(packed.offsets) // 8
    order = np.argsort(packed.data.view(np.uint64))
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[order]
    is_new = changes(packed.data.view(np.uint64)[order])
    is_shared = ~(is_new & np.roll(is_new, -1))
    set_indices = set_indices[is_shared]
    columns = np.cumsum(is_new[is_shared]) - 1

    overlap = np.zeros((len(sizes), len(sizes)))
    block_width = _CELLS_AT_ONCE // len(sizes)
    for start in range(0, columns.max(initial=-1) + 1, block_width):
        block_slice = slice(*np.searchsorted(columns, [start, start + block_width]))
        block = np.zeros((len(sizes), columns[block_slice][-1] - start + 1), np.float32)
        block[set_indices[block_slice], columns[block_slice] - start] = 1
        overlap += block @ block.T
    overlap /= sizes[:, None] + sizes - overlap
    return overlap
