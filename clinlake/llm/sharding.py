"""Consistent hashing with virtual nodes and bounded loads (Mirrokni, Thorup, Zadimoghaddam, 2018).

Rows are processed only by built-in functions. Overflow is planned from the row counts of the ring's
arcs, and the number of arcs depends on the parameters rather than on the data.
"""

import math
from collections.abc import Iterator
from hashlib import blake2b

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.frames import create_literal_df
from clinlake.llm.documents import checkpoint_stage, salted_partition_hash

# Salt buckets (cells) per arc, so its rows are numbered in parallel. This also splits hot keys.
_LANES = 32

_PLACEMENT_SCHEMA = {
    "cell": "long",
    "low": "long",
    "high": "long",
    "shard": "int",
    "shift": "long",
}


def assign_shards(
    rows: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = 64,
) -> DataFrame:
    """Assign each row a zero-based `shard` and a contiguous, zero-based `slot` within that shard.

    A row maps to the first virtual node clockwise from the hash of its key. If that node's shard is
    full, the row overflows clockwise to the first node whose shard has capacity. Without `slack`,
    shard row counts differ by at most one. With it, a shard may exceed the mean by that fraction,
    and fewer rows are reassigned when rows or shards are added.

    Null is treated as a regular key. Rows that share a key get distinct slots in nondeterministic
    order, and may span several shards.
    """
    if n_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack not negative"
        )
    ring = _build_hash_ring(n_shards, virtual_nodes)
    passthrough_columns = rows.drop("shard", "slot").columns
    hashed_df = rows.select(
        F.struct("*").alias("row"), F.xxhash64(key).alias("position")
    )
    cell = _find_ring_index(F.col("position"), ring) * _LANES + F.pmod(
        salted_partition_hash(hashed_df, ["position"]), _LANES
    )
    bucketed_df = checkpoint_stage(hashed_df.withColumn("cell", cell), "ring").rows

    counts = dict(bucketed_df.groupBy("cell").count().collect())
    plan = list(
        _plan_placements(
            counts,
            ring,
            _compute_shard_capacities(sum(counts.values()), n_shards, slack),
        )
    )
    placements_df = F.broadcast(
        create_literal_df(rows.sparkSession, plan, _PLACEMENT_SCHEMA)
    )
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("position")) - 1
    joined_df = bucketed_df.withColumn("rank", rank).join(placements_df, "cell")
    return joined_df.filter("rank >= low AND rank < high").select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns),
        "shard",
        (F.col("rank") + F.col("shift")).alias("slot"),
    )


def _build_hash_ring(n_shards: int, virtual_nodes: int) -> list[tuple[int, int, int]]:
    """Return (position, shard, node index) for every virtual node, sorted by ring position."""

    def hash_node(shard: int, node: int) -> int:
        digest = blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
        return int.from_bytes(digest, "big", signed=True)

    nodes = (
        (shard, node) for shard in range(n_shards) for node in range(virtual_nodes)
    )
    return sorted((hash_node(*node), *node) for node in nodes)


def _find_ring_index(position: Column, ring: list[tuple[int, int, int]]) -> Column:
    """Binary search the ring for the index of the first node at or after `position`."""
    node_positions = F.from_json(F.lit(str([pos for pos, _, _ in ring])), "array<long>")
    steps = F.lit([1 << bit for bit in reversed(range(len(ring).bit_length()))])

    def advance(acc: Column, step: Column) -> Column:
        return F.when(
            F.get(node_positions, acc + step - 1) < position, acc + step
        ).otherwise(acc)

    return (F.aggregate(steps, F.lit(0), advance) % len(ring)).cast("long")


def _compute_shard_capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * n_rows / n_shards)] * n_shards
    return [
        n_rows // n_shards + (shard < n_rows % n_shards) for shard in range(n_shards)
    ]


def _plan_placements(
    counts: dict[int, int], ring: list[tuple[int, int, int]], capacities: list[int]
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield each cell's rank ranges with their target shard and rank-to-slot offset.

    All rows are tried on their primary node before any overflow to the next. Shards fill in virtual
    node order, which keeps the set of overflowing rows mostly stable between runs.
    """
    loads = [0] * len(capacities)
    assigned_counts = dict.fromkeys(counts, 0)
    pending_cells = sorted(counts, key=lambda cell: (ring[cell // _LANES][2], cell))
    for hops in range(len(ring)):
        for cell in pending_cells:
            _, shard, _ = ring[(cell // _LANES + hops) % len(ring)]
            low = assigned_counts[cell]
            if n_rows := min(counts[cell] - low, capacities[shard] - loads[shard]):
                yield cell, low, low + n_rows, shard, loads[shard] - low
                assigned_counts[cell] += n_rows
                loads[shard] += n_rows
        pending_cells = [
            cell for cell in pending_cells if assigned_counts[cell] < counts[cell]
        ]
