"""Candidate generation for the Chosen Path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each set is represented by a MinHash sketch with one token per hash function. A bucket samples
1 / threshold sketch positions on average and assigns each set to one child bucket per sampled
token. A pair at the threshold is thus expected to collide in one child, while dissimilar pairs
quickly separate. Small buckets are compared by brute force, and runs are repeated until a pair at
the threshold is found with the target recall.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.frames import union_all
from clinlake.llm.arrays import mix64
from clinlake.llm.documents import checkpoint_stage, broadcast_if_small
from clinlake.llm.texts import Texts
from clinlake.llm.tiles import link_members
from clinlake.operators.skew import refine_size_estimate
from clinlake.sources.scratch import MaterializedFrame

SKETCH_TOKENS = 128

_MULTIPLIERS = (
    mix64(np.arange(1, SKETCH_TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | 1
)

# A bucket is dense if its mean similarity reaches this fraction of the threshold. Splitting would
# only reproduce the bucket, so all its members go straight to exact comparison.
_DENSE_THRESHOLD = 0.75

# Each level samples its own subset of sketch positions so that a path doesn't reuse a token.
_LEVELS = 16

# Minimum depth assumed when planning runs. More runs are added if the actual depth is greater.
_EXPECTED_DEPTH = 4


def compute_sketches(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute one row of 32-bit MinHash tokens per set of hashes; sets begin at `starts`."""
    low_bits = tokens.astype(np.uint32)
    return np.column_stack(
        [np.minimum.reduceat(low_bits * factor, starts) for factor in _MULTIPLIERS]
    )


def compute_digests(sketches: np.ndarray) -> np.ndarray:
    """Hash each token to one byte, which is enough to estimate the overlap between sketches."""
    return (sketches * _MULTIPLIERS >> 24).astype(np.uint8)


@dataclass(frozen=True)
class ChosenPathSearch:
    """Finds pairs at `threshold` with probability `recall`, which is higher for closer pairs."""

    threshold: float = 0.8
    recall: float = 0.9999
    bucket_sets: int = 1_024

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1], and the recall in (0, 1)"
            )

    def candidate_links(self, sets: MaterializedFrame) -> DataFrame:
        """Return edges (`node`, `other`) connecting similar sets (`node`, `sketch`, `digest`)."""
        depths, edge_dfs = [], []
        while num_runs := self._runs_needed(depths):
            new_depths, edges_df = self._descend(
                sets, range(len(depths), len(depths) + num_runs)
            )
            depths = depths + new_depths
            edge_dfs = [*edge_dfs, edges_df]
        return union_all(edge_dfs)

    @property
    def min_agreement(self) -> int:
        """Minimum number of matching sketch tokens. Uses half of the false negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_chances()), (1 - self.recall) / 2)
        )

    def miss_chance(self, depths: Sequence[int]) -> float:
        """Return the probability that runs of these depths all miss a pair at the threshold."""
        similarities = np.arange(SKETCH_TOKENS + 1) / SKETCH_TOKENS
        extra_prob, base_samples = math.modf(1 / self.threshold)
        miss_by_depth = [np.zeros_like(similarities)]
        for _ in range(max(depths, default=0)):
            child_miss_prob = 1 - similarities * (1 - miss_by_depth[-1])
            miss_by_depth.append(
                child_miss_prob**base_samples
                * (1 - extra_prob + extra_prob * child_miss_prob)
            )
        miss_probs = np.prod(
            [np.ones_like(similarities), *(miss_by_depth[depth] for depth in depths)],
            axis=0,
        )
        miss_probs[: self.min_agreement] = 1
        return float(self._agreement_chances() @ miss_probs)

    def _agreement_chances(self) -> np.ndarray:
        n, p = SKETCH_TOKENS, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )

    def _runs_needed(self, depths: list[int]) -> int:
        planned_depths = list(depths)
        while self.miss_chance(planned_depths) > 1 - self.recall:
            planned_depths.append(max([_EXPECTED_DEPTH, *depths]))
        return len(planned_depths) - len(depths)

    def _descend(
        self, sets: MaterializedFrame, run_ids: range
    ) -> tuple[list[int], DataFrame]:
        """Split buckets level by level for several runs at once; return their depths and edges."""
        roots_df = sets.rows.withColumn("run", F.explode(F.lit(list(run_ids))))
        members_df = roots_df.withColumn("bucket", F.col("run"))
        is_leaf = F.col("size") <= self.bucket_sets
        depths = {}
        leaf_dfs = []
        edge_dfs = []
        active_runs = list(run_ids)
        while active_runs:
            depths |= dict.fromkeys(active_runs, len(leaf_dfs) + 1)
            children_df = self._children(members_df, level=len(leaf_dfs))
            sizes_df = (
                children_df.groupBy("bucket")
                .agg(F.count("*").alias("size"))
                .filter("size > 1")
            )
            buckets = checkpoint_stage(sizes_df, "buckets", large=F.count_if(~is_leaf))
            leaf_dfs.append(
                children_df.drop("sketch").join(
                    broadcast_if_small(buckets.filter(is_leaf)), "bucket"
                )
            )
            if not buckets.measures["large"]:
                break
            oversized_buckets = refine_size_estimate(
                buckets.filter(~is_leaf).select("bucket")
            )
            oversized_df = checkpoint_stage(
                children_df.join(broadcast_if_small(oversized_buckets), "bucket"),
                "members",
            ).rows
            densities = self._judged(oversized_df)
            oversized_df = oversized_df.join(broadcast_if_small(densities), "bucket")
            active_runs = densities.measures["going_on"]
            edge_dfs.append(oversized_df.filter("is_dense").select("node", "other"))
            members_df = oversized_df.filter("NOT is_dense")
        return list(depths.values()), union_all(
            [*edge_dfs, self._compared(union_all(leaf_dfs), sets)]
        )

    def _children(self, members_df: DataFrame, level: int) -> DataFrame:
        extra_prob, base_samples = math.modf(1 / self.threshold)
        num_samples_expr = f"{base_samples:.0f} + int(pmod(xxhash64(bucket), 1000000) < {extra_prob * 1e6:.0f})"
        position_expr = f"(hash(bucket) + bigint(sample)) * {_LEVELS} + run + {level}"
        token_expr = (
            f"substring(sketch, 4 * int(pmod({position_expr}, {SKETCH_TOKENS})) + 1, 4)"
        )
        samples_df = members_df.withColumn(
            "sample", F.expr(f"explode(sequence(1, {num_samples_expr}))")
        )
        child_bucket_expr = f"xxhash64(bucket, sample, {token_expr}) AS bucket"
        return samples_df.selectExpr("run", child_bucket_expr, "node", "sketch")

    def _judged(self, members_df: DataFrame) -> MaterializedFrame:
        """Compute each bucket's `is_dense` flag and its minimum node, used as edge target `other`.

        Each token is hashed to a random sign. The squared mean sign at a sketch position then
        estimates the probability that two members match there, which is their similarity.
        """
        positions = range(0, SKETCH_TOKENS, 2)
        sign_exprs = (
            f"2 * (hash(substring(sketch, {4 * pos + 1}, 4)) & 1) - 1"
            for pos in positions
        )
        sum_squares_expr = " + ".join(
            f"pow(sum({sign}) / count(*), 2)" for sign in sign_exprs
        )
        buckets_df = members_df.groupBy(F.col("run").alias("of_run"), "bucket").agg(
            F.expr(
                f"({sum_squares_expr}) / {len(positions)} >= {_DENSE_THRESHOLD * self.threshold} AS is_dense"
            ),
            F.min("node").alias("other"),
        )
        active_runs = F.collect_set(F.expr("IF(is_dense, NULL, of_run)"))
        return checkpoint_stage(buckets_df, "densities", going_on=active_runs)

    def _compared(self, leaves_df: DataFrame, sets: MaterializedFrame) -> DataFrame:
        """Compare all pairs of digests in each leaf bucket, treating the bucket as one tile."""
        members_df = leaves_df.join(broadcast_if_small(sets), "node").selectExpr(
            "bucket AS group", "node", "1L AS weight", "digest AS content"
        )
        min_matches = self.min_agreement
        part = F.lit(0)
        self_pairing = (F.lit(0), F.lit(1))
        edges_df = link_members(
            members_df,
            lambda tile: _count_digest_matches(tile) >= min_matches,
            part,
            self_pairing,
        )
        return edges_df.select("node", "other")


def _count_digest_matches(digests: pa.Array) -> np.ndarray:
    matrix = Texts.of(digests).data.reshape(-1, SKETCH_TOKENS)
    blocks = np.array_split(matrix, math.ceil(len(matrix) / 32))
    counts = [
        (block[:, None] == matrix).view(np.uint8).sum(2, dtype=np.uint8)
        for block in blocks
    ]
    return np.concatenate(counts)
