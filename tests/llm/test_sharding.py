from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clinlake.llm.sharding import _build_hash_ring, assign_shards
from tests.llm.corpus import EDGE_CASE_ROWS, table


def keys(spark, num_rows: int, num_partitions: int = 3):
    return spark.range(num_rows, numPartitions=num_partitions).toDF("doc_id")


def get_shard_assignments(df, num_shards: int, **options) -> dict[int, tuple[int, int]]:
    assignments = assign_shards(df, num_shards, **options).collect()
    return {row.doc_id: (row.shard, row.slot) for row in assignments}


def assert_balanced_and_contiguous(
    assignments: list, total: int, num_shards: int
) -> None:
    loads = Counter(row.shard for row in assignments)
    assert len(assignments) == total
    assert {loads[shard] for shard in range(num_shards)} <= {
        total // num_shards,
        -(-total // num_shards),
    }
    expected = {(shard, slot) for shard, load in loads.items() for slot in range(load)}
    assert {(row.shard, row.slot) for row in assignments} == expected


@pytest.mark.parametrize("total", [1, 15, 16, 5_003])
def test_shards_are_balanced_and_slots_are_contiguous(spark, total):
    assert_balanced_and_contiguous(
        assign_shards(keys(spark, total), 16).collect(), total, 16
    )


def test_balances_skewed_keys_and_edge_cases(spark, any_size):
    rows = EDGE_CASE_ROWS + [(5, "again")] * 300
    assert_balanced_and_contiguous(
        assign_shards(table(spark, rows), 4).collect(), len(rows), 4
    )


def test_hash_ring_probing_skips_only_full_shards(spark):
    ring = _build_hash_ring(8, 4)
    points = [point for point, _, _ in ring]
    owners = [shard for _, shard, _ in ring] * 2
    assignments = assign_shards(keys(spark, 4_000), 8, slack=0.1, virtual_nodes=4)
    assignments = assignments.withColumn("position", F.xxhash64("doc_id")).collect()
    loads = Counter(row.shard for row in assignments)
    skipped_shards = set()
    for row in assignments:
        start = bisect_left(points, row.position)
        skipped_shards.update(owners[start : owners.index(row.shard, start)])
    assert max(loads.values()) == 550
    assert {loads[shard] for shard in skipped_shards} == {550}


def test_adding_a_shard_or_rows_reassigns_few_keys(spark):
    before = get_shard_assignments(keys(spark, 20_000), 16)
    for after, max_moved_ratio in (
        (get_shard_assignments(keys(spark, 20_000), 17), 0.15),
        (get_shard_assignments(keys(spark, 20_200), 16), 0.03),
    ):
        assert sum(
            before[key][0] != after[key][0] for key in before
        ) < max_moved_ratio * len(before)


def test_assignments_are_independent_of_input_partitioning(spark):
    assert get_shard_assignments(keys(spark, 900, 1), 5) == get_shard_assignments(
        keys(spark, 900, 7), 5
    )
