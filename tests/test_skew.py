from collections import Counter

import pytest
from pyspark.sql import functions as F

from clinlake.operators.skew import (
    HOT_ROWS_SETTING,
    find_hot_groups,
    is_broadcastable,
    lookup_join,
    salted_lookup_join,
    refine_size_estimate,
    tiled_join,
)
from clinlake.session import temporary_settings
from clinlake.sources.scratch import materialize_with_metrics
from tests.compare import assert_same_rows, rows
from tests.made_up import make_df

FACTS = [
    ("hot" if n % 3 == 0 else None if n % 50 == 1 else str(n % 100), n)
    for n in range(300)
]
LABELS = {"hot": "placeholder", None: "nobody", "2": "two", "unused": "never"}


@pytest.fixture
def facts(spark):
    return make_df(spark, FACTS, "key string, n bigint")


@pytest.fixture
def labels(spark):
    return materialize_with_metrics(
        make_df(spark, LABELS.items(), "key string, label string"), "labels"
    )


def test_hot_groups_must_meet_row_count_and_share_thresholds(spark, facts):
    assert not find_hot_groups(facts, ["key"])
    with temporary_settings(spark, {HOT_ROWS_SETTING: "2"}):
        hot_groups = find_hot_groups(facts, ["key"])
    assert rows(facts.filter(hot_groups.contains_row).select("key").distinct()) == [
        ("hot",)
    ]


def test_sampling_detects_hot_key_in_large_table(spark):
    keys_df = spark.range(300_000).selectExpr("IF(id % 3 = 0, -1, id) AS key")
    hot_groups = find_hot_groups(keys_df, ["key"])
    assert rows(keys_df.filter(hot_groups.contains_row).distinct()) == [(-1,)]


@pytest.mark.parametrize(
    ("limit", "small"), [("1kb", True), ("10", False), ("-1", False)]
)
def test_is_broadcastable_compares_measured_size_to_threshold(
    spark, labels, limit, small
):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert is_broadcastable(labels) is small


def test_size_estimate_is_refined_only_when_it_could_enable_broadcast(spark, labels):
    keys_df = labels.filter("key = 'hot'").select("key")
    assert refine_size_estimate(keys_df) is keys_df
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20"}):
        assert not is_broadcastable(keys_df) and is_broadcastable(
            refine_size_estimate(keys_df)
        )


def test_lookup_join_matches_null_safe_join_for_each_join_type(facts, labels, any_size):
    expected_by_join_type = {
        "left": [(key, n, LABELS.get(key)) for key, n in FACTS],
        "inner": [(key, n, LABELS[key]) for key, n in FACTS if key in LABELS],
        "semi": [(key, n) for key, n in FACTS if key in LABELS],
        "anti": [(key, n) for key, n in FACTS if key not in LABELS],
    }
    for join_type, expected in expected_by_join_type.items():
        assert_same_rows(lookup_join(facts, labels, ["key"], join_type), expected)


def test_salting_distributes_hot_key_and_preserves_rows(facts, labels, as_on_a_cluster):
    joined_df = salted_lookup_join(facts, labels, find_hot_groups(facts, ["key"]))
    assert_same_rows(joined_df, [(key, n, LABELS.get(key)) for key, n in FACTS])
    rows_per_partition = Counter(rows(joined_df.select(F.spark_partition_id())))
    assert max(rows_per_partition.values()) < len(FACTS) / 4


def test_tiled_join_returns_each_match_exactly_once(facts, any_size):
    joined_df = tiled_join(facts, facts.toDF("key", "m"), ["key"], tile_rows=7)
    expected = [
        (a, n, m) for a, n in FACTS for b, m in FACTS if a == b and a is not None
    ]
    assert_same_rows(joined_df, expected)


@pytest.mark.parametrize(("limit", "is_broadcast"), [("40", True), ("20", False)])
def test_hot_key_rows_are_broadcast_only_when_measured_size_is_within_threshold(
    spark, facts, labels, as_on_a_cluster, capsys, limit, is_broadcast
):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        joined_df = lookup_join(facts, labels, ["key"])
        joined_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) is is_broadcast
    assert_same_rows(joined_df, [(key, n, LABELS.get(key)) for key, n in FACTS])
