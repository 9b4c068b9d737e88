"""Hot key detection and skew-tolerant joins.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a
shuffle. It doesn't help when one side is an aggregate on the join key, inside a stateful stream, or
for a window. Those cases are handled here and in `ordered`.
"""

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.sources.scratch import MaterializedFrame, materialize_with_metrics

HOT_ROWS_SETTING = "spark.clinlake.hotGroupRows"
DEFAULT_HOT_ROWS = 25_000

# Expected number of sampled rows for the smallest hot group.
_SAMPLES_PER_HOT_GROUP = 100

# Salted keys hash to arbitrary partitions, so balancing the load takes several per partition.
_SALTS_PER_PARTITION = 16


@dataclass(frozen=True)
class HotGroups:
    """The largest groups: at most two per shuffle partition, regardless of table size.

    `shares` maps the hash of each group's keys to its estimated fraction of all rows.
    """

    keys: Sequence[str]
    shares: Mapping[int, float] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.shares)

    @property
    def contains_row(self) -> Column:
        if not self.shares:
            return F.lit(False)
        return F.expr(
            f"{_hash_sql(self.keys)} IN ({', '.join(f'{h}L' for h in self.shares)})"
        )

    def pieces(self, total_splits: int) -> Column:
        """Return the proportional share of `total_splits` for a row's group, or 1 if not hot."""
        if not self.shares:
            return F.lit(1)
        map_args = ", ".join(
            f"{h}L, {math.ceil(share * total_splits)}"
            for h, share in self.shares.items()
        )
        return F.when(
            self.contains_row, F.expr(f"map({map_args})[{_hash_sql(self.keys)}]")
        ).otherwise(1)


def find_hot_groups(df: DataFrame, keys: Sequence[str]) -> HotGroups:
    """Estimate from a sample which groups would overload a single task.

    The estimate only affects how work is distributed, never the results.
    """
    return find_hot_groups_in_sample(sample_rows(df), keys)


def sample_rows(df: DataFrame) -> DataFrame:
    """Sample rows for `find_hot_groups_in_sample`. Call this before computing expensive keys."""
    return df.sample(1 / _get_sampling_interval(df.sparkSession), seed=0)


def find_hot_groups_in_sample(sample_df: DataFrame, keys: Sequence[str]) -> HotGroups:
    """Find groups that reach both the hot group threshold and half an average shuffle partition."""
    spark = sample_df.sparkSession
    sampling_interval = _get_sampling_interval(spark)
    max_groups = 2 * get_shuffle_partitions(spark)
    counts_df = (
        sample_df.selectExpr(f"{_hash_sql(keys)} AS hash").rollup("hash").count()
    )
    top_counts = (
        counts_df.orderBy(F.desc("count"), "hash").limit(max_groups + 1).collect()
    )
    sizes = {key_hash: count * sampling_interval for key_hash, count in top_counts}
    total_rows = sizes.pop(None, 0)
    threshold = max(_get_hot_group_threshold(spark), total_rows // max_groups)
    return HotGroups(
        keys,
        {
            key_hash: size / total_rows
            for key_hash, size in sizes.items()
            if size >= threshold
        },
    )


def lookup_join(
    df: DataFrame,
    lookup: MaterializedFrame,
    keys: Sequence[str],
    how: str = "left",
    where: str = "true",
    like: DataFrame | None = None,
) -> DataFrame:
    """Perform a null-safe join to a lookup table with a small, bounded number of rows per key.

    `how` is `left`, `inner`, `semi` or `anti`. The lookup is broadcast if its measured size allows.
    Otherwise only its hot-key rows are broadcast, so the hot rows of `df` avoid a shuffle while the
    rest are shuffled. If that subset is also too large, the hot keys are salted.
    Pass `like` to detect hot keys from a DataFrame that has the same keys and is cheaper to read.
    """
    lookup = refine_size_estimate(lookup)
    if not lookup.count and how == "anti":
        return df
    if is_broadcastable(lookup):
        return _join(df, F.broadcast(lookup.rows), keys, how, where)
    hot = find_hot_groups(df if like is None else like, keys)
    if not hot:
        return _join(df, lookup.rows, keys, how, where)
    is_hot = hot.contains_row
    hot_lookup = refine_size_estimate(lookup.filter(is_hot))
    if not is_broadcastable(hot_lookup):
        return salted_lookup_join(df, lookup, hot, how, where)
    hot_joined_df = _join(
        df.filter(is_hot), F.broadcast(hot_lookup.rows), keys, how, where
    )
    return _join(df.filter(~is_hot), lookup.rows, keys, how, where).unionByName(
        hot_joined_df
    )


def salted_lookup_join(
    df: DataFrame,
    lookup: MaterializedFrame,
    hot: HotGroups,
    how: str = "left",
    where: str = "true",
) -> DataFrame:
    """Perform a lookup join on `hot.keys`, salting hot keys to spread their rows across tasks.

    The salt is a hash of the row's values, so deduplicate identical rows first.
    """
    num_salts = hot.pieces(
        _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    )
    replicated_df = lookup.rows.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    salted_df = df.withColumn("_salt", F.pmod(F.hash(*df.columns), num_salts))
    return _join(salted_df, replicated_df, [*hot.keys, "_salt"], how, where).drop(
        "_salt"
    )


def tiled_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], tile_rows: int = 500
) -> DataFrame:
    """Inner join on many-to-many keys whose output is too large for a single task.

    Each key's right rows are salted into tiles of about `tile_rows` rows, and its left rows are
    replicated to every tile.
    """
    tile_counts_df = right_df.groupBy(*keys).agg(
        F.ceil(F.count("*") / tile_rows).alias("_tiles")
    )
    tiled_keys = materialize_with_metrics(tile_counts_df.filter("_tiles > 1"), "tiles")
    if not tiled_keys.count:
        return left_df.join(right_df, list(keys))

    def assign_tiles(df: DataFrame, tile_sql: str) -> DataFrame:
        with_counts_df = lookup_join(df, tiled_keys, keys).fillna(1, "_tiles")
        tiled_df = with_counts_df.withColumn("_tile", F.expr(tile_sql)).drop("_tiles")
        # Set the partition count explicitly, or AQE would coalesce based on the small input size.
        return tiled_df.repartition(
            get_shuffle_partitions(df.sparkSession), *keys, "_tile"
        )

    replicated_df = assign_tiles(left_df, "explode(sequence(0L, _tiles - 1))")
    salted_df = assign_tiles(right_df, f"pmod({_hash_sql(right_df.columns)}, _tiles)")
    return replicated_df.join(salted_df, [*keys, "_tile"]).drop("_tile")


def is_broadcastable(table: MaterializedFrame) -> bool:
    """Return whether the table's measured size is within the session's broadcast threshold."""
    return table.size <= get_broadcast_threshold(table.rows.sparkSession)


def refine_size_estimate(table: MaterializedFrame) -> MaterializedFrame:
    """Remeasure a table if a loose upper bound on its size may be preventing a broadcast."""
    could_fit = table.narrowed and get_broadcast_threshold(table.rows.sparkSession) > 0
    return table.remeasured() if could_fit and not is_broadcastable(table) else table


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgt]?)b?", threshold.strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t"].index(unit)


def get_shuffle_partitions(spark: SparkSession) -> int:
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    where: str = "true",
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = " AND ".join(
        [*(f"{key} <=> {alias}" for key, alias in key_aliases.items()), f"({where})"]
    )
    joined_df = df.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    )
    return joined_df.drop(*key_aliases.values())


def _hash_sql(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(columns)})"


def _get_hot_group_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))


def _get_sampling_interval(spark: SparkSession) -> int:
    return max(1, _get_hot_group_threshold(spark) // _SAMPLES_PER_HOT_GROUP)
