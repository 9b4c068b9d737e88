"""Skew-tolerant window functions.

A Spark window sorts each group in one task, which fails when a placeholder patient accounts for a
third of a table. `OrderedGroups` range-partitions such hot groups into slices, evaluates the window
per slice, and then adjusts each slice with a one-row summary of the others. Non-skewed groups use
a single shuffle and a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clinlake.operators.skew import HotGroups, find_hot_groups, lookup_join
from clinlake.sources.scratch import materialize, materialize_with_metrics

_SLICE = "_slice"
_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


class SlicedWindowFunction(NamedTuple):
    """A window function decomposed into four steps so that it can be evaluated per slice.

    `within` computes the value inside a slice, and `summary` aggregates a slice given each row's
    sort key. `across` aggregates the slice summaries, and `combine` merges the results of `within`
    and `across`.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    backward: bool = False


def running_sum(value: Column | str, backward: bool = False) -> SlicedWindowFunction:
    """Sum from the group's first row (or last row, if `backward`) through the current row."""
    return _running_aggregate(
        F.sum, lambda a, b: F.coalesce(a + b, a, b), value, True, backward
    )


def running_max(
    value: Column | str, inclusive: bool = True, backward: bool = False
) -> SlicedWindowFunction:
    return _running_aggregate(F.max, F.greatest, value, inclusive, backward)


def running_min(
    value: Column | str, inclusive: bool = True, backward: bool = False
) -> SlicedWindowFunction:
    return _running_aggregate(F.min, F.least, value, inclusive, backward)


def row_number() -> SlicedWindowFunction:
    return running_sum(F.lit(1))


def group_sum(value: Column | str) -> SlicedWindowFunction:
    """Sum over the whole group."""
    return SlicedWindowFunction(
        within=lambda window: F.sum(value).over(window.rowsBetween(_FIRST, _LAST)),
        summary=lambda _: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(_FIRST, _LAST)
        ),
        combine=lambda _, group_total: group_total,
    )


def lag_row(*columns: str) -> SlicedWindowFunction:
    """Return the previous row's columns as a struct, null only for a group's first row."""
    return _adjacent_row(F.lag, F.max_by, F.struct(*columns))


def lead_row(*columns: str) -> SlicedWindowFunction:
    """Return the next row's columns as a struct, null only for a group's last row."""
    return _adjacent_row(F.lead, F.min_by, F.struct(*columns))


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`, ascending with nulls first."""

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        tie_aggs: Sequence[Column] = (),
        hot: HotGroups | None = None,
    ) -> OrderedGroups:
        """Group `df`, collapsing rows with equal `keys` and `order_by` values using `tie_aggs`.

        Pass `hot` if the hot groups can be found more cheaply than by sampling `df`.
        """
        hot = find_hot_groups(df, keys) if hot is None else hot
        sort_cols = [*keys, *order_by]

        def merge_ties(subset_df: DataFrame) -> DataFrame:
            if tie_aggs:
                return subset_df.groupBy(*sort_cols).agg(*tie_aggs)
            return subset_df.select(*sort_cols).distinct()

        ordinary_df = merge_ties(df.filter(~hot.contains_row).repartition(*keys))
        if not hot:
            return cls(keys, order_by, ordinary_df, None)
        # Range boundaries are sampled, so materialize the slices to keep them stable.
        partitioned_df = merge_ties(df.filter(hot.contains_row)).repartitionByRange(
            *sort_cols
        )
        sliced_df = materialize(
            partitioned_df.withColumn(_SLICE, F.spark_partition_id()), "slices"
        )
        return cls(keys, order_by, ordinary_df, sliced_df)

    @property
    def rows(self) -> DataFrame:
        return self.per_group(lambda df: df)

    def per_group(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply a transform that never mixes groups. Non-skewed groups need no extra shuffle."""
        if self.sliced is None:
            return transform(self.ordinary)
        return transform(self.ordinary).unionByName(transform(self.sliced.drop(_SLICE)))

    def filter(self, condition: Column | str) -> OrderedGroups:
        sliced_df = None if self.sliced is None else self.sliced.filter(condition)
        return replace(self, ordinary=self.ordinary.filter(condition), sliced=sliced_df)

    def scan(self, **window_fns: SlicedWindowFunction) -> OrderedGroups:
        """Add one column per window function, named after its keyword."""
        ordinary_df = self._scan_within(self.ordinary, self.keys, window_fns)
        sliced_df = (
            None if self.sliced is None else self._scan_slices(self.sliced, window_fns)
        )
        return replace(self, ordinary=ordinary_df, sliced=sliced_df)

    def _scan_within(
        self,
        df: DataFrame,
        partition_cols: Sequence[str],
        window_fns: Mapping[str, SlicedWindowFunction],
    ) -> DataFrame:
        return df.withColumns(
            {
                name: fn.within(_build_window(partition_cols, self.order, fn.backward))
                for name, fn in window_fns.items()
            }
        )

    def _scan_slices(
        self, df: DataFrame, window_fns: Mapping[str, SlicedWindowFunction]
    ) -> DataFrame:
        partition_cols = [*self.keys, _SLICE]
        sort_key = F.struct(*self.order)
        summaries_df = df.groupBy(*partition_cols).agg(
            *(fn.summary(sort_key).alias(name) for name, fn in window_fns.items())
        )
        cross_slice_cols = (
            fn.across(
                F.col(name), _build_window(self.keys, [_SLICE], fn.backward)
            ).alias(f"_{name}")
            for name, fn in window_fns.items()
        )
        # Safe to broadcast at any table size: one row per slice, at most three per shuffle partition.
        cross_slice_df = F.broadcast(
            summaries_df.select(
                F.struct(*partition_cols).alias("_part"), *cross_slice_cols
            )
        )
        combined_cols = (
            fn.combine(F.col(name), F.col(f"_{name}")).alias(name)
            for name, fn in window_fns.items()
        )
        return (
            self._scan_within(df, partition_cols, window_fns)
            .withColumn("_part", F.struct(*partition_cols))
            .join(cross_slice_df, "_part", "left")
            .select(*df.columns, *combined_cols)
        )


def with_running_sums(
    df: DataFrame,
    hot: HotGroups,
    order_col: str,
    forward: Mapping[str, Column],
    backward: Mapping[str, Column],
) -> DataFrame:
    """Add forward and backward running sums, partitioned by `hot.keys`.

    Unlike `OrderedGroups`, this does not collapse tied rows; each sum includes all of them.
    """
    sum_specs = {
        name: (value, name in backward)
        for name, value in {**forward, **backward}.items()
    }
    window_cols = {
        name: F.sum(value).over(_build_window(hot.keys, [order_col], is_backward))
        for name, (value, is_backward) in sum_specs.items()
    }
    ordinary_df = df.filter(~hot.contains_row).withColumns(window_cols)
    if not hot:
        return ordinary_df
    hot_df = df.filter(hot.contains_row)
    tie_aggs = [
        F.sum(value).alias(f"_tied_{name}") for name, (value, _) in sum_specs.items()
    ]
    groups = OrderedGroups.of(hot_df, hot.keys, [order_col], tie_aggs, hot).scan(
        **{
            name: running_sum(f"_tied_{name}", is_backward)
            for name, (_, is_backward) in sum_specs.items()
        }
    )
    totals = materialize_with_metrics(
        groups.sliced.select(*hot.keys, order_col, *sum_specs), "running_sums"
    )
    return ordinary_df.unionByName(lookup_join(hot_df, totals, [*hot.keys, order_col]))


def _running_aggregate(
    agg_fn, combine_fn, value: Column | str, inclusive: bool, backward: bool
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        within=lambda window: agg_fn(value).over(
            window.rowsBetween(_FIRST, 0 if inclusive else -1)
        ),
        summary=lambda _: agg_fn(value),
        across=lambda summary, window: agg_fn(summary).over(
            window.rowsBetween(_FIRST, -1)
        ),
        combine=combine_fn,
        backward=backward,
    )


def _adjacent_row(offset_fn, boundary_fn, value: Column) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        within=lambda window: offset_fn(value).over(window),
        summary=lambda sort_key: boundary_fn(value, sort_key),
        across=lambda summary, window: offset_fn(summary).over(window),
        combine=F.coalesce,
    )


def _build_window(
    keys: Sequence[str], order_by: Sequence[str], backward: bool
) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(
        *(map(F.desc, order_by) if backward else order_by)
    )
