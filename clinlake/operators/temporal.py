"""Temporal joins and aggregations.

These operators avoid range joins. Both sides are sorted into one timeline per key and scanned in a
single pass, so the cost grows with the total row count rather than the product of the input sizes.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.frames import union_all
from clinlake.operators.ordered import (
    OrderedGroups,
    running_max,
    running_min,
    running_sum,
    with_running_sums,
)
from clinlake.operators.skew import HotGroups, find_hot_groups_in_sample, sample_rows


def as_of_join(
    probes_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    probe_time: Column | str,
    event_cols: Sequence[str],
    after: bool = False,
    hot: HotGroups | None = None,
) -> DataFrame:
    """Return distinct probe rows with `match`: the key's latest strictly earlier event, or null.

    If `after` is set, match the earliest strictly later event instead. `event_cols` lists the
    fields of `match`: the event time, then any tiebreakers. Ties resolve to the highest values, or
    the lowest if `after` is set.
    """
    direction = -1 if after else 1
    non_key_cols = [name for name in probes_df.columns if name not in keys]

    def build_sort_cols(timestamp: Column | str, is_event: bool) -> list[Column]:
        return [
            (F.unix_micros(timestamp) * direction).alias("_at"),
            F.lit(is_event).alias("_is_event"),
        ]

    timeline_df = union_all(
        [
            probes_df.select(*keys, *build_sort_cols(probe_time, False), *non_key_cols),
            events_df.select(
                *keys,
                *build_sort_cols(event_cols[0], True),
                F.struct(*event_cols).alias("_event"),
            ),
        ]
    )
    nearest_event = running_min("_event") if after else running_max("_event")
    return (
        OrderedGroups.of(
            timeline_df, keys, ["_at", "_is_event", "_event", *non_key_cols], hot=hot
        )
        .scan(match=nearest_event)
        .rows.filter("NOT _is_event")
        .select(*probes_df.columns, "match")
    )


def count_events_within(
    periods_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    event_time: str,
    hot: HotGroups | None = None,
) -> DataFrame:
    """Return distinct periods with the key's `events` count, `first_event` and `last_event` in each.

    Both bounds are inclusive, and no period may end before it starts. The count is the difference
    between the running counts at the period's end and start.
    """
    non_key_cols = [name for name in periods_df.columns if name not in keys]
    # On equal timestamps, the sort order is period start (-1), events (0), period end (1).
    boundaries = f"stack(2, {start}, -1, {end}, 1) AS (_at, _side)"
    timeline_df = union_all(
        [
            periods_df.selectExpr(*keys, boundaries, *non_key_cols),
            events_df.selectExpr(*keys, f"{event_time} AS _at", "0 AS _side"),
        ]
    )
    event_count = F.expr("count_if(_side = 0) AS _events")
    event_at = F.expr("IF(_side = 0, _at, NULL)")
    groups = OrderedGroups.of(
        timeline_df, keys, ["_at", "_side", *non_key_cols], [event_count], hot
    ).scan(
        seen=running_sum("_events"),
        earlier=running_max(event_at),
        later=running_min(event_at, backward=True),
    )
    return groups.filter("_side != 0").per_group(
        lambda df: df.groupBy(*periods_df.columns).agg(
            F.expr("sum(_side * seen) AS events"),
            F.expr(f"min(IF(later <= {end}, later, NULL)) AS first_event"),
            F.expr(f"max(IF(earlier >= {start}, earlier, NULL)) AS last_event"),
        )
    )


def merge_intervals(
    intervals: OrderedGroups,
    aggregates: Sequence[Column],
    max_gap: timedelta = timedelta(0),
) -> DataFrame:
    """Merge intervals that overlap, are adjacent, or are at most `max_gap` apart into one row.

    `intervals.order` must begin with the start and end columns, whose names the result keeps.
    """
    start, end = intervals.order[:2]
    gap_micros = f"unix_micros({start}) - unix_micros(reach)"
    new_run_start = F.expr(
        f"IF({gap_micros} <= {_to_microseconds(max_gap)}, NULL, {start})"
    )
    return (
        intervals.scan(reach=running_max(end, inclusive=False))
        .scan(run_start=running_max(new_run_start))
        .per_group(
            lambda df: df.groupBy(*intervals.keys, "run_start").agg(
                F.max(end).alias(end), *aggregates
            )
        )
        .withColumnRenamed("run_start", start)
    )


def with_trailing_totals(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    lookback: timedelta,
    sample_df: DataFrame | None = None,
) -> DataFrame:
    """Add per-key `trailing_count` and `trailing_sum` over the `lookback` ending at each row.

    Spark's sliding frame recomputes the whole window for every row. Instead, time is bucketed into
    blocks of length `lookback`, so a window is a prefix of its own block plus a suffix of the
    previous one. Each row is replicated to the next block, and two running sums give both parts.
    Nothing is subtracted, so an outlier cannot affect windows that don't contain it.

    Pass `sample_df` if `sample_rows` can be applied before the expensive steps that produce `df`.
    """
    block_micros = _to_microseconds(lookback)

    def replicate_to_next_block(source_df: DataFrame) -> DataFrame:
        offset = f"pmod(unix_micros({time_col}), {block_micros})"
        return source_df.selectExpr("*", "explode(array(0, 1)) AS _ahead").selectExpr(
            *(
                name if name in keys else f"IF(_ahead = 0, {name}, NULL) AS {name}"
                for name in df.columns
            ),
            f"IF(_ahead = 1, {value_col}, NULL) AS _visiting",
            f"(unix_micros({time_col}) - {offset}) DIV {block_micros} + _ahead AS _block",
            f"{offset} AS _offset",
            "_ahead",
        )

    def build_sum_inputs(prefix: str, column: str) -> dict[str, Column]:
        return {
            f"{prefix}_sum": F.col(column),
            f"{prefix}_count": F.expr(f"int({column} IS NOT NULL)"),
        }

    sample_df = sample_rows(df) if sample_df is None else sample_df
    running_sums_df = with_running_sums(
        replicate_to_next_block(df),
        find_hot_groups_in_sample(
            replicate_to_next_block(sample_df), [*keys, "_block"]
        ),
        "_offset",
        forward=build_sum_inputs("head", value_col),
        backward=build_sum_inputs("tail", "_visiting"),
    )
    return running_sums_df.filter("_ahead = 0").selectExpr(
        *df.columns,
        "head_count + tail_count AS trailing_count",
        "coalesce(head_sum + tail_sum, head_sum, tail_sum) AS trailing_sum",
    )


def _to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)
