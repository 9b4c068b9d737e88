"""Compare windows, percentiles and temporal joins with brute-force results on skewed data.

About a third of the rows share one hot key.
"""

from datetime import timedelta
from random import Random

import numpy as np
from pyspark.sql import functions as F

from clinlake.operators import ordered
from clinlake.operators.ordered import OrderedGroups
from clinlake.operators.percentiles import describe_groups
from clinlake.operators.temporal import (
    as_of_join,
    count_events_within,
    merge_intervals,
    with_trailing_totals,
)
from tests.compare import assert_same_rows
from tests.made_up import make_df, utc

KEYS = ("hot", "hot", "a", "b", "c", None)
EVENT_COLUMNS = "key string, at timestamp, value double"
PERIOD_COLUMNS = "key string, start timestamp, end timestamp"


def timestamp_at_hour(hour_offset: int):
    """Return a timestamp offset from 1969-12-31 UTC, to cover negative and positive epoch times."""
    return utc(1969, 12, 31) + timedelta(hours=hour_offset)


random = Random(0)
EVENTS = [
    (
        random.choice(KEYS),
        timestamp_at_hour(random.randrange(60)),
        float(random.randrange(5)),
    )
    for _ in range(240)
]
PERIODS = [
    (
        random.choice(KEYS),
        timestamp_at_hour(start),
        timestamp_at_hour(start + random.choice([0, 1, 2, 9])),
    )
    for start in random.choices(range(-5, 90), k=90)
]


def test_ordered_scans_match_brute_force(spark, any_size):
    groups = OrderedGroups.of(
        make_df(spark, EVENTS, EVENT_COLUMNS), ["key"], ["at", "value"]
    ).scan(
        number=ordered.row_number(),
        before=ordered.lag_row("value"),
        after=ordered.lead_row("value"),
        peak=ordered.running_max("value", inclusive=False),
        rest=ordered.running_sum("value", backward=True),
        total=ordered.group_sum("value"),
    )
    expected = []
    for key in set(KEYS):
        values = [
            value
            for _, value in sorted({event[1:] for event in EVENTS if event[0] == key})
        ]
        for index, lag_and_lead in enumerate(zip([None, *values], [*values[1:], None])):
            previous_max = max(values[:index], default=None)
            expected.append(
                (
                    key,
                    index + 1,
                    *lag_and_lead,
                    previous_max,
                    sum(values[index:]),
                    sum(values),
                )
            )
    columns = [
        "key",
        "number",
        "before.value",
        "after.value AS next",
        "peak",
        "rest",
        "total",
    ]
    assert_same_rows(groups.rows.selectExpr(*columns), expected)


def test_hot_key_is_split_across_slices(spark, as_on_a_cluster):
    events_df = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key", "id AS at"
    )
    slice_counts = (
        OrderedGroups.of(events_df, ["key"], ["at"])
        .sliced.groupBy("_slice")
        .count()
        .collect()
    )
    assert sum(size for _, size in slice_counts) == 1000
    assert max(size for _, size in slice_counts) < 250


def test_percentiles_are_exact(spark, any_size):
    events_df = make_df(
        spark,
        [
            *EVENTS,
            ("empty", timestamp_at_hour(0), None),
            ("a", timestamp_at_hour(0), None),
        ],
        EVENT_COLUMNS,
    )
    result_df = describe_groups(
        events_df, ["key"], "value", {"low": 0.0, "median": 0.5, "high": 0.83}
    )
    expected = [("empty", None, None, None, None)]
    for key in set(KEYS):
        values = [value for event_key, _, value in EVENTS if event_key == key]
        expected.append((key, *np.quantile(values, [0, 0.5, 0.83, 1]).tolist()))
    assert_same_rows(result_df, expected)


def test_as_of_join_selects_nearest_event_excluding_exact_matches(spark, any_size):
    probes_df = make_df(spark, PERIODS, PERIOD_COLUMNS)
    events_df = make_df(spark, EVENTS, EVENT_COLUMNS)

    def find_nearest_event(key, start, after: bool) -> tuple:
        key_events = [event[1:] for event in EVENTS if event[0] == key]
        if after:
            return min(
                (event for event in key_events if event[0] > start),
                default=(None, None),
            )
        return max(
            (event for event in key_events if event[0] < start), default=(None, None)
        )

    for after in (False, True):
        joined_df = as_of_join(
            probes_df, events_df, ["key"], "start", ["at", "value"], after
        )
        expected = [
            (*period, *find_nearest_event(*period[:2], after))
            for period in set(PERIODS)
        ]
        assert_same_rows(joined_df.select(*probes_df.columns, "match.*"), expected)


def test_count_events_within_uses_inclusive_bounds(spark, any_size):
    periods_df = make_df(spark, PERIODS, PERIOD_COLUMNS)
    events_df = make_df(spark, EVENTS, EVENT_COLUMNS)
    expected = []
    for key, start, end in set(PERIODS):
        timestamps = [
            ts for event_key, ts, _ in EVENTS if event_key == key and start <= ts <= end
        ]
        time_range = (min(timestamps), max(timestamps)) if timestamps else (None, None)
        expected.append((key, start, end, len(timestamps), *time_range))
    assert_same_rows(
        count_events_within(periods_df, events_df, ["key"], "start", "end", "at"),
        expected,
    )


def test_merges_intervals_within_max_gap(spark, any_size):
    max_gap, expected = timedelta(hours=1), []
    for key in set(KEYS):
        merged = []
        for start, end in sorted(
            {period[1:] for period in PERIODS if period[0] == key}
        ):
            if merged and start <= merged[-1][2] + max_gap:
                merged[-1] = (
                    key,
                    merged[-1][1],
                    max(merged[-1][2], end),
                    merged[-1][3] + 1,
                )
            else:
                merged.append((key, start, end, 1))
        expected += merged
    ordered_periods = OrderedGroups.of(
        make_df(spark, PERIODS, PERIOD_COLUMNS), ["key"], ["start", "end"]
    )
    assert_same_rows(
        merge_intervals(ordered_periods, [F.count("*")], max_gap), expected
    )


def test_trailing_totals_preserve_precision_after_large_value(spark, any_size):
    events = [*EVENTS, ("hot", timestamp_at_hour(1), 1e300)]
    lookback = timedelta(hours=30)
    expected = []
    for key, ts, value in events:
        window = [
            v
            for event_key, event_ts, v in events
            if event_key == key and ts - lookback <= event_ts <= ts
        ]
        expected.append((key, ts, value, len(window), sum(window)))
    totals_df = with_trailing_totals(
        make_df(spark, events, EVENT_COLUMNS), ["key"], "at", "value", lookback
    )
    assert_same_rows(totals_df, expected)
