"""Slowly changing dimension (SCD) Type 2 operators: each change is stored as a new version.

A version is valid from `effective_start_date` (inclusive) to `effective_end_date` (exclusive). Only
rows whose `is_current` is true are current; a null flag counts as not current.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.functions.times import utc_date
from clinlake.operators.ordered import OrderedGroups, lead_row, lag_row, row_number
from clinlake.operators.skew import lookup_join
from clinlake.sources.scratch import MaterializedFrame

OPEN_END_DATE = date(9999, 12, 31)


def with_version_columns(
    df: DataFrame, opened_at: Column, closed_at: Column | None = None
) -> DataFrame:
    """Add the SCD2 columns for a version with the given open and optional close timestamps."""
    closed_at = F.lit(None).cast("timestamp") if closed_at is None else closed_at
    return df.withColumns(
        {
            "effective_start_date": utc_date(opened_at),
            "effective_end_date": F.coalesce(utc_date(closed_at), F.lit(OPEN_END_DATE)),
            "is_current": closed_at.isNull(),
            "created_timestamp": opened_at,
            "updated_timestamp": F.coalesce(closed_at, opened_at),
        }
    )


def get_current_state(
    history_df: DataFrame, key: str, *extra_aggs: Column
) -> DataFrame:
    """Return each key's `current_rows` count and `current_hash` (null if those hashes differ)."""
    current_hash = "IF(is_current, record_hash, NULL)"
    return history_df.groupBy(key).agg(
        F.count_if("is_current").alias("current_rows"),
        F.expr(
            f"IF(min({current_hash}) = max({current_hash}), min({current_hash}), NULL)"
            " AS current_hash"
        ),
        *extra_aggs,
    )


def classify_changes(
    incoming_df: DataFrame, state_df: DataFrame, key: str
) -> DataFrame:
    """Join each key's current state and set `change` to `new`, `changed` or `unchanged`."""
    change = """CASE WHEN current_rows IS NULL THEN 'new'
                     WHEN record_hash = current_hash THEN 'unchanged' ELSE 'changed' END"""
    return incoming_df.join(state_df, key, "left").withColumn("change", F.expr(change))


def build_successive_versions(
    incoming_df: DataFrame, state_df: DataFrame | None, key: str, loaded_at: str
) -> DataFrame:
    """Build the new versions for a series of loads, as if the loads were merged sequentially.

    `incoming_df` has one row per key and load, so a key's window is bounded by the number of loads.
    `version_number` numbers each key's new versions from 1. The `state_df` columns are included.
    """
    load_window = Window.partitionBy(key).orderBy(loaded_at)
    previous_hash = F.lag("record_hash").over(load_window)
    joined_df = incoming_df
    if state_df is not None:
        joined_df = incoming_df.join(state_df, key, "left")
        previous_hash = F.coalesce(previous_hash, "current_hash")
    versions_df = (
        joined_df.withColumn("earlier_hash", previous_hash)
        .filter("record_hash IS DISTINCT FROM earlier_hash")
        .select(
            *joined_df.columns,
            F.row_number().over(load_window).cast("long").alias("version_number"),
        )
        .withColumn("closed_at", F.lead(loaded_at).over(load_window))
    )
    return with_version_columns(versions_df, F.col(loaded_at), F.col("closed_at")).drop(
        loaded_at, "closed_at"
    )


def close_versions(
    history_df: DataFrame, keys_to_close: MaterializedFrame, key: str
) -> DataFrame:
    """Return the history with all current rows for `keys_to_close` expired.

    `keys_to_close` has one row per key, with the expiry timestamp in `closed_at`.
    """
    should_close = F.expr("is_current AND closed_at IS NOT NULL")
    updates = {
        "effective_end_date": utc_date("closed_at"),
        "is_current": F.lit(False),
        "updated_timestamp": F.col("closed_at"),
    }
    updated_df = lookup_join(history_df, keys_to_close, [key]).withColumns(
        {
            name: F.when(should_close, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )
    return updated_df.select(*history_df.columns)


def rebuild_version_chains(history_df: DataFrame, key: str) -> DataFrame:
    """Rebuild end dates and flags so that each key has contiguous versions and one current row.

    Rows with the same hash as the previous row are dropped. Adds `version_number`.
    """
    order_by = ["effective_start_date", "created_timestamp", "record_hash"]
    other_cols = F.struct(
        *(name for name in history_df.columns if name not in (key, *order_by))
    )
    versions = (
        OrderedGroups.of(
            history_df, [key], order_by, [F.max(other_cols).alias("others")]
        )
        .scan(before=lag_row("record_hash"))
        .filter("record_hash IS DISTINCT FROM before.record_hash")
        .scan(
            version_number=row_number(),
            after=lead_row("effective_start_date", "created_timestamp"),
        )
    )
    updates = {
        "effective_end_date": F.coalesce(
            "after.effective_start_date", F.lit(OPEN_END_DATE)
        ),
        "is_current": F.isnull("after"),
        "updated_timestamp": F.coalesce("after.created_timestamp", "created_timestamp"),
    }
    return (
        versions.rows.select(key, *order_by, "others.*", "version_number", "after")
        .withColumns(updates)
        .select(*history_df.columns, "version_number")
    )


def resolve_validity_periods(
    history_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return non-overlapping periods [`valid_from`, `valid_to`) with the version in effect.

    Overlaps resolve to the most recently created version, then the greatest hash. Versions are
    first deduplicated by start and end date, so the number of dates bounds the work per key.
    """
    start = "effective_start_date"
    end = "effective_end_date"
    intervals_df = (
        history_df.filter(f"{start} < {end}")
        .groupBy(key, start, end)
        .agg(
            F.max(F.struct("created_timestamp", "record_hash", *columns)).alias(
                "version"
            )
        )
        .repartition(key)
    )
    higher_priority_window = (
        Window.partitionBy(key, start)
        .orderBy(F.desc("version"), end)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    boundaries = F.flatten(
        F.collect_list(F.array(start, end)).over(Window.partitionBy(key))
    )
    periods = "transform(days, (day, at) -> struct(day AS valid_from, get(days, at + 1) AS valid_to))"
    covered_periods = f"filter({periods}, step -> {start} <= step.valid_from AND step.valid_from < {end})"
    return (
        intervals_df.withColumn("hidden_until", F.max(end).over(higher_priority_window))
        .filter(f"hidden_until IS NULL OR hidden_until < {end}")
        .withColumn("days", F.sort_array(F.array_distinct(boundaries)))
        .selectExpr(key, "version", f"inline({covered_periods})")
        .groupBy(key, "valid_from", "valid_to")
        .agg(F.max("version").alias("version"))
        .select(key, "valid_from", "valid_to", "version.*")
    )
