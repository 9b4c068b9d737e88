"""Audits of the silver history: record hashes, validity intervals, and type conversion losses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.frames import (
    PerResource,
    union_resources,
    union_all,
    with_columns_no_pushdown,
)
from clinlake.functions.numbers import number
from clinlake.functions.text import record_hash
from clinlake.functions.times import instant, is_partial_date, written_date
from clinlake.operators.history import classify_changes, get_current_state
from clinlake.plans.records import get_latest_records
from clinlake.resources import CONDITION, ENCOUNTER, OBSERVATION, PATIENT, Resource

# String columns that gold converts to other types, mapped to their parsers.
CONVERSIONS = {
    PATIENT: {"patient_birth_date": written_date},
    ENCOUNTER: {"encounter_start": instant, "encounter_end": instant},
    OBSERVATION: {"observation_effective": instant, "observation_value": number},
    CONDITION: {"onset_date": written_date},
}


def find_hash_mismatches(silver_dfs: PerResource) -> DataFrame:
    """Find rows whose stored and recomputed hashes differ, which would break change detection."""

    def find_mismatches(resource: Resource, df: DataFrame) -> DataFrame:
        return df.select(
            F.col(resource.key).alias("business_key"),
            "record_hash",
            record_hash(resource.hashed).alias("expected_hash"),
            "effective_start_date",
            "is_current",
        ).filter("record_hash IS DISTINCT FROM expected_hash")

    return union_resources({r: find_mismatches(r, df) for r, df in silver_dfs.items()})


def find_invalid_histories(silver_dfs: PerResource) -> DataFrame:
    """Find keys with gaps or overlaps between versions, or without exactly one current row.

    Versions are pre-aggregated by start and end date, which bounds each window partition by the
    number of distinct date pairs. Duplicate intervals sort consecutively, so for each duplicate
    after the first, the start is compared with the interval's own end.
    """
    key_cols = ["resource_name", "business_key"]
    version_window = Window.partitionBy(*key_cols).orderBy("start", "end")
    intervals_df = (
        union_version_intervals(silver_dfs)
        .groupBy(*key_cols, "start", "end")
        .agg(
            F.count("*").alias("copies"),
            F.count_if("is_current").alias("open"),
            F.expr("count_if(is_current IS NULL) AS unflagged"),
        )
        .withColumn("earlier_end", F.lag("end").over(version_window))
    )

    def count_boundary_violations(comparison: str) -> Column:
        first_predicate = f"start {comparison} earlier_end"
        duplicate_predicate = f"start {comparison} end"
        return F.expr(
            f"count_if({first_predicate}) + sum(IF({duplicate_predicate}, copies - 1, 0))"
        )

    return (
        intervals_df.groupBy(*key_cols)
        .agg(
            F.sum("copies").alias("versions"),
            F.sum("open").alias("current_rows"),
            F.sum("unflagged").alias("unflagged_rows"),
            count_boundary_violations(">").alias("gaps"),
            count_boundary_violations("<").alias("overlaps"),
        )
        .filter("gaps > 0 OR overlaps > 0 OR current_rows != 1")
    )


def union_version_intervals(silver_dfs: PerResource) -> DataFrame:
    """Union the `business_key`, `start`, `end` and `is_current` of all silver tables."""
    interval_exprs = (
        "effective_start_date AS start",
        "effective_end_date AS end",
        "is_current",
    )
    return union_resources(
        {
            r: df.selectExpr(f"{r.key} AS business_key", *interval_exprs)
            for r, df in silver_dfs.items()
        }
    )


def find_untracked_changes(
    bronze_df: DataFrame, current_df: DataFrame, resource: Resource, column: str
) -> DataFrame:
    """Find keys that a merge treats as unchanged although the unhashed `column` has a new value."""
    key = resource.key
    unchanged_df = (
        classify_changes(
            get_latest_records(bronze_df, resource),
            get_current_state(current_df, key),
            key,
        )
        .filter("change = 'unchanged'")
        .selectExpr(
            key, f"{column} AS source_value", "extraction_timestamp AS source_extracted"
        )
    )
    stored_df = current_df.selectExpr(key, f"{column} AS stored_value").distinct()
    return stored_df.join(unchanged_df, key).filter(
        "stored_value IS DISTINCT FROM source_value"
    )


def count_conversion_losses(current_dfs: PerResource) -> DataFrame:
    """Count nulls, unparseable values and partial dates (year or month) per typed gold column."""

    def count_table_losses(df: DataFrame, parsers: dict) -> DataFrame:
        typed_df = with_columns_no_pushdown(
            df, **{f"typed_{name}": parser(name) for name, parser in parsers.items()}
        )
        column_counts = (
            F.struct(
                F.lit(name).alias("column_name"),
                F.count("*").alias("row_count"),
                F.expr(f"count(*) - count({name})").alias("null_values"),
                F.expr(f"count({name}) - count(typed_{name})").alias("lost_values"),
                F.count_if(
                    F.lit(parser is not number)
                    & F.isnotnull(f"typed_{name}")
                    & is_partial_date(name)
                ).alias("partial_values"),
                F.count(f"typed_{name}").alias("converted_values"),
            )
            for name, parser in parsers.items()
        )
        return typed_df.select(F.inline(F.array(*column_counts)))

    return union_all(
        count_table_losses(df, CONVERSIONS[resource])
        for resource, df in current_dfs.items()
    )
