"""Point-in-time queries and change tracking over the silver SCD Type 2 history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinlake.frames import PerResource, union_all, with_columns_no_pushdown
from clinlake.functions.times import instant, utc_date
from clinlake.operators.history import resolve_validity_periods
from clinlake.operators.ordered import OrderedGroups, lag_row
from clinlake.operators.skew import lookup_join
from clinlake.quality.silver import union_version_intervals
from clinlake.sources.scratch import materialize_with_metrics


def get_snapshot_as_of(
    history: DataFrame, key: str, columns: Sequence[str], as_of: date
) -> DataFrame:
    """Return each key's version on `as_of`, taking the latest created if `valid_rows` exceeds 1."""
    order_columns = ["created_timestamp", "record_hash"]
    version = F.struct(
        *order_columns, *(name for name in columns if name not in order_columns)
    )
    return (
        history.filter(
            (F.col("effective_start_date") <= as_of)
            & (F.col("effective_end_date") > as_of)
        )
        .groupBy(key)
        .agg(F.max(version).alias("version"), F.count("*").alias("valid_rows"))
        .select(key, *(f"version.{name}" for name in columns), "valid_rows")
    )


def with_patient_version(
    observations: DataFrame, patient_history: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join each observation to the hash and `columns` of the patient version valid on its date.

    Overlapping validity periods are resolved first, so the join cannot duplicate observations.
    """
    periods = materialize_with_metrics(
        resolve_validity_periods(patient_history, "patient_id", columns),
        "patient_periods",
    )
    dated_observations = with_columns_no_pushdown(
        observations.select("observation_id", "patient_id", "observation_effective"),
        observation_date=utc_date(instant("observation_effective")),
    )
    in_period = "valid_from <= observation_date AND observation_date < valid_to"
    joined = lookup_join(
        dated_observations, periods, ["patient_id"], where=in_period, like=observations
    )
    return joined.selectExpr(
        "observation_id",
        "patient_id",
        "observation_date",
        "record_hash AS patient_record_hash",
        *columns,
    )


def get_attribute_changes(
    history: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return one row per attribute that changed between consecutive versions."""
    order_columns = [
        "created_timestamp",
        "record_hash",
        "effective_start_date",
        *attributes,
    ]
    stack_args = ", ".join(f"'{name}', before.{name}, {name}" for name in attributes)
    return (
        OrderedGroups.of(history, [key], order_columns)
        .scan(before=lag_row(*attributes))
        .rows.filter("before IS NOT NULL")
        .selectExpr(
            key,
            "created_timestamp AS changed_at",
            "effective_start_date AS changed_on",
            f"stack({len(attributes)}, {stack_args}) AS (attribute, old_value, new_value)",
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )


def compute_daily_churn(
    silver: PerResource, first_day: date, last_day: date
) -> DataFrame:
    """Count opened versions, closed versions, new keys and valid versions per table and day.

    To avoid exploding versions into one row per day, each contributes +1 when it opens and -1
    when it closes. The running total is the number of valid rows.
    """
    versions = union_version_intervals(silver)
    deltas_expr = """stack(2, start, count, 0L, IF(start < end, count, 0),
                        end, 0L, count, IF(start < end, -count, 0)
               ) AS (calendar_date, opened, closed, balance)"""
    period_counts = versions.groupBy("resource_name", "start", "end").count()
    new_keys = versions.groupBy("resource_name", "business_key").agg(
        F.min("start").alias("calendar_date"), F.lit(1).alias("new_keys")
    )
    date_spine = (
        versions.sparkSession.range(1, numPartitions=1)
        .select(
            F.explode(F.lit([resource.name for resource in silver])).alias(
                "resource_name"
            )
        )
        .withColumn(
            "calendar_date", F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
        )
    )
    count_columns = ("opened", "closed", "new_keys", "balance")
    running_window = Window.partitionBy("resource_name").orderBy(
        "calendar_date"
    )  # One row per day.
    return (
        union_all(
            [
                period_counts.selectExpr("resource_name", deltas_expr),
                new_keys,
                date_spine,
            ]
        )
        .groupBy("resource_name", "calendar_date")
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns))
        .withColumn("valid_rows", F.sum("balance").over(running_window))
        .filter(F.col("calendar_date").between(first_day, last_day))
        .drop("balance")
    )
