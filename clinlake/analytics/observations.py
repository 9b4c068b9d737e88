"""Observation analytics: latest readings, rolling means and outliers."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.analytics.inputs import get_numeric_observations, parse_observation_times
from clinlake.operators.skew import lookup_join, sample_rows
from clinlake.operators.temporal import with_trailing_totals
from clinlake.sources.scratch import materialize_with_metrics

# Values are comparable only when they have the same code and unit.
MEASURE_COLUMNS = ("observation_code", "observation_unit")


def pivot_latest_readings(
    observations: DataFrame, codes: Mapping[str, str]
) -> DataFrame:
    """Pivot to one row per patient, with a column for the latest value of each named code."""
    filtered = observations.filter(F.col("observation_code").isin(*codes.values()))
    reading = F.struct("observed_at", "observation_id", "value")
    latest_values = (
        F.max(F.when(F.col("observation_code") == code, reading))["value"].alias(name)
        for name, code in codes.items()
    )
    return (
        parse_observation_times(get_numeric_observations(filtered))
        .groupBy("patient_id")
        .agg(*latest_values, F.max("observed_at").alias("last_observed"))
    )


def compute_rolling_means(observations: DataFrame, lookback: timedelta) -> DataFrame:
    """Return each reading with its rolling mean over `lookback`, per patient, code and unit."""

    def select_readings(df: DataFrame) -> DataFrame:
        return parse_observation_times(get_numeric_observations(df)).select(
            "observation_id", "patient_id", *MEASURE_COLUMNS, "observed_at", "value"
        )

    readings = select_readings(observations)
    sample = select_readings(sample_rows(observations))
    partition_keys = ["patient_id", *MEASURE_COLUMNS]
    return with_trailing_totals(
        readings, partition_keys, "observed_at", "value", lookback, sample
    ).selectExpr(
        *readings.columns,
        "trailing_count AS window_readings",
        "trailing_sum / trailing_count AS window_mean",
    )


def find_outliers(observations: DataFrame, z_limit: float) -> DataFrame:
    """Find readings whose absolute z-score within their code and unit exceeds `z_limit`."""
    readings = get_numeric_observations(observations).select(
        "observation_id", "patient_id", *MEASURE_COLUMNS, "value"
    )
    # Floating-point error can give identical values a tiny stddev and flag them all as outliers.
    stddev = F.when(F.min("value") < F.max("value"), F.stddev_samp("value"))
    group_stats = (
        readings.groupBy(*MEASURE_COLUMNS)
        .agg(F.mean("value").alias("group_mean"), stddev.alias("group_stddev"))
        .filter("group_stddev > 0")
    )
    return (
        lookup_join(
            readings,
            materialize_with_metrics(group_stats, "spread"),
            MEASURE_COLUMNS,
            "inner",
            like=observations,
        )
        .withColumn("z_score", F.expr("try_divide(value - group_mean, group_stddev)"))
        .filter((F.abs("z_score") > z_limit) & ~F.isnan("z_score"))
    )
