"""Sketch-based approximate aggregations and machine learning models."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from clinlake.analytics import sketches
from clinlake.models.duration import backtest_duration
from clinlake.models.readmission import backtest_readmission
from clinlake.models.segments import KMeansConfig, segment_patients
from clinlake.resources import OBSERVATION
from clinlake.sources.lakehouse import Lakehouse

READMISSION_TRAIN_UNTIL = datetime(2024, 8, 1, tzinfo=timezone.utc)
DURATION_TRAIN_UNTIL = datetime(2024, 9, 1, tzinfo=timezone.utc)

# Stays after this cutoff are too recent to have a known readmission label.
LABELLED_UNTIL = datetime(2024, 11, 1, tzinfo=timezone.utc)


def approx_patients_per_code(spark: SparkSession, root: str) -> DataFrame:
    """Write patient sketches per code and month, and estimate distinct counts from them.

    Sketches are mergeable, so any range of months can be estimated without rescanning observations;
    the `all` period is computed this way. The standard error is below 1%.
    """
    lake = Lakehouse(spark, root).copy()
    lake.replace(
        sketches.PATIENT_SKETCHES,
        sketches.build_patient_sketches(lake.current(OBSERVATION)),
    )
    return sketches.estimate_patients_per_code(lake.read(sketches.PATIENT_SKETCHES))


def approx_value_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of observation values per code and unit.

    These serve as typical value ranges. The rank error is at most 0.1% of the readings; the count,
    minimum and maximum are exact.
    """
    percentiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    return sketches.compute_value_ranges(
        Lakehouse(spark, root).current(OBSERVATION), percentiles
    )


def approx_heavy_patients(
    spark: SparkSession, root: str, *, share: float = 0.005
) -> DataFrame:
    """Find heavy hitters: patient ids, such as placeholders, with a large share of a fact table.

    These ids skew every per-patient statistic. Only a small set of candidates is counted, rather
    than every id.
    """
    return sketches.find_heavy_hitter_patients(
        Lakehouse(spark, root).current_facts(), share
    )


def readmission_risk_model(
    spark: SparkSession,
    root: str,
    *,
    train_until: datetime = READMISSION_TRAIN_UNTIL,
    test_until: datetime = LABELLED_UNTIL,
) -> DataFrame:
    """Train a 30-day readmission model on earlier inpatient stays, and score later ones.

    Returns one row per held-out stay, with the actual outcome and the saved model's `risk`. Only
    features known at discharge are used: age, length of stay and conditions to date.
    """
    return backtest_readmission(Lakehouse(spark, root).copy(), train_until, test_until)


def encounter_duration_model(
    spark: SparkSession, root: str, *, train_until: datetime = DURATION_TRAIN_UNTIL
) -> DataFrame:
    """Train an encounter duration model on earlier encounters, and score later ones.

    Returns one row per held-out encounter, with its actual duration and the saved model's
    prediction from class, age and day of the week.
    """
    return backtest_duration(Lakehouse(spark, root).copy(), train_until)


def patient_segments(
    spark: SparkSession,
    root: str,
    *,
    segments: int = 5,
    max_iterations: int = KMeansConfig.max_iterations,
    partitions: int = KMeansConfig.partitions,
) -> DataFrame:
    """Cluster patients into segments by healthcare utilization.

    Returns one row per current patient. Segments are numbered in ascending order of utilization,
    and their centroids are saved so that new patients can be assigned to a segment.
    """
    kmeans_config = KMeansConfig(max_iterations=max_iterations, partitions=partitions)
    return segment_patients(Lakehouse(spark, root).copy(), segments, kmeans_config)
