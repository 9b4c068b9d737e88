"""Queries, audits and repairs for the SCD Type 2 history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clinlake.analytics.history import (
    get_attribute_changes,
    compute_daily_churn,
    get_snapshot_as_of,
    with_patient_version,
)
from clinlake.plans.upkeep import backfill_history, repair_history
from clinlake.quality.silver import find_invalid_histories
from clinlake.queries.settings import MID_YEAR, YEAR_END, YEAR_START
from clinlake.resources import ENCOUNTER, OBSERVATION, PATIENT
from clinlake.schemas import VALIDITY_COLUMNS
from clinlake.sources.lakehouse import Lakehouse

TRACKED_ATTRIBUTES = (
    "patient_full_name",
    "patient_gender",
    "patient_birth_date",
    "patient_active",
    "patient_deceased",
    "patient_city",
    "patient_state",
    "patient_country",
)


def history_interval_audit(spark: SparkSession, root: str) -> DataFrame:
    """Find keys whose history has gaps or overlaps, or does not have exactly one current row.

    Point-in-time lookups match no version in a gap and multiple versions in an overlap. A version
    that starts on the previous version's end date is contiguous.
    """
    return find_invalid_histories(Lakehouse(spark, root).silver())


def patient_history_repair(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the patient history with contiguous intervals and one current row per key.

    Each version ends where the next begins; stored end dates and flags are ignored. Consecutive
    duplicate versions are dropped.
    """
    return repair_history(Lakehouse(spark, root).copy(), PATIENT).select(
        PATIENT.key,
        "version_number",
        "record_hash",
        *VALIDITY_COLUMNS,
        "created_timestamp"
    )


def encounter_history_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Backfill the encounter history from bronze alone, at daily granularity.

    A single merge keeps only the latest state. This recovers the intermediate states, as if a merge
    had run after each day's ingestion.
    """
    return backfill_history(Lakehouse(spark, root).copy(), ENCOUNTER).select(
        ENCOUNTER.key,
        "version_number",
        *ENCOUNTER.hashed,
        "record_hash",
        *VALIDITY_COLUMNS
    )


def patients_as_of_date(
    spark: SparkSession, root: str, *, day: date = MID_YEAR
) -> DataFrame:
    """Return a point-in-time snapshot of the patient table as of `day`.

    Useful for reproducing past reports. Returns one row per patient with a version valid on that
    day; if versions overlap, the most recently created one is used.
    """
    history = Lakehouse(spark, root).read(PATIENT.silver_table)
    columns = [*PATIENT.hashed, "record_hash", "effective_start_date"]
    return get_snapshot_as_of(history, PATIENT.key, columns, day)


def observations_with_patient_version(spark: SparkSession, root: str) -> DataFrame:
    """Join each observation to its patient's city and state as of the observation date.

    Returns one row per current observation. Patient columns are null if no version was valid on the
    observation's UTC date; there is no fallback to another version.
    """
    lake = Lakehouse(spark, root)
    observations = lake.current(OBSERVATION)
    history = lake.read(PATIENT.silver_table)
    return with_patient_version(
        observations, history, ["patient_city", "patient_state"]
    )


def patient_attribute_changes(spark: SparkSession, root: str) -> DataFrame:
    """Convert the patient history to a change log with one row per changed attribute.

    Each version is compared with the previous one in creation order. Strings are compared exactly,
    and null is distinct from an empty string.
    """
    history = Lakehouse(spark, root).read(PATIENT.silver_table)
    return get_attribute_changes(history, PATIENT.key, TRACKED_ATTRIBUTES)


def silver_daily_churn(
    spark: SparkSession,
    root: str,
    *,
    first_day: date = YEAR_START,
    last_day: date = YEAR_END
) -> DataFrame:
    """Count the versions opened, closed and valid on each day.

    Returns one row per table and day, including days with no changes. A spike suggests that a
    source rewrote its records.
    """
    return compute_daily_churn(Lakehouse(spark, root).silver(), first_day, last_day)
