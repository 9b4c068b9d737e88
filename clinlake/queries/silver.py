"""Loads, merges and data quality checks for the silver SCD Type 2 tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clinlake.analytics.reports import preview_history
from clinlake.plans.silver import merge_resource, preview_changes
from clinlake.quality.plausibility import find_implausible_events
from clinlake.quality.references import (
    find_encounter_conflicts,
    count_reference_outcomes,
    repair_references,
)
from clinlake.quality.silver import find_hash_mismatches, find_untracked_changes
from clinlake.quality.tables import compute_silver_quality
from clinlake.queries.settings import REPORT_ROW_LIMIT, RUN_TIME
from clinlake.resources import CONDITION, ENCOUNTER, OBSERVATION, PATIENT, Resource
from clinlake.sources.lakehouse import Lakehouse


def silver_patient_first_load(
    spark: SparkSession, root: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the initial load of the patient history from bronze.

    Creates one current version per id from its latest payload, using the first name entry and the
    first address. Payloads without an id are dropped.
    """
    return _merge_and_read(
        Lakehouse(spark, root).copy([PATIENT.bronze_table]), PATIENT, run_time
    )


def silver_encounter_first_load(
    spark: SparkSession, root: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the initial load of the encounter history from bronze.

    Creates one current version per id from its latest payload. Timestamps remain strings until
    gold. Payloads without an id are dropped.
    """
    return _merge_and_read(
        Lakehouse(spark, root).copy([ENCOUNTER.bronze_table]), ENCOUNTER, run_time
    )


def silver_observation_first_load(
    spark: SparkSession, root: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the initial load of the observation history from bronze.

    Creates one current version per id from its latest payload, using the first coding and keeping
    the quantity as a string. Payloads without an id are dropped.
    """
    return _merge_and_read(
        Lakehouse(spark, root).copy([OBSERVATION.bronze_table]), OBSERVATION, run_time
    )


def silver_condition_first_load(
    spark: SparkSession, root: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the initial load of the condition history from bronze.

    Creates one current version per id from its latest payload, using the first coding of the code
    and of each status. Payloads without an id are dropped.
    """
    return _merge_and_read(
        Lakehouse(spark, root).copy([CONDITION.bronze_table]), CONDITION, run_time
    )


def silver_patient_merge(
    spark: SparkSession, root: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Merge the latest bronze patients into silver and return the full history.

    A change of name, gender, birth date, active flag or address closes the current version and
    opens a new one. Rows are never deleted.
    """
    return _merge_and_read(Lakehouse(spark, root).copy(), PATIENT, run_time)


def silver_encounter_merge(
    spark: SparkSession, root: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Merge the latest bronze encounters into silver and return the full history.

    A change of status, class, period or patient closes the current version and opens a new one.
    Rows are never deleted.
    """
    return _merge_and_read(Lakehouse(spark, root).copy(), ENCOUNTER, run_time)


def silver_observation_merge(
    spark: SparkSession, root: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Merge the latest bronze observations into silver and return the full history.

    A change of status, code, display text, value, unit, time or patient closes the current version
    and opens a new one. Rows are never deleted.
    """
    return _merge_and_read(Lakehouse(spark, root).copy(), OBSERVATION, run_time)


def silver_condition_merge(
    spark: SparkSession, root: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Merge the latest bronze conditions into silver and return the full history.

    A change of clinical or verification status, code, display text, onset or patient closes the
    current version and opens a new one. Rows are never deleted.
    """
    return _merge_and_read(Lakehouse(spark, root).copy(), CONDITION, run_time)


def silver_change_preview(spark: SparkSession, root: str) -> DataFrame:
    """Dry-run the merge and return the change type for each key.

    A key is `new`, `changed` or `unchanged`; `reopened` if it exists in silver with no current row;
    or `absent` if it exists only in silver, in which case the merge does not modify it.
    """
    lake = Lakehouse(spark, root)
    return preview_changes(lake.bronze(), lake.silver())


def silver_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count each table's current rows, closed rows, null keys and duplicate current keys.

    Rows with a null `is_current` flag are neither current nor closed and are counted separately.
    Duplicate current keys produce duplicate rows in gold.
    """
    return compute_silver_quality(Lakehouse(spark, root).silver())


def silver_patient_preview(
    spark: SparkSession, root: str, *, limit: int = REPORT_ROW_LIMIT
) -> DataFrame:
    """Return the first `limit` rows of the patient history.

    Rows are ordered lexicographically by id, then by validity interval.
    """
    history = Lakehouse(spark, root).read(PATIENT.silver_table)
    attributes = ["patient_full_name", "patient_gender", "patient_birth_date"]
    return preview_history(history, PATIENT.key, attributes, limit)


def silver_hash_audit(spark: SparkSession, root: str) -> DataFrame:
    """Find rows whose stored hash no longer matches their attributes.

    These rows were modified outside the pipeline. Merges compare only hashes, so they would not
    detect such edits.
    """
    return find_hash_mismatches(Lakehouse(spark, root).silver())


def untracked_patient_changes(spark: SparkSession, root: str) -> DataFrame:
    """Find changes to the deceased flag, which the merge skips because the flag is not hashed.

    Silver and gold keep the stale value until a hashed attribute also changes.
    """
    lake = Lakehouse(spark, root)
    bronze = lake.read(PATIENT.bronze_table)
    current = lake.current(PATIENT)
    return find_untracked_changes(
        bronze, current, PATIENT, "patient_deceased"
    ).withColumnsRenamed(
        {"stored_value": "stored_deceased", "source_value": "source_deceased"}
    )


def orphan_fact_audit(spark: SparkSession, root: str) -> DataFrame:
    """Count orphan facts, which reference no current patient and are excluded from the summaries.

    Returns one row per fact table and outcome: the patient is `matched`, `not_current` or
    `unknown`, or the fact has `no_reference`.
    """
    lake = Lakehouse(spark, root)
    return count_reference_outcomes(
        lake.read(PATIENT.silver_table), lake.current_facts()
    )


def patient_reference_repair(spark: SparkSession, root: str) -> DataFrame:
    """Resolve absolute and versioned patient references to patient ids.

    Returns one row per such reference, with the number of facts that use it and whether the
    resolved id matches a current patient. No tables are modified.
    """
    lake = Lakehouse(spark, root)
    return repair_references(lake.current(PATIENT), lake.current_facts())


def encounter_link_audit(spark: SparkSession, root: str) -> DataFrame:
    """Find facts whose encounter is unknown or belongs to another patient.

    Includes the encounter's patient, who is often the real subject of a fact assigned to a
    placeholder patient.
    """
    lake = Lakehouse(spark, root)
    return find_encounter_conflicts(lake.bronze(), lake.current(ENCOUNTER))


def implausible_event_audit(spark: SparkSession, root: str) -> DataFrame:
    """Find facts that end before they start, predate the patient's birth or are future-dated.

    These timestamps parse without errors but distort durations, ages and timelines.
    """
    lake = Lakehouse(spark, root)
    return find_implausible_events(lake.current(PATIENT), lake.current_facts())


def _merge_and_read(
    lake: Lakehouse, resource: Resource, run_time: datetime
) -> DataFrame:
    merge_resource(lake, resource, run_time)
    return lake.read(resource.silver_table)
