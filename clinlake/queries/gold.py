"""Gold tables, views and ranked reports."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from clinlake.analytics.reports import (
    get_top_patients_by_encounters,
    rank_encounter_mix,
    get_most_frequent,
    summarize_views,
)
from clinlake.plans.gold import (
    build_clinical_summary,
    refresh_gold,
    write_gold_table,
    build_summary_from_silver,
    build_gold_rows,
)
from clinlake.plans.silver import refresh_silver
from clinlake.plans.totals import rebuild_patient_totals, update_patient_totals
from clinlake.quality.silver import count_conversion_losses
from clinlake.queries.settings import REPORT_ROW_LIMIT, RUN_DATE, RUN_TIME
from clinlake.resources import (
    CONDITION,
    ENCOUNTER,
    OBSERVATION,
    PATIENT,
    RESOURCES,
    Resource,
)
from clinlake.schemas import CLINICAL_SUMMARY, PATIENT_SUMMARY
from clinlake.sources.lakehouse import Lakehouse


def gold_patient_build(
    spark: SparkSession, root: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Write the patient dimension with a typed birth date and age.

    Returns one row per current silver row. Age is in completed years at `as_of`, even for deceased
    patients.
    """
    return _build_gold_table(Lakehouse(spark, root).copy(), PATIENT, as_of)


def gold_encounter_build(spark: SparkSession, root: str) -> DataFrame:
    """Write the encounter fact table with typed timestamps, date and duration.

    Returns one row per current silver row. The date is the UTC start date, and the duration is
    negative if the end precedes the start.
    """
    return _build_gold_table(Lakehouse(spark, root).copy(), ENCOUNTER)


def gold_observation_build(spark: SparkSession, root: str) -> DataFrame:
    """Write the observation fact table with a typed timestamp, date and numeric value.

    Returns one row per current silver row. Values such as `<5` remain in the string column and have
    a null numeric value. Units are not converted.
    """
    return _build_gold_table(Lakehouse(spark, root).copy(), OBSERVATION)


def gold_condition_build(spark: SparkSession, root: str) -> DataFrame:
    """Write the condition fact table with a typed onset date.

    Returns one row per current silver row. The onset date is taken from the source without
    conversion to UTC.
    """
    return _build_gold_table(Lakehouse(spark, root).copy(), CONDITION)


def gold_patient_summary_build(
    spark: SparkSession, root: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Write each patient's demographics, totals, and first and last encounter dates.

    Returns one row per current patient row. Totals include current facts of any status; facts that
    reference unknown patients are excluded.
    """
    lake = Lakehouse(spark, root).copy()
    return write_gold_table(
        lake, PATIENT_SUMMARY, build_summary_from_silver(lake, as_of)
    )


def gold_clinical_summary_build(
    spark: SparkSession, root: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Write the clinical summary: gender, age, state and three fact counts per patient.

    Omits names, for analysts who don't need to identify patients. The counts match the totals in
    the patient summary.
    """
    lake = Lakehouse(spark, root).copy()
    return write_gold_table(
        lake,
        CLINICAL_SUMMARY,
        build_clinical_summary(build_summary_from_silver(lake, as_of)),
    )


def analytics_views_publish(
    spark: SparkSession, root: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Publish the four analytical views over the gold tables and query each by name.

    The views give reporting tools stable names. Returns one row per view with its row count,
    distinct patient count and date range.
    """
    lake = Lakehouse(spark, root).copy()
    refresh_gold(lake, as_of)
    return summarize_views(lake)


def patient_summary_incremental(
    spark: SparkSession, root: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Write the patient totals, merge bronze into silver, and upsert only the changed totals.

    Returns the affected patients with their new totals and deltas. The resulting table matches a
    full rebuild.
    """
    lake = Lakehouse(spark, root).copy()
    rebuild_patient_totals(lake)
    return update_patient_totals(lake, refresh_silver(lake, run_time))


def gold_conversion_losses(spark: SparkSession, root: str) -> DataFrame:
    """Count the values lost or imputed when casting strings to typed columns.

    Returns one row per converted column. Unparseable strings are lost, and partial dates default to
    the first day of the year or month.
    """
    lake = Lakehouse(spark, root)
    return count_conversion_losses(
        {resource: lake.current(resource) for resource in RESOURCES}
    )


def top_patients_by_encounters(
    spark: SparkSession,
    root: str,
    *,
    as_of: date = RUN_DATE,
    limit: int = REPORT_ROW_LIMIT
) -> DataFrame:
    """Report the patients with the most encounters.

    Placeholder patients tend to rank highest. Ties are broken by ascending id.
    """
    return get_top_patients_by_encounters(
        build_summary_from_silver(Lakehouse(spark, root), as_of), limit
    )


def encounter_status_class_mix(spark: SparkSession, root: str) -> DataFrame:
    """Report the distribution of encounters by status and class.

    Codes are grouped as stored, so misspelled and missing codes appear as separate rows.
    """
    return rank_encounter_mix(Lakehouse(spark, root).current(ENCOUNTER))


def top_observation_codes(
    spark: SparkSession, root: str, *, limit: int = REPORT_ROW_LIMIT
) -> DataFrame:
    """Report the most frequent observation codes with their display text.

    Counts only current rows. A code appears once per distinct display text.
    """
    observations = Lakehouse(spark, root).current(OBSERVATION)
    columns = ["observation_code", "observation_display"]
    return get_most_frequent(observations, columns, "observation_count", limit)


def top_condition_codes(
    spark: SparkSession, root: str, *, limit: int = REPORT_ROW_LIMIT
) -> DataFrame:
    """Report the most frequent conditions by code, display text and clinical status.

    Counts only current rows, regardless of verification status.
    """
    conditions = Lakehouse(spark, root).current(CONDITION)
    columns = ["condition_code", "condition_display", "condition_clinical_status"]
    return get_most_frequent(conditions, columns, "condition_count", limit)


def _build_gold_table(
    lake: Lakehouse, resource: Resource, as_of: date = RUN_DATE
) -> DataFrame:
    gold_df = build_gold_rows(resource, lake.current(resource), as_of)
    return write_gold_table(lake, resource.gold_table, gold_df)
