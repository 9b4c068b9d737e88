"""Data quality checks and maintenance for the bronze tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clinlake.analytics.nested import find_root_encounters, extract_observation_values
from clinlake.analytics.reports import get_latest_rows
from clinlake.frames import union_resources
from clinlake.plans.flat import flatten_bronze
from clinlake.plans.upkeep import compact_bronze, quarantine_bronze
from clinlake.quality.bronze import (
    compute_arrival_lag,
    profile_fields,
    find_version_gaps,
    find_top_duplicate_ids,
    find_stale_latest_records,
    filter_to_lookback,
)
from clinlake.queries.settings import LAST_LOGGED_RUN, REPORT_ROW_LIMIT
from clinlake.resources import ENCOUNTER, LOOKBACK_DAYS, OBSERVATION, PATIENT
from clinlake.sources.lakehouse import Lakehouse


def lookback_window_filter(
    spark: SparkSession,
    root: str,
    *,
    end_date: date = LAST_LOGGED_RUN,
    days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Select the rows updated within a run's lookback window.

    The window covers `end_date` and the preceding `days` as whole UTC days, matching the range
    requested from the server. Rows without a parseable update timestamp are excluded.
    """
    bronze_df = union_resources(Lakehouse(spark, root).bronze())
    return filter_to_lookback(bronze_df, end_date, days).select(
        "resource_name",
        "resource_id",
        "last_updated",
        "extraction_timestamp",
        "source_page",
    )


def payload_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile the top-level payload fields: how often each occurs and when it was first seen.

    Use this to detect schema drift. `share` is relative to the table's payloads that are valid
    JSON objects; a null field counts as absent.
    """
    return profile_fields(Lakehouse(spark, root).bronze())


def bronze_duplicate_ids(
    spark: SparkSession, root: str, *, limit: int = REPORT_ROW_LIMIT
) -> DataFrame:
    """List the most frequently duplicated ids in each table.

    Overlapping lookback windows ingest every version a few times, so look for counts far above
    that. Rows without an id count as one group.
    """
    return find_top_duplicate_ids(Lakehouse(spark, root).bronze(), limit)


def bronze_newest_patients(
    spark: SparkSession, root: str, *, limit: int = REPORT_ROW_LIMIT
) -> DataFrame:
    """Return the most recently extracted patient rows.

    A quick ingestion freshness check; payloads are excluded.
    """
    return get_latest_rows(Lakehouse(spark, root).read(PATIENT.bronze_table), limit)


def bronze_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    """Measure the arrival lag of updates in days, to check that the lookback is long enough.

    Only the first occurrence of each version counts. `cumulative_share` is the fraction of all
    versions that arrived within the given lag.
    """
    return compute_arrival_lag(Lakehouse(spark, root).bronze())


def stale_winner_audit(spark: SparkSession, root: str) -> DataFrame:
    """Find the ids whose latest extracted row is not the newest version.

    Silver keeps the latest extraction, so it holds stale values for these ids. `cause`
    distinguishes late-arriving batches from update timestamps that sort incorrectly as strings
    because of their UTC offsets.
    """
    return find_stale_latest_records(Lakehouse(spark, root).bronze())


def missed_version_audit(spark: SparkSession, root: str) -> DataFrame:
    """Find records with versions that were never ingested and are missing from the history.

    A high count means that daily polling is too infrequent for a resource. Only gaps between the
    first and last ingested versions are counted.
    """
    return find_version_gaps(Lakehouse(spark, root).bronze())


def bronze_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine invalid rows and return them with their rejection reason.

    The reason is the first that applies: not a JSON object, missing id, wrong resource type, no
    parseable update timestamp. Every bronze row is either valid or quarantined, never both.
    """
    return quarantine_bronze(Lakehouse(spark, root).copy()).select(
        "resource_name",
        "reason",
        "resource_id",
        "resource_json",
        "extraction_timestamp",
        "api_url_or_params",
        "source_page",
    )


def bronze_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Write deduplicated payloads and report how often and when each was extracted.

    Most bronze rows are duplicates from overlapping lookback windows. Each payload keeps the
    lineage of its latest extraction, so silver would select the same records after compaction.
    """
    return union_resources(compact_bronze(Lakehouse(spark, root).copy())).selectExpr(
        "resource_name",
        "payload_sha256",
        "resource_id",
        "copies",
        "runs",
        "first_extracted",
        "extraction_timestamp AS last_extracted",
    )


def payload_full_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Flatten full payloads into parent and child tables, and return their data dictionary.

    The schema is inferred from the data, and every array becomes a child table. The dictionary has
    one row per column, with its JSON path and the number of populated rows.
    """
    return flatten_bronze(Lakehouse(spark, root).copy())


def observation_values_unnested(spark: SparkSession, root: str) -> DataFrame:
    """Extract all values of each observation, including components and non-numeric results.

    Silver keeps only an observation's top-level quantity. This returns one row per value: index 0
    is the observation itself, and its components are indexed from 1.
    """
    return extract_observation_values(
        Lakehouse(spark, root).read(OBSERVATION.bronze_table)
    )


def encounter_hierarchy_roots(spark: SparkSession, root: str) -> DataFrame:
    """Resolve each nested encounter to its root encounter (the top-level stay).

    Counting roots avoids treating ward transfers as separate stays. Encounters in a cycle of parent
    references, and their descendants, get a null root and depth.
    """
    return find_root_encounters(Lakehouse(spark, root).read(ENCOUNTER.bronze_table))
