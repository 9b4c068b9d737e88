"""Ingestion monitoring and request planning based on the execution log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clinlake.plans.polling import get_logged_endpoints, plan_requests
from clinlake.quality.runs import (
    find_coverage_gaps,
    compute_daily_health,
    get_endpoint_states,
    get_latest_log_entries,
    summarize_latest_run,
    build_log_history,
    reconcile_row_counts,
)
from clinlake.queries.settings import NEXT_RUN_DATE
from clinlake.schemas import EXECUTION_LOG
from clinlake.sources.lakehouse import Lakehouse


def execution_log_history(spark: SparkSession, root: str) -> DataFrame:
    """Return the full log, ranked newest first, with the duration of each fetch.

    Rows with the same timestamp share a rank. Error messages are truncated to their first line.
    """
    return build_log_history(Lakehouse(spark, root).read(EXECUTION_LOG))


def execution_log_latest_entry(spark: SparkSession, root: str) -> DataFrame:
    """Return the most recently logged fetch.

    This is usually a single row, but all rows tied for the latest timestamp are returned.
    """
    return get_latest_log_entries(Lakehouse(spark, root).read(EXECUTION_LOG))


def execution_log_latest_run(spark: SparkSession, root: str) -> DataFrame:
    """Summarize all fetches in the latest daily run, rather than just the last one logged.

    Returns one row per resource and status. Duplicate log rows are counted once.
    """
    return summarize_latest_run(Lakehouse(spark, root).read(EXECUTION_LOG))


def endpoint_status(spark: SparkSession, root: str) -> DataFrame:
    """Return each endpoint's latest status, last success and subsequent failures.

    Useful for triage after an outage. Duplicate log rows are counted once, and a failure takes
    precedence over a success with the same timestamp.
    """
    return get_endpoint_states(Lakehouse(spark, root).read(EXECUTION_LOG))


def ingestion_daily_health(spark: SparkSession, root: str) -> DataFrame:
    """Compute the failure rate, volume and durations per day and resource.

    Volumes and durations cover successful fetches only, and the median is exact. Duplicate log rows
    are counted once.
    """
    return compute_daily_health(Lakehouse(spark, root).read(EXECUTION_LOG))


def ingestion_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile the log with bronze to find missing, duplicated or unlogged batches.

    Returns one row per endpoint and day with mismatched counts; `difference` is the bronze count
    minus the logged count.
    """
    lake = Lakehouse(spark, root)
    return reconcile_row_counts(lake.read(EXECUTION_LOG), lake.bronze())


def ingestion_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Find days whose updates were never fetched because an outage exceeded the lookback window.

    Returns one row per endpoint and contiguous date range. These ranges need to be backfilled.
    """
    return find_coverage_gaps(Lakehouse(spark, root).read(EXECUTION_LOG))


def next_run_requests(
    spark: SparkSession, root: str, *, run_date: date = NEXT_RUN_DATE
) -> DataFrame:
    """Plan each endpoint's next request, extending the lookback window to cover outages.

    Returns one row per endpoint in the log. `catch_up_days` is the number of days added to the
    default lookback window.
    """
    log = Lakehouse(spark, root).read(EXECUTION_LOG)
    return plan_requests(get_logged_endpoints(log), log, run_date)
