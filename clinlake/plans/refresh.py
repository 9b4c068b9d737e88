"""The daily job: landed pages to bronze, bronze to silver history, silver to gold."""

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from clinlake.functions.times import to_utc
from clinlake.plans.gold import refresh_gold
from clinlake.plans.ingestion import ingest_pages
from clinlake.plans.report import RunReport
from clinlake.plans.silver import refresh_silver
from clinlake.quality.tables import compute_gold_quality
from clinlake.sources.lakehouse import Lakehouse

log = logging.getLogger(__name__)


def refresh_lakehouse(
    lake: Lakehouse,
    pages: DataFrame,
    run_time: datetime,
    full: bool = False,
    deliver: Callable[[RunReport], None] = lambda report: None,
) -> RunReport:
    """Run ingestion, silver and gold in order, validate gold, then log and return the run report.

    If a stage fails, its exception propagates and later stages are skipped. The report is always
    logged and passed to `deliver`. The job is idempotent: a rerun completes any remaining work and
    is a no-op after a successful run.
    """
    report = RunReport(lake.spark, ["ingestion", "silver", "gold"])
    try:
        with report.step("run"):
            with report.step("ingestion") as stage:
                stage.rows_written, report.failed_fetches = ingest_pages(lake, pages)
            with report.step("silver") as stage:
                merge_results = refresh_silver(lake, run_time, full)
                stage.rows_written = sum(
                    result.new_keys + result.changed_keys for result in merge_results
                )
            with report.step("gold") as stage:
                refresh_gold(lake, to_utc(run_time).date(), full)
                report.gold_rows = validate_gold_tables(lake)
                stage.rows_written = sum(filter(None, report.gold_rows.values()))
    finally:
        deliver(report)
        report.log()
    return report


def validate_gold_tables(lake: Lakehouse) -> dict[str, int | None]:
    """Log and return the row count of each gold table, warning about null or duplicate keys.

    Gold holds exactly the current silver rows, so this also detects silver keys with multiple
    current rows.
    """
    table_metrics = compute_gold_quality(lake).collect()
    for table, row_count, null_keys, duplicate_keys in table_metrics:
        log.info("%s: %s rows", table, row_count)
        if null_keys or duplicate_keys:
            log.warning(
                "%s: %d null keys, %d keys current twice",
                table,
                null_keys,
                duplicate_keys,
            )
    return {row.table_name: row.total_records for row in table_metrics}
