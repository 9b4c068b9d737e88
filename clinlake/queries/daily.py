"""The daily job and its three stages."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from clinlake.concurrency import map_concurrently
from clinlake.frames import union_all
from clinlake.plans.drill import verify_idempotent_refresh, refresh_with_failures
from clinlake.plans.gold import VIEWS, refresh_gold
from clinlake.plans.ingestion import ingest_pages, build_ingestion_report
from clinlake.plans.refresh import refresh_lakehouse
from clinlake.plans.silver import build_merge_report, refresh_silver
from clinlake.quality.tables import (
    TABLE_LAYERS,
    compute_gold_quality,
    count_table_rows,
    build_table_inventory,
)
from clinlake.queries.settings import RUN_DATE, RUN_TIME
from clinlake.schemas import (
    BRONZE_TABLES,
    EXECUTION_LOG,
    LANDED_PAGES,
    PATIENT_SUMMARY,
    SILVER_TABLES,
)
from clinlake.sources.catalog import create_database
from clinlake.sources.lakehouse import Lakehouse
from clinlake.sources.scratch import materialize


def lakehouse_refresh(
    spark: SparkSession, root: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the daily job end to end and return the resulting patient summary.

    Landed pages are ingested into bronze, bronze is merged into the silver history, and gold is
    rebuilt and validated. The summary has one row per current patient row.
    """
    lake = Lakehouse(spark, root).copy()
    refresh_lakehouse(lake, lake.read(LANDED_PAGES), run_time)
    return lake.read(PATIENT_SUMMARY)


def lakehouse_refresh_restart(
    spark: SparkSession, root: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Fail and restart the daily job at each stage, then return the row counts of all its tables.

    This tests failure recovery and idempotency: the counts must match those of an uninterrupted
    run, and a rerun must be a no-op.
    """
    lake = Lakehouse(spark, root).copy()
    refresh_with_failures(lake, lake.read(LANDED_PAGES), run_time)
    verify_idempotent_refresh(lake, lake.read(LANDED_PAGES), run_time)
    return count_table_rows(lake).select("table_name", "row_count", "current_rows")


def catalog_tables_refresh(
    spark: SparkSession, root: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the daily job on the managed tables of a catalog database and return their row counts.

    The job receives only the database name and uses its tables as is. Returns one row per table
    and view, read by catalog name before and after the run, as a SQL user would query it.
    """
    source_lake = Lakehouse(spark, root)
    scratch_lake = source_lake.copy([])
    create_database(spark, scratch_lake.database, scratch_lake.root)
    input_tables = (*BRONZE_TABLES, EXECUTION_LOG, *SILVER_TABLES)
    map_concurrently(
        spark,
        lambda table: source_lake.read(table).write.saveAsTable(
            scratch_lake.name(table)
        ),
        input_tables,
    )

    lake = Lakehouse.of_database(spark, scratch_lake.database)
    before_df = materialize(
        count_table_rows(lake, {name: TABLE_LAYERS[name] for name in input_tables}),
        "counts",
    )
    refresh_lakehouse(lake, source_lake.read(LANDED_PAGES), run_time)
    after_df = count_table_rows(lake, TABLE_LAYERS | dict.fromkeys(VIEWS, "view"))
    before_counts_df = before_df.selectExpr("table_name", "row_count AS rows_before")
    return after_df.join(before_counts_df, "table_name", "left").selectExpr(
        *("table_name AS object_name", "layer"),
        *("rows_before", "row_count AS rows_after", "current_rows"),
    )


def daily_run_report(
    spark: SparkSession, root: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the reports for a daily run that fails in the silver stage and for its retry.

    Each report has one row per stage, one for the overall run, and one per failed fetch. The job
    also logs the start time, end time and duration of each step.
    """
    lake = Lakehouse(spark, root).copy()
    reports = refresh_with_failures(
        lake, lake.read(LANDED_PAGES), run_time, stops=[SILVER_TABLES]
    )
    return union_all(
        report.rows().selectExpr(
            *(
                f"{run_number}L AS run_number",
                "step",
                "resource_name",
                "extraction_timestamp",
            ),
            *("status", "rows_written", "error_message"),
        )
        for run_number, report in enumerate(reports, 1)
    )


def ingest_pages_to_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Append the landed pages to bronze and the log, and report the outcome of each fetch.

    An unparseable page fails its entire fetch, so bronze never holds a partial response. Each row
    also includes the row count of its bronze table after the load.
    """
    lake = Lakehouse(spark, root).copy()
    ingest_pages(lake, lake.read(LANDED_PAGES))
    return build_ingestion_report(lake)


def bronze_to_silver_refresh(
    spark: SparkSession, root: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Merge bronze into the four silver history tables, and report change and quality metrics.

    Returns one row per resource. A key is new if it had no current row, and changed if any of its
    current rows had a different hash.
    """
    lake = Lakehouse(spark, root).copy()
    return build_merge_report(lake, refresh_silver(lake, run_time))


def silver_incremental_refresh(
    spark: SparkSession, root: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Sync silver with bronze, ingest the landed pages, and report their incremental merge.

    This is the typical daily load. The report shows the changes from the new pages, and
    `bronze_rows` shows how many bronze rows had to be scanned.
    """
    lake = Lakehouse(spark, root).copy()
    # Convert exports to tables up front; if the first append did so, their rows would count as new.
    map_concurrently(
        spark, lambda table: lake.replace(table, lake.read(table)), BRONZE_TABLES
    )
    refresh_silver(lake, run_time)
    ingest_pages(lake, lake.read(LANDED_PAGES))
    return build_merge_report(lake, refresh_silver(lake, run_time))


def silver_to_gold_refresh(
    spark: SparkSession, root: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Rebuild the gold tables and views, and report row counts, null ids and duplicate ids.

    Returns one row per gold table, computed from the written data. Duplicate ids come from keys
    with multiple current rows in silver.
    """
    lake = Lakehouse(spark, root).copy()
    refresh_gold(lake, as_of)
    return compute_gold_quality(lake)


def layer_table_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Report which of the expected tables exist, with their row counts.

    Run this before a stage. A missing bronze or silver table is an error because downstream stages
    read it; any other missing table is only a warning because the job recreates it.
    """
    return build_table_inventory(Lakehouse(spark, root))
