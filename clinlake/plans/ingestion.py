"""Load landed pages into the bronze tables and the execution log with exactly-once semantics.

Each load parses its pages once into a staging folder. Recording the pages in `ingested_pages`
commits the load, after which the other tables are populated from that folder. A run completes any
partially published load before it looks for new pages.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.concurrency import map_concurrently
from clinlake.frames import create_empty_df, union_resources, union_all
from clinlake.functions.text import extract_endpoint
from clinlake.operators.skew import lookup_join
from clinlake.plans.pages import FETCH_KEY, ingestion_date, explode_page_entries
from clinlake.plans.upsert import upsert
from clinlake.resources import RESOURCES
from clinlake.schemas import (
    BRONZE_COLUMNS,
    BRONZE_TABLES,
    EXECUTION_LOG,
    LOG_COLUMNS,
    POLLING_COLUMNS,
    to_ddl,
)
from clinlake.sources.lakehouse import Lakehouse, ProgressMarker
from clinlake.sources.scratch import materialize_with_metrics, materialize_to_folder

INGESTED_PAGES = "ingested_pages"
PIPELINE_NAME = "clinlake"

_WRITER = "ingestion"
_FETCH_KEY = ["server", *FETCH_KEY]
_PAGE_KEY = [*_FETCH_KEY, "file_path"]
_LOG_KEY = ["pipeline_name", "resource_name", "start_time", "api_url_or_params"]

_ENTRY_COLUMNS = {
    **BRONZE_COLUMNS,
    **POLLING_COLUMNS,
    "file_path": "string",
    "entry_index": "bigint",
    "readable": "boolean",
    "resource_name": "string",
}


class IngestionResult(NamedTuple):
    """The number of bronze rows a run appended, and the log rows of its failed fetches."""

    rows_written: int
    failed_fetches: DataFrame


def ingest_pages(
    lake: Lakehouse, pages: DataFrame, pipeline_name: str = PIPELINE_NAME
) -> IngestionResult:
    """Append and log the `pages` that haven't been loaded yet.

    A fetch with an unreadable page is logged as failed and appends nothing; other fetches are
    unaffected. A late-arriving page is loaded by the next run, which updates the fetch's log row.
    The logged end time of a fetch is its start time plus `fetch_seconds`, if known.

    Pages may include `POLLING_COLUMNS`; `server` distinguishes fetches with the same start time.
    """
    pages = union_all([pages, create_empty_df(lake.spark, POLLING_COLUMNS)]).fillna(
        "", "server"
    )
    for table in BRONZE_TABLES:
        lake.create(table, BRONZE_COLUMNS)
    lake.create(EXECUTION_LOG, LOG_COLUMNS)

    prior_pages = None
    if last_staging_path := lake.position(INGESTED_PAGES, _WRITER):
        _publish_staged_load(lake, last_staging_path)
        pages, prior_pages = find_pending_pages(pages, lake.read(INGESTED_PAGES))
    if pages is None:
        return IngestionResult(0, create_empty_df(lake.spark, LOG_COLUMNS))

    staging_path = lake.staging_folder("load")
    explode_page_entries(pages).select(*_ENTRY_COLUMNS).write.partitionBy(
        "resource_name"
    ).parquet(f"{staging_path}/entries")
    page_stats = _summarize_pages(_read_staged_entries(lake, staging_path))
    outcomes = _compute_fetch_outcomes(page_stats, prior_pages).withColumn(
        "pipeline_name", F.lit(pipeline_name)
    )
    fetches = materialize_to_folder(
        f"{staging_path}/fetches", outcomes, appended=F.sum("appended")
    )
    fetch_statuses = fetches.select(
        *_FETCH_KEY, "status = 'SUCCESS' AS loaded", "api_url_or_params"
    )
    ingested_pages = lookup_join(
        page_stats.drop("api_url_or_params"), fetch_statuses, _FETCH_KEY
    )
    lake.append(INGESTED_PAGES, ingested_pages, ProgressMarker(_WRITER, staging_path))
    _publish_staged_load(lake, staging_path)
    failed_fetches = _build_log_rows(fetches.rows.filter("status = 'FAILED'"))
    return IngestionResult(fetches.measures["appended"] or 0, failed_fetches)


def find_pending_pages(
    pages: DataFrame, ingested_pages: DataFrame
) -> tuple[DataFrame | None, ...]:
    """Return the pending pages and the ingested pages that may belong to the same fetches.

    Both are None if no pages are pending. A timestamp filter avoids scanning page bodies from
    earlier days.
    """
    new_keys = pages.select(*_PAGE_KEY).join(ingested_pages, _PAGE_KEY, "anti")
    pending = materialize_with_metrics(
        new_keys, "pending", earliest=F.min(F.unix_micros("extraction_timestamp"))
    )
    if not pending.count:
        return None, None
    is_recent = (
        f"extraction_timestamp >= timestamp_micros({pending.measures['earliest']}L)"
    )
    return lookup_join(
        pages.filter(is_recent), pending, _PAGE_KEY, "semi"
    ), ingested_pages.filter(is_recent)


def build_ingestion_report(lake: Lakehouse) -> DataFrame:
    """Return the outcome of each ingested fetch with the current row count of its bronze table."""
    row_counts = union_resources(
        {
            r: df.selectExpr("count(*) AS bronze_rows_after")
            for r, df in lake.bronze().items()
        }
    )
    fetches = _aggregate_by_fetch(lake.read(INGESTED_PAGES)).select(
        *FETCH_KEY,
        "status",
        "pages_read",
        "records_read",
        "records_written",
        "error_message",
    )
    return fetches.join(
        F.broadcast(row_counts), "resource_name"
    )  # Safe to broadcast: one row per resource.


def _read_staged_entries(lake: Lakehouse, staging_path: str) -> DataFrame:
    return lake.spark.read.schema(to_ddl(_ENTRY_COLUMNS)).parquet(
        f"{staging_path}/entries"
    )


def _summarize_pages(entries: DataFrame) -> DataFrame:
    """Return one row per page with its entry count."""
    endpoint = extract_endpoint("api_url_or_params").alias("api_url_or_params")
    by_page = entries.groupBy(*_PAGE_KEY, "readable", "fetch_seconds", endpoint)
    return by_page.agg(F.count("entry_index").alias("entries"))


def _compute_fetch_outcomes(
    page_stats: DataFrame, prior_pages: DataFrame | None
) -> DataFrame:
    """Aggregate the fetches that have new pages, including their previously ingested pages."""
    pages = page_stats.withColumn("loaded", F.lit(None).cast("boolean"))
    return _aggregate_by_fetch(
        pages if prior_pages is None else pages.unionByName(prior_pages)
    ).filter("has_news")


def _aggregate_by_fetch(pages: DataFrame) -> DataFrame:
    """Aggregate pages to one row per fetch.

    Pages with a null `loaded` are new, and count as loaded only if the whole fetch is readable.
    """

    def build_loaded_sums(value_sql: str) -> tuple[str, str]:
        new_sum_sql = (
            f"IF(bool_and(readable), sum(IF(loaded IS NULL, {value_sql}, 0)), 0)"
        )
        return new_sum_sql, f"{new_sum_sql} + sum(IF(loaded, {value_sql}, 0))"

    appended_sql, records_sql = build_loaded_sums("entries")
    error_sql = """printf('%d of %d pages are no JSON object, first %s',
                      count_if(NOT readable), count(*), min(IF(readable, NULL, file_path)))"""
    aggregates = (
        "IF(bool_and(readable), 'SUCCESS', 'FAILED') AS status",
        f"{build_loaded_sums('1')[1]} AS pages_read",
        f"{records_sql} AS records_read",
        f"{records_sql} AS records_written",
        f"{appended_sql} AS appended",
        f"IF(bool_and(readable), NULL, {error_sql}) AS error_message",
        "min_by(api_url_or_params, (loaded IS NULL, NOT readable, file_path)) AS api_url_or_params",
        "coalesce(max(fetch_seconds), 0) AS fetch_seconds",
        "count(loaded) < count(*) AS has_news",
        "count(loaded) > 0 AS is_logged",
    )
    return pages.groupBy(*_FETCH_KEY).agg(*map(F.expr, aggregates))


def _publish_staged_load(lake: Lakehouse, staging_path: str) -> None:
    """Write a staged load to the tables that haven't committed it yet."""
    marker = ProgressMarker(_WRITER, staging_path)
    resource_names = {r.bronze_table: r.name for r in RESOURCES}
    pending_tables = [
        table
        for table in (*resource_names, EXECUTION_LOG)
        if not lake.has_mark(table, marker)
    ]
    if not pending_tables:
        return
    fetches = lake.spark.read.parquet(f"{staging_path}/fetches")
    failed_or_late = materialize_with_metrics(
        fetches.filter("status = 'FAILED' OR is_logged"),
        "fetches",
        late=F.count_if("is_logged"),
    )
    failed_keys = failed_or_late.filter("status = 'FAILED'").select(*_FETCH_KEY)
    entries = _read_staged_entries(lake, staging_path).filter("entry_index IS NOT NULL")

    def append_entries(table: str) -> None:
        table_entries = entries.filter(F.col("resource_name") == resource_names[table])
        lake.append(
            table,
            lookup_join(table_entries, failed_keys, _FETCH_KEY, "anti").select(
                *BRONZE_COLUMNS
            ),
            marker,
        )

    map_concurrently(
        lake.spark,
        append_entries,
        [table for table in pending_tables if table in resource_names],
    )
    if failed_or_late.measures["late"]:
        stale_keys = materialize_with_metrics(
            _build_log_rows(failed_or_late.rows.filter("is_logged")).select(*_LOG_KEY),
            "outdated",
        )
        upsert(lake, EXECUTION_LOG, _build_log_rows(fetches), stale_keys, marker)
    else:
        lake.append(EXECUTION_LOG, _build_log_rows(fetches), marker)


def _build_log_rows(fetches: DataFrame) -> DataFrame:
    start = F.col("extraction_timestamp")
    end = F.timestamp_micros(
        F.unix_micros(start) + F.expr("bigint(fetch_seconds * 1e6)")
    )
    time_columns = {"start_time": start, "end_time": end, "execution_timestamp": end}
    return fetches.withColumns(
        time_columns | {"ingestion_date": ingestion_date()}
    ).select(*LOG_COLUMNS)
