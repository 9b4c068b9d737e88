"""Poll the source servers: plan each endpoint's date window and land the responses."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.frames import create_literal_df
from clinlake.functions.text import extract_endpoint
from clinlake.functions.times import to_utc
from clinlake.operators.skew import get_shuffle_partitions
from clinlake.resources import LOOKBACK_DAYS, RESOURCES
from clinlake.schemas import (
    EXECUTION_LOG,
    LANDED_PAGES,
    LOG_COLUMNS,
    PAGE_COLUMNS,
    POLLING_COLUMNS,
)
from clinlake.sources.api import Client, download_pages
from clinlake.sources.lakehouse import Lakehouse, ProgressMarker

PAGE_SIZE = 100

# Search for records last updated between two UTC midnights (start inclusive, end exclusive).
_SEARCH_URL_TEMPLATE = (
    "%s?_count=%d&_lastUpdated=ge%sT00%%3A00%%3A00Z&_lastUpdated=lt%sT00%%3A00%%3A00Z"
)


def build_server_endpoints(spark: SparkSession, base_urls: Sequence[str]) -> DataFrame:
    """Return the `endpoint` and `resource_name` of every resource on the given servers."""
    servers = dict.fromkeys(url.rstrip("/") for url in base_urls)
    rows = [
        (f"{url}/{resource.name}", resource.name)
        for url in servers
        for resource in RESOURCES
    ]
    return create_literal_df(
        spark, rows, {"endpoint": "string", "resource_name": "string"}
    )


def get_logged_endpoints(execution_log: DataFrame) -> DataFrame:
    """Return every endpoint in the execution log, with the same schema as `build_server_endpoints`."""
    return execution_log.select(
        extract_endpoint("api_url_or_params").alias("endpoint"), "resource_name"
    ).distinct()


def plan_requests(
    endpoints: DataFrame,
    execution_log: DataFrame,
    run_date: date,
    lookback_days: int = LOOKBACK_DAYS,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Build each endpoint's initial request, covering `window_start` through `run_date`.

    The window defaults to the lookback period. After a longer outage it is extended by
    `catch_up_days`, back to the date of the last successful fetch or, if none succeeded, to the
    start of the first attempt's window.
    """
    ingestion_date = F.col("ingestion_date").try_cast("date")
    last_success = F.max(F.when(F.col("status") == "SUCCESS", ingestion_date))
    watermarks = execution_log.groupBy(
        extract_endpoint("api_url_or_params").alias("endpoint")
    ).agg(
        F.coalesce(
            last_success, F.date_sub(F.min(ingestion_date), lookback_days)
        ).alias("unfetched_since")
    )
    default_start = F.lit(run_date - timedelta(lookback_days))
    window_end = run_date + timedelta(1)
    window_start = F.least(default_start, "unfetched_since")
    url = F.format_string(
        _SEARCH_URL_TEMPLATE,
        "endpoint",
        F.lit(page_size),
        window_start.cast("string"),
        F.lit(str(window_end)),
    )
    return endpoints.join(watermarks, "endpoint", "left").select(
        *endpoints.columns,
        window_start.alias("window_start"),
        F.datediff(default_start, window_start).cast("long").alias("catch_up_days"),
        url.alias("request_url"),
    )


def with_polled_windows(execution_log: DataFrame, pages: DataFrame) -> DataFrame:
    """Add the `window_start` requested by each fetch, or null if its first page is missing."""
    requested_start = F.regexp_extract(
        "request_url", r"[?&]_lastUpdated=ge(\d{4}-\d\d-\d\d)", 1
    )
    by_fetch = pages.filter("page_number = 1").groupBy(
        extract_endpoint("request_url").alias("api_url_or_params"),
        F.col("extraction_timestamp").alias("start_time"),
    )
    windows = by_fetch.agg(
        F.max(requested_start.try_cast("date")).alias("window_start")
    )
    return execution_log.join(windows, ["api_url_or_params", "start_time"], "left")


def poll(
    lake: Lakehouse,
    endpoints: DataFrame,
    run_time: datetime,
    client: Client | None = None,
    lookback_days: int = LOOKBACK_DAYS,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Append the endpoints' responses to `landed_pages` and return them. Idempotent on restart."""
    run_time = to_utc(run_time)
    lake.create(EXECUTION_LOG, LOG_COLUMNS)
    base_url = F.regexp_extract("endpoint", r"^(?:\w+://)?(.*)/", 1)
    execution_log = lake.read(EXECUTION_LOG)
    requests = (
        plan_requests(
            endpoints, execution_log, run_time.date(), lookback_days, page_size
        ).select(F.url_encode(base_url).alias("server"), "resource_name", "request_url")
        # Set the partition count explicitly, or AQE would coalesce these few rows into one task.
        .repartition(get_shuffle_partitions(lake.spark), "request_url")
    )
    path_template = f"raw/%s/%s/{run_time.date()}/batch_%04d.json"
    pages = download_pages(requests, client or Client()).withColumns(
        {
            "file_path": F.format_string(
                path_template, "server", "resource_name", "page_number"
            ),
            "extraction_timestamp": F.lit(run_time),
        }
    )
    marker = ProgressMarker("polling", run_time.isoformat())
    lake.append(LANDED_PAGES, pages.select(*PAGE_COLUMNS, *POLLING_COLUMNS), marker)
    return lake.read(LANDED_PAGES).filter(F.col("extraction_timestamp") == run_time)
