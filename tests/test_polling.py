"""Test polling against stub servers that return synthetic responses."""

from datetime import date
from urllib.error import URLError

import pytest

from clinlake.cli import main
from clinlake.plans.ingestion import ingest_pages
from clinlake.plans.polling import (
    plan_requests,
    poll,
    build_server_endpoints,
    with_polled_windows,
)
from clinlake.quality.paging import audit_fetches, compute_page_depths
from clinlake.quality.runs import find_coverage_gaps
from clinlake.resources import PATIENT
from clinlake.schemas import EXECUTION_LOG, LANDED_PAGES, LOG_COLUMNS, PAGE_COLUMNS
from clinlake.sources.api import Client, http_get
from tests.compare import rows
from tests.made_up import make_bundle, make_df, make_patient, utc

FIRST = "https://a.example/api/Patient"
SECOND = "https://a.example/api/Patient?page=2"


def two_servers(url: str) -> str:
    if url.startswith("https://down."):
        raise URLError("connection refused")
    if url == SECOND:
        return make_bundle(make_patient("p2"))
    return (
        make_bundle(make_patient("p1"), next_url=SECOND)
        if url.startswith(FIRST)
        else make_bundle()
    )


def test_http_get_decodes_body_as_utf8():
    assert http_get("data:application/json,%EF%BB%BF%22%C3%85%22") == '"Å"'


def test_pagination_follows_relative_links_and_stops_on_cycle():
    responses = {
        FIRST: make_bundle(next_url="?page=2"),
        SECOND: make_bundle(next_url=FIRST),
    }
    assert list(Client(responses.get).pages(FIRST)) == list(responses.items())


@pytest.mark.parametrize("link", ["https://b.example/api", "file:///etc/hostname"])
def test_pagination_rejects_cross_origin_links(link):
    *_, (url, body) = Client(
        {FIRST: make_bundle(next_url=link), link: make_bundle()}.get
    ).pages(FIRST)
    assert url == link and "leads away" in body


@pytest.mark.parametrize(("failures", "body"), [(2, "{}"), (3, "TimeoutError: slow")])
def test_request_is_attempted_up_to_three_times(failures, body):
    calls = []

    def flaky_get(url: str) -> str:
        calls.append(url)
        if len(calls) <= failures:
            raise TimeoutError("slow")
        return "{}"

    assert list(Client(flaky_get, wait_seconds=0).pages(FIRST)) == [(FIRST, body)]
    assert len(calls) == 3


def test_page_size_and_lookback_are_configurable(spark, lake):
    endpoints_df = build_server_endpoints(spark, ["https://c.example"])
    client = Client(two_servers)
    pages_df = poll(
        lake, endpoints_df, utc(2024, 12, 10), client, lookback_days=1, page_size=7
    )
    assert "_count=7&_lastUpdated=ge2024-12-09" in pages_df.first().request_url


def test_server_outage_is_logged_and_backfill_is_planned(spark, lake):
    endpoints_df = build_server_endpoints(
        spark, ["https://a.example/api/", "https://down.example"]
    )
    now = utc(2024, 12, 10, 6)
    for _ in range(2):
        poll(lake, endpoints_df, now, Client(two_servers, wait_seconds=0))
    pages_df = lake.read(LANDED_PAGES)
    ingest_pages(lake, pages_df)

    log_df = lake.read(EXECUTION_LOG)
    bronze_df = lake.read(PATIENT.bronze_table)
    window_params = "_lastUpdated=ge2024-12-07T00%3A00%3A00Z&_lastUpdated=lt2024-12-11T00%3A00%3A00Z"
    assert rows(
        bronze_df.select("resource_id", "source_page", "api_url_or_params")
    ) == [
        ("p1", 1, f"{FIRST}?_count=100&{window_params}"),
        ("p2", 2, SECOND),
    ]
    assert rows(log_df.groupBy("status").count()) == [("FAILED", 4), ("SUCCESS", 4)]
    assert log_df.filter("end_time <= start_time").isEmpty()
    assert rows(audit_fetches(pages_df).groupBy("complete").count()) == [
        (False, 4),
        (True, 4),
    ]
    assert rows(compute_page_depths(pages_df).groupBy("hops").count()) == [
        (0, 8),
        (1, 1),
    ]

    next_requests_df = plan_requests(endpoints_df, log_df, date(2024, 12, 15))
    assert rows(next_requests_df.groupBy("window_start", "catch_up_days").count()) == [
        (date(2024, 12, 10), 2, 4),
        (date(2024, 12, 7), 5, 4),
    ]


def test_catch_up_poll_leaves_no_coverage_gaps(spark, lake, tmp_path):
    endpoints_df = build_server_endpoints(spark, ["https://c.example"])
    for day in (1, 10):
        ingest_pages(
            lake, poll(lake, endpoints_df, utc(2024, 12, day), Client(two_servers))
        )
    assert (
        rows(find_coverage_gaps(lake.read(EXECUTION_LOG)).select("gap_days"))
        == [(6,)] * 4
    )
    assert main(["gaps", lake.root, "--output", str(tmp_path / "gaps")]) == 0
    assert spark.read.parquet(str(tmp_path / "gaps")).isEmpty()


def test_extended_window_backfills_gaps_only_if_fetch_succeeds(spark):
    status_by_day = {
        1: "SUCCESS",
        10: "SUCCESS",
        20: "SUCCESS",
        21: "SUCCESS",
        22: "FAILED",
    }
    log_rows = [
        {"api_url_or_params": FIRST, "status": status, "start_time": utc(2024, 12, day)}
        | {"ingestion_date": f"2024-12-{day:02}"}
        for day, status in status_by_day.items()
    ]
    pages = [
        {"request_url": f"{FIRST}?_lastUpdated=ge{window_start}", "page_number": 1}
        | {"extraction_timestamp": utc(2024, 12, day)}
        for day, window_start in ((21, "2024-12-04"), (22, "2024-11-01"))
    ]
    fetches_df = with_polled_windows(
        make_df(spark, log_rows, LOG_COLUMNS), make_df(spark, pages, PAGE_COLUMNS)
    )
    gaps_df = find_coverage_gaps(fetches_df).select("gap_start", "gap_days")
    assert rows(gaps_df) == [(date(2024, 12, 1), 3), (date(2024, 12, 21), 1)]
