import json
import os
from datetime import date

import pytest

from clinlake.plans.archive import SKIPPED_FILES, rebuild_bronze
from clinlake.plans.drill import InjectedFailure, FaultInjectingLakehouse
from clinlake.plans.ingestion import (
    INGESTED_PAGES,
    ingest_pages,
    build_ingestion_report,
)
from clinlake.plans.pages import bronze_rows, read_landing_pages
from clinlake.quality.runs import (
    get_endpoint_states,
    get_latest_log_entries,
    reconcile_row_counts,
)
from clinlake.resources import ENCOUNTER, PATIENT, RESOURCES
from clinlake.schemas import (
    BRONZE_COLUMNS,
    EXECUTION_LOG,
    LANDED_PAGES,
    PAGE_COLUMNS,
    POLLING_COLUMNS,
)
from clinlake.sources.lakehouse import Lakehouse
from clinlake.sources.landing import (
    list_landing_folder,
    read_landing_folder,
    write_landing_folder,
)
from tests import plain
from tests.compare import assert_same_rows, collect_records, rows
from tests.made_up import (
    make_bundle,
    make_encounter,
    make_df,
    make_page,
    make_patient,
    utc,
)

MONDAY = utc(2024, 12, 30, 23)
TUESDAY = utc(2024, 12, 31, 1)
PAGES = [
    make_page(PATIENT, MONDAY, 1, make_bundle(make_patient("p1"), make_patient("p2"))),
    make_page(ENCOUNTER, MONDAY, 1, make_bundle(make_encounter("e1", "p1"))),
    make_page(ENCOUNTER, TUESDAY, 1, make_bundle(make_encounter("e2", "p1"))),
    make_page(ENCOUNTER, TUESDAY, 2, ""),
]
EXPECTED_LOG = [
    ("Encounter", "FAILED", 0),
    ("Encounter", "SUCCESS", 1),
    ("Patient", "SUCCESS", 2),
]


def normalize_bronze_row(row: dict) -> tuple:
    """Return a bronze row as a tuple, normalizing whitespace and escapes in its JSON payload."""
    payload = json.dumps(json.loads(row["resource_json"]))
    return tuple(
        payload if name == "resource_json" else row[name] for name in BRONZE_COLUMNS
    )


def read_execution_log(lake: Lakehouse) -> list[tuple]:
    return rows(
        lake.read(EXECUTION_LOG).select("resource_name", "status", "records_written")
    )


def test_each_bundle_entry_becomes_bronze_row_with_full_payload(
    spark, data_dir, dirty_dir
):
    for folder in (data_dir / "sf0.01", dirty_dir):
        pages_df = Lakehouse(spark, str(folder)).read(LANDED_PAGES)
        expected = [
            (page["file_path"], index, *normalize_bronze_row(row))
            for page in collect_records(pages_df)
            for index, row in enumerate(plain.bronze_rows(page))
        ]
        entries = collect_records(bronze_rows(pages_df))
        actual = [
            (row["file_path"], row["entry_index"], *normalize_bronze_row(row))
            for row in entries
        ]
        assert_same_rows(actual, expected)


def test_ingestion_report_matches_reference_implementation(
    dirty_lake, dirty_tables, any_size
):
    pages_by_fetch = plain.group_rows(
        dirty_tables[LANDED_PAGES], "resource_name", "extraction_timestamp"
    )
    fetches = plain.group_rows_by_fetch(dirty_tables[LANDED_PAGES])
    row_counts = {
        resource.name: len(dirty_tables[resource.bronze_table])
        for resource in RESOURCES
    }
    for (name, _), entries in fetches.items():
        row_counts[name] += len(entries or [])

    def build_expected_row(fetch_key: tuple, entries: list | None) -> tuple:
        row_count = row_counts[fetch_key[0]]
        if entries is None:
            return *fetch_key, "FAILED", 0, 0, 0, True, row_count
        return (
            *fetch_key,
            "SUCCESS",
            len(pages_by_fetch[fetch_key]),
            len(entries),
            len(entries),
            None,
            row_count,
        )

    ingest_pages(dirty_lake, dirty_lake.read(LANDED_PAGES))
    report_df = build_ingestion_report(dirty_lake)
    actual_df = report_df.withColumn("error_message", report_df.error_message != "")
    assert_same_rows(
        actual_df, [build_expected_row(*fetch) for fetch in fetches.items()]
    )
    assert dirty_lake.read(EXECUTION_LOG).count() == len(
        dirty_tables[EXECUTION_LOG]
    ) + len(fetches)


@pytest.mark.parametrize(
    "stop_before", [INGESTED_PAGES, ENCOUNTER.bronze_table, EXECUTION_LOG]
)
def test_restart_with_new_pages_ingests_each_fetch_exactly_once(
    spark, lake, stop_before
):
    ingest_pages(lake, make_df(spark, [], PAGE_COLUMNS))
    failing_lake = FaultInjectingLakehouse(lake, stop_before)
    with pytest.raises(InjectedFailure):
        ingest_pages(failing_lake, make_df(spark, PAGES[:2], PAGE_COLUMNS))
    for _ in range(2):
        ingest_pages(Lakehouse(spark, lake.root), make_df(spark, PAGES, PAGE_COLUMNS))

    assert rows(lake.read(PATIENT.bronze_table).select("resource_id")) == [
        ("p1",),
        ("p2",),
    ]
    assert rows(lake.read(ENCOUNTER.bronze_table).select("resource_id")) == [("e1",)]
    assert read_execution_log(lake) == EXPECTED_LOG


def test_servers_polled_at_same_timestamp_fail_independently(spark, lake):
    pages = [
        PAGES[0] | {"server": None},
        make_page(PATIENT, MONDAY, 1, "", "b") | {"server": "b"},
    ]
    for _ in range(2):
        ingest_pages(lake, make_df(spark, pages, {**PAGE_COLUMNS, "server": "string"}))
    assert read_execution_log(lake) == [
        ("Patient", "FAILED", 0),
        ("Patient", "SUCCESS", 2),
    ]


def test_each_fetch_is_logged_with_its_own_end_time(spark, lake):
    failed_page = make_page(PATIENT, MONDAY, 1, "")
    successful_page = make_page(PATIENT, TUESDAY, 1, make_bundle()) | {
        "fetch_seconds": 2.5
    }
    ingest_pages(
        lake,
        make_df(spark, [failed_page, successful_page], PAGE_COLUMNS | POLLING_COLUMNS),
    )
    log_df = lake.read(EXECUTION_LOG)
    end_time = utc(2024, 12, 31, 1, 0, 2, 500_000)
    timestamps_df = log_df.select("start_time", "end_time", "execution_timestamp")
    assert rows(timestamps_df) == [
        (MONDAY, MONDAY, MONDAY),
        (TUESDAY, end_time, end_time),
    ]
    assert rows(get_endpoint_states(log_df).select("last_status")) == [("SUCCESS",)]
    assert get_latest_log_entries(log_df).count() == 1


def test_late_arriving_pages_are_ingested_once_and_update_fetch_log_entry(spark, lake):
    valid = [
        make_page(PATIENT, MONDAY, 2, make_bundle(make_patient("p3"))),
        make_page(ENCOUNTER, TUESDAY, 3, "{}"),
    ]
    failing = [
        make_page(PATIENT, MONDAY, 3, "{"),
        make_page(PATIENT, MONDAY, 4, make_bundle(make_patient("p4"))),
    ]
    for late_pages, status in [
        ([], None),
        (valid, "SUCCESS"),
        (valid + failing, "FAILED"),
    ]:
        for _ in range(2):
            ingest_pages(lake, make_df(spark, PAGES + late_pages, PAGE_COLUMNS))
        assert read_execution_log(lake) == (
            [*EXPECTED_LOG[:2], ("Patient", status, 3)] if late_pages else EXPECTED_LOG
        )
    assert_same_rows(
        lake.read(PATIENT.bronze_table).select("resource_id"), zip(["p1", "p2", "p3"])
    )
    assert rows(
        reconcile_row_counts(lake.read(EXECUTION_LOG), lake.bronze()).select(
            "difference"
        )
    ) == [(3,)]


def test_late_arriving_page_file_is_assigned_to_existing_fetch(spark, lake, tmp_path):
    for page_number in (1, 2):
        page = make_page(
            PATIENT, TUESDAY, page_number, make_bundle(make_patient(page_number))
        )
        write_landing_folder(
            make_df(spark, [page], PAGE_COLUMNS), str(tmp_path / "landing")
        )
        os.utime(
            tmp_path / "landing" / page["file_path"],
            (0, TUESDAY.timestamp() + page_number),
        )
        ingest_pages(lake, read_landing_pages(spark, str(tmp_path / "landing")))
    assert read_execution_log(lake) == [("Patient", "SUCCESS", 2)]
    assert lake.read(PATIENT.bronze_table).count() == 2


def test_reads_hidden_paths_and_empty_files_and_logs_unrecognized_paths(
    spark, tmp_path, caplog
):
    pages = [
        make_page(PATIENT, MONDAY, 1, "", server) for server in ("a", "_east", ".b")
    ]
    write_landing_folder(make_df(spark, pages, PAGE_COLUMNS), str(tmp_path))
    (tmp_path / "raw" / "notes.txt").write_text("")
    servers_df = read_landing_folder(spark, str(tmp_path)).select("server")
    assert_same_rows(servers_df, zip(["a", "_east", ".b"]))
    assert list_landing_folder(spark, str(tmp_path)).count() == 4
    assert "raw/notes.txt" in caplog.text


def test_rebuilds_bronze_from_archive_without_server_folders(spark, lake, tmp_path):
    bundle_with_self_link = json.dumps(
        {"link": [{"relation": "self", "url": "u"}], "entry": [{}]}
    )
    files = {
        "Patient/2024-12-30/batch_0001.json": make_bundle(make_patient("p")),
        "Patient/2024-12-30/batch_0002.json": "{",
        "Condition/2024-12-31/batch_12345.json": bundle_with_self_link,
        "Device/2024-12-31/batch_0001.json": bundle_with_self_link,
        "Patient/2024-13-45/batch_0001.json": bundle_with_self_link,
    }
    archive_path = str(tmp_path / "archive")
    write_landing_folder(
        make_df(spark, files.items(), "file_path string, body string"), archive_path
    )
    for _ in range(2):
        rebuild_bronze(lake, archive_path)
        assert [rows(df.drop("resource_json")) for df in lake.bronze().values()] == [
            [("p", "Patient", utc(2024, 12, 30), None, 1, "2024-12-30")],
            [],
            [],
            [(None, "Condition", utc(2024, 12, 31), "u", 12345, "2024-12-31")],
        ]
    skip_reasons_df = lake.read(SKIPPED_FILES).groupBy("reason").count()
    assert rows(skip_reasons_df) == [("other_path", 2), ("unreadable", 1)]


def test_page_bodies_round_trip_through_landing_folder(dirty_lake, tmp_path):
    pages_df = dirty_lake.read(LANDED_PAGES)
    folder = str(tmp_path / "landing 100%")
    write_landing_folder(pages_df, folder)
    files_df = read_landing_folder(dirty_lake.spark, folder)
    assert_same_rows(
        files_df.select("file_path", "resource_name", "source_page", "body"),
        pages_df.select("file_path", "resource_name", "page_number", "body"),
    )


def test_ingests_landing_folder_incrementally_by_date(spark, lake, tmp_path):
    write_landing_folder(
        make_df(spark, PAGES, PAGE_COLUMNS), folder := str(tmp_path / "landing")
    )
    for dates, fetch_count in [([date(2020, 1, 1)], 0), ([TUESDAY.date()], 1), ([], 3)]:
        ingest_pages(lake, read_landing_pages(spark, folder, dates))
        assert read_execution_log(lake) == EXPECTED_LOG[:fetch_count]


def test_write_landing_folder_rejects_path_traversal(spark, tmp_path):
    traversal_page = PAGES[0] | {"file_path": "raw/../../2024-12-30/batch_0001.json"}
    with pytest.raises(Exception, match="not the path of a page"):
        write_landing_folder(
            make_df(spark, [traversal_page], PAGE_COLUMNS), str(tmp_path / "landing")
        )
