"""Test the daily job end to end against a pure Python reference implementation."""

import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clinlake.plans.drill import InjectedFailure, FaultInjectingLakehouse
from clinlake.plans.gold import VIEWS, refresh_gold
from clinlake.plans.refresh import refresh_lakehouse, validate_gold_tables
from clinlake.quality.tables import (
    compute_gold_quality,
    compute_silver_quality,
    build_table_inventory,
)
from clinlake.queries.daily import (
    catalog_tables_refresh,
    daily_run_report,
    lakehouse_refresh,
    lakehouse_refresh_restart,
    silver_incremental_refresh,
)
from clinlake.queries.settings import RUN_DATE, RUN_TIME
from clinlake.resources import ENCOUNTER, FACTS, PATIENT, RESOURCES
from clinlake.schemas import (
    CLINICAL_SUMMARY,
    DECLARED_COLUMNS,
    EXECUTION_LOG,
    GOLD_TABLES,
    LANDED_PAGES,
    PAGE_COLUMNS,
    PATIENT_SUMMARY,
    SILVER_TABLES,
)
from clinlake.sources.lakehouse import MissingTableError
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


def run_refresh(input_dir: Path) -> dict[str, list]:
    """Return the expected contents of all tables after one refresh.

    New execution log rows are placeholders, so only their count is meaningful.
    """
    tables = {
        name: collect_records(pq.read_table(input_dir / f"{name}.parquet"))
        for name in DECLARED_COLUMNS
    }
    for (name, _), entries in plain.group_rows_by_fetch(
        tables.pop(LANDED_PAGES)
    ).items():
        tables[f"bronze_{name.lower()}"] += entries or []
        tables[EXECUTION_LOG].append({})
    for resource in RESOURCES:
        history, bronze = tables[resource.silver_table], tables[resource.bronze_table]
        tables[resource.silver_table] = history = plain.merge_scd2(
            resource, history, bronze, RUN_TIME
        )
        tables[resource.gold_table] = [row for row in history if row["is_current"]]
    facts = [
        plain.group_rows(tables[resource.gold_table], "patient_id")
        for resource in FACTS
    ]
    summary = [build_summary_row(row, facts) for row in tables[PATIENT.gold_table]]
    return tables | {PATIENT_SUMMARY: summary, CLINICAL_SUMMARY: summary}


def build_summary_row(patient: dict, facts: list[dict]) -> tuple:
    patient_facts = [by_patient[patient["patient_id"],] for by_patient in facts]
    start_times = filter(
        None,
        (
            plain.parse_timestamp(encounter["encounter_start"])
            for encounter in patient_facts[0]
        ),
    )
    encounter_dates = [start.date() for start in start_times]
    birth_date = plain.parse_local_date(patient["patient_birth_date"])
    age = birth_date and RUN_DATE.year - birth_date.year - (
        (birth_date.month, birth_date.day) > (1, 1)
    )
    return (
        *(patient[f"patient_{name}"] for name in ("id", "full_name", "gender")),
        birth_date,
        age,
        *(patient[f"patient_{name}"] for name in ("city", "state", "country")),
        *map(len, patient_facts),
        min(encounter_dates, default=None),
        max(encounter_dates, default=None),
    )


def test_summary_matches_reference_on_sample_data(spark, data_dir):
    sample_dir = data_dir / "sf0.01"
    assert_same_rows(
        lakehouse_refresh(spark, str(sample_dir)),
        run_refresh(sample_dir)[PATIENT_SUMMARY],
    )


def test_summary_matches_reference_on_dirty_and_skewed_data(
    spark, dirty_dir, as_on_a_cluster
):
    summary_df = lakehouse_refresh(spark, str(dirty_dir))
    assert_same_rows(summary_df, run_refresh(dirty_dir)[PATIENT_SUMMARY])


def test_restart_after_failure_in_each_stage_matches_single_run(spark, dirty_dir):
    def count_current_rows(name: str, table: list[dict]) -> int | None:
        return (
            sum(row["is_current"] is True for row in table)
            if name in SILVER_TABLES
            else None
        )

    tables = run_refresh(dirty_dir)
    expected = [
        (name, len(table), count_current_rows(name, table))
        for name, table in tables.items()
    ]
    assert_same_rows(lakehouse_refresh_restart(spark, str(dirty_dir)), expected)


def test_existing_catalog_tables_are_refreshed_in_place(spark, dirty_dir, dirty_tables):
    tables = run_refresh(dirty_dir)
    tables |= {view: tables[table] for view, table in VIEWS.items()}
    counts_before = {name: len(table) for name, table in dirty_tables.items()}
    expected = [
        (name, counts_before.get(name), len(table)) for name, table in tables.items()
    ]
    report_df = catalog_tables_refresh(spark, str(dirty_dir))
    assert_same_rows(report_df.drop("layer", "current_rows"), expected)


def test_run_report_includes_failed_run_and_retry(spark, dirty_dir, dirty_tables):
    tables = run_refresh(dirty_dir)
    fetches = plain.group_rows_by_fetch(dirty_tables[LANDED_PAGES])
    new_version_count = sum(
        len(tables[name]) - len(dirty_tables[name]) for name in SILVER_TABLES
    )
    steps = [
        (
            1,
            "ingestion",
            "SUCCESS",
            sum(len(entries or []) for entries in fetches.values()),
        ),
        (1, "silver", "FAILED", 0),
        (1, "gold", "SKIPPED", 0),
        (1, "run", "FAILED", None),
        (2, "ingestion", "SUCCESS", 0),
        (2, "silver", "SUCCESS", new_version_count),
        (2, "gold", "SUCCESS", sum(len(tables[name]) for name in GOLD_TABLES)),
        (2, "run", "SUCCESS", None),
    ]
    expected = [(run, step, None, None, *outcome) for run, step, *outcome in steps]
    expected += [
        (1, "fetch", *key, "FAILED", None) for key in fetches if fetches[key] is None
    ]
    report_df = daily_run_report(spark, str(dirty_dir))
    assert_same_rows(report_df.drop("error_message"), expected)
    assert all(
        bool(row["error_message"]) == (row["status"] == "FAILED")
        for row in collect_records(report_df)
    )


def test_incremental_merge_processes_only_new_bronze_rows(
    spark, dirty_dir, dirty_tables
):
    fetches = plain.group_rows_by_fetch(dirty_tables[LANDED_PAGES])
    expected = []
    for resource in RESOURCES:
        history = dirty_tables[resource.silver_table]
        bronze = dirty_tables[resource.bronze_table]
        resource_fetches = (
            entries or []
            for (name, _), entries in fetches.items()
            if name == resource.name
        )
        new_rows = [row for entries in resource_fetches for row in entries]
        baseline = plain.merge_scd2(resource, history, bronze, RUN_TIME)
        merged = plain.merge_scd2(resource, baseline, bronze + new_rows, RUN_TIME)
        current_count = sum(row["is_current"] is True for row in merged)
        expected.append(
            (
                resource.name,
                len(new_rows),
                len(merged) - len(baseline),
                len(merged),
                current_count,
            )
        )

    report_df = silver_incremental_refresh(spark, str(dirty_dir))
    count_exprs = [
        "bronze_rows",
        "new_keys + changed_keys",
        "total_records",
        "current_records",
    ]
    assert_same_rows(report_df.selectExpr("resource_name", *count_exprs), expected)


def test_views_reflect_initial_and_incremental_loads(spark, lake):
    monday = utc(2024, 12, 30)
    tuesday = utc(2024, 12, 31)
    pages = [
        make_page(
            PATIENT, monday, 1, make_bundle(make_patient("p", birthDate="2000-12-31"))
        ),
        make_page(
            PATIENT,
            tuesday,
            1,
            make_bundle(make_patient("p", "Brook", birthDate="2000-12-31")),
        ),
        make_page(
            ENCOUNTER,
            tuesday,
            1,
            make_bundle(make_encounter("e", "p"), make_encounter("f", "unknown")),
        ),
    ]
    view = lake.name("vw_patient_analytics")
    query = f"SELECT patient_city, patient_age, total_encounters FROM {view}"

    refresh_lakehouse(lake, make_df(spark, pages[:1], PAGE_COLUMNS), monday)
    assert rows(spark.sql(query)) == [("Ashford", 23, 0)]

    counts = refresh_lakehouse(
        lake, make_df(spark, pages, PAGE_COLUMNS), tuesday
    ).gold_rows
    assert rows(spark.sql(query)) == [("Brook", 24, 1)]
    assert counts == dict(zip(GOLD_TABLES, [1, 2, 0, 0, 1, 1]))
    assert all(
        lake.read(view).count() == counts[table] for view, table in VIEWS.items()
    )


def test_stage_failure_raises_and_skips_downstream_stages(dirty_lake, caplog):
    failing_lake = FaultInjectingLakehouse(dirty_lake, PATIENT.silver_table)
    reports = []
    with pytest.raises(InjectedFailure):
        refresh_lakehouse(
            failing_lake,
            dirty_lake.read(LANDED_PAGES),
            RUN_TIME,
            deliver=reports.append,
        )
    executed_steps_df = reports[0].rows().filter("duration_seconds > 0").select("step")
    assert rows(executed_steps_df) == [("ingestion",), ("run",), ("silver",)]
    assert "pages are no JSON object" in caplog.text
    with caplog.at_level(logging.WARNING):
        assert validate_gold_tables(dirty_lake) == dict.fromkeys(GOLD_TABLES)
    assert f"{PATIENT_SUMMARY} is missing" in caplog.text


def test_gold_is_not_written_when_silver_table_is_missing(dirty_lake):
    lake = dirty_lake.copy(SILVER_TABLES[:-1])
    with pytest.raises(MissingTableError, match=SILVER_TABLES[-1]):
        refresh_gold(lake, RUN_DATE)
    assert not any(map(lake.exists, GOLD_TABLES))


def test_inventory_distinguishes_empty_and_missing_tables(lake):
    lake.create(PATIENT.bronze_table, DECLARED_COLUMNS[PATIENT.bronze_table])
    inventory = {
        name: tuple(status) for name, _, *status in rows(build_table_inventory(lake))
    }
    assert inventory[PATIENT.bronze_table] == (True, 0, "ok")
    assert (
        inventory[ENCOUNTER.bronze_table]
        == inventory[PATIENT.silver_table]
        == (False, None, "error")
    )
    assert (
        inventory[EXECUTION_LOG]
        == inventory[PATIENT_SUMMARY]
        == (False, None, "warning")
    )


def test_quality_checks_count_null_and_duplicate_keys(spark, lake):
    history = [
        ("a", True),
        ("a", True),
        ("b", True),
        ("b", False),
        ("b", None),
        (None, False),
    ]
    history_df = make_df(spark, history, "patient_id string, is_current boolean")
    assert rows(compute_silver_quality({PATIENT: history_df})) == [
        ("Patient", 6, 3, 2, 1, 1, 1)
    ]
    lake.replace(PATIENT.gold_table, history_df)
    assert (PATIENT.gold_table, 6, 1, 2) in rows(compute_gold_quality(lake))
