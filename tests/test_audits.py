"""Test audits and reports on small synthetic inputs with hand-computed expected results."""

from datetime import date
from hashlib import sha256

import pytest

from clinlake.analytics.units import standardize_units
from clinlake.quality.bronze import find_version_gaps
from clinlake.quality.paging import find_total_mismatches
from clinlake.quality.plausibility import find_implausible_events
from clinlake.quality.references import (
    find_encounter_conflicts,
    count_reference_outcomes,
)
from clinlake.quality.runs import (
    find_coverage_gaps,
    get_endpoint_states,
    summarize_latest_run,
)
from clinlake.quality.silver import (
    find_invalid_histories,
    count_conversion_losses,
    find_hash_mismatches,
)
from clinlake.resources import CONDITION, ENCOUNTER, OBSERVATION, PATIENT, Resource
from clinlake.schemas import BRONZE_COLUMNS, LOG_COLUMNS, PAGE_COLUMNS, silver_columns
from tests.compare import assert_same_rows
from tests.made_up import bronze_row, make_df, make_page, utc

EXTRACTED_AT = utc(2024, 12, 1)


@pytest.fixture
def silver(spark):
    """Return a silver DataFrame factory that takes a subset of columns. Rows default to current."""

    def make_silver_df(resource: Resource, columns: str, *rows: tuple):
        defaults = {"extraction_timestamp": EXTRACTED_AT, "is_current": True}
        records = (defaults | dict(zip(columns.split(), row)) for row in rows)
        return make_df(spark, records, silver_columns(resource))

    return make_silver_df


def test_encounter_conflict_check_resolves_absolute_and_versioned_references(
    spark, silver
):
    def make_observation(key: str, subject: str, encounter: str) -> dict:
        payload = {
            "id": key,
            "subject": {"reference": subject},
            "encounter": {"reference": encounter},
        }
        return bronze_row(payload, EXTRACTED_AT)

    observations = [
        make_observation(
            "same", "Patient/7/_history/3", "https://a.example/Encounter/e/_history/1"
        ),
        make_observation("other", "Patient/70", "Encounter/e"),
        make_observation("group", "Group/7", "Encounter/e"),
        make_observation("lost", "Patient/7", "Encounter/gone"),
    ]
    bronze_dfs = dict.fromkeys(
        (ENCOUNTER, CONDITION), make_df(spark, [], BRONZE_COLUMNS)
    )
    bronze_dfs[OBSERVATION] = make_df(spark, observations, BRONZE_COLUMNS)
    encounters_df = silver(
        ENCOUNTER, "encounter_id patient_reference", ("e", "//b.example/Patient/7")
    )
    assert_same_rows(
        find_encounter_conflicts(bronze_dfs, encounters_df).drop("resource_name"),
        [
            ("other", "70", "e", "7", "other_patient"),
            ("group", None, "e", "7", "no_patient"),
            ("lost", "7", "gone", None, "unknown_encounter"),
        ],
    )


def test_flags_only_implausible_timestamps_with_correct_reason(silver):
    patients_df = silver(
        PATIENT, "patient_id patient_birth_date", ("p", "2000-01-01"), ("q", "2099")
    )
    encounters_df = silver(
        ENCOUNTER,
        "encounter_id patient_id encounter_start encounter_end encounter_status",
        ("ends that day", "p", "2024-01-11T08:15:00-05:00", "2024-01-11"),
        ("starts that day", "p", "2024-01-11", "2024-01-11T01:00:00+09:00"),
        ("ends that month", "p", "2024-01-11", "2024-01"),
        ("planned", "p", "2025-06-01", None, "planned"),
        ("a day early", "p", "2024-01-11T00:15:00Z", "2024-01-10"),
        ("an hour early", "p", "2024-01-11T08:00:00Z", "2024-01-11T08:00:00+01:00"),
        ("unborn", "p", "1999-12-31", None),
        ("birth is wrong", "q", "2024-01-11", None),
        ("ahead", "p", "2024-12-03", None),
    )
    assert_same_rows(
        find_implausible_events(patients_df, {ENCOUNTER: encounters_df}).select(
            "fact_id", "problem"
        ),
        [
            ("a day early", "ends_before_start"),
            ("an hour early", "ends_before_start"),
            ("unborn", "before_birth"),
            ("birth is wrong", "future_birth"),
            ("ahead", "after_extraction"),
        ],
    )


def test_standardizes_recorded_and_imputed_units(silver):
    observations_df = silver(
        OBSERVATION,
        "observation_code observation_value observation_unit",
        *[("weight", "100", "lb"), ("weight", "150", None)],
        *[("warmth", "212", "degF"), ("warmth", "37", "Cel"), ("warmth", "38", "")],
    )
    assert_same_rows(
        standardize_units(observations_df).select(
            "standard_value", "standard_unit", "basis"
        ),
        [
            (45.359237, "kg", "converted"),
            (68.0388555, "kg", "assumed"),
            (100.0, "Cel", "converted"),
            (37.0, "Cel", "recorded"),
            (38.0, None, "unknown"),
        ],
    )


def test_classifies_facts_by_patient_reference_outcome(silver):
    history_df = silver(
        PATIENT, "patient_id is_current", ("p", True), ("p", False), ("old", False)
    )
    facts_df = silver(
        CONDITION, "patient_id", ("p",), ("p",), ("old",), ("who",), (None,)
    )
    outcomes_df = count_reference_outcomes(history_df, {CONDITION: facts_df}).select(
        "outcome", "share"
    )
    expected = {"matched": 0.4, "not_current": 0.2, "unknown": 0.2, "no_reference": 0.2}
    assert_same_rows(outcomes_df, expected.items())


def test_counts_version_gaps(spark):
    versions = [("a", "2"), ("a", "2"), ("a", "5"), ("a", "x"), ("b", "9"), ("b", "10")]
    bronze = [
        bronze_row({"id": key, "meta": {"versionId": n}}, EXTRACTED_AT)
        for key, n in versions
    ]
    gaps_df = find_version_gaps({PATIENT: make_df(spark, bronze, BRONZE_COLUMNS)})
    assert_same_rows(gaps_df, [("Patient", "a", 2, 5, 2, 2)])


def test_execution_log_reports_reflect_outage(spark):
    def make_log_row(day: int, status: str) -> dict:
        times = dict.fromkeys(
            ("start_time", "end_time", "execution_timestamp"), utc(2024, 12, day)
        )
        counts = dict.fromkeys(
            ("pages_read", "records_written"), int(status == "SUCCESS")
        )
        metadata = {
            "api_url_or_params": "e",
            "resource_name": "Patient",
            "status": status,
        }
        return times | counts | metadata | {"ingestion_date": f"2024-12-{day:02}"}

    runs = [
        (1, "SUCCESS"),
        (2, "FAILED"),
        (7, "SUCCESS"),
        (8, "FAILED"),
        *[(9, "FAILED")] * 2,
    ]
    log_df = make_df(spark, [make_log_row(*run) for run in runs], LOG_COLUMNS)
    last_run_at = utc(2024, 12, 9)
    assert_same_rows(
        get_endpoint_states(log_df),
        [("e", 5, 3, last_run_at, "FAILED", utc(2024, 12, 7), 2, 2)],
    )
    assert_same_rows(
        summarize_latest_run(log_df),
        [("2024-12-09", "Patient", "FAILED", 1, 0, 0, last_run_at, last_run_at)],
    )
    expected_gaps = [
        ("e", date(2024, 12, a), date(2024, 12, b), b - a + 1)
        for a, b in [(1, 3), (7, 8)]
    ]
    assert_same_rows(find_coverage_gaps(log_df), expected_gaps)


def test_hash_audit_flags_only_modified_rows(silver):
    stored_hash = sha256(b"finished||AMB||||||p").hexdigest()
    history_df = silver(
        ENCOUNTER,
        "encounter_id encounter_status encounter_class patient_id record_hash",
        ("sound", "finished", "AMB", "p", stored_hash),
        ("edited", "finished", "IMP", "p", stored_hash),
    )
    assert_same_rows(
        find_hash_mismatches({ENCOUNTER: history_df}).select("business_key"),
        [("edited",)],
    )


def test_detects_scd2_gaps_overlaps_and_invalid_current_row_counts(silver):
    periods_by_key = {
        "sound": [(1, 2, False), (2, 12, True)],
        "gap": [(1, 2, False), (3, 12, True)],
        "twice": [(1, 12, True), (1, 12, True)],
        "none": [(1, 2, None)],
    }
    versions = [
        (key, date(2024, start, 1), date(2024, end, 1), is_current)
        for key, periods in periods_by_key.items()
        for start, end, is_current in periods
    ]
    columns = "patient_id effective_start_date effective_end_date is_current"
    assert_same_rows(
        find_invalid_histories({PATIENT: silver(PATIENT, columns, *versions)}).drop(
            "resource_name"
        ),
        [("gap", 2, 1, 0, 1, 0), ("twice", 2, 2, 0, 0, 1), ("none", 1, 0, 1, 0, 0)],
    )


def test_counts_unparseable_and_imputed_dates_separately(silver):
    patients_df = silver(
        PATIENT, "patient_birth_date", *zip([None, "n/a", "1980", "1980-05-17"])
    )
    assert_same_rows(
        count_conversion_losses({PATIENT: patients_df}),
        [("patient_birth_date", 4, 1, 1, 1, 2)],
    )


def test_detects_fetch_with_fewer_entries_than_bundle_total(spark):
    body = '{"total": 4, "entry": [{}, {}]}'
    page_keys = [(PATIENT, 1), (PATIENT, 2), (CONDITION, 1)]
    pages = [
        make_page(resource, EXTRACTED_AT, page_number, body)
        for resource, page_number in page_keys
    ]
    mismatches_df = find_total_mismatches(make_df(spark, pages, PAGE_COLUMNS))
    assert_same_rows(mismatches_df, [("Condition", EXTRACTED_AT, 4, 2, -2)])
