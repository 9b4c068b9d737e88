"""Test named reports on small synthetic datasets against hand-calculated results."""

from datetime import date

import pytest

from clinlake.queries import clinical, runs
from clinlake.resources import CONDITION, ENCOUNTER, OBSERVATION, PATIENT, Resource
from clinlake.schemas import EXECUTION_LOG
from tests.compare import assert_same_rows
from tests.made_up import write_exports, utc

PULSE = clinical.VITALS["pulse"]
SUGAR = clinical.VITALS["sugar"]
MONITORED = clinical.MONITORED_CONDITION

OBSERVATION_COLUMNS = """observation_id patient_id observation_code observation_value observation_effective
             observation_unit"""
CONDITION_COLUMNS = (
    "condition_id patient_id condition_code condition_clinical_status onset_date"
)
ENCOUNTER_COLUMNS = "encounter_id patient_id encounter_start encounter_end encounter_status encounter_class"


def current(resource: Resource, columns: str, *rows: tuple) -> dict[str, list[dict]]:
    """Build current silver records, keyed by table name. Omitted columns default to null."""
    records = [dict(zip(columns.split(), row), is_current=True) for row in rows]
    return {resource.silver_table: records}


def make_fetch_log_row(
    start_minute: int,
    duration_seconds: int,
    status: str,
    record_count: int,
    error: str | None = None,
) -> dict:
    start, end = (
        utc(2024, 12, 1, *divmod(start_minute, 60), second)
        for second in (0, duration_seconds)
    )
    return {
        **dict.fromkeys(("records_read", "records_written"), record_count),
        **dict.fromkeys(("end_time", "execution_timestamp"), end),
        "start_time": start,
        "resource_name": PATIENT.name,
        "ingestion_date": "2024-12-01",
        "status": status,
        "pages_read": int(status == "SUCCESS"),
        "error_message": error,
    }


@pytest.fixture
def report(spark, any_size, tmp_path):
    return lambda query, tables: query(spark, str(write_exports(tmp_path, tables)))


def test_encounter_durations_use_utc_month_and_interpolated_percentiles(report):
    encounters = current(
        ENCOUNTER,
        ENCOUNTER_COLUMNS,
        (
            "1",
            "p",
            "2024-01-31T23:30:00-05:00",
            "2024-02-01T04:40:00Z",
            "finished",
            "AMB",
        ),
        ("2", "p", "2024-02-02T10:00:00Z", "2024-02-02T10:00:00Z", "finished", "AMB"),
        ("3", "p", "2024-02-03T10:00:00Z", "2024-02-03T11:50:00Z", "finished", "AMB"),
        ("backwards", "p", "2024-02-05", "2024-02-04", "finished", "AMB"),
        ("planned", "p", "2024-02-05", "2024-02-06", "planned", "AMB"),
        ("no class", "p", "2024-02", "2024-02-02", "finished"),
    )
    february = date(2024, 2, 1)
    assert_same_rows(
        report(clinical.encounter_duration_by_class, encounters),
        [
            ("AMB", february, 3, 40.0, 10.0, 90.0, 110.0),
            (None, february, 1, *[1440.0] * 4),
        ],
    )


def test_observation_counts_in_each_overlapping_encounter_with_inclusive_bounds(report):
    encounters = current(
        ENCOUNTER,
        ENCOUNTER_COLUMNS,
        ("stay", "p", "2024-01-01", "2024-01-05"),
        ("transfer", "p", "2024-01-05", "2024-01-06"),
        ("other", "q", "2024-01-01", "2024-01-05"),
    )
    timestamps = (
        "2024-01-01",
        "2024-01-05",
        "2024-01-05",
        "2024-01-06T00:00:01Z",
        "n/a",
    )
    observations = current(
        OBSERVATION,
        OBSERVATION_COLUMNS,
        *(("o", "p", PULSE, "1", ts) for ts in timestamps),
    )
    counts_df = report(clinical.observations_per_encounter, encounters | observations)
    assert_same_rows(
        counts_df.select("encounter_id", "observations", "first_observed"),
        [
            ("stay", 3, utc(2024, 1, 1)),
            ("transfer", 2, utc(2024, 1, 5)),
            ("other", 0, None),
        ],
    )


def test_latest_vitals_order_by_timestamp_then_lexicographic_id(report):
    observations = current(
        OBSERVATION,
        OBSERVATION_COLUMNS,
        ("10", "p", PULSE, "90", "2024-03-01T12:00:00Z"),
        ("9", "p", PULSE, " 70 ", "2024-03-01T07:00:00-05:00"),
        ("earlier", "p", PULSE, "50", "2024-03-01T13:00:00+02:00"),
        ("no number", "p", PULSE, "<5", "2024-04-01"),
        ("1", "p", SUGAR, "5.5", "2024-02"),
    )
    assert_same_rows(
        report(clinical.latest_vitals_by_patient, observations),
        [("p", 70.0, None, None, 5.5, utc(2024, 3, 1, 12))],
    )


def test_rolling_mean_uses_inclusive_seven_day_window_per_unit(report):
    observations = current(
        OBSERVATION,
        OBSERVATION_COLUMNS,
        ("first", "p", PULSE, "60", "2024-03-04"),
        ("week", "p", PULSE, "70", "2024-03-11"),
        ("tied", "p", PULSE, "80", "2024-03-11"),
        ("beyond", "p", PULSE, "90", "2024-03-11T00:00:01Z"),
        ("other unit", "p", PULSE, "2", "2024-03-11", "Hz"),
    )
    means_df = report(clinical.observation_rolling_mean, observations)
    assert_same_rows(
        means_df.select("observation_id", "window_readings", "window_mean"),
        [
            ("first", 1, 60.0),
            ("week", 3, 70.0),
            ("tied", 3, 70.0),
            ("beyond", 3, 80.0),
            ("other unit", 1, 2.0),
        ],
    )


def test_outlier_is_included_in_group_mean_and_stddev(report):
    inliers = [("usual", "p", PULSE, "70")] * 15 + [("level", "p", SUGAR, "5")] * 3
    observations = current(
        OBSERVATION, OBSERVATION_COLUMNS, *inliers, ("slip", "p", PULSE, "710")
    )
    assert_same_rows(
        report(clinical.observation_outliers, observations),
        [("slip", "p", PULSE, None, 710.0, 110.0, 160.0, 3.75)],
    )


def test_prevalence_counts_each_known_patient_once(report):
    patients = (("a", "female"), ("a", "female"), ("b", "female"), ("c", None))
    diagnoses = current(
        CONDITION,
        CONDITION_COLUMNS,
        *(
            (key, patient_id, "X", "active")
            for key, patient_id in zip("1234", ("a", "a", "c", "unknown"))
        ),
        ("5", "b", "X", "resolved"),
    )
    tables = current(PATIENT, "patient_id patient_gender", *patients) | diagnoses
    assert_same_rows(
        report(clinical.condition_prevalence, tables),
        [("X", "female", 1, 2, 0.5), ("X", None, 1, 1, 1.0)],
    )


def test_comorbidity_lift_uses_all_diagnosed_patients_as_baseline(report):
    codes_by_patient = {"a": "XYY", "b": "XY", "c": "XZ", "d": "Z", None: "YZ"}
    diagnoses = (
        ("c", patient_id, code)
        for patient_id, codes in codes_by_patient.items()
        for code in codes
    )
    assert_same_rows(
        report(
            clinical.comorbidity_pairs,
            current(CONDITION, CONDITION_COLUMNS, *diagnoses),
        ),
        [("X", "Y", 2, 3, 2, 4 / 3), ("X", "Z", 1, 3, 2, 2 / 3)],
    )


def test_care_gap_cohort_includes_only_living_overdue_patients(report):
    patients = [
        ("late",),
        ("in time",),
        ("booked", "false"),
        ("dead", "true"),
        ("dead", "false"),
    ]
    check_times = {
        "late": "2024-06-30T23:59:59Z",
        "in time": "2024-07-01",
        "booked": "2025-01-01",
    }
    tables = (
        current(PATIENT, "patient_id patient_deceased", *patients)
        | current(
            CONDITION,
            CONDITION_COLUMNS,
            *(("c", patient_id, MONITORED, "active") for patient_id, *_ in patients),
        )
        | current(
            OBSERVATION,
            OBSERVATION_COLUMNS,
            *(
                ("o", patient_id, SUGAR, None, check_times[patient_id])
                for patient_id in check_times
            ),
        )
    )
    assert_same_rows(
        report(clinical.care_gap_cohort, tables),
        [("late", utc(2024, 6, 30, 23, 59, 59), 185, 1), ("booked", None, None, 1)],
    )


def test_baseline_reading_precedes_local_onset_date(report):
    diagnoses = current(
        CONDITION,
        CONDITION_COLUMNS,
        ("later", "p", "X", "active", "2024-05-01T23:00:00-05:00"),
        ("first", "p", "X", "active", "2019"),
        ("undated", "p", "X", "active", "n/a"),
    )
    observations = current(
        OBSERVATION,
        OBSERVATION_COLUMNS,
        ("old", "p", PULSE, "60", "2019"),
        ("same day", "p", PULSE, "99", "2024-05-01"),
        ("other code", "p", SUGAR, "5", "2024-04-01"),
    )
    assert_same_rows(
        report(clinical.last_reading_before_onset, diagnoses | observations),
        [
            ("later", "p", date(2024, 5, 1), "old", utc(2019, 1, 1), 60.0),
            ("first", "p", date(2019, 1, 1), None, None, None),
        ],
    )


def test_log_history_ranks_across_hours_with_equal_rank_for_ties(report):
    tied_row = make_fetch_log_row(61, 2, "SUCCESS", 5)
    log_rows = [
        make_fetch_log_row(59, 1, "FAILED", 0, "refused\ntrace"),
        tied_row,
        tied_row,
        make_fetch_log_row(62, 3, "SUCCESS", 0),
    ]
    history_df = report(runs.execution_log_history, {EXECUTION_LOG: log_rows})
    assert_same_rows(
        history_df.select("recency_rank", "duration_seconds", "error_summary"),
        [(1, 3.0, None), (2, 2.0, None), (2, 2.0, None), (4, 1.0, "refused")],
    )


def test_daily_health_deduplicates_rows_and_excludes_failures_from_durations(report):
    duplicate_row = make_fetch_log_row(1, 2, "SUCCESS", 5)
    log_rows = [
        duplicate_row,
        duplicate_row,
        make_fetch_log_row(2, 5, "SUCCESS", 0),
        make_fetch_log_row(3, 59, "FAILED", 0),
    ]
    assert_same_rows(
        report(runs.ingestion_daily_health, {EXECUTION_LOG: log_rows}),
        [("2024-12-01", PATIENT.name, 3, 1, 1 / 3, 1, 2, 5, 3.5, 5.0)],
    )
