"""Boundary condition tests for clinical analytics."""

from datetime import date

from clinlake.analytics.encounters import (
    merge_into_episodes,
    compute_midnight_census,
    flag_readmissions,
)
from tests.compare import rows
from tests.made_up import make_df, utc


def make_inpatient_stays(
    spark, *periods: tuple[str, str | None], status: str = "finished"
):
    """Build a DataFrame of inpatient stays for one patient, with encounter IDs starting at 0."""
    records = [(str(i), *period) for i, period in enumerate(periods)]
    schema = "encounter_id string, encounter_start string, encounter_end string"
    return make_df(spark, records, schema).selectExpr(
        "*",
        "'p' AS patient_id",
        "'IMP' AS encounter_class",
        f"'{status}' AS encounter_status",
    )


def test_readmission_starts_after_discharge_and_within_30_days(spark):
    stays_df = make_inpatient_stays(
        spark,
        ("2024-01-01", "2024-01-02"),
        ("2024-02-01", "2024-03-01"),
        ("2024-03-31T00:00:00.001Z", "2024-04-02"),
        ("2024-04-02", "2024-04-03"),
    )
    flags = rows(flag_readmissions(stays_df).select("encounter_id", "readmitted"))
    assert flags == [("0", True), ("1", False), ("2", False), ("3", False)]


def test_merges_nested_and_adjacent_stays_into_one_episode(spark):
    stays_df = make_inpatient_stays(
        spark,
        ("2024-01-01", "2024-01-10"),
        ("2024-01-02", "2024-01-03"),
        ("2024-01-10", "2024-01-11"),
        ("2024-01-11T00:00:01Z", "2024-01-11T00:00:01Z"),
    )
    episodes = rows(
        merge_into_episodes(stays_df).select(
            "encounters", "episode_start", "episode_hours"
        )
    )
    assert episodes == [
        (1, utc(2024, 1, 11, 0, 0, 1), 0.0),
        (3, utc(2024, 1, 1), 240.0),
    ]


def test_midnight_census_is_start_inclusive_and_end_exclusive(spark):
    finished_df = make_inpatient_stays(
        spark, ("2024-01-02", "2024-01-04"), ("2020-01-01", None)
    )
    in_progress_df = make_inpatient_stays(
        spark, ("2024-01-04T00:00:01Z", None), status="in-progress"
    )
    census_df = compute_midnight_census(
        finished_df.union(in_progress_df), date(2024, 1, 1), date(2024, 1, 6)
    )
    assert [day.day for (day,) in rows(census_df.select("census_date"))] == [2, 3, 5, 6]
