"""Typed analytics inputs derived from current silver rows, with each column parsed only once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.frames import with_columns_no_pushdown
from clinlake.functions.numbers import is_finite, number
from clinlake.functions.times import instant, written_date

PERIOD_COLUMNS = ("encounter_id", "patient_id", "encounter_start", "encounter_end")


def parse_encounter_times(encounters: DataFrame) -> DataFrame:
    """Parse encounter start and end as timestamps; unparseable values become null."""
    timestamp_columns = {
        name: instant(name) for name in ("encounter_start", "encounter_end")
    }
    return with_columns_no_pushdown(encounters, **timestamp_columns)


def get_encounter_periods(encounters: DataFrame) -> DataFrame:
    """Select `PERIOD_COLUMNS` for encounters with a patient ID and an end at or after the start."""
    return (
        parse_encounter_times(encounters.filter("patient_id IS NOT NULL"))
        .filter("encounter_end >= encounter_start")
        .select(*PERIOD_COLUMNS)
    )


def parse_observation_times(observations: DataFrame) -> DataFrame:
    """Add `observed_at`, keeping observations with a patient ID and a parseable timestamp."""
    with_patient = observations.filter("patient_id IS NOT NULL")
    parsed = with_columns_no_pushdown(
        with_patient, observed_at=instant("observation_effective")
    )
    return parsed.filter("observed_at IS NOT NULL")


def get_numeric_observations(observations: DataFrame) -> DataFrame:
    """Add a numeric `value` column, keeping observations with a code and a finite value."""
    with_code = observations.filter("observation_code IS NOT NULL")
    return with_columns_no_pushdown(
        with_code, value=number("observation_value")
    ).filter(is_finite("value"))


def parse_condition_dates(conditions: DataFrame) -> DataFrame:
    """Parse `onset_date` as a date, keeping conditions with a patient ID and a parseable onset."""
    with_patient = conditions.filter("patient_id IS NOT NULL")
    parsed = with_columns_no_pushdown(
        with_patient, onset_date=written_date("onset_date")
    )
    return parsed.filter("onset_date IS NOT NULL")


def get_birth_dates(patients: DataFrame) -> DataFrame:
    """Return the earliest parseable `birth_date` for each `patient_id` that has one."""
    birth_date = F.min(written_date("patient_birth_date")).alias("birth_date")
    return patients.groupBy("patient_id").agg(birth_date).dropna()
