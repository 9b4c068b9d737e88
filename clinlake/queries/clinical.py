"""Clinical analyses of the current records."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from clinlake.analytics import conditions, encounters, observations, patients, units
from clinlake.queries.settings import MID_YEAR, RUN_DATE, YEAR_END, YEAR_START
from clinlake.resources import CONDITION, ENCOUNTER, OBSERVATION, PATIENT
from clinlake.sources.lakehouse import Lakehouse

# Observation codes for vital signs.
VITALS = {"pulse": "OB-001", "breaths": "OB-002", "oxygen": "OB-004", "sugar": "OB-007"}

# Patients with this condition need a blood glucose check twice a year.
MONITORED_CONDITION = "CN-001"


def population_rollup(
    spark: SparkSession, root: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Count patients by country, state, gender and age band, with subtotals and a grand total.

    `level` is the number of grouping columns in use, which distinguishes subtotals from missing
    values. Unparseable and future birth dates fall in the `unknown` band.
    """
    return patients.rollup_population(Lakehouse(spark, root).current(PATIENT), as_of)


def patient_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Number each patient's encounters, observations and conditions in chronological order.

    Each event includes the previous event's timestamp. Conditions use midnight UTC on their onset
    date; events without a patient or a parseable timestamp are excluded.
    """
    return patients.build_timelines(Lakehouse(spark, root).current_facts())


def encounter_duration_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Report the mean, median and 90th percentile of encounter duration per class and month.

    Only finished encounters with a non-negative duration are included. The percentiles are exact.
    """
    return encounters.compute_duration_statistics(
        Lakehouse(spark, root).current(ENCOUNTER)
    )


def inpatient_readmissions(
    spark: SparkSession, root: str, *, days: int = 30
) -> DataFrame:
    """Flag inpatient stays followed by a readmission within `days` days.

    Returns one row per finished stay. The next stay must start after this one ends, so transfers
    don't count as readmissions.
    """
    return encounters.flag_readmissions(
        Lakehouse(spark, root).current(ENCOUNTER), timedelta(days)
    )


def care_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Merge each patient's overlapping encounters into episodes of care.

    Overlapping or adjacent encounters are merged transitively, so a stay and its transfers count
    as one episode.
    """
    return encounters.merge_into_episodes(Lakehouse(spark, root).current(ENCOUNTER))


def daily_census(
    spark: SparkSession,
    root: str,
    *,
    first_day: date = YEAR_START,
    last_day: date = YEAR_END,
) -> DataFrame:
    """Count the active encounters and their patients at each midnight UTC, per class.

    An in-progress encounter without an end time stays active; a finished one without an end time
    is excluded. Days with no active encounters have no row.
    """
    lake = Lakehouse(spark, root)
    return encounters.compute_midnight_census(
        lake.current(ENCOUNTER), first_day, last_day
    )


def observations_per_encounter(spark: SparkSession, root: str) -> DataFrame:
    """Count the patient's observations during each encounter.

    Observations are matched by patient and inclusive time range, not by their encounter reference.
    An observation counts toward every encounter whose period contains it.
    """
    lake = Lakehouse(spark, root)
    return encounters.count_observations_per_encounter(
        lake.current(ENCOUNTER), lake.current(OBSERVATION)
    )


def latest_vitals_by_patient(spark: SparkSession, root: str) -> DataFrame:
    """Pivot the latest pulse, respiratory rate, oxygen and glucose readings to one row per patient.

    Only readings with a finite value and a parseable timestamp count. Status and unit are ignored.
    """
    return observations.pivot_latest_readings(
        Lakehouse(spark, root).current(OBSERVATION), VITALS
    )


def observation_rolling_mean(
    spark: SparkSession, root: str, *, days: int = 7
) -> DataFrame:
    """Return each reading with its rolling mean over `days` days, per patient, code and unit.

    The window ends at the reading's timestamp, and includes the reading and all others with the
    same timestamp.
    """
    lake = Lakehouse(spark, root)
    return observations.compute_rolling_means(
        lake.current(OBSERVATION), timedelta(days)
    )


def observation_outliers(
    spark: SparkSession, root: str, *, z_limit: float = 3.0
) -> DataFrame:
    """Flag outlier readings by z-score, using `z_limit` as the threshold.

    These are mostly decimal point or unit errors. The mean and standard deviation are computed per
    code and unit, over all values.
    """
    return observations.find_outliers(
        Lakehouse(spark, root).current(OBSERVATION), z_limit
    )


def observations_in_standard_units(spark: SparkSession, root: str) -> DataFrame:
    """Convert readings to metric units, imputing a missing unit where the code has only one.

    Returns one row per numeric reading, with both the recorded and standardized value and unit.
    """
    return units.standardize_units(Lakehouse(spark, root).current(OBSERVATION))


def condition_prevalence(spark: SparkSession, root: str) -> DataFrame:
    """Report the prevalence of each active condition by gender.

    A patient counts once per code. The denominator is all current patients of that gender,
    including deceased patients.
    """
    lake = Lakehouse(spark, root)
    return conditions.compute_prevalence_by_gender(
        lake.current(PATIENT), lake.current(CONDITION)
    )


def comorbidity_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Find co-occurring conditions and compute their lift.

    Returns one row per pair of codes with at least one patient in common. A `lift` above 1 means
    that they share more patients than expected for independent codes.
    """
    return conditions.compute_comorbidities(Lakehouse(spark, root).current(CONDITION))


def care_gap_cohort(
    spark: SparkSession,
    root: str,
    *,
    condition_code: str = MONITORED_CONDITION,
    check_code: str = VITALS["sugar"],
    due_since: date = MID_YEAR,
    as_of: date = RUN_DATE,
) -> DataFrame:
    """List living patients with an active condition whose follow-up measurement is overdue.

    This recall list includes patients who were never measured. Measurements dated on or after
    `as_of` are ignored.
    """
    lake = Lakehouse(spark, root)
    return conditions.find_overdue_checks(
        lake.current(PATIENT),
        lake.current(CONDITION),
        lake.current(OBSERVATION),
        condition_code,
        check_code,
        due_since,
        as_of,
    )


def last_reading_before_onset(
    spark: SparkSession, root: str, *, code: str = VITALS["pulse"]
) -> DataFrame:
    """Find the patient's last reading of `code` before the onset of each condition.

    This gives a baseline, with no limit on its age. Readings on the onset date are excluded, and
    conditions without an earlier reading are kept with nulls.
    """
    lake = Lakehouse(spark, root)
    return conditions.get_last_reading_before_onset(
        lake.current(CONDITION), lake.current(OBSERVATION), code
    )
