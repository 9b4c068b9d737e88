"""Encounter analytics: length of stay, readmissions, episodes of care and midnight census."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.analytics.inputs import (
    PERIOD_COLUMNS,
    get_encounter_periods,
    parse_encounter_times,
    parse_observation_times,
)
from clinlake.frames import union_all
from clinlake.functions.times import minutes_between, seconds_between, utc_date
from clinlake.operators.ordered import OrderedGroups
from clinlake.operators.percentiles import describe_groups
from clinlake.operators.skew import (
    find_hot_groups,
    find_hot_groups_in_sample,
    sample_rows,
)
from clinlake.operators.temporal import as_of_join, count_events_within, merge_intervals

READMISSION_WINDOW = timedelta(days=30)


def compute_duration_statistics(encounters: DataFrame) -> DataFrame:
    """Compute mean, exact median and p90 duration of finished encounters per class and month."""

    def compute_durations(df: DataFrame) -> DataFrame:
        return parse_encounter_times(df).select(
            "encounter_class",
            F.trunc(utc_date("encounter_start"), "month").alias("start_month"),
            minutes_between("encounter_start", "encounter_end").alias("minutes"),
        )

    group_keys = ["encounter_class", "start_month"]
    finished = encounters.filter("encounter_status = 'finished'")
    return describe_groups(
        compute_durations(finished).filter("minutes >= 0"),
        group_keys,
        "minutes",
        {"median_minutes": 0.5, "p90_minutes": 0.9},
        sums={"encounters": F.lit(1), "total_minutes": F.col("minutes")},
        hot=find_hot_groups_in_sample(
            compute_durations(sample_rows(finished)), group_keys
        ),
    ).selectExpr(
        *group_keys,
        "encounters",
        "total_minutes / encounters AS mean_minutes",
        "median_minutes",
        "p90_minutes",
        "greatest AS max_minutes",
    )


def filter_inpatient_stays(encounters: DataFrame) -> DataFrame:
    return encounters.filter(
        "encounter_class = 'IMP' AND encounter_status = 'finished'"
    )


def flag_readmissions(
    encounters: DataFrame, window: timedelta = READMISSION_WINDOW
) -> DataFrame:
    """Return finished inpatient stays with the patient's next admission, flagged if in `window`."""
    inpatient = filter_inpatient_stays(encounters)
    stays = get_encounter_periods(inpatient)
    hot_groups = find_hot_groups(inpatient, ["patient_id"])
    with_next_start = as_of_join(
        stays,
        stays,
        ["patient_id"],
        "encounter_end",
        ["encounter_start"],
        after=True,
        hot=hot_groups,
    ).selectExpr(*PERIOD_COLUMNS, "match.encounter_start AS next_start")
    within_window = (
        seconds_between("encounter_end", "next_start") <= window.total_seconds()
    )
    return with_next_start.withColumn(
        "readmitted", F.coalesce(within_window, F.lit(False))
    )


def merge_into_episodes(encounters: DataFrame) -> DataFrame:
    """Merge each patient's overlapping or contiguous encounters into episodes."""
    periods = OrderedGroups.of(
        get_encounter_periods(encounters),
        ["patient_id"],
        ["encounter_start", "encounter_end", "encounter_id"],
        hot=find_hot_groups(encounters, ["patient_id"]),
    )
    return merge_intervals(
        periods, [F.count_distinct("encounter_id").alias("encounters")]
    ).select(
        "patient_id",
        F.col("encounter_start").alias("episode_start"),
        F.col("encounter_end").alias("episode_end"),
        "encounters",
        (seconds_between("encounter_start", "encounter_end") / 3600).alias(
            "episode_hours"
        ),
    )


def count_observations_per_encounter(
    encounters: DataFrame, observations: DataFrame
) -> DataFrame:
    """Count the patient's observations during each encounter, with first and last timestamps."""
    patient_ids = union_all(
        df.select("patient_id") for df in (encounters, observations)
    )
    return count_events_within(
        get_encounter_periods(encounters),
        parse_observation_times(observations),
        ["patient_id"],
        "encounter_start",
        "encounter_end",
        "observed_at",
        hot=find_hot_groups(patient_ids, ["patient_id"]),
    ).selectExpr(
        *PERIOD_COLUMNS,
        "events AS observations",
        "first_event AS first_observed",
        "last_event AS last_observed",
    )


def compute_midnight_census(
    encounters: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count the distinct encounters and patients in care at 00:00 UTC, per day and class.

    To avoid exploding stays into one row per day, each ID's stays are trimmed to remove overlaps.
    Each stay then contributes +1 to a running total on its first day and -1 after its last.
    """
    stays = _get_census_date_ranges(encounters, first_day, last_day)
    unpivot_ids_expr = (
        "stack(2, 1, 0, encounter_id, 0, 1, patient_id) AS (encounters, patients, id)"
    )
    partition_keys = ["encounter_class", "encounters", "patients", "id"]
    # Rows are deduplicated by date range, which bounds the window even for a placeholder patient.
    preceding_window = (
        Window.partitionBy(*partition_keys)
        .orderBy("arrival", "departure")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_deltas = (
        stays.selectExpr("encounter_class", "arrival", "departure", unpivot_ids_expr)
        .filter("id IS NOT NULL")
        .distinct()
        .withColumn(
            "uncounted",
            F.greatest("arrival", F.max("departure").over(preceding_window)),
        )
        .filter("uncounted < departure")
        .selectExpr(
            *partition_keys, "stack(2, uncounted, 1, departure, -1) AS (day, sign)"
        )
        .groupBy("encounter_class", "day")
        .agg(
            *(
                F.expr(f"sum(sign * {name}) AS {name}")
                for name in ("encounters", "patients")
            )
        )
    )
    day_window = Window.partitionBy("encounter_class").orderBy("day")
    return (
        daily_deltas.select(
            "encounter_class",
            "day",
            F.lead("day").over(day_window).alias("next_move"),
            F.sum("encounters").over(day_window).alias("encounters"),
            F.sum("patients").over(day_window).alias("patients"),
        )
        .filter("encounters > 0")
        .selectExpr(
            "explode(sequence(day, next_move - 1)) AS census_date",
            "encounter_class",
            "encounters",
            "patients",
        )
    )


def _get_census_date_ranges(
    encounters: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Add the half-open date range [`arrival`, `departure`) of the midnights each stay covers."""

    def ceil_to_date(timestamp_column: str) -> Column:
        return F.date_add(
            utc_date(F.timestamp_micros(F.unix_micros(timestamp_column) - 1)), 1
        )

    arrival = F.greatest(ceil_to_date("encounter_start"), F.lit(first_day))
    departure = F.least(ceil_to_date("encounter_end"), F.lit(last_day + timedelta(1)))
    return (
        parse_encounter_times(
            encounters.filter("encounter_status IN ('finished', 'in-progress')")
        )
        .filter("encounter_start IS NOT NULL")
        .filter("encounter_end IS NOT NULL OR encounter_status = 'in-progress'")
        .withColumns({"arrival": arrival, "departure": departure})
        .filter("arrival < departure")
    )
