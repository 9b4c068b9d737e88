"""Patient analytics: population rollups and event timelines."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.analytics.inputs import parse_condition_dates, parse_observation_times
from clinlake.frames import PerResource, union_all, with_columns_no_pushdown
from clinlake.functions.times import age_in_years, instant, utc_midnight, written_date
from clinlake.operators.ordered import OrderedGroups, lag_row, row_number
from clinlake.operators.skew import find_hot_groups
from clinlake.resources import CONDITION, ENCOUNTER, OBSERVATION


def age_band(age: Column) -> Column:
    """Map an age in years to its band, or to `unknown` if it is null or negative."""
    bands = F.when(age >= 65, "65+").when(age >= 45, "45-64").when(age >= 18, "18-44")
    return bands.when(age >= 0, "0-17").otherwise("unknown")


def rollup_population(patients: DataFrame, as_of: date) -> DataFrame:
    """Roll up patient counts by country, state, gender and age band.

    `level` is the number of grouping columns used. Patients are pre-aggregated at the finest
    grain, so the rollup expands one row per group rather than one per patient.
    """
    group_keys = ["patient_country", "patient_state", "patient_gender", "age_band"]
    age_years = age_in_years(written_date("patient_birth_date"), F.lit(as_of))
    pre_aggregated = (
        with_columns_no_pushdown(patients, years=age_years)
        .selectExpr("*", "IF(years >= 0, years, NULL) AS age")
        .withColumn("age_band", age_band(F.col("age")))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("patients"),
            F.expr("count_if(patient_deceased = 'true') AS deceased"),
            F.sum("age").alias("age_sum"),
            F.count("age").alias("ages"),
        )
    )
    # Spark's rollup omits the grand total for empty input; a zero-count row ensures there is one.
    zero_row = patients.sparkSession.sql("SELECT 0L AS patients, 0L AS deceased")
    return (
        union_all([pre_aggregated, zero_row])
        .rollup(*group_keys)
        .agg(
            F.expr(f"{len(group_keys)} - bit_count(grouping_id()) AS level"),
            F.sum("patients").alias("patients"),
            F.sum("deceased").alias("deceased"),
            F.expr("try_divide(sum(age_sum), sum(ages)) AS mean_age"),
        )
        .filter("patients > 0 OR level = 0")
        .select("level", *group_keys, "patients", "deceased", "mean_age")
    )


def build_timelines(facts: PerResource) -> DataFrame:
    """Number each patient's encounters, observations and conditions in chronological order."""
    encounters = with_columns_no_pushdown(
        facts[ENCOUNTER], started=instant("encounter_start")
    )
    event_sources = {
        ENCOUNTER: (encounters, F.col("started")),
        OBSERVATION: (
            parse_observation_times(facts[OBSERVATION]),
            F.col("observed_at"),
        ),
        CONDITION: (
            parse_condition_dates(facts[CONDITION]),
            utc_midnight("onset_date"),
        ),
    }
    events = union_all(
        df.select(
            "patient_id",
            F.lit(resource.name.lower()).alias("event_type"),
            F.col(resource.key).alias("event_id"),
            event_time.alias("event_time"),
        )
        for resource, (df, event_time) in event_sources.items()
    ).filter("patient_id IS NOT NULL AND event_time IS NOT NULL")
    patient_ids = union_all(df.select("patient_id") for df in facts.values())
    hot_groups = find_hot_groups(patient_ids, ["patient_id"])
    return (
        OrderedGroups.of(
            events,
            ["patient_id"],
            ["event_time", "event_type", "event_id"],
            hot=hot_groups,
        )
        .scan(event_number=row_number(), before=lag_row("event_time"))
        .rows.selectExpr(
            "patient_id",
            "event_number",
            "event_type",
            "event_id",
            "event_time",
            "before.event_time AS previous_time",
        )
    )
