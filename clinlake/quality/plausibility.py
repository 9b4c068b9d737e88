"""Detect event times that parse but are implausible and would reach gold unchanged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.analytics.inputs import get_birth_dates
from clinlake.frames import (
    PerResource,
    union_resources,
    union_all,
    with_columns_no_pushdown,
)
from clinlake.functions.times import (
    has_time,
    instant,
    is_partial_date,
    utc_date,
    written_date,
)
from clinlake.operators.skew import lookup_join
from clinlake.resources import CONDITION, ENCOUNTER, OBSERVATION, Resource
from clinlake.sources.scratch import materialize_with_metrics

EVENT_TIME_COLUMNS = {
    ENCOUNTER: "encounter_start",
    OBSERVATION: "observation_effective",
    CONDITION: "onset_date",
}


def find_implausible_events(patients: DataFrame, facts: PerResource) -> DataFrame:
    """Find events that end before they start, predate the patient's birth or postdate extraction.

    Partial dates are ignored, and date-only end values are compared at day granularity. Planned
    encounters may be in the future, and all events get one day of tolerance because their dates
    are local. If an event predates a birth date that is itself after the event's extraction, the
    birth date is flagged instead.
    """
    birth_dates = materialize_with_metrics(get_birth_dates(patients), "births")
    events = union_resources({r: _select_events(r, df) for r, df in facts.items()})
    fact_patient_ids = union_all(df.select("patient_id") for df in facts.values())
    problem_expr = """CASE WHEN is_reversed THEN 'ends_before_start'
                      WHEN birth_date > recorded_by AND event_date < birth_date THEN 'future_birth'
                      WHEN event_date < birth_date THEN 'before_birth'
                      WHEN is_planned THEN NULL
                      WHEN event_date > recorded_by THEN 'after_extraction' END"""
    return (
        lookup_join(events, birth_dates, ["patient_id"], like=fact_patient_ids)
        .withColumn("problem", F.expr(problem_expr))
        .filter("problem IS NOT NULL")
        .select(
            "resource_name",
            "fact_id",
            "patient_id",
            "event_time",
            "birth_date",
            "problem",
        )
    )


def _select_events(resource: Resource, df: DataFrame) -> DataFrame:
    time_column = EVENT_TIME_COLUMNS[resource]
    is_reversed = is_planned = F.lit(False)
    if resource is ENCOUNTER:
        end_column = "encounter_end"
        timestamps_reversed = F.when(
            has_time(time_column) & has_time(end_column),
            instant(end_column) < instant(time_column),
        )
        dates_reversed = _null_if_partial_date(
            end_column, written_date(end_column) < written_date(time_column)
        )
        is_reversed = timestamps_reversed.otherwise(dates_reversed)
        is_planned = F.col("encounter_status").eqNullSafe("planned")
    return with_columns_no_pushdown(
        df,
        event_date=_null_if_partial_date(time_column, written_date(time_column)),
        is_reversed=is_reversed,
    ).select(
        F.col(resource.key).alias("fact_id"),
        "patient_id",
        F.col(time_column).alias("event_time"),
        "event_date",
        "is_reversed",
        is_planned.alias("is_planned"),
        F.date_add(utc_date("extraction_timestamp"), 1).alias("recorded_by"),
    )


def _null_if_partial_date(date_column: str, value: Column) -> Column:
    return F.when(~is_partial_date(date_column), value)
