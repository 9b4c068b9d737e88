"""The gold layer: typed tables and per-patient summaries, built from the current silver rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.concurrency import map_concurrently
from clinlake.frames import PerResource, union_all
from clinlake.functions.numbers import number
from clinlake.functions.times import (
    age_in_years,
    instant,
    minutes_between,
    utc_date,
    written_date,
)
from clinlake.resources import (
    CONDITION,
    ENCOUNTER,
    FACTS,
    OBSERVATION,
    PATIENT,
    RESOURCES,
    Resource,
)
from clinlake.schemas import (
    CLINICAL_SUMMARY,
    PATIENT_SUMMARY,
    SILVER_TABLES,
    VALIDITY_COLUMNS,
)
from clinlake.sources.lakehouse import Lakehouse, ProgressMarker

VIEWS = {
    "vw_patient_analytics": PATIENT_SUMMARY,
    "vw_encounter_analytics": ENCOUNTER.gold_table,
    "vw_observation_analytics": OBSERVATION.gold_table,
    "vw_condition_analytics": CONDITION.gold_table,
}

TOTAL_COLUMN_NAMES = {
    ENCOUNTER: "total_encounters",
    OBSERVATION: "total_observations",
    CONDITION: "total_conditions",
}


def build_patient_dimension(patients: DataFrame, as_of: date) -> DataFrame:
    """Build the patient dimension with a parsed birth date and the age on `as_of`."""
    return patients.withColumn("birth_date", written_date("patient_birth_date")).select(
        "patient_id",
        "patient_full_name",
        "patient_gender",
        "birth_date",
        "patient_active",
        "patient_deceased",
        "patient_city",
        "patient_state",
        "patient_country",
        *VALIDITY_COLUMNS,
        "created_timestamp",
        "updated_timestamp",
        age_in_years("birth_date", F.lit(as_of)).alias("patient_age"),
    )


def encounter_facts(encounters: DataFrame) -> DataFrame:
    """Build encounter facts with parsed timestamps, the UTC start date and the duration."""
    return encounters.select(
        "encounter_id",
        "patient_id",
        "encounter_status",
        "encounter_class",
        instant("encounter_start").alias("encounter_start"),
        instant("encounter_end").alias("encounter_end"),
        *VALIDITY_COLUMNS,
    ).select(
        "*",
        utc_date("encounter_start").alias("encounter_date"),
        minutes_between("encounter_start", "encounter_end").alias(
            "encounter_duration_minutes"
        ),
    )


def observation_facts(observations: DataFrame) -> DataFrame:
    """Build observation facts with a parsed timestamp, its UTC date and the numeric value, if any."""
    parsed = observations.withColumn(
        "observation_effective", instant("observation_effective")
    )
    return parsed.select(
        "observation_id",
        "patient_id",
        "observation_status",
        "observation_code",
        "observation_display",
        "observation_value",
        "observation_unit",
        "observation_effective",
        *VALIDITY_COLUMNS,
        utc_date("observation_effective").alias("observation_date"),
        number("observation_value").alias("observation_value_numeric"),
    )


def condition_facts(conditions: DataFrame) -> DataFrame:
    """Build condition facts with a parsed onset date."""
    return conditions.select(
        "condition_id",
        "patient_id",
        "condition_clinical_status",
        "condition_verification_status",
        "condition_code",
        "condition_display",
        written_date("onset_date").alias("onset_date"),
        *VALIDITY_COLUMNS,
    )


def build_gold_rows(
    resource: Resource, current_rows: DataFrame, as_of: date
) -> DataFrame:
    """Build the gold rows for a resource. Unparseable values become null; no rows are dropped."""
    if not resource.is_fact:
        return build_patient_dimension(current_rows, as_of)
    builders = {
        ENCOUNTER: encounter_facts,
        OBSERVATION: observation_facts,
        CONDITION: condition_facts,
    }
    return builders[resource](current_rows)


def with_fact_totals(
    patients: DataFrame, facts: PerResource, extra_aggregates: Sequence[str] = ()
) -> DataFrame:
    """Add per-patient fact counts (`TOTAL_COLUMN_NAMES`) and any `extra_aggregates` over the facts.

    All facts share one aggregation, so partial aggregation reduces a skewed placeholder patient to
    one row per task before the shuffle, and patients are joined once instead of three times.
    """
    tagged_facts = union_all(
        df.withColumn(TOTAL_COLUMN_NAMES[r], F.lit(1)) for r, df in facts.items()
    )
    totals = tagged_facts.groupBy("patient_id").agg(
        *(F.count(TOTAL_COLUMN_NAMES[r]).alias(TOTAL_COLUMN_NAMES[r]) for r in facts),
        *map(F.expr, extra_aggregates),
    )
    return patients.join(totals, "patient_id", "left").fillna(
        0, [TOTAL_COLUMN_NAMES[r] for r in facts]
    )


def build_patient_summary(gold: PerResource) -> DataFrame:
    """Return demographics, fact totals, and first and last encounter dates for each patient row."""
    patients = gold[PATIENT].select(
        "patient_id",
        "patient_full_name",
        "patient_gender",
        "birth_date",
        "patient_age",
        "patient_city",
        "patient_state",
        "patient_country",
    )
    date_aggregates = [
        "min(encounter_date) AS first_encounter_date",
        "max(encounter_date) AS last_encounter_date",
    ]
    return with_fact_totals(
        patients, {resource: gold[resource] for resource in FACTS}, date_aggregates
    )


def build_clinical_summary(summary: DataFrame) -> DataFrame:
    """Reduce the patient summary to id, gender, age, state and fact counts."""
    return summary.selectExpr(
        "patient_id",
        "patient_gender",
        "patient_age",
        "patient_state",
        "total_encounters AS encounter_count",
        "total_observations AS observation_count",
        "total_conditions AS condition_count",
    )


def build_summary_from_silver(lake: Lakehouse, as_of: date) -> DataFrame:
    """Build the patient summary directly from silver, without reading the gold tables."""
    return build_patient_summary(
        {r: build_gold_rows(r, lake.current(r), as_of) for r in RESOURCES}
    )


def write_gold_table(
    lake: Lakehouse, table: str, df: DataFrame, marker: ProgressMarker | None = None
) -> DataFrame:
    """Overwrite a gold table's data and schema, publish its view, and return the stored rows."""
    lake.replace(table, df, marker)
    publish_view(lake, table)
    return lake.read(table)


def publish_view(lake: Lakehouse, table: str) -> None:
    """Create a gold table's analytics view, if any, with schema evolution to track rebuilds."""
    for view in (view for view, source_table in VIEWS.items() if source_table == table):
        create_clause = (
            f"CREATE OR REPLACE VIEW {lake.name(view)} WITH SCHEMA EVOLUTION"
        )
        lake.spark.sql(f"{create_clause} AS SELECT * FROM {lake.name(table)}")


def refresh_gold(lake: Lakehouse, as_of: date, full_refresh: bool = False) -> None:
    """Rebuild the six gold tables and four views. Nothing is written if a silver table is missing.

    Unless `full_refresh` is set, tables already built for `as_of` from the same silver data are
    skipped, so a restarted run only builds the remaining tables.
    """
    lake.require(*SILVER_TABLES)
    silver_fingerprint = " ".join(map(lake.fingerprint, SILVER_TABLES))
    marker = (
        None
        if full_refresh
        else ProgressMarker("silver", f"{silver_fingerprint} as of {as_of}")
    )

    def refresh_table(resource: Resource) -> DataFrame:
        gold_rows = build_gold_rows(resource, lake.current(resource), as_of)
        return write_gold_table(lake, resource.gold_table, gold_rows, marker)

    gold = dict(zip(RESOURCES, map_concurrently(lake.spark, refresh_table, RESOURCES)))
    summary = write_gold_table(
        lake, PATIENT_SUMMARY, build_patient_summary(gold), marker
    )
    write_gold_table(lake, CLINICAL_SUMMARY, build_clinical_summary(summary), marker)
