"""Referential integrity checks for the unenforced patient and encounter foreign keys in facts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinlake.frames import PerResource, union_resources, union_all
from clinlake.functions.text import extract_reference_id
from clinlake.operators.ranking import latest_per_key
from clinlake.operators.skew import lookup_join
from clinlake.plans.records import get_latest_payloads, get_latest_records
from clinlake.resources import (
    CONDITION,
    ENCOUNTER,
    ENCOUNTER_PATH,
    OBSERVATION,
    PATIENT,
    SUBJECT_PATH,
)
from clinlake.sources.scratch import materialize, materialize_with_metrics


def count_reference_outcomes(
    patient_history: DataFrame, facts: PerResource
) -> DataFrame:
    """Count each fact table's rows that reference a current, non-current, unknown or no patient."""
    resource_names = [resource.name for resource in facts]
    fact_patient_ids = union_resources(
        {r: df.select("patient_id") for r, df in facts.items()}
    )
    patient_versions = patient_history.selectExpr(
        "patient_id", "is_current IS TRUE AS is_current"
    )
    outcome_expr = """CASE WHEN patient_id IS NULL THEN 'no_reference'
                      WHEN max(is_current) THEN 'matched'
                      WHEN NOT max(is_current) THEN 'not_current' ELSE 'unknown' END"""
    window = Window.partitionBy(
        "resource_name"
    )  # Partitions are small: one row per outcome.
    return (
        union_all([fact_patient_ids, patient_versions])
        .groupBy("patient_id")
        .agg(
            F.expr(f"{outcome_expr} AS outcome"),
            *(
                F.expr(f"count_if(resource_name = '{name}') AS {name}")
                for name in resource_names
            ),
        )
        .unpivot(["patient_id", "outcome"], resource_names, "resource_name", "mentions")
        .filter("mentions > 0")
        .groupBy("resource_name", "outcome")
        .agg(
            F.sum("mentions").alias("row_count"),
            F.count("patient_id").alias("distinct_patient_ids"),
        )
        .withColumn("share", F.col("row_count") / F.sum("row_count").over(window))
    )


def repair_references(patients: DataFrame, facts: PerResource) -> DataFrame:
    """Extract ids from references not in plain `Patient/<id>` form and flag those that resolve."""
    reference = F.col("patient_reference")
    nonstandard_refs = (
        union_all(df.select(reference) for df in facts.values())
        .filter(~reference.rlike(r"^Patient/[^/]*\z"))
        .groupBy(reference)
        .agg(
            extract_reference_id("patient_reference", PATIENT.name).alias(
                "repaired_patient_id"
            ),
            F.count("*").alias("fact_rows"),
        )
    )
    known_ids = patients.selectExpr(
        "patient_id AS repaired_patient_id", "true AS resolves"
    ).dropna()
    resolved_refs = lookup_join(
        nonstandard_refs,
        materialize_with_metrics(known_ids.distinct(), "patient_ids"),
        ["repaired_patient_id"],
    )
    return resolved_refs.fillna(False, "resolves")


def find_encounter_conflicts(bronze: PerResource, encounters: DataFrame) -> DataFrame:
    """Find the latest observations and conditions with an unknown encounter or a patient mismatch.

    If a fact's patient is missing or a placeholder, `encounter_patient_id` gives the likely patient.
    Each encounter's latest row is used, whether from bronze or the current silver `encounters`.
    Absolute and versioned references are resolved; references to anything other than a patient or
    encounter yield a null id.
    """
    columns = [ENCOUNTER.key, "extraction_timestamp", "patient_id"]
    encounter_dfs = (get_latest_records(bronze[ENCOUNTER], ENCOUNTER), encounters)
    patient_id = extract_reference_id("patient_reference", PATIENT.name)
    all_encounters = union_all(
        df.withColumn("patient_id", patient_id).select(*columns) for df in encounter_dfs
    )
    encounter_patients = latest_per_key(
        all_encounters.dropna(subset=ENCOUNTER.key), columns[:1], columns[1:]
    ).selectExpr(
        ENCOUNTER.key, "patient_id AS encounter_patient_id", "true AS is_known"
    )
    paths = {"subject": SUBJECT_PATH, "link": ENCOUNTER_PATH}
    latest = {
        r: get_latest_payloads(bronze[r], "fact_id", paths)
        for r in (OBSERVATION, CONDITION)
    }
    facts = union_resources(latest).filter("link IS NOT NULL")
    facts = facts.select(
        "resource_name",
        "fact_id",
        extract_reference_id("subject", PATIENT.name).alias("patient_id"),
        extract_reference_id("link", ENCOUNTER.name).alias(ENCOUNTER.key),
    )
    problem_expr = """CASE WHEN is_known IS NULL THEN 'unknown_encounter'
                      WHEN patient_id IS NULL AND encounter_patient_id IS NOT NULL THEN 'no_patient'
                      WHEN patient_id != encounter_patient_id THEN 'other_patient' END"""
    return (
        lookup_join(
            materialize(facts, "linked_facts"),
            materialize_with_metrics(encounter_patients, "owners"),
            [ENCOUNTER.key],
        )
        .selectExpr(
            *facts.columns, "encounter_patient_id", f"{problem_expr} AS problem"
        )
        .filter("problem IS NOT NULL")
    )
