"""Condition analytics: prevalence, comorbidities, overdue checks and pre-onset readings."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.analytics.inputs import (
    parse_condition_dates,
    get_numeric_observations,
    parse_observation_times,
)
from clinlake.frames import union_all
from clinlake.functions.times import start_of_day, utc_date, utc_midnight
from clinlake.operators.skew import find_hot_groups, lookup_join, get_shuffle_partitions
from clinlake.operators.temporal import as_of_join
from clinlake.sources.scratch import materialize_with_metrics

# Maximum number of a patient's codes that one tile pairs with that patient's other codes.
CODES_PER_TILE = 64


def compute_prevalence_by_gender(
    patients: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Compute the fraction of patients with an active condition, per code and gender."""
    patient_genders = patients.select("patient_id", "patient_gender").distinct()
    population = patient_genders.groupBy("patient_gender").agg(
        F.count("*").alias("population")
    )
    case_counts = (
        conditions.filter(
            "condition_clinical_status = 'active' AND condition_code IS NOT NULL"
        )
        .select("patient_id", "condition_code")
        .distinct()
        .join(patient_genders, "patient_id")
        .groupBy("condition_code", "patient_gender")
        .agg(F.count("*").alias("patients"))
    )
    return lookup_join(
        case_counts,
        materialize_with_metrics(population, "population"),
        ["patient_gender"],
    ).selectExpr("*", "patients / population AS prevalence")


def compute_comorbidities(
    conditions: DataFrame, tile_size: int = CODES_PER_TILE
) -> DataFrame:
    """Count patients per pair of co-occurring codes and compute `lift` (observed over expected).

    To avoid a self-join, conditions are aggregated into one code set per patient, whose size is
    bounded by the code system, and patients with identical sets are counted together. Each set
    generates only pairs that appear in the result, and large sets are split into tiles.
    """
    code_sets = (
        conditions.select("patient_id", "condition_code")
        .dropna()
        .groupBy("patient_id")
        .agg(F.sort_array(F.collect_set("condition_code")).alias("codes"))
        .groupBy("codes")
        .agg(F.count("*").alias("patients"))
    )
    code_sets = materialize_with_metrics(
        code_sets, "code_sets", everyone=F.sum("patients")
    )
    patients_per_code = (
        code_sets.rows.selectExpr("explode(codes) AS code", "patients")
        .groupBy("code")
        .agg(F.sum("patients").alias("patients"))
    )
    patients_per_code = materialize_with_metrics(patients_per_code, "patients_per_code")

    pairs = (
        code_sets.rows.filter("size(codes) > 1")
        .selectExpr("*", f"explode(sequence(1, size(codes) - 1, {tile_size})) AS tile")
        .repartition(get_shuffle_partitions(conditions.sparkSession), "codes", "tile")
        .selectExpr(
            "*",
            f"explode(sequence(tile, least(tile + {tile_size}, size(codes)) - 1)) AS at",
        )
        .selectExpr(
            "element_at(codes, at) AS code_a",
            "explode(slice(codes, at + 1, size(codes))) AS code_b",
            "patients",
        )
        .groupBy("code_a", "code_b")
        .agg(F.sum("patients").alias("patients_both"))
    )
    for side in ("a", "b"):
        totals = patients_per_code.select(
            f"code AS code_{side}", f"patients AS patients_{side}"
        )
        pairs = lookup_join(pairs, totals, [f"code_{side}"])
    total_patients = code_sets.measures["everyone"] or 0
    return pairs.selectExpr(
        "*", f"patients_both / patients_a * {total_patients} / patients_b AS lift"
    )


def find_overdue_checks(
    patients: DataFrame,
    conditions: DataFrame,
    observations: DataFrame,
    condition_code: str,
    check_code: str,
    due_since: date,
    as_of: date,
) -> DataFrame:
    """Find living patients with an active condition who have had no check since `due_since`."""
    living_patients = (
        patients.groupBy("patient_id")
        .agg(F.expr("count_if(patient_deceased = 'true') AS deaths"))
        .filter("deaths = 0")
    )
    diagnosed_patients = (
        conditions.filter("condition_clinical_status = 'active'")
        .filter(F.col("condition_code") == condition_code)
        .groupBy("patient_id")
        .agg(F.count_distinct("condition_id").alias("active_conditions"))
    )
    latest_checks = (
        parse_observation_times(
            observations.filter(F.col("observation_code") == check_code)
        )
        .filter(F.col("observed_at") < start_of_day(as_of))
        .groupBy("patient_id")
        .agg(F.max("observed_at").alias("last_checked"))
    )
    days_since_check = F.datediff(F.lit(as_of), utc_date("last_checked")).cast("long")
    return (
        living_patients.join(diagnosed_patients, "patient_id")
        .join(latest_checks, "patient_id", "left")
        .filter(
            F.isnull("last_checked") | (F.col("last_checked") < start_of_day(due_since))
        )
        .select(
            "patient_id",
            "last_checked",
            days_since_check.alias("days_since_check"),
            "active_conditions",
        )
    )


def get_last_reading_before_onset(
    conditions: DataFrame, observations: DataFrame, code: str
) -> DataFrame:
    """Return each condition with the patient's last reading of `code` before the onset date."""
    code_observations = observations.filter(F.col("observation_code") == code)
    onsets = parse_condition_dates(conditions).select(
        "condition_id", "patient_id", "onset_date"
    )
    patient_ids = union_all(
        df.select("patient_id") for df in (conditions, code_observations)
    )
    return as_of_join(
        onsets,
        parse_observation_times(get_numeric_observations(code_observations)),
        ["patient_id"],
        utc_midnight("onset_date"),
        ["observed_at", "observation_id", "value"],
        hot=find_hot_groups(patient_ids, ["patient_id"]),
    ).select(
        *onsets.columns, "match.observation_id", "match.observed_at", "match.value"
    )
