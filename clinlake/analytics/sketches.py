"""Approximate aggregations that use fixed-size sketches to avoid shuffling every distinct value."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinlake.analytics.inputs import get_numeric_observations
from clinlake.analytics.observations import MEASURE_COLUMNS
from clinlake.frames import PerResource, union_resources
from clinlake.functions.times import instant, utc_date

PATIENT_SKETCHES = "observation_patient_sketches"

# 2^14 HyperLogLog registers give distinct counts a standard error below 1%.
SKETCH_LG_CONFIG_K = 14

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def build_patient_sketches(observations: DataFrame) -> DataFrame:
    """Compute the row count and a mergeable HLL sketch of patient IDs per code and UTC month."""
    month = F.trunc(utc_date(instant("observation_effective")), "month")
    # Hash IDs first because the sketch ignores empty strings.
    patient_hash = F.expr("IF(patient_id IS NULL, NULL, xxhash64(patient_id))")
    return (
        observations.filter("observation_code IS NOT NULL")
        .select("observation_code", month.alias("month"), patient_hash.alias("patient"))
        .groupBy("observation_code", "month")
        .agg(
            F.expr("coalesce(left(string(month), 7), 'unknown') AS period"),
            F.count("*").alias("observations"),
            F.hll_sketch_agg("patient", SKETCH_LG_CONFIG_K).alias("patients"),
        )
        .drop("month")
    )


def estimate_patients_per_code(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients per code and period (including `all`) from stored sketches."""
    return (
        sketches.withColumn("period", F.expr("explode(array(period, 'all'))"))
        .groupBy("observation_code", "period")
        .agg(
            F.sum("observations").alias("observations"),
            F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("approx_patients"),
        )
    )


def compute_value_ranges(
    observations: DataFrame, percentiles: Mapping[str, float]
) -> DataFrame:
    """Compute the exact min and max and the named approximate percentiles per code and unit."""
    estimates = F.percentile_approx(
        "value", list(percentiles.values()), PERCENTILE_ACCURACY
    )
    return (
        get_numeric_observations(observations)
        .groupBy(*MEASURE_COLUMNS)
        .agg(
            F.count("*").alias("readings"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            *(estimates[index].alias(name) for index, name in enumerate(percentiles)),
        )
    )


def find_heavy_hitter_patients(facts: PerResource, share: float) -> DataFrame:
    """Find the patient IDs that account for at least `share` of a table's rows.

    A frequent-items sketch finds candidates with no false negatives, and only those candidates
    are then counted.
    """

    def count_candidates(df: DataFrame) -> DataFrame:
        patient_ids = df.select("patient_id").dropna()
        frequent_items = patient_ids.freqItems(["patient_id"], share / 2).toDF("ids")
        candidates = frequent_items.selectExpr(
            "explode(ids) AS candidate"
        )  # At most 2 / share rows.
        return (
            patient_ids.join(
                F.broadcast(candidates), F.expr("patient_id = candidate"), "left"
            )
            .groupBy(F.col("candidate").alias("patient_id"))
            .agg(F.count("*").alias("approx_rows"))
        )

    return (
        union_resources(
            {resource: count_candidates(df) for resource, df in facts.items()}
        )
        .withColumn(
            "total_rows", F.sum("approx_rows").over(Window.partitionBy("resource_name"))
        )
        .filter(f"patient_id IS NOT NULL AND approx_rows / total_rows >= {share}D")
    )
