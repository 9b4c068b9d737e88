"""Validate approximate aggregations against exact results and models against holdout data."""

from collections import Counter
from datetime import timedelta
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinlake.analytics.inputs import get_numeric_observations
from clinlake.analytics.observations import MEASURE_COLUMNS, find_outliers
from clinlake.analytics.sketches import find_heavy_hitter_patients
from clinlake.functions.times import instant
from clinlake.models.duration import backtest_duration, build_duration_examples
from clinlake.models.readmission import READMISSION_MODEL, backtest_readmission
from clinlake.models.segments import COUNT_COLUMNS, KMeansConfig, segment_patients
from clinlake.queries import clinical, estimates
from clinlake.resources import CONDITION, ENCOUNTER, OBSERVATION, PATIENT
from clinlake.schemas import silver_columns
from clinlake.session import temporary_settings
from clinlake.sources.lakehouse import Lakehouse
from tests import plain
from tests.compare import assert_same_rows, collect_records, rows
from tests.made_up import make_df, utc

ALTERNATE_CLUSTER_SETTINGS = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture(scope="module")
def sample(spark, data_dir) -> Lakehouse:
    return Lakehouse(spark, str(data_dir / "sf0.1"))


def test_approx_distinct_patient_counts_are_within_five_percent(
    spark, sample, dirty_dir
):
    for lake in (sample, Lakehouse(spark, str(dirty_dir))):
        observations = collect_records(
            lake.current(OBSERVATION).filter("observation_code IS NOT NULL")
        )
        for row in observations:
            timestamp = plain.parse_timestamp(row["observation_effective"])
            row.update(
                period=f"{timestamp:%Y-%m}" if timestamp else "unknown", overall="all"
            )
        groups = plain.group_rows(observations, "observation_code", "period")
        groups |= plain.group_rows(observations, "observation_code", "overall")

        estimated = rows(estimates.approx_patients_per_code(spark, lake.root))
        assert len(estimated) == len(groups)
        for code, period, count, approx_patients in estimated:
            exact_patients = len(
                {row["patient_id"] for row in groups[code, period]} - {None}
            )
            assert count == len(groups[code, period])
            assert abs(approx_patients - exact_patients) <= min(
                exact_patients, max(2, 0.05 * exact_patients)
            )


def test_approx_percentile_rank_error_is_within_one_percent(spark, sample):
    observations_df = get_numeric_observations(sample.current(OBSERVATION)).select(
        *MEASURE_COLUMNS, "value"
    )
    groups = plain.group_rows(collect_records(observations_df), *MEASURE_COLUMNS)
    estimated = rows(estimates.approx_value_percentiles(spark, sample.root))
    assert len(estimated) == len(groups)
    for code, unit, count, min_value, max_value, *percentiles in estimated:
        values = np.array([row["value"] for row in groups[code, unit]])
        assert (count, min_value, max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for quantile, estimate in zip((0.05, 0.5, 0.95), percentiles):
            assert (values < estimate).sum() <= (quantile + 0.01) * count + 1
            assert (values <= estimate).sum() >= (quantile - 0.01) * count - 1


def test_finds_heavy_hitters_among_many_low_frequency_patients(spark):
    patient_id_expr = """CASE WHEN id % 3 = 0 THEN 'placeholder' WHEN id % 99 = 1 THEN 'frequent'
                      WHEN id % 600 = 2 THEN 'light' WHEN id % 7 > 0 THEN string(id) END"""
    facts_df = spark.range(60_000, numPartitions=6).selectExpr(
        f"{patient_id_expr} AS patient_id"
    )
    exact_counts = Counter(key for (key,) in rows(facts_df.dropna()))
    expected = [
        ("Encounter", key, exact_counts[key], exact_counts.total())
        for key in ("frequent", "placeholder")
    ]
    assert_same_rows(
        find_heavy_hitter_patients({ENCOUNTER: facts_df}, share=0.005), expected
    )


def test_constant_values_across_partitions_have_no_outliers(spark):
    observations_df = spark.range(60_000, numPartitions=3).selectExpr(
        "string(id) AS observation_id",
        "'p' AS patient_id",
        "string(id % 200) AS observation_code",
        "'unit' AS observation_unit",
        "string((id % 200) / 7) AS observation_value",
    )
    assert find_outliers(observations_df, z_limit=3).isEmpty()


def test_readmission_model_ranks_holdout_stays_without_data_leakage(sample):
    lake = sample.copy()
    start = utc(2024, 8, 1)
    end = utc(2024, 11, 1)
    scored_df = estimates.readmission_risk_model(sample.spark, sample.root)
    stays_df = clinical.inpatient_readmissions(sample.spark, sample.root).drop(
        "next_start"
    )
    holdout_df = stays_df.filter(
        (stays_df.encounter_end >= start) & (stays_df.encounter_end < end)
    )
    assert_same_rows(scored_df.drop("risk"), holdout_df)

    labels, risks = map(np.array, zip(*rows(scored_df.select("readmitted", "risk"))))
    auc = (np.sign(risks[labels][:, None] - risks[~labels]).mean() + 1) / 2
    assert auc >= 0.7 and abs(risks.mean() - labels.mean()) <= 0.1

    conditions_df = lake.read(CONDITION.silver_table)
    lake.replace(
        CONDITION.silver_table, conditions_df.filter(instant("onset_date") < end)
    )
    with temporary_settings(sample.spark, ALTERNATE_CLUSTER_SETTINGS):
        assert rows(backtest_readmission(lake, start, end)) == rows(scored_df)
    (metrics,) = collect_records(lake.read(f"{READMISSION_MODEL}_quality"))
    assert metrics["area_under_roc"] == pytest.approx(auc)


def test_duration_model_outperforms_median_baseline(spark, sample):
    examples_df = build_duration_examples(sample).drop("class", "age")
    is_train = F.col("encounter_start") < utc(2024, 9, 1)
    baseline = median(
        row["actual_minutes"] for row in collect_records(examples_df.filter(is_train))
    )
    predictions_df = estimates.encounter_duration_model(spark, sample.root)
    assert_same_rows(
        predictions_df.drop("predicted_minutes"), examples_df.filter(~is_train)
    )

    actual, predicted = np.array(
        rows(predictions_df.select("actual_minutes", "predicted_minutes"))
    ).T
    assert (
        np.abs(np.log(predicted / actual)).mean()
        <= 0.5 * np.abs(np.log(baseline / actual)).mean()
    )


def test_duration_model_fits_rare_and_long_encounter_classes(spark, lake):
    def make_encounter_row(class_index: int, start) -> dict:
        return {
            "encounter_id": f"{class_index} {start}",
            "encounter_status": "finished",
            "encounter_class": f"C{class_index}",
            "encounter_start": start.isoformat(),
            "encounter_end": (
                start + timedelta(minutes=10 * 1.3**class_index)
            ).isoformat(),
            "is_current": True,
        }

    encounters = [
        make_encounter_row(index, utc(2024, month, 1))
        for index in range(45)
        for month in range(1, 10)
    ]
    lake.replace(
        ENCOUNTER.silver_table, make_df(spark, encounters, silver_columns(ENCOUNTER))
    )
    lake.create(PATIENT.silver_table, silver_columns(PATIENT))
    predictions = collect_records(backtest_duration(lake, utc(2024, 9, 1)))
    assert len(predictions) == 45
    for row in predictions:
        assert row["predicted_minutes"] == pytest.approx(
            row["actual_minutes"], rel=0.02
        )


def test_kmeans_non_convergence_is_logged(sample, caplog):
    segment_patients(sample.copy(), 5, KMeansConfig(starts=1, max_iterations=1))
    assert "not settled" in caplog.text


def test_models_score_rows_with_unknown_patients_and_missing_values(spark, dirty_dir):
    risks = rows(estimates.readmission_risk_model(spark, str(dirty_dir)).select("risk"))
    assert risks and all(0 <= risk <= 1 for (risk,) in risks)
    durations = collect_records(
        estimates.encounter_duration_model(spark, str(dirty_dir))
    )
    assert durations and all(0 < row["predicted_minutes"] < np.inf for row in durations)


def test_segments_are_compact_and_deterministic_across_spark_settings(spark, sample):
    patients_df = estimates.patient_segments(spark, sample.root)
    matrix = np.array(rows(patients_df.select("segment", *COUNT_COLUMNS)))
    segments, features = matrix[:, 0], np.log1p(matrix[:, 1:])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(5))

    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.97
    assert ((features - centroids[segments]) ** 2).sum() <= 0.25 * (features**2).sum()
    with temporary_settings(spark, ALTERNATE_CLUSTER_SETTINGS):
        assert_same_rows(estimates.patient_segments(spark, sample.root), patients_df)
