"""Predict the risk of inpatient readmission within 30 days, using logistic regression."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.analytics.encounters import filter_inpatient_stays, flag_readmissions
from clinlake.analytics.inputs import PERIOD_COLUMNS
from clinlake.frames import union_all, with_columns_no_pushdown
from clinlake.functions.times import instant, seconds_between
from clinlake.models.features import build_age_features, with_age
from clinlake.models.linear import (
    fit_weights,
    linear_score,
    load_weights,
    report_model_metrics,
    save_weights,
)
from clinlake.operators.ordered import OrderedGroups, running_sum
from clinlake.operators.skew import find_hot_groups
from clinlake.operators.temporal import count_events_within
from clinlake.resources import CONDITION, ENCOUNTER, PATIENT
from clinlake.sources.lakehouse import Lakehouse
from clinlake.sources.scratch import materialize

READMISSION_MODEL = "readmission_model"


def backtest_readmission(
    lake: Lakehouse, train_until: datetime, test_until: datetime
) -> DataFrame:
    """Fit and save the model on stays ending before `train_until`, then score the test period."""
    stays = build_stay_examples(lake).filter(F.col("encounter_end") < test_until)
    stays = materialize(stays, "stays")
    is_train = F.col("encounter_end") < train_until
    weights = fit_weights(
        stays.filter(is_train), _build_features(), F.col("readmitted"), "binomial"
    )
    save_weights(lake, READMISSION_MODEL, weights)

    scored = with_risk(lake, stays.filter(~is_train)).select(
        *PERIOD_COLUMNS, "readmitted", "risk"
    )
    report_model_metrics(lake, READMISSION_MODEL, evaluate_risk_scores(scored))
    return scored


def build_stay_examples(lake: Lakehouse) -> DataFrame:
    """Return labelled stays with features known at discharge: `age` and a `conditions` count."""
    inpatient = filter_inpatient_stays(lake.current(ENCOUNTER))
    conditions = lake.current(CONDITION)
    stays = flag_readmissions(inpatient).selectExpr(
        *PERIOD_COLUMNS,
        "readmitted",
        "timestamp_micros(unix_micros(encounter_end) - 1) AS until",
        "TIMESTAMP '-0001-01-01T00:00:00Z' AS ever",  # Earlier than any valid source timestamp.
    )
    onsets = with_columns_no_pushdown(conditions, onset=instant("onset_date")).filter(
        "onset IS NOT NULL"
    )
    patient_ids = union_all(df.select("patient_id") for df in (inpatient, conditions))
    hot_groups = find_hot_groups(patient_ids, ["patient_id"])
    with_counts = count_events_within(
        stays, onsets, ["patient_id"], "ever", "until", "onset", hot_groups
    )
    with_counts = with_counts.selectExpr(
        *PERIOD_COLUMNS, "readmitted", "events AS conditions"
    )
    return with_age(with_counts, lake.current(PATIENT), like=inpatient)


def with_risk(lake: Lakehouse, stays: DataFrame) -> DataFrame:
    """Add the saved model's predicted `risk` to rows from `build_stay_examples`."""
    log_odds = linear_score(load_weights(lake, READMISSION_MODEL), _build_features())
    return stays.withColumn("risk", 1 / (1 + F.exp(-log_odds)))


def evaluate_risk_scores(scored: DataFrame) -> DataFrame:
    """Return one row with the stay count, ROC AUC, mean risk and observed readmission rate."""
    label_counts = [
        F.expr("double(count_if(readmitted)) AS returned"),
        F.expr("double(count_if(NOT readmitted)) AS stayed_away"),
    ]
    by_risk = OrderedGroups.of(
        scored.withColumn("cohort", F.lit(0)), ["cohort"], ["risk"], label_counts
    )
    ranked = by_risk.scan(up_to=running_sum("stayed_away")).rows
    return ranked.withColumn("outranked", F.expr("up_to - stayed_away / 2")).selectExpr(
        "bigint(coalesce(sum(returned + stayed_away), 0)) AS stays",
        "try_divide(sum(returned * outranked), sum(returned) * sum(stayed_away)) AS area_under_roc",
        "sum(risk * (returned + stayed_away)) / sum(returned + stayed_away) AS mean_risk",
        "sum(returned) / sum(returned + stayed_away) AS readmitted_share",
    )


def _build_features() -> dict[str, Column]:
    days = seconds_between("encounter_start", "encounter_end") / 86_400
    return {
        **build_age_features(),
        "log days in care": F.log1p(days),
        "log conditions": F.log1p("conditions"),
    }
