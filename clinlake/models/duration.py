"""Predict encounter duration from features known at its start, using log-linear regression."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.analytics.inputs import parse_encounter_times
from clinlake.functions.times import seconds_between, utc_date
from clinlake.models.features import build_age_features, with_age
from clinlake.models.linear import (
    WEIGHT_DIGITS,
    fit_weights,
    linear_score,
    load_weights,
    report_model_metrics,
    save_weights,
)
from clinlake.operators.skew import lookup_join
from clinlake.resources import ENCOUNTER, PATIENT
from clinlake.sources.lakehouse import Lakehouse
from clinlake.sources.scratch import materialize, materialize_with_metrics

DURATION_MODEL = "duration_model"
CLASS_EFFECTS = "duration_model_classes"

# Smoothing: shrink each class toward the global mean by adding this many pseudo-observations.
PRIOR_ENCOUNTERS = 2

_EXAMPLE_COLUMNS = ("encounter_id", "encounter_start", "encounter_end")


def backtest_duration(lake: Lakehouse, train_until: datetime) -> DataFrame:
    """Fit and save the model on encounters starting before `train_until`, then predict the rest."""
    examples = materialize(build_duration_examples(lake), "encounters")
    is_train = F.col("encounter_start") < train_until
    label = F.log("actual_minutes")
    train_df = examples.filter(is_train)
    global_mean = train_df.select(F.mean(label)).first()[0] or 0
    effect = F.round(
        F.sum(label - global_mean) / (F.count("*") + PRIOR_ENCOUNTERS), WEIGHT_DIGITS
    )
    lake.replace(
        CLASS_EFFECTS, train_df.groupBy("class").agg(effect.alias("class_effect"))
    )
    weights = fit_weights(
        _with_class_effect(lake, train_df), _build_features(), label, "gaussian"
    )
    save_weights(lake, DURATION_MODEL, weights)

    predictions = with_prediction(lake, examples.filter(~is_train))
    metrics = predictions.selectExpr(
        "count(*) AS encounters",
        "mean(abs(ln(predicted_minutes / actual_minutes))) AS mean_log_error",
    )
    report_model_metrics(lake, DURATION_MODEL, metrics)
    return predictions.select(*_EXAMPLE_COLUMNS, "actual_minutes", "predicted_minutes")


def build_duration_examples(lake: Lakehouse) -> DataFrame:
    """Return deduplicated finished encounters with `class`, patient `age` and `actual_minutes`."""
    finished = lake.current(ENCOUNTER).filter("encounter_status = 'finished'")
    encounters = (
        parse_encounter_times(finished)
        .filter("encounter_end > encounter_start")
        .select(
            *_EXAMPLE_COLUMNS,
            "patient_id",
            F.upper(F.trim("encounter_class")).alias("class")
        )
    )
    return (
        with_age(encounters, lake.current(PATIENT), like=finished)
        .groupBy(*_EXAMPLE_COLUMNS)
        .agg(F.max("class").alias("class"), F.max("age").alias("age"))
        .withColumn(
            "actual_minutes", seconds_between("encounter_start", "encounter_end") / 60
        )
    )


def with_prediction(lake: Lakehouse, encounters: DataFrame) -> DataFrame:
    """Add the saved model's `predicted_minutes`, from `class`, `age` and `encounter_start`."""
    log_minutes = linear_score(load_weights(lake, DURATION_MODEL), _build_features())
    return _with_class_effect(lake, encounters).withColumn(
        "predicted_minutes", F.exp(log_minutes)
    )


def _with_class_effect(lake: Lakehouse, encounters: DataFrame) -> DataFrame:
    """Add each class's smoothed offset from the global mean log duration; 0 for unseen classes."""
    effects = materialize_with_metrics(lake.read(CLASS_EFFECTS), "classes")
    return lookup_join(encounters, effects, ["class"]).fillna(0, "class_effect")


def _build_features() -> dict[str, Column]:
    return {
        **build_age_features(),
        "weekend": (F.weekday(utc_date("encounter_start")) >= 5).cast("int"),
        "class effect": F.col("class_effect"),
    }
