"""Generalised linear models, saved as a table of weights and applied as a column expression."""

import logging
from collections.abc import Mapping

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.frames import create_literal_df
from clinlake.sources.lakehouse import Lakehouse

INTERCEPT = "intercept"

# A small ridge penalty keeps the fit solvable when features are collinear or examples are few.
RIDGE_PENALTY = 1e-3

# Floating-point sums vary slightly with row order; rounding makes the fit reproducible.
WEIGHT_DIGITS = 5

log = logging.getLogger(__name__)


def fit_weights(
    examples: DataFrame, features: Mapping[str, Column], label: Column, family: str
) -> dict[str, float]:
    """Fit a GLM and return its intercept and feature weights; all zero if `examples` is empty."""
    weights = [0.0] * (1 + len(features))
    if not examples.isEmpty():
        names = [f"feature_{i}" for i in range(len(features))]
        train_df = examples.select(label.cast("double"), *features.values()).toDF(
            "label", *names
        )
        assembled = VectorAssembler(inputCols=names, outputCol="features").transform(
            train_df
        )
        model = GeneralizedLinearRegression(family=family, regParam=RIDGE_PENALTY).fit(
            assembled
        )
        weights = [model.intercept, *model.coefficients]
    return {
        n: round(float(w), WEIGHT_DIGITS)
        for n, w in zip([INTERCEPT, *features], weights)
    }


def save_weights(lake: Lakehouse, table: str, weights: Mapping[str, float]) -> None:
    schema = {"feature": "string", "weight": "double"}
    lake.replace(table, create_literal_df(lake.spark, list(weights.items()), schema))


def load_weights(lake: Lakehouse, table: str) -> dict[str, float]:
    return dict(sorted(lake.read(table).collect()))


def linear_score(
    weights: Mapping[str, float], features: Mapping[str, Column]
) -> Column:
    terms = (feature * weights[name] for name, feature in features.items())
    return sum(terms, F.lit(weights[INTERCEPT]))


def report_model_metrics(lake: Lakehouse, model_table: str, metrics: DataFrame) -> None:
    """Write a single row of metrics to the model's quality table and log it."""
    table = f"{model_table}_quality"
    lake.replace(table, metrics)
    log.info("%s: %s", table, lake.read(table).first().asDict())
