"""Segment patients by healthcare utilisation, using k-means on standardised log counts.

Even billions of patients have few distinct count triples, so the model is fitted on the distinct
triples, weighted by frequency.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.concurrency import map_concurrently
from clinlake.frames import create_literal_df
from clinlake.plans.gold import TOTAL_COLUMN_NAMES, with_fact_totals
from clinlake.resources import PATIENT
from clinlake.sources.lakehouse import Lakehouse
from clinlake.sources.scratch import materialize_with_metrics

SEGMENT_CENTRES = "segment_centres"
COUNT_COLUMNS = tuple(
    f"{resource.name.lower()}_count" for resource in TOTAL_COLUMN_NAMES
)

# Floating-point sums vary slightly with row order; rounding makes the fit reproducible.
_ROUNDING_DIGITS = 8

_CENTRE_SCHEMA = {"segment": "int", "centre": "array<double>", "scale": "array<double>"}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class KMeansConfig:
    """K-means settings: keep the best of `starts` runs, each with convergence tolerance `shift`.

    Initial centres are sampled per partition, so a fixed `partitions` makes the fit reproducible
    across environments.
    """

    starts: int = 2
    shift: float = 0.005
    max_iterations: int = 1_000
    partitions: int = 8


def segment_patients(
    lake: Lakehouse, num_segments: int, config: KMeansConfig = KMeansConfig()
) -> DataFrame:
    """Fit and save the centres, and return every current patient with its counts and `segment`.

    Segments are numbered by ascending utilisation. A saved `centre` is in standard deviations;
    multiplying it by the `scale` gives log counts.
    """
    patients = lake.current(PATIENT).select("patient_id").distinct()
    counts = with_fact_totals(patients, lake.current_facts()).toDF(
        "patient_id", *COUNT_COLUMNS
    )
    usage = materialize_with_metrics(
        counts, "usage", **{name: F.stddev_pop(F.log1p(name)) for name in COUNT_COLUMNS}
    )
    scale = [
        round(usage.measures[name] or 0, _ROUNDING_DIGITS) or 1.0
        for name in COUNT_COLUMNS
    ]

    centres = (
        fit_centres(usage.rows, scale, num_segments, config) if usage.count else []
    )
    rows = [
        (segment, centre, scale)
        for segment, centre in enumerate(sorted(centres, key=sum))
    ]
    lake.replace(SEGMENT_CENTRES, create_literal_df(lake.spark, rows, _CENTRE_SCHEMA))
    return with_segment(lake, usage.rows)


def fit_centres(
    usage: DataFrame, scale: Sequence[float], num_segments: int, config: KMeansConfig
) -> list[list[float]]:
    """Return the best run's centres; fewer than `num_segments` if too few points are distinct."""
    points = (
        usage.groupBy(*COUNT_COLUMNS)
        .count()
        .repartition(config.partitions, *COUNT_COLUMNS)
        .sortWithinPartitions(*COUNT_COLUMNS)
        .select(
            array_to_vector(F.array(*_build_scaled_features(scale))).alias("features"),
            "count",
        )
        .persist()
    )

    def fit(seed: int) -> KMeansModel:
        stopping_params = {"maxIter": config.max_iterations, "tol": config.shift}
        return KMeans(
            k=num_segments, weightCol="count", seed=seed, **stopping_params
        ).fit(points)

    try:
        models = map_concurrently(usage.sparkSession, fit, range(config.starts))
    finally:
        points.unpersist()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= config.max_iterations:
        log.warning(
            "the centres have not settled after %d iterations", config.max_iterations
        )
    return [
        centre.round(_ROUNDING_DIGITS).tolist()
        for centre in best_model.clusterCenters()
    ]


def with_segment(lake: Lakehouse, usage: DataFrame) -> DataFrame:
    """Add the `segment` whose saved centre is nearest to each row's scaled `COUNT_COLUMNS`."""
    squared_distances = (
        sum(
            (feature - value) ** 2
            for feature, value in zip(_build_scaled_features(row.scale), row.centre)
        )
        for row in sorted(lake.read(SEGMENT_CENTRES).collect())
    )
    distances = F.array(*squared_distances, F.lit(float("inf")))
    nearest = F.array_position(distances, F.array_min(distances)) - 1
    return usage.withColumn("segment", nearest.cast("int"))


def _build_scaled_features(scale: Sequence[float]) -> list[Column]:
    return [F.log1p(name) / stddev for name, stddev in zip(COUNT_COLUMNS, scale)]
