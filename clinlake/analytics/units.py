"""Unit standardization, so that readings of the same code can be compared and averaged."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.analytics.inputs import get_numeric_observations
from clinlake.operators.skew import lookup_join
from clinlake.sources.scratch import materialize_with_metrics


class UnitConversion(NamedTuple):
    """A conversion to the standard `unit`, computed as `(value - zero) * factor`."""

    unit: str
    factor: float
    zero: float = 0.0


# Customary units and their exact metric equivalents.
CONVERSIONS = {
    "degF": UnitConversion("Cel", 5 / 9, zero=32.0),
    "lb": UnitConversion("kg", 0.45359237),
    "in": UnitConversion("cm", 2.54),
}

# Impute a missing unit only if one unit makes up at least this share of the code's recorded units.
DOMINANT_UNIT_MIN_SHARE = 0.99


def standardize_units(
    observations: DataFrame, conversions: Mapping[str, UnitConversion] = CONVERSIONS
) -> DataFrame:
    """Return each numeric reading with its `standard_value` and `standard_unit`.

    `basis` indicates whether the unit is `recorded`, `converted`, `assumed` (imputed) or `unknown`.
    Imputed units are converted in the same way as recorded ones.
    """
    unit = F.col("observation_unit")
    value = F.col("value")
    filled_unit = F.coalesce(F.nullif(unit, F.lit("")), "usual_unit")
    standard_unit, standard_value = filled_unit, value
    for source_unit, conversion in conversions.items():
        converted = (value - conversion.zero) * conversion.factor
        standard_unit = F.when(filled_unit == source_unit, conversion.unit).otherwise(
            standard_unit
        )
        standard_value = F.when(filled_unit == source_unit, converted).otherwise(
            standard_value
        )
    basis = (
        F.when(unit.isin(*conversions), "converted")
        .when(unit != "", "recorded")
        .when(F.isnotnull("usual_unit"), "assumed")
        .otherwise("unknown")
    )
    readings = get_numeric_observations(observations)
    dominant_units = materialize_with_metrics(
        find_dominant_units(observations), "usual_units"
    )
    return lookup_join(
        readings, dominant_units, ["observation_code"], like=observations
    ).select(
        "observation_id",
        "patient_id",
        "observation_code",
        value,
        unit,
        standard_value.alias("standard_value"),
        standard_unit.alias("standard_unit"),
        basis.alias("basis"),
    )


def find_dominant_units(observations: DataFrame) -> DataFrame:
    """Return each code's most common unit as `usual_unit` if it meets `DOMINANT_UNIT_MIN_SHARE`."""
    return (
        observations.filter("observation_unit != ''")
        .groupBy("observation_code", "observation_unit")
        .count()
        .groupBy("observation_code")
        .agg(
            F.max_by("observation_unit", "count").alias("usual_unit"),
            (F.max("count") / F.sum("count")).alias("share"),
        )
        .filter(F.col("share") >= DOMINANT_UNIT_MIN_SHARE)
        .drop("share")
    )
