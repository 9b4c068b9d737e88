"""Patient features shared by the encounter models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.analytics.inputs import get_birth_dates
from clinlake.functions.times import age_in_years, utc_date
from clinlake.operators.skew import lookup_join
from clinlake.sources.scratch import materialize_with_metrics

# Ages above this limit, and negative ages, mostly come from placeholder birth dates.
MAX_PLAUSIBLE_AGE = 110


def with_age(encounters: DataFrame, patients: DataFrame, like: DataFrame) -> DataFrame:
    """Add the patient's `age` at `encounter_start`; null if unknown.

    `like` has the same patient ids as `encounters` and is cheaper to read.
    """
    birth_dates = materialize_with_metrics(get_birth_dates(patients), "births")
    joined = lookup_join(encounters, birth_dates, ["patient_id"], like=like)
    age = age_in_years("birth_date", utc_date("encounter_start"))
    return joined.select(*encounters.columns, age.alias("age"))


def build_age_features() -> dict[str, Column]:
    """Build age features. Implausible ages get their own intercept and slope to avoid bias."""
    decades = F.expr("coalesce((age - 50) / 10, 0)")
    is_implausible = F.expr(f"int((age NOT BETWEEN 0 AND {MAX_PLAUSIBLE_AGE}) IS TRUE)")
    return {
        "decades over 50": decades,
        "age unknown": F.expr("int(age IS NULL)"),
        "age implausible": is_implausible,
        "implausible decades": is_implausible * decades,
    }
