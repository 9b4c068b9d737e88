"""Patient data exports and erasure."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clinlake.plans.erasure import erase_patients
from clinlake.plans.exports import export_bundles, write_research_extract
from clinlake.plans.gold import refresh_gold
from clinlake.queries.settings import RUN_DATE
from clinlake.resources import PATIENT
from clinlake.sources.lakehouse import Lakehouse
from clinlake.sources.scratch import new_scratch_folder


def research_extract(
    spark: SparkSession,
    root: str,
    *,
    secret: str = "study-1",
    min_group: int = 5,
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Export all clinical events for a study, with pseudonyms for ids and day offsets for dates.

    Returns one row per current fact of a current patient. Demographics shared by fewer than
    `min_group` patients are suppressed. The default secret is only an example; use a unique secret
    for each study.
    """
    return write_research_extract(
        Lakehouse(spark, root).copy(), secret, min_group, as_of
    )


def patient_bundle_export(
    spark: SparkSession, root: str, *, page_size: int = 100
) -> DataFrame:
    """Export each patient's latest records as paginated JSON bundles for another system to import.

    Returns one row per page. Payloads are exported in full, and patients that appear only in
    references also get bundles.
    """
    bronze = Lakehouse(spark, root).bronze()
    return export_bundles(bronze, new_scratch_folder(spark, "bundles"), page_size)


def patient_erasure(
    spark: SparkSession, root: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Erase inactive patients and their records from every layer, and count the remaining rows.

    Returns one row per layer and resource. If any version of a record references such a patient,
    all its versions are deleted.
    """
    lake = Lakehouse(spark, root).copy()
    refresh_gold(lake, as_of)
    return erase_patients(
        lake, lake.current(PATIENT).filter("patient_active = 'false'"), as_of
    )
