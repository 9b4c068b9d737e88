"""Transform bronze payloads into flattened, cleaned and hashed records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.functions.text import (
    normalize_code,
    full_name,
    strip_reference_prefix,
    record_hash,
)
from clinlake.functions.times import instant, utc_date, utc_midnight
from clinlake.operators.payloads import extract_fields
from clinlake.operators.ranking import latest_per_key
from clinlake.resources import ID_PATH, LAST_UPDATED_PATH, PATIENT, Resource
from clinlake.schemas import record_columns

# Deduplication order: for each id, the row with the highest values is the latest. The first two
# columns determine recency; the rest are tie-breakers that make the result deterministic.
RECENCY_COLUMNS = (
    "extraction_timestamp",
    "resource_last_updated",
    "resource_json",
    "api_url_or_params",
    "source_page",
)


def parse_keyed_payloads(
    bronze: DataFrame, key: str, paths: Mapping[str, str]
) -> DataFrame:
    """Extract the id as `key`, `resource_last_updated` and `paths`, dropping rows without an id."""
    paths = {key: ID_PATH, "resource_last_updated": LAST_UPDATED_PATH, **paths}
    return extract_fields(bronze, "resource_json", paths).filter(f"{key} IS NOT NULL")


def get_latest_payloads(
    bronze: DataFrame, key: str, paths: Mapping[str, str]
) -> DataFrame:
    """Parse payloads with `parse_keyed_payloads` and return the latest row for each id."""
    return latest_per_key(
        parse_keyed_payloads(bronze, key, paths), [key], RECENCY_COLUMNS
    )


def clean_records(
    payloads: DataFrame, resource: Resource, keep: Sequence[str] = ()
) -> DataFrame:
    """Clean and hash the resource fields extracted by `parse_keyed_payloads`."""
    if resource.is_fact:
        derived_columns = {
            "patient_id": strip_reference_prefix("patient_reference", PATIENT.name)
        }
    else:
        derived_columns = {
            "patient_full_name": full_name("patient_given_name", "patient_family_name")
        }
    return (
        payloads.withColumns(
            {
                resource.code_column: normalize_code(resource.code_column),
                **derived_columns,
            }
        )
        .withColumn("record_hash", record_hash(resource.hashed))
        .select(*record_columns(resource), *keep)
    )


def get_latest_records(
    bronze: DataFrame, resource: Resource, per: Sequence[str] = ()
) -> DataFrame:
    """Return the latest record for each id, with `per` as optional extra grouping columns.

    Deduplication runs first to avoid cleaning and hashing the many duplicates.
    """
    if resource.own_type_only:
        bronze = bronze.filter(F.col("resource_type") == resource.name)
    extraction_column, *tie_breakers = RECENCY_COLUMNS
    if resource.updates_as_instants:
        tie_breakers.insert(0, instant("resource_last_updated"))
    payloads = parse_keyed_payloads(bronze, resource.key, resource.paths)
    latest = latest_per_key(
        payloads, [resource.key, *per], [extraction_column, *tie_breakers]
    )
    return clean_records(latest, resource, keep=per)


def get_latest_daily_records(bronze: DataFrame, resource: Resource) -> DataFrame:
    """Return the latest record per id and UTC extraction day, with its midnight as `loaded_at`."""
    dated_df = bronze.withColumn(
        "loaded_at", utc_midnight(utc_date("extraction_timestamp"))
    )
    return get_latest_records(dated_df, resource, per=["loaded_at"])
