"""Read and parse landed pages: JSON bundles with a list of entries and pagination links."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions.times import seconds_between, utc_date, utc_midnight
from clinlake.operators.payloads import extract_fields, extract_json_fields
from clinlake.operators.skew import lookup_join
from clinlake.resources import ID_PATH, RESOURCES
from clinlake.schemas import BRONZE_COLUMNS, POLLING_COLUMNS
from clinlake.sources.landing import list_landing_folder, read_pages
from clinlake.sources.scratch import materialize_with_metrics

# A fetch covers one resource in one run; these columns identify the fetch a page belongs to.
FETCH_KEY = ("resource_name", "extraction_timestamp")

_METADATA_PATHS = {
    "entry_ids": "entry[*].resource.id",
    "relations": "link[*].relation",
    "urls": "link[*].url",
}


def get_fetch_key_columns(pages: DataFrame) -> list[str]:
    """Return the `FETCH_KEY` columns, preceded by `server` if present (for multi-server runs)."""
    return [name for name in ("server", *FETCH_KEY) if name in pages.columns]


def ingestion_date() -> Column:
    return utc_date("extraction_timestamp").cast("string").alias("ingestion_date")


def with_page_metadata(pages: DataFrame) -> DataFrame:
    """Add `readable`, `entry_count`, `entries_with_id`, `self_url` and `next_url`.

    A body is readable if it is a single complete JSON object; otherwise nothing is extracted.
    """

    def build_link_sql(relation: str) -> str:
        return f"get(urls, int(array_position(relations, '{relation}')) - 1) AS {relation}_url"

    return extract_fields(pages, "body", _METADATA_PATHS).selectExpr(
        *pages.columns,
        "is_object AS readable",
        "coalesce(array_size(entry_ids), 0L) AS entry_count",
        "coalesce(array_size(array_compact(entry_ids)), 0L) AS entries_with_id",
        build_link_sql("self"),
        build_link_sql("next"),
    )


def explode_page_entries(
    pages: DataFrame, extra: Mapping[str, str] | None = None
) -> DataFrame:
    """Explode pages to one row per entry, adding `readable`, `entry_index` and the bronze columns.

    A page without entries yields one row with a null index, and with `unreadable_body` set if it
    is unreadable. `extra` maps additional string columns to their JSON paths within an entry.
    """
    paths = {"payload": "resource", **(extra or {})}
    parsed_pages = extract_json_fields(
        pages, "body", {name: f"entry[*].{path}" for name, path in paths.items()}
    )
    entries = (
        parsed_pages.withColumnRenamed("is_object", "readable")
        .selectExpr("*", "IF(readable, NULL, body) AS unreadable_body")
        .drop("body")
        .select("*", F.posexplode_outer(F.arrays_zip(*paths)).alias("place", "entry"))
        .drop(*paths)
        .withColumn("resource_json", F.expr("coalesce(entry.payload, '{}')"))
    )
    header_paths = {"resource_id": ID_PATH, "type": "resourceType"}
    return extract_fields(entries, "resource_json", header_paths).withColumns(
        {
            "entry_index": F.expr("bigint(place)"),
            "resource_type": F.coalesce("type", "resource_name"),
            "api_url_or_params": F.col("request_url"),
            "source_page": F.col("page_number"),
            "ingestion_date": ingestion_date(),
            **{
                name: F.try_parse_json(f"entry.{name}").cast("string")
                for name in extra or ()
            },
        }
    )


def bronze_rows(pages: DataFrame, extra: Mapping[str, str] | None = None) -> DataFrame:
    """Return one bronze row per entry, prefixed with `file_path`, `entry_index` and `resource_name`."""
    entries = explode_page_entries(pages, extra).filter("entry_index IS NOT NULL")
    lineage_columns = ("file_path", "entry_index", "resource_name")
    return entries.select(*lineage_columns, *BRONZE_COLUMNS, *(extra or ()))


def read_landing_pages(
    spark: SparkSession, landing_path: str, days: Sequence[date] = ()
) -> DataFrame:
    """Read a landing folder's files as pages to ingest, optionally limited to the given `days`.

    Each folder of pages is one fetch, timestamped with its first page's modification time, clamped
    to the landing date. A same-day rerun therefore counts as a new fetch, but a late-arriving page
    or a copied folder doesn't.
    """
    folder_key = ["server", "resource_name", "landing_date"]
    is_known_resource = F.col("resource_name").isin(
        [resource.name for resource in RESOURCES]
    )
    files = list_landing_folder(spark, landing_path, days).filter(is_known_resource)
    day_start = utc_midnight("landing_date")
    day_end = day_start + F.expr("INTERVAL 86399 SECONDS")
    files = files.withColumn(
        "modified", F.greatest(day_start, F.least("modified", day_end))
    )
    first_page_mtime = F.min_by("modified", "source_page")
    fetches = files.groupBy(*folder_key).agg(
        first_page_mtime.alias("extraction_timestamp")
    )
    timestamped_files = lookup_join(
        files, materialize_with_metrics(fetches, "fetch_times"), folder_key
    ).withColumn(
        "fetch_seconds",
        F.greatest(seconds_between("extraction_timestamp", "modified"), F.lit(0)),
    )
    return with_page_metadata(read_pages(timestamped_files, landing_path)).selectExpr(
        "file_path",
        *POLLING_COLUMNS,
        *FETCH_KEY,
        "source_page AS page_number",
        "coalesce(self_url, concat_ws('/', server, resource_name)) AS request_url",
        "body",
    )
