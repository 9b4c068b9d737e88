"""Queries and audits for landed pages and their entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.plans.pages import bronze_rows, with_page_metadata
from clinlake.quality.paging import (
    audit_fetches,
    find_total_mismatches,
    compute_page_depths,
)
from clinlake.resources import OBSERVATION
from clinlake.schemas import BRONZE_COLUMNS, LANDED_PAGES
from clinlake.sources.lakehouse import Lakehouse
from clinlake.sources.landing import read_landing_folder, write_landing_folder
from clinlake.sources.scratch import new_scratch_folder


def landing_folder_read(spark: SparkSession, root: str) -> DataFrame:
    """Write the pages to a landing folder, read it back, and return each file's metadata.

    Returns one row per file, with the server, resource, date and page number parsed from its path.
    Empty and truncated files are flagged as unreadable instead of failing the job.
    """
    folder = new_scratch_folder(spark, "landing")
    write_landing_folder(Lakehouse(spark, root).read(LANDED_PAGES), folder)
    return with_page_metadata(read_landing_folder(spark, folder)).drop(
        "modified", "body"
    )


def bronze_rows_from_pages(spark: SparkSession, root: str) -> DataFrame:
    """Explode the pages into one bronze row per entry, with its full payload and lineage.

    Unlike ingestion, this processes each page independently and writes nothing. An entry without a
    resource has the payload `{}`.
    """
    return bronze_rows(Lakehouse(spark, root).read(LANDED_PAGES))


def bronze_append_new_column(spark: SparkSession, root: str) -> DataFrame:
    """Append observations with a new `full_url` column, and count existing and new rows.

    Schema evolution adds lineage columns to bronze without a rewrite. The counts per ingestion date
    show that existing rows are preserved, with null in the new column.
    """
    lake = Lakehouse(spark, root).copy()
    pages = lake.read(LANDED_PAGES).filter(F.col("resource_name") == OBSERVATION.name)
    entries = bronze_rows(pages, extra={"full_url": "fullUrl"})
    lake.append(OBSERVATION.bronze_table, entries.select(*BRONZE_COLUMNS, "full_url"))
    return (
        lake.read(OBSERVATION.bronze_table)
        .groupBy("ingestion_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count("resource_id").alias("rows_with_id"),
            F.count("full_url").alias("rows_with_full_url"),
        )
    )


def page_chain_audit(spark: SparkSession, root: str) -> DataFrame:
    """Check every fetch for unreadable pages, missing pages and broken next links.

    Ingestion accepts a fetch if all landed pages are readable, even when others are missing. A
    fetch is `complete` only if every link points to the next page and exactly one page has no link.
    """
    return audit_fetches(Lakehouse(spark, root).read(LANDED_PAGES))


def page_chain_walk(spark: SparkSession, root: str) -> DataFrame:
    """Traverse the next links from each first page to determine which pages are reachable.

    Returns one row per page with its minimum link depth. Unreachable pages either follow a missing
    page or are left over from an earlier attempt.
    """
    return compute_page_depths(Lakehouse(spark, root).read(LANDED_PAGES))


def bundle_total_audit(spark: SparkSession, root: str) -> DataFrame:
    """Find fetches whose entry count differs from the total reported by the server.

    A negative `difference` means that entries are missing. Fetches with no reported total are
    excluded.
    """
    return find_total_mismatches(Lakehouse(spark, root).read(LANDED_PAGES))
