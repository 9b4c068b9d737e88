"""Rebuild lost bronze tables using only the archived page files."""

import logging

from pyspark.sql import functions as F

from clinlake.functions.times import utc_midnight
from clinlake.plans.pages import with_page_metadata, explode_page_entries
from clinlake.resources import RESOURCES
from clinlake.schemas import BRONZE_COLUMNS
from clinlake.sources.catalog import TableMetadata
from clinlake.sources.lakehouse import ALL_PARTITIONS, Lakehouse
from clinlake.sources.landing import list_landing_folder, read_pages

SKIPPED_FILES = "skipped_archive_files"

log = logging.getLogger(__name__)


def rebuild_bronze(lake: Lakehouse, archive_path: str) -> None:
    """Overwrite the four bronze tables with the entries of all pages in a landing folder.

    Page files don't record an extraction time, so rows use midnight UTC of their folder's date.
    The request URL is taken from the page's `self` link. Files that are unreadable or have an
    unexpected path are listed in `skipped_archive_files`; all others are loaded. The rebuild is
    idempotent.
    """
    files = list_landing_folder(lake.spark, archive_path)
    is_page = F.col("resource_name").isin([resource.name for resource in RESOURCES])
    pages = with_page_metadata(read_pages(files.filter(is_page), archive_path)).select(
        *("file_path", "resource_name", "body"),
        utc_midnight("landing_date").alias("extraction_timestamp"),
        F.col("source_page").alias("page_number"),
        F.col("self_url").alias("request_url"),
    )
    routed_entries = (
        explode_page_entries(pages)
        .filter("entry_index IS NOT NULL OR NOT readable")
        .selectExpr(
            *BRONZE_COLUMNS, "file_path", "IF(readable, resource_name, 'none') AS route"
        )
    )
    staged = lake.stage("archive", routed_entries, by=["route", "ingestion_date"])

    unreadable_pages = lake.rows_at(staged, ALL_PARTITIONS).filter("route = 'none'")
    unrecognized_files = files.filter(~is_page.eqNullSafe(True)).selectExpr(
        "file_path", "'other_path'"
    )
    skipped_files = unreadable_pages.selectExpr(
        "file_path", "'unreadable' AS reason"
    ).union(unrecognized_files)
    lake.replace(SKIPPED_FILES, skipped_files)
    for reason, count in lake.read(SKIPPED_FILES).groupBy("reason").count().collect():
        log.warning("skipped %d files as %s; see %s", count, reason, SKIPPED_FILES)

    for resource in RESOURCES:
        metadata = TableMetadata(
            f"{staged.location}/route={resource.name}",
            BRONZE_COLUMNS,
            ["ingestion_date"],
        )
        lake.commit(resource.bronze_table, metadata, ALL_PARTITIONS)
