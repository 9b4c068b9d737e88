"""Load API response pages into bronze as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clinlake.concurrency import map_concurrently
from clinlake.frames import union_resources, union_all
from clinlake.plans.pages import ingestion_date, explode_page_entries
from clinlake.resources import RESOURCES, Resource
from clinlake.schemas import BRONZE_COLUMNS, BRONZE_TABLES, PAGE_COLUMNS
from clinlake.sources.lakehouse import Lakehouse, ProgressMarker
from clinlake.sources.scratch import materialize
from clinlake.streaming.sinks import each_batch

LOADED_PAGES = "loaded_pages"
UNREADABLE_PAGES = "page_quarantine"

_PAGE_METADATA_COLUMNS = {
    name: dtype for name, dtype in PAGE_COLUMNS.items() if name != "body"
}
_ENTRY_COLUMNS = (
    *_PAGE_METADATA_COLUMNS | BRONZE_COLUMNS,
    "entry_index",
    "readable",
    "unreadable_body",
)


def load_pages(pages: DataFrame, lake: Lakehouse) -> DataStreamWriter:
    """Append each page's entries to its bronze table, and quarantine unreadable pages in full.

    Unlike the daily job, a stream can't tell when a fetch is complete, so it validates per page.
    """
    for table in BRONZE_TABLES:
        lake.create(table, BRONZE_COLUMNS)
    lake.create(UNREADABLE_PAGES, PAGE_COLUMNS)
    lake.create(LOADED_PAGES, _PAGE_METADATA_COLUMNS)

    def write_batch(batch: DataFrame, marker: ProgressMarker) -> None:
        entries = materialize(
            explode_page_entries(batch).select(*_ENTRY_COLUMNS), "entries"
        )

        def append_entries(resource: Resource) -> None:
            resource_entries = entries.filter(
                f"resource_name = '{resource.name}' AND entry_index IS NOT NULL"
            )
            lake.append(
                resource.bronze_table, resource_entries.select(*BRONZE_COLUMNS), marker
            )

        map_concurrently(lake.spark, append_entries, RESOURCES)
        unreadable_pages = entries.filter("NOT readable").withColumnRenamed(
            "unreadable_body", "body"
        )
        lake.append(UNREADABLE_PAGES, unreadable_pages.select(*PAGE_COLUMNS), marker)
        loaded_pages = entries.filter("readable AND coalesce(entry_index, 0) = 0")
        lake.append(LOADED_PAGES, loaded_pages.select(*_PAGE_METADATA_COLUMNS), marker)

    return each_batch(pages, lake, LOADED_PAGES, write_batch)


def build_load_report(lake: Lakehouse) -> DataFrame:
    """Count bronze rows, rows with an id and quarantined pages per resource and ingestion date."""
    entries = union_resources(lake.bronze()).withColumn("is_entry", F.lit(True))
    loaded_pages, unreadable_pages = (
        lake.read(table).select("resource_name", ingestion_date())
        for table in (LOADED_PAGES, UNREADABLE_PAGES)
    )
    return (
        union_all(
            [
                entries,
                loaded_pages,
                unreadable_pages.withColumn("is_unreadable", F.lit(True)),
            ]
        )
        .groupBy("resource_name", "ingestion_date")
        .agg(
            F.count("is_entry").alias("bronze_rows"),
            F.count("resource_id").alias("rows_with_id"),
            F.count("is_unreadable").alias("unreadable_pages"),
        )
    )
