"""Merge bronze into the silver tables, which keep full record history (SCD Type 2)."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.concurrency import map_concurrently
from clinlake.frames import PerResource, create_literal_df, union_resources, union_all
from clinlake.functions.times import to_utc, month_of, utc_date
from clinlake.operators.history import (
    with_version_columns,
    classify_changes,
    close_versions,
    get_current_state,
)
from clinlake.operators.skew import is_broadcastable, refine_size_estimate
from clinlake.plans.records import get_latest_records
from clinlake.quality.tables import compute_silver_quality
from clinlake.resources import RESOURCES, Resource
from clinlake.schemas import (
    BRONZE_TABLES,
    CLOSED_PARTITION,
    PARTITION_COLUMN,
    silver_columns,
)
from clinlake.sources.lakehouse import (
    PARTITION_PATH_COLUMN,
    Lakehouse,
    ProgressMarker,
    current_rows,
)
from clinlake.sources.scratch import (
    MaterializedFrame,
    observe_metrics,
    materialize_with_metrics,
)

_WRITER = "bronze"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeResult:
    """The result of merging one resource into silver.

    `examined` holds the bronze rows scanned, `changes` the inserted versions, and `before` the
    silver table's pre-merge fingerprint. The last two are None if no comparison ran: on an initial
    load, or when bronze had no new data. `rewritten` holds the pre-merge rows of the partitions in
    which versions were closed.
    """

    resource: Resource
    examined: DataFrame
    source_keys: int = 0
    new_keys: int = 0
    changed_keys: int = 0
    changes: MaterializedFrame | None = None
    before: str | None = None
    rewritten: DataFrame | None = None


def refresh_silver(
    lake: Lakehouse, run_time: datetime, full: bool = False
) -> list[MergeResult]:
    """Merge all four resources concurrently. Nothing is written if a bronze table is missing."""
    lake.require(*BRONZE_TABLES)
    return map_concurrently(
        lake.spark, lambda r: merge_resource(lake, r, run_time, full), RESOURCES
    )


def merge_resource(
    lake: Lakehouse, resource: Resource, run_time: datetime, full: bool = False
) -> MergeResult:
    """Merge a resource's bronze table into its silver table, creating the latter if needed.

    Superseded versions are closed and new ones inserted in one atomic write, so a restart never
    sees a key without its current row. Only bronze files written since the last merge count as new
    data; use a `full` merge after copying in older files or modifying silver externally.
    """
    table = resource.silver_table
    bronze = lake.scan(resource.bronze_table)
    watermark = lake.position(table, _WRITER)
    is_incremental = watermark is not None and not full
    new_watermark, earliest_extraction = _get_new_file_watermarks(
        bronze, watermark if is_incremental else None
    )
    marker = ProgressMarker(_WRITER, new_watermark or 0)
    if not lake.exists(table):
        result = _run_initial_load(lake, resource, bronze, to_utc(run_time), marker)
    elif not is_incremental:
        result = _merge_changes(
            lake, resource, bronze, to_utc(run_time), marker, has_few_keys=False
        )
    elif earliest_extraction is None:
        result = MergeResult(resource, bronze.limit(0))
    else:
        # Even if a row arrives days late, only rows extracted no earlier than it can supersede it.
        cutoff = F.timestamp_micros(F.lit(earliest_extraction))
        pruned_df = bronze.filter(
            F.col("ingestion_date") >= utc_date(cutoff).cast("string")
        )
        recent_df = pruned_df.filter(F.col("extraction_timestamp") >= cutoff)
        result = _merge_changes(
            lake, resource, recent_df, to_utc(run_time), marker, has_few_keys=True
        )
    log.info("%s: %d new, %d changed", table, result.new_keys, result.changed_keys)
    return result


def with_partition_column(history: DataFrame) -> DataFrame:
    """Partition current rows by effective start month and put closed rows in their own partition.

    Most changes affect recent records, so a merge rarely rewrites older months. Closed rows are
    never rewritten.
    """
    month = F.coalesce(month_of("effective_start_date"), F.lit("undated"))
    return history.withColumn(
        PARTITION_COLUMN, F.when(F.col("is_current"), month).otherwise(CLOSED_PARTITION)
    )


def materialize_versions(versions: DataFrame) -> MaterializedFrame:
    """Materialize new versions for `write_history`.

    The `places` metric collects the partition paths of the rows they replace.
    """
    return materialize_with_metrics(
        versions,
        "versions",
        places=F.array_distinct(F.flatten(F.collect_set("places"))),
    )


def write_history(
    lake: Lakehouse,
    resource: Resource,
    versions: MaterializedFrame,
    close_condition: str,
    marker: ProgressMarker,
) -> DataFrame | None:
    """Insert `versions` and close the current rows of those matching `close_condition`.

    Only partitions containing rows to close are rewritten. Return their previous rows, or None if
    no partition was rewritten.
    """
    table = resource.silver_table
    partitions = versions.measures["places"]
    output_dfs = [versions.rows.select(*silver_columns(resource))]
    if partitions := lake.places_to_rewrite(table, partitions):
        keys_to_close = versions.filter(close_condition).select(
            resource.key, "created_timestamp AS closed_at"
        )
        existing_df = lake.rows_at(lake.describe(table), partitions)
        output_dfs.insert(0, close_versions(existing_df, keys_to_close, resource.key))
    previous_metadata = lake.rewrite(
        table, partitions, with_partition_column(union_all(output_dfs)), marker
    )
    return lake.rows_at(previous_metadata, partitions) if partitions else None


def build_merge_report(
    lake: Lakehouse, merge_results: Sequence[MergeResult]
) -> DataFrame:
    """Return bronze row counts, key counts and silver quality metrics for each merged resource."""
    count_columns = ("source_keys", "new_keys", "changed_keys")
    key_counts = create_literal_df(
        lake.spark,
        [
            (result.resource.name, *(getattr(result, name) for name in count_columns))
            for result in merge_results
        ],
        {"resource_name": "string", **dict.fromkeys(count_columns, "bigint")},
    )
    bronze_counts = union_resources(
        {
            result.resource: result.examined.selectExpr("count(*) AS bronze_rows")
            for result in merge_results
        }
    )
    quality_metrics = compute_silver_quality(lake.silver()).drop("unflagged_records")
    return bronze_counts.join(key_counts, "resource_name").join(
        quality_metrics, "resource_name"
    )


def preview_changes(bronze: PerResource, silver: PerResource) -> DataFrame:
    """Dry-run a merge, classifying each key as new, reopened, changed, unchanged or absent."""
    change_kind_expr = """CASE WHEN record_hash IS NULL THEN 'absent'
                   WHEN current_rows IS NULL THEN 'new'
                   WHEN current_rows = 0 THEN 'reopened'
                   WHEN record_hash = current_hash THEN 'unchanged' ELSE 'changed' END"""

    def preview_resource(resource: Resource) -> DataFrame:
        return (
            get_latest_records(bronze[resource], resource)
            .join(
                get_current_state(silver[resource], resource.key), resource.key, "full"
            )
            .filter("record_hash IS NOT NULL OR current_rows > 0")
            .selectExpr(
                f"{resource.key} AS business_key",
                f"{change_kind_expr} AS change_kind",
                "record_hash AS source_hash",
                "coalesce(current_rows, 0) AS current_rows",
            )
        )

    return union_resources(
        {resource: preview_resource(resource) for resource in bronze}
    )


def read_current_state(
    lake: Lakehouse, resource: Resource, keys: MaterializedFrame | None = None
) -> DataFrame:
    """Apply `get_current_state` to the current rows, collecting their partition paths as `places`.

    If `keys` is given and small enough to broadcast, filter to those keys before the shuffle.
    """
    current_df = current_rows(lake.located(resource.silver_table))
    if keys and is_broadcastable(keys := refine_size_estimate(keys)):
        current_df = current_df.join(F.broadcast(keys.rows), resource.key, "semi")
    return get_current_state(
        current_df, resource.key, F.collect_set(PARTITION_PATH_COLUMN).alias("places")
    )


def _get_new_file_watermarks(
    bronze: DataFrame, watermark: int | None
) -> tuple[int | None, int | None]:
    """Return the latest file modification time and earliest extraction time, in epoch microseconds.

    Only files modified after `watermark` are considered, or all files if it is None.
    """
    modified_at = F.unix_micros("_metadata.file_modification_time")
    new_df = bronze if watermark is None else bronze.filter(modified_at > watermark)
    return new_df.select(
        F.max(modified_at), F.min(F.unix_micros("extraction_timestamp"))
    ).collect()[0]


def _run_initial_load(
    lake: Lakehouse,
    resource: Resource,
    bronze: DataFrame,
    run_time: datetime,
    marker: ProgressMarker,
) -> MergeResult:
    versions = with_version_columns(
        get_latest_records(bronze, resource), F.lit(run_time)
    )
    versions, metrics = observe_metrics(
        versions, source_keys=F.count("*"), new_keys=F.count("*")
    )
    lake.replace(resource.silver_table, with_partition_column(versions), marker)
    return MergeResult(resource, bronze, **metrics.get)


def _merge_changes(
    lake: Lakehouse,
    resource: Resource,
    bronze: DataFrame,
    run_time: datetime,
    marker: ProgressMarker,
    has_few_keys: bool,
) -> MergeResult:
    records = get_latest_records(bronze, resource)
    keys = None
    if has_few_keys:
        latest = materialize_with_metrics(records, "records")
        records = latest.rows
        keys = latest.select(resource.key)
    classified_df, metrics = observe_metrics(
        classify_changes(
            records, read_current_state(lake, resource, keys), resource.key
        ),
        source_keys=F.count("*"),
        new_keys=F.expr("count_if(change = 'new')"),
        changed_keys=F.expr("count_if(change = 'changed')"),
    )
    versions = with_version_columns(
        classified_df.filter("change != 'unchanged'"), F.lit(run_time)
    )
    changes = materialize_versions(versions)
    previous_fingerprint = lake.fingerprint(resource.silver_table)
    previous_df = write_history(lake, resource, changes, "change = 'changed'", marker)
    return MergeResult(
        resource,
        bronze,
        **metrics.get,
        changes=changes,
        before=previous_fingerprint,
        rewritten=previous_df,
    )
