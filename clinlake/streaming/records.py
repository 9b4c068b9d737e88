"""Maintain version, latest-record and history tables from any resource's bronze stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clinlake.functions.times import month_of
from clinlake.operators.history import build_successive_versions
from clinlake.operators.skew import lookup_join
from clinlake.plans.records import (
    RECENCY_COLUMNS,
    clean_records,
    get_latest_daily_records,
    parse_keyed_payloads,
    get_latest_payloads,
)
from clinlake.plans.silver import (
    materialize_versions,
    read_current_state,
    write_history,
)
from clinlake.plans.upsert import upsert
from clinlake.resources import Resource
from clinlake.schemas import PARTITION_COLUMN, record_columns, silver_columns
from clinlake.sources.lakehouse import Lakehouse, ProgressMarker
from clinlake.sources.scratch import materialize_with_metrics
from clinlake.streaming.dedup import deduplicate_stream
from clinlake.streaming.sinks import append_to, each_batch


def versions_table(resource: Resource) -> str:
    return f"{resource.name.lower()}_versions"


def latest_table(resource: Resource) -> str:
    return f"{resource.name.lower()}_latest"


def collect_versions(
    bronze: DataFrame, lake: Lakehouse, resource: Resource
) -> DataStreamWriter:
    """Append versions deduplicated on id and last-updated time, keeping the first payload seen."""
    version_keys = [resource.key, "resource_last_updated"]
    payloads = parse_keyed_payloads(bronze, resource.key, {}).select(
        *version_keys, "resource_json", "extraction_timestamp"
    )
    return append_to(
        deduplicate_stream(payloads, version_keys), lake, versions_table(resource)
    )


def keep_latest(
    bronze: DataFrame, lake: Lakehouse, resource: Resource
) -> DataStreamWriter:
    """Upsert the latest record for each id, ignoring late-arriving older records.

    The stream is stateless: each batch is compared with the stored rows, using payloads to break ties.
    """
    table = latest_table(resource)
    key = resource.key
    recency = F.struct(*RECENCY_COLUMNS)
    lake.create(
        table,
        {
            **record_columns(resource),
            "resource_json": "string",
            PARTITION_COLUMN: "string",
        },
    )

    def upsert_batch(batch: DataFrame, marker: ProgressMarker) -> None:
        payloads = get_latest_payloads(batch, key, resource.paths)
        latest = materialize_with_metrics(
            clean_records(payloads, resource, keep=["resource_json"]), "latest"
        )
        existing = lookup_join(lake.read(table), latest.select(key), [key], "semi")
        joined = latest.rows.join(
            existing.select(key, recency.alias("rival")), key, "left"
        )
        newer_records = joined.filter(F.isnull("rival") | (recency > F.col("rival")))
        updates = materialize_with_metrics(
            newer_records.drop("rival").withColumn(
                PARTITION_COLUMN, month_of("ingestion_date")
            ),
            "winners",
        )
        upsert(lake, table, updates.rows, updates.select(key), marker)

    return each_batch(bronze, lake, table, upsert_batch)


def extend_history(
    bronze: DataFrame, lake: Lakehouse, resource: Resource
) -> DataStreamWriter:
    """Merge the stream into the silver SCD Type 2 table, adding a version for each day with a change.

    Batches must contain complete UTC extraction days, in order. Each batch is merged in one pass,
    with the same result as merging day by day. A batch with only new keys rewrites no existing data.
    """
    lake.create(
        resource.silver_table, {**silver_columns(resource), PARTITION_COLUMN: "string"}
    )

    def merge_batch(batch: DataFrame, marker: ProgressMarker) -> None:
        records = materialize_with_metrics(
            get_latest_daily_records(batch, resource), "records"
        )
        current_state = read_current_state(lake, resource, records.select(resource.key))
        new_versions = materialize_versions(
            build_successive_versions(
                records.rows, current_state, resource.key, "loaded_at"
            )
        )
        if new_versions.count:
            write_history(lake, resource, new_versions, "version_number = 1", marker)

    return each_batch(bronze, lake, resource.silver_table, merge_batch)
