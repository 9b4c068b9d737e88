"""Table maintenance jobs: quarantine, compaction, repair and backfill."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.concurrency import map_concurrently
from clinlake.frames import PerResource, union_resources
from clinlake.operators.history import rebuild_version_chains, build_successive_versions
from clinlake.operators.ranking import latest_per_key
from clinlake.plans.records import get_latest_daily_records
from clinlake.plans.silver import with_partition_column
from clinlake.quality.bronze import with_rejection_reason
from clinlake.resources import RESOURCES, Resource
from clinlake.sources.catalog import TableMetadata
from clinlake.sources.lakehouse import ALL_PARTITIONS, Lakehouse

QUARANTINE = "bronze_quarantine"


class VerificationError(RuntimeError):
    """Raised when staged data fails validation and is not committed."""


def accepted_table_name(resource: Resource) -> str:
    return f"{resource.bronze_table}_accepted"


def compacted_table_name(resource: Resource) -> str:
    return f"{resource.bronze_table}_compacted"


def quarantine_bronze(lake: Lakehouse) -> DataFrame:
    """Split bronze into accepted and quarantine tables in one pass; return the quarantined rows."""
    validated_df = with_rejection_reason(union_resources(lake.bronze()))
    routed_df = validated_df.selectExpr(
        "*", "IF(reason IS NULL, resource_name, 'rejected') AS route"
    )
    staging_path = lake.stage(QUARANTINE, routed_df, by=["route"]).location

    bronze_schema = dict(validated_df.drop("resource_name", "reason").dtypes)
    for resource in RESOURCES:
        accepted_metadata = TableMetadata(
            f"{staging_path}/route={resource.name}", bronze_schema
        )
        lake.commit(accepted_table_name(resource), accepted_metadata, ALL_PARTITIONS)
    lake.commit(
        QUARANTINE,
        TableMetadata(f"{staging_path}/route=rejected", dict(validated_df.dtypes)),
        ALL_PARTITIONS,
    )
    return lake.read(QUARANTINE)


def deduplicate_payloads(bronze: DataFrame) -> DataFrame:
    """Return one row per distinct payload, with its latest extraction lineage and duplicate counts.

    Counts are aggregated by hash, so the payloads themselves are shuffled only once.
    """
    sha256 = F.sha2("resource_json", 256)
    hashed_df = bronze.withColumn("digest", F.unhex(sha256))
    duplicate_stats = hashed_df.groupBy("digest").agg(
        F.min("resource_id").alias("resource_id"),
        F.count("*").alias("copies"),
        F.count_distinct("extraction_timestamp").alias("runs"),
        F.min("extraction_timestamp").alias("first_extracted"),
    )
    lineage_columns = [
        "extraction_timestamp",
        "api_url_or_params",
        "source_page",
        "resource_type",
    ]
    latest = latest_per_key(hashed_df.drop("resource_id"), ["digest"], lineage_columns)
    return latest.join(duplicate_stats, "digest").select(
        *bronze.columns,
        sha256.alias("payload_sha256"),
        "copies",
        "runs",
        "first_extracted",
    )


def compact_bronze(lake: Lakehouse) -> PerResource:
    """Write and return a compacted table per resource, each verified against its bronze table."""

    def compact_resource(resource: Resource) -> DataFrame:
        bronze = lake.read(resource.bronze_table)
        table = compacted_table_name(resource)
        staged = lake.stage(table, deduplicate_payloads(bronze))
        if not payload_checksums_match(bronze, lake.rows_at(staged, ALL_PARTITIONS)):
            raise VerificationError(
                f"compaction of {resource.bronze_table} lost payloads"
            )
        lake.commit(table, staged, ALL_PARTITIONS)
        return lake.read(table)

    return dict(
        zip(RESOURCES, map_concurrently(lake.spark, compact_resource, RESOURCES))
    )


def payload_checksums_match(bronze: DataFrame, compacted: DataFrame) -> bool:
    """Return whether row counts and payload checksums match, weighting compacted rows by `copies`."""
    weighted_df = bronze.selectExpr("resource_json", "-1L AS copies").unionByName(
        compacted.select("resource_json", "copies")
    )
    checksum_expr = "sum(CAST(xxhash64(resource_json) AS decimal(19, 0)) * copies)"
    return not any(weighted_df.selectExpr("sum(copies)", checksum_expr).first())


def repair_history(lake: Lakehouse, resource: Resource) -> DataFrame:
    """Rewrite a silver table so that each key has contiguous versions and one current row."""
    return _replace_history(
        lake,
        resource,
        rebuild_version_chains(lake.read(resource.silver_table), resource.key),
    )


def backfill_history(lake: Lakehouse, resource: Resource) -> DataFrame:
    """Rebuild a silver table from bronze alone, as if a merge had followed each day's ingestion."""
    records = get_latest_daily_records(lake.read(resource.bronze_table), resource)
    versions = build_successive_versions(records, None, resource.key, "loaded_at")
    return _replace_history(lake, resource, versions)


def _replace_history(
    lake: Lakehouse, resource: Resource, versions: DataFrame
) -> DataFrame:
    """Stage, validate and commit `versions` as the new silver table.

    The returned rows include `version_number`, which is excluded from the committed schema.
    """
    table = resource.silver_table
    staged = lake.stage(table, with_partition_column(versions))
    grouped_by_key = lake.rows_at(staged, ALL_PARTITIONS).groupBy(resource.key)
    if (
        not grouped_by_key.agg(F.count_if("is_current").alias("rows"))
        .filter("rows != 1")
        .isEmpty()
    ):
        raise VerificationError(f"a key of the new {table} lacks a single current row")
    table_schema = {
        name: dtype
        for name, dtype in staged.columns.items()
        if name != "version_number"
    }
    lake.commit(table, staged._replace(columns=table_schema), ALL_PARTITIONS)
    return lake.rows_at(
        lake.describe(table)._replace(columns=staged.columns), ALL_PARTITIONS
    )
