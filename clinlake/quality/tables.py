"""Data quality checks between pipeline stages: table existence, row counts, and key integrity."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.frames import (
    PerResource,
    create_empty_df,
    create_literal_df,
    union_resources,
    union_all,
)
from clinlake.resources import PATIENT, RESOURCES
from clinlake.schemas import BRONZE_TABLES, EXECUTION_LOG, GOLD_TABLES, SILVER_TABLES
from clinlake.sources.catalog import create_database, register_external_table
from clinlake.sources.lakehouse import Lakehouse

TABLE_LAYERS = {
    **dict.fromkeys(BRONZE_TABLES, "bronze"),
    EXECUTION_LOG: "log",
    **dict.fromkeys(SILVER_TABLES, "silver"),
    **dict.fromkeys(GOLD_TABLES, "gold"),
}

# Downstream stages read these layers; the others are recreated if missing.
REQUIRED_LAYERS = ("bronze", "silver")

log = logging.getLogger(__name__)


def build_table_inventory(lake: Lakehouse) -> DataFrame:
    """Return one row per expected table with its existence, row count, and severity if missing.

    Existence is checked in the catalog. Exports aren't registered there, so every table that the
    lakehouse can read is first registered in a scratch database.
    """
    spark, scratch_lake = lake.spark, lake.copy([])
    create_database(spark, scratch_lake.database, scratch_lake.root)
    for table in TABLE_LAYERS:
        if table_info := lake.describe(table):
            register_external_table(spark, scratch_lake.name(table), table_info)

    def build_inventory_row(table: str, layer: str) -> DataFrame:
        exists = spark.catalog.tableExists(scratch_lake.name(table))
        verdict = "ok" if exists else "error" if layer in REQUIRED_LAYERS else "warning"
        df = (
            spark.table(scratch_lake.name(table))
            if exists
            else spark.range(1, numPartitions=1)
        )
        return df.selectExpr(
            f"'{table}' AS table_name",
            f"'{layer}' AS layer",
            f"{exists} AS present",
            f"{'count(*)' if exists else 'bigint(NULL)'} AS row_count",
            f"'{verdict}' AS verdict",
        )

    return union_all(
        build_inventory_row(table, layer) for table, layer in TABLE_LAYERS.items()
    )


def count_table_rows(
    lake: Lakehouse, table_layers: Mapping[str, str] = TABLE_LAYERS
) -> DataFrame:
    """Count the rows of each table, read by catalog name, and the current rows of silver tables."""
    return union_all(
        lake.spark.table(lake.name(table)).selectExpr(
            f"'{table}' AS table_name",
            f"'{layer}' AS layer",
            "count(*) AS row_count",
            f"{'count_if(is_current)' if layer == 'silver' else 'bigint(NULL)'} AS current_rows",
        )
        for table, layer in table_layers.items()
    )


def compute_silver_quality(silver_dfs: PerResource) -> DataFrame:
    """Count rows by `is_current`, null keys, and duplicate current keys per table in one pass."""
    metric_predicates = {
        "total_records": "true",
        "current_records": "is_current",
        "historical_records": "NOT is_current",
        "unflagged_records": "is_current IS NULL",
        "null_key_records": "key IS NULL",
    }
    key_flag_dfs = {
        r: df.selectExpr(f"{r.key} AS key", "is_current")
        for r, df in silver_dfs.items()
    }
    key_counts_df = (
        union_resources(key_flag_dfs)
        # Collapse all non-current rows into one group to avoid shuffling their keys.
        .groupBy(
            "resource_name", F.expr("IF(is_current, key, NULL) AS current_key")
        ).agg(
            *(
                F.expr(f"count_if({predicate}) AS {name}")
                for name, predicate in metric_predicates.items()
            )
        )
    )
    all_resources_df = create_literal_df(
        key_counts_df.sparkSession,
        [(resource.name,) for resource in silver_dfs],
        {"resource_name": "string"},
    )
    return (
        union_all([key_counts_df, all_resources_df])
        .groupBy("resource_name")
        .agg(
            *(
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in metric_predicates
            ),
            F.expr("count_if(current_records > 1) AS duplicate_current_ids"),
        )
    )


def compute_gold_quality(lake: Lakehouse) -> DataFrame:
    """Count rows, null ids and duplicate ids per gold table. Counts are null for missing tables."""
    key_by_table = {resource.gold_table: resource.key for resource in RESOURCES}
    id_dfs = [create_empty_df(lake.spark, {"table_name": "string", "id": "string"})]
    initial_counts = dict.fromkeys(GOLD_TABLES, 0)
    for table in GOLD_TABLES:
        if lake.exists(table):
            key = key_by_table.get(table, PATIENT.key)
            id_dfs.append(
                lake.read(table).selectExpr(f"'{table}' AS table_name", f"{key} AS id")
            )
        else:
            log.warning("%s is missing in %s", table, lake.root)
            initial_counts[table] = None
    all_tables_df = create_literal_df(
        lake.spark,
        list(initial_counts.items()),
        {"table_name": "string", "count": "bigint"},
    )
    return (
        union_all(
            [union_all(id_dfs).groupBy("table_name", "id").count(), all_tables_df]
        )
        .groupBy("table_name")
        .agg(
            F.sum("count").alias("total_records"),
            F.expr("sum(count) FILTER (WHERE id IS NULL) AS null_ids"),
            F.expr("sum(int(count > 1)) AS duplicate_ids"),
        )
    )
