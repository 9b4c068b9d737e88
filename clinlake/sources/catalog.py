"""Parquet tables in the Spark catalog."""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from clinlake.schemas import Columns, to_ddl, quoted


class TableMetadata(NamedTuple):
    """A table's storage location, full schema and partition columns."""

    location: str
    columns: Columns
    partitioning: Sequence[str] = ()


def describe_table(spark: SparkSession, name: str) -> TableMetadata:
    """Return the catalog metadata for a table, which must be non-bucketed Parquet."""
    details = json.loads(spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").collect()[0][0])
    if details.get("provider", "").lower() != "parquet" or "num_buckets" in details:
        raise ValueError(f"{name} is no Parquet table without buckets")
    columns = dict(spark.table(name).dtypes)
    return TableMetadata(
        details["location"], columns, details.get("partition_columns", [])
    )


def create_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {_literal(location)}"
    )


def register_external_table(
    spark: SparkSession, name: str, table: TableMetadata
) -> None:
    """Register a folder as an external table and recover its partitions."""
    _create(spark, name, table)
    if table.partitioning:
        spark.catalog.recoverPartitions(name)


def create_or_evolve_table(
    spark: SparkSession, name: str, table: TableMetadata, is_empty: bool
) -> None:
    """Create a table or add missing columns. If `is_empty`, recreate it on any metadata change."""
    if not spark.catalog.tableExists(name):
        return _create(spark, name, table)
    existing = describe_table(spark, name)
    if is_empty and existing != table:
        spark.sql(f"DROP TABLE {name}")
        _create(spark, name, table)
    elif new_columns := {
        col: dtype
        for col, dtype in table.columns.items()
        if col not in existing.columns
    }:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({to_ddl(new_columns)})")


def _create(spark: SparkSession, name: str, table: TableMetadata) -> None:
    partition_columns = ", ".join(map(quoted, table.partitioning))
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({to_ddl(table.columns)}) USING parquet"
        f" {f'PARTITIONED BY ({partition_columns})' if partition_columns else ''}"
        f" LOCATION {_literal(table.location)}"
    )


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
