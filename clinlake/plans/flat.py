"""Flatten full bronze payloads into relational tables to expose fields that silver omits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.concurrency import map_concurrently
from clinlake.frames import create_literal_df
from clinlake.operators.flatten import (
    FlatTable,
    infer_variant_schema,
    flatten_to_tables,
    format_json_path,
)
from clinlake.operators.payloads import is_json_object
from clinlake.resources import RESOURCES, Resource
from clinlake.sources.lakehouse import Lakehouse
from clinlake.sources.scratch import materialize, observe_metrics

FLAT_DICTIONARY = "flat_dictionary"

_DICTIONARY_COLUMNS = {
    "table_name": "string",
    "parent_table": "string",
    "column_name": "string",
    "data_type": "string",
    "is_key": "boolean",
    "json_path": "string",
    "row_count": "bigint",
    "filled_rows": "bigint",
}


def flatten_bronze(lake: Lakehouse) -> DataFrame:
    """Write `flat_<resource>` and its child tables, and return a data dictionary of their columns.

    Payloads are deduplicated and keyed by hash, which keeps every version but drops duplicates from
    the lookback window. Text that isn't a JSON object is stored as is in `unparsed_json`.
    """
    plans = map_concurrently(
        lake.spark, lambda resource: _plan_tables(lake, resource), RESOURCES
    )
    tables = [table for plan in plans for table in plan]
    entries_per_table = map_concurrently(
        lake.spark, lambda table: _write_flat_table(lake, table), tables
    )
    entries = [entry for table_entries in entries_per_table for entry in table_entries]
    lake.replace(
        FLAT_DICTIONARY, create_literal_df(lake.spark, entries, _DICTIONARY_COLUMNS)
    )
    return lake.read(FLAT_DICTIONARY)


def _plan_tables(lake: Lakehouse, resource: Resource) -> list[FlatTable]:
    payloads = (
        lake.read(resource.bronze_table)
        .groupBy("resource_json")
        .agg(
            F.count("*").alias("copies"),
            F.max("extraction_timestamp").alias("last_extracted"),
        )
    )
    documents = payloads.selectExpr(
        "sha2(resource_json, 256) AS payload_sha256",
        "copies",
        "last_extracted",
        f"IF({is_json_object('resource_json')}, try_parse_json(resource_json), NULL) AS document",
        "IF(document IS NULL, resource_json, NULL) AS unparsed_json",
    )
    documents = materialize(documents, "documents")
    schema = infer_variant_schema(documents, "document")
    table_name = f"flat_{resource.name.lower()}"
    return flatten_to_tables(
        documents, "document", schema, table_name, ["payload_sha256"]
    )


def _write_flat_table(lake: Lakehouse, table: FlatTable) -> list[tuple]:
    counts = F.array(F.count("*"), *map(F.count, table.rows.columns))
    observed_df, observation = observe_metrics(table.rows, counts=counts)
    lake.replace(table.name, observed_df)
    row_count, *non_null_counts = observation.get["counts"]
    json_paths = {name: format_json_path(path) for name, path in table.paths.items()}
    return [
        (
            table.name,
            table.parent,
            name,
            data_type,
            name in table.keys,
            json_paths.get(name),
            row_count,
            count,
        )
        for (name, data_type), count in zip(table.rows.dtypes, non_null_counts)
    ]
