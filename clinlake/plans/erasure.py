"""Erase patients and their records from every layer so that later refreshes can't restore them.

An item is a landed entry, a bronze row or a silver row. Any item that references a requested
patient is erased, along with every item that has the same resource and id, regardless of which
patient it references. These ids are persisted first, so a restarted run can still find them after
the referencing item has been deleted.
"""

import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.concurrency import run_concurrently
from clinlake.frames import create_literal_df, union_all
from clinlake.functions.text import extract_reference_id
from clinlake.operators.payloads import extract_fields, remove_array_elements
from clinlake.operators.skew import lookup_join
from clinlake.plans.gold import refresh_gold
from clinlake.plans.pages import explode_page_entries
from clinlake.plans.upkeep import VerificationError
from clinlake.resources import ID_PATH, PATIENT, RESOURCES, SUBJECT_PATH, Resource
from clinlake.schemas import LANDED_PAGES
from clinlake.sources.lakehouse import PARTITION_PATH_COLUMN, Lakehouse
from clinlake.sources.scratch import (
    MaterializedFrame,
    materialize,
    materialize_with_metrics,
)

ERASED_IDS = "erased_ids"
UNCLEANED_PAGES = "uncleaned_pages"

_ITEM_KEY = ["resource_name", "item_id"]
_PAGE_KEY = ["file_path", "extraction_timestamp"]
_BODY_KEY = [*_PAGE_KEY, "body_hash"]
_GROUP_COLUMNS = {"layer": "string", "resource_name": "string"}
_LAYERS = ("landed", "bronze", "silver", "gold")

log = logging.getLogger(__name__)


def erase_patients(lake: Lakehouse, patients: DataFrame, as_of: date) -> DataFrame:
    """Erase the patients with the given `patient_id` values, rebuild gold, and report item counts.

    Returns `items_before` and `items_after` per layer and resource. Unreadable pages can't be
    cleaned and are listed in `uncleaned_pages`. Page files in landing folders aren't modified, and
    tables derived by other jobs must be rebuilt. Upstream of gold, only the partitions or files
    that contain an erased item are rewritten.

    The library never deletes files from earlier runs. Stale copies are moved out of the tables, and
    a warning lists the folders that the lakehouse owner must delete to complete the erasure.
    """
    patient_ids = materialize_with_metrics(
        patients.selectExpr("patient_id AS named").dropna().distinct(), "listed"
    )
    items_before = _build_item_inventory(lake)
    counts_before = materialize(
        _count_items(lake, items_before, "items_before"), "counts"
    )
    matched = lookup_join(items_before, patient_ids, ["named"], "semi")
    erased_ids = _record_erased_ids(
        lake, matched.select(*_ITEM_KEY).dropna().distinct()
    )
    to_erase = materialize(
        matched.unionByName(lookup_join(items_before, erased_ids, _ITEM_KEY, "semi")),
        "erased",
    )

    paths_by_table = defaultdict(list)
    for table, path in (
        to_erase.select("table_name", PARTITION_PATH_COLUMN).distinct().collect()
    ):
        paths_by_table[table].append(path)

    def erase_from_table(
        table: str, to_items: Callable[[DataFrame], DataFrame]
    ) -> None:
        rows = lake.rows_at(lake.describe(table), paths_by_table[table])
        unmatched = lookup_join(to_items(rows), patient_ids, ["named"], "anti")
        retained_rows = lookup_join(unmatched, erased_ids, _ITEM_KEY, "anti").select(
            *rows.columns
        )
        lake.rewrite(table, paths_by_table[table], retained_rows)

    jobs = [
        partial(erase_from_table, table, partial(to_items, resource))
        for resource in RESOURCES
        for _, table, to_items in _iter_resource_tables(resource)
        if table in paths_by_table
    ]
    if LANDED_PAGES in paths_by_table:
        landed_entries = to_erase.filter("layer = 'landed'")
        jobs.append(
            partial(
                _erase_from_pages, lake, landed_entries, paths_by_table[LANDED_PAGES]
            )
        )
    run_concurrently(lake.spark, *jobs)
    refresh_gold(lake, as_of)

    items_after = _build_item_inventory(lake)
    _verify_erasure(lake, items_after, patient_ids)
    if stale_folders := lake.discard_leftovers():
        log.warning("to complete the erasure, delete %s", " and ".join(stale_folders))
    return counts_before.join(
        _count_items(lake, items_after, "items_after"), list(_GROUP_COLUMNS)
    )


def _iter_resource_tables(resource: Resource):
    yield "bronze", resource.bronze_table, _bronze_items
    yield "silver", resource.silver_table, _silver_items


def _with_payload_ids(rows: DataFrame) -> DataFrame:
    """Add `item_id` and the referenced patient id (`named`). Requires a `resource_name` column."""
    parsed = extract_fields(
        rows, "resource_json", {"own_id": ID_PATH, "subject": SUBJECT_PATH}
    )
    item_id = F.coalesce("own_id", "resource_id")
    is_patient = F.col("resource_name") == PATIENT.name
    patient_id = F.when(is_patient, item_id).otherwise(
        extract_reference_id("subject", PATIENT.name)
    )
    return parsed.withColumns({"item_id": item_id, "named": patient_id})


def _bronze_items(resource: Resource, rows: DataFrame) -> DataFrame:
    return _with_payload_ids(rows.withColumn("resource_name", F.lit(resource.name)))


def _silver_items(resource: Resource, rows: DataFrame) -> DataFrame:
    key = F.col(resource.key)
    patient_id = (
        extract_reference_id("patient_reference", PATIENT.name)
        if resource.is_fact
        else key
    )
    return rows.withColumns(
        {"resource_name": F.lit(resource.name), "item_id": key, "named": patient_id}
    )


def _build_item_inventory(lake: Lakehouse) -> DataFrame:
    """List every item's keys and location, without payloads. Unreadable pages get their own layer."""
    entries = explode_page_entries(_with_body_hash(lake.located(LANDED_PAGES)))
    landed_items = _with_payload_ids(
        entries.filter("entry_index >= 0 OR NOT readable")
    ).selectExpr(
        "IF(readable, 'landed', 'unreadable') AS layer",
        f"'{LANDED_PAGES}' AS table_name",
        *(PARTITION_PATH_COLUMN, *_ITEM_KEY, "named", *_BODY_KEY, "entry_index"),
    )
    table_items = (
        to_items(resource, lake.located(table)).selectExpr(
            f"'{layer}' AS layer",
            f"'{table}' AS table_name",
            PARTITION_PATH_COLUMN,
            *_ITEM_KEY,
            "named",
        )
        for resource in RESOURCES
        for layer, table, to_items in _iter_resource_tables(resource)
    )
    return materialize(union_all([landed_items, *table_items]), "items")


def _record_erased_ids(lake: Lakehouse, ids: DataFrame) -> MaterializedFrame:
    """Append new ids to `erased_ids` and return the full table."""
    lake.create(ERASED_IDS, dict.fromkeys(_ITEM_KEY, "string"))
    lake.append(ERASED_IDS, ids.join(lake.read(ERASED_IDS), _ITEM_KEY, "anti"))
    return materialize_with_metrics(lake.read(ERASED_IDS), "erased_ids")


def _with_body_hash(pages: DataFrame) -> DataFrame:
    """Add `body_hash` to distinguish responses that landed with the same path and timestamp."""
    return pages.withColumn("body_hash", F.xxhash64("body"))


def _erase_from_pages(
    lake: Lakehouse, erased: DataFrame, places: Sequence[str]
) -> None:
    stored_pages = lake.rows_at(lake.describe(LANDED_PAGES), places)
    entry_indexes = erased.groupBy(*_BODY_KEY).agg(
        F.collect_set("entry_index").alias("erased")
    )
    pages = lookup_join(
        _with_body_hash(stored_pages),
        materialize_with_metrics(entry_indexes, "entries"),
        _BODY_KEY,
    )
    cleaned_body = remove_array_elements("body", "entry", "erased")
    body = F.when(F.isnull("erased"), F.col("body")).otherwise(cleaned_body)
    lake.rewrite(
        LANDED_PAGES,
        places,
        pages.withColumn("body", body).select(*stored_pages.columns),
    )


def _verify_erasure(
    lake: Lakehouse, items: DataFrame, patient_ids: MaterializedFrame
) -> None:
    if remaining_count := lookup_join(items, patient_ids, ["named"], "semi").count():
        raise VerificationError(f"{remaining_count} items still name an erased patient")
    lake.replace(
        UNCLEANED_PAGES, items.filter("layer = 'unreadable'").select(*_PAGE_KEY)
    )
    if unreadable_count := lake.read(UNCLEANED_PAGES).count():
        log.warning(
            "%d unreadable pages can't be cleaned; see %s",
            unreadable_count,
            UNCLEANED_PAGES,
        )


def _count_items(lake: Lakehouse, items: DataFrame, count_column: str) -> DataFrame:
    gold_items = (
        lake.read(r.gold_table).selectExpr(
            "'gold' AS layer", f"'{r.name}' AS resource_name"
        )
        for r in RESOURCES
        if lake.exists(r.gold_table)
    )
    counts = (
        union_all([items, *gold_items])
        .groupBy(*_GROUP_COLUMNS)
        .agg(F.count("*").alias(count_column))
    )
    groups = [(layer, resource.name) for layer in _LAYERS for resource in RESOURCES]
    return (
        create_literal_df(lake.spark, groups, _GROUP_COLUMNS)
        .join(counts, list(_GROUP_COLUMNS), "left")
        .fillna(0)
    )
