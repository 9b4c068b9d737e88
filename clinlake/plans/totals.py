"""Per-patient totals, maintained incrementally from silver merge results."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.frames import create_empty_df, union_all
from clinlake.operators.skew import lookup_join
from clinlake.plans.gold import TOTAL_COLUMN_NAMES, with_fact_totals
from clinlake.plans.silver import MergeResult
from clinlake.plans.upsert import upsert
from clinlake.resources import PATIENT, RESOURCES
from clinlake.schemas import SILVER_TABLES
from clinlake.sources.lakehouse import Lakehouse, ProgressMarker
from clinlake.sources.scratch import materialize_with_metrics

PATIENT_TOTALS = "patient_totals"

_WRITER = "silver"
_DELTA_COLUMN_NAMES = {
    resource: f"{resource.name.lower()}_delta" for resource in TOTAL_COLUMN_NAMES
}
_TOTAL_COLUMNS = {
    "patient_id": "string",
    **dict.fromkeys(TOTAL_COLUMN_NAMES.values(), "bigint"),
}
_CHANGE_COLUMNS = {
    "patient_id": "string",
    "change_kind": "string",
    **dict.fromkeys(
        [*TOTAL_COLUMN_NAMES.values(), *_DELTA_COLUMN_NAMES.values()], "bigint"
    ),
}


class StaleTotalsError(RuntimeError):
    """Raised when the totals have missed a merge and must be rebuilt."""


def rebuild_patient_totals(lake: Lakehouse) -> None:
    """Recompute the totals from all current facts and write one row per current patient."""
    marker = _build_commit_marker(map(lake.fingerprint, SILVER_TABLES))
    patients = lake.current(PATIENT).select("patient_id").distinct()
    lake.replace(
        PATIENT_TOTALS, with_fact_totals(patients, lake.current_facts()), marker
    )


def update_patient_totals(
    lake: Lakehouse, merge_results: Sequence[MergeResult]
) -> DataFrame:
    """Apply the latest merge results to the totals and return the inserted or updated rows.

    Each inserted version increments its patient's total, and each closed version decrements it.
    Only new patients are counted from scratch, as their facts may have arrived earlier.
    Reapplying the same merge results is a no-op.
    """
    current_fingerprints = [lake.fingerprint(table) for table in SILVER_TABLES]
    change_dfs = [create_empty_df(lake.spark, _CHANGE_COLUMNS)]
    if lake.has_mark(PATIENT_TOTALS, _build_commit_marker(current_fingerprints)):
        return change_dfs[0]
    pending = {result.resource: result for result in merge_results if result.changes}
    previous_fingerprints = [
        pending[r].before if r in pending else fp
        for r, fp in zip(RESOURCES, current_fingerprints)
    ]
    if not lake.has_mark(PATIENT_TOTALS, _build_commit_marker(previous_fingerprints)):
        raise StaleTotalsError(
            f"{PATIENT_TOTALS} doesn't show the state before these merges"
        )

    if PATIENT in pending:
        change_dfs.append(_compute_inserted_totals(lake, pending.pop(PATIENT)))
    if pending:
        change_dfs.append(
            _compute_updated_totals(lake.read(PATIENT_TOTALS), pending.values())
        )
    changes = materialize_with_metrics(union_all(change_dfs), "total_changes")
    totals = changes.rows.select(*_TOTAL_COLUMNS)
    upsert(
        lake,
        PATIENT_TOTALS,
        totals,
        changes.select("patient_id"),
        _build_commit_marker(current_fingerprints),
    )
    return changes.rows


def _build_commit_marker(silver_fingerprints: Iterable[str]) -> ProgressMarker:
    return ProgressMarker(_WRITER, " ".join(silver_fingerprints))


def _compute_inserted_totals(lake: Lakehouse, merge_result: MergeResult) -> DataFrame:
    new_patients = merge_result.changes.filter("change = 'new'").select("patient_id")
    facts = {
        resource: lookup_join(
            df.select("patient_id"), new_patients, ["patient_id"], "semi"
        )
        for resource, df in lake.current_facts().items()
    }
    return with_fact_totals(new_patients.rows, facts).selectExpr(
        "*",
        "'inserted' AS change_kind",
        *(
            f"{TOTAL_COLUMN_NAMES[r]} AS {_DELTA_COLUMN_NAMES[r]}"
            for r in TOTAL_COLUMN_NAMES
        ),
    )


def _compute_updated_totals(
    totals: DataFrame, merge_results: Iterable[MergeResult]
) -> DataFrame:
    deltas = (
        union_all(_build_delta_rows(result) for result in merge_results)
        .groupBy("patient_id")
        .agg(*(F.sum(column).alias(column) for column in _DELTA_COLUMN_NAMES.values()))
        .filter(
            " OR ".join(f"{column} != 0" for column in _DELTA_COLUMN_NAMES.values())
        )
    )
    return totals.join(deltas, "patient_id").selectExpr(
        "patient_id",
        "'updated' AS change_kind",
        *(
            f"{TOTAL_COLUMN_NAMES[r]} + {_DELTA_COLUMN_NAMES[r]} AS {TOTAL_COLUMN_NAMES[r]}"
            for r in TOTAL_COLUMN_NAMES
        ),
        *_DELTA_COLUMN_NAMES.values(),
    )


def _build_delta_rows(merge_result: MergeResult) -> DataFrame:
    def to_deltas(df: DataFrame, sign: int) -> DataFrame:
        delta_exprs = (
            f"{sign if r is merge_result.resource else 0} AS {name}"
            for r, name in _DELTA_COLUMN_NAMES.items()
        )
        return df.selectExpr("patient_id", *delta_exprs)

    increments = to_deltas(merge_result.changes.rows, 1)
    key = merge_result.resource.key
    if merge_result.rewritten is None:
        return increments
    changed_keys = merge_result.changes.filter("change = 'changed'").select(key)
    closed_versions = lookup_join(
        merge_result.rewritten.filter("is_current"), changed_keys, [key], "semi"
    )
    return increments.unionByName(to_deltas(closed_versions, -1))
