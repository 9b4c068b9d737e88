"""Recovery drills that inject failures on real tables to verify that the daily job can restart."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from clinlake.plans.refresh import refresh_lakehouse
from clinlake.plans.report import RunReport
from clinlake.resources import ENCOUNTER
from clinlake.schemas import EXECUTION_LOG, PATIENT_SUMMARY
from clinlake.sources.lakehouse import Lakehouse

# One failure per stage: after the bronze appends, during the merges, and halfway through gold.
FAILURE_POINTS = ([EXECUTION_LOG], [ENCOUNTER.silver_table], [PATIENT_SUMMARY])

log = logging.getLogger(__name__)


class InjectedFailure(RuntimeError):
    """Raised to deliberately abort a run during a recovery drill."""


class FaultInjectingLakehouse(Lakehouse):
    """A lakehouse that fails after staging a `stop_before` table but before committing it."""

    def __init__(self, lake: Lakehouse, *stop_before: str):
        vars(self).update(vars(lake), stop_before=stop_before)

    def commit(self, table: str, *args, **kwargs) -> str:
        if table in self.stop_before:
            raise InjectedFailure(f"stopped before committing {table}")
        return super().commit(table, *args, **kwargs)


def refresh_with_failures(
    lake: Lakehouse,
    pages: DataFrame,
    run_time: datetime,
    stops: Sequence[Sequence[str]] = FAILURE_POINTS,
) -> list[RunReport]:
    """Run the daily job with an injected failure per table set in `stops`, then to completion.

    The stored tables are the only state shared between runs. Returns the report of every run.
    """
    reports = []
    for tables in (*stops, []):
        failing_lake = FaultInjectingLakehouse(lake, *tables)
        try:
            refresh_lakehouse(failing_lake, pages, run_time, deliver=reports.append)
        except InjectedFailure as exc:
            log.info("%s; restarting", exc)
    return reports


def verify_idempotent_refresh(
    lake: Lakehouse, pages: DataFrame, run_time: datetime
) -> None:
    """Rerun the daily job and raise if any table changes."""
    fingerprints = {table: lake.fingerprint(table) for table in lake.tables()}
    refresh_lakehouse(lake, pages, run_time)
    if changed := [
        name
        for name in lake.tables()
        if lake.fingerprint(name) != fingerprints.get(name)
    ]:
        raise RuntimeError(f"a run after completion changed {', '.join(changed)}")
