"""Daily run reporting: the status, duration and failures of each stage."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import astuple, dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from clinlake.frames import create_empty_df, create_literal_df, union_all
from clinlake.functions.times import seconds_between
from clinlake.schemas import LOG_COLUMNS

_STEP_COLUMNS = {
    "step": "string",
    "status": "string",
    "rows_written": "bigint",
    "error_message": "string",
    "started_at": "timestamp",
    "ended_at": "timestamp",
}

log = logging.getLogger(__name__)


@dataclass
class Step:
    """The status of one stage or of the overall `run`. Timestamps are wall-clock times."""

    name: str
    status: str = "SKIPPED"
    rows_written: int | None = 0
    error_message: str | None = None
    started_at: datetime | None = None
    ended_at: datetime | None = None


class RunReport:
    """A run's step statuses, log rows for newly failed fetches, and gold table row counts."""

    def __init__(self, spark: SparkSession, stages: Sequence[str]):
        self.steps = {name: Step(name) for name in stages} | {
            "run": Step("run", rows_written=None)
        }
        self.failed_fetches = create_empty_df(spark, LOG_COLUMNS)
        self.gold_rows: Mapping[str, int | None] = {}

    @contextmanager
    def step(self, name: str) -> Iterator[Step]:
        """Time a step and record its status, re-raising any exception."""
        step = self.steps[name]
        step.started_at = datetime.now(timezone.utc)
        try:
            yield step
            step.status = "SUCCESS"
        except BaseException as error:
            step.status, step.error_message = (
                "FAILED",
                f"{type(error).__name__}: {error}",
            )
            raise
        finally:
            step.ended_at = datetime.now(timezone.utc)

    def rows(self) -> DataFrame:
        """Return one row per step, plus one row with step `fetch` for each failed fetch."""
        step_rows = [astuple(step) for step in self.steps.values()]
        steps_df = create_literal_df(
            self.failed_fetches.sparkSession, step_rows, _STEP_COLUMNS
        ).withColumn("duration_seconds", seconds_between("started_at", "ended_at"))
        fetches_df = self.failed_fetches.selectExpr(
            *("'fetch' AS step", "status", "error_message"),
            *("resource_name", "start_time AS extraction_timestamp"),
        )
        return union_all([steps_df, fetches_df])

    def log(self) -> None:
        """Log the status of each step and a warning for each failed fetch."""
        for step in self.steps.values():
            start, end = step.started_at, step.ended_at
            timing = (
                f" in {(end - start).total_seconds():.1f} s, {start} to {end}"
                if end
                else ""
            )
            level = logging.ERROR if step.error_message else logging.INFO
            log.log(
                level,
                "%s: %s%s %s",
                step.name,
                step.status,
                timing,
                step.error_message or "",
            )
        failures = self.failed_fetches.select(
            "api_url_or_params", "ingestion_date", "error_message"
        )
        for fetch in failures.toLocalIterator():
            log.warning("the fetch of %s on %s failed: %s", *fetch)
