"""Commit staged files to a table, with recovery for interrupted commits."""

import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from clinlake.sources.catalog import TableMetadata, create_or_evolve_table
from clinlake.sources.files import Files


class FileCommit(NamedTuple):
    """A commit that moves a table's `replaced` paths to `superseded` and adds the `staged` files.

    `marks` holds the progress of each of the table's writers as of this commit.
    """

    table: TableMetadata
    staged: str
    replaced: Sequence[str]
    superseded: str
    marks: Mapping[str, int | str]


class FileCommitter:
    """Commits files to one catalog table, tracking only the last commit and any pending one."""

    def __init__(
        self, spark: SparkSession, files: Files, name: str, commit_log_prefix: str
    ):
        self._spark = spark
        self._files = files
        self._name = name
        self._last = f"{commit_log_prefix}.json"
        self._pending = f"{commit_log_prefix}.pending"

    def last(self) -> FileCommit | None:
        return self._read(self._last)

    def is_unfinished(self) -> bool:
        return self._files.exists(self._pending)

    def note(self, commit: FileCommit) -> None:
        """Record a pending commit. It is then final and must finish before any other operation."""
        self._files.write_new_text(
            self._pending, json.dumps(commit._asdict(), indent=1)
        )

    def finish(self) -> None:
        """Apply the pending commit. Every step is idempotent."""
        files = self._files
        commit = self._read(self._pending)
        table = commit.table
        for path in commit.replaced:
            if not files.exists(commit.superseded + path):
                files.move(table.location + path, commit.superseded + path)
        create_or_evolve_table(
            self._spark, self._name, table, is_empty=not files.exists(table.location)
        )
        files.move_contents(commit.staged, table.location)
        if table.partitioning:
            self._spark.catalog.recoverPartitions(self._name)
        self._spark.catalog.refreshTable(self._name)
        if files.exists(self._last):
            files.move(self._last, f"{commit.superseded}.json")
        files.move(self._pending, self._last)

    def _read(self, path: str) -> FileCommit | None:
        if not self._files.exists(path):
            return None
        commit = FileCommit(**json.loads(self._files.read_text(path)))
        return commit._replace(table=TableMetadata(*commit.table))
