"""Parquet tables in a single Spark catalog database, with restart-safe writes.

Spark can't overwrite data it is reading, and a retried append duplicates rows. Each write is
therefore staged first, recorded in a commit log, and only then moved into its table. A writer
that finds a pending commit completes it.

    <root>/<table>/               data files of a table created by this library
    <root>/<table>.parquet        optional export, used as a fallback until the table is written
    <root>/_staging/              staged data waiting to be committed
    <root>/_superseded/           data replaced by writes, retained until explicitly expired
    <root>/_writes/<table>.json   the last commit record, with each job's progress marker
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.frames import PerResource, union_all
from clinlake.resources import FACTS, RESOURCES, Resource
from clinlake.schemas import (
    CLOSED_PARTITION,
    DECLARED_COLUMNS,
    PARTITION_COLUMN,
    Columns,
    to_ddl,
    partitioning,
    quoted,
)
from clinlake.sources.catalog import (
    TableMetadata,
    create_database,
    register_external_table,
    describe_table,
)
from clinlake.sources.files import Files
from clinlake.sources.moves import FileCommit, FileCommitter
from clinlake.sources.scratch import new_scratch_folder

# The smallest unit to rewrite when a row changes: its partition, or its file if unpartitioned.
PARTITION_PATH_COLUMN = "_place"

# Paths are relative to the table's folder, so the empty path selects the whole table.
ALL_PARTITIONS = ("",)


class MissingTableError(LookupError):
    """Raised when a required table doesn't exist."""


class UnfinishedWriteError(RuntimeError):
    """Raised when a write is in progress, or was interrupted and its job must be rerun."""


class ProgressMarker(NamedTuple):
    """A job's progress, recorded with each commit so that retried writes can be detected."""

    writer: str
    position: int | str


class Lakehouse:
    """Reads and writes the tables of one database. Each table supports one writer at a time.

    If `database` is omitted, its name is derived from the root path. Existing tables keep their
    location and layout; their partitions must be inside the table's folder.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.files = Files(spark)
        self.root = self.files.qualify(root)
        self.database = (
            database or f"clinlake_{sha256(self.root.encode()).hexdigest()[:16]}"
        )
        self._borrowed: Mapping[str, TableMetadata] = {}
        self._made_its_root = False

    @classmethod
    def of_database(cls, spark: SparkSession, database: str) -> Lakehouse:
        return cls(
            spark, spark.catalog.getDatabase(quoted(database)).locationUri, database
        )

    def copy(self, tables: Sequence[str] = tuple(DECLARED_COLUMNS)) -> Lakehouse:
        """Return a private copy-on-write clone of the given tables in scratch space."""
        clone = Lakehouse(self.spark, new_scratch_folder(self.spark, "lakehouse"))
        clone._borrowed = {
            table: metadata for table in tables if (metadata := self.describe(table))
        }
        clone._made_its_root = True
        return clone

    def name(self, table: str) -> str:
        """Return the fully qualified SQL name of a table or view."""
        return f"{quoted(self.database)}.{quoted(table)}"

    def tables(self) -> list[str]:
        written_tables = (
            file_name.partition(".")[0]
            for file_name in self.files.names_in(f"{self.root}/_writes")
        )
        return sorted(filter(self.exists, {*DECLARED_COLUMNS, *written_tables}))

    def exists(self, table: str) -> bool:
        return self._in_catalog(table) or self._stand_in(table) is not None

    def require(self, *tables: str) -> None:
        """Check that the tables exist, raising a single error that lists all missing ones."""
        if missing := [table for table in tables if not self.exists(table)]:
            raise MissingTableError(f"missing in {self.root}: {', '.join(missing)}")

    def describe(self, table: str) -> TableMetadata | None:
        if self._in_catalog(table):
            return describe_table(self.spark, self.name(table))
        return self._stand_in(table)

    def read(self, table: str) -> DataFrame:
        """Read a table without its internal partition column."""
        return self.scan(table).drop(PARTITION_COLUMN)

    def scan(self, table: str) -> DataFrame:
        """Read a table with all of its stored columns."""
        if self._mover(table).is_unfinished():
            raise UnfinishedWriteError(
                f"a write to {table} in {self.root} isn't finished"
            )
        if self._in_catalog(table):
            return self.spark.table(self.name(table))
        if fallback := self._stand_in(table):
            return self.spark.read.schema(to_ddl(fallback.columns)).parquet(
                fallback.location
            )
        raise MissingTableError(f"missing in {self.root}: {table}")

    def bronze(self) -> PerResource:
        return {resource: self.read(resource.bronze_table) for resource in RESOURCES}

    def silver(self) -> PerResource:
        return {resource: self.read(resource.silver_table) for resource in RESOURCES}

    def current(self, resource: Resource) -> DataFrame:
        return current_rows(self.scan(resource.silver_table)).drop(PARTITION_COLUMN)

    def current_facts(self) -> PerResource:
        return {resource: self.current(resource) for resource in FACTS}

    def located(self, table: str) -> DataFrame:
        """Scan a table and add `PARTITION_PATH_COLUMN`, which is empty until the first write."""
        partition_path = F.lit("")
        if self._in_catalog(table):
            depth = len(self.describe(table).partitioning)
            pattern = f"((?:/[^/]+){{{depth}}})/[^/]+$" if depth else "(/[^/]+)$"
            partition_path = F.regexp_extract("_metadata.file_path", pattern, 1)
        return self.scan(table).withColumn(PARTITION_PATH_COLUMN, partition_path)

    def places_to_rewrite(self, table: str, places: Sequence[str]) -> Sequence[str]:
        """Return the given paths, or `ALL_PARTITIONS` if this is the table's first write."""
        return places if self._in_catalog(table) else ALL_PARTITIONS

    def rows_at(self, table: TableMetadata, places: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(table.columns))
        if table.partitioning:
            reader = reader.option("basePath", table.location)
        return reader.parquet(*(table.location + unquote(path) for path in places))

    def fingerprint(self, table: str) -> str:
        """Return a hash of the table's file paths, which detects changes by any writer."""
        return sha256(
            " ".join(sorted(self.scan(table).inputFiles())).encode()
        ).hexdigest()[:16]

    def position(self, table: str, writer: str) -> int | str | None:
        """Return the writer's last committed position for a table, so that it can resume."""
        return self._marks(table).get(writer)

    def has_mark(self, table: str, marker: ProgressMarker | None) -> bool:
        markers = self._marks(table)
        return marker is not None and markers.get(marker.writer) == marker.position

    def create(self, table: str, columns: Columns) -> None:
        """Create an empty table if it doesn't exist."""
        self._finish(table)
        if not self.exists(table):
            empty_table = TableMetadata(
                self.staging_folder(table), columns, partitioning(table, columns)
            )
            self.commit(table, empty_table)

    def append(
        self, table: str, rows: DataFrame, marker: ProgressMarker | None = None
    ) -> None:
        """Append rows, creating the table or adding new columns to its schema as needed."""
        if not self.has_mark(table, marker):
            self.rewrite(table, [], rows, marker)

    def replace(
        self, table: str, rows: DataFrame, marker: ProgressMarker | None = None
    ) -> None:
        """Overwrite the table's data and schema."""
        if not self.has_mark(table, marker):
            self.commit(table, self.stage(table, rows), ALL_PARTITIONS, marker)

    def rewrite(
        self,
        table: str,
        places: Sequence[str],
        rows: DataFrame,
        marker: ProgressMarker | None = None,
    ) -> TableMetadata | None:
        """Overwrite the paths in `places` with `rows` and return metadata locating the old data."""
        existing = self.describe(table)
        schema = existing.columns if existing else {}
        if type_conflicts := [
            name for name, dtype in rows.dtypes if schema.get(name, dtype) != dtype
        ]:
            raise ValueError(
                f"{table} stores other types in: {', '.join(type_conflicts)}"
            )
        if not self._in_catalog(table):
            initial_rows = (
                union_all([self.scan(table), rows]) if existing and not places else rows
            )
            self.commit(table, self.stage(table, initial_rows), [], marker)
            return existing
        staged = self.stage(
            table,
            rows if PARTITION_COLUMN in schema else rows.drop(PARTITION_COLUMN),
            existing.partitioning,
        )
        evolved = staged._replace(columns={**schema, **staged.columns})
        return existing._replace(location=self.commit(table, evolved, places, marker))

    def staging_folder(self, name: str) -> str:
        return f"{self.root}/_staging/{name}_{uuid4().hex}"

    def stage(
        self, table: str, rows: DataFrame, by: Sequence[str] | None = None
    ) -> TableMetadata:
        """Write rows to a staging folder. `by` defaults to the partition columns of a new table."""
        by = partitioning(table, rows.columns) if by is None else by
        staged = TableMetadata(self.staging_folder(table), dict(rows.dtypes), by)
        rows.write.partitionBy(*by).parquet(staged.location)
        return staged

    def commit(
        self,
        table: str,
        staged: TableMetadata,
        places: Sequence[str] = (),
        marker: ProgressMarker | None = None,
    ) -> str:
        """Commit staged files, archiving the paths in `places`, and return the archive folder."""
        markers = {**self._marks(table), **dict([marker] if marker else [])}
        is_registered = self._in_catalog(table)
        location = (
            self.describe(table).location if is_registered else f"{self.root}/{table}"
        )
        replaced_paths = [unquote(path) for path in places if is_registered]
        superseded_folder = f"{self.root}/_superseded/{table}_{uuid4().hex}"
        target = staged._replace(location=location)
        self._mover(table).note(
            FileCommit(
                target, staged.location, replaced_paths, superseded_folder, markers
            )
        )
        self._finish(table)
        return superseded_folder

    def discard_leftovers(self) -> list[str]:
        """Delete staged and superseded data if this is a private copy created by this run.

        Otherwise, keep the data and return its folders for the lakehouse's owner to delete.
        """
        folders = [f"{self.root}/_staging", f"{self.root}/_superseded"]
        if self._made_its_root:
            for folder in folders:
                self.files.remove(folder)
        return list(filter(self.files.exists, folders))

    def _in_catalog(self, table: str) -> bool:
        """Check the catalog, re-registering the table from its commit log if no metastore has it."""
        if self.spark.catalog.tableExists(self.name(table)):
            return True
        if last_commit := self._mover(table).last():
            create_database(self.spark, self.database, self.root)
            register_external_table(self.spark, self.name(table), last_commit.table)
        return last_commit is not None

    def _stand_in(self, table: str) -> TableMetadata | None:
        if table in DECLARED_COLUMNS and self.files.exists(
            path := f"{self.root}/{table}.parquet"
        ):
            return TableMetadata(path, DECLARED_COLUMNS[table])
        return self._borrowed.get(table)

    def _marks(self, table: str) -> Mapping[str, int | str]:
        self._finish(table)
        last_commit = self._mover(table).last()
        return last_commit.marks if last_commit else {}

    def _finish(self, table: str) -> None:
        if self._mover(table).is_unfinished():
            create_database(self.spark, self.database, self.root)
            self._mover(table).finish()

    def _mover(self, table: str) -> FileCommitter:
        return FileCommitter(
            self.spark, self.files, self.name(table), f"{self.root}/_writes/{table}"
        )


def current_rows(history: DataFrame) -> DataFrame:
    """Return the current rows of a silver table, pruning the partition of closed versions."""
    if PARTITION_COLUMN in history.columns:
        history = history.filter(F.col(PARTITION_COLUMN) != CLOSED_PARTITION)
    return history.filter("is_current")
