"""Test that streaming results are independent of arrival order and failure point."""

from functools import partial
from random import Random
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from clinlake.plans.silver import with_partition_column
from clinlake.queries import expected_result_sql
from clinlake.resources import OBSERVATION, PATIENT
from clinlake.schemas import DECLARED_COLUMNS, to_ddl
from clinlake.session import temporary_settings
from clinlake.sources.lakehouse import Lakehouse
from clinlake.streaming import observations, pages, records
from clinlake.streaming.dedup import deduplicate_within_batches
from tests.compare import assert_same_rows, rows, run_sql
from tests.made_up import make_arrow_table, bronze_row, make_patient, utc


class CrashingLakehouse(Lakehouse):
    """Lakehouse that raises after each commit of the second batch, before Spark checkpoints it."""

    def commit(self, table, staged, places=(), commit_marker=None):
        superseded = super().commit(table, staged, places, commit_marker)
        if commit_marker and commit_marker.position == 1:
            raise RuntimeError("planned crash")
        return superseded


def at_random(table: list[dict]) -> list[list[dict]]:
    shuffled_rows = Random(0).sample(table, len(table))
    return [shuffled_rows[batch_index::3] for batch_index in range(3)]


def split_by_ingestion_date(table: list[dict]) -> list[list[dict]]:
    day_ranges = [range(1, 2), range(2, 5), range(5, 32)]
    return [
        [row for row in table if int(row["ingestion_date"][-2:]) in days]
        for days in day_ranges
    ]


@pytest.fixture
def deliver(spark, tmp_path, dirty_lake, dirty_tables):
    """Run a job over three batches of the named tables, restarting it whenever it crashes."""
    lake = CrashingLakehouse(spark, str(tmp_path / "lake"))
    lake.replace(
        PATIENT.silver_table,
        with_partition_column(dirty_lake.read(PATIENT.silver_table)),
    )

    def start_query(job, tables):
        streams = (
            spark.readStream.schema(to_ddl(DECLARED_COLUMNS[table])).parquet(
                str(tmp_path / table)
            )
            for table in tables
        )
        return job(*streams, lake=lake).trigger(availableNow=True).start()

    def run_with_restarts(job, *tables: str, split=at_random) -> Lakehouse:
        crash_count = 0
        for batch_index in range(3):
            for table in tables:
                (tmp_path / table).mkdir(exist_ok=True)
                batch = make_arrow_table(
                    split(dirty_tables[table])[batch_index], DECLARED_COLUMNS[table]
                )
                pq.write_table(batch, tmp_path / table / f"{batch_index}.parquet")
            while True:
                try:
                    start_query(job, tables).awaitTermination()
                    break
                except StreamingQueryException as error:
                    crash_count += 1
                    assert "planned crash" in str(error) and crash_count < 10
        assert crash_count
        return lake

    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield run_with_restarts


@pytest.fixture
def check(dirty_dir):
    def assert_matches_query(result_df, query_name: str) -> None:
        expected = run_sql(dirty_dir, expected_result_sql(query_name))
        assert expected.num_rows
        assert_same_rows(result_df.select(*expected.column_names), expected)

    return assert_matches_query


@pytest.fixture
def feed(spark, lake, tmp_path):
    """Write a new batch of rows to the source directory and run a streaming job on it."""

    def run_batch(job, table: str, batch: list[dict]) -> None:
        (source_dir := tmp_path / "inbox").mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(batch, DECLARED_COLUMNS[table]),
            source_dir / f"{uuid4()}.parquet",
        )
        stream_df = spark.readStream.schema(to_ddl(DECLARED_COLUMNS[table])).parquet(
            str(source_dir)
        )
        job(stream_df, lake=lake).trigger(availableNow=True).start().awaitTermination()

    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield run_batch


@pytest.mark.parametrize(
    "job, table",
    [
        (records.extend_history, PATIENT.silver_table),
        (records.keep_latest, "patient_latest"),
    ],
)
def test_insert_only_batch_rewrites_no_files_and_stores_no_state(
    lake, feed, tmp_path, job, table
):
    file_snapshots = []
    for day in (1, 2):
        batch = [bronze_row(make_patient(day), utc(2024, 12, day))]
        feed(partial(job, resource=PATIENT), PATIENT.bronze_table, batch)
        file_snapshots.append(set(lake.read(table).inputFiles()))
    assert set() < file_snapshots[0] < file_snapshots[1]
    assert not list(tmp_path.glob("lake/checkpoints/*/state"))


def test_sessions_merge_across_month_boundary_without_rewriting_other_months(
    lake, feed
):
    def ingest_observations(*timestamps: str) -> None:
        subject = {"reference": "Patient/p"}
        payloads = (
            {"id": ts, "subject": subject, "effectiveDateTime": ts} for ts in timestamps
        )
        batch = [bronze_row(payload, utc(2024, 12, 1)) for payload in payloads]
        feed(observations.keep_sessions, OBSERVATION.bronze_table, batch)

    ingest_observations("2024-01-15")
    january_files = set(lake.read(observations.MONITORING_SESSIONS).inputFiles())
    for timestamps in (["2024-05-31T23:45", "2024-06-01T01:15"], ["2024-06-01T00:15"]):
        ingest_observations(*timestamps)
    ingest_observations("2024-06-01T00:45")
    sessions_df = lake.read(observations.MONITORING_SESSIONS)
    assert january_files < set(sessions_df.inputFiles())
    assert rows(sessions_df) == [
        ("p", utc(2024, 1, 15), utc(2024, 1, 15), 1),
        ("p", utc(2024, 5, 31, 23, 45), utc(2024, 6, 1, 1, 15), 4),
    ]


def test_removes_duplicates_within_each_batch(spark):
    table = spark.range(30_000, numPartitions=1).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS key", "id"
    )
    deduplicated_df = deduplicate_within_batches(table, ["key"])
    assert deduplicated_df.filter("key IS NOT NULL").count() == 20_000
    assert 1 <= deduplicated_df.filter("key IS NULL").count() <= 3
