"""Materialize intermediate results in the cluster's shared folder to survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clinlake.schemas import quoted
from clinlake.sources.files import Files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_WRITE_OPTIONS = {
    # Disabling dictionary encoding speeds up writes and keeps file size closer to the data size.
    "parquet.enable.dictionary": "false",
    # On a mounted folder, Hadoop spawns a `chmod` process for each file it creates, so skip the
    # _SUCCESS marker and checksum files. Parquet's own page checksums are verified instead.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_READ_OPTIONS = {"parquet.page.verify-checksum.enabled": "true"}


@dataclass(frozen=True)
class MaterializedFrame:
    """A DataFrame materialized to a folder, with the metrics collected during the write.

    `size` is in uncompressed bytes. After `filter` or `select`, `narrowed` is set and both `size`
    and `count` are only upper bounds.
    """

    rows: DataFrame
    folder: str
    count: int
    size: int
    measures: Mapping[str, Any]
    narrowed: bool = False

    def filter(self, condition: Column | str) -> MaterializedFrame:
        return replace(self, rows=self.rows.filter(condition), narrowed=True)

    def select(self, *expressions: str) -> MaterializedFrame:
        return replace(self, rows=self.rows.selectExpr(*expressions), narrowed=True)

    def remeasured(self) -> MaterializedFrame:
        """Return a copy with the exact count and size. Requires a scan of the remaining columns."""
        count, size = self.rows.select(
            F.count("*"), _total_size_expr(self.rows)
        ).first()
        return replace(self, count=count, size=size or 0, narrowed=False)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    if folder := spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir():
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _get_local_folder()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder, grouped by application to simplify cleanup."""
    app_id = spark.sparkContext.applicationId
    path = f"{get_shared_folder(spark)}/clinlake/{app_id}/{prefix}_{uuid4().hex}"
    return Files(spark).qualify(path)


def materialize(
    rows: DataFrame, prefix: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write a DataFrame and read it back to truncate its lineage and give Spark size statistics.

    The result belongs to `spark` if given, otherwise to the DataFrame's own session.
    """
    spark = spark or rows.sparkSession
    return _write_and_read_back(rows, new_scratch_folder(spark, prefix), spark)


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are computed during the next action on the returned DataFrame.

    Use this only in a job's final stage: earlier stages are double-counted when they are retried.
    """
    observation = Observation()
    aliased_metrics = (metric.alias(name) for name, metric in metrics.items())
    return rows.observe(observation, *aliased_metrics), observation


def materialize_with_metrics(
    rows: DataFrame, prefix: str, **metrics: Column
) -> MaterializedFrame:
    """Materialize a DataFrame, collecting its count, size and extra metrics in the same pass."""
    return materialize_to_folder(
        new_scratch_folder(rows.sparkSession, prefix), rows, **metrics
    )


def materialize_to_folder(
    folder: str, rows: DataFrame, **metrics: Column
) -> MaterializedFrame:
    """Like `materialize_with_metrics`, but write to the given folder, which must not exist yet."""
    rows, observation = observe_metrics(
        rows, _count=F.count("*"), _size=_total_size_expr(rows), **metrics
    )
    materialized = _write_and_read_back(rows, folder, rows.sparkSession)
    values = observation.get
    return MaterializedFrame(
        materialized, folder, values.pop("_count"), values.pop("_size") or 0, values
    )


@cache
def _get_local_folder() -> str:
    return tempfile.mkdtemp(prefix="clinlake-")


def _write_and_read_back(
    rows: DataFrame, folder: str, spark: SparkSession
) -> DataFrame:
    rows.write.options(**_WRITE_OPTIONS).parquet(folder)
    return spark.read.schema(rows.schema).options(**_READ_OPTIONS).parquet(folder)


def _total_size_expr(rows: DataFrame) -> Column:
    row_size_sql = " + ".join(
        _value_size_sql(quoted(name), dtype) for name, dtype in rows.dtypes
    )
    return F.expr(f"sum(0L + {row_size_sql})")


def _value_size_sql(column: str, dtype: str) -> str:
    if dtype in ("string", "binary"):
        return f"8 + coalesce(octet_length({column}), 0)"
    if "<" in dtype:
        return f"8 + coalesce(octet_length(to_json({column})), 0)"
    return "8"
