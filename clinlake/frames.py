"""Small helpers for building DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.resources import Resource
from clinlake.schemas import Columns, to_ddl, quoted

PerResource = Mapping[Resource, DataFrame]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_resources(dfs_by_resource: PerResource) -> DataFrame:
    """Union per-resource DataFrames, prepending a `resource_name` column to identify the source."""
    return union_all(
        df.selectExpr(f"'{resource.name}' AS resource_name", "*")
        for resource, df in dfs_by_resource.items()
    )


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, blocking predicate pushdown so later filters don't recompute them.

    Catalyst inlines a column's expression into every filter that it pushes below the projection.
    It cannot push a filter below the generator that produces the column.
    """
    new_cols_struct = F.struct(
        *(column.alias(name) for name, column in columns.items())
    )
    passthrough_cols = (quoted(name) for name in rows.columns if name not in columns)
    return rows.select(*passthrough_cols, F.inline(F.array(new_cols_struct)))


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS {quoted(name)}" for name, dtype in columns.items()
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], columns: Columns
) -> DataFrame:
    """Create a small DataFrame, such as one row per table, embedded in the query plan."""
    if not rows:
        return create_empty_df(spark, columns)
    arrow_table = pa.table(dict(zip(columns, map(list, zip(*rows)))))
    return spark.createDataFrame(arrow_table, to_ddl(columns)).coalesce(1)
