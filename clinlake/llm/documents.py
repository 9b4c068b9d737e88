"""Helpers for keying documents, checkpointing intermediate results, and joining them back."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinlake.llm.batches import columns_except
from clinlake.operators.skew import find_hot_groups, is_broadcastable
from clinlake.session import temporary_settings
from clinlake.sources.scratch import MaterializedFrame, materialize_with_metrics

# Composite key that identifies a document even when ids are missing or duplicated.
KEYS = ("doc_key", "text_key")

MISSING_ID = 2**63 - 1

_SHUFFLE_CLEANUP_CONF = {
    # Shuffle files can be as large as the corpus and are never read once a stage is checkpointed.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # If a retried task partitions its rows differently, downstream tasks must be rerun too.
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Return the `KEYS` and `text` columns for each row."""
    key_columns = (key.alias(name) for key, name in zip(_keys(), KEYS))
    return documents.select(*key_columns, "text")


def join_on_document_keys(
    documents: DataFrame,
    annotations: MaterializedFrame,
    how: str = "left",
    one_row_each: bool = False,
) -> DataFrame:
    """Join `annotations`, which must be unique on `KEYS`, to the documents.

    Annotations are broadcast if their measured size is small. Otherwise both sides are read directly
    from a shuffle so that adaptive execution can split skewed keys. With `one_row_each`, documents
    are deduplicated by key instead, with most duplicates dropped before that shuffle.
    """
    temp_keys = [temp_column_name() for _ in KEYS]
    keyed = documents.withColumns(dict(zip(temp_keys, _keys())))
    if one_row_each:
        rank_col = temp_column_name()
        row_number = F.row_number().over(
            Window.partitionBy(temp_keys).orderBy(temp_keys)
        )
        keyed = (
            keyed.withColumn(rank_col, row_number)
            .filter(F.col(rank_col) == 1)
            .drop(rank_col)
        )
    added_columns = [name for name in annotations.rows.columns if name not in KEYS]
    right = broadcast_if_small(annotations)
    joined = keyed.join(
        right, [keyed[name] == right[key] for name, key in zip(temp_keys, KEYS)], how
    )
    return joined.select(
        *columns_except(keyed, [*temp_keys, *added_columns]),
        *(right[name] for name in added_columns),
    )


def broadcast_if_small(table: MaterializedFrame) -> DataFrame:
    """Hint a broadcast join if the table's uncompressed size allows it, else a sort-merge join."""
    return table.rows.hint("broadcast" if is_broadcastable(table) else "merge")


def checkpoint_stage(
    df: DataFrame, stage_name: str, **metrics: Column
) -> MaterializedFrame:
    """Write `df` to shared storage so it survives executor loss, and clean up its shuffle files."""
    with shuffle_cleanup(df.sparkSession):
        return materialize_with_metrics(df, stage_name, **metrics)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which an action's shuffle files are deleted as soon as it completes."""
    return temporary_settings(spark, _SHUFFLE_CLEANUP_CONF)


def count_text_bytes(documents: DataFrame) -> int:
    """Return the total UTF-8 size of all texts, plus one byte per row."""
    return (
        documents.selectExpr("sum(coalesce(octet_length(text), 0) + 1L)").first()[0]
        or 0
    )


def salted_partition_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a partitioning hash of `keys`, salted per row for hot keys too large for one task.

    The salt is nondeterministic, so materialize the result before reading it more than once.
    """
    salt = F.when(
        find_hot_groups(df, keys).contains_row, F.monotonically_increasing_id()
    )
    return F.xxhash64(F.lit("scatter"), *keys, salt)


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid4().hex[:12]}"


def _keys() -> tuple[Column, Column]:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MISSING_ID)), F.xxhash64(
        "text"
    )
