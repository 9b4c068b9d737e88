"""Dropping the copies that overlapping lookbacks deliver."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Pass on one row per value of the keys, by default of all columns, however late copies come.

    There is no watermark, so the state keeps every key; it holds no other column.
    """
    keys = list(keys or stream.columns)
    return deduplicate_within_batches(stream, keys).dropDuplicates(keys)


def deduplicate_within_batches(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop the copies within each Arrow batch, without a shuffle and without state.

    Streaming deduplication has no such step, and would send all copies to one task. Only the keys
    leave the JVM.
    """

    @F.arrow_udf("boolean")
    def is_first(*columns: pa.Array) -> pa.Array:
        places = np.arange(len(columns[0]))
        groups = pa.table([*columns, places], [*keys, "_row"]).group_by(
            keys, use_threads=False
        )
        return pa.array(
            np.isin(places, groups.aggregate([("_row", "min")])["_row_min"])
        )

    return stream.filter(is_first.asNondeterministic()(*keys))
