"""Running array code in Spark tasks, on portions of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clinlake.llm.arrays import changes, lengths_to_offsets
from clinlake.schemas import quoted

# Working arrays take ten to fifty times the size of their text, and are fastest while in cache.
CHUNK_BYTES = 1 << 19

# The columns of some result rows, in the order of their schema.
Arrays = Sequence[np.ndarray | pa.Array | list]
Batches = Iterator[pa.RecordBatch]


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Batches:
    """Cut batches into portions with about `size` bytes of `text`. No text is cut."""
    for batch in batches:
        for part in _get_chunk_slices(batch["text"], size):
            yield batch[part]


def iter_sorted_groups(batches: Batches, *keys: str) -> Iterator[tuple[tuple, Batches]]:
    """For rows sorted by integer keys: each group's keys, and its rows as a stream of batches."""

    def pieces() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[key].to_numpy() for key in keys]
            for start, end in pairwise(
                [*np.flatnonzero(changes(*columns)), len(batch)]
            ):
                yield tuple(int(column[start]) for column in columns), batch[start:end]

    for key, group in groupby(pieces(), itemgetter(0)):
        yield key, map(itemgetter(1), group)


def map_batches(
    rows: DataFrame, task: Callable[[Batches], Iterable[Arrays]], columns: str
) -> DataFrame:
    """Pass each partition's batches through `task`, which yields the arrays of `columns`."""
    schema = StructType.fromDDL(columns)
    layout = to_arrow_schema(schema)

    def as_batches(batches: Batches) -> Batches:
        for arrays in task(batches):
            yield _to_record_batch(arrays, layout)
        _release_arrow_memory()

    as_batches.__name__ = task.__name__
    return rows.mapInArrow(as_batches, schema)


def with_computed_columns(
    rows: DataFrame,
    compute: Callable[..., Arrays],
    inputs: Sequence[Column | str],
    columns: str,
) -> DataFrame:
    """Add `columns`, computed portion by portion from `inputs`, the first of which is a text.

    Only the inputs leave the JVM.
    """
    schema = StructType.fromDDL(columns)
    layout = to_arrow_schema(schema)

    def by_portion(*arrays: pa.Array) -> pa.Array:
        parts = _get_chunk_slices(arrays[0], CHUNK_BYTES)
        results = [
            _to_record_batch(compute(*(array[part] for array in arrays)), layout)
            for part in parts
        ]
        _release_arrow_memory()
        return pa.concat_batches(results).to_struct_array()

    by_portion.__name__ = compute.__name__
    computed = F.arrow_udf(by_portion, schema)(*inputs)
    # No filter is pushed below a generator, so none makes Spark compute the columns twice.
    return rows.select(*columns_except(rows, schema.names), F.inline(F.array(computed)))


def columns_except(rows: DataFrame, names: Iterable[str]) -> list[Column]:
    """The columns whose names don't clash with the given ones."""
    taken = {name.lower() for name in names}
    return [rows[quoted(name)] for name in rows.columns if name.lower() not in taken]


def _release_arrow_memory() -> None:
    """Spark keeps idle workers for later tasks, and Arrow would let each hold on to its peak."""
    pa.default_memory_pool().release_unused()


def _get_chunk_slices(texts: pa.Array, size: int) -> list[slice]:
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    edges = [*np.flatnonzero(changes(starts // size)).tolist(), len(texts)]
    return [slice(start, end) for start, end in pairwise(edges)]


def _to_record_batch(arrays: Arrays, layout: pa.Schema) -> pa.RecordBatch:
    columns = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(arrays, layout, strict=True)
    ]
    return pa.record_batch(columns, schema=layout)
