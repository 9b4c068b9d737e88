"""Co-locate identical text windows across a corpus without shuffling every window.

Each window selects an anchor (a minimizer) from its content alone, so identical windows select the
same one. Consecutive windows that share an anchor are shuffled as one excerpt to the anchor's
bucket, where a `WindowScheme` compares them. Units are words or bytes, depending on the scheme.
Hashes are used only for partitioning; equality is checked on the bytes.

Two mechanisms keep buckets small regardless of data skew:

- Identical excerpts are deduplicated both before the shuffle and while a bucket is read. The
  earliest is kept and the rest are marked as duplicates. This handles copies and common passages.
- An anchor that occurs in many distinct contexts is a hot key. Its windows are partitioned by
  progressively longer spans around it, and ultimately by their full content.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm import arrays
from clinlake.llm.batches import (
    Arrays,
    Batches,
    map_batches,
    split_batches,
    iter_sorted_groups,
)
from clinlake.llm.documents import (
    KEYS,
    checkpoint_stage,
    select_keyed_texts,
    count_text_bytes,
)
from clinlake.llm.texts import Texts
from clinlake.sources.scratch import MaterializedFrame

# Corpus bytes per bucket. The resulting excerpts take about three times as much space.
BUCKET_BYTES = 3 << 19

_TEXT_BYTES_PER_EXCERPT = 40

# A task buffers this many bytes before compressing excerpts into one block per address. Fan-out is
# capped to keep blocks large; higher bucket counts are handled in multiple rounds.
_OUTBOX_BYTES = 24 << 20
_FAN_OUT = 1_024

# Expected sample count for a partition key that would fill a bucket by itself.
_SAMPLES_PER_HOT_KEY = 64


class TextUnits(NamedTuple):
    """The words or bytes of a batch. Text `i` spans units `offsets[i]` to `offsets[i + 1]`."""

    data: np.ndarray
    offsets: np.ndarray
    # Number of units in each text that precede this batch.
    skipped: np.ndarray
    # 32-bit rank of the anchor starting at each unit. Each window selects its minimum.
    priorities: np.ndarray
    # Given start positions and lengths in units, these return each span's hash and range in `data`.
    hashes: Callable[[np.ndarray, int], np.ndarray]
    ranges: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


class Excerpts(NamedTuple):
    """Runs of `windows` consecutive windows from document unit `start`; `anchor` is relative to it.

    Known duplicates no longer need their text, so it is stored as empty.
    """

    text: pa.Array
    doc_key: np.ndarray
    text_key: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    bucket: np.ndarray

    def take(self, indices: np.ndarray) -> "Excerpts":
        return Excerpts(*(column.take(indices) for column in self))

    @property
    def nbytes(self) -> int:
        return sum(column.nbytes for column in self)


class WindowScheme(Protocol):
    """Strategy for defining windows, selecting anchors, and comparing windows within a bucket."""

    width: int
    anchor_width: int

    def units(self, texts: Texts) -> Iterable[TextUnits]: ...

    def precedence(
        self, excerpts: Excerpts, indices: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the sort keys that determine which of the selected excerpts is earliest."""

    def repeats(self, excerpts: Excerpts) -> tuple[np.ndarray, np.ndarray]:
        """Return the excerpt index and offset of every window that duplicates an earlier one.

        Input excerpts with identical text have equal precedence.
        """


class _Runs(NamedTuple):
    """Runs of consecutive windows that share an anchor; `first` and `anchor` are unit indices."""

    row: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray

    def where(self, selector: np.ndarray) -> "_Runs":
        return _Runs(*(column[selector] for column in self))


def find_duplicate_spans(
    documents: DataFrame, scheme: WindowScheme, bucket_bytes: int
) -> MaterializedFrame:
    """Return `KEYS` and `removed_spans` (unordered, may overlap) for documents with duplicates."""
    texts = select_keyed_texts(documents)
    n_buckets = max(1, math.ceil(count_text_bytes(documents) / bucket_bytes))
    hot_keys = _estimate_hot_keys(texts, scheme, bucket_bytes)

    def generate_excerpts(batches: Batches) -> Iterator[Excerpts]:
        for batch in split_batches(batches):
            for units in scheme.units(Texts.of(batch["text"])):
                for runs, partition_keys in _assign_partition_keys(
                    units, scheme, hot_keys
                ):
                    yield _extract_excerpts(
                        batch, units, runs, partition_keys % n_buckets, scheme
                    )

    def compare_excerpts(batches: Batches) -> Iterator[Arrays]:
        for _, bucket_blocks in iter_sorted_groups(batches, "address"):
            yield from _find_duplicates_in_bucket(
                _deserialize_excerpts(bucket_blocks), scheme
            )

    width = math.ceil(n_buckets / _FAN_OUT)
    blocks = _build_shuffle_blocks(texts, generate_excerpts, scheme, width)
    while width > _FAN_OUT:
        # Split large addresses across tasks. Checkpoint first, as a retry may build different blocks.
        width = math.ceil(width / _FAN_OUT)
        checkpointed = checkpoint_stage(blocks, "parcels").rows
        repartitioned = checkpointed.repartition(
            "address", F.pmod(F.hash("numbers"), width)
        )
        blocks = _build_shuffle_blocks(
            repartitioned.sortWithinPartitions("address"),
            _deserialize_excerpts,
            scheme,
            width,
        )
    bucketed = blocks.repartition("address").sortWithinPartitions("address")
    if width > 1:
        bucketed = _build_shuffle_blocks(
            bucketed, _deserialize_excerpts, scheme, 1
        ).sortWithinPartitions("address")

    schema = "doc_key long, text_key long, start long, end long"
    grouped_spans = map_batches(bucketed, compare_excerpts, schema).groupBy(*KEYS)
    document_spans = grouped_spans.agg(
        F.collect_list(F.struct("start", "end")).alias("removed_spans")
    )
    return checkpoint_stage(document_spans, "repeats")


def build_removal_mask(
    spans: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Convert `removed_spans` into a per-unit removal mask and each text's merged spans."""
    rows, _ = arrays.expand_counts(spans.value_lengths().fill_null(0).to_numpy())
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    first_indices, ends = arrays.merge_spans(starts, ends, rows)
    rows = rows[first_indices]
    starts = starts[first_indices]
    merged = pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(len(offsets))),
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
    )
    return (
        arrays.spans_to_mask(offsets[-1], offsets[rows] + starts, offsets[rows] + ends),
        merged,
    )


def _find_anchor_runs(units: TextUnits, scheme: WindowScheme) -> _Runs:
    anchors = arrays.sliding_argmin(units.priorities, _get_band_sizes(scheme)[0])
    start_limits = units.offsets[1:] - scheme.width + 1
    is_boundary = np.append(arrays.changes(anchors), True)
    is_boundary[
        np.clip(np.concatenate([units.offsets, start_limits]), 0, len(anchors))
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    rows = np.searchsorted(units.offsets, starts, "right") - 1
    return _Runs(rows, starts, np.diff(boundaries), anchors[starts]).where(
        starts < start_limits[rows]
    )


def _get_band_sizes(scheme: WindowScheme) -> list[int]:
    """Return how many consecutive windows may share a key, initially and after each hot-key split."""
    n_positions = scheme.width - scheme.anchor_width + 1
    return sorted(
        {n_positions, math.ceil(n_positions / 2), math.ceil(n_positions / 6), 1},
        reverse=True,
    )


def _split_runs_into_bands(
    units: TextUnits, runs: _Runs, band_size: int, width: int
) -> tuple[_Runs, np.ndarray]:
    """Split runs by anchor position within the window, and hash the span common to each band."""
    max_band = (runs.anchor - runs.first) // band_size
    run_indices, band_offsets = arrays.expand_counts(
        max_band - (runs.anchor - runs.first - runs.windows + 1) // band_size + 1
    )
    row, run_start, n_windows, anchor = runs.where(run_indices)
    shared_start = anchor - (max_band[run_indices] - band_offsets) * band_size
    start = np.maximum(run_start, shared_start - band_size + 1)
    end = np.minimum(run_start + n_windows, shared_start + 1)
    return _Runs(row, start, end - start, anchor), units.hashes(
        shared_start, width - band_size + 1
    )


def _assign_partition_keys(units: TextUnits, scheme: WindowScheme, hot: np.ndarray):
    runs = _find_anchor_runs(units, scheme)
    for band_size in _get_band_sizes(scheme):
        if not len(runs.row):
            return
        runs, keys = _split_runs_into_bands(units, runs, band_size, scheme.width)
        is_hot = (np.searchsorted(hot, keys, "right") > np.searchsorted(hot, keys)) & (
            band_size > 1
        )
        yield runs.where(~is_hot), keys[~is_hot]
        runs = runs.where(is_hot)


def _estimate_hot_keys(
    texts: DataFrame, scheme: WindowScheme, bucket_bytes: int
) -> np.ndarray:
    """Return the sorted partition keys that would each fill a bucket (at most a few per bucket).

    The keys are estimated from a sample. They affect only load balancing, never the results.
    """

    def compute_partition_keys(batches: Batches) -> Iterator[Arrays]:
        for batch in split_batches(batches):
            for units in scheme.units(Texts.of(batch["text"])):
                runs = _find_anchor_runs(units, scheme)
                for band_size in _get_band_sizes(scheme)[:-1]:
                    runs, partition_keys = _split_runs_into_bands(
                        units, runs, band_size, scheme.width
                    )
                    ranges = units.ranges(runs.first, runs.windows + scheme.width - 1)
                    content_hashes = arrays.hash_ranges(units.data, *ranges)
                    yield partition_keys.view(np.int64), content_hashes.view(np.int64)

    excerpts_per_bucket = bucket_bytes / _TEXT_BYTES_PER_EXCERPT
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / excerpts_per_bucket)
    sampled = map_batches(
        texts.sample(fraction, seed=0),
        compute_partition_keys,
        "route long, content long",
    )
    hot_keys = (
        sampled.distinct()
        .groupBy("route")
        .count()
        .filter(F.col("count") > excerpts_per_bucket * fraction)
    )
    return np.sort(
        hot_keys.select("route").toArrow()["route"].to_numpy().view(np.uint64)
    )


def _extract_excerpts(
    batch: pa.RecordBatch,
    units: TextUnits,
    runs: _Runs,
    buckets: np.ndarray,
    scheme: WindowScheme,
):
    return Excerpts(
        arrays.extract_ranges(
            units.data, *units.ranges(runs.first, runs.windows + scheme.width - 1)
        ),
        *(batch[key].to_numpy()[runs.row] for key in KEYS),
        start=runs.first - units.offsets[runs.row] + units.skipped[runs.row],
        windows=runs.windows,
        anchor=runs.anchor - runs.first,
        bucket=buckets.astype(np.int64),
    )


def _concat_excerpts(parts: list[Excerpts]) -> Excerpts:
    texts, *numeric_columns = zip(*parts)
    return Excerpts(pa.concat_arrays(texts), *map(np.concatenate, numeric_columns))


def _merge_and_deduplicate(parts: list[Excerpts], scheme: WindowScheme) -> Excerpts:
    """Merge `parts` and mark excerpts that duplicate an earlier one. Clears `parts` in place."""
    excerpts = _concat_excerpts(parts)
    parts.clear()
    text_ids = arrays.factorize(excerpts.text)
    has_duplicates = np.bincount(text_ids)[text_ids] > 1
    # Duplicate rows of the same document produce each of its excerpts multiple times.
    dedup_keys = [
        text_ids,
        excerpts.doc_key,
        excerpts.text_key,
        excerpts.start,
        excerpts.windows,
    ]
    candidates = np.flatnonzero(has_duplicates)
    candidates = candidates[np.lexsort([column[candidates] for column in dedup_keys])]
    candidates = candidates[
        arrays.changes(*(column[candidates] for column in dedup_keys))
    ]
    is_later = arrays.is_after_group_first(
        text_ids[candidates], *scheme.precedence(excerpts, candidates)
    )
    duplicates = _mark_as_duplicates(
        excerpts.take(candidates[is_later]), np.unique(excerpts.bucket)
    )
    excerpts = excerpts.take(
        np.concatenate([np.flatnonzero(~has_duplicates), candidates[~is_later]])
    )
    return _concat_excerpts([excerpts, duplicates])


def _mark_as_duplicates(excerpts: Excerpts, buckets: np.ndarray) -> Excerpts:
    """Merge adjacent excerpts, clear their text, and spread them over `buckets` (any can emit them)."""
    first_indices, ends = arrays.merge_spans(
        excerpts.start,
        excerpts.start + excerpts.windows,
        excerpts.doc_key,
        excerpts.text_key,
    )
    merged = excerpts.take(first_indices)
    return merged._replace(
        text=pa.repeat(pa.scalar(b"", pa.large_binary()), len(first_indices)),
        windows=ends - merged.start,
        bucket=buckets[(merged.doc_key ^ merged.text_key) % len(buckets)],
    )


def _build_shuffle_blocks(
    rows: DataFrame,
    read_excerpts: Callable[[Batches], Iterator[Excerpts]],
    scheme: WindowScheme,
    width: int,
) -> DataFrame:
    """Pack the rows' excerpts into compressed blocks, with one `address` per `width` buckets."""

    def pack_excerpts(batches: Batches) -> Iterator[Arrays]:
        buffer, buffered_bytes = [], 0
        for excerpts in read_excerpts(batches):
            buffer.append(excerpts)
            buffered_bytes += excerpts.nbytes
            if buffered_bytes > _OUTBOX_BYTES:
                yield _serialize_excerpts(_merge_and_deduplicate(buffer, scheme), width)
                buffered_bytes = 0
        if buffer:
            yield _serialize_excerpts(_merge_and_deduplicate(buffer, scheme), width)

    return map_batches(
        rows, pack_excerpts, "address long, numbers binary, texts binary"
    )


def _serialize_excerpts(excerpts: Excerpts, width: int) -> Arrays:
    """Serialize by address. Integers are split into byte planes, which are mostly 0 and compress well."""
    compress = zstandard.ZstdCompressor(level=1).compress
    addresses = excerpts.bucket // width
    order = np.argsort(addresses, kind="stable")
    block_starts = np.flatnonzero(arrays.changes(addresses[order]))
    metadata = np.column_stack(
        [np.diff(Texts.of(excerpts.text).offsets), *excerpts[1:]]
    )
    metadata_blocks, text_blocks = [], []
    for start, end in pairwise([*block_starts, len(order)]):
        metadata_blocks.append(
            compress(metadata[order[start:end]].view(np.uint8).T.tobytes())
        )
        text_blocks.append(
            compress(Texts.of(excerpts.text.take(order[start:end])).data)
        )
    return addresses[order[block_starts]], metadata_blocks, text_blocks


def _deserialize_excerpts(parcels: Batches) -> Iterator[Excerpts]:
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in parcels:
        for block in zip(batch["numbers"], batch["texts"]):
            byte_planes, text_bytes = (
                np.frombuffer(decompress(part.as_py()), np.uint8) for part in block
            )
            metadata = (
                byte_planes.reshape(8 * len(Excerpts._fields), -1)
                .T.copy()
                .view(np.int64)
            )
            yield Excerpts(
                Texts(text_bytes, arrays.lengths_to_offsets(metadata[:, 0])).to_arrow(),
                *metadata.T[1:],
            )


def _find_duplicates_in_bucket(
    excerpt_batches: Iterator[Excerpts], scheme: WindowScheme
) -> Iterator[Arrays]:
    def build_spans(
        excerpts: Excerpts, selector: np.ndarray, window_offsets, n_windows
    ) -> Arrays:
        keys = excerpts.doc_key[selector], excerpts.text_key[selector]
        starts = excerpts.start[selector] + window_offsets
        first_indices, ends = arrays.merge_spans(
            starts, starts + n_windows + scheme.width - 1, *keys
        )
        return *(key[first_indices] for key in keys), starts[first_indices], ends

    def compact_buffer(buffer: list[Excerpts]) -> Arrays:
        excerpts = _merge_and_deduplicate(buffer, scheme)
        has_text = np.diff(Texts.of(excerpts.text).offsets) > 0
        buffer.append(excerpts.take(np.flatnonzero(has_text)))
        return build_spans(excerpts, ~has_text, 0, excerpts.windows[~has_text])

    buffer, remaining_bytes = [], _OUTBOX_BYTES
    for excerpts in excerpt_batches:
        if remaining_bytes < 0:
            yield compact_buffer(buffer)
            remaining_bytes = max(_OUTBOX_BYTES, buffer[0].nbytes)
        buffer.append(excerpts)
        remaining_bytes -= excerpts.nbytes
    yield compact_buffer(buffer)
    yield build_spans(buffer[0], *scheme.repeats(buffer[0]), 1)
