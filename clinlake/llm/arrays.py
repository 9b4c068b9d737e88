"""Vectorized array helpers for processing batches of texts within a task.

Ranges and spans are half-open: [start, end).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Above this length, hashing ranges individually is faster than the vectorized 8-byte loop.
_LONG_RANGE_THRESHOLD = 64

_RANGES_PER_BATCH = 65_536


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group ID and its index within the group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - lengths_to_offsets(counts)[group_ids]


def count_in_ranges(
    mask: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Count the true values of `mask` in each range."""
    indices = np.flatnonzero(mask)
    return np.searchsorted(indices, ends) - np.searchsorted(indices, starts)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always true."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return changed


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode values as zero-based integer codes."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a mask of all values that occur more than once."""
    sorted_values = np.sort(values)
    return is_in(values, sorted_values[~changes(sorted_values)])


def is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, value_set=pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def is_after_group_first(group_ids: np.ndarray, *sort_keys: np.ndarray) -> np.ndarray:
    """Return a mask of rows that sort strictly after their group's first row by `sort_keys`."""
    is_first = np.ones(len(group_ids), bool)
    for column in sort_keys:
        group_min = np.full(group_ids.max(initial=0) + 1, np.iinfo(np.int64).max)
        np.minimum.at(group_min, group_ids[is_first], column[is_first])
        is_first &= column == group_min[group_ids]
    return ~is_first


def sliding_argmin(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of 32-bit values."""
    packed_min = values.astype(np.uint64) << 32 | np.arange(
        len(values), dtype=np.uint64
    )
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        packed_min = np.minimum(packed_min[:-step], packed_min[step:])
        current_size += step
    return (packed_min & 0xFFFFFFFF).view(np.int64)


def merge_spans(starts: np.ndarray, ends: np.ndarray, *group_keys: np.ndarray):
    """Merge overlapping or adjacent spans within each group.

    Returns each merged span's first input index and its end, sorted by group and start.
    """
    order = np.lexsort((starts, *reversed(group_keys)))
    group_offsets = np.cumsum(changes(*(column[order] for column in group_keys))) * (
        ends.max(initial=0) + 1
    )
    running_max_end = np.maximum.accumulate(ends[order] + group_offsets)
    is_new_span = np.ones(len(order), bool)
    is_new_span[1:] = (starts[order] + group_offsets)[1:] > running_max_end[:-1]
    return (
        order[is_new_span],
        (running_max_end - group_offsets)[np.roll(is_new_span, -1)],
    )


def spans_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length `size` that is true at positions covered by any span."""
    first_indices, ends = merge_spans(starts, ends, np.zeros(len(starts), np.int8))
    boundaries = np.concatenate(
        [[0], np.column_stack([starts[first_indices], ends]).ravel(), [size]]
    )
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range."""
    windows = _uint64_windows(data)
    lengths = ends - starts
    hashes = windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(hashes + lengths.astype(np.uint64) * GOLDEN_RATIO_64)
    active = np.flatnonzero((lengths > 8) & (lengths <= _LONG_RANGE_THRESHOLD))
    offset = 8
    while len(active):
        remaining = lengths[active] - offset
        block = (
            windows[starts[active] + offset] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[active] = mix64(hashes[active] ^ block)
        active, offset = active[remaining > 8], offset + 8
    for index in np.flatnonzero(lengths > _LONG_RANGE_THRESHOLD):
        hashes[index] = xxhash.xxh3_64_intdigest(data[starts[index] : ends[index]])
    return hashes


def hash_ngrams(hashes: np.ndarray, starts: np.ndarray, ngram_size: int) -> np.ndarray:
    """Combine the `ngram_size` consecutive hashes at each start into one n-gram hash."""
    combined = hashes[starts]
    for offset in range(1, ngram_size):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset:][starts]
    return mix64(combined)


def ranges_equal(
    data: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    lengths: np.ndarray,
):
    """Compare pairs of byte ranges for equality, given their start offsets and shared lengths."""
    windows = _uint64_windows(data)
    is_equal = np.ones(len(lengths), bool)
    active, offset = np.flatnonzero(lengths > 0), 0
    while len(active):
        remaining = lengths[active] - offset
        diff_bits = (
            windows[left_starts[active] + offset]
            ^ windows[right_starts[active] + offset]
        )
        is_equal[active] = diff_bits & _LOW_BYTE_MASKS[np.minimum(remaining, 8)] == 0
        active = active[is_equal[active] & (remaining > 8)]
        offset = offset + 8
    return is_equal


def extract_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract byte ranges, which may overlap, into an Arrow binary array."""
    buffer = data.tobytes()
    chunks = [pa.array([], pa.large_binary())]
    for batch_start in range(0, len(starts), _RANGES_PER_BATCH):
        batch_slice = slice(batch_start, batch_start + _RANGES_PER_BATCH)
        ranges = zip(starts[batch_slice].tolist(), ends[batch_slice].tolist())
        chunks.append(
            pa.array([buffer[start:end] for start, end in ranges], pa.large_binary())
        )
    return pa.concat_arrays(chunks)


def dense_ranks(strings: pa.Array) -> np.ndarray:
    """Return the zero-based dense rank of each string in bytewise order."""
    return pc.rank(strings, tiebreaker="dense").to_numpy().astype(np.int64) - 1


def _uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded 8-byte window at every offset as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
