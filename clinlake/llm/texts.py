"""Text batches stored in a contiguous UTF-8 buffer, with vectorised word splitting."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clinlake.llm.arrays import expand_counts, hash_ranges, lengths_to_offsets


class Texts(NamedTuple):
    """A batch of texts, where text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        """Build a batch from an Arrow string or binary array. Nulls become empty texts."""
        array = texts.cast(pa.large_binary()).fill_null(b"")
        if not len(array):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def ends(self) -> np.ndarray:
        return self.offsets[1:]

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def segments(
        self, size: int, window_size: int
    ) -> Iterator[tuple["Texts", np.ndarray]]:
        """Split the batch into overlapping segments, with each byte window fully in exactly one.

        Each segment has an entry, often empty, for every text, and is yielded with the number of
        bytes of each text that precede it. This bounds the memory use of per-byte operations.
        """
        for start in range(0, len(self.data), size):
            data = self.data[start : start + size + window_size - 1]
            offsets = np.clip(self.offsets - start, 0, len(data))
            yield Texts(data, offsets), np.maximum(start - self.starts, 0)


class Words(NamedTuple):
    """Byte ranges of words. Text `i` contains the words at indices `offsets[i]:offsets[i + 1]`."""

    data: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: Texts) -> "Words":
        """Split on ASCII whitespace: space and the characters from tab to carriage return."""
        return cls._runs(
            texts, (texts.data != 0x20) & ~_between(texts.data, 0x09, 0x0D)
        )

    @classmethod
    def without_case_and_punctuation(cls, strings: pa.Array) -> "Words":
        """Extract lowercased runs of letters and digits in any script."""
        texts = Texts.of(pc.utf8_lower(strings))
        data = texts.data
        in_word = _between(data, *b"az") | _between(data, *b"09") | (data >= 0x80)
        # UTF-8 prefixes of Latin-1 symbols, general punctuation and CJK punctuation.
        for prefix, length in ((b"\xc2", 2), (b"\xe2\x80", 3), (b"\xe3\x80", 3)):
            matches = np.flatnonzero(
                data[: max(len(data) - length + 1, 0)] == prefix[0]
            )
            matches = matches[data[matches + len(prefix) - 1] == prefix[-1]]
            in_word[matches[:, None] + np.arange(length)] = False
        return cls._runs(texts, in_word)

    @classmethod
    def _runs(cls, texts: Texts, in_word: np.ndarray) -> "Words":
        is_boundary = np.ones(len(in_word) + 1, bool)
        is_boundary[1:-1] = ~(in_word[1:] & in_word[:-1])
        is_boundary[texts.offsets] = True
        starts = np.flatnonzero(in_word & is_boundary[:-1])
        ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
        return cls(
            texts.data, in_word, starts, ends, np.searchsorted(starts, texts.offsets)
        )

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.starts, self.ends)

    def to_arrow(self) -> pa.Array:
        return Texts(
            self.data[self.inside], lengths_to_offsets(self.ends - self.starts)
        ).to_arrow()

    def joined(self, mask: np.ndarray | None = None) -> pa.Array:
        """Join each text's words with single spaces, keeping only those in `mask` if given."""
        words, offsets = self.to_arrow(), self.offsets
        if mask is not None:
            words = words.filter(mask)
            offsets = lengths_to_offsets(mask)[offsets]
        separator = pa.scalar(b" ", pa.large_binary())
        return pc.binary_join(pa.LargeListArray.from_arrays(offsets, words), separator)


def windows(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and start position of each sliding window of `width` words or bytes.

    Windows never cross text boundaries.
    """
    text_idx, window_idx = expand_counts(np.maximum(np.diff(offsets) - width + 1, 0))
    return text_idx, offsets[text_idx] + window_idx


def _between(data: np.ndarray, low: int, high: int) -> np.ndarray:
    return data - np.uint8(low) <= high - low
