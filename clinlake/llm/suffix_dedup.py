"""Byte-level substring deduplication using a suffix array built by prefix-free parsing.

A rolling hash marks some short strings as triggers, and a phrase runs from one trigger to the end
of the next (Boucher et al., 2019). No phrase suffix that includes the closing trigger is a proper
prefix of another. Corpus suffixes can therefore be ordered by their phrase suffixes in the
dictionary of distinct phrases, with ties broken by the rest of the parse. Each phrase is sorted
once regardless of its frequency, which is efficient on repetitive text.

Duplicates are detected in the first `min_bytes` of each suffix, so all sorting stops at that depth.
Suffixes that match to that depth share a closing trigger. The dictionary and parse are therefore
partitioned by trigger, and each bucket builds its own part of the suffix array. A suffix with no
trigger within that depth is ordered by the dictionary alone, in the bucket of its minimum hash.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clinlake.llm import arrays
from clinlake.llm.batches import Arrays, with_computed_columns
from clinlake.llm.documents import join_on_document_keys
from clinlake.llm.excerpts import (
    BUCKET_BYTES,
    Excerpts,
    TextUnits,
    build_removal_mask,
    find_duplicate_spans,
)
from clinlake.llm.texts import Texts

_HASH_BASE = np.uint32(0x9E3779B1)
_SEGMENT_BYTES = 1 << 17

_RESULT_SCHEMA = """
    n_bytes long, n_removed long, removed_spans array<struct<start: long, end: long>>,
    kept_bytes binary
"""


def remove_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = 100,
    trigger_bytes: int = 16,
    phrase_bytes: int = 64,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove all bytes in any substring of length `min_bytes` that occurs earlier in the corpus.

    An earlier occurrence is in a document with a smaller `doc_id`, or at a smaller offset in the
    same document, where the two may overlap. Substrings never cross document boundaries, and
    duplicates are detected in the original input, not in the text left after removal.
    Adds `n_bytes`, `n_removed`, `removed_spans` (merged ranges of UTF-8 byte offsets) and
    `kept_bytes`, which is binary because a span can end inside a multi-byte character.

    Different texts with the same id are ordered by hash, and null texts become empty.
    `phrase_bytes` is the average phrase length. The only setting that affects the result is
    `min_bytes`.
    """
    if not 1 <= trigger_bytes <= min_bytes:
        raise ValueError("a trigger must have between one byte and min_bytes")
    strategy = PrefixFreeParsing(min_bytes, trigger_bytes, phrase_bytes)
    spans = find_duplicate_spans(documents, strategy, bucket_bytes)
    return with_computed_columns(
        join_on_document_keys(documents, spans),
        _cut_bytes,
        ["text", "removed_spans"],
        _RESULT_SCHEMA,
    )


class SuffixArray(NamedTuple):
    """Sorted suffixes, each identified by an excerpt and an offset within it.

    `tied` marks suffixes that equal their predecessor up to the full sort depth.
    """

    excerpt: np.ndarray
    index: np.ndarray
    tied: np.ndarray


class PrefixFreeParsing(NamedTuple):
    """Deduplication strategy that compares the first `width` bytes of each suffix.

    Suffixes are anchored at their phrase's closing trigger, so an excerpt is one occurrence of a
    phrase followed by the start of the remaining parse.
    """

    width: int
    anchor_width: int
    phrase_bytes: int

    def units(self, texts: Texts) -> Iterator[TextUnits]:
        for (data, offsets), skipped in texts.segments(_SEGMENT_BYTES, self.width):
            yield TextUnits(
                data,
                offsets,
                skipped,
                self._priorities(data),
                hashes=lambda starts, n, data=data: arrays.hash_ranges(
                    data, starts, starts + n
                ),
                ranges=lambda starts, n: (starts, starts + n),
            )

    def precedence(
        self, excerpts: Excerpts, indices: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        return (
            excerpts.doc_key[indices],
            excerpts.text_key[indices],
            excerpts.start[indices],
        )

    def repeats(self, excerpts: Excerpts) -> tuple[np.ndarray, np.ndarray]:
        """Return the excerpt index and offset of all but the earliest suffix in each tied group."""
        candidates = np.flatnonzero(self._may_tie(excerpts))
        suffixes = self.suffix_array(excerpts.take(candidates))
        excerpt_idx = candidates[suffixes.excerpt]
        *doc_keys, starts = self.precedence(excerpts, excerpt_idx)
        is_duplicate = arrays.is_after_group_first(
            np.cumsum(~suffixes.tied), *doc_keys, starts + suffixes.index
        )
        return excerpt_idx[is_duplicate], suffixes.index[is_duplicate]

    def suffix_array(self, excerpts: Excerpts) -> SuffixArray:
        """Build the corpus suffix array from the suffix ranks of the dictionary and the parse."""
        texts = Texts.of(excerpts.text)
        phrase_ends = self._phrase_ends(texts, excerpts.anchor)
        excerpt_idx, offsets = arrays.expand_counts(excerpts.windows)
        phrases = arrays.extract_ranges(texts.data, texts.starts, phrase_ends)
        dictionary_ranks = self._dictionary_ranks(phrases, excerpt_idx, offsets)
        parse_ranks = arrays.dense_ranks(
            arrays.extract_ranges(texts.data, phrase_ends, texts.ends)
        )

        order = np.argsort(dictionary_ranks << 32 | parse_ranks[excerpt_idx])
        excerpt_idx = excerpt_idx[order]
        offsets = offsets[order]
        is_tied = ~arrays.changes(dictionary_ranks[order])
        recheck_idx = np.flatnonzero(is_tied & arrays.changes(parse_ranks[excerpt_idx]))
        current_ends = phrase_ends[excerpt_idx[recheck_idx]]
        previous_ends = phrase_ends[excerpt_idx[recheck_idx - 1]]
        tail_lengths = (
            texts.starts[excerpt_idx[recheck_idx]]
            + offsets[recheck_idx]
            + self.width
            - current_ends
        )
        is_tied[recheck_idx] = arrays.ranges_equal(
            texts.data, current_ends, previous_ends, tail_lengths
        )
        return SuffixArray(excerpt_idx, offsets, is_tied)

    def _dictionary_ranks(
        self, phrases: pa.Array, excerpt_idx: np.ndarray, offsets: np.ndarray
    ):
        """Rank the suffixes of the distinct phrases and return the rank for each occurrence."""
        parse = phrases.dictionary_encode()
        dictionary = Texts.of(parse.dictionary)
        positions = dictionary.starts[parse.indices.to_numpy()[excerpt_idx]] + offsets
        starts, inverse = np.unique(positions, return_inverse=True)
        ends = dictionary.ends[np.searchsorted(dictionary.ends, starts, "right")]
        suffixes = arrays.extract_ranges(
            dictionary.data, starts, np.minimum(ends, starts + self.width)
        )
        return arrays.dense_ranks(suffixes)[inverse]

    def _priorities(self, data: np.ndarray) -> np.ndarray:
        """Return the Karp-Rabin hash of each `anchor_width`-byte window, or 0 for triggers."""
        hashes = np.ones(max(len(data) - self.anchor_width + 1, 0), np.uint32)
        data_uint32 = data.astype(np.uint32)
        for offset in range(self.anchor_width):
            hashes += data_uint32[offset : offset + len(hashes)]
            hashes *= _HASH_BASE
        return hashes * (hashes > 0xFFFFFFFF // self.phrase_bytes)

    def _phrase_ends(self, texts: Texts, anchors: np.ndarray) -> np.ndarray:
        """Return each phrase's end offset: the end of its trigger, or of the excerpt if none."""
        starts = texts.starts + anchors
        anchor_data = texts.data[starts[:, None] + np.arange(self.anchor_width)].ravel()
        is_trigger = self._priorities(anchor_data)[:: self.anchor_width] == 0
        return np.where(is_trigger, starts + self.anchor_width, texts.ends)

    def _may_tie(self, excerpts: Excerpts) -> np.ndarray:
        """Flag excerpts that may contain a duplicate suffix, so the rest need not be sorted.

        Equal suffixes share their anchor and at least half of their other bytes on one side of it.
        """
        texts = Texts.of(excerpts.text)
        context_bytes = (self.width - self.anchor_width + 1) // 2
        is_candidate = np.zeros(len(texts.starts), bool)
        for left_context in (context_bytes, 0):
            starts = texts.starts + excerpts.anchor - left_context
            ends = starts + context_bytes + self.anchor_width
            valid_idx = np.flatnonzero((starts >= texts.starts) & (ends <= texts.ends))
            hashes = arrays.hash_ranges(texts.data, starts[valid_idx], ends[valid_idx])
            is_candidate[valid_idx[arrays.is_duplicated(hashes)]] = True
        return is_candidate


def _cut_bytes(strings: pa.Array, spans: pa.Array) -> Arrays:
    texts = Texts.of(strings)
    removal_mask, merged_spans = build_removal_mask(spans, texts.offsets)
    n_bytes = np.diff(texts.offsets)
    n_removed = arrays.count_in_ranges(removal_mask, texts.starts, texts.ends)
    deduplicated = Texts(
        texts.data[~removal_mask], arrays.lengths_to_offsets(n_bytes - n_removed)
    )
    return n_bytes, n_removed, merged_spans, deduplicated.to_arrow()
