"""Word-level substring deduplication across documents, using super-k-mer partitioning.

A window's minimiser is its short n-gram with the smallest hash. Consecutive windows usually share a
minimiser and are shuffled as one string, a super-k-mer (Li and Yan, 2015; Deorowicz et al., 2015).
Shuffle volume is about 3x the text size, compared with 13x for individual windows.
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
from clinlake.llm.texts import Texts, Words, windows

_RESULT_SCHEMA = """
    n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>,
    kept_text string
"""


def remove_repeated_words(
    documents: DataFrame,
    window_words: int = 13,
    minimiser_words: int = 3,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove all words in any window that also occurs in a document with a smaller `doc_id`.

    Words are split on whitespace and compared exactly. Duplicates are detected in the original
    input, not in the text left after removal. Adds `n_words`, `n_removed`, `removed_spans` (merged
    ranges of word indices) and `kept_text` (the remaining words joined by single spaces).

    Duplicates within a document, or between rows with the same id, are kept. Texts shorter than a
    window keep all their words, and null texts become empty. The only setting that affects the
    result is `window_words`.
    """
    if not 1 <= minimiser_words <= window_words:
        raise ValueError("a minimiser must have between one word and a whole window")
    spans = find_duplicate_spans(
        documents, SuperKmers(window_words, minimiser_words), bucket_bytes
    )
    return with_computed_columns(
        join_on_document_keys(documents, spans),
        _cut_words,
        ["text", "removed_spans"],
        _RESULT_SCHEMA,
    )


class SuperKmers(NamedTuple):
    """Deduplication strategy for `width`-word windows anchored at `anchor_width`-word minimisers."""

    width: int
    anchor_width: int

    def units(self, texts: Texts) -> Iterator[TextUnits]:
        words = Words.between_spaces(texts)
        hashes = words.hashes()
        ngram_starts = np.arange(len(hashes) - self.anchor_width + 1)
        yield TextUnits(
            texts.data,
            words.offsets,
            skipped=np.zeros_like(texts.starts),
            priorities=arrays.hash_ngrams(hashes, ngram_starts, self.anchor_width)
            >> 32,
            hashes=lambda starts, n: arrays.hash_ngrams(hashes, starts, n),
            ranges=lambda starts, n: (words.starts[starts], words.ends[starts + n - 1]),
        )

    def precedence(
        self, excerpts: Excerpts, indices: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        return (excerpts.doc_key[indices],)

    def repeats(self, excerpts: Excerpts) -> tuple[np.ndarray, np.ndarray]:
        """Return the excerpt index and window index of each duplicate window.

        Each distinct super-k-mer is checked only once, since a document can contain it many times.
        """
        group_ids = arrays.factorize(excerpts.text)
        _, unique_idx, inverse = np.unique(
            group_ids, return_index=True, return_inverse=True
        )
        excerpt_idx, window_idx = arrays.expand_counts(excerpts.windows)
        lookup_idx = (
            arrays.lengths_to_offsets(excerpts.windows[unique_idx])[
                inverse[excerpt_idx]
            ]
            + window_idx
        )
        is_duplicate = self._is_later(excerpts.take(unique_idx))[lookup_idx]
        return excerpt_idx[is_duplicate], window_idx[is_duplicate]

    def _is_later(self, excerpts: Excerpts) -> np.ndarray:
        """Flag windows seen in an earlier document. Sorts by hash, then by words on equal hashes."""
        words = Words.between_spaces(Texts.of(excerpts.text))
        excerpt_idx, starts = windows(words.offsets, self.width)
        is_duplicate = arrays.is_duplicated(
            arrays.hash_ngrams(words.hashes(), starts, self.width)
        )
        candidates = np.flatnonzero(is_duplicate)
        starts = starts[is_duplicate]
        window_texts = arrays.extract_ranges(
            words.data, words.starts[starts], words.ends[starts + self.width - 1]
        )
        ranks = arrays.dense_ranks(
            Words.between_spaces(Texts.of(window_texts)).joined()
        )
        is_duplicate[candidates] = arrays.is_after_group_first(
            ranks, *self.precedence(excerpts, excerpt_idx[candidates])
        )
        return is_duplicate


def _cut_words(texts: pa.Array, spans: pa.Array) -> Arrays:
    words = Words.between_spaces(Texts.of(texts))
    removal_mask, merged_spans = build_removal_mask(spans, words.offsets)
    n_removed = arrays.count_in_ranges(
        removal_mask, words.offsets[:-1], words.offsets[1:]
    )
    return np.diff(words.offsets), n_removed, merged_spans, words.joined(~removal_mask)
