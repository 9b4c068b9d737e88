import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clinlake.llm import arrays
from clinlake.llm.texts import Texts, Words, windows
from tests.llm.corpus import split_words

fast_settings = settings(max_examples=60, deadline=None)
texts = st.lists(st.none() | st.text("ab \t\n\x0b\x1cé ", max_size=30), max_size=6)
spans = st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6)), max_size=8)


@fast_settings
@given(texts)
def test_splits_words_on_ascii_whitespace_and_text_boundaries(strings):
    words = Words.between_spaces(Texts.of(pa.array(["skipped", *strings])[1:]))
    assert words.joined().to_pylist() == [
        b" ".join(split_words(text)) for text in strings
    ]


def test_normalizes_unicode_case_and_punctuation():
    strings = pa.array(["“Élan,” said Zoë—twice… ¿Qué?", "你好。世界", None])
    normalized = Words.without_case_and_punctuation(strings).joined().cast(pa.string())
    assert normalized.to_pylist() == ["élan said zoë twice qué", "你好 世界", ""]


@fast_settings
@given(texts, st.integers(1, 9), st.integers(1, 5))
def test_each_window_belongs_to_exactly_one_segment(strings, size, width):
    batch = Texts.of(pa.array(strings, pa.string()))
    actual = []
    for segment, text_offsets in batch.segments(size, width):
        rows, window_starts = windows(segment.offsets, width)
        actual += zip(rows, window_starts - segment.starts[rows] + text_offsets[rows])
    rows, window_starts = windows(batch.offsets, width)
    assert actual == list(zip(rows, window_starts - batch.starts[rows]))


@fast_settings
@given(st.lists(st.integers(0, 3), max_size=30), st.integers(1, 12))
def test_sliding_argmin_returns_leftmost_minimum(values, width):
    starts = range(len(values) - width + 1)
    expected = [
        values.index(min(values[start : start + width]), start) for start in starts
    ]
    assert (
        arrays.sliding_argmin(np.array(values, np.uint32), width).tolist() == expected
    )


@fast_settings
@given(spans)
def test_spans_to_mask_marks_union_of_spans(pairs):
    starts, lengths = np.array(pairs, np.int64).reshape(-1, 2).T
    expected = [
        any(start <= i < start + length for start, length in pairs) for i in range(40)
    ]
    assert arrays.spans_to_mask(40, starts, starts + lengths).tolist() == expected


def test_range_hashes_match_iff_bytes_match():
    data = np.frombuffer(b"ab\0\0" * 40 + b"c" + b"ab\0\0" * 10, np.uint8)
    starts, ends = np.triu_indices(len(data) + 1)
    hash_labels = arrays.factorize(arrays.hash_ranges(data, starts, ends))
    assert (
        hash_labels == arrays.factorize(arrays.extract_ranges(data, starts, ends))
    ).all()
