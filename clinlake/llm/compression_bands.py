"""Quality filters that reject text with an abnormally low or high compression ratio.

The compressed size of prose depends mostly on its length. Templates and spam compress to a smaller
size; encoded data and noise to a larger one. Filtering takes a single pass with no shuffle. Bounds
that cover all prose must be wide, so an optional earlier pass can fit thresholds to the corpus.
"""

import json
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.llm.arrays import (
    count_in_ranges,
    expand_counts,
    factorize,
    hash_ngrams,
    is_duplicated,
)
from clinlake.llm.batches import Arrays, with_computed_columns
from clinlake.llm.texts import Texts, Words, windows

# Compression bounds for prose at zstandard level 3, as (length, lower, upper). The lower bound is
# compressed bytes per character, by character length; the upper is per byte, by byte length. Using
# characters for the lower bound keeps multi-byte scripts from being flagged as repetitive.
PROSE_LIMITS = (
    (64, 0.60, 1.25),
    (256, 0.51, 0.98),
    (1_024, 0.45, 0.78),
    (4_096, 0.40, 0.69),
    (16_384, 0.34, 0.63),
    (65_536, 0.28, 0.59),
    (1_048_576, 0.22, 0.56),
)

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))

# Shingle size in words. Texts with the same MinHash are mostly duplicates or near-duplicates.
_SHINGLE_WORDS = 5

# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    compression_ratio double, band_side int,
    n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long
"""


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. `limits` are interpolated on log length and clamped at both ends.

    `floors` is set by `fit_to_corpus`: the minimum whole-text compression ratio per peer group.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    limits: tuple[tuple[int, float, float], ...] = PROSE_LIMITS
    level: int = 3
    chunk_bytes: int = 2_048
    max_odd_chunk_share: float = 0.3
    floors: tuple[tuple[str, float], ...] = ()


def fit_to_corpus(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    n_stddevs: float = 3.0,
    min_margin: float = 0.08,
) -> QualityRules:
    """Return rules that also reject texts that compress far better than their corpus peer group.

    Peer groups have similar length and bytes per character, so scripts are evaluated separately.
    A group's floor is `n_stddevs` standard deviations below its median log ratio, with a margin of
    at least `min_margin`. Smaller groups get a wider margin. The floor is lowered in proportion to
    a text's repeated content, so it catches padding and leaves repetition to the base rules.

    The fit uses all texts within `limits`, but counts each cluster of duplicates or near-duplicates
    once so that it cannot skew the baseline. Null texts and texts under five words are excluded;
    if no texts remain, `floors` is empty.
    """

    def profile_texts(text_array: pa.Array) -> Arrays:
        texts = Texts.of(text_array)
        return *_classify_compression_ratios(
            texts, texts.starts, texts.ends, rules
        ), _compute_min_hashes(texts)

    schema = "ratio double, side int, family long"
    profiled = with_computed_columns(
        documents.select("text"), profile_texts, ["text"], schema
    )
    clusters = (
        profiled.filter("side = 0 AND family IS NOT NULL").groupBy(
            _peer_group().alias("peers"), "family"
        )
        # Rounding limits the distinct values that the exact percentile holds in memory.
        .agg(F.round(F.log(F.min("ratio")), 3).alias("level"))
    )
    quartiles = F.percentile("level", [0.25, 0.5, 0.75])
    robust_stddev = (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV
    small_sample_factor = 1 + n_stddevs / F.sqrt(F.count("*"))
    margin = small_sample_factor * F.greatest(
        n_stddevs * robust_stddev, F.lit(min_margin)
    )
    floors = clusters.groupBy("peers").agg(F.exp(quartiles[1] - margin)).collect()
    return replace(rules, floors=tuple(sorted(map(tuple, floors))))


def judge_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, `base_failed`, the rejection `reason` (if any), and `kept`.

    - `n_words`, `word_chars`: counts of whitespace-separated words and of their code points.
    - `n_symbols`: occurrences of the characters `#*$%&|<>`.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by a trigram that occurs more than once in the text.
    - `compression_ratio` (null for empty text) and `band_side`: -1 below the expected band for the
      text's length, 1 above it, otherwise 0.
    - `n_chunks`, and the counts below and above the band for the chunk length. The last chunk is
      aligned to the end and may overlap the previous one; texts shorter than a chunk have none.

    A text fails the base rules if it has too few words (including null and empty texts) or too
    many repeated words. The same `rules` apply to every row, regardless of its id.
    """

    def compute_metrics(text_array: pa.Array) -> Arrays:
        texts = Texts.of(text_array)
        return *_compute_word_metrics(texts), *_compute_compression_metrics(
            texts, rules
        )

    too_short = F.col("n_words") < rules.min_words
    too_many_repeats = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    n_outlier_chunks = F.col("n_repetitive_chunks") + F.col("n_incompressible_chunks")
    floor = F.from_json(F.lit(json.dumps(dict(rules.floors))), "map<string, double>")[
        _peer_group()
    ]
    # Don't penalize repetition that the base rules allow: at least half of it compresses away.
    floor *= 1 - F.try_divide("n_repeat_words", "n_words") / 2
    reason = (
        F.when(too_short, "too_short")
        .when(too_many_repeats, "repeated_words")
        .when(F.col("band_side") < 0, "repetitive")
        .when(F.col("band_side") > 0, "incompressible")
        .when(
            n_outlier_chunks > rules.max_odd_chunk_share * F.col("n_chunks"),
            "odd_chunks",
        )
        .when(F.col("compression_ratio") < floor, "below_peers")
    )
    result_columns = {
        "base_failed": too_short | too_many_repeats,
        "reason": reason,
        "kept": reason.isNull(),
    }
    return with_computed_columns(
        documents, compute_metrics, ["text"], _METRICS_SCHEMA
    ).withColumns(result_columns)


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `judge_quality`, unchanged."""
    wrapped = documents.select("text", F.struct("*").alias("row"))
    return judge_quality(wrapped, rules).filter("kept").select("row.*")


def _peer_group() -> Column:
    """Bin texts by log2 byte length and bytes per character, in 0.25 steps (under 2,000 groups)."""
    n_bytes = F.octet_length("text")
    char_width_bin = F.round(4 * F.try_divide(n_bytes, F.length("text"))).cast("int")
    return F.concat_ws("/", F.floor(4 * F.log2(n_bytes)), char_width_bin)


def _compute_min_hashes(texts: Texts) -> pa.Array:
    """Return each text's minimum shingle hash, or null if it has no shingles."""
    words = Words.between_spaces(texts)
    rows, shingle_starts = windows(words.offsets, _SHINGLE_WORDS)
    min_hashes = np.full(len(texts.starts), np.iinfo(np.int64).max)
    np.minimum.at(
        min_hashes,
        rows,
        hash_ngrams(words.hashes(), shingle_starts, _SHINGLE_WORDS).view(np.int64),
    )
    return pa.array(min_hashes, mask=np.diff(words.offsets) < _SHINGLE_WORDS)


def _compute_word_metrics(texts: Texts) -> Arrays:
    words = Words.between_spaces(texts)
    n_excluded_bytes = count_in_ranges(
        ~words.inside | _is_utf8_continuation(texts), texts.starts, texts.ends
    )
    return (
        np.diff(words.offsets),
        np.diff(texts.offsets) - n_excluded_bytes,
        count_in_ranges(_IS_SYMBOL[texts.data], texts.starts, texts.ends),
        _count_duplicate_lines(texts),
        _count_repeated_words(words),
    )


def _count_duplicate_lines(texts: Texts) -> np.ndarray:
    lines = pc.split_pattern(texts.to_arrow(), b"\n")
    has_word = pc.match_substring_regex(lines.flatten(), r"[^\x20\x09-\x0D]")
    rows = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_ids = factorize(lines.flatten().filter(has_word))
    _, first_indices = np.unique(rows << 32 | line_ids, return_index=True)
    return np.bincount(np.delete(rows, first_indices), minlength=len(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    word_ids = factorize(words.to_arrow())
    rows, starts = windows(words.offsets, 3)
    prefix_ids = factorize(rows << 32 | word_ids[starts])
    suffix_ids = factorize(word_ids[starts + 1] << 32 | word_ids[starts + 2])
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[
        starts[is_duplicated(prefix_ids << 32 | suffix_ids), None] + np.arange(3)
    ] = True
    return count_in_ranges(is_repeated, words.offsets[:-1], words.offsets[1:])


def _compute_compression_metrics(texts: Texts, rules: QualityRules) -> Arrays:
    chunk_size = rules.chunk_bytes
    lengths = np.diff(texts.offsets)
    n_chunks = np.where(lengths < chunk_size, 0, -(-lengths // chunk_size))
    rows, chunk_indices = expand_counts(n_chunks)
    starts = np.minimum(
        texts.starts[rows] + chunk_indices * chunk_size, texts.ends[rows] - chunk_size
    )
    ratios, band_sides = _classify_compression_ratios(
        texts, texts.starts, texts.ends, rules
    )
    _, chunk_band_sides = _classify_compression_ratios(
        texts, starts, starts + chunk_size, rules
    )
    return (
        pa.array(ratios, mask=lengths == 0),
        band_sides,
        n_chunks,
        np.bincount(rows[chunk_band_sides < 0], minlength=len(lengths)),
        np.bincount(rows[chunk_band_sides > 0], minlength=len(lengths)),
    )


def _classify_compression_ratios(
    texts: Texts, starts: np.ndarray, ends: np.ndarray, rules: QualityRules
):
    """Return each byte range's compression ratio and band side (-1 below, 0 within, 1 above)."""
    compress = zstandard.ZstdCompressor(level=rules.level).compress
    compressed_sizes = np.array(
        [len(compress(texts.data[start:end])) for start, end in zip(starts, ends)]
    )
    n_bytes = np.maximum(ends - starts, 1)
    n_chars = np.maximum(
        n_bytes - count_in_ranges(_is_utf8_continuation(texts), starts, ends), 1
    )
    lengths, lower_bounds, upper_bounds = np.array(rules.limits).T
    is_below = compressed_sizes < n_chars * np.interp(
        np.log(n_chars), np.log(lengths), lower_bounds
    )
    is_above = compressed_sizes > n_bytes * np.interp(
        np.log(n_bytes), np.log(lengths), upper_bounds
    )
    return compressed_sizes / n_bytes, np.select(
        [ends == starts, is_below, is_above], [0, -1, 1]
    )


def _is_utf8_continuation(texts: Texts) -> np.ndarray:
    return texts.data & 0xC0 == 0x80
