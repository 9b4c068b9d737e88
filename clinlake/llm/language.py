"""Language identification with one bit-sliced Bloom filter of n-grams for all languages.

An n-gram lookup returns a bitmask of the languages that contain it. Hits are counted per language
and corrected for each filter's false positive rate. The language with the highest hit rate is the
prediction.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinlake.frames import create_literal_df
from clinlake.llm.arrays import mix64
from clinlake.llm.batches import (
    Arrays,
    Batches,
    map_batches,
    split_batches,
    with_computed_columns,
)
from clinlake.llm.bloom import BITS, SlicedBloom
from clinlake.llm.documents import checkpoint_stage
from clinlake.llm.texts import Texts, Words, windows

UNDETERMINED = "und"

_SEGMENT_BYTES = 1 << 17

# Bytes of text to pre-aggregate within a task before emitting partial counts.
_COUNTED_BYTES = 4 << 20


class LanguageModel(NamedTuple):
    """N-gram language profiles. `languages` are in bit order, by descending training text size."""

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    ngrams: SlicedBloom
    false_positive_rates: np.ndarray

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams found in each language's profile."""
        hits = np.zeros((len(texts), 8 * len(self.ngrams.table)))
        totals = np.zeros(len(texts))
        for rows, keys in _iter_ngrams(texts, self.orders):
            row_slice = slice(rows[0], rows[-1] + 1)
            rows = rows - rows[0]
            for plane, masks in enumerate(self.ngrams.masks(mix64(keys))):
                counts = np.bincount(rows << 8 | masks, minlength=(rows[-1] + 1) << 8)
                hits[row_slice, 8 * plane : 8 * plane + 8] += (
                    counts.reshape(-1, 256) @ BITS
                )
            totals[row_slice] += counts.reshape(-1, 256).sum(axis=1)
        hit_rates = hits[:, : len(self.languages)] / np.maximum(totals, 1)[:, None]
        fp_rates = self.false_positive_rates
        return np.clip((hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1)


def train_language_model(
    labelled: DataFrame,
    orders: Sequence[int] = (3, 5),
    min_rate: float = 1e-6,
    min_relative_rate: float = 0.25,
    slots_per_ngram: int = 8,
    probes: int = 2,
) -> LanguageModel:
    """Train a model on the `text` of all rows with a non-null `lang`.

    N-grams are taken from the UTF-8 bytes of lowercased text without punctuation. An n-gram enters
    a language's profile if it makes up at least `min_rate` of that language's n-grams, which bounds
    the model size for any corpus, and its frequency is at least `min_relative_rate` times that in
    any other language. The second rule prevents quotations and mislabelled rows from adding the
    same n-grams to every filter.
    """
    if not all(1 <= order <= 7 for order in orders):
        raise ValueError("n-grams must have between one and seven bytes")

    def count_ngrams(batches: Batches) -> Iterator[Arrays]:
        for batch in split_batches(batches, _COUNTED_BYTES):
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                keys, counts = _merge_counts(
                    keys for _, keys in _iter_ngrams(texts, orders)
                )
                yield pa.repeat(lang, len(keys)), mix64(keys).view(np.int64), counts

    examples = labelled.selectExpr("string(lang) AS lang", "text").dropna()
    partial_counts = map_batches(
        examples, count_ngrams, "lang string, key long, n long"
    )
    counts = checkpoint_stage(
        partial_counts.groupBy("lang", "key").agg(F.sum("n").alias("n")), "ngrams"
    ).rows
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total")).collect()
    totals.sort(key=lambda row: (-row.total, row.lang))
    languages = create_literal_df(
        labelled.sparkSession,
        [(*row, bit) for bit, row in enumerate(totals)],
        {"lang": "string", "total": "long", "member_of": "long"},
    )
    rates = counts.join(F.broadcast(languages), "lang").withColumn(
        "rate", F.expr("n / total")
    )
    profiles = (
        rates.filter(F.col("rate") >= min_rate)
        .withColumn("highest", F.max("rate").over(Window.partitionBy("key")))
        .filter(F.col("rate") >= min_relative_rate * F.col("highest"))
    )
    profiles = checkpoint_stage(profiles.select("key", "member_of"), "profiles").rows
    max_profile_size = (
        profiles.groupBy("member_of").count().agg(F.max("count")).first()[0] or 0
    )
    ngrams = SlicedBloom.build(
        profiles, len(totals), slots_per_ngram * max_profile_size, probes
    )
    labels = tuple(row.lang for row in totals)
    return LanguageModel(
        labels, tuple(orders), ngrams, ngrams.false_positive_rates()[: len(labels)]
    )


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its `score`, the fraction of the text's n-grams found in that language.

    The prediction uses the full text and no other column. Ties go to the language with more
    training text. Null texts and texts without letters get `und` with score 0, as do all texts if
    the model has no languages.
    """

    def predict_language(texts: pa.Array) -> Arrays:
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        language_scores = np.where(
            np.asarray(has_letter)[:, None], model.shares(texts), -1
        )
        scores = np.column_stack([language_scores, np.zeros(len(texts))])
        labels = pa.array([*model.languages, UNDETERMINED])
        return labels.take(scores.argmax(axis=1)), scores.max(axis=1)

    return with_computed_columns(
        documents, predict_language, ["text"], "lang_pred string, score double"
    )


def _iter_ngrams(
    strings: pa.Array, orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row indices and integer keys, each packing an n-gram's length and bytes."""
    space, empty = (pa.scalar(value, pa.large_binary()) for value in (b" ", b""))
    words = Words.without_case_and_punctuation(strings).joined()
    texts = Texts.of(pc.binary_join_element_wise(space, words, space, empty))
    for order in orders:
        for (data, offsets), _ in texts.segments(_SEGMENT_BYTES, order):
            rows, starts = windows(offsets, order)
            if len(rows):
                keys = np.full(len(data) - order + 1, order, np.uint64)
                for step in range(order):
                    keys <<= 8
                    keys |= data[step : step + len(keys)]
                yield rows, keys[starts]


def _merge_counts(batches: Iterator[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    partial_counts = [np.unique(keys, return_counts=True) for keys in batches]
    if not partial_counts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    keys, counts = map(np.concatenate, zip(*partial_counts))
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse, counts).astype(np.int64)
