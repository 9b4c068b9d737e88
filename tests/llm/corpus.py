"""Helpers for generating synthetic text and document DataFrames."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = [consonant + vowel for consonant in "bdfghklmnprstvwz" for vowel in "aeiou"]

# Edge cases that every operator must handle.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (9004, "one"),
    (None, "a text without any id"),
    (None, None),
    (9005, "the same row twice"),
    (9005, "the same row twice"),
    (9005, "another text under that id"),
    (-7, "naïve 漢字 \U0001f600 \x00 non breaking"),
]


class Prose:
    def __init__(self, seed: int, syllables: list[str] = SYLLABLES):
        self.random = random.Random(seed)
        self._vocabulary = [
            "".join(self.random.choices(syllables, k=self.random.randint(1, 4)))
            for _ in range(3_000)
        ]
        self._weights = [1 / rank for rank in range(5, 3_005)]

    def words(self, count: int) -> list[str]:
        return self.random.choices(self._vocabulary, self._weights, k=count)

    def text(self, n_words: int) -> str:
        return " ".join(self.words(n_words))

    def edited(self, text: str, n_edits: int) -> str:
        words = text.split()
        for i in self.random.sample(range(len(words)), n_edits):
            words[i] = self.text(1) + "x"
        return " ".join(words)


def table(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(
        n_partitions
    )


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()
