"""Compare word-level and byte-level substring deduplication with a brute-force reference."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from clinlake.llm import excerpts
from clinlake.llm.documents import select_keyed_texts
from clinlake.llm.substring_dedup import SuperKmers, remove_repeated_words
from clinlake.llm.suffix_dedup import PrefixFreeParsing, remove_repeated_bytes
from clinlake.llm.texts import Texts
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, Prose, table, split_words


def reference_removal(rows: list[tuple], tokenize, width: int, within_document: bool):
    """Yield ((doc_id, unit count, removed count, removed spans), retained units) for each row."""

    def iter_ranked_windows(doc_id, units):
        for start in range(len(units) - width + 1):
            rank = math.inf if doc_id is None else doc_id, start * within_document
            yield start, units[start : start + width], rank

    documents = [(doc_id, tokenize(text)) for doc_id, text in rows]
    min_ranks = {}
    for document in documents:
        for _, window, rank in iter_ranked_windows(*document):
            min_ranks[window] = min(rank, min_ranks.get(window, rank))
    for doc_id, units in documents:
        removed = np.zeros(len(units), bool)
        for start, window, rank in iter_ranked_windows(doc_id, units):
            if min_ranks[window] < rank:
                removed[start : start + width] = True
        edges = np.flatnonzero(np.diff(removed, prepend=False, append=False)).tolist()
        spans = [
            {"start": start, "end": end} for start, end in zip(edges[::2], edges[1::2])
        ]
        retained = [unit for unit, is_removed in zip(units, removed) if not is_removed]
        yield (doc_id, len(units), int(removed.sum()), spans), retained


def check_words(spark, rows: list[tuple], width: int = 13, **options) -> None:
    actual_df = remove_repeated_words(table(spark, rows), width, **options).drop("text")
    expected = reference_removal(
        rows, lambda text: tuple(split_words(text)), width, within_document=False
    )
    assert_same_rows(
        actual_df,
        [(*stats, b" ".join(retained).decode()) for stats, retained in expected],
    )


def check_bytes(spark, rows: list[tuple], width: int = 100, **options) -> None:
    actual_df = remove_repeated_bytes(table(spark, rows), width, **options).drop("text")
    expected = reference_removal(
        rows, lambda text: (text or "").encode(), width, within_document=True
    )
    assert_same_rows(
        actual_df, [(*stats, bytes(retained)) for stats, retained in expected]
    )


def make_repetitive_corpus() -> list[tuple]:
    generator = Prose(5)
    passages = [generator.text(words) for words in (8, 12, 13, 14, 20, 60)] + [
        "äöü 漢字 " * 12
    ]
    texts = [
        generator.random.choice(" \n\t").join(
            [generator.text(n % 30), passages[n % 7], generator.text(n % 9)]
        )
        for n in range(120)
    ]
    texts += [
        texts[5],
        generator.edited(texts[5], 2),
        texts[12].replace(" ", "  "),
        "ab " * 400,
    ]
    ids = generator.random.sample(range(-50, 500), len(texts))
    rows = list(zip(ids, texts))
    return [*rows, *rows[:9], (None, texts[19]), *EDGE_CASE_ROWS]


@pytest.mark.parametrize("check", [check_words, check_bytes])
def test_matches_reference_on_duplicates_and_edge_cases(spark, check):
    check(spark, make_repetitive_corpus())


@pytest.mark.parametrize("check", [check_words, check_bytes])
def test_matches_reference_with_many_buckets_multi_hop_shuffle_hot_keys_and_small_buffers(
    spark, as_on_a_cluster, monkeypatch, check
):
    monkeypatch.setattr(excerpts, "_OUTBOX_BYTES", 500)
    monkeypatch.setattr(excerpts, "_FAN_OUT", 7)
    check(spark, make_repetitive_corpus(), bucket_bytes=200)


@pytest.mark.parametrize("width, anchor", [(1, 1), (7, 1), (12, 3), (9, 9)])
def test_handles_frequent_ties_on_binary_alphabet(spark, width, anchor):
    rng = random.Random(width)
    letters = [rng.choices("ab", k=rng.randrange(60)) for _ in range(40)]
    word_rows, byte_rows = (
        list(enumerate(map(sep.join, letters))) for sep in (" ", "")
    )
    check_words(spark, word_rows, width, minimiser_words=anchor, bucket_bytes=800)
    check_bytes(
        spark, byte_rows, width, trigger_bytes=anchor, phrase_bytes=4, bucket_bytes=800
    )


@pytest.mark.parametrize("check", [check_words, check_bytes])
def test_removes_duplicate_at_end_of_long_document(spark, check):
    generator = Prose(6)
    suffix = generator.text(40)
    check(spark, [(1, suffix), (2, f"{generator.text(50_000)} {'x' * 5_000} {suffix}")])


def test_hot_key_is_spread_across_partition_keys(spark):
    generator, scheme = Prose(7), SuperKmers(13, 3)
    boilerplate = "all rights to this page are reserved by its owners"
    texts = [
        f"{generator.text(9)} {boilerplate} {generator.text(9)}" for _ in range(600)
    ]
    (units,) = scheme.units(Texts.of(pa.array(texts)))

    def max_rows_per_key(hot_keys: np.ndarray) -> int:
        keys = np.concatenate(
            [
                keys
                for _, keys in excerpts._assign_partition_keys(units, scheme, hot_keys)
            ]
        )
        return np.unique(keys, return_counts=True)[1].max()

    hot_keys = excerpts._estimate_hot_keys(
        select_keyed_texts(table(spark, enumerate(texts))), scheme, 2_000
    )
    assert max_rows_per_key(hot_keys) <= 50 < 200 < max_rows_per_key(hot_keys[:0])


@pytest.mark.parametrize("phrase_bytes", [1, 4, 30, 10_000])
def test_prefix_free_parsing_builds_sorted_suffix_array(phrase_bytes):
    rng = random.Random(phrase_bytes)
    parsing = PrefixFreeParsing(14, 3, phrase_bytes)
    texts = ["".join(rng.choices(["ab", "abc", "cab", "b"], k=80)) for _ in range(6)]
    batch = pa.record_batch({"doc_key": range(6), "text_key": range(6), "text": texts})
    (units,) = parsing.units(Texts.of(batch["text"]))
    runs = excerpts._find_anchor_runs(units, parsing)
    phrases = excerpts._extract_excerpts(
        batch, units, runs, np.zeros_like(runs.row), parsing
    )

    order = parsing.suffix_array(phrases)
    positions = zip(
        phrases.doc_key[order.excerpt], phrases.start[order.excerpt] + order.index
    )
    actual = [texts[row][start : start + 14] for row, start in positions]
    assert actual == sorted(
        text[i : i + 14] for text in texts for i in range(len(text) - 13)
    )
    assert order.tied.tolist() == [a == b for a, b in zip([None, *actual], actual)]
