import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clinlake.llm.alignment import GAP, MATCH, MISMATCH, align
from clinlake.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contamination,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, Prose, table


def reference_score(item: list, passage: list) -> int:
    scores = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, a in enumerate(item, 1):
        for j, b in enumerate(passage, 1):
            diagonal_score = scores[i - 1][j - 1] + (MATCH if a == b else MISMATCH)
            scores[i][j] = max(
                0, diagonal_score, scores[i - 1][j] + GAP, scores[i][j - 1] + GAP
            )
    return max(map(max, scores))


def make_benchmark_df(spark, items):
    return table(spark, items).withColumnRenamed("doc_id", "item_id")


@settings(max_examples=200, deadline=None)
@given(*[st.lists(st.integers(0, 3), max_size=14)] * 2)
def test_alignment_matches_smith_waterman_reference(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_score(item, passage)
        == reference_score(item, passage[start:end])
    )


def test_leaks_match_brute_force_alignment(spark, any_size):
    generator = Prose(9)
    items = [generator.words(length) for length in (6, 14, 20, 30, 45, 60)]
    edits = (
        lambda words: words,
        lambda words: [word if i % 5 else "changed" for i, word in enumerate(words, 1)],
        lambda words: [word for i, word in enumerate(words, 1) if i % 7],
        lambda words: words[:5] + ["with", "some", "more"] + words[5:],
        lambda words: words[: len(words) // 3],
        lambda words: sorted(words),
    )
    texts = [
        generator.words(25) + edit(item) + generator.words(9)
        for item in items
        for edit in edits
    ]
    expected = []
    for doc_id, words in enumerate(texts):
        item_scores = [
            (i, reference_score(item, words), len(item)) for i, item in enumerate(items)
        ]
        leaks = [
            leak
            for *leak, n in item_scores
            if leak[1] / 2 >= min(13, max(n / 2, min(n, 8)))
        ]
        expected.append((doc_id, bool(leaks), *(leaks[0] if leaks else (None, None))))
    flagged_df = flag_contamination(
        table(spark, enumerate(map(" ".join, texts))),
        make_benchmark_df(spark, enumerate(map(" ".join, items))),
    )
    assert 20 < sum(row[1] for row in expected) < 30
    assert_same_rows(
        flagged_df.select("doc_id", "contaminated", "item_id", "score"), expected
    )


@pytest.mark.parametrize("other_words", [0, 50_000], ids=["common_words", "rare_words"])
def test_shared_passage_matches_every_item_containing_it(spark, any_size, other_words):
    generator = Prose(12)
    passage = [f"shared{i}" for i in range(60)]
    items = [passage + [f"own{item}x{i}" for i in range(25)] for item in range(20)]
    edited_passage = [word if i % 5 else "changed" for i, word in enumerate(passage, 1)]
    excerpts = [passage, edited_passage, items[3], items[4][60:], passage[:12]]
    excerpts += [passage[i : i + 13] for i in range(0, 48, 4)]
    texts = [generator.words(10) + excerpt + generator.words(5) for excerpt in excerpts]
    expected = [
        (doc_id, item_id, score)
        for doc_id, words in enumerate(texts)
        for item_id, item in enumerate(items)
        if (score := reference_score(item, words)) >= 13 * MATCH
    ]
    leaks_df = find_leaks(
        table(spark, enumerate(map(" ".join, [*texts, generator.words(other_words)]))),
        make_benchmark_df(spark, enumerate(map(" ".join, items))),
    )
    assert len(expected) == 15 * len(items) + 1
    assert_same_rows(leaks_df.select("doc_key", "item_id", "score"), expected)


def test_detects_minimum_overlap_in_most_frequent_part_of_item(spark):
    min_overlaps = {5: 5, 14: 8, 21: 11, 80: 13}
    items = {
        length: [f"word{length}x{i}" for i in range(length)] for length in min_overlaps
    }
    leaks_df = find_leaks(
        table(
            spark,
            [(n, " ".join(items[n][-overlap:])) for n, overlap in min_overlaps.items()],
        ),
        make_benchmark_df(spark, [(n, " ".join(words)) for n, words in items.items()]),
    )
    expected = [(n, n, MATCH * overlap) for n, overlap in min_overlaps.items()]
    assert_same_rows(leaks_df.select("doc_key", "item_id", "score"), expected)


def test_locates_reformatted_item_at_end_of_long_document(spark):
    generator = Prose(10)
    item = generator.text(20)
    text = f"{generator.text(100_000)} “{item.upper().replace(' ', ',\n')}”"
    items = [(7, item), (7, item), (3, item), (None, None), (4, ""), (5, "two words")]
    flagged_df = flag_contamination(
        table(spark, [(1, text)]), make_benchmark_df(spark, items)
    )
    assert_same_rows(
        flagged_df.drop("text"), [(1, 2, 3, 40, 1.0, 100_000, 100_020, True)]
    )


def test_detects_high_frequency_item_and_keeps_clean_rows(spark):
    generator = Prose(11)
    item = generator.text(15)
    clean_rows = [(1, generator.text(40)), *EDGE_CASE_ROWS]
    contaminated_rows = [
        (n if n % 9 else None, f"{generator.text(n % 3)} {item}")
        for n in range(100, 400)
    ]
    clean_df = drop_contaminated(
        table(spark, clean_rows + contaminated_rows),
        make_benchmark_df(spark, [(None, item)]),
    )
    assert_same_rows(clean_df, clean_rows)


def test_empty_benchmark_keeps_all_rows(spark):
    assert_same_rows(
        drop_contaminated(table(spark, EDGE_CASE_ROWS), make_benchmark_df(spark, [])),
        EDGE_CASE_ROWS,
    )
