import math
from collections import Counter
from itertools import combinations, zip_longest

import pytest

from clinlake.llm import set_links
from clinlake.llm.chosen_path import ChosenPathSearch
from clinlake.llm.documents import select_keyed_texts
from clinlake.llm.jaccard_join import (
    _deduplicate_shingle_sets,
    _sketch_documents,
    drop_near_duplicates,
    group_similar,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, Prose, table, split_words


def reference_groups(rows: list[tuple]) -> list[tuple]:
    """Cluster rows by brute force, appending cluster ID, size, link count and an is-first flag."""

    def get_shingles(text: str | None) -> set:
        words = split_words(text and text.lower())
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    documents = sorted(
        set(rows), key=lambda row: math.inf if row[0] is None else row[0]
    )
    shingle_sets, labels, link_counts = (
        [get_shingles(text) for _, text in documents],
        range(len(documents)),
        Counter(),
    )
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        if set_a and 5 * len(set_a & set_b) >= 4 * len(set_a | set_b):
            link_counts.update([a, b])
            merged_labels = {labels[a], labels[b]}
            labels = [
                min(merged_labels) if label in merged_labels else label
                for label in labels
            ]
    result = {
        row: (
            documents[labels[n]][0],
            labels.count(labels[n]),
            link_counts[n],
            labels[n] == n,
        )
        for n, row in enumerate(documents)
    }
    return [(*row, *result[row]) for row in rows]


def make_corpus_with_duplicates() -> list[tuple]:
    generator = Prose(12)
    originals = [generator.text(generator.random.randrange(60, 200)) for _ in range(25)]
    texts = [
        generator.edited(text, n_edits)
        for text in originals
        for n_edits in (0, 1, 2, 3, 5)
    ]
    frequent_text = generator.text(150)
    edit_chain = [generator.text(120)]
    passage = generator.text(60)
    texts += [generator.edited(frequent_text, n % 4) for n in range(70)]
    for _ in range(12):
        edit_chain.append(generator.edited(edit_chain[-1], 2))
    texts += edit_chain + [f"{passage} {generator.text(30)}" for _ in range(60)]
    texts += [
        originals[0].upper(),
        originals[1].replace(" ", "\n"),
        "Two words",
        "two  words",
    ]
    rows = list(zip(generator.random.sample(range(1_000), len(texts)), texts))
    return [*rows, *rows[:5], (None, originals[2]), *EDGE_CASE_ROWS]


def fill_template(blocks: list[str], *fields) -> str:
    return " ".join(
        f"{text} {field}" for text, field in zip_longest(blocks, fields, fillvalue="")
    )


@pytest.fixture
def without_comparisons(monkeypatch):
    def fail_on_comparison(sets):
        raise AssertionError(f"a tile of {len(sets)} sets was compared")

    monkeypatch.setattr(set_links, "_similarities", fail_on_comparison)


def test_clusters_and_links_match_brute_force(spark):
    rows = make_corpus_with_duplicates()
    assert_same_rows(group_similar(table(spark, rows)), reference_groups(rows))


def test_small_buckets_and_tiles_preserve_all_links(spark, monkeypatch):
    monkeypatch.setattr(set_links, "_CELLS_AT_ONCE", 500)
    rows = make_corpus_with_duplicates()
    actual_df = group_similar(table(spark, rows), ChosenPathSearch(bucket_sets=12))
    assert_same_rows(actual_df, reference_groups(rows))


def test_links_pairs_at_threshold_but_not_below(spark):
    rows = []
    for pair_id in range(300):
        words = [f"w{pair_id}-{n}" for n in range(104)]
        rows += [
            (2 * pair_id, " ".join(words)),
            (2 * pair_id + 1, " ".join(words[: 84 - pair_id % 2])),
        ]
    link_counts_df = group_similar(table(spark, rows)).select("doc_id", "n_links")
    assert_same_rows(
        link_counts_df, [(doc_id, 1 - doc_id // 2 % 2) for doc_id, _ in rows]
    )


def test_large_near_duplicate_cluster_skips_pairwise_comparison(
    spark, without_comparisons
):
    generator = Prose(19)
    text = generator.text(300)
    rows = [(n, f"{generator.edited(text, 1)} {n}") for n in range(3_000)]
    counts_df = group_similar(table(spark, rows)).groupBy("class_id", "n_links").count()
    assert_same_rows(counts_df, [(0, 2_999, 3_000)])


def test_templated_texts_near_threshold_skip_pairwise_comparison(
    spark, without_comparisons
):
    # The two template fields give each text 10 unique shingles, on top of 80 or 79 shared ones.
    generator = Prose(21)
    at_threshold, below_threshold = (
        [generator.text(n_words) for n_words in (30, 30, last_size)]
        for last_size in (32, 31)
    )
    rows = [
        (n, fill_template(below_threshold if n % 2 else at_threshold, n, n))
        for n in range(4_000)
    ]
    counts_df = (
        group_similar(table(spark, rows)).groupBy("class_size", "n_links").count()
    )
    assert_same_rows(counts_df, [(2_000, 1_999, 2_000), (1, 0, 2_000)])


def test_links_match_brute_force_for_templated_texts_with_varying_overlap(spark):
    generator = Prose(22)
    blocks = [generator.text(24) for _ in range(5)]

    def sample_field(n: int) -> str:
        return generator.random.choice(["usual"] * 4 + [f"own{n}", f"shared{n % 3}"])

    rows = [
        (n, fill_template(blocks, *(sample_field(n) for _ in range(4)), n))
        for n in range(250)
    ]
    actual_df = group_similar(table(spark, rows), ChosenPathSearch(bucket_sets=20))
    assert_same_rows(actual_df, reference_groups(rows))


def test_shared_passage_alone_produces_no_candidate_links(spark):
    generator = Prose(20)
    passage = generator.text(40)
    docs_df = table(spark, [(n, f"{passage} {generator.text(60)}") for n in range(400)])
    shingle_sets = _deduplicate_shingle_sets(
        _sketch_documents(select_keyed_texts(docs_df), 5)
    )
    assert ChosenPathSearch(bucket_sets=50).candidate_links(shingle_sets).isEmpty()


def test_deduplication_keeps_one_unchanged_row_per_cluster(spark):
    generator = Prose(13)
    long_text = generator.text(60_000)
    short_text = generator.text(50)
    rows = [
        (5, long_text),
        (2, generator.edited(long_text, 9)),
        *[(8, short_text)] * 40,
        (9, short_text),
        (3, ""),
        (4, ""),
    ]
    deduped_df = drop_near_duplicates(
        table(spark, rows).selectExpr("*", "'mine' AS is_first")
    )
    assert_same_rows(
        deduped_df.drop("text"), [(2, "mine"), (3, "mine"), (4, "mine"), (8, "mine")]
    )


@pytest.mark.parametrize("threshold", [0.4, 0.8, 1.0])
def test_computed_run_count_reaches_target_recall(threshold):
    search = ChosenPathSearch(threshold)
    depths = [9] * (1 + search._runs_needed([9]))
    assert (
        search.miss_chance(depths) <= 1 - search.recall < search.miss_chance(depths[1:])
    )
    assert search.miss_chance([1] * len(depths)) <= search.miss_chance(depths)
