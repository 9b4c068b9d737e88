import base64
import random
from collections import Counter

import numpy as np
import pytest
import zstandard

from clinlake.llm.compression_bands import (
    QualityRules,
    drop_low_quality,
    fit_to_corpus,
    judge_quality,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, Prose, table, split_words

CYRILLIC = [letter + vowel for letter in "бвгдклмнпрстхцчш" for vowel in "аеиоу"]
WITHOUT_BANDS = QualityRules(limits=((1, 0.0, 9.0),))


def reference_metrics(text: str | None) -> tuple:
    words, text = split_words(text), text or ""
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_indices = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    lines = [line for line in text.split("\n") if split_words(line)]
    return (
        len(words),
        sum(len(word.decode()) for word in words),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_indices),
        len(words) < 50 or 2 * len(repeated_indices) > len(words),
        (
            len(zstandard.compress(text.encode(), 3)) / len(text.encode())
            if text
            else None
        ),
    )


def make_random_text(n_words: int) -> str:
    rng = random.Random(n_words)
    return " ".join(
        base64.b85encode(rng.randbytes(12)).decode() for _ in range(n_words)
    )


def get_rejection_reasons(
    spark, texts: list[str], rules: QualityRules = QualityRules()
) -> list[str | None]:
    results = (
        judge_quality(table(spark, enumerate(texts)), rules).orderBy("doc_id").collect()
    )
    assert all(row.kept == (row.reason is None) for row in results)
    return [row.reason for row in results]


def make_same_size_texts(
    generator: Prose, count: int, separator: str = " "
) -> list[str]:
    """Generate texts truncated to 3,000 bytes each."""
    texts = (separator.join(generator.words(900)) for _ in range(count))
    return [text.encode()[:3_000].decode(errors="ignore") for text in texts]


def fit_rules(spark, texts: list[str], n_partitions: int = 3) -> QualityRules:
    return fit_to_corpus(table(spark, enumerate(texts), n_partitions), WITHOUT_BANDS)


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "é#", "<|>", " ", " ", "\n", "\r\n", "\t", " "]
    rows = [
        (n, "".join(rng.choices(fragments, k=n * 3))) for n in range(150)
    ] + EDGE_CASE_ROWS
    metrics_df = judge_quality(table(spark, rows)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "compression_ratio"),
    )
    assert_same_rows(
        metrics_df, [(doc_id, *reference_metrics(text)) for doc_id, text in rows]
    )


def test_keeps_prose_across_lengths_and_scripts(spark):
    cyrillic_generator = Prose(2, CYRILLIC)
    texts = [
        generator.text(n)
        for generator in (Prose(1), cyrillic_generator)
        for n in (50, 300, 2_000)
    ]
    assert get_rejection_reasons(spark, texts) == [None] * 6


def test_base_rules_at_boundary_values(spark):
    generator = Prose(3)
    words = [f"{word}{i}" for i, word in enumerate(generator.words(76))]
    half_repeated = words[:75] + words[:25]
    over_half_repeated = words[:74] + words[:26]
    texts = [
        " ".join(part)
        for part in (words[:49], words[:50], half_repeated, over_half_repeated)
    ]
    assert get_rejection_reasons(spark, texts, WITHOUT_BANDS) == [
        "too_short",
        None,
        None,
        "repeated_words",
    ]


def test_compression_bands_reject_texts_that_pass_base_rules(spark):
    template = " ".join(f"entry-number-{n}-of-the-list" for n in range(300))
    assert get_rejection_reasons(spark, [template, make_random_text(300)]) == [
        "repetitive",
        "incompressible",
    ]


def test_detects_outlier_chunks_when_overall_ratio_is_normal(spark):
    template = " ".join(f"entry-number-{n}-of-the-list" for n in range(200))
    assert get_rejection_reasons(spark, [f"{template} {make_random_text(400)}"]) == [
        "odd_chunks"
    ]


def test_compression_ratio_limits_depend_on_text_length(spark):
    rules = QualityRules(
        limits=((1_000, 0.1, 0.95), (4_000, 0.1, 0.7)), max_odd_chunk_share=1
    )
    assert get_rejection_reasons(
        spark, [make_random_text(60), make_random_text(300)], rules
    ) == [None, "incompressible"]


def test_filtering_preserves_input_columns(spark):
    text = Prose(4).text(80)
    docs_df = table(spark, [(1, text), *EDGE_CASE_ROWS]).selectExpr(
        "*", "'mine' AS kept", "2 AS row"
    )
    assert_same_rows(drop_low_quality(docs_df), [(1, text, "mine", 2)])


def test_lower_bound_uses_peer_group_quartiles_regardless_of_partitioning(spark):
    texts = make_same_size_texts(Prose(5), 40) + make_same_size_texts(
        Prose(6), 24, ", "
    )
    log_ratios = np.log(
        [len(zstandard.compress(text.encode(), 3)) / 3_000 for text in texts]
    ).round(3)
    q1, median, q3 = np.quantile(log_ratios, [0.25, 0.5, 0.75])
    expected = np.exp(median - (1 + 3 / 8) * 3 * (q3 - q1) / 1.349)
    for n_partitions in (1, 7):
        ((_, lower_bound),) = fit_rules(spark, texts, n_partitions).floors
        assert lower_bound == pytest.approx(expected)


def test_lower_bounds_reject_padded_text_but_keep_rare_script(spark):
    texts = (
        make_same_size_texts(Prose(7), 100)
        + make_same_size_texts(Prose(8, CYRILLIC), 2)
        + make_same_size_texts(Prose(7), 1, "### ")
    )
    assert get_rejection_reasons(spark, texts, WITHOUT_BANDS) == [None] * 103
    assert get_rejection_reasons(spark, texts, fit_rules(spark, texts)) == [
        None
    ] * 102 + ["below_peers"]


def test_lower_bounds_keep_text_with_one_repeated_passage(spark):
    texts = make_same_size_texts(Prose(7), 100)
    text_with_repeat = f"{texts[0][:2_350]}\n{texts[0][:649]}"
    assert get_rejection_reasons(
        spark, [text_with_repeat], fit_rules(spark, texts)
    ) == [None]


def test_exact_and_near_duplicates_do_not_bias_lower_bounds(spark):
    generator = Prose(9)
    high_entropy_text = make_random_text(190)
    duplicates = [high_entropy_text] * 200 + [
        generator.edited(high_entropy_text, 1) for _ in range(200)
    ]
    texts = make_same_size_texts(generator, 60)
    assert (
        get_rejection_reasons(spark, texts, fit_rules(spark, texts + duplicates))
        == [None] * 60
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:4]])
def test_fit_returns_default_rules_without_usable_text(spark, rows):
    assert (
        fit_to_corpus(table(spark, rows).selectExpr("*", "1 AS peers"))
        == QualityRules()
    )
