import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clinlake.llm.arrays import mix64
from clinlake.llm.bloom import SlicedBloom
from clinlake.llm.language import identify_language, train_language_model
from tests.compare import assert_same_rows
from tests.llm.corpus import SYLLABLES, Prose, table

# Eleven synthetic languages; consecutive Latin-script ones share half of their syllables.
LANGUAGES = {f"l{n}": Prose(n, SYLLABLES[6 * n : 6 * n + 12]) for n in range(10)}
LANGUAGES["el"] = Prose(10, ["κα", "λο", "μη", "σε", "τι"])


def make_labelled_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "lang string, text string")


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (lang, generator.text(150))
        for lang, generator in LANGUAGES.items()
        for _ in range(12)
    ]
    mislabelled_rows = [
        ("l0", LANGUAGES["l5"].text(150)),
        ("l0", LANGUAGES["l0"].text(2_000)),
    ]
    return make_labelled_df(
        spark, [*rows, *mislabelled_rows, (None, "no label"), ("xx", None)]
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_language_model(examples)


def test_identifies_language_of_unseen_texts(spark, model):
    rows = [
        (lang, generator.text(12).upper())
        for lang, generator in LANGUAGES.items()
        for _ in range(20)
    ]
    predictions_df = identify_language(make_labelled_df(spark, rows), model)
    assert predictions_df.filter(
        "lang = lang_pred AND score BETWEEN 0.5 AND 1"
    ).count() == len(rows)


def test_prediction_uses_full_text(spark, model):
    text = f"{LANGUAGES['l1'].text(20_000)} {LANGUAGES['l8'].text(40_000)}"
    assert identify_language(table(spark, [(1, text)]), model).first().lang_pred == "l8"


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [None, "", "12 + 3 = 15", "😀", "q", "漢字"]
    predictions = sorted(
        identify_language(table(spark, enumerate(texts)), model).collect()
    )
    assert [(row.lang_pred, row.score) for row in predictions[:4]] == [("und", 0.0)] * 4
    assert all(row.lang_pred in LANGUAGES for row in predictions[4:])


def test_empty_model_predicts_undetermined(spark):
    empty_model = train_language_model(make_labelled_df(spark, []))
    assert_same_rows(
        identify_language(table(spark, [(1, "a")]), empty_model), [(1, "a", "und", 0.0)]
    )


def test_corrects_for_false_positives_in_undersized_bloom_filters(examples):
    undersized_model = train_language_model(examples, slots_per_ngram=1, probes=1)
    unknown_lang_text = Prose(
        99, [a + b for a in "cjqxy0123456789" for b in "cjqxy"]
    ).text(20_000)
    assert undersized_model.false_positive_rates.max() > 0.3
    assert undersized_model.shares(pa.array([unknown_lang_text])).max() < 0.06


def test_bloom_filter_has_no_false_negatives_and_expected_false_positive_rate(spark):
    members_df = spark.range(11_000).select(
        F.xxhash64("id").alias("key"), (F.col("id") % 11).alias("member_of")
    )
    bloom = SlicedBloom.build(members_df, sets=11, slots=4_000, probes=2)
    members = members_df.toArrow()

    def get_membership_bits(keys: np.ndarray) -> np.ndarray:
        return np.unpackbits(bloom.masks(keys), axis=0, bitorder="little")

    membership_bits = get_membership_bits(members["key"].to_numpy().view(np.uint64))
    assert membership_bits[members["member_of"].to_numpy(), np.arange(11_000)].all()
    observed_fp_rates = get_membership_bits(
        mix64(np.arange(50_000, dtype=np.uint64))
    ).mean(axis=1)
    assert observed_fp_rates == pytest.approx(bloom.false_positive_rates(), abs=0.01)
