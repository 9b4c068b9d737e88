import math
import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from clinlake.llm import tokens
from clinlake.llm.packing import (
    PackingRules,
    assemble_sequences,
    best_fit,
    split_into_pieces,
    pack_pieces,
)
from clinlake.llm.tokens import Encoder, Vocabulary
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, Prose, table


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(monkeypatch, file):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 6_000)
    vocabulary = Vocabulary.load(
        os.path.join(os.environ["TOKENIZER_DIR"], file), end_id=7
    )
    encoder = Encoder(vocabulary)
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    fragments = [*"    \n\t'.,1é漢 　\x85\x00\x1c", "the", "'ll", "😀", "<|endoftext|>"]
    rng = random.Random(14)
    for _ in range(8):
        texts = ["".join(rng.choices(fragments, k=n % 25)) for n in range(150)]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_splits_only_oversized_documents_with_remainder_in_first_piece(
    spark, vocabulary
):
    rows = [(length, " a" * (length - 1)) for length in (1, 8, 9, 16, 19)]
    pieces_df = split_into_pieces(table(spark, rows), vocabulary, longest=8).drop("ids")
    expected = [(1, 0, 0, 1), (8, 0, 0, 8), (9, 0, 0, 1), (9, 1, 1, 8)]
    expected += [
        (16, 0, 0, 8),
        (16, 1, 8, 8),
        (19, 0, 0, 3),
        (19, 1, 3, 8),
        (19, 2, 11, 8),
    ]
    assert_same_rows(pieces_df, expected)


def test_tokens_round_trip_through_packed_sequences(
    spark, any_size, vocabulary, plain_ids
):
    generator = Prose(15)
    rules = PackingRules(tokens=64, documents=5)
    rows = [(n, generator.text(n % 40)) for n in range(200)] + [
        (7, generator.text(3_000))
    ]
    rows += EDGE_CASE_ROWS + [(8, "again")] * 150
    pieces_df = split_into_pieces(table(spark, rows), vocabulary, rules.longest_piece)
    packed_df = pack_pieces(pieces_df, rules, group_pieces=100)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sum(row.lengths) <= 64 and len(row.doc_ids) <= 5 for row in sequences.values()
    )

    actual = []
    for piece in packed_df.collect():
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[piece.offset :][
            : piece.length
        ]
        actual += [
            (piece.doc_id, *token) for token in enumerate(ids.tolist(), piece.start)
        ]
    expected = [
        (doc_id, *token)
        for doc_id, text in rows
        for token in enumerate(plain_ids(text))
    ]
    assert_same_rows(actual, expected)


def test_rejects_piece_exceeding_attention_capacity(spark):
    pieces_df = spark.createDataFrame(
        [(1, 0, 11)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="at most 10 tokens"):
        pack_pieces(pieces_df, PackingRules(tokens=64, attention=100))


@pytest.mark.parametrize("score", ["residual_norm", "dot_product"])
@pytest.mark.parametrize(
    "limits, waste",
    [({}, 1.005), ({"documents": 3}, 1.45), ({"attention": 1_500_000}, 1.25)],
)
def test_best_fit_respects_capacities_with_bounded_waste(score, limits, waste):
    rules = PackingRules(score=score, **limits)
    samples = (
        np.random.default_rng(16).lognormal(6, 0.9, 3_000).astype(int)
        % rules.longest_piece
        + 1
    )
    lengths = np.sort(samples)[::-1]
    lengths_by_sequence = defaultdict(list)
    for length, sequence_id, offset in zip(lengths, *best_fit(lengths, rules)):
        assert offset == sum(lengths_by_sequence[sequence_id])
        lengths_by_sequence[sequence_id].append(length)

    def compute_utilization(sizes) -> float:
        return max([sum(sizes), len(sizes), np.square(sizes).sum()] / rules.capacities)

    assert max(map(compute_utilization, lengths_by_sequence.values())) <= 1
    assert len(lengths_by_sequence) <= waste * math.ceil(compute_utilization(lengths))


def test_weights_determine_choice_between_feasible_sequences():
    def get_last_assignment(weights) -> int:
        rules = PackingRules(tokens=20, documents=3, weights=weights)
        return best_fit(np.array([17, 7, 7, 2]), rules)[0][-1]

    assert (get_last_assignment((1, 0, 0)), get_last_assignment((0, 1, 0))) == (0, 1)
