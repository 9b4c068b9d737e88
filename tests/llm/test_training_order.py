import zlib
from collections import Counter

import numpy as np
import pytest

from clinlake.llm import training_order
from clinlake.llm.permutation import FeistelPermutation
from clinlake.llm.shard_files import LAYOUT_FILE, read_sequences, shard_name
from clinlake.llm.training_order import split_into_sequences, write_training_order
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, Prose, table

TEXT_GENERATOR = Prose(17)
ROWS = (
    [(n, TEXT_GENERATOR.text(n % 50)) for n in range(150)]
    + [(200, TEXT_GENERATOR.text(2_000))]
    + EDGE_CASE_ROWS
)


@pytest.fixture(scope="module")
def sequences(spark, vocabulary):
    return split_into_sequences(
        table(spark, ROWS), vocabulary, tokens=32, block_bytes=10_000
    )


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1_000, 4_097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, seed=1)
    indices = np.arange(size)
    assert sorted(permutation.forward(indices)) == list(indices)
    assert list(permutation.backward(permutation.forward(indices))) == list(indices)


def test_permutations_are_uncorrelated_with_input_and_across_seeds():
    indices = np.arange(20_000)
    first, second = (
        FeistelPermutation(20_000, seed).forward(indices) for seed in (1, 2)
    )
    correlations = np.corrcoef([indices, first, second, np.roll(first, 1)]) - np.eye(4)
    assert np.abs(correlations).max() < 0.03


def test_all_documents_round_trip_through_shards(sequences, plain_ids, tmp_path):
    output_dir = tmp_path / "with space"
    index = write_training_order(
        sequences, str(output_dir), seed=3, shard_sequences=50
    ).collect()
    loaded = list(read_sequences(str(output_dir)))
    assert sorted(row.slot for row in index) == list(range(len(loaded)))

    documents, pending_tokens = Counter(), []
    for row in sorted(index, key=lambda row: row.sequence_id):
        stored = (output_dir / shard_name(row.shard)).read_bytes()[row.byte_offset :][
            :64
        ]
        assert (
            stored == loaded[row.slot].tobytes() and zlib.crc32(stored) == row.ids_crc32
        )
        doc_ids = iter(row.doc_ids)
        for token in loaded[row.slot][: row.n_tokens].tolist():
            pending_tokens.append(token)
            if token == 0:
                documents[next(doc_ids), *pending_tokens] += 1
                pending_tokens = []
        assert len(list(doc_ids)) == bool(pending_tokens)
    assert documents == Counter((doc_id, *plain_ids(text)) for doc_id, text in ROWS)
    for slot in (49, 50, 123, len(loaded)):
        assert np.array_equal(
            list(read_sequences(str(output_dir), slot)), loaded[slot:]
        )


def test_sequences_are_independent_of_partitioning_and_batch_size(
    spark, monkeypatch, sequences, vocabulary
):
    monkeypatch.setattr(training_order, "ENCODED_BYTES", 40)
    actual = split_into_sequences(
        table(spark, ROWS[::-1], 5), vocabulary, tokens=32, block_bytes=10_000
    )
    assert_same_rows(actual.rows, sequences.rows)


def test_resumes_interrupted_write_and_rejects_different_seed(sequences, tmp_path):
    complete_dir = tmp_path / "whole"
    partial_dir = tmp_path / "partial"
    write_training_order(sequences, str(complete_dir), seed=3, shard_sequences=100)
    partial_dir.mkdir()
    for name in (LAYOUT_FILE, shard_name(1)):
        (partial_dir / name).write_bytes((complete_dir / name).read_bytes())
    original_inode = (partial_dir / shard_name(1)).stat().st_ino

    write_training_order(sequences, str(partial_dir), seed=3, shard_sequences=100)
    assert np.array_equal(
        list(read_sequences(str(partial_dir))), list(read_sequences(str(complete_dir)))
    )
    assert (partial_dir / shard_name(1)).stat().st_ino == original_inode
    with pytest.raises(FileExistsError):
        write_training_order(sequences, str(partial_dir), seed=4, shard_sequences=100)


def test_token_ids_above_uint16_are_written_as_four_bytes(spark, vocabulary, tmp_path):
    wide_sequences = split_into_sequences(
        table(spark, [(1, "")]), vocabulary._replace(end_id=70_000), tokens=2
    )
    write_training_order(wide_sequences, str(tmp_path), seed=0)
    assert [ids.tolist() for ids in read_sequences(str(tmp_path))] == [[70_000, 70_000]]
