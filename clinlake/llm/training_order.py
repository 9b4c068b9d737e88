"""Write a corpus as shards of token ids in training order.

Documents are concatenated and split into fixed-length sequences. A seeded permutation assigns each
sequence a slot without sorting, and each range of slots becomes one shard file. A trainer reads the
files sequentially and can resume at any slot. A new epoch only requires a new seed.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinlake.llm.arrays import expand_counts, lengths_to_offsets
from clinlake.llm.batches import (
    Arrays,
    Batches,
    map_batches,
    split_batches,
    iter_sorted_groups,
)
from clinlake.llm.documents import (
    checkpoint_stage,
    shuffle_cleanup,
    salted_partition_hash,
    broadcast_if_small,
    count_text_bytes,
)
from clinlake.llm.permutation import FeistelPermutation
from clinlake.llm.shard_files import LAYOUT_FILE, ShardLayout, shard_name, write_shard
from clinlake.llm.texts import Texts
from clinlake.llm.tokens import ENCODED_BYTES, SEQUENCE_TOKENS, Encoder, Vocabulary
from clinlake.operators.skew import get_shuffle_partitions
from clinlake.sources.files import Files


class Sequences(NamedTuple):
    """Packed token sequences and their metadata.

    `rows` has a contiguous `sequence_id`, `ids`, their `crc`, `n_tokens` (excluding padding) and
    `doc_ids`.
    """

    rows: DataFrame
    count: int
    tokens: int
    dtype: str
    checksum: int


def split_into_sequences(
    documents: DataFrame,
    vocabulary: Vocabulary,
    tokens: int = SEQUENCE_TOKENS,
    block_bytes: int = 32 << 20,
) -> Sequences:
    """Tokenize all texts, append `end_id` to each, and pack them into sequences of length `tokens`.

    Documents are hash-partitioned by id into blocks of about `block_bytes`, then concatenated in
    (id, text) order. The result is therefore independent of the input partitioning, unless an id is
    skewed enough to need salting. The last sequence of each block is padded with `end_id`.

    Token ids use two bytes if the vocabulary fits, otherwise four. A null or empty text produces
    only `end_id`. Every row is encoded, including duplicates and rows with a null id.
    """
    dtype = "<u2" if vocabulary.largest_id() < 1 << 16 else "<u4"

    def encode_blocks(batches: Batches) -> Iterator[Arrays]:
        encoder = Encoder(vocabulary)
        for (block,), block_batches in iter_sorted_groups(batches, "block"):
            n_emitted = 0
            for ids, n_tokens, doc_ids in _split_block(block_batches, encoder, tokens):
                data = ids.astype(dtype).view(np.uint8)
                indices = np.arange(len(ids) + 1)
                packed = Texts(data.ravel(), indices * data.shape[1]).to_arrow()
                yield np.full(len(ids), block), n_emitted + indices[
                    :-1
                ], packed, n_tokens, doc_ids
                n_emitted += len(ids)

    n_blocks = max(1, math.ceil(count_text_bytes(documents) / block_bytes))
    block = (
        F.pmod(salted_partition_hash(documents, ["doc_id"]), n_blocks)
        .cast("int")
        .alias("block")
    )
    bucketed_df = documents.select(block, F.col("doc_id").cast("long"), "text")
    sorted_df = _partition_by_known_range(
        bucketed_df, "block", range(n_blocks)
    ).sortWithinPartitions(*bucketed_df.columns)
    schema = "block int, place long, ids binary, n_tokens long, doc_ids array<long>"
    encoded_df = map_batches(sorted_df, encode_blocks, schema).withColumn(
        "crc", F.crc32("ids")
    )
    checkpoint = checkpoint_stage(
        encoded_df, "sequences", checksum=F.bit_xor(F.xxhash64("block", "place", "crc"))
    )

    # The unpartitioned window is safe because it holds only one row per block.
    first_id = F.sum("count").over(Window.orderBy("block")) - F.col("count")
    block_offsets_df = (
        checkpoint.rows.groupBy("block")
        .count()
        .select("block", first_id.alias("first_id"))
    )
    sequences_df = checkpoint.rows.join(
        broadcast_if_small(checkpoint_stage(block_offsets_df, "blocks")), "block"
    ).selectExpr("first_id + place AS sequence_id", "ids", "n_tokens", "doc_ids", "crc")
    return Sequences(
        sequences_df,
        checkpoint.count,
        tokens,
        dtype,
        checkpoint.measures["checksum"] or 0,
    )


def write_training_order(
    sequences: Sequences,
    directory: str,
    seed: int,
    shard_sequences: int = 8_192,
    n_waves: int = 2,
) -> DataFrame:
    """Write shards for `shard_files.read_sequences` and return an index of sequence locations.

    The result has `slot`, `shard`, `byte_offset`, `sequence_id`, `n_tokens`, `ids_crc32` and
    `doc_ids`. Shards are written in `n_waves` waves, each shuffling only its share of the token ids.
    Retrying after a failure is safe, as completed shards are skipped. Raises `FileExistsError` if
    the directory holds different sequences or a different order.
    """
    sequences_df, count, tokens, dtype, checksum = sequences
    spark = sequences_df.sparkSession
    files = Files(sequences_df.sparkSession)
    directory, permutation = files.qualify(directory), FeistelPermutation(count, seed)
    layout = ShardLayout(count, tokens, shard_sequences, dtype, seed, checksum)
    if not files.exists(layout_path := f"{directory}/{LAYOUT_FILE}"):
        files.write_new_text(layout_path, layout.to_json())
    elif files.read_text(layout_path) != layout.to_json():
        raise FileExistsError(f"{directory} holds another training order")

    @F.arrow_udf("long")
    def compute_slots(sequence_ids: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(sequence_ids.to_numpy()))

    def write_shards(batches: Batches) -> Iterator[Arrays]:
        for (shard,), shard_batches in iter_sorted_groups(batches, "shard"):
            write_shard(
                directory,
                shard,
                (Texts.of(batch["ids"]).data for batch in shard_batches),
            )
        return iter(())

    assigned_df = sequences_df.withColumn(
        "slot", F.explode(F.array(compute_slots("sequence_id")))
    )
    assigned_df = assigned_df.withColumn(
        "shard", F.expr(f"int(slot DIV {shard_sequences})")
    )
    existing_files = set(files.names_in(directory))
    shards_per_wave = max(1, math.ceil(layout.shards / n_waves))
    for first_shard in range(0, layout.shards, shards_per_wave):
        wave_shards = range(
            first_shard, min(first_shard + shards_per_wave, layout.shards)
        )
        if existing_files.issuperset(map(shard_name, wave_shards)):
            continue
        wave_df = assigned_df.filter(
            F.col("shard").between(first_shard, wave_shards[-1])
        ).select("shard", "slot", "ids")
        sorted_df = _partition_by_known_range(
            wave_df, "shard", wave_shards
        ).sortWithinPartitions("slot")
        with shuffle_cleanup(spark):
            map_batches(sorted_df, write_shards, "shard int").collect()
    return assigned_df.selectExpr(
        *(
            "slot",
            "shard",
            f"slot % {shard_sequences} * {layout.stride} AS byte_offset",
        ),
        *("sequence_id", "n_tokens", "crc AS ids_crc32", "doc_ids"),
    )


def _partition_by_known_range(rows: DataFrame, column: str, values: range) -> DataFrame:
    """Range-partition by a column with known, contiguous values, avoiding a sampling pass."""
    n_partitions = min(len(values), get_shuffle_partitions(rows.sparkSession))
    partition_id = F.expr(
        f"int(({column} - {values.start}L) * {n_partitions} DIV {len(values)})"
    )
    return rows.repartitionById(n_partitions, partition_id)


def _split_block(documents: Batches, encoder: Encoder, tokens: int):
    """Yield batches of sequences as (token id matrix, unpadded lengths, source document ids)."""
    # Carry over the incomplete sequence: its token ids, document ids and document end offsets.
    ids = np.zeros(0, np.uint32)
    doc_ids = pa.array([], pa.int64())
    ends = np.zeros(0, np.int64)
    for batch in split_batches(documents, ENCODED_BYTES):
        new_ids, offsets = encoder.encode(batch["text"])
        ends = np.concatenate([ends, len(ids) + offsets[1:]])
        ids = np.concatenate([ids, new_ids])
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"]])
        n_packed = len(ids) - len(ids) % tokens
        starts = np.arange(0, n_packed, tokens)
        first_doc, last_doc = np.searchsorted(
            ends, [starts, starts + tokens - 1], "right"
        )
        sequence_idx, doc_offsets = expand_counts(last_doc - first_doc + 1)
        source_doc_ids = doc_ids.take(first_doc[sequence_idx] + doc_offsets)
        yield (
            ids[:n_packed].reshape(-1, tokens),
            np.full(len(starts), tokens),
            pa.ListArray.from_arrays(
                lengths_to_offsets(last_doc - first_doc + 1), source_doc_ids
            ),
        )
        ids = ids[n_packed:]
        doc_ids = doc_ids.filter(ends > n_packed)
        ends = ends[ends > n_packed] - n_packed
    if len(ids):
        padded = np.pad(ids, (0, tokens - len(ids)), constant_values=encoder.end_id)
        yield padded[None], [len(ids)], [doc_ids.to_pylist()]
