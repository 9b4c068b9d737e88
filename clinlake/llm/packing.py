"""Packing documents into training sequences by vector best-fit (Panigrahy et al., 2011).

A sequence has three capacities: tokens, documents, and attention cost, which is the sum of its
pieces' squared lengths. Pieces are hash-partitioned into groups of bounded size. Each group thus
follows the corpus's length distribution, and packs about as tightly as the whole corpus would.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clinlake.llm.arrays import expand_counts
from clinlake.llm.batches import Arrays, Batches, map_batches, split_batches
from clinlake.llm.documents import (
    checkpoint_stage,
    salted_partition_hash,
    temp_column_name,
)
from clinlake.llm.texts import Texts
from clinlake.llm.tokens import ENCODED_BYTES, SEQUENCE_TOKENS, Encoder, Vocabulary


@dataclass(frozen=True)
class PackingRules:
    """Sequence capacities and the heuristic for choosing among sequences that can fit a piece.

    `attention` defaults to the cost of one full-length piece. `residual_norm` minimizes the
    weighted norm of the capacity left after placement; `dot_product` minimizes the weighted dot
    product of the remaining capacity and the piece's demand. Both normalize by total capacity.
    """

    tokens: int = SEQUENCE_TOKENS
    documents: int = 128
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    score: Literal["residual_norm", "dot_product"] = "residual_norm"

    def __post_init__(self):
        if self.score not in ("residual_norm", "dot_product"):
            raise ValueError(f"unknown score: {self.score}")

    @property
    def capacities(self) -> np.ndarray:
        return np.array([self.tokens, self.documents, self.attention or self.tokens**2])

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.capacities[2]))


def split_into_pieces(
    documents: DataFrame, vocabulary: Vocabulary, longest: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each text, append the end token, and split only those over `longest` tokens.

    Returns `doc_id`, a zero-based `piece` index, the piece's `start` and `length` in the document's
    tokens, and its `ids` as little-endian uint32 values. All pieces but the first are full length.
    A null or empty text yields only the end token. Every row is encoded, including duplicates and
    rows with a null id.
    """

    def encode_pieces(batches: Batches) -> Iterator[Arrays]:
        encoder = None
        for batch in split_batches(batches, ENCODED_BYTES):
            encoder = encoder or Encoder(vocabulary)
            ids, offsets = encoder.encode(batch["text"])
            lengths = np.diff(offsets)
            piece_counts = -(-lengths // longest)
            rows, piece_indices = expand_counts(piece_counts)
            ends = lengths[rows] - (piece_counts[rows] - 1 - piece_indices) * longest
            starts = np.maximum(ends - longest, 0)
            byte_offsets = 4 * np.append(offsets[rows] + starts, len(ids))
            packed = Texts(
                ids.astype("<u4", copy=False).view(np.uint8), byte_offsets
            ).to_arrow()
            yield batch["doc_id"].take(
                rows
            ), piece_indices, starts, ends - starts, packed

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(documents.select("doc_id", "text"), encode_pieces, schema)


def pack_pieces(
    pieces: DataFrame, rules: PackingRules = PackingRules(), group_pieces: int = 16_384
) -> DataFrame:
    """Add each piece's `sequence_id` and `offset`, filling each sequence contiguously from 0.

    Requires `doc_id`, `piece` and `length`; other columns pass through. Pieces are placed by
    descending length, with ties broken by id. Raises `ValueError` if a piece would not fit in an
    empty sequence.
    """
    checkpoint = checkpoint_stage(
        pieces.drop("sequence_id", "offset"), "pieces", longest=F.max("length")
    )
    if (checkpoint.measures["longest"] or 0) > rules.longest_piece:
        raise ValueError(f"pieces must be cut to at most {rules.longest_piece} tokens")
    group_col = temp_column_name()
    n_groups = max(1, math.ceil(checkpoint.count / group_pieces))

    def pack_group(table: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        table = table.sort_by(sort_keys)
        local_ids, offsets = best_fit(table["length"].to_numpy(), rules)
        sequence_ids = pa.array(local_ids * n_groups + table[group_col].to_numpy())
        packed = table.drop_columns(group_col).append_column(
            "sequence_id", sequence_ids
        )
        return packed.append_column("offset", pa.array(offsets))

    bucketed = checkpoint.rows.withColumn(
        group_col,
        F.pmod(salted_partition_hash(checkpoint.rows, ["doc_id", "piece"]), n_groups),
    )
    schema = (
        StructType(list(checkpoint.rows.schema))
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return bucketed.groupBy(group_col).applyInArrow(pack_group, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`, with its `ids` and its pieces' `doc_ids` and `lengths`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def best_fit(lengths: np.ndarray, rules: PackingRules) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order and return their zero-based sequence ids and offsets."""
    capacities = rules.capacities.astype(float)
    weights = np.array(rules.weights) / capacities**2
    min_length = lengths.min(initial=rules.tokens)
    min_demand = np.array([min_length, 1, min_length**2])
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    # The first `n_open` columns track the sequences that may still fit a piece.
    remaining = np.zeros((3, len(lengths)))
    open_ids = np.zeros(len(lengths), np.int64)
    n_open = n_sequences = 0
    for index, length in enumerate(lengths.tolist()):
        demand = np.array([length, 1, length**2], float)
        candidates = np.flatnonzero(
            (remaining[:, :n_open] >= demand[:, None]).all(axis=0)
        )
        if not len(candidates):
            best, remaining[:, n_open], open_ids[n_open] = (
                n_open,
                capacities,
                n_sequences,
            )
            n_open, n_sequences = n_open + 1, n_sequences + 1
        elif rules.score == "dot_product":
            best = candidates[((weights * demand) @ remaining[:, candidates]).argmin()]
        else:
            best = candidates[
                (weights @ (remaining[:, candidates] - demand[:, None]) ** 2).argmin()
            ]
        sequence_ids[index], offsets[index] = (
            open_ids[best],
            rules.tokens - remaining[0, best],
        )
        remaining[:, best] -= demand
        if (remaining[:, best] < min_demand).any():
            n_open -= 1
            remaining[:, best], open_ids[best] = remaining[:, n_open], open_ids[n_open]
    return sequence_ids, offsets
