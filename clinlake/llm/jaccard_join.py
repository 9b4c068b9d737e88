"""Jaccard similarity self-join on the word shingles of documents.

Documents with identical shingles are deduplicated into one set. The chosen-path search groups sets
with similar sketches into candidate groups. Only the texts of those sets are read again, and each
group is verified against its full shingles. Every link is therefore exact and counted once, without
ever materializing the list of pairs.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm import arrays
from clinlake.llm.batches import Arrays, with_computed_columns
from clinlake.llm.chosen_path import ChosenPathSearch, compute_digests, compute_sketches
from clinlake.llm.documents import (
    KEYS,
    MISSING_ID,
    join_on_document_keys,
    checkpoint_stage,
    select_keyed_texts,
    broadcast_if_small,
)
from clinlake.llm.set_links import link_sets
from clinlake.llm.texts import Texts, Words, windows
from clinlake.operators.graphs import connected_components
from clinlake.sources.scratch import MaterializedFrame

_FINGERPRINT_COLUMNS = ["sum_hash", "xor_hash"]


def group_similar(
    documents: DataFrame,
    search: ChosenPathSearch = ChosenPathSearch(),
    shingle_words: int = 5,
) -> DataFrame:
    """Cluster near-duplicate documents, adding `class_id`, `class_size`, `n_links` and `is_first`.

    Two documents are linked if the Jaccard similarity of their shingle sets meets the search
    threshold; `n_links` counts the other documents linked to a document, including exact
    duplicates. A cluster is a connected component of these links. Its `class_id` is its minimum
    `doc_id`, and that document is flagged `is_first`, with ties broken by text hash.

    Words are split on whitespace and compared case-insensitively. A text shorter than a shingle
    forms a single shingle. Null texts and texts without words have no links.
    """
    clustered = join_on_document_keys(
        documents, _cluster_similar_documents(documents, search, shingle_words)
    )
    singleton_defaults = {
        "class_id": F.col("doc_id"),
        "class_size": 1,
        "n_links": 0,
        "is_first": True,
    }
    is_singleton = F.col("n_links").isNull()
    return clustered.withColumns(
        {
            name: F.when(is_singleton, value).otherwise(F.col(name))
            for name, value in singleton_defaults.items()
        }
    )


def drop_near_duplicates(
    documents: DataFrame,
    search: ChosenPathSearch = ChosenPathSearch(),
    shingle_words: int = 5,
) -> DataFrame:
    """Keep one unmodified row per `group_similar` cluster: any row of its first document."""
    duplicates = _cluster_similar_documents(documents, search, shingle_words).filter(
        "NOT is_first"
    )
    return join_on_document_keys(
        documents, duplicates.select(*KEYS), "anti", one_row_each=True
    )


def _cluster_similar_documents(
    documents: DataFrame, search: ChosenPathSearch, shingle_words: int
) -> MaterializedFrame:
    """Return the keys and `group_similar` columns for documents with at least one link."""
    sketched = _sketch_documents(select_keyed_texts(documents), shingle_words)
    sets = _deduplicate_shingle_sets(sketched)
    candidate_groups = connected_components(search.candidate_links(sets))
    links = _compute_exact_links(
        documents, sets.rows, candidate_groups, search, shingle_words
    )

    weights = links.groupBy("node").agg(F.sum("linked_weight").alias("linked_weight"))
    components = connected_components(links).select("node", "component")
    linked = (
        sets.rows.select(*_FINGERPRINT_COLUMNS, *KEYS, "node", "weight")
        .join(weights, "node", "left")
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
        .withColumn("n_links", F.expr("weight - 1 + coalesce(linked_weight, 0)"))
    )
    linked = checkpoint_stage(linked.filter("n_links > 0"), "linked").rows
    clusters = linked.groupBy("component").agg(
        F.min(F.struct(*KEYS)).alias("first"), F.sum("weight").alias("class_size")
    )
    clustered_sets = linked.drop(*KEYS).join(
        broadcast_if_small(checkpoint_stage(clusters, "classes")), "component"
    )
    members = (
        sketched.select(*_FINGERPRINT_COLUMNS, *KEYS)
        .distinct()
        .join(clustered_sets, _FINGERPRINT_COLUMNS)
    )
    assignments = members.select(
        *KEYS,
        F.nullif(F.col("first.doc_key"), F.lit(MISSING_ID)).alias("class_id"),
        "class_size",
        "n_links",
        (F.struct(*KEYS) == F.col("first")).alias("is_first"),
    )
    return checkpoint_stage(assignments, "links")


def _sketch_documents(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return the keys, a unique `node`, fingerprint, sketch and digest for each row with words."""

    def sketch_texts(strings: pa.Array) -> Arrays:
        shingles, offsets = _build_shingle_sets(strings, shingle_words)
        sizes = np.diff(offsets)
        starts = offsets[:-1][sizes > 0]
        sketches = compute_sketches(shingles, starts)
        columns = (
            pa.array(np.add.reduceat(shingles, starts).view(np.int64)),
            pa.array(
                np.bitwise_xor.reduceat(arrays.mix64(shingles), starts).view(np.int64)
            ),
            _as_binary(sketches),
            _as_binary(compute_digests(sketches)),
        )
        sketch_indices = pa.array(np.cumsum(sizes > 0) - 1, mask=sizes == 0)
        return [column.take(sketch_indices) for column in columns]

    schema = "sum_hash long, xor_hash long, sketch binary, digest binary"
    sketched = with_computed_columns(texts, sketch_texts, ["text"], schema).dropna(
        subset="sketch"
    )
    with_node_ids = sketched.drop("text").withColumn(
        "node", F.monotonically_increasing_id()
    )
    return checkpoint_stage(with_node_ids, "sketches").rows


def _deduplicate_shingle_sets(sketched: DataFrame) -> MaterializedFrame:
    """Keep the first row for each shingle set, with its document count as `weight`."""
    documents = sketched.groupBy(*_FINGERPRINT_COLUMNS, *KEYS).agg(
        F.min("node").alias("node")
    )
    representatives = documents.groupBy(*_FINGERPRINT_COLUMNS).agg(
        F.min_by("node", F.struct(*KEYS)).alias("node"), F.count("*").alias("weight")
    )
    return checkpoint_stage(
        sketched.join(representatives.select("node", "weight"), "node"), "sets"
    )


def _compute_exact_links(
    documents: DataFrame,
    sets: DataFrame,
    candidate_groups: DataFrame,
    search: ChosenPathSearch,
    shingle_words: int,
) -> DataFrame:
    def encode_shingle_sets(strings: pa.Array) -> Arrays:
        shingles, offsets = _build_shingle_sets(strings, shingle_words)
        return [Texts(shingles.view(np.uint8), 8 * offsets).to_arrow()]

    members = sets.join(candidate_groups, "node").withColumnRenamed(
        "component", "group"
    )
    candidates = checkpoint_stage(
        members.select(*KEYS, "group", "size", "node", "weight"), "neighbours"
    )
    with_texts = join_on_document_keys(
        documents.select("doc_id", "text"), candidates, "inner", one_row_each=True
    )
    with_shingles = with_computed_columns(
        with_texts, encode_shingle_sets, ["text"], "content binary"
    )
    links = link_sets(
        with_shingles.drop("doc_id", "text"), search.threshold, search.bucket_sets
    )
    return checkpoint_stage(links, "links").rows


def _build_shingle_sets(strings: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct 64-bit shingle hashes, and per-text offsets."""
    words = Words.between_spaces(Texts.of(pc.utf8_lower(strings)))
    lengths = np.diff(words.offsets)
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    rows, starts = windows(arrays.lengths_to_offsets(lengths + padding), width)
    shingles = arrays.hash_ngrams(hashes, starts, width)
    text_indices = np.arange(len(words.offsets))
    for text_shingles in np.split(shingles, np.searchsorted(rows, text_indices)):
        text_shingles.sort()
    distinct = arrays.changes(rows, shingles)
    return shingles[distinct], np.searchsorted(rows[distinct], text_indices)


def _as_binary(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    return Texts(matrix.ravel().view(np.uint8), offsets).to_arrow()
