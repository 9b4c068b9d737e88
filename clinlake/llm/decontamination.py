"""Detect benchmark items in training documents, including edited or reworded copies.

Each item's rare n-grams serve as seeds. A Bloom filter of all seeds selects the surrounding corpus
passages, a join on the seeds pairs passages with items, and local alignment scores each pair. The
corpus is scanned twice and never shuffled, and the benchmark can be any size.

N-gram rarity is estimated from corpus word frequencies. Counting the n-grams directly would hide
exactly the items that have leaked most often.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.llm import arrays
from clinlake.llm.alignment import GAP, MATCH, align
from clinlake.llm.batches import (
    Arrays,
    Batches,
    map_batches,
    split_batches,
    with_computed_columns,
)
from clinlake.llm.bloom import SlicedBloom
from clinlake.llm.documents import (
    KEYS,
    join_on_document_keys,
    checkpoint_stage,
    select_keyed_texts,
    broadcast_if_small,
)
from clinlake.llm.texts import Words, windows
from clinlake.sources.scratch import MaterializedFrame

# Maximum alignment length as a multiple of item length. Beyond it, gap penalties outweigh matches.
_MAX_ALIGNMENT_LENGTH_FACTOR = 1 + MATCH // -GAP

_SLOTS_PER_KEY, _PROBES = 64, 4


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for selecting seed n-grams and classifying alignments as leaks.

    An n-gram is a seed if its probability of occurring by chance is at most `max_chance`, however
    many items contain it. An item's rarest `min_seed_share` of n-grams are always seeds, as is the
    rarest in every span long enough to be a leak, so unedited copies are never missed.

    Alignment scores are expressed in matching words. An alignment is a leak if it reaches both
    `min_similarity` of the item length and `min_words` (or the full length of a shorter item), or
    if it reaches `sure_words` regardless of item length.
    """

    seed_words: int = 3
    max_chance: float = 1e-8
    min_seed_share: float = 0.25
    min_similarity: float = 0.5
    min_words: int = 8
    sure_words: int = 13


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Find the best alignment for each document and leaked benchmark item (`item_id`, `text`).

    Returns the document keys, `item_id`, `score`, `similarity` (the fraction of a perfect score),
    and `start_word` and exclusive `end_word` in the document. Case and punctuation are ignored.
    Items that are null or shorter than a seed never match. Items with identical text are all
    reported; duplicate rows of the same item are reported once.
    """
    texts = select_keyed_texts(documents)
    benchmark_texts = benchmark.select("item_id", "text")
    items = _hash_benchmark_items(benchmark_texts, rules.seed_words)
    seeds = _select_seeds(items.rows, _count_corpus_words(texts, items), rules)
    passages = _extract_passages(
        texts, seeds, rules.seed_words, items.measures["longest"] or 0
    ).rows
    leaks = checkpoint_stage(
        _find_leaking_pairs(passages, seeds, items, rules), "alignments"
    )
    item_ids = checkpoint_stage(
        benchmark_texts.selectExpr("xxhash64(text) AS item", "item_id").distinct(),
        "names",
    )

    matches = passages.join(broadcast_if_small(leaks), "passage").join(
        broadcast_if_small(item_ids), "item"
    )
    best_alignment = F.expr(
        """min(struct(-score, first_word + start AS start_word, first_word + end AS end_word,
                      score, similarity)) AS best"""
    )
    fields = ("best.score", "best.similarity", "best.start_word", "best.end_word")
    return (
        matches.groupBy(*KEYS, "item_id")
        .agg(best_alignment)
        .select(*KEYS, "item_id", *fields)
    )


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Add `contaminated`, `n_items`, and the `find_leaks` columns for the most similar item.

    The latter are null for clean documents, including those without text. Ties are broken by the
    lowest `item_id`.
    """
    fields = ("item_id", "score", "similarity", "start_word", "end_word")
    best_match = F.min(F.struct(-F.col("similarity"), *fields)).alias("closest")
    leaks_by_document = find_leaks(documents, benchmark, rules).groupBy(*KEYS)
    summary = leaks_by_document.agg(F.count("*").alias("n_items"), best_match).select(
        *KEYS, "n_items", *(f"closest.{field}" for field in fields)
    )
    flagged = join_on_document_keys(
        documents, checkpoint_stage(summary, "leaks")
    ).fillna(0, "n_items")
    return flagged.withColumn("contaminated", F.col("n_items") > 0)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return the rows that contain no leaked benchmark item, unchanged."""
    contaminated_keys = find_leaks(documents, benchmark, rules).select(*KEYS).distinct()
    return join_on_document_keys(
        documents, checkpoint_stage(contaminated_keys, "leaks"), "anti"
    )


def _hash_benchmark_items(benchmark: DataFrame, seed_words: int) -> MaterializedFrame:
    """Return each distinct `item` with the hashes of its `words` and `ngrams`."""

    def hash_items(texts: pa.Array) -> Arrays:
        offsets, word_hashes, rows, _, ngram_hashes = _hash_words_and_ngrams(
            texts, seed_words
        )
        ngram_offsets = np.searchsorted(rows, np.arange(len(offsets)))
        return (
            pa.ListArray.from_arrays(offsets, word_hashes.view(np.int64)),
            pa.ListArray.from_arrays(ngram_offsets, ngram_hashes.view(np.int64)),
        )

    distinct_items = (
        benchmark.select("text").distinct().withColumn("item", F.xxhash64("text"))
    )
    hashed = with_computed_columns(
        distinct_items, hash_items, ["text"], "words array<long>, ngrams array<long>"
    )
    item_length = F.size("words")
    return checkpoint_stage(
        hashed.drop("text"),
        "items",
        longest=F.max(item_length),
        words=F.sum(item_length),
    )


def _count_corpus_words(
    texts: DataFrame, items: MaterializedFrame
) -> MaterializedFrame:
    """Count each benchmark `word` in the corpus, recording the corpus word count as `total`."""
    word_filter = _build_bloom_filter(
        items.rows.selectExpr("explode(words) AS key"), items.measures["words"]
    )

    def count_words(batches: Batches) -> Iterator[Arrays]:
        for batch in split_batches(batches):
            hashes = Words.without_case_and_punctuation(batch["text"]).hashes()
            unique_hashes, counts = np.unique(hashes, return_counts=True)
            hit_indices = word_filter.find(unique_hashes)
            yield unique_hashes[hit_indices].view(np.int64), counts[hit_indices]
            yield [None], [len(hashes) - counts[hit_indices].sum()]

    partial_counts = map_batches(texts.select("text"), count_words, "word long, n long")
    word_counts = partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
    return checkpoint_stage(word_counts, "word_counts", total=F.sum("n"))


def _select_seeds(
    items: DataFrame, word_counts: MaterializedFrame, rules: LeakRules
) -> MaterializedFrame:
    """Select each item's seed n-grams and return distinct (`seed`, `item`) pairs."""
    total_words = word_counts.measures["total"] or 0
    min_leak_words = F.ceil(_leak_threshold(F.size("words"), rules)).cast("int")
    items = items.withColumn(
        "width", F.greatest(min_leak_words - rules.seed_words + 1, F.lit(1))
    )
    words = items.selectExpr(
        "item", "width", "posexplode(arrays_zip(words, ngrams))"
    ).selectExpr("item", "width", "pos", "col.words AS word", "col.ngrams AS seed")
    item_window = Window.partitionBy("item")
    ngram_window = item_window.orderBy("pos").rowsBetween(0, rules.seed_words - 1)
    word_log_prob = F.log((F.coalesce("n", F.lit(0)) + 1) / (total_words + 1))
    ngrams = words.join(broadcast_if_small(word_counts), "word", "left")
    ngrams = ngrams.withColumn("chance", F.exp(F.sum(word_log_prob).over(ngram_window)))
    ngrams = ngrams.dropna(subset="seed")

    is_rare = F.col("chance") <= rules.max_chance
    is_rarest = (
        F.percent_rank().over(item_window.orderBy("chance")) <= rules.min_seed_share
    )
    lookahead_window = item_window.orderBy("pos").rowsBetween(
        0, max(rules.sure_words - rules.seed_words, 0)
    )
    ngram_run = F.slice(
        F.collect_list(F.struct("chance", "seed")).over(lookahead_window),
        1,
        F.col("width"),
    )
    ngrams = ngrams.withColumns({"is_seed": is_rare | is_rarest, "run": ngram_run})
    seeds_expr = "array(IF(is_seed, seed, NULL), IF(size(run) = width, array_min(run).seed, NULL))"
    seeds = ngrams.selectExpr(f"explode(array_compact({seeds_expr})) AS seed", "item")
    return checkpoint_stage(seeds.distinct(), "seeds")


def _extract_passages(
    texts: DataFrame, seeds: MaterializedFrame, seed_words: int, max_item_words: int
) -> MaterializedFrame:
    """Extract the `words` around each document's seed hits, out to the maximum alignment length.

    `hits` holds the seeds and their positions in the passage; `passage` is a hash of its words.
    """
    seed_filter = _build_bloom_filter(seeds.rows.selectExpr("seed AS key"), seeds.count)
    max_span = _MAX_ALIGNMENT_LENGTH_FACTOR * max_item_words

    def extract_batch_passages(batches: Batches) -> Iterator[Arrays]:
        for batch in split_batches(batches):
            offsets, word_hashes, *ngram_columns = _hash_words_and_ngrams(
                batch["text"], seed_words
            )
            hit_indices = seed_filter.find(ngram_columns[-1])
            rows, positions, ngram_hashes = (
                column[hit_indices] for column in ngram_columns
            )
            starts = np.maximum(positions - max_span, offsets[rows])
            ends = np.minimum(positions + max_span, offsets[rows + 1])
            first_hits, ends = arrays.merge_spans(starts, ends, rows)
            rows, starts, hit_offsets = (
                rows[first_hits],
                starts[first_hits],
                np.append(first_hits, len(hit_indices)),
            )
            positions -= np.repeat(starts, np.diff(hit_offsets))
            hits = pa.StructArray.from_arrays(
                [ngram_hashes.view(np.int64), positions], ["seed", "place"]
            )
            yield (
                *(batch[key].take(rows) for key in KEYS),
                starts - offsets[rows],
                arrays.extract_ranges(word_hashes.view(np.uint8), 8 * starts, 8 * ends),
                pa.ListArray.from_arrays(hit_offsets, hits),
            )

    schema = """doc_key long, text_key long, first_word long, words binary,
                 hits array<struct<seed: long, place: long>>"""
    passages = map_batches(texts, extract_batch_passages, schema)
    return checkpoint_stage(
        passages.withColumn("passage", F.xxhash64("words")), "passages"
    )


def _find_leaking_pairs(
    passages: DataFrame,
    seeds: MaterializedFrame,
    items: MaterializedFrame,
    rules: LeakRules,
):
    """Align each distinct passage with every item that shares a seed, and return the leaks."""
    row_number = F.row_number().over(
        Window.partitionBy("passage").orderBy("first_word")
    )
    deduplicated = passages.withColumn("copy", row_number).filter("copy = 1")
    distinct_passages = checkpoint_stage(
        deduplicated.select("passage", "words", "hits"), "passages"
    )
    candidate_pairs = (
        distinct_passages.rows.selectExpr("passage", "inline(hits)")
        .join(broadcast_if_small(seeds), "seed")
        .groupBy("passage", "item")
        .agg(F.min("place").alias("first_hit"), F.max("place").alias("last_hit"))
        .join(broadcast_if_small(items.select("item", "words AS item_words")), "item")
        .join(
            broadcast_if_small(distinct_passages.select("passage", "words")), "passage"
        )
    )
    input_columns = ["words", "item_words", "first_hit", "last_hit"]
    aligned = with_computed_columns(
        candidate_pairs, _align_pairs, input_columns, "score long, start long, end long"
    )
    score_in_words = F.col("score") / MATCH
    item_length = F.size("item_words")
    leaks = aligned.filter(score_in_words >= _leak_threshold(item_length, rules))
    similarity = (score_in_words / item_length).alias("similarity")
    return leaks.select("passage", "item", "score", similarity, "start", "end")


def _leak_threshold(item_length: Column, rules: LeakRules) -> Column:
    """Return the minimum leak score, in matching words, for an item of `item_length` words."""
    threshold = F.greatest(
        rules.min_similarity * item_length, F.least(item_length, F.lit(rules.min_words))
    )
    return F.least(threshold, F.lit(rules.sure_words))


def _align_pairs(
    passages: pa.Array, items: pa.Array, firsts: pa.Array, lasts: pa.Array
) -> Arrays:
    alignments = []
    for passage, item, first_hit, last_hit in zip(
        passages, items, firsts.to_pylist(), lasts.to_pylist()
    ):
        words = np.frombuffer(passage.as_buffer(), np.int64)
        max_span = _MAX_ALIGNMENT_LENGTH_FACTOR * len(item)
        offset = max(first_hit - max_span, 0)
        score, start, end = align(
            item.values.to_numpy(), words[offset : last_hit + max_span]
        )
        alignments.append((score, offset + start, offset + end))
    return list(np.array(alignments).T)


def _hash_words_and_ngrams(texts: pa.Array, ngram_size: int) -> tuple[np.ndarray, ...]:
    """Return word offsets, word hashes, and each n-gram's row index, start position and hash."""
    words = Words.without_case_and_punctuation(texts)
    hashes = words.hashes()
    rows, starts = windows(words.offsets, ngram_size)
    return (
        words.offsets,
        hashes,
        rows,
        starts,
        arrays.hash_ngrams(hashes, starts, ngram_size),
    )


def _build_bloom_filter(keys: DataFrame, n_keys: int | None) -> SlicedBloom:
    members = keys.withColumn("member_of", F.lit(0))
    return SlicedBloom.build(members, 1, _SLOTS_PER_KEY * (n_keys or 0), _PROBES)
