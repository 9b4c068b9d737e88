"""Queries that run the corpus operators with production settings on a folder of Parquet tables.

Each query returns a compact report on every document, with digests in place of full texts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm.compression_bands import fit_to_corpus, judge_quality
from clinlake.llm.decontamination import flag_contamination
from clinlake.llm.jaccard_join import group_similar
from clinlake.llm.language import identify_language, train_language_model
from clinlake.llm.packing import split_into_pieces, pack_pieces
from clinlake.llm.personal_data import find_personal_data
from clinlake.llm.recognizers import BASE_RECOGNIZERS
from clinlake.llm.sharding import assign_shards
from clinlake.llm.substring_dedup import remove_repeated_words
from clinlake.llm.suffix_dedup import remove_repeated_bytes
from clinlake.llm.tokens import Vocabulary
from clinlake.llm.training_order import split_into_sequences, write_training_order
from clinlake.sources.scratch import new_scratch_folder

# DuckDB equivalent of `substring_dedup`.
REPEATED_WORDS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER onward AS content, count(*) OVER onward = 13 AS whole
    FROM words
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, whole AND doc_id > min(doc_id) OVER (PARTITION BY content) AS repeats FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents containing an exact or edited benchmark item, and report the closest match."""
    documents = read_table(spark, folder).select("doc_id", "text")
    return flag_contamination(documents, read_table(spark, folder, "benchmark")).drop(
        "text"
    )


def compression_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document passes the training quality filters, along with its metrics."""
    documents = read_table(spark, folder).select("doc_id", "text")
    return judge_quality(documents, fit_to_corpus(documents)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "reason", "compression_ratio"),
        *("n_chunks", "n_repetitive_chunks", "n_incompressible_chunks"),
    )


def ring_sharding(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Assign each document a shard and slot. Shard row counts differ by at most one."""
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    metadata = read_table(spark, folder).select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return assign_shards(metadata, shards).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def build_training_order(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Write the corpus as shuffled shards of token ids in scratch space, and list its sequences."""
    sequences = split_into_sequences(read_table(spark, folder), Vocabulary.load())
    return write_training_order(
        sequences, new_scratch_folder(spark, "training_order"), seed
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the four base kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]
    return find_personal_data(read_table(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, with a quarter of the corpus `held_out` from training."""
    held_out = F.expr("crc32(binary(string(doc_id))) % 4 <=> 2")
    documents = read_table(spark, folder).withColumn("held_out", held_out)
    model = train_language_model(documents.filter("NOT held_out"))
    return identify_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing 13-word windows found in earlier documents."""
    return remove_repeated_words(read_table(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate cluster and count of others with similarity >= 0.8."""
    return group_similar(read_table(spark, folder).select("doc_id", "text")).drop(
        "text"
    )


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Report the position of each document piece in sequences of at most 2,048 tokens."""
    return build_packing_layout(read_table(spark, folder))


def build_packing_layout(documents: DataFrame) -> DataFrame:
    """Pack documents, replacing each piece's token ids with their checksum."""
    pieces = split_into_pieces(documents, Vocabulary.load())
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing 100-byte substrings with an earlier occurrence."""
    return remove_repeated_bytes(read_table(spark, folder)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
