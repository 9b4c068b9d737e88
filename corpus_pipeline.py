"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns. See each stage's operator for how it
handles nulls, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm.compression_bands import drop_low_quality, fit_to_corpus
from clinlake.llm.decontamination import drop_contaminated
from clinlake.llm.documents import checkpoint_stage, temp_column_name
from clinlake.llm.jaccard_join import drop_near_duplicates
from clinlake.llm.personal_data import mask_personal_data
from clinlake.llm.queries import build_packing_layout, read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or incompressible, and those without text."""
    return drop_low_quality(docs, fit_to_corpus(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID per group of exact or near duplicates, or identical rows."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of an item in the `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_details(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask PII with placeholders and recompute `n_chars` for changed rows. No rows are dropped."""
    if "n_chars" not in docs.columns:
        return mask_personal_data(docs)
    original_col = temp_column_name()
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    masked_df = mask_personal_data(docs.withColumn(original_col, F.col("text")))
    n_chars = F.when(F.col("text") != F.col(original_col), text_length).otherwise(
        F.col("n_chars")
    )
    return masked_df.withColumn("n_chars", n_chars).drop(original_col)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its sequence ID and offset in that sequence."""
    return build_packing_layout(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("pii", mask_personal_details),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = checkpoint_stage(stage(spark, docs, sf_dir), name).rows
    return docs
