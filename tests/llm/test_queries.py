"""Tests for the named queries and the pipeline on sample data, edge-case rows and empty tables."""

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clinlake.llm import queries
from clinlake.llm.compression_bands import judge_quality
from clinlake.llm.decontamination import flag_contamination
from clinlake.llm.jaccard_join import group_similar
from clinlake.llm.language import identify_language, train_language_model
from clinlake.llm.personal_data import find_personal_data
from clinlake.llm.sharding import assign_shards
from clinlake.llm.substring_dedup import remove_repeated_words
from clinlake.llm.suffix_dedup import remove_repeated_bytes
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, Prose, table

PER_DOCUMENT_QUERIES = (
    queries.benchmark_decontamination,
    queries.compression_quality,
    queries.ring_sharding,
    queries.personal_data_spans,
    queries.language_id,
    queries.substring_dedup,
    queries.jaccard_join,
    queries.best_fit_packing,
    queries.suffix_array_dedup,
)

CONFLICTING_COLUMNS = """doc_key text_key row Score kept spans removed_spans n_words shard slot cell
    position node group weight block length ids item_id held_out is_first odd.name""".split()


def write_tables(spark, output_dir, rows: list[tuple], items: list[tuple]) -> str:
    docs_df = table(spark, rows).withColumns(
        {
            "lang": F.when(F.col("doc_id") % 2 == 1, "en"),
            "source": F.lit(None).cast("string"),
            "n_chars": F.length("text").cast("long"),
            **dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")),
        }
    )
    docs_df.write.parquet(str(output_dir / "documents.parquet"))
    table(spark, items).toDF("item_id", "text").write.parquet(
        str(output_dir / "benchmark.parquet")
    )
    return str(output_dir)


@pytest.fixture(scope="module", params=[EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def awkward(request, spark, tmp_path_factory) -> tuple[str, list[tuple]]:
    rows = request.param
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), rows, rows), rows


@pytest.mark.parametrize(
    "query", PER_DOCUMENT_QUERIES, ids=lambda query: query.__name__
)
def test_query_returns_one_result_per_input_row(spark, awkward, query):
    sf_dir, rows = awkward
    actual = [(row.doc_id,) for row in query(spark, sf_dir).collect()]
    assert_same_rows(actual, [(doc_id,) for doc_id, _ in rows])


def test_training_order_includes_every_row(spark, awkward):
    sf_dir, rows = awkward
    actual_df = queries.build_training_order(spark, sf_dir).select(F.explode("doc_ids"))
    assert_same_rows(actual_df, [(doc_id,) for doc_id, _ in rows])


@pytest.mark.parametrize(
    "operator",
    [
        judge_quality,
        find_personal_data,
        remove_repeated_words,
        remove_repeated_bytes,
        group_similar,
        lambda df: assign_shards(df, 3),
        lambda df: identify_language(df, train_language_model(df)),
        lambda df: flag_contamination(df, df.selectExpr("doc_id AS item_id", "text")),
    ],
)
def test_extra_columns_are_overwritten_or_preserved_without_affecting_results(
    spark, operator
):
    base_df = table(spark, EDGE_CASE_ROWS[:7]).withColumn("lang", F.lit("en"))
    expected_df = operator(base_df)
    actual_df = operator(
        base_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))
    )
    passthrough_cols = [
        f"`{name}`"
        for name in CONFLICTING_COLUMNS
        if name.lower() not in expected_df.columns
    ]
    assert len(actual_df.columns) == len(expected_df.columns) + len(passthrough_cols)
    unchanged_df = actual_df.filter(
        " AND ".join(f"{name} = 'mine'" for name in passthrough_cols)
    )
    assert_same_rows(unchanged_df.select(*expected_df.columns), expected_df)


def test_stages_handle_edge_cases_and_preserve_input_columns(spark, awkward):
    sf_dir, _ = awkward
    docs_df = queries.read_table(spark, sf_dir)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, sf_dir)
        assert result_df.dtypes == docs_df.dtypes
        assert all(
            row[name] == "mine"
            for row in result_df.collect()
            for name in CONFLICTING_COLUMNS
        )


def test_masking_recomputes_n_chars_only_for_changed_rows(spark):
    docs_df = table(spark, [(1, "at 10.0.0.1"), (2, "clean"), (3, None)])
    stale_counts_df = docs_df.withColumn("n_chars", F.lit(0))
    masked_df = corpus_pipeline.mask_personal_details(spark, stale_counts_df, "")
    assert_same_rows(masked_df, [(1, "at [IP]", 7), (2, "clean", 0), (3, None, 0)])


def test_pipeline_applies_every_stage(spark, plain_ids, tmp_path):
    generator = Prose(18)
    clean_text = generator.text(200)
    item = generator.text(20)
    other_text = generator.text(90)
    rows = [
        (1, clean_text),
        (2, "too short"),
        (3, generator.edited(clean_text, 1)),
        (4, f"{generator.text(80)} {generator.edited(item, 2)}"),
        (5, f"{other_text} somebody.made.up@example.org"),  # Synthetic email address.
    ]
    packed_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, rows + EDGE_CASE_ROWS, [(1, item)])
    )
    clean_length = len(plain_ids(clean_text))
    masked_length = len(plain_ids(f"{other_text} [EMAIL]"))
    layout_df = packed_df.select("doc_id", "length", "sequence_id", "offset")
    assert_same_rows(
        layout_df, [(1, clean_length, 0, 0), (5, masked_length, 0, clean_length)]
    )


@pytest.mark.parametrize("query", [queries.ring_sharding, queries.personal_data_spans])
def test_native_query_plans_have_no_python_operators(spark, data_dir, capsys, query):
    query(spark, str(data_dir / "sf0.001")).explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )


def test_substring_dedup_matches_reference_sql(spark, data_dir):
    sf_dir = data_dir / "sf0.01"
    with duckdb.connect() as conn:
        conn.read_parquet(str(sf_dir / "documents.parquet")).to_view("documents")
        expected = conn.sql(queries.REPEATED_WORDS_SQL).to_arrow_table()
    assert_same_rows(queries.substring_dedup(spark, str(sf_dir)), expected)


def test_language_id_accuracy_on_held_out_documents(spark, data_dir):
    sf_dir = str(data_dir / "sf0.01")
    predictions_df = queries.language_id(spark, sf_dir).filter("held_out")
    eval_df = predictions_df.join(queries.read_table(spark, sf_dir), "doc_id")
    assert eval_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
