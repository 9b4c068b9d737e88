from itertools import count
from types import SimpleNamespace
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from clinlake.plans.gold import write_gold_table
from clinlake.plans.upsert import upsert
from clinlake.schemas import EXECUTION_LOG
from clinlake.sources.files import Files
from clinlake.sources.lakehouse import (
    Lakehouse,
    ProgressMarker,
    MissingTableError,
    UnfinishedWriteError,
)
from clinlake.sources.scratch import (
    SHARED_FOLDER_SETTING,
    get_shared_folder,
    materialize_with_metrics,
)
from tests.compare import assert_same_rows, rows
from tests.made_up import make_df


def upsert_rows(
    lake: Lakehouse, updates: list[tuple], marker: ProgressMarker | None = None
) -> None:
    materialized = materialize_with_metrics(
        make_df(lake.spark, updates, "key string, n bigint, part string"), "test"
    )
    upsert(lake, "t", materialized.rows, materialized.select("key"), marker)


def test_require_reports_all_missing_tables_in_one_error(lake):
    lake.create("there", {"id": "bigint"})
    with pytest.raises(MissingTableError, match="first, second"):
        lake.require("first", "there", "second")


def test_append_allows_new_columns_and_rejects_type_changes(spark, lake):
    lake.append("t", make_df(spark, [(1,)], "id bigint"))
    lake.append("t", make_df(spark, [("new", 2)], "note string, id bigint"))
    assert rows(lake.read("t")) == [(1, None), (2, "new")]
    with pytest.raises(ValueError, match="other types in: id"):
        lake.append("t", make_df(spark, [("3",)], "id string"))


def test_append_with_same_progress_marker_is_idempotent(spark, lake):
    for position in (1, 1, 2):
        lake.append(
            "t",
            make_df(spark, [(position,)], "id bigint"),
            ProgressMarker("job", position),
        )
    assert rows(lake.read("t")) == [(1,), (2,)]


def test_failed_write_leaves_table_unchanged(spark, lake):
    lake.replace("t", spark.range(2))
    failing_df = spark.range(9).selectExpr("IF(id < 8, id, raise_error('lost')) AS id")
    with pytest.raises(Exception, match="lost"):
        lake.append("t", failing_df)
    assert rows(lake.read("t")) == [(0,), (1,)]


def test_replace_can_overwrite_its_source_table(spark, lake):
    lake.replace("t", spark.range(2))
    lake.replace("t", lake.read("t").selectExpr("string(id) AS text"))
    assert rows(spark.table(lake.name("t"))) == [("0",), ("1",)]


@pytest.mark.parametrize("whole", [False, True])
def test_write_interrupted_at_any_file_move_commits_once_on_retry(
    spark, lake, monkeypatch, whole
):
    initial_df = make_df(
        spark, [("a", 0, "x"), ("b", 0, "x")], "key string, n bigint, part string"
    )
    expected = [("a", 1), ("b", 0)]
    original_move = Files.move

    def write(marker: ProgressMarker) -> None:
        if whole:
            lake.replace("t", make_df(spark, expected, "key string, n bigint"), marker)
        else:
            upsert_rows(lake, [("a", 1, "y")], marker)

    for fail_at in count():
        lake.replace("t", initial_df)
        move_counter = count()

        def move_or_fail(*args) -> None:
            if next(move_counter) == fail_at:
                raise InterruptedError
            original_move(*args)

        with monkeypatch.context() as patched:
            patched.setattr(Files, "move", move_or_fail)
            try:
                write(ProgressMarker("job", fail_at))
                break
            except InterruptedError:
                pass
        if fail_at:
            with pytest.raises(UnfinishedWriteError):
                lake.read("t")
        write(ProgressMarker("job", fail_at))
        assert rows(lake.read("t")) == expected
    assert fail_at >= 5


def test_upsert_rewrites_only_affected_partitions(lake):
    lake.create("t", {"key": "string", "n": "bigint", "part": "string"})
    upsert_rows(lake, [("apart", 0, "quiet")])
    unaffected_files, expected = set(lake.read("t").inputFiles()), [("apart", 0)]
    for n, keys in enumerate(
        [["a", "a", None], ["b"], ["a"], [None, None], ["b", "c"], []]
    ):
        upsert_rows(lake, [(key, n, ["50% a/b", None][n % 2]) for key in keys])
        expected = [row for row in expected if row[0] not in keys] + [
            (key, n) for key in keys
        ]
        assert_same_rows(lake.read("t"), expected)
    assert unaffected_files < set(lake.read("t").inputFiles())


def test_existing_tables_are_registered_in_catalog_without_metastore(spark, lake):
    lake.replace("t", spark.range(3).selectExpr("id", "id % 2 AS part"))
    reopened_lake = Lakehouse(spark, lake.root, f"db_{uuid4().hex}")
    assert reopened_lake.tables() == ["t"]
    assert rows(spark.table(reopened_lake.name("t"))) == [(0, 0), (1, 1), (2, 0)]


def test_append_rejects_non_parquet_table(spark, lake):
    lake.create("first", {"id": "bigint"})
    spark.range(1).write.saveAsTable(lake.name("t"), format="json")
    with pytest.raises(ValueError, match="no Parquet table"):
        lake.append("t", spark.range(1))


def test_writes_to_copy_do_not_modify_original(spark, dirty_dir):
    original = Lakehouse(spark, str(dirty_dir))
    original_files = set(dirty_dir.rglob("*"))
    copy = original.copy([EXECUTION_LOG])
    copy.append(EXECUTION_LOG, copy.read(EXECUTION_LOG))
    assert copy.tables() == [EXECUTION_LOG]
    assert copy.read(EXECUTION_LOG).count() == 2 * original.read(EXECUTION_LOG).count()
    copy.replace(EXECUTION_LOG, copy.read(EXECUTION_LOG).limit(1))
    assert copy.discard_leftovers() == []
    assert set(dirty_dir.rglob("*")) == original_files


def test_cleanup_retains_superseded_files_unless_lakehouse_is_private_copy(spark, lake):
    for _ in range(2):
        lake.replace("t", spark.range(1))
    assert f"{lake.root}/_superseded" in lake.discard_leftovers()


def test_view_reflects_table_data_and_schema_changes(spark, tmp_path):
    lake = Lakehouse(spark, str(tmp_path / "a lake"))
    for df in (spark.range(1), spark.range(2), spark.sql("SELECT 'x', 'y'")):
        write_gold_table(lake, "gold_condition", df)
        assert_same_rows(spark.table(lake.name("vw_condition_analytics")), df)


def test_intermediate_results_are_materialized_in_shared_folder(spark):
    result = materialize_with_metrics(
        make_df(spark, [("ab",), (None,)], "text string"), "test", top=F.max("text")
    )
    assert (result.count, result.size, result.measures) == (2, 18, {"top": "ab"})
    assert all(
        spark.conf.get(SHARED_FOLDER_SETTING) in path
        for path in result.rows.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_setting_is_required_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
