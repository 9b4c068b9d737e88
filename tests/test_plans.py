"""Check the physical plan properties needed to scale to large tables."""

import re

import pytest
from pyspark.sql import DataFrame

from clinlake.operators.payloads import extract_fields
from clinlake.plans.gold import build_summary_from_silver
from clinlake.plans.ingestion import find_pending_pages
from clinlake.plans.records import get_latest_records
from clinlake.plans.silver import merge_resource
from clinlake.queries import get_queries_by_name
from clinlake.queries.settings import RUN_DATE, RUN_TIME
from clinlake.resources import OBSERVATION, PATIENT
from clinlake.schemas import LANDED_PAGES


@pytest.fixture
def plan_of(capsys, as_on_a_cluster):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_report_uses_column_pruning_and_predicate_pushdown(spark, dirty_dir, plan_of):
    plan = plan_of(
        get_queries_by_name()["top_observation_codes"](spark, str(dirty_dir)),
        "formatted",
    )
    assert "EqualTo(is_current,true)" in plan and "TakeOrderedAndProject" in plan
    assert (
        "<observation_code:string,observation_display:string,is_current:boolean>"
        in plan
    )


def test_filter_on_extracted_field_does_not_reparse_json(dirty_lake, plan_of):
    fields_df = extract_fields(
        dirty_lake.read(PATIENT.bronze_table), "resource_json", PATIENT.paths
    )
    plan = plan_of(fields_df.filter("patient_city = 'A'"))
    assert plan.count("StructField(birthDate") == 1


def test_partial_deduplication_runs_before_single_shuffle(dirty_lake, plan_of):
    plan = plan_of(
        get_latest_records(dirty_lake.read(OBSERVATION.bronze_table), OBSERVATION)
    )
    _, pre_shuffle_plan = plan.split("Exchange")
    assert re.search("WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_summary_uses_partial_aggregation_and_single_join(dirty_lake, plan_of):
    plan = plan_of(build_summary_from_silver(dirty_lake, RUN_DATE))
    assert (plan.count("Exchange"), plan.count("Join")) == (2, 1)
    assert re.search(r"Exchange.*\n.*HashAggregate.*partial_count", plan)


def test_reading_current_rows_skips_files_of_expired_versions(dirty_lake):
    merge_resource(dirty_lake, PATIENT, RUN_TIME)
    files = dirty_lake.current(PATIENT).inputFiles()
    assert (
        dirty_lake.spark.read.parquet(*files).filter("is_current IS NOT TRUE").isEmpty()
    )


@pytest.mark.parametrize(
    "name",
    [
        "inpatient_readmissions",
        "last_reading_before_onset",
        "observation_rolling_mean",
        "observations_per_encounter",
    ],
)
def test_temporal_joins_avoid_per_patient_cartesian_product(
    spark, dirty_dir, plan_of, name
):
    plan = plan_of(get_queries_by_name()[name](spark, str(dirty_dir)))
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)
    assert not re.search(r"Join \[patient_id#\d+\]", plan)


def test_incremental_ingestion_pushes_down_timestamp_filter(dirty_lake, plan_of):
    pages_df = dirty_lake.read(LANDED_PAGES).selectExpr("*", "'' AS server")
    loaded_df = pages_df.filter("extraction_timestamp < '2024-12-31T00:00:00Z'")
    plan = plan_of(find_pending_pages(pages_df, loaded_df)[0], "formatted")
    assert "GreaterThanOrEqual(extraction_timestamp" in plan
