from dataclasses import replace
from datetime import date

import pytest

from clinlake.plans.drill import InjectedFailure, FaultInjectingLakehouse
from clinlake.plans.records import get_latest_records
from clinlake.plans.silver import merge_resource, refresh_silver
from clinlake.plans.totals import (
    PATIENT_TOTALS,
    StaleTotalsError,
    rebuild_patient_totals,
    update_patient_totals,
)
from clinlake.plans.upkeep import (
    accepted_table_name,
    backfill_history,
    compact_bronze,
    payload_checksums_match,
    quarantine_bronze,
    repair_history,
)
from clinlake.quality.silver import find_invalid_histories
from clinlake.resources import ENCOUNTER, OBSERVATION, PATIENT, RESOURCES
from clinlake.schemas import (
    BRONZE_COLUMNS,
    BRONZE_TABLES,
    VALIDITY_COLUMNS,
    silver_columns,
)
from clinlake.session import temporary_settings
from clinlake.sources.lakehouse import Lakehouse, MissingTableError
from tests import plain
from tests.compare import assert_same_rows, rows
from tests.made_up import (
    DirtyTableGenerator,
    make_arrow_table,
    bronze_row,
    make_encounter,
    make_df,
    make_patient,
    utc,
)
from tests.plain import OPEN_END

NOW = utc(2025, 1, 1)


def append_bronze(lake: Lakehouse, day: int, *payloads: dict) -> None:
    bronze_rows = [bronze_row(payload, utc(2024, 12, day)) for payload in payloads]
    table = f"bronze_{payloads[0]['resourceType'].lower()}"
    lake.append(table, make_df(lake.spark, bronze_rows, BRONZE_COLUMNS))


def read_city_history(lake: Lakehouse) -> list[tuple]:
    history_df = lake.read(PATIENT.silver_table)
    return rows(history_df.select("patient_id", "patient_city", *VALIDITY_COLUMNS))


def test_merge_closes_changed_version_and_failed_merge_leaves_it_current(lake):
    first_date = date(2024, 12, 1)
    second_date = date(2024, 12, 2)
    append_bronze(
        lake,
        1,
        make_patient("moves"),
        make_patient("stays"),
        make_patient("vanishes"),
        make_patient(None),
    )
    assert merge_resource(lake, PATIENT, utc(2024, 12, 1)).new_keys == 3
    history_before = read_city_history(lake)

    append_bronze(
        lake, 2, make_patient("moves", "Brook"), make_patient("stays"), make_patient(7)
    )
    with pytest.raises(InjectedFailure):
        merge_resource(
            FaultInjectingLakehouse(lake, PATIENT.silver_table),
            PATIENT,
            utc(2024, 12, 2),
        )
    assert read_city_history(lake) == history_before

    result = merge_resource(lake, PATIENT, utc(2024, 12, 2))
    assert (result.source_keys, result.new_keys, result.changed_keys) == (3, 1, 1)
    assert read_city_history(lake) == [
        ("7", "Ashford", second_date, OPEN_END, True),
        ("moves", "Ashford", first_date, second_date, False),
        ("moves", "Brook", second_date, OPEN_END, True),
        ("stays", "Ashford", first_date, OPEN_END, True),
        ("vanishes", "Ashford", first_date, OPEN_END, True),
    ]


def test_only_changes_to_configured_hash_columns_create_a_version(lake):
    append_bronze(lake, 1, make_patient("p", deceasedBoolean=False))
    merge_resource(lake, PATIENT, NOW)
    fingerprint_before = lake.fingerprint(PATIENT.silver_table)

    append_bronze(lake, 2, make_patient("p", deceasedBoolean=True))
    assert merge_resource(lake, PATIENT, NOW).changed_keys == 0
    assert lake.fingerprint(PATIENT.silver_table) == fingerprint_before

    extended_resource = replace(PATIENT, hashed=(*PATIENT.hashed, "patient_deceased"))
    merge_resource(lake, extended_resource, NOW, full=True)
    assert rows(lake.current(PATIENT).select("patient_deceased")) == [("true",)]


def test_latest_record_is_ranked_by_extraction_time_then_update_time_then_payload(
    spark,
):
    early, late = utc(2024, 12, 1), utc(2024, 12, 2)
    bronze_rows = [
        bronze_row(
            make_patient("extracted", "Loser", meta={"lastUpdated": "2024-11-30"}),
            early,
        ),
        bronze_row(
            make_patient("extracted", "A winner", meta={"lastUpdated": "2024-01-01"}),
            late,
        ),
        bronze_row(make_patient("updated", "Loser"), late),
        bronze_row(
            make_patient("updated", "A winner", meta={"lastUpdated": "2024-01-01"}),
            late,
        ),
        bronze_row(make_patient("tied", "A loser"), late, "https://z.example"),
        bronze_row(make_patient("tied", "A winner"), late, "https://a.example"),
    ]
    latest_df = get_latest_records(make_df(spark, bronze_rows, BRONZE_COLUMNS), PATIENT)
    assert rows(latest_df.select("patient_city")) == [("A winner",)] * 3


def test_strict_options_exclude_other_resource_types_and_normalize_utc_offsets(lake):
    append_bronze(
        lake,
        1,
        make_patient("p", "Older", meta={"lastUpdated": "2024-12-01T09:00:00+02:00"}),
        make_patient("p", "Newer", meta={"lastUpdated": "2024-12-01T08:00:00Z"}),
        {"resourceType": "OperationOutcome", "id": "warning"},
    )

    def get_latest_cities(resource) -> list[tuple]:
        latest_df = get_latest_records(lake.read(PATIENT.bronze_table), resource)
        return rows(latest_df.select("patient_id", "patient_city"))

    strict_resource = replace(PATIENT, own_type_only=True, updates_as_instants=True)
    assert get_latest_cities(PATIENT) == [("p", "Older"), ("warning", None)]
    assert get_latest_cities(strict_resource) == [("p", "Newer")]


def test_insert_only_merge_rewrites_no_files_even_after_bronze_compaction(lake):
    append_bronze(lake, 1, make_patient("first"))
    merge_resource(lake, PATIENT, NOW)
    files_before = set(lake.read(PATIENT.silver_table).inputFiles())

    append_bronze(lake, 2, make_patient("second"))
    lake.replace(PATIENT.bronze_table, lake.read(PATIENT.bronze_table).coalesce(1))
    merge_resource(lake, PATIENT, NOW)
    history_df = lake.read(PATIENT.silver_table)
    assert history_df.columns == list(silver_columns(PATIENT))
    assert history_df.count() == 2 and files_before < set(history_df.inputFiles())


def test_changed_key_does_not_rewrite_other_months_or_closed_versions(lake):
    for month, keys in enumerate(["ab", "cd", "ae"], start=1):
        append_bronze(
            lake, month, *(make_patient(key, f"City {month}") for key in keys)
        )
        merge_resource(lake, PATIENT, utc(2025, month, 1))
    files_before = set(lake.read(PATIENT.silver_table).inputFiles())

    append_bronze(lake, 4, make_patient("c", "Brook"))
    result = merge_resource(lake, PATIENT, utc(2025, 4, 1))
    replaced_files = files_before - set(lake.read(PATIENT.silver_table).inputFiles())
    assert {path.split("/")[-2] for path in replaced_files} == {"part=2025-02"}
    assert rows(result.rewritten.select("patient_id")) == [("c",), ("d",)]
    assert len(read_city_history(lake)) == 7 and lake.current(PATIENT).count() == 5


@pytest.mark.parametrize("partitioning", [[], ["is_current", "effective_start_date"]])
def test_merge_preserves_layout_of_externally_created_table(
    spark, dirty_lake, dirty_tables, partitioning
):
    history_rows = dirty_tables[PATIENT.silver_table]
    table_name = dirty_lake.name(PATIENT.silver_table)
    dirty_lake.create("first", {"id": "bigint"})
    make_df(spark, history_rows, silver_columns(PATIENT)).write.saveAsTable(
        table_name, partitionBy=partitioning
    )
    layout = dirty_lake.describe(PATIENT.silver_table)

    merge_resource(dirty_lake, PATIENT, NOW)
    expected = plain.merge_scd2(
        PATIENT, history_rows, dirty_tables[PATIENT.bronze_table], NOW
    )
    assert_same_rows(
        spark.table(table_name), make_arrow_table(expected, layout.columns)
    )
    assert dirty_lake.describe(PATIENT.silver_table) == layout
    assert spark.catalog.getTable(table_name).tableType == "MANAGED"


@pytest.fixture(params=["10mb", "100", "-1"])
def any_broadcast_limit(request, spark, as_on_a_cluster):
    """Set the broadcast threshold to fit all changed keys, only the hot keys, or none."""
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}
    ):
        yield


def test_incremental_merge_matches_full_merge(spark, lake, any_broadcast_limit):
    generator = DirtyTableGenerator(seed=5)
    columns = silver_columns(OBSERVATION)
    bronze_rows = []
    history_rows = generator.repeated(generator.silver_row, 40, OBSERVATION)
    lake.replace(OBSERVATION.silver_table, make_df(spark, history_rows, columns))
    for run_number, day in enumerate([10, 12, 11, 12], start=1):
        batch = [
            bronze_row(generator.payload(OBSERVATION), utc(2024, 12, day))
            for _ in range(25)
        ]
        lake.append(OBSERVATION.bronze_table, make_df(spark, batch, BRONZE_COLUMNS))
        result = merge_resource(lake, OBSERVATION, utc(2025, 1, run_number))

        bronze_rows += batch
        history_rows = plain.merge_scd2(
            OBSERVATION, history_rows, bronze_rows, utc(2025, 1, run_number)
        )
        assert_same_rows(
            lake.read(OBSERVATION.silver_table), make_arrow_table(history_rows, columns)
        )
    assert result.examined.count() == 50


def test_refresh_writes_nothing_when_a_bronze_table_is_missing(lake):
    append_bronze(lake, 1, make_patient("p"))
    with pytest.raises(MissingTableError, match="bronze_encounter"):
        refresh_silver(lake, NOW)
    assert lake.tables() == [PATIENT.bronze_table]


def test_totals_update_is_idempotent_and_matches_full_rebuild(dirty_lake):
    rebuild_patient_totals(dirty_lake)
    merge_results = refresh_silver(dirty_lake, NOW)
    assert not update_patient_totals(dirty_lake, merge_results).isEmpty()
    assert update_patient_totals(dirty_lake, merge_results).isEmpty()

    rebuilt_lake = dirty_lake.copy([resource.silver_table for resource in RESOURCES])
    rebuild_patient_totals(rebuilt_lake)
    assert_same_rows(dirty_lake.read(PATIENT_TOTALS), rebuilt_lake.read(PATIENT_TOTALS))


def test_reassigned_encounter_updates_both_patient_totals_unless_stale(lake):
    for table in BRONZE_TABLES:
        lake.create(table, BRONZE_COLUMNS)
    append_bronze(
        lake, 1, make_patient("a"), make_patient("b"), make_patient("untouched")
    )
    append_bronze(lake, 1, make_encounter("e", "a"))
    refresh_silver(lake, NOW)
    rebuild_patient_totals(lake)

    append_bronze(lake, 2, make_encounter("e", "b"))
    changes_df = update_patient_totals(lake, refresh_silver(lake, NOW))
    totals_df = changes_df.select("patient_id", "total_encounters", "encounter_delta")
    assert rows(totals_df) == [("a", 0, -1), ("b", 1, 1)]

    append_bronze(lake, 3, make_encounter("e", "a"))
    refresh_silver(lake, NOW)
    with pytest.raises(StaleTotalsError):
        update_patient_totals(lake, refresh_silver(lake, NOW))


def test_repair_produces_valid_history_and_is_idempotent(dirty_lake):
    repair_history(dirty_lake, PATIENT)
    repaired_df = dirty_lake.read(PATIENT.silver_table)
    assert repaired_df.columns == list(silver_columns(PATIENT))
    assert find_invalid_histories({PATIENT: repaired_df}).isEmpty()
    repaired_rows = rows(repaired_df)
    repair_history(dirty_lake, PATIENT)
    assert_same_rows(dirty_lake.read(PATIENT.silver_table), repaired_rows)


def test_backfill_matches_daily_merges(dirty_lake, dirty_tables):
    history_rows = []
    rows_by_day = plain.group_rows(
        dirty_tables[ENCOUNTER.bronze_table], "ingestion_date"
    )
    for (day,), bronze_rows in sorted(rows_by_day.items()):
        history_rows = plain.merge_scd2(
            ENCOUNTER, history_rows, bronze_rows, plain.parse_timestamp(day)
        )
    backfill_history(dirty_lake, ENCOUNTER)
    expected = make_arrow_table(history_rows, silver_columns(ENCOUNTER))
    assert_same_rows(dirty_lake.read(ENCOUNTER.silver_table), expected)


def test_union_of_quarantined_and_accepted_rows_matches_input(dirty_lake):
    rejected_df = quarantine_bronze(dirty_lake)
    for resource, bronze_df in dirty_lake.bronze().items():
        resource_rejected_df = rejected_df.filter(
            rejected_df.resource_name == resource.name
        ).select(*BRONZE_COLUMNS)
        assert_same_rows(
            resource_rejected_df.unionByName(
                dirty_lake.read(accepted_table_name(resource))
            ),
            bronze_df,
        )


def test_bronze_compaction_preserves_latest_records(dirty_lake):
    bronze_df = dirty_lake.read(PATIENT.bronze_table)
    compacted_df = compact_bronze(dirty_lake)[PATIENT]
    assert_same_rows(
        get_latest_records(compacted_df, PATIENT),
        get_latest_records(bronze_df, PATIENT),
    )
    assert not payload_checksums_match(
        bronze_df, compacted_df.filter("resource_json != '{}'")
    )
