"""Test patient erasure and exports. All patient data and secrets are synthetic."""

import json
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clinlake.plans.drill import InjectedFailure, FaultInjectingLakehouse
from clinlake.plans.erasure import UNCLEANED_PAGES, erase_patients
from clinlake.plans.exports import export_bundles, write_research_extract
from clinlake.plans.refresh import refresh_lakehouse
from clinlake.queries.settings import RUN_DATE, RUN_TIME
from clinlake.resources import ENCOUNTER, PATIENT
from clinlake.schemas import BRONZE_COLUMNS, LANDED_PAGES, PAGE_COLUMNS
from tests.compare import assert_same_rows, collect_records, rows
from tests.made_up import (
    bronze_row,
    make_bundle,
    make_encounter,
    make_df,
    make_page,
    make_patient,
    utc,
)

MONDAY = utc(2024, 12, 30)
TUESDAY = utc(2024, 12, 31)


def load(lake, *pages: dict) -> None:
    lake.append(LANDED_PAGES, make_df(lake.spark, pages, PAGE_COLUMNS))
    refresh_lakehouse(lake, lake.read(LANDED_PAGES), RUN_TIME)


def test_patient_stays_fully_erased_after_retry_and_full_refresh(spark, lake):
    lake = lake.copy()
    load(
        lake,
        make_page(
            PATIENT,
            MONDAY,
            1,
            make_bundle(make_patient("gone", "Secretville"), make_patient("stays")),
        ),
        make_page(
            ENCOUNTER,
            MONDAY,
            1,
            make_bundle(make_encounter("moved", "gone/_history/2")),
        ),
        make_page(
            ENCOUNTER,
            TUESDAY,
            1,
            make_bundle(
                make_encounter("moved", "stays"), make_encounter("own", "stays")
            ),
        ),
        make_page(PATIENT, TUESDAY, 1, "{"),
    )
    erasure_ids_df = make_df(
        spark, [("gone",), ("gone",), (None,)], "patient_id string"
    )
    with pytest.raises(InjectedFailure):
        erase_patients(
            FaultInjectingLakehouse(lake, ENCOUNTER.silver_table),
            erasure_ids_df,
            RUN_DATE,
        )
    erase_patients(lake, erasure_ids_df, RUN_DATE)
    refresh_lakehouse(lake, lake.read(LANDED_PAGES), RUN_TIME, full=True)

    rerun_counts_df = (
        erase_patients(lake, erasure_ids_df, RUN_DATE)
        .filter("items_before > 0")
        .drop("layer")
    )
    assert_same_rows(rerun_counts_df, [("Patient", 1, 1), ("Encounter", 1, 1)] * 4)
    assert lake.read(UNCLEANED_PAGES).count() == 1
    bodies = [
        json.loads(body)
        for (body,) in rows(lake.read(LANDED_PAGES).select("body"))[:-1]
    ]
    assert json.loads(make_bundle(make_encounter("own", "stays"))) in bodies
    files = list(Path(lake.root.removeprefix("file:")).rglob("*.parquet"))
    assert files and not any(
        "Secretville" in str(collect_records(pq.read_table(path))) for path in files
    )


def test_erasure_does_not_rewrite_unaffected_files(spark, lake):
    tables = (LANDED_PAGES, PATIENT.bronze_table)
    load(lake, make_page(PATIENT, MONDAY, 1, make_bundle(make_patient("stays"))))
    unaffected_files = {table: set(lake.read(table).inputFiles()) for table in tables}
    load(lake, make_page(PATIENT, TUESDAY, 1, make_bundle(make_patient("gone"))))

    counts_df = erase_patients(
        lake, make_df(spark, [("gone",)], "patient_id string"), RUN_DATE
    )
    assert_same_rows(
        counts_df.filter("items_before > 0").drop("layer"), [("Patient", 2, 1)] * 4
    )
    assert all(
        unaffected_files[table] <= set(lake.read(table).inputFiles())
        for table in tables
    )


def test_erasure_preserves_other_page_with_same_path_and_timestamp(spark, lake):
    load(lake, make_page(PATIENT, MONDAY, 1, make_bundle(make_patient("first"))))
    colliding_pages = [
        make_page(PATIENT, TUESDAY, 1, make_bundle(make_patient(key)))
        for key in ("gone", "stays")
    ]
    lake.append(LANDED_PAGES, make_df(spark, colliding_pages, PAGE_COLUMNS).coalesce(1))
    counts_df = erase_patients(
        lake, make_df(spark, [("gone",)], "patient_id string"), RUN_DATE
    )
    assert ("landed", "Patient", 3, 2) in rows(counts_df)


def test_research_extract_deidentifies_ids_dates_and_rare_demographics(lake, caplog):
    def make_dated_encounter(
        encounter_id: str, patient_id: str, start: str | None = None
    ) -> dict:
        return make_encounter(encounter_id, patient_id, period={"start": start})

    genders = {"a": "female", "b": "female", "rare": "male", "no facts": "male"}
    encounters = [
        make_dated_encounter("1", "a", "2024-03-01"),
        make_dated_encounter("2", "a", "2024-03-11"),
        make_dated_encounter("3", "b"),
    ]
    load(
        lake,
        make_page(
            PATIENT,
            MONDAY,
            1,
            make_bundle(*(make_patient(key, gender=genders[key]) for key in genders)),
        ),
        make_page(
            ENCOUNTER,
            MONDAY,
            1,
            make_bundle(
                *encounters,
                make_dated_encounter("4", "rare"),
                make_dated_encounter("5", "unknown"),
            ),
        ),
    )
    with caplog.at_level("INFO", "clinlake"):
        extract_df = write_research_extract(lake, "pepper", min_group=2, as_of=RUN_DATE)
    expected = [
        ("a", 0, "female"),
        ("a", 10, "female"),
        ("b", None, "female"),
        ("rare", None, None),
    ]
    assert_same_rows(
        extract_df.select("person_key", "study_day", "patient_gender"),
        [
            (sha256(f"pepper||Patient||{patient_id}".encode()).hexdigest(), *rest)
            for patient_id, *rest in expected
        ],
    )
    assert "left out 1 facts, and blanked 1 patients" in caplog.text


def test_export_bundles_writes_complete_ordered_payloads_as_ndjson(
    spark, any_size, tmp_path
):
    encounters = {
        key: make_encounter(key, "p", note="two\nlines")
        for key in ("10", "9", "a", "B")
    }
    orphan_encounters = [
        make_encounter("x", "ghost/_history/1"),
        make_encounter("y", ""),
    ]
    payloads = {
        PATIENT: [make_patient("p")],
        ENCOUNTER: [*encounters.values(), *orphan_encounters],
    }
    bronze_dfs = {
        resource: make_df(
            spark,
            [bronze_row(json.dumps(p, indent=1), MONDAY) for p in resource_payloads],
            BRONZE_COLUMNS,
        )
        for resource, resource_payloads in payloads.items()
    }
    pages_df = export_bundles(bronze_dfs, str(tmp_path / "out"), page_size=3)
    assert rows(pages_df.drop("body")) == [
        ("ghost", 1, 1, 1, "Encounter/x"),
        ("p", 1, 5, 3, "Patient/p,Encounter/10,Encounter/9"),
        ("p", 2, 5, 2, "Encounter/B,Encounter/a"),
    ]
    lines = [
        line
        for path in tmp_path.glob("out/*.txt")
        for line in path.read_text().splitlines()
    ]
    entries = [{"resource": encounters[key]} for key in "Ba"]
    last_bundle = {
        "resourceType": "Bundle",
        "type": "searchset",
        "total": 5,
        "entry": entries,
    }
    assert len(lines) == 3 and last_bundle in map(json.loads, lines)
