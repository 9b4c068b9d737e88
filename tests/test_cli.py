import pytest

from clinlake import cli
from clinlake.plans import polling
from clinlake.queries import get_queries_by_name
from clinlake.resources import ENCOUNTER, PATIENT
from clinlake.schemas import LANDED_PAGES, PAGE_COLUMNS
from clinlake.sources.api import Client
from tests.compare import rows
from tests.made_up import (
    make_bundle,
    make_encounter,
    make_df,
    make_page,
    make_patient,
    utc,
)


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a CLI runner that uses the test SparkSession and returns (exit code, stdout)."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: (cli.main([str(arg) for arg in args]), capsys.readouterr().out)


@pytest.fixture
def landing(tmp_path):
    for page in (
        make_page(PATIENT, utc(2024, 12, 31), 1, make_bundle(make_patient("p"))),
        make_page(
            ENCOUNTER,
            utc(2024, 12, 31),
            1,
            make_bundle(make_encounter("e", "p", status="Finished")),
        ),
        make_page(
            ENCOUNTER,
            utc(2024, 12, 1),
            1,
            make_bundle(make_encounter("old", "p", status="planned")),
        ),
    ):
        path = tmp_path / "landing" / page["file_path"]
        path.parent.mkdir(parents=True)
        path.write_text(page["body"])
    return tmp_path / "landing"


def test_daily_job_end_to_end(run, landing, tmp_path):
    root = tmp_path / "lake"
    lookback_args = ["--landing-days", 2, "--run-time", "2025-01-01"]
    assert run("check", root)[0] == 1
    assert run("refresh", root, "--landing", landing, *lookback_args)[0] == 0
    assert run("check", root)[0] == 0

    statement = "SELECT concat(patient_full_name, ':', total_encounters) FROM vw_patient_analytics"
    assert "Ann Example:1" in run("sql", root, statement)[1]


def test_runs_individual_stages_and_named_query(spark, run, landing, tmp_path):
    root = tmp_path / "lake"
    output_dir = tmp_path / "mix"
    assert run("silver", root)[0] == 1
    assert run("ingest", root, "--landing", tmp_path / "nowhere")[0] == 1
    assert run("sql", root, "SELECT * FROM no_such_table")[0] == 1
    assert "SUCCESS" in run("ingest", root, "--landing", landing)[1]
    assert "changed_keys" in run("silver", root)[1]
    assert "gold_clinical_summary" in run("gold", root)[1]
    assert not list(root.glob("_superseded/*/"))

    run("gold", root, "--full")
    assert len(list(root.glob("_superseded/*/"))) == 6
    run("query", root, "encounter_status_class_mix", "--output", output_dir)
    result_df = spark.read.parquet(str(output_dir))
    assert rows(result_df) == [("finished", None, 1, 1), ("planned", None, 1, 2)]


def test_polled_pages_can_be_saved_to_landing_and_reingested(
    run, tmp_path, monkeypatch
):
    response = make_bundle(make_patient("p"))
    monkeypatch.setattr(polling, "Client", lambda: Client(lambda url: response))
    landing_args = ["--landing", tmp_path / "saved", "--run-time", "2024-12-31"]
    run("poll", tmp_path / "first", "https://a.example:8443/api", *landing_args)
    assert [path.read_text() for path in tmp_path.glob("saved/raw/*/*/*/*")] == [
        response
    ] * 4
    assert run("ingest", tmp_path / "second", *landing_args)[1].count("SUCCESS") == 4


def test_options_override_query_defaults(spark, run, dirty_dir, tmp_path):
    date_args = ["--first-day", "2023-02-27", "--last-day", "2023-03-01"]
    run(
        "query",
        dirty_dir,
        "silver_daily_churn",
        *date_args,
        "--output",
        tmp_path / "churn"
    )
    assert spark.read.parquet(str(tmp_path / "churn")).count() == 3 * 4


def test_streaming_and_maintenance_commands_update_lakehouse_in_place(
    run, lake, tmp_path
):
    source_dir = tmp_path / "inbox"
    page = make_page(
        PATIENT,
        utc(2024, 12, 31),
        1,
        make_bundle(make_patient("p"), make_patient(None)),
    )
    make_df(lake.spark, [page], PAGE_COLUMNS).write.parquet(
        str(source_dir / LANDED_PAGES)
    )
    for _ in range(2):
        run("stream", lake.root, "pages", source_dir)
    run("bronze", lake.root, "compact")
    run("history", lake.root, "backfill", PATIENT.silver_table)
    assert rows(lake.read("bronze_patient_compacted").select("copies")) == [(1,), (1,)]
    assert rows(lake.current(PATIENT).select("patient_id")) == [("p",)]


def test_lists_every_query_with_description(run):
    lines = [line.split(maxsplit=1) for line in run("queries")[1].splitlines()]
    assert [name for name, _description in lines] == list(get_queries_by_name())


@pytest.mark.parametrize("words", ["query lake unknown", "gold lake --run-time noon"])
def test_rejects_invalid_arguments(run, words):
    with pytest.raises(SystemExit, match="2"):
        run(*words.split())
