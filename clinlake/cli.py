"""Run the daily pipeline, maintenance and streaming jobs, checks and queries on a lakehouse."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from clinlake.functions.times import to_utc
from clinlake.plans.archive import rebuild_bronze
from clinlake.plans.erasure import erase_patients
from clinlake.plans.flat import flatten_bronze
from clinlake.plans.gold import VIEWS, refresh_gold
from clinlake.plans.ingestion import ingest_pages
from clinlake.plans.pages import read_landing_pages
from clinlake.plans.polling import (
    PAGE_SIZE,
    poll,
    build_server_endpoints,
    with_polled_windows,
)
from clinlake.plans.refresh import refresh_lakehouse
from clinlake.plans.silver import build_merge_report, refresh_silver
from clinlake.plans.upkeep import (
    backfill_history,
    compact_bronze,
    quarantine_bronze,
    repair_history,
)
from clinlake.quality.runs import find_coverage_gaps, summarize_latest_run
from clinlake.quality.tables import compute_gold_quality, build_table_inventory
from clinlake.queries import Query, get_queries_by_name
from clinlake.resources import (
    CONDITION,
    ENCOUNTER,
    LOOKBACK_DAYS,
    OBSERVATION,
    PATIENT,
    RESOURCES,
)
from clinlake.schemas import (
    BRONZE_TABLES,
    DECLARED_COLUMNS,
    EXECUTION_LOG,
    LANDED_PAGES,
    SILVER_TABLES,
    to_ddl,
)
from clinlake.session import build_session
from clinlake.sources.lakehouse import (
    Lakehouse,
    MissingTableError,
    UnfinishedWriteError,
)
from clinlake.sources.landing import write_landing_folder
from clinlake.streaming.alerts import raise_alerts
from clinlake.streaming.encounters import count_by_state, match_observations
from clinlake.streaming.observations import keep_hourly_statistics, keep_sessions
from clinlake.streaming.pages import load_pages
from clinlake.streaming.records import collect_versions, extend_history, keep_latest

Options = argparse.Namespace

BRONZE_JOBS = {
    "quarantine": quarantine_bronze,
    "compact": compact_bronze,
    "flatten": flatten_bronze,
}
HISTORY_JOBS = {"repair": repair_history, "backfill": backfill_history}

# Maps each streaming job name to its function and source tables.
STREAM_JOBS = {
    "pages": (load_pages, [LANDED_PAGES]),
    "patient-history": (
        partial(extend_history, resource=PATIENT),
        [PATIENT.bronze_table],
    ),
    "latest-conditions": (
        partial(keep_latest, resource=CONDITION),
        [CONDITION.bronze_table],
    ),
    "versions": (
        partial(collect_versions, resource=OBSERVATION),
        [OBSERVATION.bronze_table],
    ),
    "hourly": (keep_hourly_statistics, [OBSERVATION.bronze_table]),
    "sessions": (keep_sessions, [OBSERVATION.bronze_table]),
    "matches": (match_observations, [OBSERVATION.bronze_table, ENCOUNTER.bronze_table]),
    "states": (count_by_state, [ENCOUNTER.bronze_table]),
    "alerts": (raise_alerts, [EXECUTION_LOG]),
}

log = logging.getLogger("clinlake")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.run(options)
    except (
        MissingTableError,
        UnfinishedWriteError,
        FileNotFoundError,
        AnalysisException,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def _poll(options: Options) -> None:
    """Fetch recently updated records from the servers into the landed pages table."""
    lake = _open_lakehouse(options)
    poll_kwargs = {
        "lookback_days": options.lookback_days,
        "page_size": options.page_size,
    }
    pages_df = poll(
        lake,
        build_server_endpoints(lake.spark, options.servers),
        options.run_time,
        **poll_kwargs,
    )
    if options.landing:
        write_landing_folder(pages_df, options.landing)


def _refresh(options: Options) -> None:
    """Run the daily job: ingest pages, merge silver, rebuild gold and validate."""
    lake = _open_lakehouse(options)
    refresh_lakehouse(
        lake, _read_landed_pages(lake, options), options.run_time, options.full
    )


def _ingest(options: Options) -> None:
    """Incrementally append new fetches to bronze and the execution log."""
    lake = _open_lakehouse(options)
    ingest_pages(lake, _read_landed_pages(lake, options))
    summarize_latest_run(lake.read(EXECUTION_LOG)).orderBy(
        "resource_name", "status"
    ).show(truncate=False)


def _silver(options: Options) -> None:
    """Merge bronze into the silver history."""
    lake = _open_lakehouse(options)
    build_merge_report(lake, refresh_silver(lake, options.run_time, options.full)).show(
        truncate=False
    )


def _gold(options: Options) -> None:
    """Rebuild the gold tables and views."""
    lake = _open_lakehouse(options)
    refresh_gold(lake, options.run_time.date(), options.full)
    compute_gold_quality(lake).show(truncate=False)


def _bronze(options: Options) -> None:
    """Derive tables from bronze: quarantine invalid rows, deduplicate, or flatten all fields."""
    BRONZE_JOBS[options.job](_open_lakehouse(options))


def _history(options: Options) -> None:
    """Overwrite a silver table: repair its version history, or backfill it from bronze alone."""
    (resource,) = (
        resource for resource in RESOURCES if resource.silver_table == options.table
    )
    HISTORY_JOBS[options.job](_open_lakehouse(options), resource)


def _stream(options: Options) -> None:
    """Run a streaming job on the Parquet files that arrive in <inbox>/<table>."""
    lake, (job, source_tables) = _open_lakehouse(options), STREAM_JOBS[options.job]

    def read_stream(table: str) -> DataFrame:
        reader = lake.spark.readStream.schema(to_ddl(DECLARED_COLUMNS[table]))
        return reader.parquet(f"{options.inbox}/{table}")

    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    job(*map(read_stream, source_tables), lake=lake).trigger(
        **trigger
    ).start().awaitTermination()


def _check(options: Options) -> None:
    """List the expected tables; fail if a bronze or silver table is missing."""
    lake = _open_lakehouse(options)
    build_table_inventory(lake).show(truncate=False)
    lake.require(*BRONZE_TABLES, *SILVER_TABLES)


def _gaps(options: Options) -> None:
    """List the dates not covered by any successful fetch, including catch-up fetches."""
    lake = _open_lakehouse(options)
    fetches_df = with_polled_windows(lake.read(EXECUTION_LOG), lake.read(LANDED_PAGES))
    _write_or_show(find_coverage_gaps(fetches_df), options)


def _query(options: Options) -> None:
    """Run a named query without modifying the lakehouse."""
    query_kwargs = {
        name: getattr(options, name) for name in _get_query_defaults(options.query)
    }
    _write_or_show(
        options.query(build_session(), options.root, **query_kwargs), options
    )


def _sql(options: Options) -> None:
    """Run Spark SQL over all tables and views of the lakehouse."""
    lake = _open_lakehouse(options)
    for table in lake.tables():
        lake.read(table).createOrReplaceTempView(table)
    for view, table in VIEWS.items():
        if lake.exists(table):
            lake.read(table).createOrReplaceTempView(view)
    _write_or_show(lake.spark.sql(options.statement), options)


def _rebuild(options: Options) -> None:
    """Overwrite the bronze tables with the entries from an archive of page files."""
    rebuild_bronze(_open_lakehouse(options), options.archive)


def _erase(options: Options) -> None:
    """Erase patients and their records from the landed pages, bronze, silver and gold."""
    lake = _open_lakehouse(options)
    patients_df = lake.spark.read.parquet(options.patients)
    erase_patients(lake, patients_df, options.run_time.date()).orderBy(
        "layer", "resource_name"
    ).show()


def _queries(_: Options) -> None:
    """List the named queries."""
    for name, query in get_queries_by_name().items():
        print(f"{name:36}{query.__doc__.splitlines()[0]}")


def _get_query_defaults(query: Query) -> dict:
    return query.__kwdefaults__ or {}


def _open_lakehouse(options: Options) -> Lakehouse:
    return Lakehouse(build_session(), options.root, options.database)


def _read_landed_pages(lake: Lakehouse, options: Options) -> DataFrame:
    if not options.landing:
        return lake.read(LANDED_PAGES)
    days = [
        options.run_time.date() - timedelta(days_ago)
        for days_ago in range(options.landing_days)
    ]
    return read_landing_pages(lake.spark, options.landing, days)


def _write_or_show(df: DataFrame, options: Options) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=80)


def _parse_iso_time(text: str) -> datetime:
    try:
        return to_utc(datetime.fromisoformat(text))
    except ValueError:
        raise argparse.ArgumentTypeError(f"{text!r} is no ISO 8601 time") from None


def _build_parser() -> argparse.ArgumentParser:
    root_args, time_args, landing_args, full_args, output_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    root_args.add_argument("root", help="the lakehouse's folder, as a path or URI")
    lake_args = argparse.ArgumentParser(add_help=False, parents=[root_args])
    lake_args.add_argument(
        "--database", help="its catalog database (default: named after the folder)"
    )
    time_args.add_argument(
        "--run-time",
        type=_parse_iso_time,
        default=datetime.now(timezone.utc),
        help="ISO 8601, UTC without an offset (default: now); give a restart the same one",
    )
    landing_args.add_argument(
        "--landing", help="read pages from this folder instead of landed_pages"
    )
    landing_args.add_argument(
        "--landing-days",
        type=int,
        default=0,
        help="only its last so many days (default: all)",
    )
    full_args.add_argument(
        "--full", action="store_true", help="also redo what is marked as done"
    )
    output_args.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output_args.add_argument(
        "--rows", type=int, default=20, help="or print so many rows (default: 20)"
    )

    parser = argparse.ArgumentParser(prog="clinlake", description=__doc__)
    subparsers = parser.add_subparsers(metavar="command", required=True)

    def add_command(
        name: str, handler: Callable[[Options], None], *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    poll_parser = add_command("poll", _poll, lake_args, time_args)
    poll_parser.add_argument("servers", nargs="+", help="their base URLs")
    poll_parser.add_argument("--lookback-days", type=int, default=LOOKBACK_DAYS)
    poll_parser.add_argument("--page-size", type=int, default=PAGE_SIZE)
    poll_parser.add_argument(
        "--landing", help="also save the pages as files below this folder"
    )
    add_command("refresh", _refresh, lake_args, time_args, landing_args, full_args)
    add_command("ingest", _ingest, lake_args, time_args, landing_args)
    add_command("silver", _silver, lake_args, time_args, full_args)
    add_command("gold", _gold, lake_args, time_args, full_args)
    add_command("bronze", _bronze, lake_args).add_argument("job", choices=BRONZE_JOBS)
    history_parser = add_command("history", _history, lake_args)
    history_parser.add_argument("job", choices=HISTORY_JOBS)
    history_parser.add_argument("table", choices=SILVER_TABLES)
    stream_parser = add_command("stream", _stream, lake_args)
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument("inbox")
    stream_parser.add_argument(
        "--every", help="keep running, with a batch every '5 minutes' or so"
    )
    add_command("check", _check, lake_args)
    add_command("gaps", _gaps, lake_args, output_args)
    _add_query_subcommands(add_command("query", _query, root_args), output_args)
    add_command("queries", _queries)
    add_command("sql", _sql, lake_args, output_args).add_argument("statement")
    add_command("rebuild", _rebuild, lake_args).add_argument("archive")
    erase_parser = add_command("erase", _erase, lake_args, time_args)
    erase_parser.add_argument(
        "patients", help="a Parquet table with the column patient_id"
    )
    return parser


def _add_query_subcommands(
    query_parser: argparse.ArgumentParser, output_args: argparse.ArgumentParser
) -> None:
    """Add one subcommand per named query, with an option for each of its keyword arguments."""
    subparsers = query_parser.add_subparsers(
        metavar="name", required=True, help="see `clinlake queries`"
    )
    converters = {datetime: _parse_iso_time, date: date.fromisoformat}
    for name, query in get_queries_by_name().items():
        parser = subparsers.add_parser(
            name, parents=[output_args], description=query.__doc__
        )
        parser.set_defaults(query=query)
        for keyword, default in _get_query_defaults(query).items():
            parser.add_argument(
                f"--{keyword.replace('_', '-')}",
                type=converters.get(type(default), type(default)),
                default=default,
                help=f"default: {default}",
            )
