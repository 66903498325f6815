"""Plan how many parcels one driver can deliver tonight, and run the related reports."""

import argparse
import inspect
import logging
import os
import tomllib
from collections.abc import Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from parcelpace.catalog import QUERIES
from parcelpace.errors import (
    EmptyTrainingSetError,
    PublishError,
    SourceError,
    get_failure_reason,
)
from parcelpace.jobs.answer import SAMPLE_SIZE, RunResult
from parcelpace.jobs.backfill import capacity_backfill
from parcelpace.jobs.daily import LOCAL_ENV, run_daily
from parcelpace.jobs.stages import ESTIMATORS
from parcelpace.session import session_builder
from parcelpace.settings import Settings
from parcelpace.sources.database import Database, database_sources
from parcelpace.sources.snapshot import take_snapshot
from parcelpace.sources.tables import Source, open_sources
from parcelpace.streaming import alerts, ingest, planning, throughput
from parcelpace.streaming.live import read_arrivals, run_day_after_day

log = logging.getLogger(__name__)

PASSWORD_ENV_VAR = "PARCELPACE_DB_PASSWORD"
DATABASE_LIMITS = {
    "connect_timeout": "seconds allowed for opening a connection",
    "read_timeout": "seconds allowed for reading one slice of a table",
    "max_connections": "how many slices of a table are read at once",
}
LIVE_TABLES = {
    "timetable": ingest.DeduplicatedTimetable,
    "service_history": planning.LiveServiceHistory,
    "open_volume": planning.LiveOpenVolume,
    "capacity": planning.LiveCapacity.trained,
    "area_completions": throughput.LiveAreaCompletions,
    "delivery_sessions": throughput.LiveDeliverySessions,
    "overload_alerts": alerts.LiveOverloadAlerts,
    "late_parcels": alerts.LiveLateParcels,
}


def _build_source(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> Source:
    source = args.source
    if source.startswith("jdbc:"):
        limits = {name: getattr(args, f"db_{name}") for name in DATABASE_LIMITS}
        database = Database(
            source, args.db_user, os.environ.get(PASSWORD_ENV_VAR), **limits
        )
        source = database_sources(spark, database)
    return (
        take_snapshot(spark, source, args.snapshots, settings)
        if args.snapshots
        else source
    )


def _run_daily(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> bool:
    """Train, score and publish tonight's capacity report; print the result as JSON."""
    try:
        source = _build_source(spark, args, settings)
    except SourceError as error:
        result = RunResult(args.env, settings.run_date, settings.run_day, error=error)
        result.deliver(spark, args.target)
    else:
        result = run_daily(
            spark,
            source,
            args.target,
            settings,
            env=args.env,
            estimator=args.estimator,
            report_name=args.report_name,
            work=args.work,
            require_schedule=not args.schedule_optional,
            sample_size=args.sample_size,
        )
    print(result.to_json())
    return result.ok


def _run_backfill(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> bool:
    """Rebuild the capacity reports for past run dates."""
    source = _build_source(spark, args, settings)
    df = capacity_backfill(
        spark, source, settings, args.target, args.first_date, args.last_date
    )
    log.info("Wrote %d rows to %s", df.count(), args.target)
    return True


def _run_query(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> bool:
    """Run a catalog query, and show its result or write it to Parquet."""
    query = QUERIES[args.name]
    query_params = inspect.signature(query).parameters
    options = {"settings": settings, "target": args.target}
    options = {name: value for name, value in options.items() if name in query_params}
    df = query(spark, _build_source(spark, args, settings), **options)
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=40)
    return True


def _run_live(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> bool:
    """Run a streaming job that updates a table from new files in the inbox directory."""

    def start_query(settings: Settings) -> StreamingQuery:
        sources = open_sources(spark, _build_source(spark, args, settings))
        live_table = LIVE_TABLES[args.name](sources, args.target, settings)
        streams = [
            read_arrivals(spark, args.inbox, table) for table in live_table.inputs
        ]
        return live_table.start(*streams, every=args.every)

    run_day_after_day(start_query, settings)
    return True


def _build_common_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    add = parser.add_argument
    add("--source", required=True, help="a folder of <table>.parquet, or a JDBC URL")
    add(
        "--db-user",
        help=f"for a JDBC source; the password comes from {PASSWORD_ENV_VAR}",
    )
    for name, description in DATABASE_LIMITS.items():
        flag = f"--db-{name.replace('_', '-')}"
        default = getattr(Database, name)
        add(flag, type=int, default=default, help=f"{description}; default {default}")
    add(
        "--snapshots",
        help="read through the run date's snapshot in this folder; JDBC needs it",
    )
    add(
        "--run-time",
        type=datetime.fromisoformat,
        help="UTC unless it has an offset; default now",
    )
    add(
        "--rules",
        type=Path,
        help="a TOML file that overrides business rules and model settings",
    )
    add("--debug", action="store_true", help="log the first rows of every stage")
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="parcelpace", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the queries with what they compute.")
    actions = {
        "daily": _run_daily,
        "backfill": _run_backfill,
        "query": _run_query,
        "live": _run_live,
    }
    for name, action in actions.items():
        command = commands.add_parser(
            name, parents=[_build_common_parser()], help=action.__doc__
        )
        command.set_defaults(action=action)

    add = commands.choices["daily"].add_argument
    add("--target", required=True, help="the folder of reports")
    add("--report-name", help="default 'max'")
    add("--env", default=LOCAL_ENV, help="outside 'local', the answer includes samples")
    add("--estimator", choices=ESTIMATORS, default="boosted")
    add(
        "--work",
        help="keep finished stages here; a rerun with the same --run-time resumes",
    )
    add(
        "--schedule-optional",
        action="store_true",
        help="go on without the dispatch tables",
    )
    add("--sample-size", type=int, default=SAMPLE_SIZE)

    add = commands.choices["backfill"].add_argument
    add("--target", required=True, help="the table of past reports")
    add("--first-date", type=date.fromisoformat)
    add("--last-date", type=date.fromisoformat)

    add = commands.choices["query"].add_argument
    add("name", choices=QUERIES, metavar="name")
    add("--target", help="for a query that maintains a table: where that table is")
    add("--output", help="write the result to this new Parquet folder")

    add = commands.choices["live"].add_argument
    add("name", choices=LIVE_TABLES)
    add("--inbox", required=True, help="holds a folder for each arriving table")
    add(
        "--target", required=True, help="the folder for the job's checkpoint and tables"
    )
    add(
        "--every",
        help="such as '1 minute'; by default the job stops once it has caught up",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:29}{query.__doc__.splitlines()[0]}")
        return 0
    if args.source.startswith("jdbc:") and not args.snapshots:
        parser.error(
            "a JDBC source needs --snapshots, so that every pass reads the same rows"
        )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("parcelpace").setLevel(
        logging.DEBUG if args.debug else logging.INFO
    )
    try:
        rules = (
            tomllib.loads(args.rules.read_text(encoding="utf-8")) if args.rules else {}
        )
        settings = Settings.from_rules(args.run_time or datetime.now(UTC), rules)
    except (OSError, TypeError, ValueError) as error:
        parser.error(f"can't use {args.rules}: {error}")
    spark = session_builder(f"parcelpace {args.command}").getOrCreate()
    try:
        return 0 if args.action(spark, args, settings) else 1
    except (
        SourceError,
        EmptyTrainingSetError,
        PublishError,
        AnalysisException,
    ) as error:
        log.error("%s", get_failure_reason(error), exc_info=args.debug)
        return 1
