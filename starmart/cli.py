"""Command-line interface with one subcommand per job. Run `python -m starmart --help` for the list."""

import argparse
import importlib
import inspect
import logging
import os
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from starmart.attendance.questions import answer_questions
from starmart.attendance.records import (
    ATTENDANCE_SCHEMA,
    ID_COLUMNS,
    load_parsed,
    read_parsed_csv,
)
from starmart.changes import snapshots, star, students, subscriptions, updates
from starmart.dashboard import breakdowns, charts
from starmart.dashboard.publishing import publish_warehouse
from starmart.graph import jobs as graph
from starmart.plans.stages import StageError, stage
from starmart.rosters.files import FILES_SCHEMA, ingest
from starmart.session import build_session
from starmart.sources.datasets import load, load_all, store
from starmart.streaming.check_ins import (
    AttendedEdges,
    DailyModuleAttendance,
    AttendanceStreaks,
)
from starmart.streaming.job import StreamJob, read_file_stream
from starmart.streaming.matches import UpdatesWithCheckIns
from starmart.streaming.rosters import RosterTotals
from starmart.streaming.updates import CountryKpis, SubscriptionState
from starmart.warehouse import jobs as warehouse

Query = Callable[[SparkSession, str], DataFrame]

PASSWORD_ENV_VAR = "STARMART_DB_PASSWORD"

_QUERY_MODULES = (
    "warehouse.queries",
    "warehouse.steps",
    "rosters.queries",
    "quality.queries",
    "changes.queries",
    "dashboard.queries",
    "attendance.queries",
    "graph.queries",
    "graph.steps",
    "sketches.queries",
    "models.queries",
)
_STREAMS = ("rosters", "edges", "modules", "spells", "state", "countries", "matches")


def named_queries() -> dict[str, Query]:
    """Return all queries that run over a data set folder, keyed by name."""
    modules = [importlib.import_module(f"starmart.{name}") for name in _QUERY_MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def refresh_star(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the star in a catalog schema from a CSV extract."""
    warehouse.refresh_star(
        spark, args.csv, args.schema, args.whole_keys, args.date_format
    )


def export_flat(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the star and export it as one flat CSV data set."""
    warehouse.export_flat_csv(
        spark,
        args.csv,
        args.schema,
        args.out,
        args.whole_keys,
        args.date_format,
        args.dashboard_headers,
    )


def export_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the five stored tables as CSV, and print their control totals."""
    _print(
        warehouse.export_star_tables(
            spark, args.schema, args.out, args.dashboard_headers
        )
    )


def load_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the star in a relational database, and print its control totals."""
    raw = warehouse.read_extract(spark, args.csv)
    _print(
        warehouse.load_star_database(
            raw,
            _connection_options(args),
            args.whole_keys,
            args.date_format,
            "decimal(38, 0)",
        )
    )


def export_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the five tables of a relational database as CSV, and print their control totals."""
    _print(
        warehouse.export_database_tables(
            spark, _connection_options(args), args.out, args.dashboard_headers
        )
    )


def refresh_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the star, its flat rows, the chart tables and the cube."""
    raw = warehouse.read_extract(spark, args.csv)
    charts.refresh_dashboard(
        raw, args.schema, args.out, args.whole_keys, args.date_format
    )
    with stage("cube"):
        breakdowns.refresh_cube(raw, args.out, args.date_format)


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the star in a catalog schema, with all exports and chart tables from the same build."""
    _print(
        publish_warehouse(
            spark, args.csv, args.schema, args.out, args.whole_keys, args.date_format
        )
    )


def publish_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the star in a relational database, with all exports and chart tables from the same build."""
    _print(
        publish_warehouse(
            spark,
            args.csv,
            _connection_options(args),
            args.out,
            args.whole_keys,
            args.date_format,
        )
    )


def ingest_rosters(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest a data set's roster files into one raw table, and list the rejected files."""
    ingest(load(spark, args.data, "subscription_files"), args.out)


def apply_updates(spark: SparkSession, args: argparse.Namespace) -> None:
    """Quarantine invalid updates, then update subscriptions, students, their history and snapshots."""
    raw = load(spark, args.data, "raw_subscriptions")
    with stage("quarantine"):
        updates.quarantine(load(spark, args.data, "subscription_updates"), args.out)
        accepted = load(spark, args.out, updates.ACCEPTED_TABLE)
    with stage("subscriptions"):
        subscriptions.upsert_subscriptions(raw, accepted, args.out)
    with stage("students"):
        students.extend_dim_student(raw, accepted, args.out)
        students.store_profile_history(accepted, args.out)
    with stage("snapshots"):
        snapshots.store_month_end_snapshots(accepted, args.out, args.month)


def update_star(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a data set's updates to the stored star, seeding it from the extract if needed."""
    star.update_star(
        *load_all(spark, args.data, "raw_subscriptions", "subscription_updates"),
        args.out,
    )


def load_graph(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load student, session and attendance CSV files into the stored graph."""
    graph.load_attendance_graph(
        spark, args.students, args.sessions, args.attendance, args.out
    )


def merge_attendance(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the edges from an incremental attendance CSV file into the stored graph."""
    with stage("extract"):
        attendance_batch = read_parsed_csv(spark, args.attendance, *ID_COLUMNS)
    graph.GraphStore(spark, args.out).merge_attendance(attendance_batch)


def ask(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer the five attendance questions from the three CSV inputs, and store the answers."""
    answers = answer_questions(
        spark, args.students, args.sessions, args.attendance, args.student
    )
    store(answers, args.out, "attendance_answers")


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates a table from Parquet files arriving in the inbox folder."""
    job, source = _build_stream_job(spark, args)
    job.start(source, args.every).awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query over a data set, and store the result or print its first rows."""
    result = named_queries()[args.name](spark, args.data)
    if args.store_in:
        store(result, args.store_in, args.name)
    else:
        _print(result)


def _print(df: DataFrame) -> None:
    df.show(60, truncate=60)


def _connection_options(args: argparse.Namespace) -> dict[str, str | None]:
    password = os.environ.get(PASSWORD_ENV_VAR)
    return {
        "url": args.url,
        "user": args.user,
        "password": password,
        "schema": args.schema,
    }


def _build_stream_job(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[StreamJob, DataFrame]:
    def read_stream(table: str, schema: str) -> DataFrame:
        return read_file_stream(
            spark, f"{args.inbox}/{table}", schema, args.files_per_batch
        )

    def read_check_ins() -> DataFrame:
        return read_stream("attendance", ATTENDANCE_SCHEMA)

    def read_updates() -> DataFrame:
        return read_stream("subscription_updates", updates.UPDATES_SCHEMA)

    def load_static_tables(*tables: str) -> list[DataFrame]:
        return load_parsed(spark, args.data, *tables)

    match args.job:
        case "rosters":
            return RosterTotals(spark, args.out), read_stream(
                "subscription_files", FILES_SCHEMA
            )
        case "edges":
            return (
                AttendedEdges(
                    spark, args.out, *load_static_tables("students", "sessions")
                ),
                read_check_ins(),
            )
        case "modules":
            return (
                DailyModuleAttendance(spark, args.out, *load_static_tables("sessions")),
                read_check_ins(),
            )
        case "spells":
            return AttendanceStreaks(spark, args.out), read_check_ins()
        case "state":
            return SubscriptionState(spark, args.out), read_updates()
        case "countries":
            kpis = CountryKpis(spark, args.out)
            kpis.seed(load(spark, args.data, "raw_subscriptions"))
            return kpis, read_updates()
        case _:
            join_job = UpdatesWithCheckIns(
                spark, args.out, *load_static_tables("students")
            )
            return join_job, join_job.both_streams(read_updates(), read_check_ins())


def _build_parser() -> argparse.ArgumentParser:
    def required(description: str) -> dict:
        return {"required": True, "help": description}

    arguments = {
        "--csv": required("the extract: a CSV file or a folder of them"),
        "--schema": required("the schema that holds the star"),
        "--out": required("the folder under which tables are written"),
        "--data": required("a data set folder with one <table>.parquet per raw table"),
        "--students": required("the student list as CSV"),
        "--sessions": required("the session list as CSV"),
        "--attendance": required("attendance as CSV"),
        "--student": required("the name whose sessions are listed"),
        "--inbox": required("a folder with one subfolder of arriving files per table"),
        "--url": required("a JDBC URL"),
        "--user": required(
            f"the database user, whose password is read from ${PASSWORD_ENV_VAR}"
        ),
        "--whole-keys": {
            "action": "store_true",
            "help": "make exactly one fact of each row",
        },
        "--dashboard-headers": {
            "action": "store_true",
            "help": "write StudentID rather than student_id",
        },
        "--date-format": {
            "action": "append",
            "default": [],
            "help": "a further date pattern",
        },
        "--month": {
            "type": date.fromisoformat,
            "help": "replace only this day's monthly snapshot",
        },
        "--every": {"help": "keep running at an interval such as '5 minutes'"},
        "--files-per-batch": {"type": int, "default": 1000},
        "--store-in": {"help": "a folder to store the result in"},
        "job": {"choices": _STREAMS},
        "name": {
            "choices": sorted(named_queries()),
            "metavar": "name",
            "help": "one of %(choices)s",
        },
    }
    commands = {
        refresh_star: "--csv --schema --whole-keys --date-format",
        export_flat: "--csv --schema --out --whole-keys --date-format --dashboard-headers",
        export_tables: "--schema --out --dashboard-headers",
        load_database: "--csv --url --user --schema --whole-keys --date-format",
        export_database: "--url --user --schema --out --dashboard-headers",
        refresh_dashboard: "--csv --schema --out --whole-keys --date-format",
        publish: "--csv --schema --out --whole-keys --date-format",
        publish_database: "--csv --url --user --schema --out --whole-keys --date-format",
        ingest_rosters: "--data --out",
        apply_updates: "--data --out --month",
        update_star: "--data --out",
        load_graph: "--students --sessions --attendance --out",
        merge_attendance: "--attendance --out",
        ask: "--students --sessions --attendance --student --out",
        stream: "job --inbox --data --out --every --files-per-batch",
        query: "name --data --store-in",
    }

    parser = argparse.ArgumentParser(
        prog="starmart", description="Subscription and attendance jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arg_names in commands.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for name in arg_names.split():
            subparser.add_argument(name, **arguments[name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (StageError, PySparkException) as error:
        print(f"starmart: {error}", file=sys.stderr)
        return 1
    return 0
