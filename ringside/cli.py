"""The command line. It exits with 1 if a job was refused or a check did not pass."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringside import commands
from ringside.catalog import discover_queries
from ringside.commands import Report
from ringside.dashboards.charts import CHARTS
from ringside.dashboards.filters import LIST_FILTERS, PERIOD_FILTERS
from ringside.errors import ChecksFailed, RingsideError
from ringside.functions.time import UTC_MICROS
from ringside.jobs.ledger import STEPS
from ringside.jobs.retirement import DEFAULT_AGE
from ringside.quality.suite import TESTS
from ringside.schemas import LIVE_NAMESPACE
from ringside.session import build_session
from ringside.sources.scratch import stage
from ringside.sources.warehouse import Warehouse
from ringside.streaming.live_marts import LIVE_MARTS
from ringside.streaming.runner import TRIGGER_INTERVAL_SECONDS
from ringside.wire.lateness import DEFAULT_LATENESS


def _instant(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="ringside", description="Match and server telemetry on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        name: str, summary: str, run: Callable[[SparkSession, Namespace], Report]
    ) -> ArgumentParser:
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.add_argument(
            "--output",
            help="write all result rows to this new Parquet folder instead of printing",
        )
        command.add_argument(
            "--show",
            type=int,
            default=100,
            help="print at most this many rows (default: 100)",
        )
        command.set_defaults(execute=run)
        return command

    def job(function: Callable[[Warehouse, Namespace], Report]) -> ArgumentParser:
        def run(spark: SparkSession, args: Namespace) -> Report:
            return function(Warehouse(spark, args.root), args)

        command = add(function.__name__, function.__doc__, run)
        command.add_argument(
            "root", metavar="WAREHOUSE", help="the folder of the warehouse"
        )
        return command

    query = add(
        "query",
        "Run a ready-made query over a folder of Parquet tables.",
        lambda spark, args: Report(discover_queries()[args.name](spark, args.data)),
    )
    query.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    query.add_argument(
        "data",
        metavar="DATA",
        help="the folder that holds each table as <name>.parquet",
    )

    job(commands.migrate).add_argument(
        "--adopt", metavar="DATA", help="start new tables as those of this folder"
    )

    ingest, live, traffic, replay = map(
        job, (commands.ingest, commands.live, commands.traffic, commands.replay)
    )
    ingest.add_argument(
        "--name",
        default="ingest",
        help="the saved progress to use; a new name starts afresh",
    )
    ingest.add_argument(
        "--from-commits",
        nargs="?",
        const="",
        metavar="POLLS",
        help="resume at commits, by default its own",
    )
    ingest.add_argument(
        "--flush-seconds",
        type=float,
        default=TRIGGER_INTERVAL_SECONDS,
        help="how often a batch starts",
    )
    ingest.add_argument(
        "--batch-bytes",
        type=int,
        help="the most that a batch reads (default: 128 MiB per core)",
    )
    ingest.add_argument(
        "--disorder-seconds", type=float, default=DEFAULT_LATENESS.disorder_seconds
    )
    ingest.add_argument(
        "--lateness-seconds", type=float, default=DEFAULT_LATENESS.allowed_seconds
    )
    live.add_argument("mart", choices=LIVE_MARTS)
    replay.add_argument("archives", help="a folder inside the warehouse's archive root")
    replay.add_argument("--into", required=True, metavar="NAMESPACE")
    for command in (ingest, live, traffic):
        command.add_argument(
            "--catch-up", action="store_true", help="stop when nothing is left to read"
        )
    for command in (ingest, traffic, replay):
        command.add_argument(
            "--kafka",
            metavar="SERVERS",
            help="use Kafka instead of the warehouse's topic folder",
        )

    backfill = job(commands.backfill)
    recover = job(commands.recover)
    for command in (backfill, recover):
        command.add_argument("records", help="Parquet data of wire records")
    recover.add_argument("polls", help="Parquet data of offset polls")

    for function in (
        commands.status,
        commands.smoke,
        commands.reconcile,
        commands.archive,
        commands.export,
    ):
        command = job(function)
        command.add_argument("--namespace", default=LIVE_NAMESPACE)
        command.add_argument(
            "--run", help="default: the namespace's most recently processed run"
        )
        if function is not commands.status:
            command.add_argument(
                "--all-runs",
                action="store_true",
                help="take every run of the namespace",
            )

    job(commands.verify).add_argument(
        "archives", nargs="?", help="default: all archives of the warehouse"
    )
    retire = job(commands.retire)
    restore = job(commands.restore)
    retire.add_argument(
        "--age-hours", type=float, default=DEFAULT_AGE / timedelta(hours=1)
    )
    restore.add_argument(
        "archives", nargs="?", help="default: all archives of the warehouse"
    )
    for command in (retire, restore):
        command.add_argument("--namespace", help="default: all")
        command.add_argument("--run", help="default: all")

    job(commands.build)
    job(commands.check).add_argument(
        "--test", choices=TESTS, metavar="NAME", help="one of: %(choices)s"
    )
    job(commands.refresh)
    job(commands.collect).add_argument(
        "scrapes", nargs="?", help="Parquet data of scraped readings"
    )
    job(commands.health).add_argument(
        "readings", metavar="DATA", help="the folder that holds the polls and scrapes"
    )
    job(commands.quarantine).add_argument("batch_id", nargs="?")

    batch = job(commands.batch)
    resume = job(commands.resume)
    batch.add_argument("batch_id")
    batch.add_argument("--step", choices=STEPS)
    for command in (batch, resume):
        command.add_argument("--no-export", action="store_true")

    chart = job(commands.chart)
    chart.add_argument(
        "chart", choices=CHARTS, metavar="CHART", help="one of: %(choices)s"
    )
    for name in LIST_FILTERS:
        chart.add_argument(f"--{name.replace('_', '-')}", action="append")
    for name in PERIOD_FILTERS:
        chart.add_argument(
            f"--{name.replace('_', '-')}",
            nargs=2,
            type=_instant,
            metavar=("FROM", "TO"),
        )

    sql = job(commands.sql)
    sql.add_argument("statement")
    sql.add_argument(
        "--over", choices=["current", "built", "datasets"], default="current"
    )

    job(commands.compact).add_argument("table", nargs="?", default="raw_events")
    return parser


def _print_rows(rows: DataFrame, most: int) -> None:
    lines = rows.select(
        F.to_json(F.struct("*"), {**UTC_MICROS, "ignoreNullFields": "false"})
    ).take(most + 1)
    for (line,) in lines[:most]:
        print(line)
    if len(lines) > most:
        print(
            f"only the first {most} rows are shown; use --output for all of them",
            file=sys.stderr,
        )


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command, print its rows as JSON lines, and return the exit status."""
    args = build_parser().parse_args(arguments)
    try:
        rows, failure = args.execute(spark or build_session(), args)
        rows = stage(rows) if failure else rows
        if args.output:
            rows.write.parquet(args.output)
        else:
            _print_rows(rows, args.show)
        if failure and (failures := rows.filter(failure).count()):
            raise ChecksFailed(f"{failures} of the rows report a failure")
    except (RingsideError, AnalysisException) as error:
        print(f"ringside: {error}", file=sys.stderr)
        return 1
    return 0
