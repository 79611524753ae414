"""CLI command handlers. Each handler's docstring is used as its help text."""

from __future__ import annotations

from argparse import Namespace
from dataclasses import replace
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.dashboards import charts
from ringside.dashboards.datasets import METRIC_DATASETS, Datasets
from ringside.dashboards.filters import LIST_FILTERS, PERIOD_FILTERS, Filters
from ringside.jobs.archive import Archives, archive_warehouse
from ringside.jobs.backfill import backfill_leaderboard
from ringside.jobs.build import build_models, check_models, model_tables
from ringside.jobs.export import export_snapshot
from ringside.jobs.maintenance import Maintenance
from ringside.jobs.migrate import BASE_TABLES
from ringside.jobs.migrate import migrate as migrate_warehouse
from ringside.jobs.quarantine import quarantine_and_maintain
from ringside.jobs.reconcile import reconcile as reconcile_facts
from ringside.jobs.refresh import refresh_leaderboard
from ringside.jobs.replay import replay as replay_archives
from ringside.jobs.retirement import restore_runs, retire_runs
from ringside.jobs.scope import Scope
from ringside.jobs.status import run_smoke_check, build_status_report
from ringside.monitoring import collector
from ringside.monitoring.health import collect_health
from ringside.plans.model_graph import MODEL_NAMES, Models
from ringside.quality.suite import TESTS, run_suite
from ringside.schemas import LIVE_NAMESPACE, TABLE_SCHEMAS
from ringside.sources.brokers import Broker, KafkaBroker, TopicFolder
from ringside.sources.files import FileSystemClient
from ringside.sources.inputs import input_path, read_input
from ringside.sources.warehouse import Warehouse
from ringside.streaming import recovery
from ringside.streaming.ingest import Ingest, counter_totals
from ringside.streaming.live_marts import LIVE_MARTS
from ringside.streaming.progress import record_progress
from ringside.streaming.runner import StreamJob
from ringside.streaming.traffic import topic_traffic, create_traffic_monitor
from ringside.wire.lateness import Lateness


class Report(NamedTuple):
    """A command's output rows. The command fails if any row matches the SQL predicate `failure`."""

    rows: DataFrame
    failure: str | None = None


def _read_parquet(warehouse: Warehouse, table_name: str, path: str) -> DataFrame:
    return warehouse.spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)


def _create_broker(warehouse: Warehouse, args: Namespace) -> Broker:
    if args.kafka:
        return KafkaBroker(warehouse.spark, args.kafka)
    return TopicFolder(warehouse.spark, warehouse.topic_root)


def _resolve_scope(warehouse: Warehouse, args: Namespace) -> Scope:
    scope = Scope(args.namespace, args.run)
    return scope if args.all_runs else scope.latest_run(warehouse.facts.read())


def _run_stream(job: StreamJob, args: Namespace) -> None:
    if args.catch_up:
        job.catch_up()
    else:
        job.run()


def migrate(warehouse: Warehouse, args: Namespace) -> Report:
    """Create missing tables and fill in the default scoring."""
    for name in BASE_TABLES if args.adopt else ():
        if FileSystemClient(warehouse.spark, args.adopt).exists(
            path := input_path(args.adopt, name)
        ):
            warehouse.table(name).create(path)
    return Report(migrate_warehouse(warehouse))


def ingest(warehouse: Warehouse, args: Namespace) -> Report:
    """Stream the event topics into the fact table, publishing the job's own offsets and metrics."""
    broker = _create_broker(warehouse, args)
    lateness = Lateness(args.disorder_seconds, args.lateness_seconds)
    if args.from_commits is not None:
        warehouse_polls = warehouse.read("offset_polls")
        polls = (
            _read_parquet(warehouse, "offset_polls", args.from_commits)
            if args.from_commits
            else warehouse_polls
        )
        broker = broker.starting_at(
            recovery.record_recovery(warehouse, recovery.start_offsets(polls))
        )
    batch_options = {
        "flush_seconds": args.flush_seconds,
        "batch_bytes": args.batch_bytes,
    }
    ingestion = Ingest(warehouse, broker, lateness, name=args.name, **batch_options)
    job = ingestion.job()
    record_progress(ingestion, job)
    _run_stream(job, args)
    return Report(counter_totals(warehouse))


def backfill(warehouse: Warehouse, args: Namespace) -> Report:
    """Ingest stored broker records, admit all late facts and publish the leaderboard."""
    return Report(
        backfill_leaderboard(
            warehouse, _read_parquet(warehouse, "wire_records", args.records)
        )
    )


def recover(warehouse: Warehouse, args: Namespace) -> Report:
    """Ingest stored broker records from the committed offsets on. Fails if offsets had expired."""
    records = _read_parquet(warehouse, "wire_records", args.records)
    polls = _read_parquet(warehouse, "offset_polls", args.polls)
    return Report(
        recovery.resume_from_commits(warehouse, records, polls),
        failure="expired_offsets > 0",
    )


def live(warehouse: Warehouse, args: Namespace) -> Report:
    """Keep a mart current as facts are added and corrected."""
    _run_stream(LIVE_MARTS[args.mart](warehouse, warehouse.facts.follow()), args)
    return Report(warehouse.read(args.mart))


def traffic(warehouse: Warehouse, args: Namespace) -> Report:
    """Measure the records per minute on each event topic."""
    _run_stream(
        create_traffic_monitor(warehouse, _create_broker(warehouse, args).stream()),
        args,
    )
    return Report(topic_traffic(warehouse))


def status(warehouse: Warehouse, args: Namespace) -> Report:
    """Show the matches and freshness of a run."""
    return Report(
        build_status_report(warehouse.facts.read(), Scope(args.namespace, args.run))
    )


def smoke(warehouse: Warehouse, args: Namespace) -> Report:
    """Check that a run has finished completely and consistently."""
    return Report(
        run_smoke_check(warehouse.facts.read(), _resolve_scope(warehouse, args)),
        failure="NOT passed",
    )


def reconcile(warehouse: Warehouse, args: Namespace) -> Report:
    """Admit the pending late facts of a run."""
    return Report(reconcile_facts(warehouse.facts, _resolve_scope(warehouse, args)))


def archive(warehouse: Warehouse, args: Namespace) -> Report:
    """Archive a run and show its manifest."""
    return Report(
        archive_warehouse(warehouse, _resolve_scope(warehouse, args)).manifests
    )


def verify(warehouse: Warehouse, args: Namespace) -> Report:
    """Check archives against their manifests."""
    return Report(
        Archives(warehouse.spark, warehouse.archive_root, args.archives).verify(),
        failure="verdict != 'ok'",
    )


def retire(warehouse: Warehouse, args: Namespace) -> Report:
    """Archive old runs, verify the archives and remove the runs from the fact table."""
    run_states = retire_runs(
        warehouse, Scope(args.namespace, args.run), timedelta(hours=args.age_hours)
    )
    return Report(run_states, failure="state = 'archive_failed'")


def restore(warehouse: Warehouse, args: Namespace) -> Report:
    """Put archived runs back into the fact table as they were."""
    archives = Archives(warehouse.spark, warehouse.archive_root, args.archives)
    return Report(
        restore_runs(warehouse.facts, archives, Scope(args.namespace, args.run)),
        failure="verdict != 'ok'",
    )


def replay(warehouse: Warehouse, args: Namespace) -> Report:
    """Send archives to the event topics again, in a fresh replay namespace."""
    archives = Archives(warehouse.spark, warehouse.archive_root, args.archives)
    replay_archives(
        archives, args.into, warehouse.facts.read(), _create_broker(warehouse, args)
    )
    return Report(archives.manifests.selectExpr("run_id", "rows AS delivered"))


def export(warehouse: Warehouse, args: Namespace) -> Report:
    """Write the marts of a run as a CSV snapshot."""
    snapshot = export_snapshot(warehouse, _resolve_scope(warehouse, args))
    return Report(snapshot.contents.withColumn("folder", F.lit(snapshot.folder)))


def build(warehouse: Warehouse, args: Namespace) -> Report:
    """Publish all models as tables and test them."""
    return Report(
        check_models(warehouse, build_models(warehouse)), failure="NOT passed"
    )


def check(warehouse: Warehouse, args: Namespace) -> Report:
    """Run all data tests on the facts as they are, or show the rows that violate one of them."""
    if args.test:
        return Report(TESTS[args.test](Models.of(warehouse)), failure="true")
    return Report(run_suite(Models.of(warehouse)), failure="NOT passed")


def refresh(warehouse: Warehouse, args: Namespace) -> Report:
    """Update the published leaderboard for the matches that have changed since it was written."""
    models = Models.of(warehouse)
    return Report(
        refresh_leaderboard(
            warehouse.table("match_leaderboard"), models.facts, models.scoring
        )
    )


def batch(warehouse: Warehouse, args: Namespace) -> Report:
    """Run a maintenance batch for the latest live run, or one step of it."""
    maintenance = Maintenance(warehouse, export=not args.no_export)
    steps = (
        maintenance.run_step(args.batch_id, args.step)
        if args.step
        else maintenance.run(args.batch_id)
    )
    return Report(steps, failure="batch_status = 'failed'")


def quarantine(warehouse: Warehouse, args: Namespace) -> Report:
    """Move the runs that fail a data test out of the fact table, then run a maintenance batch."""
    return Report(
        quarantine_and_maintain(warehouse, args.batch_id),
        failure="batch_status = 'failed'",
    )


def resume(warehouse: Warehouse, args: Namespace) -> Report:
    """Continue all maintenance batches that stopped or failed."""
    batches = Maintenance(warehouse, export=not args.no_export).resume()
    return Report(
        batches.filter("status_before != 'success'"), failure="status_after = 'failed'"
    )


def collect(warehouse: Warehouse, args: Namespace) -> Report:
    """Add scrapes, or else the gauges of the warehouse's own tables, to the metric table."""
    metrics_table = warehouse.table("metric_samples")
    if args.scrapes:
        collector.collect(
            metrics_table, _read_parquet(warehouse, "scrape_samples", args.scrapes)
        )
    else:
        collector.collect_store_gauges(
            metrics_table, warehouse.facts.read(), warehouse.read("rejections")
        )
    return Report(Datasets.of(warehouse)["metric_current"])


def health(warehouse: Warehouse, args: Namespace) -> Report:
    """Collect the gauges of broker, processor, store and monitor, and whether each of them answered."""

    def read_table(name: str) -> DataFrame:
        is_warehouse_table = (
            name in ("raw_events", "rejections") or warehouse.table(name).exists
        )
        return (
            warehouse.read(name)
            if is_warehouse_table
            else read_input(warehouse.spark, args.readings, name)
        )

    return Report(collect_health(warehouse.table("metric_samples"), read_table))


def chart(warehouse: Warehouse, args: Namespace) -> Report:
    """Show the data of a dashboard chart, by default for the latest live run."""
    filters = Filters(
        **{
            name: value
            for name in LIST_FILTERS + PERIOD_FILTERS
            if (value := getattr(args, name))
        }
    )
    if not filters.run_id and charts.CHARTS[args.chart].dataset not in METRIC_DATASETS:
        filters = replace(
            filters,
            run_id=[Scope(LIVE_NAMESPACE).latest_run(warehouse.facts.read()).run_id],
        )
    return Report(
        charts.chart(Datasets.of(warehouse, filters.run_id), args.chart, filters)
    )


def sql(warehouse: Warehouse, args: Namespace) -> Report:
    """Run SQL over the stored tables together with the current models, the built ones or the dashboard datasets."""
    tables = {name: warehouse.read(name) for name in BASE_TABLES}
    if args.over == "built":
        tables |= model_tables(warehouse)
    elif args.over == "datasets":
        Datasets.of(warehouse).publish()
    elif referenced_models := [
        name for name in MODEL_NAMES if name in args.statement.lower()
    ]:
        Models.of(warehouse).publish(*referenced_models)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return Report(warehouse.spark.sql(args.statement))


def compact(warehouse: Warehouse, args: Namespace) -> Report:
    """Merge the small files that streaming has left in a table. Queries that are reading it then may fail."""
    return Report(
        warehouse.spark.range(1).select(
            F.lit(warehouse.table(args.table).compact()).alias("rows_moved")
        )
    )
