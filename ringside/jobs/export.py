"""Export consistent CSV snapshots of the marts for tools that cannot query the warehouse."""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.functions import struct_of
from ringside.functions.json import json_object
from ringside.functions.text import run_token
from ringside.functions.time import MINUTE, UTC_MICROS, utc_now
from ringside.jobs.scope import Scope
from ringside.models.freshness import recent_metrics
from ringside.models.scoring import Scoring
from ringside.operators.grouping import summarize_relations, max_timestamp, sum_by_key
from ringside.operators.joins import in_runs
from ringside.operators.skew import estimate_task_count
from ringside.plans.model_graph import Models, with_update_time
from ringside.plans.parallel import run_concurrently
from ringside.sources.files import FileSystemClient, unique_folder_name
from ringside.sources.scratch import stage
from ringside.sources.warehouse import Warehouse

RUN_SOURCES = [
    "match_leaderboard",
    "match_overview",
    "match_timeline",
    "server_health",
    "run_freshness",
]
METRIC_SOURCE = "recent_metrics"
SOURCES = [*RUN_SOURCES, METRIC_SOURCE]
METRIC_SPAN_SECONDS = 15 * MINUTE
NOTE = "This is a snapshot and not live. Its metrics describe the whole installation over the last 15 minutes."

# Use RFC 4180 quoting and disable trimming so that any text round-trips unchanged.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    **UTC_MICROS,
}


@dataclass(frozen=True)
class Snapshot:
    """An exported snapshot. `sources` maps each source name to a DataFrame that reads its exported files."""

    folder: str
    generated_at: datetime
    sources: dict[str, DataFrame]

    @cached_property
    def contents(self) -> DataFrame:
        """The row and run counts of each exported `source`."""
        return stage(summarize_relations(self.sources, "source"))

    def manifest(self, scope: Column) -> Column:
        """Build the manifest JSON expression. Expects one row count column per source, named after that source."""
        return json_object(
            scope=scope,
            snapshot_generated_at=F.lit(self.generated_at),
            row_counts=F.struct(*SOURCES),
            note=F.lit(NOTE),
        )


def _repartition_by_run(df: DataFrame) -> DataFrame:
    """Range-partition a materialized `df` by `run` across all cores, so only runs on a boundary span multiple files.

    A task opens one file per run in its partition, which costs far more than writing the rows.
    """
    num_partitions = max(
        estimate_task_count(df), df.sparkSession.sparkContext.defaultParallelism
    )
    return df.repartitionByRange(num_partitions, "run", F.xxhash64(*df.columns))


def _write_sources(
    warehouse: Warehouse,
    scope: Column,
    generated_at: datetime | None,
    by_run: bool,
    built: Models | None = None,
) -> Snapshot:
    spark = warehouse.spark
    folder = f"{warehouse.export_root}/{unique_folder_name()}"
    facts = warehouse.facts.read()
    metrics = warehouse.read("metric_samples")
    generated_at = generated_at or max_timestamp(facts, "processed_at") or utc_now()
    models = Models(
        facts, Scoring.in_warehouse(warehouse), scope=scope, now=generated_at
    ).keep("settled_matches")
    if built is not None:
        models.reuse(built, "settled_matches", "current_sessions", "server_windows")

    def write_source(name: str) -> DataFrame:
        if name == METRIC_SOURCE:
            df = recent_metrics(metrics, generated_at, METRIC_SPAN_SECONDS)
        else:
            df = with_update_time(getattr(models, name), generated_at)
        df = df.withColumn("snapshot_generated_at", F.lit(generated_at))
        path = f"{folder}/{name}"
        if by_run and name in RUN_SOURCES:
            repartitioned = _repartition_by_run(
                stage(df.withColumn("run", run_token()))
            )
            repartitioned.write.options(**CSV_OPTIONS).partitionBy("run").csv(path)
        else:
            df.write.options(**CSV_OPTIONS).csv(path)
        return spark.read.options(**CSV_OPTIONS).csv(
            path, df.schema, recursiveFileLookup=True
        )

    exported = run_concurrently(
        spark, [partial(write_source, name) for name in SOURCES]
    )
    return Snapshot(folder, generated_at, dict(zip(SOURCES, exported, strict=True)))


def export_snapshot(
    warehouse: Warehouse, scope: Scope, generated_at: datetime | None = None
) -> Snapshot:
    """Export the runs in `scope` to a new folder, with one subfolder per source and, last, `manifest.json`.

    Every row carries `snapshot_generated_at`, by default the time at which the newest fact was processed.
    """
    snapshot = _write_sources(warehouse, scope.condition(), generated_at, by_run=False)
    counts = snapshot.contents.groupBy().pivot("source", SOURCES).sum("row_count")
    scope_struct = struct_of(
        namespace=F.lit(scope.namespace or "*"), run_id=F.lit(scope.run_id or "*")
    )
    manifest = counts.select(snapshot.manifest(scope_struct)).first()[0]
    FileSystemClient(warehouse.spark, snapshot.folder).write_json(
        f"{snapshot.folder}/manifest.json", json.loads(manifest)
    )
    return snapshot


def export_each_run(
    warehouse: Warehouse, namespace: str, runs: DataFrame, built: Models | None = None
) -> DataFrame:
    """Export `runs` in one pass, partitioned by run. Returns each `run_id` with its `folder` and `rows`.

    A run's files go in the `run=<token>` partition of each source and of `manifests`. Metrics are global
    and written once. Pass models built from the current facts as `built` to avoid parsing the facts again.
    """
    snapshot = _write_sources(
        warehouse,
        Scope(namespace).condition() & in_runs(runs),
        None,
        by_run=True,
        built=built,
    )
    source_flags = (
        snapshot.sources[name].select("run_id", F.lit(True).alias(name))
        for name in RUN_SOURCES
    )
    metric_row_count = snapshot.sources[METRIC_SOURCE].select(F.count("*")).scalar()
    counts = stage(
        sum_by_key(["run_id"], runs.select("run_id"), *source_flags)
        .withColumns({METRIC_SOURCE: metric_row_count, "namespace": F.lit(namespace)})
        .withColumn("run", run_token())
    )

    def write_per_run(df: DataFrame, content: Column, folder: str) -> None:
        lines = _repartition_by_run(df).select("run", content)
        lines.write.mode("append").partitionBy("run").text(
            f"{snapshot.folder}/{folder}"
        )

    # A partitioned write creates no file for a run without rows, so write a header-only CSV for it.
    header_writers = [
        partial(
            write_per_run,
            counts.filter(F.col(name) == 0),
            F.lit(",".join(df.columns)),
            name,
        )
        for name, df in snapshot.sources.items()
        if name in RUN_SOURCES
    ]
    run_concurrently(warehouse.spark, header_writers)
    write_per_run(
        counts, snapshot.manifest(F.struct("namespace", "run_id")), "manifests"
    )
    return counts.select(
        "run_id",
        F.lit(snapshot.folder).alias("folder"),
        sum(map(F.col, SOURCES)).alias("rows"),
    )
