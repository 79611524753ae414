"""Run streaming queries with checkpointing and automatic restarts on failure."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ringside.errors import ConcurrentWriteError
from ringside.sources.publishing import noticing_conflicts
from ringside.sources.scratch import scratch_scope
from ringside.sources.spool import Backlog
from ringside.sources.table import Table

log = logging.getLogger(__name__)

TRIGGER_INTERVAL_SECONDS = 0.5
MONITOR_INTERVAL_SECONDS = 10
MAINTENANCE_INTERVAL_BATCHES = 30

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


class BatchKey(NamedTuple):
    """Uniquely identifies a micro-batch of a streaming query."""

    query_id: str
    batch_id: int

    def stamped(self, df: DataFrame) -> DataFrame:
        """Add the `query_id` and `batch_id` columns to `df`."""
        return df.withColumns(
            {name: F.lit(value) for name, value in self._asdict().items()}
        )

    def follows(self) -> Column:
        """Return a predicate for rows written by earlier batches, excluding previous attempts of this batch."""
        return F.col("batch_id") < self.batch_id

    def append_once(self, table: Table, df: DataFrame) -> None:
        """Idempotently append `df`, tagged with this batch key, so that retrying the batch adds no duplicates."""
        existing_df = table.read().filter(F.col("batch_id") == self.batch_id)
        table.append(self.stamped(df).join(existing_df, list(self._fields), "anti"))


@dataclass(frozen=True)
class RestartPolicy:
    """The maximum number of restarts for a failed job and the delay before each one."""

    restarts: int = 10
    pause_seconds: float = 10


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, partitions: int
) -> Iterator[None]:
    """Temporarily set the shuffle partition count. Queries copy the session config at startup, so it can then be restored."""
    previous_value = spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)
    spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, partitions)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, previous_value)


@dataclass
class StreamJob:
    """Calls `apply`, which must be idempotent, on each micro-batch of the streaming DataFrame `rows`.

    `folder` is the checkpoint directory. Store any other job state there too, so both share the same lifecycle.
    `upkeep` lists maintenance tasks, such as small-file compaction, that run periodically after a batch.
    `flush_seconds` is the trigger interval. `watcher` is a monitoring callback, invoked periodically with the query.
    `state_partitions` is fixed when the query first starts and defaults to the session's shuffle partition count.
    """

    rows: DataFrame
    apply: Callable[[DataFrame, BatchKey], None]
    folder: str
    output_mode: str = "append"
    upkeep: list[Callable[[], object]] = field(default_factory=list)
    policy: RestartPolicy = field(default_factory=RestartPolicy)
    watcher: Callable[[StreamingQuery], None] = lambda query: None
    state_partitions: int | None = None
    flush_seconds: float = TRIGGER_INTERVAL_SECONDS
    failures: int = field(default=0, init=False)

    def start(self, flush_seconds: float) -> StreamingQuery:
        """Start the query in the background, resuming from any existing checkpoint. Every batch is checkpointed."""
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .foreachBatch(self._handle)
            .option("checkpointLocation", self.folder)
            .trigger(processingTime=f"{round(flush_seconds * 1000)} milliseconds")
        )
        if self.state_partitions is None:
            return writer.start()
        with _override_shuffle_partitions(
            self.rows.sparkSession, self.state_partitions
        ):
            return writer.start()

    def run(self, interval_seconds: float = MONITOR_INTERVAL_SECONDS) -> None:
        """Run the job, monitoring it every `interval_seconds`, until it is stopped or exceeds the restart limit."""

        def monitor(query: StreamingQuery) -> None:
            while not query.awaitTermination(interval_seconds):
                try:
                    self._watch(query)
                except Exception:
                    log.exception("watching %s failed; the job goes on", self.folder)

        self._supervise(monitor, self.flush_seconds)

    def catch_up(self, backlog: Backlog | None = None) -> None:
        """Process all available input, followed by any pending `backlog` deliveries, then stop."""

        def drain(query: StreamingQuery) -> None:
            while True:
                query.processAllAvailable()
                self._watch(query)
                if backlog is None or not backlog.waiting:
                    return
                backlog.release_next()

        if backlog is not None and self.output_mode == "update":
            # Every batch checkpoints every state partition, so default to the number of tasks per delivery.
            self.state_partitions = self.state_partitions or backlog.tasks
        self._supervise(drain, flush_seconds=0)

    def _supervise(
        self, await_query: Callable[[StreamingQuery], None], flush_seconds: float
    ) -> None:
        while True:
            query = self.start(flush_seconds)
            try:
                return await_query(query)
            except StreamingQueryException:
                self.failures += 1
                if self.failures > self.policy.restarts:
                    raise
                log.warning(
                    "%s failed; restart %d of %d follows",
                    self.folder,
                    self.failures,
                    self.policy.restarts,
                )
            finally:
                query.stop()
            time.sleep(self.policy.pause_seconds)

    def _watch(self, query: StreamingQuery) -> None:
        with scratch_scope(self.rows.sparkSession):
            self.watcher(query)

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = self.rows.sparkSession
        batch_key = BatchKey(
            spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id
        )
        with scratch_scope(spark):
            try:
                with noticing_conflicts():
                    self.apply(batch_df, batch_key)
            except ConcurrentWriteError:
                # Write conflict with another job, such as reconciliation. Retry once without using up a restart.
                self.apply(batch_df, batch_key)
            if (batch_id + 1) % MAINTENANCE_INTERVAL_BATCHES == 0:
                self._keep_up()

    def _keep_up(self) -> None:
        for task in self.upkeep:
            try:
                task()
            except ConcurrentWriteError as conflict:
                log.info("upkeep is left for next time: %s", conflict)
