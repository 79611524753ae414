"""Directory-based streaming sources that stand in for a topic: for backfills, replays and brokerless deployments."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringside.operators.skew import (
    FULL_TASK_BYTES,
    can_write_without_shuffle,
    estimate_input_bytes,
    is_small,
    estimate_task_count,
)
from ringside.sources.files import (
    ZSTD_OPTIONS,
    FileSystemClient,
    Schema,
    unique_folder_name,
    write_parquet,
)
from ringside.sources.scratch import stage, staging_path

# Spark's size estimate for a source of unknown size is well above this threshold.
_UNKNOWN_SIZE = 2**62


def default_batch_bytes(spark: SparkSession) -> int:
    """Return the micro-batch size in bytes that gives each core one full task."""
    return FULL_TASK_BYTES * spark.sparkContext.defaultParallelism


def _repartition_by_range(
    rows: DataFrame, order: Sequence[str], num_partitions: int
) -> DataFrame:
    # Break ties on the input partition ID so that heavily duplicated rows do not skew a single partition.
    return (
        rows.withColumn("_task", F.spark_partition_id())
        .repartitionByRange(num_partitions, *order, "_task")
        .drop("_task")
    )


def _with_delivery_number(
    rows: DataFrame, order: Sequence[str], num_deliveries: int, num_tasks: int
) -> DataFrame:
    """Add a `delivery` number column. For large inputs, only the `order` columns are shuffled to find range bounds."""
    delivery_number = F.floor(F.spark_partition_id() / num_tasks)
    if not can_write_without_shuffle(rows, num_deliveries):
        return _repartition_by_range(
            rows, order, num_deliveries * num_tasks
        ).withColumn("delivery", delivery_number)
    tagged_df = rows.withColumn("_task", F.spark_partition_id())
    sort_cols = [*order, "_task"]
    ranges_df = (
        tagged_df.select(*sort_cols)
        .repartitionByRange(num_deliveries * num_tasks, *sort_cols)
        .withColumn("delivery", delivery_number)
    )
    lower_bounds_df = (
        ranges_df.filter("delivery > 0")
        .groupBy("delivery")
        .agg(F.min(F.struct(*sort_cols)).alias("start"))
    )
    with_bounds_df = tagged_df.withColumn(
        "_starts", stage(lower_bounds_df).select(F.collect_list("start")).scalar()
    )
    preceding_bounds = F.filter("_starts", lambda bound: bound <= F.struct(*sort_cols))
    return with_bounds_df.select(
        *rows.columns, F.size(preceding_bounds).alias("delivery")
    )


class Spool:
    """A file-based queue. Each delivery is a Parquet directory published by a move, so streams never see partial writes."""

    def __init__(self, spark: SparkSession, folder: str, schema: Schema):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._delivered = f"{folder}/delivered"
        self.files = FileSystemClient(spark, folder)
        self.files.make_folder(self._delivered)

    def stream(self, batch_bytes: int | None = None) -> DataFrame:
        """Stream all existing and future deliveries. Each batch reads up to `batch_bytes`, and at least one file."""
        rate_limit_options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
        reader = self.spark.readStream.schema(self.schema).options(
            recursiveFileLookup=True, **rate_limit_options
        )
        return reader.parquet(self._delivered)

    def read(self) -> DataFrame:
        """Read all published deliveries as a batch DataFrame."""
        return self.spark.read.schema(self.schema).parquet(
            self._delivered, recursiveFileLookup=True
        )

    def deliver(self, rows: DataFrame, order: Sequence[str]) -> None:
        """Publish `rows` as one delivery. Streams read it in ascending `order`, even across multiple batches."""
        staging_dir = self.new_draft()
        write_parquet(
            _repartition_by_range(rows, order, estimate_task_count(rows)),
            staging_dir,
            options=ZSTD_OPTIONS,
        )
        # Spark's file source processes files in modification time order.
        staged_files = self.files.walk(staging_dir)
        now = self.files.modified_at(staging_dir)
        for mtime_ms, file in enumerate(staged_files, now - len(staged_files)):
            self.files.set_modified_at(file, mtime_ms)
        self.release(staging_dir)

    def new_draft(self) -> str:
        """Return a unique staging path for a delivery, not visible to readers."""
        return f"{self.folder}/drafts/{unique_folder_name()}"

    def release(self, staging_dir: str) -> None:
        self.files.move(staging_dir, f"{self._delivered}/{unique_folder_name()}")


class Backlog:
    """Replays stored rows to a stream in ascending `order`, in deliveries of up to roughly `batch_bytes`.

    The input files are unordered, and Spark's file source sorts files only by modification time. The rows
    are therefore range-partitioned, and the stream must drain each range before the next is published.
    """

    def __init__(
        self,
        rows: DataFrame,
        order: Sequence[str],
        min_deliveries: int = 2,
        batch_bytes: int | None = None,
    ):
        spark = rows.sparkSession
        rows = rows if estimate_input_bytes(rows) < _UNKNOWN_SIZE else stage(rows)
        self._spool = Spool(spark, staging_path(spark), rows.schema)
        num_deliveries = max(
            min_deliveries,
            math.ceil(
                estimate_input_bytes(rows) / (batch_bytes or default_batch_bytes(spark))
            ),
        )
        self.tasks = estimate_task_count(rows, share=1 / num_deliveries)
        self._waiting = (
            self._cut(rows, order, num_deliveries) if num_deliveries > 1 else []
        )
        if not self._waiting:
            # Publish even an empty input: without a file, the stream runs no batch and creates no tables.
            self._deliver_whole(rows, order)

    def _deliver_whole(self, rows: DataFrame, order: Sequence[str]) -> None:
        """Publish `rows` for a single batch, so file order is irrelevant. Small inputs are shuffled only for parallelism."""
        if is_small(rows):
            self._spool.deliver(rows, order)
        else:
            staging_dir = self._spool.new_draft()
            write_parquet(rows, staging_dir, options=ZSTD_OPTIONS)
            self._spool.release(staging_dir)

    def _cut(
        self, rows: DataFrame, order: Sequence[str], num_deliveries: int
    ) -> list[str]:
        staging_dir = self._spool.new_draft()
        write_parquet(
            _with_delivery_number(rows, order, num_deliveries, self.tasks),
            staging_dir,
            ["delivery"],
            ZSTD_OPTIONS,
        )
        partition_paths = (
            f"{staging_dir}/delivery={number}" for number in range(num_deliveries)
        )
        return [path for path in partition_paths if self._spool.files.exists(path)]

    @property
    def waiting(self) -> int:
        """The number of deliveries not yet published."""
        return len(self._waiting)

    def stream(self) -> DataFrame:
        return self._spool.stream()

    def release_next(self) -> None:
        self._spool.release(self._waiting.pop(0))
