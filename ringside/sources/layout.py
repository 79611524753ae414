"""Physical table layout: directory partitioning and sort order within files."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ringside.operators.skew import can_write_without_shuffle
from ringside.sources.files import ZSTD_OPTIONS, write_parquet

BUCKET_COLUMN = "bucket"
BUCKETS_SETTING = "spark.ringside.runBuckets"
_ROWS_PER_PAGE = 1000


@dataclass(frozen=True)
class Layout:
    """Partitions a table into `bucket=<n>` directories by the non-null `key` column, then by the `split_by` columns.

    If `span` is set, each bucket covers a key range of that width (in seconds for timestamps). Otherwise, keys are
    hashed into `buckets` buckets. Files are sorted by the key and then by `order`, so filters can skip most pages.
    """

    key: str | None = None
    span: int | None = None
    buckets: int | None = None
    split_by: Sequence[str] = ()
    order: Sequence[str] = ()

    def sized_for(self, spark: SparkSession) -> Layout:
        """Return the layout for a new table, defaulting `buckets` to the session setting, or else to one per core."""
        num_buckets = (
            self.buckets
            or spark.conf.get(BUCKETS_SETTING, None)
            or spark.sparkContext.defaultParallelism
        )
        return replace(self, buckets=int(num_buckets))

    def bucket(self) -> Column:
        if self.span:
            return F.expr(f"bigint({self.key}) div {self.span}")
        return F.expr(f"pmod(xxhash64({self.key}), {self.buckets})")

    def stored_schema(self, schema: StructType) -> StructType:
        """Return `schema` as Spark reads it back, with the partition columns last."""
        partition_fields = (
            [
                StructField(BUCKET_COLUMN, LongType()),
                *(schema[name] for name in self.split_by),
            ]
            if self.key
            else []
        )
        return StructType(
            [
                *(field for field in schema if field not in partition_fields),
                *partition_fields,
            ]
        )

    def read(
        self,
        spark: SparkSession,
        schema: StructType,
        base_path: str,
        paths: Collection[str],
    ) -> DataFrame:
        """Read `paths` from the table stored at `base_path`."""
        reader = spark.read.schema(self.stored_schema(schema))
        if not self.key:
            return reader.parquet(*paths)
        # This predicate is always true. It lets the optimizer prune partitions for equality filters on the key.
        return (
            reader.option("basePath", base_path)
            .parquet(*paths)
            .filter(F.col(BUCKET_COLUMN) == self.bucket())
        )

    def write(
        self, rows: DataFrame, folder: str, scan: DataFrame | None = None
    ) -> None:
        """Write one file per partition, splitting large partitions into multiple files.

        If the rows come from a large `scan`, the shuffle is skipped and each task writes its own files.
        """
        if not self.key:
            return write_parquet(rows, folder)
        partition_cols = [BUCKET_COLUMN, *self.split_by]
        bucketed_df = rows.withColumn(BUCKET_COLUMN, self.bucket())
        # The number of range buckets is unbounded, so range layouts are always rebalanced.
        if (
            scan is None
            or self.span
            or not can_write_without_shuffle(scan, self.buckets)
        ):
            bucketed_df = bucketed_df.hint("rebalance", *partition_cols)
        sorted_df = bucketed_df.sortWithinPartitions(
            *partition_cols, self.key, *self.order
        )
        return write_parquet(
            sorted_df,
            folder,
            partition_cols,
            {**ZSTD_OPTIONS, "parquet.page.row.count.limit": _ROWS_PER_PAGE},
        )


UNPARTITIONED = Layout()
BY_RUN = Layout("run_id")
