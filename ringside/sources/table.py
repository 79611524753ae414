"""A table stored as a partitioned Parquet directory, readable by any Spark job that has its schema."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ringside.errors import RingsideError
from ringside.operators.joins import KeyFilter, measured
from ringside.operators.sieve import apply_bloom_filter, bloom_join
from ringside.operators.skew import group_key, is_small
from ringside.sources.files import (
    FileSystemClient,
    Schema,
    as_struct,
    empty_df,
    uri_to_path,
)
from ringside.sources.layout import BUCKET_COLUMN, UNPARTITIONED, Layout
from ringside.sources.publishing import Publisher, noticing_conflicts
from ringside.sources.scratch import stage

SMALL_FILE_BYTES = 4 * 1024 * 1024
_METADATA_FILE = "_table.json"


class Table:
    """A Parquet table at `location`. If `schema` is omitted, it is taken from the first write.

    Until the first write, reads use the Parquet data at `initial`. That write copies the data and never modifies it.
    Writes replace the files containing affected rows (copy-on-write), invalidating DataFrames read earlier.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: Schema | None = None,
        layout: Layout = UNPARTITIONED,
        initial: str | None = None,
    ):
        self.spark = spark
        self._files = FileSystemClient(spark, location)
        self.location = self._files.qualified(location)
        self._publisher = Publisher(self._files, self.location)
        self.changed_at = self._publisher.changed_at
        self._data = self._publisher.data
        self._initial = initial
        self._schema = schema and as_struct(schema)
        self._layout = layout.sized_for(spark)
        self._is_large = False

    @property
    def exists(self) -> bool:
        return self._publisher.between_changes(self._load_description)

    @property
    def source(self) -> str | None:
        """The path of the Parquet data currently backing the table, if any."""
        return self._data if self.exists else self._initial

    def read(self) -> DataFrame:
        """Read all rows. An equality filter on the layout key enables partition pruning."""
        return self._rows(self._scan())

    def matching(self, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return rows whose `keys` occur in `lookup_df`, with partition pruning. `lookup_df` should be cheap to read."""
        return self._rows(self._scan_for(lookup_df, keys))

    def near(self, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the candidate rows that `matching` would scan. The caller must join to drop non-matching rows."""
        return self._rows(self._scan_near(lookup_df, keys))

    def follow(self) -> DataFrame:
        """Stream the published files. When a file is rewritten, its rows are emitted again from the new file."""
        self.create()
        reader = self.spark.readStream.schema(self._layout.stored_schema(self._schema))
        return self._rows(reader.option("ignoreMissingFiles", True).parquet(self._data))

    def create(self, initial: str | None = None) -> None:
        """Create the table if it does not exist, copying the Parquet data at `initial` if provided."""
        if not self.exists:
            self._initial = initial or self._initial
            initial_df = self.read()
            self._write(initial_df, scan=initial_df)

    def append(self, df: DataFrame, balanced: bool = False) -> DataFrame:
        """Append `df` and return the rows written. Large inputs already `balanced` across tasks skip the shuffle."""
        if self._initial and not self.exists:
            initial_df = self.read()
            return self._write(df.to(self._schema).union(initial_df), scan=initial_df)
        return self._write(df, scan=df if balanced else None)

    def insert_new(
        self, df: DataFrame, keys: list[str], balanced: bool = False
    ) -> DataFrame:
        """Append only the rows of `df` whose `keys` are not in the table, leaving existing rows unchanged.

        A `balanced` input is scanned several times instead of being shuffled, so it should be staged first.
        """
        if not self.source:
            return self.append(df, balanced)
        if balanced:
            existing_df = measured(
                bloom_join(
                    self.near(df, keys).select(*keys), df.select(*keys), keys, "semi"
                )
            )
        else:
            existing_df = self.matching(df, keys)
        return self.append(df.join(existing_df, keys, "anti"), balanced)

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the table's data and schema with `df` and return the rows written."""
        existing_files = self._files.walk(self._data) if self.exists else []
        schema = df.schema.toNullable()
        replaced_files = [
            file
            for file in existing_files
            if file.endswith(".parquet") or schema != self._schema
        ]
        return self._write(df, replaced_files, schema)

    @noticing_conflicts()
    def replace(self, keys: DataFrame, df: DataFrame | None = None) -> None:
        """Delete existing rows that match `keys` on all of its columns, then insert `df` if provided."""
        if self.source:
            affected_files = (
                self._rows_per_file(self._scan_for(keys, keys.columns))
                if self.exists
                else ()
            )
            existing_df = self._stored_in(affected_files)
            if df is None:
                self._write(
                    self._without(existing_df, keys), affected_files, scan=existing_df
                )
            else:
                self._write(
                    existing_df.join(keys, keys.columns, "anti").unionByName(df),
                    affected_files,
                )
        elif df is not None:
            self._write(df)

    def update(self, condition: Column, values: Mapping[str, Column]) -> int:
        """Set `values` on rows matching `condition` and return the number of rows updated."""
        assignments = {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
        return self._rewrite(condition, lambda df: df.withColumns(assignments))

    def delete(self, condition: Column) -> int:
        """Delete rows matching `condition` and return the number of rows deleted."""
        return self._rewrite(
            condition, lambda df: df.filter(~condition.eqNullSafe(True))
        )

    def compact(self) -> int:
        """Compact the small files produced by streaming writes and return the number of rows rewritten."""
        return self._rewrite(
            F.col("_size") < SMALL_FILE_BYTES,
            lambda df: df.hint("rebalance"),
            merge=True,
        )

    @noticing_conflicts()
    def _rewrite(
        self,
        condition: Column,
        transform: Callable[[DataFrame], DataFrame],
        merge: bool = False,
    ) -> int:
        counts_by_file = (
            self._rows_per_file(self._scan().filter(condition)) if self.source else {}
        )
        if counts_by_file:
            existing_df = self._stored_in(counts_by_file)
            self._write(
                transform(existing_df),
                counts_by_file,
                scan=None if merge else existing_df,
            )
        return sum(counts_by_file.values())

    def _without(self, existing_df: DataFrame, keys: DataFrame) -> DataFrame:
        """Anti-join `existing_df` against `keys`.

        Rows with an unaffected layout key bypass the full-key join, and only the keys of deleted rows are shuffled.
        """
        layout_key = self._layout.key
        join_keys = keys.columns
        if layout_key not in join_keys or is_small(existing_df):
            return existing_df.join(keys, join_keys, "anti")
        affected_keys_df = stage(keys.select(layout_key).distinct())
        affected_df = existing_df.join(affected_keys_df, layout_key, "semi")
        retained_keys_df = stage(
            affected_df.select(*join_keys).join(keys, join_keys, "anti"), bulky=True
        )
        candidates_df = apply_bloom_filter(
            affected_df, retained_keys_df, join_keys
        ).select("*", group_key(join_keys))
        retained_df = candidates_df.join(
            retained_keys_df.select(group_key(join_keys)), "_group", "semi"
        ).drop("_group")
        return existing_df.join(affected_keys_df, layout_key, "anti").unionByName(
            retained_df
        )

    def _rows_per_file(self, scan_df: DataFrame) -> dict[str, int]:
        return {
            uri_to_path(file): count
            for file, count in scan_df.groupBy("_file").count().collect()
        }

    def _stored_in(self, files: Collection[str]) -> DataFrame:
        """Read the rows to rewrite when replacing `files`. The first write must copy all of the initial data."""
        return self._rows(self._open(files)) if self.exists else self.read()

    def _load_description(self) -> bool:
        if exists := self._files.exists(f"{self._data}/{_METADATA_FILE}"):
            metadata = self._files.read_json(f"{self._data}/{_METADATA_FILE}")
            self._schema, self._layout = StructType.fromJson(
                metadata["schema"]
            ), Layout(**metadata["layout"])
        return exists

    def _scan(self, buckets: Collection[int] | None = None) -> DataFrame:
        def build_scan() -> DataFrame:
            if not self._load_description():
                return self._open(
                    [self._initial] if self._initial else [], UNPARTITIONED
                )
            paths = (
                [self._data]
                if buckets is None
                else (f"{self._data}/{BUCKET_COLUMN}={bucket}" for bucket in buckets)
            )
            return self._open(list(filter(self._files.exists, paths)))

        return self._publisher.between_changes(build_scan)

    def _scan_for(self, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return self._scan_near(lookup_df, keys).join(
            lookup_df.select(*keys), list(keys), "semi"
        )

    def _scan_near(self, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        if not self._is_large or self._layout.key not in keys:
            full_scan_df = self._scan()
            # Partition pruning costs a Spark job, so it only pays off with more than one task's worth of data to skip.
            self._is_large = (
                self._layout.key in keys and self.exists and not is_small(full_scan_df)
            )
            if not self._is_large:
                return full_scan_df
        key_filter = KeyFilter.of(lookup_df, self._layout.key, self._layout.bucket())
        return self._scan(key_filter.buckets).filter(key_filter.condition)

    def _open(self, paths: Collection[str], layout: Layout | None = None) -> DataFrame:
        if self._schema is None:
            raise RingsideError(f"there is no table at {self.location}")
        if not paths:
            return empty_df(self.spark, self._schema).selectExpr(
                "*", "'' AS _file", "0 AS _size"
            )
        df = (layout or self._layout).read(self.spark, self._schema, self._data, paths)
        return df.selectExpr(
            "*", "_metadata.file_path AS _file", "_metadata.file_size AS _size"
        )

    def _rows(self, scan_df: DataFrame) -> DataFrame:
        return scan_df.select(*self._schema.names)

    def _write(
        self,
        df: DataFrame,
        replaced_files: Collection[str] = (),
        schema: StructType | None = None,
        scan: DataFrame | None = None,
    ) -> DataFrame:
        existed = self.exists
        staging_dir = self._publisher.new_draft()
        schema = schema or self._schema or df.schema.toNullable()
        self._layout.write(df.to(schema), staging_dir, scan)
        if schema != self._schema or not existed:
            metadata = {"schema": schema.jsonValue(), "layout": vars(self._layout)}
            self._files.write_json(f"{staging_dir}/{_METADATA_FILE}", metadata)
        published_files = self._publisher.publish(
            staging_dir, replaced_files if existed else ()
        )
        self._schema = schema
        return self._rows(
            self._open([file for file in published_files if file.endswith(".parquet")])
        )
