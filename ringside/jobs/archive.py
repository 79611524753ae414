"""Archive each run's facts as compressed Parquet, with a manifest for verifying completeness and integrity.

One job archives any number of runs, under `<root>/<job>/date=<day>/run=<token>/origin=<namespace>/`.
Each job writes to a new folder, so a retry never overwrites data. Manifests are written last as commit
markers: a folder without one is not an archive.
"""

from __future__ import annotations

import posixpath
from datetime import datetime
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from ringside.errors import CorruptArchiveError
from ringside.functions import struct_of
from ringside.functions.json import canonical_json
from ringside.functions.logic import first_match
from ringside.functions.text import matches_fully, run_token
from ringside.functions.time import UTC_MICROS, utc_now
from ringside.jobs.scope import ALL_RUNS, Scope
from ringside.models.events import is_pending
from ringside.plans.parallel import run_concurrently
from ringside.schemas import OFFSET_KEY, RUN_KEY, TABLE_SCHEMAS
from ringside.sources.files import FileSystemClient, uri_to_path, unique_folder_name
from ringside.sources.scratch import stage
from ringside.sources.warehouse import Warehouse

FORMAT_VERSION = 1
ARCHIVE_ORDER = [*OFFSET_KEY, "event_id"]

# Each file is loaded whole for hashing, so it must be much smaller than a task's memory.
MAX_FILE_BYTES = 128 * 1024 * 1024
_DEFAULT_ROWS_PER_FILE = 500_000
# The run token alone is not unique: it hashes the namespace and run ID without a separator.
_PARTITION_COLUMNS = ["run", "origin"]
_MANIFEST_SCHEMA = """
    format_version INT, namespace STRING, run_id STRING, rows BIGINT,
    files ARRAY<STRUCT<name: STRING, sha256: STRING>>, archived_at TIMESTAMP"""


def _with_partition_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({"run": run_token(), "origin": F.col("namespace")})


def _parent_folder(file_column: str = "_metadata.file_path") -> Column:
    """Return the decoded parent folder of `file_column`. Spark reports paths as URIs, where `+` is not a space."""
    uri = f"left({file_column}, length({file_column}) - length(substring_index({file_column}, '/', -1)) - 1)"
    return F.expr(f"url_decode(replace({uri}, '+', '%2B')) AS folder")


def _list_input_folders(df: DataFrame) -> set[str]:
    """Return the parent folders of the input files of `df`, without opening the files."""
    return {posixpath.dirname(uri_to_path(file)) for file in df.inputFiles()}


class Archives:
    """Reads and verifies the archives at or below `path`, which may contain wildcards and must be inside `root`."""

    def __init__(self, spark: SparkSession, root: str, path: str | None = None):
        self.spark = spark
        root, self.path = (
            FileSystemClient(spark, location).qualified(location)
            for location in (root, path or root)
        )
        # Also reject glob syntax that allows path traversal, such as `{..}`.
        if not f"{self.path}/".startswith(f"{root}/") or any(
            char in self.path.removeprefix(root) for char in "{\\"
        ):
            raise CorruptArchiveError(f"{path} lies outside the archive root {root}")

    def _reader(self, extension: str, skip_unreadable: bool = False) -> DataFrameReader:
        reader = self.spark.read.options(
            recursiveFileLookup=True, pathGlobFilter=f"*.{extension}"
        )
        return reader.option("ignoreCorruptFiles", skip_unreadable)

    @cached_property
    def manifests(self) -> DataFrame:
        """The parsed manifests, each with its `folder`."""
        return (
            self._reader("json")
            .schema(_MANIFEST_SCHEMA)
            .json(self.path, multiLine=True)
            .select("*", _parent_folder())
        )

    def _folders(self) -> DataFrame:
        """Return each manifest's `folder`. Uses Spark's file listing because a scan would miss empty files."""
        folders = _list_input_folders(self.manifests)
        return self.spark.createDataFrame(
            pa.table({"folder": pa.array(sorted(folders), pa.string())})
        )

    def _rows(self, skip_unreadable: bool = False) -> DataFrame:
        """Read the rows with their source `file`. Decoding the folder per row is costly, so callers do it per file."""
        reader = self._reader("parquet", skip_unreadable).schema(
            TABLE_SCHEMAS["raw_events"]
        )
        return reader.parquet(self.path).selectExpr("*", "_metadata.file_path AS file")

    def _facts_in(self, folders: DataFrame, rows: DataFrame) -> DataFrame:
        # Few folders are excluded, so an anti join on their files avoids shuffling the rows.
        excluded = (
            rows.select("file")
            .distinct()
            .select("file", _parent_folder("file"))
            .join(folders, "folder", "anti")
        )
        return rows.join(stage(excluded.select("file")), "file", "anti").drop("file")

    def facts(self) -> DataFrame:
        """Return the archived facts, excluding output from jobs that stopped before writing their manifests."""
        rows = self._rows()
        if _list_input_folders(rows) <= _list_input_folders(self.manifests):
            return rows.drop("file")
        return self._facts_in(self._folders(), rows)

    def intact_facts(self, verdicts: DataFrame, *columns: str) -> DataFrame:
        """Return the facts of the archives that `verify` marked `ok` in `verdicts`, optionally selecting `columns`."""
        valid_archives = verdicts.filter("verdict = 'ok'")
        facts = stage(
            self._facts_in(valid_archives, self._rows(skip_unreadable=True)).select(
                *columns or "*"
            ),
            bulky=True,
        )
        # Check that ignoring corrupt files did not also drop rows from valid archives.
        if facts.count() != (
            valid_archives.select(F.sum("manifest_rows")).first()[0] or 0
        ):
            raise CorruptArchiveError(
                f"an archive in {self.path} could not be read whole after it was verified"
            )
        return facts

    @cached_property
    def contents(self) -> DataFrame:
        """The `path`, `length` and `content` of each data file. Unreadable files are treated as missing."""
        return (
            self._reader("parquet", skip_unreadable=True)
            .format("binaryFile")
            .load(self.path)
        )

    def checksums(self) -> DataFrame:
        """Return the names and SHA-256 checksums of the data `files` in each `folder`."""
        file_entry = struct_of(
            name="_metadata.file_name", sha256=F.sha2("content", 256)
        )
        file_checksums = self.contents.select(
            _parent_folder(), file_entry.alias("file")
        )
        return file_checksums.groupBy("folder").agg(
            F.sort_array(F.collect_list("file")).alias("files")
        )

    def verify(self) -> DataFrame:
        """Validate each archive's files against its manifest. The `verdict` is `ok` or the first failed check."""
        # Skip unreadable files so that one corrupt archive does not block verification of the others.
        loaders = [
            lambda: self.manifests,
            self.checksums,
            partial(self._rows, skip_unreadable=True),
        ]
        manifests, checksums, rows = run_concurrently(self.spark, loaders)
        per_file = (
            rows.groupBy("file", *RUN_KEY).count().select("*", _parent_folder("file"))
        )
        counts = per_file.groupBy("folder", *RUN_KEY).agg(
            F.sum("count").alias("found_rows")
        )
        files = checksums.withColumnRenamed("files", "found_files")
        expected = self._folders().join(manifests, "folder", "left")
        run_keys = counts.groupBy("folder").agg(F.min(F.struct(*RUN_KEY)).alias("held"))
        joined = (
            expected.join(files, "folder", "left")
            .join(counts, ["folder", *RUN_KEY], "left")
            .join(run_keys, "folder", "left")
        )
        with_run_key = joined.withColumns(
            {name: F.coalesce(name, f"held.{name}") for name in RUN_KEY}
        )
        failure_conditions = {
            "unreadable manifest": ~F.col("format_version").eqNullSafe(FORMAT_VERSION),
            "path mismatch": F.exists(
                "files.name", lambda name: ~matches_fully(name, r"(?!\.\.?\z)[^/\\]+")
            ),
            "checksum mismatch": ~(
                F.sort_array("files") == F.col("found_files")
            ).eqNullSafe(True),
            "count mismatch": ~F.col("rows").eqNullSafe(F.col("found_rows")),
        }
        verdict = first_match(
            (condition, name) for name, condition in failure_conditions.items()
        ).otherwise("ok")
        return with_run_key.select(
            *RUN_KEY,
            run_token().alias("run_token"),
            F.col("rows").alias("manifest_rows"),
            verdict.alias("verdict"),
            "folder",
        )

    def require_intact(self) -> None:
        """Raise `CorruptArchiveError` unless every archive is `ok`."""
        corrupt_archive = self.verify().filter("verdict != 'ok'").first()
        if corrupt_archive:
            raise CorruptArchiveError(
                f"{corrupt_archive.verdict} in {corrupt_archive.folder}"
            )

    def summary(self) -> DataFrame:
        """Return each archive's row counts and first and last event IDs, computed from its data files."""
        sort_key = F.struct(*ARCHIVE_ORDER)
        manifests, rows = run_concurrently(
            self.spark, [lambda: self.manifests, self._rows]
        )
        per_file = rows.groupBy("file").agg(
            _parent_folder("file"),
            F.count("*").alias("row_count"),
            F.count_if(is_pending()).alias("pending_late"),
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
        )
        per_folder = per_file.groupBy("folder").agg(
            F.sum("row_count").alias("row_count"),
            F.sum("pending_late").alias("pending_late"),
            F.min("first")["event_id"].alias("first_event_id"),
            F.max("last")["event_id"].alias("last_event_id"),
        )
        metadata = manifests.select(
            *RUN_KEY, run_token().alias("run_token"), "format_version", "folder"
        )
        return metadata.join(per_folder, "folder").drop("folder")


def _write_data(
    facts: DataFrame, root: str, now: datetime, max_file_bytes: int
) -> Archives:
    """Write the data files. Spark only limits rows per file, so rewrite all with a lower limit if one is too large."""
    spark = facts.sparkSession
    rows_per_file = _DEFAULT_ROWS_PER_FILE
    sorted_facts = (
        _with_partition_columns(facts.repartitionByRange(*RUN_KEY, *ARCHIVE_ORDER))
        .withColumn("envelope", canonical_json("envelope"))
        .sortWithinPartitions(*_PARTITION_COLUMNS, *ARCHIVE_ORDER)
    )
    while True:
        job_folder = f"{root}/{unique_folder_name()}"
        archives = Archives(spark, root, f"{job_folder}/date={now:%Y-%m-%d}")
        writer = sorted_facts.write.option("maxRecordsPerFile", rows_per_file)
        writer.parquet(
            archives.path, partitionBy=_PARTITION_COLUMNS, compression="zstd"
        )
        largest_file = archives.contents.select(
            F.max(F.struct("length", "path"))
        ).first()[0]
        if (
            largest_file is None
            or largest_file.length <= max_file_bytes
            or rows_per_file == 1
        ):
            return archives
        row_count = spark.read.parquet(largest_file.path).count()
        rows_per_file = max(row_count * max_file_bytes // (2 * largest_file.length), 1)
        FileSystemClient(spark, job_folder).delete(job_folder)


def archive_runs(
    facts: DataFrame,
    root: str,
    now: datetime | None = None,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> Archives:
    """Archive every run in `facts`, including pending late facts. Large runs are sorted and split across tasks."""
    now = now or utc_now()
    archives = _write_data(facts, root, now, max_file_bytes)

    # Count rows at the source so that verification also detects rows lost during the write.
    run_counts = _with_partition_columns(
        facts.groupBy(*RUN_KEY).agg(F.count("*").alias("rows"))
    )
    checksums = archives.checksums().select(
        *(
            F.regexp_extract("folder", f".*/{name}=([^/]*)", 1).alias(name)
            for name in _PARTITION_COLUMNS
        ),
        "files",
    )
    manifests = run_counts.join(checksums, _PARTITION_COLUMNS, "left").select(
        F.lit(FORMAT_VERSION).alias("format_version"),
        *RUN_KEY,
        "rows",
        "files",
        F.lit(now).alias("archived_at"),
        *_PARTITION_COLUMNS,
    )
    num_partitions = facts.sparkSession.sparkContext.defaultParallelism
    manifests.repartition(num_partitions).write.mode("append").options(
        **UTC_MICROS
    ).partitionBy(*_PARTITION_COLUMNS).json(archives.path)
    return Archives(facts.sparkSession, root, archives.path)


def archive_warehouse(warehouse: Warehouse, scope: Scope = ALL_RUNS) -> Archives:
    """Archive the runs in `scope` from one snapshot of the fact table. Raises if a requested run has no facts."""
    return archive_runs(scope.select(warehouse.facts.read()), warehouse.archive_root)
