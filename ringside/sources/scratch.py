"""Scratch space in the shared folder that the cluster names in `spark.checkpoint.dir`.

Intermediate results are written there instead of being cached, so they outlive any executor.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ringside.errors import RingsideError
from ringside.sources.files import FileSystemClient, unique_folder_name, write_parquet

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[str, str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RingsideError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ringside-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a new, empty directory under the shared checkpoint directory."""
    scratch_dir = (
        f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{unique_folder_name()}"
    )
    FileSystemClient(spark, scratch_dir).make_folder(scratch_dir)
    return scratch_dir


def staging_path(spark: SparkSession) -> str:
    """Return a unique path that is cleaned up with the enclosing `scratch_scope`, or otherwise on application exit."""
    staging_dir = _scope.get()
    if staging_dir is None:
        app_id = spark.sparkContext.applicationId
        if app_id not in _application_folders:
            app_dir = _application_folders[app_id] = create_scratch_folder(
                spark, "staging"
            )
            fs = FileSystemClient(spark, app_dir)
            fs.system.deleteOnExit(fs.path(app_dir))
        staging_dir = _application_folders[app_id]
    return f"{staging_dir}/{unique_folder_name()}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged inside the block on exit, so that a long-running stream does not fill the disk."""
    staging_dir = create_scratch_folder(spark, "staging")
    token = _scope.set(staging_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        FileSystemClient(spark, staging_dir).delete(staging_dir)


def stage(
    rows: DataFrame, reader: SparkSession | None = None, bulky: bool = False
) -> DataFrame:
    """Materialize `rows` as Parquet and read them back, using the `reader` session if given or else their own.

    This truncates the lineage, enables column pruning downstream, and gives the optimizer accurate size
    statistics for choosing between a broadcast and a shuffle join. Set `bulky` to use zstd
    compression, which takes slightly longer but uses much less disk space.
    """
    spark = reader or rows.sparkSession
    path = staging_path(spark)
    write_parquet(rows, path, options={"compression": "zstd"} if bulky else None)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory to truncate the lineage.

    Cheaper than `stage`, and intended for narrow DataFrames in iterative algorithms.
    """
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()
