"""File system utilities that jobs need in addition to reading and writing DataFrames.

They use the Hadoop FileSystem API, so they support any location that Spark can write to.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ringside.functions.time import utc_now

Schema = StructType | str

_PARQUET_OPTIONS = {
    # Row groups much smaller than the default let multiple tasks parse one file and improve data skipping.
    "parquet.block.size": 16 * 1024 * 1024,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}
# Events use about half as much storage as with the default codec.
ZSTD_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}


def as_struct(schema: Schema) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def uri_to_path(uri: str) -> str:
    """Convert a file URI, as reported by Spark in `inputFiles` and `_metadata`, to a qualified path."""
    return unquote(uri).replace(":///", ":/", 1)


def unique_folder_name() -> str:
    """Generate a unique directory name that sorts by creation time."""
    return f"{utc_now():%Y%m%dT%H%M%S%fZ}-{uuid.uuid4().hex[:12]}"


def empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, unlike one from `createDataFrame`."""
    null_struct = F.lit(None).cast(as_struct(schema))
    return spark.range(0).select(F.inline(F.array(null_struct))).limit(0)


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, Any] | None = None,
) -> None:
    """Write `df` as Parquet to the directory `path`, which must not already exist."""
    df.write.options(**_PARQUET_OPTIONS, **(options or {})).parquet(
        path, partitionBy=list(partition_by) or None
    )


class FileSystemClient:
    """Client for the Hadoop file system that contains `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self.path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.system = self.path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return `path` as an absolute path with its scheme, resolving `.` and `..`."""
        return self.system.makeQualified(self.path(path)).toString().rstrip("/")

    def exists(self, path: str) -> bool:
        return self.system.exists(self.path(path))

    def modified_at(self, path: str) -> int:
        """Return the modification time in epoch milliseconds."""
        return self.system.getFileStatus(self.path(path)).getModificationTime()

    def set_modified_at(self, path: str, millis: int) -> None:
        self.system.setTimes(self.path(path), millis, -1)

    def walk(self, directory: str) -> list[str]:
        """Recursively list the files under `directory` in sorted order."""
        file_paths = []
        for status in self.system.listStatus(self.path(directory)):
            path = f"{directory}/{status.getPath().getName()}"
            file_paths += self.walk(path) if status.isDirectory() else [path]
        return sorted(file_paths)

    def delete(self, path: str) -> None:
        """Recursively delete a file or directory. Use only on paths that the caller created."""
        self.system.delete(self.path(path), True)

    def make_folder(self, path: str) -> None:
        self.system.mkdirs(self.path(path))

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target` without overwriting."""
        if self.exists(target) or not self.system.rename(
            self.path(source), self.path(target)
        ):
            raise (FileExistsError if self.exists(target) else OSError)(
                f"cannot move {source} to {target}"
            )

    def read_json(self, path: str) -> Any:
        stream = self.system.open(self.path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, path: str, content: Any) -> None:
        """Atomically write `content` as JSON to `path`. Raises `FileExistsError` if the file already exists."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self.system.create(self.path(temp_path), False)
        try:
            stream.write(json.dumps(content, indent=2).encode())
        finally:
            stream.close()
        self.move(temp_path, path)
