"""Shared utilities for running Python functions over Arrow batches on executors."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ringside.sources.files import FileSystemClient, unique_folder_name
from ringside.sources.scratch import create_scratch_folder

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays are many times larger than the input text, so Spark's default batch size is too large.
BATCH_BYTES = 2 * 1024 * 1024
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_LIBRARY = Path(__file__).resolve().parents[1]
_upload_lock = threading.Lock()
_uploaded_app_ids: set[str] = set()


def prepare(spark: SparkSession) -> None:
    """Ship the library to executors and set the Arrow batch byte limit unless the session already has one."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(BATCH_BYTES))
    app_id = spark.sparkContext.applicationId
    with _upload_lock:
        # If the library is not a directory, it was loaded from an archive already submitted with the application.
        if app_id not in _uploaded_app_ids and _LIBRARY.is_dir():
            spark.sparkContext.addPyFile(_zip_library(spark))
            _uploaded_app_ids.add(app_id)


def _zip_library(spark: SparkSession) -> str:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in sorted(_LIBRARY.rglob("*.py")):
            archive.write(module, module.relative_to(_LIBRARY.parent))
    folder = create_scratch_folder(spark, "library")
    fs = FileSystemClient(spark, folder)
    zip_path = f"{folder}/ringside-{unique_folder_name()}.zip"
    fs.system.deleteOnExit(fs.path(folder))
    stream = fs.system.create(fs.path(zip_path), False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    return zip_path


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def to_utf8_bytes(text_col: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text_col, F.lit("")).cast("binary")


def apply_bytes_udf(
    df: DataFrame, text_col: str, func: Callable[[bytes], Any], result_type: str
) -> Column:
    """Return a column that applies `func` to the UTF-8 bytes of each value in `text_col`, treating null as empty."""
    prepare(df.sparkSession)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([func(text) for text in texts.to_pylist()], arrow_type)

    return F.arrow_udf(apply, spark_type)(to_utf8_bytes(text_col))


def apply_string_udf(
    df: DataFrame, text_col: str, func: Callable[[str], Any], result_type: str
) -> Column:
    """Like `apply_bytes_udf`, but pass decoded strings to `func`. Invalid UTF-8 is replaced with U+FFFD."""
    return apply_bytes_udf(
        df, text_col, lambda raw: func(raw.decode(errors="replace")), result_type
    )


def runs(
    batches: Iterable[pa.RecordBatch], limit: int, weight_col: str | None = None
) -> Iterator[pa.Table]:
    """Regroup `batches` into tables, ending each at the row where the running total of `weight_col` reaches `limit`.

    Without `weight_col`, every row has weight 1.
    """
    buffer, remaining = [], limit
    for batch in batches:
        while batch.num_rows:
            cum_weights = (
                np.cumsum(batch[weight_col].to_numpy())
                if weight_col
                else np.arange(1, batch.num_rows + 1)
            )
            slice_size = min(
                int(np.searchsorted(cum_weights, remaining)) + 1, batch.num_rows
            )
            buffer.append(batch.slice(0, slice_size))
            batch = batch.slice(slice_size)
            remaining = remaining - cum_weights[slice_size - 1]
            if remaining <= 0:
                yield pa.Table.from_batches(buffer)
                buffer, remaining = [], limit
    if buffer:
        yield pa.Table.from_batches(buffer)
    # The Python worker is reused for other tasks, which cannot use memory retained by Arrow's allocator.
    pa.default_memory_pool().release_unused()


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
