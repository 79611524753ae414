"""Helpers for inspecting Spark query plans and configuring test sessions."""

from __future__ import annotations

import io
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from threading import Lock

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from ringside.operators.skew import SMALL_INPUT_SETTING

_explain_lock = Lock()


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, with a details section for each operator."""
    with _explain_lock, redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def plans_of_writes() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written inside the block."""
    plans = []
    original_write = ClassicDataFrame.write.fget

    def write_spy(df):
        plans.append(get_physical_plan(df))
        return original_write(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ClassicDataFrame, "write", property(write_spy))
        yield plans


def count_shuffles(plans: list[str], *columns: str) -> int:
    """Count the shuffles in `plans` that include any of `columns`."""
    shuffles = (
        node for plan in plans for node in plan.split("\n\n") if ") Exchange\n" in node
    )
    return sum(any(f"{name}#" in node for name in columns) for node in shuffles)


def create_large_input_session(spark: SparkSession) -> SparkSession:
    """Create a session with small-input optimizations disabled. Spark may still use broadcast joins."""
    session = spark.newSession()
    session.conf.set(SMALL_INPUT_SETTING, "0")
    return session


def create_low_broadcast_threshold_session(spark: SparkSession) -> SparkSession:
    """Create a large-input session in which a few thousand rows exceed the broadcast join threshold."""
    session = create_large_input_session(spark)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    return session
