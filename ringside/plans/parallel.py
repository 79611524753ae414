"""Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ringside.sources.scratch import stage

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run all `actions` to completion and return their results in order, or raise the first error in that order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def stage_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames concurrently with `stage`."""
    return run_concurrently(dfs[0].sparkSession, [partial(stage, df) for df in dfs])
