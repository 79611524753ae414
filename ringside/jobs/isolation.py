"""Process runs in bulk while isolating failures to individual runs."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.operators.grouping import union_all
from ringside.sources.scratch import stage

log = logging.getLogger(__name__)


def run_with_failure_isolation(
    runs: DataFrame,
    process: Callable[[DataFrame], DataFrame],
    on_failure: Callable[[DataFrame, Exception], DataFrame],
) -> DataFrame:
    """Apply `process`, which must be safe to retry, to the distinct `runs` and return the result.

    On error, recursively bisect the runs and retry each half. A run that fails alone gets the result of `on_failure`.
    """
    try:
        return stage(process(runs))
    except Exception as error:
        run_hash = F.xxhash64(*runs.columns)
        min_hash, max_hash = runs.select(F.min(run_hash), F.max(run_hash)).first()
        if min_hash == max_hash:
            log.exception("the work on %s failed", runs.first())
            return on_failure(runs, error)
    in_first_half = run_hash <= (min_hash + max_hash) // 2
    return union_all(
        [
            run_with_failure_isolation(runs.filter(half), process, on_failure)
            for half in (in_first_half, ~in_first_half)
        ]
    )
