"""Helpers for combining a variable number of conditions."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with AND. An empty input evaluates to true."""
    return reduce(operator.and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with OR. An empty input evaluates to false."""
    return reduce(operator.or_, list(conditions) or [F.lit(False)])


def first_match(cases: Iterable[tuple[Column, Any]]) -> Column:
    """Build a CASE WHEN from (condition, value) pairs. It defaults to null unless `otherwise` is chained."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, F.when(*first))
