"""Ratio aggregates and numeric checks."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from ringside.functions import ColumnOrName


def percent_of_sums(numerator: str, denominator: str) -> Column:
    """Return the aggregate `100 * sum(numerator) / sum(denominator)`, which differs from a mean of percentages."""
    return F.try_divide(
        100 * F.sum(F.col(numerator).cast("double")),
        F.sum(F.col(denominator).cast("double")),
    )


def is_finite(value: ColumnOrName) -> Column:
    """Return whether `value` is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf
