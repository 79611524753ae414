"""Regex matching and hash-based keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ringside.functions import ColumnOrName


def matches_fully(text: ColumnOrName, pattern: str) -> Column:
    """Return whether all of `text` matches `pattern`. Unlike `$`, the end anchor does not allow a trailing newline."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def surrogate_key(first: ColumnOrName, *rest: ColumnOrName) -> Column:
    """Build a model's surrogate key: the hex MD5 of the columns joined by `/`, or null if any is null."""
    separator = F.lit("/")
    return F.md5(
        F.concat(first, *(arg for column in rest for arg in (separator, column)))
    )


def run_token() -> Column:
    """Return a hash that identifies a run in file paths without exposing its raw ID."""
    return F.substring(F.sha2(F.concat("namespace", "run_id"), 256), 1, 16)
