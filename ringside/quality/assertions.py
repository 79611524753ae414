"""Generic data quality tests. Each returns its violations, so an empty result means the test passed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.operators.joins import join_skewed


def unique(rows: DataFrame, column: str, within: Sequence[str] = ()) -> DataFrame:
    """Return the duplicate non-null values of `column` in each `within` group, with their `count`."""
    return (
        rows.filter(F.isnotnull(column))
        .groupBy(*within, column)
        .count()
        .filter("count > 1")
    )


def not_null(rows: DataFrame, column: str) -> DataFrame:
    """Return the rows where `column` is null."""
    return rows.filter(F.isnull(column))


def accepted_values(
    rows: DataFrame, column: str, accepted: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Return the non-null values of `column` that are not in `accepted`, with their `count` per `within` group."""
    return rows.filter(~F.col(column).isin(*accepted)).groupBy(*within, column).count()


def find_orphan_rows(rows: DataFrame, parent_df: DataFrame, column: str) -> DataFrame:
    """Return the rows whose non-null foreign key `column` has no match in `parent_df`."""
    return join_skewed(
        rows.filter(F.isnotnull(column)), parent_df.select(column), [column], "anti"
    )
