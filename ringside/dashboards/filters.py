"""Dashboard filters."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.functions.logic import all_of

Period = tuple[datetime | None, datetime | None]

LIST_FILTERS = ["run_id", "match_id", "server_id", "region", "map"]
PERIOD_FILTERS = ["started_at", "window_start"]


@dataclass(frozen=True)
class Filters:
    """Filter values, each named after its column. Strings match exactly and time ranges are inclusive.

    An empty list or a `None` bound applies no restriction.
    """

    run_id: Sequence[str] = ()
    match_id: Sequence[str] = ()
    server_id: Sequence[str] = ()
    region: Sequence[str] = ()
    map: Sequence[str] = ()
    started_at: Period = (None, None)
    window_start: Period = (None, None)

    def apply(self, df: DataFrame) -> DataFrame:
        """Filter `df`. As on a dashboard, filters on columns missing from `df` are ignored."""
        conditions = []
        for name in df.columns:
            if name in LIST_FILTERS and getattr(self, name):
                conditions.append(F.col(name).isin(*getattr(self, name)))
            elif name in PERIOD_FILTERS:
                start, end = getattr(self, name)
                if start:
                    conditions.append(F.col(name) >= start)
                if end:
                    conditions.append(F.col(name) <= end)
        return df.filter(all_of(conditions)) if conditions else df


NO_FILTERS = Filters()
