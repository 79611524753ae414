"""Filters that select which runs a job processes."""

from __future__ import annotations

import re
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.errors import InvalidScopeError, NoFacts
from ringside.event_format import NAMESPACE_PATTERN
from ringside.functions.logic import all_of
from ringside.models.freshness import latest_runs


@dataclass(frozen=True)
class Scope:
    """A filter on namespace and run ID, both optional. Raises `InvalidScopeError` for a malformed namespace."""

    namespace: str | None = None
    run_id: str | None = None

    def __post_init__(self) -> None:
        if self.namespace is not None and not re.fullmatch(
            NAMESPACE_PATTERN, self.namespace
        ):
            raise InvalidScopeError(
                f"the namespace {self.namespace!r} does not match {NAMESPACE_PATTERN}"
            )

    def condition(self) -> Column:
        return all_of(
            F.col(name) == value
            for name, value in asdict(self).items()
            if value is not None
        )

    def select(self, facts: DataFrame) -> DataFrame:
        """Return the facts in scope. Raises `NoFacts` if an explicitly requested namespace or run has none."""
        scoped_facts = facts.filter(self.condition())
        if self != ALL_RUNS and scoped_facts.isEmpty():
            raise NoFacts(f"there are no facts in {self}")
        return scoped_facts

    def latest_run(self, facts: DataFrame) -> Scope:
        """Return the most recently processed run in scope. The namespace must be set."""
        latest = latest_runs(facts.filter(self.condition())).first()
        if latest is None:
            raise NoFacts(f"there are no facts in {self}")
        return Scope(*latest)


ALL_RUNS = Scope()
