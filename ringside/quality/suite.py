"""The 22 data tests that a build has to pass before anything is exported."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.event_format import EVENT_TYPES
from ringside.models.matches import STATUSES
from ringside.operators.grouping import clock, values_to_df, sum_by_key, union_all
from ringside.plans.model_graph import Models
from ringside.quality import assertions, rules
from ringside.schemas import RUN_KEY

Test = Callable[[Models], DataFrame]

MODEL_KEYS = {
    "curated_events": "event_key",
    "dim_players": "player_match_key",
    "dim_servers": "server_key",
    "player_match_facts": "player_match_key",
    "current_sessions": "session_key",
    "server_windows": "window_key",
}


def _make_key_test(
    assertion: Callable[[DataFrame, str], DataFrame], model: str
) -> Test:
    return lambda models: assertion(getattr(models, model), MODEL_KEYS[model])


def _make_foreign_key_test(model: str, parent: str) -> Test:
    return lambda models: assertions.find_orphan_rows(
        getattr(models, model), getattr(models, parent), MODEL_KEYS[parent]
    )


def _make_outcome_test(rule: str) -> Test:
    return lambda models: rules.find_invalid_outcomes(models.settled_matches).filter(
        F.col("rule") == rule
    )


def _build_tests(within: Sequence[str]) -> dict[str, Test]:
    """Build the tests, keyed by name. Each returns its violating rows; tests that count values group by `within`."""
    unique = partial(assertions.unique, within=within)
    accepted_values = partial(assertions.accepted_values, within=within)
    return {
        **{f"unique_{model}": _make_key_test(unique, model) for model in MODEL_KEYS},
        **{
            f"not_null_{model}": _make_key_test(assertions.not_null, model)
            for model in MODEL_KEYS
        },
        "event_types": lambda models: accepted_values(
            models.curated_events, "event_type", EVENT_TYPES
        ),
        "statuses": lambda models: accepted_values(
            models.match_status, "status", STATUSES
        ),
        "player_reference": _make_foreign_key_test("player_match_facts", "dim_players"),
        "server_reference": _make_foreign_key_test("server_windows", "dim_servers"),
        "sessions_closed": lambda models: rules.open_sessions(
            models.current_sessions,
            models.match_status,
            clock(models.all_facts, "processed_at", models.now),
        ),
        "placements_unique": lambda models: rules.find_duplicate_placements(
            models.player_match_facts
        ),
        **{rule: _make_outcome_test(rule) for rule in rules.OUTCOME_RULES},
        "server_bounds": lambda models: rules.find_out_of_bounds_windows(
            models.server_windows
        ),
        "session_counts": lambda models: rules.find_invalid_sessions(
            models.current_sessions
        ),
    }


TESTS = _build_tests(within=[])

# Expensive models that are read by multiple tests.
SHARED_MODELS = ["settled_matches", "current_sessions", "server_windows"]


def run_suite(models: Models) -> DataFrame:
    """Return one row per test, with its number of `failures` and whether it `passed`.

    All tests run as a single job. The `check` and `build` commands exit with an error if any test fails.
    """
    models.keep(*SHARED_MODELS).prepare(*SHARED_MODELS)
    violations = (
        test(models).selectExpr(f"'{name}' AS test_name", "true AS failures")
        for name, test in TESTS.items()
    )
    failure_counts = sum_by_key(
        ["test_name"],
        values_to_df(models.facts.sparkSession, "test_name", TESTS),
        *violations,
    )
    return failure_counts.withColumn("passed", F.col("failures") == 0)


def failures_per_run(models: Models) -> DataFrame:
    """Return one row per run, with the sorted names of its `failed_tests` and its total number of `failures`."""
    models.keep(*SHARED_MODELS).prepare(*SHARED_MODELS)
    violations = (
        test(models).selectExpr(*RUN_KEY, f"'{name}' AS test_name")
        for name, test in _build_tests(RUN_KEY).items()
    )
    return (
        union_all([models.facts.select(*RUN_KEY).distinct(), *violations])
        .groupBy(*RUN_KEY)
        .agg(
            F.sort_array(F.collect_set("test_name")).alias("failed_tests"),
            F.count("test_name").alias("failures"),
        )
    )
