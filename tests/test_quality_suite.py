"""Verify each data quality test detects its violations. Models are corrupted directly, as valid facts produce none."""

from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ringside.plans.model_graph import Models
from ringside.quality.suite import MODEL_KEYS, TESTS
from tests.support.telemetry import at, facts, make_complete_match


def make_column_setter(column, sql_expr):
    return lambda df: df.withColumn(
        column, F.expr(sql_expr).cast(df.schema[column].dataType)
    )


def doubled(rows):
    return rows.union(rows)


def with_results(field, value, rows):
    results_col = F.transform(
        "results", lambda result: result.withField(field, F.lit(value))
    )
    return rows.withColumn("results", results_col)


MODEL_ROW_COUNTS = dict(zip(MODEL_KEYS, [15, 4, 1, 4, 1, 1], strict=True))

# Each case is (test name, model name, corruption function, expected violation count).
VIOLATIONS = [
    *(
        (f"unique_{model}", model, doubled, MODEL_ROW_COUNTS[model])
        for model in MODEL_KEYS
    ),
    *(
        (
            f"not_null_{model}",
            model,
            make_column_setter(key, "NULL"),
            MODEL_ROW_COUNTS[model],
        )
        for model, key in MODEL_KEYS.items()
    ),
    (
        "event_types",
        "curated_events",
        make_column_setter("event_type", "replace(event_type, 'match', 'Match')"),
        3,
    ),
    ("statuses", "match_status", make_column_setter("status", "'done'"), 1),
    ("player_reference", "dim_players", lambda df: df.filter("player_id != 'bo'"), 1),
    ("server_reference", "dim_servers", make_column_setter("server_key", "'other'"), 1),
    ("sessions_closed", "current_sessions", make_column_setter("connected", "true"), 1),
    (
        "placements_unique",
        "player_match_facts",
        make_column_setter("placement", "ceil(placement / 2)"),
        2,
    ),
    ("one_winner", "settled_matches", partial(with_results, "placement", 1), 1),
    ("one_winner", "settled_matches", partial(with_results, "placement", 2), 1),
    ("reconciled_totals", "settled_matches", partial(with_results, "kills", 1), 1),
    ("reconciled_totals", "settled_matches", partial(with_results, "damage", 100), 1),
    ("reconciled_totals", "settled_matches", partial(with_results, "placement", 1), 1),
    (
        "server_bounds",
        "server_windows",
        make_column_setter("packet_loss_pct", "100.1"),
        1,
    ),
    (
        "server_bounds",
        "server_windows",
        make_column_setter("packet_loss_pct", "-0.1"),
        1,
    ),
    ("server_bounds", "server_windows", make_column_setter("latency_p95_ms", "-1"), 1),
    ("server_bounds", "server_windows", make_column_setter("tick_ms", "0"), 1),
    ("server_bounds", "server_windows", make_column_setter("packets_sent", "0"), 1),
    ("session_counts", "current_sessions", doubled, 1),
    ("session_counts", "current_sessions", make_column_setter("sequence", "0"), 1),
]


@pytest.fixture(scope="module")
def sound(table):
    model_names = [*MODEL_KEYS, "match_status", "settled_matches"]
    facts_df = table("raw_events", facts(make_complete_match()))
    model_dfs = Models(facts_df).keep(*model_names).prepare(*model_names)
    return dict(
        zip(model_names, model_dfs, strict=True), all_facts=facts_df, now=at(100)
    )


@pytest.mark.parametrize(("name", "model", "corrupt", "violations"), VIOLATIONS)
def test_passes_on_valid_models_and_fails_on_corrupted_models(
    sound, name, model, corrupt, violations
):
    assert TESTS[name](SimpleNamespace(**sound)).count() == 0
    assert (
        TESTS[name](SimpleNamespace(**sound | {model: corrupt(sound[model])})).count()
        == violations
    )


def test_every_data_quality_test_has_a_violation_case():
    assert {name for name, *_ in VIOLATIONS} == set(TESTS)
