"""Test the setup, reconciliation, build, incremental update and maintenance jobs."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ringside.errors import InvalidScopeError, NoFacts, StepRefused
from ringside.jobs import maintenance
from ringside.jobs.archive import Archives
from ringside.jobs.build import (
    MODEL_TABLES,
    PRESENTATION_MODELS,
    RESULTS_TABLE,
    model_tables,
)
from ringside.jobs.history import update_history
from ringside.jobs.maintenance import Maintenance
from ringside.jobs.migrate import BASE_TABLES, migrate
from ringside.jobs.quarantine import (
    QUARANTINED_FACTS,
    QUARANTINED_RUNS,
    quarantine_and_maintain,
)
from ringside.jobs.reconcile import reconcile
from ringside.jobs.refresh import refresh_leaderboard, store_leaderboard
from ringside.jobs.scope import Scope
from ringside.jobs.status import run_smoke_check, build_status_report
from ringside.models.leaderboard import match_leaderboard
from ringside.models.matches import settled_matches
from ringside.models.scoring import Scoring
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.telemetry import at, event, fact, facts, make_complete_match
from tests.support.work import plans_of_writes


def test_migration_preserves_edits_and_is_idempotent(table, warehouse):
    warehouse.table("placement_points").append(
        table("placement_points", [(1, 99), (500, 7)])
    )
    scoring_rows = collect_sorted_tuples(migrate(warehouse))
    assert len(scoring_rows) == 101
    assert [scoring_rows[index] for index in (0, 1, 9, 10, 100)] == [
        (1, 99, False, 1),
        (2, 6, True, 1),
        (10, 2, True, 1),
        (11, 0, True, 1),
        (500, 7, False, 1),
    ]
    modified_times = [warehouse.table(name).changed_at() for name in BASE_TABLES]
    migrate(warehouse)
    assert all(modified_times)
    assert [
        warehouse.table(name).changed_at() for name in BASE_TABLES
    ] == modified_times


def test_reconciliation_respects_scope_and_is_idempotent(table, warehouse):
    warehouse.facts.append(
        table(
            "raw_events",
            facts(
                make_complete_match("a") + make_complete_match("b"),
                pending=["g5", "sample"],
            ),
        )
    )
    columns = [
        "run_id",
        "late_rows_corrected",
        "status_before",
        "status_after",
        "matched_ids",
    ]
    assert collect_sorted_tuples(
        reconcile(warehouse.facts, Scope("live", "a"), at(50)), *columns
    ) == [("a", 2, "provisional", "corrected", 9)]
    assert collect_sorted_tuples(
        reconcile(warehouse.facts, Scope("live", "a"), at(60)), *columns
    ) == [("a", 0, "corrected", "corrected", 9)]
    late_df = warehouse.facts.read().filter("excessively_late")
    assert (
        collect_sorted_tuples(late_df, "run_id", "corrected_at")
        == [("a", at(50))] * 2 + [("b", None)] * 2
    )
    assert warehouse.facts.read().count() == 30


def test_reconciliation_rewrites_only_late_partitions(table, warehouse):
    fact_rows = facts(
        (evt for index in range(20) for evt in make_complete_match(f"run-{index}")),
        pending=["g5"],
    )
    files_before = set(
        warehouse.facts.append(table("raw_events", fact_rows)).inputFiles()
    )
    reconcile(warehouse.facts)
    late_files = {file for file in files_before if "excessively_late=true" in file}
    assert (
        files_before - set(warehouse.facts.read().inputFiles()) == late_files != set()
    )


def test_malformed_or_empty_scope_raises(table):
    with pytest.raises(InvalidScopeError):
        Scope("live\n")
    with pytest.raises(NoFacts):
        build_status_report(
            table("raw_events", facts(make_complete_match())), Scope("Live")
        )


def test_smoke_check_passes_only_complete_runs_with_closed_sessions(table):
    missing_ids = ["nothing", "sample", "disconnected", "g5", "created"]
    fact_rows = facts(
        evt
        for missing_id in missing_ids
        for evt in make_complete_match(missing_id)
        if evt["event_id"] != missing_id
    )
    assert collect_sorted_tuples(
        run_smoke_check(table("raw_events", fact_rows)).drop("namespace")
    ) == [
        ("created", True, 0, 0, 0, 0, False),
        ("disconnected", True, 1, 0, 0, 1, False),
        ("g5", True, 1, 1, 1, 0, False),
        ("nothing", True, 1, 0, 0, 0, True),
        ("sample", False, 1, 0, 0, 0, False),
    ]


def test_history_upserts_by_key_and_retains_matches_reverted_to_provisional(
    table, warehouse
):
    history = warehouse.table("history")
    initial_facts = facts(
        make_complete_match("falls-back") + make_complete_match("revised")
    )
    undeclared_fact = fact(
        event("player_position_sample", "stray", run_id="falls-back")
    )
    corrected_fact = fact(
        event("server_sample", "late", run_id="revised"),
        excessively_late=True,
        corrected_at=at(9),
    )
    update_history(history, settled_matches(table("raw_events", initial_facts)), at(1))
    update_history(
        history,
        settled_matches(
            table(
                "raw_events",
                [
                    *initial_facts,
                    undeclared_fact,
                    corrected_fact,
                    *facts(make_complete_match("new")),
                ],
            )
        ),
        at(2),
    )
    assert collect_sorted_tuples(
        history.read().groupBy("run_id", "status", "built_at").count()
    ) == [
        ("falls-back", "final", at(1), 4),
        ("new", "final", at(2), 4),
        ("revised", "corrected", at(2), 4),
    ]


def test_incremental_refresh_updates_only_changed_matches_and_equals_full_build(
    table, warehouse
):
    leaderboard = warehouse.table("match_leaderboard")
    scoring = Scoring.in_warehouse(warehouse)
    initial_facts = facts(
        make_complete_match("quiet") + make_complete_match("shrinks")
    ) + facts(make_complete_match("corrected"), pending=["g3"])
    store_leaderboard(
        leaderboard, table("raw_events", initial_facts), scoring, now=at(10_000)
    )

    smaller_roster_fact = fact(
        event("match_created", "again", run_id="shrinks", sequence=9),
        processed_at=at(9_990),
    )
    updated_df = table(
        "raw_events",
        [
            smaller_roster_fact,
            *(
                row | {"corrected_at": at(10_001)} if row["excessively_late"] else row
                for row in initial_facts
            ),
        ],
    )
    assert collect_sorted_tuples(
        refresh_leaderboard(leaderboard, updated_df, scoring, now=at(20_000)).drop(
            "namespace", "match_id"
        )
    ) == [
        ("corrected", 0, 1, "provisional", "corrected", 2, 3),
        ("shrinks", 1, 0, "final", "final", 3, 2),
    ]
    assert (
        collect_sorted_tuples(
            leaderboard.read().filter(F.col("mart_updated_at") == at(10_000)), "run_id"
        )
        == [("quiet",)] * 4
    )
    refresh_leaderboard(leaderboard, updated_df, scoring, since=at(100))
    assert_same_rows(
        leaderboard.read().drop("mart_updated_at"),
        match_leaderboard(updated_df, scoring),
    )


def get_ledger_row(warehouse, batch_id):
    row = warehouse.read("batch_runs").filter(F.col("batch_id") == batch_id).first()
    return row.status, row.finished_at is not None, json.loads(row.details)


def test_valid_batch_completes_all_steps_despite_transient_failure(
    spark, table, warehouse, monkeypatch
):
    older_facts = facts(
        make_complete_match("older"), pending=["g5"], processed_at=at(0)
    )
    warehouse.facts.append(
        table(
            "raw_events",
            older_facts + facts(make_complete_match("newest"), pending=["g5"]),
        )
    )
    injected_errors = [OSError("made-up storage failure")]
    original_admit_pending = maintenance.admit_pending

    def flaky_admit_pending(*args):
        if injected_errors:
            raise injected_errors.pop()
        return original_admit_pending(*args)

    monkeypatch.setattr(maintenance, "admit_pending", flaky_admit_pending)
    steps = zip(
        ["start", "archive", "reconcile", "models", "export", "finish"],
        [None, 15, 1, 0, 9, None],
        strict=True,
    )
    expected = [
        (step_number, step, "newest", "done", count, "success")
        for step_number, (step, count) in enumerate(steps, 1)
    ]
    assert collect_sorted_tuples(Maintenance(warehouse).run("nightly")) == expected
    assert get_ledger_row(warehouse, "nightly")[:2] == ("success", True)

    assert collect_sorted_tuples(
        Archives(spark, warehouse.archive_root).summary(), "run_id", "pending_late"
    ) == [("newest", 1)]
    model_dfs = model_tables(warehouse)
    assert list(model_dfs) == MODEL_TABLES
    assert collect_sorted_tuples(model_dfs["match_overview"], "run_id", "status") == [
        ("newest", "corrected"),
        ("older", "provisional"),
    ]
    assert all(
        "mart_updated_at" in model_dfs[name].columns for name in PRESENTATION_MODELS
    )
    assert warehouse.read(RESULTS_TABLE).filter("passed").count() == 22

    assert collect_sorted_tuples(Maintenance(warehouse).run("nightly")) == expected
    assert (
        len(list(Path(warehouse.archive_root).iterdir()))
        == len(list(Path(warehouse.export_root).iterdir()))
        == 1
    )


def test_data_quality_failure_fails_batch_after_retry_and_skips_export(
    table, warehouse
):
    open_session_events = make_complete_match()[:-1]
    later_event = event("match_started", "e1", 500, run_id="run-2")
    warehouse.facts.append(
        table("raw_events", facts([*open_session_events, later_event]))
    )
    batch_details = {
        "run_id": "run-1",
        "archive": "earlier",
        "reconcile": {"kept": [1.5, None]},
    }
    warehouse.table("batch_runs").append(
        table(
            "batch_runs",
            [("stopped", at(0), None, "running", json.dumps(batch_details))],
        )
    )
    assert collect_sorted_tuples(Maintenance(warehouse).resume()) == [
        ("stopped", "run-1", "running", "models", "failed")
    ]
    failure_details = {
        "models": {"returncode": 1, "failed_tests": 1},
        "failure_type": "ChecksFailed",
    }
    assert get_ledger_row(warehouse, "stopped") == (
        "failed",
        True,
        batch_details | failure_details,
    )
    assert (
        collect_sorted_tuples(
            warehouse.read(RESULTS_TABLE).filter("NOT passed"), "test_name"
        )
        == [("sessions_closed",)] * 2
    )
    assert not Path(warehouse.export_root).exists()
    assert not Path(warehouse.archive_root).exists()


def test_error_in_one_run_does_not_fail_other_batches(table, warehouse, monkeypatch):
    original_archive_runs = maintenance.archive_runs
    run_ids = ["bad", "good", "fine"]

    def archive_or_fail_on_bad_run(df, archive_root):
        if not df.filter("run_id = 'bad'").isEmpty():
            raise OSError("made-up storage failure")
        return original_archive_runs(df, archive_root)

    monkeypatch.setattr(maintenance, "archive_runs", archive_or_fail_on_bad_run)
    warehouse.facts.append(
        table(
            "raw_events",
            facts(evt for run_id in run_ids for evt in make_complete_match(run_id)),
        )
    )
    interrupted_batches = [
        (run_id, at(0), None, "running", json.dumps({"run_id": run_id}))
        for run_id in run_ids
    ]
    warehouse.table("batch_runs").append(table("batch_runs", interrupted_batches))
    batch_statuses = collect_sorted_tuples(
        Maintenance(warehouse, export=False).resume(), "batch_id", "status_after"
    )
    assert batch_statuses == [
        ("bad", "failed"),
        ("fine", "success"),
        ("good", "success"),
    ]
    assert get_ledger_row(warehouse, "bad")[2] == {
        "run_id": "bad",
        "failure_type": "OSError",
    }


def test_failing_runs_are_fully_quarantined_and_valid_runs_are_exported(
    table, warehouse
):
    orphan_samples = [
        event(
            "server_sample",
            f"stray-{seconds}",
            seconds,
            run_id="broken",
            server_id="gs-9",
        )
        for seconds in (0, 10, 20)
    ]
    invalid_run_facts = facts(
        [*make_complete_match("broken")[:-1], *orphan_samples], pending=["stray-20"]
    )
    warehouse.facts.append(
        table(
            "raw_events",
            invalid_run_facts
            + facts(make_complete_match("sound"), processed_at=at(500)),
        )
    )
    assert collect_sorted_tuples(
        quarantine_and_maintain(warehouse).drop("namespace")
    ) == [
        (
            "broken",
            ["server_reference", "sessions_closed"],
            3,
            "quarantined",
            17,
            None,
            None,
        ),
        ("sound", [], 0, "kept", 15, "success", 9),
    ]
    assert_same_rows(
        warehouse.read(QUARANTINED_FACTS), table("raw_events", invalid_run_facts)
    )
    assert collect_sorted_tuples(
        warehouse.read(QUARANTINED_RUNS), "run_id", "failures"
    ) == [("broken", 3)]


def test_run_step_enforces_dependencies_and_keeps_pinned_run(table, warehouse):
    job = Maintenance(warehouse)
    assert collect_sorted_tuples(
        job.run("too-early"), "step_number", "run_id", "state"
    )[:2] == [(1, None, "failed"), (2, None, "skipped")]

    warehouse.facts.append(table("raw_events", facts(make_complete_match("pinned"))))
    job.run_step("stepwise", "start")
    warehouse.facts.append(
        table("raw_events", facts(make_complete_match("newer"), processed_at=at(500)))
    )
    job.run_step("stepwise", "start")
    with pytest.raises(StepRefused):
        job.run_step("stepwise", "reconcile")
    report = collect_sorted_tuples(
        job.run_step("stepwise", "archive"), "step_number", "run_id", "state"
    )
    assert report[1:3] == [(2, "pinned", "done"), (3, "pinned", "waiting")]
    assert get_ledger_row(warehouse, "stepwise")[:2] == ("running", False)


def test_export_can_be_disabled(table, warehouse):
    batch_details = {
        "run_id": "run-1",
        "archive": "earlier",
        "reconcile": {},
        "models": {"returncode": 0},
    }
    warehouse.table("batch_runs").append(
        table(
            "batch_runs",
            [("stopped", at(0), at(1), "failed", json.dumps(batch_details))],
        )
    )
    Maintenance(warehouse, export=False).run("stopped")
    assert get_ledger_row(warehouse, "stopped") == (
        "success",
        True,
        batch_details | {"export": "disabled"},
    )
    assert not Path(warehouse.export_root).exists()


def test_export_after_build_does_not_reparse_envelopes(table, warehouse):
    warehouse.facts.append(
        table(
            "raw_events",
            facts(make_complete_match("wanted") + make_complete_match("other")),
        )
    )
    batch_details = {"run_id": "wanted", "archive": "earlier", "reconcile": {}}
    warehouse.table("batch_runs").append(
        table(
            "batch_runs",
            [("stopped", at(0), None, "running", json.dumps(batch_details))],
        )
    )
    with plans_of_writes() as plans:
        assert collect_sorted_tuples(
            Maintenance(warehouse).resume(), "status_after"
        ) == [("success",)]
    assert sum("envelope#" in plan for plan in plans) == 1
    assert (
        get_ledger_row(warehouse, "stopped")[2]["export"]["rows"] == 4 + 1 + 2 + 1 + 1
    )
