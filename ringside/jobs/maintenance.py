"""Maintenance: pin a live run, archive it, reconcile it, build and test the models, and export it.

Each step processes a set of batches, so resuming many interrupted batches takes no more scans of
the facts than running one. Failures are still isolated per run. All progress is recorded in the
ledger, and every step is safe to retry.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.errors import ChecksFailed, NoFacts, StepRefused
from ringside.functions import struct_of
from ringside.functions.json import json_object
from ringside.jobs.archive import archive_runs
from ringside.jobs.build import build_models, check_models
from ringside.jobs.export import export_each_run
from ringside.jobs.isolation import run_with_failure_isolation
from ringside.jobs.ledger import STEPS, Ledger, step_number
from ringside.jobs.reconcile import admit_pending
from ringside.jobs.scope import Scope
from ringside.models.events import is_live, is_pending
from ringside.operators.grouping import sum_by_key, union_all
from ringside.operators.joins import join_skewed, in_runs
from ringside.plans.model_graph import Models
from ringside.schemas import LIVE_NAMESPACE
from ringside.sources.files import unique_folder_name
from ringside.sources.scratch import stage
from ringside.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MAX_ATTEMPTS = 2


def _outcomes(
    runs: DataFrame, result: Column | None = None, failure_type: Column | None = None
) -> DataFrame:
    """Build a step's outcome for each run: its `result` and, if it failed, the `failure_type`."""
    result, failure_type = (
        F.lit(None).cast("string") if col is None else col
        for col in (result, failure_type)
    )
    return runs.select(
        "run_id",
        result.alias("result"),
        failure_type.cast("string").alias("failure_type"),
    )


def _build_failure_outcomes(runs: DataFrame, error: Exception) -> DataFrame:
    return _outcomes(runs, failure_type=F.lit(type(error).__name__))


class Maintenance:
    """Runs maintenance on `warehouse`. If `export` is false, that step writes nothing and is recorded as disabled."""

    def __init__(self, warehouse: Warehouse, export: bool = True):
        self.warehouse = warehouse
        self.export = export
        self.ledger = Ledger(warehouse.table("batch_runs"))
        self._built: dict[int | None, Models] = {}

    def run(self, batch_id: str | None = None) -> DataFrame:
        """Run all remaining steps of a batch (a new one by default) and return its report."""
        batch_id = batch_id or unique_folder_name()
        self._start(batch_id)
        self._advance(self._unfinished(F.col("batch_id") == batch_id))
        return self.ledger.report(batch_id)

    def run_step(self, batch_id: str, step: str) -> DataFrame:
        """Run one step and return the batch's report. Intended for schedulers that run each step as its own task."""
        if step == "start":
            self._start(batch_id)
        else:
            ready = self._unfinished(
                (F.col("batch_id") == batch_id)
                & (F.col("next_step") >= step_number(step))
            )
            if ready.isEmpty():
                raise StepRefused(
                    f"the batch {batch_id} is unknown, has finished or is not ready for {step}"
                )
            self._take(step, ready)
        return self.ledger.report(batch_id)

    def resume(self) -> DataFrame:
        """Resume every batch that has not succeeded. Returns all batches with their status before and after."""
        before = stage(
            self.ledger.batches().select("batch_id", "run_id", "status", "next_step")
        )
        unfinished = self._unfinished(F.lit(True))
        unpinned = unfinished.filter(F.isnull("run_id"))
        if not unpinned.isEmpty():
            patch = json_object(failure_type=F.lit(StepRefused.__name__))
            self.ledger.amend(
                unpinned.withColumns({"status": F.lit("failed"), "patch": patch})
            )
        self._advance(unfinished)

        was_resumed = F.expr("status != 'success' AND run_id IS NOT NULL")
        return before.select(
            "batch_id",
            "run_id",
            F.col("status").alias("status_before"),
            F.when(was_resumed, F.get(F.lit(STEPS), F.col("next_step") - 1)).alias(
                "resumed_at"
            ),
        ).join(
            self.warehouse.read("batch_runs").selectExpr(
                "batch_id", "status AS status_after"
            ),
            "batch_id",
        )

    def _unfinished(self, condition: Column) -> DataFrame:
        batches = self.ledger.batches().filter(condition).filter("status != 'success'")
        return stage(batches.select("batch_id", "run_id", "next_step"))

    def _advance(self, batches: DataFrame) -> None:
        """Run the steps in order. All batches finish a step before the next starts; failed batches do not continue."""
        batches = batches.filter(F.isnotnull("run_id"))
        for step in STEPS[1:]:
            needs_step = F.col("next_step") <= step_number(step)
            if not batches.filter(needs_step).isEmpty():
                batches = batches.filter(~needs_step).unionByName(
                    self._take(step, batches.filter(needs_step))
                )

    def _take(self, step: str, batches: DataFrame) -> DataFrame:
        """Run `step` for `batches`, retry failures and update the ledger. Returns the batches that succeeded."""
        succeeded, remaining = [], batches
        if step != "export":
            self._built = {}
        for _ in range(MAX_ATTEMPTS):
            attempted = self._attempt(step, remaining.select(*batches.columns))
            succeeded.append(attempted.filter("status != 'failed'"))
            remaining = attempted.filter("status = 'failed'")
            if remaining.isEmpty():
                break
        self.ledger.amend(union_all([*succeeded, remaining]))
        return union_all(succeeded).select(*batches.columns)

    def _attempt(self, step: str, batches: DataFrame) -> DataFrame:
        def to_ledger_updates(outcomes: DataFrame) -> DataFrame:
            status = F.nvl2(
                "failure_type",
                F.lit("failed"),
                F.lit("success" if step == "finish" else "running"),
            )
            patch = json_object(**{step: "result"}, failure_type="failure_type")
            return outcomes.select(
                "run_id", status.alias("status"), patch.alias("patch")
            )

        step_handlers = {
            "archive": self._archive,
            "reconcile": self._reconcile,
            "models": self._build_and_test,
            "export": self._export,
            "finish": _outcomes,
        }
        updates = run_with_failure_isolation(
            batches.select("run_id").distinct(),
            lambda runs: to_ledger_updates(step_handlers[step](runs)),
            lambda run, error: to_ledger_updates(_build_failure_outcomes(run, error)),
        )
        return stage(join_skewed(batches, updates, ["run_id"]))

    def _start(self, batch_id: str) -> None:
        try:
            latest_run = Scope(LIVE_NAMESPACE).latest_run(self.warehouse.facts.read())
            self.ledger.open(batch_id, "running", {"run_id": latest_run.run_id})
        except NoFacts:
            self.ledger.open(batch_id, "failed", {"failure_type": NoFacts.__name__})

    def _archive(self, runs: DataFrame) -> DataFrame:
        facts = self.warehouse.facts.read().filter(is_live() & in_runs(runs))
        archives = archive_runs(facts, self.warehouse.archive_root)
        is_archived = F.isnotnull("folder")
        return _outcomes(
            runs.join(archives.manifests, "run_id", "left"),
            F.when(is_archived, F.struct("folder", "rows")),
            F.when(~is_archived, NoFacts.__name__),
        )

    def _reconcile(self, runs: DataFrame) -> DataFrame:
        scope = is_live() & in_runs(runs)
        pending = self.warehouse.facts.read().filter(scope & is_pending())
        corrected_counts = stage(
            sum_by_key(
                ["run_id"],
                runs,
                pending.selectExpr("run_id", "true AS late_rows_corrected"),
            )
        )
        admit_pending(self.warehouse.facts, scope)
        return _outcomes(corrected_counts, F.struct("late_rows_corrected"))

    def _build_and_test(self, runs: DataFrame) -> DataFrame:
        # A retry rebuilds only if the previous build did not complete or the facts have changed since.
        facts_version = self.warehouse.facts.changed_at()
        try:
            if facts_version not in self._built:
                self._built = {facts_version: build_models(self.warehouse)}
            failed_tests = (
                check_models(self.warehouse, self._built[facts_version])
                .filter("NOT passed")
                .count()
            )
        except Exception as error:
            # All runs share the build, so retrying with a subset of them would not help.
            log.exception("building the models failed")
            return _build_failure_outcomes(runs, error)
        result = struct_of(
            returncode=F.lit(int(failed_tests > 0)), failed_tests=F.lit(failed_tests)
        )
        return _outcomes(
            runs, result, F.lit(ChecksFailed.__name__ if failed_tests else None)
        )

    def _export(self, runs: DataFrame) -> DataFrame:
        if not self.export:
            return _outcomes(runs, F.lit("disabled"))
        # Evict the cached models so that a retry recomputes from the facts, in case another job replaced the tables.
        cached_models = self._built.pop(self.warehouse.facts.changed_at(), None)
        return _outcomes(
            export_each_run(self.warehouse, LIVE_NAMESPACE, runs, cached_models),
            F.struct("folder", "rows"),
        )
