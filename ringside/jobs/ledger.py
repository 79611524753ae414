"""Ledger that tracks the pinned run, progress and final status of each maintenance batch."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.functions.json import (
    member,
    merge_objects,
    get_number_field,
    get_string_field,
    with_document,
)
from ringside.functions.logic import first_match
from ringside.sources.table import Table

STEPS = ["start", "archive", "reconcile", "models", "export", "finish"]

# JSON path of each step's summary count within `details`.
_STEP_COUNT_PATHS = {
    "archive": "archive.rows",
    "reconcile": "reconcile.late_rows_corrected",
    "models": "models.failed_tests",
    "export": "export.rows",
}


def step_number(step: str) -> int:
    return STEPS.index(step) + 1


class Ledger:
    """Stores one row per batch. `details` is a JSON object with the pinned `run_id` and one field per step reached."""

    def __init__(self, table: Table):
        self._table = table

    def batches(self) -> DataFrame:
        """Return each batch's current state, with `run_id` and `next_step`, the number of its first incomplete step."""
        run_id = get_string_field("document", "run_id")
        incomplete_conditions = {
            "start": run_id.isNull(),
            "archive": member("document", "archive").isNull(),
            "reconcile": member("document", "reconcile").isNull(),
            "models": ~get_number_field("document", "models.returncode").eqNullSafe(0),
            "export": member("document", "export").isNull(),
            "finish": F.lit(True),
        }
        next_step = first_match(
            (condition, step_number(step))
            for step, condition in incomplete_conditions.items()
        )
        return with_document(self._table.read(), "details").withColumns(
            {"run_id": run_id, "next_step": next_step}
        )

    def open(self, batch_id: str, status: str, details: dict[str, str]) -> None:
        """Insert a batch unless `batch_id` already exists."""
        row = self._table.spark.range(1, numPartitions=1).select(
            F.lit(batch_id).alias("batch_id"),
            F.current_timestamp().alias("started_at"),
            F.lit(status).alias("status"),
            F.lit(json.dumps(details)).alias("details"),
        )
        self._table.insert_new(_with_finish_time(row), ["batch_id"])

    def amend(self, updates: DataFrame) -> None:
        """Set the `status` of each batch in `updates` and merge its JSON `patch` into `details`."""
        updated = (
            self._table.read()
            .drop("status")
            .join(updates.select("batch_id", "status", "patch"), "batch_id")
        )
        merged = updated.withColumn("details", merge_objects("details", "patch")).drop(
            "patch"
        )
        self._table.replace(updates.select("batch_id"), _with_finish_time(merged))

    def report(self, batch_id: str) -> DataFrame:
        """Return one row per step of a batch, with its `state` and summary count (`amount`)."""
        steps = (
            self.batches()
            .filter(F.col("batch_id") == batch_id)
            .select("*", F.posexplode(F.lit(STEPS)).alias("index", "step"))
            .withColumn("step_number", F.col("index") + 1)
        )
        state = """CASE
            WHEN status = 'success' OR step_number < next_step THEN 'done'
            WHEN status != 'failed' THEN 'waiting'
            WHEN step_number = next_step THEN 'failed'
            ELSE 'skipped' END AS state"""
        amount = first_match(
            (F.col("step") == step, get_number_field("document", path))
            for step, path in _STEP_COUNT_PATHS.items()
        )
        return steps.withColumn("amount", amount.cast("long")).selectExpr(
            "step_number", "step", "run_id", state, "amount", "status AS batch_status"
        )


def _with_finish_time(batches: DataFrame) -> DataFrame:
    return batches.withColumn(
        "finished_at", F.when(F.col("status") != "running", F.current_timestamp())
    )
