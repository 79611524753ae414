"""Quarantine runs that fail a data test, so that one bad run does not block every export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.jobs.maintenance import Maintenance
from ringside.operators.grouping import sum_by_key
from ringside.plans.model_graph import Models
from ringside.quality.suite import failures_per_run
from ringside.schemas import EVENT_KEY, LIVE_NAMESPACE, RUN_KEY
from ringside.sources.scratch import stage
from ringside.sources.warehouse import Warehouse

QUARANTINED_FACTS = "quarantined_events"
QUARANTINED_RUNS = "quarantined_runs"


def quarantine_failing_runs(warehouse: Warehouse) -> DataFrame:
    """Move all facts of each run that fails a data test to `quarantined_events`.

    Returns every run with its `failed_tests`, `failures`, `verdict` and its `row_count` in the table that
    now contains it. Failing runs are also recorded in `quarantined_runs`. Rows are copied before they are
    deleted, so an interruption loses no data and a rerun completes the move.
    """
    models = Models.of(warehouse)
    quarantine = warehouse.table(QUARANTINED_FACTS)
    verdicts = stage(
        failures_per_run(models).selectExpr(
            "*", "IF(failures = 0, 'kept', 'quarantined') AS verdict"
        )
    )
    failing_runs = verdicts.filter("verdict = 'quarantined'")
    facts_to_move = stage(models.facts.join(failing_runs, RUN_KEY, "semi"))
    quarantine.insert_new(facts_to_move, EVENT_KEY)
    audit_records = failing_runs.withColumn("tested_at", F.current_timestamp())
    warehouse.table(QUARANTINED_RUNS).replace(
        failing_runs.select(*RUN_KEY), audit_records
    )
    warehouse.facts.replace(facts_to_move.select(*EVENT_KEY))

    facts_by_verdict = {
        "kept": warehouse.facts.read(),
        "quarantined": quarantine.read(),
    }
    row_flags = (
        df.selectExpr(*RUN_KEY, f"'{name}' AS verdict", "true AS row_count")
        for name, df in facts_by_verdict.items()
    )
    with_counts = verdicts.join(
        sum_by_key([*RUN_KEY, "verdict"], *row_flags), [*RUN_KEY, "verdict"]
    )
    return stage(with_counts.select(*verdicts.columns, "row_count"))


def quarantine_and_maintain(
    warehouse: Warehouse, batch_id: str | None = None
) -> DataFrame:
    """Quarantine failing runs, then run maintenance. Adds `batch_status` and `exported_rows` for the pinned run."""
    runs = quarantine_failing_runs(warehouse)
    export_step = Maintenance(warehouse).run(batch_id).filter("step = 'export'")
    batch = export_step.selectExpr(
        f"'{LIVE_NAMESPACE}' AS namespace",
        "run_id",
        "batch_status",
        "amount AS exported_rows",
    )
    return runs.join(batch, RUN_KEY, "left")
