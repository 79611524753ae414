"""Test the number of output files written by a multi-run export."""

from pathlib import Path

from ringside.jobs.export import export_each_run
from ringside.operators.grouping import values_to_df
from ringside.sources.warehouse import Warehouse
from tests.support.compare import collect_sorted_tuples
from tests.support.telemetry import event, facts, write_data_folder


def test_file_count_is_bounded_by_runs_plus_tasks(as_if_large, tmp_path):
    spark = as_if_large()
    num_tasks = spark.sparkContext.defaultParallelism
    run_ids = [f"run-{index}" for index in range(2 * num_tasks)]
    events = [event("match_created", "created", run_id=run_id) for run_id in run_ids]
    events += [
        event("server_sample", f"e{window}", 10 * window, run_id=run_id)
        for run_id in run_ids
        for window in range(12)
    ]
    warehouse = Warehouse.copy_of(
        spark, write_data_folder(tmp_path, raw_events=facts(events)), "raw_events"
    )
    (export_dir,), *_ = collect_sorted_tuples(
        export_each_run(warehouse, "live", values_to_df(spark, "run_id", run_ids)),
        "folder",
    )
    part_files = list(
        Path(export_dir.removeprefix("file:"), "server_health").rglob("part-*")
    )
    assert sum(
        len(file.read_text().splitlines()) - 1 for file in part_files
    ) == 12 * len(run_ids)
    assert len(run_ids) <= len(part_files) < len(run_ids) + num_tasks
