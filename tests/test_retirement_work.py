"""Shuffle behavior when retiring and restoring large runs."""

from hashlib import sha256

from ringside.jobs.archive import Archives
from ringside.jobs.retirement import restore_runs, retire_runs
from ringside.sources.inputs import read_facts
from ringside.sources.layout import Layout
from ringside.sources.table import Table
from ringside.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.telemetry import at, event, facts, write_data_folder
from tests.support.work import (
    plans_of_writes,
    count_shuffles,
    create_low_broadcast_threshold_session,
)


def test_envelopes_are_shuffled_only_to_sort_the_archive(spark, tmp_path):
    events = [
        event("match_started", sha256(str(i).encode()).hexdigest()) for i in range(3000)
    ]
    replayed_facts = facts(events[:2], namespace="replay-1", processed_at=at(200_000))
    data_dir = write_data_folder(tmp_path, raw_events=facts(events) + replayed_facts)
    warehouse = Warehouse.copy_of(
        create_low_broadcast_threshold_session(spark), data_dir, "raw_events"
    )
    with plans_of_writes() as plans:
        retire_runs(warehouse)
        assert (
            collect_sorted_tuples(warehouse.facts.read(), "namespace")
            == [("replay-1",)] * 2
        )
        restore_runs(warehouse.facts, Archives(warehouse.spark, warehouse.archive_root))
    assert count_shuffles(plans, "envelope") == 1
    assert_same_rows(
        warehouse.facts.read(),
        read_facts(warehouse.spark, data_dir),
        free_json=["envelope"],
    )


def test_delete_by_key_preserves_unmatched_duplicates_and_null_keys(any_size, tmp_path):
    table = Table(
        any_size, str(tmp_path), "id INT, label STRING", Layout("id", buckets=2)
    )
    table.append(
        any_size.sql(
            "VALUES (1, 'a'), (1, 'b'), (1, 'b'), (1, NULL), (2, 'a') AS given (id, label)"
        )
    )
    table.replace(any_size.sql("VALUES (1, 'a'), (1, NULL) AS given (id, label)"))
    assert collect_sorted_tuples(table.read().fillna("")) == [
        (1, ""),
        (1, "b"),
        (1, "b"),
        (2, "a"),
    ]
