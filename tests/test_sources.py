"""Tests for tables, scratch storage, backlogs and spools."""

import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from ringside.errors import ConcurrentWriteError, RingsideError
from ringside.sources.files import FileSystemClient
from ringside.sources.layout import UNPARTITIONED, Layout
from ringside.sources.scratch import scratch_scope, get_shared_folder, stage
from ringside.sources.spool import Backlog, Spool
from ringside.sources.table import Table
from ringside.streaming.runner import BatchKey
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.telemetry import record
from tests.support.work import (
    plans_of_writes,
    count_shuffles,
    create_large_input_session,
)


def rows(spark, *pairs):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(repr, pairs))} AS given (id, label)"
    ).coalesce(1)


@pytest.fixture(
    params=[UNPARTITIONED, Layout("id", span=3)], ids=["plain", "partitioned"]
)
def filled(request, any_size, tmp_path):
    table = Table(
        any_size, str(tmp_path / "a table"), "id INT, label STRING", request.param
    )
    table.append(rows(any_size, (1, "a"), (2, "b")))
    table.append(rows(any_size, (3, "c")))
    return table


def test_changes_are_visible_to_other_jobs_and_plain_parquet_readers(filled):
    spark = filled.spark
    assert filled.update(F.col("id") == 1, {"label": F.lit("updated")}) == 1
    assert filled.delete(F.col("id") == 2) == 1
    filled.insert_new(rows(spark, (3, "loses"), (4, "new")), ["id"])
    filled.replace(
        rows(spark, (4, ""), (5, "")).select("id"), rows(spark, (5, "replaces"))
    )
    assert collect_sorted_tuples(Table(spark, filled.location).read()) == [
        (1, "updated"),
        (3, "c"),
        (5, "replaces"),
    ]
    assert_same_rows(
        spark.read.parquet(filled.source).select("id", "label"), filled.read()
    )


def test_only_files_with_affected_rows_are_rewritten(filled):
    files = set(filled.read().inputFiles())
    changed_at = filled.changed_at()
    assert filled.delete(F.col("id") == 9) == 0
    assert filled.changed_at() == changed_at
    filled.update(F.col("id") == 3, {"label": F.lit("updated")})
    assert len(files - set(filled.read().inputFiles())) == 1


def test_rewrite_deletes_own_replaced_files_and_retains_those_of_other_jobs(
    filled, tmp_path
):
    filled.delete(F.col("id") == 3)
    Table(filled.spark, filled.location).delete(F.col("id") == 1)
    (retained_file,) = (tmp_path / "a table.replaced").rglob("part-*.parquet")
    assert collect_sorted_tuples(filled.spark.read.parquet(str(retained_file))) == [
        (1, "a"),
        (2, "b"),
    ]


@pytest.mark.parametrize("moves_made", [1, 2, 3, 4])
def test_next_reader_completes_interrupted_commit(filled, monkeypatch, moves_made):
    original_move = FileSystemClient.move
    allowed_moves = iter(range(moves_made))

    def move_until_interrupted(*args):
        if next(allowed_moves, None) is None:
            raise KeyboardInterrupt
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(FileSystemClient, "move", move_until_interrupted)
        filled.update(F.col("id") > 1, {"label": F.lit("new")})
    assert collect_sorted_tuples(Table(filled.spark, filled.location).read()) == [
        (1, "a"),
        (2, "new"),
        (3, "new"),
    ]


def test_failed_write_leaves_table_unchanged(filled):
    with pytest.raises(Exception, match="disk gone"):
        filled.update(
            F.col("id") > 1,
            {
                "label": F.when(F.col("id") == 3, F.raise_error("disk gone")).otherwise(
                    "half"
                )
            },
        )
    assert collect_sorted_tuples(filled.read()) == [(1, "a"), (2, "b"), (3, "c")]


def test_batch_append_is_idempotent_after_compaction(spark, tmp_path):
    table = Table(
        spark,
        str(tmp_path / "table"),
        "id INT, label STRING, query_id STRING, batch_id BIGINT",
    )
    for query_id in ("query", "other"):
        BatchKey(query_id, 7).append_once(table, rows(spark, (4, query_id)))
    table.compact()
    assert len(table.read().inputFiles()) == 1
    BatchKey("query", 7).append_once(table, rows(spark, (4, "twice")))
    assert collect_sorted_tuples(table.read(), "label") == [("other",), ("query",)]


@pytest.mark.parametrize("step", ["_write", "publish"])
def test_concurrent_rewrite_of_same_file_conflicts_but_append_does_not(
    filled, monkeypatch, step
):
    target = filled if step == "_write" else filled._publisher
    other_writer = Table(filled.spark, filled.location)
    original_method = getattr(target, step)

    def inject_concurrent_write(write):
        monkeypatch.setattr(
            target,
            step,
            lambda *args, **kwargs: (write(), original_method(*args, **kwargs))[1],
        )

    inject_concurrent_write(lambda: other_writer.append(rows(filled.spark, (4, "d"))))
    filled.delete(F.col("id") == 3)
    inject_concurrent_write(lambda: other_writer.delete(F.col("id") == 2))
    with pytest.raises(ConcurrentWriteError):
        filled.delete(F.col("id") == 1)
    assert collect_sorted_tuples(other_writer.read(), "id") == [(1,), (4,)]


@pytest.mark.parametrize("copied_at_once", [True, False])
def test_initial_data_is_never_changed(spark, tmp_path, copied_at_once):
    initial_path = str(tmp_path / "given")
    rows(spark, (1, "a"), (2, "b")).repartition(2).write.parquet(initial_path)
    table = Table(
        spark, str(tmp_path / "table"), "id INT, label STRING", initial=initial_path
    )
    if copied_at_once:
        table.create()
    table.delete(F.col("id") == 1)
    assert (table.read().count(), spark.read.parquet(initial_path).count()) == (1, 2)


def test_reading_unwritten_table_without_schema_raises(spark, tmp_path):
    with pytest.raises(RingsideError):
        Table(spark, str(tmp_path)).read()


def test_staged_files_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        staged_df = stage(spark.range(3))
        file = Path(urlparse(staged_df.inputFiles()[0]).path)
        assert file.is_relative_to(urlparse(get_shared_folder(spark)).path)
        assert staged_df.count() == 3
    assert not file.exists()


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RingsideError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_backlog_streams_all_rows_in_order(spark):
    backlog = Backlog(stage(spark.range(90).repartition(4)), ["id"], min_deliveries=3)
    batches = []
    query = (
        backlog.stream()
        .writeStream.foreachBatch(
            lambda df, _: batches.append(collect_sorted_tuples(df))
        )
        .start()
    )
    while backlog.waiting:
        backlog.release_next()
        query.processAllAvailable()
    query.stop()
    assert len(batches) == 3
    assert [row for batch in batches for row in batch] == [(i,) for i in range(90)]


def test_backlog_is_split_into_size_bounded_deliveries(spark):
    assert Backlog(stage(spark.range(10_000)), ["id"], batch_bytes=2000).waiting > 20


def test_delivery_spanning_multiple_micro_batches_preserves_order(spark, tmp_path):
    spool = Spool(spark, str(tmp_path), "id BIGINT")
    bounds = []
    spool.deliver(spark.range(400_000).selectExpr("id * 7919 % 400000 AS id"), ["id"])

    def record_batch_bounds(df, _):
        bounds.extend(df.selectExpr("min(id)", "max(id) + 1").first())

    query = (
        spool.stream(batch_bytes=1)
        .writeStream.foreachBatch(record_batch_bounds)
        .start()
    )
    query.processAllAvailable()
    query.stop()
    assert len(bounds) > 6
    assert bounds[::2] == [0, *bounds[1:-1:2]]
    assert bounds[-1] == 400_000


@pytest.fixture
def large(spark, tmp_path):
    """Return a table that is treated as large and has not yet copied its initial data."""
    session = create_large_input_session(spark)
    initial_path = str(tmp_path / "given")
    rows(session, (1, "a"), (1, "b"), (2, "c"), (3, "d")).write.parquet(initial_path)
    return Table(
        session,
        str(tmp_path / "table"),
        "id INT, label STRING",
        Layout("id", buckets=2),
        initial_path,
    )


def test_large_initial_data_is_copied_with_zstd_and_no_shuffle(large):
    with plans_of_writes() as plans:
        large.append(rows(large.spark, (4, "e")))
    assert count_shuffles(plans, "label") == 0
    assert all(file.endswith(".zstd.parquet") for file in large.read().inputFiles())
    assert collect_sorted_tuples(large.read()) == [
        (1, "a"),
        (1, "b"),
        (2, "c"),
        (3, "d"),
        (4, "e"),
    ]


def test_large_table_shuffles_on_compaction_but_not_on_update(large):
    with plans_of_writes() as plans:
        assert large.update(F.col("id") == 2, {"label": F.lit("updated")}) == 1
        assert count_shuffles(plans, "label") == 0
        large.compact()
        assert count_shuffles(plans, "label") > 0
    assert collect_sorted_tuples(large.read()) == [
        (1, "a"),
        (1, "b"),
        (2, "updated"),
        (3, "d"),
    ]


def test_delete_from_large_table_does_not_shuffle_retained_rows(large):
    with plans_of_writes() as plans:
        large.replace(rows(large.spark, (1, "a"), (3, "d"), (9, "c")))
    assert count_shuffles(plans, "label") == 0
    large.replace(rows(large.spark, (2, "c")).limit(0))
    assert collect_sorted_tuples(large.read()) == [(1, "b"), (2, "c")]


def test_large_backlog_is_split_in_order_by_shuffling_only_keys(as_if_large):
    staged_df = stage(
        as_if_large()
        .range(90)
        .selectExpr("nullif(id, 0) AS id", "string(id) AS body")
        .repartition(4)
    )
    with plans_of_writes() as plans:
        backlog = Backlog(staged_df, ["id"], min_deliveries=3)
        batches = []
    assert count_shuffles(plans, "body") == 0
    query = (
        backlog.stream()
        .writeStream.foreachBatch(
            lambda df, _: batches.append(collect_sorted_tuples(df, "body"))
        )
        .start()
    )
    while backlog.waiting:
        backlog.release_next()
        query.processAllAvailable()
    query.stop()
    assert [len(batch) for batch in batches] == [30] * 3
    assert [
        i for batch in batches for i in sorted(int(body) for (body,) in batch)
    ] == list(range(90))


def test_large_single_batch_backlog_streams_all_rows_without_shuffle(as_if_large):
    staged_df = stage(
        as_if_large().range(90).selectExpr("id", "string(id) AS body").repartition(4)
    )
    with plans_of_writes() as plans:
        backlog = Backlog(staged_df, ["id"], min_deliveries=1)
        batches = []
    assert count_shuffles(plans, "body") == 0
    query = (
        backlog.stream()
        .writeStream.foreachBatch(
            lambda df, _: batches.append(collect_sorted_tuples(df))
        )
        .start()
    )
    query.processAllAvailable()
    query.stop()
    assert batches == [collect_sorted_tuples(staged_df)]
