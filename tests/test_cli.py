"""End-to-end tests of operational CLI workflows, starting from an empty warehouse."""

import json

import pytest

from ringside.cli import main
from tests.support.telemetry import (
    at,
    event,
    facts,
    record,
    make_complete_match,
    write_data_folder,
)


@pytest.fixture
def ringside(spark, warehouse, capsys):
    def run(command, *args, status=0):
        assert main([command, warehouse.root, *args], spark) == status
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run


def column(rows, name):
    return [row[name] for row in rows]


def test_migrated_tables_can_be_validated_queried_and_monitored(ringside, tmp_path):
    unknown_server_event = event("server_sample", "elsewhere", server_id="gs-9")
    ringside(
        "migrate",
        "--adopt",
        write_data_folder(
            tmp_path, raw_events=facts([*make_complete_match(), unknown_server_event])
        ),
    )
    assert [
        row["test_name"] for row in ringside("build", status=1) if not row["passed"]
    ] == ["server_reference"]
    assert column(
        ringside("check", "--test", "server_reference", status=1), "server_id"
    ) == ["gs-9"]
    assert (
        len(ringside("sql", "SELECT * FROM player_match_history", "--over", "built"))
        == 4
    )
    assert ringside("sql", "SELECT status FROM match_status") == [{"status": "final"}]
    assert ringside(
        "sql", "SELECT sum(wins) AS wins FROM leaderboard", "--over", "datasets"
    ) == [{"wins": 1}]
    assert ringside("refresh") == []
    assert ringside("compact") == [{"rows_moved": 16}]
    assert {row["metric"]: row["value"] for row in ringside("collect")}[
        "canonical_events"
    ] == 16
    assert column(ringside("live", "live_occupancy", "--catch-up"), "sessions") == [1]
    assert set(column(ringside("health", str(tmp_path)), "dependency")) == {
        "store",
        "monitor",
    }
    assert column(ringside("quarantine"), "failed_tests") == [["server_reference"]]
    ringside("export", "--namespace", "no good", status=1)


def test_recovery_reports_data_loss_and_backfill_restores_missing_events(
    ringside, tmp_path
):
    records = (
        record(envelope, offset, arrives=offset)
        for offset, envelope in enumerate(make_complete_match())
    )
    data_dir = write_data_folder(
        tmp_path,
        wire_records=records,
        offset_polls=[(at(0), "gameplay.v1", 0, 8, 13, 6)],
    )
    partitions = ringside(
        "recover",
        f"{data_dir}/wire_records.parquet",
        f"{data_dir}/offset_polls.parquet",
        status=1,
    )
    assert [
        sum(column(partitions, name))
        for name in ("skipped", "new_facts", "expired_offsets")
    ] == [2, 13, 2]
    assert (
        column(ringside("backfill", f"{data_dir}/wire_records.parquet"), "status")
        == ["final"] * 4
    )
    assert sum(column(ringside("export"), "row_count")) == 9
    assert (
        column(ringside("batch", "nightly", "--step", "start"), "state")
        == ["done"] + ["waiting"] * 5
    )
    ringside("batch", "nightly", "--step", "export", status=1)


def test_builtin_query_truncates_printed_output_but_writes_all_rows(
    spark, tmp_path, capsys
):
    query_args = [
        "query",
        "curated_events",
        write_data_folder(tmp_path, raw_events=facts(make_complete_match())),
    ]
    assert main([*query_args, "--show", "2"], spark) == 0
    captured = capsys.readouterr()
    assert len(captured.out.splitlines()) == 2
    assert "--output" in captured.err
    assert main([*query_args, "--output", str(tmp_path / "result")], spark) == 0
    assert spark.read.parquet(str(tmp_path / "result")).count() == 15
