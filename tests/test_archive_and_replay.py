"""Tests for archiving, archive verification, replay and CSV snapshots. All data corruption is intentional."""

import csv
import hashlib
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ringside.errors import CorruptArchiveError
from ringside.functions import json as json_text
from ringside.functions.json import canonical_json
from ringside.functions.text import matches_fully
from ringside.jobs import retirement
from ringside.jobs.archive import Archives, archive_runs
from ringside.jobs.export import RUN_SOURCES, SOURCES, export_each_run, export_snapshot
from ringside.jobs.replay import replay, run_round_trip
from ringside.jobs.retirement import restore_runs, retire_runs
from ringside.jobs.scope import Scope
from ringside.operators.grouping import values_to_df
from ringside.sources.inputs import read_facts
from ringside.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.telemetry import (
    at,
    event,
    facts,
    make_complete_match,
    write_data_folder,
)
from tests.support.work import get_physical_plan, plans_of_writes


def overwrite(file: Path, content: bytes) -> None:
    file.write_bytes(content)
    file.with_name(f".{file.name}.crc").unlink(missing_ok=True)


def find_manifest_files(root) -> dict[str, Path]:
    return {
        json.loads(file.read_text())["run_id"]: file
        for file in Path(root).rglob("part-*.json")
    }


def test_canonical_json_sorts_keys_and_preserves_values(spark):
    raw_json = r'{"b": [{"z": 1.50, "a": 1E+2}, null, true], "a": "\u00e9 \"\ud800", '
    raw_json += '"c": 12345678901234567890.000000000000000001}'
    canonical_df = values_to_df(spark, "text", [raw_json, "{cut"]).select(
        canonical_json("text").alias("text")
    )
    expected = r'{"a":"é \"\ud800","b":[{"a":1E+2,"z":1.50},null,true],"c":12345678901234567890.000000000000000001}'
    assert collect_sorted_tuples(canonical_df) == [(expected,), ("{cut",)]


def test_canonical_json_handles_escaped_keys_and_brackets_in_strings_without_python_udf(
    spark, capsys
):
    edge_case_ids = ['}, "x": [', "\\", "é🦊" * 20_000, *map(str, range(9000))]
    manifest = event("match_finished", "e1", expected_event_ids=edge_case_ids)
    raw_json = json.dumps(manifest, indent="\t").replace('"kills"', r'"\u006bills"')
    raw_json = raw_json.replace('"payload"', r'"p\u0061yload"')
    canonical_df = spark.createDataFrame([(raw_json,)], "text string").select(
        canonical_json("text").alias("text")
    )
    assert collect_sorted_tuples(canonical_df) == [
        (
            json.dumps(
                manifest, sort_keys=True, separators=(",", ":"), ensure_ascii=False
            ),
        )
    ]
    canonical_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_archive_files_respect_size_limit(table, warehouse):
    def make_high_entropy_event(i):
        return event(
            "match_started",
            f"e{i}",
            producer_id=hashlib.shake_128(bytes([i])).hexdigest(5000),
        )

    archives = archive_runs(
        table("raw_events", facts(map(make_high_entropy_event, range(40)))),
        warehouse.archive_root,
        at(0),
        60_000,
    )
    sizes = [
        file.stat().st_size
        for file in Path(warehouse.archive_root).rglob("part-*.parquet")
    ]
    assert len(sizes) > 3
    assert max(sizes) <= 60_000
    assert collect_sorted_tuples(archives.verify(), "manifest_rows", "verdict") == [
        (40, "ok")
    ]


def test_large_run_is_split_into_ordered_files_listed_in_manifest(
    as_if_large, tmp_path
):
    fact_rows = facts(event("match_started", f"e{i}") for i in range(60))[::-1]
    facts_df = read_facts(
        as_if_large(), write_data_folder(tmp_path, raw_events=fact_rows)
    )
    archives = archive_runs(facts_df, str(tmp_path / "archive"), now=at(0))

    manifest_file = find_manifest_files(tmp_path)["run-1"]
    parts = sorted(manifest_file.parent.glob("part-*.parquet"))
    assert (
        f"/date=2026-03-11/run={hashlib.sha256(b'liverun-1').hexdigest()[:16]}/"
        in str(manifest_file)
    )
    assert json.loads(manifest_file.read_text()) == {
        **{"format_version": 1, "namespace": "live", "run_id": "run-1", "rows": 60},
        "files": [
            {"name": part.name, "sha256": hashlib.sha256(part.read_bytes()).hexdigest()}
            for part in parts
        ],
        "archived_at": "2026-03-11T12:00:00.000000Z",
    }
    assert len(parts) > 1
    assert pq.read_metadata(parts[0]).row_group(0).column(0).compression == "ZSTD"
    assert [
        offset
        for part in parts
        for offset in pq.ParquetFile(part).read()["kafka_offset"].to_pylist()
    ] == list(range(60))
    assert_same_rows(archives.facts(), facts_df, free_json=["envelope"])


def test_run_token_collisions_and_retries_do_not_overwrite_archives(
    spark, table, warehouse
):
    facts_df = table(
        "raw_events",
        facts(make_complete_match("bc"), namespace="a")
        + facts(make_complete_match("c")[:2], namespace="ab"),
    )
    for _ in range(2):
        archive_runs(facts_df, warehouse.archive_root)
    verdicts_df = Archives(spark, warehouse.archive_root).verify()
    assert (
        collect_sorted_tuples(verdicts_df, "namespace", "manifest_rows", "verdict")
        == [("a", 15, "ok")] * 2 + [("ab", 2, "ok")] * 2
    )


def test_files_without_manifest_are_ignored(spark, table, warehouse):
    archive_runs(
        table(
            "raw_events",
            facts(make_complete_match("whole") + make_complete_match("abandoned")),
        ),
        warehouse.archive_root,
    )
    find_manifest_files(warehouse.archive_root)["abandoned"].unlink()
    assert (
        collect_sorted_tuples(Archives(spark, warehouse.archive_root).facts(), "run_id")
        == [("whole",)] * 15
    )


def test_replay_preserves_order_and_flags_same_late_events_at_any_size(
    any_size, tmp_path
):
    event_seconds = [100 * (i // 2) if i % 2 else 0 for i in range(40)]
    fact_rows = facts(
        event("server_sample", f"e{99 - i}", seconds)
        for i, seconds in enumerate(event_seconds)
    )
    data_dir = write_data_folder(
        tmp_path,
        raw_events=[
            row | {"kafka_offset": 7 * row["kafka_offset"]} for row in fact_rows
        ],
    )
    warehouse = Warehouse.copy_of(any_size, data_dir, "raw_events")
    run_round_trip(warehouse, "replay-1", now=at(9000))
    replayed_df = warehouse.facts.read().filter("namespace = 'replay-1'")
    assert collect_sorted_tuples(
        replayed_df, "kafka_offset", "event_id", "excessively_late"
    ) == [(i, f"e{99 - i}", i > 3 and i % 2 == 0) for i in range(40)]


def test_retires_only_old_runs_with_valid_archives_and_restores_them(
    spark, table, warehouse, monkeypatch
):
    def archive_with_injected_faults(df, root):
        if not df.filter("run_id = 'raises'").isEmpty():
            raise OSError("made-up storage failure")
        archives = archive_runs(df, root)
        if manifest_file := find_manifest_files(
            archives.path.removeprefix("file:")
        ).get("damaged"):
            overwrite(
                next(manifest_file.parent.glob("part-*.parquet")), b"no longer Parquet"
            )
        return archives

    monkeypatch.setattr(retirement, "archive_runs", archive_with_injected_faults)
    fact_rows = facts(
        envelope
        for run_id in ("old", "raises", "damaged")
        for envelope in make_complete_match(run_id)
    )
    fact_rows += facts(make_complete_match("pending"), pending=["g5"]) + facts(
        make_complete_match("on-the-hour"), processed_at=at(100)
    )
    facts_df = table(
        "raw_events",
        fact_rows + facts(make_complete_match("new"), processed_at=at(100 + 24 * 3600)),
    )
    warehouse.facts.append(facts_df)
    assert dict(collect_sorted_tuples(retire_runs(warehouse), "run_id", "state")) == {
        **{"old": "retired", "raises": "archive_failed", "damaged": "archive_failed"},
        **{"pending": "pending_late", "on-the-hour": "recent", "new": "recent"},
    }
    on_disk_df = spark.read.schema(facts_df.schema).parquet(warehouse.facts.source)
    assert_same_rows(
        on_disk_df.select(*facts_df.columns), facts_df.filter("run_id != 'old'")
    )
    for _ in range(2):
        verdicts_df = restore_runs(
            warehouse.facts, Archives(spark, warehouse.archive_root)
        )
        assert collect_sorted_tuples(verdicts_df, "run_id", "verdict") == [
            ("damaged", "checksum mismatch"),
            ("old", "ok"),
        ]
        assert_same_rows(warehouse.facts.read(), facts_df, free_json=["envelope"])


@pytest.mark.parametrize(
    "path",
    ["/elsewhere", "/archive-2", "/archive/../elsewhere", "/archive/{..}/elsewhere"],
)
def test_rejects_archive_paths_outside_root(spark, path):
    with pytest.raises(CorruptArchiveError):
        Archives(spark, "/archive", path)


def read_csv(csv_dir: Path) -> tuple[set[tuple], list[dict]]:
    headers, rows = set(), []
    for file in csv_dir.glob("part-*"):
        with file.open(newline="", encoding="utf-8") as stream:
            reader = csv.DictReader(stream)
            rows += reader
            headers.add(tuple(reader.fieldnames))
    return headers, rows


def test_snapshot_preserves_special_characters_and_writes_headers_and_manifest(
    table, warehouse
):
    players = [
        'say "hi", ok',
        "back\\slash\\",
        '\\"',
        " padded ",
        "two\nlines",
        "cr\r\nlf",
        "lone\rreturn",
        "\U0001f98a",
        "#1",
        '""',
        "x" * 50_000,
    ]
    created_event = event("match_created", "e1", players=players)
    warehouse.facts.append(
        table(
            "raw_events",
            facts([created_event]) + facts([created_event], namespace="staging"),
        )
    )
    warehouse.table("metric_samples").append(
        table(
            "metric_samples",
            [(at(seconds), "up", "{}", 1.0) for seconds in (-899, -898)],
        )
    )

    snapshot = export_snapshot(warehouse, Scope("live"))
    snapshot_dir = Path(snapshot.folder)
    csv_by_source = {name: read_csv(snapshot_dir / name) for name in SOURCES}
    assert sorted(
        row["player_id"] for row in csv_by_source["match_leaderboard"][1]
    ) == sorted(players)
    assert collect_sorted_tuples(
        snapshot.sources["match_leaderboard"], "player_id"
    ) == sorted((player,) for player in players)
    assert all(
        headers == {tuple(snapshot.sources[name].columns)}
        for name, (headers, _) in csv_by_source.items()
    )

    assert all("mart_updated_at" in df.columns for df in snapshot.sources.values())
    manifest = json.loads((snapshot_dir / "manifest.json").read_text())
    assert manifest["row_counts"] == dict(
        zip(SOURCES, [len(players), 1, 0, 0, 1, 1], strict=True)
    )
    assert {
        row["snapshot_generated_at"]
        for _, rows in csv_by_source.values()
        for row in rows
    } == {manifest["snapshot_generated_at"]}
    assert manifest["scope"] == {"namespace": "live", "run_id": "*"}
    assert "not live" in manifest["note"]


def test_exports_separate_files_and_manifest_per_run(spark, table, warehouse):
    warehouse.facts.append(
        table(
            "raw_events",
            facts(make_complete_match("wanted") + make_complete_match("other")),
        )
    )
    (_, export_dir, missing_run_row_count), (_, _, existing_run_row_count) = (
        collect_sorted_tuples(
            export_each_run(
                warehouse, "live", values_to_df(spark, "run_id", ["wanted", "gone"])
            )
        )
    )
    assert (missing_run_row_count, existing_run_row_count) == (0, 4 + 1 + 2 + 1 + 1)
    for run_id in ("wanted", "gone"):
        run_partition = (
            f"run={hashlib.sha256(f'live{run_id}'.encode()).hexdigest()[:16]}"
        )
        (manifest_file,) = Path(export_dir, "manifests", run_partition).glob("part-*")
        manifest = json.loads(manifest_file.read_text())
        assert manifest["scope"] == {"namespace": "live", "run_id": run_id}
        for name in RUN_SOURCES:
            (header,), rows = read_csv(Path(export_dir, name, run_partition))
            assert header[-1] == "snapshot_generated_at"
            assert [row["run_id"] for row in rows] == [run_id] * manifest["row_counts"][
                name
            ]


def test_canonical_json_fast_path_matches_general_path(spark, monkeypatch):
    simple_json = [
        json.dumps(envelope)
        for envelope in make_complete_match()
        if envelope["event_id"] not in ("created", "finished")
    ]
    simple_json += [
        '{"p":{"b":1E+2,"a":[1.50, -0]}}',
        '{"z": "é:[", "p": {"a!": null, "a": ""}, "p": 2, "b": [], "b": true}',
    ]
    fallback_json = [
        '{"b": "x y", "a": {"c": 1}}',
        '{"b": "x,", "a": {"c": "}"}}',
        '{"b": {}, "a": 1}',
        '{"b": {"a": 1}} x',
    ]
    json_df = values_to_df(spark, "text", simple_json + fallback_json)
    assert collect_sorted_tuples(
        json_df.filter(matches_fully("text", json_text._PLAIN_EVENT))
    ) == sorted((text,) for text in simple_json)
    fast_path_rows = collect_sorted_tuples(
        json_df.select("text", canonical_json("text").alias("canonical"))
    )
    monkeypatch.setattr(json_text, "_PLAIN_EVENT", "(?!)")
    assert fast_path_rows == collect_sorted_tuples(
        json_df.select("text", canonical_json("text").alias("canonical"))
    )


def test_reading_archived_facts_avoids_per_row_path_decoding(table, warehouse):
    archived_df = archive_runs(
        table("raw_events", facts(make_complete_match())), warehouse.archive_root
    ).facts()
    assert "url" not in get_physical_plan(archived_df).lower()
    assert archived_df.count() == 15


def test_reading_complete_archives_skips_orphan_file_scan(table, warehouse):
    facts_df = table(
        "raw_events", facts(make_complete_match("one") + make_complete_match("other"))
    )
    archives = archive_runs(facts_df, warehouse.archive_root)
    with plans_of_writes() as plans:
        archived_df = archives.facts()
    assert plans == []
    assert "Join" not in get_physical_plan(archived_df)
    assert_same_rows(archived_df, facts_df, free_json=["envelope"])
