"""Test rates, lag, checkpoints and the metric collector against hand-computed results."""

import math

from ringside.monitoring import collector
from ringside.monitoring.delays import run_throughput, store_gauges
from ringside.monitoring.health import collect_health
from tests.support.compare import collect_sorted_tuples
from tests.support.telemetry import at, event, fact


def test_rate_handles_counter_reset_and_requires_two_samples_within_a_minute(table):
    samples = [
        (0, 100),
        (10, 150),
        (10, 140),
        (20, 30),
        (30, math.nan),
        (60, 50),
        (120, 900),
    ]
    scrapes_df = table(
        "scrape_samples",
        (
            (at(seconds), collector.FACT_COUNT_SERIES, "{}", value)
            for seconds, value in samples
        ),
    )
    rates = collect_sorted_tuples(
        collector.gauge_rate(scrapes_df), "sampled_at", "events_per_second"
    )
    assert rates == [
        (at(10), 50 / 10),
        (at(20), (50 + 30) / 20),
        (at(60), (30 + 20) / 50),
    ]


def test_collector_maps_metric_names_prefers_existing_samples_applies_retention_and_is_idempotent(
    table, warehouse
):
    metrics_table = warehouse.table("metric_samples")
    retention_seconds = 6 * 3600
    retained_samples = [
        (at(-retention_seconds), "pending_late", "{}", 1.0),
        (at(0), "pending_late", "{}", 2.0),
    ]
    metrics_table.append(
        table(
            "metric_samples",
            [
                (at(-retention_seconds - 1), "pending_late", "{}", 0.0),
                *retained_samples,
            ],
        )
    )
    scraped_samples = [
        ("exporter_pending_late", "{ }", 99),
        ("up", '{"job": "b", "instance": "a"}', 1),
        ("operator_duplicate_events", '{"task": "0"}', 3),
        ("operator_duplicate_events", '{"task": "1"}', 4),
        ("operator_input_watermark", "{}", -math.inf),
        ("unused", "{}", 5),
    ]
    new_samples = [
        (at(0), "duplicate_events", "{}", 7.0),
        (at(0), "scrape_up", '{"instance":"a","job":"b"}', 1.0),
    ]
    for _ in range(2):
        collector.collect(
            metrics_table,
            table("scrape_samples", ((at(0), *sample) for sample in scraped_samples)),
        )
        assert collect_sorted_tuples(metrics_table.read()) == sorted(
            retained_samples + new_samples
        )


def test_peak_throughput_uses_sliding_window_and_empty_window_has_no_percentile(table):
    processing_times = enumerate([0, 50, 50, 70, 109.999999, 110])
    facts_df = table(
        "raw_events",
        (
            fact(event("match_started", f"e{index}"), processed_at=at(seconds))
            for index, seconds in processing_times
        ),
    )
    assert collect_sorted_tuples(
        run_throughput(facts_df), "events", "span_seconds", "peak_events_per_second"
    ) == [(6, 110.0, 4 / 60)]
    gauges_df = store_gauges(facts_df, table("rejections", []), now=at(170))
    assert collect_sorted_tuples(gauges_df) == [
        ("canonical_events", 6.0),
        ("pending_late", 0.0),
        ("rejected_events", 0.0),
    ]


def test_collector_continues_when_dependency_is_unavailable(table, warehouse, caplog):
    polls = [
        (at(0), "match.v1", 0, 3, 9, -1),
        (at(0), "match.v1", 1, None, None, None),
        (at(5), "match.v1", 0, 3, 9, 8),
    ]
    available_tables = {"offset_polls": polls * 2, "raw_events": [], "rejections": []}
    for _ in range(2):
        samples_df = collect_health(
            warehouse.table("metric_samples"),
            lambda name: table(name, available_tables[name]),
        )
    assert collect_sorted_tuples(samples_df) == [
        (at(0), "broker", "", "dependency_up", 0),
        (at(0), "broker", "match.v1/0", "broker_end_offset", 9),
        (at(0), "broker", "match.v1/0", "committed_lag", 6),
        (at(5), "broker", "", "dependency_up", 1),
        (at(5), "broker", "match.v1/0", "broker_end_offset", 9),
        (at(5), "broker", "match.v1/0", "committed_lag", 1),
        (at(5), "monitor", "", "dependency_up", 0),
        (at(5), "processor", "", "dependency_up", 0),
        (at(5), "store", "", "canonical_events", 0),
        (at(5), "store", "", "dependency_up", 1),
        (at(5), "store", "", "pending_late", 0),
        (at(5), "store", "", "rejected_events", 0),
    ]
    stored_samples = collect_sorted_tuples(warehouse.read("metric_samples"))
    assert (len(stored_samples), stored_samples[0][2]) == (
        12,
        '{"dependency":"broker","target":"match.v1/0"}',
    )
    assert "the processor could not be read: KeyError" in caplog.text
