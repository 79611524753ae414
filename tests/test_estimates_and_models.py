"""Validate approximate queries and ML models against exact results or simple baselines."""

import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from ringside.analysis import queries as analysis
from ringside.analysis.incidents import score_incidents
from ringside.analysis.players import STYLE_FEATURES
from ringside.models.servers import server_samples
from ringside.monitoring import queries as monitoring
from ringside.plans.sql_text import statement
from tests.support.compare import run_sql, collect_sorted_tuples
from tests.support.telemetry import event, facts, write_data_folder


@pytest.fixture(params=["sample", "unruly"])
def folder(request, sample_root, unruly_folder):
    return str(sample_root / "sf0.01") if request.param == "sample" else unruly_folder


def compute_exact_result(data_dir, statement_name, select_sql):
    return run_sql(
        data_dir, f"FROM ({statement(statement_name)}) {select_sql}"
    ).to_pandas()


def assert_within_rank_error(values, count, estimates):
    sorted_values = sorted(values)
    assert count == len(sorted_values)
    for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
        min_rank = max(math.floor((quantile - 0.005) * count), 1)
        max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
        assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_delay_percentiles(spark, folder):
    delays = compute_exact_result(folder, "timings", "SELECT topic, delay")
    approx_rows = collect_sorted_tuples(
        monitoring.approx_delay_percentiles(spark, folder)
    )
    assert {row[0] for row in approx_rows} == {"all", *delays.topic}
    for topic, event_count, *estimates in approx_rows:
        assert_within_rank_error(
            delays.delay[(delays.topic == topic) | (topic == "all")],
            event_count,
            estimates,
        )


def test_latency_percentiles(spark, folder):
    latencies = compute_exact_result(
        folder,
        "regional_samples",
        "SELECT region, timezone('UTC', event_time)::DATE AS day, unnest(latency_ms) AS ms",
    )
    latencies = latencies.groupby(["region", "day"]).ms
    approx_rows = collect_sorted_tuples(
        analysis.approx_latency_percentiles(spark, folder)
    )
    assert len(approx_rows) == latencies.ngroups
    for region, day, observation_count, *estimates in approx_rows:
        assert_within_rank_error(
            latencies.get_group((region, day)), observation_count, estimates
        )


def test_active_players(spark, folder):
    select_sql = "SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS hour, player_id WHERE namespace = 'live' AND connected"
    connect_events = compute_exact_result(folder, "session_events", select_sql)
    approx_rows = collect_sorted_tuples(analysis.approx_active_players(spark, folder))
    assert len(approx_rows) == connect_events.hour.nunique()
    for hour, event_count, *estimates in approx_rows:
        assert event_count == (connect_events.hour == hour).sum()
        exact_counts = [
            connect_events.player_id[
                connect_events.hour.between(hour - timedelta(hours=lookback), hour)
            ].nunique()
            for lookback in (0, 23)
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_player_strength_matches_exact_page_rank(spark, folder):
    select_sql = "SELECT player_id, victim_id WHERE namespace = 'live' AND placement IS NOT NULL AND player_id != victim_id"
    eliminations = compute_exact_result(folder, "gameplay", select_sql)
    players = sorted({*eliminations.player_id, *eliminations.victim_id})
    kill_matrix = np.zeros((len(players), len(players)))
    for actor, victim in eliminations.itertuples(index=False):
        kill_matrix[players.index(actor), players.index(victim)] += 1
    deaths = kill_matrix.sum(axis=0)
    transition_matrix = np.where(
        deaths > 0, kill_matrix / np.maximum(deaths, 1), 1 / len(players)
    )
    expected_strengths = np.linalg.solve(
        np.eye(len(players)) - 0.85 * transition_matrix,
        np.full(len(players), 0.15 / len(players)),
    )
    actual = collect_sorted_tuples(analysis.player_strength(spark, folder))
    assert [row[:3] for row in actual] == list(
        zip(players, kill_matrix.sum(axis=1), deaths, strict=True)
    )
    assert [row[3] for row in actual] == pytest.approx(expected_strengths, rel=1e-8)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_classifier_outperforms_tick_time_and_base_rate_on_holdout_day(
    spark, sample_root, scale
):
    data_dir = str(sample_root / scale)
    recent_expr = "event_time > (SELECT max(processed_at) FROM raw_events) - INTERVAL 24 HOUR AS recent"
    samples = compute_exact_result(
        data_dir,
        "server_samples",
        f"SELECT run_id, event_id, incident, tick_ms, {recent_expr} WHERE namespace = 'live'",
    )
    predictions = analysis.incident_classifier(spark, data_dir).toPandas()
    holdout = predictions.merge(samples[samples.recent])
    assert len(holdout) == len(predictions) == samples.recent.sum()

    def compute_roc_auc(scores):
        return (
            scores.rank()[holdout.incident].mean() - (holdout.incident.sum() + 1) / 2
        ) / (~holdout.incident).sum()

    def compute_brier_score(probabilities):
        return ((holdout.incident - probabilities) ** 2).mean()

    assert compute_roc_auc(holdout.probability) > compute_roc_auc(holdout.tick_ms)
    assert compute_brier_score(holdout.probability) < compute_brier_score(
        samples.incident[~samples.recent].mean()
    )


@pytest.mark.parametrize(
    ("labels", "probability"), [([], 0.5), ([False, False], 0.0), ([True], 1.0)]
)
def test_classifier_falls_back_to_training_base_rate(table, labels, probability):
    training_events = [
        event("server_sample", f"e{index}", incident=label)
        for index, label in enumerate(labels)
    ]
    samples_df = server_samples(
        table(
            "raw_events",
            facts([*training_events, event("server_sample", "new", incident=True)]),
        )
    )
    assert collect_sorted_tuples(
        score_incidents(samples_df, F.col("event_id") == "new")
    ) == [("run-1", "new", True, probability)]


def test_style_clusters_match_nearest_centroids_and_outperform_damage_quartiles(
    spark, sample_root
):
    data_dir = str(sample_root / "sf0.1")
    select_sql = """SELECT player_id, avg(kills), avg(damage), avg((placement = 1)::INT)
        WHERE namespace = 'live' GROUP BY 1 ORDER BY 3, 1"""
    features = compute_exact_result(
        data_dir, "completed_results", select_sql
    ).set_index("player_id")
    clustered = (
        analysis.player_style_clusters(spark, data_dir)
        .toPandas()
        .set_index("player_id")
    )
    assert len(clustered) == len(features)
    clustered = clustered.loc[features.index]
    assert clustered[STYLE_FEATURES].to_numpy() == pytest.approx(features.to_numpy())
    assert clustered.groupby(STYLE_FEATURES).cluster.nunique().max() == 1

    points = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    labels = clustered.cluster.to_numpy()
    squared_distances = np.array(
        [
            ((points - points[labels == label].mean(axis=0)) ** 2).sum(axis=1)
            for label in range(4)
        ]
    )
    assert (squared_distances.argmin(axis=0) == labels).mean() >= 0.95
    baseline_inertia = sum(
        ((quartile - quartile.mean(axis=0)) ** 2).sum()
        for quartile in np.array_split(points, 4)
    )
    assert squared_distances[labels, np.arange(len(points))].sum() <= baseline_inertia


@pytest.mark.parametrize(
    "query",
    [
        analysis.player_strength,
        analysis.player_style_clusters,
        analysis.incident_classifier,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_data_folder(tmp_path)).collect() == []
