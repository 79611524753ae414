"""Queries for each chart on the four dashboards. Rendering is left to the BI tool."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.dashboards.datasets import Datasets
from ringside.dashboards.filters import NO_FILTERS, Filters
from ringside.operators.grouping import union_all
from ringside.sources.scratch import stage


@dataclass(frozen=True)
class Tile:
    """A single-value chart that evaluates the SQL aggregate `value` over a dataset."""

    dataset: str
    value: str

    def draw(self, df: DataFrame) -> DataFrame:
        return df.agg(F.expr(self.value).alias("value"))


@dataclass(frozen=True)
class Trend:
    """A time series chart of the SQL aggregate `value` by `time` and optional `series`. Null points are dropped."""

    dataset: str
    value: str
    time: str
    series: str | None = None

    def draw(self, df: DataFrame) -> DataFrame:
        axes = [self.time, self.series] if self.series else [self.time]
        return (
            df.groupBy(*axes)
            .agg(F.expr(self.value).alias("value"))
            .filter(F.isnotnull("value"))
            .orderBy(*axes)
        )


@dataclass(frozen=True)
class Listing:
    """A table chart filtered by `where` and sorted by `columns` in ascending order, nulls last."""

    dataset: str
    columns: Sequence[str]
    where: str = "true"

    def draw(self, df: DataFrame) -> DataFrame:
        return (
            df.filter(self.where)
            .select(*self.columns)
            .orderBy(*map(F.asc_nulls_last, self.columns))
        )


Chart = Tile | Trend | Listing


def _match_trend(agg_expr: str) -> Trend:
    return Trend("match_timeline", agg_expr, "window_start", "match_id")


def _server_trend(agg_expr: str) -> Trend:
    return Trend("server_health", agg_expr, "window_start", "server_id")


def _metric_trend(agg_func: str, metric: str) -> Trend:
    return Trend(
        "recent_metrics",
        f"{agg_func}(value) FILTER (WHERE metric = '{metric}')",
        "sampled_at",
    )


_COMPLETE_MATCHES = Tile("match_overview", "count_if(status IN ('final', 'corrected'))")
_GAMEPLAY_COUNTS = ["actual_gameplay_count", "matched_ids", "expected_gameplay_count"]
_PLAYER_RESULT = ["kills", "wins", "score", "damage", "placement", "average_placement"]
STANDINGS_COLUMNS = [
    "rank",
    "player_id",
    "match_id",
    *_PLAYER_RESULT,
    "status",
    "processed_at",
]

DASHBOARDS: dict[str, dict[str, Chart]] = {
    "leaderboard": {
        "eliminations": Tile("leaderboard", "sum(kills)"),
        "damage": Tile("leaderboard", "sum(damage)"),
        "eligible_matches": _COMPLETE_MATCHES,
        "winners": Tile("leaderboard", "sum(wins)"),
        "win_rate": Tile(
            "leaderboard", "try_divide(sum(wins), sum(completed_eligible_matches))"
        ),
        "data_age_seconds": Tile("freshness", "min(data_age_seconds)"),
        "standings": Listing("leaderboard", STANDINGS_COLUMNS),
        "freshness": Listing(
            "freshness",
            ["run_id", "source_last_event_at", "processed_at", "pending_late"],
        ),
    },
    "matches": {
        "running_matches": Tile("match_overview", "count_if(status = 'running')"),
        "reconciled_matches": _COMPLETE_MATCHES,
        "alive_players": _match_trend("min(alive_players)"),
        "eliminations_per_window": _match_trend("sum(eliminations)"),
        "completeness": Listing(
            "match_overview",
            ["match_id", "status", *_GAMEPLAY_COUNTS, "completeness", "processed_at"],
        ),
        "placements": Listing(
            "leaderboard",
            ["placement", "player_id", "match_id", "kills", "damage", "status"],
        ),
    },
    "servers": {
        "sessions": Listing(
            "server_sessions",
            ["server_id", "region", "current_online_players", "current_connections"],
        ),
        "latency_p95_ms": _server_trend("max(latency_p95_ms)"),
        "packet_loss_pct": _server_trend(
            "try_divide(100 * sum(double(packets_lost)), sum(double(packets_sent)))"
        ),
        "cpu_pct": _server_trend("avg(cpu_pct)"),
        "memory_pct": _server_trend("avg(memory_pct)"),
        "tick_ms": _server_trend("avg(tick_ms)"),
        "incidents": Listing(
            "server_health",
            [
                "server_id",
                "window_start",
                "incident",
                "latency_p95_ms",
                "packet_loss_pct",
                "status",
            ],
            where="incident",
        ),
        "tick_overruns": Listing(
            "server_health",
            ["server_id", "window_start", "tick_ms", "target_tick_ms"],
            where="tick_ms > target_tick_ms",
        ),
    },
    "reliability": {
        "events_per_second": _metric_trend("max", "persisted_events_per_second"),
        "committed_lag": _metric_trend("sum", "committed_lag"),
        "delay_p95_seconds": _metric_trend("max", "delay_p95_seconds"),
        "event_age_p95_seconds": _metric_trend("max", "event_age_p95_seconds"),
        "checkpoint_duration_ms": _metric_trend("max", "checkpoint_duration_ms"),
        "counters": Listing(
            "metric_current", ["metric", "labels", "value", "sampled_at"]
        ),
    },
}
CHARTS = {
    name: chart for charts in DASHBOARDS.values() for name, chart in charts.items()
}


def chart(
    datasets: Datasets,
    name: str,
    filters: Filters = NO_FILTERS,
    row_limit: int | None = None,
) -> DataFrame:
    """Return a chart's filtered data in display order, limited to `row_limit` rows if given."""
    chart_df = CHARTS[name].draw(filters.apply(datasets[CHARTS[name].dataset]))
    return chart_df if row_limit is None else chart_df.limit(row_limit)


def _group_compatible_charts(
    chart_type: type[Tile | Trend],
) -> dict[Tile | Trend, list[Column]]:
    """Group charts of `chart_type` that differ only in `value`, so each group can share one aggregation."""
    groups = defaultdict(list)
    for name, spec in CHARTS.items():
        if isinstance(spec, chart_type):
            groups[replace(spec, value="")].append(
                F.expr(f"double({spec.value}) AS {name}")
            )
    return groups


def compute_all_tiles(datasets: Datasets, filters: Filters = NO_FILTERS) -> DataFrame:
    """Compute every tile's `value` for every run, so dashboards can switch runs without recomputing."""
    # Add a zero-valued row per run so that runs with no data still get every tile.
    runs = stage(filters.apply(datasets.runs())).withColumns(
        dict.fromkeys(["kills", "damage", "wins"], F.lit(0))
    )
    return union_all(
        union_all([filters.apply(datasets[tile.dataset]), runs])
        .groupBy("run_id")
        .agg(*aggs)
        .unpivot("run_id", None, "chart", "value")
        for tile, aggs in _group_compatible_charts(Tile).items()
    )


def compute_all_trends(datasets: Datasets, filters: Filters = NO_FILTERS) -> DataFrame:
    """Compute all line chart points for every run. Operational metrics have null `run_id` and `series`."""

    def compute_points(trend: Trend, aggs: list[Column]) -> DataFrame:
        df = filters.apply(datasets[trend.dataset])
        axes = {"run_id": "run_id", "series": trend.series, "plotted_at": trend.time}
        group_columns = {
            name: column for name, column in axes.items() if column in df.columns
        }
        grouped = df.groupBy(
            *(F.col(column).alias(name) for name, column in group_columns.items())
        )
        return grouped.agg(*aggs).unpivot(list(group_columns), None, "chart", "value")

    return union_all(
        compute_points(*group) for group in _group_compatible_charts(Trend).items()
    ).filter(F.isnotnull("value"))
