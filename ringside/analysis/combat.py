"""Combat analyses: activity by zone phase, position heatmaps and elimination chains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringside.event_format import COMBAT_TYPES, MAP_SIZE
from ringside.functions.time import newest_first
from ringside.models.declarations import with_definition
from ringside.models.events import is_type, revision_order, typed_events
from ringside.operators.graphs import with_roots
from ringside.operators.running import RunningAggregate, with_running_aggregates
from ringside.schemas import MATCH_KEY

CELL_SIZE = 50


def combat_by_zone_phase(facts: DataFrame) -> DataFrame:
    """Aggregate hits and eliminations by match and zone phase as of event time (0 before the first zone change)."""
    fields = ["match_id", "event_time", "sequence", "player_id", "damage", "phase"]
    events = typed_events(facts, ["zone_changed", *COMBAT_TYPES], *fields)
    is_combat = ~is_type("zone_changed")
    # Zone changes sort before combat events with the same timestamp, so the running min is the active zone.
    zone_change = F.when(
        ~is_combat, F.struct(newest_first("event_time"), *revision_order(), "phase")
    )
    timeline = with_running_aggregates(
        events.select("namespace", "run_id", "event_id", "event_type", *fields),
        MATCH_KEY,
        ["event_time", is_combat, "event_id"],
        zone=RunningAggregate("min", zone_change),
    )
    return (
        timeline.filter(is_combat)
        .groupBy(*MATCH_KEY, F.zeroifnull("zone.phase").alias("phase"))
        .agg(
            F.count_if(is_type("damage_dealt")).alias("hits"),
            F.zeroifnull(F.sum("damage")).alias("damage"),
            F.count_if(is_type("player_eliminated")).alias("eliminations"),
            F.count_distinct("player_id").alias("attackers"),
        )
    )


def position_heatmap(facts: DataFrame, cell_size: int = CELL_SIZE) -> DataFrame:
    """Count position samples and distinct players per map and grid cell, with its `share` of the map's samples."""

    def cell_index(axis: str) -> Column:
        max_index = (MAP_SIZE - 1) // cell_size
        return (
            F.least(F.floor(F.col(axis) / cell_size), F.lit(max_index))
            .cast("int")
            .alias(f"cell_{axis}")
        )

    positions = typed_events(
        facts, ["player_position_sample"], "match_id", "player_id", "x", "y"
    )
    cells = (
        with_definition(positions, facts, "map")
        .groupBy("map", cell_index("x"), cell_index("y"))
        .agg(
            F.count("*").alias("samples"),
            F.count_distinct("player_id").alias("players"),
        )
    )
    # Rows per map are bounded by the grid size, so a window partitioned by map is safe.
    return cells.withColumn(
        "share", F.col("samples") / F.sum("samples").over(Window.partitionBy("map"))
    )


def elimination_chains(facts: DataFrame) -> DataFrame:
    """Return each player's killer, the survivor at the root of their elimination chain, and their `depth` in it.

    Only the first elimination of each player counts. A chain that contains a cycle has no survivor.
    """
    unpivot_expr = "stack(2, victim_id, player_id, player_id, NULL) AS (node, killer)"
    participants = typed_events(
        facts, ["player_eliminated"], "match_id", "sequence", "player_id", "victim_id"
    ).selectExpr(*MATCH_KEY, "sequence", "event_id", unpivot_expr)
    first_killer = F.min_by(
        "killer", F.when(F.isnotnull("killer"), F.struct("sequence", "event_id"))
    )
    players = participants.groupBy("node", *MATCH_KEY).agg(first_killer.alias("parent"))
    column_mapping = {"node": "player_id", "parent": "killer_id", "root": "survivor_id"}
    return with_roots(players, MATCH_KEY).withColumnsRenamed(column_mapping)
