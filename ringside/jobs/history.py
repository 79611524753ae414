"""Maintain the history table of player results from completed matches."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.models.matches import is_complete, player_results
from ringside.sources.scratch import stage
from ringside.sources.table import Table

HISTORY_TABLE = "player_match_history"


def update_history(history: Table, matches: DataFrame, built_at: datetime) -> None:
    """Upsert the player results of every complete match in the settled `matches`.

    Matches are included regardless of age, since a correction can affect any of them. Rows absent from
    this build are retained, so a match that reverts to provisional keeps its last result.
    """
    results = player_results(matches.filter(is_complete()), "status").withColumn(
        "built_at", F.lit(built_at)
    )
    if history.exists:
        results = stage(results)
    history.replace(results.select("player_match_key"), results)
