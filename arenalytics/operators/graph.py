"""Connected communities of players who joined the same rooms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalytics.functions.events import JOIN, is_event
from arenalytics.operators.components import connected_components


def coplay_components(staged: DataFrame) -> DataFrame:
    """Label every player with the smallest player id of its connected component.

    Every player of a room is linked to the room's smallest player id, which
    connects the room without a pair for every two of its players. Players who
    never share a room are communities of their own.
    """
    seats = (
        staged.where(is_event(JOIN) & F.col("player_id").isNotNull() & F.col("room_id").isNotNull())
        .select("player_id", "room_id").distinct().checkpoint()
    )
    lowest = seats.groupBy("room_id").agg(F.min("player_id").alias("b"))
    groups = connected_components(seats.join(lowest, "room_id").select(F.col("player_id").alias("a"), "b"))
    labels = seats.select("player_id").distinct().join(
        groups, F.col("player_id") == F.col("node"), "left"
    ).select("player_id", F.coalesce("component", "player_id").alias("component_id"))
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select("player_id", "component_id", "component_size")
