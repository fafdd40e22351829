"""Approximate and sampled reports: cheaper answers with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalytics.functions.events import FINISH, is_event


def approx_daily_active(staged: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct active players per date (HyperLogLog++, fixed-size state per date)."""
    return (
        staged.where(F.col("date_utc").isNotNull())
        .groupBy("date_utc")
        .agg(F.approx_count_distinct("player_id", rsd=relative_sd).cast("double").alias("players_estimate"))
    )


def approx_play_duration_quantiles(staged: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Exact finish counts and sketched median, 90th and 99th percentile of play duration per tournament.

    ``percentile_approx`` keeps a bounded quantile summary per group whose
    rank error is at most 1 / ``accuracy``.
    """
    finishes = staged.where(is_event(FINISH) & F.col("play_duration").isNotNull())
    q = F.percentile_approx("play_duration", [0.5, 0.9, 0.99], accuracy)
    return finishes.groupBy("tournament_id").agg(F.count(F.lit(1)).alias("finishes"), q.alias("q")).select(
        "tournament_id", "finishes",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def approx_heavy_hitter_players(raw: DataFrame, phi: float = 0.01) -> DataFrame:
    """Players whose share of all rows is at least ``phi``.

    Counting per player with map-side partial aggregation sends at most one
    row per player and task through the shuffle, and the total is a scalar
    subquery; the shares are therefore exact, which meets any approximate
    bound. Only players at or above ``phi`` are returned.
    """
    total = raw.agg(F.count(F.lit(1))).scalar()
    return (
        raw.where(F.col("player_id").isNotNull())
        .groupBy("player_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("player_id", (F.col("rows") / total).alias("share_estimate"))
        .where(F.col("share_estimate") >= phi)
    )


def player_sample_mask(player: F.Column, rate: float, seed: int) -> F.Column:
    """True for players chosen at ``rate``; depends only on the player id and seed."""
    resolution = 1 << 30
    slot = F.pmod(F.xxhash64(player, F.lit(seed)), F.lit(resolution))
    return player.isNotNull() & (slot < F.lit(int(rate * resolution)))


def sample_player_days(days: DataFrame, rate: float = 0.1, seed: int = 7) -> DataFrame:
    """All daily rows of a reproducible sample of players."""
    return days.where(player_sample_mask(F.col("player_id"), rate, seed))
