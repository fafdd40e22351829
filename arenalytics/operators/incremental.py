"""Incremental refresh logic as pure DataFrame functions of (stored target, staged events).

Each cut-off is the stored target's own latest date or opening time, taken
as a scalar subquery; an empty target (or a NULL maximum) yields an empty
delta. Writers in :mod:`arenalytics.plans.runs` decide which partitions are
rewritten.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenalytics import schemas as S
from arenalytics.functions.events import JOIN, is_event
from arenalytics.functions.measures import settled_balance
from arenalytics.functions.parsing import audit_stamp
from arenalytics.operators.games import fold_game_events
from arenalytics.operators.player_days import player_days
from arenalytics.operators.rooms import room_summary

PLAYER_DAY_KEYS = ["date_utc", "player_id"]

# Stores new rows and reads them back; a merge reads them twice and would else compute them twice.
Keep = Callable[[DataFrame], DataFrame]


def _as_planned(delta: DataFrame) -> DataFrame:
    return delta


def latest_date(target: DataFrame):
    """The target's latest ``date_utc`` as a scalar subquery (NULL when empty)."""
    return target.agg(F.max("date_utc")).scalar()


def seated_players(events: DataFrame) -> DataFrame:
    """Join events that count towards the headcount of a room."""
    return events.where(is_event(JOIN) & F.col("room_id").isNotNull() & F.col("player_id").isNotNull())


def room_headcount(events: DataFrame, rooms: DataFrame) -> DataFrame:
    """Distinct players who ever joined each of ``rooms``, whatever the date."""
    return (
        seated_players(events).join(rooms, "room_id", "left_semi")
        .groupBy("room_id", "player_id").agg(F.lit(1).alias("one"))
        .groupBy("room_id").agg(F.count(F.lit(1)).alias("actual_players_in_room"))
    )


def game_sessions_dated(events: DataFrame, dated: F.Column, run_ts: _dt.datetime | None = None) -> DataFrame:
    """Games whose date meets the condition ``dated``; headcounts still count joins of every date.

    Only events of those dates are folded (a date filter that prunes stored
    date partitions); the headcount of their rooms comes from a semi-join of
    all join events with those rooms.
    """
    groups = fold_game_events(events.where(dated)).where(F.col("joined_time").isNotNull())
    rooms = groups.where(F.col("room_id").isNotNull()).select("room_id").distinct()
    out = (
        groups.join(room_headcount(events, rooms), "room_id", "left")
        .withColumn(
            "actual_players_in_room",
            F.when(F.col("room_id").isNotNull(), F.coalesce(F.col("actual_players_in_room"), F.lit(0))),
        )
        .withColumn(
            "balance_after_claim",
            settled_balance(F.col("after_claim"), F.col("balance_before"), F.col("entry_fee")),
        )
        .withColumn("fct_created_date", audit_stamp(run_ts))
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in S.GAMES_SCHEMA.fields])


def game_sessions_since(events: DataFrame, since, run_ts: _dt.datetime | None = None) -> DataFrame:
    """Games dated on or after ``since``."""
    return game_sessions_dated(events, F.col("date_utc") >= since, run_ts)


def games_append_delta(target: DataFrame, events: DataFrame, run_ts: _dt.datetime | None = None) -> DataFrame:
    """Games to append: all games dated on or after the target's latest date, keys not matched."""
    return game_sessions_since(events, latest_date(target), run_ts)


def player_days_delta(target: DataFrame, events: DataFrame) -> DataFrame:
    """Player days recomputed from the target's latest date onward (date filter before aggregation)."""
    return player_days(events.where(F.col("date_utc") >= latest_date(target)))


def merge_on_keys(target: DataFrame, delta: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert: every delta row plus each target row without a delta row of equal keys.

    NULL keys equal nothing, so such target rows stay and such delta rows are added.
    """
    return target.join(delta.select(*keys), keys, "left_anti").unionByName(delta)


def merged_player_days(target: DataFrame, events: DataFrame) -> DataFrame:
    """Stored player days after the incremental merge."""
    return merge_on_keys(target, player_days_delta(target, events), PLAYER_DAY_KEYS)


def touched_player_days(target: DataFrame, events: DataFrame, keep: Keep = _as_planned) -> DataFrame:
    """New content of only the date partitions a merge touches (dates from the cut-off on)."""
    m = latest_date(target)
    return merge_on_keys(target.where(F.col("date_utc") >= m), keep(player_days_delta(target, events)), PLAYER_DAY_KEYS)


def rooms_delta(target: DataFrame, events: DataFrame, lookback: str = "1 hour") -> DataFrame:
    """Rooms opened no earlier than the target's latest opening minus ``lookback``.

    Candidate rooms (any join at or after the bound) are found first and only
    their events are aggregated, over all dates, before the exact filter on
    the opening time.
    """
    bound = target.agg(F.max("room_open_time")).scalar() - F.expr(f"INTERVAL {lookback}")
    candidates = (
        events.where(is_event(JOIN) & (F.col("timestamp_utc") >= bound) & F.col("room_id").isNotNull())
        .select("room_id").distinct()
    )
    rooms = room_summary(events.join(candidates, "room_id", "left_semi"))
    return rooms.where(F.col("room_open_time") >= bound)


def merged_rooms(
    target: DataFrame, events: DataFrame, lookback: str = "1 hour", keep: Keep = _as_planned
) -> DataFrame:
    """Stored rooms after the incremental upsert on ``room_id``."""
    return merge_on_keys(target, keep(rooms_delta(target, events, lookback)), ["room_id"])


def latest_arrivals(raw: DataFrame) -> DataFrame:
    """The raw events that arrived at the latest time of all; empty for an empty table."""
    latest = raw.agg(F.max(F.unix_micros("loaded_at"))).first()[0]
    columns = S.RAW_EVENTS_SCHEMA.fieldNames()
    return raw.select(*columns).where(F.col("loaded_at") == F.timestamp_micros(F.lit(latest).cast("bigint")))


def new_arrivals(raw: DataFrame, taken: DataFrame) -> DataFrame:
    """Raw events that arrived after those in ``taken``, the latest ones already taken in.

    The arrival time is compared with a constant, so the scan skips older row
    groups. Events that arrived at the same instant as ``taken`` are matched row
    by row. Events without an arrival time are never new.
    """
    raw = raw.select(*S.RAW_EVENTS_SCHEMA.fieldNames())
    latest = taken.agg(F.max(F.unix_micros("loaded_at"))).first()[0]
    if latest is None:
        return raw.where(F.col("loaded_at").isNotNull())
    at = F.timestamp_micros(F.lit(latest))
    return raw.where(F.col("loaded_at") > at).unionAll(raw.where(F.col("loaded_at") == at).exceptAll(taken))


def dates_with_new_headcounts(games: DataFrame, events: DataFrame, arrived: DataFrame) -> DataFrame:
    """Dates of stored games whose room has gained players through the ``arrived`` events."""
    rooms = seated_players(arrived).select("room_id").distinct()
    now = room_headcount(events, rooms).withColumnRenamed("actual_players_in_room", "players_now")
    stale = games.join(now, "room_id").where(~F.col("actual_players_in_room").eqNullSafe(F.col("players_now")))
    return stale.select("date_utc").distinct()


def table_drift(
    stored: DataFrame, full: DataFrame, ignore: tuple[str, ...] = S.AUDIT_COLUMNS, tolerance: float = 1e-9
) -> DataFrame:
    """Multiset difference between a stored table and a full rebuild.

    Rows are compared on every column except audit stamps, NULL equal to
    NULL and doubles equal within the relative ``tolerance``. Both sides are
    grouped together once, so no join over all columns is needed; only rows that
    differ are then lined up by their doubles to find near-equal ones. All other
    columns are compared by a 128-bit hash, so that little is shuffled. Returns
    one row: stored_rows, full_rows, missing_rows and extra_rows.
    """
    cols = [c for c in full.columns if c not in ignore]
    doubles = [c for c, kind in full.dtypes if c in cols and kind in ("double", "float")]
    others = [c for c in cols if c not in doubles]
    exact = ["_hash", "_hash2"]
    sides = stored.select(*cols, F.lit(1).alias("s"), F.lit(0).alias("f")).unionByName(
        full.select(*cols, F.lit(0).alias("s"), F.lit(1).alias("f"))
    )
    # A hash passes over NULLs, so it also takes in which columns are NULL.
    values = [*[F.col(c).isNull() for c in others], *others]
    hashed = sides.select(F.xxhash64(F.lit(0), *values).alias("_hash"), F.xxhash64(F.lit(1), *values).alias("_hash2"), *doubles, "s", "f")
    counts = hashed.groupBy(*exact, *doubles).agg(F.sum("s").alias("s"), F.sum("f").alias("f"))

    by_value = Window.partitionBy(*exact).orderBy(*doubles or exact)
    apart = F.lit(False)
    for c in doubles:
        before = F.lag(c).over(by_value)
        near = F.abs(F.col(c) - before) <= tolerance * F.greatest(F.abs(c), F.abs(before))
        apart = apart | ~(F.col(c).eqNullSafe(before) | F.coalesce(near, F.lit(False)))
    differing = counts.where(F.col("s") != F.col("f")).withColumn("_apart", apart.cast("int"))
    near_equal = differing.withColumn("_value", F.sum("_apart").over(by_value)).groupBy(*exact, "_value").agg(
        F.sum(F.col("s") - F.col("f")).alias("surplus")
    )
    zero, surplus = F.lit(0), F.col("surplus")
    totals = counts.agg(
        F.sum("s").alias("stored_rows"), F.sum("f").alias("full_rows"), zero.alias("missing_rows"), zero.alias("extra_rows")
    ).unionByName(near_equal.agg(
        zero.alias("stored_rows"), zero.alias("full_rows"),
        F.sum(F.greatest(-surplus, zero)).alias("missing_rows"), F.sum(F.greatest(surplus, zero)).alias("extra_rows"),
    ))
    return totals.agg(*[F.coalesce(F.sum(c), zero).cast("bigint").alias(c) for c in totals.columns])
