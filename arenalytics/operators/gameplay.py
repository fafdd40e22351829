"""Gameplay reports over staged events and the games and rooms tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenalytics.functions.events import CLAIM, CLOSE, FINISH, JOIN, is_event
from arenalytics.functions.measures import (
    MICROS_PER_HOUR, MICROS_PER_MINUTE, epoch, epoch_micros, micros_between, seconds_between,
)
from arenalytics.operators.selection import nearest_rank_quantiles, null_safe_join
from arenalytics.operators.staging import STAGED_EVENTS_SQL, STAGED_TABLES_SQL
from arenalytics.operators.sequence import with_previous

LOST_EVENTS = (FINISH, CLOSE, CLAIM)


def games_lost_after_midnight(staged: DataFrame) -> DataFrame:
    """Finish, close and claim rows whose seat has no timed join on the same date.

    One aggregation per (date, player, tournament, room) decides whether a
    timed join exists (NULL keys group together), so no self-join is needed.
    """
    ts = F.col("timestamp_utc")
    seats = (
        staged.where(F.col("event_name").isin(JOIN, *LOST_EVENTS))
        .groupBy("date_utc", "player_id", "tournament_id", "room_id")
        .agg(
            F.max(F.when(is_event(JOIN) & ts.isNotNull(), 1)).alias("timed_join"),
            *[F.count(F.when(is_event(n), 1)).alias(f"n{i}") for i, n in enumerate(LOST_EVENTS)],
            F.sum(F.when(is_event(CLAIM), F.col("coins_claimed"))).alias("claim_coins"),
        )
        .where(F.col("timed_join").isNull())
    )
    per_kind = F.explode(F.array(*[
        F.struct(
            F.lit(n).alias("event_name"),
            F.col(f"n{i}").alias("rows"),
            (F.col("claim_coins") if n == CLAIM else F.lit(None).cast("bigint")).alias("coins"),
        )
        for i, n in enumerate(LOST_EVENTS)
    ])).alias("k")
    return (
        seats.select("date_utc", per_kind)
        .where(F.col("k.rows") > 0)
        .groupBy("date_utc", F.col("k.event_name").alias("event_name"))
        .agg(
            F.sum("k.rows").cast("bigint").alias("lost_rows"),
            F.count(F.lit(1)).alias("seats"),
            F.coalesce(F.sum("k.coins"), F.lit(0)).cast("bigint").alias("lost_coins_claimed"),
        )
    )


def room_timing_anomalies(rooms: DataFrame, staged: DataFrame) -> DataFrame:
    """Rooms with no join, closed before opening, stuck open, or open over a day."""
    latest = staged.agg(F.max("timestamp_utc")).scalar()
    opened, closed = F.col("room_open_time"), F.col("room_closing_time")
    stuck_before = F.timestamp_add("HOUR", F.lit(-24), latest)
    anomaly = (
        F.when(opened.isNull(), "no_join")
        .when(closed < opened, "closed_before_open")
        .when((F.col("is_closed") == 0) & (opened < stuck_before), "never_closed")
        .when(F.col("room_open_duration") > 1440, "long_open")
    )
    return (
        rooms.select("room_id", anomaly.alias("anomaly"), "tournament_id", "room_open_time", "room_closing_time")
        .where(F.col("anomaly").isNotNull())
    )


def tournament_daily_stats(rooms: DataFrame) -> DataFrame:
    """Rooms, fill, closures and coin flow per tournament and opening date."""
    capacity = F.sum("players_capacity")
    seats = F.sum("actual_players")
    return (
        rooms.where(F.col("room_open_time").isNotNull())
        .groupBy(F.to_date("room_open_time").alias("open_date"), "tournament_id")
        .agg(
            F.count(F.lit(1)).alias("rooms"),
            F.count(F.when(F.col("is_full") == 1, 1)).alias("full_rooms"),
            F.count(F.when(F.col("is_closed") == 1, 1)).alias("closed_rooms"),
            seats.cast("bigint").alias("seats"),
            capacity.cast("bigint").alias("capacity"),
            F.when(capacity > 0, seats / capacity).alias("fill_rate"),
            F.sum("total_coins_sink").cast("bigint").alias("coins_sink"),
            F.sum("total_coins_rewards").cast("bigint").alias("coins_rewards"),
        )
        .withColumn("house_margin", F.col("coins_sink") - F.col("coins_rewards"))
    )


def hourly_room_concurrency(rooms: DataFrame) -> DataFrame:
    """Rooms open in each UTC hour, counting every hour from opening to closing."""
    hour = F.lit(MICROS_PER_HOUR)
    first = F.floor(epoch_micros(F.col("room_open_time")) / hour)
    last = F.floor(epoch_micros(F.col("room_closing_time")) / hour)
    return (
        rooms.where(
            F.col("room_open_time").isNotNull() & F.col("room_closing_time").isNotNull()
            & (F.col("room_open_time") <= F.col("room_closing_time"))
        )
        .select(F.explode(F.sequence(first, last)).alias("h"), "actual_players")
        .groupBy("h")
        .agg(F.count(F.lit(1)).alias("open_rooms"), F.sum("actual_players").cast("bigint").alias("seats"))
        .select(F.timestamp_add("HOUR", F.col("h"), epoch()).alias("hour_start"), "open_rooms", "seats")
    )


def tournament_leaderboard(staged: DataFrame, k: int = 100) -> DataFrame:
    """Top ``k`` players per date and tournament by total finish score.

    The rank filter lets Spark keep only the top rows per group before the
    shuffle (window group limit), so busy tournaments stay cheap.
    """
    totals = (
        staged.where(
            is_event(FINISH) & F.col("player_id").isNotNull() & F.col("tournament_id").isNotNull()
            & F.col("date_utc").isNotNull() & F.col("score").isNotNull()
        )
        .groupBy("date_utc", "tournament_id", "player_id")
        .agg(F.sum("score").cast("bigint").alias("total_score"), F.count(F.lit(1)).alias("finishes"))
    )
    order = Window.partitionBy("date_utc", "tournament_id").orderBy(
        F.col("total_score").desc(), F.col("finishes").asc(), F.col("player_id").asc()
    )
    return (
        totals.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("date_utc", "tournament_id", "rank", "player_id", "total_score", "finishes")
    )


def _won(games: DataFrame):
    return (F.col("did_claim_reward") == 1) & (F.col("reward") > 0)


def player_win_rate(games: DataFrame) -> DataFrame:
    """Games, wins, win rate, mean position and coins won per player and tournament."""
    won = _won(games)
    return (
        games.groupBy("player_id", "tournament_id")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.count(F.when(won, 1)).alias("wins"),
            F.avg("position").alias("avg_position"),
            F.coalesce(F.sum(F.when(won, F.col("reward"))), F.lit(0)).cast("bigint").alias("coins_won"),
        )
        .select(
            "player_id", "tournament_id", "games", "wins",
            (F.col("wins") / F.col("games")).alias("win_rate"), "avg_position", "coins_won",
        )
    )


def unclaimed_rewards(staged: DataFrame) -> DataFrame:
    """Seats that won coins at room close and never claimed them."""
    close = is_event(CLOSE)
    return (
        staged.where(F.col("player_id").isNotNull() & F.col("room_id").isNotNull())
        .groupBy("player_id", "room_id")
        .agg(
            F.max("tournament_id").alias("tournament_id"),
            F.max(F.when(close, F.col("reward"))).cast("bigint").alias("reward"),
            F.max(F.when(close, F.col("timestamp_utc"))).alias("close_time"),
            F.max(F.when(close & (F.col("reward") > 0), 1)).alias("won"),
            F.max(F.when(is_event(CLAIM), 1)).alias("claimed"),
        )
        .where((F.col("won") == 1) & F.col("claimed").isNull())
        .select("player_id", "room_id", "tournament_id", "reward", "close_time")
    )


def overfull_rooms(rooms: DataFrame, staged: DataFrame) -> DataFrame:
    """Rooms that admitted more distinct players than their capacity."""
    joins = (
        staged.where(is_event(JOIN) & F.col("room_id").isNotNull())
        .groupBy("room_id")
        .agg(F.count(F.lit(1)).alias("join_rows"), F.max("timestamp_utc").alias("last_join_time"))
    )
    over = rooms.where(
        F.col("players_capacity").isNotNull() & (F.col("actual_players") > F.col("players_capacity"))
    )
    return over.join(joins, "room_id", "left").select(
        "room_id", "tournament_id", "players_capacity", "actual_players",
        (F.col("actual_players") - F.col("players_capacity")).cast("bigint").alias("extra_players"),
        F.coalesce(F.col("join_rows"), F.lit(0)).cast("bigint").alias("join_rows"),
        "last_join_time",
    )


def repeated_opponents(staged: DataFrame, min_rooms: int = 5) -> DataFrame:
    """Pairs of players who met in at least ``min_rooms`` rooms, to find collusion and coins lost on purpose.

    ``share`` relates their common rooms to all rooms of the one who joined fewer;
    ``a_ahead`` and ``b_ahead`` count the rooms where one finished before the other.
    Players with fewer rooms than that are left out before seats are paired; a room
    seats few players, so pairs grow with the number of rooms.
    """
    seats = (
        staged.where(F.col("player_id").isNotNull() & F.col("room_id").isNotNull())
        .groupBy("room_id", "player_id")
        .agg(F.min(F.when(is_event(CLOSE), F.col("position"))).alias("place"), F.count(F.when(is_event(JOIN), 1)).alias("joins"))
        .where(F.col("joins") > 0)
    )
    regulars = seats.groupBy("player_id").agg(F.count(F.lit(1)).alias("rooms")).where(F.col("rooms") >= min_rooms)
    seats = seats.join(regulars, "player_id")
    a, b = (
        seats.select("room_id", *[F.col(c).alias(f"{c}_{side}") for c in ("player_id", "place", "rooms")]) for side in "ab"
    )
    together = F.count(F.lit(1))
    return (
        a.join(b, "room_id").where(F.col("player_id_a") < F.col("player_id_b"))
        .groupBy(F.col("player_id_a").alias("player_a"), F.col("player_id_b").alias("player_b"))
        .agg(
            together.alias("rooms_together"),
            (together / F.min(F.least("rooms_a", "rooms_b"))).alias("share"),
            F.count(F.when(F.col("place_a") < F.col("place_b"), 1)).alias("a_ahead"),
            F.count(F.when(F.col("place_b") < F.col("place_a"), 1)).alias("b_ahead"),
        )
        .where(F.col("rooms_together") >= min_rooms)
    )


def quit_after_game(staged: DataFrame, days: int = 14) -> DataFrame:
    """How often players stop playing after a game, by tournament and final place.

    A player quits after a game when no other game of theirs starts at the same
    time or within ``days`` days. Games too recent to tell only show that a player
    came back. Each game looks for the next one on its own day, then at the first
    of the player's next active day, so no task sorts all games of a busy player.
    """
    span = days * 24 * MICROS_PER_HOUR
    games = (
        staged.where(F.col("player_id").isNotNull() & F.col("room_id").isNotNull())
        .groupBy("player_id", "room_id")
        .agg(
            F.max(F.when(is_event(JOIN), F.col("tournament_id"))).alias("tournament_id"),
            F.min(F.when(is_event(CLOSE), F.col("position"))).alias("position"),
            F.min(F.when(is_event(JOIN), F.col("timestamp_utc"))).alias("started"),
        )
        .where(F.col("started").isNotNull())
        .withColumn("day", F.to_date("started"))
    )
    same_day = Window.partitionBy("player_id", "day").orderBy("started")
    next_day = games.groupBy("player_id", "day").agg(F.min("started").alias("first")).select(
        "player_id", "day", F.lead("first").over(Window.partitionBy("player_id").orderBy("day")).alias("next_day_start")
    )
    rows = games.withColumn("next", F.lead("started").over(same_day)).withColumn("previous", F.lag("started").over(same_day))
    gap = micros_between(F.col("started"), F.coalesce("next", "next_day_start"))
    came_back = F.coalesce(gap <= span, F.lit(False)) | F.coalesce(F.col("previous") == F.col("started"), F.lit(False))
    latest = games.agg(F.max("started")).scalar()
    return (
        rows.join(next_day, ["player_id", "day"])
        .where(micros_between(F.col("started"), latest) >= span)
        .groupBy("tournament_id", "position")
        .agg(F.count(F.lit(1)).alias("games"), F.count(F.when(~came_back, 1)).alias("quits"))
        .withColumn("quit_rate", F.col("quits") / F.col("games"))
    )


def claim_latency(staged: DataFrame) -> DataFrame:
    """Seconds from a seat's latest close to its earliest claim, summarised per tournament.

    Percentiles are exact nearest-rank values, found by a two-pass selection
    that never sorts a whole tournament in one task.
    """
    ts = F.col("timestamp_utc")
    seats = (
        staged.where(F.col("player_id").isNotNull() & F.col("room_id").isNotNull())
        .groupBy("player_id", "room_id")
        .agg(
            F.max("tournament_id").alias("tournament_id"),
            F.max(F.when(is_event(CLOSE), ts)).alias("closed"),
            F.min(F.when(is_event(CLAIM), ts)).alias("claimed"),
        )
        .where(F.col("closed").isNotNull() & F.col("claimed").isNotNull())
        .select("tournament_id", seconds_between(F.col("closed"), F.col("claimed")).alias("latency"))
    )
    counts = seats.groupBy("tournament_id").agg(
        F.count(F.lit(1)).alias("seats"),
        F.count(F.when(F.col("latency") > 86400, 1)).alias("over_one_day"),
    )
    q = nearest_rank_quantiles(seats, ["tournament_id"], "latency", {"median_seconds": 0.5, "p90_seconds": 0.9})
    return null_safe_join(counts, q, ["tournament_id"]).select(
        "tournament_id", "seats", "median_seconds", "p90_seconds", "over_one_day"
    )


def player_day_streaks(games: DataFrame) -> DataFrame:
    """Longest runs of won and of lost games per player and day.

    Games are ordered by join time, room and tournament (NULLs last). Each
    player-day is cut into hour buckets of join time; runs inside a bucket
    come from the difference of two row numbers, and the bucket summaries
    (first run, last run, longest runs) are folded in time order. A very
    active player's day is therefore spread over many tasks, and the fold
    holds one small summary per hour.
    """
    order = [F.col("joined_time").asc_nulls_last(), F.col("room_id").asc_nulls_last(),
             F.col("tournament_id").asc_nulls_last()]
    keys = ["date_utc", "player_id"]
    hour = F.floor(epoch_micros(F.col("joined_time")) / F.lit(MICROS_PER_HOUR))
    rows = games.select(
        *keys, "joined_time", "room_id", "tournament_id",
        F.when(_won(games), 1).otherwise(0).alias("won"),
        F.coalesce(hour, F.lit(2**62)).alias("bucket"),
    )
    in_bucket = Window.partitionBy(*keys, "bucket").orderBy(*order)
    by_outcome = Window.partitionBy(*keys, "bucket", "won").orderBy(*order)
    rows = rows.withColumn("rn", F.row_number().over(in_bucket)).withColumn(
        "run", F.col("rn") - F.row_number().over(by_outcome)
    )
    runs = rows.groupBy(*keys, "bucket", "won", "run").agg(
        F.min("rn").alias("start"), F.count(F.lit(1)).alias("length")
    )
    run = F.struct(F.col("start"), F.col("won"), F.col("length"))
    buckets = runs.groupBy(*keys, "bucket").agg(
        F.min(run).alias("first"), F.max(run).alias("last"), F.count(F.lit(1)).alias("runs"),
        F.sum("length").alias("n"),
        F.coalesce(F.max(F.when(F.col("won") == 1, F.col("length"))), F.lit(0)).alias("best_win"),
        F.coalesce(F.max(F.when(F.col("won") == 0, F.col("length"))), F.lit(0)).alias("best_loss"),
    )
    summary = F.struct(
        F.col("bucket"), F.col("n").cast("bigint").alias("n"),
        F.col("first.won").alias("first_won"), F.col("first.length").cast("bigint").alias("prefix"),
        F.col("last.won").alias("last_won"), F.col("last.length").cast("bigint").alias("suffix"),
        F.col("best_win").cast("bigint").alias("best_win"), F.col("best_loss").cast("bigint").alias("best_loss"),
        (F.col("runs") == 1).alias("single"),
    )
    per_day = buckets.groupBy(*keys).agg(F.array_sort(F.collect_list(summary)).alias("parts"))

    def merge(a, b):
        joined = a["last_won"] == b["first_won"]
        cross = F.when(joined, a["suffix"] + b["prefix"]).otherwise(F.lit(0).cast("bigint"))
        return F.struct(
            b["bucket"].alias("bucket"), (a["n"] + b["n"]).alias("n"),
            a["first_won"].alias("first_won"),
            F.when(a["single"] & joined, a["n"] + b["prefix"]).otherwise(a["prefix"]).alias("prefix"),
            b["last_won"].alias("last_won"),
            F.when(b["single"] & joined, b["n"] + a["suffix"]).otherwise(b["suffix"]).alias("suffix"),
            F.greatest(a["best_win"], b["best_win"], F.when(joined & (b["first_won"] == 1), cross)
                       .otherwise(F.lit(0).cast("bigint"))).alias("best_win"),
            F.greatest(a["best_loss"], b["best_loss"], F.when(joined & (b["first_won"] == 0), cross)
                       .otherwise(F.lit(0).cast("bigint"))).alias("best_loss"),
            (a["single"] & b["single"] & joined).alias("single"),
        )

    folded = F.aggregate(F.slice("parts", F.lit(2), F.size("parts")), F.col("parts")[0], merge)
    return per_day.select(
        *keys,
        folded["n"].alias("games"),
        folded["best_win"].cast("int").alias("max_reward_won_streak"),
        folded["best_loss"].cast("int").alias("max_losing_streak"),
    )


def suspicious_players(staged: DataFrame, max_daily_matches: int = 150) -> DataFrame:
    """Players joining too many rooms a day, or taking several seats in one room."""
    seat_days = (
        staged.where(is_event(JOIN) & F.col("player_id").isNotNull() & F.col("room_id").isNotNull())
        .groupBy("player_id", "date_utc", "room_id")
        .agg(F.min("timestamp_utc").alias("t0"), F.max("timestamp_utc").alias("t1"))
    )
    daily = (
        seat_days.groupBy("player_id", "date_utc").agg(F.count(F.lit(1)).alias("rooms"))
        .groupBy("player_id")
        .agg(
            F.count(F.when(F.col("rooms") > max_daily_matches, 1)).alias("flagged_days"),
            F.max("rooms").alias("max_daily_rooms"),
        )
    )
    multi = (
        seat_days.groupBy("player_id", "room_id").agg(F.min("t0").alias("t0"), F.max("t1").alias("t1"))
        .groupBy("player_id")
        .agg(F.count(F.when(F.col("t0") < F.col("t1"), 1)).alias("multi_seat_rooms"))
    )
    return (
        daily.join(multi, "player_id")
        .where((F.col("flagged_days") > 0) | (F.col("multi_seat_rooms") > 0))
        .select("player_id", F.col("flagged_days").cast("bigint"), F.col("max_daily_rooms").cast("bigint"),
                F.col("multi_seat_rooms").cast("bigint"))
    )


def level_distribution_daily(staged: DataFrame) -> DataFrame:
    """Players per date by the highest level they reached that day."""
    return (
        staged.where(F.col("date_utc").isNotNull() & F.col("player_id").isNotNull() & F.col("level").isNotNull())
        .groupBy("date_utc", "player_id").agg(F.max("level").alias("level"))
        .groupBy("date_utc", "level").agg(F.count(F.lit(1)).alias("players"))
    )


def coin_economy_daily(staged: DataFrame) -> DataFrame:
    """Coins sunk into entry fees versus coins granted by rewards and purchases, per date."""
    from arenalytics.functions.events import PURCHASE

    def total(cond, col):
        return F.coalesce(F.sum(F.when(cond, F.col(col))), F.lit(0)).cast("bigint")

    per_player = staged.groupBy("date_utc", "player_id").agg(
        F.sum(F.when(is_event(JOIN), F.col("entry_fee"))).alias("sink"),
        F.sum(F.when(is_event(CLAIM), F.col("coins_claimed"))).alias("rewards"),
        F.sum(F.when(is_event(PURCHASE), F.col("coins_spent"))).alias("purchases"),
    )
    out = per_player.groupBy("date_utc").agg(
        total(F.lit(True), "sink").alias("coins_sink_entry"),
        total(F.lit(True), "rewards").alias("coins_source_rewards"),
        total(F.lit(True), "purchases").alias("coins_source_purchases"),
        F.count("player_id").alias("players"),
    )
    return out.select(
        "date_utc", "coins_sink_entry", "coins_source_rewards", "coins_source_purchases",
        (F.col("coins_source_rewards") + F.col("coins_source_purchases") - F.col("coins_sink_entry"))
        .alias("net_flow"),
        "players",
    )


def sessionize_player_events(staged: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Split each player's events into sessions separated by more than ``gap_minutes``.

    Gaps are measured within (player, hour) windows and across hour edges
    through a per-hour summary; session numbers are prefix sums of session
    starts per hour, so no task ever holds a whole player.
    """
    ev = staged.where(F.col("player_id").isNotNull() & F.col("timestamp_utc").isNotNull()).select(
        "player_id", "timestamp_utc", F.when(is_event(JOIN), 1).otherwise(0).alias("is_join")
    )
    ev = with_previous(ev, "player_id", "timestamp_utc", ["timestamp_utc"])
    gap = micros_between(F.col("prev_timestamp_utc"), F.col("timestamp_utc"))
    ev = ev.withColumn(
        "start", F.when(F.col("prev_timestamp_utc").isNull() | (gap > gap_minutes * MICROS_PER_MINUTE), 1)
        .otherwise(0)
    )
    per_hour = ev.groupBy("player_id", "bucket").agg(F.sum("start").alias("starts"))
    before = Window.partitionBy("player_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_hour.select(
        "player_id", "bucket", F.coalesce(F.sum("starts").over(before), F.lit(0)).alias("offset")
    )
    within = Window.partitionBy("player_id", "bucket").orderBy("timestamp_utc").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    numbered = ev.withColumn("running", F.sum("start").over(within)).join(offsets, ["player_id", "bucket"])
    return (
        numbered.withColumn("session_index", (F.col("offset") + F.col("running")).cast("int"))
        .groupBy("player_id", "session_index")
        .agg(
            F.min("timestamp_utc").alias("session_start"),
            F.max("timestamp_utc").alias("session_end"),
            F.count(F.lit(1)).alias("events"),
            F.sum("is_join").cast("bigint").alias("joins"),
        )
        .withColumn("duration_seconds", seconds_between(F.col("session_start"), F.col("session_end")))
    )


# Reference SQL (DuckDB dialect) for the gameplay reports, over the raw tables.
GAMES_LOST_AFTER_MIDNIGHT_SQL = STAGED_TABLES_SQL + """,
joins AS (
    SELECT DISTINCT date_utc, player_id, tournament_id, room_id FROM stg_events
    WHERE event_name = 'tournamentJoined' AND timestamp_utc IS NOT NULL
),
lost AS (
    SELECT e.* FROM stg_events e
    WHERE e.event_name IN ('tournamentFinished', 'tournamentRoomClosed', 'tournamentRewardClaimed')
      AND NOT EXISTS (SELECT 1 FROM joins j
                      WHERE j.date_utc IS NOT DISTINCT FROM e.date_utc AND j.player_id IS NOT DISTINCT FROM e.player_id
                        AND j.tournament_id IS NOT DISTINCT FROM e.tournament_id AND j.room_id IS NOT DISTINCT FROM e.room_id)
)
SELECT date_utc, event_name, count(*) AS lost_rows,
    count(DISTINCT (coalesce(player_id, '<null>'), coalesce(tournament_id, '<null>'), coalesce(room_id, '<null>'))) AS seats,
    coalesce(sum(CASE WHEN event_name = 'tournamentRewardClaimed' THEN coins_claimed END), 0) AS lost_coins_claimed
FROM lost GROUP BY date_utc, event_name
"""

ROOM_TIMING_ANOMALIES_SQL = "WITH rooms AS (SELECT * FROM fct_rooms)" + """,
ev AS (""" + STAGED_EVENTS_SQL + """),
latest AS (SELECT max(timestamp_utc) AS t FROM ev),
tagged AS (
    SELECT r.*, CASE
        WHEN room_open_time IS NULL THEN 'no_join'
        WHEN room_closing_time < room_open_time THEN 'closed_before_open'
        WHEN is_closed = 0 AND room_open_time < (SELECT t FROM latest) - INTERVAL 24 HOUR THEN 'never_closed'
        WHEN room_open_duration > 1440 THEN 'long_open' END AS anomaly
    FROM rooms r
)
SELECT room_id, anomaly, tournament_id, room_open_time, room_closing_time FROM tagged WHERE anomaly IS NOT NULL
"""

TOURNAMENT_DAILY_STATS_SQL = "WITH rooms AS (SELECT * FROM fct_rooms)" + """
SELECT CAST(room_open_time AS DATE) AS open_date, tournament_id, count(*) AS rooms,
    count(*) FILTER (WHERE is_full = 1) AS full_rooms, count(*) FILTER (WHERE is_closed = 1) AS closed_rooms,
    sum(actual_players) AS seats, sum(players_capacity) AS capacity,
    CASE WHEN sum(players_capacity) > 0 THEN sum(actual_players) / sum(players_capacity) END AS fill_rate,
    sum(total_coins_sink) AS coins_sink, sum(total_coins_rewards) AS coins_rewards,
    sum(total_coins_sink) - sum(total_coins_rewards) AS house_margin
FROM rooms WHERE room_open_time IS NOT NULL GROUP BY ALL
"""

HOURLY_ROOM_CONCURRENCY_SQL = "WITH rooms AS (SELECT * FROM fct_rooms)" + """,
hours AS (
    SELECT unnest(generate_series(date_trunc('hour', room_open_time), date_trunc('hour', room_closing_time),
                                  INTERVAL 1 HOUR)) AS hour_start, actual_players
    FROM rooms WHERE room_open_time IS NOT NULL AND room_closing_time IS NOT NULL
      AND room_open_time <= room_closing_time
)
SELECT hour_start, count(*) AS open_rooms, sum(actual_players) AS seats FROM hours GROUP BY hour_start
"""

TOURNAMENT_LEADERBOARD_SQL = STAGED_TABLES_SQL + """,
totals AS (
    SELECT date_utc, tournament_id, player_id, sum(score) AS total_score, count(*) AS finishes
    FROM stg_events
    WHERE event_name = 'tournamentFinished' AND player_id IS NOT NULL AND tournament_id IS NOT NULL
      AND date_utc IS NOT NULL AND score IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY date_utc, tournament_id
                                 ORDER BY total_score DESC, finishes ASC, player_id ASC) AS rank
    FROM totals
)
SELECT date_utc, tournament_id, rank, player_id, total_score, finishes FROM ranked WHERE rank <= 100
"""

PLAYER_WIN_RATE_SQL = "WITH games AS (SELECT * FROM fct_games)" + """
SELECT player_id, tournament_id, count(*) AS games,
    count(*) FILTER (WHERE did_claim_reward = 1 AND reward > 0) AS wins,
    (count(*) FILTER (WHERE did_claim_reward = 1 AND reward > 0)) / count(*) AS win_rate,
    avg(position) AS avg_position,
    coalesce(sum(reward) FILTER (WHERE did_claim_reward = 1 AND reward > 0), 0) AS coins_won
FROM games GROUP BY ALL
"""

UNCLAIMED_REWARDS_SQL = STAGED_TABLES_SQL + """
SELECT player_id, room_id, max(tournament_id) AS tournament_id,
    max(reward) FILTER (WHERE event_name = 'tournamentRoomClosed') AS reward,
    max(timestamp_utc) FILTER (WHERE event_name = 'tournamentRoomClosed') AS close_time
FROM stg_events WHERE player_id IS NOT NULL AND room_id IS NOT NULL
GROUP BY player_id, room_id
HAVING count(*) FILTER (WHERE event_name = 'tournamentRoomClosed' AND reward > 0) > 0
   AND count(*) FILTER (WHERE event_name = 'tournamentRewardClaimed') = 0
"""

OVERFULL_ROOMS_SQL = "WITH rooms AS (SELECT * FROM fct_rooms)" + """,
ev AS (""" + STAGED_EVENTS_SQL + """),
j AS (SELECT room_id, count(*) AS join_rows, max(timestamp_utc) AS last_join_time
      FROM ev WHERE event_name = 'tournamentJoined' GROUP BY room_id)
SELECT r.room_id, r.tournament_id, r.players_capacity, r.actual_players,
    r.actual_players - r.players_capacity AS extra_players, coalesce(j.join_rows, 0) AS join_rows, j.last_join_time
FROM rooms r LEFT JOIN j ON r.room_id = j.room_id
WHERE r.players_capacity IS NOT NULL AND r.actual_players > r.players_capacity
"""

REPEATED_OPPONENTS_SQL = STAGED_TABLES_SQL + """,
seats AS (
    SELECT player_id, room_id, min(position) FILTER (WHERE event_name = 'tournamentRoomClosed') AS place
    FROM stg_events WHERE player_id IS NOT NULL AND room_id IS NOT NULL GROUP BY player_id, room_id
    HAVING count(*) FILTER (WHERE event_name = 'tournamentJoined') > 0
),
joined AS (SELECT player_id, count(*) AS n FROM seats GROUP BY player_id)
SELECT a.player_id AS player_a, b.player_id AS player_b, count(*) AS rooms_together,
    count(*) / least(any_value(ja.n), any_value(jb.n)) AS share,
    count(*) FILTER (WHERE a.place < b.place) AS a_ahead, count(*) FILTER (WHERE b.place < a.place) AS b_ahead
FROM seats a JOIN seats b ON a.room_id = b.room_id AND a.player_id < b.player_id
JOIN joined ja ON ja.player_id = a.player_id JOIN joined jb ON jb.player_id = b.player_id
GROUP BY a.player_id, b.player_id HAVING count(*) >= 5
"""

QUIT_AFTER_GAME_SQL = STAGED_TABLES_SQL + """,
games AS (
    SELECT player_id, room_id, max(tournament_id) FILTER (WHERE event_name = 'tournamentJoined') AS tournament_id,
        min("position") FILTER (WHERE event_name = 'tournamentRoomClosed') AS "position",
        min(timestamp_utc) FILTER (WHERE event_name = 'tournamentJoined') AS started
    FROM stg_events WHERE player_id IS NOT NULL AND room_id IS NOT NULL GROUP BY player_id, room_id
),
marked AS (
    SELECT *, count(*) OVER (PARTITION BY player_id ORDER BY started
                             RANGE BETWEEN CURRENT ROW AND INTERVAL 336 HOURS FOLLOWING) AS near
    FROM games WHERE started IS NOT NULL
)
SELECT tournament_id, "position", count(*) AS games, count(*) FILTER (WHERE near = 1) AS quits,
    count(*) FILTER (WHERE near = 1) / count(*) AS quit_rate
FROM marked WHERE started <= (SELECT max(started) FROM marked) - INTERVAL 336 HOURS
GROUP BY tournament_id, "position"
"""

CLAIM_LATENCY_SQL = STAGED_TABLES_SQL + """,
seats AS (
    SELECT player_id, room_id, max(tournament_id) AS tournament_id,
        epoch_us(min(timestamp_utc) FILTER (WHERE event_name = 'tournamentRewardClaimed')
                 - max(timestamp_utc) FILTER (WHERE event_name = 'tournamentRoomClosed')) / 1e6 AS latency
    FROM stg_events WHERE player_id IS NOT NULL AND room_id IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT tournament_id, latency,
        row_number() OVER (PARTITION BY tournament_id ORDER BY latency) AS rn,
        count(*) OVER (PARTITION BY tournament_id) AS n
    FROM seats WHERE latency IS NOT NULL
)
SELECT tournament_id, max(n) AS seats,
    max(latency) FILTER (WHERE rn = ceil(n * 0.5)) AS median_seconds,
    max(latency) FILTER (WHERE rn = ceil(n * 9 / 10)) AS p90_seconds,
    count(*) FILTER (WHERE latency > 86400) AS over_one_day
FROM ranked GROUP BY tournament_id
"""

PLAYER_DAY_STREAKS_SQL = "WITH games AS (SELECT * FROM fct_games)" + """,
ordered AS (
    SELECT date_utc, player_id, CASE WHEN did_claim_reward = 1 AND reward > 0 THEN 1 ELSE 0 END AS won,
        row_number() OVER (PARTITION BY date_utc, player_id
                           ORDER BY joined_time NULLS LAST, room_id NULLS LAST, tournament_id NULLS LAST) AS rn
    FROM games
),
marked AS (
    SELECT *, CASE WHEN won IS DISTINCT FROM lag(won) OVER (PARTITION BY date_utc, player_id ORDER BY rn)
                   THEN 1 ELSE 0 END AS new_run
    FROM ordered
),
runs AS (
    SELECT *, sum(new_run) OVER (PARTITION BY date_utc, player_id ORDER BY rn) AS run_id FROM marked
),
lengths AS (SELECT date_utc, player_id, won, run_id, count(*) AS len FROM runs GROUP BY ALL)
SELECT date_utc, player_id, sum(len) AS games,
    coalesce(max(len) FILTER (WHERE won = 1), 0) AS max_reward_won_streak,
    coalesce(max(len) FILTER (WHERE won = 0), 0) AS max_losing_streak
FROM lengths GROUP BY date_utc, player_id
"""

SUSPICIOUS_PLAYERS_SQL = STAGED_TABLES_SQL + """,
j AS (SELECT * FROM stg_events WHERE event_name = 'tournamentJoined' AND player_id IS NOT NULL AND room_id IS NOT NULL),
daily AS (SELECT player_id, date_utc, count(DISTINCT room_id) AS rooms FROM j GROUP BY ALL),
d AS (SELECT player_id, count(*) FILTER (WHERE rooms > 150) AS flagged_days, max(rooms) AS max_daily_rooms
      FROM daily GROUP BY player_id),
m AS (SELECT player_id, count(*) AS multi_seat_rooms FROM (
        SELECT player_id, room_id FROM j GROUP BY ALL HAVING count(DISTINCT timestamp_utc) >= 2) GROUP BY player_id)
SELECT d.player_id, d.flagged_days, d.max_daily_rooms, coalesce(m.multi_seat_rooms, 0) AS multi_seat_rooms
FROM d LEFT JOIN m ON d.player_id = m.player_id
WHERE d.flagged_days > 0 OR coalesce(m.multi_seat_rooms, 0) > 0
"""

LEVEL_DISTRIBUTION_DAILY_SQL = STAGED_TABLES_SQL + """
SELECT date_utc, level, count(*) AS players FROM (
    SELECT date_utc, player_id, max(level) AS level FROM stg_events
    WHERE date_utc IS NOT NULL AND player_id IS NOT NULL AND level IS NOT NULL GROUP BY ALL)
GROUP BY ALL
"""

COIN_ECONOMY_DAILY_SQL = STAGED_TABLES_SQL + """
SELECT date_utc,
    coalesce(sum(entry_fee) FILTER (WHERE event_name = 'tournamentJoined'), 0) AS coins_sink_entry,
    coalesce(sum(coins_claimed) FILTER (WHERE event_name = 'tournamentRewardClaimed'), 0) AS coins_source_rewards,
    coalesce(sum(coins_spent) FILTER (WHERE event_name = 'purchase'), 0) AS coins_source_purchases,
    coalesce(sum(coins_claimed) FILTER (WHERE event_name = 'tournamentRewardClaimed'), 0)
      + coalesce(sum(coins_spent) FILTER (WHERE event_name = 'purchase'), 0)
      - coalesce(sum(entry_fee) FILTER (WHERE event_name = 'tournamentJoined'), 0) AS net_flow,
    count(DISTINCT player_id) AS players
FROM stg_events GROUP BY date_utc
"""

SESSIONIZE_PLAYER_EVENTS_SQL = STAGED_TABLES_SQL + """,
ev AS (
    SELECT player_id, timestamp_utc, event_name,
        lag(timestamp_utc) OVER (PARTITION BY player_id ORDER BY timestamp_utc) AS prev
    FROM stg_events WHERE player_id IS NOT NULL AND timestamp_utc IS NOT NULL
),
marked AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR timestamp_utc - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
        OVER (PARTITION BY player_id ORDER BY timestamp_utc RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
        AS session_index
    FROM ev
)
SELECT player_id, session_index, min(timestamp_utc) AS session_start, max(timestamp_utc) AS session_end,
    count(*) AS events, count(*) FILTER (WHERE event_name = 'tournamentJoined') AS joins,
    epoch_us(max(timestamp_utc) - min(timestamp_utc)) / 1e6 AS duration_seconds
FROM marked GROUP BY player_id, session_index
"""
