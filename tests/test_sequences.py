"""Per-player sequence logic against brute force on made-up rows: streaks, sessions, previous rows."""

from __future__ import annotations

import datetime as dt
import random


from arenalytics.operators.gameplay import player_day_streaks
from arenalytics.operators.sequence import with_previous

BASE = dt.datetime(2024, 7, 1)


def _longest(outcomes, value):
    best = run = 0
    for o in outcomes:
        run = run + 1 if o == value else 0
        best = max(best, run)
    return best


def test_streaks_cross_hour_buckets_and_null_times(spark):
    rng = random.Random(5)
    rows, expected = [], {}
    for p in range(12):
        player = f"p{p}"
        games = []
        for g in range(rng.randint(1, 60)):
            # Made-up games: join times spread over the day, some missing.
            t = None if rng.random() < 0.1 else BASE + dt.timedelta(minutes=rng.randint(0, 1439))
            games.append((t, f"r{p}-{g:03d}", "t1", rng.random() < 0.4))
        for t, room, tour, won in games:
            rows.append((dt.date(2024, 7, 1), player, t, room, tour, 1 if won else 0, 10 if won else 0))
        ordered = sorted(games, key=lambda x: (x[0] is None, x[0] or BASE, x[1]))
        outcomes = [w for _, _, _, w in ordered]
        expected[player] = (len(games), _longest(outcomes, True), _longest(outcomes, False))
    schema = "date_utc date, player_id string, joined_time timestamp_ntz, room_id string, tournament_id string, " \
             "did_claim_reward int, reward bigint"
    got = {r.player_id: (r.games, r.max_reward_won_streak, r.max_losing_streak)
           for r in player_day_streaks(spark.createDataFrame(rows, schema)).collect()}
    assert got == expected


def test_previous_row_crosses_empty_buckets(spark):
    rng = random.Random(9)
    rows = []
    for p in range(5):
        t = BASE
        for i in range(40):
            # Made-up event times with gaps from seconds to days.
            t += dt.timedelta(seconds=rng.choice([1, 30, 600, 4000, 90000, 300000]))
            rows.append((f"p{p}", t, i))
    df = spark.createDataFrame(rows, "player_id string, ts timestamp_ntz, seq int")
    got = {(r.player_id, r.seq): r.prev_seq for r in with_previous(df, "player_id", "ts", ["seq"]).collect()}
    expected = {(p, s): (s - 1 if s > 0 else None) for p, _, s in rows}
    assert got == expected
