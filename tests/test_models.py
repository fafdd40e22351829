"""Open-ended reports against brute-force recomputation on made-up rows, and structural checks."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

from pyspark.sql import functions as F

from arenalytics import schemas as S
from arenalytics.operators.models import (
    churn_risk, coin_ledger_audit, player_segments, player_skill_rating, predict_cohort_d90_roas,
)
from arenalytics.operators.staging import stage_events, stage_installs
from arenalytics.plans import jobs

NAMES = S.RAW_EVENTS_SCHEMA.fieldNames()
BASE = dt.datetime(2024, 7, 1)


def _raw(spark, events):
    rows = []
    for values in events:
        row = dict.fromkeys(NAMES)
        row.update(values)
        rows.append(tuple(row[n] for n in NAMES))
    return stage_events(spark.createDataFrame(rows, S.RAW_EVENTS_SCHEMA))


def test_coin_ledger_matches_brute_force(spark):
    rng = random.Random(3)
    events, expected = [], {}
    for p in range(6):
        t, balance, seq = BASE, 1000, []
        for _ in range(50):
            # Made-up play: joins pay a fee, claims add coins, some jumps are unexplained.
            t += dt.timedelta(minutes=rng.choice([1, 7, 45, 200, 1500]))
            kind = rng.choice(["tournamentJoined", "tournamentRewardClaimed", "sessionStart"])
            fee = 10 if kind == "tournamentJoined" else None
            claimed = 25 if kind == "tournamentRewardClaimed" else None
            events.append({"timestamp_utc": t.isoformat(sep=" "), "date_utc": t.strftime("%d/%m/%Y"),
                           "event_name": kind, "player_id": f"p{p}", "balance_before": balance,
                           "entry_fee": fee, "coins_claimed": claimed})
            seq.append(balance)
            effect = -(fee or 0) + (claimed or 0)
            balance += effect + (rng.choice([0, 0, 0, 5, -3]))
        expected[f"p{p}"] = seq
    got = {r.player_id: r for r in coin_ledger_audit(_raw(spark, events)).collect()}
    for player, rows in ((p, [e for e in events if e["player_id"] == p]) for p in expected):
        gaps = []
        for a, b in zip(rows, rows[1:]):
            effect = -(a["entry_fee"] or 0) + (a["coins_claimed"] or 0)
            gaps.append(b["balance_before"] - (a["balance_before"] + effect))
        flagged = [g for g in gaps if g != 0]
        r = got[player]
        assert (r.transitions, r.unexplained) == (len(gaps), len(flagged))
        assert r.unexplained_gain == sum(g for g in flagged if g > 0)
        assert r.unexplained_loss == -sum(g for g in flagged if g < 0)


def test_coin_exploit_stands_out_and_repeated_deliveries_do_not_count(spark):
    rng = random.Random(6)
    events = []
    for p in range(40):
        balance = 1000
        for i in range(30):
            # Made-up balances that drift a little; one player gets coins from nowhere.
            t = BASE + dt.timedelta(minutes=20 * i)
            events.append({"timestamp_utc": t.isoformat(sep=" "), "date_utc": t.strftime("%d/%m/%Y"),
                           "event_name": "tournamentRewardClaimed", "player_id": f"p{p}", "balance_before": balance,
                           "coins_claimed": 25})
            balance += 25 + rng.choice([0, 0, 5, -5]) + (5000 if p == 7 and i % 5 == 0 else 0)
    once = sorted(map(tuple, coin_ledger_audit(_raw(spark, events)).collect()))
    found = coin_ledger_audit(_raw(spark, events + events[::3])).collect()
    assert sorted(map(tuple, found)) == once
    first, second = sorted(found, key=lambda r: -r.gain_score)[:2]
    assert first.player_id == "p7" and first.gain_score > 3 > second.gain_score


def test_skill_ratings_match_brute_force(spark):
    rng = random.Random(8)
    events, rooms = [], []
    for k in range(40):
        closed = BASE + dt.timedelta(days=rng.randint(0, 20), hours=rng.randint(0, 23))
        players = rng.sample([f"p{i}" for i in range(8)], rng.randint(2, 4))
        rooms.append((closed, players))
        for position, player in enumerate(players, start=1):
            # Made-up room results: one close row per seat with its final position.
            events.append({"timestamp_utc": closed.isoformat(sep=" "), "date_utc": closed.strftime("%d/%m/%Y"),
                           "event_name": "tournamentRoomClosed", "player_id": player, "room_id": f"r{k}",
                           "position": position})
    first = min(c.date() for c, _ in rooms)
    ratings, games = {}, {}
    for r in range(max((c.date() - first).days // 7 for c, _ in rooms) + 1):
        surprise, spread = {}, {}
        for closed, players in rooms:
            if (closed.date() - first).days // 7 != r:
                continue
            n = len(players)
            total = sum(ratings.get(p, 1500.0) for p in players)
            for position, p in enumerate(players, start=1):
                mine = ratings.get(p, 1500.0)
                others = (total - mine) / (n - 1)
                expected = 1 / (1 + 10 ** ((others - mine) / 400))
                surprise[p] = surprise.get(p, 0.0) + (n - position) / (n - 1) - expected
                spread[p] = spread.get(p, 0.0) + expected * (1 - expected)
                games[p] = games.get(p, 0) + 1
        for p, d in surprise.items():
            ratings[p] = ratings.get(p, 1500.0) + 32 * d / (1 + 32 * math.log(10) / 400 * spread[p])
    got = {r.player_id: (r.rating, r.games) for r in player_skill_rating(_raw(spark, events)).collect()}
    assert set(got) == set(games)
    for p, (rating, n) in got.items():
        assert n == games[p] and abs(rating - ratings.get(p, 1500.0)) < 1e-6


def test_skill_of_a_busy_player_stays_near_game_by_game_ratings(spark):
    rng = random.Random(4)
    events, ratings = [], {}
    for k in range(600):
        # Made-up duels of one very busy player, who wins six in ten, against many others in two weeks.
        closed = BASE + dt.timedelta(minutes=30 * k)
        order = ["busy", f"p{k % 40}"] if rng.random() < 0.6 else [f"p{k % 40}", "busy"]
        for position, player in zip((2, 5), order, strict=True):  # places of others who left no row lie between
            events.append({"timestamp_utc": closed.isoformat(sep=" "), "date_utc": closed.strftime("%d/%m/%Y"),
                           "event_name": "tournamentRoomClosed", "player_id": player, "room_id": f"r{k}",
                           "position": position})
        winner, loser = (ratings.get(p, 1500.0) for p in order)
        step = 32 * (1 - 1 / (1 + 10 ** ((loser - winner) / 400)))
        ratings[order[0]], ratings[order[1]] = winner + step, loser - step
    got = {r.player_id: r.rating for r in player_skill_rating(_raw(spark, events)).collect()}
    assert abs(got["busy"] - ratings["busy"]) < 100
    assert sum(abs(got[p] - ratings[p]) for p in got) / len(got) < 40


def test_segments_cover_every_player_reproducibly(spark, sf001):
    a = jobs.player_segments(spark, sf001)
    b = jobs.player_segments(spark, sf001)
    players = jobs.staged_events(spark, sf001).where(F.col("player_id").isNotNull()).select("player_id").distinct()
    assert a.count() == players.count()
    assert a.where((F.col("segment") < 0) | (F.col("segment") >= 5)).count() == 0
    assert sorted(map(tuple, a.select("player_id", "segment").collect())) == \
        sorted(map(tuple, b.select("player_id", "segment").collect()))


def test_churn_scores_recently_active_players(spark, sf001):
    scored = jobs.churn_risk(spark, sf001)
    events = jobs.staged_events(spark, sf001)
    last = events.agg(F.max("date_utc")).first()[0]
    active = events.where(F.col("player_id").isNotNull() & (F.col("date_utc") > F.lit(last - dt.timedelta(days=28)))
                          & (F.col("date_utc") <= F.lit(last))).select("player_id").distinct()
    assert sorted(r[0] for r in scored.select("player_id").collect()) == sorted(r[0] for r in active.collect())
    assert scored.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0


def _day_rows(player, day, matches, price=None):
    """Made-up play of one player on one day."""
    at = BASE + dt.timedelta(days=day, hours=12)
    common = {"timestamp_utc": at.isoformat(sep=" "), "date_utc": at.strftime("%d/%m/%Y"), "player_id": player}
    rows = [{**common, "event_name": "tournamentJoined", "room_id": f"{player}-{day}-{i}"} for i in range(matches)]
    return rows + ([{**common, "event_name": "purchase", "price_usd": price}] if price else [])


def _no_installs(spark):
    return stage_installs(spark.createDataFrame([], S.RAW_INSTALLS_SCHEMA))


def test_churn_scores_tell_who_really_left(spark):
    rng = random.Random(12)
    events, left = [], set()
    for p in range(300):
        # Made-up habits: half of the players play most days, the others lose interest at some time and rarely return.
        loyal = p % 2 == 0
        stop = 90 if loyal else rng.randint(10, 75)
        for day in range(74):
            if rng.random() < (0.6 if day < stop else 0.02):
                events += _day_rows(f"p{p}", day, rng.randint(1, 3))
        # What happens in the two weeks after the last day that the model sees.
        if not any(rng.random() < (0.6 if day < stop else 0.02) for day in range(74, 88)):
            left.add(f"p{p}")
    scores = {r.player_id: r.churn_probability for r in churn_risk(_raw(spark, events), _no_installs(spark)).collect()}
    gone, stayed = ([s for p, s in scores.items() if (p in left) == wanted] for wanted in (True, False))
    assert len(gone) > 20 and len(stayed) > 100
    wins = sum((g > s) + 0.5 * (g == s) for g in gone for s in stayed)
    assert wins / (len(gone) * len(stayed)) > 0.85


def test_segments_find_separate_groups_of_players(spark):
    rng = random.Random(13)
    events, kinds = [], {}
    for p in range(90):
        # Made-up kinds: one-day visitors, regular players who never pay, and regular payers.
        kind = kinds[f"p{p}"] = p % 3
        for day in range(1 if kind == 0 else 20):
            price = Decimal("9.99") if kind == 2 and day % 4 == 0 else None
            events += _day_rows(f"p{p}", day, 1 if kind == 0 else rng.randint(3, 5), price)
    found = player_segments(_raw(spark, events), _no_installs(spark), k=3).collect()
    assert len(found) == 90
    assert len({(kinds[r.player_id], r.segment) for r in found}) == len({r.segment for r in found}) == 3


def test_d90_forecast_scales_young_cohorts_by_mature_growth(spark):
    # Made-up dense curves: mature cohorts double their revenue between day 30 and day 90.
    rows = []
    day0 = dt.date(2024, 7, 1)
    for c in range(3):
        for age in range(91):
            revenue = Decimal(10 * (c + 1)) * (1 if age <= 30 else 2)
            rows.append((day0, "Facebook", f"C{c}", age, revenue, Decimal("100.00")))
    for age in range(31):
        rows.append((dt.date(2024, 8, 20), "Facebook", "YY", age, Decimal("5.00"), Decimal("50.00")))
    schema = "install_date date, media_source string, country string, days_since_install int, " \
             "cumulative_revenue decimal(30,2), total_spend decimal(20,2)"
    dense = spark.createDataFrame(rows, schema).withColumn("roas_percentage", F.lit(None).cast("decimal(10,1)"))
    got = predict_cohort_d90_roas(dense).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.country, r.observed_age, r.mature_cohorts) == ("YY", 30, 3)
    assert abs(r.growth_multiple - 2.0) < 1e-9
    assert r.predicted_d90_roas == 20.0
