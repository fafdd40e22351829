"""Approximate, sampled, learned and graph jobs checked against exact or held-out answers."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from helpers import duckdb_rows, sf_dir

from arenalytics.operators.staging import STAGED_EVENTS_SQL
from arenalytics.plans import jobs


def test_daily_active_estimates_within_five_percent(spark, sf001):
    est = {r.date_utc: r.players_estimate for r in jobs.approx_daily_active(spark, sf001).collect()}
    _, rows = duckdb_rows("WITH s AS (" + STAGED_EVENTS_SQL + ") SELECT date_utc, count(DISTINCT player_id) "
                          "FROM s WHERE date_utc IS NOT NULL GROUP BY 1", sf001)
    exact = dict(rows)
    assert set(est) == set(exact)
    assert all(abs(est[d] - n) <= 0.05 * n for d, n in exact.items())


def test_play_duration_quantiles_within_two_percent(spark, sf001):
    got = {r.tournament_id: r for r in jobs.approx_play_duration_quantiles(spark, sf001).collect()}
    _, rows = duckdb_rows("WITH s AS (" + STAGED_EVENTS_SQL + ") SELECT tournament_id, list(play_duration ORDER BY "
                          "play_duration) FROM s WHERE event_name = 'tournamentFinished' AND play_duration IS NOT NULL "
                          "GROUP BY 1", sf001)
    assert set(got) == {t for t, _ in rows}
    for t, values in rows:
        n = len(values)
        assert got[t].finishes == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = values[math.ceil(q * n) - 1]
            assert abs(got[t][col] - exact) <= 0.02 * abs(exact)


def test_heavy_hitters_report_every_player_over_one_percent(spark, sf001):
    got = {r.player_id: r.share_estimate for r in jobs.approx_heavy_hitter_players(spark, sf001).collect()}
    _, rows = duckdb_rows("SELECT player_id, count(*) / (SELECT count(*) FROM raw_events) FROM raw_events "
                          "WHERE player_id IS NOT NULL GROUP BY 1", sf001)
    for player, share in rows:
        if share >= 0.01:
            assert abs(got[player] - share) <= 0.01 * share
        if share < 0.005:
            assert player not in got


def test_player_sample_keeps_whole_players_and_is_reproducible(spark, sf001):
    days = jobs.build_player_days(spark, sf001)
    sample = jobs.sample_player_days(spark, sf001, rate=0.1, seed=3)
    again = jobs.sample_player_days(spark, sf001, rate=0.1, seed=3)
    chosen = {r.player_id for r in sample.select("player_id").distinct().collect()}
    assert chosen == {r.player_id for r in again.select("player_id").distinct().collect()}
    assert None not in chosen
    whole = days.where(F.col("player_id").isin(list(chosen)))
    assert whole.count() == sample.count()
    players = days.where(F.col("player_id").isNotNull()).select("player_id").distinct().count()
    assert abs(len(chosen) - 0.1 * players) <= 3 * math.sqrt(players * 0.1 * 0.9)


def test_payer_propensity_ranks_held_out_payers(spark):
    scored = jobs.payer_propensity(spark, sf_dir("sf0.1")).withColumn("label", F.col("label").cast("double"))
    assert scored.where("probability < 0 OR probability > 1").count() == 0
    if scored.where("label = 1").count() >= 50:
        auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(scored)
        assert auc >= 0.60


def _union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for player, room in pairs:
        find(player)
        if room in first:
            a, b = find(player), find(first[room])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first[room] = player
    members = {}
    for p in parent:
        members.setdefault(find(p), []).append(p)
    return {p: (min(m), len(m)) for m in members.values() for p in m}


def test_coplay_components_match_union_find(spark, odd):
    got = {r.player_id: (r.component_id, r.component_size) for r in jobs.coplay_components(spark, odd).collect()}
    _, rows = duckdb_rows("WITH s AS (" + STAGED_EVENTS_SQL + ") SELECT DISTINCT player_id, room_id FROM s WHERE "
                          "event_name = 'tournamentJoined' AND player_id IS NOT NULL AND room_id IS NOT NULL", odd)
    assert got == _union_find(rows)


def test_coplay_components_on_separate_groups(spark):
    from arenalytics import schemas as S
    from arenalytics.operators.graph import coplay_components
    from arenalytics.operators.staging import stage_events

    # Made-up joins: {a, b, c} share rooms, {d, e} share one, f plays alone.
    joins = [("a", "r1"), ("b", "r1"), ("b", "r2"), ("c", "r2"), ("d", "r3"), ("e", "r3"), ("f", "r4"), ("f", "r4")]
    names = S.RAW_EVENTS_SCHEMA.fieldNames()
    rows = []
    for player, room in joins:
        row = dict.fromkeys(names)
        row.update(event_name="tournamentJoined", player_id=player, room_id=room)
        rows.append(tuple(row[n] for n in names))
    staged = stage_events(spark.createDataFrame(rows, S.RAW_EVENTS_SCHEMA))
    got = {r.player_id: (r.component_id, r.component_size) for r in coplay_components(staged).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 2), "e": ("d", 2), "f": ("f", 1)}


@pytest.mark.parametrize("order", ["ascending", "descending", "random"])
def test_coplay_components_converge_on_a_long_chain(spark, order):
    from arenalytics import schemas as S
    from arenalytics.operators.graph import coplay_components
    from arenalytics.operators.staging import stage_events

    # Made-up chain: room k holds players k and k+1, so the component's diameter is 600 hops.
    names = S.RAW_EVENTS_SCHEMA.fieldNames()
    ids = [f"p{k:03d}" for k in range(600)]
    if order == "descending":
        ids.reverse()
    elif order == "random":
        random.Random(1).shuffle(ids)
    rows = []
    for k in range(599):
        for player in (ids[k], ids[k + 1]):
            row = dict.fromkeys(names)
            row.update(event_name="tournamentJoined", player_id=player, room_id=f"r{k:03d}")
            rows.append(tuple(row[n] for n in names))
    staged = stage_events(spark.createDataFrame(rows, S.RAW_EVENTS_SCHEMA))
    got = coplay_components(staged).collect()
    assert len(got) == 600
    assert {(r.component_id, r.component_size) for r in got} == {("p000", 600)}
