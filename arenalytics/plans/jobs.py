"""Jobs over a folder of raw tables: each reads the raw Parquet tables and returns a DataFrame.

Every function takes ``(spark, source_dir)`` and optional parameters. Nothing
is collected to the driver; the caller decides whether to write, count or
show the result.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from arenalytics import schemas as S
from arenalytics.operators import approx as AP
from arenalytics.operators import games as G
from arenalytics.operators import gameplay as GP
from arenalytics.operators import marketing as MK
from arenalytics.operators import models as MD
from arenalytics.operators import player_days as P
from arenalytics.operators import players as PL
from arenalytics.operators import quality as Q
from arenalytics.operators import roas as R
from arenalytics.operators import rooms as RM
from arenalytics.operators import staging as ST
from arenalytics.operators import store as SO
from arenalytics.session import checkpoint_dir, scratch_path
from arenalytics.sources import tables as TB
from arenalytics.sources.warehouse import read_stored, write_table

DEFAULT_DASHBOARD_DATE = _dt.date(2024, 7, 1)


def staged_events(spark: SparkSession, source_dir: str, run_ts: _dt.datetime | None = None) -> DataFrame:
    """Raw events staged as by :func:`stage_events`."""
    return ST.stage_events(TB.read_raw_events(spark, source_dir), run_ts)


def staged_installs(spark: SparkSession, source_dir: str, run_ts: _dt.datetime | None = None) -> DataFrame:
    """Raw installs staged as by :func:`stage_installs`."""
    return ST.stage_installs(TB.read_raw_installs(spark, source_dir), run_ts)


def staged_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw spend staged as by :func:`stage_spend`."""
    return ST.stage_spend(TB.read_raw_spend(spark, source_dir))


def check_staged_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Not-null check of staged event time and player id."""
    return Q.check_not_null(staged_events(spark, source_dir))


def games_frame(spark: SparkSession, source_dir: str, run_ts: _dt.datetime | None = None) -> DataFrame:
    """The games table as a lazy DataFrame (nothing written)."""
    return G.game_sessions(staged_events(spark, source_dir, run_ts), run_ts)


def player_days_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily player table as a lazy DataFrame (nothing written)."""
    return P.player_days(staged_events(spark, source_dir))


def rooms_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rooms table as a lazy DataFrame (nothing written)."""
    return RM.room_summary(staged_events(spark, source_dir))


def roas_cohorts_frame(spark: SparkSession, source_dir: str, run_ts: _dt.datetime | None = None) -> DataFrame:
    """The cohort ROAS table as a lazy DataFrame (nothing written)."""
    return R.roas_cohorts(
        staged_events(spark, source_dir),
        staged_installs(spark, source_dir),
        staged_spend(spark, source_dir),
        run_ts,
    )


def _stored_fact(spark, source_dir, name, out_dir, run_ts):
    from arenalytics.plans import runs

    return runs.build_fact_table(spark, source_dir, out_dir or scratch_path(spark, "warehouse"), name, run_ts)


def build_games(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, run_ts: _dt.datetime | None = None
) -> DataFrame:
    """Full build of the games table, written partitioned by date and sorted by player and tournament."""
    return _stored_fact(spark, source_dir, S.FCT_GAMES, out_dir, run_ts)


def build_player_days(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, run_ts: _dt.datetime | None = None
) -> DataFrame:
    """Full build of the daily player table, written partitioned by date and sorted by player."""
    return _stored_fact(spark, source_dir, S.DAILY_PLAYER, out_dir, run_ts)


def build_rooms(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, run_ts: _dt.datetime | None = None
) -> DataFrame:
    """Full build of the rooms table, written sorted by tournament and room."""
    return _stored_fact(spark, source_dir, S.FCT_ROOMS, out_dir, run_ts)


def build_roas_cohorts(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, run_ts: _dt.datetime | None = None
) -> DataFrame:
    """Full rebuild of the cohort ROAS table, overwritten in full and returned as stored."""
    return _stored_fact(spark, source_dir, S.FCT_ROAS, out_dir, run_ts)


def roas_dashboard(
    spark: SparkSession,
    source_dir: str,
    install_date: _dt.date = DEFAULT_DASHBOARD_DATE,
    horizons: tuple[int, ...] = R.DEFAULT_HORIZONS,
) -> DataFrame:
    """ROAS at days 7, 30 and 90 per media source for one install date."""
    return R.roas_dashboard(roas_cohorts_frame(spark, source_dir), install_date, horizons)


def roas_dashboard_by_date(
    spark: SparkSession, source_dir: str, horizons: tuple[int, ...] = R.DEFAULT_HORIZONS
) -> DataFrame:
    """ROAS at days 7, 30 and 90 per install date and media source."""
    return R.roas_dashboard_by_date(roas_cohorts_frame(spark, source_dir), horizons)


def dedupe_raw_events(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write raw events with repeated deliveries merged and return the stored table."""
    out = f"{(out_dir or scratch_path(spark, 'deduplicated')).rstrip('/')}/{S.RAW_EVENTS}"
    merged = Q.dedupe_events(TB.read_raw_events(spark, source_dir))
    write_table(merged.sortWithinPartitions("loaded_at"), out)
    return read_stored(spark, out, merged.schema)


def late_event_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw events by event date and arrival lateness."""
    return Q.late_event_report(TB.read_raw_events(spark, source_dir))


def date_timestamp_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events whose supplied date disagrees with their timestamp."""
    return Q.date_timestamp_mismatch(staged_events(spark, source_dir))


def stage_events(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, run_ts: _dt.datetime | None = None
) -> DataFrame:
    """Write the staged events table, stored by ``date_utc``, and return it as read back."""
    out = out_dir or scratch_path(spark, S.STG_EVENTS)
    write_table(staged_events(spark, source_dir, run_ts), out, ["date_utc"], ["player_id"])
    return read_stored(spark, out, S.STAGED_EVENTS_SCHEMA)


def stage_installs(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, run_ts: _dt.datetime | None = None
) -> DataFrame:
    """Write the staged installs table and return it as read back."""
    out = out_dir or scratch_path(spark, S.STG_INSTALLS)
    write_table(staged_installs(spark, source_dir, run_ts), out)
    return read_stored(spark, out, S.STAGED_INSTALLS_SCHEMA)


def stage_spend(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the staged spend table and return it as read back."""
    out = out_dir or scratch_path(spark, S.STG_SPEND)
    write_table(staged_spend(spark, source_dir), out)
    return read_stored(spark, out, S.STAGED_SPEND_SCHEMA)


# ---------------------------------------------------------------- gameplay reports

def games_lost_after_midnight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finish, close and claim rows the games table loses for want of a same-day join."""
    return GP.games_lost_after_midnight(staged_events(spark, source_dir))


def room_timing_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rooms with impossible or stuck timing."""
    events = staged_events(spark, source_dir)
    return GP.room_timing_anomalies(RM.room_summary(events), events)


def tournament_daily_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rooms, fill, closures and coin flow per tournament and opening date."""
    return GP.tournament_daily_stats(rooms_frame(spark, source_dir))


def hourly_room_concurrency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open rooms per UTC hour."""
    return GP.hourly_room_concurrency(rooms_frame(spark, source_dir))


def tournament_leaderboard(spark: SparkSession, source_dir: str, k: int = 100) -> DataFrame:
    """Daily top-k players of each tournament by finish score."""
    return GP.tournament_leaderboard(staged_events(spark, source_dir), k)


def player_win_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Win rate, mean position and coins won per player and tournament."""
    return GP.player_win_rate(games_frame(spark, source_dir))


def unclaimed_rewards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Won but never claimed seats."""
    return GP.unclaimed_rewards(staged_events(spark, source_dir))


def overfull_rooms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rooms with more distinct players than seats."""
    events = staged_events(spark, source_dir)
    return GP.overfull_rooms(RM.room_summary(events), events)


def repeated_opponents(spark: SparkSession, source_dir: str, min_rooms: int = 5) -> DataFrame:
    """Pairs of players who keep meeting in the same rooms, and who finishes ahead."""
    return GP.repeated_opponents(staged_events(spark, source_dir), min_rooms)


def quit_after_game(spark: SparkSession, source_dir: str, days: int = 14) -> DataFrame:
    """How often players stop playing after a game, by tournament and final place."""
    return GP.quit_after_game(staged_events(spark, source_dir), days)


def claim_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Close-to-claim latency per tournament."""
    return GP.claim_latency(staged_events(spark, source_dir))


def player_day_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Longest won and lost runs per player and day."""
    return GP.player_day_streaks(games_frame(spark, source_dir))


def suspicious_players(spark: SparkSession, source_dir: str, max_daily_matches: int = 150) -> DataFrame:
    """Likely automated accounts."""
    return GP.suspicious_players(staged_events(spark, source_dir), max_daily_matches)


def level_distribution_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Players per date by highest level reached."""
    return GP.level_distribution_daily(staged_events(spark, source_dir))


def coin_economy_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily coin sinks and sources."""
    return GP.coin_economy_daily(staged_events(spark, source_dir))


def sessionize_player_events(spark: SparkSession, source_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Play sessions split at inactivity gaps."""
    return GP.sessionize_player_events(staged_events(spark, source_dir), gap_minutes)


# ---------------------------------------------------------------- players and cohorts

def retention_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day 1, 7 and 30 retention per install cohort."""
    return PL.retention_by_cohort(staged_events(spark, source_dir), staged_installs(spark, source_dir))


def cohort_arpu_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative revenue per install by cohort age."""
    return PL.cohort_arpu_curve(staged_events(spark, source_dir), staged_installs(spark, source_dir))


def payer_conversion_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-purchase conversion by day 0, 7 and 30 per install cohort."""
    return PL.payer_conversion_by_cohort(staged_events(spark, source_dir), staged_installs(spark, source_dir))


def onboarding_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Install-day onboarding funnel per cohort."""
    return PL.onboarding_funnel(staged_events(spark, source_dir), staged_installs(spark, source_dir))


def first_purchase_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Install-to-first-purchase delay per paying installed player."""
    return PL.first_purchase_delay(staged_events(spark, source_dir), staged_installs(spark, source_dir))


def player_lifetime_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One profile row per player."""
    return PL.player_lifetime_summary(staged_events(spark, source_dir), staged_installs(spark, source_dir))


def country_mismatch_players(spark: SparkSession, source_dir: str) -> DataFrame:
    """Installed players playing from other countries."""
    return PL.country_mismatch_players(staged_events(spark, source_dir), staged_installs(spark, source_dir))


def duplicate_installs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Players with several install rows."""
    return PL.duplicate_installs(staged_installs(spark, source_dir))


# ---------------------------------------------------------------- store

def refund_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refunds matched to purchases by order id."""
    return SO.refund_matching(staged_events(spark, source_dir))


def product_revenue_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily store sales per product."""
    return SO.product_revenue_daily(staged_events(spark, source_dir))


def top_spenders_by_country(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Top-k net spenders per country."""
    return SO.top_spenders_by_country(staged_events(spark, source_dir), k)


def daily_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily game KPIs."""
    return SO.daily_kpis(staged_events(spark, source_dir), staged_installs(spark, source_dir))


def kpi_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active players, payers, revenue and matches by week, country and media source, with all subtotals."""
    return SO.kpi_cube(staged_events(spark, source_dir), staged_installs(spark, source_dir))


def daily_revenue_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country-days with anomalous purchase revenue."""
    return SO.daily_revenue_anomalies(staged_events(spark, source_dir))


def rolling_active_players(spark: SparkSession, source_dir: str) -> DataFrame:
    """DAU, WAU, MAU and stickiness for every date."""
    return SO.rolling_active_players(staged_events(spark, source_dir))


# ---------------------------------------------------------------- marketing

def roas_curve_dense(spark: SparkSession, source_dir: str, max_age: int = 90) -> DataFrame:
    """Gap-free cumulative ROAS curve per cohort."""
    return MK.roas_curve_dense(roas_cohorts_frame(spark, source_dir), staged_events(spark, source_dir), max_age)


def roas_dashboard_spend_weighted(
    spark: SparkSession, source_dir: str, install_date: _dt.date = DEFAULT_DASHBOARD_DATE,
    horizons: tuple[int, ...] = R.DEFAULT_HORIZONS,
) -> DataFrame:
    """Spend-weighted ROAS per media source for one install date."""
    events = staged_events(spark, source_dir)
    dense = MK.roas_curve_dense(roas_cohorts_frame(spark, source_dir), events, max(horizons))
    return MK.roas_dashboard_spend_weighted(dense, staged_spend(spark, source_dir), events, install_date, horizons)


def payback_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """First age at which cohort ROAS reaches 100 percent."""
    return MK.payback_age(roas_cohorts_frame(spark, source_dir))


def weekly_roas_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly install cohorts per media source with day-7 and day-30 ROAS."""
    return MK.weekly_roas_rollup(
        staged_events(spark, source_dir), staged_installs(spark, source_dir), staged_spend(spark, source_dir)
    )


def spend_without_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid cohorts with spend but no ROAS row."""
    return MK.spend_without_revenue(
        roas_cohorts_frame(spark, source_dir), staged_spend(spark, source_dir), staged_installs(spark, source_dir)
    )


def unattributed_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Priced revenue by attribution outcome."""
    return MK.unattributed_revenue(staged_events(spark, source_dir), staged_installs(spark, source_dir))


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily purchase, priced, attributed and unmatched revenue."""
    return MK.revenue_reconciliation(staged_events(spark, source_dir), staged_installs(spark, source_dir))


def cost_per_install(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost per install per install date, source and country."""
    return MK.cost_per_install(staged_installs(spark, source_dir), staged_spend(spark, source_dir))


def media_source_label_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Media source labels that differ only by case or surrounding white space."""
    return MK.media_source_label_variants(staged_installs(spark, source_dir), staged_spend(spark, source_dir))


# ---------------------------------------------------------------- approximate and sampled

def approx_daily_active(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct active players per date."""
    return AP.approx_daily_active(staged_events(spark, source_dir))


def approx_play_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketched play-duration percentiles per tournament."""
    return AP.approx_play_duration_quantiles(staged_events(spark, source_dir))


def approx_heavy_hitter_players(spark: SparkSession, source_dir: str, phi: float = 0.01) -> DataFrame:
    """Players generating at least ``phi`` of all rows."""
    return AP.approx_heavy_hitter_players(TB.read_raw_events(spark, source_dir), phi)


def sample_player_days(spark: SparkSession, source_dir: str, rate: float = 0.1, seed: int = 7) -> DataFrame:
    """Player-level reproducible sample of the daily player table."""
    return AP.sample_player_days(player_days_frame(spark, source_dir), rate, seed)


# ---------------------------------------------------------------- stored runs

def run_all_models(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None, run_ts: _dt.datetime | None = None
) -> DataFrame:
    """Full build of the seven stored tables; returns (table_name, rows).

    Without ``warehouse_dir`` the tables go to a new folder under the
    session's shared checkpoint folder.
    """
    from arenalytics.plans import runs

    return runs.run_all_models(spark, source_dir, warehouse_dir or scratch_path(spark, "warehouse"), run_ts)


# ---------------------------------------------------------------- models and audits

def payer_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that a newly installed player pays within 30 days (held-out recent installs)."""
    return MD.payer_propensity(staged_events(spark, source_dir), staged_installs(spark, source_dir))


def churn_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn probability of currently active players."""
    return MD.churn_risk(staged_events(spark, source_dir), staged_installs(spark, source_dir))


def player_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Behavioural player segments."""
    return MD.player_segments(staged_events(spark, source_dir), staged_installs(spark, source_dir))


def player_skill_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Elo-style skill ratings from room outcomes."""
    checkpoint_dir(spark)
    return MD.player_skill_rating(staged_events(spark, source_dir))


def predict_cohort_d90_roas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day-90 ROAS forecasts for cohorts younger than 90 days."""
    return MD.predict_cohort_d90_roas(roas_curve_dense(spark, source_dir))


def coin_ledger_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unexplained coin balance jumps per player."""
    return MD.coin_ledger_audit(staged_events(spark, source_dir))


def coplay_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected communities of players sharing rooms."""
    from arenalytics.operators.graph import coplay_components as components

    checkpoint_dir(spark)
    return components(staged_events(spark, source_dir))


def quarantine_bad_events(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, run_ts: _dt.datetime | None = None
) -> DataFrame:
    """Split raw events: good rows are staged into ``clean_events``; bad rows go to ``quarantine``.

    A row is bad when its time or date cannot be read or its player is
    missing; it keeps its raw text (so a corrected parser can replay it) plus
    its reason codes. Returns the stored quarantine table.
    """
    out = (out_dir or scratch_path(spark, "quarantine")).rstrip("/")
    good, bad = Q.split_bad_events(TB.read_raw_events(spark, source_dir))
    write_table(ST.stage_events(good, run_ts), f"{out}/clean_events", ["date_utc"], ["player_id"])
    write_table(bad, f"{out}/quarantine", [], ["loaded_at"])
    return read_stored(spark, f"{out}/quarantine", Q.QUARANTINE_SCHEMA)
