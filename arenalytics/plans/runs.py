"""Full and incremental runs that build and maintain the stored tables.

A run reads the raw tables from a source folder and keeps seven tables in a
warehouse folder: three staged tables and four fact tables. Every table is
published only when complete, and every step is keyed by a run id derived
from ``run_ts``: a run stopped at any point (mid-write included) and started
again with the same inputs and ``run_ts`` skips finished steps, finishes a
publication it had begun, and ends with the tables one uninterrupted run
would leave. One writer per warehouse is assumed.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalytics import schemas as S
from arenalytics.functions.parsing import resolve_run_ts
from arenalytics.operators import incremental as INC
from arenalytics.operators.games import game_sessions
from arenalytics.operators.player_days import player_days
from arenalytics.operators.quality import check_not_null
from arenalytics.operators.roas import COHORT_KEYS, roas_cohorts
from arenalytics.operators.rooms import room_summary
from arenalytics.operators.staging import stage_events, stage_installs, stage_spend
from arenalytics.sources import tables as TB
from arenalytics.sources.warehouse import Warehouse, row_count_table

NOT_NULL_CHECK = "dq_staged_not_null"
NOT_NULL_CHECK_SCHEMA = S.fields("column string, failures bigint, passed int")
LATEST_ARRIVALS = "latest_arrivals"  # the raw events that arrived last; tells later refreshes where to go on
OTHER_SCHEMAS = {NOT_NULL_CHECK: NOT_NULL_CHECK_SCHEMA, LATEST_ARRIVALS: S.RAW_EVENTS_SCHEMA}

# Table name -> (schema, partition columns, cluster columns).
LAYOUT = {
    S.STG_EVENTS: (S.STAGED_EVENTS_SCHEMA, ["date_utc"], ["player_id"]),
    S.STG_INSTALLS: (S.STAGED_INSTALLS_SCHEMA, [], ["player_id"]),
    S.STG_SPEND: (S.STAGED_SPEND_SCHEMA, [], list(COHORT_KEYS)),
    S.FCT_GAMES: (S.GAMES_SCHEMA, ["date_utc"], ["player_id", "tournament_id"]),
    S.DAILY_PLAYER: (S.PLAYER_DAYS_SCHEMA, ["date_utc"], ["player_id"]),
    S.FCT_ROOMS: (S.ROOMS_SCHEMA, [], ["tournament_id", "room_id"]),
    S.FCT_ROAS: (S.ROAS_SCHEMA, [], list(COHORT_KEYS)),
}
STAGED_TABLES = (S.STG_EVENTS, S.STG_INSTALLS, S.STG_SPEND)
FACT_TABLES = (S.FCT_GAMES, S.DAILY_PLAYER, S.FCT_ROOMS, S.FCT_ROAS)

StepHook = Callable[[str, str], None]


def run_id_for(kind: str, run_ts: _dt.datetime) -> str:
    """Stable id of a run: its kind and build time."""
    return f"{kind}-{run_ts.strftime('%Y%m%dT%H%M%S%f')}"


class _Run:
    def __init__(self, spark, warehouse_dir, kind, run_ts, on_step):
        self.spark = spark
        self.run_ts = resolve_run_ts(run_ts)
        self.run_id = run_id_for(kind, self.run_ts)
        self.wh = Warehouse(spark, warehouse_dir)
        self.on_step = on_step or (lambda table, phase: None)

    def read(self, name: str) -> DataFrame:
        return self.wh.read(name, LAYOUT[name][0] if name in LAYOUT else OTHER_SCHEMAS[name])

    def replace(self, name: str, build: Callable[[], DataFrame]) -> None:
        _, parts, cluster = LAYOUT.get(name, (None, [], []))
        self.wh.publish(name, self._hooked(name, build), self.run_id, parts, cluster)
        self.on_step(name, "published")

    def _hooked(self, name, build):
        def staged():
            df = build()
            self.on_step(name, "built")
            return df
        return staged

    def stage(self, source_dir: str) -> None:
        self.replace(S.STG_EVENTS, lambda: stage_events(TB.read_raw_events(self.spark, source_dir), self.run_ts))
        self.replace(LATEST_ARRIVALS, lambda: INC.latest_arrivals(TB.read_raw_events(self.spark, source_dir)))
        self.replace(S.STG_INSTALLS, lambda: stage_installs(TB.read_raw_installs(self.spark, source_dir), self.run_ts))
        self.replace(S.STG_SPEND, lambda: stage_spend(TB.read_raw_spend(self.spark, source_dir)))
        self.replace(NOT_NULL_CHECK, lambda: check_not_null(self.read(S.STG_EVENTS)))

    def keep_delta(self, name: str) -> INC.Keep:
        """Stores the new rows of a table, which a merge reads twice."""
        return lambda delta: self.wh.keep(self.run_id, f"{name}-delta", lambda: delta)

    def staged_events(self) -> DataFrame:
        return self.read(S.STG_EVENTS)

    def counts(self, names=(*STAGED_TABLES, *FACT_TABLES)) -> DataFrame:
        return row_count_table({n: self.read(n).count() for n in names}, self.spark)


def run_all_models(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    run_ts: _dt.datetime | None = None,
    on_step: StepHook | None = None,
) -> DataFrame:
    """Full build of the three staged and four fact tables; returns (table_name, rows).

    Staging is published first and the facts read the stored staged tables.
    The not-null check result is stored as a table and never fails the build.
    """
    run = _Run(spark, warehouse_dir, "full", run_ts, on_step)
    run.stage(source_dir)
    events = run.staged_events
    run.replace(S.FCT_GAMES, lambda: game_sessions(events(), run.run_ts))
    run.replace(S.DAILY_PLAYER, lambda: player_days(events()))
    run.replace(S.FCT_ROOMS, lambda: room_summary(events()))
    run.replace(S.FCT_ROAS, lambda: roas_cohorts(
        events(), run.read(S.STG_INSTALLS), run.read(S.STG_SPEND), run.run_ts))
    return run.counts()


def run_incremental_models(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    run_ts: _dt.datetime | None = None,
    on_step: StepHook | None = None,
) -> DataFrame:
    """Scheduled refresh: rebuild staging and ROAS, append games, merge player days and rooms.

    A fact table that does not exist yet is built in full. Returns
    (table_name, rows) after the run.
    """
    run = _Run(spark, warehouse_dir, "incremental", run_ts, on_step)
    run.stage(source_dir)
    events = run.staged_events
    run.replace(S.FCT_ROAS, lambda: roas_cohorts(
        events(), run.read(S.STG_INSTALLS), run.read(S.STG_SPEND), run.run_ts))
    _append_games(run, events)
    _merge_player_days(run, events)
    _merge_rooms(run, events)
    return run.counts()


def _append_games(run: _Run, events) -> None:
    if not run.wh.exists(S.FCT_GAMES) or run.wh.published_by(S.FCT_GAMES, run.run_id):
        run.replace(S.FCT_GAMES, lambda: game_sessions(events(), run.run_ts))
        return
    run.wh.append_partitions(
        S.FCT_GAMES,
        run._hooked(S.FCT_GAMES, lambda: INC.games_append_delta(run.read(S.FCT_GAMES), events(), run.run_ts)),
        run.run_id, "date_utc", LAYOUT[S.FCT_GAMES][2],
    )
    run.on_step(S.FCT_GAMES, "published")


def _merge_player_days(run: _Run, events) -> None:
    if not run.wh.exists(S.DAILY_PLAYER) or run.wh.published_by(S.DAILY_PLAYER, run.run_id):
        run.replace(S.DAILY_PLAYER, lambda: player_days(events()))
        return
    run.wh.replace_partitions(
        S.DAILY_PLAYER,
        run._hooked(S.DAILY_PLAYER, lambda: INC.touched_player_days(
            run.read(S.DAILY_PLAYER), events(), keep=run.keep_delta(S.DAILY_PLAYER))),
        run.run_id, "date_utc", LAYOUT[S.DAILY_PLAYER][2],
    )
    run.on_step(S.DAILY_PLAYER, "published")


def _merge_rooms(run: _Run, events) -> None:
    if run.wh.exists(S.FCT_ROOMS):
        run.replace(S.FCT_ROOMS, lambda: INC.merged_rooms(
            run.read(S.FCT_ROOMS), events(), keep=run.keep_delta(S.FCT_ROOMS)))
    else:
        run.replace(S.FCT_ROOMS, lambda: room_summary(events()))


def _raw_staged(spark: SparkSession, source_dir: str, run: _Run):
    return lambda: stage_events(TB.read_raw_events(spark, source_dir), run.run_ts)


FACT_BUILDERS = {
    S.FCT_GAMES: lambda events, run_ts: game_sessions(events, run_ts),
    S.DAILY_PLAYER: lambda events, run_ts: player_days(events),
    S.FCT_ROOMS: lambda events, run_ts: room_summary(events),
}


def build_fact_table(
    spark: SparkSession, source_dir: str, warehouse_dir: str, name: str, run_ts: _dt.datetime | None = None
) -> DataFrame:
    """Full build of one fact table from the raw tables into the warehouse; returns it as stored."""
    run = _Run(spark, warehouse_dir, f"build-{name}", run_ts, None)
    events = _raw_staged(spark, source_dir, run)
    if name == S.FCT_ROAS:
        run.replace(name, lambda: roas_cohorts(
            events(), stage_installs(TB.read_raw_installs(spark, source_dir), run.run_ts),
            stage_spend(TB.read_raw_spend(spark, source_dir)), run.run_ts))
    else:
        run.replace(name, lambda: FACT_BUILDERS[name](events(), run.run_ts))
    return run.read(name)


def append_games(
    spark: SparkSession, source_dir: str, warehouse_dir: str, run_ts: _dt.datetime | None = None,
    on_step: StepHook | None = None,
) -> DataFrame:
    """Append games dated on or after the stored table's latest date; returns the stored table."""
    run = _Run(spark, warehouse_dir, "append-games", run_ts, on_step)
    _append_games(run, _raw_staged(spark, source_dir, run))
    return run.read(S.FCT_GAMES)


def merge_player_days(
    spark: SparkSession, source_dir: str, warehouse_dir: str, run_ts: _dt.datetime | None = None,
    on_step: StepHook | None = None,
) -> DataFrame:
    """Upsert player days from the stored latest date onward, rewriting only those partitions."""
    run = _Run(spark, warehouse_dir, "merge-player-days", run_ts, on_step)
    _merge_player_days(run, _raw_staged(spark, source_dir, run))
    return run.read(S.DAILY_PLAYER)


def merge_rooms(
    spark: SparkSession, source_dir: str, warehouse_dir: str, run_ts: _dt.datetime | None = None,
    on_step: StepHook | None = None,
) -> DataFrame:
    """Upsert rooms opened within an hour of the stored latest opening; rewrites the rooms table."""
    run = _Run(spark, warehouse_dir, "merge-rooms", run_ts, on_step)
    _merge_rooms(run, _raw_staged(spark, source_dir, run))
    return run.read(S.FCT_ROOMS)


def _partition_dates(names: list[str], column: str) -> list[tuple[str, _dt.date | None]]:
    out = []
    for name in names:
        value = name[len(column) + 1:]
        try:
            out.append((name, _dt.date.fromisoformat(value)))
        except ValueError:
            out.append((name, None))
    return out


def refresh_games(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    run_ts: _dt.datetime | None = None,
    on_step: StepHook | None = None,
) -> DataFrame:
    """Idempotent games refresh: rebuild the date partitions from the stored latest date onward.

    Reads raw events through staging; partitions before the cut-off keep
    their stored rows. Returns the refreshed games table.
    """
    run = _Run(spark, warehouse_dir, "refresh-games", run_ts, on_step)
    events = stage_events(TB.read_raw_events(spark, source_dir), run.run_ts)
    wh = run.wh
    if not wh.exists(S.FCT_GAMES):
        run.replace(S.FCT_GAMES, lambda: game_sessions(events, run.run_ts))
        return run.read(S.FCT_GAMES)
    stored = run.read(S.FCT_GAMES)
    cutoff = stored.agg(F.max("date_utc")).first()[0]
    if cutoff is None:
        run.replace(S.FCT_GAMES, lambda: game_sessions(events, run.run_ts))
        return run.read(S.FCT_GAMES)

    def drop(existing):
        return [n for n, d in _partition_dates(existing, "date_utc") if d is not None and d >= cutoff]

    wh.replace_partitions(
        S.FCT_GAMES,
        run._hooked(S.FCT_GAMES, lambda: INC.game_sessions_since(events, F.lit(cutoff), run.run_ts)),
        run.run_id, "date_utc", LAYOUT[S.FCT_GAMES][2], drop_values=drop,
    )
    run.on_step(S.FCT_GAMES, "published")
    return run.read(S.FCT_GAMES)


def backfill_player_days(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    first: _dt.date,
    last: _dt.date,
    run_ts: _dt.datetime | None = None,
    on_step: StepHook | None = None,
) -> DataFrame:
    """Rebuild stored player days for dates in ``[first, last]``; other partitions stay untouched.

    Partitions in the range whose rows no longer occur are removed.
    Returns the player-day table after the backfill.
    """
    run = _Run(spark, warehouse_dir, f"backfill-{first}-{last}", run_ts, on_step)
    events = stage_events(TB.read_raw_events(spark, source_dir), run.run_ts)
    inside = F.col("date_utc").between(F.lit(first), F.lit(last))

    def drop(existing):
        return [n for n, d in _partition_dates(existing, "date_utc") if d is not None and first <= d <= last]

    run.wh.replace_partitions(
        S.DAILY_PLAYER,
        run._hooked(S.DAILY_PLAYER, lambda: player_days(events.where(inside))),
        run.run_id, "date_utc", LAYOUT[S.DAILY_PLAYER][2], drop_values=drop,
    )
    run.on_step(S.DAILY_PLAYER, "published")
    return run.read(S.DAILY_PLAYER)


def incremental_drift(spark: SparkSession, source_dir: str, warehouse_dir: str) -> DataFrame:
    """How far the stored games, player-day and room tables are from a full rebuild of the raw tables."""
    wh = Warehouse(spark, warehouse_dir)
    events = stage_events(TB.read_raw_events(spark, source_dir))
    pairs = {
        S.FCT_GAMES: game_sessions(events),
        S.DAILY_PLAYER: player_days(events),
        S.FCT_ROOMS: room_summary(events),
    }
    parts = [
        INC.table_drift(wh.read(name, LAYOUT[name][0]), full).select(F.lit(name).alias("table_name"), "*")
        for name, full in pairs.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
