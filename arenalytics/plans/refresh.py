"""A refresh of all stored tables that takes in every newly arrived event, however late it is.

The scheduled refresh in :mod:`arenalytics.plans.runs` looks only at recent
dates, so an event that arrives days late stays out of the fact tables. This one
starts from the events that arrived since the last run, finds every date, room and
cohort they touch, and rebuilds just those; the result equals a full build.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalytics import schemas as S
from arenalytics.functions.events import GAME_EVENTS
from arenalytics.operators import incremental as INC
from arenalytics.operators.player_days import player_days
from arenalytics.operators.roas import roas_cohorts
from arenalytics.operators.rooms import room_summary
from arenalytics.operators.staging import stage_events, stage_installs, stage_spend
from arenalytics.plans.runs import FACT_TABLES, LATEST_ARRIVALS, LAYOUT, StepHook, _Run
from arenalytics.sources import tables as TB
from arenalytics.sources.warehouse import Warehouse, read_stored

CHANGES_SCHEMA = S.fields("table_name string, rows bigint, new_rows bigint, old_rows bigint")
AFTER = "-refresh-"


def _next_run_id(warehouse: Warehouse) -> str:
    """Id of the refresh that follows the last finished one; a stopped refresh gets the same id again."""
    last = warehouse.publisher(LATEST_ARRIVALS)
    if last is None or last.partition(AFTER)[0] != warehouse.publisher(S.STG_EVENTS):
        raise ValueError(f"{warehouse.root} holds no finished full build to refresh")
    full, _, number = last.partition(AFTER)
    return f"{full}{AFTER}{int(number or 0) + 1}"


def _on_dates(dates: list) -> Column:
    """Condition for rows of the given dates, NULL among them; constants, so partitions are pruned."""
    known = [F.lit(d) for d in dates if d is not None]
    condition = F.col("date_utc").isin(*known) if known else F.lit(False)
    return condition | F.col("date_utc").isNull() if None in dates else condition


class _Refresh(_Run):
    def __init__(self, spark, warehouse_dir, run_ts, on_step):
        super().__init__(spark, warehouse_dir, "refresh", run_ts, on_step)
        self.run_id = _next_run_id(self.wh)

    def keep(self, label: str, build) -> DataFrame:
        return self.wh.keep(self.run_id, label, build)

    def dates(self, label: str, build) -> list:
        """Distinct dates of a result, on the driver: as many as the calendar has, not as the data."""
        return [row.date_utc for row in self.keep(label, lambda: build().select("date_utc").distinct()).collect()]

    def _differs(self, name: str, touched: Column | None):
        """Compare the new rows with the live ones before they are swapped in, and note by how many they differ."""
        def accept(staging: str) -> bool:
            live = self.read(name) if touched is None else self.read(name).where(touched)
            new = read_stored(self.spark, staging, LAYOUT[name][0])
            change = self.keep(f"{name}-change", lambda: INC.table_drift(new, live)).first()
            return change.missing_rows + change.extra_rows > 0
        return accept

    def replace_changed(self, name: str, build) -> None:
        """Replace a table unless its new rows are those it holds."""
        _, parts, cluster = LAYOUT[name]
        self.wh.publish(name, self._hooked(name, build), self.run_id, parts, cluster, self._differs(name, None))
        self.on_step(name, "published")

    def replace_dates(self, name: str, dates: list, build) -> None:
        """Replace the partitions of the given dates; all others stay unwritten."""
        if dates:
            touched = _on_dates(dates)
            self.wh.replace_partitions(
                name, self._hooked(name, lambda: build(touched)), self.run_id, "date_utc", LAYOUT[name][2],
                accept=self._differs(name, touched),
            )
        self.on_step(name, "published")

    def changes(self) -> DataFrame:
        rows = []
        for name in FACT_TABLES:
            kept = f"{self.wh.root}/_runs/{self.run_id}/{name}-change"
            change = self.spark.read.parquet(kept).first() if self.wh.fs.exists(kept) else None
            new, old = (change.extra_rows, change.missing_rows) if change else (0, 0)
            rows.append((name, self.read(name).count(), new, old))
        return self.spark.createDataFrame(rows, CHANGES_SCHEMA)


def refresh_changed_facts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    run_ts: _dt.datetime | None = None,
    on_step: StepHook | None = None,
) -> DataFrame:
    """Bring all stored tables to what a full build over ``source_dir`` would give.

    New events are those that arrived after the last ones taken in by a full
    build or an earlier refresh; they are appended to the staged events. Then

    - games are rebuilt on the dates of new game events, and on every date with a
      game in a room that gained a player, as its headcount changes;
    - player days are rebuilt on the dates of new events;
    - rooms with new events are rebuilt from all their events;
    - installs, spend and cohort ROAS are rebuilt, and replaced if they differ.

    Returns one row per fact table: its ``rows``, the ``new_rows`` that match none
    held before, and the ``old_rows`` held before that match none now. A second
    call without new input reports zeros. A stopped refresh continues when it is
    called again. The fact tables must match the staged events beforehand, as a
    full build or a refresh leaves them.
    """
    run = _Refresh(spark, warehouse_dir, run_ts, on_step)
    raw = TB.read_raw_events(spark, source_dir)
    taken = run.read(LATEST_ARRIVALS)
    arrived_raw = run.keep("arrived", lambda: INC.new_arrivals(raw, taken))
    arrived = stage_events(arrived_raw, run.run_ts)

    run.replace_changed(S.STG_INSTALLS, lambda: stage_installs(TB.read_raw_installs(spark, source_dir), run.run_ts))
    run.replace_changed(S.STG_SPEND, lambda: stage_spend(TB.read_raw_spend(spark, source_dir)))
    if not arrived_raw.isEmpty():
        run.wh.append_partitions(
            S.STG_EVENTS, run._hooked(S.STG_EVENTS, lambda: arrived), run.run_id, "date_utc", LAYOUT[S.STG_EVENTS][2]
        )
        run.on_step(S.STG_EVENTS, "published")
        events = run.staged_events()
        game_dates = run.dates("game-dates", lambda: arrived.where(F.col("event_name").isin(*GAME_EVENTS)).select(
            "date_utc").unionByName(INC.dates_with_new_headcounts(run.read(S.FCT_GAMES), events, arrived)))
        run.replace_dates(S.FCT_GAMES, game_dates, lambda on: INC.game_sessions_dated(events, on, run.run_ts))
        run.replace_dates(
            S.DAILY_PLAYER, run.dates("event-dates", lambda: arrived), lambda on: player_days(events.where(on))
        )
        rooms = arrived.where(F.col("room_id").isNotNull()).select("room_id").distinct()
        run.replace_changed(S.FCT_ROOMS, lambda: INC.merge_on_keys(
            run.read(S.FCT_ROOMS), room_summary(events.join(rooms, "room_id", "left_semi")), ["room_id"]))
    run.replace_changed(S.FCT_ROAS, lambda: roas_cohorts(
        run.staged_events(), run.read(S.STG_INSTALLS), run.read(S.STG_SPEND), run.run_ts))
    # Publishing the latest arrivals ends the refresh: the next one goes on from here.
    run.replace(LATEST_ARRIVALS, lambda: INC.latest_arrivals(taken.unionByName(arrived_raw)))
    return run.changes()
