"""Large tables move as seldom as the result allows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from arenalytics import schemas as S
from arenalytics.operators import incremental as INC
from arenalytics.operators.store import kpi_cube
from arenalytics.plans import runs
from arenalytics.plans.jobs import dedupe_raw_events
from arenalytics.sources import tables as TB


def plan(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().split("\n")


def rows(spark, schema, *values: dict):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(v.get(n) for n in names) for v in values], schema)


def test_cube_counts_a_room_once_in_every_subtotal(spark):
    """A made-up player joins one room in two weeks and two countries, and pays once."""
    joins = [
        {"event_name": "tournamentJoined", "player_id": "a", "room_id": "r", "country_code": country, "date_utc": dt.date(2024, 7, day)}
        for day, country in ((1, "US"), (2, "FR"), (8, "US"))
    ]
    paid = {"event_name": "purchase", "player_id": "a", "price_usd": Decimal("2.50"), "country_code": "US", "date_utc": dt.date(2024, 7, 1)}
    installs = rows(spark, S.STAGED_INSTALLS_SCHEMA, {"player_id": "a", "install_date": dt.date(2024, 7, 1), "media_source": "ads"})
    cube = kpi_cube(rows(spark, S.STAGED_EVENTS_SCHEMA, *joins, paid), installs)
    assert not [line for line in plan(cube) if "Generate" in line and "room_id" in line]
    found = cube.collect()
    assert len(found) == 2 * (3 + 2 + 2 + 1)
    assert {(r.active_players, r.matches) for r in found} == {(1, 1)}
    total = [r for r in found if r.all_weeks and r.all_countries and r.all_sources]
    assert [(r.payers, r.revenue) for r in total] == [(1, Decimal("2.50"))]


def test_deduplicated_events_are_shuffled_once(spark, tmp_path):
    event = {"event_name": "sessionStart", "player_id": "a", "loaded_at": dt.datetime(2024, 7, 2, tzinfo=dt.timezone.utc)}
    rows(spark, S.RAW_EVENTS_SCHEMA, event, event).write.parquet(TB.table_path(str(tmp_path), S.RAW_EVENTS))
    context = spark.sparkContext
    context.setJobGroup("dedupe", "dedupe")
    try:
        stored = dedupe_raw_events(spark, str(tmp_path), str(tmp_path / "out"))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    # One job reads the schema, one the events, and one writes what they were merged to.
    assert len(context.statusTracker().getJobIdsForGroup("dedupe")) <= 3
    assert [r.copies for r in stored.collect()] == [2]


@pytest.mark.parametrize("merge", [runs.merge_player_days, runs.merge_rooms])
def test_merges_compute_new_rows_once(spark, tmp_path, monkeypatch, merge):
    """A merge reads its new rows twice, so they must come from storage."""
    join = {"event_name": "tournamentJoined", "player_id": "a", "room_id": "r", "timestamp_utc": "2024-07-02 10:00:00",
            "date_utc": "02/07/2024", "loaded_at": dt.datetime(2024, 7, 2, 11, tzinfo=dt.timezone.utc)}
    source, warehouse = str(tmp_path / "raw"), str(tmp_path / "warehouse")
    rows(spark, S.RAW_EVENTS_SCHEMA, join, {**join, "player_id": "b"}).write.parquet(TB.table_path(source, S.RAW_EVENTS))
    for name in (S.DAILY_PLAYER, S.FCT_ROOMS):
        runs.build_fact_table(spark, source, warehouse, name, dt.datetime(2024, 7, 3))
    merge_on_keys, deltas = INC.merge_on_keys, []

    def noted(target, delta, keys):
        deltas.append(delta)
        return merge_on_keys(target, delta, keys)

    monkeypatch.setattr(INC, "merge_on_keys", noted)
    assert merge(spark, source, warehouse, dt.datetime(2024, 7, 4)).count() == (2 if merge is runs.merge_player_days else 1)
    assert len(deltas) == 1 and not [line for line in plan(deltas[0]) if "Aggregate" in line]
