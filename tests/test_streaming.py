"""Streaming jobs over made-up arrival files, stopped and restarted, against batch results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from helpers import multiset, spark_rows
from pyspark.sql import functions as F

from arenalytics import schemas as S
from arenalytics.operators.staging import stage_events
from arenalytics.session import settings
from arenalytics.streaming import jobs as SJ

UTC = dt.timezone.utc


def _row(ts, date, name, player, room=None, price=None, loaded=None):
    values = dict.fromkeys(S.RAW_EVENTS_SCHEMA.fieldNames())
    values.update(timestamp_utc=ts, date_utc=date, event_name=name, player_id=player, room_id=room,
                  tournament_id="t1" if room else None, entry_fee=10 if name == "tournamentJoined" else None,
                  players_capacity=2 if name == "tournamentJoined" else None, price_usd=price,
                  balance_before=100, loaded_at=loaded or dt.datetime(2024, 7, 2, tzinfo=UTC))
    return tuple(values[c] for c in S.RAW_EVENTS_SCHEMA.fieldNames())


# Made-up arrivals: the second file holds a late row for day one and no purchases.
FIRST = [
    _row("2024-07-01 10:00:00", "01/07/2024", "tournamentJoined", "a", "r1"),
    _row("2024-07-01 10:01:00", "01/07/2024", "tournamentJoined", "b", "r1"),
    _row("2024-07-01 11:00:00", "01/07/2024", "purchase", "a", price=Decimal("4.99")),
    _row(None, "01/07/2024", "sessionStart", None),
]
SECOND = [
    _row("2024-07-01 10:05:00", "01/07/2024", "tournamentRoomClosed", "a", "r1",
         loaded=dt.datetime(2024, 7, 5, tzinfo=UTC)),
    _row("2024-07-02 09:00:00", "02/07/2024", "tournamentJoined", "c", "r2"),
]


def _same(a, b):
    cols = [c for c in b.columns if c not in S.AUDIT_COLUMNS]
    assert multiset(spark_rows(a, cols)) == multiset(spark_rows(b, cols))


def test_hourly_revenue_ignores_batches_without_purchases(spark, tmp_path):
    inbox = str(tmp_path / "inbox")
    spark.createDataFrame(SECOND, S.RAW_EVENTS_SCHEMA).coalesce(1).write.parquet(inbox)
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "cp")
    assert SJ.stream_hourly_revenue(spark, inbox, out, checkpoint).count() == 0
    spark.createDataFrame(FIRST, S.RAW_EVENTS_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)
    rows = SJ.stream_hourly_revenue(spark, inbox, out, checkpoint).collect()
    assert [(r.window_start, r.revenue, r.purchases, r.buyers) for r in rows] == [
        (dt.datetime(2024, 7, 1, 11), Decimal("4.99"), 1, 1)]


def test_streams_read_only_the_columns_they_need(spark, tmp_path):
    """Made-up files whose scores can't be read as numbers do not stop tables without scores."""
    events = spark.createDataFrame(FIRST + SECOND, S.RAW_EVENTS_SCHEMA).withColumn("score", F.lit("none"))
    inbox = str(tmp_path / "inbox")
    events.coalesce(1).write.parquet(inbox)
    revenue = SJ.stream_hourly_revenue(spark, inbox, str(tmp_path / "revenue"), str(tmp_path / "revenue-cp")).collect()
    assert [(r.revenue, r.buyers) for r in revenue] == [(Decimal("4.99"), 1)]
    days = SJ.stream_daily_kpis(spark, inbox, str(tmp_path / "days"), str(tmp_path / "days-cp")).orderBy("date_utc").collect()
    assert [(r.dau, r.revenue, r.accepted_rows, r.dropped_late) for r in days] == [
        (2, Decimal("4.99"), 3, 1), (1, Decimal("0.00"), 1, 0)]


def test_error_windows_change_with_late_rows(spark, tmp_path):
    inbox, out, checkpoint = (str(tmp_path / n) for n in ("inbox", "out", "cp"))
    # Made-up errors: three at first, and two more for the same five minutes a day later.
    for day, errors in ((2, 3), (3, 2)):
        rows = [_row(f"2024-07-01 10:0{i}:00", "01/07/2024", "appError", "a", loaded=dt.datetime(2024, 7, day, tzinfo=UTC))
                for i in range(errors)]
        spark.createDataFrame([*rows, *FIRST[2:]], S.RAW_EVENTS_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)
        found = SJ.stream_error_rate_alerts(spark, inbox, out, checkpoint).orderBy("window_start").collect()
    assert [tuple(r) for r in found] == [
        (dt.datetime(2024, 7, 1, 10), 5, 5, 1.0, 1), (dt.datetime(2024, 7, 1, 11), 2, 0, 0.0, 0)]


def test_stored_tables_do_not_get_a_file_for_every_task_of_the_stream(spark, tmp_path):
    """Many shuffle partitions leave the window state small and few files in a day."""
    rows = [_row(f"2024-07-01 {h:02d}:{m:02d}:00", "01/07/2024", "appError", f"p{h}") for h in range(24) for m in range(0, 60, 5)]
    inbox = str(tmp_path / "inbox")
    spark.createDataFrame(rows, S.RAW_EVENTS_SCHEMA).coalesce(1).write.parquet(inbox)
    with settings(spark, {"spark.sql.shuffle.partitions": 40}):
        SJ.stream_error_rate_alerts(spark, inbox, str(tmp_path / "out"), str(tmp_path / "cp"))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    state = [f for f in (tmp_path / "cp" / "state" / "0").iterdir() if f.name.isdigit()]
    assert len(state) == SJ.WINDOW_STATE_PARTITIONS
