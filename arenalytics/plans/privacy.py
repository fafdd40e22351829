"""Privacy retention: tables in which players who left long ago can't be recognised."""

from __future__ import annotations

import datetime as _dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalytics import schemas as S
from arenalytics.operators.staging import stage_events, stage_installs
from arenalytics.plans.runs import FACT_TABLES, LATEST_ARRIVALS, LAYOUT, NOT_NULL_CHECK, OTHER_SCHEMAS, STAGED_TABLES
from arenalytics.sources import tables as TB
from arenalytics.sources.warehouse import Warehouse, write_table

REPORT_SCHEMA = S.fields("table_name string, rows bigint, changed_rows bigint")
REPORTED = (S.RAW_EVENTS, S.RAW_INSTALLS, S.STG_EVENTS, S.STG_INSTALLS, S.FCT_GAMES, S.DAILY_PLAYER)


def inactive_players(events: DataFrame, installs: DataFrame, since: _dt.date) -> DataFrame:
    """``gone``: ids of players whose last event or install date is before ``since``.

    Rows without an id, and players without any date, are not listed.
    """
    days = events.select("player_id", F.col("date_utc").alias("day")).unionByName(
        installs.select("player_id", F.col("install_date").alias("day"))
    )
    last = days.where(F.col("player_id").isNotNull()).groupBy("player_id").agg(F.max("day").alias("last"))
    return last.where(F.col("last") < F.lit(since)).select(F.col("player_id").alias("gone"))


def _replaced(table: DataFrame, inactive: DataFrame, new_id: F.Column) -> DataFrame:
    joined = table.join(inactive, F.col("player_id") == F.col("gone"), "left")
    player = F.when(F.col("gone").isNotNull(), new_id).otherwise(F.col("player_id"))
    return joined.select(*[player.alias(c) if c == "player_id" else F.col(c) for c in table.columns])


def anonymise_inactive_players(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    new_source_dir: str,
    new_warehouse_dir: str,
    since: _dt.date = _dt.date(2024, 8, 1),
) -> DataFrame:
    """Copy all raw and stored tables, giving every player last seen before ``since`` a new id.

    The new id is the same in all tables and can't be traced back: it is a hash
    of the old id and a random secret that exists only in memory while the job
    runs. All other values and row counts stay, so totals and rebuilt tables do too.

    The new folders hold current tables only, no earlier versions or work files,
    and incremental runs go on from them. The library never deletes what it was
    given: delete both old folders, and their backups, to finish. If the job
    stops, start it again with new, empty target folders.

    Returns ``rows`` and ``changed_rows`` of every table with player ids.
    """
    old, new = Warehouse(spark, warehouse_dir), Warehouse(spark, new_warehouse_dir)
    raw = {name: TB.read_table(spark, source_dir, name) for name in (S.RAW_EVENTS, S.RAW_INSTALLS, S.RAW_SPEND)}
    stored = {
        name: old.read(name, LAYOUT[name][0] if name in LAYOUT else OTHER_SCHEMAS[name])
        for name in (*STAGED_TABLES, *FACT_TABLES, NOT_NULL_CHECK, LATEST_ARRIVALS) if old.exists(name)
    }
    # Raw rows may be newer than the stored ones, and stored rows may outlive raw ones.
    events, installs = stage_events(raw[S.RAW_EVENTS]), stage_installs(raw[S.RAW_INSTALLS])
    inactive = inactive_players(
        events.select("player_id", "date_utc").unionByName(stored[S.STG_EVENTS].select("player_id", "date_utc")),
        installs.unionByName(stored[S.STG_INSTALLS]), since,
    ).persist()
    # The secret enters as a one-row table, so that no query plan or log shows it.
    secret = spark.createDataFrame([(secrets.token_hex(32),)], "secret string").select("secret").scalar()
    new_id = F.substring(F.sha2(F.concat(secret, F.col("player_id")), 256), 1, 32)

    def anonymous(table: DataFrame) -> DataFrame:
        return _replaced(table, inactive, new_id) if "player_id" in table.columns else table

    for name, table in raw.items():
        copy = anonymous(table).sortWithinPartitions("loaded_at") if name == S.RAW_EVENTS else anonymous(table)
        write_table(copy, TB.table_path(new_source_dir, name), mode="error")
    for name, table in stored.items():
        _, parts, cluster = LAYOUT.get(name, (None, [], []))
        new.publish(name, lambda table=table: anonymous(table), old.publisher(name) or "anonymised", parts, cluster)

    rows = []
    for name in REPORTED:
        table = raw[name] if name in raw else stored[name]
        changed = table.join(inactive, F.col("player_id") == F.col("gone"), "left_semi")
        rows.append((name, table.count(), changed.count()))
    inactive.unpersist()
    return spark.createDataFrame(rows, REPORT_SCHEMA)
