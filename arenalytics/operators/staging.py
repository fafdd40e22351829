"""Staging: type the raw tables without dropping, merging or fixing rows."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalytics import schemas as S
from arenalytics.functions.parsing import (
    audit_stamp, day_first_date, event_timestamp, spend_cents, zero_fill,
)


def _typed(name: str, schema) -> F.Column:
    return F.col(name).cast(schema[name].dataType).alias(name)


def stage_events(raw: DataFrame, run_ts: _dt.datetime | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """One staged row per raw event.

    The event time is read as wall-clock time without zone, the day-first
    date is parsed on its own (never derived from the time, so the two may
    disagree), three coin columns are zero-filled and the run is stamped.
    ``loaded_at`` is not carried; columns named in ``keep`` are carried after the staged ones.
    """
    passthrough = {
        name for name in S.STAGED_EVENTS_SCHEMA.fieldNames()
        if name not in ("timestamp_utc", "date_utc", "coins_spent", "reward",
                        "coins_claimed", "stg_created_date")
    }
    cols = []
    for name in S.STAGED_EVENTS_SCHEMA.fieldNames():
        if name == "timestamp_utc":
            cols.append(event_timestamp(F.col("timestamp_utc")).alias(name))
        elif name == "date_utc":
            cols.append(day_first_date(F.col("date_utc")).alias(name))
        elif name in ("coins_spent", "reward", "coins_claimed"):
            cols.append(zero_fill(F.col(name)).cast("bigint").alias(name))
        elif name == "stg_created_date":
            cols.append(audit_stamp(run_ts).alias(name))
        elif name in passthrough:
            cols.append(_typed(name, S.STAGED_EVENTS_SCHEMA))
    return raw.select(*cols, *keep)


def stage_installs(raw: DataFrame, run_ts: _dt.datetime | None = None) -> DataFrame:
    """One staged row per install row: parsed date, reordered columns, run stamp.

    Labels pass through exactly, so spelling variants stay distinct sources.
    """
    return raw.select(
        day_first_date(F.col("install_date")).alias("install_date"),
        F.col("media_source").cast("string"),
        F.col("install_country").cast("string"),
        F.col("player_id").cast("string"),
        audit_stamp(run_ts).alias("stg_created_date"),
    )


def stage_spend(raw: DataFrame) -> DataFrame:
    """One staged row per spend line: the date becomes ``install_date``, spend is in cents.

    Rounding happens per line, before any summing.
    """
    return raw.select(
        day_first_date(F.col("date_utc")).alias("install_date"),
        F.col("media_source").cast("string"),
        F.col("country").cast("string"),
        spend_cents(F.col("spend")).alias("spend"),
    )


# Reference SQL (DuckDB dialect) for the three staged tables, written from
# their definitions; later reference queries start with this WITH clause.
STAGED_TABLES_SQL = r"""
WITH stg_events AS (
    SELECT
        CASE WHEN regexp_full_match(timestamp_utc, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
             THEN TRY_CAST(replace(timestamp_utc, 'T', ' ') AS TIMESTAMP) END AS timestamp_utc,
        CASE WHEN regexp_full_match(date_utc, '\d{1,2}/\d{1,2}/\d{4}')
             THEN TRY(make_date(CAST(split_part(date_utc, '/', 3) AS INTEGER),
                                CAST(split_part(date_utc, '/', 2) AS INTEGER),
                                CAST(split_part(date_utc, '/', 1) AS INTEGER))) END AS date_utc,
        event_name, player_id, level, balance_before, country_code, tournament_id, room_id,
        entry_fee, coalesce(coins_spent, 0) AS coins_spent, players_capacity, play_duration,
        score, position, coalesce(reward, 0) AS reward, coalesce(coins_claimed, 0) AS coins_claimed,
        purchase_id, product_id, price_usd
    FROM raw_events
),
stg_installs AS (
    SELECT
        CASE WHEN regexp_full_match(install_date, '\d{1,2}/\d{1,2}/\d{4}')
             THEN TRY(make_date(CAST(split_part(install_date, '/', 3) AS INTEGER),
                                CAST(split_part(install_date, '/', 2) AS INTEGER),
                                CAST(split_part(install_date, '/', 1) AS INTEGER))) END AS install_date,
        media_source, install_country, player_id
    FROM raw_installs_attribution_table
),
stg_spend AS (
    SELECT
        CASE WHEN regexp_full_match(date_utc, '\d{1,2}/\d{1,2}/\d{4}')
             THEN TRY(make_date(CAST(split_part(date_utc, '/', 3) AS INTEGER),
                                CAST(split_part(date_utc, '/', 2) AS INTEGER),
                                CAST(split_part(date_utc, '/', 1) AS INTEGER))) END AS install_date,
        media_source, country,
        TRY_CAST(CAST(spend AS VARCHAR) AS DECIMAL(10, 2)) AS spend
    FROM raw_marketing_spend_table
)
"""

STAGED_EVENTS_SQL = STAGED_TABLES_SQL + "SELECT * FROM stg_events"
STAGED_INSTALLS_SQL = STAGED_TABLES_SQL + "SELECT * FROM stg_installs"
STAGED_SPEND_SQL = STAGED_TABLES_SQL + "SELECT * FROM stg_spend"
