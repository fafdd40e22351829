"""Data-quality checks and cleaning jobs over raw and staged events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenalytics import schemas as S
from arenalytics.functions.measures import MICROS_PER_HOUR, epoch_micros, utc_wall_clock
from arenalytics.functions.parsing import day_first_date, event_timestamp
from arenalytics.operators.staging import STAGED_TABLES_SQL

NOT_NULL_COLUMNS = ("timestamp_utc", "player_id")
QUARANTINE_SCHEMA = T.StructType([*S.RAW_EVENTS_SCHEMA.fields, T.StructField("reasons", T.ArrayType(T.StringType()))])


def check_not_null(staged: DataFrame, columns: Sequence[str] = NOT_NULL_COLUMNS) -> DataFrame:
    """Count NULLs of each column in one pass; report, never remove.

    Returns one row per column: ``column``, ``failures`` and ``passed``.
    """
    counts = staged.agg(*[
        F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)
    ])
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("failures"))
        for i, c in enumerate(columns)
    ])).alias("r")
    return counts.select(rows).select(
        F.col("r.column").alias("column"),
        F.col("r.failures").cast("bigint").alias("failures"),
        F.when(F.col("r.failures") == 0, 1).otherwise(0).alias("passed"),
    )


def quarantine_reasons(raw: DataFrame) -> F.Column:
    """Codes of what makes a raw row unusable, in a fixed order; empty when good."""
    reasons = F.array(
        F.when(event_timestamp(F.col("timestamp_utc")).isNull(), F.lit("bad_timestamp")),
        F.when(day_first_date(F.col("date_utc")).isNull(), F.lit("bad_date")),
        F.when(F.col("player_id").isNull(), F.lit("null_player")),
    )
    return F.filter(reasons, lambda r: r.isNotNull())


def split_bad_events(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw rows with their reasons: (good rows, bad rows) as raw columns."""
    tagged = raw.select(*S.RAW_EVENTS_SCHEMA.fieldNames(), quarantine_reasons(raw).alias("reasons"))
    good = tagged.where(F.size("reasons") == 0).drop("reasons")
    bad = tagged.where(F.size("reasons") > 0)
    return good, bad


def dedupe_events(raw: DataFrame) -> DataFrame:
    """One row per identical event content, with its earliest arrival and copy count.

    Grouping treats NULL as equal to NULL; map-side partial aggregation makes
    repeated deliveries of one event cheap to merge.
    """
    content = [c for c in S.RAW_EVENTS_SCHEMA.fieldNames() if c != "loaded_at"]
    return raw.groupBy(*content).agg(
        F.min("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("copies")
    )


def late_event_report(raw: DataFrame) -> DataFrame:
    """Rows per event date and arrival-lateness bucket, with the worst lateness."""
    ts = event_timestamp(F.col("timestamp_utc"))
    late_us = F.unix_micros(F.col("loaded_at")) - epoch_micros(ts)
    hour = F.lit(MICROS_PER_HOUR)
    bucket = (
        F.when(ts.isNull(), "no_time")
        .when(late_us < hour, "under_1h")
        .when(late_us < hour * 24, "1h_to_1d")
        .when(late_us < hour * 72, "1d_to_3d")
        .otherwise("over_3d")
    )
    return (
        raw.select(
            day_first_date(F.col("date_utc")).alias("date_utc"),
            bucket.alias("bucket"),
            (late_us / F.lit(float(MICROS_PER_HOUR))).alias("lateness_hours"),
        )
        .groupBy("date_utc", "bucket")
        .agg(F.count(F.lit(1)).alias("rows"), F.max("lateness_hours").alias("max_lateness_hours"))
    )


def date_timestamp_mismatch(staged: DataFrame) -> DataFrame:
    """Rows whose supplied date differs from their timestamp's date, by date and offset."""
    ts_date = F.to_date(F.col("timestamp_utc"))
    return (
        staged.where(
            F.col("date_utc").isNotNull() & F.col("timestamp_utc").isNotNull()
            & (F.col("date_utc") != ts_date)
        )
        .groupBy("date_utc", F.datediff(F.col("date_utc"), ts_date).alias("days_off"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("player_id").alias("players"))
    )


def arrival_time_utc(raw: DataFrame) -> F.Column:
    """``loaded_at`` as UTC wall-clock time."""
    return utc_wall_clock(F.col("loaded_at"))


# Reference SQL (DuckDB dialect) for the not-null check of staged events.
NOT_NULL_CHECK_SQL = STAGED_TABLES_SQL + """,
c AS (SELECT count(*) FILTER (WHERE timestamp_utc IS NULL) AS t,
             count(*) FILTER (WHERE player_id IS NULL) AS p FROM stg_events)
SELECT 'timestamp_utc' AS "column", t AS failures, CASE WHEN t = 0 THEN 1 ELSE 0 END AS passed FROM c
UNION ALL
SELECT 'player_id', p, CASE WHEN p = 0 THEN 1 ELSE 0 END FROM c
"""

# Reference SQL (DuckDB dialect) for the cleaning and lateness reports.
DEDUPE_RAW_EVENTS_SQL = """
SELECT timestamp_utc, date_utc, event_name, player_id, level, balance_before, country_code, tournament_id, room_id,
    entry_fee, coins_spent, players_capacity, play_duration, score, position, reward, coins_claimed, purchase_id,
    product_id, price_usd, min(loaded_at) AS loaded_at, count(*) AS copies
FROM raw_events GROUP BY ALL
"""

LATE_EVENT_REPORT_SQL = r"""
WITH r AS (
    SELECT
        CASE WHEN regexp_full_match(timestamp_utc, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
             THEN TRY_CAST(replace(timestamp_utc, 'T', ' ') AS TIMESTAMP) END AS ts,
        CASE WHEN regexp_full_match(date_utc, '\d{1,2}/\d{1,2}/\d{4}')
             THEN TRY(make_date(CAST(split_part(date_utc, '/', 3) AS INTEGER),
                                CAST(split_part(date_utc, '/', 2) AS INTEGER),
                                CAST(split_part(date_utc, '/', 1) AS INTEGER))) END AS date_utc,
        loaded_at
    FROM raw_events
),
l AS (SELECT date_utc, ts, (epoch_us(timezone('UTC', loaded_at)) - epoch_us(ts)) / 3600e6 AS late_h FROM r)
SELECT date_utc, CASE WHEN ts IS NULL THEN 'no_time' WHEN late_h < 1 THEN 'under_1h'
    WHEN late_h < 24 THEN '1h_to_1d' WHEN late_h < 72 THEN '1d_to_3d' ELSE 'over_3d' END AS bucket,
    count(*) AS rows, max(late_h) AS max_lateness_hours
FROM l GROUP BY ALL
"""

DATE_TIMESTAMP_MISMATCH_SQL = STAGED_TABLES_SQL + """
SELECT date_utc, date_diff('day', CAST(timestamp_utc AS DATE), date_utc) AS days_off, count(*) AS rows,
    count(DISTINCT player_id) AS players
FROM stg_events
WHERE date_utc IS NOT NULL AND timestamp_utc IS NOT NULL AND date_utc <> CAST(timestamp_utc AS DATE)
GROUP BY ALL
"""

QUARANTINE_BAD_EVENTS_SQL = r"""
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(timestamp_utc, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
             THEN TRY_CAST(replace(timestamp_utc, 'T', ' ') AS TIMESTAMP) END AS ts,
        CASE WHEN regexp_full_match(date_utc, '\d{1,2}/\d{1,2}/\d{4}')
             THEN TRY(make_date(CAST(split_part(date_utc, '/', 3) AS INTEGER),
                                CAST(split_part(date_utc, '/', 2) AS INTEGER),
                                CAST(split_part(date_utc, '/', 1) AS INTEGER))) END AS d
    FROM raw_events
),
tagged AS (
    SELECT * EXCLUDE (ts, d), list_filter([
        CASE WHEN ts IS NULL THEN 'bad_timestamp' END,
        CASE WHEN d IS NULL THEN 'bad_date' END,
        CASE WHEN player_id IS NULL THEN 'null_player' END], lambda x: x IS NOT NULL) AS reasons
    FROM parsed
)
SELECT * FROM tagged WHERE len(reasons) > 0
"""
