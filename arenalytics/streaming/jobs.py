"""Structured Streaming jobs over raw events arriving as Parquet files.

Rows are read with ``readStream`` in arrival order (file by file) and
processed in micro-batches of any size, by default as many files as wait. Progress is kept in a checkpoint
folder, so a stopped job restarts where it left off.

Error windows need two counts each, which Spark's own streaming aggregation
keeps; windows that changed are written over in the output table. The other
outputs count distinct players or rooms, so they have two levels:

1. each micro-batch is reduced to *partials*, a first aggregation level whose
   columns merge by sum / min / max, and merged into ``<out>/_partials``, which
   holds one row per first-level key however many batches have passed;
2. the output partitions that the batch touched are computed again from those
   partials.

Both tables are rewritten by partition through the restart-safe swap of
:class:`~arenalytics.sources.warehouse.Warehouse`, so a replayed batch counts
once. Replaced partitions are kept under ``<out>/_replaced`` and may be removed
by the storage's own retention rule, as may the reduced batches under ``<out>/_runs``.

A stream plans its own steps without adaptive execution. So it only reduces a
batch and stores that; the tables are then rewritten by ordinary queries, which
fit their tasks to the sizes they meet. A batch holds every column of its stream,
used or not, so a stream picks the rows and columns that its table needs before
it hands over a batch; all others are then neither read nor parsed.

Late rows of any age therefore update their key, and the final table equals
the batch job over the whole input whatever the batch boundaries.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalytics import schemas as S
from arenalytics.functions.events import APP_ERROR, PURCHASE, is_event
from arenalytics.functions.measures import (
    MICROS_PER_HOUR, MICROS_PER_MINUTE, bucket_start, utc_wall_clock,
)
from arenalytics.operators.player_days import (
    merge_player_day_parts, player_day_parts, player_days_from_parts,
)
from arenalytics.operators.rooms import merge_room_seat_parts, room_seat_parts, rooms_from_parts
from arenalytics.operators.staging import STAGED_TABLES_SQL, stage_events
from arenalytics.session import settings
from arenalytics.sources.warehouse import Warehouse, read_stored

OUTPUT = "table"
PARTIALS = "_partials"
ROOM_BUCKETS = 32
FILES_PER_DATE = 8
BATCH_BYTES = 8 << 30
WINDOW_STATE_PARTITIONS = 8  # the state of a window is two counts, and windows grow with time, not with events


def raw_event_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw events as a stream of Parquet files, oldest file first.

    A batch takes all files that wait, up to ``BATCH_BYTES``, or ``files_per_batch``
    files. Every batch rewrites the partitions it touches, so many small ones would
    write the same rows again and again.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(S.RAW_EVENTS_SCHEMA).option(*limit).parquet(source_dir)


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def stream_stage_events(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
    run_ts: _dt.datetime, files_per_batch: int | None = None,
) -> DataFrame:
    """Stage raw events continuously into a Parquet table stored by ``date_utc``.

    The file sink commits each batch once through its own log, so rows are
    neither lost nor doubled across restarts. Rows are brought together by date
    first, so a batch adds at most ``FILES_PER_DATE`` files to a date, and a
    busy date is still written by that many tasks. Returns the staged table.
    """
    staged = stage_events(raw_event_stream(spark, source_dir, files_per_batch), run_ts)
    share = F.pmod(F.xxhash64("player_id", "timestamp_utc"), F.lit(FILES_PER_DATE))
    staged = staged.repartition("date_utc", share)
    _run(staged.writeStream.format("parquet").option("path", out_dir).partitionBy("date_utc"), checkpoint)
    return read_stored(spark, out_dir, S.STAGED_EVENTS_SCHEMA)


class StreamedTable:
    """A stored table whose partitions are rewritten when a batch changes them."""

    def __init__(self, spark: SparkSession, out_dir: str, partition: tuple[str, F.Column], schema):
        self.spark = spark
        self.partition_name, self.partition_expr = partition
        self.schema = schema
        self.warehouse = Warehouse(spark, out_dir)

    def placed(self, rows: DataFrame) -> DataFrame:
        """The rows with the column that names their partition."""
        return rows.withColumn(self.partition_name, self.partition_expr.cast("string"))

    def partitions(self, rows: DataFrame) -> list[str]:
        """Partitions of the rows: days or hash buckets, so a bounded list."""
        return [r[0] for r in rows.select(self.partition_name).distinct().collect()]

    def stored(self, name: str, like: DataFrame, partitions: list[str]) -> DataFrame:
        """Rows of the given partitions in the stored table ``name``, with the columns of ``like``."""
        if not self.warehouse.exists(name):
            return like.limit(0)
        table = self.spark.read.schema(like.schema).parquet(self.warehouse.path(name))
        return table.where(F.col(self.partition_name).isin(partitions))

    def reduced(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """What a batch was reduced to, stored once and read back outside the stream."""
        return self.warehouse.keep(f"batch-{batch_id}", "reduced", lambda: self.placed(rows))

    def replace(self, name: str, build: Callable[[], DataFrame], batch_id: int) -> None:
        self.warehouse.replace_partitions(name, build, f"batch-{batch_id}", self.partition_name)

    def read(self) -> DataFrame:
        if not self.warehouse.exists(OUTPUT):
            return self.spark.createDataFrame([], self.schema)
        return read_stored(self.spark, self.warehouse.path(OUTPUT), self.schema)


def _keep_merged(
    table: StreamedTable,
    stream: DataFrame,
    checkpoint: str,
    partials: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    finish: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run a two-level aggregation over the stream; returns the output table.

    A batch reads only the partitions it touches, and these hold merged
    partials, so its cost does not grow with the number of earlier batches.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = table.reduced(partials(batch), batch_id)
        touched = table.partitions(fresh)
        if touched:
            types = [F.col(f.name).cast(f.dataType) for f in fresh.schema if f.name != table.partition_name]

            def merged() -> DataFrame:
                if not table.warehouse.exists(PARTIALS):
                    return fresh
                both = fresh.unionByName(table.stored(PARTIALS, fresh, touched)).drop(table.partition_name)
                return table.placed(merge(both).select(*types))

            table.replace(PARTIALS, merged, batch_id)
            table.replace(
                OUTPUT, lambda: table.placed(finish(table.stored(PARTIALS, fresh, touched).drop(table.partition_name))), batch_id
            )

    _run(stream.writeStream.foreachBatch(process), checkpoint)
    return table.read()


def stream_player_days(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, files_per_batch: int | None = None,
) -> DataFrame:
    """Keep the daily player table current; every touched player-day is upserted after each batch."""
    day = F.coalesce(F.col("date_utc").cast("string"), F.lit("none"))
    table = StreamedTable(spark, out_dir, ("day", day), S.PLAYER_DAYS_SCHEMA)
    stream = stage_events(raw_event_stream(spark, source_dir, files_per_batch))
    return _keep_merged(table, stream, checkpoint, player_day_parts, merge_player_day_parts, player_days_from_parts)


def stream_room_status(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, files_per_batch: int | None = None,
    buckets: int = ROOM_BUCKETS,
) -> DataFrame:
    """Keep the rooms table current; rooms are stored in hash buckets so a batch rewrites only its buckets.

    Choose ``buckets`` by the size the table will have, and keep it for the life of the table.
    """
    bucket = F.pmod(F.xxhash64("room_id"), F.lit(buckets))
    table = StreamedTable(spark, out_dir, ("bucket", bucket), S.ROOMS_SCHEMA)
    stream = stage_events(raw_event_stream(spark, source_dir, files_per_batch))
    return _keep_merged(table, stream, checkpoint, room_seat_parts, merge_room_seat_parts, rooms_from_parts)


HOURLY_REVENUE_SCHEMA = S.fields("window_start timestamp_ntz, revenue decimal(30,2), purchases bigint, buyers bigint")
ERROR_RATE_SCHEMA = S.fields("window_start timestamp_ntz, events bigint, errors bigint, error_rate double, alert int")
DAILY_KPI_SCHEMA = S.fields("date_utc date, dau bigint, revenue decimal(30,2), accepted_rows bigint, dropped_late bigint")


def _timed_purchases(events: DataFrame) -> DataFrame:
    """Purchases with a price and a time, and only the columns that revenue needs."""
    rows = events.where(is_event(PURCHASE) & F.col("price_usd").isNotNull() & F.col("timestamp_utc").isNotNull())
    return rows.select("timestamp_utc", "player_id", "price_usd")


def _hourly_revenue_parts(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy(bucket_start(F.col("timestamp_utc"), MICROS_PER_HOUR).alias("window_start"), "player_id").agg(
        F.sum("price_usd").alias("revenue"), F.count(F.lit(1)).alias("purchases")
    )


def _merge_hourly_revenue(parts: DataFrame) -> DataFrame:
    return parts.groupBy("window_start", "player_id").agg(
        F.sum("revenue").alias("revenue"), F.sum("purchases").alias("purchases")
    )


def _hourly_revenue(per_buyer: DataFrame) -> DataFrame:
    return per_buyer.groupBy("window_start").agg(
        F.sum("revenue").cast("decimal(30,2)").alias("revenue"),
        F.sum("purchases").cast("bigint").alias("purchases"),
        F.count("player_id").alias("buyers"),
    )


def stream_hourly_revenue(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, files_per_batch: int | None = None,
) -> DataFrame:
    """Hourly store revenue by event time; late purchases update their hour."""
    table = StreamedTable(spark, out_dir, ("day", F.to_date("window_start")), HOURLY_REVENUE_SCHEMA)
    stream = _timed_purchases(stage_events(raw_event_stream(spark, source_dir, files_per_batch)))
    return _keep_merged(table, stream, checkpoint, _hourly_revenue_parts, _merge_hourly_revenue, _hourly_revenue)


def stream_error_rate_alerts(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, files_per_batch: int | None = None,
    min_errors: int = 5,
) -> DataFrame:
    """Five-minute client error rates with an alert flag; windows update as late rows arrive.

    Both counts of a window stay in the stream's state for good, so that a row of
    any age reaches its window: some 100,000 small rows a year.
    """
    table = StreamedTable(spark, out_dir, ("day", F.to_date("window_start")), ERROR_RATE_SCHEMA)
    rate = F.col("errors") / F.col("events")
    windows = (
        stage_events(raw_event_stream(spark, source_dir, files_per_batch))
        .where(F.col("timestamp_utc").isNotNull())
        .groupBy(bucket_start(F.col("timestamp_utc"), 5 * MICROS_PER_MINUTE).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("events"), F.count(F.when(is_event(APP_ERROR), 1)).alias("errors"))
        .select(
            "window_start", "events", "errors", rate.alias("error_rate"),
            F.when((F.col("errors") >= min_errors) & (rate > 0.05), 1).otherwise(0).alias("alert"),
        )
    )

    def write_changed(changed: DataFrame, batch_id: int) -> None:
        fresh = table.reduced(changed, batch_id)
        touched = table.partitions(fresh)
        if touched:
            table.replace(
                OUTPUT,
                lambda: table.stored(OUTPUT, fresh, touched).join(fresh, "window_start", "left_anti").unionByName(fresh),
                batch_id,
            )

    with settings(spark, {"spark.sql.shuffle.partitions": WINDOW_STATE_PARTITIONS}):
        _run(windows.writeStream.outputMode("update").foreachBatch(write_changed), checkpoint)
    return table.read()


LATENESS_BOUND_HOURS = 48


def _judged_arrivals(events: DataFrame, bound_hours: int) -> DataFrame:
    """Whether each event arrived within the bound, the price of a purchase, and the columns that tell what counts.

    Rows without a date or time are dropped by the batch, as a condition here would read both texts twice.
    """
    latest = F.col("timestamp_utc") + F.make_dt_interval(hours=F.lit(bound_hours))
    return events.select(
        "timestamp_utc", "date_utc", "player_id", (F.col("arrived") <= latest).alias("accepted"),
        F.when(is_event(PURCHASE), F.col("price_usd")).alias("paid"),
    )


def _kpi_parts(arrivals: DataFrame) -> DataFrame:
    rows = arrivals.where(F.col("timestamp_utc").isNotNull() & F.col("date_utc").isNotNull())
    return rows.groupBy("date_utc", "player_id").agg(
        F.count(F.when(F.col("accepted"), 1)).alias("accepted_rows"),
        F.count(F.when(~F.col("accepted"), 1)).alias("dropped_late"),
        F.sum(F.when(F.col("accepted"), F.col("paid"))).alias("revenue"),
    )


def _merge_kpis(parts: DataFrame) -> DataFrame:
    return parts.groupBy("date_utc", "player_id").agg(
        *[F.sum(c).alias(c) for c in ("accepted_rows", "dropped_late", "revenue")]
    )


def _daily_kpis(per_player: DataFrame) -> DataFrame:
    return per_player.groupBy("date_utc").agg(
        F.count(F.when(F.col("player_id").isNotNull() & (F.col("accepted_rows") > 0), 1)).alias("dau"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(30,2)").alias("revenue"),
        F.sum("accepted_rows").cast("bigint").alias("accepted_rows"),
        F.sum("dropped_late").cast("bigint").alias("dropped_late"),
    )


def stream_daily_kpis(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, files_per_batch: int | None = None,
    lateness_hours: int = LATENESS_BOUND_HOURS,
) -> DataFrame:
    """Daily active players and revenue, dropping rows that arrive over ``lateness_hours`` after their event time.

    The bound is applied per row (arrival time minus event time), so the
    result does not depend on how rows are cut into batches; dropped rows
    are counted per date.
    """
    table = StreamedTable(spark, out_dir, ("day", F.col("date_utc")), DAILY_KPI_SCHEMA)
    raw = raw_event_stream(spark, source_dir, files_per_batch)
    events = stage_events(raw.withColumn("arrived", utc_wall_clock(F.col("loaded_at"))), None, keep=["arrived"])
    return _keep_merged(table, _judged_arrivals(events, lateness_hours), checkpoint, _kpi_parts, _merge_kpis, _daily_kpis)


# Reference SQL (DuckDB dialect) for the final content of the windowed streams over the whole table.
STREAM_HOURLY_REVENUE_SQL = STAGED_TABLES_SQL + """
SELECT date_trunc('hour', timestamp_utc) AS window_start, sum(price_usd) AS revenue, count(*) AS purchases,
    count(DISTINCT player_id) AS buyers
FROM stg_events WHERE event_name = 'purchase' AND price_usd IS NOT NULL AND timestamp_utc IS NOT NULL
GROUP BY 1
"""

STREAM_ERROR_RATE_ALERTS_SQL = STAGED_TABLES_SQL + """,
w AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, timestamp_utc) AS window_start, count(*) AS events,
        count(*) FILTER (WHERE event_name = 'appError') AS errors
    FROM stg_events WHERE timestamp_utc IS NOT NULL GROUP BY 1
)
SELECT window_start, events, errors, errors / events AS error_rate,
    CASE WHEN errors >= 5 AND errors / events > 0.05 THEN 1 ELSE 0 END AS alert
FROM w
"""

STREAM_DAILY_KPIS_WATERMARK_SQL = r"""
WITH r AS (
    SELECT
        CASE WHEN regexp_full_match(timestamp_utc, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
             THEN TRY_CAST(replace(timestamp_utc, 'T', ' ') AS TIMESTAMP) END AS ts,
        CASE WHEN regexp_full_match(date_utc, '\d{1,2}/\d{1,2}/\d{4}')
             THEN TRY(make_date(CAST(split_part(date_utc, '/', 3) AS INTEGER),
                                CAST(split_part(date_utc, '/', 2) AS INTEGER),
                                CAST(split_part(date_utc, '/', 1) AS INTEGER))) END AS d,
        event_name, player_id, price_usd, timezone('UTC', loaded_at) AS arrived
    FROM raw_events
),
a AS (SELECT *, arrived - ts <= INTERVAL 48 HOUR AS ok FROM r WHERE ts IS NOT NULL AND d IS NOT NULL)
SELECT d AS date_utc, count(DISTINCT player_id) FILTER (WHERE ok) AS dau,
    coalesce(sum(price_usd) FILTER (WHERE ok AND event_name = 'purchase'), 0) AS revenue,
    count(*) FILTER (WHERE ok) AS accepted_rows, count(*) FILTER (WHERE NOT ok) AS dropped_late
FROM a GROUP BY d
"""
