"""Player and install-cohort reports: retention, conversion, funnels and profiles."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenalytics.functions.events import CLAIM, FINISH, JOIN, PURCHASE, SESSION, is_event
from arenalytics.operators.staging import STAGED_TABLES_SQL

ARPU_AGES = (0, 1, 3, 7, 14, 30, 60, 90)
FUNNEL_STEPS = ("any_event", "session", "joined", "finished", "claimed", "purchased")


def first_installs(installs: DataFrame) -> DataFrame:
    """Each player's install: earliest dated row, ties to the smallest source, then country.

    Strings compare by code point. One small aggregation per player.
    """
    best = F.min(F.struct("install_date", "media_source", "install_country")).alias("i")
    return (
        installs.where(F.col("install_date").isNotNull())
        .groupBy("player_id")
        .agg(best)
        .select("player_id", "i.install_date", "i.media_source", "i.install_country")
    )


def latest_event_date(staged: DataFrame):
    """The latest non-NULL staged event date, as a scalar subquery."""
    return staged.agg(F.max("date_utc")).scalar()


def active_days(staged: DataFrame) -> DataFrame:
    """Distinct (player, date) pairs with any staged event."""
    return (
        staged.where(F.col("player_id").isNotNull() & F.col("date_utc").isNotNull())
        .select("player_id", "date_utc").distinct()
    )


def retention_by_cohort(staged: DataFrame, installs: DataFrame, days: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Share of each install cohort active exactly N days after install."""
    first = first_installs(installs)
    act = active_days(staged)
    age = F.datediff(act["date_utc"], first["install_date"])
    returned = (
        first.join(act, "player_id")
        .where(age.isin(*days))
        .groupBy("player_id")
        .agg(*[F.max(F.when(age == n, 1)).alias(f"r{n}") for n in days])
    )
    last = latest_event_date(staged)
    cohorts = first.join(returned, "player_id", "left").groupBy("install_date", "media_source").agg(
        F.count(F.lit(1)).alias("installs"),
        *[F.count(F.col(f"r{n}")).alias(f"d{n}") for n in days],
    )
    rates = [
        F.when(F.date_add(F.col("install_date"), n) <= last, F.col(f"d{n}") / F.col("installs")).alias(f"d{n}_rate")
        for n in days
    ]
    return cohorts.select("install_date", "media_source", "installs", *[f"d{n}" for n in days], *rates)


def _player_revenue_days(staged: DataFrame) -> DataFrame:
    return (
        staged.where(F.col("price_usd").isNotNull() & F.col("player_id").isNotNull())
        .groupBy("player_id", "date_utc")
        .agg(F.sum("price_usd").alias("revenue"))
    )


def cohort_arpu_curve(staged: DataFrame, installs: DataFrame, ages: Sequence[int] = ARPU_AGES) -> DataFrame:
    """Cumulative revenue per install at fixed cohort ages, any country, any priced event."""
    ages = sorted(ages)
    first = first_installs(installs)
    rev = _player_revenue_days(staged)
    age = F.datediff(rev["date_utc"], first["install_date"])
    bucket = F.lit(None).cast("int")
    for n in reversed(ages):
        bucket = F.when(age <= n, F.lit(n)).otherwise(bucket)
    by_bucket = (
        first.join(rev, "player_id")
        .where(rev["date_utc"] >= first["install_date"])
        .select("install_date", "media_source", bucket.alias("age"), "revenue")
        .where(F.col("age").isNotNull())
        .groupBy("install_date", "media_source", "age")
        .agg(F.sum("revenue").alias("revenue"))
    )
    last = latest_event_date(staged)
    grid = (
        first.groupBy("install_date", "media_source").agg(F.count(F.lit(1)).alias("installs"))
        .select("*", F.explode(F.array(*[F.lit(n) for n in ages])).alias("age"))
        .where(F.date_add(F.col("install_date"), F.col("age")) <= last)
    )
    running = Window.partitionBy("install_date", "media_source").orderBy("age").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = grid.join(by_bucket, ["install_date", "media_source", "age"], "left").withColumn(
        "revenue", F.coalesce(F.sum("revenue").over(running), F.lit(0)).cast("decimal(30,2)")
    )
    return out.select(
        "install_date", "media_source", F.col("age").cast("int"), "installs", "revenue",
        (F.col("revenue").cast("double") / F.col("installs")).alias("arpi"),
    )


def _first_paid_age(staged: DataFrame, first: DataFrame) -> DataFrame:
    paid = (
        staged.where(is_event(PURCHASE) & (F.col("price_usd") > 0) & F.col("player_id").isNotNull())
        .groupBy("player_id", "date_utc").agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        first.join(paid, "player_id")
        .where(paid["date_utc"] >= first["install_date"])
        .groupBy("player_id")
        .agg(F.min(F.datediff(paid["date_utc"], first["install_date"])).alias("paid_age"))
    )


def payer_conversion_by_cohort(staged: DataFrame, installs: DataFrame) -> DataFrame:
    """Share of each install cohort with a first paid purchase by day 0, 7 and 30."""
    first = first_installs(installs)
    paid = _first_paid_age(staged, first)
    age = F.col("paid_age")
    return (
        first.join(paid, "player_id", "left")
        .groupBy("install_date", "media_source")
        .agg(
            F.count(F.lit(1)).alias("installs"),
            F.count(F.when(age <= 0, 1)).alias("payers_d0"),
            F.count(F.when(age <= 7, 1)).alias("payers_d7"),
            F.count(F.when(age <= 30, 1)).alias("payers_d30"),
        )
        .withColumn("conversion_d7", F.col("payers_d7") / F.col("installs"))
    )


def onboarding_funnel(staged: DataFrame, installs: DataFrame) -> DataFrame:
    """How many new players reach each onboarding step on their install day."""
    first = first_installs(installs)
    flags = {
        "any_event": F.lit(True),
        "session": is_event(SESSION),
        "joined": is_event(JOIN),
        "finished": is_event(FINISH),
        "claimed": is_event(CLAIM),
        "purchased": is_event(PURCHASE),
    }
    day = (
        staged.where(F.col("player_id").isNotNull() & F.col("date_utc").isNotNull())
        .groupBy("player_id", "date_utc")
        .agg(*[F.max(F.when(cond, 1)).alias(step) for step, cond in flags.items()])
    )
    reached = first.join(
        day, (first["player_id"] == day["player_id"]) & (first["install_date"] == day["date_utc"]), "left"
    )
    cohorts = reached.groupBy(first["install_date"], first["media_source"]).agg(
        F.count(F.lit(1)).alias("installs"), *[F.count(F.col(step)).alias(step) for step in FUNNEL_STEPS]
    )
    steps = F.explode(F.array(*[
        F.struct(F.lit(step).alias("step"), F.col(step).alias("players")) for step in FUNNEL_STEPS
    ])).alias("s")
    return cohorts.select("install_date", "media_source", "installs", steps).select(
        "install_date", "media_source", F.col("s.step").alias("step"), "installs",
        F.col("s.players").alias("players"), (F.col("s.players") / F.col("installs")).alias("share"),
    )


def first_purchase_delay(staged: DataFrame, installs: DataFrame) -> DataFrame:
    """Time from install to first purchase, with what was bought, for each paying installed player."""
    first = first_installs(installs)
    purchases = staged.where(
        is_event(PURCHASE) & F.col("timestamp_utc").isNotNull() & F.col("player_id").isNotNull()
    ).select("player_id", "timestamp_utc", "purchase_id", "date_utc", "product_id", "price_usd")
    earliest = F.min(F.struct(
        "timestamp_utc", F.col("purchase_id").isNull().alias("no_id"), "purchase_id",
        "date_utc", "product_id", "price_usd",
    )).alias("p")
    return (
        first.join(purchases, "player_id")
        .where(purchases["date_utc"] >= first["install_date"])
        .groupBy("player_id", "install_date", "media_source")
        .agg(earliest)
        .select(
            "player_id", "install_date", "media_source",
            F.col("p.timestamp_utc").alias("first_purchase_time"),
            F.datediff(F.col("p.date_utc"), F.col("install_date")).alias("days_to_first_purchase"),
            F.col("p.product_id").alias("first_product_id"),
            F.col("p.price_usd").alias("first_price"),
        )
    )


def player_lifetime_summary(staged: DataFrame, installs: DataFrame) -> DataFrame:
    """One profile row per player: span, activity, matches, wins, purchases, country and install.

    One scan feeds a two-level aggregation: rows are tagged per kind (day,
    room, country, totals) and aggregated per (player, kind, value) first, so
    distinct counts stay exact and an automated player's history splits over
    many tasks.
    """
    purchase = is_event(PURCHASE)
    parts = F.explode(F.array(
        F.struct(F.lit("D").alias("kind"), F.col("date_utc").cast("string").alias("value")),
        F.struct(F.lit("R").alias("kind"), F.col("room_id").alias("value")),
        F.struct(F.lit("C").alias("kind"), F.col("country_code").alias("value")),
        F.struct(F.lit("T").alias("kind"), F.lit("").alias("value")),
    )).alias("p")
    tagged = staged.where(F.col("player_id").isNotNull()).select(
        "player_id", parts, "event_name", "timestamp_utc", "reward", "price_usd"
    ).where(F.col("p.value").isNotNull())
    level1 = tagged.groupBy("player_id", F.col("p.kind").alias("kind"), F.col("p.value").alias("value")).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.when(is_event(JOIN), 1)).alias("joined"),
        F.max(F.when(is_event(CLAIM) & (F.col("reward") > 0), 1)).alias("won"),
        F.min("timestamp_utc").alias("first_seen"),
        F.max("timestamp_utc").alias("last_seen"),
        F.sum(F.when(purchase, F.col("price_usd"))).alias("revenue"),
        F.count(F.when(purchase, 1)).alias("purchases"),
    )
    kind = F.col("kind")
    profile = level1.groupBy("player_id").agg(
        F.max(F.when(kind == "T", F.col("first_seen"))).alias("first_seen"),
        F.max(F.when(kind == "T", F.col("last_seen"))).alias("last_seen"),
        F.count(F.when(kind == "D", 1)).alias("active_days"),
        F.count(F.when((kind == "R") & (F.col("joined") == 1), 1)).alias("matches"),
        F.count(F.when((kind == "R") & (F.col("won") == 1), 1)).alias("wins"),
        F.coalesce(F.max(F.when(kind == "T", F.col("revenue"))), F.lit(0)).cast("decimal(30,2)").alias("revenue"),
        F.coalesce(F.max(F.when(kind == "T", F.col("purchases"))), F.lit(0)).cast("bigint").alias("purchases"),
        F.min(F.when(kind == "C", F.struct((-F.col("n")).alias("neg"), F.col("value").alias("code"))))
        .getField("code").alias("main_country"),
    )
    first = first_installs(installs).select("player_id", "install_date", "media_source")
    return profile.join(first, "player_id", "left").select(
        "player_id", "first_seen", "last_seen", "active_days", "matches", "wins", "revenue",
        "purchases", "main_country", "install_date", "media_source",
    )


def country_mismatch_players(staged: DataFrame, installs: DataFrame) -> DataFrame:
    """Installed players with events from countries other than their install country."""
    first = first_installs(installs)
    per_country = (
        staged.where(F.col("player_id").isNotNull() & F.col("country_code").isNotNull())
        .groupBy("player_id", "country_code")
        .agg(F.count(F.lit(1)).alias("rows"), F.count("price_usd").alias("priced"))
    )
    other = F.col("country_code") != F.col("install_country")
    out = (
        first.join(per_country, "player_id")
        .groupBy("player_id", "install_country")
        .agg(
            F.sum("rows").cast("bigint").alias("event_rows"),
            F.coalesce(F.sum(F.when(other, F.col("rows"))), F.lit(0)).cast("bigint").alias("other_country_rows"),
            F.array_sort(F.collect_set(F.when(other, F.col("country_code")))).alias("other_countries"),
            F.coalesce(F.sum(F.when(other, F.col("priced"))), F.lit(0)).cast("bigint").alias("priced_rows_lost"),
        )
        .where(F.col("other_country_rows") > 0)
    )
    return out.select(
        "player_id", "install_country", "event_rows", "other_country_rows",
        (F.col("other_country_rows") / F.col("event_rows")).alias("other_country_share"),
        "other_countries", "priced_rows_lost",
    )


def duplicate_installs(installs: DataFrame) -> DataFrame:
    """Players with more than one install row."""
    combos = installs.groupBy("player_id", "install_date", "media_source", "install_country").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        combos.groupBy("player_id")
        .agg(
            F.sum("n").cast("bigint").alias("install_rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.min("install_date").alias("first_install_date"),
            F.max("install_date").alias("last_install_date"),
            F.array_sort(F.collect_set("media_source")).alias("sources"),
        )
        .where(F.col("install_rows") >= 2)
    )


def as_date(value) -> _dt.date:
    """Accept a date or ISO text."""
    return value if isinstance(value, _dt.date) else _dt.date.fromisoformat(str(value))


# Reference SQL (DuckDB dialect) for the player and cohort reports, over the raw tables.
FIRST_INSTALLS_SQL = STAGED_TABLES_SQL + """,
first_install AS (
    SELECT player_id, install_date, media_source, install_country FROM (
        SELECT *, row_number() OVER (PARTITION BY player_id
            ORDER BY install_date, media_source COLLATE "C", install_country COLLATE "C") AS rn
        FROM stg_installs WHERE install_date IS NOT NULL) WHERE rn = 1
),
last_day AS (SELECT max(date_utc) AS d FROM stg_events)
"""

RETENTION_BY_COHORT_SQL = FIRST_INSTALLS_SQL + """,
act AS (SELECT DISTINCT player_id, date_utc FROM stg_events WHERE player_id IS NOT NULL AND date_utc IS NOT NULL),
flags AS (
    SELECT f.player_id, f.install_date, f.media_source,
        EXISTS (SELECT 1 FROM act a WHERE a.player_id = f.player_id AND a.date_utc = f.install_date + 1) AS r1,
        EXISTS (SELECT 1 FROM act a WHERE a.player_id = f.player_id AND a.date_utc = f.install_date + 7) AS r7,
        EXISTS (SELECT 1 FROM act a WHERE a.player_id = f.player_id AND a.date_utc = f.install_date + 30) AS r30
    FROM first_install f
)
SELECT install_date, media_source, count(*) AS installs,
    count(*) FILTER (WHERE r1) AS d1, count(*) FILTER (WHERE r7) AS d7, count(*) FILTER (WHERE r30) AS d30,
    CASE WHEN install_date + 1 <= (SELECT d FROM last_day) THEN count(*) FILTER (WHERE r1) / count(*) END AS d1_rate,
    CASE WHEN install_date + 7 <= (SELECT d FROM last_day) THEN count(*) FILTER (WHERE r7) / count(*) END AS d7_rate,
    CASE WHEN install_date + 30 <= (SELECT d FROM last_day) THEN count(*) FILTER (WHERE r30) / count(*) END AS d30_rate
FROM flags GROUP BY install_date, media_source
"""

COHORT_ARPU_CURVE_SQL = FIRST_INSTALLS_SQL + """,
ages AS (SELECT unnest([0, 1, 3, 7, 14, 30, 60, 90]) AS age),
cohorts AS (SELECT install_date, media_source, count(*) AS installs FROM first_install GROUP BY ALL),
grid AS (SELECT c.*, a.age FROM cohorts c, ages a WHERE c.install_date + a.age <= (SELECT d FROM last_day)),
rev AS (
    SELECT f.install_date, f.media_source, date_diff('day', f.install_date, e.date_utc) AS age, e.price_usd
    FROM first_install f JOIN stg_events e ON e.player_id = f.player_id
    WHERE e.price_usd IS NOT NULL AND e.date_utc >= f.install_date
)
SELECT g.install_date, g.media_source, g.age, g.installs,
    coalesce((SELECT sum(r.price_usd) FROM rev r WHERE r.install_date = g.install_date
              AND r.media_source = g.media_source AND r.age <= g.age), 0) AS revenue,
    coalesce((SELECT sum(r.price_usd) FROM rev r WHERE r.install_date = g.install_date
              AND r.media_source = g.media_source AND r.age <= g.age), 0) / g.installs AS arpi
FROM grid g
"""

PAYER_CONVERSION_BY_COHORT_SQL = FIRST_INSTALLS_SQL + """,
paid AS (
    SELECT f.player_id, min(date_diff('day', f.install_date, e.date_utc)) AS age
    FROM first_install f JOIN stg_events e ON e.player_id = f.player_id
    WHERE e.event_name = 'purchase' AND e.price_usd > 0 AND e.date_utc >= f.install_date
    GROUP BY f.player_id
)
SELECT f.install_date, f.media_source, count(*) AS installs,
    count(*) FILTER (WHERE p.age <= 0) AS payers_d0, count(*) FILTER (WHERE p.age <= 7) AS payers_d7,
    count(*) FILTER (WHERE p.age <= 30) AS payers_d30,
    (count(*) FILTER (WHERE p.age <= 7)) / count(*) AS conversion_d7
FROM first_install f LEFT JOIN paid p ON p.player_id = f.player_id
GROUP BY f.install_date, f.media_source
"""

ONBOARDING_FUNNEL_SQL = FIRST_INSTALLS_SQL + """,
steps AS (SELECT unnest(['any_event', 'session', 'joined', 'finished', 'claimed', 'purchased']) AS step),
hits AS (
    SELECT f.player_id, s.step FROM first_install f CROSS JOIN steps s
    WHERE EXISTS (SELECT 1 FROM stg_events e WHERE e.player_id = f.player_id AND e.date_utc = f.install_date
        AND (s.step = 'any_event'
             OR (s.step = 'session' AND e.event_name = 'sessionStart')
             OR (s.step = 'joined' AND e.event_name = 'tournamentJoined')
             OR (s.step = 'finished' AND e.event_name = 'tournamentFinished')
             OR (s.step = 'claimed' AND e.event_name = 'tournamentRewardClaimed')
             OR (s.step = 'purchased' AND e.event_name = 'purchase')))
),
cohorts AS (SELECT install_date, media_source, count(*) AS installs FROM first_install GROUP BY ALL)
SELECT c.install_date, c.media_source, s.step, c.installs,
    (SELECT count(*) FROM hits h JOIN first_install f ON f.player_id = h.player_id
     WHERE h.step = s.step AND f.install_date = c.install_date AND f.media_source = c.media_source) AS players,
    (SELECT count(*) FROM hits h JOIN first_install f ON f.player_id = h.player_id
     WHERE h.step = s.step AND f.install_date = c.install_date AND f.media_source = c.media_source) / c.installs AS share
FROM cohorts c CROSS JOIN steps s
"""

FIRST_PURCHASE_DELAY_SQL = FIRST_INSTALLS_SQL + """,
p AS (
    SELECT f.player_id, f.install_date, f.media_source, e.timestamp_utc, e.date_utc, e.product_id, e.price_usd,
        row_number() OVER (PARTITION BY f.player_id ORDER BY e.timestamp_utc, e.purchase_id COLLATE "C" NULLS LAST) AS rn
    FROM first_install f JOIN stg_events e ON e.player_id = f.player_id
    WHERE e.event_name = 'purchase' AND e.timestamp_utc IS NOT NULL AND e.date_utc >= f.install_date
)
SELECT player_id, install_date, media_source, timestamp_utc AS first_purchase_time,
    date_diff('day', install_date, date_utc) AS days_to_first_purchase,
    product_id AS first_product_id, price_usd AS first_price
FROM p WHERE rn = 1
"""

PLAYER_LIFETIME_SUMMARY_SQL = FIRST_INSTALLS_SQL + """,
countries AS (
    SELECT player_id, country_code, row_number() OVER (PARTITION BY player_id
        ORDER BY count(*) DESC, country_code COLLATE "C") AS rn
    FROM stg_events WHERE player_id IS NOT NULL AND country_code IS NOT NULL GROUP BY player_id, country_code
),
profile AS (
    SELECT player_id, min(timestamp_utc) AS first_seen, max(timestamp_utc) AS last_seen,
        count(DISTINCT date_utc) AS active_days,
        count(DISTINCT room_id) FILTER (WHERE event_name = 'tournamentJoined') AS matches,
        count(DISTINCT room_id) FILTER (WHERE event_name = 'tournamentRewardClaimed' AND reward > 0) AS wins,
        coalesce(sum(price_usd) FILTER (WHERE event_name = 'purchase'), 0) AS revenue,
        count(*) FILTER (WHERE event_name = 'purchase') AS purchases
    FROM stg_events WHERE player_id IS NOT NULL GROUP BY player_id
)
SELECT p.*, c.country_code AS main_country, f.install_date, f.media_source
FROM profile p
LEFT JOIN countries c ON c.player_id = p.player_id AND c.rn = 1
LEFT JOIN first_install f ON f.player_id = p.player_id
"""

COUNTRY_MISMATCH_PLAYERS_SQL = FIRST_INSTALLS_SQL + """
SELECT f.player_id, f.install_country, count(*) AS event_rows,
    count(*) FILTER (WHERE e.country_code <> f.install_country) AS other_country_rows,
    (count(*) FILTER (WHERE e.country_code <> f.install_country)) / count(*) AS other_country_share,
    list_sort(list(DISTINCT e.country_code) FILTER (WHERE e.country_code <> f.install_country)) AS other_countries,
    count(*) FILTER (WHERE e.country_code <> f.install_country AND e.price_usd IS NOT NULL) AS priced_rows_lost
FROM first_install f JOIN stg_events e ON e.player_id = f.player_id
WHERE e.country_code IS NOT NULL
GROUP BY f.player_id, f.install_country
HAVING count(*) FILTER (WHERE e.country_code <> f.install_country) > 0
"""

DUPLICATE_INSTALLS_SQL = STAGED_TABLES_SQL + """
SELECT player_id, count(*) AS install_rows,
    count(DISTINCT (coalesce(CAST(install_date AS VARCHAR), '<null>'), media_source, install_country)) AS distinct_rows,
    min(install_date) AS first_install_date, max(install_date) AS last_install_date,
    list_sort(list(DISTINCT media_source)) AS sources
FROM stg_installs GROUP BY player_id HAVING count(*) >= 2
"""
