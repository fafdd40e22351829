"""Store revenue and activity KPIs over staged events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenalytics.functions.events import JOIN, PURCHASE, REFUND, is_event
from arenalytics.operators.players import FIRST_INSTALLS_SQL, first_installs
from arenalytics.operators.staging import STAGED_TABLES_SQL


def refund_matching(staged: DataFrame) -> DataFrame:
    """Refunds matched to their purchases by order id; orphan and over-refunded orders flagged."""
    purchase, refund = is_event(PURCHASE), is_event(REFUND)
    orders = (
        staged.where(F.col("event_name").isin(PURCHASE, REFUND) & F.col("purchase_id").isNotNull())
        .groupBy("purchase_id")
        .agg(
            F.count(F.when(refund, 1)).alias("refunds"),
            (-F.sum(F.when(refund, F.col("price_usd")))).cast("decimal(30,2)").alias("refunded"),
            F.count(F.when(purchase, 1)).alias("purchase_rows"),
            F.max(F.when(purchase, F.col("price_usd"))).cast("decimal(10,2)").alias("purchase_price"),
            F.min(F.when(refund, F.col("date_utc"))).alias("first_refund"),
            F.min(F.when(purchase, F.col("date_utc"))).alias("first_purchase"),
        )
        .where(F.col("refunds") > 0)
    )
    status = (
        F.when(F.col("purchase_rows") == 0, "orphan")
        .when(F.col("refunded") > F.col("purchase_price"), "over_refunded")
        .otherwise("matched")
    )
    return orders.select(
        "purchase_id", "refunds", "refunded", "purchase_rows", "purchase_price", status.alias("status"),
        F.datediff(F.col("first_refund"), F.col("first_purchase")).alias("days_to_refund"),
    )


def product_revenue_daily(staged: DataFrame) -> DataFrame:
    """Daily store sales per product: purchases, refunds, gross, refunded, net and buyers."""
    purchase, refund = is_event(PURCHASE), is_event(REFUND)
    per_buyer = (
        staged.where(F.col("event_name").isin(PURCHASE, REFUND) & F.col("product_id").isNotNull())
        .groupBy("date_utc", "product_id", "player_id")
        .agg(
            F.count(F.when(purchase, 1)).alias("purchases"),
            F.count(F.when(refund, 1)).alias("refunds"),
            F.sum(F.when(purchase, F.col("price_usd"))).alias("gross"),
            F.sum(F.when(refund, F.col("price_usd"))).alias("refund_sum"),
        )
    )
    out = per_buyer.groupBy("date_utc", "product_id").agg(
        F.sum("purchases").cast("bigint").alias("purchases"),
        F.sum("refunds").cast("bigint").alias("refunds"),
        F.coalesce(F.sum("gross"), F.lit(0)).cast("decimal(30,2)").alias("gross"),
        F.coalesce(-F.sum("refund_sum"), F.lit(0)).cast("decimal(30,2)").alias("refunded"),
        F.count(F.when(F.col("player_id").isNotNull() & (F.col("purchases") > 0), 1)).alias("buyers"),
    )
    return out.select(
        "date_utc", "product_id", "purchases", "refunds", "gross", "refunded",
        (F.col("gross") - F.col("refunded")).cast("decimal(30,2)").alias("net"), "buyers",
    )


def top_spenders_by_country(staged: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` players by net store revenue in each country."""
    net = (
        staged.where(
            F.col("event_name").isin(PURCHASE, REFUND) & F.col("country_code").isNotNull()
            & F.col("player_id").isNotNull() & F.col("price_usd").isNotNull()
        )
        .groupBy("country_code", "player_id")
        .agg(
            F.sum("price_usd").cast("decimal(30,2)").alias("net_revenue"),
            F.count(F.when(is_event(PURCHASE), 1)).alias("purchases"),
        )
        .where(F.col("net_revenue") > 0)
    )
    order = Window.partitionBy("country_code").orderBy(F.col("net_revenue").desc(), F.col("player_id").asc())
    return (
        net.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("country_code", "rank", "player_id", "net_revenue", "purchases")
    )


def kpi_cube(staged: DataFrame, installs: DataFrame) -> DataFrame:
    """Active players, payers, revenue and matches by week, country and media source, with every subtotal.

    A dimension left out is NULL and flagged by ``all_weeks``, ``all_countries``
    or ``all_sources``. Events shrink to one row per player, room, week and country.
    A room that a player joined in several weeks or countries is marked once for
    each subtotal, so rows shrink to one per player, week and country before they are
    copied to the groupings. A player has one source, so figures by source simply add up.
    """
    dims, rest = ["week_start", "country"], ["player_id", "media_source"]
    seats = (
        staged.where(F.col("date_utc").isNotNull() & F.col("player_id").isNotNull())
        .groupBy(
            F.trunc("date_utc", "week").alias("week_start"), F.col("country_code").alias("country"), "player_id",
            F.when(is_event(JOIN), F.col("room_id")).alias("room_id"),
        )
        .agg(
            F.sum(F.when(is_event(PURCHASE), F.col("price_usd"))).alias("revenue"),
            F.count(F.when(is_event(PURCHASE) & (F.col("price_usd") > 0), 1)).alias("paid"),
        )
    )
    # The widest window comes first: its shuffle by player and room serves the others too.
    for name, kept in (("once", []), ("once_a_week", ["week_start"]), ("once_a_country", ["country"])):
        seat = Window.partitionBy("player_id", "room_id", *kept).orderBy(*dims)
        seats = seats.withColumn(name, F.when(F.col("room_id").isNotNull() & (F.row_number().over(seat) == 1), 1))
    totals = F.sum("revenue").alias("revenue"), F.sum("paid").alias("paid")
    players = seats.groupBy(*dims, "player_id").agg(
        *totals, F.count("room_id").alias("seats"), *[F.count(c).alias(c) for c in ("once", "once_a_week", "once_a_country")]
    ).join(first_installs(installs).select(*rest), "player_id", "left")
    groupings = F.explode(F.array(*[
        F.struct(F.lit(weeks).alias("all_weeks"), F.lit(countries).alias("all_countries"), F.col(matches).alias("matches"))
        for weeks, countries, matches in (
            (False, False, "seats"), (False, True, "once_a_week"), (True, False, "once_a_country"), (True, True, "once"),
        )
    ]))
    cells = players.select("*", groupings.alias("cell")).select(
        "cell.*", F.when(~F.col("cell.all_weeks"), F.col("week_start")).alias("week_start"),
        F.when(~F.col("cell.all_countries"), F.col("country")).alias("country"), *rest, "revenue", "paid",
    )
    flags = ["all_weeks", "all_countries"]
    by_source = cells.groupBy(*flags, *dims, *rest).agg(*totals, F.sum("matches").alias("matches")).groupBy(
        *flags, *dims, "media_source"
    ).agg(
        F.count(F.lit(1)).alias("active_players"), F.count(F.when(F.col("paid") > 0, 1)).alias("payers"),
        F.sum("revenue").alias("revenue"), F.sum("matches").alias("matches"),
    )
    return by_source.withColumn("all_sources", F.explode(F.array(F.lit(False), F.lit(True)))).groupBy(
        *dims, F.when(~F.col("all_sources"), F.col("media_source")).alias("media_source"), *flags, "all_sources"
    ).agg(
        F.sum("active_players").alias("active_players"), F.sum("payers").alias("payers"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(30,2)").alias("revenue"), F.sum("matches").alias("matches"),
    )


def daily_kpis(staged: DataFrame, installs: DataFrame) -> DataFrame:
    """Active players, payers, revenue, ARPDAU, matches and new installs per event date.

    Aggregates per (date, player, room), then per (date, player), then per
    date, so every distinct count is exact without set collection.
    """
    purchase = is_event(PURCHASE)
    seats = (
        staged.where(F.col("date_utc").isNotNull())
        .groupBy("date_utc", "player_id", "room_id")
        .agg(
            F.max(F.when(is_event(JOIN), 1)).alias("joined"),
            F.max(F.when(purchase & (F.col("price_usd") > 0), 1)).alias("paid"),
            F.sum(F.when(purchase, F.col("price_usd"))).alias("revenue"),
        )
    )
    players = seats.groupBy("date_utc", "player_id").agg(
        F.count(F.when(F.col("room_id").isNotNull() & (F.col("joined") == 1), 1)).alias("matches"),
        F.max("paid").alias("paid"),
        F.sum("revenue").alias("revenue"),
    )
    days = players.groupBy("date_utc").agg(
        F.count("player_id").alias("dau"),
        F.count(F.when(F.col("player_id").isNotNull() & (F.col("paid") == 1), 1)).alias("payers"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(30,2)").alias("revenue"),
        F.sum(F.when(F.col("player_id").isNotNull(), F.col("matches"))).alias("matches"),
    )
    new = (
        installs.where(F.col("install_date").isNotNull())
        .groupBy(F.col("install_date").alias("date_utc"))
        .agg(F.count(F.lit(1)).alias("new_installs"))
    )
    return days.join(new, "date_utc", "left").select(
        "date_utc", "dau", "payers", "revenue",
        F.when(F.col("dau") > 0, F.col("revenue").cast("double") / F.col("dau")).alias("arpdau"),
        F.coalesce(F.col("matches"), F.lit(0)).cast("bigint").alias("matches"),
        F.coalesce(F.col("new_installs"), F.lit(0)).cast("bigint").alias("new_installs"),
    )


def date_run(staged: DataFrame) -> DataFrame:
    """Every date from the first to the last non-NULL staged event date, one row each."""
    bounds = staged.agg(F.min("date_utc").alias("lo"), F.max("date_utc").alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("date_utc")
    )


def daily_revenue_anomalies(staged: DataFrame, window_days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Country-days whose purchase revenue departs from the previous days by over ``threshold`` deviations."""
    purchases = staged.where(is_event(PURCHASE) & F.col("country_code").isNotNull())
    daily = purchases.groupBy("country_code", "date_utc").agg(F.sum("price_usd").alias("revenue"))
    countries = purchases.select("country_code").distinct()
    bounds = staged.agg(F.min("date_utc").alias("lo"), F.max("date_utc").alias("hi"))
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    grid = countries.select("country_code", F.explode(F.sequence(lo, hi)).alias("date_utc"))
    series = grid.join(daily, ["country_code", "date_utc"], "left").withColumn(
        "revenue", F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(30,2)")
    )
    prior = Window.partitionBy("country_code").orderBy("date_utc").rowsBetween(-window_days, -1)
    rev = F.col("revenue").cast("double")
    stats = series.select(
        "country_code", "date_utc", "revenue",
        F.count(F.lit(1)).over(prior).alias("n"),
        F.avg(rev).over(prior).alias("mean_28d"),
        F.stddev_pop(rev).over(prior).alias("sd_28d"),
    ).where(F.col("n") == window_days)
    z = F.when(F.col("sd_28d") != 0, (F.col("revenue").cast("double") - F.col("mean_28d")) / F.col("sd_28d"))
    return stats.select(
        "country_code", "date_utc", "revenue", "mean_28d", "sd_28d", z.alias("z"),
    ).withColumn("is_anomaly", F.when(F.abs(F.col("z")) > threshold, 1).otherwise(0))


def rolling_active_players(staged: DataFrame) -> DataFrame:
    """Daily, weekly and monthly distinct active players for every date, with stickiness.

    Each player-day is active over the next L days until that player's next
    active day; adding +1 / -1 at interval ends and taking a running sum over
    dates gives exact distinct counts without exploding every player-day
    into L rows. Per-player windows hold one row per active day.
    """
    days = (
        staged.where(F.col("player_id").isNotNull() & F.col("date_utc").isNotNull())
        .select("player_id", "date_utc").distinct()
    )
    nxt = F.lead("date_utc").over(Window.partitionBy("player_id").orderBy("date_utc"))
    spans = days.withColumn("next_day", nxt)
    deltas = []
    for name, width in (("dau", 1), ("wau", 7), ("mau", 30)):
        end = F.date_add(F.col("date_utc"), width)
        end = F.when(F.col("next_day").isNotNull() & (F.col("next_day") < end), F.col("next_day")).otherwise(end)
        deltas.append(F.struct(F.lit(name).alias("m"), F.col("date_utc").alias("d"), F.lit(1).alias("v")))
        deltas.append(F.struct(F.lit(name).alias("m"), end.alias("d"), F.lit(-1).alias("v")))
    changes = (
        spans.select(F.explode(F.array(*deltas)).alias("x"))
        .groupBy(F.col("x.d").alias("date_utc"))
        .agg(*[F.sum(F.when(F.col("x.m") == m, F.col("x.v")).otherwise(0)).alias(m) for m in ("dau", "wau", "mau")])
    )
    running = Window.orderBy("date_utc").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = date_run(staged).join(changes, "date_utc", "left").select(
        "date_utc", *[F.sum(F.coalesce(F.col(m), F.lit(0))).over(running).cast("bigint").alias(m)
                      for m in ("dau", "wau", "mau")]
    )
    return counts.withColumn("stickiness", F.when(F.col("mau") > 0, F.col("dau") / F.col("mau")))


# Reference SQL (DuckDB dialect) for the store and activity reports, over the raw tables.
REFUND_MATCHING_SQL = STAGED_TABLES_SQL + """,
o AS (
    SELECT purchase_id,
        count(*) FILTER (WHERE event_name = 'purchaseRefund') AS refunds,
        -sum(price_usd) FILTER (WHERE event_name = 'purchaseRefund') AS refunded,
        count(*) FILTER (WHERE event_name = 'purchase') AS purchase_rows,
        max(price_usd) FILTER (WHERE event_name = 'purchase') AS purchase_price,
        date_diff('day', min(date_utc) FILTER (WHERE event_name = 'purchase'),
                  min(date_utc) FILTER (WHERE event_name = 'purchaseRefund')) AS days_to_refund
    FROM stg_events WHERE purchase_id IS NOT NULL GROUP BY purchase_id
)
SELECT purchase_id, refunds, refunded, purchase_rows, purchase_price,
    CASE WHEN purchase_rows = 0 THEN 'orphan' WHEN refunded > purchase_price THEN 'over_refunded' ELSE 'matched' END AS status,
    days_to_refund
FROM o WHERE refunds > 0
"""

PRODUCT_REVENUE_DAILY_SQL = STAGED_TABLES_SQL + """
SELECT date_utc, product_id,
    count(*) FILTER (WHERE event_name = 'purchase') AS purchases,
    count(*) FILTER (WHERE event_name = 'purchaseRefund') AS refunds,
    coalesce(sum(price_usd) FILTER (WHERE event_name = 'purchase'), 0) AS gross,
    coalesce(-sum(price_usd) FILTER (WHERE event_name = 'purchaseRefund'), 0) AS refunded,
    coalesce(sum(price_usd) FILTER (WHERE event_name = 'purchase'), 0)
      - coalesce(-sum(price_usd) FILTER (WHERE event_name = 'purchaseRefund'), 0) AS net,
    count(DISTINCT player_id) FILTER (WHERE event_name = 'purchase') AS buyers
FROM stg_events WHERE event_name IN ('purchase', 'purchaseRefund') AND product_id IS NOT NULL
GROUP BY date_utc, product_id
"""

TOP_SPENDERS_BY_COUNTRY_SQL = STAGED_TABLES_SQL + """,
net AS (
    SELECT country_code, player_id, sum(price_usd) AS net_revenue,
        count(*) FILTER (WHERE event_name = 'purchase') AS purchases
    FROM stg_events WHERE event_name IN ('purchase', 'purchaseRefund')
      AND country_code IS NOT NULL AND player_id IS NOT NULL AND price_usd IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY net_revenue DESC, player_id) AS rank
    FROM net WHERE net_revenue > 0
)
SELECT country_code, rank, player_id, net_revenue, purchases FROM ranked WHERE rank <= 10
"""

KPI_CUBE_SQL = FIRST_INSTALLS_SQL + """
SELECT date_trunc('week', date_utc)::DATE AS week_start, e.country_code AS country, f.media_source,
    grouping(date_trunc('week', date_utc)::DATE) = 1 AS all_weeks, grouping(e.country_code) = 1 AS all_countries,
    grouping(f.media_source) = 1 AS all_sources,
    count(DISTINCT e.player_id) AS active_players,
    count(DISTINCT e.player_id) FILTER (WHERE event_name = 'purchase' AND price_usd > 0) AS payers,
    coalesce(sum(price_usd) FILTER (WHERE event_name = 'purchase'), 0) AS revenue,
    count(DISTINCT (e.player_id, room_id)) FILTER (WHERE event_name = 'tournamentJoined' AND room_id IS NOT NULL) AS matches
FROM stg_events e LEFT JOIN first_install f ON f.player_id = e.player_id
WHERE date_utc IS NOT NULL AND e.player_id IS NOT NULL
GROUP BY CUBE (date_trunc('week', date_utc)::DATE, e.country_code, f.media_source)
HAVING count(*) > 0
"""

DAILY_KPIS_SQL = STAGED_TABLES_SQL + """,
d AS (
    SELECT date_utc, count(DISTINCT player_id) AS dau,
        count(DISTINCT player_id) FILTER (WHERE event_name = 'purchase' AND price_usd > 0) AS payers,
        coalesce(sum(price_usd) FILTER (WHERE event_name = 'purchase'), 0) AS revenue,
        count(DISTINCT (player_id, room_id)) FILTER (WHERE event_name = 'tournamentJoined'
            AND player_id IS NOT NULL AND room_id IS NOT NULL) AS matches
    FROM stg_events WHERE date_utc IS NOT NULL GROUP BY date_utc
),
i AS (SELECT install_date, count(*) AS n FROM stg_installs GROUP BY install_date)
SELECT d.date_utc, dau, payers, revenue, CASE WHEN dau > 0 THEN revenue / dau END AS arpdau, matches,
    coalesce(i.n, 0) AS new_installs
FROM d LEFT JOIN i ON i.install_date = d.date_utc
"""

DAILY_REVENUE_ANOMALIES_SQL = STAGED_TABLES_SQL + """,
run AS (SELECT unnest(generate_series(min(date_utc), max(date_utc), INTERVAL 1 DAY))::DATE AS date_utc FROM stg_events),
countries AS (SELECT DISTINCT country_code FROM stg_events WHERE event_name = 'purchase' AND country_code IS NOT NULL),
daily AS (
    SELECT c.country_code, r.date_utc,
        coalesce((SELECT sum(price_usd) FROM stg_events e WHERE e.event_name = 'purchase'
                  AND e.country_code = c.country_code AND e.date_utc = r.date_utc), 0) AS revenue
    FROM countries c CROSS JOIN run r
),
w AS (
    SELECT *, count(*) OVER p AS n, avg(revenue::DOUBLE) OVER p AS mean_28d, stddev_pop(revenue::DOUBLE) OVER p AS sd_28d
    FROM daily WINDOW p AS (PARTITION BY country_code ORDER BY date_utc ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT country_code, date_utc, revenue, mean_28d, sd_28d,
    CASE WHEN sd_28d <> 0 THEN (revenue::DOUBLE - mean_28d) / sd_28d END AS z,
    CASE WHEN abs(CASE WHEN sd_28d <> 0 THEN (revenue::DOUBLE - mean_28d) / sd_28d END) > 3 THEN 1 ELSE 0 END AS is_anomaly
FROM w WHERE n = 28
"""

ROLLING_ACTIVE_PLAYERS_SQL = STAGED_TABLES_SQL + """,
act AS (SELECT DISTINCT player_id, date_utc FROM stg_events WHERE player_id IS NOT NULL AND date_utc IS NOT NULL),
run AS (SELECT unnest(generate_series(min(date_utc), max(date_utc), INTERVAL 1 DAY))::DATE AS date_utc FROM stg_events)
SELECT r.date_utc,
    (SELECT count(DISTINCT player_id) FROM act a WHERE a.date_utc = r.date_utc) AS dau,
    (SELECT count(DISTINCT player_id) FROM act a WHERE a.date_utc BETWEEN r.date_utc - 6 AND r.date_utc) AS wau,
    (SELECT count(DISTINCT player_id) FROM act a WHERE a.date_utc BETWEEN r.date_utc - 29 AND r.date_utc) AS mau,
    CASE WHEN (SELECT count(DISTINCT player_id) FROM act a WHERE a.date_utc BETWEEN r.date_utc - 29 AND r.date_utc) > 0
         THEN (SELECT count(DISTINCT player_id) FROM act a WHERE a.date_utc = r.date_utc)
              / (SELECT count(DISTINCT player_id) FROM act a WHERE a.date_utc BETWEEN r.date_utc - 29 AND r.date_utc)
    END AS stickiness
FROM run r
"""
