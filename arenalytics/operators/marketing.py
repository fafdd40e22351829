"""Marketing reports around cohort ROAS: dense curves, payback, spend and attribution gaps."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenalytics.functions.events import PURCHASE, is_event
from arenalytics.functions.measures import roas_percentage, rounded_ratio
from arenalytics.operators.roas import (
    COHORT_KEYS, DEFAULT_HORIZONS, attribute_revenue, priced_revenue_by_day,
)
from arenalytics.operators.staging import (
    STAGED_EVENTS_SQL, STAGED_INSTALLS_SQL, STAGED_SPEND_SQL, STAGED_TABLES_SQL,
)


def roas_curve_dense(cohorts: DataFrame, staged: DataFrame, max_age: int = 90) -> DataFrame:
    """Every cohort gets a row per age 0..A, carrying cumulative revenue forward.

    A is the smaller of ``max_age`` and the age the latest event date reaches.
    Each cohort's window holds at most ``max_age + 1`` rows.
    """
    last = staged.agg(F.max("date_utc")).scalar()
    spans = (
        cohorts.groupBy(*COHORT_KEYS).agg(F.max("total_spend").alias("total_spend"))
        .withColumn("top", F.least(F.lit(max_age), F.datediff(last, F.col("install_date"))))
        .where(F.col("top") >= 0)
    )
    grid = spans.select(*COHORT_KEYS, "total_spend",
                        F.explode(F.sequence(F.lit(0), F.col("top"))).alias("days_since_install"))
    points = cohorts.select(*COHORT_KEYS, "days_since_install", F.col("cumulative_revenue").alias("point"))
    carry = Window.partitionBy(*COHORT_KEYS).orderBy("days_since_install").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    dense = grid.join(points, [*COHORT_KEYS, "days_since_install"], "left").withColumn(
        "cumulative_revenue",
        F.coalesce(F.last("point", ignorenulls=True).over(carry), F.lit(0)).cast("decimal(30,2)"),
    )
    return dense.select(
        *COHORT_KEYS, F.col("days_since_install").cast("int"), "cumulative_revenue",
        F.col("total_spend").cast("decimal(20,2)"),
        roas_percentage(F.col("cumulative_revenue"), F.col("total_spend")).alias("roas_percentage"),
    )


def roas_dashboard_spend_weighted(
    dense: DataFrame,
    spend: DataFrame,
    staged: DataFrame,
    install_date: _dt.date,
    horizons: Sequence[int] = DEFAULT_HORIZONS,
) -> DataFrame:
    """Per media source, ROAS at each horizon over all countries, weighted by spend."""
    day = F.lit(install_date)
    last = staged.agg(F.max("date_utc")).scalar()
    age = F.col("days_since_install")
    revenue = (
        dense.where(F.col("install_date") == day)
        .groupBy("media_source")
        .agg(*[F.sum(F.when(age == n, F.col("cumulative_revenue"))).alias(f"r{n}") for n in horizons])
    )
    cost = (
        spend.where(F.col("install_date") == day)
        .groupBy("media_source").agg(F.sum("spend").alias("spend"))
    )
    sources = revenue.select("media_source").union(cost.select("media_source")).distinct()
    both = sources.join(revenue, "media_source", "left").join(cost, "media_source", "left")
    cols = []
    for n in horizons:
        rev = F.coalesce(F.col(f"r{n}"), F.lit(0)).cast("decimal(30,2)")
        value = roas_percentage(rev, F.col("spend").cast("decimal(30,2)"))
        cols.append(F.when(F.date_add(day, n) <= last, value).cast("decimal(10,1)").alias(f"d{n}"))
    return both.select("media_source", *cols)


def payback_age(cohorts: DataFrame) -> DataFrame:
    """First age at which cumulative ROAS reaches 100 percent, and the latest ROAS."""
    age = F.col("days_since_install")
    return (
        cohorts.where(F.col("total_spend") > 0)
        .groupBy(*COHORT_KEYS)
        .agg(
            F.max("total_spend").cast("decimal(20,2)").alias("total_spend"),
            F.min(F.when(F.col("roas_percentage") >= 100, age)).cast("int").alias("payback_day"),
            F.max(age).cast("int").alias("last_age"),
            F.max_by("roas_percentage", age).cast("decimal(10,1)").alias("last_roas"),
        )
    )


def week_start(date_col) -> F.Column:
    """Monday of the week holding a date."""
    return F.date_sub(date_col, F.pmod(F.dayofweek(date_col) + F.lit(5), F.lit(7)))


def weekly_roas_rollup(
    staged: DataFrame, installs: DataFrame, spend: DataFrame, ages: Sequence[int] = (7, 30)
) -> DataFrame:
    """Weekly install cohorts per media source: installs, spend, early revenue and ROAS.

    The three inputs are aggregated separately to (week, source) and then
    merged with a union and one more aggregation, avoiding outer joins.
    """
    inst = installs.where(F.col("install_date").isNotNull()).groupBy(
        week_start(F.col("install_date")).alias("week_start"), "media_source"
    ).agg(F.count(F.lit(1)).alias("installs"))
    cost = spend.where(F.col("install_date").isNotNull()).groupBy(
        week_start(F.col("install_date")).alias("week_start"), "media_source"
    ).agg(F.sum("spend").alias("spend"))
    pairs = attribute_revenue(staged, installs)
    rev = pairs.groupBy(week_start(F.col("install_date")).alias("week_start"), "media_source").agg(
        F.lit(1).alias("has_cohort"),
        *[F.sum(F.when(F.col("days_since_install") <= n, F.col("revenue"))).alias(f"revenue_d{n}") for n in ages],
    )
    keys = ["week_start", "media_source"]
    null = F.lit(None)
    parts = (
        inst.select(*keys, "installs", null.cast("decimal(30,2)").alias("spend"),
                    *[null.cast("decimal(30,2)").alias(f"revenue_d{n}") for n in ages])
        .unionByName(cost.select(*keys, null.cast("bigint").alias("installs"), F.col("spend").cast("decimal(30,2)"),
                                 *[null.cast("decimal(30,2)").alias(f"revenue_d{n}") for n in ages]))
        .unionByName(rev.select(*keys, null.cast("bigint").alias("installs"), null.cast("decimal(30,2)").alias("spend"),
                                *[F.col(f"revenue_d{n}").cast("decimal(30,2)") for n in ages]))
    )
    merged = parts.groupBy(*keys).agg(
        F.coalesce(F.sum("installs"), F.lit(0)).cast("bigint").alias("installs"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(20,2)").alias("spend"),
        *[F.coalesce(F.sum(f"revenue_d{n}"), F.lit(0)).cast("decimal(30,2)").alias(f"revenue_d{n}") for n in ages],
    )
    return merged.select(
        *keys, "installs", "spend", *[f"revenue_d{n}" for n in ages],
        *[roas_percentage(F.col(f"revenue_d{n}"), F.col("spend")).alias(f"roas_d{n}") for n in ages],
    )


def spend_without_revenue(cohorts: DataFrame, spend: DataFrame, installs: DataFrame) -> DataFrame:
    """Paid cohorts with spend lines but no row in the cohort ROAS table."""
    paid = (
        spend.where(F.col("install_date").isNotNull())
        .groupBy(*COHORT_KEYS).agg(F.sum("spend").cast("decimal(20,2)").alias("total_spend"))
    )
    missing = paid.join(cohorts.select(*COHORT_KEYS).distinct(), list(COHORT_KEYS), "left_anti")
    counts = installs.groupBy(
        "install_date", "media_source", F.col("install_country").alias("country")
    ).agg(F.count(F.lit(1)).alias("installs"))
    return missing.join(counts, list(COHORT_KEYS), "left").select(
        *COHORT_KEYS, "total_spend", F.coalesce(F.col("installs"), F.lit(0)).cast("bigint").alias("installs")
    )


def _install_reach(installs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per (player, country): earliest install date; per player: has an install row."""
    by_country = installs.groupBy("player_id", F.col("install_country").alias("country_code")).agg(
        F.min("install_date").alias("first_install"), F.lit(1).alias("same_country")
    )
    players = installs.select("player_id").distinct().withColumn("installed", F.lit(1))
    return by_country, players


def unattributed_revenue(staged: DataFrame, installs: DataFrame) -> DataFrame:
    """Priced revenue by why cohort ROAS keeps or drops it: attributed, no install, country, timing."""
    daily = priced_revenue_by_day(staged)
    by_country, players = _install_reach(installs)
    joined = daily.join(by_country, ["player_id", "country_code"], "left").join(players, "player_id", "left")
    reason = (
        F.when(F.col("first_install").isNotNull() & (F.col("date_utc") >= F.col("first_install")), "attributed")
        .when(F.col("installed").isNull(), "no_install")
        .when(F.col("same_country").isNull(), "country_mismatch")
        .otherwise("before_install")
    )
    return joined.groupBy(reason.alias("reason")).agg(
        F.sum("events").cast("bigint").alias("events"),
        F.sum("revenue").cast("decimal(30,2)").alias("revenue"),
    )


def revenue_reconciliation(staged: DataFrame, installs: DataFrame) -> DataFrame:
    """Daily purchase, priced, attributed and unmatched revenue side by side."""
    priced = (
        staged.where(F.col("price_usd").isNotNull())
        .groupBy("player_id", "country_code", "date_utc")
        .agg(
            F.sum("price_usd").alias("priced"),
            F.sum(F.when(is_event(PURCHASE), F.col("price_usd"))).alias("purchase"),
        )
    )
    inst = installs.select("player_id", F.col("install_country").alias("country_code"), "install_date")
    matches = (
        priced.join(inst, ["player_id", "country_code"], "left")
        .groupBy("player_id", "country_code", "date_utc", "priced", "purchase")
        .agg(F.count(F.when(F.col("date_utc") >= F.col("install_date"), 1)).alias("pairs"))
    )
    return matches.groupBy("date_utc").agg(
        F.coalesce(F.sum("purchase"), F.lit(0)).cast("decimal(30,2)").alias("purchase_revenue"),
        F.sum("priced").cast("decimal(30,2)").alias("priced_revenue"),
        F.coalesce(F.sum(F.col("priced") * F.col("pairs")), F.lit(0)).cast("decimal(30,2)").alias("attributed_revenue"),
        F.coalesce(F.sum(F.when(F.col("pairs") == 0, F.col("priced"))), F.lit(0)).cast("decimal(30,2)")
        .alias("unmatched_revenue"),
    )


def cost_per_install(installs: DataFrame, spend: DataFrame) -> DataFrame:
    """Spend per distinct installed player for every install date, source and country."""
    players = (
        installs.where(F.col("install_date").isNotNull())
        .select("install_date", "media_source", F.col("install_country").alias("country"), "player_id")
        .groupBy(*COHORT_KEYS, "player_id").agg(F.lit(1).alias("one"))
        .groupBy(*COHORT_KEYS).agg(F.count("player_id").alias("installs"))
    )
    cost = spend.where(F.col("install_date").isNotNull()).groupBy(*COHORT_KEYS).agg(
        F.sum("spend").alias("spend"), F.lit(1).alias("has_lines")
    )
    parts = players.select(*COHORT_KEYS, "installs", F.lit(None).cast("decimal(20,2)").alias("spend")).unionByName(
        cost.select(*COHORT_KEYS, F.lit(None).cast("bigint").alias("installs"), F.col("spend").cast("decimal(20,2)"))
    )
    merged = parts.groupBy(*COHORT_KEYS).agg(
        F.coalesce(F.sum("installs"), F.lit(0)).cast("bigint").alias("installs"),
        F.sum("spend").cast("decimal(20,2)").alias("spend"),
    )
    cpi = rounded_ratio(
        F.col("spend"), F.col("installs").cast("decimal(20,0)"), numerator_scale=2, denominator_scale=0,
        digits=4, result_type="decimal(20,4)",
    )
    return merged.select(*COHORT_KEYS, "installs", "spend", cpi.alias("cpi"))


def normalized_label(label) -> F.Column:
    """A media source label without surrounding white space, lower-cased."""
    return F.lower(F.regexp_replace(label, r"^\s+|\s+$", ""))


def media_source_label_variants(installs: DataFrame, spend: DataFrame) -> DataFrame:
    """Normal forms of media source labels that more than one raw spelling carries."""
    labels = (
        installs.groupBy(F.col("media_source").alias("label")).agg(F.count(F.lit(1)).alias("i"))
        .select("label", "i", F.lit(0).cast("bigint").alias("s"))
        .unionByName(
            spend.groupBy(F.col("media_source").alias("label")).agg(F.count(F.lit(1)).alias("s"))
            .select("label", F.lit(0).cast("bigint").alias("i"), "s")
        )
        .where(F.col("label").isNotNull())
        .groupBy("label").agg(F.sum("i").alias("i"), F.sum("s").alias("s"))
    )
    return (
        labels.groupBy(normalized_label(F.col("label")).alias("normalized"))
        .agg(
            F.array_sort(F.collect_list("label")).alias("labels"),
            F.sum("i").cast("bigint").alias("install_rows"),
            F.sum("s").cast("bigint").alias("spend_lines"),
        )
        .where(F.size("labels") >= 2)
    )


# Reference SQL (DuckDB dialect) for the marketing reports, over the raw tables.
def _tenths(revenue: str, spend: str) -> str:
    """ROAS in tenths of a percent, halves away from zero, as exact integer arithmetic."""
    return (f"sign({revenue}) * ((2000 * abs(CAST({revenue} * 100 AS HUGEINT)) + CAST({spend} * 100 AS HUGEINT))"
            f" // (2 * CAST({spend} * 100 AS HUGEINT))) / 10.0")


ROAS_CURVE_DENSE_SQL = "WITH cohorts AS (SELECT * FROM fct_marketing_roas_cohort), ev AS (" + STAGED_EVENTS_SQL + """),
spans AS (
    SELECT install_date, media_source, country, max(total_spend) AS total_spend,
        least(90, date_diff('day', install_date, (SELECT max(date_utc) FROM ev))) AS top
    FROM cohorts GROUP BY ALL
),
grid AS (SELECT s.*, unnest(range(0, top + 1)) AS days_since_install FROM spans s WHERE top >= 0),
filled AS (
    SELECT g.install_date, g.media_source, g.country, g.days_since_install, g.total_spend,
        coalesce((SELECT c.cumulative_revenue FROM cohorts c
                  WHERE c.install_date = g.install_date AND c.media_source = g.media_source AND c.country = g.country
                    AND c.days_since_install <= g.days_since_install
                  ORDER BY c.days_since_install DESC LIMIT 1), 0) AS cumulative_revenue
    FROM grid g
)
SELECT install_date, media_source, country, days_since_install, cumulative_revenue, total_spend,
    CASE WHEN total_spend > 0 THEN """ + _tenths("cumulative_revenue", "total_spend") + """ END AS roas_percentage
FROM filled
"""

ROAS_DASHBOARD_SPEND_WEIGHTED_SQL = "WITH dense AS (" + ROAS_CURVE_DENSE_SQL + "), ev AS (" + STAGED_EVENTS_SQL + \
    "), sp AS (" + STAGED_SPEND_SQL + """),
sources AS (
    SELECT media_source FROM dense WHERE install_date = DATE '2024-07-01'
    UNION SELECT media_source FROM sp WHERE install_date = DATE '2024-07-01'
),
agg AS (
    SELECT s.media_source,
        coalesce((SELECT sum(cumulative_revenue) FROM dense d WHERE d.media_source = s.media_source
                  AND d.install_date = DATE '2024-07-01' AND d.days_since_install = 7), 0) AS r7,
        coalesce((SELECT sum(cumulative_revenue) FROM dense d WHERE d.media_source = s.media_source
                  AND d.install_date = DATE '2024-07-01' AND d.days_since_install = 30), 0) AS r30,
        coalesce((SELECT sum(cumulative_revenue) FROM dense d WHERE d.media_source = s.media_source
                  AND d.install_date = DATE '2024-07-01' AND d.days_since_install = 90), 0) AS r90,
        (SELECT sum(spend) FROM sp WHERE sp.media_source = s.media_source AND sp.install_date = DATE '2024-07-01') AS spend,
        (SELECT max(date_utc) FROM ev) AS last_day
    FROM sources s
)
SELECT media_source,
    CASE WHEN spend > 0 AND DATE '2024-07-01' + 7 <= last_day THEN """ + _tenths("r7", "spend") + """ END AS d7,
    CASE WHEN spend > 0 AND DATE '2024-07-01' + 30 <= last_day THEN """ + _tenths("r30", "spend") + """ END AS d30,
    CASE WHEN spend > 0 AND DATE '2024-07-01' + 90 <= last_day THEN """ + _tenths("r90", "spend") + """ END AS d90
FROM agg
"""

PAYBACK_AGE_SQL = """WITH cohorts AS (SELECT * FROM fct_marketing_roas_cohort)
SELECT install_date, media_source, country, max(total_spend) AS total_spend,
    min(days_since_install) FILTER (WHERE roas_percentage >= 100) AS payback_day,
    max(days_since_install) AS last_age, arg_max(roas_percentage, days_since_install) AS last_roas
FROM cohorts WHERE total_spend > 0 GROUP BY ALL
"""

WEEKLY_ROAS_ROLLUP_SQL = STAGED_TABLES_SQL + """,
pairs AS (
    SELECT i.install_date, i.media_source, date_diff('day', i.install_date, e.date_utc) AS age, e.price_usd
    FROM stg_events e JOIN stg_installs i
      ON e.player_id = i.player_id AND e.country_code = i.install_country AND e.date_utc >= i.install_date
    WHERE e.price_usd IS NOT NULL
),
keys AS (
    SELECT date_trunc('week', install_date)::DATE AS week_start, media_source FROM stg_installs WHERE install_date IS NOT NULL
    UNION SELECT date_trunc('week', install_date)::DATE, media_source FROM stg_spend WHERE install_date IS NOT NULL
    UNION SELECT date_trunc('week', install_date)::DATE, media_source FROM pairs
),
agg AS (
    SELECT k.week_start, k.media_source,
        (SELECT count(*) FROM stg_installs i WHERE date_trunc('week', i.install_date)::DATE = k.week_start
            AND i.media_source = k.media_source) AS installs,
        coalesce((SELECT sum(spend) FROM stg_spend s WHERE date_trunc('week', s.install_date)::DATE = k.week_start
            AND s.media_source = k.media_source), 0) AS spend,
        coalesce((SELECT sum(price_usd) FROM pairs p WHERE date_trunc('week', p.install_date)::DATE = k.week_start
            AND p.media_source = k.media_source AND p.age <= 7), 0) AS revenue_d7,
        coalesce((SELECT sum(price_usd) FROM pairs p WHERE date_trunc('week', p.install_date)::DATE = k.week_start
            AND p.media_source = k.media_source AND p.age <= 30), 0) AS revenue_d30
    FROM keys k
)
SELECT *, CASE WHEN spend > 0 THEN """ + _tenths("revenue_d7", "spend") + """ END AS roas_d7,
    CASE WHEN spend > 0 THEN """ + _tenths("revenue_d30", "spend") + """ END AS roas_d30
FROM agg
"""

SPEND_WITHOUT_REVENUE_SQL = "WITH cohorts AS (SELECT * FROM fct_marketing_roas_cohort), sp AS (" + STAGED_SPEND_SQL + \
    "), inst AS (" + STAGED_INSTALLS_SQL + """)
SELECT s.install_date, s.media_source, s.country, sum(s.spend) AS total_spend,
    (SELECT count(*) FROM inst i WHERE i.install_date = s.install_date AND i.media_source = s.media_source
        AND i.install_country = s.country) AS installs
FROM sp s
WHERE s.install_date IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM cohorts c WHERE c.install_date = s.install_date AND c.media_source = s.media_source
      AND c.country = s.country)
GROUP BY s.install_date, s.media_source, s.country
"""

UNATTRIBUTED_REVENUE_SQL = STAGED_TABLES_SQL + """,
tagged AS (
    SELECT e.price_usd, CASE
        WHEN EXISTS (SELECT 1 FROM stg_installs i WHERE i.player_id = e.player_id AND i.install_country = e.country_code
                     AND i.install_date <= e.date_utc) THEN 'attributed'
        WHEN NOT EXISTS (SELECT 1 FROM stg_installs i WHERE i.player_id = e.player_id) THEN 'no_install'
        WHEN NOT EXISTS (SELECT 1 FROM stg_installs i WHERE i.player_id = e.player_id
                         AND i.install_country = e.country_code) THEN 'country_mismatch'
        ELSE 'before_install' END AS reason
    FROM stg_events e WHERE e.price_usd IS NOT NULL
)
SELECT reason, count(*) AS events, sum(price_usd) AS revenue FROM tagged GROUP BY reason
"""

REVENUE_RECONCILIATION_SQL = STAGED_TABLES_SQL + """,
ev AS (
    SELECT e.*, (SELECT count(*) FROM stg_installs i WHERE i.player_id = e.player_id
                 AND i.install_country = e.country_code AND i.install_date <= e.date_utc) AS pairs
    FROM stg_events e WHERE e.price_usd IS NOT NULL
)
SELECT date_utc, coalesce(sum(price_usd) FILTER (WHERE event_name = 'purchase'), 0) AS purchase_revenue,
    sum(price_usd) AS priced_revenue, sum(price_usd * pairs) AS attributed_revenue,
    coalesce(sum(price_usd) FILTER (WHERE pairs = 0), 0) AS unmatched_revenue
FROM ev GROUP BY date_utc
"""

COST_PER_INSTALL_SQL = STAGED_TABLES_SQL + """,
keys AS (
    SELECT install_date, media_source, install_country AS country FROM stg_installs WHERE install_date IS NOT NULL
    UNION SELECT install_date, media_source, country FROM stg_spend WHERE install_date IS NOT NULL
),
agg AS (
    SELECT k.*,
        (SELECT count(DISTINCT player_id) FROM stg_installs i WHERE i.install_date = k.install_date
            AND i.media_source = k.media_source AND i.install_country = k.country) AS installs,
        (SELECT sum(spend) FROM stg_spend s WHERE s.install_date = k.install_date
            AND s.media_source = k.media_source AND s.country = k.country) AS spend
    FROM keys k
)
SELECT *, CASE WHEN installs > 0 AND spend IS NOT NULL THEN
    sign(spend) * ((2 * abs(CAST(spend * 100 AS HUGEINT)) * 100 + installs) // (2 * installs)) / 10000.0 END AS cpi
FROM agg
"""

MEDIA_SOURCE_LABEL_VARIANTS_SQL = STAGED_TABLES_SQL + """,
labels AS (
    SELECT media_source AS label, count(*) AS i, 0 AS s FROM stg_installs GROUP BY 1
    UNION ALL SELECT media_source, 0, count(*) FROM stg_spend GROUP BY 1
),
per_label AS (SELECT label, sum(i) AS i, sum(s) AS s FROM labels WHERE label IS NOT NULL GROUP BY label)
SELECT lower(regexp_replace(label, '^\\s+|\\s+$', '', 'g')) AS normalized,
    list_sort(list(label)) AS labels, sum(i) AS install_rows, sum(s) AS spend_lines
FROM per_label GROUP BY 1 HAVING count(*) >= 2
"""
