"""Predictive and audit reports: payer propensity, churn risk, segments, skill, ROAS forecasts, coin ledger.

Learning uses Spark ML estimators, so features, fitting and scoring stay
distributed; every feature table is one row per player built with grouped
aggregations.
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenalytics.functions.events import CLAIM, CLOSE, FINISH, JOIN, PURCHASE, REFUND, SESSION, is_event
from arenalytics.functions.measures import roas_percentage
from arenalytics.operators.players import first_installs
from arenalytics.operators.roas import COHORT_KEYS
from arenalytics.operators.sequence import with_previous
from arenalytics.session import scratch_path

HOLDOUT_FROM = _dt.date(2024, 9, 1)

DAY_FEATURES = ("events", "sessions", "joins", "finishes", "claims", "purchases", "ad_views", "level_ups")


def _day_feature_conditions() -> dict[str, F.Column]:
    """Install-day event counts used as features, by event kind."""
    return {
        "events": F.lit(True),
        "sessions": is_event(SESSION),
        "joins": is_event(JOIN),
        "finishes": is_event(FINISH),
        "claims": is_event(CLAIM),
        "purchases": is_event(PURCHASE),
        "ad_views": is_event("adImpression"),
        "level_ups": is_event("levelUp"),
    }


def _probability_of_one(col: str = "probability") -> F.Column:
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col(col))[1]


def _logistic(features: list[str]):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def _stored(rows: DataFrame, label: str) -> DataFrame:
    """The rows written to the shared scratch folder and read again, so that every pass of a fit reads only them."""
    path = scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def player_day_features(staged: DataFrame) -> DataFrame:
    """Event counts, level, spend, play time and balance per player and date."""
    price = F.when(is_event(PURCHASE), F.col("price_usd"))
    return staged.where(F.col("player_id").isNotNull() & F.col("date_utc").isNotNull()).groupBy(
        "player_id", "date_utc"
    ).agg(
        *[F.count(F.when(cond, 1)).alias(name) for name, cond in _day_feature_conditions().items()],
        F.coalesce(F.max("level"), F.lit(0)).alias("max_level"),
        F.coalesce(F.sum(price), F.lit(0)).cast("double").alias("revenue"),
        F.coalesce(F.sum(F.when(is_event(FINISH), F.col("play_duration"))), F.lit(0.0)).alias("play_seconds"),
        F.coalesce(F.max("balance_before"), F.lit(0)).cast("double").alias("max_balance"),
        F.count(F.when(price > 0, 1)).alias("paid"),
    )


def install_day_features(days: DataFrame, installs: DataFrame) -> DataFrame:
    """Per installed player: behaviour on the install date only, from :func:`player_day_features`."""
    day = days.drop("paid").withColumnRenamed("date_utc", "install_date")
    out = first_installs(installs).join(day, ["player_id", "install_date"], "left").na.fill(
        0, subset=[*DAY_FEATURES, "max_level"]
    ).na.fill(0.0, subset=["revenue", "play_seconds", "max_balance"])
    return out.withColumn("organic", F.when(F.col("media_source") == "Organic", 1.0).otherwise(0.0))


def payer_labels(days: DataFrame, installs: DataFrame, horizon_days: int = 30) -> DataFrame:
    """1 when the player buys (price > 0) between 1 and ``horizon_days`` days after install."""
    first = first_installs(installs)
    paid = (
        days.where(F.col("paid") > 0)
        .join(first.select("player_id", "install_date"), "player_id")
        .where(F.datediff(F.col("date_utc"), F.col("install_date")).between(1, horizon_days))
        .select("player_id").distinct().withColumn("label", F.lit(1))
    )
    return first.select("player_id").join(paid, "player_id", "left").select(
        "player_id", F.coalesce(F.col("label"), F.lit(0)).cast("int").alias("label")
    )


def payer_propensity(staged: DataFrame, installs: DataFrame, holdout_from: _dt.date = HOLDOUT_FROM) -> DataFrame:
    """Probability that a newly installed player pays within 30 days, from install-day behaviour.

    A logistic regression is fitted on players installed before
    ``holdout_from`` and scores the players installed on or after it.
    """
    features = [*DAY_FEATURES, "max_level", "revenue", "play_seconds", "max_balance", "organic"]
    days = _stored(player_day_features(staged), "player-days")
    data = install_day_features(days, installs).join(payer_labels(days, installs), "player_id")
    data = _stored(data.select(
        "player_id", "install_date", "label", *[F.log1p(F.col(c).cast("double")).alias(c) for c in features]
    ), "payer-features")
    train = data.where(F.col("install_date") < F.lit(holdout_from))
    held = data.where(F.col("install_date") >= F.lit(holdout_from))
    model = _logistic(features).fit(train.withColumn("label", F.col("label").cast("double")))
    return model.transform(held).select(
        "player_id", F.col("label").cast("int"), _probability_of_one().alias("probability")
    )


def activity_features(days: DataFrame, as_of, window_days: int = 28) -> DataFrame:
    """Per player active in the ``window_days`` up to ``as_of``: recency, frequency, play and spend.

    Takes :func:`player_day_features`.
    """
    recent = days.where((F.col("date_utc") <= as_of) & (F.col("date_utc") > F.date_sub(as_of, window_days)))
    return recent.groupBy("player_id").agg(
        F.datediff(as_of, F.max("date_utc")).alias("days_since_last_active"),
        F.count(F.lit(1)).alias("active_days_28d"),
        F.sum("joins").alias("matches_28d"),
        F.sum("events").alias("events_28d"),
        F.round(F.sum("revenue"), 2).alias("revenue_28d"),
        F.max("max_level").alias("max_level"),
    )


def churn_risk(staged: DataFrame, installs: DataFrame, horizon_days: int = 14) -> DataFrame:
    """Risk that a currently active player stops playing within ``horizon_days``.

    Trained on a snapshot ``horizon_days`` before the latest date (label: no
    activity in the following ``horizon_days``) and applied at the latest date.
    """
    days = _stored(player_day_features(staged), "player-days")
    last = days.agg(F.max("date_utc")).scalar()
    past = F.date_sub(last, horizon_days)
    features = ["days_since_last_active", "active_days_28d", "matches_28d", "events_28d", "revenue_28d",
                "max_level", "tenure_days"]
    first = first_installs(installs).select("player_id", "install_date")

    def with_tenure(df, as_of):
        return df.join(first, "player_id", "left").withColumn(
            "tenure_days", F.coalesce(F.datediff(as_of, F.col("install_date")), F.lit(0)).cast("double")
        )

    later = (
        days.where((F.col("date_utc") > past) & (F.col("date_utc") <= last))
        .select("player_id").distinct().withColumn("came_back", F.lit(1))
    )
    train = with_tenure(activity_features(days, past), past).join(later, "player_id", "left").withColumn(
        "label", F.when(F.col("came_back").isNull(), 1.0).otherwise(0.0)
    )
    current = with_tenure(activity_features(days, last), last)
    cast = [F.col(c).cast("double").alias(c) for c in features]
    model = _logistic(features).fit(_stored(train.select("player_id", "label", *cast), "churn-features"))
    scored = model.transform(current.select("player_id", *cast))
    return scored.select(
        "player_id", F.col("days_since_last_active").cast("int"), F.col("active_days_28d").cast("bigint"),
        F.col("matches_28d").cast("bigint"), F.col("revenue_28d"),
        _probability_of_one().alias("churn_probability"),
    )


def player_segments(staged: DataFrame, installs: DataFrame, k: int = 5, seed: int = 11) -> DataFrame:
    """Behavioural segments of players by k-means over standardized activity, match and spend features."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    per_player = staged.where(F.col("player_id").isNotNull()).groupBy("player_id").agg(
        F.count_distinct("date_utc").alias("active_days"),
        F.count(F.when(is_event(JOIN), 1)).alias("matches"),
        F.count(F.when(is_event(CLAIM) & (F.col("reward") > 0), 1)).alias("wins"),
        F.coalesce(F.sum(F.when(is_event(PURCHASE), F.col("price_usd"))), F.lit(0)).cast("double").alias("revenue"),
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.max("level"), F.lit(0)).alias("max_level"),
    )
    organic = first_installs(installs).select(
        "player_id", F.when(F.col("media_source") == "Organic", 1.0).otherwise(0.0).alias("organic")
    )
    data = per_player.join(organic, "player_id", "left").na.fill(0.0, subset=["organic"])
    features = ["active_days", "matches", "wins", "revenue", "events", "max_level", "organic"]
    data = _stored(data.select(
        "player_id", *features, *[F.log1p(F.col(c).cast("double")).alias(f"f_{c}") for c in features]
    ), "segment-features")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=[f"f_{c}" for c in features], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed),
    ])
    return pipeline.fit(data).transform(data).select(
        "player_id", F.col("segment").cast("int"), *[F.col(c) for c in features]
    )


def player_skill_rating(
    staged: DataFrame, round_days: int = 7, k_factor: float = 32.0, start: float = 1500.0
) -> DataFrame:
    """Elo-style skill ratings updated room by room, in rounds of ``round_days`` days.

    In each round every closed room with at least two ranked players scores
    each player against the mean rating of the others in the room
    (expected = logistic of the rating gap, actual = share of others beaten,
    ties counting half), so no player pairs are materialised. A round moves a
    rating by the factor times its surprises, damped by how far its own games
    would have corrected it on the way; so someone with hundreds of games in a
    round settles where game-by-game updates do. Ratings carry from
    round to round; the lineage is cut with ``checkpoint()`` after every round.
    """
    seats = (
        staged.where(is_event(CLOSE) & F.col("player_id").isNotNull() & F.col("room_id").isNotNull()
                     & F.col("position").isNotNull() & F.col("timestamp_utc").isNotNull())
        .groupBy("room_id", "player_id")
        .agg(F.min("position").alias("position"), F.max("timestamp_utc").alias("closed"))
    )
    room_size = seats.groupBy("room_id").agg(F.count(F.lit(1)).alias("n"), F.min("closed").alias("room_closed"))
    seats = seats.join(room_size.where(F.col("n") >= 2), "room_id")
    behind = F.rank().over(Window.partitionBy("room_id").orderBy("position")) - 1
    tied = F.count(F.lit(1)).over(Window.partitionBy("room_id", "position")) - 1
    seats = seats.withColumn("actual", 1 - (behind + tied / 2) / (F.col("n") - 1))
    first_day = seats.agg(F.min(F.to_date("room_closed"))).first()[0]
    if first_day is None:
        return staged.sparkSession.createDataFrame([], "player_id string, rating double, games bigint, rounds int")
    seats = seats.withColumn(
        "round", F.floor(F.datediff(F.to_date("room_closed"), F.lit(first_day)) / F.lit(round_days)).cast("int")
    )
    seats = seats.checkpoint()
    last_round = seats.agg(F.max("round")).first()[0]
    ratings = seats.select("player_id").distinct().select(
        "player_id", F.lit(start).alias("rating"), F.lit(0).cast("bigint").alias("games")
    )
    slope = math.log(10) / 400  # of the logistic curve, per rating point
    for r in range(last_round + 1):
        games = seats.where(F.col("round") == r).join(ratings, "player_id")
        rooms = games.groupBy("room_id").agg(F.sum("rating").alias("room_sum"))
        scored = games.join(rooms, "room_id").withColumn(
            "others", (F.col("room_sum") - F.col("rating")) / (F.col("n") - 1)
        ).withColumn(
            "expected", 1.0 / (1.0 + F.pow(F.lit(10.0), (F.col("others") - F.col("rating")) / 400.0))
        )
        delta = scored.groupBy("player_id").agg(
            (k_factor * F.sum(F.col("actual") - F.col("expected"))
             / (1 + k_factor * slope * F.sum(F.col("expected") * (1 - F.col("expected"))))).alias("delta"),
            F.count(F.lit(1)).alias("played"),
        )
        ratings = ratings.join(delta, "player_id", "left").select(
            "player_id",
            (F.col("rating") + F.coalesce(F.col("delta"), F.lit(0.0))).alias("rating"),
            (F.col("games") + F.coalesce(F.col("played"), F.lit(0))).alias("games"),
        )
        ratings = ratings.checkpoint()
    return ratings.select("player_id", "rating", "games", F.lit(last_round + 1).alias("rounds"))


def predict_cohort_d90_roas(dense: DataFrame, horizon: int = 90, pooled_weight: int = 30) -> DataFrame:
    """Forecast day-90 ROAS of cohorts younger than ``horizon`` days from older cohorts' curves.

    For each media source and age a, mature cohorts give a growth multiple
    sum(revenue at ``horizon``) / sum(revenue at a); a young cohort's
    forecast is its latest cumulative revenue times the multiple at its age,
    over its spend. A source's own multiple is averaged with that of all sources,
    which weighs as much as ``pooled_weight`` mature cohorts.
    """
    latest = dense.groupBy(*COHORT_KEYS).agg(F.max("days_since_install").alias("age"))
    at_age = dense.join(latest, [*COHORT_KEYS], "inner")
    mature = latest.where(F.col("age") >= horizon).select(*COHORT_KEYS)
    end = dense.where(F.col("days_since_install") == horizon).select(
        *COHORT_KEYS, F.col("cumulative_revenue").alias("end_revenue")
    )
    curves = dense.join(mature, list(COHORT_KEYS), "left_semi").join(end, list(COHORT_KEYS)).where(
        F.col("days_since_install") < horizon
    )
    by_source = curves.groupBy("media_source", "days_since_install").agg(
        F.sum("end_revenue").alias("end_sum"), F.sum("cumulative_revenue").alias("now_sum"), F.count(F.lit(1)).alias("n")
    )
    pooled = curves.groupBy("days_since_install").agg(
        F.sum("end_revenue").alias("end_all"), F.sum("cumulative_revenue").alias("now_all")
    )
    young = at_age.where((F.col("days_since_install") == F.col("age")) & (F.col("age") < horizon))
    joined = young.join(by_source, ["media_source", "days_since_install"], "left").join(
        pooled, "days_since_install", "left"
    )
    own = F.when(F.col("now_sum") > 0, F.col("end_sum") / F.col("now_sum")).cast("double")
    pooled = F.when(F.col("now_all") > 0, F.col("end_all") / F.col("now_all")).cast("double")
    multiple = F.coalesce((F.col("n") * own + pooled_weight * pooled) / (F.col("n") + pooled_weight), pooled)
    predicted = (F.col("cumulative_revenue").cast("double") * multiple)
    return joined.select(
        *COHORT_KEYS,
        F.col("age").cast("int").alias("observed_age"),
        F.col("cumulative_revenue"),
        F.col("total_spend"),
        roas_percentage(F.col("cumulative_revenue"), F.col("total_spend")).alias("observed_roas"),
        multiple.cast("double").alias("growth_multiple"),
        F.when(F.col("total_spend") > 0, F.round(predicted * 100 / F.col("total_spend").cast("double"), 1))
        .alias("predicted_d90_roas"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("mature_cohorts"),
    )


def coin_effect() -> F.Column:
    """Expected balance change caused by an event."""
    return (
        F.when(is_event(JOIN), -F.coalesce(F.col("entry_fee"), F.lit(0)))
        .when(is_event(CLAIM), F.col("coins_claimed"))
        .when(is_event(PURCHASE), F.col("coins_spent"))
        .when(is_event(REFUND), -F.col("coins_spent"))
        .otherwise(F.lit(0))
    )


def coin_ledger_audit(staged: DataFrame, tolerance: int = 0) -> DataFrame:
    """Per player, balance jumps between consecutive events that the events do not explain.

    For consecutive rows (by time, then balance) the next balance should
    equal this balance plus the event's effect (fee paid, coins claimed,
    coins bought). Repeated deliveries of an event count once. Rows are paired with
    :func:`~arenalytics.operators.sequence.with_previous`, so a very active
    player never lands in one task.

    Balances often jump a little, so jumps alone single nobody out.
    ``gain_score`` says how far a player's unexplained gain per transition lies above
    that of the others, in standard deviations of its logarithm: exploits come first.
    """
    rows = staged.where(
        F.col("player_id").isNotNull() & F.col("timestamp_utc").isNotNull() & F.col("balance_before").isNotNull()
    ).select(
        "player_id", "timestamp_utc", "balance_before", "event_name", "room_id", "purchase_id", coin_effect().alias("effect")
    ).distinct().select(
        "player_id", "timestamp_utc", "balance_before", F.coalesce("event_name", F.lit("")).alias("event_name"),
        F.coalesce("effect", F.lit(0)).cast("bigint").alias("effect"),
    )
    paired = with_previous(
        rows, "player_id", "timestamp_utc", ["timestamp_utc", "balance_before", "event_name", "effect"],
        tie_breakers=["balance_before", "event_name", "effect"],
    ).where(F.col("prev_balance_before").isNotNull())
    gap = F.col("balance_before") - (F.col("prev_balance_before") + F.col("prev_effect"))
    flagged = F.abs(gap) > tolerance
    players = _stored(paired.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count(F.when(flagged, 1)).alias("unexplained"),
        F.coalesce(F.sum(F.when(flagged & (gap > 0), gap)), F.lit(0)).cast("bigint").alias("unexplained_gain"),
        F.coalesce(F.sum(F.when(flagged & (gap < 0), -gap)), F.lit(0)).cast("bigint").alias("unexplained_loss"),
        F.max(F.abs(gap)).cast("bigint").alias("largest_jump"),
        F.min(F.when(flagged, F.col("timestamp_utc"))).alias("first_unexplained_time"),
    ).withColumn("unexplained_share", F.col("unexplained") / F.col("transitions")), "coin-ledger")
    gain = F.log1p(F.col("unexplained_gain") / F.col("transitions"))
    mean, spread = players.agg(F.avg(gain)).scalar(), players.agg(F.stddev_pop(gain)).scalar()
    return players.withColumn("gain_score", F.when(spread > 0, (gain - mean) / spread).otherwise(F.lit(0.0)))
