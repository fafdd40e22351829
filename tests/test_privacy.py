"""Anonymised copies of all tables."""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import functions as F
from test_refresh import stored
from arenalytics.operators.incremental import table_drift
from arenalytics.plans.privacy import anonymise_inactive_players
from arenalytics.plans.refresh import refresh_changed_facts

SINCE = dt.date(2024, 7, 9)  # of the made-up players, a plays on after it; b and c don't


def test_secret_is_not_part_of_a_plan(spark):
    secret = spark.createDataFrame([("known-secret",)], "secret string").select("secret").scalar()
    hashed = spark.range(3).select(F.sha2(F.concat(secret, F.col("id").cast("string")), 256).alias("h"))
    hashed.collect()
    assert "known-secret" not in hashed._jdf.queryExecution().toString()
