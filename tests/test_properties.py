"""Properties of the core tables and the shape of their physical plans."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import multiset, spark_rows

from arenalytics.operators import incremental as INC
from arenalytics.operators.staging import stage_installs
from arenalytics.plans import jobs


def _rows(df):
    return multiset(spark_rows(df, [c for c in df.columns if c not in ("stg_created_date", "fct_created_date")]))


def test_wins_never_exceed_claims(spark, sf001):
    days = jobs.player_days_frame(spark, sf001)
    assert days.where(F.col("matches_won_reward") > F.col("matches_claimed")).count() == 0


def test_core_plans_have_no_python_udf_or_cartesian_product(spark, sf001):
    for job in (jobs.games_frame, jobs.player_days_frame, jobs.rooms_frame, jobs.roas_cohorts_frame,
                jobs.sessionize_player_events, jobs.claim_latency, jobs.coin_ledger_audit):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (job.__name__, bad)


def test_games_scan_pushes_the_event_filter(spark, sf001):
    plan = jobs.games_frame(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(event_name" in plan


def test_incremental_cutoff_prunes_stored_date_partitions(spark, tmp_path):
    from helpers import sf_dir

    from arenalytics import schemas as S
    from arenalytics.plans import runs
    from arenalytics.sources.warehouse import Warehouse

    warehouse = str(tmp_path / "warehouse")
    runs.run_all_models(spark, sf_dir("sf0.001"), warehouse)
    wh = Warehouse(spark, warehouse)
    merged = INC.touched_player_days(wh.read(S.DAILY_PLAYER, S.PLAYER_DAYS_SCHEMA),
                                     wh.read(S.STG_EVENTS, S.STAGED_EVENTS_SCHEMA))
    merged.write.format("noop").mode("overwrite").save()
    plan = merged._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines()
             if "FileScan parquet" in line and "event_name" in line and "PartitionFilters" in line]
    assert scans and all("date_utc" in line.split("PartitionFilters:")[1].split("]")[0] for line in scans)
