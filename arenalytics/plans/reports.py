"""Standing reports made from the stored tables of a warehouse, without reading raw data."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalytics import schemas as S
from arenalytics.functions.parsing import resolve_run_ts
from arenalytics.operators import gameplay, marketing, roas, store
from arenalytics.plans.jobs import DEFAULT_DASHBOARD_DATE
from arenalytics.plans.runs import LAYOUT, run_id_for
from arenalytics.sources.warehouse import Warehouse


def roas_dashboard(spark: SparkSession, warehouse_dir: str, install_date: _dt.date = DEFAULT_DASHBOARD_DATE) -> DataFrame:
    """The ROAS dashboard of one install date, read from the stored cohort table."""
    cohorts = Warehouse(spark, warehouse_dir).read(S.FCT_ROAS, S.ROAS_SCHEMA)
    return roas.roas_dashboard(cohorts, install_date, roas.DEFAULT_HORIZONS)


def refresh_reports(spark: SparkSession, warehouse_dir: str, run_ts: _dt.datetime | None = None) -> DataFrame:
    """Write the standing reports beside the stored tables they are made from, replacing earlier ones.

    Returns ``report_name``, ``rows`` and ``control_total``, the sum of the
    report's main figure, to compare one refresh with the next.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    run_id = run_id_for("reports", resolve_run_ts(run_ts))

    def stored(name: str) -> DataFrame:
        return warehouse.read(name, LAYOUT[name][0])

    reports = {
        "roas_dashboard": (roas_dashboard(spark, warehouse_dir), "d7"),
        "payback_age": (marketing.payback_age(stored(S.FCT_ROAS)), "total_spend"),
        "tournament_daily_stats": (gameplay.tournament_daily_stats(stored(S.FCT_ROOMS)), "house_margin"),
        "player_win_rate": (gameplay.player_win_rate(stored(S.FCT_GAMES)), "coins_won"),
        "daily_kpis": (store.daily_kpis(stored(S.STG_EVENTS), stored(S.STG_INSTALLS)), "revenue"),
    }
    totals = []
    for name, (report, figure) in reports.items():
        warehouse.publish(name, lambda report=report: report, run_id)
        totals.append(warehouse.read(name, report.schema).agg(
            F.lit(name).alias("report_name"), F.count(F.lit(1)).alias("rows"),
            F.sum(figure).cast("decimal(38,2)").alias("control_total"),
        ))
    return reduce(DataFrame.unionByName, totals)
