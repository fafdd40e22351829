"""Reports over stored tables equal those made from the raw tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from arenalytics.plans import jobs, reports, runs

RUN_TS = dt.datetime(2024, 10, 29, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reports_equal_those_from_raw_tables(spark, request, tmp_path, folder):
    source, warehouse = request.getfixturevalue(folder), str(tmp_path / "warehouse")
    runs.run_all_models(spark, source, warehouse, RUN_TS)
    first = sorted(map(tuple, reports.refresh_reports(spark, warehouse, RUN_TS).collect()))
    assert [name for name, *_ in first] == [
        "daily_kpis", "payback_age", "player_win_rate", "roas_dashboard", "tournament_daily_stats",
    ]
    for name, rows, _ in first:
        stored, raw = spark.read.parquet(f"{warehouse}/{name}"), getattr(jobs, name)(spark, source)
        assert stored.count() == rows
        assert sorted(map(str, stored.select(raw.columns).collect())) == sorted(map(str, raw.collect()))
    again = reports.refresh_reports(spark, warehouse, RUN_TS + dt.timedelta(days=1))
    assert sorted(map(tuple, again.collect())) == first


def test_dashboard_reads_only_the_cohort_table(spark, sf001, tmp_path):
    jobs.build_roas_cohorts(spark, sf001, str(tmp_path), RUN_TS)
    dashboard = reports.roas_dashboard(spark, str(tmp_path))
    assert {path.split("/")[-2] for path in dashboard.inputFiles()} == {"fct_marketing_roas_cohort"}
    assert dashboard.where(F.col("d7").isNotNull()).count() > 0
