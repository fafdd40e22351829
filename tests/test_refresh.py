"""The complete refresh: late events, restarts and partitions that stay unwritten."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from arenalytics import schemas as S
from arenalytics.operators.incremental import table_drift
from arenalytics.plans import runs
from arenalytics.plans.refresh import refresh_changed_facts
from arenalytics.sources import tables as TB
from arenalytics.sources.filesystem import FileSystem
from arenalytics.sources.warehouse import Warehouse

CUT = dt.datetime(2024, 10, 21, tzinfo=dt.timezone.utc)
TABLES = (S.STG_EVENTS, *runs.FACT_TABLES)


def early_source(spark, folder, out, arrived):
    """The raw tables with only the events that meet ``arrived``."""
    TB.read_raw_events(spark, folder).where(arrived).write.parquet(TB.table_path(out, S.RAW_EVENTS))
    for name in (S.RAW_INSTALLS, S.RAW_SPEND):
        TB.read_table(spark, folder, name).write.parquet(TB.table_path(out, name))
    return out


def stored(spark, warehouse, name):
    return Warehouse(spark, warehouse).read(name, runs.LAYOUT[name][0])


def assert_like_full_build(spark, warehouse, full):
    for name in TABLES:
        drift = table_drift(stored(spark, warehouse, name), stored(spark, full, name)).first()
        assert (drift.missing_rows, drift.extra_rows) == (0, 0), (name, drift)


def files(spark, warehouse, name):
    fs, root = FileSystem(spark), f"{warehouse}/{name}"
    return {part: tuple(sorted(fs.children(f"{root}/{part}"))) for part in fs.children(root) if "=" in part}


@pytest.mark.parametrize("rows", ["sf001", "odd"])
def test_refresh_equals_a_full_build(spark, request, tmp_path, rows):
    folder = request.getfixturevalue(rows)
    early = early_source(spark, folder, str(tmp_path / "early"), F.col("loaded_at") < F.lit(CUT))
    live, full = str(tmp_path / "live"), str(tmp_path / "full")
    before = {r.table_name: r.rows for r in runs.run_all_models(spark, early, live).collect()}
    runs.run_all_models(spark, folder, full)
    report = refresh_changed_facts(spark, folder, live).collect()
    assert_like_full_build(spark, live, full)
    assert {r.table_name for r in report} == set(runs.FACT_TABLES)
    assert all(r.rows - r.new_rows + r.old_rows == before[r.table_name] and r.new_rows > 0 for r in report)
    held = {name: files(spark, live, name) for name in TABLES}
    again = refresh_changed_facts(spark, folder, live).collect()
    assert all((r.new_rows, r.old_rows) == (0, 0) for r in again)
    assert held == {name: files(spark, live, name) for name in TABLES}


class Stopped(Exception):
    pass


def test_unfinished_warehouse_is_refused(spark, tmp_path):
    with pytest.raises(ValueError, match="no finished full build"):
        refresh_changed_facts(spark, str(tmp_path), str(tmp_path / "live"))
