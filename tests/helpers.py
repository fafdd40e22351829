"""Shared test helpers: run reference SQL in DuckDB and compare row multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from collections import Counter
from decimal import Decimal
from functools import lru_cache

import duckdb
import plain_facts
import pyarrow as pa

from arenalytics.operators.staging import STAGED_EVENTS_SQL, STAGED_INSTALLS_SQL, STAGED_SPEND_SQL

RAW_TABLES = ("raw_events", "raw_installs_attribution_table", "raw_marketing_spend_table")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@lru_cache(maxsize=4)
def fact_tables(folder: str) -> dict[str, pa.Table]:
    """The fact tables in plain Python, from rows staged by the reference SQL."""

    def rows(sql: str) -> list[dict]:
        columns, found = duckdb_rows(sql, folder)
        return [dict(zip(columns, row, strict=True)) for row in found]

    events, installs, spend = (rows(s) for s in (STAGED_EVENTS_SQL, STAGED_INSTALLS_SQL, STAGED_SPEND_SQL))
    tables = {
        "fct_games": plain_facts.games(events), "daily_player": plain_facts.player_days(events),
        "fct_rooms": plain_facts.rooms(events), "fct_marketing_roas_cohort": plain_facts.cohorts(events, installs, spend),
    }
    return {name: pa.Table.from_pylist(table) for name, table in tables.items()}


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    if re.search(r"\b(fct_|daily_player\b)", sql):
        for name, table in fact_tables(folder).items():
            con.register(name, table)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (int, float, Decimal)):
        f = float(v)
        return round(f, 6) if abs(f) < 1e12 else float(f"{f:.12e}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(df, sql: str, folder: str, ignore: tuple[str, ...] = ()) -> None:
    """The Spark result and the reference SQL hold the same rows (as multisets)."""
    cols, expected = duckdb_rows(sql, folder)
    keep = [c for c in cols if c not in ignore]
    idx = [cols.index(c) for c in keep]
    exp = multiset([tuple(row[i] for i in idx) for row in expected])
    got = multiset(spark_rows(df, keep))
    missing = exp - got
    extra = got - exp
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
