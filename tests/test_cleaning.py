"""Clean copies of the raw tables, against rules applied row by row in plain Python."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import multiset, spark_rows

from arenalytics import schemas as S
from arenalytics.functions.parsing import day_first_date
from arenalytics.plans.cleaning import clean_raw_tables
from arenalytics.sources import tables as TB


def main_spellings(installs, spend):
    counts = Counter(r.media_source for r in installs + spend if r.media_source is not None)
    best = {}
    for label in sorted(counts):
        normal = label.strip().lower()
        if normal not in best or counts[label] > counts[best[normal]]:
            best[normal] = label
    return {label: best[label.strip().lower()] for label in counts}


@pytest.mark.parametrize("rows", ["sf001", "odd"])
def test_clean_copies_follow_the_rules_and_stay_clean(spark, request, tmp_path, rows):
    folder, once, twice = request.getfixturevalue(rows), str(tmp_path / "once"), str(tmp_path / "twice")
    report = {r.table_name: r[1:] for r in clean_raw_tables(spark, folder, once).collect()}
    installs = TB.read_raw_installs(spark, folder).withColumn("day", day_first_date(F.col("install_date"))).collect()
    spend = TB.read_raw_spend(spark, folder).collect()
    main = main_spellings(installs, spend)

    first = {}
    for r in installs:
        if r.day is not None:
            key = (r.day, r.media_source, r.install_country, r.install_date)
            first[r.player_id] = min(key, first.get(r.player_id, key))
    expected = [(date, country, player, main[source]) for player, (_, source, country, date) in first.items()]
    got = TB.read_raw_installs(spark, once)
    assert multiset(spark_rows(got, S.RAW_INSTALLS_SCHEMA.fieldNames())) == multiset(expected)
    changed = sum(main[source] != source for _, source, _, _ in first.values())
    assert report[S.RAW_INSTALLS] == (len(installs), len(first), changed)

    lines = [(r.date_utc, main[r.media_source], r.country, r.spend) for r in spend]
    assert multiset(spark_rows(TB.read_raw_spend(spark, once), S.RAW_SPEND_SCHEMA.fieldNames())) == multiset(lines)
    assert report[S.RAW_SPEND] == (len(spend), len(spend), sum(main[r.media_source] != r.media_source for r in spend))

    events = TB.read_raw_events(spark, folder)
    distinct = events.drop("loaded_at").distinct().count()
    assert report[S.RAW_EVENTS] == (events.count(), distinct, 0)
    assert TB.read_raw_events(spark, once).schema == events.schema

    again = {r.table_name: r[1:] for r in clean_raw_tables(spark, once, twice).collect()}
    assert all(rows_in == rows_out and relabelled == 0 for rows_in, rows_out, relabelled in again.values())
