"""Comparison of a stored table with a rebuilt one."""

from __future__ import annotations

from arenalytics.operators.incremental import table_drift

SCHEMA = "player string, games bigint, hours double, share double"


def drift(spark, stored, full):
    return tuple(table_drift(spark.createDataFrame(stored, SCHEMA), spark.createDataFrame(full, SCHEMA)).first())


def test_near_equal_doubles_match_on_both_sides_of_a_rounding_edge(spark):
    edge = 1.00000000050
    stored = [("a", 1, edge - 1e-13, 0.5), ("b", 1, 3.0, None), ("c", None, 0.0, 1.0)]
    full = [("a", 1, edge + 1e-13, 0.5), ("b", 1, 3.0 + 1e-12, None), ("c", None, 0.0, 1.0)]
    assert drift(spark, stored, full) == (3, 3, 0, 0)


def test_other_values_and_repeated_rows_count(spark):
    stored = [("a", 1, 1.0, 0.5), ("a", 1, 1.0, 0.5), ("b", 1, 3.0, None), (None, 2, None, 0.1), ("d", 1, 1.0, 1.0)]
    full = [("a", 1, 1.0, 0.5), ("b", 1, 3.00001, None), (None, 2, None, 0.1), ("d", 2, 1.0, 1.0), ("e", 1, 0.0, 0.0)]
    assert drift(spark, stored, full) == (5, 5, 3, 3)


def test_empty_tables(spark):
    assert drift(spark, [], []) == (0, 0, 0, 0)


def test_only_hashes_and_doubles_are_shuffled(spark):
    """A NULL in one column must not pass for a NULL in another."""
    schema = "player string, room string, hours double"
    stored, full = (spark.createDataFrame([row], schema) for row in (("a", None, 1.0), (None, "a", 1.0)))
    drift = table_drift(stored, full)
    shuffles = [line for line in drift._jdf.queryExecution().executedPlan().toString().split("\n") if "hashpartitioning" in line]
    assert shuffles and not [line for line in shuffles if "player" in line or "room" in line]
    assert tuple(drift.first()) == (1, 1, 1, 1)
