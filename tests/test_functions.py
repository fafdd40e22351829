"""Column helpers against exact Python arithmetic and hand-picked text cases."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from arenalytics.functions.measures import roas_percentage, rounded_ratio
from arenalytics.functions.parsing import day_first_date, event_timestamp, spend_cents


def test_roas_rounds_halves_away_from_zero_exactly(spark):
    rng = random.Random(1)
    pairs = [(Decimal(rng.randint(-10**6, 10**7)) / 100, Decimal(rng.randint(-50, 10**6)) / 100) for _ in range(3000)]
    # Ties on purpose: revenue * 1000 / spend lands exactly on a half.
    pairs += [(Decimal("28.75"), Decimal("100.00")), (Decimal("-28.75"), Decimal("100.00")),
              (Decimal("4.99"), Decimal("9985.00")), (Decimal("0.05"), Decimal("100.00")), (Decimal("1.00"), Decimal("0.00"))]
    df = spark.createDataFrame(pairs, "r decimal(30,2), s decimal(20,2)")
    got = [row[0] for row in df.select(roas_percentage(F.col("r"), F.col("s"))).collect()]
    for (r, s), value in zip(pairs, got):
        expected = None if s <= 0 else _half_away(r, s, 100, 1)
        assert value == expected, (r, s, value, expected)


def _half_away(num, den, multiplier, digits):
    """num * multiplier / den rounded to ``digits`` decimals, halves away from zero, exactly."""
    exact = Decimal(num) * multiplier / Decimal(den)
    scaled = abs(Decimal(num) * multiplier * 10**digits)
    q, rem = divmod(scaled, Decimal(den))
    if rem * 2 >= Decimal(den):
        q += 1
    value = q / Decimal(10**digits)
    return (-value if exact < 0 else value).quantize(Decimal(1).scaleb(-digits))


def test_cost_per_install_ratio_to_four_decimals(spark):
    rng = random.Random(2)
    rows = [(Decimal(rng.randint(-1000, 10**6)) / 100, rng.randint(0, 500)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "s decimal(20,2), n bigint")
    got = [r[0] for r in df.select(rounded_ratio(
        F.col("s"), F.col("n").cast("decimal(20,0)"), numerator_scale=2, denominator_scale=0, digits=4,
        result_type="decimal(20,4)")).collect()]
    for (s, n), value in zip(rows, got):
        expected = None if n <= 0 else _half_away(s, n, 1, 4)
        assert value == expected, (s, n, value, expected)


def test_text_parsing_edge_cases(spark):
    # Made-up raw text values covering every accepted and rejected form.
    rows = [
        ("2024-07-03 10:15:22.123456", "03/07/2024", 2.675),
        ("2024-07-03T10:15:22.1", "3/7/2024", -0.005),
        ("2024-07-03 10:15:22", "2024-07-03", None),
        ("2024-07-03 10:15:22.1234567", "31/02/2024", 1e12),
        ("not_a_time", " 3/7/2024", 0.125),
        ("", None, 29.78714492),
        (None, "1/12/2024", float("nan")),
    ]
    df = spark.createDataFrame(rows, "t string, d string, s double")
    got = [tuple(r) for r in df.select(event_timestamp(F.col("t")), day_first_date(F.col("d")),
                                        spend_cents(F.col("s"))).collect()]
    assert got == [
        (dt.datetime(2024, 7, 3, 10, 15, 22, 123456), dt.date(2024, 7, 3), Decimal("2.68")),
        (dt.datetime(2024, 7, 3, 10, 15, 22, 100000), dt.date(2024, 7, 3), Decimal("-0.01")),
        (dt.datetime(2024, 7, 3, 10, 15, 22), None, None),
        (None, None, None),
        (None, None, Decimal("0.13")),
        (None, None, Decimal("29.79")),
        (None, dt.date(2024, 12, 1), None),
    ]


def test_time_and_date_text_with_a_trailing_line_break_is_unreadable(spark):
    from arenalytics.functions.parsing import day_first_date, event_timestamp

    row = spark.createDataFrame([("2024-07-03 10:15:22\n", "3/7/2024\n")], "t string, d string").select(
        event_timestamp(F.col("t")).alias("t"), day_first_date(F.col("d")).alias("d")
    ).first()
    assert tuple(row) == (None, None)
