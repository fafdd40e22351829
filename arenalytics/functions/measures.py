"""Derived measures: balances, durations, time buckets and exact rounded ratios."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def epoch() -> Column:
    """1970-01-01 00:00 as a timestamp without zone."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def settled_balance(after_claim: Column, before: Column, fee: Column) -> Column:
    """Balance after a claim, else the join balance less the entry fee."""
    return F.coalesce(after_claim, before - fee)


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock timestamp.

    Whole seconds come from calendar parts of the timestamp without zone, so
    the result never depends on the session time zone or its daylight-saving
    rules; the sub-second part is unchanged by any zone offset (offsets are
    whole seconds).
    """
    whole_seconds = (
        F.unix_date(F.to_date(ts)).cast("bigint") * F.lit(86_400)
        + F.hour(ts) * F.lit(3_600) + F.minute(ts) * F.lit(60) + F.second(ts)
    )
    fraction = F.pmod(F.unix_micros(ts.cast("timestamp")), F.lit(MICROS_PER_SECOND))
    return whole_seconds * F.lit(MICROS_PER_SECOND) + fraction


def utc_wall_clock(instant: Column) -> Column:
    """A zoned timestamp as UTC wall-clock time, whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch())


def micros_between(start: Column, end: Column) -> Column:
    """``end - start`` in microseconds of wall-clock time; NULL if either is NULL."""
    return epoch_micros(end) - epoch_micros(start)


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in fractional seconds; NULL if either is NULL."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_SECOND))


def minutes_between(start: Column, end: Column) -> Column:
    """``end - start`` in fractional minutes; NULL if either is NULL, may be negative."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_MINUTE))


def bucket_start(ts: Column, width_micros: int) -> Column:
    """Start of the fixed-width bucket (aligned on the epoch) holding ``ts``."""
    return F.timestamp_add(
        "MICROSECOND", F.floor(epoch_micros(ts) / F.lit(width_micros)) * F.lit(width_micros), epoch()
    )


def is_full(players: Column, capacity: Column) -> Column:
    """1 when players reach or exceed capacity, otherwise 0 (also for NULL capacity)."""
    return F.when(players >= capacity, F.lit(1)).otherwise(F.lit(0))


def flag(condition: Column) -> Column:
    """1 where the condition holds, else 0."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def _integer_units(value: Column, scale: int) -> Column:
    return (value * F.lit(Decimal(10**scale))).cast("decimal(38,0)")


def rounded_ratio(
    numerator: Column,
    denominator: Column,
    *,
    numerator_scale: int,
    denominator_scale: int,
    digits: int,
    multiplier: int = 1,
    result_type: str,
) -> Column:
    """``numerator * multiplier / denominator`` rounded to ``digits``, halves away from zero.

    Both inputs are decimals with at most the given scales. The quotient is
    computed in exact integer arithmetic, so no intermediate rounding can move
    a value across a half. NULL unless the denominator is positive.
    """
    num = _integer_units(F.abs(numerator), numerator_scale) * F.lit(Decimal(multiplier))
    den = _integer_units(denominator, denominator_scale)
    shift = digits + denominator_scale - numerator_scale
    if shift >= 0:
        num = num * F.lit(Decimal(10**shift))
    else:
        den = den * F.lit(Decimal(10 ** (-shift)))
    twice = (num * F.lit(2) + den).cast("decimal(38,0)")
    two_den = (den * F.lit(2)).cast("decimal(38,0)")
    whole = ((twice - twice % two_den) / two_den).cast("decimal(38,0)")
    signed = F.when(numerator < 0, -whole).otherwise(whole)
    unit = F.lit(Decimal(1).scaleb(-digits)) if digits > 0 else F.lit(Decimal(1))
    return F.when(denominator > 0, (signed * unit).cast(result_type))


def roas_percentage(revenue: Column, spend: Column) -> Column:
    """Revenue as a percentage of spend, to one decimal; NULL unless spend > 0."""
    return rounded_ratio(
        revenue, spend, numerator_scale=2, denominator_scale=2, digits=1,
        multiplier=100, result_type="decimal(10,1)",
    )
