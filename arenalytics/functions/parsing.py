"""Conversions from the raw text columns to typed values.

Unreadable text becomes NULL instead of stopping the job; the not-null check
and the quarantine job report such rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wall-clock event time: date, a space or 'T', time, and up to six fraction digits.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
# Day-first calendar date with optional zero padding, such as 03/07/2024 or 3/7/2024.
DAY_FIRST_TEXT = r"^\d{1,2}/\d{1,2}/\d{4}\z"


def event_timestamp(text: Column) -> Column:
    """Read ISO-like text as a timestamp without zone; anything else is NULL."""
    return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))


def day_first_date(text: Column) -> Column:
    """Read ``d/M/yyyy`` text as a date; other forms and impossible dates are NULL."""
    return F.when(text.rlike(DAY_FIRST_TEXT), F.try_to_date(text, "d/M/yyyy"))


def zero_fill(column: Column) -> Column:
    """Replace NULL by 0."""
    return F.coalesce(column, F.lit(0))


def spend_cents(amount: Column) -> Column:
    """Round a double to cents, halves away from zero on its shortest decimal text.

    Spark converts a double to a decimal through its shortest text, so 2.675
    becomes 2.68. Values too large for ``decimal(10,2)`` become NULL.
    """
    return amount.try_cast("decimal(10,2)")


def resolve_run_ts(run_ts: _dt.datetime | None) -> _dt.datetime:
    """Build time stamped on output rows; the current UTC time when not given."""
    if run_ts is None:
        return _dt.datetime.now(_dt.timezone.utc)
    if run_ts.tzinfo is None:
        return run_ts.replace(tzinfo=_dt.timezone.utc)
    return run_ts


def audit_stamp(run_ts: _dt.datetime) -> Column:
    """The run's build time as a timestamp literal."""
    return F.lit(resolve_run_ts(run_ts)).cast("timestamp")
