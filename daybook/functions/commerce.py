"""Business rules of the shop as column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Item and order statuses that mean "never paid": unpaid and the two closed-unpaid codes.
UNPAID_STATUSES = (0, -6, -7)
# Order statuses that mean the order was paid (paid, shipped, done, and the
# cancelled or refunded after payment codes).
PAID_ORDER_STATUSES = (1, 2, 3, -1, -2, -3)
# Sign-up channels per channel group: 1 and 2 form group 0, 3 and 4 group 1.
CHANNEL_GROUPS = {0: (1, 2), 1: (3, 4)}


def is_paid(status: Column) -> Column:
    """An item is paid unless its status is 0, -6 or -7 (other negatives count as paid)."""
    return ~status.isin(*UNPAID_STATUSES)


def channel_group(channel: Column, strict: bool = True) -> Column:
    """Channel group of a sign-up channel.

    With ``strict`` an out-of-range channel fails the job with an error naming
    it; otherwise it maps to NULL.
    """
    expr = F.when(channel.isin(*CHANNEL_GROUPS[0]), F.lit(0)).when(channel.isin(*CHANNEL_GROUPS[1]), F.lit(1))
    if strict:
        return expr.otherwise(F.raise_error(F.concat(
            F.lit("channel out of range for an active user: "), F.coalesce(channel.cast("string"), F.lit("NULL")))))
    return expr


def year_month(day: Column) -> Column:
    """``2015-03-09`` gives 201503."""
    return (F.year(day) * 100 + F.month(day)).cast("int")


def day_of_month(day: Column) -> Column:
    return F.dayofmonth(day).cast("int")


def day_start(day: dt.date) -> Column:
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def created_on(ts: Column, day: dt.date) -> Column:
    """``ts`` falls on ``day``, written as a range so Parquet scans can prune."""
    nxt = day + dt.timedelta(days=1)
    return (ts >= day_start(day)) & (ts < day_start(nxt))


def created_by_end_of(ts: Column, day: dt.date) -> Column:
    """``ts`` falls on ``day`` or earlier."""
    return ts < day_start(day + dt.timedelta(days=1))


def to_day(value) -> dt.date:
    """Accept a date or ISO text; reject anything that is not a real date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def yesterday(as_of: dt.date | None = None) -> dt.date:
    return (as_of or dt.date.today()) - dt.timedelta(days=1)
