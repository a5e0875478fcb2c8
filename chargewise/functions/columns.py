"""Column expressions: time arithmetic, amounts, calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970 of a zone-less timestamp, as a long.

    Range frames and time differences work on this integer so that no session
    time zone can shift them.
    """
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), col(ts))


def from_epoch_micros(us: str | Column) -> Column:
    """Inverse of :func:`epoch_micros`."""
    return F.timestamp_add("MICROSECOND", col(us), F.expr(_EPOCH))


def amount_or_zero(amount: str | Column = "transaction_amount") -> Column:
    return F.coalesce(col(amount), F.lit(0.0))


def log_amount(amount: str | Column = "transaction_amount") -> Column:
    """ln(1 + amount), a missing amount counting as 0."""
    return F.log1p(amount_or_zero(amount))


def label_as_int(label: str | Column = "has_cbk") -> Column:
    """1 for a chargeback, 0 for a clean payment, NULL when unknown."""
    return col(label).cast("int")


def hour_of_day(ts: str | Column = "transaction_date") -> Column:
    return F.hour(col(ts))


def weekday_monday0(ts: str | Column = "transaction_date") -> Column:
    """0 for Monday to 6 for Sunday."""
    return F.weekday(col(ts))


def weekday_name(ts: str | Column = "transaction_date") -> Column:
    """English weekday name such as 'Monday'."""
    return F.date_format(col(ts), "EEEE")


def minutes_between(later_us: Column, earlier_us: Column) -> Column:
    """Fractional minutes from one epoch-microsecond value to another."""
    return (later_us - earlier_us) / F.lit(float(MINUTE_US))


def zero_if_not_finite(c: Column) -> Column:
    """NULL, NaN and infinities become 0."""
    return F.when(c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(0.0)).otherwise(c)


def safe_ratio(num: Column, den: Column, when_zero: float | None = 0.0) -> Column:
    """num / den, with ``when_zero`` where the divisor is 0 or NULL."""
    fallback = F.lit(when_zero) if when_zero is not None else F.lit(None).cast("double")
    return F.when((den.isNull()) | (den == 0), fallback).otherwise(F.try_divide(num, den))


def with_calendar(df, ts: str = "transaction_date"):
    """Add ``hour``, ``weekday`` (Monday 0), ``weekday_name`` and ``date`` of a timestamp column."""
    return df.withColumns({"hour": hour_of_day(ts), "weekday": weekday_monday0(ts),
                           "weekday_name": weekday_name(ts), "date": F.to_date(col(ts))})
