"""Calendar arithmetic on instants, pinned to UTC whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_midnight(date: Column) -> Column:
    """The instant of UTC midnight at the start of ``date``."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * 86400)


def months_back_midnight(ts: Column, months: int) -> Column:
    """UTC midnight of the date of ``ts`` moved back ``months`` calendar months (day clamped to month end)."""
    return utc_midnight(F.add_months(utc_date(ts), -months))


def utc_months_between(later: Column, earlier: Column) -> Column:
    """Months from ``earlier`` to ``later`` on the UTC calendar, Spark's rule rounded to 8 decimals.

    Whole months, plus the difference of day of month and time of day over a
    31-day month, except exactly whole when both days are equal or both are
    month ends.
    """
    def parts(ts: Column):
        day = utc_date(ts)
        return day, (F.unix_micros(ts) - F.unix_date(day).cast("long") * 86400 * 1000000) / 1e6
    d1, s1 = parts(later)
    d2, s2 = parts(earlier)
    whole = (F.year(d1) - F.year(d2)) * 12 + (F.month(d1) - F.month(d2))
    same_day = (F.dayofmonth(d1) == F.dayofmonth(d2)) | ((F.last_day(d1) == d1) & (F.last_day(d2) == d2))
    fraction = ((F.dayofmonth(d1) - F.dayofmonth(d2)) * 86400 + (s1 - s2)) / (31.0 * 86400)
    return F.round(F.when(same_day, whole.cast("double")).otherwise(whole + fraction), 8)
