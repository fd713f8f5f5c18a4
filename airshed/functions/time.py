"""Calendar expressions over reading instants.

All of them assume the session time zone is UTC (see ``session.ensure_utc``):
an instant's date, ISO week, day of year, month and hour are those of its UTC
wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _is_instant(text: Column) -> Column:
    """Whether a text has the places of an ISO 8601 date, time and offset.

    A bare cast would also take "12:30" for today. Tests of single places cost far
    less than a pattern, and the cast judges the rest.
    """
    def signed(from_end: int) -> Column:
        return F.substring(text, -from_end, 1).isin("+", "-")
    offset = text.endswith("Z") | signed(6) | signed(3)
    return (F.substring(text, 11, 1) == "T") & (F.length(text) >= len("2020-01-01T00:00Z")) & offset


def event_time(local_text: Column | str) -> Column:
    """The instant named by an ISO 8601 text with offset, or null.

    ``'2020-03-15T20:00:00-07:00'`` is 2020-03-16 03:00 UTC. Empty, malformed
    or null text gives null instead of failing the job.
    """
    text = _col(local_text)
    return F.when(_is_instant(text), text).try_cast("timestamp")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return F.to_date(_col(ts))


def iso_week(ts: Column | str) -> Column:
    """ISO-8601 week number (1-53) of an instant's UTC date."""
    return F.weekofyear(utc_date(ts)).cast("int")


def day_of_year(ts: Column | str) -> Column:
    """Day of the year (1-366) of an instant's UTC date."""
    return F.dayofyear(utc_date(ts)).cast("int")


def utc_year(ts: Column | str) -> Column:
    """UTC calendar year of an instant."""
    return F.year(_col(ts)).cast("int")


def month_start(ts: Column | str) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")


def hour_start(ts: Column | str) -> Column:
    """An instant truncated to its UTC hour."""
    return F.date_trunc("hour", _col(ts))


def local_wall_clock(local_text: Column | str) -> Column:
    """The wall-clock time written in an ISO text, ignoring its offset.

    ``'2020-03-15T20:00:00-07:00'`` gives the local timestamp 2020-03-15
    20:00; text that is not a valid instant gives null.
    """
    text = _col(local_text)
    return F.when(event_time(text).isNotNull(),
                  F.substring(text, 1, 19).try_cast("timestamp_ntz"))


def in_utc_years(ts: Column | str, first: int, last: int | None = None) -> Column:
    """True when an instant falls in UTC calendar years ``first``..``last``.

    Written as a time range rather than ``year(ts) = y`` so the predicate
    reaches the Parquet scan and row-group statistics can skip data.
    """
    import datetime as dt
    last = first if last is None else last
    lo = dt.datetime(first, 1, 1, tzinfo=dt.timezone.utc)
    hi = dt.datetime(last + 1, 1, 1, tzinfo=dt.timezone.utc)
    c = _col(ts)
    return (c >= F.lit(lo)) & (c < F.lit(hi))
