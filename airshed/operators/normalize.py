"""Flatten nested feed readings into calendar-tagged flat rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.config import FILL_VALUE
from airshed.functions.time import day_of_year, event_time, iso_week
from airshed.operators.schema_check import check_feed_schema
from airshed.schemas import FEED_FIELDS


def any_feed_field(fields: Sequence[str] = FEED_FIELDS) -> Column:
    """True when at least one feed field of the row is non-null."""
    return reduce(or_, [F.col(f).isNotNull() for f in fields])


def drop_empty_rows(df: DataFrame, fields: Sequence[str] = FEED_FIELDS) -> DataFrame:
    """Drop rows whose feed fields are all null (other columns are ignored)."""
    return df.where(any_feed_field(fields))


def filled_value(value: Column | str = "value",
                 fill_value: float | None = FILL_VALUE) -> Column:
    """A measured value with null and NaN replaced by ``fill_value``.

    Negative values and sentinels such as -999 are kept as they are. With
    ``fill_value=None`` the value passes through unchanged.
    """
    v = F.col(value) if isinstance(value, str) else value
    if fill_value is None:
        return v
    return F.when(v.isNull() | F.isnan(v), F.lit(float(fill_value))).otherwise(v)


def normalize_readings(raw: DataFrame, *, fill_value: float | None = FILL_VALUE,
                       carry: Sequence[str | Column] = (),
                       check_schema: bool = True, drop_empty: bool = True,
                       impl: str = "native") -> DataFrame:
    """Turn nested readings into the 16 flat reading columns.

    Steps: check the feed schema (rejecting the whole input on mismatch),
    drop rows with every feed field null, fill missing values, lift the
    coordinates and averaging period to the top level, parse ``date.local``
    into an instant (``date.utc`` is ignored), and derive the ISO week and
    day of year of the instant's UTC date. Repeated rows stay repeated.

    ``carry`` adds further columns (names or expressions over the nested
    input) after the 16, for jobs that need, say, the file key.

    ``drop_empty=False`` skips the all-null check for callers that keep only
    rows with a non-null field anyway (a country match, a coordinate): the
    check reads every feed column, so skipping it lets the scan prune to
    the columns the caller uses.

    ``impl="pandas"`` computes the instant, week and day with Arrow-batched
    pandas UDFs instead of built-in expressions; the result is the same,
    the native default is faster and stays inside whole-stage codegen.
    """
    if check_schema:
        check_feed_schema(raw)
    if impl == "pandas":
        from airshed.functions import vectorized as vec
        time = vec.event_time_pandas(F.col("date.local"))
        week, day = vec.iso_week_pandas(time), vec.day_of_year_pandas(time)
    else:
        time = event_time(F.col("date.local"))
        week, day = iso_week(time), day_of_year(time)
    rows = drop_empty_rows(raw) if drop_empty else raw
    flat = rows.select(
        "city", "country", "location", "mobile", "parameter", "sourceName",
        "sourceType", "unit",
        filled_value("value", fill_value).cast("double").alias("value"),
        time.alias("time"),
        F.col("coordinates.latitude").cast("double").alias("latitude"),
        F.col("coordinates.longitude").cast("double").alias("longitude"),
        F.col("averagingPeriod.unit").alias("ap_units"),
        F.col("averagingPeriod.value").cast("double").alias("ap_value"),
        week.alias("week"),
        day.alias("day"),
        *carry,
    )
    return flat


def us_readings(readings: DataFrame, country: str = "US") -> DataFrame:
    """Readings of one country, compared exactly (null never matches)."""
    return readings.where(F.col("country") == F.lit(country))
