"""US Air Quality Index (AQI) from daily PM2.5 means.

The index is piecewise linear in the concentration, truncated to one
decimal, between the breakpoints of the US EPA table for 24-hour PM2.5
(2024 revision). Above the last breakpoint the top segment is extended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# US EPA 24-hour PM2.5 breakpoints (ug/m3, 2024 revision) and their AQI
# ranges: (concentration low, concentration high, index low, index high, category).
PM25_BREAKPOINTS = (
    (0.0, 9.0, 0, 50, "Good"),
    (9.1, 35.4, 51, 100, "Moderate"),
    (35.5, 55.4, 101, 150, "Unhealthy for Sensitive Groups"),
    (55.5, 125.4, 151, 200, "Unhealthy"),
    (125.5, 225.4, 201, 300, "Very Unhealthy"),
    (225.5, 325.4, 301, 500, "Hazardous"),
)


def _truncate_1dp(c: Column) -> Column:
    return F.floor(c * 10 + F.lit(1e-9)) / 10


def pm25_aqi(concentration: Column) -> tuple[Column, Column]:
    """(AQI, category) of a 24-hour mean PM2.5 concentration; null when negative."""
    c = _truncate_1dp(concentration)
    index = F.lit(None).cast("int")
    category = F.lit(None).cast("string")
    for i, (c_lo, c_hi, i_lo, i_hi, name) in reversed(list(enumerate(PM25_BREAKPOINTS))):
        top = i == len(PM25_BREAKPOINTS) - 1
        inside = (c >= c_lo) if top else c.between(c_lo, c_hi)
        value = F.round((i_hi - i_lo) / (c_hi - c_lo) * (c - c_lo) + i_lo).cast("int")
        index = F.when(inside, value).otherwise(index)
        category = F.when(inside, F.lit(name)).otherwise(category)
    return index, category


def daily_aqi(daily: DataFrame) -> DataFrame:
    """Add ``aqi`` and ``category`` to rows with a ``daily_mean`` PM2.5 column."""
    index, category = pm25_aqi(F.col("daily_mean"))
    return daily.withColumn("aqi", index).withColumn("category", category)
