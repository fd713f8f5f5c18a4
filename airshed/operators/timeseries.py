"""Time-series operators: trailing means, gap detection and gap filling.

Per-series windows are keyed so that no single series has to be processed
whole by one task: trailing windows work in day buckets that carry the
previous day as context, and gap logic first reduces a series to one row per
day or hour, whose count is bounded by the calendar, not by data volume.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.time import hour_start, utc_date

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def trailing_24h_mean(facts: DataFrame, keys: Sequence[str] = ("zip", "parameter")) -> DataFrame:
    """Each row with the mean and count of its series over (time - 24h, time].

    Rows at the same instant (the row itself included) all count. Each row
    is placed (by one ``explode``, a single scan) in the bucket of its UTC
    day and, as context only, in the bucket of the next day, so a busy series
    is split into day-sized pieces. A row's trailing day is its own day so far and
    the last part of the day before. Both are running totals, one forward and one
    backward, so nothing is subtracted: no value leaves a trace in later means, and
    the work grows in step with the rows however dense a day is.
    """
    rows = (facts.where(F.col("time").isNotNull())
            .withColumn("_t", F.unix_micros("time"))
            .withColumn("_home", F.floor(F.col("_t") / _MICROS_PER_DAY))
            .withColumn("_day", F.explode(F.array(F.col("_home"), F.col("_home") + 1)))
            .withColumn("_own", F.col("_day") == F.col("_home"))
            # The moment at which a row of the day before drops out, or an own row comes in.
            .withColumn("_at", F.when(F.col("_own"), F.col("_t")).otherwise(F.col("_t") + _MICROS_PER_DAY)))
    bucket = Window.partitionBy(*keys, "_day")
    so_far = bucket.orderBy("_at").rangeBetween(Window.unboundedPreceding, 0)
    still_in = bucket.orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, -1)

    def trailing(total: Callable[[Column], Column], of: Column) -> Column:
        own, before = F.when(F.col("_own"), of), F.when(~F.col("_own"), of)
        return (F.coalesce(total(own).over(so_far), F.lit(0))
                + F.coalesce(total(before).over(still_in), F.lit(0)))
    values = trailing(F.count, F.col("value"))
    return (rows.withColumn("mean_24h", F.when(values > 0, trailing(F.sum, F.col("value")) / values))
            .withColumn("rows_24h", trailing(F.count, F.lit(1)))
            .where("_own")
            .drop("_t", "_home", "_day", "_own", "_at"))


def hourly_means(facts: DataFrame, keys: Sequence[str] = ("zip", "parameter")) -> DataFrame:
    """Mean of measured values (time set, value >= 0) per series and UTC hour."""
    return (facts.where(F.col("time").isNotNull() & (F.col("value") >= 0))
            .groupBy(*keys, hour_start("time").alias("hour"))
            .agg(F.avg("value").alias("value")))


def fill_hourly_gaps(hourly: DataFrame, keys: Sequence[str] = ("zip", "parameter"), *,
                     max_gap_hours: int = 72) -> DataFrame:
    """A complete hourly series between each series' first and last hour.

    Measured hours keep their mean (``filled`` false). The hours between two
    consecutive measured hours at most ``max_gap_hours`` apart are filled by
    linear interpolation in time (``filled`` true); longer gaps stay absent.
    """
    w = Window.partitionBy(*keys).orderBy("hour")
    nxt = (hourly.withColumn("_next", F.lead("hour").over(w))
           .withColumn("_next_value", F.lead("value").over(w))
           .withColumn("_gap", (F.unix_micros("_next") - F.unix_micros("hour")) / _MICROS_PER_HOUR))
    measured = nxt.select(*keys, "hour", "value", F.lit(False).alias("filled"))
    spans = nxt.where((F.col("_gap") > 1) & (F.col("_gap") <= max_gap_hours))
    filled = (spans
              .withColumn("_h", F.explode(F.sequence(
                  F.col("hour") + F.expr("INTERVAL 1 HOUR"),
                  F.col("_next") - F.expr("INTERVAL 1 HOUR"),
                  F.expr("INTERVAL 1 HOUR"))))
              .withColumn("_frac", (F.unix_micros("_h") - F.unix_micros("hour"))
                          / (F.unix_micros("_next") - F.unix_micros("hour")))
              .select(*keys, F.col("_h").alias("hour"),
                      (F.col("value") + (F.col("_next_value") - F.col("value")) * F.col("_frac"))
                      .alias("value"),
                      F.lit(True).alias("filled")))
    return measured.unionByName(filled)


def reporting_gaps(readings: DataFrame, keys: Sequence[str], *, min_hours: float = 24.0) -> DataFrame:
    """Gaps longer than ``min_hours`` between consecutive distinct times of a series.

    Two times of one UTC day are less than 24 hours apart, so for gaps of at
    least a day only the last time of a day and the first time of the next
    day with data can bound a gap. The series is first reduced to its daily
    first and last times, which keeps each window as small as the calendar.
    """
    days = (readings.where(F.col("time").isNotNull())
            .groupBy(*keys, utc_date("time").alias("_d"))
            .agg(F.min("time").alias("_first"), F.max("time").alias("_last")))
    w = Window.partitionBy(*keys).orderBy("_d")
    gaps = (days.withColumn("gap_end", F.lead("_first").over(w))
            .withColumn("gap_hours", (F.unix_micros("gap_end") - F.unix_micros("_last"))
                        / _MICROS_PER_HOUR)
            .where(F.col("gap_hours") > min_hours))
    return gaps.select(*keys, F.col("_last").alias("gap_start"), "gap_end", "gap_hours")


def daily_means(facts: DataFrame, keys: Sequence[str] = ("zip", "parameter")) -> DataFrame:
    """Mean of measured values per series and UTC date."""
    return (facts.where(F.col("time").isNotNull() & (F.col("value") >= 0))
            .groupBy(*keys, utc_date("time").alias("date"))
            .agg(F.avg("value").alias("daily_mean")))


def trend_slope(daily: DataFrame, keys: Sequence[str] = ("zip", "parameter"), *,
                origin: str = "2019-01-01", min_days: int = 30) -> DataFrame:
    """Least-squares line of the daily mean against days since ``origin``.

    Series with fewer than ``min_days`` days are absent; the slope is
    reported per year (365 days).
    """
    x = F.datediff(F.col("date"), F.to_date(F.lit(origin))).cast("double")
    return (daily.withColumn("_x", x)
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("days"),
                 F.regr_slope("daily_mean", "_x").alias("_slope"),
                 F.regr_intercept("daily_mean", "_x").alias("intercept"))
            .where(F.col("days") >= min_days)
            .select(*keys, "days", (F.col("_slope") * 365).alias("slope_per_year"), "intercept"))
