"""The date on which a daily series shifts its level."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.time import utc_date
from airshed.operators.facts_reports import measured

#: Spring 2020, from before the first lockdowns until after the last.
SPRING = (dt.date(2020, 2, 1), dt.date(2020, 5, 10))
_NOISE = 1e-9


def level_shift(facts: DataFrame, *, dates: tuple[dt.date, dt.date] = SPRING,
                min_days: int = 7) -> DataFrame:
    """Per (zip, parameter, unit), the date that best splits the daily means in two levels.

    The best split has the smallest sum of squared differences from the mean of
    each side, and at least ``min_days`` days on both; the earliest of equal ones
    wins. Series that are too short or constant keep a row without a date. A
    series has at most one row a day of ``dates``, so its window stays small.
    """
    series = ["zip", "parameter", "unit"]
    day = utc_date("time")
    daily = (measured(facts).where(~F.isnan("value") & day.between(F.lit(dates[0]), F.lit(dates[1])))
             .groupBy(*series, day.alias("date")).agg(F.avg("value").alias("level")))
    whole = Window.partitionBy(*series)
    before = whole.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    after = whole.orderBy("date").rowsBetween(0, Window.unboundedFollowing)
    n_before, n_after = F.count("level").over(before), F.count("level").over(after)
    error = F.var_pop("level").over(before) * n_before + F.var_pop("level").over(after) * n_after
    varies = F.max("level").over(whole) - F.min("level").over(whole) > _NOISE
    splits = daily.select(
        *series, "date", F.avg("level").over(before).alias("mean_before"),
        F.avg("level").over(after).alias("mean_after"),
        F.when((n_before >= min_days) & (n_after >= min_days) & varies, error).alias("error"))
    splits = splits.withColumn("least", F.min("error").over(whole))
    best = F.when(F.col("error") <= F.col("least") * (1 + _NOISE),
                  F.struct("date", "mean_before", "mean_after"))
    change = 100 * (F.col("best.mean_after") - F.col("best.mean_before")) / F.col("best.mean_before")
    return (splits.groupBy(*series).agg(F.count(F.lit(1)).alias("days"), F.min(best).alias("best"))
            .select(*series, "days", F.col("best.date").alias("onset"), "best.mean_before", "best.mean_after",
                    F.when(F.col("best.mean_before") != 0, change).alias("pct_change")))
