"""Models over daily and hourly aggregates: forecasts, effects, clusters.

Each model first reduces readings to daily or hourly means per series, so
its per-group inputs are bounded by the calendar (at most a few hundred
days or 168 week-hours), whatever the data volume.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.config import LOCKDOWN_WEEKS
from airshed.session import shared_dir


def next_day_forecast(daily: DataFrame, *, split_date: str = "2020-01-01") -> DataFrame:
    """Forecast each ZIP's daily mean from the previous day's (an AR(1) line).

    ``daily`` has (zip, date, daily_mean). Per ZIP, y = a + b * y(prev day)
    is fitted by least squares on consecutive-day pairs before
    ``split_date``; every later day with a previous-day mean is forecast and
    judged against its actual value, beside the persistence forecast.
    """
    w = Window.partitionBy("zip").orderBy("date")
    pairs = (daily.withColumn("_prev_date", F.lag("date").over(w))
             .withColumn("previous", F.lag("daily_mean").over(w))
             .where(F.datediff("date", "_prev_date") == 1))
    train = pairs.where(F.col("date") < F.to_date(F.lit(split_date)))
    fit = (train.groupBy("zip")
           .agg(F.count(F.lit(1)).alias("train_days"),
                F.regr_slope("daily_mean", "previous").alias("b"),
                F.regr_intercept("daily_mean", "previous").alias("a"))
           .where(F.col("b").isNotNull()))
    test = pairs.where(F.col("date") >= F.to_date(F.lit(split_date)))
    forecast = F.col("a") + F.col("b") * F.col("previous")
    return (test.join(fit, "zip")
            .select("zip", "date", F.col("daily_mean").alias("actual"),
                    forecast.alias("forecast"), F.col("previous").alias("persistence"),
                    F.abs(forecast - F.col("daily_mean")).alias("abs_error"),
                    F.abs(F.col("previous") - F.col("daily_mean")).alias("persistence_abs_error"),
                    "train_days"))


_EFFECT_SCHEMA = T.StructType([
    T.StructField("zip", T.IntegerType()), T.StructField("parameter", T.StringType()),
    T.StructField("days", T.LongType()), T.StructField("lockdown_days", T.LongType()),
    T.StructField("effect", T.DoubleType()), T.StructField("baseline_level", T.DoubleType()),
    T.StructField("effect_pct", T.DoubleType()),
])


def _fit_effect(weeks: tuple[int, int], min_days: int):
    lo, hi = weeks

    def fit(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        zip_code, parameter = (None if pd.isna(k) else k for k in key)
        dates = pd.to_datetime(pdf["date"])
        iso = dates.dt.isocalendar()
        lockdown = ((dates.dt.year == 2020) & iso["week"].between(lo, hi)).astype(float)
        n_lock = int(lockdown.sum())
        row = {"zip": zip_code, "parameter": parameter, "days": len(pdf), "lockdown_days": n_lock,
               "effect": None, "baseline_level": None, "effect_pct": None}
        if len(pdf) < min_days or n_lock in (0, len(pdf)):
            return pd.DataFrame([row])
        season = pd.get_dummies(iso["week"].astype(int), prefix="w", drop_first=True, dtype=float)
        weekday = pd.get_dummies(dates.dt.dayofweek, prefix="d", drop_first=True, dtype=float)
        x = pd.concat([pd.Series(1.0, index=pdf.index, name="const"),
                       lockdown.rename("lockdown"), season, weekday], axis=1).to_numpy()
        y = pdf["daily_mean"].to_numpy(dtype=float)
        coef, *_ = np.linalg.lstsq(x, y, rcond=None)
        effect = float(coef[1])
        base = float(y[lockdown.to_numpy() == 0].mean())
        return pd.DataFrame([row | {"effect": effect, "baseline_level": base,
                                    "effect_pct": 100 * effect / base if base else None}])
    return fit


def lockdown_effect(daily: DataFrame, *, weeks: tuple[int, int] = LOCKDOWN_WEEKS,
                    min_days: int = 60) -> DataFrame:
    """Per (zip, parameter), the lockdown-weeks shift net of season and weekday.

    Fits daily mean ~ 1 + lockdown + ISO-week dummies + weekday dummies by
    least squares per series (one bounded group of daily rows per series,
    via ``applyInPandas``). ``effect`` is the lockdown coefficient and
    ``effect_pct`` it relative to the mean level outside the lockdown. Both are
    null for series of fewer than ``min_days`` days, or with days on one side only.
    """
    return daily.groupBy("zip", "parameter").applyInPandas(_fit_effect(weeks, min_days), _EFFECT_SCHEMA)


def weekly_profiles(readings: DataFrame) -> DataFrame:
    """Per station and pollutant, the mean by week-hour (168 values), scaled.

    Each profile is divided by the station's overall mean so that clusters
    group shapes (when in the week levels rise) rather than levels.
    """
    rows = readings.where(F.col("time").isNotNull() & F.col("latitude").isNotNull()
                          & F.col("longitude").isNotNull() & (F.col("value") >= 0)
                          & F.col("parameter").isNotNull())
    slot = (F.dayofweek("time") - 1) * 24 + F.hour("time")
    keys = ["latitude", "longitude", "parameter"]
    cells = (rows.groupBy(*keys, slot.alias("slot"))
             .agg(F.avg("value").alias("m"), F.count(F.lit(1)).alias("n")))
    totals = cells.groupBy(*keys).agg(
        (F.sum(F.col("m") * F.col("n")) / F.sum("n")).alias("level"),
        F.sum("n").alias("readings"))
    wide = cells.groupBy(*keys).pivot("slot", list(range(168))).agg(F.first("m"))
    prof = wide.join(totals, keys).where(F.col("level") > 0)
    scaled = [F.coalesce(F.col(f"`{i}`") / F.col("level"), F.lit(1.0)).alias(f"s{i}")
              for i in range(168)]
    return prof.select(*keys, "readings", *scaled)


def profile_clusters(profiles: DataFrame, *, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means clusters of weekly profiles, fitted separately per pollutant in them.

    The profiles are checkpointed once (they feed one fit per pollutant),
    and the distinct profiles per pollutant are counted in one pass so that
    ``k`` never exceeds them.
    """
    shared_dir(profiles.sparkSession)
    cols = [f"s{i}" for i in range(168)]
    stored = profiles.checkpoint()
    distinct = dict(stored.groupBy("parameter")
                    .agg(F.countDistinct(F.array(*cols)).alias("n")).collect())
    assembler = VectorAssembler(inputCols=cols, outputCol="features")
    parts = []
    for parameter, n in sorted(distinct.items()):
        subset = assembler.transform(stored.where(F.col("parameter") == F.lit(parameter)))
        if n == 1:
            parts.append(subset.select("latitude", "longitude", "parameter",
                                       F.lit(0).alias("cluster"), "readings"))
            continue
        model = KMeans(k=min(k, n), seed=seed, featuresCol="features",
                       predictionCol="cluster").fit(subset)
        parts.append(model.transform(subset)
                     .select("latitude", "longitude", "parameter", "cluster", "readings"))
    if not parts:
        return profiles.sparkSession.createDataFrame(
            [], "latitude double, longitude double, parameter string, cluster int, readings bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
