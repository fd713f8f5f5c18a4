"""Models against brute-force fits and made-up series with known structure."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from airshed.operators import models
from airshed.operators.timeseries import daily_means
from airshed.plans.common import tables


def test_forecast_equals_pandas_least_squares(spark, tables_odd):
    (facts,) = tables(spark, tables_odd, "aq_facts")
    daily = daily_means(facts.where(F.col("parameter") == "pm25"), keys=("zip",))
    got = models.next_day_forecast(daily).toPandas()
    pdf = daily.toPandas().sort_values(["zip", "date"])
    pdf["date"] = pd.to_datetime(pdf["date"])
    checked = 0
    for zip_, g in pdf.groupby("zip"):
        g = g.assign(prev=g["daily_mean"].shift(), gap=(g["date"] - g["date"].shift()).dt.days)
        pairs = g[g["gap"] == 1]
        train = pairs[pairs["date"] < "2020-01-01"]
        test = pairs[pairs["date"] >= "2020-01-01"]
        mine = got[got["zip"] == zip_]
        if len(train) < 2 or train["prev"].var() == 0:
            continue
        b, a = np.polyfit(train["prev"], train["daily_mean"], 1)
        want = a + b * test["prev"].to_numpy()
        assert len(mine) == len(test)
        np.testing.assert_allclose(mine.sort_values("date")["forecast"].to_numpy(), want, rtol=1e-6, atol=1e-6)
        checked += 1
    assert checked > 0


def test_lockdown_effect_recovers_a_known_shift(spark):
    # Made-up noise-free daily series: season by ISO week, weekday pattern,
    # and a shift of +5 in ISO weeks 12-19 of 2020 only.
    rows = []
    day = dt.date(2019, 1, 1)
    while day <= dt.date(2020, 12, 31):
        week = day.isocalendar()[1]
        level = 20 + week * 0.3 + (3 if day.weekday() < 5 else -2)
        if day.year == 2020 and 12 <= week <= 19:
            level += 5
        rows.append((85006, "pm10", day, float(level)))
        day += dt.timedelta(days=1)
    daily = spark.createDataFrame(rows, "zip int, parameter string, date date, daily_mean double")
    short = spark.createDataFrame(rows[:30] + [(None, None, *rows[0][2:])], daily.schema).withColumn(
        "parameter", F.lit("o3"))
    out, *others = models.lockdown_effect(daily.unionByName(short)).orderBy(F.desc("days")).collect()
    assert [(r.zip, r.days, r.effect) for r in others] == [(85006, 30, None), (None, 1, None)]
    assert abs(out.effect - 5.0) < 1e-6
    assert out.lockdown_days == 56


def test_profile_clusters_separate_two_shapes(spark):
    # Made-up stations: three peak on weekday mornings, three at weekend nights.
    base = dt.datetime(2020, 3, 2)
    rows = []
    for s in range(6):
        morning = s < 3
        for h in range(24 * 7 * 4):
            t = base + dt.timedelta(hours=h)
            peak = (t.weekday() < 5 and 7 <= t.hour <= 9) if morning else (t.weekday() >= 5 and t.hour >= 20)
            rows.append((10.0 + s, -100.0, "pm25", t, 30.0 if peak else 5.0))
    df = spark.createDataFrame(rows, "latitude double, longitude double, parameter string, time timestamp, value double")
    out = models.profile_clusters(models.weekly_profiles(df), k=2).collect()
    cluster = {r.latitude: r.cluster for r in out}
    assert len({cluster[10.0], cluster[11.0], cluster[12.0]}) == 1
    assert len({cluster[13.0], cluster[14.0], cluster[15.0]}) == 1
    assert cluster[10.0] != cluster[13.0]
