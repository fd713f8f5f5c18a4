"""Operators restated for skew and scale equal their brute-force definitions.

Inputs are made-up series; times cluster around midnight and land exactly
24 hours apart to exercise the day-bucket edges.
"""

from __future__ import annotations

import datetime as dt
import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from airshed.operators.timeseries import (
    fill_hourly_gaps, reporting_gaps, trailing_24h_mean,
)

BASE = dt.datetime(2020, 3, 1)
# Minutes offsets: whole days, a minute either side of midnight, odd minutes.
offsets = st.one_of(st.integers(0, 6).map(lambda d: d * 1440),
                    st.integers(0, 6).map(lambda d: d * 1440 + 1439),
                    st.integers(0, 6).map(lambda d: d * 1440 + 1),
                    st.integers(0, 6 * 1440))
series = st.lists(st.tuples(st.sampled_from([1, 2]), offsets,
                            st.integers(-5, 50).map(float)), min_size=1, max_size=25)
SETTINGS = dict(max_examples=10, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


def _facts(spark, rows):
    data = [(BASE + dt.timedelta(minutes=m), zip_, "pm25", v) for zip_, m, v in rows]
    return spark.createDataFrame(data, "time timestamp, zip int, parameter string, value double")


@settings(**SETTINGS)
@given(rows=series)
def test_trailing_mean_equals_brute_force(spark, rows):
    got = sorted((r.zip, r.time, r.value, round(r.mean_24h, 9), r.rows_24h)
                 for r in trailing_24h_mean(_facts(spark, rows)).collect())
    want = []
    for zip_, m, v in rows:
        t = BASE + dt.timedelta(minutes=m)
        window = [v2 for z2, m2, v2 in rows
                  if z2 == zip_ and t - dt.timedelta(hours=24) < BASE + dt.timedelta(minutes=m2) <= t]
        want.append((zip_, t, v, round(sum(window) / len(window), 9), len(window)))
    assert got == sorted(want)


@settings(**SETTINGS)
@given(rows=series)
def test_reporting_gaps_equal_brute_force(spark, rows):
    df = _facts(spark, rows).withColumnRenamed("zip", "station")
    got = sorted((r.station, r.gap_start, r.gap_end) for r in
                 reporting_gaps(df, ["station", "parameter"]).collect())
    want = []
    for station in {z for z, _, _ in rows}:
        times = sorted({BASE + dt.timedelta(minutes=m) for z, m, _ in rows if z == station})
        want += [(station, a, b) for a, b in zip(times, times[1:])
                 if b - a > dt.timedelta(hours=24)]
    assert got == sorted(want)


def test_fill_gaps_fills_up_to_72_hours_only(spark):
    hours = [BASE, BASE + dt.timedelta(hours=72), BASE + dt.timedelta(hours=145)]
    hourly = spark.createDataFrame([(1, "pm25", h, float(i * 72)) for i, h in enumerate(hours)],
                                   "zip int, parameter string, hour timestamp, value double")
    out = sorted(fill_hourly_gaps(hourly).collect(), key=lambda r: r.hour)
    filled = [r for r in out if r.filled]
    assert len(out) == 3 + 71
    assert all(BASE < r.hour < hours[1] for r in filled)
    mid = next(r for r in filled if r.hour == BASE + dt.timedelta(hours=36))
    assert mid.value == 36.0
