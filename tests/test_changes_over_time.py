"""Jobs that follow changes of the feed and of the ZIP centroids; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import math

from airshed.operators.enrich import tag_with_zip_at_time
from airshed.operators.station_index import index_history
from airshed.operators.timeseries import trailing_24h_mean
from airshed.plans.common import readings


def _walk(value, path, out):
    kind = {dict: "object", list: "array", str: "string", bool: "boolean"}.get(type(value), "number")
    if value is None:
        return
    if path:
        out[path].add(kind)
    for name, item in value.items() if kind == "object" else [("[]", v) for v in value] if kind == "array" else ():
        _walk(item, path + name if name == "[]" and kind == "array" else f"{path}.{name}".lstrip("."), out)


def test_readings_keep_the_zip_of_their_time(spark):
    moved = dt.datetime(2020, 7, 1)
    stations = spark.createDataFrame([(1.0, 1.0)], "latitude double, longitude double")
    old, new = (spark.createDataFrame(rows, "zip long, lat double, lng double")
                for rows in ([(10, 1.0, 1.25), (11, 1.0, 0.75), (12, 5.0, 5.0)], [(12, 1.0, 1.0), (10, 2.0, 2.0)]))
    history = index_history(stations, [(None, old), (moved, new)])
    times = [moved - dt.timedelta(microseconds=1), moved, None]
    readings = spark.createDataFrame([(t, 1.0, 1.0, k) for k, t in enumerate(times)] + [(moved, 2.0, 1.0, 3)],
                                     "time timestamp, latitude double, longitude double, k int")
    assert sorted((r.k, r.zip) for r in tag_with_zip_at_time(readings, history).collect()) == [
        (0, 10), (0, 11), (1, 12), (2, 12)]


def test_a_nan_leaves_the_trailing_mean_after_a_day(spark):
    start = dt.datetime(2020, 1, 1, 12)
    values = [(0, 1.0), (1, math.nan), (20, 3.0), (25, 5.0), (26, None), (60, None)]
    rows = spark.createDataFrame([(start + dt.timedelta(hours=h), 1, "pm10", v) for h, v in values],
                                 "time timestamp, zip int, parameter string, value double")
    got = [r.mean_24h for r in trailing_24h_mean(rows).orderBy("time").collect()]
    assert got[0] == 1 and math.isnan(got[1]) and math.isnan(got[2]) and got[3:] == [4, 4, None]


def test_a_huge_value_leaves_the_trailing_mean_after_a_day(spark):
    start = dt.datetime(2020, 1, 1, 12)
    rows = spark.createDataFrame([(start + dt.timedelta(hours=h), 1, "pm10", v)
                                  for h, v in [(0, 1e17), (24, 5.0), (47, 6.0), (48, 8.0)]],
                                 "time timestamp, zip int, parameter string, value double")
    got = [(r.mean_24h, r.rows_24h) for r in trailing_24h_mean(rows).orderBy("time").collect()]
    assert got == [(1e17, 1), (5.0, 1), (5.5, 2), (7.0, 2)]
