"""Episodes, peers, baselines and packed loads against brute force. All rows are made up."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from airshed.operators.episodes import pollution_episodes
from airshed.operators.normals import add_to_baseline, against_baseline
from airshed.operators.peers import nearest_peers, weekly_profiles
from airshed.schemas import FACT_SCHEMA
from airshed.session import run_dir, shared_dir

DAY = dt.date(2019, 8, 1)


def _episodes_by_hand(days, points):
    places = defaultdict(list)
    for zip_code, lat, lng in points:
        if lat is not None and not math.isnan(lat):
            places[zip_code].append((lat, lng))
    days = [d for d in days if d[0] in places]
    group = list(range(len(days)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i
    for i, (z, day, _) in enumerate(days):
        for j, (y, other, _) in enumerate(days[:i]):
            near = min(abs(a - c) + abs(b - d) for a, b in places[z] for c, d in places[y])
            if abs((day - other).days) <= 1 and near <= 1.0 + 1e-9:
                group[top(i)] = top(j)
    found = defaultdict(list)
    for i, row in enumerate(days):
        found[top(i)].append(row)
    return sorted((min(r[1] for r in rows), min((r[1], r[0]) for r in rows)[1], max(r[1] for r in rows),
                   len(rows), len({r[0] for r in rows}), max(r[2] for r in rows)) for rows in found.values())


@pytest.mark.parametrize("seed, spread, days", [(1, 4, 3), (2, 7, 6), (3, 12, 4), (4, 2, 30)])
def test_episodes_equal_chained_pairs(spark, seed, spread, days):
    dice = random.Random(seed)
    points = [(z, dice.uniform(-spread, spread), dice.uniform(-spread, spread)) for z in range(60)]
    points += [(z, dice.uniform(-spread, spread), 0.5) for z in range(5)] + [(90, None, 1.0), (91, float("nan"), 1.0)]
    rows = {(dice.choice([*range(60), 90, 91, 99]), DAY + dt.timedelta(dice.randrange(days))) for _ in range(90)}
    rows = [(z, day, dice.uniform(16, 90)) for z, day in sorted(rows)]
    got = pollution_episodes(spark.createDataFrame(rows, "zip int, date date, daily_mean double"),
                             spark.createDataFrame(points, "zip long, lat double, lng double"))
    assert sorted(map(tuple, got.collect())) == _episodes_by_hand(rows, points)


def test_no_polluted_days_make_no_episode(spark):
    none = spark.createDataFrame([], "zip int, date date, daily_mean double")
    centroids = spark.createDataFrame([(1, 0.0, 0.0)], "zip long, lat double, lng double")
    assert pollution_episodes(none, centroids).collect() == []


def test_peers_equal_comparing_every_pair(spark, monkeypatch):
    monkeypatch.setattr("airshed.operators.peers.BLOCK", 7)
    shared_dir(spark)
    dice = random.Random(5)
    levels, rows = {}, []
    for z in range(40):
        series = {w: float(dice.randrange(4)) for w in range(1, 54) if dice.random() < 0.8}
        levels[z] = levels[z - 1] if z % 9 == 8 else series  # some ZIPs share their stations
        for week, value in levels[z].items():
            rows += [(dt.datetime(2019, 3, 1), week, 1, z, "pm25", "u", v) for v in (value - 0.0, value)]
        rows += [(dt.datetime(2019, 3, 1), 5, 1, z, "pm25", "u", float("nan")),
                 (dt.datetime(2018, 3, 1), 5, 1, z, "pm25", "u", 80.0)]
    states = {z: {"AZ", "NM", "UT", None}.copy() if z == 3 else {["AZ", "NM", "UT"][z % 3]} for z in range(39)}
    centroids = spark.createDataFrame([(z, s) for z, own in states.items() for s in own], "zip long, state_id string")
    want = {}
    for a in states:
        far = {}
        for b in states:
            both = levels[a].keys() & levels[b].keys()
            if a != b and len(both) >= 26 and not (states[a] & states[b]) - {None}:
                far[b] = (math.sqrt(sum((levels[a][w] - levels[b][w]) ** 2 for w in both) / len(both)), len(both))
        for b, (d, weeks) in far.items():
            rank = 1 + sum(x < d * (1 - 1e-9) for x, _ in far.values())
            if rank <= 5:
                want[a, b] = (rank, pytest.approx(d), weeks)
    got = nearest_peers(weekly_profiles(spark.createDataFrame(rows, FACT_SCHEMA)), centroids).collect()
    assert {(r.zip, r.peer_zip): (r.rank, r.difference, r.weeks) for r in got} == want
    assert len(got) == len(want)


def test_baseline_grows_by_a_year_and_keeps_to_earlier_years(spark):
    def fact(year, value, zip_code=1, unit="x", week=9):
        return dt.datetime(year, 3, 1), week, 61, zip_code, "pm10", unit, value
    path = f"{run_dir(spark, 'test_baseline')}/normal"
    first = [fact(2018, v) for v in (1.0, 2.0, 2.0, 9000.0)] + [fact(2018, -1.0), fact(2018, float("nan")),
                                                               fact(2018, 5.0, unit=None)]
    second = [fact(2019, v) for v in (2.0, 3.0)]
    for rows in (first, second, second):
        add_to_baseline(spark.createDataFrame(rows, FACT_SCHEMA), path)
    live = [fact(2020, 2.0), fact(2020, 2.0), fact(2019, 3.0), fact(2018, 3.0), fact(2020, 9.0, unit=None),
            fact(2020, 9.0, zip_code=2), fact(2020, 9.0, week=None)]
    got = against_baseline(spark.createDataFrame(live, FACT_SCHEMA), spark.read.parquet(path)).collect()
    want = [(2018, 1, "x", 3.0, 0, None, None), (2019, 1, "x", 3.0, 4, 2.0, 0.75),
            (2020, 1, "x", 2.0, 6, 2.0, 1 / 6), (2020, 1, "x", 2.0, 6, 2.0, 1 / 6),
            (2020, 1, None, 9.0, 1, 5.0, 1.0), (2020, 1, "x", 9.0, 0, None, None), (2020, 2, "x", 9.0, 0, None, None)]
    seen = sorted(((r.time.year, r.zip, r.unit, r.value, r.history, r.typical, r.share_below) for r in got),
                  key=lambda r: (r[0], r[1], r[3], -r[4]))
    assert [r[:6] for r in seen] == [r[:6] for r in want]
    assert [r[6] for r in seen] == [None if r[6] is None else pytest.approx(r[6], abs=0.005) for r in want]


def test_sketched_baseline_stays_within_a_hundredth(spark):
    from pyspark.sql import functions as F
    n = 200_000
    facts = spark.range(n).select(
        F.lit(dt.datetime(2019, 3, 1)).alias("time"), F.lit(9).alias("week"), F.lit(61).alias("day"),
        F.lit(1).alias("zip"), F.lit("pm10").alias("parameter"), F.lit("x").alias("unit"),
        F.pmod(F.col("id") * 7919, F.lit(n)).cast("double").alias("value"))
    path = f"{run_dir(spark, 'test_sketch')}/normal"
    add_to_baseline(facts, path)
    live = spark.createDataFrame([(dt.datetime(2020, 3, 1), 9, 61, 1, "pm10", "x", n * s / 10)
                                  for s in range(11)], FACT_SCHEMA)
    for r in against_baseline(live, spark.read.parquet(path)).collect():
        assert r.history == n and abs(r.typical - n / 2) < n / 100 and abs(r.share_below - r.value / n) < 0.01
