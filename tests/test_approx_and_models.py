"""Approximate reports within their bounds, components by brute force, models."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from airshed.operators.components import colocated_groups
from airshed.plans import models, reports
from tests.oracle import duck


def test_percentiles_within_rank_bound(spark, tables_odd):
    out = {(r.zip, r.parameter, r.year): r for r in
           reports.approx_percentiles_zip(spark, tables_odd).collect()}
    con = duck(tables_odd)
    rows = con.execute("""
        SELECT zip, parameter, CAST(year(time AT TIME ZONE 'UTC') AS INTEGER), list(value)
        FROM aq_facts WHERE time IS NOT NULL AND value >= 0 GROUP BY ALL""").fetchall()
    assert len(rows) == len(out)
    for zip_, parameter, year, values in rows:
        got = out[(zip_, parameter, year)]
        values = sorted(values)
        n = len(values)
        assert got.rows == n
        for q, v in ((0.5, got.p50), (0.95, got.p95), (0.99, got.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def _components(points, radius):
    parent = {p: p for p in points}

    def find(p):
        while parent[p] != p:
            parent[p] = parent[parent[p]]
            p = parent[p]
        return p

    pts = list(points)
    for i, a in enumerate(pts):
        for b in pts[i + 1:]:
            if abs(a[0] - b[0]) + abs(a[1] - b[1]) <= radius:
                parent[find(a)] = find(b)
    groups = {}
    for p in pts:
        groups.setdefault(find(p), []).append(p)
    return {p: (min(g), len(g)) for g in groups.values() for p in g}


def test_colocated_groups_equal_union_find(spark):
    # made-up positions: a chain of three links, a pair, a loner, a null and a NaN
    pts = [(1.0, 1.0), (1.00008, 1.0), (1.00016, 1.0), (1.00024, 1.00001),
           (5.0, 5.0), (5.0, 5.00005), (9.0, 9.0)]
    rows = [(a, b) for a, b in pts] + [(None, 2.0), (float("nan"), 3.0), (1.0, 1.0)]
    df = spark.createDataFrame(rows, "latitude double, longitude double")
    got = {(r.latitude, r.longitude): ((r.group_lat, r.group_lng), r.size)
           for r in colocated_groups(df).collect()}
    assert got == _components(set(pts), 0.0001)


def test_models_produce_rows(spark, tables_small):
    fc = models.forecast_daily_pm25(spark, tables_small)
    assert fc.where(F.col("abs_error") < 0).count() == 0
    eff = models.lockdown_effect_model(spark, tables_small).collect()
    assert len(eff) == len({(r.zip, r.parameter) for r in eff}) > 0
    assert all(r.effect is None for r in eff if r.lockdown_days in (0, r.days))
    clusters = models.station_profile_clusters(spark, tables_small)
    keys = Counter((r.latitude, r.longitude, r.parameter) for r in clusters.collect())
    assert keys and max(keys.values()) == 1
