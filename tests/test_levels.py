"""Common units and level shifts on small hand-worked series."""

from __future__ import annotations

import datetime as dt

import pytest

from airshed.operators.onset import level_shift
from airshed.operators.units import MICROGRAMS, in_common_units

FACTS = "time timestamp, week int, day int, zip int, parameter string, unit string, value double"


def test_units_convert_once(spark):
    given = [(" O3", "PPM ", 0.02445), ("co", "ppm", -999.0), ("pm10", "ppm", 5.0), ("bc", "μg/m³", 3.0),
             ("", None, 1.0), (None, "ug/m3", None), ("no2", "ppb", 7.0)]
    rows = [(None, None, None, k, *row) for k, row in enumerate(given)]
    once = in_common_units(spark.createDataFrame(rows, FACTS))
    got = [(r.parameter, r.unit, r.value) for r in once.orderBy("zip").collect()]
    assert got == [("o3", MICROGRAMS, pytest.approx(48.0)), ("co", MICROGRAMS, -999.0), ("pm10", "ppm", 5.0),
                   ("bc", MICROGRAMS, 3.0), ("", None, 1.0), (None, MICROGRAMS, None), ("no2", "ppb", 7.0)]
    assert in_common_units(once).orderBy("zip").collect() == once.orderBy("zip").collect()


def test_level_shift_finds_the_step(spark):
    start = dt.datetime(2020, 3, 1, 12)

    def series(zip_code, levels):
        return [(start + dt.timedelta(days=k), 1, 1, zip_code, "no2", None, v) for k, v in enumerate(levels)]
    facts = series(1, [8.0] * 10 + [2.0] * 10) + series(2, [5.0] * 20) + series(3, [1.0, 9.0] * 6)
    got = {r.zip: r for r in level_shift(spark.createDataFrame(facts, FACTS)).collect()}
    assert (got[1].onset, got[1].mean_before, got[1].mean_after, got[1].pct_change) == (
        dt.date(2020, 3, 11), 8.0, 2.0, -75.0)
    assert [(got[k].days, got[k].onset, got[k].pct_change) for k in (2, 3)] == [(20, None, None), (12, None, None)]
