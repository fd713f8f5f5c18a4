"""Replayed loads, long chains, dense days and odd time texts. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airshed.functions.time import event_time
from airshed.functions.vectorized import event_time_pandas
from airshed.operators.components import colocated_groups
from airshed.operators.graph import connected_components
from airshed.operators.timeseries import trailing_24h_mean
from airshed.schemas import FACT_SCHEMA
from airshed.session import run_dir
from airshed.sources.warehouse import (
    read_facts, read_facts_by_year, read_mart, write_facts, write_facts_by_year, write_mart,
)

NOON = dt.datetime(2020, 3, 1, 12)


def _facts(spark, rows):
    return spark.createDataFrame([(NOON, 9, 61, zip_code, parameter, "u", float(value))
                                  for zip_code, parameter, value in rows], FACT_SCHEMA)


def test_replay_replaces_the_whole_load(spark):
    base = run_dir(spark, "test_replay")
    facts, mart = f"{base}/facts", f"{base}/mart"
    for load, rows in (("other", [(1, "pm10", 5)]), ("a/b c", [(1, "pm10", 1), (1, "pm25", 2)]),
                       ("a/b c", [(2, "pm10", 3)])):
        write_facts(_facts(spark, rows), facts, load)
        write_mart(spark, facts, mart, load, 1)
    got = read_facts(spark, facts).select("load_id", "zip", "parameter", "value").collect()
    assert sorted(map(tuple, got)) == [("a/b c", 2, "pm10", 3.0), ("other", 1, "pm10", 5.0)]
    assert [r.load_id for r in read_mart(spark, mart).collect()] == ["other"]


def test_long_chain_is_one_group(spark):
    # Two low points at the ends of a chain of 310 positions, as a moving sensor leaves them.
    points = [(abs(155 - k) * -1e-5, k * 5e-5) for k in range(310)]
    groups = colocated_groups(spark.createDataFrame(points, "latitude double, longitude double")).collect()
    assert len(groups) == 310 and {r.size for r in groups} == {310}


@pytest.mark.parametrize("edges", [[], [(1, 1)], [(5, 4), (4, 9), (7, 8), (8, 7), (None, 3)]])
def test_components_of_small_graphs(spark, edges):
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == ({5: 4, 9: 4, 8: 7} if len(edges) > 1 else {})


def test_trailing_mean_of_a_dense_day(spark):
    rows = spark.range(100_000).select(
        F.lit(1).alias("zip"), F.lit("pm10").alias("parameter"), F.col("id").cast("double").alias("value"),
        F.timestamp_micros(F.lit(1_583_020_800_000_000) + F.col("id") * 800_000).alias("time"))
    last = trailing_24h_mean(rows).orderBy(F.desc("time")).first()
    assert (last.rows_24h, last.mean_24h) == (100_000, 49_999.5)


@pytest.mark.parametrize("text, valid", [
    ("2020-03-15T20:00:00-07:00", True), ("2020-03-15T20:00:00Z", True), ("12:30", False),
    ("2020-03-15T20:00-0700", False), ("2020-03-15T20:00:00.5+01", True), ("2020-03-15T20:00:00", False),
    ("2020-03-15T20", False), ("2020-03-15T20:00:00.123456", False), ("T20:00:00-07:00", False),
    ("2020", False), ("2020-03-15", False), ("x", False), ("", False), ("2020-13-01T00:00:00Z", False)])
def test_only_iso_instants_are_times(spark, text, valid):
    row = spark.createDataFrame([(text,)], "t string").select(
        event_time("t").alias("t"), event_time_pandas("t").alias("p")).first()
    assert (row.t is not None) == valid and row.p == row.t


def test_empty_and_missing_pollutants_stay_apart(spark):
    rows = [(None, None, None, 1, name, "", 1.0) for name in ("", None, "pm10", " ")]
    facts = spark.createDataFrame(rows, "time timestamp, week int, day int, zip int, parameter string, "
                                        "unit string, value double")
    base = run_dir(spark, "test_empty")
    write_facts(facts, f"{base}/loads", "L")
    write_facts_by_year(facts, f"{base}/years")
    for table in (read_facts(spark, f"{base}/loads"), read_facts_by_year(spark, f"{base}/years")):
        assert {r.parameter for r in table.collect()} == {"", None, "pm10", " "}
        assert table.where("parameter = ''").count() == 1
