"""Hand-written cases for the semantic rules of the loading and query jobs.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from airshed.operators.normalize import normalize_readings
from airshed.operators.schema_check import SchemaMismatchError, check_feed_schema
from airshed.operators.spatial import nearest_targets, nearest_targets_exhaustive
from airshed.operators.station_index import active_stations, station_index
from airshed.schemas import ARCHIVE_SCHEMA, FACT_SCHEMA

UTC = dt.timezone.utc


def raw_row(local="2020-07-01T12:00:00-07:00", lat=33.5, lng=-112.0, value=10.0,
            country="US", parameter="pm10", unit="ug/m3", file_key="f"):
    return (file_key, [("Agency", "https://example.org")], ("hours", 1.0), "Phoenix",
            None if lat is None and lng is None else (lat, lng), country,
            None if local is None else (local, None), "Station 6", False, parameter,
            "feed", "government", unit, value)


def raw(spark, rows):
    return spark.createDataFrame(rows, ARCHIVE_SCHEMA)


def test_local_time_becomes_utc_instant_week_and_day(spark):
    out = normalize_readings(raw(spark, [raw_row("2020-03-15T20:00:00-07:00"),
                                         raw_row("2019-12-31T20:00:00-07:00"),
                                         raw_row("2020-12-31T12:00:00Z")])).collect()
    assert (out[0].time, out[0].week, out[0].day) == (dt.datetime(2020, 3, 16, 3), 12, 76)
    assert (out[1].time.year, out[1].day) == (2020, 1)
    assert (out[2].week, out[2].day) == (53, 366)


def test_bad_times_keep_the_row(spark):
    out = normalize_readings(raw(spark, [raw_row("x"), raw_row(""), raw_row(None)])).collect()
    assert len(out) == 3 and all(r.time is None and r.week is None and r.day is None for r in out)


def test_missing_and_nan_values_fill_but_sentinels_stay(spark):
    rows = [raw_row(value=None), raw_row(value=float("nan")), raw_row(value=-999.0)]
    assert [r.value for r in normalize_readings(raw(spark, rows)).collect()] == [0.0, 0.0, -999.0]


def test_all_null_rows_drop_but_empty_struct_rows_stay(spark):
    empty = ("f",) + (None,) * 13
    coords_only = ("f", None, None, None, (None, None)) + (None,) * 9
    out = normalize_readings(raw(spark, [empty, coords_only, raw_row()]))
    assert out.count() == 2


def test_schema_mismatch_names_the_field_and_long_passes(spark):
    bad = raw(spark, [raw_row()]).drop("coordinates")
    with pytest.raises(SchemaMismatchError) as err:
        check_feed_schema(bad)
    assert [m.path for m in err.value.mismatches] == ["coordinates"]
    as_long = raw(spark, [raw_row()]).withColumn("value", F.col("value").cast("long"))
    check_feed_schema(as_long.withColumn("extra", F.lit(1)))
    as_text = raw(spark, [raw_row()]).withColumn("value", F.col("value").cast("string"))
    with pytest.raises(SchemaMismatchError):
        check_feed_schema(as_text)


def _centroids(spark, rows):
    return spark.createDataFrame(rows, "zip bigint, lat double, lng double")


def _stations(spark, rows):
    return spark.createDataFrame(rows, "latitude double, longitude double")


def test_manhattan_not_euclidean_and_ties_kept(spark):
    cents = _centroids(spark, [(1, 3.0, 0.0), (2, 2.0, 2.0)])
    got = station_index(_stations(spark, [(0.0, 0.0)]), cents).collect()
    assert [r.zip for r in got] == [1]
    tied = _centroids(spark, [(1, 1.0, 0.0), (2, 0.0, 1.0)])
    got = station_index(_stations(spark, [(0.0, 0.0)]), tied).collect()
    assert sorted(r.zip for r in got) == [1, 2]


def test_null_points_never_match(spark):
    cents = _centroids(spark, [(1, 1.0, 1.0), (2, None, None), (3, float("nan"), 0.0)])
    got = station_index(_stations(spark, [(0.0, 0.0), (None, 5.0)]), cents).collect()
    assert [(r.latitude, r.zip) for r in got] == [(0.0, 1)]


def test_grid_search_finds_a_target_outside_the_block(spark):
    cents = _centroids(spark, [(1, -0.9, 0.5), (2, 2.1, 0.5)])
    got = nearest_targets(_stations(spark, [(0.9, 0.5)]), cents, leaf=1).collect()
    assert [r.zip for r in got] == [2]


def test_cutoff_is_strict(spark):
    cutoff = dt.datetime(2020, 6, 6, tzinfo=UTC)
    rows = [raw_row("2020-06-06T00:00:00Z", lat=1.0), raw_row("2020-06-06T00:00:01Z", lat=2.0)]
    got = active_stations(normalize_readings(raw(spark, rows)), active_after=cutoff).collect()
    assert [r.latitude for r in got] == [2.0]


def _facts(spark, rows):
    return spark.createDataFrame(rows, FACT_SCHEMA)


points = st.lists(st.tuples(st.integers(-400, 400), st.integers(-400, 400)),
                  min_size=1, max_size=12, unique=True)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stations=points, centroids=points, leaf=st.sampled_from([1, 2, 5]),
       k=st.integers(1, 3))
def test_grid_search_equals_exhaustive_ranking(spark, stations, centroids, leaf, k):
    st_df = _stations(spark, [(a / 64, b / 64) for a, b in stations])
    ce_df = _centroids(spark, [(i, a / 64, b / 64) for i, (a, b) in enumerate(centroids)])
    grid = nearest_targets(st_df, ce_df, k=k, leaf=leaf).collect()
    full = nearest_targets_exhaustive(st_df, ce_df, k=k).collect()
    assert sorted(grid) == sorted(full)


def test_candidates_stay_few_beside_a_dense_city(spark):
    from airshed.operators.spatial import candidates
    # Made-up points: 20 000 centroids within a hundredth of a degree, 500 spread over the land.
    city = spark.range(20_000).select(F.col("id").alias("zip"), (F.rand(1) / 100).alias("_tlat"),
                                      (F.rand(2) / 100).alias("_tlng"))
    land = spark.range(500).select((F.col("id") + 20_000).alias("zip"), (F.rand(3) * 50 - 25).alias("_tlat"),
                                   (F.rand(4) * 50 - 25).alias("_tlng"))
    targets = city.unionByName(land).checkpoint()
    stations = _stations(spark, [(0.005, 0.005), (0.02, 0.005), (0.5, -0.7), (3.0, 3.0), (20.0, -20.0), (90.0, 0.0)])
    for k in (1, 3):
        met = candidates(stations, targets, ("latitude", "longitude"), k, 12).groupBy("latitude", "longitude").count()
        assert met.count() == 6 and max(r["count"] for r in met.collect()) < 400
        renamed = targets.withColumnsRenamed({"_tlat": "lat", "_tlng": "lng"})
        assert (sorted(nearest_targets(stations, renamed, k=k).collect())
                == sorted(nearest_targets_exhaustive(stations, renamed, k=k).collect()))


def test_near_miss_coordinates_do_not_join(spark):
    from airshed.operators.enrich import tag_with_zip
    flat = normalize_readings(raw(spark, [raw_row(lat=33.5), raw_row(lat=33.5 + 1e-9)]))
    index = spark.createDataFrame([(33.5, -112.0, 85006)], "latitude double, longitude double, zip bigint")
    assert [r.latitude for r in tag_with_zip(flat, index).collect()] == [33.5]


def test_index_rows_added_between_batches_apply_to_later_files(spark):
    from airshed.session import run_dir
    from airshed.sources.warehouse import read_facts, write_station_index
    from airshed.streaming.live import LandedBatchLoader
    line = ('{"attribution":[{"name":"a","url":"u"}],"averagingPeriod":{"unit":"hours","value":1},'
            '"city":"c","coordinates":{"latitude":1.5,"longitude":2.5},"country":"US",'
            '"date":{"local":"2020-12-01T00:00:00-05:00","utc":"2020-12-01T05:00:00Z"},'
            '"location":"l","mobile":false,"parameter":"pm10","sourceName":"s",'
            '"sourceType":"t","unit":"u","value":3}')
    base = run_dir(spark, "test_index_between_batches")
    index_path = f"{base}/index"
    write_station_index(spark.createDataFrame([(9.0, 9.0, 1)], "latitude double, longitude double, zip bigint"),
                        index_path)
    loader = LandedBatchLoader(spark, index_path=index_path, warehouse=f"{base}/wh")
    lines = "line string, file_key string, block long"
    loader.load(spark.createDataFrame([(line, "2020-12-01/a.ndjson", 0)], lines), 0)
    write_station_index(spark.createDataFrame([(1.5, 2.5, 85006)], "latitude double, longitude double, zip bigint"),
                        index_path)
    loaded = loader.load(spark.createDataFrame([(line, "2020-12-02/b.ndjson", 0)], lines), 1)
    assert loaded == {"2020-12-02/b.ndjson": (True, 1, 1)}
    got = read_facts(spark, f"{base}/wh/facts").select("load_id", "zip").collect()
    assert [(r.load_id, r.zip) for r in got] == [("live/2020-12-02/b.ndjson", 85006)]


def test_register_table_is_queryable_by_name(spark):
    from airshed.schemas import FACT_SCHEMA
    from airshed.session import run_dir
    from airshed.sources.warehouse import register_table
    path = f"{run_dir(spark, 'test_register')}/facts"
    register_table(spark, "facts_registered", path, FACT_SCHEMA)
    register_table(spark, "facts_registered", path, FACT_SCHEMA)
    assert spark.table("facts_registered").columns == list(FACT_SCHEMA.fieldNames())


def test_index_rerun_adds_only_new_stations(spark):
    from airshed.plans.ingest import index_stations
    from airshed.session import run_dir
    path = f"{run_dir(spark, 'test_index_rerun')}/index"
    early = normalize_readings(raw(spark, [raw_row(lat=1.0, lng=1.0)]))
    later = normalize_readings(raw(spark, [raw_row(lat=1.0, lng=1.0), raw_row(lat=5.0, lng=5.0)]))
    first = _centroids(spark, [(1, 1.0, 1.2)])
    index_stations(spark, early, first, path)
    # A nearer centroid appears; the stored station keeps its row, the new one is added.
    both = _centroids(spark, [(1, 1.0, 1.2), (2, 1.0, 1.0), (3, 5.0, 5.0)])
    out = index_stations(spark, later, both, path)
    index_stations(spark, later, both, path)
    assert sorted((r.latitude, r.zip) for r in out.collect()) == [(1.0, 1), (5.0, 3)]


def test_pm25_aqi_breakpoints(spark):
    from airshed.operators.aqi import pm25_aqi
    values = [0.0, 9.0, 9.05, 9.1, 35.4, 35.5, 55.49, 125.4, 225.5, 400.0]
    df = spark.createDataFrame([(v,) for v in values], "c double")
    index, category = pm25_aqi(F.col("c"))
    got = [(r.aqi, r.category) for r in df.select(index.alias("aqi"), category.alias("category")).collect()]
    # Above the table the top segment is extended: 199 / 99.9 * 174.5 + 301 = 648.6.
    assert [a for a, _ in got] == [0, 50, 50, 51, 100, 101, 150, 200, 301, 649]
    assert got[0][1] == "Good" and got[3][1] == "Moderate" and got[-1][1] == "Hazardous"
