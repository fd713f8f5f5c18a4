"""Physical layout and plan shape of the warehouse jobs."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from airshed.plans import dashboards, ingest
from tests.oracle import assert_same_rows, duck


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_partition_facts_round_trip_and_pruning(spark, tables_odd):
    out = ingest.partition_facts(spark, tables_odd)
    assert_same_rows(out, duck(tables_odd), ingest.PARTITION_FACTS_SQL)
    lookup = out.where((F.col("year") == 2020) & (F.col("parameter") == "pm10")
                       & (F.col("zip") == 85006))
    plan = _plan(lookup)
    assert re.search(r"PartitionFilters: \[[^\]]*\(year#\d+ = 2020\)", plan)
    assert "EqualTo(zip,85006)" in plan


def test_flagship_pushes_filters_to_the_scan(spark, tables_small):
    plan = _plan(dashboards.zip_vs_baseline(spark, tables_small))
    assert "EqualTo(zip,85006)" in plan and "EqualTo(parameter,pm10)" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_backfill_broadcasts_the_small_index(spark, tables_small):
    from airshed.operators.enrich import tag_with_zip
    from airshed.plans.common import us_readings_with_index
    us, index = us_readings_with_index(spark, tables_small)
    plan = _plan(tag_with_zip(us, index))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_large_side_paths_equal_broadcast_paths(spark, tables_odd):
    from collections import Counter

    from airshed.operators.enrich import tag_with_zip
    from airshed.operators.spatial import nearest_targets
    from airshed.operators.station_index import active_stations, centroid_points
    from airshed.plans.common import us_readings_with_index
    from airshed.session import session_conf
    us, index = us_readings_with_index(spark, tables_odd)
    small = Counter(tuple(r) for r in tag_with_zip(us, index).collect())
    # With Spark's size-based choice off, the shuffle join path runs.
    with session_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        large_join = tag_with_zip(us, index)
        plan = _plan(large_join)
        assert "BroadcastHashJoin" not in plan
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
        assert Counter(tuple(r) for r in large_join.collect()) == small
    stations = active_stations(us)
    centroids = centroid_points(spark.read.parquet(f"{tables_odd}/zip_centroids.parquet"))
    nearest = sorted(nearest_targets(stations, centroids).collect())
    with session_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert sorted(nearest_targets(stations, centroids).collect()) == nearest


def test_hot_station_join_is_split_and_exact(spark):
    from collections import Counter
    from contextlib import ExitStack

    from airshed.operators.enrich import tag_with_zip
    from airshed.session import session_conf
    # Made-up readings: one station carries 300 000 rows, 200 others 1 000 each.
    hot = spark.range(300_000).select(F.lit(1.0).alias("latitude"), F.lit(1.0).alias("longitude"),
                                      F.col("id").cast("double").alias("value"))
    cold = spark.range(200_000).select((F.col("id") % 200 + 2).cast("double").alias("latitude"),
                                       F.lit(1.0).alias("longitude"),
                                       F.col("id").cast("double").alias("value"))
    readings = hot.unionByName(cold)
    index = spark.range(1, 202).select(F.col("id").cast("double").alias("latitude"),
                                       F.lit(1.0).alias("longitude"),
                                       (F.col("id") + 85000).alias("zip"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1MB",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256KB",
                "spark.sql.shuffle.partitions": "16"}
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(session_conf(spark, key, value))
        joined = tag_with_zip(readings, index)
        rows = joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "skew=true" in plan
    by_zip = Counter(r.zip for r in rows)
    assert by_zip[85001] == 300_000 and len(by_zip) == 201 and sum(by_zip.values()) == 500_000
