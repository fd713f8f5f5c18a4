"""The pandas-UDF forms equal the native expressions."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from airshed.functions import time as native
from airshed.functions import vectorized as vec
from airshed.functions.geo import manhattan_distance


def test_time_udfs_equal_native(spark, tables_odd):
    raw = spark.read.parquet(f"{tables_odd}/raw_readings.parquet").select("date.local")
    df = raw.select(native.event_time("local").alias("t"), vec.event_time_pandas("local").alias("p"))
    df = df.select("t", "p", native.iso_week("t").alias("w"), vec.iso_week_pandas("t").alias("pw"),
                   native.day_of_year("t").alias("d"), vec.day_of_year_pandas("t").alias("pd"))
    bad = df.where(~F.col("t").eqNullSafe(F.col("p")) | ~F.col("w").eqNullSafe(F.col("pw"))
                   | ~F.col("d").eqNullSafe(F.col("pd")))
    assert bad.count() == 0


def test_filter_and_distance_udfs_equal_native(spark, tables_odd):
    raw = spark.read.parquet(f"{tables_odd}/raw_readings.parquet")
    assert (raw.where(F.col("country") == "US").count()
            == raw.where(vec.equals_pandas("US")("country")).count())
    pts = raw.select(F.col("coordinates.latitude").alias("a"), F.col("coordinates.longitude").alias("b"))
    d = pts.select(manhattan_distance("a", "b", F.lit(33.0), F.lit(-112.0)).alias("n"),
                   vec.manhattan_distance_pandas("a", "b", F.lit(33.0), F.lit(-112.0)).alias("p"))
    assert d.where(~F.col("n").eqNullSafe(F.col("p"))).count() == 0


def test_dense_rank_udf_equals_window(spark):
    df = spark.createDataFrame([(1, 3.0), (1, 1.0), (1, 3.0), (2, 5.0), (1, 2.0)], "k int, v double")
    native_rank = df.withColumn("rank", F.dense_rank().over(Window.partitionBy("k").orderBy("v")))
    assert sorted(native_rank.collect()) == sorted(vec.dense_rank_pandas(df, ["k"], "v").collect())


def test_normalize_with_pandas_udfs_equals_native(spark, tables_odd):
    from airshed.operators.normalize import normalize_readings
    raw = spark.read.parquet(f"{tables_odd}/raw_readings.parquet")
    native_rows = normalize_readings(raw).select("time", "week", "day").collect()
    pandas_rows = normalize_readings(raw, impl="pandas").select("time", "week", "day").collect()
    assert sorted(native_rows, key=str) == sorted(pandas_rows, key=str)
