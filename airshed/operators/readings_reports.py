"""Reports over the archive: data quality, duplicates, lateness, sources."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.config import ACTIVE_AFTER, COUNTRY
from airshed.functions.time import event_time, month_start, utc_date
from airshed.operators.normalize import any_feed_field
from airshed.schemas import FEED_FIELDS
from airshed.session import shared_dir


def file_quality(raw: DataFrame, *, country: str = COUNTRY) -> DataFrame:
    """Per archived file, counts of the problems the load will meet."""
    local = F.col("date.local")
    bad_time = F.col("date").isNull() | event_time(local).isNull()
    no_coords = (F.col("coordinates").isNull() | F.col("coordinates.latitude").isNull()
                 | F.col("coordinates.longitude").isNull())
    non_us = F.col("country").isNull() | (F.col("country") != F.lit(country))

    def n(cond):
        return F.count(F.when(cond, 1))

    return (raw.groupBy("file_key")
            .agg(F.count(F.lit(1)).alias("rows"),
                 n(~any_feed_field()).alias("empty_rows"),
                 n(F.col("value").isNull()).alias("null_values"),
                 n(F.isnan("value")).alias("nan_values"),
                 n(F.col("value") == -999).alias("sentinel_values"),
                 n(bad_time).alias("bad_times"),
                 n(no_coords).alias("no_coordinates"),
                 n(non_us).alias("non_us")))


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Station, pollutant and instant reported more than once; do copies agree?"""
    return (readings.where(F.col("time").isNotNull() & F.col("latitude").isNotNull()
                           & F.col("longitude").isNotNull())
            .groupBy("latitude", "longitude", "parameter", "time")
            .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("value").alias("values"))
            .where(F.col("copies") > 1)
            .withColumn("conflicting", F.col("values") > 1))


def dedupe_archive(raw: DataFrame) -> DataFrame:
    """One row per group of copies (all 13 feed fields equal, nulls equal).

    The file key of the earliest file is kept. Grouping combines map-side,
    so a heavily repeated reading costs one row per task before the shuffle.
    """
    return (raw.groupBy(*FEED_FIELDS).agg(F.min("file_key").alias("file_key"))
            .select("file_key", *FEED_FIELDS))


def late_arrivals(readings_with_file: DataFrame) -> DataFrame:
    """Per (fetch date, parameter): rows, rows over a day late, and the worst lag."""
    fetch = F.substring("file_key", 1, 10).try_cast("date")
    lag = F.datediff(F.col("fetch_date"), utc_date("time"))
    return (readings_with_file.where(F.col("time").isNotNull())
            .withColumn("fetch_date", fetch)
            .withColumn("_lag", lag)
            .groupBy("fetch_date", "parameter")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("_lag") > 1, 1)).alias("late_rows"),
                 F.max("_lag").cast("int").alias("max_lag_days")))


def clean_country(col: str = "country"):
    return F.upper(F.trim(F.col(col)))


def source_share(readings: DataFrame) -> DataFrame:
    """Share of readings per source and source type within (country, month)."""
    counts = (readings.where(F.col("time").isNotNull())
              .groupBy(clean_country().alias("country"), month_start("time").alias("month"),
                       "sourceName", "sourceType")
              .agg(F.count(F.lit(1)).alias("readings")))
    w = Window.partitionBy("country", "month")
    return counts.withColumn("share", F.col("readings") / F.sum("readings").over(w))


def approx_distinct_stations(readings: DataFrame, *, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct stations (HyperLogLog++) and exact rows per (country, month)."""
    rows = readings.where(F.col("time").isNotNull() & F.col("latitude").isNotNull()
                          & F.col("longitude").isNotNull())
    return (rows.groupBy(clean_country().alias("country"), month_start("time").alias("month"))
            .agg(F.approx_count_distinct(F.struct("latitude", "longitude"), rsd).alias("stations"),
                 F.count(F.lit(1)).alias("readings")))


def frequent_locations(raw: DataFrame, *, support: float = 0.0075) -> DataFrame:
    """Locations carrying more than ``support`` of the rows that name a location.

    Counting per location combines map-side, so the shuffle carries one row
    per location and task; the counts are checkpointed once and the total
    (one scalar) is summed from them, so the archive is scanned once. The
    counts are exact, which meets any approximate-count bound.
    """
    shared_dir(raw.sparkSession)
    counts = (raw.where(F.col("location").isNotNull())
              .groupBy("location").agg(F.count(F.lit(1)).alias("readings"))
              .checkpoint())
    total = counts.agg(F.sum("readings")).first()[0] or 0
    return counts.where(F.col("readings") > F.lit(support * total))


def mobile_sensor_summary(readings: DataFrame) -> DataFrame:
    """Per mobile sensor and UTC day: readings, distinct positions, bounding box."""
    rows = readings.where((F.col("mobile") == F.lit(True)) & F.col("time").isNotNull()
                          & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                          & F.col("location").isNotNull())
    return (rows.groupBy("location", utc_date("time").alias("date"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.countDistinct("latitude", "longitude").alias("positions"),
                 F.min("latitude").alias("min_lat"), F.max("latitude").alias("max_lat"),
                 F.min("longitude").alias("min_lng"), F.max("longitude").alias("max_lng")))


def station_activity(readings: DataFrame, *, country: str = COUNTRY,
                     active_after: dt.datetime = ACTIVE_AFTER) -> DataFrame:
    """Per station: span, volume, pollutants, names, and whether it is indexable."""
    active = (F.col("country") == F.lit(country)) & (F.col("time") > F.lit(active_after))
    return (readings.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .groupBy("latitude", "longitude")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.min("time").alias("first_time"), F.max("time").alias("last_time"),
                 F.array_sort(F.collect_set("parameter")).alias("parameters"),
                 F.countDistinct("location").alias("locations"),
                 F.coalesce(F.max(active), F.lit(False)).alias("active")))
