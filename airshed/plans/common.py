"""Inputs shared by the jobs: the flat readings, facts and the index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.config import ACTIVE_AFTER, COUNTRY
from airshed.operators.normalize import normalize_readings, us_readings
from airshed.operators.station_index import active_stations, station_index
from airshed.session import ensure_utc, written
from airshed.sources.tables import read_table


def tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    """Pin UTC and read the named tables of ``tables_dir``."""
    ensure_utc(spark)
    return [read_table(spark, tables_dir, n) for n in names]


def readings(spark: SparkSession, tables_dir: str, **kwargs) -> DataFrame:
    """The archive as flat readings (normalize_readings)."""
    (raw,) = tables(spark, tables_dir, "raw_readings")
    return normalize_readings(raw, **kwargs)


def index_from(readings_df: DataFrame, centroids: DataFrame, *,
               country: str = COUNTRY, active_after=ACTIVE_AFTER) -> DataFrame:
    """The station index built from flat readings and ZIP centroids.

    It is stored, so that Spark knows its size when it plans a join with it.
    """
    stations = active_stations(readings_df, country=country, active_after=active_after)
    return written(station_index(stations, centroids), "station-index")


def us_readings_with_index(spark: SparkSession, tables_dir: str,
                           **kwargs) -> tuple[DataFrame, DataFrame]:
    """(US flat readings, station index) of a tables folder.

    Both skip the all-null row check, which a country match makes
    redundant, so their scans read only the columns they use.
    """
    (raw, centroids) = tables(spark, tables_dir, "raw_readings", "zip_centroids")
    lean = normalize_readings(raw, drop_empty=False, **kwargs)
    return us_readings(lean), index_from(lean, centroids)


# --- expected results in SQL ---------------------------------------------
# DuckDB statements of job results, over views named after the tables; the
# tests run them and compare rows with the Spark jobs. Instants are UTC
# wall-clock timestamps. These common table expressions are shared:

# The archive as flat readings, with the station index built from it; the
# common prefix of the statements over raw_readings.
FLAT_READINGS_CTE = """
flat0 AS (
  SELECT *, try_cast("date"."local" AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS ts
  FROM raw_readings
  WHERE NOT (attribution IS NULL AND averagingPeriod IS NULL AND city IS NULL
    AND coordinates IS NULL AND country IS NULL AND "date" IS NULL
    AND location IS NULL AND mobile IS NULL AND parameter IS NULL
    AND sourceName IS NULL AND sourceType IS NULL AND unit IS NULL AND value IS NULL)
), flat AS (
  SELECT city, country, location, mobile, parameter, sourceName, sourceType, unit,
    CASE WHEN value IS NULL OR isnan(value) THEN 0.0 ELSE value END AS value,
    ts AS time,
    coordinates.latitude AS latitude, coordinates.longitude AS longitude,
    averagingPeriod.unit AS ap_units, averagingPeriod.value AS ap_value,
    CAST(weekofyear(ts) AS INTEGER) AS week, CAST(dayofyear(ts) AS INTEGER) AS day,
    file_key, "date"."local" AS local_text
  FROM flat0
), stations AS (
  SELECT DISTINCT latitude, longitude FROM flat
  WHERE country = 'US' AND time > TIMESTAMP '2020-06-06 00:00:00'
    AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND NOT isnan(latitude) AND NOT isnan(longitude)
), centroid_points AS (
  SELECT zip, lat, lng FROM zip_centroids
  WHERE lat IS NOT NULL AND lng IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lng)
), station_pairs AS (
  SELECT s.latitude, s.longitude, c.zip,
         abs(s.latitude - c.lat) + abs(s.longitude - c.lng) AS distance
  FROM stations s CROSS JOIN centroid_points c
), station_index AS (
  SELECT DISTINCT latitude, longitude, zip FROM (
    SELECT *, min(distance) OVER (PARTITION BY latitude, longitude) AS best
    FROM station_pairs) p
  WHERE distance = best
), facts AS (
  SELECT f.time, f.week, f.day, CAST(i.zip AS INTEGER) AS zip, f.parameter, f.unit, f.value
  FROM flat f JOIN station_index i USING (latitude, longitude)
  WHERE f.country = 'US'
)
"""

# aq_facts with its instants as UTC wall-clock timestamps.
FACTS_CTE = """
af AS (
  SELECT time AT TIME ZONE 'UTC' AS time, week, day, zip, parameter, unit, value
  FROM aq_facts
)
"""
