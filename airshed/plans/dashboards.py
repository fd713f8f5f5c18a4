"""Dashboard series and baseline comparisons over the fact table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.config import (
    BASELINE_YEAR, LOCKDOWN_WEEKS, PARAMETER, RANGE_END, RANGE_START, ZIP_CODE,
)
from airshed.functions.time import in_utc_years
from airshed.operators.baseline import (
    attach_weekly_baseline, readings_vs_baseline, weekly_baseline, window_change,
    year_over_year_weekly as _yoy,
)
from airshed.plans.common import FACTS_CTE, FLAT_READINGS_CTE, tables
from airshed.plans.ingest import backfill, index_stations, mart_table, station_readings
from airshed.session import run_dir
from airshed.sources.warehouse import read_facts_by_year, write_facts_by_year


def zip_vs_baseline(spark: SparkSession, tables_dir: str, *, zip_code: int = ZIP_CODE,
                    parameter: str = PARAMETER, start: dt.datetime = RANGE_START,
                    end: dt.datetime = RANGE_END,
                    baseline_year: int = BASELINE_YEAR) -> DataFrame:
    """Each reading of one ZIP and pollutant in a range beside its weekly baseline.

    ``weekly_avg`` is the mean of the same stored ISO week in
    ``baseline_year`` over that ZIP and pollutant (every row counts, units
    ignored), or null when the week has no baseline. Ordered by time.
    """
    (facts,) = tables(spark, tables_dir, "aq_facts")
    return readings_vs_baseline(facts, zip_code=zip_code, parameter=parameter,
                                start=start, end=end, baseline_year=baseline_year)


def zip_vs_baseline_partitioned(spark: SparkSession, tables_dir: str, *, zip_code: int = ZIP_CODE,
                                parameter: str = PARAMETER, start: dt.datetime = RANGE_START,
                                end: dt.datetime = RANGE_END,
                                baseline_year: int = BASELINE_YEAR) -> DataFrame:
    """``zip_vs_baseline`` answered from facts stored by year and pollutant.

    Only the folders of the two years and the one pollutant are read.
    """
    (facts,) = tables(spark, tables_dir, "aq_facts")
    path = f"{run_dir(spark, 'dashboard_by_year')}/facts"
    write_facts_by_year(facts, path)
    return readings_vs_baseline(read_facts_by_year(spark, path), zip_code=zip_code,
                                parameter=parameter, start=start, end=end,
                                baseline_year=baseline_year)


def mart_vs_baseline(spark: SparkSession, tables_dir: str, *, zip_code: int = ZIP_CODE,
                     parameter: str = PARAMETER, start: dt.datetime = RANGE_START,
                     end: dt.datetime = RANGE_END,
                     baseline_year: int = BASELINE_YEAR) -> DataFrame:
    """The dashboard series over a mart built from the archive.

    Builds the station index, back-fills the archive into facts and the
    one-ZIP mart, then compares each mart reading with the mart's weekly
    baseline.
    """
    (raw, centroids) = tables(spark, tables_dir, "raw_readings", "zip_centroids")
    base = run_dir(spark, "mart_dashboard")
    index = index_stations(spark, station_readings(raw), centroids, f"{base}/index")
    backfill(spark, raw, index, base, "backfill", zip_code=zip_code)
    mart = mart_table(spark, base)
    return readings_vs_baseline(mart, zip_code=None, parameter=parameter, start=start,
                                end=end, baseline_year=baseline_year)


def weekly_baseline_all(spark: SparkSession, tables_dir: str, *,
                        baseline_year: int = BASELINE_YEAR) -> DataFrame:
    """Weekly mean and row count of every ZIP and pollutant in the baseline year."""
    (facts,) = tables(spark, tables_dir, "aq_facts")
    return weekly_baseline(facts, baseline_year=baseline_year)


def national_vs_baseline(spark: SparkSession, tables_dir: str, *, year: int = 2020,
                         baseline_year: int = BASELINE_YEAR) -> DataFrame:
    """Every reading of one year (2020 by default) beside its weekly baseline."""
    (facts,) = tables(spark, tables_dir, "aq_facts")
    base = weekly_baseline(facts, baseline_year=baseline_year)
    series = facts.where(in_utc_years("time", year))
    return (attach_weekly_baseline(series, base)
            .select("time", "zip", "parameter", "value", "weekly_avg",
                    (F.col("value") - F.col("weekly_avg")).alias("delta")))


def year_over_year_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly means of 2019 and 2020 side by side per ZIP and pollutant."""
    (facts,) = tables(spark, tables_dir, "aq_facts")
    return _yoy(facts, years=(2019, 2020)).select(
        "zip", "parameter", "week", "avg_2019", "avg_2020", "change")


def lockdown_change_by_zip(spark: SparkSession, tables_dir: str, *,
                           weeks: tuple[int, int] = LOCKDOWN_WEEKS) -> DataFrame:
    """Mean level in the lockdown weeks of 2020 against the same weeks of 2019."""
    (facts,) = tables(spark, tables_dir, "aq_facts")
    return window_change(facts, weeks=weeks, years=(2019, 2020))


# --- expected results in SQL (DuckDB), compared with the jobs by the tests ---

ZIP_VS_BASELINE_SQL = f"""
WITH {FACTS_CTE}, scoped AS (
  SELECT * FROM af WHERE zip = 85006 AND parameter = 'pm10'
), baseline AS (
  SELECT week, avg(value) AS weekly_avg FROM scoped
  WHERE time IS NOT NULL AND year(time) = 2019 GROUP BY week
)
SELECT s.time, s.value, b.weekly_avg
FROM scoped s LEFT JOIN baseline b ON b.week = weekofyear(s.time)
WHERE s.time BETWEEN TIMESTAMP '2020-01-01 00:00:00' AND TIMESTAMP '2020-12-31 23:59:59'
ORDER BY s.time
"""

MART_VS_BASELINE_SQL = f"""
WITH {FLAT_READINGS_CTE}, scoped AS (
  SELECT * FROM facts WHERE zip = 85006 AND parameter = 'pm10'
), baseline AS (
  SELECT week, avg(value) AS weekly_avg FROM scoped
  WHERE time IS NOT NULL AND year(time) = 2019 GROUP BY week
)
SELECT s.time, s.value, b.weekly_avg
FROM scoped s LEFT JOIN baseline b ON b.week = weekofyear(s.time)
WHERE s.time BETWEEN TIMESTAMP '2020-01-01 00:00:00' AND TIMESTAMP '2020-12-31 23:59:59'
ORDER BY s.time
"""

WEEKLY_BASELINE_ALL_SQL = f"""
WITH {FACTS_CTE}
SELECT zip, parameter, week, avg(value) AS weekly_avg, count(*) AS rows
FROM af WHERE time IS NOT NULL AND year(time) = 2019
GROUP BY zip, parameter, week
"""

NATIONAL_VS_BASELINE_SQL = f"""
WITH {FACTS_CTE}, baseline AS (
  SELECT zip, parameter, week, avg(value) AS weekly_avg
  FROM af WHERE time IS NOT NULL AND year(time) = 2019
  GROUP BY zip, parameter, week
)
SELECT a.time, a.zip, a.parameter, a.value, b.weekly_avg, a.value - b.weekly_avg AS delta
FROM af a LEFT JOIN baseline b
  ON a.zip = b.zip AND a.parameter = b.parameter AND b.week = weekofyear(a.time)
WHERE a.time IS NOT NULL AND year(a.time) = 2020
"""

YEAR_OVER_YEAR_WEEKLY_SQL = f"""
WITH {FACTS_CTE}
SELECT zip, parameter, week,
  avg(value) FILTER (WHERE year(time) = 2019) AS avg_2019,
  avg(value) FILTER (WHERE year(time) = 2020) AS avg_2020,
  avg(value) FILTER (WHERE year(time) = 2020) - avg(value) FILTER (WHERE year(time) = 2019) AS change
FROM af WHERE time IS NOT NULL AND year(time) IN (2019, 2020)
GROUP BY zip, parameter, week
"""

LOCKDOWN_CHANGE_BY_ZIP_SQL = f"""
WITH {FACTS_CTE}, g AS (
  SELECT zip, parameter,
    avg(value) FILTER (WHERE year(time) = 2019) AS mean_2019,
    avg(value) FILTER (WHERE year(time) = 2020) AS mean_2020,
    count(*) FILTER (WHERE year(time) = 2019) AS rows_2019,
    count(*) FILTER (WHERE year(time) = 2020) AS rows_2020
  FROM af WHERE time IS NOT NULL AND value >= 0 AND week BETWEEN 12 AND 19
    AND year(time) IN (2019, 2020)
  GROUP BY zip, parameter
)
SELECT zip, parameter, mean_2019, mean_2020,
  CASE WHEN mean_2019 <> 0 THEN 100 * (mean_2020 - mean_2019) / mean_2019 END AS pct_change,
  rows_2019, rows_2020
FROM g WHERE rows_2019 > 0 AND rows_2020 > 0
"""
