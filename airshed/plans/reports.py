"""Reports over the national fact table (aq_facts) and the ZIP dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.config import PM25_DAILY_LIMIT
from airshed.operators import facts_reports as fr
from airshed.operators import aqi, episodes, stats, timeseries
from airshed.operators.onset import level_shift
from airshed.operators.peers import nearest_peers, weekly_profiles
from airshed.operators.units import in_common_units
from airshed.plans.common import FACTS_CTE, tables
from airshed.session import shared_dir, written


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables(spark, tables_dir, "aq_facts")[0]


def daily_zip_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean, min, max and count per ZIP, pollutant and unit."""
    return fr.daily_zip_means(_facts(spark, tables_dir))


def threshold_alarms(spark: SparkSession, tables_dir: str, *,
                     limit: float = PM25_DAILY_LIMIT) -> DataFrame:
    """ZIP-days whose daily mean PM2.5 exceeds the limit."""
    return fr.threshold_alarms(_facts(spark, tables_dir), limit=limit)


def exceedance_days(spark: SparkSession, tables_dir: str, *,
                    limit: float = PM25_DAILY_LIMIT) -> DataFrame:
    """Days over the PM2.5 limit per ZIP and year."""
    return fr.exceedance_days(_facts(spark, tables_dir), limit=limit)


def unit_mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ZIP and pollutant pairs whose facts mix units."""
    return fr.unit_mix(_facts(spark, tables_dir))


def hourly_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of UTC hours with a fact per ZIP, pollutant and day."""
    return fr.hourly_completeness(_facts(spark, tables_dir))


def top_polluted_zips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most polluted ZIPs per pollutant and year, ties included."""
    return fr.top_polluted_zips(_facts(spark, tables_dir)).select(
        "parameter", "year", "zip", "annual_mean", "rows", "rank")


def daily_parameter_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily means of every pollutant side by side per ZIP and day."""
    return fr.daily_parameter_pivot(_facts(spark, tables_dir))


def approx_percentiles_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p95 and p99 per ZIP, pollutant and year."""
    return fr.approx_percentiles(_facts(spark, tables_dir))


def monthly_state_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean level, volume and ZIP coverage per state, pollutant and month."""
    facts, centroids = tables(spark, tables_dir, "aq_facts", "zip_centroids")
    return fr.monthly_state_report(facts, centroids)


def state_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States ranked by annual mean PM2.5 each year."""
    facts, centroids = tables(spark, tables_dir, "aq_facts", "zip_centroids")
    return fr.state_rankings(facts, centroids).select("year", "state_id", "annual_mean", "rank")


def annual_state_zip_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual PM2.5 means at ZIP, state and nation level."""
    facts, centroids = tables(spark, tables_dir, "aq_facts", "zip_centroids")
    return fr.annual_state_zip_rollup(facts, centroids)


def daily_aqi_pm25(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily PM2.5 Air Quality Index and category of every ZIP-day.

    Daily means pool units and count measured values only (time set,
    value >= 0), as the daily alarms do; the index follows the US EPA
    24-hour PM2.5 breakpoints.
    """
    daily = fr.daily_pollutant_means(_facts(spark, tables_dir), "pm25")
    return aqi.daily_aqi(daily).select("zip", "date", "daily_mean", "rows", "aqi", "category")


def rolling_24h_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fact with the trailing 24-hour mean of its ZIP and pollutant."""
    out = timeseries.trailing_24h_mean(_facts(spark, tables_dir))
    return out.select("time", "zip", "parameter", "value", "mean_24h", "rows_24h")


def fill_hourly_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete hourly series per ZIP and pollutant with interpolated gaps."""
    hourly = timeseries.hourly_means(_facts(spark, tables_dir))
    return timeseries.fill_hourly_gaps(hourly)


def zip_trend_slope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear trend of daily means per ZIP and pollutant."""
    return timeseries.trend_slope(timeseries.daily_means(_facts(spark, tables_dir)))


def parameter_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of hourly PM2.5 and PM10 per ZIP."""
    return stats.pair_correlation(_facts(spark, tables_dir))


def pm25_from_pm10_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PM2.5 estimates from PM10 for hours that lack PM2.5."""
    return stats.impute_pm25_from_pm10(_facts(spark, tables_dir))


def facts_in_common_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table rewritten with one spelling and one unit per pollutant."""
    return written(in_common_units(_facts(spark, tables_dir)), "common-units")


def pollution_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Episodes of high PM2.5 that spread over neighbouring ZIPs and days."""
    facts, centroids = tables(spark, tables_dir, "aq_facts", "zip_centroids")
    return episodes.pollution_episodes(episodes.polluted_zip_days(facts), centroids).withColumn(
        "first_zip", F.col("first_zip").cast("int"))


def peer_zips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ZIP's five ZIPs in other states whose weekly PM2.5 ran most alike in 2019."""
    facts, centroids = tables(spark, tables_dir, "aq_facts", "zip_centroids")
    shared_dir(spark)
    return nearest_peers(weekly_profiles(facts), centroids)


def lockdown_onset_by_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date in spring 2020 on which each ZIP's level of each pollutant shifted."""
    return level_shift(_facts(spark, tables_dir))



# --- expected results in SQL (DuckDB), compared with the jobs by the tests ---

DAILY_ZIP_MEANS_SQL = f"""
WITH {FACTS_CTE}
SELECT zip, parameter, unit, CAST(time AS DATE) AS date, avg(value) AS mean_value,
       min(value) AS min_value, max(value) AS max_value, count(*) AS rows
FROM af WHERE time IS NOT NULL AND value >= 0
GROUP BY zip, parameter, unit, CAST(time AS DATE)
"""

_PM25_DAILY = f"""
WITH {FACTS_CTE}, d AS (
  SELECT zip, CAST(time AS DATE) AS date, avg(value) AS daily_mean, max(value) AS max_value,
         count(*) AS rows
  FROM af WHERE parameter = 'pm25' AND time IS NOT NULL AND value >= 0
  GROUP BY zip, CAST(time AS DATE)
)
"""

THRESHOLD_ALARMS_SQL = _PM25_DAILY + "SELECT * FROM d WHERE daily_mean > 35.0"

EXCEEDANCE_DAYS_SQL = _PM25_DAILY + """
SELECT zip, CAST(year(date) AS INTEGER) AS year, count(*) AS days_measured,
       count(*) FILTER (WHERE daily_mean > 35.0) AS days_over,
       count(*) FILTER (WHERE daily_mean > 35.0) / count(*) AS share
FROM d GROUP BY zip, year(date)
"""

UNIT_MIX_REPORT_SQL = f"""
WITH {FACTS_CTE}, u AS (SELECT zip, parameter, unit, count(*) AS rows FROM af GROUP BY ALL)
SELECT *, count(unit) OVER (PARTITION BY zip, parameter) AS units_in_pair FROM u
"""

HOURLY_COMPLETENESS_SQL = f"""
WITH {FACTS_CTE}
SELECT zip, parameter, CAST(time AS DATE) AS date,
       CAST(count(DISTINCT date_trunc('hour', time)) AS INTEGER) AS hours,
       count(DISTINCT date_trunc('hour', time)) / 24.0 AS completeness
FROM af WHERE time IS NOT NULL GROUP BY zip, parameter, CAST(time AS DATE)
"""

TOP_POLLUTED_ZIPS_SQL = f"""
WITH {FACTS_CTE}, a AS (
  SELECT parameter, CAST(year(time) AS INTEGER) AS year, zip, avg(value) AS annual_mean,
         count(*) AS rows
  FROM af WHERE time IS NOT NULL AND value >= 0
  GROUP BY parameter, year(time), zip HAVING count(*) >= 24
), r AS (
  SELECT *, CAST(rank() OVER (PARTITION BY parameter, year ORDER BY annual_mean DESC) AS INTEGER) AS rank
  FROM a
)
SELECT * FROM r WHERE rank <= 10
"""

DAILY_PARAMETER_PIVOT_SQL = f"""
WITH {FACTS_CTE}
SELECT zip, CAST(time AS DATE) AS date,
  avg(value) FILTER (WHERE parameter = 'pm25') AS pm25,
  avg(value) FILTER (WHERE parameter = 'pm10') AS pm10,
  avg(value) FILTER (WHERE parameter = 'o3') AS o3,
  avg(value) FILTER (WHERE parameter = 'no2') AS no2,
  avg(value) FILTER (WHERE parameter = 'so2') AS so2,
  avg(value) FILTER (WHERE parameter = 'co') AS co,
  avg(value) FILTER (WHERE parameter = 'bc') AS bc
FROM af WHERE time IS NOT NULL AND value >= 0
  AND parameter IN ('pm25', 'pm10', 'o3', 'no2', 'so2', 'co', 'bc')
GROUP BY zip, CAST(time AS DATE)
"""

_WITH_STATE = f"""
WITH {FACTS_CTE}, s AS (
  SELECT af.*, c.state_id FROM af JOIN zip_centroids c ON af.zip = c.zip
  WHERE af.time IS NOT NULL AND af.value >= 0
)
"""

MONTHLY_STATE_REPORT_SQL = _WITH_STATE + """
SELECT state_id, parameter, CAST(date_trunc('month', time) AS DATE) AS month,
       avg(value) AS mean_value, count(*) AS readings, count(DISTINCT zip) AS zips
FROM s GROUP BY ALL
"""

STATE_RANKINGS_SQL = _WITH_STATE + """, a AS (
  SELECT CAST(year(time) AS INTEGER) AS year, state_id, avg(value) AS annual_mean
  FROM s WHERE parameter = 'pm25' AND state_id IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(dense_rank() OVER (PARTITION BY year ORDER BY annual_mean DESC) AS INTEGER) AS rank
FROM a
"""

ANNUAL_STATE_ZIP_ROLLUP_SQL = _WITH_STATE + """
SELECT CASE WHEN grouping(zip) = 0 THEN 'zip' WHEN grouping(state_id) = 0 THEN 'state'
            ELSE 'nation' END AS level,
       CAST(year(time) AS INTEGER) AS year, state_id, CAST(zip AS BIGINT) AS zip,
       avg(value) AS mean_value, count(*) AS readings, count(DISTINCT zip) AS zips
FROM s WHERE parameter = 'pm25'
GROUP BY ROLLUP (year(time), state_id, zip)
HAVING grouping(year(time)) = 0
"""

ROLLING_24H_MEAN_SQL = f"""
WITH {FACTS_CTE}
SELECT time, zip, parameter, value,
  avg(value) OVER w AS mean_24h, count(*) OVER w AS rows_24h
FROM af WHERE time IS NOT NULL
WINDOW w AS (PARTITION BY zip, parameter ORDER BY time
             RANGE BETWEEN INTERVAL 86399999999 MICROSECONDS PRECEDING AND CURRENT ROW)
"""

FILL_HOURLY_GAPS_SQL = f"""
WITH {FACTS_CTE}, h AS (
  SELECT zip, parameter, date_trunc('hour', time) AS hour, avg(value) AS value
  FROM af WHERE time IS NOT NULL AND value >= 0 GROUP BY ALL
), n AS (
  SELECT *, lead(hour) OVER w AS nh, lead(value) OVER w AS nv
  FROM h WINDOW w AS (PARTITION BY zip, parameter ORDER BY hour)
)
SELECT zip, parameter, hour, value, false AS filled FROM n
UNION ALL
SELECT n.zip, n.parameter, g.gh AS hour,
  n.value + (n.nv - n.value) * (epoch_us(g.gh) - epoch_us(n.hour)) / (epoch_us(n.nh) - epoch_us(n.hour)),
  true AS filled
FROM n, LATERAL (SELECT unnest(generate_series(n.hour + INTERVAL 1 HOUR,
                                               n.nh - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS gh) g
WHERE n.nh IS NOT NULL AND epoch_us(n.nh) - epoch_us(n.hour) > 3600000000
  AND epoch_us(n.nh) - epoch_us(n.hour) <= 72 * 3600000000
"""

ZIP_TREND_SLOPE_SQL = f"""
WITH {FACTS_CTE}, d AS (
  SELECT zip, parameter, CAST(time AS DATE) AS date, avg(value) AS m
  FROM af WHERE time IS NOT NULL AND value >= 0 GROUP BY ALL
)
SELECT zip, parameter, count(*) AS days,
  365 * regr_slope(m, CAST(date - DATE '2019-01-01' AS DOUBLE)) AS slope_per_year,
  regr_intercept(m, CAST(date - DATE '2019-01-01' AS DOUBLE)) AS intercept
FROM d GROUP BY zip, parameter HAVING count(*) >= 30
"""

_PAIRED_HOURLY = f"""
WITH {FACTS_CTE}, h AS (
  SELECT zip, parameter, date_trunc('hour', time) AS hour, avg(value) AS v
  FROM af WHERE time IS NOT NULL AND value >= 0 AND parameter IN ('pm25', 'pm10')
  GROUP BY ALL
), p AS (
  SELECT zip, hour, max(v) FILTER (WHERE parameter = 'pm25') AS pm25,
         max(v) FILTER (WHERE parameter = 'pm10') AS pm10
  FROM h GROUP BY zip, hour
)
"""

PARAMETER_CORRELATION_SQL = _PAIRED_HOURLY + """
SELECT zip, count(*) AS pairs,
  CASE WHEN var_samp(pm25) > 0 AND var_samp(pm10) > 0 THEN corr(pm25, pm10) END AS pearson
FROM p WHERE pm25 IS NOT NULL AND pm10 IS NOT NULL
GROUP BY zip HAVING count(*) >= 3
"""

PM25_FROM_PM10_IMPUTATION_SQL = _PAIRED_HOURLY + """, fit AS (
  SELECT zip, count(*) AS fit_hours, regr_slope(pm25, pm10) AS b,
         regr_intercept(pm25, pm10) AS a
  FROM p WHERE pm25 IS NOT NULL AND pm10 IS NOT NULL
  GROUP BY zip HAVING count(*) >= 10 AND var_samp(pm10) > 0
)
SELECT p.zip, p.hour, p.pm10, fit.a + fit.b * p.pm10 AS estimate, fit.a, fit.b, fit.fit_hours
FROM p JOIN fit ON p.zip = fit.zip WHERE p.pm25 IS NULL AND p.pm10 IS NOT NULL
"""

DAILY_AQI_PM25_SQL = _PM25_DAILY + """, t AS (
  SELECT *, floor(daily_mean * 10 + 1e-9) / 10 AS c FROM d
), b(c_lo, c_hi, i_lo, i_hi, category) AS (VALUES
  (0.0, 9.0, 0, 50, 'Good'), (9.1, 35.4, 51, 100, 'Moderate'),
  (35.5, 55.4, 101, 150, 'Unhealthy for Sensitive Groups'),
  (55.5, 125.4, 151, 200, 'Unhealthy'), (125.5, 225.4, 201, 300, 'Very Unhealthy'),
  (225.5, 325.4, 301, 500, 'Hazardous'))
SELECT t.zip, t.date, t.daily_mean, t.rows,
  CAST(round((b.i_hi - b.i_lo) / (b.c_hi - b.c_lo) * (t.c - b.c_lo) + b.i_lo) AS INTEGER) AS aqi,
  b.category
FROM t LEFT JOIN b ON t.c >= b.c_lo AND (t.c <= b.c_hi OR b.c_lo = 225.5)
"""

FACTS_IN_COMMON_UNITS_SQL = f"""
WITH {FACTS_CTE}, named AS (
  SELECT *, trim(lower(parameter)) AS p, trim(lower(unit)) AS u,
    CASE WHEN trim(lower(unit)) = 'ppm' THEN CASE trim(lower(parameter))
      WHEN 'o3' THEN 48.00::DOUBLE WHEN 'no2' THEN 46.01 WHEN 'so2' THEN 64.07 WHEN 'co' THEN 28.01 END END AS mass
  FROM af
)
SELECT time, week, day, zip, p AS parameter,
  CASE WHEN mass IS NOT NULL OR u IN ('\u00b5g/m\u00b3', '\u03bcg/m\u00b3', 'ug/m3')
       THEN '\u00b5g/m\u00b3' ELSE unit END AS unit,
  CASE WHEN mass IS NULL OR value = -999 THEN value ELSE value * 1000 * mass / 24.45::DOUBLE END AS value
FROM named
"""

LOCKDOWN_ONSET_BY_ZIP_SQL = f"""
WITH {FACTS_CTE}, d AS (
  SELECT zip, parameter, unit, CAST(time AS DATE) AS date, avg(value) AS level
  FROM af WHERE value >= 0 AND NOT isnan(value)
    AND CAST(time AS DATE) BETWEEN DATE '2020-02-01' AND DATE '2020-05-10' GROUP BY ALL
), splits AS (
  SELECT a.zip, a.parameter, a.unit, a.date,
    avg(b.level) FILTER (b.date < a.date) AS mean_before, avg(b.level) FILTER (b.date >= a.date) AS mean_after,
    var_pop(b.level) FILTER (b.date < a.date) * count(*) FILTER (b.date < a.date)
      + var_pop(b.level) FILTER (b.date >= a.date) * count(*) FILTER (b.date >= a.date) AS error
  FROM d a JOIN d b ON a.zip IS NOT DISTINCT FROM b.zip AND a.parameter IS NOT DISTINCT FROM b.parameter
    AND a.unit IS NOT DISTINCT FROM b.unit
  GROUP BY ALL
  HAVING count(*) FILTER (b.date < a.date) >= 7 AND count(*) FILTER (b.date >= a.date) >= 7
    AND max(b.level) - min(b.level) > 1e-9
), best AS (
  SELECT zip, parameter, unit, min(error) * (1 + 1e-9) AS most FROM splits GROUP BY ALL
), onset AS (
  SELECT s.* FROM splits s JOIN best b ON s.zip IS NOT DISTINCT FROM b.zip
    AND s.parameter IS NOT DISTINCT FROM b.parameter AND s.unit IS NOT DISTINCT FROM b.unit AND error <= most
  QUALIFY row_number() OVER (PARTITION BY s.zip, s.parameter, s.unit ORDER BY date) = 1
), n AS (SELECT zip, parameter, unit, count(*) AS days FROM d GROUP BY ALL)
SELECT n.*, o.date AS onset, mean_before, mean_after,
  CASE WHEN mean_before <> 0 THEN 100 * (mean_after - mean_before) / mean_before END AS pct_change
FROM n LEFT JOIN onset o ON n.zip IS NOT DISTINCT FROM o.zip
  AND n.parameter IS NOT DISTINCT FROM o.parameter AND n.unit IS NOT DISTINCT FROM o.unit
"""
