"""Reports over the fact table (time, week, day, zip, parameter, unit, value).

Unless stated otherwise, "measured rows" are facts with a time and a
non-negative value: 0.0 fills count, while -999 sentinels and other
negatives are excluded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.config import PM25_DAILY_LIMIT, POLLUTANTS
from airshed.functions.time import hour_start, month_start, utc_date, utc_year


def measured(facts: DataFrame) -> DataFrame:
    """Facts with a time and a non-negative value."""
    return facts.where(F.col("time").isNotNull() & (F.col("value") >= 0))


def daily_zip_means(facts: DataFrame) -> DataFrame:
    """Daily mean, min, max and count per (zip, parameter, unit, UTC date)."""
    return (measured(facts)
            .groupBy("zip", "parameter", "unit", utc_date("time").alias("date"))
            .agg(F.avg("value").alias("mean_value"), F.min("value").alias("min_value"),
                 F.max("value").alias("max_value"), F.count(F.lit(1)).alias("rows")))


def daily_pollutant_means(facts: DataFrame, parameter: str = "pm25") -> DataFrame:
    """Daily mean, max and count of one pollutant per (zip, date), units pooled."""
    return (measured(facts).where(F.col("parameter") == F.lit(parameter))
            .groupBy("zip", utc_date("time").alias("date"))
            .agg(F.avg("value").alias("daily_mean"), F.max("value").alias("max_value"),
                 F.count(F.lit(1)).alias("rows")))


def threshold_alarms(facts: DataFrame, *, limit: float = PM25_DAILY_LIMIT,
                     parameter: str = "pm25") -> DataFrame:
    """ZIP-days whose daily mean strictly exceeds ``limit``."""
    return daily_pollutant_means(facts, parameter).where(F.col("daily_mean") > limit)


def exceedance_days(facts: DataFrame, *, limit: float = PM25_DAILY_LIMIT,
                    parameter: str = "pm25") -> DataFrame:
    """Per (zip, year): days with a daily mean, days over the limit, their share."""
    days = daily_pollutant_means(facts, parameter)
    return (days.groupBy("zip", F.year("date").cast("int").alias("year"))
            .agg(F.count(F.lit(1)).alias("days_measured"),
                 F.count(F.when(F.col("daily_mean") > limit, 1)).alias("days_over"))
            .withColumn("share", F.col("days_over") / F.col("days_measured")))


def unit_mix(facts: DataFrame) -> DataFrame:
    """Rows per (zip, parameter, unit) and the distinct units of each pair."""
    per_unit = facts.groupBy("zip", "parameter", "unit").agg(F.count(F.lit(1)).alias("rows"))
    pair = Window.partitionBy("zip", "parameter")
    return per_unit.withColumn("units_in_pair", F.count("unit").over(pair))


def hourly_completeness(facts: DataFrame) -> DataFrame:
    """Share of the 24 UTC hours of each (zip, parameter, date) having a fact."""
    hours = (facts.where(F.col("time").isNotNull())
             .select("zip", "parameter", hour_start("time").alias("hour")).distinct())
    return (hours.groupBy("zip", "parameter", utc_date("hour").alias("date"))
            .agg(F.count(F.lit(1)).cast("int").alias("hours"))
            .withColumn("completeness", F.col("hours") / 24.0))


def top_polluted_zips(facts: DataFrame, *, top: int = 10, min_rows: int = 24) -> DataFrame:
    """The ``top`` ZIPs by annual mean per (parameter, year), ties sharing a rank."""
    annual = (measured(facts)
              .groupBy("parameter", utc_year("time").alias("year"), "zip")
              .agg(F.avg("value").alias("annual_mean"), F.count(F.lit(1)).alias("rows"))
              .where(F.col("rows") >= min_rows))
    w = Window.partitionBy("parameter", "year").orderBy(F.col("annual_mean").desc())
    return (annual.withColumn("rank", F.rank().over(w).cast("int"))
            .where(F.col("rank") <= top))


def daily_parameter_pivot(facts: DataFrame, pollutants: Sequence[str] = POLLUTANTS) -> DataFrame:
    """One row per (zip, date) with each pollutant's daily mean in its own column."""
    rows = measured(facts).where(F.col("parameter").isin(*pollutants))
    return (rows.groupBy("zip", utc_date("time").alias("date"))
            .pivot("parameter", list(pollutants)).agg(F.avg("value"))
            .select("zip", "date", *pollutants))


def approx_percentiles(facts: DataFrame, *, accuracy: int = 1_000) -> DataFrame:
    """Approximate p50, p95 and p99 per (zip, parameter, year) with exact counts.

    Each percentile is a value of the group whose rank is within
    ``rows / accuracy`` of the exact rank (a mergeable quantile sketch, so
    no group is ever held whole in memory).
    """
    q = F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy)
    return (measured(facts)
            .groupBy("zip", "parameter", utc_year("time").alias("year"))
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("zip", "parameter", "year", "rows",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99")))


def with_state(facts: DataFrame, centroids: DataFrame) -> DataFrame:
    """Facts joined to their ZIP's centroid rows (state_id added; unmatched drop).

    Two narrow columns of the ZIP dimension are joined, which Spark broadcasts by size.
    """
    dim = centroids.select(F.col("zip").alias("_czip"), "state_id")
    return (facts.join(dim, F.col("zip") == F.col("_czip"), "inner")
            .drop("_czip"))


def monthly_state_report(facts: DataFrame, centroids: DataFrame) -> DataFrame:
    """Mean level, volume and ZIP coverage per (state, parameter, month)."""
    return (with_state(measured(facts), centroids)
            .groupBy("state_id", "parameter", month_start("time").alias("month"))
            .agg(F.avg("value").alias("mean_value"), F.count(F.lit(1)).alias("readings"),
                 F.countDistinct("zip").alias("zips")))


def state_rankings(facts: DataFrame, centroids: DataFrame, *, parameter: str = "pm25") -> DataFrame:
    """States dense-ranked by annual mean of one pollutant, per year."""
    annual = (with_state(measured(facts).where(F.col("parameter") == F.lit(parameter)), centroids)
              .where(F.col("state_id").isNotNull())
              .groupBy(utc_year("time").alias("year"), "state_id")
              .agg(F.avg("value").alias("annual_mean")))
    w = Window.partitionBy("year").orderBy(F.col("annual_mean").desc())
    return annual.withColumn("rank", F.dense_rank().over(w).cast("int"))


def annual_state_zip_rollup(facts: DataFrame, centroids: DataFrame, *,
                            parameter: str = "pm25") -> DataFrame:
    """Annual means at ZIP, state and nation level in one table (a rollup).

    ``level`` tells a rolled-up null state apart from a real null state_id.
    """
    rows = with_state(measured(facts).where(F.col("parameter") == F.lit(parameter)), centroids)
    rolled = (rows.withColumn("year", utc_year("time"))
              .withColumn("zip", F.col("zip").cast("long"))
              .rollup("year", "state_id", "zip")
              .agg(F.avg("value").alias("mean_value"), F.count(F.lit(1)).alias("readings"),
                   F.countDistinct("zip").alias("zips"),
                   F.grouping_id().alias("_g")))
    level = (F.when(F.col("_g") == 0, "zip").when(F.col("_g") == 1, "state")
             .when(F.col("_g") == 3, "nation"))
    return (rolled.where(F.col("_g") != 7)
            .select(level.alias("level"), "year", "state_id", "zip", "mean_value",
                    "readings", "zips"))
