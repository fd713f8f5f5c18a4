"""Model jobs: next-day forecast, lockdown effect, station profile clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators import models
from airshed.operators.timeseries import daily_means
from airshed.plans.common import readings, tables


def forecast_daily_pm25(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day PM2.5 forecasts per ZIP, judged on held-out 2020 days."""
    (facts,) = tables(spark, tables_dir, "aq_facts")
    daily = daily_means(facts.where(F.col("parameter") == "pm25"), keys=("zip",))
    return models.next_day_forecast(daily)


def lockdown_effect_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lockdown-weeks level shift per ZIP and pollutant, net of season and weekday."""
    (facts,) = tables(spark, tables_dir, "aq_facts")
    return models.lockdown_effect(daily_means(facts))


def station_profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations clustered by the shape of their average weekly profile, per pollutant."""
    profiles = models.weekly_profiles(readings(spark, tables_dir, drop_empty=False))
    return models.profile_clusters(profiles)
