"""Stations that join and leave the network, from small monthly summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.time import utc_date
from airshed.operators.spatial import valid_point

#: Size of a sketch (2 ** 14 entries): exact for fewer stations, then within about 1 %.
SKETCH_BITS = 14


def monthly_summaries(readings: DataFrame) -> DataFrame:
    """One row (country, month, readings, stations) a month; ``stations`` is a theta sketch.

    Fixed stations are positions rounded to six decimals. Summaries of separate parts of
    an archive merge by adding readings and uniting sketches.
    """
    fixed = readings.where(F.col("time").isNotNull() & valid_point(F.col("latitude"), F.col("longitude"))
                           & ~F.coalesce("mobile", F.lit(False)))
    # Adding zero turns a negative zero into a positive one.
    place = F.concat_ws(",", *[(F.round(c, 6) + 0.0).cast("string") for c in ("latitude", "longitude")])
    # Each station once a month and country: sketches then see few rows.
    once = (fixed.groupBy(F.upper(F.trim("country")).alias("country"),
                          F.trunc(utc_date("time"), "month").alias("month"), place.alias("place"))
            .agg(F.count(F.lit(1)).alias("readings")))
    return once.groupBy("country", "month").agg(
        F.sum("readings").alias("readings"), F.theta_sketch_agg("place", SKETCH_BITS).alias("stations"))


def _only_in(one: str, other: str) -> Column:
    """How many stations of one sketch the other lacks; all of them if there is no other."""
    return F.coalesce(F.theta_sketch_estimate(F.theta_difference(one, other)),
                      F.theta_sketch_estimate(one), F.lit(0))


def compare_months(summaries: DataFrame, months: int = 1) -> DataFrame:
    """Every month of each country beside the one ``months`` before it.

    Months without readings between a country's first and last one have rows too.
    ``gained`` and ``lost`` are null where the earlier month lies before the first.
    """
    span = summaries.groupBy("country").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    every = span.select("country", "first", F.explode(F.sequence(
        "first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    now = summaries.withColumnRenamed("country", "c").withColumnRenamed("month", "m")
    before = now.select(F.col("c").alias("c0"), F.col("m").alias("m0"), F.col("stations").alias("earlier"))
    earlier = F.add_months("month", -months)
    known = earlier >= F.col("first")
    return (every.join(now, F.col("country").eqNullSafe(F.col("c")) & (F.col("month") == F.col("m")), "left")
            .join(before, F.col("country").eqNullSafe(F.col("c0")) & (earlier == F.col("m0")), "left")
            .select("country", "month", F.coalesce("readings", F.lit(0)).alias("readings"),
                    F.coalesce(F.theta_sketch_estimate("stations"), F.lit(0)).alias("stations"),
                    F.when(known, _only_in("stations", "earlier")).alias("gained"),
                    F.when(known, _only_in("earlier", "stations")).alias("lost")))
