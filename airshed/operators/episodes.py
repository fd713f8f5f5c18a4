"""Episodes of high pollution that spread over neighbouring ZIPs and days.

Two polluted ZIP-days belong together when they lie within a radius and at most one
day apart. In a dense area nearly all of them do, so pairs are never listed. Points
are turned by 45 degrees (u = lat + lng, v = lat - lng), which makes the distance
|dlat| + |dlng| the larger of |du| and |dv|. In square cells as wide as the radius:

* all points of a cell lie within the radius of each other, so a cell-day is one node;
* between cells side by side, the outermost points of each decide;
* between cells corner to corner, one sorted pass finds for each point of one cell
  the best partner in the other.

The work grows in step with the ZIP-days, however many share a cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.operators.graph import connected_components
from airshed.operators.spatial import valid_point
from airshed.operators.timeseries import daily_means
from airshed.session import written

#: Slack of the radius and the limit, for rounding.
SLACK = 1e-9


def polluted_zip_days(facts: DataFrame, *, parameter: str = "pm25", limit: float = 15.0) -> DataFrame:
    """zip, date and daily_mean of the ZIP-days whose mean exceeds ``limit``."""
    rows = facts.where((F.col("parameter") == parameter) & ~F.isnan("value"))
    return daily_means(rows, ["zip"]).where(F.col("daily_mean") > limit + SLACK)


def _node(i: Column, j: Column, date: Column) -> Column:
    return F.struct(i.alias("i"), j.alias("j"), date.alias("date"))


def _side_links(cells: DataFrame, reach: float) -> DataFrame:
    """Links between cell-days of one cell, or of two cells side by side."""
    steps = F.array(*[F.struct(F.lit(di).alias("di"), F.lit(dj).alias("dj"), F.lit(days).alias("days"))
                      for di, dj, days in [(0, 0, 1), *[(di, 1 - di, d) for di in (0, 1) for d in (-1, 0, 1)]]])
    here = (cells.withColumn("step", F.explode(steps))
            .select(F.col("node").alias("a"), "high_u", "high_v", "step",
                    _node(F.col("node.i") + F.col("step.di"), F.col("node.j") + F.col("step.dj"),
                          F.date_add("node.date", F.col("step.days"))).alias("b")))
    there = cells.select(F.col("node").alias("b"), "low_u", "low_v")
    gap = (F.when(F.col("step.di") == 1, F.col("low_u") - F.col("high_u"))
           .when(F.col("step.dj") == 1, F.col("low_v") - F.col("high_v")).otherwise(0.0))
    return here.join(there, "b").where(gap <= reach).select("a", "b")


def _corner_links(points: DataFrame, reach: float) -> DataFrame:
    """Links between cell-days of two cells that touch at a corner.

    Each point is listed as the one with the smaller u and as the one with the larger u
    of every such pair of cell-days. Going down in u, ``best`` is the point of the first
    cell that reaches furthest in v among those that are near enough in u.
    """
    ways = F.array(*[F.struct(F.lit(first).alias("first"), F.lit(dj).alias("dj"), F.lit(days).alias("days"))
                     for first in (True, False) for dj in (-1, 1) for days in (-1, 0, 1)])
    first, dj, days = F.col("way.first"), F.col("way.dj"), F.col("way.days")
    back = F.when(first, 0).otherwise(1)
    rows = (points.withColumn("way", F.explode(ways))
            .select("node", first.alias("first"), dj.alias("dj"), days.alias("days"),
                    _node(F.col("node.i") - back, F.col("node.j") - back * dj,
                          F.date_sub("node.date", back * days)).alias("a"),
                    (F.col("u") + F.when(first, reach).otherwise(0.0)).alias("x"),
                    (F.col("v") * dj + F.when(first, reach).otherwise(0.0)).alias("y")))
    nearer = (Window.partitionBy("a", "dj", "days").orderBy(F.desc("x"))
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    best = F.max(F.when(F.col("first"), F.col("y"))).over(nearer)
    return (rows.withColumn("best", best).where(~F.col("first") & (F.col("y") <= F.col("best")))
            .select("a", F.col("node").alias("b")))


def pollution_episodes(zip_days: DataFrame, centroids: DataFrame, *, radius: float = 1.0) -> DataFrame:
    """One row per episode: all ZIP-days that links chain together, or a lone one.

    ``zip_days`` has zip, date and daily_mean. ZIPs without a usable point drop; of
    several points of a ZIP the closest counts. Output: start_date, first_zip (the
    smallest ZIP on that date), end_date, zip_days, zips, peak_mean.
    """
    reach = radius + SLACK
    lat, lng = F.col("lat"), F.col("lng")
    places = (centroids.where(valid_point(lat, lng))
              .select("zip", (lat + lng).alias("u"), (lat - lng).alias("v")).distinct())
    points = written(
        zip_days.join(places, "zip")
        .withColumn("node", _node(F.floor(F.col("u") / reach), F.floor(F.col("v") / reach), F.col("date"))),
        "polluted-points")
    cells = points.groupBy("node").agg(F.min("u").alias("low_u"), F.max("u").alias("high_u"),
                                       F.min("v").alias("low_v"), F.max("v").alias("high_v"))
    # A ZIP with points in several cells ties these together.
    days = points.groupBy("zip", "date", "daily_mean").agg(F.collect_set("node").alias("nodes"))
    home = F.array_min("nodes")
    own = days.where(F.size("nodes") > 1).select(home.alias("a"), F.explode("nodes").alias("b"))
    links = _side_links(cells, reach).unionByName(_corner_links(points, reach)).unionByName(own)
    groups = connected_components(links).withColumnRenamed("node", "home")
    first = F.min(F.struct("date", "zip"))
    return (days.select("zip", "date", "daily_mean", home.alias("home")).join(groups, "home", "left")
            .groupBy(F.coalesce("component", "home").alias("episode"))
            .agg(first.alias("first"), F.max("date").alias("end_date"), F.count(F.lit(1)).alias("zip_days"),
                 F.countDistinct("zip").alias("zips"), F.max("daily_mean").alias("peak_mean"))
            .select(F.col("first.date").alias("start_date"), F.col("first.zip").alias("first_zip"),
                    "end_date", "zip_days", "zips", "peak_mean"))
