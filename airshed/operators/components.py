"""Connected components of nearby station positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.geo import manhattan_distance
from airshed.operators.graph import connected_components
from airshed.operators.spatial import valid_point


def proximity_links(points: DataFrame, radius: float) -> DataFrame:
    """Directed links (a -> b) between distinct points within ``radius``.

    A grid self-join on cells of ``radius`` degrees: any point within the
    radius lies in the 3x3 block of cells around the other one.
    """
    cells = (points.withColumn("_ci", F.floor(F.col("latitude") / radius))
             .withColumn("_cj", F.floor(F.col("longitude") / radius)))
    offsets = F.array(*[F.struct(F.lit(i).alias("di"), F.lit(j).alias("dj"))
                        for i in (-1, 0, 1) for j in (-1, 0, 1)])
    probe = (cells.withColumn("_o", F.explode(offsets))
             .select(F.col("latitude").alias("a_lat"), F.col("longitude").alias("a_lng"),
                     (F.col("_ci") + F.col("_o.di")).alias("_ci"),
                     (F.col("_cj") + F.col("_o.dj")).alias("_cj")))
    other = cells.select(F.col("latitude").alias("b_lat"), F.col("longitude").alias("b_lng"),
                         "_ci", "_cj")
    pairs = probe.join(other, ["_ci", "_cj"])
    near = manhattan_distance("a_lat", "a_lng", "b_lat", "b_lng") <= radius
    differs = (F.col("a_lat") != F.col("b_lat")) | (F.col("a_lng") != F.col("b_lng"))
    return pairs.where(near & differs).select("a_lat", "a_lng", "b_lat", "b_lng")


def colocated_groups(readings: DataFrame, *, radius: float = 0.0001) -> DataFrame:
    """Group positions chained together by links of at most ``radius`` degrees.

    Each position is labelled with the smallest (latitude, longitude) point
    of its connected component, however long the chain between them is.
    Output: latitude, longitude, group_lat, group_lng, size.
    """
    points = (readings.select("latitude", "longitude")
              .where(valid_point(F.col("latitude"), F.col("longitude"))).distinct())
    links = proximity_links(points, radius).select(
        F.struct(F.col("a_lat").alias("lat"), F.col("a_lng").alias("lng")).alias("a"),
        F.struct(F.col("b_lat").alias("lat"), F.col("b_lng").alias("lng")).alias("b"))
    found = connected_components(links).select(
        F.col("node.lat").alias("latitude"), F.col("node.lng").alias("longitude"), "component")
    own = F.struct(F.col("latitude").alias("lat"), F.col("longitude").alias("lng"))
    labels = (points.join(found, ["latitude", "longitude"], "left")
              .select("latitude", "longitude", F.coalesce("component", own).alias("label")))
    size = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return (labels.join(size, "label")
            .select("latitude", "longitude", F.col("label.lat").alias("group_lat"),
                    F.col("label.lng").alias("group_lng"), "size"))
