"""The station-to-ZIP index: each active station's nearest ZIP centroid(s)."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.config import ACTIVE_AFTER, COUNTRY
from airshed.operators.spatial import nearest_targets, valid_point


def active_stations(readings: DataFrame, *, country: str | None = COUNTRY,
                    active_after: dt.datetime | None = ACTIVE_AFTER) -> DataFrame:
    """Distinct valid (latitude, longitude) pairs of recently active stations.

    Keeps flat readings of ``country`` (exact match) with ``time`` strictly
    after ``active_after``; ``None`` disables either filter. Coordinates are
    compared exactly, so a point 1e-9 degrees away is another station.
    """
    df = readings
    if country is not None:
        df = df.where(F.col("country") == F.lit(country))
    if active_after is not None:
        df = df.where(F.col("time") > F.lit(active_after))
    return (df.select("latitude", "longitude")
            .where(valid_point(F.col("latitude"), F.col("longitude")))
            .distinct())


def centroid_points(centroids: DataFrame) -> DataFrame:
    """ZIP centroids that have a usable point: (zip, lat, lng)."""
    return (centroids.select("zip", "lat", "lng")
            .where(valid_point(F.col("lat"), F.col("lng"))))


def station_zip_matches(stations: DataFrame, centroids: DataFrame, *, k: int = 1,
                        **kwargs) -> DataFrame:
    """Each station with every centroid in its ``k`` nearest distances.

    Columns: latitude, longitude, zip, distance, rank. Ties are all kept.
    """
    return nearest_targets(stations, centroid_points(centroids), k=k, **kwargs)


def station_index(stations: DataFrame, centroids: DataFrame, **kwargs) -> DataFrame:
    """The index rows (latitude, longitude, zip): one per station and tied ZIP."""
    return (station_zip_matches(stations, centroids, **kwargs)
            .select("latitude", "longitude", "zip").distinct())


def index_history(stations: DataFrame, editions: list[tuple[dt.datetime | None, DataFrame]]) -> DataFrame:
    """The index of each edition of the centroids, with the period in which it holds.

    ``editions`` lists (start, centroids) in order of time; the first start is ``None``.
    Adds valid_from (inclusive) and valid_to (exclusive), null where a period is open.
    """
    ends = [start for start, _ in editions[1:]] + [None]
    parts = [station_index(stations, centroids).select(
        "*", F.lit(start).cast("timestamp").alias("valid_from"), F.lit(end).cast("timestamp").alias("valid_to"))
        for (start, centroids), end in zip(editions, ends)]
    return reduce(DataFrame.unionByName, parts)
