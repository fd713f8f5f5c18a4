"""Planar distance in raw degrees, as the station index defines it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def manhattan_distance(lat1: Column | str, lng1: Column | str,
                       lat2: Column | str, lng2: Column | str) -> Column:
    """|lat1 - lat2| + |lng1 - lng2| in degrees: no cap and no date-line wrap."""
    c = [F.col(x) if isinstance(x, str) else x for x in (lat1, lng1, lat2, lng2)]
    return F.abs(c[0] - c[2]) + F.abs(c[1] - c[3])
