"""Column expressions shared by the operators (all JVM-side built-ins)."""

from airshed.functions.geo import manhattan_distance
from airshed.functions.time import (
    day_of_year, event_time, hour_start, iso_week, local_wall_clock,
    month_start, utc_date, utc_year,
)

__all__ = [
    "day_of_year", "event_time", "hour_start", "iso_week", "local_wall_clock",
    "manhattan_distance", "month_start", "utc_date", "utc_year",
]
