"""Default parameters of the warehouse jobs.

Every job takes these as keyword arguments; the defaults describe a US network,
a dashboard for a Phoenix ZIP and a pre-pandemic baseline year.
"""

from __future__ import annotations

import datetime as _dt

# Country code a reading must carry (exact, case-sensitive) to be loaded.
COUNTRY = "US"
# A station is indexed only if it reported strictly after this UTC instant.
ACTIVE_AFTER = _dt.datetime(2020, 6, 6, 0, 0, 0, tzinfo=_dt.timezone.utc)
# From this UTC instant on, the revised ZIP centroids hold.
REVISED_FROM = _dt.datetime(2020, 7, 1, 0, 0, 0, tzinfo=_dt.timezone.utc)
# ZIP code materialised in the one-ZIP mart and shown on the dashboard.
ZIP_CODE = 85006
# Pollutant shown on the dashboard.
PARAMETER = "pm10"
# Calendar year whose weekly means serve as the baseline.
BASELINE_YEAR = 2019
# Replacement for a missing or NaN measured value.
FILL_VALUE = 0.0
# Dashboard time range, inclusive at both ends (UTC).
RANGE_START = _dt.datetime(2020, 1, 1, 0, 0, 0, tzinfo=_dt.timezone.utc)
RANGE_END = _dt.datetime(2020, 12, 31, 23, 59, 59, tzinfo=_dt.timezone.utc)
# Pollutant codes of the feed, in the order reports lay them out.
POLLUTANTS = ("pm25", "pm10", "o3", "no2", "so2", "co", "bc")
# Daily-mean PM2.5 limit for alarms and exceedance counts.
PM25_DAILY_LIMIT = 35.0
# Per-reading alert limits of the live stream.
READING_LIMITS = {"pm25": 35.0, "pm10": 150.0}
# ISO weeks treated as the spring-2020 lockdown window.
LOCKDOWN_WEEKS = (12, 19)
