"""Schemas of the feed, the flat readings and the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 top-level fields of one nested reading of the feed, in feed order.
FEED_FIELDS = (
    "attribution", "averagingPeriod", "city", "coordinates", "country",
    "date", "location", "mobile", "parameter", "sourceName", "sourceType",
    "unit", "value",
)

FEED_SCHEMA = T.StructType([
    T.StructField("attribution", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("url", T.StringType()),
    ]))),
    T.StructField("averagingPeriod", T.StructType([
        T.StructField("unit", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ])),
    T.StructField("city", T.StringType()),
    T.StructField("coordinates", T.StructType([
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ])),
    T.StructField("country", T.StringType()),
    T.StructField("date", T.StructType([
        T.StructField("local", T.StringType()),
        T.StructField("utc", T.StringType()),
    ])),
    T.StructField("location", T.StringType()),
    T.StructField("mobile", T.BooleanType()),
    T.StructField("parameter", T.StringType()),
    T.StructField("sourceName", T.StringType()),
    T.StructField("sourceType", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

# A nested reading as archived: the feed fields plus the key of its file.
ARCHIVE_SCHEMA = T.StructType(
    [T.StructField("file_key", T.StringType())] + list(FEED_SCHEMA.fields))

# Columns of one flat reading, in output order.
READING_COLUMNS = (
    "city", "country", "location", "mobile", "parameter", "sourceName",
    "sourceType", "unit", "value", "time", "latitude", "longitude",
    "ap_units", "ap_value", "week", "day",
)

FACT_SCHEMA = T.StructType([
    T.StructField("time", T.TimestampType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("zip", T.IntegerType()),
    T.StructField("parameter", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("value", T.DoubleType()),
])
FACT_COLUMNS = tuple(f.name for f in FACT_SCHEMA.fields)

CENTROID_SCHEMA = T.StructType([
    T.StructField("index", T.LongType()),
    T.StructField("zip", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("city", T.StringType()),
    T.StructField("state_id", T.StringType()),
    T.StructField("state_name", T.StringType()),
])

STATION_INDEX_SCHEMA = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("zip", T.LongType()),
])

CLEAN_READINGS_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("mobile", T.StringType()),
    T.StructField("parameter", T.StringType()),
    T.StructField("sourceName", T.StringType()),
    T.StructField("sourceType", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("dt_utc", T.DateType()),
    T.StructField("dt_local", T.DateType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("ap_units", T.StringType()),
    T.StructField("ap_value", T.DoubleType()),
    T.StructField("week", T.IntegerType()),
])

LANDING_LINE_SCHEMA = T.StructType([
    T.StructField("file_key", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

NOTIFICATION_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_key", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("problems", T.ArrayType(T.StringType())),
])
