"""Tag readings with ZIP codes through the station index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.schemas import FACT_COLUMNS


def tag_with_zip(readings: DataFrame, index: DataFrame) -> DataFrame:
    """Inner join on exact (latitude, longitude): one row per reading and ZIP.

    Readings of unindexed stations (or with null coordinates) drop; a station
    indexed to k tied ZIPs yields k rows. The join carries no hint: Spark sends
    the index to all tasks while its bytes allow that, and otherwise shuffles and
    splits busy stations.
    """
    return readings.join(index.select("latitude", "longitude", "zip"), ["latitude", "longitude"])


def tag_with_zip_at_time(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Like :func:`tag_with_zip`, with the ZIPs that held when the reading was measured.

    ``history`` is an index with periods (``index_history``). Readings without a time
    take the latest one. Coordinates join by equality; the period only filters.
    """
    held = (F.col("valid_from").isNull() | (F.col("time") >= F.col("valid_from"))) & (
        F.col("valid_to").isNull() | (F.col("time") < F.col("valid_to")))
    latest = F.col("time").isNull() & F.col("valid_to").isNull()
    return (readings.join(history, ["latitude", "longitude"]).where(F.coalesce(held, F.lit(False)) | latest)
            .drop("valid_from", "valid_to"))


def to_facts(tagged: DataFrame) -> DataFrame:
    """The seven fact columns, with the ZIP as an integer."""
    return tagged.withColumn("zip", F.col("zip").cast("int")).select(*FACT_COLUMNS)
