"""Loading jobs: station index, backfill of the archive, mart refresh."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.config import ACTIVE_AFTER, COUNTRY, FILL_VALUE, REVISED_FROM, ZIP_CODE
from airshed.operators.enrich import tag_with_zip, tag_with_zip_at_time, to_facts
from airshed.operators.normalize import normalize_readings, us_readings
from airshed.operators.station_index import active_stations, index_history, station_index
from airshed.plans.common import FACTS_CTE, FLAT_READINGS_CTE, tables
from airshed.schemas import FACT_COLUMNS, FACT_SCHEMA, STATION_INDEX_SCHEMA
from airshed.session import ensure_utc, run_dir, written
from airshed.sources.ndjson import read_ndjson
from airshed.sources.warehouse import (
    create_table_if_absent, read_facts, read_facts_by_year, read_mart, read_station_index,
    write_facts, write_facts_by_year, write_mart,
)


# --- station index ---------------------------------------------------------

def station_readings(raw: DataFrame) -> DataFrame:
    """Flat readings for station extraction.

    A station needs both coordinates, so no all-null row can become one;
    skipping that check lets the scan read only the columns used here.
    """
    return normalize_readings(raw, drop_empty=False)


def add_new_stations(spark: SparkSession, index_path: str, stations: DataFrame,
                     centroids: DataFrame) -> None:
    """Index the stations the stored index does not hold yet, and append them.

    Only new stations go through the nearest-centroid search, so a daily
    refresh costs in proportion to the new stations. Stations already
    indexed keep their rows unchanged, even if a nearer centroid has
    appeared since; the table is created when absent.
    """
    create_table_if_absent(spark, index_path, STATION_INDEX_SCHEMA)
    stored = read_station_index(spark, index_path)
    new = stations.join(stored.select("latitude", "longitude").distinct(),
                        ["latitude", "longitude"], "left_anti")
    (station_index(new, centroids).select("latitude", "longitude", "zip")
     .write.mode("append").parquet(index_path))


def index_stations(spark: SparkSession, readings_df: DataFrame, centroids: DataFrame,
                   index_path: str, *, country: str = COUNTRY,
                   active_after: dt.datetime | None = ACTIVE_AFTER) -> DataFrame:
    """Index the active stations of ``readings_df`` into ``index_path``.

    A rerun adds only stations not indexed yet. Returns the stored index.
    """
    stations = active_stations(readings_df, country=country, active_after=active_after)
    add_new_stations(spark, index_path, stations, centroids)
    return read_station_index(spark, index_path)


def build_station_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map every recently active US station to its nearest ZIP centroid(s).

    Stations are the distinct exact coordinate pairs of US readings after
    the activity cutoff; all tied ZIPs are kept. The index is written to a
    new table and read back.
    """
    (raw, centroids) = tables(spark, tables_dir, "raw_readings", "zip_centroids")
    return index_stations(spark, station_readings(raw), centroids,
                          f"{run_dir(spark, 'station_index')}/index")


def refresh_station_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grow a stored index as new stations become active.

    The index is first built from readings up to a mid-period cutoff, then
    refreshed from the whole archive: only stations the stored index lacks
    are added, so earlier rows are never rewritten. Returns the final index
    with a ``since_refresh`` flag on the added rows.
    """
    (raw, centroids) = tables(spark, tables_dir, "raw_readings", "zip_centroids")
    flat = station_readings(raw)
    base = run_dir(spark, "station_index")
    path = f"{base}/index"
    early_cut = dt.datetime(2020, 9, 1, tzinfo=dt.timezone.utc)
    index_stations(spark, flat.where(F.col("time") <= F.lit(early_cut)), centroids, path)
    # Snapshot the stations indexed before the refresh (a written table, so
    # the comparison does not re-read the grown index lazily).
    read_station_index(spark, path).select("latitude", "longitude").distinct() \
        .write.parquet(f"{base}/before_refresh")
    index_stations(spark, flat, centroids, path)
    before = (spark.read.parquet(f"{base}/before_refresh")
              .withColumn("since_refresh", F.lit(False)))
    return (read_station_index(spark, path)
            .join(before, ["latitude", "longitude"], "left")
            .withColumn("since_refresh", F.coalesce("since_refresh", F.lit(True))))


# --- facts -----------------------------------------------------------------

def facts_of(flat: DataFrame, index: DataFrame, *, country: str = COUNTRY) -> DataFrame:
    """ZIP-tagged facts of flat readings: one per (reading, index row)."""
    return to_facts(tag_with_zip(us_readings(flat, country), index))


def load_facts(spark: SparkSession, raw: DataFrame, index: DataFrame, warehouse: str,
               load_id: str, *, country: str = COUNTRY, fill_value: float | None = FILL_VALUE) -> None:
    """Write one load's facts (the first of the two writes of a load).

    The feed schema is checked before anything is written; on a mismatch
    :class:`~airshed.operators.schema_check.SchemaMismatchError` is raised and
    nothing is written.
    """
    # Facts keep one country only, so no all-null row can reach them.
    flat = normalize_readings(raw, fill_value=fill_value, drop_empty=False)
    write_facts(facts_of(flat, index, country=country), f"{warehouse}/facts", load_id)


def load_mart(spark: SparkSession, warehouse: str, load_id: str, *,
              zip_code: int = ZIP_CODE) -> None:
    """Write one load's one-ZIP mart rows (the second write of a load)."""
    write_mart(spark, f"{warehouse}/facts", f"{warehouse}/mart", load_id, zip_code)


def backfill(spark: SparkSession, raw: DataFrame, index: DataFrame, warehouse: str,
             load_id: str, *, country: str = COUNTRY, zip_code: int = ZIP_CODE,
             fill_value: float | None = FILL_VALUE) -> None:
    """Load nested readings into ``warehouse``: the facts, then the mart.

    Each write replaces only the partitions of ``load_id``, so re-running a
    load (after a failure between the two writes, say) converges to a
    single clean load.
    """
    ensure_utc(spark)
    load_facts(spark, raw, index, warehouse, load_id, country=country, fill_value=fill_value)
    load_mart(spark, warehouse, load_id, zip_code=zip_code)


def backfill_files(spark: SparkSession, input_path: str, index_path: str, warehouse: str,
                   load_id: str, **kwargs) -> None:
    """Entry point: back-fill NDJSON files under ``input_path``.

    The files' inferred schema is checked against the feed schema first and
    the whole input is rejected on a mismatch, before any write.
    """
    raw = read_ndjson(spark, input_path, infer=True)
    backfill(spark, raw, read_station_index(spark, index_path), warehouse, load_id, **kwargs)


def backfill_facts(spark: SparkSession, tables_dir: str, *, load_id: str = "backfill") -> DataFrame:
    """Back-fill the whole archive through a freshly built station index.

    Writes the index, the facts (partitioned by year, pollutant and load id)
    and the ZIP 85006 mart; returns the seven fact columns read back.
    """
    (raw, centroids) = tables(spark, tables_dir, "raw_readings", "zip_centroids")
    base = run_dir(spark, "backfill")
    index = index_stations(spark, station_readings(raw), centroids, f"{base}/index")
    backfill(spark, raw, index, base, load_id)
    return read_facts(spark, f"{base}/facts").select(*FACT_COLUMNS)


def facts_with_zip_history(spark: SparkSession, tables_dir: str, *,
                           revised_from: dt.datetime = REVISED_FROM) -> DataFrame:
    """Back-fill the archive with the ZIP that each station had when it was measured.

    The index is stored with the period in which each entry holds, so a later revision
    of the centroids leaves the ZIPs of earlier readings as they were.
    """
    raw, old, new = tables(spark, tables_dir, "raw_readings", "zip_centroids", "zip_centroids_revised")
    us = us_readings(station_readings(raw))
    stations = written(active_stations(us), "active-stations")
    history = written(index_history(stations, [(None, old), (revised_from, new)]), "index-history")
    facts = f"{run_dir(spark, 'zip_history')}/facts"
    write_facts(to_facts(tag_with_zip_at_time(us, history)), facts, "backfill")
    return read_facts(spark, facts).select(*FACT_COLUMNS)


def replay_load_idempotent(spark: SparkSession, tables_dir: str, *, load_id: str = "L1") -> DataFrame:
    """Load the archive, fail after the facts write, replay twice; read back.

    The first attempt writes the facts and stops before the mart (as a
    crash would); two full replays under the same load id follow. The facts
    table read back equals one clean load, each row tagged ``load_id``.
    """
    (raw, centroids) = tables(spark, tables_dir, "raw_readings", "zip_centroids")
    base = run_dir(spark, "replay")
    index = index_stations(spark, station_readings(raw), centroids, f"{base}/index")
    load_facts(spark, raw, index, base, load_id)
    backfill(spark, raw, index, base, load_id)
    backfill(spark, raw, index, base, load_id)
    return read_facts(spark, f"{base}/facts").select(*FACT_COLUMNS, "load_id")


def zip_mart_refresh(spark: SparkSession, tables_dir: str, *, zip_code: int = ZIP_CODE) -> DataFrame:
    """Materialise the one-ZIP mart from the national fact table; read it back."""
    (facts,) = tables(spark, tables_dir, "aq_facts")
    path = f"{run_dir(spark, 'mart')}/mart"
    (facts.where(F.col("zip") == F.lit(zip_code)).select(*FACT_COLUMNS)
     .sortWithinPartitions("time").write.parquet(path))
    return spark.read.schema(FACT_SCHEMA).parquet(path)


def mart_table(spark: SparkSession, warehouse: str) -> DataFrame:
    """The mart of a warehouse folder, seven fact columns plus load_id."""
    return read_mart(spark, f"{warehouse}/mart")


def partition_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the national fact table partitioned by year and pollutant; read back.

    Lookups filtering on year prune partition folders; the zip and time
    order inside files lets row-group statistics skip the rest.
    """
    (facts,) = tables(spark, tables_dir, "aq_facts")
    path = f"{run_dir(spark, 'facts_by_year')}/facts"
    write_facts_by_year(facts, path)
    return read_facts_by_year(spark, path).select(*FACT_COLUMNS, "year")


# --- expected results in SQL (DuckDB), compared with the jobs by the tests ---

BUILD_STATION_INDEX_SQL = f"WITH {FLAT_READINGS_CTE} SELECT * FROM station_index"

BACKFILL_FACTS_SQL = f"WITH {FLAT_READINGS_CTE} SELECT * FROM facts"

REPLAY_LOAD_IDEMPOTENT_SQL = f"WITH {FLAT_READINGS_CTE} SELECT *, 'L1' AS load_id FROM facts"

ZIP_MART_REFRESH_SQL = f"WITH {FACTS_CTE} SELECT * FROM af WHERE zip = 85006"

PARTITION_FACTS_SQL = f"WITH {FACTS_CTE} SELECT *, CAST(year(time) AS INTEGER) AS year FROM af"
