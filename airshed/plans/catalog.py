"""The warehouse as tables that anyone can query by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.operators.normalize import normalize_readings
from airshed.plans.common import FLAT_READINGS_CTE, tables
from airshed.plans.ingest import facts_of, index_stations, station_readings
from airshed.schemas import CENTROID_SCHEMA, FACT_SCHEMA, STATION_INDEX_SCHEMA
from airshed.session import run_dir, written
from airshed.sources.warehouse import register_table


def _store(name: str, rows: DataFrame, schema, base: str) -> None:
    """Fill the named table, created under ``base`` if absent; a rerun replaces its rows."""
    register_table(rows.sparkSession, name, f"{base}/{name}", schema)
    rows.select(*schema.fieldNames()).write.insertInto(name, overwrite=True)


def warehouse_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill uszipcodes, lat_long_zip_us and usa, then list each ZIP with its stations and data.

    The names outlive the session where the catalog does.
    """
    raw, centroids = tables(spark, tables_dir, "raw_readings", "zip_centroids")
    base = run_dir(spark, "warehouse")
    index = index_stations(spark, station_readings(raw), centroids, f"{base}/index")
    _store("uszipcodes", centroids, CENTROID_SCHEMA, base)
    _store("lat_long_zip_us", index, STATION_INDEX_SCHEMA, base)
    _store("usa", facts_of(normalize_readings(raw, drop_empty=False), index), FACT_SCHEMA, base)
    return written(spark.sql("""
        WITH s AS (SELECT zip, count(*) AS stations FROM lat_long_zip_us GROUP BY zip),
        r AS (SELECT zip, count(*) AS readings, array_sort(collect_set(parameter)) AS parameters,
                     min(time) AS first_time, max(time) AS last_time FROM usa GROUP BY zip)
        SELECT z.index, z.zip, z.city, z.state_id, coalesce(stations, 0) AS stations,
               coalesce(readings, 0) AS readings,
               coalesce(parameters, cast(array() AS array<string>)) AS parameters, first_time, last_time
        FROM uszipcodes z LEFT JOIN s ON z.zip = s.zip LEFT JOIN r ON z.zip = r.zip"""), "zip-overview")


# The expected result in DuckDB SQL, compared with the job by the tests.
WAREHOUSE_BY_NAME_SQL = f"""
WITH {FLAT_READINGS_CTE}, s AS (SELECT zip, count(*) AS stations FROM station_index GROUP BY zip),
r AS (
  SELECT zip, count(*) AS readings, list_sort(list(DISTINCT parameter) FILTER (parameter IS NOT NULL)) AS parameters,
         min(time) AS first_time, max(time) AS last_time
  FROM facts GROUP BY zip
)
SELECT z.index, z.zip, z.city, z.state_id, coalesce(stations, 0) AS stations, coalesce(readings, 0) AS readings,
       coalesce(parameters, []) AS parameters, first_time, last_time
FROM zip_centroids z LEFT JOIN s ON z.zip = s.zip LEFT JOIN r ON z.zip = r.zip
"""
