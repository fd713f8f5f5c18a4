"""Named Parquet tables in a tables folder.

A tables folder holds one Parquet dataset per table, ``<name>.parquet``:
``raw_readings`` (the archive of fetched feed files), ``zip_centroids`` (the
ZIP dimension), ``aq_facts`` (the national fact table), ``reading_lines``
(newly landed files as text lines) and ``notifications`` (file-arrival
messages).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))
