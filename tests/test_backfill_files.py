"""Back-fill from NDJSON files: schema gate, replay, and equality with Parquet input."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from airshed.operators.normalize import normalize_readings
from airshed.operators.schema_check import SchemaMismatchError
from airshed.plans.common import index_from, tables
from airshed.plans.ingest import backfill_files, facts_of
from airshed.schemas import FACT_COLUMNS
from airshed.session import run_dir
from airshed.sources.warehouse import read_facts, read_mart, write_station_index


def test_ndjson_backfill_equals_parquet_facts_and_rejects_bad_input(spark, tables_odd):
    raw, centroids = tables(spark, tables_odd, "raw_readings", "zip_centroids")
    # JSON has no NaN literal, so NaN values cannot round-trip through NDJSON.
    raw = raw.where(F.col("value").isNull() | ~F.isnan("value"))
    base = run_dir(spark, "test_backfill_files")
    raw.drop("file_key").write.json(f"{base}/input")
    flat = normalize_readings(raw)
    index = index_from(flat, centroids)
    write_station_index(index, f"{base}/index")
    backfill_files(spark, f"{base}/input", f"{base}/index", f"{base}/wh", "L1")
    backfill_files(spark, f"{base}/input", f"{base}/index", f"{base}/wh", "L1")
    got = Counter(tuple(r) for r in read_facts(spark, f"{base}/wh/facts").select(*FACT_COLUMNS).collect())
    want = Counter(tuple(r) for r in facts_of(flat, index).collect())
    assert got == want
    mart = read_mart(spark, f"{base}/wh/mart").select(*FACT_COLUMNS)
    assert mart.count() == sum(c for r, c in want.items() if r[3] == 85006)
    raw.drop("file_key", "coordinates").write.json(f"{base}/bad")
    with pytest.raises(SchemaMismatchError):
        backfill_files(spark, f"{base}/bad", f"{base}/index", f"{base}/wh", "L2")
    assert read_facts(spark, f"{base}/wh/facts").where(F.col("load_id") == "L2").count() == 0
