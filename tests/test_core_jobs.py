"""The loading and dashboard jobs against their reference SQL."""

from __future__ import annotations

import pytest

from airshed.plans import catalog, dashboards, ingest
from tests.oracle import assert_same_rows, duck

CASES = [
    (dashboards.zip_vs_baseline, dashboards.ZIP_VS_BASELINE_SQL, 0),
    (dashboards.mart_vs_baseline, dashboards.MART_VS_BASELINE_SQL, 0),
    (dashboards.weekly_baseline_all, dashboards.WEEKLY_BASELINE_ALL_SQL, None),
    (dashboards.national_vs_baseline, dashboards.NATIONAL_VS_BASELINE_SQL, None),
    (dashboards.year_over_year_weekly, dashboards.YEAR_OVER_YEAR_WEEKLY_SQL, None),
    (dashboards.lockdown_change_by_zip, dashboards.LOCKDOWN_CHANGE_BY_ZIP_SQL, None),
    (ingest.build_station_index, ingest.BUILD_STATION_INDEX_SQL, None),
    (ingest.backfill_facts, ingest.BACKFILL_FACTS_SQL, None),
    (ingest.replay_load_idempotent, ingest.REPLAY_LOAD_IDEMPOTENT_SQL, None),
    (catalog.warehouse_by_name, catalog.WAREHOUSE_BY_NAME_SQL, None),
    (ingest.zip_mart_refresh, ingest.ZIP_MART_REFRESH_SQL, None),
]


@pytest.mark.parametrize("job,statement,ordered_by", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables_small", "tables_odd"])
def test_job_matches_sql(spark, request, which, job, statement, ordered_by):
    tables_dir = request.getfixturevalue(which)
    n = assert_same_rows(job(spark, tables_dir), duck(tables_dir), statement,
                         ordered_by=ordered_by)
    assert n > 0


@pytest.mark.parametrize("which", ["tables_small", "tables_odd"])
def test_refresh_ends_equal_to_a_full_build(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    out = ingest.refresh_station_index(spark, tables_dir)
    assert_same_rows(out.select("latitude", "longitude", "zip"), duck(tables_dir),
                     ingest.BUILD_STATION_INDEX_SQL)
    early = duck(tables_dir).execute(
        f"WITH {ingest.FLAT_READINGS_CTE} SELECT count(DISTINCT (latitude, longitude)) FROM flat "
        "WHERE country = 'US' AND time > TIMESTAMP '2020-06-06 00:00:00' "
        "AND time <= TIMESTAMP '2020-09-01 00:00:00' AND latitude IS NOT NULL "
        "AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)").fetchall()[0][0]
    kept = out.where("NOT since_refresh").select("latitude", "longitude").distinct().count()
    assert kept == early
