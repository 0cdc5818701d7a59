"""Every job with reference SQL, over the small tables full of nulls,
repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from stratus.plans import (analytics_jobs, analytics_sql, fetch_jobs, fetch_sql, forecast_jobs,
                           forecast_sql, history_jobs, load_jobs, load_sql, store_jobs, store_sql)
from tests.compare import assert_same_rows, duck_connection
from tests.conftest import TABLES

CASES = [
    (forecast_jobs.flatten_forecasts, forecast_sql.FLATTEN_FORECASTS),
    (forecast_jobs.explode_entries, forecast_sql.EXPLODE_ENTRIES),
    (forecast_jobs.null_profile, forecast_sql.NULL_PROFILE),
    (forecast_jobs.dedupe_forecasts, forecast_sql.DEDUPE_FORECASTS),
    (forecast_jobs.dedupe_by_forecast_time, forecast_sql.DEDUPE_BY_FORECAST_TIME),
    (forecast_jobs.newest_forecasts, forecast_sql.NEWEST_FORECASTS),
    (forecast_jobs.all_conditions, forecast_sql.ALL_CONDITIONS),
    (store_jobs.latest_snapshot_per_city, store_sql.LATEST_SNAPSHOT_PER_CITY),
    (store_jobs.dedupe_snapshot_names, store_sql.DEDUPE_SNAPSHOT_NAMES),
    (store_jobs.store_inventory_by_day, store_sql.STORE_INVENTORY_BY_DAY),
    (store_jobs.snapshot_freshness_per_city, store_sql.SNAPSHOT_FRESHNESS_PER_CITY),
    (store_jobs.read_snapshots, store_sql.READ_SNAPSHOTS),
    (store_jobs.snapshot_entry_profile, store_sql.SNAPSHOT_ENTRY_PROFILE),
    (store_jobs.missing_daily_snapshots, store_sql.MISSING_DAILY_SNAPSHOTS),
    (fetch_jobs.parse_payloads, fetch_sql.PARSE_PAYLOADS),
    (fetch_jobs.fetch_failure_report, fetch_sql.FETCH_FAILURE_REPORT),
    (fetch_jobs.fetch_outage_periods, fetch_sql.FETCH_OUTAGE_PERIODS),
    (fetch_jobs.duplicate_city_requests, fetch_sql.DUPLICATE_CITY_REQUESTS),
    (fetch_jobs.city_name_mismatch, fetch_sql.CITY_NAME_MISMATCH),
    (fetch_jobs.cities_never_fetched, fetch_sql.CITIES_NEVER_FETCHED),
    (analytics_jobs.forecast_revisions, analytics_sql.FORECAST_REVISIONS),
    (analytics_jobs.forecast_drift_by_lead_time, analytics_sql.FORECAST_DRIFT_BY_LEAD_TIME),
    (analytics_jobs.daily_city_summary, analytics_sql.DAILY_CITY_SUMMARY),
    (analytics_jobs.condition_changes, analytics_sql.CONDITION_CHANGES),
    (analytics_jobs.rolling_temperature_24h, analytics_sql.ROLLING_TEMPERATURE_24H),
    (history_jobs.newest_forecast_in_history, analytics_sql.NEWEST_FORECAST_IN_HISTORY),
    (history_jobs.reloaded_snapshots, analytics_sql.RELOADED_SNAPSHOTS),
    (history_jobs.summary_per_fetch_date, analytics_sql.SUMMARY_PER_FETCH_DATE),
    (history_jobs.forecast_table_drift, analytics_sql.FORECAST_TABLE_DRIFT),
    (load_jobs.transform_latest_snapshot, load_sql.TRANSFORM_LATEST_SNAPSHOT),
]


@pytest.fixture(scope="module")
def odd_dir(data_root):
    folder = f"{data_root}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd tables in TEST_DATA_DIR")
    return folder


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck_connection(odd_dir, TABLES)


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd_dir, duck_odd, job, reference):
    assert_same_rows(job(spark, odd_dir), duck_odd, reference)
