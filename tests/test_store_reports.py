"""Store reports against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from stratus.plans import store_jobs as jobs
from stratus.plans import store_sql as sql
from tests.compare import assert_same_rows

CASES = [
    (jobs.list_snapshots, sql.LIST_SNAPSHOTS),
    (jobs.latest_snapshot, sql.LATEST_SNAPSHOT),
    (jobs.latest_snapshot_per_city, sql.LATEST_SNAPSHOT_PER_CITY),
    (jobs.dedupe_snapshot_names, sql.DEDUPE_SNAPSHOT_NAMES),
    (jobs.parse_snapshot_names, sql.PARSE_SNAPSHOT_NAMES),
    (jobs.late_snapshot_arrivals, sql.LATE_SNAPSHOT_ARRIVALS),
    (jobs.store_inventory_by_day, sql.STORE_INVENTORY_BY_DAY),
    (jobs.snapshot_freshness_per_city, sql.SNAPSHOT_FRESHNESS_PER_CITY),
    (jobs.read_snapshots, sql.READ_SNAPSHOTS),
    (jobs.schema_conformance_report, sql.SCHEMA_CONFORMANCE_REPORT),
    (jobs.snapshot_entry_profile, sql.SNAPSHOT_ENTRY_PROFILE),
    (jobs.unloaded_snapshots, sql.UNLOADED_SNAPSHOTS),
    (jobs.restored_snapshot_changes, sql.RESTORED_SNAPSHOT_CHANGES),
    (jobs.missing_daily_snapshots, sql.MISSING_DAILY_SNAPSHOTS),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_small, duck_small, job, reference):
    assert assert_same_rows(job(spark, sf_small), duck_small, reference) > 0
