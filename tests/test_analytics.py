"""Analytics and forecast-table reports against reference SQL, and the
approximate aggregates against their error bounds."""

from __future__ import annotations

import math

import pytest

from stratus.plans import analytics_jobs as aj
from stratus.plans import analytics_sql as sql
from stratus.plans import history_jobs as hj
from tests.compare import assert_same_rows

CASES = [
    (aj.forecast_revisions, sql.FORECAST_REVISIONS),
    (aj.forecast_spread_by_time, sql.FORECAST_SPREAD_BY_TIME),
    (aj.forecast_drift_by_lead_time, sql.FORECAST_DRIFT_BY_LEAD_TIME),
    (aj.daily_city_summary, sql.DAILY_CITY_SUMMARY),
    (aj.description_frequencies, sql.DESCRIPTION_FREQUENCIES),
    (aj.condition_changes, sql.CONDITION_CHANGES),
    (aj.rolling_temperature_24h, sql.ROLLING_TEMPERATURE_24H),
    (aj.temperature_extremes_top10, sql.TEMPERATURE_EXTREMES_TOP10),
    (hj.newest_forecast_in_history, sql.NEWEST_FORECAST_IN_HISTORY),
    (hj.reloaded_snapshots, sql.RELOADED_SNAPSHOTS),
    (hj.table_summary, sql.TABLE_SUMMARY),
    (hj.summary_per_fetch_date, sql.SUMMARY_PER_FETCH_DATE),
    (hj.history_coverage_by_city, sql.HISTORY_COVERAGE_BY_CITY),
    (hj.forecast_table_drift, sql.FORECAST_TABLE_DRIFT),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_small, duck_small, job, reference):
    assert_same_rows(job(spark, sf_small), duck_small, reference)


def test_reloaded_snapshots_found_in_larger_table(spark, data_root):
    from tests.compare import duck_connection
    con = duck_connection(f"{data_root}/sf0.1", ["forecast_history"])
    assert assert_same_rows(hj.reloaded_snapshots(spark, f"{data_root}/sf0.1"), con,
                            sql.RELOADED_SNAPSHOTS) > 0


def test_approx_unique_cities_within_bound(spark, sf_small, duck_small):
    row = hj.approx_unique_cities(spark, sf_small).collect()[0]
    total, exact = duck_small.execute(
        "SELECT count(*), count(DISTINCT city_name) FROM forecast_history").fetchall()[0]
    assert row.total_rows == total
    assert abs(row.approx_unique_cities - exact) <= 0.05 * exact


def test_approx_quantiles_within_rank_error(spark, sf_small, duck_small):
    values = {}
    for city, t in duck_small.execute(
            "SELECT city_name, temperature_celsius FROM forecast_history "
            "WHERE city_name IS NOT NULL AND temperature_celsius IS NOT NULL").fetchall():
        values.setdefault(city, []).append(t)
    got = hj.approx_temperature_quantiles(spark, sf_small).collect()
    assert len(got) == len(values)
    for r in got:
        ordered = sorted(values[r.city_name])
        n = len(ordered)
        assert r.values == n
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(ordered) if x == v]
            assert any(abs(k - target) <= 0.01 * n + 1 for k in ranks), (r.city_name, q, v)
