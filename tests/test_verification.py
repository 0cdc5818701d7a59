"""Plans against responses and forecasts against measurements: reference SQL
over the tables, and small cases worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from stratus.operators import analytics, fields, schedule, verification
from stratus.plans import analytics_jobs, fetch_jobs, history_jobs, store_jobs
from stratus.plans import verification_sql as sql
from tests.compare import assert_same_rows, duck_connection

CASES = [
    (fetch_jobs.planned_fetch_outcomes, sql.PLANNED_FETCH_OUTCOMES),
    (fetch_jobs.fetch_latency_by_city, sql.FETCH_LATENCY_BY_CITY),
    (analytics_jobs.forecast_error_by_lead_time, sql.FORECAST_ERROR_BY_LEAD_TIME),
    (analytics_jobs.calibrate_forecasts, sql.CALIBRATE_FORECASTS),
    (analytics_jobs.hourly_forecasts, sql.HOURLY_FORECASTS),
    (history_jobs.history_with_city_ids, sql.HISTORY_WITH_CITY_IDS),
    (store_jobs.store_schema_inventory, sql.STORE_SCHEMA_INVENTORY),
]


@pytest.fixture(scope="module")
def duck(sf_small):
    return duck_connection(sf_small, ["forecast_snapshots", "fetch_responses", "forecast_cities", "forecast_history",
                                      "fetch_schedule", "observed_weather"])


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_small, duck, job, reference):
    assert assert_same_rows(job(spark, sf_small), duck, reference) > 0


def at(hour: float, day: int = 1) -> dt.datetime:
    return dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour)


def test_plans_and_responses_by_hand(spark):
    plan = spark.createDataFrame(
        [(1, "Oslo", at(6), at(6)), (2, "Oslo", at(6), at(7)), (3, "Oslo", at(23), at(23)), (4, "Oslo", at(6, 4), None),
         (5, "Oslo", at(6, 9), at(6, 9)), (6, "Rome", at(6), None)],
        "slot_id long, city string, planned_at timestamp, started_at timestamp")
    came = spark.createDataFrame(
        [("Oslo", at(8), 500, None), ("Oslo", at(9), 200, '{"a": 1}'),
         ("Oslo", at(1, 2), 200, "{}"),          # after midnight, still the plan of 23:00
         ("Oslo", at(6, 5), 200, '{"a": 1}'),    # a full day after its plan: nobody's
         ("Oslo", at(5), 200, '{"a": 1}'), (None, at(8), 200, '{"a": 1}')],
        "city string, fetched_at timestamp, status int, payload string")
    got = {(r.city, r.planned_at.day, r.planned_at.hour): (r.outcome, r.start_delay_seconds, r.response_seconds)
           for r in schedule.planned_fetch_outcomes(plan, came).collect()}
    assert got == {("Oslo", 1, 6): ("ok", 0, 10800), ("Oslo", 1, 23): ("failed", 0, None),
                   ("Oslo", 4, 6): ("skipped", None, None), ("Oslo", 9, 6): ("unanswered", 0, None),
                   ("Rome", 1, 6): ("skipped", None, None)}
    delays = {r.city: tuple(r)[1:] for r in schedule.fetch_latency_by_city(plan, came).collect()}
    assert delays == {"Oslo": (4, 2, 7200, 7200, 7200), "Rome": (1, 0, None, None, None)}


def test_line_corrects_later_forecasts(spark):
    pairs = spark.createDataFrame(
        [("Oslo", at(0), 1.0, 3.0), ("Oslo", at(1), 2.0, 5.0), ("Oslo", at(0, 20), 4.0, 10.0),
         ("Rome", at(0), 2.0, 3.0), ("Rome", at(1), 2.0, 5.0), ("Bern", at(0, 20), 1.0, 1.0)],
        "city_name string, forecast_at timestamp, forecast double, measured double")
    got = {r.city_name: tuple(r)[1:] for r in verification.calibrate_forecasts(pairs, "2026-03-15 00:00:00").collect()}
    assert got["Oslo"] == pytest.approx((2, 1.0, 2.0, 1, 6.0, 1.0))
    assert got["Rome"] == (2, 2.0, 1.0, 0, None, None) and len(got) == 2


def test_hours_between_forecasts(spark):
    rows = spark.createDataFrame(
        [("Oslo", "2026-03-01 00:00:00", 0.0), ("Oslo", "2026-03-01 03:00:00", 3.0), ("Oslo", "2026-03-01 09:00:00", 9.0),
         ("Oslo", "2026-03-01 10:30:00", 12.0), ("Oslo", "2026-03-01 10:45:00", None)],
        "city_name string, forecast_time string, temperature_celsius double")
    got = sorted((r.forecast_hour.hour, r.temperature_celsius, r.interpolated)
                 for r in analytics.hourly_forecasts(rows).collect())
    assert got == [(0, 0.0, False), (1, 1.0, True), (2, 2.0, True), (3, 3.0, False), (9, 9.0, False), (10, 11.0, True)]


def test_fields_of_a_document():
    found = fields.document_fields('{"a": [1, 2.0, [null]], "b": {"c": true, "d": "x"}}')
    assert found == {("a", "array"): 1, ("a[]", "integer"): 1, ("a[]", "decimal"): 1, ("a[]", "array"): 1,
                     ("a[][]", "null"): 1, ("b", "object"): 1, ("b.c", "boolean"): 1, ("b.d", "string"): 1}
    for text in (None, "", "[1]", "{} {}", '{"a": NaN}', '{"a": 1'):
        assert fields.document_fields(text) is None
