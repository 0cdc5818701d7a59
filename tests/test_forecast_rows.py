"""Forecast-row jobs against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from stratus.plans import forecast_jobs as jobs
from stratus.plans import forecast_sql as sql
from tests.compare import assert_same_rows

CASES = [
    (jobs.flatten_forecasts, sql.FLATTEN_FORECASTS),
    (jobs.explode_entries, sql.EXPLODE_ENTRIES),
    (jobs.project_forecasts, sql.PROJECT_FORECASTS),
    (jobs.rows_with_null, sql.ROWS_WITH_NULL_TEMPERATURE),
    (jobs.epoch_to_text, sql.EPOCH_TO_TEXT),
    (jobs.kelvin_to_celsius, sql.KELVIN_TO_CELSIUS),
    (jobs.first_description, sql.FIRST_DESCRIPTION),
    (jobs.row_count, sql.ROW_COUNT),
    (jobs.null_profile, sql.NULL_PROFILE),
    (jobs.dedupe_forecasts, sql.DEDUPE_FORECASTS),
    (jobs.dedupe_by_forecast_time, sql.DEDUPE_BY_FORECAST_TIME),
    (jobs.preview, sql.PREVIEW),
    (jobs.newest_forecasts, sql.NEWEST_FORECASTS),
    (jobs.all_conditions, sql.ALL_CONDITIONS),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_small, duck_small, job, reference):
    assert assert_same_rows(job(spark, sf_small), duck_small, reference) > 0
