"""Fetching with an in-process transport, and the whole daily run."""

from __future__ import annotations

import http.client
import json
import urllib.parse

from stratus.plans.load_jobs import daily_forecast_load
from stratus.plans.pipeline import run_pipeline

# Made up for the test: a fake API key and fake forecast bodies.
KEY = "0123456789abcdef0123456789abcdef"


def fake_transport(url, timeout):
    city = urllib.parse.parse_qs(urllib.parse.urlparse(url).query)["q"][0]
    if city == "Nowhere":
        return 404, '{"cod":"404","message":"city not found"}'
    if city == "Slowtown":
        raise TimeoutError("timed out")
    doc = {"cod": "200", "city": {"name": city}, "list": [
        {"dt": 1704067200, "main": {"temp": 280.15, "pressure": 1000}, "wind": {"speed": 2.0},
         "weather": [{"description": "mist"}]},
        {"dt": 1704067200, "main": {"temp": 281.15, "pressure": 1001}, "wind": {"speed": 2.5},
         "weather": []}]}
    return 200, json.dumps(doc)


def test_pipeline_loads_one_snapshot_per_city(spark, scratch):
    cities = spark.createDataFrame([(1, "Alpha", True), (2, "Beta", True), (3, "Nowhere", True),
                                    (4, "Gamma", False)], "city_id bigint, city string, active boolean")
    report = run_pipeline(spark, cities, KEY, f"{scratch}/responses", f"{scratch}/raw",
                          f"{scratch}/table", transport=fake_transport, retries=0)
    rows = report.appended.collect()
    assert sorted(r.city_name for r in rows) == ["Alpha", "Beta"]
    assert all(r.pos == 0 for r in rows)
    assert report.audit.rows_read == 4 and report.audit.rows_written == 2
    assert report.summary.collect()[0].total_rows == 2
    log = spark.read.parquet(f"{scratch}/responses").collect()
    assert len(log) == 3 and all(KEY not in (r.error or "") for r in log)
    # Rows carry the response's exact fetch time, not the whole-second stamp.
    fetched = {r.city: r.fetched_at for r in log}
    assert all(r.fetched_at == fetched[r.city_name] for r in rows)
