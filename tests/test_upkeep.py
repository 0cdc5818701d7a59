"""Jobs that keep a forecast table and an archive in line with the store."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

from pyspark.sql import functions as F

from stratus.operators import analytics
from stratus.plans import forecast_jobs, load_jobs
from stratus.schema import FORECAST_ROW_SCHEMA, RESPONSE_SCHEMA
from stratus.sources.tables import read_history, read_responses, read_store
from stratus.streaming import jobs
from tests.compare import normalise


def test_warning_periods(spark):
    # Made-up forecasts: frost for two slots, a gap, frost again; wind exactly at its threshold.
    rows = [("A", "2026-03-01 00:00:00", -1.0, 10.8), ("A", "2026-03-01 03:00:00", -4.0, 10.7),
            ("A", "2026-03-01 06:00:00", 0.0, None), ("A", "2026-03-01 09:00:00", -2.0, 12.0),
            ("A", "2026-03-01 12:00:00", None, 11.0), ("B", "2026-03-01 03:00:00", -3.0, 0.0)]
    newest = spark.createDataFrame(rows, "city_name string, forecast_time string, temperature_celsius double, wind_speed double")
    found = {(r.city_name, r.kind, r.period_start.hour, r.period_end.hour, r.slots, r.peak)
             for r in analytics.weather_warnings(newest).collect()}
    assert {(c, k, n, p) for c, k, _, _, n, p in found} == {
        ("A", "frost", 2, -4.0), ("A", "frost", 1, -2.0), ("B", "frost", 1, -3.0),
        ("A", "strong_wind", 1, 10.8), ("A", "strong_wind", 2, 12.0)}
    assert analytics.weather_warnings(newest.limit(0)).count() == 0


def test_archive_takes_new_and_rewritten_files_only(spark, sf_tiny, scratch):
    archive, data = f"{scratch}/archive", f"{scratch}/data"
    first = load_jobs.archive_snapshot_files(spark, sf_tiny, archive).collect()
    files = lambda: set(Path(archive).rglob("*.parquet"))
    before = files()
    assert normalise(load_jobs.archive_snapshot_files(spark, sf_tiny, archive).collect()) == normalise(first)
    assert files() == before
    assert normalise(forecast_jobs.flatten_forecasts(spark, archive).collect()) == normalise(
        forecast_jobs.flatten_forecasts(spark, sf_tiny).collect())
    # one file is written again with other content
    store = read_store(spark, sf_tiny)
    path = store.where("snapshot_name is not null").agg(F.min("path")).first()[0]
    again = F.col("path") == path
    os.makedirs(data)
    (store.withColumn("content", F.when(again, "{}").otherwise(F.col("content")))
     .withColumn("length", F.when(again, 2).otherwise(F.col("length"))).write.parquet(f"{data}/forecast_snapshots.parquet"))
    held = {r.path: r.content_bytes for r in load_jobs.archive_snapshot_files(spark, data, archive).collect()}
    assert len(held) == len(first) and held[path] == 2


def test_reload_replaces_outdated_rows_only(spark, sf_tiny, scratch):
    target = f"{scratch}/table"
    current = forecast_jobs.dedupe_forecasts(spark, sf_tiny)
    name = current.agg(F.min("snapshot_name")).first()[0]
    kept = read_history(spark, sf_tiny).select(*FORECAST_ROW_SCHEMA.names)
    stale = current.where(F.col("snapshot_name") == name).withColumn("pressure", F.lit(1).cast("long"))
    others = current.where(F.col("snapshot_name") != name)
    kept.unionByName(stale).unionByName(stale).unionByName(others).write.parquet(target)
    table = load_jobs.reload_restored_snapshots(spark, sf_tiny, target)
    stored = {r[0] for r in read_store(spark, sf_tiny).select("snapshot_name").distinct().collect()} - {None}
    unknown = kept.where(F.col("snapshot_name").isNull() | ~F.col("snapshot_name").isin(stored))
    assert normalise(table.collect()) == normalise(unknown.unionByName(current).collect())
    tables = sorted(os.listdir(scratch))
    load_jobs.reload_restored_snapshots(spark, sf_tiny, target)
    assert sorted(os.listdir(scratch)) == tables  # nothing differed, so nothing was replaced


def test_files_and_responses_share_a_table(spark, sf_tiny, scratch):
    data, target, work = f"{scratch}/data", f"{scratch}/table", f"{scratch}/work"
    os.makedirs(data)
    read_store(spark, sf_tiny).write.parquet(f"{data}/forecast_snapshots.parquet")
    responses = read_responses(spark, sf_tiny).select(*RESPONSE_SCHEMA.names)
    responses.write.parquet(f"{data}/fetch_responses.parquet")
    read_history(spark, sf_tiny).write.parquet(target)
    first = normalise(jobs.ingest_files_and_responses(spark, data, target, work).collect())
    assert first >= normalise(read_history(spark, sf_tiny).select(*FORECAST_ROW_SCHEMA.names).collect())
    # logged again later: copies of known responses add nothing, a new one adds its rows
    new = responses.where("status = 200 and city is not null and length(payload) > 1000").limit(1).withColumn(
        "fetched_at", F.lit(dt.datetime(2026, 7, 1, 0, 0, 0, 5)).cast("timestamp"))
    responses.unionByName(new).write.mode("append").parquet(f"{data}/fetch_responses.parquet")
    second = normalise(jobs.ingest_files_and_responses(spark, data, target, work).collect())
    assert second >= first
    assert len({row[6] for row in second - first}) == 1
