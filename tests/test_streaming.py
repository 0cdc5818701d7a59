"""Streaming jobs over a store split into several files: any arrival
order, re-stored names, restarts."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Window
from pyspark.sql import functions as F

from stratus.operators import dedupe, flatten, store as st
from stratus.schema import FORECAST_ROW_COLUMNS, STORE_SCHEMA
from stratus.sources.tables import read_store
from stratus.streaming import jobs
from tests.compare import normalise


def _batch_newest(store_df):
    docs = flatten.parse_store(st.current_files(store_df))
    return dedupe.newest_forecasts(flatten.flatten_forecasts(docs, first_per_time=True)) \
        .select(*FORECAST_ROW_COLUMNS)


def _restored_copy(spark, store_df):
    """A later copy of one stored name holding only its first entry (made
    up for the test): its other forecast times must fall back to other
    snapshots."""
    row = store_df.where(F.col("snapshot_name").isNotNull()).orderBy("path").first()
    doc = json.loads(row.content)
    doc["list"] = doc["list"][:1]
    content = json.dumps(doc)
    return spark.createDataFrame(
        [(row.path.replace("part-00000", "part-99999"), row.snapshot_name,
          row.modification_time + dt.timedelta(days=3), len(content.encode()), content)],
        STORE_SCHEMA)


def test_newest_stream_equals_batch_in_any_order(spark, sf_small, scratch):
    store_df = read_store(spark, sf_small)
    later = _restored_copy(spark, store_df)
    folder = f"{scratch}/forecast_snapshots"
    # Newest writes first, the re-stored copy last: arrival order is reversed.
    ordered = store_df.withColumn("_g", F.ntile(3).over(Window.orderBy(F.desc("modification_time"))))
    for g in (1, 2, 3):
        ordered.where(F.col("_g") == g).drop("_g").coalesce(1).write.mode("append").parquet(folder)
    later.coalesce(1).write.mode("append").parquet(folder)
    result = jobs.streaming_newest_forecast_job(spark, scratch, f"{scratch}/work",
                                                max_files_per_trigger=1)
    expected = _batch_newest(store_df.unionByName(later))
    assert normalise(result.collect()) == normalise(expected.collect())


def test_ingest_processes_each_file_once_across_restarts(spark, sf_small, scratch):
    store_df = read_store(spark, sf_small)
    folder = f"{scratch}/forecast_snapshots"
    first, second = store_df.randomSplit([0.7, 0.3], seed=7)
    first.coalesce(2).write.parquet(folder)
    work = f"{scratch}/work"
    once = jobs.ingest_incremental_job(spark, scratch, work).count()
    again = jobs.ingest_incremental_job(spark, scratch, work).count()
    assert once == again > 0
    second.coalesce(1).write.mode("append").parquet(folder)
    final = jobs.ingest_incremental_job(spark, scratch, work)
    docs = flatten.parse_store(store_df.where(F.col("snapshot_name").isNotNull()))
    expected = flatten.flatten_forecasts(docs, first_per_time=True, keep=["path"])
    assert normalise(final.collect()) == normalise(expected.collect())


def test_running_counts_match_batch(spark, sf_small, scratch):
    folder = f"{scratch}/forecast_snapshots"
    store_df = read_store(spark, sf_small)
    store_df.repartition(3).write.parquet(folder)
    got = jobs.streaming_snapshot_counts_by_day_job(spark, scratch, f"{scratch}/w",
                                                    max_files_per_trigger=1)
    want = jobs.snapshot_counts_by_day(store_df)
    assert normalise(got.collect()) == normalise(want.collect())


def test_empty_store_streams_to_empty_results(spark, sf_small, scratch):
    folder = f"{scratch}/forecast_snapshots"
    read_store(spark, sf_small).limit(0).write.parquet(folder)
    assert jobs.ingest_incremental_job(spark, scratch, f"{scratch}/a").count() == 0
    assert jobs.streaming_newest_forecast_job(spark, scratch, f"{scratch}/b").count() == 0
    assert jobs.streaming_snapshot_counts_by_day_job(spark, scratch, f"{scratch}/c").count() == 0


def test_fetch_health_counts_late_rows(spark, sf_small, scratch):
    from stratus.sources.tables import read_responses
    responses = read_responses(spark, sf_small)
    folder = f"{scratch}/fetch_responses"
    ordered = responses.withColumn("_g", F.ntile(3).over(Window.orderBy(F.desc("fetched_at"))))
    for g in (1, 2, 3):
        ordered.where(F.col("_g") == g).drop("_g").coalesce(1).write.mode("append").parquet(folder)
    got = jobs.streaming_fetch_health_job(spark, scratch, f"{scratch}/w", max_files_per_trigger=1)
    want = jobs.fetch_health_counts(responses)
    assert normalise(got.collect()) == normalise(want.collect())
    assert sum(r.requests for r in got.collect()) == responses.count()


def test_ingest_from_store_table_written_by_loads(spark, sf_small, scratch):
    from stratus.plans import load_jobs
    root = f"{scratch}/raw"
    docs = load_jobs.extract_and_store(spark, sf_small, root)
    got = jobs.ingest_incremental_job(spark, root, f"{scratch}/w")
    parsed = flatten.parse_store(read_store(spark, root))
    want = flatten.flatten_forecasts(parsed, first_per_time=True, keep=["path"])
    assert got.count() > 0 and docs.count() > 0
    assert normalise(got.collect()) == normalise(want.collect())
