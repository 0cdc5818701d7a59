"""The JSON-file layout of the raw store: write, list, pick the newest."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

from stratus.operators import flatten, store as st
from stratus.sources.sinks import land_documents
from stratus.sources.tables import read_store_files

# Made up for the test: three small forecast documents.
DOCS = {
    "raw_weather_alpha_2024-01-01_060000.json": {"city": {"name": "Alpha"}, "list": [{"dt": 1704096000}]},
    "raw_weather_beta_2024-01-01_060000.json": {"city": {"name": "Beta"}, "list": []},
    "raw_weather_gamma_2024-01-01_060000.json": {"city": {"name": "Gamma"}, "extra": [1, None]},
}


def _land(spark, root):
    rows = [(name, json.dumps(doc, indent=2)) for name, doc in DOCS.items()]
    land_documents(spark.createDataFrame(rows, "snapshot_name string, payload string"), root)


def test_listing_uses_file_times_and_breaks_ties_by_path(spark, scratch):
    root = f"{scratch}/raw"
    _land(spark, root)
    files = sorted(glob.glob(f"{root}/snapshot_name=*/part-*"))
    assert len(files) == 3
    base = dt.datetime(2024, 1, 1, 7, 0).timestamp()
    # Alpha and Gamma share the newest time; Alpha's path sorts first.
    for path, offset in zip(files, (100, 50, 100)):
        os.utime(path, (base + offset, base + offset))
    store = read_store_files(spark, root)
    listing = st.list_snapshots(store).collect()
    assert len(listing) == 3 and all(r.length > 0 for r in listing)
    newest = st.latest_snapshot(store).collect()
    assert [r.snapshot_name for r in newest] == ["raw_weather_alpha_2024-01-01_060000.json"]


def test_stored_documents_round_trip(spark, scratch):
    root = f"{scratch}/raw"
    _land(spark, root)
    _land(spark, root)
    store = read_store_files(spark, root)
    got = {r.snapshot_name: json.loads(r.content) for r in store.collect()}
    assert got == DOCS
    parsed = flatten.parse_store(store).select("snapshot_name", "is_corrupt").collect()
    assert not any(r.is_corrupt for r in parsed)


def test_empty_store_lists_nothing(spark, scratch):
    os.makedirs(f"{scratch}/empty")
    assert read_store_files(spark, f"{scratch}/empty").count() == 0


def test_ingest_streams_new_files_of_a_file_store(spark, scratch):
    from stratus.sources.tables import stream_store_files
    from stratus.streaming import jobs
    root = f"{scratch}/raw"
    _land(spark, root)
    target, checkpoint = f"{scratch}/table", f"{scratch}/checkpoint"
    jobs.ingest_incremental(stream_store_files(spark, root), target, checkpoint)
    first = jobs.read_ingested(spark, target).collect()
    assert [(r.city_name, r.pos) for r in first] == [("Alpha", 0)]
    # Made up for the test: one more stored document arrives later.
    extra = [("raw_weather_delta_2024-01-02_060000.json",
              json.dumps({"city": {"name": "Delta"}, "list": [{"dt": 1704182400}, None]}))]
    land_documents(spark.createDataFrame(extra, "snapshot_name string, payload string"), root)
    jobs.ingest_incremental(stream_store_files(spark, root), target, checkpoint)
    rows = sorted((r.city_name, r.pos) for r in jobs.read_ingested(spark, target).collect())
    assert rows == [("Alpha", 0), ("Delta", 0), ("Delta", 1)]
