"""Load jobs on targets the tests stage themselves."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from stratus.operators import flatten
from stratus.plans import load_jobs, load_sql, store_sql
from stratus.plans.forecast_sql import DEDUPED_ROWS
from stratus.schema import FORECAST_ROW_SCHEMA
from stratus.sources import sinks
from stratus.sources.tables import read_history, read_responses, read_store, read_store_files
from stratus.streaming import jobs as streaming
from tests.compare import assert_same_rows, normalise

ROWS = ("city_name, forecast_time, temperature_celsius, pressure, wind_speed, description, "
        "snapshot_name, fetched_at, pos")


def _copy_history(spark, sf_dir, folder):
    read_history(spark, sf_dir).write.parquet(folder)
    return folder


def test_two_appends_add_up(spark, sf_small, duck_small, scratch):
    target = f"{scratch}/table"
    first = load_jobs.load_audit(spark, sf_small, target).collect()[0]
    assert not first.table_existed and first.rows_before == 0
    assert first.rows_after == first.rows_written > 0
    assert first.rows_read >= first.rows_written
    second = load_jobs.load_audit(spark, sf_small, target).collect()[0]
    assert second.table_existed and second.rows_before == first.rows_after
    assert second.rows_after == 2 * first.rows_written
    written = duck_small.execute(f"WITH {DEDUPED_ROWS} SELECT count(*) FROM deduped").fetchall()[0][0]
    assert first.rows_written == written


def test_append_keeps_existing_rows(spark, sf_small, duck_small, scratch):
    target = _copy_history(spark, sf_small, f"{scratch}/table")
    result = load_jobs.append_forecasts(spark, sf_small, target)
    sql = f"WITH {DEDUPED_ROWS} SELECT {ROWS} FROM forecast_history UNION ALL SELECT {ROWS} FROM deduped"
    assert assert_same_rows(result.select(*ROWS.split(", ")), duck_small, sql) > 0


def test_failed_write_raises(spark, sf_small, scratch):
    blocker = f"{scratch}/not-a-folder"
    with open(blocker, "w") as fh:
        fh.write("x")
    with pytest.raises(Exception):
        load_jobs.append_forecasts(spark, sf_small, blocker)


def test_compact_replaces_table_with_distinct_rows(spark, sf_small, duck_small, scratch):
    target = _copy_history(spark, sf_small, f"{scratch}/table")
    load_jobs.compact_history(spark, target)
    assert_same_rows(spark.read.parquet(target).select(*ROWS.split(", ")), duck_small,
                     f"SELECT DISTINCT {ROWS} FROM forecast_history")


def test_merge_is_idempotent(spark, sf_small, scratch):
    target = _copy_history(spark, sf_small, f"{scratch}/table")
    once = normalise(load_jobs.merge_newest_forecasts(spark, sf_small, target).collect())
    twice = normalise(load_jobs.merge_newest_forecasts(spark, sf_small, target).collect())
    assert once == twice
    keys = [(r[0], r[1]) for r in once]
    assert len(keys) == len(set(keys))


def test_partitioned_merge_rewrites_only_touched_dates(spark, sf_small, duck_small, scratch):
    import glob
    target = _copy_history(spark, sf_small, f"{scratch}/table")
    merged = load_jobs.merge_newest_forecasts(spark, sf_small, target)
    sql = f"""WITH {DEDUPED_ROWS},
    everything AS (SELECT {ROWS} FROM forecast_history UNION ALL SELECT {ROWS} FROM rows)
    SELECT {ROWS} FROM everything WHERE city_name IS NOT NULL AND forecast_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city_name, forecast_time ORDER BY
      fetched_at DESC NULLS LAST, snapshot_name NULLS LAST, pos NULLS LAST,
      temperature_celsius NULLS LAST, pressure NULLS LAST, wind_speed NULLS LAST,
      description NULLS LAST) = 1"""
    assert_same_rows(merged, duck_small, sql)
    before = {p: os.path.getmtime(p) for p in glob.glob(f"{target}/forecast_date=*/*.parquet")}
    again = load_jobs.merge_newest_forecasts(spark, sf_small, target)
    assert normalise(again.collect()) == normalise(spark.read.parquet(target).where(
        "city_name IS NOT NULL AND forecast_time IS NOT NULL").select(*ROWS.split(", ")).collect())
    assert_same_rows(again, duck_small, sql)
    kept = [p for p, t in before.items() if os.path.exists(p) and os.path.getmtime(p) == t]
    assert kept, "dates without new forecasts keep their files"


def test_backfill_replaces_only_rewritten_dates(spark, sf_small, duck_small, scratch):
    target = f"{scratch}/table"
    full = load_jobs.backfill_forecast_table(spark, sf_small, target)
    assert_same_rows(full, duck_small, load_sql.BACKFILL_FORECAST_TABLE)
    full_rows = full.collect()
    day = min(r.fetch_date for r in full_rows if r.fetch_date is not None)
    again = load_jobs.backfill_forecast_table(spark, sf_small, target)
    assert_same_rows(again, duck_small, load_sql.BACKFILL_FORECAST_TABLE)
    # A run over one day's files replaces that day only.
    subset_dir = f"{scratch}/subset"
    store = read_store(spark, sf_small)
    one_day = store.where(F.col("snapshot_name").contains(day.isoformat()))
    one_day.write.parquet(f"{subset_dir}/forecast_snapshots.parquet")
    after = load_jobs.backfill_forecast_table(spark, subset_dir, target)
    assert normalise(after.collect()) == normalise(full_rows)


def test_extract_into_store_table(spark, sf_small, duck_small, scratch):
    from stratus.operators import store as st
    root = f"{scratch}/raw"
    docs = load_jobs.extract_and_store(spark, sf_small, root)
    assert_same_rows(docs, duck_small, load_sql.EXTRACT_AND_STORE)
    load_jobs.extract_and_store(spark, sf_small, root)
    store = read_store(spark, root)
    assert store.count() == docs.count()  # storing a name again replaces its row
    current = st.current_files(store).collect()
    by_name = {r.snapshot_name: r.payload for r in docs.collect()}
    assert sorted(r.snapshot_name for r in current) == sorted(by_name)
    for r in current:
        assert json.loads(r.content) == json.loads(by_name[r.snapshot_name])
        assert r.length == len(r.content.encode())


def test_extract_stores_one_document_per_name(spark, sf_small, duck_small, scratch):
    root = f"{scratch}/raw"
    docs = load_jobs.extract_and_store(spark, sf_small, root, layout="files")
    assert_same_rows(docs, duck_small, load_sql.EXTRACT_AND_STORE)
    load_jobs.extract_and_store(spark, sf_small, root, layout="files")
    stored = read_store_files(spark, root).collect()
    names = [r.snapshot_name for r in stored]
    assert len(names) == len(set(names)) == docs.count()
    by_name = {r.snapshot_name: r.payload for r in docs.collect()}
    for r in stored:
        assert json.loads(r.content) == json.loads(by_name[r.snapshot_name])


def test_transform_latest_snapshot(spark, sf_small, duck_small, scratch):
    assert_same_rows(load_jobs.transform_latest_snapshot(spark, sf_small), duck_small,
                     load_sql.TRANSFORM_LATEST_SNAPSHOT)
    empty_dir = f"{scratch}/empty"
    read_store(spark, sf_small).limit(0).write.parquet(f"{empty_dir}/forecast_snapshots.parquet")
    with pytest.raises(FileNotFoundError):
        load_jobs.transform_latest_snapshot(spark, empty_dir)


def test_quarantine_writes_corrupt_documents(spark, data_root, scratch):
    from tests.compare import duck_connection
    sf = f"{data_root}/sf0.1"
    con = duck_connection(sf, ["forecast_snapshots"])
    report, good, n = load_jobs.quarantine_corrupt_snapshots(spark, sf, f"{scratch}/q")
    assert n == assert_same_rows(report, con, store_sql.QUARANTINE_CORRUPT_SNAPSHOTS) > 0
    kept = spark.read.parquet(f"{scratch}/q")
    assert kept.where(F.col("content").isNull()).count() == 0
    assert good.count() + n == read_store(spark, sf).count()


def test_daily_load_appends_newest_snapshot_per_city(spark, sf_small, scratch):
    target = _copy_history(spark, sf_small, f"{scratch}/table")
    before = spark.read.parquet(target).count()
    report = load_jobs.daily_forecast_load(spark, read_responses(spark, sf_small),
                                           f"{scratch}/raw", target)
    appended = report.appended.count()
    assert report.audit.rows_before == before
    assert report.audit.rows_written == appended > 0
    assert report.audit.rows_after == before + appended
    assert report.summary.collect()[0].total_rows == before + appended
    names = {r.snapshot_name for r in report.appended.select("snapshot_name").distinct().collect()}
    cities = [n.rsplit("_", 2)[0] for n in names]
    assert len(cities) == len(set(cities))
    profile = {r.column_name: r.null_count for r in report.null_profile.collect()}
    assert profile["rows"] >= appended
    stored = read_store(spark, f"{scratch}/raw").collect()
    assert stored and all("appid" not in r.content for r in stored)


def test_daily_load_fails_without_snapshots(spark, sf_small, scratch):
    responses = read_responses(spark, sf_small).where(F.col("status") != 200)
    with pytest.raises(FileNotFoundError):
        load_jobs.daily_forecast_load(spark, responses, f"{scratch}/raw", f"{scratch}/t")


def test_catalog_targets(spark, sf_small):
    audit_row = load_jobs.load_audit(spark, sf_small, "forecasts_test.loaded").collect()[0]
    assert not audit_row.table_existed and audit_row.rows_after == audit_row.rows_written
    assert spark.catalog.tableExists("forecasts_test.loaded")
    again = load_jobs.load_audit(spark, sf_small, "forecasts_test.loaded").collect()[0]
    assert again.rows_after == 2 * audit_row.rows_written
    rows = load_jobs.backfill_forecast_table(spark, sf_small, "forecasts_test.by_date")
    assert rows.count() == audit_row.rows_written
    rows = load_jobs.backfill_forecast_table(spark, sf_small, "forecasts_test.by_date")
    assert rows.count() == audit_row.rows_written


def test_loads_of_every_kind_keep_each_others_rows(spark, sf_tiny, scratch):
    target = _copy_history(spark, sf_tiny, f"{scratch}/table")
    count = lambda: spark.read.parquet(target).count()

    def appended():
        row = load_jobs.load_audit(spark, sf_tiny, target).first()
        assert row.rows_written > 0
        assert row.rows_after == row.rows_before + row.rows_written == count()

    appended()
    load_jobs.merge_newest_forecasts(spark, sf_tiny, target)
    merged = count()
    appended()
    load_jobs.compact_history(spark, target)
    # rows without city or time that the append brought have no key to merge by
    assert load_jobs.merge_newest_forecasts(spark, sf_tiny, target).count() == merged
    undated = spark.read.parquet(target).where("fetched_at is null").count()
    load_jobs.backfill_forecast_table(spark, sf_tiny, target)
    assert spark.read.parquet(target).where("fetched_at is null").count() == undated > 0
    appended()
    before = count()
    stream = streaming.stream_table(spark, sf_tiny, streaming.STORE, streaming.STORE_SCHEMA, None)
    streaming.ingest_incremental(stream, target, f"{scratch}/progress")
    assert count() > before
    appended()


def test_loads_share_one_table_without_losing_rows(spark, sf_small, duck_small, scratch):
    """Each job finds the rows that the one before left, in a path and in the
    catalog."""
    spark.sql("CREATE DATABASE IF NOT EXISTS forecasts_test")
    for target in (f"{scratch}/shared", "forecasts_test.shared"):
        writer = spark.read.parquet(f"{sf_small}/forecast_history.parquet").write
        writer.parquet(target) if "/" in target else writer.saveAsTable(target)

        def rows():
            spark.catalog.clearCache()
            return sinks.read_target(spark, target).select(*ROWS.split(", "))

        merged = load_jobs.merge_newest_forecasts(spark, sf_small, target).count()
        assert rows().count() == merged
        audit = load_jobs.load_audit(spark, sf_small, target).collect()[0]
        assert (audit.rows_before, audit.rows_after) == (merged, merged + audit.rows_written) and audit.rows_written > 0
        distinct = rows().distinct().count()
        load_jobs.compact_history(spark, target)
        assert rows().count() == distinct
        assert load_jobs.merge_newest_forecasts(spark, sf_small, target).count() == merged


def _stream(spark, store, folder):
    store.coalesce(1).write.parquet(f"{folder}/forecast_snapshots")
    return lambda: streaming.stream_table(spark, folder, streaming.STORE, streaming.STORE_SCHEMA, None)


def _unfinished(progress):
    """As if a stop had come right after the first batch's write."""
    for name in ("0", ".0.crc"):
        os.remove(f"{progress}/commits/{name}")


def _ingested(store):
    docs = flatten.parse_store(store.where(F.col("snapshot_name").isNotNull()))
    return flatten.flatten_forecasts(docs, first_per_time=True).select(*ROWS.split(", "))


def test_streams_share_a_table_and_replays_add_nothing(spark, sf_tiny, scratch):
    """Two streams, one of them with fresh progress later on, in a path and in
    the catalog."""
    store = read_store(spark, sf_tiny)
    spark.sql("CREATE DATABASE IF NOT EXISTS forecasts_test")
    halves = store.where("hash(path) % 2 = 0"), store.where("hash(path) % 2 <> 0")
    one, two = (_stream(spark, half, f"{scratch}/{i}") for i, half in enumerate(halves))
    for number, target in enumerate((f"{scratch}/streamed", "forecasts_test.streamed")):
        rows = lambda: normalise(sinks.read_target(spark, target).select(*ROWS.split(", ")).collect())
        streaming.ingest_incremental(one(), target, f"{scratch}/one-{number}")
        streaming.ingest_incremental(two(), target, f"{scratch}/two-{number}")
        both = normalise(_ingested(store).collect())
        assert rows() == both
        # a batch that was written but not marked as done runs again, before and after a merge
        _unfinished(f"{scratch}/one-{number}")
        streaming.ingest_incremental(one(), target, f"{scratch}/one-{number}")
        assert rows() == both
        load_jobs.merge_newest_forecasts(spark, sf_tiny, target)
        merged = rows()
        _unfinished(f"{scratch}/one-{number}")
        streaming.ingest_incremental(one(), target, f"{scratch}/one-{number}")
        assert rows() == merged
        streaming.ingest_incremental(two(), target, f"{scratch}/fresh-{number}")
        assert rows() == merged + normalise(_ingested(halves[1]).collect())


def test_failed_replacement_keeps_the_old_table(spark, sf_tiny, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS forecasts_test")
    for target in (f"{scratch}/kept", "forecasts_test.kept"):
        sinks.append_table(read_history(spark, sf_tiny), target)
        before = normalise(sinks.read_target(spark, target).collect())
        broken = read_history(spark, sf_tiny).withColumn("pos", F.raise_error("broken row").cast("int"))
        with pytest.raises(Exception, match="broken row"):
            sinks.replace_table(broken, target)
        with pytest.raises(Exception, match="broken row"):
            load_jobs.append_with_audit(spark, broken, target)
        assert normalise(sinks.read_target(spark, target).collect()) == before


def test_loads_add_few_files(spark, sf_small, scratch):
    import glob
    target = f"{scratch}/dated"
    history = read_history(spark, sf_small).repartition(16)
    sinks.append_table(sinks.laid_out(history, ["forecast_date"]), target, partition_by=["forecast_date"])
    days = len(os.listdir(target)) - len(glob.glob(f"{target}/_*"))
    assert len(glob.glob(f"{target}/*/*.parquet")) <= days + 4


@pytest.mark.parametrize("options", [
    {"sep": "|", "header": "true", "nullValue": "NULL"}, {"sep": "\t", "nullValue": "="}, {"sep": ";", "quote": "'", "header": "true"}])
def test_text_targets_keep_every_value(spark, scratch, options):
    """Made-up rows whose texts mean something to delimited files."""
    texts = [None, "", " ", "NULL", "=", "~", "a|b;c\td", 'say "hi"', "it's", "line\r\nbreak\n", "\\", "#x", "São 東京 😀", "%41+"]
    at = dt.datetime(2026, 3, 1, 12, 30, 15, 123456, tzinfo=dt.timezone.utc)
    rows = [(t, t, x, n, None, t, t, at if n else None, n) for t in texts for x, n in ((0.1, 1), (None, None), (1e300, 0))]
    batch = spark.createDataFrame(rows, FORECAST_ROW_SCHEMA)
    target = f"{scratch}/texts"
    first = load_jobs.append_with_audit(spark, batch, target, fmt="csv", options=options)
    again = load_jobs.append_with_audit(spark, batch, target, fmt="csv", options=options)
    assert (first.table_existed, first.rows_after, again.rows_before, again.rows_after) == (False, len(rows), len(rows), 2 * len(rows))
    assert normalise(sinks.read_target(spark, target, "csv", options).collect()) == normalise(batch.collect() * 2)
