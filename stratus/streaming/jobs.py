"""Streaming versions of the incremental jobs.

Every job reads new files of a table or store as a stream with a declared
schema, keeps its progress in a checkpoint folder, and writes each
micro-batch with ``foreachBatch`` into a partition named after the batch
(or a full replacement of a small result), so replaying a batch after a
failure rewrites the same output instead of adding to it. Runs use
``availableNow``: they process every file present, then stop.
"""

from __future__ import annotations

from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.documents import is_usable_response
from stratus.functions.naming import name_fetch_date, snapshot_name
from stratus.operators import dedupe, flatten, store as st
from pyspark.sql import types as T

from stratus.schema import FORECAST_ROW_COLUMNS, FORECAST_ROW_SCHEMA, RESPONSE_SCHEMA, STORE_SCHEMA
from stratus.session import fresh_folder
from stratus.sources import sinks
from stratus.sources.tables import RESPONSES, STORE, stream_table


def _run(stream: DataFrame, checkpoint: str, handler, name: str) -> None:
    """Run ``handler(batch, number, stream_id)`` for all new data. The id stays
    with the checkpoint: a restart keeps it, fresh progress gets another."""
    started = Event()

    def handle(batch: DataFrame, number: int) -> None:
        started.wait()
        handler(batch, number, query.id)

    query = (stream.writeStream.queryName(name)
             .option("checkpointLocation", checkpoint)
             .foreachBatch(handle)
             .trigger(availableNow=True)
             .start())
    started.set()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _fields(*extra: tuple[str, T.DataType]) -> list[T.StructField]:
    return [T.StructField(n, t) for n, t in extra]


INGESTED_SCHEMA = T.StructType(FORECAST_ROW_SCHEMA.fields + _fields(
    ("path", T.StringType()), ("batch_id", T.StringType())))
FILES_SCHEMA = T.StructType(_fields(("path", T.StringType()), ("snapshot_name", T.StringType()),
                                    ("modification_time", T.TimestampType()),
                                    ("batch_id", T.IntegerType())))
ROWS_SCHEMA = T.StructType(FORECAST_ROW_SCHEMA.fields + _fields(
    ("path", T.StringType()), ("forecast_date", T.StringType()), ("batch_id", T.IntegerType())))
RESULT_SCHEMA = T.StructType(FORECAST_ROW_SCHEMA.fields + _fields(("version", T.IntegerType())))


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table this module writes; an empty table (no partition
    written yet) reads as no rows."""
    return spark.read.schema(schema).parquet(path)


def _write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's rows as partition ``batch_id`` (replaced on replay)."""
    (df.withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


# --- ingest_incremental --------------------------------------------------

def ingest_incremental(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Append each new stored file's rows to ``target`` (a path or a catalog
    table): flattened, lowest position per (snapshot, city, forecast time) within
    the file, with the file's path. Files without a snapshot name are ignored;
    corrupt files give no rows.

    Any number of streams and other loads can fill one table. Every batch has a
    partition named after its stream and number, which a replay overwrites. When
    another load stores the table in its own layout, the batches in it are
    logged, and a replay of these adds nothing.
    """
    def rows(batch: DataFrame) -> DataFrame:
        named = batch.where(F.col("snapshot_name").isNotNull())
        return flatten.flatten_forecasts(flatten.parse_store(named), first_per_time=True, keep=["path"])

    _append_stream(stream, target, checkpoint, rows, "ingest_incremental")


def _append_stream(stream: DataFrame, target: str, checkpoint: str, rows, name: str) -> None:
    """Write ``rows(batch)`` of every batch to its own partition of ``target``."""
    spark = stream.sparkSession
    sinks.ensure_layout(spark, target, ["batch_id"], columns={"path": "string"})

    def handle(batch: DataFrame, number: int, stream_id: str) -> None:
        batch_id = f"{stream_id}-{number}"
        if not sinks.is_remembered(spark, target, batch_id):
            sinks.overwrite_partitions(rows(batch).withColumn("batch_id", F.lit(batch_id)), target, ["batch_id"])

    _run(stream, checkpoint, handle, name)


def ingest_responses(responses: DataFrame, target: str, checkpoint: str) -> None:
    """Append the rows of each new usable fetch response to ``target``, beside
    whatever ``ingest_incremental`` and other loads put there.

    A response that was logged twice, equal in all columns, counts once, however
    far apart its copies arrive: the stream's state keeps a digest of each.
    """
    # times as microseconds: JSON would cut them to milliseconds
    whole = F.to_json(F.struct("city", F.unix_micros("fetched_at").alias("fetched_at"), "status", "payload", "error"))
    usable = responses.where(is_usable_response("status", "payload") & F.col("city").isNotNull())
    once = usable.withColumn("digest", F.sha2(whole, 256)).dropDuplicates(["digest"])
    documents = once.select(snapshot_name("city", "fetched_at").alias("snapshot_name"), "fetched_at", "payload",
                            F.lit(None).cast("string").alias("path"))

    def rows(batch: DataFrame) -> DataFrame:
        return flatten.flatten_forecasts(flatten.parse_store(batch, "payload"), first_per_time=True,
                                         keep=["path"], fetched_at_from_name=False)

    _append_stream(documents, target, checkpoint, rows, "ingest_responses")


def ingest_files_and_responses(spark: SparkSession, data_dir: str, target: str, work: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream new stored files and new fetch responses into one forecast table and
    return its rows. ``work`` keeps the progress of both streams between runs."""
    ingest_incremental(stream_table(spark, data_dir, STORE, STORE_SCHEMA, max_files_per_trigger),
                       target, f"{work}/files")
    ingest_responses(stream_table(spark, data_dir, RESPONSES, RESPONSE_SCHEMA, max_files_per_trigger),
                     target, f"{work}/responses")
    return read_ingested(spark, target).drop("path")


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    table = _read(spark, target, INGESTED_SCHEMA) if sinks.is_path(target) else sinks.read_target(spark, target)
    return table.select(*FORECAST_ROW_COLUMNS, "path")


def ingest_incremental_job(spark: SparkSession, data_dir: str, work: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the store table's new files into a forecast table under
    ``work`` (a fresh folder by default) and return the table."""
    work = work or fresh_folder(spark, "ingest")
    stream = stream_table(spark, data_dir, STORE, STORE_SCHEMA, max_files_per_trigger)
    ingest_incremental(stream, f"{work}/table", f"{work}/checkpoint")
    return read_ingested(spark, f"{work}/table")


# --- streaming_newest_forecast -------------------------------------------

def newest_forecast_stream(stream: DataFrame, work: str, checkpoint: str) -> None:
    """Keep ``work/result`` equal to the newest forecast per city and
    forecast time over the current files seen so far.

    State lives in two tables: ``files`` (path, name, write time, batch)
    and ``rows`` (flattened rows, partitioned by forecast date and batch).
    Per batch:

    1. the batch's files and rows are written to their own partitions;
    2. the touched keys are the keys of the batch's rows and of the rows of
       earlier copies of the batch's snapshot names (found by their batch
       partitions);
    3. those keys are recomputed from the rows of current files, read only
       from the touched forecast dates;
    4. the result is written as a new version: the previous version minus
       the touched keys, plus the recomputed rows. Readers of an older
       version are never disturbed, and a replayed batch rewrites its own
       partitions and version.
    """
    files_path, rows_path, result_path = f"{work}/files", f"{work}/rows", f"{work}/result"

    def handle(batch: DataFrame, batch_id: int, stream_id: str) -> None:
        spark = batch.sparkSession
        named = batch.where(F.col("snapshot_name").isNotNull())
        _write_batch_partition(named.select("path", "snapshot_name", "modification_time"),
                               files_path, batch_id)
        rows = (flatten.flatten_forecasts(flatten.parse_store(named), first_per_time=True,
                                          keep=["path"])
                .withColumn("forecast_date", F.substring("forecast_time", 1, 10))
                .withColumn("batch_id", F.lit(batch_id)))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("forecast_date", "batch_id").parquet(rows_path))

        files = _read(spark, files_path, FILES_SCHEMA).where(F.col("batch_id") <= batch_id)
        new_files = files.where(F.col("batch_id") == batch_id)
        earlier = (files.where(F.col("batch_id") < batch_id)
                   .join(new_files.select("snapshot_name").distinct(), "snapshot_name", "left_semi"))
        earlier_batches = [r[0] for r in earlier.select("batch_id").distinct().collect()]
        all_rows = _read(spark, rows_path, ROWS_SCHEMA)
        in_batches = all_rows.where(F.col("batch_id").isin([batch_id, *earlier_batches]))
        listed = earlier_paths(earlier)
        if listed is not None:
            affected = in_batches.where((F.col("batch_id") == batch_id) | F.col("path").isin(listed))
        else:
            affected = (in_batches.where(F.col("batch_id") == batch_id)
                        .unionByName(in_batches.join(earlier.select("path"), "path", "left_semi")))
        touched = (affected.where(F.col("city_name").isNotNull()
                                  & F.col("forecast_time").isNotNull())
                   .select("city_name", "forecast_time", "forecast_date").distinct())
        dates = [r[0] for r in touched.select("forecast_date").distinct().collect()]
        current = files.join(st.superseded_paths(files), "path", "left_anti").select("path")
        candidates = (all_rows.where(F.col("forecast_date").isin(dates)
                                     & (F.col("batch_id") <= batch_id))
                      .join(current, "path", "left_semi")
                      .join(touched, ["city_name", "forecast_time", "forecast_date"], "left_semi"))
        recomputed = dedupe.newest_forecasts(candidates).select(*FORECAST_ROW_COLUMNS)
        previous = latest_version(spark, result_path, before=batch_id)
        if previous is not None:
            kept = previous.join(touched.drop("forecast_date"), ["city_name", "forecast_time"],
                                 "left_anti")
            recomputed = kept.unionByName(recomputed)
        (recomputed.withColumn("version", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("version").parquet(result_path))

    _run(stream, checkpoint, handle, "streaming_newest_forecast")


def earlier_paths(earlier: DataFrame) -> list[str] | None:
    """Paths of earlier copies of the batch's re-stored names, as a filter
    list when there are at most ``MAX_RESTORED_PER_BATCH`` (re-stores are
    rare); None beyond that, and the caller joins instead."""
    paths = [r[0] for r in earlier.select("path").limit(MAX_RESTORED_PER_BATCH + 1).collect()]
    return paths if len(paths) <= MAX_RESTORED_PER_BATCH else None


MAX_RESTORED_PER_BATCH = 100_000


def latest_version(spark: SparkSession, result_path: str, before: int | None = None):
    """Rows of the newest committed result version (below ``before``)."""
    from stratus.sources.sinks import table_exists
    if not table_exists(spark, result_path):
        return None
    table = _read(spark, result_path, RESULT_SCHEMA)
    if before is not None:
        table = table.where(F.col("version") < before)
    newest = table.select(F.max("version")).first()[0]
    if newest is None:
        return None
    return table.where(F.col("version") == newest).select(*FORECAST_ROW_COLUMNS)


def streaming_newest_forecast_job(spark: SparkSession, data_dir: str, work: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    work = work or fresh_folder(spark, "newest-stream")
    stream = stream_table(spark, data_dir, STORE, STORE_SCHEMA, max_files_per_trigger)
    newest_forecast_stream(stream, work, f"{work}/checkpoint")
    result = latest_version(spark, f"{work}/result")
    if result is None:
        return spark.createDataFrame([], FORECAST_ROW_SCHEMA)
    return result


# --- running counts ------------------------------------------------------

def _complete_counts(stream: DataFrame, result: str, checkpoint: str, name: str) -> None:
    """Run an aggregating stream in complete mode; each batch writes the
    full current counts as a new ``version`` partition of the small result
    table (a replay rewrites its own version)."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("version", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("version").parquet(result))

    query = (stream.writeStream.queryName(name).outputMode("complete")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(handle).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def fetch_health_counts(responses: DataFrame) -> DataFrame:
    """Requests and unusable responses per UTC hour of fetch time. No
    watermark: late rows still count, and the state holds one row per hour
    seen."""
    w = F.window("fetched_at", "1 hour")
    return (responses.groupBy(w.alias("w"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(~is_usable_response("status", "payload")).alias("failures"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "requests", "failures"))


def snapshot_counts_by_day(files: DataFrame) -> DataFrame:
    """Files and bytes per UTC fetch date of well-formed snapshot names."""
    dated = files.withColumn("fetch_date", name_fetch_date("snapshot_name"))
    return (dated.where(F.col("fetch_date").isNotNull()).groupBy("fetch_date")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("total_bytes")))


def streaming_fetch_health_job(spark: SparkSession, data_dir: str, work: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    work = work or fresh_folder(spark, "fetch-health")
    stream = stream_table(spark, data_dir, RESPONSES, RESPONSE_SCHEMA, max_files_per_trigger)
    counts = fetch_health_counts(stream)
    _complete_counts(counts, f"{work}/result", f"{work}/checkpoint", "streaming_fetch_health")
    return read_latest_counts(spark, f"{work}/result", counts.schema)


def streaming_snapshot_counts_by_day_job(spark: SparkSession, data_dir: str,
                                         work: str | None = None,
                                         max_files_per_trigger: int | None = None) -> DataFrame:
    work = work or fresh_folder(spark, "store-counts")
    stream = stream_table(spark, data_dir, STORE, STORE_SCHEMA, max_files_per_trigger)
    counts = snapshot_counts_by_day(stream.select("snapshot_name", "length"))
    _complete_counts(counts, f"{work}/result", f"{work}/checkpoint",
                     "streaming_snapshot_counts_by_day")
    return read_latest_counts(spark, f"{work}/result", counts.schema)


def read_latest_counts(spark: SparkSession, result: str, schema: T.StructType) -> DataFrame:
    """The newest version of a running-count table (no rows before the
    first batch)."""
    table = _read(spark, result, T.StructType(schema.fields + _fields(("version", T.IntegerType()))))
    newest = table.select(F.max("version")).first()[0]
    return table.where(F.col("version") == newest).drop("version")
