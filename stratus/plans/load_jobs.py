"""Jobs that write: storing snapshots, loading and maintaining the forecast
table, quarantining corrupt documents.

Every job takes its target explicitly (a path or a catalog table). Counts
that a load reports are taken with ``observe`` during the write itself, so
an audited load reads its input once for the write; the target is counted
before and after.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions.documents import with_documents
from stratus.functions.naming import name_city, name_fetch_date, snapshot_name
from stratus.functions.time import utc_date
from stratus.operators import audit, dedupe, fetch, flatten, store as st
from stratus.operators.membership import rows_within, rows_without
from stratus.plans import forecast_jobs
from stratus.schema import FORECAST_ROW_COLUMNS, FORECAST_ROW_SCHEMA, STORE_SCHEMA
from stratus.session import fresh_folder
from stratus.sources import sinks
from stratus.sources.tables import STORE, read_responses, read_store

AUDIT_SCHEMA = T.StructType([
    T.StructField("table_existed", T.BooleanType()),
    T.StructField("rows_before", T.LongType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("rows_after", T.LongType()),
])


@dataclass
class LoadAudit:
    table_existed: bool
    rows_before: int
    rows_read: int
    rows_written: int
    rows_after: int

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(self.table_existed, self.rows_before, self.rows_read,
                                       self.rows_written, self.rows_after)], AUDIT_SCHEMA)


def entry_count_metric(parsed: DataFrame) -> tuple[DataFrame, Observation]:
    """Observe the number of forecast rows the good documents flatten to
    (the sum of their list lengths) before any deduplication."""
    obs = Observation("rows_read")
    size = F.when(~F.col("is_corrupt") & F.col("doc.list").isNotNull(), F.size("doc.list"))
    observed = parsed.observe(obs, F.coalesce(F.sum(size), F.lit(0)).alias("rows_read"),
                              F.count_if("is_corrupt").alias("corrupt"))
    return observed, obs


def append_with_audit(spark: SparkSession, batch: DataFrame, target: str,
                      rows_read: Observation | None = None, fmt: str = "parquet",
                      options: sinks.Options = None) -> LoadAudit:
    """Append ``batch`` to ``target`` (created when missing) and report the
    target's size before and after. Write errors propagate."""
    existed = sinks.table_exists(spark, target)
    before = sinks.count_rows(spark, target, fmt, options) if existed else 0
    written_obs = Observation("rows_written")
    rows, layout = batch.select(*FORECAST_ROW_COLUMNS), []
    if existed:
        table = sinks.read_target(spark, target, fmt, options)
        rows, layout = sinks.matching(rows, table), sinks.layout_of(table)
    observed = rows.observe(written_obs, F.count(F.lit(1)).alias("rows_written"))
    sinks.append_table(observed, target, fmt, layout, options)
    written = written_obs.get["rows_written"]
    read = rows_read.get["rows_read"] if rows_read is not None else written
    after = sinks.count_rows(spark, target, fmt, options)
    return LoadAudit(existed, before, read, written, after)


def deduplicated_batch(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Observation]:
    """Deduplicated rows of every current snapshot and an observation of
    the rows read before deduplication."""
    docs, obs = entry_count_metric(forecast_jobs.current_documents(spark, data_dir))
    return flatten.flatten_forecasts(docs, first_per_time=True), obs


def append_forecasts(spark: SparkSession, data_dir: str, target: str,
                     fmt: str = "parquet", options: sinks.Options = None) -> DataFrame:
    """Append the deduplicated rows of all current snapshots to ``target``;
    returns the target after the load. ``options`` are those that the format
    needs to read and write the target."""
    batch, obs = deduplicated_batch(spark, data_dir)
    append_with_audit(spark, batch, target, obs, fmt, options)
    return sinks.read_target(spark, target, fmt, options).select(*FORECAST_ROW_COLUMNS)


def load_audit(spark: SparkSession, data_dir: str, target: str,
               fmt: str = "parquet", options: sinks.Options = None) -> DataFrame:
    """The same load as ``append_forecasts``, reported as one audit row."""
    batch, obs = deduplicated_batch(spark, data_dir)
    return append_with_audit(spark, batch, target, obs, fmt, options).to_frame(spark)


def compact_history(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """Replace the table with its distinct rows in one commit; it stays
    partitioned as it was."""
    table = sinks.read_target(spark, target, fmt)
    layout = sinks.layout_of(table)
    rows = sinks.laid_out(dedupe.compact(table.drop(*layout)), layout)
    return sinks.replace_table(rows, target, fmt, layout).drop(*layout)


MAX_LISTED_DATES = 10_000


def merge_newest_forecasts(spark: SparkSession, data_dir: str, target: str,
                           fmt: str = "parquet") -> DataFrame:
    """Upsert the current snapshots' rows into the table so that each city
    and forecast time keeps only its newest row; merging again changes
    nothing. Rows with a null city or forecast time are dropped from the
    result; those that another load appended stay in the table.

    The merged table is kept partitioned by ``forecast_date`` (the first
    ten characters of ``forecast_time``). The first merge of a table in any
    other layout merges it whole and replaces the table in one commit. Later merges are partition-wise: only the dates
    the batch touches are read (a partition filter) and overwritten, so a
    daily merge costs the few dates it forecasts, not the whole table.
    """
    batch = forecast_jobs.dedupe_forecasts(spark, data_dir)
    table = sinks.read_target(spark, target, fmt)
    forecast_date = F.substring("forecast_time", 1, 10)
    if "forecast_date" not in table.columns:
        merged = dedupe.newest_per_key(table.select(*FORECAST_ROW_COLUMNS).unionByName(batch))
        merged = sinks.replace_table(merged.withColumn("forecast_date", forecast_date), target, fmt, ["forecast_date"])
        return merged.select(*FORECAST_ROW_COLUMNS)
    dates = batch.where(F.col("forecast_time").isNotNull()).select(
        forecast_date.alias("forecast_date")).distinct()
    listed = [r[0] for r in dates.limit(MAX_LISTED_DATES + 1).collect()]
    if len(listed) <= MAX_LISTED_DATES:
        touched = table.where(F.col("forecast_date").isin(listed))
    else:
        touched = table.join(dates, "forecast_date", "left_semi")
    merged = dedupe.newest_per_key(touched.select(*FORECAST_ROW_COLUMNS).unionByName(batch))
    sinks.overwrite_partitions(merged.withColumn("forecast_date", forecast_date), target,
                               ["forecast_date"], fmt)
    return (sinks.read_target(spark, target, fmt)
            .where(F.col("city_name").isNotNull() & F.col("forecast_time").isNotNull())
            .select(*FORECAST_ROW_COLUMNS))


def snapshot_digests(rows: DataFrame) -> DataFrame:
    """``snapshot_name`` and a digest of its forecast rows in any order."""
    columns = [F.col(name) for name in FORECAST_ROW_COLUMNS]
    # hashes skip nulls, so their places are hashed too
    row = F.xxhash64(*columns, *[c.isNull() for c in columns]).cast("decimal(20,0)")
    return (rows.where(F.col("snapshot_name").isNotNull()).groupBy("snapshot_name")
            .agg(F.struct(F.count("*").alias("rows"), F.sum(row).alias("hashes")).alias("digest")))


def reload_restored_snapshots(spark: SparkSession, data_dir: str, target: str, fmt: str = "parquet") -> DataFrame:
    """Bring the table in line with the store's current documents, and return it.

    A snapshot of the store whose rows differ from those of its current document
    gets these instead, or none if that is corrupt; its exact repeats go too. All
    other rows stay as they are: those of snapshots that the store lacks, and
    those without a snapshot name. Only digests are compared, one per snapshot.
    The table is replaced in one commit, or not at all if nothing differs.
    """
    working = fresh_folder(spark, "reload")
    forecast_jobs.dedupe_forecasts(spark, data_dir).write.parquet(f"{working}/current")
    current = spark.read.schema(FORECAST_ROW_SCHEMA).parquet(f"{working}/current")
    table = sinks.read_target(spark, target, fmt)
    names = read_store(spark, data_dir).where(F.col("snapshot_name").isNotNull()).select("snapshot_name").distinct()
    loaded = snapshot_digests(table).withColumnRenamed("digest", "loaded")
    (names.join(snapshot_digests(current), "snapshot_name", "left").join(loaded, "snapshot_name", "left")
     .where(~F.col("digest").eqNullSafe(F.col("loaded"))).select("snapshot_name").write.parquet(f"{working}/outdated"))
    outdated = spark.read.schema("snapshot_name string").parquet(f"{working}/outdated")
    if not outdated.isEmpty():
        kept = rows_without(table, outdated, "snapshot_name")
        reloaded = sinks.matching(rows_within(current, outdated, "snapshot_name").select(*FORECAST_ROW_COLUMNS), table)
        table = sinks.replace_table(kept.unionByName(reloaded), target, fmt, sinks.layout_of(table))
    return table.select(*FORECAST_ROW_COLUMNS)


def archive_snapshot_files(spark: SparkSession, data_dir: str, archive_root: str | None = None) -> DataFrame:
    """Copy every stored file unchanged into an archive by fetch date, many files
    of the store in each of its own, and return size and digest of what it holds.

    The archive is a store table under ``archive_root``, which can serve as the
    data folder of any job on snapshots. Archiving again adds only files that are
    new or were written again. Content that differs from the store's is an error.
    """
    archive_root = archive_root or fresh_folder(spark, "archive")
    archive = f"{archive_root.rstrip('/')}/{STORE}.parquet"
    files = read_store(spark, data_dir).select(*STORE_SCHEMA.names).withColumn("fetch_date", name_fetch_date("snapshot_name"))
    version = ["path", "modification_time", "length"]
    pending = files
    if sinks.table_exists(spark, archive):
        archived = spark.read.schema(files.schema).parquet(archive)
        same = [files[c].eqNullSafe(archived[c]) for c in version]
        paths = fresh_folder(spark, "archive-paths")
        files.select(*version).join(archived.select(*version), same, "left_anti").select("path").write.parquet(paths)
        pending = rows_within(files, spark.read.schema("path string").parquet(paths), "path")
    if not pending.isEmpty():
        sinks.upsert_by_date(pending, archive, "path")

    def digests(rows: DataFrame) -> DataFrame:
        return rows.select("path", "snapshot_name", "modification_time", "fetch_date",
                           F.octet_length("content").cast("bigint").alias("content_bytes"),
                           F.sha2("content", 256).alias("content_sha256"))

    held = digests(spark.read.schema(files.schema).parquet(archive))
    if not digests(files).exceptAll(held).isEmpty():
        raise OSError(f"{archive} differs from the store")
    return held


def backfill_forecast_table(spark: SparkSession, data_dir: str, target: str | None = None,
                            fmt: str = "parquet") -> DataFrame:
    """Rebuild the table from all current snapshots, partitioned by UTC
    fetch date; only the dates present in the run are replaced."""
    target = target or fresh_folder(spark, "forecast-table")
    rows = forecast_jobs.dedupe_forecasts(spark, data_dir)
    dated = rows.withColumn("fetch_date", utc_date("fetched_at"))
    sinks.ensure_layout(spark, target, ["fetch_date"], fmt)
    sinks.overwrite_partitions(dated, target, ["fetch_date"], fmt)
    schema = T.StructType(FORECAST_ROW_SCHEMA.fields + [T.StructField("fetch_date", T.DateType())])
    if sinks.is_path(target):
        return spark.read.schema(schema).format(fmt).load(target)
    return spark.table(target)


def usable_documents(responses: DataFrame) -> DataFrame:
    """One document per snapshot name from the usable responses with a
    requested city; among responses sharing a name the smallest body is
    kept, so reruns store the same bytes."""
    named = (fetch.drop_empty_payloads(responses).where(F.col("city").isNotNull())
             .withColumn("snapshot_name", snapshot_name("city", "fetched_at")))
    return (dedupe.keep_first(named, ["snapshot_name"], [F.col("payload").asc()])
            .select("snapshot_name", "city", "fetched_at", "payload"))


STORE_LAYOUTS = ("table", "files")


def store_documents(docs: DataFrame, store_root: str, layout: str = "table") -> None:
    """Write documents to the raw store.

    ``table``: one row per name in the Parquet store table
    ``<store_root>/forecast_snapshots.parquet`` (readable by every job that
    takes ``store_root`` as its data folder); ``files``: one
    ``snapshot_name=<name>`` folder of JSON per document, replaced when the
    name is stored again.
    """
    if layout == "table":
        sinks.upsert_store_rows(docs, f"{store_root.rstrip('/')}/forecast_snapshots.parquet")
    elif layout == "files":
        sinks.land_documents(docs, store_root)
    else:
        raise ValueError(f"layout must be one of {STORE_LAYOUTS}")


def extract_and_store(spark: SparkSession, data_dir: str, store_root: str | None = None,
                      layout: str = "table") -> DataFrame:
    """Store every usable response under its snapshot name (a later store
    of a name replaces the earlier one) and return the stored documents."""
    store_root = store_root or fresh_folder(spark, "forecast-raw")
    docs = usable_documents(read_responses(spark, data_dir))
    store_documents(docs, store_root, layout)
    return docs


def transform_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest stored file (by write time, ties to the smallest path),
    flattened, one row per forecast time (the lowest position). An empty
    store is an error."""
    store = read_store(spark, data_dir)
    chosen = st.latest_snapshot(store).first()
    if chosen is None:
        raise FileNotFoundError("the snapshot store holds no files")
    one = flatten.parse_store(store.where(F.col("path") == chosen["path"]))
    rows = flatten.flatten_forecasts(one, keep=["path"])
    kept = dedupe.keep_first(rows, ["forecast_time"], [F.col("pos").asc()])
    return kept.select("city_name", "forecast_time", "temperature_celsius", "pressure",
                       "wind_speed", "description", "path")


@dataclass
class DailyLoadReport:
    """``appended`` holds the flattened rows; ``audit`` and ``summary`` are None
    when no target was loaded."""
    appended: DataFrame
    audit: LoadAudit | None
    null_profile: DataFrame
    summary: DataFrame | None
    corrupt_documents: int


def daily_forecast_load(spark: SparkSession, responses: DataFrame, store_root: str,
                        target: str | None = None, fmt: str = "parquet", layout: str = "table") -> DailyLoadReport:
    """The daily run over one run's responses.

    1. Store each usable payload once under its snapshot name.
    2. Per city part of the name, take the snapshot with the latest fetch;
       fail when there is none.
    3. Flatten it; profile the rows (count and nulls) before deduplication.
    4. Keep the lowest position per snapshot, city and forecast time, and
       append to the target (created when missing), audited.
    5. Summarise the whole target.
    Without a target the run ends after the profile and returns all flattened
    rows. The run's documents are picked once and kept in a working table.
    Error texts of failed fetches are never stored or returned, so the API
    key never reaches an output.
    """
    picked = fresh_folder(spark, "run-documents")
    usable_documents(responses).write.parquet(picked)
    docs = spark.read.parquet(picked)
    store_documents(docs, store_root, layout)
    stored = docs.withColumn("name_city", name_city("snapshot_name"))
    newest = dedupe.keep_first(stored.where(F.col("name_city").isNotNull()), ["name_city"],
                               [F.col("fetched_at").desc(), F.col("snapshot_name").asc()])
    if newest.select("snapshot_name").limit(1).count() == 0:
        raise FileNotFoundError("no usable snapshot in this run")
    parsed = flatten.parse_store(newest.select("snapshot_name", "fetched_at", "payload"), "payload")
    flat = fresh_folder(spark, "run-forecasts")
    observed, read_obs = entry_count_metric(parsed)
    flatten.flatten_forecasts(observed, fetched_at_from_name=False).write.parquet(flat)
    corrupt = read_obs.get["corrupt"]
    profile_rows = spark.read.schema(FORECAST_ROW_SCHEMA).parquet(flat)
    profile = audit.null_profile(profile_rows).unionByName(
        audit.row_count(profile_rows).select(F.lit("rows").alias("column_name"),
                                             F.col("rows").alias("null_count")))
    profile = spark.createDataFrame(profile.collect(), profile.schema)
    if target is None:
        return DailyLoadReport(profile_rows, None, profile, None, corrupt)
    batch = dedupe.keep_first(profile_rows, ["snapshot_name", "city_name", "forecast_time"], [F.col("pos").asc()])
    load = append_with_audit(spark, batch, target, read_obs, fmt)
    summary = audit.table_summary(sinks.read_target(spark, target, fmt))
    return DailyLoadReport(batch, load, profile, summary, corrupt)


QUARANTINE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("snapshot_name", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("run_id", T.StringType()),
])


def quarantine_corrupt_snapshots(spark: SparkSession, data_dir: str,
                                 quarantine_root: str | None = None):
    """Append corrupt stored documents (path, reason and content) to a
    quarantine table, one ``run_id`` partition per run, and return
    ``(report, good_files, quarantined)``: this run's quarantined files as
    read back, the files that continue to the load, and their number.
    Earlier runs' quarantined files are kept."""
    import uuid
    quarantine_root = quarantine_root or fresh_folder(spark, "quarantine")
    run_id = uuid.uuid4().hex
    store = read_store(spark, data_dir)
    parsed = with_documents(store, "content")
    parsed = st.conformance_status(parsed)
    bad = (parsed.where(F.col("status").isin("invalid_json", "type_mismatch"))
           .select("path", "snapshot_name", "modification_time", "length",
                   F.col("status").alias("reason"), "content", F.lit(run_id).alias("run_id")))
    bad.write.mode("append").partitionBy("run_id").parquet(quarantine_root)
    report = (spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_root)
              .where(F.col("run_id") == run_id).drop("content", "run_id"))
    good = store.join(report.select("path"), "path", "left_anti")
    return report, good, report.count()
