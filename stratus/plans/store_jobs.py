"""Jobs that report on the raw snapshot store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.documents import text_value, with_documents
from stratus.operators import fields, flatten, store as st
from stratus.sources.tables import read_cities, read_store


def list_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.list_snapshots(read_store(spark, data_dir))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.latest_snapshot(read_store(spark, data_dir))


def latest_snapshot_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.latest_snapshot_per_city(read_store(spark, data_dir))


def dedupe_snapshot_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.dedupe_snapshot_names(read_store(spark, data_dir))


def parse_snapshot_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.parse_snapshot_names(read_store(spark, data_dir))


def late_snapshot_arrivals(spark: SparkSession, data_dir: str,
                           threshold_seconds: int = 3600) -> DataFrame:
    return st.late_snapshot_arrivals(read_store(spark, data_dir), threshold_seconds)


def store_inventory_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.store_inventory_by_day(read_store(spark, data_dir))


def snapshot_freshness_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.snapshot_freshness_per_city(read_store(spark, data_dir),
                                          read_cities(spark, data_dir))


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored file parsed with the declared schema: corrupt flag, city
    and entry count. The number of corrupt files is observed on the way
    (``read_snapshots_counted``)."""
    return read_snapshots_counted(spark, data_dir)[0]


def read_snapshots_counted(spark: SparkSession, data_dir: str):
    parsed, obs = flatten.count_corrupt(flatten.parse_store(read_store(spark, data_dir)))
    good = ~F.col("is_corrupt")
    entries = F.col("doc.list")
    report = parsed.select(
        "path", "snapshot_name", "is_corrupt",
        F.when(good, text_value(F.col("doc.city.name"))).alias("city_name"),
        F.when(good, F.col("doc.city.id").try_cast("bigint")).alias("city_id"),
        F.when(good & entries.isNotNull(), F.size(entries)).alias("entry_count"))
    return report, obs


def schema_conformance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    store = read_store(spark, data_dir)
    parsed = with_documents(store, "content")
    return st.conformance_status(parsed).select("path", "snapshot_name", "status")


def snapshot_entry_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    from stratus.plans.forecast_jobs import current_documents
    return st.entry_profile(current_documents(spark, data_dir))


def unloaded_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current stored snapshots not yet present in the forecast table."""
    from stratus.sources.tables import read_history
    return st.unloaded_snapshots(st.current_files(read_store(spark, data_dir)),
                                 read_history(spark, data_dir))


def restored_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot names stored more than once and whether their content
    changed."""
    return st.restored_snapshot_changes(read_store(spark, data_dir))


def missing_daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days inside each active city's stored range without a snapshot."""
    return st.missing_daily_snapshots(read_store(spark, data_dir), read_cities(spark, data_dir))


def store_schema_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field paths and JSON types of all current documents."""
    store = read_store(spark, data_dir)
    return fields.schema_inventory(fields.with_fields(st.current_files(store)))
