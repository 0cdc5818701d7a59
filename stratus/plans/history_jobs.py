"""Reports over the forecast table that earlier loads filled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import audit, cities, dedupe
from stratus.sources.tables import read_cities, read_history


def newest_forecast_in_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and forecast time, the row of the latest fetch; rows
    without lineage count as the oldest."""
    return dedupe.newest_per_key(read_history(spark, data_dir))


def reloaded_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.reloaded_snapshots(read_history(spark, data_dir))


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.table_summary(read_history(spark, data_dir))


def summary_per_fetch_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.summary_per_fetch_date(read_history(spark, data_dir))


def history_coverage_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.history_coverage_by_city(read_history(spark, data_dir))


def approx_unique_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.approx_unique_cities(read_history(spark, data_dir))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.approx_temperature_quantiles(read_history(spark, data_dir))


def forecast_table_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys where the forecast table's newest row and the newest stored
    forecast disagree, or where one side has no row."""
    from stratus.plans import forecast_jobs
    return dedupe.forecast_table_drift(dedupe.newest_per_key(read_history(spark, data_dir)),
                                       forecast_jobs.newest_forecasts(spark, data_dir))


def history_with_city_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return cities.with_city_ids(read_history(spark, data_dir), read_cities(spark, data_dir))
