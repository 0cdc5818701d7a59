"""Forecast analytics jobs over the current snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import analytics, verification
from stratus.plans import forecast_jobs
from stratus.session import fresh_folder
from stratus.sources.tables import read_observed


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.forecast_revisions(forecast_jobs.dedupe_forecasts(spark, data_dir))


def forecast_spread_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.forecast_spread_by_time(forecast_jobs.dedupe_forecasts(spark, data_dir))


def forecast_drift_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.forecast_drift_by_lead_time(forecast_jobs.dedupe_forecasts(spark, data_dir))


def daily_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_city_summary(forecast_jobs.newest_forecasts(spark, data_dir))


def description_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.description_frequencies(forecast_jobs.flatten_forecasts(spark, data_dir))


def condition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.condition_changes(forecast_jobs.newest_forecasts(spark, data_dir))


def rolling_temperature_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rolling_temperature_24h(forecast_jobs.newest_forecasts(spark, data_dir))


def temperature_extremes_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.temperature_extremes(forecast_jobs.newest_forecasts(spark, data_dir), 10)


def hourly_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.hourly_forecasts(forecast_jobs.newest_forecasts(spark, data_dir))


def weather_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.weather_warnings(forecast_jobs.newest_forecasts(spark, data_dir))


def _matched(spark: SparkSession, data_dir: str) -> DataFrame:
    return verification.matched_forecasts(forecast_jobs.dedupe_forecasts(spark, data_dir),
                                          read_observed(spark, data_dir))


def forecast_error_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return verification.forecast_error_by_lead_time(_matched(spark, data_dir))


def calibrate_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pairs are stored first, so that documents are parsed only once."""
    folder = fresh_folder(spark, "temperature-pairs")
    verification.temperature_pairs(_matched(spark, data_dir)).write.parquet(folder)
    return verification.calibrate_forecasts(spark.read.parquet(folder))
