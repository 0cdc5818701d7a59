"""Jobs over the fetch log and the request list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import fetch, schedule
from stratus.sources.tables import read_cities, read_responses, read_schedule


def request_url(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetch.request_urls(read_cities(spark, data_dir))


def drop_empty_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetch.drop_empty_payloads(read_responses(spark, data_dir))


def snapshot_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetch.name_snapshots(read_responses(spark, data_dir))


def parse_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetch.parse_payloads(read_responses(spark, data_dir))


def serialize_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetch.serialize_payloads(read_responses(spark, data_dir))


def redact_fetch_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetch.redact_fetch_errors(read_responses(spark, data_dir))


def fetch_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetch.fetch_failure_report(read_responses(spark, data_dir))


def fetch_outage_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetch.fetch_outage_periods(read_responses(spark, data_dir))


def duplicate_city_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetch.duplicate_city_requests(read_cities(spark, data_dir))


def city_name_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetch.city_name_mismatch(read_responses(spark, data_dir))


def cities_never_fetched(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetch.cities_never_fetched(read_cities(spark, data_dir),
                                      read_responses(spark, data_dir))


def planned_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.planned_fetch_outcomes(read_schedule(spark, data_dir), read_responses(spark, data_dir))


def fetch_latency_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.fetch_latency_by_city(read_schedule(spark, data_dir), read_responses(spark, data_dir))
