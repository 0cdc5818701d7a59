"""The whole daily run: fetch, log, store, load and summarise."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.plans.load_jobs import DailyLoadReport, daily_forecast_load
from stratus.sources.fetch import Transport, fetch_forecasts
from stratus.sources.sinks import append_table, read_target


def run_pipeline(spark: SparkSession, cities: DataFrame, api_key: str, responses_target: str,
                 store_root: str, forecast_target: str, partitions: int | None = None,
                 transport: Transport | None = None, **fetch_options) -> DailyLoadReport:
    """Fetch every active city once, append the responses to the fetch log
    (so they are fetched only once), then run ``daily_forecast_load`` on
    exactly this run's responses."""
    active = cities.where(F.coalesce(F.col("active"), F.lit(True))) if "active" in cities.columns else cities
    responses = fetch_forecasts(active, api_key, partitions=partitions, transport=transport,
                                **fetch_options)
    run_id = uuid.uuid4().hex
    append_table(responses.withColumn("run_id", F.lit(run_id)), responses_target)
    batch = read_target(spark, responses_target).where(F.col("run_id") == run_id).drop("run_id")
    return daily_forecast_load(spark, batch, store_root, forecast_target)
