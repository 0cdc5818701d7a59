"""Stored forecasts compared with measured weather."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.time import stamp_to_timestamp, text_to_timestamp

MEASURES = ("temperature_celsius", "pressure", "wind_speed")


def matched_forecasts(rows: DataFrame, observed: DataFrame) -> DataFrame:
    """Forecast rows whose city was measured at the forecast time, with
    ``forecast_at`` and the means of the measurements as ``measured_*``.

    Measurements are averaged per city and time before the join; missing ones
    are left out.
    """
    means = observed.groupBy("city_name", F.col("observed_at").alias("forecast_at")).agg(
        *[F.avg(F.when(~F.isnan(m), F.col(m))).alias(f"measured_{m}") for m in MEASURES])
    timed = rows.where(F.col("fetched_at").isNotNull()).withColumn("forecast_at", text_to_timestamp("forecast_time"))
    return timed.join(means, ["city_name", "forecast_at"])


def forecast_error_by_lead_time(matched: DataFrame, bucket_hours: int = 3) -> DataFrame:
    """Errors (forecast minus measured) by hours from fetch to forecast time."""
    lead = F.unix_micros("forecast_at") - F.unix_micros("fetched_at")
    bucket = (F.floor(lead / F.lit(bucket_hours * 3_600_000_000)) * bucket_hours).cast("int")
    temperature, pressure, wind = (F.col(m) - F.col(f"measured_{m}") for m in MEASURES)
    return matched.groupBy(bucket.alias("lead_bucket")).agg(
        F.count("*").alias("forecasts"),
        F.avg(temperature).alias("temperature_bias"),
        F.avg(F.abs(temperature)).alias("temperature_mae"),
        F.sqrt(F.avg(temperature * temperature)).alias("temperature_rmse"),
        F.avg(F.abs(pressure)).alias("pressure_mae"),
        F.avg(F.abs(wind)).alias("wind_mae"))


def temperature_pairs(matched: DataFrame) -> DataFrame:
    """Forecast and measured temperature of each matched forecast with both."""
    return matched.select("city_name", "forecast_at", F.col("temperature_celsius").alias("forecast"),
                          F.col("measured_temperature_celsius").alias("measured")).dropna()


def calibrate_forecasts(pairs: DataFrame, split: str = "2026-04-15 00:00:00") -> DataFrame:
    """Per city, the line from forecast to measured temperature that fits the
    pairs before ``split`` (UTC) best, and the mean error of later forecasts
    without and with it.

    ``pairs`` is read twice: once to fit, once to test.
    """
    early = F.col("forecast_at") < stamp_to_timestamp(F.lit(split), "yyyy-MM-dd HH:mm:ss")
    flat = F.min("forecast") == F.max("forecast")
    slope: Column = F.when(flat, 1.0).otherwise(F.regr_slope("measured", "forecast"))
    lines = (pairs.where(early).groupBy("city_name")
             .agg(F.count("*").alias("train_pairs"), slope.alias("slope"),
                  F.avg("measured").alias("mean_measured"), F.avg("forecast").alias("mean_forecast"))
             .withColumn("intercept", F.col("mean_measured") - F.col("slope") * F.col("mean_forecast")))
    corrected = F.col("intercept") + F.col("slope") * F.col("forecast")
    tests = (pairs.where(~early).join(lines.select("city_name", "intercept", "slope"), "city_name")
             .groupBy("city_name").agg(
                 F.count("*").alias("test_pairs"),
                 F.avg(F.abs(F.col("forecast") - F.col("measured"))).alias("raw_mae"),
                 F.avg(F.abs(corrected - F.col("measured"))).alias("corrected_mae")))
    return lines.join(tests, "city_name", "left").select(
        "city_name", "train_pairs", "intercept", "slope", F.coalesce("test_pairs", F.lit(0)).alias("test_pairs"),
        "raw_mae", "corrected_mae")
