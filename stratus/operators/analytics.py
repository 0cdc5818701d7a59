"""Forecast analytics over deduplicated and newest forecast rows.

Per-(city, forecast time) work is keyed on both columns, which spreads even
a hot city over many groups. Work ordered along a city's timeline
(condition changes, rolling means) runs on the newest rows, which hold one
row per city and 3-hour slot, so a city's partition is bounded by the span
of forecast times, not by how often it was fetched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.text import lower_key
from stratus.functions.time import text_to_timestamp
from stratus.operators.dedupe import newest_order

KEY = ["city_name", "forecast_time"]


def _with_temperature(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("city_name").isNotNull() & F.col("forecast_time").isNotNull()
                      & F.col("temperature_celsius").isNotNull())


def forecast_revisions(deduped: DataFrame) -> DataFrame:
    """Each fetch's forecast for a city and time, numbered in fetch order,
    with the change from the previous fetch."""
    w = Window.partitionBy(*KEY).orderBy("fetched_at", "snapshot_name", "pos")
    t = F.col("temperature_celsius")
    return (_with_temperature(deduped)
            .select(*KEY, F.row_number().over(w).cast("int").alias("revision"),
                    "fetched_at", "snapshot_name", t.alias("temperature_celsius"),
                    (t - F.lag(t).over(w)).alias("change")))


def forecast_spread_by_time(deduped: DataFrame) -> DataFrame:
    """How far the forecasts of one city and time disagree."""
    t = F.col("temperature_celsius")
    return (_with_temperature(deduped).groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("forecasts"), F.min(t).alias("min_temp"),
                 F.max(t).alias("max_temp"))
            .withColumn("spread", F.col("max_temp") - F.col("min_temp")))


def forecast_drift_by_lead_time(deduped: DataFrame) -> DataFrame:
    """Mean absolute distance of each forecast from the newest one for the
    same city and time, by 3-hour bucket of lead time.

    The newest row of a key is the first row of its window, so the pairing
    is a window function, not a self-join. It considers every row of the
    key (null temperatures too) and pairs only when its temperature is
    known.
    """
    valid = deduped.where(F.col("city_name").isNotNull() & F.col("forecast_time").isNotNull())
    w = (Window.partitionBy(*KEY).orderBy(*newest_order())
         .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    newest_temp = F.first("temperature_celsius").over(w)
    lead_seconds = F.unix_seconds(text_to_timestamp("forecast_time")) - F.unix_seconds("fetched_at")
    paired = (valid.withColumn("newest_temp", newest_temp)
              .where(F.col("temperature_celsius").isNotNull() & F.col("newest_temp").isNotNull())
              .withColumn("lead_bucket",
                          (F.floor(lead_seconds / F.lit(10800)) * 3).cast("int")))
    return paired.groupBy("lead_bucket").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(F.col("temperature_celsius") - F.col("newest_temp"))).alias("mean_abs_diff"))


def daily_city_summary(newest: DataFrame) -> DataFrame:
    """Per city and forecast date: slots, temperature range and mean,
    strongest wind and the most frequent description (ties to the smallest
    string)."""
    return (newest.groupBy("city_name", F.substring("forecast_time", 1, 10).alias("forecast_date"))
            .agg(F.count(F.lit(1)).alias("slots"),
                 F.min("temperature_celsius").alias("min_temp"),
                 F.max("temperature_celsius").alias("max_temp"),
                 F.avg("temperature_celsius").alias("avg_temp"),
                 F.max("wind_speed").alias("max_wind"),
                 F.mode("description", deterministic=True).alias("dominant_description")))


def description_frequencies(rows: DataFrame) -> DataFrame:
    """Entries and distinct cities per description, ignoring case and
    surrounding white space."""
    return (rows.groupBy(lower_key("description").alias("description_key"))
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.count_distinct("city_name").alias("cities")))


def condition_changes(newest: DataFrame) -> DataFrame:
    """Forecast times at which a city's description differs from the one
    before it."""
    w = Window.partitionBy("city_name").orderBy("forecast_time")
    with_prev = (newest.where(F.col("description").isNotNull())
                 .select("city_name", "forecast_time", "description",
                         F.lag("description").over(w).alias("previous_description")))
    return (with_prev.where(F.col("previous_description").isNotNull()
                            & (F.col("previous_description") != F.col("description")))
            .select("city_name", "forecast_time", "previous_description", "description"))


def rolling_temperature_24h(newest: DataFrame) -> DataFrame:
    """Trailing 24-hour mean temperature per city: rows in (t - 24 h, t]."""
    epoch = F.unix_seconds(text_to_timestamp("forecast_time"))
    w = (Window.partitionBy("city_name").orderBy(F.col("_t"))
         .rangeBetween(-86_399, 0))
    return (newest.where(F.col("temperature_celsius").isNotNull())
            .withColumn("_t", epoch)
            .select("city_name", "forecast_time",
                    F.count(F.lit(1)).over(w).alias("samples"),
                    F.avg("temperature_celsius").over(w).alias("avg_24h")))


def temperature_extremes(newest: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` hottest and ``n`` coldest city slots; each side is a top-n
    (no full sort), ties to the smaller city, then the earlier time."""
    t = F.col("temperature_celsius")
    valid = newest.where(t.isNotNull()).select("city_name", "forecast_time", "temperature_celsius")

    def side(kind: str, order) -> DataFrame:
        top = valid.orderBy(order, "city_name", "forecast_time").limit(n)
        w = Window.orderBy(order, "city_name", "forecast_time")
        return top.select(F.lit(kind).alias("kind"), F.row_number().over(w).cast("int").alias("rank"),
                          "city_name", "forecast_time", "temperature_celsius")

    return side("hottest", t.desc()).unionByName(side("coldest", t.asc()))


def hourly_forecasts(newest: DataFrame, longest_gap_hours: int = 3) -> DataFrame:
    """Each city's newest temperatures at every full hour, on a straight line
    between neighbouring forecasts that are close enough; longer gaps and the
    time before the first and after the last forecast stay empty."""
    at = F.unix_seconds(text_to_timestamp("forecast_time"))
    by_time = Window.partitionBy("city_name").orderBy("at")
    rows = (newest.where("temperature_celsius is not null").select("city_name", at.alias("at"), "temperature_celsius")
            .where("at is not null")
            .withColumn("next_at", F.lead("at").over(by_time))
            .withColumn("next_temperature", F.lead("temperature_celsius").over(by_time)))
    near = F.col("next_at") - F.col("at") <= longest_gap_hours * 3600
    first = F.ceil(F.col("at") / 3600)
    last = F.when(near, F.ceil(F.col("next_at") / 3600) - 1).otherwise(F.floor(F.col("at") / 3600))
    hours = rows.where(first <= last).withColumn("hour", F.explode(F.sequence(first * 3600, last * 3600, F.lit(3600).cast("long"))))
    own = F.col("hour") == F.col("at")
    between = F.col("temperature_celsius") + (F.col("next_temperature") - F.col("temperature_celsius")) * (
        F.col("hour") - F.col("at")) / (F.col("next_at") - F.col("at"))
    return hours.select("city_name", F.timestamp_seconds("hour").alias("forecast_hour"),
                        F.when(own, F.col("temperature_celsius")).otherwise(between).alias("temperature_celsius"),
                        (~own).alias("interpolated"))


def weather_warnings(newest: DataFrame, frost_below: float = 0.0, wind_from: float = 10.8) -> DataFrame:
    """Periods of frost and of strong wind per city: forecasts beyond the
    threshold that follow each other at most 3 hours apart.

    One shuffle, on (city, kind). Only warning rows reach it, one per city,
    kind and forecast time at most.
    """
    wind, temperature = F.col("wind_speed"), F.col("temperature_celsius")
    signs = F.array(
        F.when(temperature < frost_below, F.struct(F.lit("frost").alias("kind"), temperature.alias("value"))),
        F.when(wind >= wind_from, F.struct(F.lit("strong_wind").alias("kind"), wind.alias("value"))))
    warned = (newest.select("city_name", text_to_timestamp("forecast_time").alias("slot"), F.explode(signs).alias("sign"))
              .where("sign is not null and slot is not null").select("city_name", "slot", "sign.*"))
    timeline = Window.partitionBy("city_name", "kind").orderBy("slot")
    gap = F.unix_seconds("slot") - F.unix_seconds(F.lag("slot").over(timeline))
    periods = warned.withColumn("starts", F.when(gap <= 3 * 3600, 0).otherwise(1)).withColumn(
        "period", F.sum("starts").over(timeline))
    return periods.groupBy("city_name", "kind", "period").agg(
        F.min("slot").alias("period_start"), F.max("slot").alias("period_end"), F.count("*").alias("slots"),
        F.when(F.col("kind") == "frost", F.min("value")).otherwise(F.max("value")).alias("peak")).drop("period")
