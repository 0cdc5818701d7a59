"""Counts, null profiles, previews and table summaries.

All are single aggregations: the null profile counts every column in one
pass, and summaries are grouped aggregates with map-side partial
aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.time import utc_date
from stratus.schema import FORECAST_COLUMNS


def row_count(rows: DataFrame) -> DataFrame:
    """One row: ``rows``, the number of input rows."""
    return rows.agg(F.count(F.lit(1)).alias("rows"))


def null_profile(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``(column_name, null_count)`` for each column, from one scan. NaN and
    empty strings are values, not nulls."""
    columns = columns or FORECAST_COLUMNS
    counts = rows.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], columns, "column_name", "null_count")


def rows_with_null(rows: DataFrame, column: str = "temperature_celsius") -> DataFrame:
    """Rows whose ``column`` is null."""
    return rows.where(F.col(column).isNull())


def preview(rows: DataFrame, n: int = 20, order: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a stable order (a top-n, not a full sort)."""
    order = order or ["snapshot_name", "pos"]
    return rows.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(n)


def _summary_aggs() -> list:
    return [F.count(F.lit(1)).alias("total_rows"),
            F.min("forecast_time").alias("earliest_forecast"),
            F.max("forecast_time").alias("latest_forecast"),
            F.count_distinct("city_name").alias("unique_cities")]


def table_summary(table: DataFrame) -> DataFrame:
    """Row count, earliest and latest forecast time (as strings) and the
    exact number of distinct cities; ``(0, null, null, 0)`` when empty."""
    return table.agg(*_summary_aggs())


def summary_per_fetch_date(table: DataFrame) -> DataFrame:
    """``table_summary`` per UTC fetch date; rows without a fetch time form
    one null-date group."""
    return table.groupBy(utc_date("fetched_at").alias("fetch_date")).agg(*_summary_aggs())


def history_coverage_by_city(table: DataFrame) -> DataFrame:
    """Per city: rows, distinct forecast times, their range and the rows
    without lineage."""
    return table.groupBy("city_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("forecast_time").alias("distinct_times"),
        F.min("forecast_time").alias("first_time"),
        F.max("forecast_time").alias("last_time"),
        F.count_if(F.col("snapshot_name").isNull()).alias("rows_without_lineage"))


def reloaded_snapshots(table: DataFrame) -> DataFrame:
    """Snapshots with some position on more than one row, i.e. loaded more
    than once.

    Two aggregations: first per (snapshot, position), then per snapshot, so
    the second shuffle carries one row per position, not every row.
    """
    per_pos = (table.where(F.col("snapshot_name").isNotNull() & F.col("pos").isNotNull())
               .groupBy("snapshot_name", "pos").agg(F.count(F.lit(1)).alias("n")))
    return (per_pos.groupBy("snapshot_name")
            .agg(F.sum("n").alias("rows"),
                 F.count(F.lit(1)).alias("distinct_positions"),
                 F.max("n").alias("_most"))
            .where("_most > 1").drop("_most"))


def approx_unique_cities(table: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count and a HyperLogLog++ estimate of distinct cities with
    relative standard deviation ``rsd`` (0.01 keeps a 5% bound at five
    standard deviations)."""
    return table.agg(F.count(F.lit(1)).alias("total_rows"),
                     F.approx_count_distinct("city_name", rsd).alias("approx_unique_cities"))


def approx_temperature_quantiles(table: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per city, the 10th, 50th and 90th percentile of temperature from a
    mergeable quantile sketch (rank error at most n / ``accuracy``); a hot
    city is summarised inside each task before the shuffle."""
    q = F.percentile_approx("temperature_celsius", [0.1, 0.5, 0.9], accuracy)
    return (table.where(F.col("city_name").isNotNull()
                        & F.col("temperature_celsius").isNotNull())
            .groupBy("city_name")
            .agg(F.count(F.lit(1)).alias("values"), q.alias("q"))
            .select("city_name", "values", F.col("q")[0].alias("p10"),
                    F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")))
