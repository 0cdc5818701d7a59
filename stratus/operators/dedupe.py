"""Deterministic deduplication.

``keep_first`` keeps the first row of each key group under a total order.
It is planned as ``row_number() = 1`` over a window, which Spark executes
with a partial per-task group limit before the shuffle, so a hot key is cut
to one row per task before it moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.schema import FORECAST_ROW_COLUMNS

SNAPSHOT_KEY = ["snapshot_name", "city_name", "forecast_time"]


def keep_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys`` group (nulls form one group): the first under
    ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def dedupe_forecasts(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per snapshot, city and forecast time keep the lowest position.

    For rows fresh from documents prefer ``flatten_forecasts(...,
    first_per_time=True)``, which does the same inside each document
    without a shuffle; this form serves rows of any origin.
    """
    return keep_first(rows, keys or SNAPSHOT_KEY, [F.col("pos").asc_nulls_last()])


def dedupe_by_forecast_time(rows: DataFrame) -> DataFrame:
    """One row per forecast time alone, across all cities and snapshots:
    the smallest snapshot name, then the smallest position."""
    return keep_first(rows, ["forecast_time"],
                      [F.col("snapshot_name").asc_nulls_last(),
                       F.col("pos").asc_nulls_last()])


def newest_order() -> list[Column]:
    """Latest fetch first (a null fetch time is the oldest), then the
    smaller snapshot name, then the smaller position."""
    return [F.col("fetched_at").desc_nulls_last(),
            F.col("snapshot_name").asc_nulls_last(),
            F.col("pos").asc_nulls_last()]


# Rows without lineage can tie on the whole newest order; the data columns
# then decide, so repeated runs always keep the same row.
DATA_TIEBREAK = ["temperature_celsius", "pressure", "wind_speed", "description"]


def newest_forecasts(rows: DataFrame, tiebreak: list[str] | None = None) -> DataFrame:
    """Per city and forecast time, the most recently fetched row; optional
    ``tiebreak`` columns (ascending, nulls last) settle full ties."""
    valid = rows.where(F.col("city_name").isNotNull() & F.col("forecast_time").isNotNull())
    order = newest_order() + [F.col(c).asc_nulls_last() for c in (tiebreak or [])]
    return keep_first(valid, ["city_name", "forecast_time"], order)


def compact(rows: DataFrame) -> DataFrame:
    """Exact duplicate rows collapsed to one (nulls equal). A plain
    ``distinct``: partial aggregation removes repeats inside each task
    before the shuffle."""
    return rows.distinct()


def newest_per_key(rows: DataFrame) -> DataFrame:
    """``newest_forecasts`` for forecast-table rows: missing lineage sorts
    last and full ties are settled by the data columns."""
    return newest_forecasts(rows, DATA_TIEBREAK).select(*FORECAST_ROW_COLUMNS)


def forecast_table_drift(table_newest: DataFrame, stored_newest: DataFrame) -> DataFrame:
    """Keys whose newest row in the forecast table differs from the newest
    stored forecast in any forecast column or lineage (null-safe), or that
    exist on one side only. Both inputs are one row per (city, forecast
    time), so the join is one-to-one."""
    cols = [c for c in FORECAST_ROW_COLUMNS if c not in ("city_name", "forecast_time")]
    t = table_newest.select("city_name", "forecast_time",
                            *[F.col(c).alias(f"table_{c}") for c in cols])
    s = stored_newest.select("city_name", "forecast_time",
                             *[F.col(c).alias(f"stored_{c}") for c in cols],
                             F.lit(True).alias("_in_store"))
    t = t.withColumn("_in_table", F.lit(True))
    joined = t.join(s, ["city_name", "forecast_time"], "full_outer")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"table_{c}").eqNullSafe(F.col(f"stored_{c}"))
    status = (F.when(F.col("_in_table").isNull(), F.lit("missing_in_table"))
              .when(F.col("_in_store").isNull(), F.lit("missing_in_store"))
              .otherwise(F.lit("differs")))
    return (joined.where(F.col("_in_table").isNull() | F.col("_in_store").isNull() | ~same)
            .select("city_name", "forecast_time", status.alias("status"),
                    "table_temperature_celsius", "stored_temperature_celsius",
                    "table_fetched_at", "stored_fetched_at"))
