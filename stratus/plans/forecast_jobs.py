"""Jobs that read the snapshot store and produce forecast rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions.documents import infer_document_schema, number_value, text_value
from stratus.operators import audit, dedupe, flatten, store as st
from stratus.sources.tables import read_store


def current_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current files of the store, parsed once with the declared schema."""
    return flatten.parse_store(st.current_files(read_store(spark, data_dir)))


def flattened_rows(spark: SparkSession, data_dir: str, first_per_time: bool = False):
    """Forecast rows of every current document plus an observation that
    counts documents and corrupt documents once the rows are computed."""
    docs, obs = flatten.count_corrupt(current_documents(spark, data_dir))
    return flatten.flatten_forecasts(docs, first_per_time=first_per_time), obs


def flatten_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current stored document as flat forecast rows with lineage."""
    return flattened_rows(spark, data_dir)[0]


#: Documents whose pressures may have decimals.
ANY_PRESSURE = T.StructType([T.StructField("list", T.ArrayType(T.StructType([
    T.StructField("main", T.StructType([T.StructField("pressure", T.DoubleType())]))])))])


def flatten_with_schema(spark: SparkSession, data_dir: str, schema: T.StructType | None = None) -> DataFrame:
    """``flatten_forecasts`` with number types of the caller's choice, or those
    that the current documents follow if ``schema`` is None."""
    current = st.current_files(read_store(spark, data_dir))
    return flatten.flatten_forecasts(flatten.parse_store(current, schema=schema or infer_document_schema(current)))


def flatten_with_any_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """``flatten_forecasts`` without losing documents over pressures like 1013.0."""
    return flatten_with_schema(spark, data_dir, ANY_PRESSURE)


def explode_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per entry of every good current document, null entries kept."""
    good = flatten.good_documents(current_documents(spark, data_dir))
    return (flatten.explode_entries(good, ["snapshot_name"])
            .select("snapshot_name", "pos", "city_name",
                    F.col("entry").isNull().alias("is_null_entry"),
                    F.col("entry.dt").alias("dt")))


def project_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six forecast columns of every flattened row, without lineage."""
    return flatten.forecast_only(flatten_forecasts(spark, data_dir))


def rows_with_null(spark: SparkSession, data_dir: str,
                   column: str = "temperature_celsius") -> DataFrame:
    return audit.rows_with_null(flatten_forecasts(spark, data_dir), column)


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    good = flatten.good_documents(current_documents(spark, data_dir))
    return flatten.explode_entries(good, ["snapshot_name"])


def epoch_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entry's Unix time as UTC text."""
    from stratus.functions.time import epoch_to_text as to_text
    e = _entries(spark, data_dir).where(F.col("entry.dt").isNotNull())
    return e.select("snapshot_name", "pos", F.col("entry.dt").alias("dt"),
                    to_text(F.col("entry.dt")).alias("forecast_time"))


def kelvin_to_celsius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entry's Kelvin temperature and its Celsius value."""
    from stratus.functions.units import kelvin_to_celsius as k2c
    temp = number_value(F.col("entry.main.temp"))
    e = _entries(spark, data_dir).where(F.col("entry").isNotNull() & temp.isNotNull())
    return e.select("snapshot_name", "pos", temp.alias("temp_kelvin"),
                    k2c(temp).alias("temperature_celsius"))


def first_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entry's number of conditions and first description."""
    from stratus.functions.documents import first_description as first
    weather = F.col("entry.weather")
    e = _entries(spark, data_dir).where(F.col("entry").isNotNull())
    return e.select("snapshot_name", "pos",
                    F.when(weather.isNotNull(), F.size(weather)).alias("conditions"),
                    first(weather).alias("description"))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.row_count(flatten_forecasts(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.null_profile(flatten_forecasts(spark, data_dir))


def dedupe_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest position per snapshot, city and forecast time; done inside
    each document, so the job has no shuffle on the forecast rows."""
    return flattened_rows(spark, data_dir, first_per_time=True)[0]


def dedupe_by_forecast_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe.dedupe_by_forecast_time(flatten_forecasts(spark, data_dir))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.preview(flatten_forecasts(spark, data_dir))


def newest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and forecast time, the row of the latest fetch.

    The newest row of a key is always its snapshot's lowest position for
    that time, so the in-document deduplication runs first and shrinks the
    rows before the one shuffle on (city, forecast time).
    """
    return dedupe.newest_forecasts(dedupe_forecasts(spark, data_dir))


def all_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every condition of every non-null entry, with its position."""
    e = _entries(spark, data_dir).where(F.col("entry").isNotNull())
    c = e.select("snapshot_name", "pos",
                 F.posexplode(F.col("entry.weather")).alias("cond_pos", "cond"))
    return c.select("snapshot_name", "pos", "cond_pos",
                    F.col("cond.id").try_cast("bigint").alias("condition_id"),
                    F.col("cond.main").alias("condition_main"),
                    text_value(F.col("cond.description")).alias("description"))
