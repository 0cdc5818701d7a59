"""Nested forecast documents -> flat forecast rows.

``parse_store`` parses each stored document once with the declared schema;
``explode_entries`` gives one row per element of ``list`` (null elements
kept, a null or empty list giving none); ``project_forecasts`` turns each
entry into the six forecast columns; ``flatten_forecasts`` chains them and
adds lineage. None of these shuffles: every row stays in the task that read
its document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions.documents import (first_description, number_value, text_value,
                                         with_documents)
from stratus.functions.naming import name_fetched_at
from stratus.functions.time import epoch_to_text
from stratus.functions.units import kelvin_to_celsius
from stratus.schema import FORECAST_COLUMNS, FORECAST_ROW_COLUMNS

__all__ = ["parse_store", "count_corrupt", "good_documents", "explode_entries",
           "first_positions_per_time", "explode_first_entries", "forecast_fields",
           "project_forecasts", "flatten_forecasts", "forecast_only"]


def parse_store(docs: DataFrame, text_col: str = "content", schema: T.StructType | None = None) -> DataFrame:
    """Add ``doc`` (the parsed document) and ``is_corrupt`` (see
    ``with_documents``); the text column is dropped so later stages carry
    only parsed fields."""
    return with_documents(docs, text_col, schema=schema).drop(text_col)


def count_corrupt(parsed: DataFrame, name: str = "corrupt_documents") -> tuple[DataFrame, Observation]:
    """Attach an observation that counts documents and corrupt documents as a
    side effect of whatever action runs the plan (no extra scan)."""
    obs = Observation(name)
    observed = parsed.observe(obs, F.count(F.lit(1)).alias("documents"),
                              F.count_if("is_corrupt").alias("corrupt"))
    return observed, obs


def good_documents(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("is_corrupt"))


def explode_entries(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of ``doc.list`` with ``pos``, ``entry`` and
    ``city_name``; columns in ``keep`` are carried along."""
    keep = keep or []
    return parsed.select(
        *keep,
        text_value(F.col("doc.city.name")).alias("city_name"),
        F.posexplode(F.col("doc.list")).alias("pos", "entry"))


def first_positions_per_time(doc: Column) -> Column:
    """Positions of the entries of ``doc.list`` that are the first with their
    ``dt`` (null ``dt`` values count as equal).

    Only ``(dt, pos)`` pairs are sorted, O(n log n) per document; an entry
    is kept when its predecessor in that order has another ``dt``.
    """
    return F.transform(doc.getField("list"),
                       lambda e, i: F.struct(e.getField("dt").alias("dt"), i.alias("pos")))


def explode_first_entries(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Like ``explode_entries`` but keeping only the lowest position of each
    forecast time within its document.

    A document holds one city, so this is exactly "lowest position per
    snapshot, city and forecast time", computed inside the document with
    no shuffle.
    """
    keep = keep or []
    sorted_pairs = parsed.select(*keep, F.col("doc"),
                                 F.array_sort(first_positions_per_time(F.col("doc"))).alias("_pairs"))
    pairs = F.col("_pairs")
    firsts = F.filter(pairs, lambda x, i: (i == 0) | ~(
        F.get(pairs, i - 1).getField("dt").eqNullSafe(x.getField("dt"))))
    entries = F.transform(firsts, lambda x: F.struct(
        x.getField("pos").alias("pos"), F.get(F.col("doc.list"), x.getField("pos")).alias("entry")))
    return sorted_pairs.select(*keep, text_value(F.col("doc.city.name")).alias("city_name"), F.inline(entries))


def forecast_fields(entry: Column, kind: T.StructType) -> list[Column]:
    """The five per-entry forecast columns (city comes from the document);
    a missing or null parent gives a null leaf. Pressures are whole numbers
    unless the documents were read with another schema."""
    pressure = entry.getField("main").getField("pressure")
    if isinstance(kind["main"].dataType["pressure"].dataType, T.VariantType):
        pressure = number_value(pressure)
    return [
        epoch_to_text(entry.getField("dt")).alias("forecast_time"),
        kelvin_to_celsius(number_value(entry.getField("main").getField("temp")))
        .alias("temperature_celsius"),
        pressure.alias("pressure"),
        number_value(entry.getField("wind").getField("speed")).alias("wind_speed"),
        first_description(entry.getField("weather")).alias("description"),
    ]


def project_forecasts(entries: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Exploded entries -> the six forecast columns (plus ``keep``)."""
    keep = keep or []
    return entries.select("city_name", *forecast_fields(F.col("entry"), entries.schema["entry"].dataType), *keep)


def flatten_forecasts(docs: DataFrame, first_per_time: bool = False,
                      keep: list[str] | None = None,
                      fetched_at_from_name: bool = True) -> DataFrame:
    """Parsed documents (``parse_store`` output with ``snapshot_name``) ->
    forecast rows with lineage.

    Corrupt documents give no rows. ``fetched_at`` is the fetch time stamped
    in the snapshot name, or the documents' own ``fetched_at`` column when
    ``fetched_at_from_name`` is false (responses know their exact time).
    With ``first_per_time`` the rows are deduplicated to the lowest position
    per forecast time inside each document.
    """
    keep = keep or []
    good = good_documents(docs)
    if fetched_at_from_name:
        good = good.withColumn("fetched_at", name_fetched_at("snapshot_name"))
    carry = ["snapshot_name", "fetched_at", *keep]
    entries = (explode_first_entries(good, carry) if first_per_time
               else explode_entries(good, carry))
    return (project_forecasts(entries, carry + ["pos"])
            .select(*FORECAST_ROW_COLUMNS, *keep))


def forecast_only(rows: DataFrame) -> DataFrame:
    """Drop lineage: the six forecast columns only."""
    return rows.select(*FORECAST_COLUMNS)
