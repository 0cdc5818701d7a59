"""Joining forecast rows with the request list of cities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.text import fold_key


def with_city_ids(rows: DataFrame, cities: DataFrame) -> DataFrame:
    """``rows`` with ``city_id`` and ``country`` of the requested city whose
    name differs only in case, outer white space or Unicode composition; of
    several the smallest id. Both are null where no city matches.

    Names are compared once per spelling; the rows then join by their own
    spelling, and only with the few spellings that matched.
    """
    requested = cities.groupBy(fold_key("city").alias("key")).agg(
        F.min(F.struct("city_id", "country")).alias("match"))
    spellings = rows.where("city_name is not null").select("city_name").distinct().withColumn("key", fold_key("city_name"))
    matches = spellings.join(requested, "key").select("city_name", "match.city_id", "match.country")
    return rows.join(matches, "city_name", "left").select(*rows.columns, "city_id", "country")
