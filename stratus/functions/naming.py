"""Snapshot names: ``raw_weather_<lower-case city>_<yyyy-MM-dd_HHmmss>.json``.

The name is the only place the raw store keeps the requested city and the
fetch time, so most store reports parse it back.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratus.functions.time import stamp_to_timestamp, utc_date, utc_text

NAME_PREFIX = "raw_weather_"
NAME_SUFFIX = ".json"
STAMP_FORMAT = "yyyy-MM-dd_HHmmss"
# Greedy city group: the city is everything up to the last '_' before the stamp.
NAME_PATTERN = r"(?s)^raw_weather_(.*)_(\d{4}-\d{2}-\d{2}_\d{6})\.json$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def snapshot_name(city: Column | str, fetched_at: Column | str) -> Column:
    """Name a snapshot from the requested city (lower-cased with Unicode case
    mapping, nothing else changed) and the UTC fetch time."""
    return F.concat(F.lit(NAME_PREFIX), F.lower(_col(city)), F.lit("_"),
                    utc_text(fetched_at, STAMP_FORMAT), F.lit(NAME_SUFFIX))


def name_stamp(name: Column | str) -> Column:
    n = _col(name)
    return F.when(n.rlike(NAME_PATTERN), F.regexp_extract(n, NAME_PATTERN, 2))


def name_fetched_at(name: Column | str) -> Column:
    """The fetch time stamped in a name, read as UTC; null when the name is
    null, malformed or holds an impossible date."""
    return stamp_to_timestamp(name_stamp(name), STAMP_FORMAT)


def name_city(name: Column | str) -> Column:
    """The requested city in a name, exactly as stored; null whenever
    ``name_fetched_at`` is null."""
    n = _col(name)
    return F.when(name_fetched_at(n).isNotNull(), F.regexp_extract(n, NAME_PATTERN, 1))


def name_fetch_date(name: Column | str) -> Column:
    """UTC date of the name's stamp."""
    return utc_date(name_fetched_at(name))
