"""Pick rows by a set of keys without moving all rows to the keys.

A bitmap of the keys' hashes goes to every task. Its size has a fixed bound
whatever the number of keys. Rows that hit no set bit are settled where they
are; only the others are joined with the keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 1 << 15   # bits, as many as one bitmap aggregate holds
BLOCKS = 1 << 11  # so that all bitmaps take 8 MB at most


def _place(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BLOCK * BLOCKS))


def _with_hits(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``__hit``: false if the row's key is surely not in ``keys``."""
    place = _place(key)
    bitmaps = keys.groupBy(F.floor(place / BLOCK).alias("__block")).agg(
        F.bitmap_construct_agg(place % BLOCK).alias("__bits"))
    bit = place % BLOCK
    byte = F.conv(F.hex(F.substring("__bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    hit = F.coalesce(byte.bitwiseAND(F.pow(F.lit(2), bit % 8).cast("int")) != 0, F.lit(False))
    return rows.join(F.broadcast(bitmaps), F.floor(place / BLOCK) == F.col("__block"), "left").select(
        *[rows[name] for name in rows.columns], hit.alias("__hit"))


def rows_perhaps_within(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in ``keys``, and a few others; no row moves."""
    return _with_hits(rows, keys, key).where("__hit").drop("__hit")


def rows_within(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in ``keys``."""
    return rows_perhaps_within(rows, keys, key).join(keys.select(key), key, "left_semi")


def rows_without(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` isn't in ``keys``; a null key isn't."""
    found = _with_hits(rows, keys, key)
    doubtful = found.where("__hit").drop("__hit").join(keys.select(key), key, "left_anti")
    return found.where("not __hit").drop("__hit").unionByName(doubtful)
