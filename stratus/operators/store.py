"""Operators over the raw snapshot store (``path, snapshot_name,
modification_time, length, content``).

Everything here except ``current_files`` reads only the narrow metadata
columns, so the Parquet scan never touches ``content``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.documents import is_object
from stratus.functions.naming import name_city, name_fetch_date, name_fetched_at
from stratus.operators.membership import rows_without


def list_snapshots(store: DataFrame) -> DataFrame:
    """Every stored file, stray ones included, without its content."""
    return store.select("path", "modification_time", "length")


def latest_snapshot(store: DataFrame, time_col: str = "modification_time") -> DataFrame:
    """The single newest file of the whole store: greatest time, ties to the
    smallest path. A top-1 (``TakeOrderedAndProject``): each task keeps its
    best row, so nothing is shuffled."""
    return (store.select("path", "snapshot_name", time_col)
            .orderBy(F.col(time_col).desc_nulls_last(), F.col("path").asc())
            .limit(1))


def _newest_file_key() -> Column:
    """Orders files newest write first, then smallest path, for ``min``: a
    missing write time sorts last."""
    return F.struct(
        F.coalesce(-F.unix_micros("modification_time"), F.lit(2**62)).alias("k"),
        F.col("path").alias("path"),
        F.col("modification_time").alias("modification_time"))


def dedupe_snapshot_names(store: DataFrame) -> DataFrame:
    """One row per snapshot name: the file written last (ties to the
    smallest path) and how many files carry the name.

    A grouped aggregate with map-side partial aggregation, so a name stored
    a great many times is reduced inside every task before the shuffle.
    """
    named = store.where(F.col("snapshot_name").isNotNull())
    return (named.groupBy("snapshot_name")
            .agg(F.min(_newest_file_key()).alias("best"), F.count(F.lit(1)).alias("copies"))
            .select("snapshot_name", F.col("best.path").alias("path"),
                    F.col("best.modification_time").alias("modification_time"), "copies"))


def superseded_paths(store: DataFrame) -> DataFrame:
    """Paths of files replaced by a later copy of the same name: every
    named file of a name stored more than once, except the name's newest.
    Such names are rare, so the join has one small side."""
    named = store.where(F.col("snapshot_name").isNotNull()).select("snapshot_name", "path",
                                                                   "modification_time")
    repeated = (named.groupBy("snapshot_name")
                .agg(F.min(_newest_file_key()).alias("best"), F.count("*").alias("copies"))
                .where("copies > 1").select("snapshot_name", F.col("best.path").alias("newest")))
    return named.join(repeated, "snapshot_name").where("path != newest").select("path")


def current_files(store: DataFrame) -> DataFrame:
    """The store's current documents: named files that no later copy of the
    same name replaces, all columns kept.

    Which copy is current follows from the narrow metadata columns alone
    (``superseded_paths``). A bitmap of the replaced paths then settles nearly
    all files where they are read; only those that hit it, about as many as
    were replaced, are joined with the paths.
    """
    named = store.where(F.col("snapshot_name").isNotNull())
    return rows_without(named, superseded_paths(store), "path")


def with_name_parts(store: DataFrame) -> DataFrame:
    """Add ``city``, ``fetched_at`` and ``fetch_date`` parsed from the name."""
    return (store.withColumn("city", name_city("snapshot_name"))
            .withColumn("fetched_at", name_fetched_at("snapshot_name"))
            .withColumn("fetch_date", name_fetch_date("snapshot_name")))


def parse_snapshot_names(store: DataFrame) -> DataFrame:
    """Requested city and fetch time of every file, from its name."""
    return (with_name_parts(store.select("path", "snapshot_name"))
            .select("path", "snapshot_name", "city", "fetched_at"))


def latest_snapshot_per_city(store: DataFrame) -> DataFrame:
    """Each city's newest snapshot by the stamp in its name; ties to the
    latest write, then the smallest path.

    Grouped with an aggregate rather than a window so a hot city is reduced
    inside each map task before the shuffle. ``min`` over a struct whose
    first fields are the negated stamp and write time gives the newest
    file, then the smallest path.
    """
    parsed = with_name_parts(store.select("path", "snapshot_name", "modification_time"))
    best = F.min(F.struct(
        (-F.unix_micros("fetched_at")).alias("k1"),
        F.coalesce(-F.unix_micros("modification_time"), F.lit(2**62)).alias("k2"),
        F.col("path").alias("path"),
        F.col("snapshot_name").alias("snapshot_name"),
        F.col("fetched_at").alias("fetched_at")))
    return (parsed.where(F.col("fetched_at").isNotNull())
            .groupBy("city").agg(best.alias("b"))
            .select("city", "b.snapshot_name", "b.path", "b.fetched_at"))


def late_snapshot_arrivals(store: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Files written more than ``threshold_seconds`` after the fetch time in
    their name."""
    parsed = with_name_parts(store.select("path", "snapshot_name", "modification_time"))
    delay = F.unix_seconds("modification_time") - F.unix_seconds("fetched_at")
    return (parsed.where(F.col("fetched_at").isNotNull())
            .withColumn("delay_seconds", delay)
            .where(F.unix_micros("modification_time") - F.unix_micros("fetched_at")
                   > F.lit(threshold_seconds * 1_000_000))
            .select("path", "snapshot_name", "fetched_at", "modification_time",
                    "delay_seconds"))


def store_inventory_by_day(store: DataFrame) -> DataFrame:
    """Files, bytes and distinct cities per UTC fetch date of the name;
    files with no valid name form one null-date group."""
    parsed = with_name_parts(store.select("snapshot_name", "length"))
    return (parsed.groupBy("fetch_date")
            .agg(F.count(F.lit(1)).alias("files"),
                 F.sum("length").alias("total_bytes"),
                 F.count_distinct("city").alias("cities")))


def snapshot_freshness_per_city(store: DataFrame, cities: DataFrame) -> DataFrame:
    """For each active requested city: the newest stamp among files whose
    city equals the request lower-cased, and its age in hours against the
    newest stamp of the whole store."""
    parsed = with_name_parts(store.select("snapshot_name"))
    stamps = parsed.where(F.col("fetched_at").isNotNull())
    per_city = stamps.groupBy(F.col("city").alias("name_city")).agg(
        F.max("fetched_at").alias("last_fetched_at"))
    # The store's newest stamp is one value: a scalar subquery, not a join.
    store_newest = stamps.agg(F.max("fetched_at")).scalar()
    active = (cities.where(F.col("active"))
              .select("city_id", "city", F.lower("city").alias("name_city")))
    joined = active.join(per_city, "name_city", "left")
    age = (F.unix_micros(store_newest) - F.unix_micros("last_fetched_at")) / F.lit(3_600_000_000.0)
    return joined.select("city_id", "city", "last_fetched_at",
                         F.when(F.col("last_fetched_at").isNotNull(), age).alias("age_hours"))


def conformance_status(parsed: DataFrame, text_col: str = "content") -> DataFrame:
    """Add ``status``: 'invalid_json' when the text is not one JSON object,
    'type_mismatch' when a read field has the wrong JSON type, 'no_entries'
    when ``list`` is missing, null or empty, else 'ok'.

    Needs the parsed ``doc``/``is_corrupt`` columns and the original text;
    the text is tokenised a second time only for corrupt documents.
    """
    entries = F.col("doc.list")
    not_object = ~is_object(text_col)
    status = (F.when(F.col("is_corrupt"),
                     F.when(not_object, F.lit("invalid_json")).otherwise(F.lit("type_mismatch")))
              .when(entries.isNull() | (F.size(entries) == 0), F.lit("no_entries"))
              .otherwise(F.lit("ok")))
    return parsed.withColumn("status", status)


def entry_profile(parsed: DataFrame) -> DataFrame:
    """Per good document with at least one entry: counts of entries, null
    entries, entries without time, distinct and repeated times, the time
    range and the 3-hour slots missing inside it. Array functions on each
    document; no shuffle."""
    from stratus.functions.time import epoch_to_text
    entries = F.col("doc.list")
    times = F.filter(F.transform(entries, lambda e: e.getField("dt")), lambda t: t.isNotNull())
    distinct = F.size(F.array_distinct(times))
    first, last = F.array_min(times), F.array_max(times)
    good = parsed.where(~F.col("is_corrupt") & entries.isNotNull() & (F.size(entries) > 0))
    return good.select(
        "snapshot_name",
        F.size(entries).alias("entries"),
        F.size(F.filter(entries, lambda e: e.isNull())).alias("null_entries"),
        F.size(F.filter(entries, lambda e: e.isNotNull() & e.getField("dt").isNull()))
        .alias("without_time"),
        distinct.alias("distinct_times"),
        (F.size(times) - distinct).alias("repeated_times"),
        epoch_to_text(first).alias("first_time"),
        epoch_to_text(last).alias("last_time"),
        F.when(first.isNotNull(),
               ((last - first).cast("long") / F.lit(10800)).cast("long") + 1 - distinct)
        .cast("int").alias("missing_slots"))


def unloaded_snapshots(current: DataFrame, history: DataFrame) -> DataFrame:
    """Current files whose snapshot name has no row in the forecast table's
    lineage: what the next load still has to bring in. The table side is
    reduced to its distinct names (partial aggregation) before the join."""
    loaded = (history.where(F.col("snapshot_name").isNotNull())
              .select("snapshot_name").distinct())
    return (current.select("snapshot_name", "path", "modification_time", "length")
            .join(loaded, "snapshot_name", "left_anti"))


def restored_snapshot_changes(store: DataFrame) -> DataFrame:
    """Names stored more than once: how many copies, how many different
    contents (by a 64-bit hash, so the content itself never moves), and the
    first and last write."""
    return (store.where(F.col("snapshot_name").isNotNull())
            .select("snapshot_name", "modification_time",
                    F.xxhash64("content").alias("content_hash"))
            .groupBy("snapshot_name")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("content_hash").alias("distinct_contents"),
                 F.min("modification_time").alias("first_written"),
                 F.max("modification_time").alias("last_written"))
            .where("copies > 1"))


def missing_daily_snapshots(store: DataFrame, cities: DataFrame) -> DataFrame:
    """For each active requested city, the days between its first and last
    stored snapshot (by the UTC stamp date, city matched lower-cased as in
    the name) on which no snapshot was stored.

    Each city's own day range is generated with ``sequence`` and the days
    present are removed with an anti-join on (city, day): no pairing of
    all cities with all days.
    """
    parsed = with_name_parts(store.select("snapshot_name"))
    days = (parsed.where(F.col("fetch_date").isNotNull())
            .select(F.col("city").alias("name_city"), F.col("fetch_date").alias("day")).distinct())
    spans = days.groupBy("name_city").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    active = (cities.where(F.col("active"))
              .select("city_id", "city", F.lower("city").alias("name_city")))
    wanted = (active.join(spans, "name_city")
              .select("city_id", "city", "name_city",
                      F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 DAY"))).alias("day")))
    return (wanted.join(days, ["name_city", "day"], "left_anti")
            .select("city_id", "city", F.col("day").alias("missing_date")))
