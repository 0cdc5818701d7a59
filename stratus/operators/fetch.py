"""Operators over the fetch log (``city, fetched_at, status, payload,
error``) and the request list of cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.documents import (is_usable_response, pretty_json, text_value,
                                         with_documents)
from stratus.functions.http import DEFAULT_ENDPOINT, redact_secret, request_url
from stratus.functions.naming import snapshot_name
from stratus.functions.text import fold_key
from stratus.schema import CITY


def with_usable(responses: DataFrame) -> DataFrame:
    return responses.withColumn("usable", is_usable_response("status", "payload"))


def request_urls(cities: DataFrame, endpoint: str = DEFAULT_ENDPOINT) -> DataFrame:
    """The request URL of every requested city; no key in the output."""
    return cities.select("city_id", "city", request_url("city", endpoint).alias("url"))


def drop_empty_payloads(responses: DataFrame) -> DataFrame:
    """Responses that carry a usable document, all columns, repeats kept."""
    return responses.where(is_usable_response("status", "payload"))


def name_snapshots(responses: DataFrame) -> DataFrame:
    """The snapshot name of every response with a requested city."""
    return (responses.where(F.col("city").isNotNull())
            .select("city", "fetched_at",
                    snapshot_name("city", "fetched_at").alias("snapshot_name")))


def parse_payloads(responses: DataFrame) -> DataFrame:
    """Every non-null body parsed with the declared schema."""
    parsed = with_documents(responses.where(F.col("payload").isNotNull())
                            .select("city", "fetched_at", "payload"), "payload")
    bad = F.col("is_corrupt")
    entries = F.col("doc.list")
    return parsed.select("city", "fetched_at", bad.alias("is_corrupt"),
                         F.when(~bad, text_value(F.col("doc.city.name"))).alias("city_name"),
                         F.when(~bad & entries.isNotNull(), F.size(entries)).alias("entry_count"))


def serialize_payloads(responses: DataFrame) -> DataFrame:
    """Each usable body re-written as indented JSON, every field kept."""
    return (drop_empty_payloads(responses)
            .select("city", "fetched_at", pretty_json("payload").alias("document")))


def redact_fetch_errors(responses: DataFrame) -> DataFrame:
    """Failed responses with the API key removed from their error text."""
    return (responses.where(F.col("error").isNotNull())
            .select("city", "fetched_at", "status", redact_secret("error").alias("error")))


def fetch_failure_report(responses: DataFrame) -> DataFrame:
    """Per requested city: requests and outcomes by kind."""
    status = F.col("status")
    usable = is_usable_response("status", "payload")
    return responses.groupBy("city").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(usable).alias("ok"),
        F.count_if((status == 200) & ~usable).alias("bad_body"),
        F.count_if(status.between(400, 499)).alias("client_errors"),
        F.count_if(status.between(500, 599)).alias("server_errors"),
        F.count_if(status.isNull()).alias("connection_errors"))


def fetch_outage_periods(responses: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Runs of consecutive unusable responses per city (ordered by fetch
    time, usable first at equal times), as outage periods.

    Each unusable row belongs to the outage that follows the last usable
    row before it, so outages are groups keyed by that anchor. The anchor
    is found without putting a whole city in one task: a window inside each
    (city, day) bucket finds a local anchor, and a second window over the
    small per-bucket summaries carries the last usable row across buckets
    for rows whose day has none before them. Repeated identical rows count
    once; the wide payload is reduced to a hash before any shuffle.
    """
    keyed = (responses.where(F.col("city").isNotNull())
             .select("city", "fetched_at", "status", "error",
                     F.xxhash64("payload").alias("payload_hash"),
                     F.length("payload").alias("payload_length"),
                     is_usable_response("status", "payload").alias("usable"))
             .distinct())
    micros = F.unix_micros("fetched_at")
    rows = keyed.select(
        "city", "fetched_at", "usable",
        (micros * 2 + F.when(F.col("usable"), 0).otherwise(1)).alias("k"),
        F.floor(micros / F.lit(bucket_seconds * 1_000_000)).alias("bucket"))
    usable_k = F.when(F.col("usable"), F.col("k"))
    in_bucket = (Window.partitionBy("city", "bucket").orderBy("k")
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = rows.withColumn("local_anchor", F.max(usable_k).over(in_bucket))
    buckets = rows.groupBy("city", "bucket").agg(F.max(usable_k).alias("last_usable"))
    before = (Window.partitionBy("city").orderBy("bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    carried = buckets.select("city", "bucket",
                             F.max("last_usable").over(before).alias("carried_anchor"))
    failures = (local.where(~F.col("usable"))
                .join(carried, ["city", "bucket"], "left")
                .withColumn("anchor", F.coalesce("local_anchor", "carried_anchor")))
    return (failures.groupBy("city", "anchor")
            .agg(F.min("fetched_at").alias("outage_start"),
                 F.max("fetched_at").alias("outage_end"),
                 F.count(F.lit(1)).alias("failures"))
            .select("city", "outage_start", "outage_end", "failures"))


def duplicate_city_requests(cities: DataFrame) -> DataFrame:
    """City keys (trimmed, NFC, case-folded) shared by two or more
    requests, with their ids."""
    return (cities.withColumn("city_key", fold_key("city"))
            .groupBy("city_key")
            .agg(F.sort_array(F.collect_list("city_id")).alias("city_ids"),
                 F.count(F.lit(1)).alias("rows"))
            .where("rows >= 2"))


def city_name_mismatch(responses: DataFrame) -> DataFrame:
    """Usable responses whose document names another city than the one
    requested (or none)."""
    from pyspark.sql import types as T
    name_only = T.StructType([T.StructField("city", CITY)])
    usable = drop_empty_payloads(responses).where(F.col("city").isNotNull())
    named = usable.select("city", "fetched_at",
                          F.from_json("payload", name_only).getField("city")
                          .getField("name").alias("response_city_name"))
    differs = (F.col("response_city_name").isNull()
               | (fold_key("response_city_name") != fold_key("city")))
    return named.where(differs)


def cities_never_fetched(cities: DataFrame, responses: DataFrame) -> DataFrame:
    """Active requested cities without any usable response (exact match)."""
    fetched = drop_empty_payloads(responses).select("city").distinct()
    return (cities.where(F.col("active")).select("city_id", "city")
            .join(fetched, "city", "left_anti").select("city_id", "city"))
