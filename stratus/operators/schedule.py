"""Planned fetches compared with the responses that came."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.documents import is_usable_response

DAY_SECONDS = 86_400


def _seconds(later: str, earlier: str):
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def planned_slots(schedule: DataFrame) -> DataFrame:
    """Distinct (city, planned time) with the earliest start of its rows."""
    return schedule.groupBy("city", "planned_at").agg(F.min("started_at").alias("started_at"))


def fetches_of_slots(slots: DataFrame, responses: DataFrame) -> DataFrame:
    """``responses`` with the ``planned_at`` of the slot that each belongs to:
    its city's last one at or before ``fetched_at``, less than a day ago.
    Responses without such a slot are left out.

    Slots and responses are sorted together per city and UTC day, not per
    city, so that a city fetched all the time is spread over many tasks. A
    slot also counts on the following day, whose responses it may own.
    """
    day = F.floor(F.unix_micros("at") / F.lit(DAY_SECONDS * 1_000_000))
    plan = (slots.select("city", F.col("planned_at").alias("at"), "planned_at")
            .withColumn("day", F.explode(F.array(day, day + 1))))
    came = responses.where("city is not null").withColumn("at", F.col("fetched_at")).withColumn("day", day)
    so_far = Window.partitionBy("city", "day").orderBy("at").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    both = came.unionByName(plan, allowMissingColumns=True).withColumn("planned_at", F.max("planned_at").over(so_far))
    return both.where(F.col("fetched_at").isNotNull()
                      & (_seconds("fetched_at", "planned_at") < DAY_SECONDS)).drop("at", "day")


def planned_fetch_outcomes(schedule: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per planned fetch: 'ok' with a usable response, 'failed' with
    others only, 'unanswered' if it was sent and 'skipped' if not, and the
    seconds from plan to start and from start to the first usable response."""
    slots = planned_slots(schedule)
    came = responses.select("city", "fetched_at", is_usable_response("status", "payload").alias("usable"))
    answers = fetches_of_slots(slots, came).groupBy("city", "planned_at").agg(
        F.min(F.when(F.col("usable"), F.col("fetched_at"))).alias("answered_at"), F.lit(True).alias("fetched"))
    outcome = (F.when(F.col("answered_at").isNotNull(), "ok").when(F.col("fetched"), "failed")
               .when(F.col("started_at").isNotNull(), "unanswered").otherwise("skipped"))
    return slots.join(answers, ["city", "planned_at"], "left").select(
        "city", "planned_at", outcome.alias("outcome"), "started_at", "answered_at",
        _seconds("started_at", "planned_at").alias("start_delay_seconds"),
        _seconds("answered_at", "started_at").alias("response_seconds"))


def fetch_latency_by_city(schedule: DataFrame, responses: DataFrame) -> DataFrame:
    """Per city: planned fetches, those answered, and the mean, 95th percentile
    (the smallest delay that 95% don't exceed) and longest delay of the first
    answer, failed ones included.

    Delays are below a day, so counts per whole second find the second that
    holds the percentile without sorting a whole city; only that second's
    delays are then ranked.
    """
    slots = planned_slots(schedule)
    came = responses.where("status is not null").select("city", "fetched_at")
    delays = (fetches_of_slots(slots, came).groupBy("city", "planned_at").agg(F.min("fetched_at").alias("fetched_at"))
              .select("city", _seconds("fetched_at", "planned_at").alias("delay"))
              .withColumn("second", F.floor("delay")))
    up_to = Window.partitionBy("city").orderBy("second")
    everything = Window.partitionBy("city")
    wanted = (delays.groupBy("city", "second").count()
              .withColumn("below", F.sum("count").over(up_to) - F.col("count"))
              .withColumn("rank", F.floor((F.sum("count").over(everything) * 19 + 19) / 20) - F.col("below"))
              .where("rank between 1 and count").select("city", "second", "rank"))
    ranked = delays.join(wanted, ["city", "second"]).withColumn(
        "place", F.row_number().over(Window.partitionBy("city", "second").orderBy("delay")))
    p95 = ranked.where("place = rank").select("city", F.col("delay").alias("p95_delay_seconds"))
    totals = delays.groupBy("city").agg(F.count("*").alias("answered"), F.avg("delay").alias("mean_delay_seconds"),
                                        F.max("delay").alias("max_delay_seconds"))
    return (slots.groupBy("city").agg(F.count("*").alias("slots")).join(totals, "city", "left").join(p95, "city", "left")
            .select("city", "slots", F.coalesce("answered", F.lit(0)).alias("answered"),
                    "mean_delay_seconds", "p95_delay_seconds", "max_delay_seconds"))
