"""Mix sources to target weights by repeating documents.

Every source has a weight. Its target is its weight's share of all words, but
at most ``max_repeats`` times the words it has; what it can't take goes to the
others by weight. A source's repetition rate is target over size: each of its
documents is taken floor(rate) times, plus once more with a probability equal
to the rest of the rate. That coin is a hash of the document and a seed, so
reruns agree. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from stratus.llm.tables import written

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_repeats: float = 3.0) -> DataFrame:
    """Targets of all sources: ``source, source_size, target``.

    ``sizes`` has ``source, source_size``, one row per source. Sources by code
    point, null last, weigh 1, 2, 3, 1, 2, 3 and so on. If a level x gives
    every source min(limit, x * weight) and these add up to all words, no
    excess is left; sources reach their limits in the order of limit / weight,
    so running sums over that order find x without iterating. A source without
    words has the target 0.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    weighed = (sizes
               .withColumn("weight", ((F.row_number().over(by_name) - 1) % 3 + 1).cast("double"))
               .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
               .withColumn("fills_at", F.col("limit") / F.col("weight"))
               .withColumn("total", F.sum("source_size").over(everything).cast("double"))
               .withColumn("weights", F.sum("weight").over(everything)))
    level = (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.col("weights") - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    leveled = weighed.withColumn("level", level)
    found = F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everything)
    return leveled.select(
        "source", "source_size",
        F.least("limit", F.coalesce(found, F.col("fills_at")) * F.col("weight")).alias("target"))


def copies_taken(key: Column, seed: Column, rate: Column) -> Column:
    """floor(rate), plus one with the probability of the rest."""
    coin = F.pmod(F.xxhash64(seed, key), F.lit(1 << 30)) / F.lit(1 << 30)
    return F.floor(rate) + (coin < rate - F.floor(rate)).cast("long")


def mix_sources(docs: DataFrame, max_repeats: float = 3.0, seeds: int = 32) -> DataFrame:
    """Every row of ``docs`` with ``size, source_size, target, copies``.

    ``docs`` needs ``doc_id, text, source``; other columns stay, but those
    named like one of the four new columns are replaced. ``copies`` tells how
    often the mix takes the document (0: not at all). Rows that repeat a
    doc_id and text share their coin. An empty table gives an empty result.

    A source of few or very uneven documents can miss its target by chance, so
    each source uses that of ``seeds`` seeds which brings it nearest.
    """
    new = ("size", "source_size", "target", "copies")
    size, key = word_count(F.col("text")), F.xxhash64("doc_id", "text")
    narrow = written(docs.select("source", size.alias("size"), key.alias("key")), "document-sizes")
    targets = written(source_targets(
        narrow.groupBy("source").agg(F.sum("size").alias("source_size")), max_repeats), "source-targets")
    targets = targets.withColumnRenamed("source", "of_source").withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    same = F.col("source").eqNullSafe(F.col("of_source"))
    taken = narrow.join(targets, same).groupBy("of_source", "source_size", "target", "rate").agg(*[
        F.sum(copies_taken(F.col("key"), F.lit(seed), F.col("rate")) * F.col("size")).alias(f"by_{seed}")
        for seed in range(seeds)])
    nearest = F.array_min(F.array(*[
        F.struct(F.abs(F.col(f"by_{seed}") - F.col("target")).alias("miss"), F.lit(seed).alias("seed"))
        for seed in range(seeds)]))["seed"]
    plan = written(taken.select("of_source", "source_size", "target", "rate", nearest.alias("seed")), "source-rates")
    plan = plan.withColumnsRenamed({"of_source": "__source", "rate": "__rate", "seed": "__seed"})
    return (docs.drop(*new).withColumns({"size": size, "__key": key})
            .join(plan, F.col("source").eqNullSafe(F.col("__source")))
            .withColumn("copies", copies_taken(F.col("__key"), F.col("__seed"), F.col("__rate")))
            .drop("__source", "__key", "__rate", "__seed"))


def repeated(mixed: DataFrame) -> DataFrame:
    """One row per copy that the mix takes."""
    return mixed.withColumn(
        "__copy", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).drop("__copy")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and how far each document enters the mix of all sources."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
