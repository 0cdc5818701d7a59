"""Prepare a text corpus for training: filter, deduplicate, mask, mix, pack.

Every stage takes the documents that its predecessor kept. All but the last
return the columns of ``documents``. Each stage's result is written as Parquet
and read again before the next stage begins, so a failed run loses one stage at
most, and a stage can delete the working tables of the one before.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.mixing import mix_sources, repeated
from stratus.llm.packing import packed_ids
from stratus.llm.personal_data import mask_personal_data
from stratus.llm.quality import fit_quality, score_quality
from stratus.llm.tables import BATCH_BYTES, delete_tables, limit_batches, noted_tables, written
from stratus.llm.text_duplicates import link_texts
from stratus.operators.membership import rows_without
from stratus.session import fresh_folder

QUALITY = 0.5
USED = ("doc_id", "text", "source")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
working_tables: list[str] = []


def stage(work: Stage) -> Stage:
    """A stage whose working tables last until the next stage begins.

    Its result is computed later, so the limit of batches stays in the session.
    """
    @wraps(work)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        delete_tables(spark, working_tables)
        limit_batches(spark)
        with noted_tables(working_tables):
            return work(spark, docs, sf_dir)
    return run


def apart(docs: DataFrame) -> DataFrame:
    """The columns that operators use, with all others in the struct ``others``,
    where their names can't clash with those that operators add."""
    used = [name for name in USED if name in docs.columns]
    others = [F.col(f"`{name}`") for name in docs.columns if name not in USED]
    return docs.select(*used, F.struct(*others or [F.lit(0).alias("none")]).alias("others"))


def together(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again."""
    return rows.select(*[F.col(name) if name in USED else F.col("others")[name].alias(name) for name in docs.columns])


@stage
def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop junk; documents without words go too."""
    scored = score_quality(apart(docs), fit_quality(docs))
    return together(scored.filter(F.col("quality_score") >= QUALITY), docs)


@stage
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first stored row of each group of similar documents.

    Rows are told apart by a stored number, so different documents that share a
    doc_id all stay. Texts without words are in no group and stay.
    """
    rows = written(apart(docs).withColumn("row_number", F.monotonically_increasing_id()), "numbered-documents")
    groups = link_texts(rows.select(F.col("row_number").alias("doc_id"), "text"))
    repeats = groups.filter("component_id != doc_id").select(F.col("doc_id").alias("row_number"))
    return together(rows_without(rows, written(repeats, "repeated-documents"), "row_number"), docs)


@stage
def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data and secrets; n_chars follows the new text."""
    masked = together(mask_personal_data(apart(docs)), docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


@stage
def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their targets."""
    return together(repeated(mix_sources(apart(docs))), docs)


@stage
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 1024."""
    return packed_ids(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_prose),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("personal data", mask_people),
    ("mixing sources to target weights", mix_by_weight),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    own_limit = spark.conf.get(BATCH_BYTES, None)
    for name, work in STAGES:
        path = fresh_folder(spark, name.replace(" ", "-"))
        work(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    delete_tables(spark, working_tables)
    if own_limit is None:
        spark.conf.unset(BATCH_BYTES)
    return docs
