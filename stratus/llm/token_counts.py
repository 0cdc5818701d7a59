"""Token counts of a corpus, from a cache that remembers every text once.

Counting tokens is the dearest look at a corpus, and corpora keep most of their
texts from one version to the next. So counts are stored under the digest of a
text's content and that of the tokenizer; only texts without a stored count are
encoded, each distinct one once, and their counts are added to the cache.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.packing import TextTokenizer
from stratus.llm.tables import slices, written
from stratus.session import fresh_folder
from stratus.sources.sinks import table_exists

CACHE = "content binary, n_tokens long, tokenizer string"


@lru_cache(maxsize=1)
def counter(path: str) -> Callable[[list[str]], list[int]]:
    """Counts tokens of texts with the tokenizer in ``path``.

    ``.model`` files are sentencepiece models, others tokenizer files in JSON
    form. No special tokens are added; those written out in a text count as the
    file's library reads them by default. Nothing is cut off or padded.
    """
    if path.endswith(".model"):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    split = parts["pre_tokenizer"] or {}
    if (not parts["normalizer"] and split.get("type") == "ByteLevel" and split["use_regex"]
            and not split["add_prefix_space"] and [t["content"][:2] for t in parts["added_tokens"]] == ["<|"]):
        words = TextTokenizer(path)
        return lambda texts: [len(words.ids(text)) // 4 for text in texts]
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(path)
    whole.no_truncation()
    whole.no_padding()
    return lambda texts: [len(whole.encode(text, add_special_tokens=False).ids) for text in texts]


def tokenizer_version(path: str) -> str:
    """Digest of the tokenizer's file: another vocabulary, another version."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


def plain_content(text: Column) -> Column:
    """The text itself; a null one is empty."""
    return F.coalesce(text, F.lit(""))


def stored_counts(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """``content, n_tokens`` that the cache holds for a tokenizer version.
    Runs at the same time may store a count twice; it is read once."""
    if not table_exists(spark, cache):
        return spark.createDataFrame([], CACHE).drop("tokenizer")
    known = spark.read.schema(CACHE).parquet(cache).filter(F.col("tokenizer") == version)
    return known.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def encode(texts: DataFrame, tokenizer_path: str) -> DataFrame:
    """``content, n_tokens`` of every row of ``texts`` (``content, text``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(tokenizer_path)
        for batch in slices(batches, "text"):
            counts = pa.array(tokens(batch.column("text").to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("content"), counts], names=["content", "n_tokens"])

    return texts.select("content", "text").mapInArrow(count, "content binary, n_tokens long")


def count_tokens(docs: DataFrame, tokenizer_path: str, cache: str, limit: int = 512,
                 normalise: Callable[[Column], Column] = plain_content) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``
    (``doc_id, text``); missing counts are added to the table in ``cache``.

    A null text is empty, with 0 bytes and 0 tokens; repeated rows stay; other
    columns are ignored. ``normalise`` may remove differences that the tokenizer
    doesn't see, such as case, so that more texts share a count; the normalised
    text is what is encoded.

    Digests are compared before any text moves. Copies are folded inside each
    task first, so a text that fills a third of the corpus is sent once a task.
    """
    spark, version = docs.sparkSession, tokenizer_version(tokenizer_path)
    texts = docs.select("doc_id", F.octet_length(plain_content(F.col("text"))).cast("long").alias("n_bytes"),
                        normalise(F.col("text")).alias("text"))
    texts = texts.withColumn("content", F.unhex(F.sha2("text", 256)))
    rows = written(texts.drop("text"), "text-digests")
    missing = written(rows.select("content").distinct().join(
        stored_counts(spark, cache, version), "content", "left_anti"), "uncounted-digests")
    # a digest stands for one text, so any of its rows will do
    distinct = texts.groupBy("content").agg(F.any_value("text").alias("text"))
    counts = encode(distinct.join(missing, "content", "left_semi"), tokenizer_path)
    counts.withColumn("tokenizer", F.lit(version)).write.mode("append").partitionBy("tokenizer").parquet(cache)
    return rows.join(stored_counts(spark, cache, version), "content").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None,
                    cache: str | None = None) -> DataFrame:
    """Token counts of all documents. Name a lasting ``cache`` folder to count
    only new texts in later runs; by default each run has its own."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return count_tokens(docs, path, cache or fresh_folder(spark, "token-counts"))
