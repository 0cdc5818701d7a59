"""Tell prose from junk without labelled documents.

Overlapping heuristic labelers vote on every document. Their accuracies come
from expectation-maximisation over the counts of all vote patterns in the
corpus. The posterior labels of a bounded sample then train a linear scorer on
hashed words and word shapes, which also decides where the heuristics disagree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.llm.tables import slices
from stratus.llm.words import BASE, Words, hash_of, mixed, per_text, split_words, text_bytes, word_hashes

#: Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = (
    "the of and to in is that for it was on are with as be by at from or this a an "
    "der die das und ist nicht von mit den ein eine zu auf für im sich des dem "
    "le la les et des un une est pour dans que qui sur pas au par de du "
    "el los las y en una con se su al lo como por para del no").split()
SYMBOLS = np.zeros(256, bool)
SYMBOLS[[ord(c) for c in "#$%&*|!{}<>=_~^\\@+"]] = True
CAPITALS = np.zeros(256, bool)
CAPITALS[ord("A"):ord("Z") + 1] = True
LABELERS = ("few_symbols", "few_capitals", "function_words", "no_repeats", "varied", "real_words")
BUCKETS = 1 << 15  # of the scorer: half for words, half for shapes


def votes(texts: pa.Array, words: Words, hashes: np.ndarray) -> np.ndarray:
    """Votes of all labelers: 1 for prose, -1 for junk, 0 for no opinion."""
    raw, limits = text_bytes(texts)
    size = np.maximum(np.diff(limits), 1)
    count = np.diff(words.first)
    known = np.array([hash_of(w) for w in FUNCTION_WORDS], np.uint64)
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    again[words.first[:-1][count > 0]] = False
    text_of = np.repeat(np.arange(len(count)), count)
    pairs = hashes.copy()
    pairs[:-1] = mixed(hashes[:-1] * np.uint64(BASE) + hashes[1:])
    distinct = np.unique(mixed(pairs + text_of.astype(np.uint64) * np.uint64(BASE)), return_index=True)[1]
    new = np.zeros(len(hashes))
    new[distinct] = 1
    long_enough = (words.ends - words.starts) > 1

    def share(values: np.ndarray) -> np.ndarray:
        return per_text(values, words.first) / np.maximum(count, 1)

    symbols = per_text(SYMBOLS[raw], limits) / size
    capitals = per_text(CAPITALS[raw], limits) / size
    common, repeats, varied, real = share(np.isin(hashes, known)), share(again), share(new), share(long_enough)
    table = np.stack([
        np.where(symbols < 0.01, 1, np.where(symbols > 0.03, -1, 0)),
        np.where(capitals < 0.08, 1, np.where(capitals > 0.25, -1, 0)),
        np.where(common > 0.12, 1, np.where(common < 0.04, -1, 0)),
        np.where(repeats < 0.03, 1, np.where(repeats > 0.15, -1, 0)),
        np.where(varied > 0.7, 1, np.where(varied < 0.4, -1, 0)),
        np.where(real > 0.85, 1, np.where(real < 0.65, -1, 0))], 1)
    table[count < 5] = 0
    return table.astype(np.int8)


def labeler_posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of prose for each vote pattern, by expectation-maximisation.

    Labelers are taken as independent given the truth; each has its own
    probability of each vote for prose and for junk. Each labeler sees one kind
    of junk only, so at the start a vote for junk outweighs three for prose.
    """
    posterior = 1 / (1 + np.exp(-((patterns > 0).sum(1) - 3.5 * (patterns < 0).sum(1))))
    for _ in range(rounds):
        odds = np.log((posterior @ counts + 1) / ((1 - posterior) @ counts + 1)) * np.ones(len(patterns))
        for labeler in patterns.T:
            chance = np.ones((2, 3))
            for truth, weight in enumerate((1 - posterior, posterior)):
                np.add.at(chance[truth], labeler + 1, weight * counts)
            chance /= chance.sum(1, keepdims=True)
            odds += np.log(chance[1, labeler + 1] / chance[0, labeler + 1])
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def word_buckets(texts: pa.Array, words: Words, hashes: np.ndarray) -> np.ndarray:
    """Two hashed features of every word: itself, and its shape (first and last
    bytes' classes, length, whether it repeats the word before)."""
    raw, _ = text_bytes(texts)
    kind = np.full(256, 3, np.uint64)
    kind[ord("a"):ord("z") + 1], kind[ord("A"):ord("Z") + 1], kind[ord("0"):ord("9") + 1], kind[0x80:] = 0, 1, 2, 0
    kind[SYMBOLS] = 4
    shape = np.minimum(words.ends - words.starts, 20).astype(np.uint64)
    for at in (words.starts, words.ends - 1, np.maximum(words.ends - 2, words.starts)):
        shape = shape * np.uint64(5) + kind[raw[at]]
    same = np.zeros(len(hashes), np.uint64)
    same[1:] = hashes[1:] == hashes[:-1]
    half = np.uint64(BUCKETS // 2)
    return np.stack([hashes % half, half + mixed(shape * np.uint64(2) + same) % half], 1).astype(np.int64)


def document_scores(buckets: np.ndarray, first: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Log-odds of prose: the bias plus the mean weight of a text's words."""
    return weights[-1] + per_text(weights[buckets].sum(1), first) / np.maximum(np.diff(first), 1)


def train_scorer(examples: list[tuple[np.ndarray, np.ndarray, float]], epochs: int = 30) -> np.ndarray:
    """Weights from (buckets, shares, posterior) of each sampled document."""
    weights, squares = np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, 1e-8)
    order = np.random.default_rng(5)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            at, share, target = examples[i]
            miss = target - 1 / (1 + np.exp(-np.clip(weights[-1] + weights[at] @ share, -30, 30)))
            squares[at] += (miss * share) ** 2
            weights[at] += 0.3 * miss * share / np.sqrt(squares[at])
            squares[-1] += miss ** 2
            weights[-1] += 0.3 * miss / np.sqrt(squares[-1])
    return weights


def fit_quality(docs: DataFrame, sample: int = 4000) -> np.ndarray:
    """Scorer weights learned from ``docs`` alone.

    All documents' votes count for the labelers' accuracies; about ``sample``
    distinct texts, chosen by a hash, train the scorer.
    """
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = batch.column("text")
            words = split_words(texts)
            table, counts = np.unique(votes(texts, words, word_hashes(words)), axis=0, return_counts=True)
            yield pa.RecordBatch.from_arrays([*map(pa.array, table.T), pa.array(counts)], names=[*LABELERS, "n"])

    schema = ", ".join(f"{name} byte" for name in LABELERS) + ", n long"
    found = docs.select("text").mapInArrow(vote, schema).groupBy(*LABELERS).agg(F.sum("n").alias("n")).sort(*LABELERS).collect()
    if not found:
        return np.zeros(BUCKETS + 1)
    patterns, counts = np.array([row[:-1] for row in found], np.int64), np.array([row["n"] for row in found], float)
    posteriors = {tuple(p): float(x) for p, x in zip(patterns.tolist(), labeler_posteriors(patterns, counts))}
    share = min(1.0, sample / max(docs.agg(F.approx_count_distinct(F.xxhash64("text"))).first()[0], 1))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = batch.column("text")
            words = split_words(texts)
            hashes = word_hashes(words)
            buckets, table = word_buckets(texts, words, hashes), votes(texts, words, hashes).tolist()
            rows = []
            for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
                if b > a:
                    at, n = np.unique(buckets[a:b], return_counts=True)
                    rows.append((at.astype(np.int32).tobytes(), (n / (b - a)).astype(np.float32).tobytes(), posteriors[tuple(table[i])]))
            if rows:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows))], names=["at", "share", "target"])

    chosen = docs.select("text").filter(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.lit(int(share * (1 << 30)))).distinct()
    examples = chosen.mapInArrow(describe, "at binary, share binary, target double").collect()
    return train_scorer(sorted(
        ((np.frombuffer(r["at"], np.int32), np.frombuffer(r["share"], np.float32).astype(float), r["target"]) for r in examples),
        key=lambda e: (len(e[0]), e[0].tobytes())))


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with ``quality_score`` from 0 (junk) to 1 (prose).

    A null text or one without words scores 0. An existing column of that name
    is replaced; all other columns stay.
    """
    docs = docs.drop("quality_score")
    schema = T.StructType([*docs.schema.fields, T.StructField("quality_score", T.DoubleType())])
    small = weights.astype(np.float32)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = batch.column("text")
            words = split_words(texts)
            odds = document_scores(word_buckets(texts, words, word_hashes(words)), words.first, small)
            scores = np.where(np.diff(words.first) > 0, 1 / (1 + np.exp(-np.clip(odds, -30, 30))), 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=schema.fieldNames())

    return docs.mapInArrow(score, schema)


def scored_documents(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Quality of every document and whether it is worth keeping."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scored = score_quality(docs, fit_quality(docs))
    return scored.select("doc_id", "quality_score", (F.col("quality_score") >= threshold).alias("keep"))
