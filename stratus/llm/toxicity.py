"""Score texts for toxicity with a convolutional network written in numpy.

Every word is the sum of hashed embeddings of itself and of its beginnings, so
inflected forms share what was learned. Filters over one, two and three words
slide over the whole text; the largest value of each filter feeds a logistic
output. The network learns from all labelled documents where they are stored:
in each pass every task trains a copy on its share, and the copies' changes are
averaged. Texts of each language, told by its function words, get a threshold of
their own, which is built into the score: 0.7 is the threshold everywhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.llm.tables import slices, written
from stratus.llm.words import (BASE, NO_LETTERS, Words, byte_sums, hash_of, mixed, per_text, range_hashes,
                               split_words)
from stratus.operators.membership import rows_perhaps_within

BUCKETS = 1 << 15     # rows of the embedding table; row 0 stands for no word
BEGINNINGS = (4, 5, 6)  # bytes
WIDTHS = (1, 2, 3)
DIMENSIONS = 8        # of an embedding
FILTERS = 8           # per width
THRESHOLD = 0.7
#: Function words that tell the language of a text.
LANGUAGES = {"en": "the of and to is that with was", "de": "der die das und ist nicht mit ein",
             "fr": "le la les des et une dans est", "es": "el los las que y con del para"}


#: Shapes of all weights, and of the sums of squared slopes that set their steps.
WEIGHTS = [(BUCKETS, DIMENSIONS), *((w, DIMENSIONS, FILTERS) for w in WIDTHS), (len(WIDTHS) * FILTERS + 1,)]
SQUARES = [(BUCKETS, 1), *WEIGHTS[1:]]
PARTS = 64            # in which arrays of many tasks are added up


@dataclass
class Network:
    embedding: np.ndarray   # BUCKETS x dimensions
    filters: list[np.ndarray]  # per width: width x dimensions x filters
    output: np.ndarray      # a weight per filter of all widths, then the bias
    shifts: np.ndarray      # per language (and for none), taken off the log-odds


def word_rows(words: Words) -> np.ndarray:
    """Embedding rows of every word: the word's own and its beginnings'."""
    sums = byte_sums(words.data)
    rows = [range_hashes(sums, words.starts, words.ends)]
    for size in BEGINNINGS:
        part = range_hashes(sums, words.starts, np.minimum(words.starts + size, words.ends))
        rows.append(mixed(part + np.uint64(size * BASE % 2 ** 64)))
    return np.stack([(r % np.uint64(BUCKETS - 1)).astype(np.int32) + 1 for r in rows], 1)


def languages(words: Words) -> np.ndarray:
    """Per text, the index of the language with most function words; after the
    last if it has none."""
    own = range_hashes(byte_sums(words.data), words.starts, words.ends)
    counts = np.stack([per_text(np.isin(own, np.array([hash_of(w) for w in known.split()], np.uint64)), words.first)
                       for known in LANGUAGES.values()], 1)
    return np.where(counts.max(1) > 0, counts.argmax(1), len(LANGUAGES))


def padded(rows: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows with empty words after each text, so that filters never see the
    next text, and where each text starts."""
    gap = max(WIDTHS)
    starts = first[:-1] + gap * np.arange(len(first) - 1)
    out = np.zeros((first[-1] + gap * (len(first) - 1), rows.shape[1]), np.int32)
    out[np.arange(len(rows)) + gap * np.repeat(np.arange(len(first) - 1), np.diff(first))] = rows
    return out, starts


def responses(network: Network, rows: np.ndarray) -> np.ndarray:
    """What each filter finds at each word."""
    vectors = network.embedding[rows[:, 0]]
    for column in rows.T[1:]:
        vectors += network.embedding[column]
    found = []
    for filters in network.filters:
        value = vectors @ filters[0]
        for i in range(1, len(filters)):
            value[:-i] += vectors[i:] @ filters[i]
        found.append(value)
    return np.concatenate(found, 1)


def log_odds(network: Network, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Log-odds of toxicity for each text; empty texts get the bias alone."""
    if len(first) < 2:
        return np.zeros(0)
    rows, starts = padded(rows, first)
    pooled = np.maximum(np.maximum.reduceat(responses(network, rows), starts, axis=0), 0)
    return pooled @ network.output[:-1] + network.output[-1]


def unpacked(state: np.ndarray) -> tuple[Network, list[np.ndarray]]:
    """The network and the squares that a flat array holds, as views of it."""
    ends = np.cumsum([np.prod(shape) for shape in WEIGHTS + SQUARES])
    parts = [part.reshape(shape) for part, shape in zip(np.split(state, ends[:-1]), WEIGHTS + SQUARES)]
    weights, squares = parts[:len(WEIGHTS)], parts[len(WEIGHTS):]
    return Network(weights[0], weights[1:-1], weights[-1], np.zeros(len(LANGUAGES) + 1)), squares


def untrained(seen: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """A network before its first pass, as a flat array.

    ``seen`` has the number of clean and of toxic texts with each embedding row,
    ``totals`` that of all. The first dimension of the embedding starts as each
    row's smoothed log-odds of toxicity, and one filter starts by looking at it
    alone.
    """
    random = np.random.default_rng(7)
    state = np.full(sum(int(np.prod(shape)) for shape in WEIGHTS + SQUARES), 1e-6, np.float32)
    network, _ = unpacked(state)
    totals = np.maximum(totals, 1)
    evidence = np.log((seen[1] + 0.5) / totals[1]) - np.log((seen[0] + 0.5) / totals[0])
    strength = np.minimum(seen.sum(0) / 8, 1)  # rows seen once or twice prove little
    network.embedding[:] = random.normal(0, 0.05, network.embedding.shape)
    network.embedding[:, 0] = np.clip(evidence, -1, 4) * strength / 4
    network.embedding[0] = 0
    for part in network.filters:
        part[:] = random.normal(0, 0.2, part.shape)
        part[:, :, 0] = 0
        part[0, 0, 0] = 1
    network.output[:] = 0.1
    network.output[-1] = -1
    return state


def step(network: Network, squares: list[np.ndarray], texts: list[np.ndarray], toxic: np.ndarray,
         rate: float = 0.05) -> None:
    """Move the network's weights by what a few texts' word rows and labels teach."""
    first = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    rows, starts = padded(np.concatenate(texts), first)
    found, ends = responses(network, rows), np.append(starts[1:], len(rows))
    best = np.stack([a + found[a:b].argmax(0) for a, b in zip(starts, ends)])
    pooled = np.take_along_axis(found, best, 0)
    active = np.maximum(pooled, 0)
    miss = 1 / (1 + np.exp(-np.clip(active @ network.output[:-1] + network.output[-1], -30, 30))) - toxic
    miss = (miss / len(texts)).astype(np.float32)
    back = miss[:, None] * network.output[:-1] * (pooled > 0)  # text x filter

    def move(weights: np.ndarray, square: np.ndarray, slope: np.ndarray) -> None:
        square += slope ** 2
        weights -= rate * slope / np.sqrt(square)

    touched, pulls = [], []
    for w, (filters, square) in enumerate(zip(network.filters, squares[1:])):
        part = slice(w * FILTERS, (w + 1) * FILTERS)
        change = np.zeros_like(filters)
        for i in range(len(filters)):
            there = rows[np.minimum(best[:, part] + i, len(rows) - 1)]  # text x filter x rows per word
            change[i] = np.einsum("tf,tfd->df", back[:, part], network.embedding[there].sum(2))
            pull = back[:, part, None] * filters[i].T[None]
            touched.append(there.reshape(-1))
            pulls.append(np.repeat(pull.reshape(-1, DIMENSIONS), there.shape[2], 0))
        move(filters, square, change)
    at, place = np.unique(np.concatenate(touched), return_inverse=True)
    slope = np.zeros((len(at), DIMENSIONS), np.float32)
    np.add.at(slope, place, np.concatenate(pulls))
    at, slope = at[at > 0], slope[at > 0]
    squares[0][at] += (slope ** 2).mean(1, keepdims=True)
    network.embedding[at] -= rate * slope / np.sqrt(squares[0][at])
    move(network.output, squares[-1], np.append(miss @ active, miss.sum()))


def added(examples: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the flat arrays that ``work`` makes of each task's examples, and
    how many of them are not zero at each place."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = np.array_split(work(batches).astype(np.float32), PARTS)
        yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array([p.tobytes() for p in parts])],
                                         names=["part", "numbers"])

    def add(table: pa.Table) -> pa.Table:
        total, moved = 0, 0
        for numbers in table.column("numbers"):
            values = np.frombuffer(numbers.as_buffer(), np.float32)
            total, moved = total + values.astype(float), moved + (values != 0)
        return pa.table({"part": table.column("part")[:1], "total": [total.tobytes()],
                         "moved": [moved.astype(np.int64).tobytes()]})

    found = examples.mapInArrow(cut, "part int, numbers binary").groupBy("part").applyInArrow(
        add, "part int, total binary, moved binary").sort("part").collect()
    return (np.concatenate([np.frombuffer(r["total"], float) for r in found]),
            np.concatenate([np.frombuffer(r["moved"], np.int64) for r in found]))


def texts_of(batch: pa.RecordBatch) -> list[np.ndarray]:
    """The word rows of each example."""
    return [np.frombuffer(rows.as_buffer(), np.uint16).reshape(-1, 1 + len(BEGINNINGS)) for rows in batch.column("rows")]


def count_rows(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Texts with each embedding row, and all texts, by half and label."""
    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        seen = np.zeros((2, 2, BUCKETS))
        for batch in batches:
            for rows, half, label in zip(texts_of(batch), batch.column("half").to_pylist(), batch.column("toxic").to_pylist()):
                seen[half, label, np.unique(rows)] += 1
                seen[half, label, 0] += 1  # no word has row 0
        return seen.reshape(-1)

    seen = added(examples, count)[0].reshape(2, 2, BUCKETS)
    return seen, seen[:, :, 0]


def train(examples: DataFrame, passes: int, batch_size: int = 64) -> list[Network]:
    """Three networks: two that each leave out one half of the examples, and one
    that learns from all.

    In each pass every task trains copies on its share. A weight then changes by
    the mean over the copies that changed it, so rare words keep what the few
    tasks that have them learned.
    """
    seen, totals = count_rows(examples)
    states = np.stack([untrained(seen[1], totals[1]), untrained(seen[0], totals[0]), untrained(seen.sum(0), totals.sum(0))])

    for turn in range(passes):
        def learn(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            random, copies = np.random.default_rng(turn), states.copy()
            networks = [unpacked(copy) for copy in copies]
            for batch in slices(batches, "rows", 1 << 22):
                texts, half = texts_of(batch), batch.column("half").to_numpy()
                toxic = batch.column("toxic").to_numpy().astype(np.float32)
                order = random.permutation(len(texts))
                for at in range(0, len(order), batch_size):
                    for left_out, (network, squares) in enumerate(networks):
                        chosen = [i for i in order[at:at + batch_size] if half[i] != left_out]
                        if chosen:
                            step(network, squares, [texts[i] for i in chosen], toxic[chosen])
            return (copies - states).reshape(-1)

        change, moved = added(examples, learn)
        states = states + (change / np.maximum(moved, 1)).astype(np.float32).reshape(states.shape)
    return [unpacked(state)[0] for state in states]


def calibrate(network: Network, odds: np.ndarray, clean: np.ndarray, toxic: np.ndarray, language: np.ndarray) -> None:
    """Set each language's threshold where it makes fewest errors, halfway
    between neighbouring texts.

    ``clean`` and ``toxic`` count the texts of a language with the same log-odds.
    The general threshold serves languages with few toxic texts.
    """
    def best(own: np.ndarray) -> float:
        values, place = np.unique(odds[own], return_inverse=True)
        below, above = np.bincount(place, toxic[own]), np.bincount(place, clean[own])
        # errors if texts with the first i values are called clean
        errors = np.concatenate([[0], np.cumsum(below)]) + np.concatenate([np.cumsum(above[::-1])[::-1], [0]])
        spots = np.flatnonzero(errors == errors.min())
        i = spots[len(spots) // 2]
        return float((values[max(i - 1, 0)] + values[min(i, len(values) - 1)]) / 2)

    middle = np.log(THRESHOLD / (1 - THRESHOLD))
    network.shifts[:] = best(np.full(len(odds), True)) - middle
    for k in range(len(LANGUAGES)):
        own = language == k
        if toxic[own].sum() >= 20 and clean[own].sum() >= 20:
            network.shifts[k] = best(own) - middle


def labelled_examples(docs: DataFrame, labels: DataFrame, per_file: int = 4000) -> DataFrame:
    """Word rows, language, half and label of every labelled document, stored in
    random order. Copies of a text are in the same half."""
    labels = labels.select(F.col("doc_id").try_cast(docs.schema["doc_id"].dataType).alias("doc_id"), "toxic")
    labels = written(labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")), "toxicity-labels")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), NO_LETTERS)
            rows = word_rows(words).astype(np.uint16)
            yield pa.RecordBatch.from_arrays(
                [pa.array([rows[a:b].tobytes() for a, b in zip(words.first[:-1], words.first[1:])], pa.binary()),
                 pa.array(languages(words), pa.int32()), batch.column("half"), batch.column("toxic")],
                names=["rows", "language", "half", "toxic"])

    # texts without a label stay where they are; all others move once
    files = labels.count() // per_file + 1
    chosen = rows_perhaps_within(docs.select("doc_id", "text"), labels, "doc_id").repartition(files, "doc_id").join(
        labels.repartition(files, "doc_id"), "doc_id")
    mixed_up = chosen.sortWithinPartitions(F.xxhash64("doc_id", "text")).select(
        "text", "toxic", F.pmod(F.xxhash64("text"), F.lit(2)).cast("int").alias("half"))
    return written(mixed_up.mapInArrow(describe, "rows binary, language int, half int, toxic int"), "toxicity-examples")


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> Network:
    """Learn from every labelled document.

    ``docs`` has ``doc_id, text``, ``labels`` has ``doc_id, toxic``; rows
    without a label are left out. All of them set the thresholds too, each by
    the log-odds from a network that did not learn from it. Without labels the
    network scores every text alike.
    """
    examples = labelled_examples(docs, labels)
    count = examples.count()
    if not count:
        return unpacked(untrained(np.zeros((2, BUCKETS)), np.zeros(2)))[0]
    # many documents need fewer passes
    *partial, network = train(examples, passes=int(np.clip(40_000 // count, 3, 8)))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "rows", 1 << 22):
            texts, half, odds = texts_of(batch), batch.column("half").to_numpy(), np.zeros(batch.num_rows)
            for left_out, judging in enumerate(partial):
                own = np.flatnonzero(half == left_out)
                if len(own):
                    first = np.concatenate([[0], np.cumsum([len(texts[i]) for i in own])])
                    odds[own] = log_odds(judging, np.concatenate([texts[i] for i in own]), first)
            yield pa.RecordBatch.from_arrays([pa.array(np.round(odds, 2)), batch.column("language"), batch.column("toxic")],
                                             names=["odds", "language", "toxic"])

    found = examples.mapInArrow(judge, "odds double, language int, toxic int").groupBy("odds", "language").agg(
        F.sum(1 - F.col("toxic")).alias("clean"), F.sum("toxic").alias("toxic")).collect()
    calibrate(network, *np.array([(r["odds"], r["clean"], r["toxic"], r["language"]) for r in found], float).T)
    return network


def score_toxicity(docs: DataFrame, network: Network) -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1; from 0.7 on a text counts as toxic.

    Only the text decides. A null text is an empty one. An existing column
    ``toxicity`` is replaced; all other columns stay.
    """
    docs = docs.drop("toxicity")
    schema = T.StructType([*docs.schema.fields, T.StructField("toxicity", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            words = split_words(batch.column("text"), NO_LETTERS)
            odds = log_odds(network, word_rows(words), words.first) - network.shifts[languages(words)]
            scores = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=schema.fieldNames())

    return docs.mapInArrow(score, schema)


def in_test_fold(doc_id: Column) -> Column:
    """A third of all documents, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; labels of the test fold are never learned."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    network = fit_toxicity(docs, labels.filter(~in_test_fold(F.col("doc_id"))))
    return score_toxicity(docs, network).select(
        "doc_id", in_test_fold(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
