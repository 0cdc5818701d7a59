"""Link nearly equal vectors of the same label by product quantisation.

Coarse centres cut the space into lists. A vector is stored once, in the list
of its centre, as a code: for each part of its residual the nearest of 256
codewords. As a query it visits every list that may hold a vector within the
wanted distance; there, sums of table entries give its distance to all codes,
and the known coding error tells which vectors can't be near. The rest are
compared exactly. No near vector is missed: both bounds are strict.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.llm.components import connected
from stratus.llm.tables import written
from stratus.llm.vectors import centres_of, matrix, nearest, sampled, units, usable

PARTS, CODEWORDS = 8, 256


def codewords(residuals: np.ndarray) -> list[np.ndarray]:
    return [centres_of(part, CODEWORDS, rounds=6) for part in np.array_split(residuals, min(PARTS, residuals.shape[1]), axis=1)]


def near_codes(queries: np.ndarray, rows: np.ndarray, centre: np.ndarray, words: list[np.ndarray],
               reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, row) that may lie within ``reach``, by distances to codes."""
    limits = np.cumsum([0, *[w.shape[1] for w in words]])
    distance = np.zeros((len(queries), len(rows)), np.float32)
    error = np.zeros(len(rows))
    for word, a, b in zip(words, limits[:-1], limits[1:]):
        codes = nearest((rows - centre)[:, a:b], word)
        error += (((rows - centre)[:, a:b] - word[codes]) ** 2).sum(1)
        table = (((queries - centre)[:, None, a:b] - word[None]) ** 2).sum(2).astype(np.float32)
        distance += table[:, codes]
    return np.nonzero(np.sqrt(np.maximum(distance, 0)) <= reach + np.sqrt(error) + 1e-3)


def smallest_linked(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """For nodes 0 to ``count`` - 1, the smallest node connected by pairs."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[a], root[b])
        after = root.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        after = after[after]
        if (after == root).all():
            return root
        root = after


def link_vectors(vectors: DataFrame, cosine: float = 0.98, sample: int = 20_000, list_rows: int = 2000,
                 block_rows: int = 4096) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    ``vectors`` has ``vec_id, embedding, label``. Two rows link if their labels
    are equal and not null and their cosine is at least ``cosine``. Vectors
    that are null, zero or hold null or non-finite components link with
    nothing, nor do vectors of different lengths. Equal vectors are compared once.
    Lists of more than ``block_rows`` vectors are compared block by block.
    Centres and codewords are fit to about ``sample`` vectors; a poor fit costs
    time, not links.
    """
    vectors = vectors.select("vec_id", "embedding", "label")
    fits = usable(F.col("embedding")) & F.col("label").isNotNull()
    good = vectors.filter(fits)
    found = vectors.filter(~fits).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component"))
    for row in good.select(F.size("embedding").alias("length")).distinct().sort("length").collect():
        found = found.unionByName(link_length(good.filter(F.size("embedding") == row["length"]), cosine, sample, list_rows, block_rows))
    return found.select(
        "vec_id", "n_links", F.col("component").alias("component_id"), F.col("vec_id").eqNullSafe(F.col("component")).alias("kept"))


def link_length(good: DataFrame, cosine: float, sample: int, list_rows: int, block_rows: int) -> DataFrame:
    """``vec_id, n_links, component`` of usable vectors that all have the same length."""
    keys = [F.xxhash64("embedding").alias("key_1"), F.xxhash64(F.lit(1), "embedding").alias("key_2")]
    good = good.select("*", *keys)
    distinct = written(good.groupBy("label", "key_1", "key_2").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")), "distinct-vectors")
    total = distinct.count()
    rows = sampled(distinct, "embedding", total, sample)
    centres = centres_of(rows, int(np.clip(total // (list_rows * 8), 1, 4096))) if len(rows) else rows
    words = codewords(rows - centres[nearest(rows, centres)]) if len(rows) else []
    reach = float(np.sqrt(max(2 - 2 * cosine, 0)))

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector in its own list and as a query in all that it visits."""
        apart = np.linalg.norm(centres[:, None] - centres[None], axis=2)
        for batch in batches:
            for part in (batch.slice(i, 2048) for i in range(0, batch.num_rows, 2048)):
                x = units(matrix(part.column("embedding")))
                square = ((x[:, None] - centres[None]) ** 2).sum(2) if len(centres) < 64 else (
                    (x ** 2).sum(1)[:, None] + (centres ** 2).sum(1) - 2 * x @ centres.T)
                own = square.argmin(1)
                # how far x is from the plane halfway between its own centre and another
                gap = (square - square[np.arange(len(x)), own][:, None]) / np.maximum(2 * apart[own], 1e-12)
                query, cell = np.nonzero(gap <= reach + 1e-6)
                who = np.concatenate([np.arange(len(x)), query])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([own, cell]).astype(np.int32)),
                     pa.array(np.arange(len(who)) >= len(x)), *[part.column(c).take(pa.array(who)) for c in ("node", "copies", "embedding", "label")]],
                    names=["cell", "asks", "node", "copies", "embedding", "label"])

    schema = T.StructType([T.StructField("cell", T.IntegerType()), T.StructField("asks", T.BooleanType()),
                           *[distinct.schema[c] for c in ("node", "copies", "embedding", "label")]])
    placed = written(distinct.mapInArrow(visits, schema), "visits")
    counts = written(placed.groupBy("label", "cell").agg(
        F.ceil(F.count_if(F.col("asks")) / block_rows).cast("int").alias("ask_blocks"),
        F.ceil(F.count_if(~F.col("asks")) / block_rows).cast("int").alias("own_blocks")), "list-sizes").filter("own_blocks > 0")

    def block(count: str) -> Column:
        return F.array(F.pmod(F.xxhash64("node"), count).cast("int"))

    def every(count: str) -> Column:
        return F.sequence(F.lit(0), F.col(count) - 1)

    blocks = (placed.join(counts, ["label", "cell"])
              .withColumn("ask_block", F.explode(F.when(F.col("asks"), block("ask_blocks")).otherwise(every("ask_blocks"))))
              .withColumn("own_block", F.explode(F.when(F.col("asks"), every("own_blocks")).otherwise(block("own_blocks"))))
              .drop("ask_blocks", "own_blocks"))

    def compare(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        node, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
        x = units(matrix(table.column("embedding")))
        queries, own = np.flatnonzero(asks), np.flatnonzero(~asks)
        pairs = []
        for i in range(0, len(queries), 256):
            if len(own):
                part = queries[i:i + 256]
                q, r = near_codes(x[part], x[own], centres[table.column("cell")[0].as_py()], words, reach)
                for at in range(0, len(q), 100_000):
                    a, b = part[q[at:at + 100_000]], own[r[at:at + 100_000]]
                    hit = (np.einsum("ij,ij->i", x[a], x[b]) >= cosine) & (node[a] != node[b])
                    pairs.append((a[hit], b[hit]))
        a, b = (np.concatenate(p) for p in zip(*pairs)) if pairs else (np.zeros(0, np.int64),) * 2
        names, where = np.unique(node, return_inverse=True)
        root = names[smallest_linked(where[a], where[b], len(names))]
        links = np.bincount(where[a], copies[b], minlength=len(names)).astype(np.int64)
        shown = (links > 0) | (root != names)
        return pa.table({"node": names[shown], "links": links[shown], "root": root[shown]})

    found = written(blocks.groupBy("label", "cell", "ask_block", "own_block").applyInArrow(
        compare, "node long, links long, root long"), "vector-links")
    groups = connected(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = written(distinct.select("label", "key_1", "key_2", "node", "copies").join(links, "node", "left")
                    .join(groups, "node", "left").select(
        F.col("label").alias("of_label"), F.col("key_1").alias("of_1"), F.col("key_2").alias("of_2"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component")), "linked-vectors")
    return good.select("vec_id", "label", "key_1", "key_2").join(nodes, (F.col("label") == F.col("of_label")) & (
        F.col("key_1") == F.col("of_1")) & (F.col("key_2") == F.col("of_2"))).select("vec_id", "n_links", "component")


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings, label by label."""
    return link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
