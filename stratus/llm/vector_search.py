"""Find the nearest vectors of many queries, abandoning candidates early.

Vectors are grouped into lists around coarse centres, and a query visits the
lists nearest to it. There, all vectors are rotated at random, which spreads
their differences evenly over the dimensions. Distances grow block by block of
columns. After each block a hypothesis test asks whether a candidate whose
partial distance is this large can still be among the best so far; if not, its
remaining columns are never read. Survivors are scored on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.llm.tables import written
from stratus.llm.vectors import centres_of, matrix, nearest, sampled, units, usable

COLUMNS = 16        # per block
SIGNIFICANCE = 2.1  # larger abandons later and misses less


def rotation(size: int, seed: int = 11) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def scan(query: np.ndarray, blocks: list[np.ndarray], best: int) -> np.ndarray:
    """Candidates of one list that may be among the ``best`` nearest.

    ``blocks`` holds the rotated vectors by blocks of columns. A first few
    candidates are measured whole; their best distances are the limit for the
    others, of which each block sees only those not yet abandoned.
    """
    size, rows = len(query), len(blocks[0])
    parts = np.split(query, np.cumsum([b.shape[1] for b in blocks])[:-1])
    head = min(rows, max(64, 4 * best))
    first = sum(((b[:head] - p) ** 2).sum(1) for b, p in zip(blocks, parts))
    limit = np.partition(first, best - 1)[best - 1] if head >= best else np.inf
    alive, distance, seen = np.arange(rows), np.zeros(rows, blocks[0].dtype), 0
    for block, part in zip(blocks, parts):
        distance = distance + ((block[alive] - part) ** 2).sum(1)
        seen += len(part)
        allowed = limit * seen / size * (1 + SIGNIFICANCE / np.sqrt(seen)) ** 2 if seen < size else limit * (1 + 1e-5) + 1e-9
        keep = distance <= allowed
        alive, distance = alive[keep], distance[keep]
    return alive


def search(vectors: DataFrame, queries: DataFrame, best: int = 5, sample: int = 20_000, list_rows: int = 4000,
           visited: float = 0.8, most_lists: int = 320, block_rows: int = 20_000) -> DataFrame:
    """The ``best`` vectors of largest cosine for each query, by early-abandoning scans.

    ``vectors`` and ``queries`` have ``vec_id, embedding``; a query never finds
    its own vec_id. Returns ``query_id, rank, vec_id, score``: ranks from 1,
    ties to the smaller vec_id, the score in double precision on the original
    vectors. Vectors that are null, zero or hold null or non-finite components
    take no part. Vectors of different lengths are not compared.

    Centres are fit to about ``sample`` vectors; every vector is indexed. A
    query visits the share ``visited`` of all lists, however many there are. Large
    tables have ``most_lists`` longer lists, as each visit sends the query once
    more. A task scans at most about ``block_rows`` vectors of a list for as many
    queries.
    """
    good = vectors.select("vec_id", "embedding").filter(usable(F.col("embedding")))
    found = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    for size in good.groupBy(F.size("embedding").alias("length")).agg(
            F.count("*").alias("total"), F.approx_count_distinct(F.xxhash64("embedding")).alias("different")).sort("length").collect():
        fits = F.size("embedding") == size["length"]
        found = found.unionByName(search_length(good.filter(fits), queries.filter(fits), size["length"], size["total"],
                                                size["different"], best, sample, list_rows, visited, most_lists, block_rows))
    return found


def search_length(good: DataFrame, queries: DataFrame, length: int, total: int, different: int, best: int, sample: int,
                  list_rows: int, visited: float, most_lists: int, block_rows: int) -> DataFrame:
    """``search`` among ``total`` usable vectors of one length, of which about
    ``different`` are distinct."""
    rows = sampled(good, "embedding", different, sample)
    centres = centres_of(rows, int(np.clip(total // list_rows, 1, most_lists))) if len(rows) else rows
    visits = max(int(np.ceil(visited * len(centres))), 1)
    ask_blocks = max(int(np.ceil(queries.count() / block_rows)), 1)

    def place(count: int):
        step = int(np.clip((1 << 16) // count, 1, 2048))  # vectors that are copied to their lists at a time

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in (batch.slice(i, step) for i in range(0, batch.num_rows, step)):
                    x = units(matrix(part.column("embedding")))
                    order = np.argsort((centres ** 2).sum(1) - 2 * x @ centres.T, axis=1, kind="stable")[:, :count]
                    who = pa.array(np.repeat(np.arange(len(x)), order.shape[1]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(order.ravel().astype(np.int32)), part.column("vec_id").take(who), part.column("embedding").take(who)],
                        names=["cell", "vec_id", "embedding"])
        return assign

    schema = T.StructType([T.StructField("cell", T.IntegerType()), good.schema["vec_id"], good.schema["embedding"]])
    indexed = written(good.mapInArrow(place(1), schema), "vector-lists")
    asked = queries.select("vec_id", F.col("embedding").cast(good.schema["embedding"].dataType).alias("embedding")).filter(
        usable(F.col("embedding"))).mapInArrow(place(visits), schema)
    blocks = written(indexed.groupBy("cell").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks")), "list-blocks")
    own = indexed.join(blocks, "cell").withColumns({
        "block": F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"),
        "ask_block": F.explode(F.sequence(F.lit(0), F.lit(ask_blocks - 1))), "asks": F.lit(False)})
    # queries are spread too, so that a popular list doesn't gather them in one task
    ask = asked.join(blocks, "cell").withColumns({
        "block": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)),
        "ask_block": F.pmod(F.xxhash64("vec_id"), F.lit(ask_blocks)).cast("int"), "asks": F.lit(True)})
    turn = rotation(length)

    def compare(table: pa.Table) -> pa.Table:
        asks, ids = table.column("asks").to_numpy(), table.column("vec_id").to_numpy()
        x = units(matrix(table.column("embedding")))
        index = np.flatnonzero(~asks)
        turned = (x @ turn).astype(np.float32)
        pieces = [np.ascontiguousarray(turned[index, i:i + COLUMNS]) for i in range(0, length, COLUMNS)]
        out = []
        for q in np.flatnonzero(asks) if len(index) else []:
            there = index[scan(turned[q], pieces, best + 1)]  # one more, for the query's own row
            there = there[ids[there] != ids[q]]
            scores = x[there] @ x[q]
            top = np.lexsort((ids[there], -scores))[:best]
            out.append((np.full(len(top), ids[q]), ids[there[top]], scores[top]))
        query, found, score = (np.concatenate(c) for c in zip(*out)) if out else (np.zeros(0, np.int64),) * 2 + (np.zeros(0),)
        return pa.table({"query_id": query, "vec_id": found, "score": score})

    found = own.unionByName(ask).groupBy("cell", "block", "ask_block").applyInArrow(compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= best)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return search(vectors, vectors.filter("vec_id % 50 = 0"))
