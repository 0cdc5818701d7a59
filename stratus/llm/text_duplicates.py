"""Link documents whose word shingles overlap, and group them.

Two sets that overlap enough differ in few shingles. The shingle domain is
partitioned by a hash; most parts hold no difference, so the two sets agree on
the subset of shingles that falls into such a part. Every set therefore signs
with hashes of its subsets, one for each of up to SIGNATURES parts, and only
sets of similar size that share a signature can be similar.

Sets that share one are compared by parity sketches: bit b tells whether an odd
number of shingles hash to b, so the number of differing bits never exceeds
the number of differing shingles. That drops nearly all chance meetings without
losing a similar pair. The remaining pairs are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.llm.components import connected
from stratus.llm.tables import slices, written
from stratus.llm.words import BASE, mixed, shingle_hashes, split_words
from stratus.operators.membership import rows_within

SHINGLE = 5       # words
SIGNATURES = 32   # parts of the domain that a set signs for
SMALL_BAND = 4    # sets of less than 2 ** 5 shingles sign for every part
EMPTY = np.uint64(0x5851F42D4C957F2D)


def distinct_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and where each text's begin."""
    hashes, first = shingle_hashes(split_words(texts), SHINGLE)
    for a, b in zip(first[:-1], first[1:]):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[first[:-1][np.diff(first) > 0]] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[first]


def parts_of(band: np.ndarray) -> np.ndarray:
    """Into how many parts the domain is cut for sets of 2 ** band shingles on."""
    low = 2 ** np.asarray(band, np.int64)
    return np.where(band <= SMALL_BAND, np.maximum(8, low * 3 // 2), np.maximum(SIGNATURES, low * 2 // 3))


def signatures(hashes: np.ndarray, owner: np.ndarray, sizes: np.ndarray, band: np.ndarray,
               differences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of sets for one size band each: (set, signature) pairs.

    ``band`` is -1 for a set that doesn't sign. Small sets can have so many
    empty parts that all parts without a difference may be empty; such a set
    also signs for its empty parts. A signature's low 5 bits hold the band.
    """
    parts = parts_of(np.maximum(band, 0))
    signed = np.where(band < 0, 0, np.where(band <= SMALL_BAND, parts, SIGNATURES))
    part = (mixed(hashes ^ np.uint64(BASE)) % parts[owner].astype(np.uint64)).astype(np.int64)
    chosen = part < signed[owner]
    first = np.concatenate([[0], np.cumsum(signed)])
    slot = first[owner[chosen]] + part[chosen]
    sums, filled = np.zeros(first[-1], np.uint64), np.zeros(first[-1], bool)
    np.add.at(sums, slot, mixed(hashes[chosen]))
    filled[slot] = True
    who = np.repeat(np.arange(len(sizes)), signed)
    number = (np.arange(first[-1]) - first[who]).astype(np.uint64)
    empty = np.bincount(who[~filled], minlength=len(sizes))
    weak = (band <= SMALL_BAND) & (empty >= parts - differences)
    sums[~filled] = EMPTY
    wanted = filled | weak[who]
    values = mixed(sums + mixed(number * np.uint64(64) + band[who].astype(np.uint64)))
    values = (values & ~np.uint64(31)) | band[who].astype(np.uint64)
    return who[wanted], values[wanted].view(np.int64)


def sketch_words(band: np.ndarray | int) -> np.ndarray:
    """64-bit words of a parity sketch: at least four bits a shingle, so that
    few differing shingles share a bit."""
    return np.maximum(1, 2 ** np.maximum(np.asarray(band, np.int64) + 3, 6) // 64)


def describe(texts: pa.Array, share: float) -> dict[str, pa.Array]:
    """Size, digest, signatures and sketch of each text's shingle set."""
    hashes, first = distinct_shingles(texts)
    sizes = np.diff(first)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    digests = []
    for salt in (1, 2):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes + np.uint64(salt)), dtype=np.uint64)])
        digests.append(pa.array((sums[first[1:]] - sums[first[:-1]]).view(np.int64)))
    band = np.where(sizes > 0, np.log2(np.maximum(sizes, 1)).astype(np.int64), -1)
    # the most shingles in which a similar set can differ
    differences = ((1 - share) / share * sizes + 1e-9).astype(np.int64)
    below = np.where((band > 0) & (sizes * share < 2.0 ** band), band - 1, -1)
    who, values = (np.concatenate(x) for x in zip(*[signatures(hashes, owner, sizes, b, differences) for b in (band, below)]))
    order = np.argsort(who, kind="stable")
    limits = np.searchsorted(who[order], np.arange(len(sizes) + 1)).astype(np.int32)
    bits = np.where(sizes > 0, 64 * sketch_words(band), 0)
    at = np.concatenate([[0], np.cumsum(bits)])
    place = at[owner] + (hashes & (bits[owner] - 1).astype(np.uint64)).astype(np.int64)
    sketch = np.packbits((np.bincount(place, minlength=at[-1]) & 1).astype(bool)).tobytes()
    return {"n_shingles": pa.array(sizes), "digest_1": digests[0], "digest_2": digests[1],
            "signatures": pa.ListArray.from_arrays(limits, values[order]),
            "sketch": pa.array([sketch[a // 8:b // 8] for a, b in zip(at[:-1], at[1:])], pa.binary())}


def folded(sketches: list[bytes], band: int) -> np.ndarray:
    """Sketches as rows of 64-bit words, all as long as ``band`` asks for."""
    width = int(sketch_words(band))
    out = np.zeros((len(sketches), width), np.uint64)
    lengths = np.array([len(s) // 8 for s in sketches])
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        rows = np.frombuffer(b"".join(sketches[i] for i in own), np.uint64).reshape(len(own), length)
        while rows.shape[1] > width:
            # a longer sketch numbers its bits by one more bit of the hash
            half = rows.shape[1] // 2
            rows = rows[:, :half] ^ rows[:, half:]
        out[own] = rows
    return out


def close_pairs(table: pa.Table, share: float, every: bool) -> tuple[np.ndarray, np.ndarray]:
    """Rows (of a table sorted by signature) that share a signature and may be
    similar. Each row gets its closest partner before it, or, with ``every``,
    all partners in other groups."""
    signature, size = table.column("signature").to_numpy(), table.column("n_shingles").to_numpy()
    node, group = table.column("doc_id").to_numpy(), table.column("group").to_numpy()
    sketches = table.column("sketch").to_pylist()
    bands, pairs = signature & 31, []
    for band in np.unique(bands):
        rows = np.flatnonzero(bands == band)
        rows = rows[np.lexsort((node[rows], signature[rows]))]
        words = folded([sketches[i] for i in rows], int(band))
        n, sig, g = size[rows], signature[rows], group[rows]
        closest, partner = np.full(len(rows), np.iinfo(np.int64).max), np.full(len(rows), -1)
        left, lag = np.arange(len(rows)), 1
        while True:
            left = left[left >= lag]
            left = left[sig[left] == sig[left - lag]]  # rows are sorted, so runs only end
            if not len(left):
                break
            for part in np.array_split(left, max(1, len(left) * words.shape[1] // 2_000_000)):
                other = part - lag
                most = (n[part] + n[other]) * (1 - share) / (1 + share) + 1e-9
                near = (np.abs(n[part] - n[other]) <= most) & (g[part] != g[other])
                part, other, most = part[near], other[near], most[near]
                apart = np.bitwise_count(words[part] ^ words[other]).sum(1, dtype=np.int64)
                good = apart <= most
                part, other, apart = part[good], other[good], apart[good]
                if every:
                    pairs.append((rows[part], rows[other]))
                else:
                    better = apart < closest[part]
                    closest[part[better]], partner[part[better]] = apart[better], other[better]
            lag += 1
        if not every:
            found = np.flatnonzero(partner >= 0)
            pairs.append((rows[found], rows[partner[found]]))
    if not pairs:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(p) for p in zip(*pairs))


def similar(texts_a: pa.Array, texts_b: pa.Array, percent: int) -> np.ndarray:
    """Whether each pair of texts shares at least ``percent`` of its shingles."""
    (a, first_a), (b, first_b) = distinct_shingles(texts_a), distinct_shingles(texts_b)
    out = np.zeros(len(texts_a), bool)
    for i in range(len(out)):
        x, y = a[first_a[i]:first_a[i + 1]], b[first_b[i]:first_b[i + 1]]
        both = np.concatenate([x, y])
        both.sort()
        common = int((both[1:] == both[:-1]).sum())
        out[i] = 100 * common >= percent * (len(both) - common) and len(both) > 0
    return out


def link_texts(docs: DataFrame, percent: int = 75, bucket_rows: int = 20_000, block_rows: int = 4096) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    ``docs`` has ``doc_id`` (an integer) and ``text``. Documents link if they
    share at least ``percent`` of all their shingles; a component is named
    after its smallest doc_id. Texts without words, or null, link with nothing.
    Equal sets are compared once. Rows that share a doc_id count as one
    document. Signatures held by more than ``block_rows`` sets are compared
    block by block.
    """
    docs, share = docs.select("doc_id", "text"), percent / 100
    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(
        "n_shingles long, digest_1 long, digest_2 long, signatures array<long>, sketch binary")])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = describe(batch.column("text"), share)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *found.values()], names=schema.fieldNames())

    sets = written(docs.mapInArrow(sign, schema), "shingle-sets")
    same = ["n_shingles", "digest_1", "digest_2"]
    classes = written(sets.filter("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_doc")), "equal-sets")
    first = written(sets.join(classes.select(F.col("first_doc").alias("doc_id")), "doc_id", "left_semi"), "distinct-sets")
    signed = first.select("doc_id", F.explode("signatures").alias("signature"))
    shared = signed.groupBy("signature").agg(F.count("*").alias("holders")).filter("holders > 1")
    holders = written(signed.join(written(shared, "shared-signatures"), "signature"), "signature-holders")
    buckets = max(64, holders.count() // bucket_rows)

    def candidates(groups: DataFrame | None) -> DataFrame:
        """Pairs to compare exactly: at first one for each document and some of
        its signatures, then all between different ``groups``."""
        every = groups is not None
        known = first.select("doc_id", "n_shingles", "sketch")
        known = known.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumnRenamed(
            "component", "group") if every else known.withColumn("group", F.col("doc_id"))
        block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
        # similar sets share many signatures: a quarter of them finds most groups at first
        asked = holders if every else holders.filter(F.col("signature").bitwiseAND(0x60) == 0)
        rows = (asked.join(known.withColumn("group", F.coalesce("group", "doc_id")), "doc_id")
                .withColumn("blocks", F.ceil(F.col("holders") / block_rows))
                .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
                .select("doc_id", "signature", "n_shingles", "sketch", "group",
                        F.least(block, "other").alias("low"), F.greatest(block, "other").alias("high"),
                        F.pmod(F.xxhash64("signature"), F.lit(buckets)).alias("bucket")))

        def compare(table: pa.Table) -> pa.Table:
            a, b = close_pairs(table, share, every)
            node = table.column("doc_id").to_numpy()
            found = np.unique(np.stack([np.minimum(node[a], node[b]), np.maximum(node[a], node[b])], 1), axis=0)
            return pa.table({"a": found[:, 0], "b": found[:, 1]})

        return rows.groupBy("bucket", "low", "high").applyInArrow(compare, "a long, b long").filter("a != b").distinct()

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                good = similar(part.column("text_a"), part.column("text_b"), percent)
                yield part.select(["a", "b"]).filter(pa.array(good))

    def links(pairs: DataFrame) -> DataFrame:
        pairs = written(pairs, "candidate-pairs")
        ends = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        texts = written(rows_within(docs, written(ends, "candidates"), "doc_id"), "candidate-texts")

        def side(end: str) -> DataFrame:
            return texts.select(F.col("doc_id").alias(end), F.col("text").alias(f"text_{end}"))

        return written(pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(check, "a long, b long"), "text-links")

    near = links(candidates(None))
    groups = connected(near)
    across = links(candidates(groups))
    groups = connected(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(across))
    names = written(classes.join(groups, F.col("first_doc") == F.col("node"), "left").select(
        *[F.col(c).alias(f"of_{c}") for c in same], F.coalesce("component", "first_doc").alias("component")), "set-groups")
    return sets.join(names, [F.col(c) == F.col(f"of_{c}") for c in same], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their word shingles."""
    return link_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))
