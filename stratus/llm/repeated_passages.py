"""Remove passages that documents with a smaller doc_id already hold.

A byte goes if a string of MATCH bytes around it also starts in an earlier
document. The strings that may repeat are sorted by a distributed merge sort
that knows common prefixes: tasks exchange sorted runs in which each string
leaves out what it shares with the one before, and loser trees merge them
without comparing a known common prefix again.

Few strings need sorting. Each string of MATCH bytes holds an anchor: that of
its short substrings with the smallest hash. Neighbouring strings mostly share
their anchor and form a segment, and equal strings have equal anchors. So the
search narrows down in three exchanges:

1. hashes of all anchors, packed; only anchors that occur more than once go on;
2. their segments, whole, as sorted runs; a segment that an earlier document
   holds is settled;
3. where an anchor occurs in different segments, as at the ends of a passage,
   96-bit fingerprints of the single strings of those segments.

Texts are kept in compressed blocks of many documents, stored by block number
so that answers travel to the texts and not the other way. Every exchange sends
each distinct item of a block once, so frequent passages stay cheap.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.tables import slices, written, written_by
from stratus.llm.words import BASE, byte_sums, mixed, powers, range_hashes, text_bytes

MATCH = 50    # bytes of a string that counts as repeated
ANCHOR = 32   # bytes of an anchor
WIDTH = 2 * MATCH - ANCHOR  # of the longest segment
PLACE = np.uint64((1 << 28) - 1)

# Bytes of memory that merging a bucket takes for each item sent to it.
TEXT_COST = 6       # a byte of text; about every tenth begins an anchor
SEGMENT_COST = 400
STRING_COST = 100


def frozen(*parts) -> bytes:
    return zstandard.compress(pickle.dumps(parts, protocol=5), 3)


def thawed(blob: bytes) -> tuple:
    return pickle.loads(zstandard.decompress(blob))


@dataclass
class Segments:
    """Runs of strings of MATCH bytes that share an anchor."""

    doc: np.ndarray    # index of the document in its block
    start: np.ndarray  # of the first string
    end: np.ndarray    # of the last string's bytes
    anchor: np.ndarray  # hash of the anchor


def segments(data: np.ndarray, limits: np.ndarray, chunk: int = 1 << 16) -> Segments:
    """Segments of all documents of a block; none crosses documents. Works on
    some documents at a time, whose hashes fit into the processor's cache."""
    found, first = [], 0
    while first < len(limits) - 1:
        last = max(first + 1, int(np.searchsorted(limits, limits[first] + chunk, "right")) - 1)
        part = segments_of(data[limits[first]:limits[last]], limits[first:last + 1] - limits[first])
        if part:
            found.append((part[0] + first, part[1] + limits[first], part[2] + limits[first], part[3]))
        first = last
    if not found:
        return Segments(*[np.zeros(0, np.int64)] * 3, np.zeros(0, np.uint64))
    return Segments(*map(np.concatenate, zip(*found)))


def segments_of(data: np.ndarray, limits: np.ndarray) -> tuple | None:
    count = len(data) - MATCH + 1
    if count <= 0:
        return None
    sums, size = byte_sums(data), len(data) - ANCHOR + 1
    hashes = mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * powers(size)[1])
    low = (hashes & ~PLACE) | np.arange(size, dtype=np.uint64)  # of equal hashes the leftmost counts
    reach = 1
    while reach < MATCH - ANCHOR + 1:
        step = min(reach, MATCH - ANCHOR + 1 - reach)
        low = np.minimum(low[:-step], low[step:])
        reach += step
    whole = np.ones(count, bool)  # strings that end in the document where they start
    for end in limits[1:-1].tolist():
        whole[max(end - MATCH + 1, 0):end] = False
    inside = np.flatnonzero(whole)
    place = (low[inside] & PLACE).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))  # no two documents share an anchor's place
    if not len(first):
        return None
    start, last = inside[first], inside[np.append(first[1:], len(inside)) - 1]
    return np.searchsorted(limits, start, "right") - 1, start, last + MATCH, hashes[place[first]]


def front_coded(keys: list[bytes]) -> tuple[np.ndarray, bytes]:
    """Sorted keys of equal length as (common prefix with the key before, rests)."""
    table = np.frombuffer(b"".join(keys), np.uint8).reshape(len(keys), -1)
    common = np.zeros(len(keys), np.uint8)
    common[1:] = (table[1:] != table[:-1]).argmax(1)
    return common, table[np.arange(table.shape[1]) >= common[:, None]].tobytes()


def decoded(common: np.ndarray, rests: bytes, width: int) -> list[int]:
    """Keys of a front-coded run as big-endian numbers."""
    out, at, key = [], 0, b""
    for n in common.tolist():
        key = key[:n] + rests[at:at + width - n]
        at += width - n
        out.append(int.from_bytes(key))
    return out


def merged(runs: list[tuple[list[int], list[int]]], width: int) -> Iterator[tuple[int, bool]]:
    """Merge sorted runs with a loser tree; yields each key's run, and whether
    it equals the key before.

    ``runs`` holds (keys, common prefix with the key before). Every waiting key
    knows how many bytes it shares with the last key that beat it. The longer
    common prefix wins a match; only keys with equally long ones are compared.
    """
    size = 1 << max(len(runs) - 1, 0).bit_length()
    keys = [iter(k) for k, _ in runs]
    prefixes = [iter(c) for _, c in runs]
    key = [next(k, 0) for k in keys] + [0] * (size - len(runs))
    common = [next(c, -1) for c in prefixes] + [-1] * (size - len(runs))  # -1: the run is at its end
    bits = 8 * width

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser learns its common prefix with the winner."""
        x, y = common[a], common[b]
        if x != y:
            return (a, b) if x > y else (b, a)
        if x < 0:
            return a, b
        differs = key[a] ^ key[b]
        if key[b] < key[a]:
            a, b = b, a
        common[b] = (bits - differs.bit_length()) >> 3
        return a, b

    losers, row = [0] * size, list(range(size))
    level = size
    while len(row) > 1:
        level //= 2
        games = [play(row[2 * i], row[2 * i + 1]) for i in range(level)]
        losers[level:2 * level] = [loser for _, loser in games]
        row = [winner for winner, _ in games]
    winner, first = row[0], True
    while common[winner] >= 0:
        yield winner, not first and common[winner] == width
        first = False
        key[winner], common[winner] = next(keys[winner], 0), next(prefixes[winner], -1)
        node = (winner + size) >> 1
        while node:
            winner, losers[node] = play(winner, losers[node])
            node >>= 1


def sorted_runs(texts: list[bytes], held: np.ndarray, buckets: int) -> Iterator[tuple[int, bytes]]:
    """Front-coded runs of distinct segments with their rows of ``held`` and
    their numbers. A key is the segment, filled up to WIDTH, and its length.
    Buckets go by a checksum, so that common beginnings don't meet in one."""
    dealt: list[list[tuple[bytes, int]]] = [[] for _ in range(buckets)]
    for number, text in enumerate(texts):
        dealt[zlib.crc32(text) % buckets].append((text.ljust(WIDTH, b"\0") + bytes((len(text),)), number))
    for bucket, keys in enumerate(dealt):
        if keys:
            keys.sort()
            numbers = np.array([number for _, number in keys], np.int32)
            yield bucket, frozen(*front_coded([key for key, _ in keys]), held[numbers], numbers)


def merge_segments(table: pa.Table) -> pa.Table:
    """For every run of a bucket: each segment's smallest doc_id and count overall."""
    runs, held, numbers = [], [], []
    for blob in table.column("run").to_pylist():
        common, rests, values, own = thawed(blob)
        numbers.append(own)
        runs.append((decoded(common, rests, WIDTH + 1), common.tolist()))
        held.append(values.tolist())
    at, groups, number = [0] * len(runs), [[] for _ in runs], -1
    least, counts = [], []
    for run, same in merged(runs, WIDTH + 1):
        doc, count = held[run][at[run]]
        at[run] += 1
        if same:
            least[number] = min(least[number], doc)
            counts[number] += count
        else:
            number += 1
            least.append(doc)
            counts.append(count)
        groups[run].append(number)
    overall = np.stack([least, counts], 1)
    return pa.table({"block": table.column("block"), "reply": [frozen(n, overall[g]) for n, g in zip(numbers, groups)]})


def merge_hashes(table: pa.Table) -> pa.Table:
    """For every run of a bucket: the anchors that occur more than once overall."""
    parts = [thawed(blob) for blob in table.column("run").to_pylist()]
    values, where = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    totals = np.bincount(where, np.concatenate([p[1] for p in parts])).astype(np.int64)
    replies, at, bucket = [], 0, table.column("bucket")[0].as_py()
    for own, _ in parts:
        own_totals = totals[where[at:at + len(own)]]
        at += len(own)
        replies.append(frozen(bucket, own[own_totals > 1], own_totals[own_totals > 1]))
    return pa.table({"block": table.column("block"), "reply": replies})


def merge_fingerprints(table: pa.Table) -> pa.Table:
    """For every run of a bucket: each fingerprint's smallest doc_id overall."""
    parts = [thawed(blob) for blob in table.column("run").to_pylist()]
    high, low, doc = (np.concatenate(p) for p in zip(*parts))
    order, group = grouped(high, low)
    least = np.minimum.reduceat(doc[order], np.flatnonzero(np.diff(group[order], prepend=-1)))[group]
    limits = np.cumsum([0, *[len(p[0]) for p in parts]])
    bucket = table.column("bucket")[0].as_py()
    return pa.table({"block": table.column("block"),
                     "reply": [frozen(bucket, least[a:b]) for a, b in zip(limits[:-1], limits[1:])]})


def grouped(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of fingerprints, and the number of each one's group in that order."""
    order = np.lexsort((low, high))
    new = np.zeros(len(order), np.int64)
    new[1:] = (high[order[1:]] != high[order[:-1]]) | (low[order[1:]] != low[order[:-1]])
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(new)
    return order, group


class Block:
    """Documents of one block."""

    def __init__(self, payload: bytes):
        self.ids, self.limits, self.text = thawed(payload)
        self.data = np.frombuffer(self.text, np.uint8)

    def hash_runs(self, buckets: int) -> Iterator[tuple[int, bytes]]:
        """Distinct anchors of the block with their counts, by bucket."""
        hashes, counts = np.unique(segments(self.data, self.limits).anchor, return_counts=True)
        bucket, value = hashes % np.uint64(buckets), (hashes // np.uint64(buckets)).astype(np.uint32)
        order = np.lexsort((value, bucket))
        limits = np.searchsorted(bucket[order], np.arange(buckets + 1))
        for i, (a, b) in enumerate(zip(limits[:-1], limits[1:])):
            if b > a:
                yield i, frozen(value[order[a:b]], counts[order[a:b]].astype(np.int32))

    def chosen(self, replies: list[bytes], buckets: int) -> tuple[bytes, int, int]:
        """Segments whose anchor repeats: documents, starts, ends and how often
        the anchor occurs. Also how many segments and strings these are."""
        found, buckets = segments(self.data, self.limits), np.uint64(buckets)
        keys, totals = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for bucket, values, counts in map(thawed, replies):
            keys.append(values.astype(np.uint64) * buckets + np.uint64(bucket))
            totals.append(counts)
        known, total = np.concatenate(keys), np.concatenate(totals)
        order = np.argsort(known)
        known, total = known[order], total[order]
        own = (found.anchor // buckets).astype(np.uint32).astype(np.uint64) * buckets + found.anchor % buckets
        at = np.minimum(np.searchsorted(known, own), max(len(known) - 1, 0))
        hit = np.flatnonzero(known[at] == own) if len(known) else np.zeros(0, np.int64)
        sizes = found.end[hit] - found.start[hit]
        return frozen(found.doc[hit].astype(np.int32), found.start[hit].astype(np.int32), sizes.astype(np.uint8),
                      total[at[hit]].astype(np.int32)), len(hit), int((sizes - MATCH + 1).sum())

    def choose(self, chosen: bytes) -> None:
        """Take up chosen segments: each distinct one gets its smallest doc_id
        here and its count."""
        self.doc, start, size, self.anchors = thawed(chosen)
        self.start, self.end = start.astype(np.int64), start.astype(np.int64) + size
        numbers: dict[bytes, int] = {}
        text = self.text
        self.number = np.array([numbers.setdefault(text[a:b], len(numbers)) for a, b in zip(
            self.start.tolist(), self.end.tolist())], np.int64)
        self.distinct = list(numbers)
        least = np.full(len(numbers), np.iinfo(np.int64).max)
        np.minimum.at(least, self.number, self.ids[self.doc])
        self.held = np.stack([least, np.bincount(self.number, minlength=len(numbers))], 1)

    def learn(self, replies: list[bytes]) -> None:
        """Take up what all blocks hold: settled segments are in an earlier
        document; open ones are not, though their anchor has other segments."""
        overall = np.zeros_like(self.held)
        for numbers, values in map(thawed, replies):
            overall[numbers] = values
        least, count = overall[self.number].T
        self.settled = np.flatnonzero(least < self.ids[self.doc])
        self.open = np.flatnonzero((least == self.ids[self.doc]) & (count < self.anchors))
        sizes = self.end[self.open] - self.start[self.open] - MATCH + 1
        owner = np.repeat(np.arange(len(self.open)), sizes)
        self.places = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + self.start[self.open][owner]
        self.place_doc = self.ids[self.doc[self.open]][owner]
        # hashed in a copy of the open segments alone, which is small
        pieces = b"".join([self.distinct[n] for n in self.number[self.open].tolist()])
        sums, half = byte_sums(np.frombuffer(pieces, np.uint8)), MATCH // 2
        at = np.arange(len(owner)) + (MATCH - 1) * owner
        high = range_hashes(sums, at, at + MATCH)
        low = mixed(range_hashes(sums, at, at + half) * np.uint64(BASE) + range_hashes(
            sums, at + half, at + MATCH)).astype(np.uint32)
        order, self.group = grouped(high, low)
        first = order[np.flatnonzero(np.diff(self.group[order], prepend=-1))]
        self.least = np.minimum.reduceat(self.place_doc[order], np.flatnonzero(
            np.diff(self.group[order], prepend=-1))) if len(order) else self.place_doc
        self.high, self.low = high[first], low[first]

    def fingerprint_buckets(self, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
        bucket = (self.high % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        limits = np.searchsorted(bucket[order], np.arange(buckets + 1))
        for i, (a, b) in enumerate(zip(limits[:-1], limits[1:])):
            if b > a:
                yield i, order[a:b]

    def fingerprint_runs(self, buckets: int) -> Iterator[tuple[int, bytes]]:
        """Distinct strings of open segments with their smallest doc_id here."""
        for bucket, own in self.fingerprint_buckets(buckets):
            yield bucket, frozen(self.high[own], self.low[own], self.least[own])

    def removed(self, replies: list[bytes], buckets: int) -> np.ndarray:
        """Which bytes of the block go."""
        edges, least, places = np.zeros(len(self.data) + 1, np.int64), self.least.copy(), dict(self.fingerprint_buckets(buckets))
        for bucket, values in map(thawed, replies):
            least[places[bucket]] = values
        gone = self.places[least[self.group] < self.place_doc] if len(self.places) else self.places
        for start, end in ((self.start[self.settled], self.end[self.settled]), (gone, gone + MATCH)):
            edges += np.bincount(start, minlength=len(edges)) - np.bincount(end, minlength=len(edges))
        return np.cumsum(edges[:-1]) > 0


def remove_repeats(docs: DataFrame, block_bytes: int = 4 << 20, buckets: int = 64, bucket_bytes: int = 200 << 20) -> DataFrame:
    """``doc_id, n_bytes, kept, removed`` for every row of ``docs``.

    ``kept`` holds the UTF-8 bytes of ``text`` that stay, ``removed`` the byte
    ranges that go, as ``(start, end)``. All strings are judged on the input.
    A null text is an empty one; rows that share a doc_id don't remove each
    other's text; rows without a doc_id stay whole and remove nothing.

    A task holds one block or one bucket at a time, and neither grows with the
    corpus: a block has about ``block_bytes`` of text, and each exchange has
    ``buckets`` buckets or as many more as it needs for merging one to take
    about ``bucket_bytes`` of memory.
    """
    schema = "doc_id long, n_bytes long, kept binary, removed array<struct<start:long,end:long>>"

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        number, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0

        def block() -> pa.RecordBatch:
            limits = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(t[1]) for t in texts]))])
            payload = frozen(np.concatenate(ids), limits, b"".join(t[0].tobytes() for t in texts))
            return pa.RecordBatch.from_pydict({"block": [number], "payload": [payload], "bytes": [int(limits[-1])]})

        for batch in slices(batches, "text", block_bytes // 2):
            ids.append(batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64))
            texts.append(text_bytes(batch.column("text")))
            size += len(texts[-1][0])
            if size >= block_bytes:
                yield block()
                number, ids, texts, size = number + 1, [], [], 0
        if ids:
            yield block()

    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    blocks = written_by(named.filter("doc_id is not null").mapInArrow(gather, "block long, payload binary, bytes long"), "block", "text_blocks")

    def enough(items: int | None, cost: int) -> int:
        """Buckets for an exchange of so many items."""
        return max(buckets, -(-(items or 0) * cost // bucket_bytes))

    def each(answers: list[DataFrame], work, schema: str) -> DataFrame:
        """Rows that ``work(number, block, *answers)`` makes of every block."""
        frame = blocks.select("block", "payload")
        for answer in answers:
            frame = frame.join(answer.hint("merge"), "block", "left")

        def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    number, payload, *given = (column[i].as_py() for column in batch.columns)
                    yield from work(number, Block(payload), *[g or [] for g in given])
        return frame.mapInArrow(apply, schema)

    def exchanged(answers: list[DataFrame], runs, merge, name: str) -> DataFrame:
        """Send runs to their buckets, merge them there, gather the replies by block."""
        def send(number: int, block: Block, *given) -> Iterator[pa.RecordBatch]:
            for bucket, run in runs(block, *given):
                yield pa.RecordBatch.from_pydict({"bucket": [bucket], "block": [number], "run": [run]})

        replies = each(answers, send, "bucket long, block long, run binary").groupBy("bucket").applyInArrow(
            merge, "block long, reply binary")
        return written(replies.groupBy("block").agg(F.collect_list("reply").alias(name)), name)

    def choose(number: int, block: Block, anchors: list[bytes]) -> Iterator[pa.RecordBatch]:
        blob, n_segments, n_strings = block.chosen(anchors, for_anchors)
        yield pa.RecordBatch.from_pydict({"block": [number], "chosen": [blob], "segments": [n_segments], "strings": [n_strings]})

    def segment_runs(block: Block, chosen: bytes) -> Iterator[tuple[int, bytes]]:
        block.choose(chosen)
        return sorted_runs(block.distinct, block.held, for_segments)

    def string_runs(block: Block, chosen: bytes, whole: list[bytes]) -> Iterator[tuple[int, bytes]]:
        block.choose(chosen)
        block.learn(whole)
        return block.fingerprint_runs(for_strings)

    def finish(number: int, block: Block, chosen: bytes, whole: list[bytes], single: list[bytes]) -> Iterator[pa.RecordBatch]:
        block.choose(chosen)
        block.learn(whole)
        gone, rows = block.removed(single, for_strings), []
        for doc, a, b in zip(block.ids.tolist(), block.limits[:-1].tolist(), block.limits[1:].tolist()):
            edges = np.flatnonzero(np.diff(gone[a:b].astype(np.int8), prepend=0, append=0)).reshape(-1, 2).tolist()
            rows.append({"doc_id": doc, "n_bytes": b - a, "kept": block.data[a:b][~gone[a:b]].tobytes() if edges else block.text[a:b],
                         "removed": [{"start": x, "end": y} for x, y in edges]})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("kept", pa.binary()),
            ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]))

    for_anchors = enough(blocks.agg(F.sum("bytes")).first()[0], TEXT_COST)
    anchors = exchanged([], lambda block: block.hash_runs(for_anchors), merge_hashes, "anchors")
    chosen = written(each([anchors], choose, "block long, chosen binary, segments long, strings long"), "chosen")
    n_segments, n_strings = chosen.agg(F.sum("segments"), F.sum("strings")).first()
    for_segments, for_strings = enough(n_segments, SEGMENT_COST), enough(n_strings, STRING_COST)
    chosen = chosen.select("block", "chosen")
    whole = exchanged([chosen], segment_runs, merge_segments, "whole")
    single = exchanged([chosen, whole], string_runs, merge_fingerprints, "single")
    done = each([chosen, whole, single], finish, schema)
    nameless = named.filter("doc_id is null").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.encode("text", "UTF-8").alias("kept"),
        F.array().cast("array<struct<start:long,end:long>>").alias("removed"))
    return done.unionByName(nameless)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without passages of earlier ones."""
    found = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
