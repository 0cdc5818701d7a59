"""Pack tokenised documents into sequences of a fixed length.

Packing is online best-fit in bounded space: each piece goes to the open
sequence whose free space fits it most tightly. Open sequences are found
through a bitset keyed by free space; only a fixed number stay open, and the
fullest closes first. A task's memory therefore doesn't grow with its input.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.llm.tables import slices, written

#: How byte-level BPE vocabularies of this family cut a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary:
    printable Latin-1 characters for themselves, all others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class TextTokenizer:
    """Token ids of texts as little-endian 32-bit bytes.

    The file is a byte-level BPE tokenizer in JSON form whose ids follow the
    order of its merges. A text can be cut before every single space without
    changing its ids, so each word's ids are computed once and remembered.
    Texts with other white space are encoded whole, and those that may hold
    special tokens by the file's own tokenizer, which is loaded for the first of them.
    """

    def __init__(self, path: str, remembered: int = 300_000):
        import tiktoken
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token): rank for token, rank in vocabulary.items()
                 if not token.startswith("<|")}
        self.path = path
        self.encode = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.words: dict[str, bytes] = {}
        self.remembered = remembered

    @cached_property
    def exact(self):
        from tokenizers import Tokenizer
        return Tokenizer.from_file(self.path)

    def ids(self, text: str) -> bytes:
        if "<|" in text:
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if re.search(r"\s\s", text):
            return np.array(self.encode(text), "<u4").tobytes()
        first, *others = text.split(" ")
        known, parts = self.words, [np.array(self.encode(first), "<u4").tobytes()]
        for word in others:
            ids = known.get(word)
            if ids is None:
                if len(known) >= self.remembered:
                    known.clear()
                ids = known[word] = np.array(self.encode(" " + word), "<u4").tobytes()
            parts.append(ids)
        return b"".join(parts)


@lru_cache(maxsize=1)
def tokenizer(path: str) -> TextTokenizer:
    """The worker's tokenizer, which later tasks reuse."""
    return TextTokenizer(path)


Batches = Iterator[pa.RecordBatch]


def token_pieces(docs: DataFrame, tokenizer_path: str, length: int = 1024, end_id: int = 2,
                 with_ids: bool = True, then: Callable[[Batches], Batches] | None = None,
                 more: tuple[T.StructField, ...] = ()) -> DataFrame:
    """Token sequences of ``docs`` (``doc_id, text``), cut to ``length``.

    One row per piece: ``doc_id, piece, start, length, ids_crc32`` and, if
    asked for, ``ids``. Every document ends with ``end_id``; a null text is an
    empty one. Only documents longer than ``length`` are cut; all their pieces
    but the first are full. ``then`` works on the pieces in the process that made
    them and adds the columns ``more``.
    """
    schema = T.StructType([docs.schema["doc_id"], T.StructField("piece", T.IntegerType()),
                           T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
                           T.StructField("ids_crc32", T.LongType())])
    if with_ids:
        schema = schema.add("ids", T.ArrayType(T.IntegerType()))
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(tokenizer_path).ids
        for batch in slices(batches, "text"):
            rows, pieces = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = encode(text or "") + end
                at, number, size = 0, 0, (len(ids) // 4) % length or length
                while at < len(ids) // 4:
                    part = ids[4 * at:4 * (at + size)]
                    rows.append(row)
                    pieces.append((number, at, len(part) // 4, zlib.crc32(part), part))
                    at, number, size = at + size, number + 1, length
            number, at, size, crc, ids = zip(*pieces)
            columns = [batch.column("doc_id").take(pa.array(rows)), pa.array(number, pa.int32()),
                       pa.array(at, pa.int64()), pa.array(size, pa.int64()), pa.array(crc, pa.int64())]
            if with_ids:
                limits = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(limits, np.frombuffer(b"".join(ids), "<i4")))
            yield pa.RecordBatch.from_arrays(columns, names=schema.fieldNames())

    work = cut if then is None else lambda batches: then(cut(batches))
    return docs.select("doc_id", "text").mapInArrow(work, T.StructType([*schema.fields, *more]))


class OpenSequences:
    """Best-fit placement with at most ``limit`` open sequences."""

    def __init__(self, length: int, limit: int, first_id: int):
        self.length, self.limit, self.next_id = length, limit, first_id
        self.free: list[list[int]] = [[] for _ in range(length + 1)]  # sequence ids by free space
        self.bits = 0  # bit f is set if a sequence with f free places is open
        self.open = 0

    def take(self, free: int) -> int:
        """Remove an open sequence with exactly ``free`` places."""
        found = self.free[free].pop()
        if not self.free[free]:
            self.bits ^= 1 << free
        self.open -= 1
        return found

    def place(self, size: int) -> tuple[int, int]:
        """Sequence id and offset for a piece of ``size`` tokens."""
        fitting = self.bits >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            sequence = self.take(free)
        else:
            free, sequence = self.length, self.next_id
            self.next_id += 1
        left = free - size
        if left:
            self.free[left].append(sequence)
            self.bits |= 1 << left
            self.open += 1
            if self.open > self.limit:
                self.take((self.bits & -self.bits).bit_length() - 1)
        return sequence, self.length - free


PLACE = (T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()))


def placer(length: int, open_sequences: int) -> Callable[[Batches], Batches]:
    """Adds to each piece of a task where it lies."""
    def place(batches: Batches) -> Batches:
        from pyspark import TaskContext
        places = OpenSequences(length, open_sequences, TaskContext.get().partitionId() << 40)
        for batch in batches:
            found = np.array([places.place(n) for n in batch.column("length").to_pylist()], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found[:, 0]), pa.array(found[:, 1])],
                                             names=[*batch.schema.names, "sequence_id", "offset"])
    return place


def pack(pieces: DataFrame, length: int = 1024, open_sequences: int = 8192,
         pieces_per_task: int = 500_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each piece lies.

    ``pieces`` needs a column ``length`` of 1 to ``length``. Sequences have no
    gaps. Few large tasks pack, because each task leaves its last sequences
    open; their number follows the number of pieces.
    """
    pieces = written(pieces.drop("sequence_id", "offset"), "pieces")
    tasks = max(1, -(-pieces.count() // pieces_per_task))
    return pieces.repartition(tasks).mapInArrow(placer(length, open_sequences), T.StructType([*pieces.schema.fields, *PLACE]))


def packed_ids(docs: DataFrame, tokenizer_path: str, length: int = 1024, open_sequences: int = 8192) -> DataFrame:
    """Packed ``token_pieces`` with their ids. The tasks that tokenise also pack,
    so ids are neither stored in between nor moved; each task leaves a few
    sequences open."""
    return token_pieces(docs, tokenizer_path, length, then=placer(length, open_sequences), more=PLACE)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where every document's tokens lie in training sequences of 1024."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack(token_pieces(docs, path, with_ids=False))
