"""Vectorised words and word hashes of whole record batches.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. All functions work on the UTF-8 bytes of many texts
at once, so no Python code runs per word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
#: Everything but letters; bytes of letters beyond ASCII start at 0x80.
NO_LETTERS = np.ones(256, bool)
NO_LETTERS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = False
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


@dataclass
class Words:
    """Words of a batch of texts: byte ranges, and where each text's begin."""

    data: np.ndarray     # bytes of all texts, A-Z in lower case
    starts: np.ndarray   # first byte of each word
    ends: np.ndarray     # byte after each word
    first: np.ndarray    # per text, its first word; one more entry than texts


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and their limits; a null text has no bytes."""
    limits = np.frombuffer(texts.buffers()[1], np.int32)[
        texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), limits * 0
    data = np.frombuffer(texts.buffers()[2], np.uint8)[limits[0]:limits[-1]]
    return data, limits - limits[0]


def split_words(texts: pa.Array, gaps: np.ndarray = SPACES) -> Words:
    """Words of all texts; ``gaps`` tells of each byte whether it parts words."""
    raw, limits = text_bytes(texts)
    data = LOWER[raw]
    solid = ~gaps[data]
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    inner = limits[(limits > 0) & (limits < len(data))]
    opens[inner] = solid[inner]
    closes[inner - 1] = solid[inner - 1]
    starts = np.flatnonzero(opens)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, limits))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of BASE and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        size = 1 << int(n - 1).bit_length()
        for i, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def byte_sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``range_hashes`` takes the hash of any range."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data) + 1)[0][:-1], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mixed((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def word_hashes(words: Words) -> np.ndarray:
    return range_hashes(byte_sums(words.data), words.starts, words.ends)


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each text's begin.

    A text of one to ``size - 1`` words has its whole word sequence as its one
    shingle; a text without words has none.
    """
    hashes = word_hashes(words)
    counts = np.diff(words.first)
    many = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(many)])
    owner = np.repeat(np.arange(len(counts)), many)
    at = np.arange(first[-1]) - first[owner] + words.first[owner]
    out = np.minimum(counts, size)[owner].astype(np.uint64)
    for i in range(size):
        inside = at + i < words.first[owner + 1]
        word = np.where(inside, hashes[np.minimum(at + i, max(len(hashes) - 1, 0))], np.uint64(0)) if len(hashes) else out
        out = mixed(out * np.uint64(BASE) + word)
    return out, first


def hash_of(word: str) -> int:
    """The hash that ``word_hashes`` gives this lower-case word."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(range_hashes(byte_sums(data), np.array([0]), np.array([len(data)]))[0])


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over the words of each text."""
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[first[1:]] - sums[first[:-1]]
