"""Helpers for operators on embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Not null, not zero, and without null or non-finite components."""
    plain = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(plain & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Equally long vectors as rows of a matrix in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    n = len(vectors)
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(n, -1 if n else 0)


def units(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; scaled by their largest component first, so
    that very large or small ones keep their direction."""
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def sampled(vectors: DataFrame, column: str, total: int, limit: int) -> np.ndarray:
    """About ``limit`` of ``total`` distinct vectors, drawn by a hash, as unit rows."""
    share = min(1.0, limit / max(total, 1))
    drawn = vectors.filter(F.pmod(F.xxhash64(column), F.lit(1 << 30)) <= F.lit(int(share * (1 << 30))))
    rows = np.array([r[0] for r in drawn.select(column).distinct().collect()], np.float64)
    return units(rows[np.lexsort(rows.T[:2])]) if len(rows) else rows.reshape(0, 0)


def nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(1) - 2 * rows @ centres.T).argmin(1)


def centres_of(rows: np.ndarray, count: int, rounds: int = 12, seed: int = 3) -> np.ndarray:
    """``count`` k-means centres of ``rows``, or fewer if there are fewer rows."""
    random = np.random.default_rng(seed)
    centres = rows[random.permutation(len(rows))[:count]].copy()
    for _ in range(rounds):
        own = nearest(rows, centres)
        sums, sizes = np.zeros_like(centres), np.bincount(own, minlength=len(centres))
        np.add.at(sums, own, rows)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres
