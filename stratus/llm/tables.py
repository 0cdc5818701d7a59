"""Intermediate tables in the session's shared folder, and row batching."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stratus.session import fresh_folder


#: Bytes of rows that Spark sends to a Python worker at once.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

_lists: list[list[str]] = []


@contextmanager
def noted_tables(paths: list[str]) -> Iterator[None]:
    """Add to ``paths`` the folders that ``written`` makes meanwhile."""
    _lists.append(paths)
    try:
        yield
    finally:
        _lists.pop()


def delete_tables(spark: SparkSession, paths: list[str]) -> None:
    """Delete noted tables, once no result that reads them is still to be computed."""
    while paths:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(paths.pop())
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def limit_batches(spark: SparkSession, limit: int = 1 << 22) -> None:
    """Send rows to Python workers in batches of about ``limit`` bytes, unless the
    session has its own limit. By default a batch holds 10,000 rows, however long
    their texts are, both in the executor and in the worker."""
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, str(limit))


def written(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to the shared folder and read it back.

    This cuts the lineage, survives lost executors, and gives Catalyst the
    table's true size, so that it broadcasts small tables by itself.
    """
    spark = frame.sparkSession
    path = fresh_folder(spark, name)
    for paths in _lists:
        paths.append(path)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def written_by(frame: DataFrame, key: str, name: str) -> DataFrame:
    """Like ``written``, but stored in buckets by ``key``: joins on it move only
    the other side. The table is registered in the session's catalog."""
    spark = frame.sparkSession
    path = fresh_folder(spark, name)
    table = path.rpartition("/")[2].replace("-", "_")
    frame.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key).option("path", path).saveAsTable(table)
    return spark.table(table)


def slices(batches: Iterator[pa.RecordBatch], column: str,
           limit: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts in ``column`` of each piece hold
    about ``limit`` bytes; a longer text is a piece of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(column)
        sizes = np.diff(np.frombuffer(texts.buffers()[1], np.int32)[
            texts.offset:texts.offset + len(texts) + 1])
        total = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(sizes):
            done = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, done + limit, "right")))
            yield batch.slice(start, end - start)
            start = end
