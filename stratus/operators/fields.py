"""Which fields and JSON types documents really hold."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null",
         int: "integer", float: "decimal"}


def _not_json(text: str) -> None:
    raise ValueError(f"{text} is not JSON")


def document_fields(text: str | None) -> Counter | None:
    """How often each (field path, JSON type) occurs in a document; None when
    the text is not one complete JSON object. Only a number's spelling counts,
    so its value is not computed."""
    try:
        document = json.loads(text or "", parse_int=lambda _: 0, parse_float=lambda _: 0.0, parse_constant=_not_json)
    except (ValueError, RecursionError):
        return None
    if not isinstance(document, dict):
        return None
    found, left = Counter(), [("", document)]
    while left:
        path, value = left.pop()
        inner = ([(f"{path}.{name}" if path else name, v) for name, v in value.items()] if isinstance(value, dict)
                 else [(f"{path}[]", v) for v in value])
        for name, v in inner:
            found[name, KINDS[type(v)]] += 1
            if isinstance(v, (dict, list)):
                left.append((name, v))
    return found


def with_fields(docs: DataFrame, text_col: str = "content") -> DataFrame:
    """``path, snapshot_name`` and the ``fields`` of each document that is one
    JSON object, as an array of path, type and occurrences."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = [document_fields(text) for text in batch.column(text_col).to_pylist()]
            rows = [None if f is None else [{"field_path": p, "json_type": t, "n": n} for (p, t), n in f.items()]
                    for f in fields]
            kind = pa.list_(pa.struct([("field_path", pa.string()), ("json_type", pa.string()), ("n", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("path"), batch.column("snapshot_name"), pa.array(rows, kind)],
                                             names=["path", "snapshot_name", "fields"])

    schema = "path string, snapshot_name string, fields array<struct<field_path string, json_type string, n long>>"
    return docs.select("path", "snapshot_name", text_col).mapInArrow(describe, schema).where("fields is not null")


def schema_inventory(documents: DataFrame) -> DataFrame:
    """Per field path and JSON type: documents that hold it, and occurrences."""
    return (documents.select(F.inline("fields")).groupBy("field_path", "json_type")
            .agg(F.count("*").alias("documents"), F.sum("n").alias("occurrences")))
