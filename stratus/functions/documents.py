"""Parsing, checking and writing forecast documents and response bodies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.schema import CORRUPT_COLUMN, DOCUMENT_SCHEMA, RAW_DOCUMENT_SCHEMA

_NUMBER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "VOID"]

_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN,
                  "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def alone(text: Column | str, element: str | T.StructType, then) -> Column:
    """``then(value, bad)`` for a text read as exactly one JSON value.

    Spark's reader stops after the first value, so the text is read as the
    only element of an array: text before or after the value, a second value
    or none, quotes or numbers that JSON doesn't know all make it bad.
    """
    schema = T.StructType([T.StructField("only", T.ArrayType(element)),
                           T.StructField(CORRUPT_COLUMN, T.StringType())])
    read = F.from_json(F.concat(F.lit('{"only":['), _col(text), F.lit("]}")), schema, _PARSE_OPTIONS)

    def judge(r: Column) -> Column:
        value = F.get(r.getField("only"), 0)
        bad = (r.isNull() | r.getField(CORRUPT_COLUMN).isNotNull() | value.isNull()
               | (F.size(r.getField("only")) != 1))
        return then(value, F.coalesce(bad, F.lit(True)))
    return F.get(F.transform(F.array(read), judge), 0)


def is_object(text: Column | str) -> Column:
    """Whether the text is one complete JSON object; never null."""
    return alone(text, T.StructType([T.StructField("-", T.StringType())]), lambda value, bad: ~bad)


def _is_text(v: Column) -> Column:
    return v.isNull() | F.schema_of_variant(v).isin("STRING", "VOID")


def _is_number(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return v.isNull() | t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL")


def types_ok(raw: Column | str) -> Column:
    """Whether every text leaf of a document read with
    ``RAW_DOCUMENT_SCHEMA`` holds a JSON string (or null) and every number
    leaf a JSON number (or null). The typed reader already enforces the
    other read fields (integers, objects, arrays)."""
    r = _col(raw)

    def entry_ok(e: Column) -> Column:
        return e.isNull() | (
            _is_number(e.getField("main").getField("temp"))
            & _is_number(e.getField("wind").getField("speed"))
            & F.coalesce(F.forall(e.getField("weather"), lambda w: w.isNull() | _is_text(
                w.getField("description"))), F.lit(True)))

    return (_is_text(r.getField("city").getField("name"))
            & F.coalesce(F.forall(r.getField("list"), entry_ok), F.lit(True)))


def completed(own: T.DataType | None, default: T.DataType = DOCUMENT_SCHEMA) -> T.DataType:
    """``default`` with the number types of ``own``: whole numbers may become any
    numbers. Fields that ``own`` lacks or gives another kind keep theirs."""
    if isinstance(default, T.StructType) and isinstance(own, T.StructType):
        kinds = {f.name: f.dataType for f in own}
        return T.StructType([T.StructField(f.name, f.dataType if f.name == "dt" else completed(
            kinds.get(f.name), f.dataType)) for f in default])
    if isinstance(default, T.ArrayType) and isinstance(own, T.ArrayType):
        return T.ArrayType(completed(own.elementType, default.elementType))
    fraction = isinstance(own, (T.DecimalType, T.FloatType, T.DoubleType))
    return T.DoubleType() if fraction and isinstance(default, T.LongType) else default


def as_read(kind: T.DataType) -> T.DataType:
    """``kind`` with texts and fractions as VARIANT, whose JSON type can be checked."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, as_read(f.dataType)) for f in kind])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(as_read(kind.elementType))
    return T.VariantType() if isinstance(kind, (T.StringType, T.DoubleType)) else kind


def conforms(value: Column, kind: T.DataType) -> Column:
    """Whether a value read ``as_read`` holds the JSON types that ``kind`` asks for."""
    if isinstance(kind, T.StructType):
        checks = [conforms(value.getField(f.name), f.dataType) for f in kind if not isinstance(f.dataType, T.LongType)]
        return reduce(Column.__and__, checks, F.lit(True))
    if isinstance(kind, T.ArrayType):
        return F.coalesce(F.forall(value, lambda element: conforms(element, kind.elementType)), F.lit(True))
    return _is_text(value) if isinstance(kind, T.StringType) else _is_number(value)


def infer_document_schema(docs: DataFrame, text_col: str = "content") -> T.StructType:
    """The schema that the documents themselves follow, found in one aggregation
    over all of them; texts that aren't JSON count for nothing."""
    found = docs.agg(F.schema_of_variant_agg(F.try_parse_json(text_col))).first()[0]
    own = T.StructType.fromDDL("document " + found.replace("OBJECT<", "STRUCT<"))["document"].dataType
    return completed(own)


def text_value(v: Column) -> Column:
    """A VARIANT text leaf as a string."""
    return F.variant_get(v, "$", "string")


def number_value(v: Column) -> Column:
    """A VARIANT number leaf as a double."""
    return F.variant_get(v, "$", "double")


def with_documents(df, text_col: str, out_col: str = "doc", schema: T.StructType | None = None):
    """Add ``out_col`` (the text parsed once with ``RAW_DOCUMENT_SCHEMA``, or the
    fields of ``DOCUMENT_SCHEMA`` with the caller's number types) and ``is_corrupt``: the text is not one JSON object, or a read field has
    the wrong JSON type. Read text and number leaves with ``text_value`` /
    ``number_value``.

    The parse and the check each run inside a one-element ``inline``
    generator. The optimizer can neither push a filter beneath a generator
    nor inline a generator's output into each reference, so every text is
    parsed and checked exactly once however often the result is used.
    """
    own = None if schema is None else completed(schema)
    parsed = alone(text_col, RAW_DOCUMENT_SCHEMA if own is None else as_read(own),
                   lambda value, bad: F.struct(value.alias(out_col), bad.alias("_not_one_object")))
    raw = df.select("*", F.inline(F.array(parsed)))
    fits = types_ok(F.col(out_col)) if own is None else conforms(F.col(out_col), own)
    bad = F.col("_not_one_object") | ~F.coalesce(fits, F.lit(True))
    return raw.select("*", F.inline(F.array(F.struct(bad.alias("is_corrupt"))))).drop("_not_one_object")


def first_description(weather: Column | str) -> Column:
    """Description of the first condition; null for a null or empty array or
    a null first element. Text is kept exactly."""
    return text_value(F.get(_col(weather), 0).getField("description"))


def has_keys(text: Column | str) -> Column:
    """True when the text is one JSON object with at least one key."""
    return F.coalesce(F.size(F.json_object_keys(_col(text))) > 0, F.lit(False)) & is_object(text)


def is_usable_response(status: Column | str = "status",
                       payload: Column | str = "payload") -> Column:
    """A fetch response is usable when it succeeded (HTTP 200) and its body
    is a JSON object with at least one key. Never null."""
    return F.coalesce(_col(status) == 200, F.lit(False)) & has_keys(payload)


def pretty_json(text: Column | str) -> Column:
    """Re-serialise a JSON object as indented, multi-line text.

    The body is parsed as a map of variants, so every field survives,
    unknown ones and nulls included; the value is the same, the bytes may
    differ (key order, number spelling).
    """
    parsed = F.from_json(_col(text), "map<string, variant>")
    return F.to_json(parsed, {"pretty": "true", "ignoreNullFields": "false"})
