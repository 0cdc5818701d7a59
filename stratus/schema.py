"""Declared schemas for forecast documents and the tables built from them.

Documents are always read with a declared schema instead of an inferred
one: inference costs an extra pass, drifts between runs (whole numbers
become integers, empty arrays become strings) and cannot tell a mistyped
document from a good one. Text and number leaves of ``RAW_DOCUMENT_SCHEMA``
are VARIANT so that their JSON types can be checked. Fields only reported
(``city.id``, ``weather[].id`` and ``weather[].main``) are declared as
strings so that they never make a document corrupt; numbers among them are
cast later.
"""

from __future__ import annotations

from pyspark.sql import types as T

CORRUPT_COLUMN = "_corrupt_record"

CITY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
])

# The reader's view of a document: leaves whose JSON type Spark's typed
# reader cannot enforce (text fields accept numbers, number fields accept
# quoted "NaN") are read as VARIANT and checked, then cast.
RAW_CONDITION = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("main", T.StringType()),
    T.StructField("description", T.VariantType()),
])

RAW_ENTRY = T.StructType([
    T.StructField("dt", T.LongType()),
    T.StructField("main", T.StructType([
        T.StructField("temp", T.VariantType()),
        T.StructField("pressure", T.LongType()),
    ])),
    T.StructField("wind", T.StructType([T.StructField("speed", T.VariantType())])),
    T.StructField("weather", T.ArrayType(RAW_CONDITION)),
])

RAW_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("city", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("name", T.VariantType()),
    ])),
    T.StructField("list", T.ArrayType(RAW_ENTRY)),
])

#: What flattening reads of a document, in plain types. Callers can read it with
#: others, for instance pressures with decimals.
DOCUMENT_SCHEMA = T.StructType([
    T.StructField("city", T.StructType([T.StructField("name", T.StringType())])),
    T.StructField("list", T.ArrayType(T.StructType([
        T.StructField("dt", T.LongType()),
        T.StructField("main", T.StructType([
            T.StructField("temp", T.DoubleType()),
            T.StructField("pressure", T.LongType()),
        ])),
        T.StructField("wind", T.StructType([T.StructField("speed", T.DoubleType())])),
        T.StructField("weather", T.ArrayType(T.StructType([T.StructField("description", T.StringType())]))),
    ]))),
])

FORECAST_COLUMNS = [
    "city_name", "forecast_time", "temperature_celsius", "pressure",
    "wind_speed", "description",
]
LINEAGE_COLUMNS = ["snapshot_name", "fetched_at", "pos"]
FORECAST_ROW_COLUMNS = FORECAST_COLUMNS + LINEAGE_COLUMNS

FORECAST_ROW_SCHEMA = T.StructType([
    T.StructField("city_name", T.StringType()),
    T.StructField("forecast_time", T.StringType()),
    T.StructField("temperature_celsius", T.DoubleType()),
    T.StructField("pressure", T.LongType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("description", T.StringType()),
    T.StructField("snapshot_name", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("pos", T.IntegerType()),
])

STORE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("snapshot_name", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.StringType()),
])

RESPONSE_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("payload", T.StringType()),
    T.StructField("error", T.StringType()),
])
