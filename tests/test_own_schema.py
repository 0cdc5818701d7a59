"""Documents read with number types of the caller's choice."""

from __future__ import annotations

import json

from pyspark.sql import types as T

from stratus.functions.documents import infer_document_schema
from stratus.operators import flatten
from stratus.plans import forecast_jobs
from stratus.schema import DOCUMENT_SCHEMA, FORECAST_COLUMNS
from tests.compare import normalise


def _document(pressure, **more):
    """A made-up forecast of one entry."""
    return json.dumps({"city": {"name": "Alpha"}, "list": [{
        "dt": 1704067200, "main": {"temp": 280.15, "pressure": pressure}, "wind": {"speed": 2}, "weather": []}], **more})


def test_accepted_documents_keep_their_rows(spark, data_root):
    sf = f"{data_root}/sf0.1"
    plain = forecast_jobs.flatten_forecasts(spark, sf)
    wide = forecast_jobs.flatten_with_any_pressure(spark, sf)
    assert wide.schema["pressure"].dataType == T.DoubleType()
    assert wide.drop("pressure").schema == plain.drop("pressure").schema
    both = normalise(wide.withColumn("pressure", wide.pressure.cast("long")).collect())
    old = normalise(plain.collect())
    assert not old - both
    names = {row[6] for row in old}
    more = [row for row in both - old]
    assert more and not names & {row[6] for row in more}


def test_any_number_is_a_pressure_but_no_text(spark):
    texts = [_document(1013), _document(1013.0), _document(1.013e3), _document("1013"), _document(None), "{", None]
    docs = spark.createDataFrame([(f"{i}.json", t) for i, t in enumerate(texts)], "snapshot_name string, content string")
    parsed = flatten.parse_store(docs, schema=forecast_jobs.ANY_PRESSURE)
    found = {r.snapshot_name[0]: r.pressure for r in flatten.flatten_forecasts(parsed).collect()}
    assert found == {"0": 1013.0, "1": 1013.0, "2": 1013.0, "4": None}


def test_schema_follows_the_documents(spark):
    def inferred(*texts):
        return infer_document_schema(spark.createDataFrame([(t,) for t in texts], "content string"))

    pressure = lambda schema: schema["list"].dataType.elementType["main"].dataType["pressure"].dataType
    assert inferred(_document(1013), "{", None) == DOCUMENT_SCHEMA
    assert pressure(inferred(_document(1013), _document(1013.5, **{"odd name": [], "a.b": 1}))) == T.DoubleType()
    assert inferred(_document(1013), _document("1013")) == inferred(None) == DOCUMENT_SCHEMA


def test_job_infers_a_missing_schema(spark, data_root):
    rows = forecast_jobs.flatten_with_schema(spark, f"{data_root}/sf0.001")
    assert rows.columns[:6] == FORECAST_COLUMNS and rows.count() > 0
