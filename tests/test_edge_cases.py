"""Hand-written documents with the odd shapes the flattening must handle,
checked against rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stratus.functions.documents import has_keys
from stratus.operators import audit, dedupe, flatten
from stratus.schema import STORE_SCHEMA

# Made up for the test: one document with a repeated time, an empty
# weather array, an entry without time or temperature and a null entry.
EDGE = """{"city": {"name": "Alpha"}, "list": [
  {"dt": 1704067200, "main": {"temp": 288.15, "pressure": 1015}, "wind": {"speed": 3.5},
   "weather": [{"description": "clear sky"}]},
  {"dt": 1704078000, "main": {"temp": 273.15, "pressure": 1013}, "wind": {"speed": 4},
   "weather": [{"description": "light rain"}, {"description": "mist"}]},
  {"dt": 1704078000, "main": {"temp": 280.0, "pressure": 1012}, "wind": {"speed": 5.25},
   "weather": [{"description": "overcast"}]},
  {"dt": 1704088800, "main": {"temp": 263.4, "pressure": 1009}, "weather": []},
  {"main": {"pressure": 1000}, "wind": {"speed": 0.0}},
  null
]}"""

NAME = "raw_weather_alpha_2024-01-01_000000.json"

EXPECTED = [
    (0, "Alpha", "2024-01-01 00:00:00", 15.0, 1015, 3.5, "clear sky"),
    (1, "Alpha", "2024-01-01 03:00:00", 0.0, 1013, 4.0, "light rain"),
    (2, "Alpha", "2024-01-01 03:00:00", 6.85, 1012, 5.25, "overcast"),
    (3, "Alpha", "2024-01-01 06:00:00", -9.75, 1009, None, None),
    (4, "Alpha", None, None, 1000, 0.0, None),
    (5, "Alpha", None, None, None, None, None),
]

# Made up for the test: documents that must be flagged corrupt or give no rows.
CORRUPT = [
    '{"city": {"name": "Beta"}, "list": [{"dt": 1704067200, "main": {"pressure": 1013.0}}]}',
    '{"city": {"name": "Beta"}, "list": [{"dt": 1704067200}',
    '{"city": {"name": "Beta"}, "list": {"dt": 1}}',
    '{"city": "Beta", "list": []}',
    '{"city": {"name": 42}, "list": [{"dt": 1704067200}]}',
    '{"city": {"name": "Beta"}, "list": [{"dt": 1704067200, "weather": [{"description": 7}]}]}',
    '{"city": {"name": "Beta"}, "list": [{"dt": 1704067200, "main": {"temp": "NaN"}}]}',
    '{"city": {"name": "Beta"}, "list": [{"dt": 1704067200, "wind": {"speed": true}}]}',
    '{"city": {"name": "Beta"}, "list": [{"dt": "1704067200"}]}',
    '{"city": {"name": "Beta"}, "list": []} trailing text',
    '{"list": []} {"list": []}',
    '{"list": []}, {"list": []}',
    '{"list": []} junk}',
    '{"list": []}}',
    "{'list': []}",
    '{"list": [{"dt": 1704067200, "main": {"temp": NaN}}]}',
    "null", "[]", " ",
]
EMPTY = ['{"city": {"name": "Gamma"}, "list": []}', '{"city": {"name": "Gamma"}}',
         '{"cod": "404", "message": "city not found"}']


def _store(spark, docs):
    t = dt.datetime(2024, 1, 2)
    rows = [(f"forecast-raw/snapshot_name={name}/part-0.json", name, t, len(c), c)
            for name, c in docs]
    return spark.createDataFrame(rows, STORE_SCHEMA)


def _rows(spark, docs):
    parsed = flatten.parse_store(_store(spark, docs))
    return flatten.flatten_forecasts(parsed)


def test_edge_document_flattens_as_worked_out(spark):
    got = _rows(spark, [(NAME, EDGE)]).orderBy("pos").collect()
    assert [(r.pos, r.city_name, r.forecast_time, r.temperature_celsius, r.pressure,
             r.wind_speed, r.description) for r in got] == EXPECTED
    assert all(r.fetched_at == dt.datetime(2024, 1, 1) for r in got)


def test_edge_document_counts_and_dedupe(spark):
    rows = _rows(spark, [(NAME, EDGE)])
    assert audit.row_count(rows).collect()[0].rows == 6
    nulls = {r.column_name: r.null_count for r in audit.null_profile(rows).collect()}
    assert nulls == {"city_name": 0, "forecast_time": 2, "temperature_celsius": 2,
                     "pressure": 1, "wind_speed": 2, "description": 3}
    kept = sorted(r.pos for r in dedupe.dedupe_forecasts(rows).collect())
    assert kept == [0, 1, 3, 4]
    inside = flatten.flatten_forecasts(flatten.parse_store(_store(spark, [(NAME, EDGE)])),
                                       first_per_time=True)
    assert sorted(r.pos for r in inside.collect()) == kept
    summary = audit.table_summary(dedupe.dedupe_forecasts(rows)).collect()[0]
    assert tuple(summary) == (4, "2024-01-01 00:00:00", "2024-01-01 06:00:00", 1)


def test_corrupt_and_empty_documents_give_no_rows(spark):
    docs = [(f"raw_weather_beta_2024-01-{i + 1:02d}_000000.json", c) for i, c in enumerate(CORRUPT)]
    docs += [(f"raw_weather_gamma_2024-01-0{i + 1}_000000.json", c) for i, c in enumerate(EMPTY)]
    parsed = flatten.parse_store(_store(spark, docs))
    flags = {r.snapshot_name: r.is_corrupt for r in parsed.select("snapshot_name", "is_corrupt").collect()}
    assert sum(flags.values()) == len(CORRUPT)
    assert flatten.flatten_forecasts(parsed).count() == 0


def test_dedupe_laws(spark):
    rows = _rows(spark, [(NAME, EDGE)]).unionByName(_rows(spark, [(NAME, EDGE)]))
    once = dedupe.dedupe_forecasts(rows)
    twice = dedupe.dedupe_forecasts(once)
    key = lambda r: (r.snapshot_name, r.pos)
    assert sorted(map(key, once.collect())) == sorted(map(key, twice.collect()))
    spread = dedupe.dedupe_forecasts(rows.repartition(5))
    assert sorted(map(key, spread.collect())) == sorted(map(key, once.collect()))


def test_empty_table_summary(spark):
    empty = _rows(spark, [(NAME, EDGE)]).where(F.lit(False))
    assert tuple(audit.table_summary(empty).collect()[0]) == (0, None, None, 0)


def test_responses_must_hold_exactly_one_object(spark):
    bad = ['{"a": 1} {"b": 2}', '{"a": 1}, {"b": 2}', '{"a": 1} junk}', "{'a': 1}", '{"a": NaN}', '{"a": 1}}',
           "{}", "null", "[]", "", None, '{"a": [1}']
    good = ['{"a": 1}', ' {"a": {"b": [1, null]}} \n']
    rows = spark.createDataFrame([(t, t in good) for t in bad + good], "payload string, good boolean")
    assert rows.where(has_keys("payload") != F.col("good")).collect() == []
