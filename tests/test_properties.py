"""Property tests: random documents flattened by the jobs against a
brute-force flattener written directly from the rules."""

from __future__ import annotations

import datetime as dt
import json
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stratus.operators import dedupe, flatten
from stratus.schema import STORE_SCHEMA

texts = st.text(alphabet="abcXYZ é", min_size=0, max_size=6)
ints = st.integers(min_value=0, max_value=2_000_000_000)
temps = st.one_of(st.integers(150, 350), st.decimals(150, 350, places=2).map(float))


def obj(**fields):
    return st.fixed_dictionaries({}, optional=fields)


condition = st.one_of(st.none(), obj(description=st.one_of(st.none(), texts)))
entry = st.one_of(st.none(), obj(
    dt=st.one_of(st.none(), st.sampled_from([1704067200, 1704078000, 1704088800]), ints),
    main=st.one_of(st.none(), obj(temp=st.one_of(st.none(), temps),
                                  pressure=st.one_of(st.none(), st.integers(900, 1100)))),
    wind=st.one_of(st.none(), obj(speed=st.one_of(st.none(), st.integers(0, 30),
                                                  st.floats(0, 30, allow_nan=False)))),
    weather=st.one_of(st.none(), st.lists(condition, max_size=3))))
document = obj(city=st.one_of(st.none(), obj(name=st.one_of(st.none(), texts))),
               list=st.one_of(st.none(), st.lists(entry, max_size=6)))


def _get(d, *path):
    for p in path:
        if not isinstance(d, dict) or d.get(p) is None:
            return None
        d = d[p]
    return d


def brute_force(doc):
    """Rows as (pos, city, time, celsius, pressure, wind, description)."""
    rows = []
    for pos, e in enumerate(doc.get("list") or []):
        t = _get(e, "dt")
        temp = _get(e, "main", "temp")
        weather = _get(e, "weather") or []
        first = weather[0] if weather else None
        rows.append((
            pos, _get(doc, "city", "name"),
            None if t is None else dt.datetime.fromtimestamp(t, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S"),
            None if temp is None else float(Decimal(repr(float(temp) - 273.15)).quantize(
                Decimal("0.01"), rounding=ROUND_HALF_UP)),
            _get(e, "main", "pressure"),
            None if _get(e, "wind", "speed") is None else float(_get(e, "wind", "speed")),
            _get(first, "description")))
    return rows


def _store(spark, docs):
    when = dt.datetime(2024, 1, 2)
    rows = [(f"p/{i}", f"raw_weather_x_2024-01-01_{i:06d}.json", when, 0, json.dumps(d))
            for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, STORE_SCHEMA)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(document, min_size=1, max_size=8))
def test_flatten_matches_brute_force(spark, docs):
    parsed = flatten.parse_store(_store(spark, docs))
    got = flatten.flatten_forecasts(parsed).collect()
    have = sorted((r.snapshot_name, r.pos, r.city_name, r.forecast_time, r.temperature_celsius,
                   r.pressure, r.wind_speed, r.description) for r in got)
    want = sorted((f"raw_weather_x_2024-01-01_{i:06d}.json", *row)
                  for i, d in enumerate(docs) for row in brute_force(d))
    assert have == want
    # Deduplicating inside documents equals the shuffle-based deduplication.
    inside = flatten.flatten_forecasts(parsed, first_per_time=True)
    shuffled = dedupe.dedupe_forecasts(flatten.flatten_forecasts(parsed))
    key = lambda r: (r.snapshot_name, r.pos)
    assert sorted(map(key, inside.collect())) == sorted(map(key, shuffled.collect()))
