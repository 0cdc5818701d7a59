"""Fetch-log jobs against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import json

import pytest

from stratus.plans import fetch_jobs as jobs
from stratus.plans import fetch_sql as sql
from tests.compare import assert_same_rows

CASES = [
    (jobs.request_url, sql.REQUEST_URL),
    (jobs.drop_empty_payloads, sql.DROP_EMPTY_PAYLOADS),
    (jobs.snapshot_name, sql.SNAPSHOT_NAME),
    (jobs.parse_payloads, sql.PARSE_PAYLOADS),
    (jobs.redact_fetch_errors, sql.REDACT_FETCH_ERRORS),
    (jobs.fetch_failure_report, sql.FETCH_FAILURE_REPORT),
    (jobs.fetch_outage_periods, sql.FETCH_OUTAGE_PERIODS),
    (jobs.duplicate_city_requests, sql.DUPLICATE_CITY_REQUESTS),
    (jobs.city_name_mismatch, sql.CITY_NAME_MISMATCH),
    (jobs.cities_never_fetched, sql.CITIES_NEVER_FETCHED),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_small, duck_small, job, reference):
    assert assert_same_rows(job(spark, sf_small), duck_small, reference) > 0


def test_serialized_documents_round_trip(spark, sf_small, duck_small):
    got = jobs.serialize_payloads(spark, sf_small).collect()
    usable = duck_small.execute(
        f"SELECT city, fetched_at, payload FROM fetch_responses WHERE {sql.USABLE}").fetchall()
    assert len(got) == len(usable) > 0
    # Numbers compare by value: 286.0 may come back spelled 286.
    def canon(text):
        return json.dumps(json.loads(text, parse_int=float), sort_keys=True)
    want = sorted(canon(p) for _, _, p in usable)
    have = sorted(canon(r.document) for r in got)
    assert have == want
    assert all("\n" in r.document for r in got)


def test_no_secret_survives_redaction(spark, sf_small, duck_small):
    import re
    keys = set()
    for (e,) in duck_small.execute("SELECT error FROM fetch_responses WHERE error IS NOT NULL").fetchall():
        keys.update(re.findall(r"[0-9a-f]{32}", e))
    assert keys
    for r in jobs.redact_fetch_errors(spark, sf_small).collect():
        assert not any(k in r.error for k in keys)
