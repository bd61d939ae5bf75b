"""Requests to repeat and stubs that stay pending, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from deliverylens.operators.refetch import requests_to_fetch_again, stale_stub_pull_requests
from deliverylens.sources.capture import latest_responses
from deliverylens.sources.store import SCHEMAS, empty_store

from .test_load_rules import NOW, capture, issue, page

BELIEVED = {"detail": [{"pullRequests": []}]}


def test_requests_to_fetch_again(spark):
    raw = capture(
        spark,
        ("versions", "A", 1, 200, []),
        ("versions", "B", 1, 502, ""),
        ("commits", "o/r/1", 1, 200, "[{"),
        ("commits", "o/r/1", 2, 500, ""),
        ("pull", "o/r/1", 1, 404, ""),
        ("pull", "o/r/2", 1, 503, ""),
        ("dev_status", "s1", 1, 500, ""),
        ("dev_status", "s1", 2, 200, BELIEVED),
        ("dev_status", "s2", 1, 500, ""),
        ("dev_status", "s3", 1, 200, {"detail": []}),
        ("issues", "v1", 1, 200, page(issue("s1", "K-1", ["v1"]))),
        ("issues", "v2", 1, 200, page(issue("s1", "K-1", ["v2"]), last=False)),
        ("issues", "v3", 2, 200, page()),
        ("projects", "", 1, 500, ""),
    )
    found = requests_to_fetch_again(latest_responses(raw)).collect()
    assert sorted((r.endpoint, r.request_key, r.failed_responses) for r in found) == [
        ("commits", "o/r/1", 2),
        ("dev_status", "s2", 1),
        ("issues", "v2", 0),
        ("issues", "v3", 0),
        ("pull", "o/r/2", 1),
        ("versions", "B", 1),
    ]


def test_stale_stubs(spark):
    stubs = [(n, None, "o", "r", str(n), None, None, None, None, None, None, NOW) for n in range(1, 6)]
    store = empty_store(spark).with_tables(pull_requests=spark.createDataFrame(stubs, SCHEMAS["pull_requests"]))
    earlier = NOW - dt.timedelta(days=9)
    log = [(1, 500, earlier), (1, 500, earlier), (1, 502, earlier), (2, 500, earlier), (3, 429, earlier), (5, 200, earlier)]
    lookups = spark.createDataFrame(log, "pr_id long, status int, looked_up_at timestamp")
    raw = capture(spark, ("pull", "o/r/1", 1, 503, ""), ("pull", "o/r/2", 1, 404, ""), ("pull", "o/r/3", 1, 500, ""))
    found = stale_stub_pull_requests(store, lookups, raw).collect()
    assert [tuple(r) for r in found] == [(1, "o", "r", "1", 3, earlier, NOW, 503)]
