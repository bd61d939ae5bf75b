"""Stored values that a capture contradicts, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

from deliverylens.operators.differences import differences_from_capture
from deliverylens.sources.capture import latest_responses
from deliverylens.sources.store import SCHEMAS, empty_store

from .test_load_rules import NOW, capture, issue, page

DAY = dt.date(2025, 2, 3)


def test_differences(spark):
    def table(name, *rows):
        return {name: spark.createDataFrame(list(rows), SCHEMAS[name])}

    def pull(number, title):
        return (number, title, "quay", "pier", str(number), DAY, None, 1, 4, DAY, DAY, NOW)

    store = empty_store(spark).with_tables(
        **table("projects", (1, "70", "OAR", "Oar", None, NOW), (2, "71", "KEEL", "Keel", None, NOW)),
        **table("releases", (5, "v1", "One", "", DAY, 1, NOW), (6, "v2", "Two", None, DAY, 1, NOW)),
        **table("stories", (8, "s1", "OAR-1", "About OAR-1", "Task", "2025-01-01 11:00:00+01:00", "2025-01-02 00:00:00+00:00", NOW)),
        **table("pull_requests", pull(1, "Moor"), pull(2, None), pull(3, "Row")),
    )
    versions = [
        {"id": "v1", "name": "One", "released": True, "releaseDate": "2025-02-04"},
        {"id": "v2", "name": "2", "released": True, "releaseDate": "2026-02-03"},
    ]
    commits = [{"commit": {"author": {"date": "2025-02-03T01:00:00Z"}}}]
    body = {"title": "Moor!", "created_at": "2025-02-03T09:00:00Z", "closed_at": None, "changed_files": 4}
    raw = capture(
        spark,
        ("projects", "", 1, 200, [{"id": "70", "key": "OAR", "name": "Oars", "projectTypeKey": "software"}]),
        ("versions", "OAR", 1, 200, versions),
        ("issues", "v1", 1, 200, page(issue("s1", "OAR-1", ["v1"], "2025-01-01T10:00:00.730+0000"))),
        *[("pull", f"quay/pier/{number}", 1, 200, body) for number in (1, 2, 3)],
        *[("commits", f"quay/pier/{number}", 1, 200, commits) for number in (1, 2)],
        ("commits", "quay/pier/3", 1, 500, ""),
    )
    found = differences_from_capture(store, latest_responses(raw), None, dt.date(2025, 12, 31)).collect()
    assert sorted(map(tuple, found), key=str) == [
        ("projects", 1, "project_title", "Oar", "Oars"),
        ("pull_requests", 1, "pr_title", "Moor", "Moor!"),
        ("releases", 5, "release_date", "2025-02-03", "2025-02-04"),
        ("releases", 5, "release_description", "", None),
        ("stories", 8, "story_resolved", "2025-01-02 00:00:00", None),
    ]
