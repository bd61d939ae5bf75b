"""Extractors on small hand-built captures: project types, released versions,
requested fix versions, lookup ranks, URL rules and commit paging."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from deliverylens.operators import extract, responses
from deliverylens.sources.capture import CAPTURE_SCHEMA, latest_responses

T0 = dt.datetime(2024, 1, 5, 12, 0)


def capture(spark, rows):
    """(endpoint, request_key, seq, status, body, minutes after T0) as latest responses."""
    # Made-up API responses for the test.
    full = [
        (e, k, s, st, b if isinstance(b, str) or b is None else json.dumps(b), T0 + dt.timedelta(minutes=m))
        for e, k, s, st, b, m in rows
    ]
    return latest_responses(spark.createDataFrame(full, CAPTURE_SCHEMA))


def test_software_projects_only_sorted_and_required(spark):
    body = [
        {"id": "1", "key": "B", "name": "Beta", "projectTypeKey": "software"},
        {"id": "2", "key": "A", "name": "Alpha", "projectTypeKey": "software"},
        {"id": "3", "key": "H", "name": "Help", "projectTypeKey": "service_desk"},
    ]
    got = extract.extract_projects(capture(spark, [("projects", "", 1, 200, body, 0)]))
    assert sorted(r.project_key for r in got.collect()) == ["A", "B"]
    with pytest.raises(extract.NothingToLoad):
        extract.extract_projects(capture(spark, [("projects", "", 1, 200, body[2:], 0)]))


def test_released_versions_in_range(spark):
    projects = [{"id": "1", "key": "P", "name": "P", "projectTypeKey": "software"}]
    versions = [
        {"id": "v1", "name": "1", "releaseDate": "2023-05-01", "released": True},
        {"id": "v2", "name": "2", "releaseDate": "2023-06-01T00:00:00Z", "released": True, "description": "d"},
        {"id": "v3", "name": "3", "releaseDate": "2023-07-01", "released": False},
        {"id": "v4", "name": "4", "releaseDate": "2024-07-01", "released": True},
        {"id": "v5", "name": "5", "released": True},
        {"id": "v6", "name": "6", "releaseDate": "2023-08-01"},
    ]
    latest = capture(
        spark,
        [("projects", "", 1, 200, projects, 0), ("versions", "P", 1, 200, versions, 0), ("versions", "Q", 1, 200, versions, 0)],
    )
    got = extract.extract_releases(latest, dt.date(2023, 1, 1), dt.date(2023, 12, 31)).collect()
    assert sorted((r.release_internal_id, r.release_description, r.project_key) for r in got) == [
        ("v1", None, "P"),
        ("v2", "d", "P"),
    ]


def _issue(iid, key, kind, fix, resolved="2024-01-03T10:00:00.000-0500"):
    return {
        "id": iid,
        "key": key,
        "fields": {
            "summary": f"{key} title",
            "issuetype": {"name": kind},
            "created": "2024-01-02T23:30:00.000-0500",
            "resolutiondate": resolved,
            "fixVersions": [{"id": f} for f in fix],
        },
    }


def test_one_story_row_per_requested_release(spark):
    page_a = {"isLast": True, "issues": [_issue("1", "S-1", "Story", ["a", "b"]), _issue("2", "S-2", "Bug", ["a"], None)]}
    page_b = {"isLast": True, "issues": [_issue("1", "S-1", "Story", ["a", "b"]), _issue("3", "E-1", "Epic", ["b"])]}
    latest = capture(spark, [("issues", "a", 1, 200, page_a, 0), ("issues", "b", 1, 200, page_b, 0)])
    rows = extract.extract_stories(latest).collect()
    assert sorted((r.release_internal_id, r.story_key) for r in rows) == [("a", "S-1"), ("a", "S-2"), ("b", "S-1")]
    s1 = next(r for r in rows if r.story_key == "S-1")
    # 23:30 at UTC-5 is 04:30 UTC the next day; the written resolution day stays local.
    assert s1.story_created == dt.datetime(2024, 1, 3, 4, 30)
    assert s1.story_resolved_local == dt.date(2024, 1, 3)
    assert next(r for r in rows if r.story_key == "S-2").story_resolved is None


def _links(*urls):
    return {"detail": [{"pullRequests": [{"url": u, "status": "MERGED"} for u in urls]}]}


def test_failed_first_lookup_falls_back_to_the_next_rank(spark):
    latest = capture(
        spark,
        [
            ("dev_status", "s1", 1, 500, "Internal Server Error", 0),
            ("dev_status", "s1", 2, 200, _links("https://github.com/o/r/pull/7"), 0),
            ("dev_status", "s2", 1, 200, {"detail": []}, 0),
            ("dev_status", "s2", 2, 404, None, 0),
            ("dev_status", "s3", 1, 200, '{"detail": [', 0),
        ],
    )
    chosen = {r.story_internal_id: r.chosen_seq for r in extract.choose_link_responses(latest).collect()}
    assert chosen == {"s1": 2, "s2": None, "s3": None}
    links = {
        r.story_internal_id: [tuple(p) for p in r.pull_requests]
        for r in extract.extract_story_links(extract.choose_link_responses(latest)).collect()
    }
    assert links == {"s1": [("o", "r", "7")], "s2": [], "s3": []}


def test_only_pull_request_urls_count(spark):
    body = _links(
        "https://github.com/o/r/pull/abc12",
        "https://github.com//o/r/pull/12?x=1",
        "https://github.com/o/r/issues/3",
        "https://github.com/o/r/pull/5/files",
        "not a url",
    )
    latest = capture(spark, [("dev_status", "s1", 1, 200, body, 0)])
    row = extract.extract_story_links(extract.choose_link_responses(latest)).first()
    assert [tuple(p) for p in row.pull_requests] == [("o", "r", "12"), ("o", "r", "5")]


def _commit(author=None, committer=None):
    return {"commit": {"author": {"date": author}, "committer": {"date": committer}}}


def test_commit_pages_roll_up_until_the_first_failed_page(spark):
    latest = capture(
        spark,
        [
            ("commits", "quay/pier/61", 1, 200, [_commit("2025-04-30T23:59:59Z")], 0),
            ("commits", "quay/pier/61", 2, 200, [_commit(None, "2025-03-02T08:00:00Z"), _commit("2025-04-11T08:00:00Z")], 0),
            ("commits", "quay/pier/61", 3, 200, [_commit("2025-05-06T12:30:00Z"), _commit("", "")], 0),
            ("commits", "quay/pier/62", 1, 200, [_commit("2025-07-19T00:00:00Z")], 0),
            ("commits", "quay/pier/62", 2, 503, None, 0),
            ("commits", "quay/pier/62", 3, 200, [_commit("2025-08-20T00:00:00Z")], 0),
            ("commits", "quay/pier/63", 1, 404, "gone", 0),
            ("commits", "quay/pier/64", 1, 200, [_commit(None, None)], 0),
        ],
    )
    got = {r.request_key[-2:]: (r.commit_count, r.earliest_commit_date, r.latest_commit_date) for r in extract.summarize_commits(latest).collect()}
    assert got == {
        "61": (5, dt.date(2025, 3, 2), dt.date(2025, 5, 6)),
        "62": (1, dt.date(2025, 7, 19), dt.date(2025, 7, 19)),
        "63": (0, None, None),
        "64": (1, None, None),
    }


def test_pull_details_and_not_found(spark):
    pull = {"number": 1, "title": "Fix", "created_at": "2023-01-05T10:00:00Z", "closed_at": None}
    latest = capture(
        spark,
        [
            ("pull", "o/r/1", 1, 200, pull, 0),
            ("commits", "o/r/1", 1, 404, None, 0),
            ("pull", "o/r/2", 1, 404, None, 0),
            ("pull", "o/r/3", 1, 502, None, 0),
            ("pull", "o/r/3", 1, 200, dict(pull, changed_files=4), 5),
        ],
    )
    details = {r.pr_number: r for r in extract.extract_pr_details(latest).collect()}
    assert set(details) == {"1", "3"}
    assert (details["1"].pr_open, details["1"].pr_close, details["1"].commit_count) == (dt.date(2023, 1, 5), None, 0)
    assert details["1"].changed_files_count is None and details["3"].changed_files_count == 4
    assert [tuple(r) for r in extract.pull_requests_not_found(latest).collect()] == [("o", "r", "2")]


def test_classification_and_abort(spark):
    latest = capture(
        spark,
        [
            ("projects", "", 1, 200, [], 0),
            ("issues", "a", 1, 500, None, 0),
            ("versions", "P", 1, 503, None, 0),
            ("pull", "o/r/1", 1, 404, None, 0),
            ("dev_status", "s", 1, 200, {"detail": []}, 0),
            ("commits", "o/r/1", 1, 429, None, 0),
            ("weird", "x", 1, 200, "{}", 0),
        ],
    )
    got = {(r.endpoint, r.request_key): r.action for r in responses.classify_responses(latest).collect()}
    assert got == {
        ("projects", ""): "use",
        ("issues", "a"): "abort",
        ("versions", "P"): "skip",
        ("pull", "o/r/1"): "not_found",
        ("dev_status", "s"): "empty",
        ("commits", "o/r/1"): "abort",
        ("weird", "x"): "skip",
    }
    with pytest.raises(responses.CaptureAborted):
        responses.check_no_abort(latest)


def test_a_load_on_a_capture_with_an_abort_writes_nothing(spark, tmp_path, odd_dir):
    from deliverylens import jobs
    from deliverylens.sources.store import TABLE_NAMES, table_path

    # Made-up capture for the test: the project list answered 429 (rate-limited).
    folder = tmp_path / "store"
    folder.mkdir()
    for name in TABLE_NAMES:
        spark.read.parquet(table_path(odd_dir, name)).write.parquet(table_path(str(folder), name))
    capture(spark, [("projects", "", 1, 429, None, 0)]).write.parquet(str(folder / "api_responses.parquet"))
    before = sorted(p.name for p in folder.iterdir())
    with pytest.raises(responses.CaptureAborted):
        jobs.load_projects(spark, str(folder))
    assert sorted(p.name for p in folder.iterdir()) == before
