"""Which bodies count as readable, which rows win, and which releases stay open.

All captures and stores are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from deliverylens import jobs
from deliverylens.functions.bodies import json_kind
from deliverylens.operators import extract, load
from deliverylens.operators.responses import aborts, quarantine_responses
from deliverylens.plans import build
from deliverylens.sources.capture import CAPTURE_SCHEMA, latest_responses, latest_statuses, read_capture
from deliverylens.sources.store import SCHEMAS, empty_store
from pyspark.sql import functions as F

NOW = dt.datetime(2025, 3, 3, 3, 3)


def capture(spark, *rows):
    full = [(*row[:4], row[4] if isinstance(row[4], str) else json.dumps(row[4]), NOW) for row in rows]
    return spark.createDataFrame(full, CAPTURE_SCHEMA)


def issue(number, key, releases, created="2025-01-01T10:00:00.000+0000"):
    fields = {
        "summary": f"About {key}",
        "issuetype": {"name": "Task"},
        "created": created,
        "resolutiondate": None,
        "fixVersions": [{"id": release} for release in releases],
    }
    return {"id": number, "key": key, "fields": fields}


def page(*issues, last=True):
    return {"startAt": 0, "maxResults": 50, "isLast": last, "issues": list(issues)}


@pytest.mark.parametrize(
    ("body", "kind"),
    [
        ('{"a": 1, "a": 2}', "object"),
        (' [1, {"b": null}]\n', "array"),
        ("17", "scalar"),
        ("null", "scalar"),
        ('{"a": [1, 2', None),
        ("[1, 2", None),
        ('{"a": 1} x', None),
        ('[{"a": 1}] [1]', None),
        ('{"a": 1} {"x": 1}', None),
        ("[1],[2]", None),
        ("[1]] [ [2]", None),
        ('[1],"end":1', None),
        ('{"a": 1}} {"b": {"c": 2}', None),
        ('{"end": 2}', "object"),
        ("[]", "array"),
        ('"text"', "scalar"),
        ("<html>", None),
        ("", None),
        (None, None),
    ],
)
def test_kind_of_a_body(spark, body, kind):
    assert spark.createDataFrame([(body,)], "body string").select(json_kind(F.col("body"))).first()[0] == kind


def test_large_bodies_are_read(spark):
    large = spark.range(1).select(F.expr("concat('[', repeat('12345678901234567890,', 1000000), '1]')").alias("body"))
    assert large.select(json_kind(F.col("body"))).first()[0] == "array"


def test_a_lookup_with_a_repeated_key_is_believed(spark):
    url = "https://github.com/quay/pier/pull/7"
    body = '{"errors": [], "errors": [], "detail": [{"pullRequests": [{"url": "%s"}]}]}' % url
    latest = latest_responses(capture(spark, ("dev_status", "s1", 1, 200, body)))
    links = extract.extract_story_links(extract.choose_link_responses(latest)).first()
    assert [tuple(found) for found in links.pull_requests] == [("quay", "pier", "7")]
    assert quarantine_responses(latest).count() == 0


def test_aborts_and_the_capture_instant_are_found_without_bodies(spark, tmp_path):
    path = str(tmp_path / "capture")
    capture(spark, ("issues", "v1", 1, 500, ""), ("pull", "o/r/1", 1, 404, "")).write.parquet(path)
    raw = read_capture(spark, path)
    found = aborts(latest_statuses(raw))
    assert [r.request_key for r in found.collect()] == ["v1"]
    for narrow in (found, raw.agg(F.max("captured_at"))):
        assert "body" not in narrow._jdf.queryExecution().executedPlan().toString().split("ReadSchema")[1]
    assert build.capture_instant(raw) == NOW


def test_projects_that_tie_are_stored_once(spark):
    batch = spark.createDataFrame(
        [("1", "B", "Same", "software"), ("1", "A", "Same", "software"), ("2", "A", "Same", "software")],
        "project_internal_id string, project_key string, project_title string, project_type string",
    )
    stored = load.load_projects(empty_store(spark), batch, NOW).projects.collect()
    assert [(r.project_internal_id, r.project_key) for r in stored] == [("1", "A")]


def test_one_instant_written_in_two_offsets_is_one_story(spark):
    listing = page(
        issue("s1", "K-1", ["v1"], "2025-01-01T10:00:00.000+0000"), issue("s1", "K-1", ["v1"], "2025-01-01T12:00:00.000+0200")
    )
    latest = latest_responses(capture(spark, ("issues", "v1", 1, 200, listing)))
    batch = load.story_batch(extract.with_story_times(extract.story_rows(latest)))
    stored = load.load_stories(empty_store(spark), batch, NOW).stories.collect()
    assert [(r.story_key, r.story_created) for r in stored] == [("K-1", "2025-01-01 10:00:00+00:00")]


def store_with_releases(spark, *names):
    releases = [(n, name, name, None, dt.date(2025, 1, 31), 1, NOW) for n, name in enumerate(names, 1)]
    projects = [(1, "p", "K", "K", "software", NOW)]
    return empty_store(spark).with_tables(
        releases=spark.createDataFrame(releases, SCHEMAS["releases"]),
        projects=spark.createDataFrame(projects, SCHEMAS["projects"]),
    )


def test_stories_link_by_internal_id(spark):
    """A story that took over another one's key is linked as itself."""
    stories = [(7, "s1", "K-2", "t", "Task", "2025-01-01 10:00:00+00:00", None, NOW)]
    stories += [(8, "s2", "K-1", "t", "Task", "2025-01-01 10:00:00+00:00", None, NOW)]
    store = store_with_releases(spark, "v1", "v2").with_tables(stories=spark.createDataFrame(stories, SCHEMAS["stories"]))
    listings = [("issues", "v1", 1, 200, page(issue("s1", "K-1", ["v1"]))), ("issues", "v2", 1, 200, page(issue("s2", "K-2", ["v2"])))]
    batch = load.story_batch(extract.with_story_times(extract.story_rows(latest_responses(capture(spark, *listings)))))
    linked = load.link_release_stories(store, batch).releases_stories.collect()
    assert sorted(map(tuple, linked)) == [(1, 7), (2, 8)]


def test_a_release_with_an_unreadable_page_stays_pending(spark):
    span = build.BuildRange(None, NOW.date(), NOW)
    store = store_with_releases(spark, "v1", "v2", "v3")
    torn = json.dumps(page(issue("s1", "K-1", ["v1"])))[:-20]
    first = capture(spark, ("issues", "v1", 1, 200, torn), ("issues", "v2", 1, 200, page(issue("s2", "K-2", ["v2"]))), ("issues", "v3", 1, 200, page()))
    store = build.build_release_stories(store, latest_responses(first), span)
    assert [tuple(r) for r in load.release_story_links(store).select("release_internal_id", "story_internal_id").collect()] == [("v2", "s2")]
    assert [r.release_id for r in store.releases_without_stories.collect()] == [3]
    assert [r.release_internal_id for r in load.pending_releases(store, NOW.date()).collect()] == ["v1"]

    later = capture(spark, ("issues", "v1", 1, 200, page(issue("s1", "K-1", ["v1"]))))
    store = build.build_release_stories(store, latest_responses(later), span)
    assert load.pending_releases(store, NOW.date()).count() == 0
    assert store.releases_stories.count() == 2


def test_a_build_continues_in_its_folder(spark, tables_dir, tmp_path):
    folder = str(tmp_path / "build")
    first = sorted(map(tuple, jobs.build_delivery_store(spark, tables_dir, folder).collect()))
    stages = {path.name for path in (tmp_path / "build").iterdir()}
    assert sorted(map(tuple, jobs.build_delivery_store(spark, tables_dir, folder).collect())) == first
    assert {path.name for path in (tmp_path / "build").iterdir()} == stages
