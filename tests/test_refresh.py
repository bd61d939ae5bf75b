"""Refreshing a store: corrected values, late rows and outdated markers.  Stores and captures are made up for the tests."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from deliverylens.operators.differences import apply_corrections, corrections_from_capture
from deliverylens.plans import build, refresh
from deliverylens.sources.capture import latest_responses, read_capture
from deliverylens.sources.store import SCHEMAS, TABLE_NAMES, empty_store, path_exists, read_store, write_store

from .compare import as_multiset
from .test_load_rules import NOW, capture, issue, page
from .test_plans import plan_text

DAY = dt.date(2025, 2, 3)
COMMITS = [{"commit": {"author": {"date": "2025-02-03T01:00:00Z"}}}]
NO_CHANGE = (0, 0, 0)


def _pull(title):
    return {"title": title, "created_at": "2025-02-03T09:00:00Z", "closed_at": None, "changed_files": 4}


def _lookup(*numbers):
    urls = [{"url": f"https://github.com/quay/pier/pull/{n}", "status": "MERGED"} for n in numbers]
    return {"detail": [{"pullRequests": urls}]}


def _changes(df):
    return {r.table_name: (r.row_count, (r.rows_added, r.rows_changed, r.rows_removed)) for r in df.collect()}


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Release v1 was linked and v2 found empty; story s1 had no pull request; number 2 was not found."""

    def pr(number, title):
        details = (DAY, None, 1, 4, DAY, DAY) if title else (None,) * 6
        return (number, title, "quay", "pier", str(number), *details, NOW)

    rows = {
        "projects": [(1, "70", "OAR", "Oar", "software", NOW)],
        "releases": [(5, "v1", "One", None, DAY, 1, NOW), (6, "v2", "Two", None, DAY, 1, NOW)],
        "stories": [
            (8, "s1", "OAR-1", "Old title", "Task", "2025-01-01 10:00:00+00:00", None, NOW),
            (9, "s2", "OAR-2", "About OAR-2", "Task", "2025-01-01 09:00:00+00:00", None, NOW),
        ],
        "releases_stories": [(5, 8)],
        "pull_requests": [pr(1, "Moor"), pr(2, None)],
        "stories_pull_requests": [(9, 1)],
        "stories_without_pull_requests": [(8, NOW)],
        "releases_without_stories": [(6, NOW)],
        "pull_requests_fetch_failures": [(2, NOW)],
    }
    root = str(tmp_path_factory.mktemp("refresh") / "store")
    write_store(empty_store(spark).with_tables(**{n: spark.createDataFrame(r, SCHEMAS[n]) for n, r in rows.items()}), root)
    return root


def _capture(spark, *more):
    versions = [{"id": n, "name": t, "released": True, "releaseDate": "2025-02-03"} for n, t in (("v1", "1.0"), ("v2", "Two"))]
    return capture(
        spark,
        ("projects", "", 1, 200, [{"id": "70", "key": "RENAMED", "name": "Oars", "projectTypeKey": "software"},
                                  {"id": "71", "key": "OAR", "name": "Other", "projectTypeKey": "software"}]),
        ("versions", "OAR", 1, 200, versions),
        ("issues", "v1", 1, 200, page(issue("s1", "OAR-1", ["v1"]), issue("s3", "OAR-3", ["v1"]))),
        # the same instant as stored, written with another offset
        ("issues", "v2", 1, 200, page(issue("s2", "OAR-2", ["v2"], "2025-01-01T12:00:00.000+0300"))),
        ("dev_status", "s1", 1, 200, _lookup(1, 2, 3)),
        ("dev_status", "s3", 1, 200, {"detail": []}),
        ("pull", "quay/pier/1", 1, 200, _pull("Moor!")),
        ("commits", "quay/pier/1", 1, 200, COMMITS),
        ("pull", "quay/pier/2", 1, 200, _pull("Found")),
        ("commits", "quay/pier/2", 1, 200, COMMITS),
        ("pull", "quay/pier/3", 1, 404, ""),
        *more,
    )


def test_refresh(spark, stored, tmp_path):
    raw, root = _capture(spark), str(tmp_path / "refresh")
    got = _changes(refresh.refresh_store(spark, stored, raw, root))
    assert got == {
        "projects": (1, (0, 1, 0)),
        "releases": (2, (0, 1, 0)),
        "stories": (3, (1, 1, 0)),
        "releases_stories": (3, (2, 0, 0)),
        "pull_requests": (3, (1, 2, 0)),
        "stories_pull_requests": (4, (3, 0, 0)),
        "stories_without_pull_requests": (1, (1, 0, 1)),
        "releases_without_stories": (0, (0, 0, 1)),
        "pull_requests_fetch_failures": (1, (1, 0, 1)),
    }
    log = spark.read.parquet(f"{root}/corrected-values")
    assert sorted(map(tuple, log.select("table_name", "column_name", "stored_value", "written_value").collect())) == [
        ("projects", "project_title", "Oar", "Oars"),
        ("pull_requests", "pr_title", "Moor", "Moor!"),
        ("releases", "release_title", "One", "1.0"),
        ("stories", "story_title", "Old title", "About OAR-1"),
    ]
    new = build.finished_stage(spark, root, "late-rows")
    assert {r.story_internal_id: r.story_created for r in read_store(spark, new).stories.collect()} == {
        "s1": "2025-01-01 10:00:00+00:00", "s2": "2025-01-01 09:00:00+00:00", "s3": "2025-01-01 10:00:00+00:00"
    }


def test_values_captured_differently_stay(spark, stored):
    other = issue("s1", "OAR-1", ["v3"])
    other["fields"]["summary"] = "Old title"
    raw = _capture(spark, ("issues", "v3", 1, 200, page(other)))
    found = corrections_from_capture(read_store(spark, stored), latest_responses(raw), None, None)
    assert {row.table_name for row in found.collect()} == {"projects", "releases", "pull_requests"}


def test_times_keep_the_offset_they_were_captured_with(spark, stored):
    versions = [{"id": "v1", "name": "One", "released": True, "releaseDate": "2025-02-04T10:00:00"}]
    raw = capture(
        spark,
        ("projects", "", 1, 200, [{"id": "70", "key": "OAR", "name": "Oar", "projectTypeKey": "software"}]),
        ("versions", "OAR", 1, 200, versions),
        ("issues", "v1", 1, 200, page(issue("s1", "OAR-1", ["v1"], "2025-01-01T23:30:00.500-0500"))),
    )
    store = read_store(spark, stored)
    new = apply_corrections(store, corrections_from_capture(store, latest_responses(raw), None, None))
    assert new.stories.filter("id = 8").first().story_created == "2025-01-01 23:30:00-05:00"
    assert new.releases.filter("id = 5").first().release_date == dt.date(2025, 2, 4)


def test_nothing_is_stored_on_an_abort(spark, stored, tmp_path):
    root = str(tmp_path / "refresh")
    with pytest.raises(Exception, match="401|abort"):
        refresh.refresh_store(spark, stored, _capture(spark, ("versions", "KEEL", 1, 401, "")), root)
    assert not path_exists(spark, root)


def test_a_second_refresh_of_odd_tables_changes_nothing(spark, odd_dir, tmp_path):
    raw = read_capture(spark, f"{odd_dir}/api_responses.parquet")
    first, second = (str(tmp_path / name) for name in ("first", "second"))
    changes = _changes(refresh.refresh_store(spark, odd_dir, raw, first))
    new = build.finished_stage(spark, first, "late-rows")
    before, after = read_store(spark, odd_dir), read_store(spark, new)
    for name in TABLE_NAMES:  # plain counting of whole rows
        old, now = (as_multiset(store.table(name).collect()) for store in (before, after))
        count, (added, changed, removed) = changes[name]
        assert (count, added + changed, removed + changed) == (sum(now.values()), sum((now - old).values()), sum((old - now).values()))
    again = _changes(refresh.refresh_store(spark, new, raw, second))
    assert {name: found for name, (_, found) in again.items()} == dict.fromkeys(TABLE_NAMES, NO_CHANGE)


def test_changes_are_found_without_shuffling_values(spark):
    """Of three made-up projects one stays, one has a value moved to an empty column, and one goes."""
    rows = [(1, "70", "OAR", "Oar", None, NOW), (2, "71", "KEEL", "Keel", None, NOW), (3, "72", "MAST", "Mast", None, NOW)]
    before = spark.createDataFrame(rows, SCHEMAS["projects"])
    after = spark.createDataFrame([rows[0], (2, "71", "KEEL", None, "Keel", NOW)], SCHEMAS["projects"])
    changes = refresh.table_changes("projects", before, after)
    assert _changes(changes) == {"projects": (2, (0, 1, 1))}
    assert not re.search(r"Keys \[\d+\]: [^\n]*project_title", plan_text(changes))
