"""Report edge cases on a second hand-built store, with ``as_of`` = 2026-03-01 noon UTC.

Covers the window edges (releases 59, 60 and 61 days old and one in the
future), a time written at 23:30 -05:00 (the next day in UTC), an unresolved
story, an open pull request and a stub, two releases on one day sharing a
story, a complex pull request reached through two recent releases, 1 story in
8 without a pull request (12.5% rounds to 13), a release whose project is
missing and a link to a missing pull request.
"""

from __future__ import annotations

import datetime as dt

import pytest

from deliverylens.operators import reports
from deliverylens.sources.store import SCHEMAS, Store

AS_OF = dt.datetime(2026, 3, 1, 12, 0)
LOADED = dt.datetime(2026, 3, 1, 13, 0)
EARLY = "2026-01-01 10:00:00+00:00"


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


RELEASES = [
    (10, "A", d("2026-01-01")),  # 59 days old
    (11, "C", d("2025-12-31")),  # 60 days old
    (12, "B", d("2025-12-30")),  # 61 days old
    (13, "A", d("2026-03-04")),  # in the future
    (14, None, d("2026-02-24")),  # project missing
    (15, "A", d("2026-02-09")),
    (16, "A", d("2026-02-09")),
    (17, "A", d("2026-02-07")),
]
# id -> (key, type, created, resolved)
STORIES = {
    1: ("S1", "Story", "2026-02-15 10:00:00+00:00", None),
    2: ("S2", "Story", EARLY, None),
    3: ("S3", "Story", EARLY, "2026-02-10 23:30:00-05:00"),
    4: ("S4", "Story", "2026-02-07 23:30:00-05:00", None),
    5: ("S5", "Story", EARLY, None),
    6: ("S6", "Story", EARLY, None),
    **{10 + n: (f"B{n}", "Bug", EARLY, "2026-02-20 10:00:00+00:00") for n in range(1, 9)},
}
LINKS = [(15, 1), (16, 1), (10, 2), (13, 2), (12, 2), (17, 3), (17, 4), (14, 5), (10, 6)] + [
    (13, 10 + n) for n in range(1, 9)
]
PULL_REQUESTS = [
    (1, "P1", "1", d("2026-02-21"), None, 4, 4, d("2026-02-20"), d("2026-02-21")),
    (2, None, "2", None, None, None, None, None, None),
    (3, "P3", "3", d("2025-11-20"), d("2025-12-01"), 25, 25, d("2025-11-18"), d("2025-11-19")),
    (4, "P4", "4", d("2026-01-31"), d("2026-02-01"), 1, 1, d("2026-01-25"), d("2026-01-30")),
]
STORY_PRS = [(4, 1), (4, 2), (5, 1), (2, 3), (6, 999)] + [(10 + n, 4) for n in range(2, 9)]


@pytest.fixture(scope="module")
def store(spark) -> Store:
    # Made-up projects, releases, stories and pull requests for the test.
    projects = {"A": 1, "B": 2, "C": 3}

    def frame(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])

    return Store(
        projects=frame("projects", [(i, f"p{i}", k, f"{k} title", "software", LOADED) for k, i in projects.items()]),
        releases=frame(
            "releases",
            [(i, f"R{i}", f"Release {i}", None, day, projects.get(p, 99), LOADED) for i, p, day in RELEASES],
        ),
        stories=frame(
            "stories", [(i, f"s{i}", k, f"{k} title", t, c, r, LOADED) for i, (k, t, c, r) in STORIES.items()]
        ),
        releases_stories=frame("releases_stories", LINKS),
        pull_requests=frame(
            "pull_requests",
            [(i, title, "acme", "repo", n, o, c, k, f, e, lt, LOADED) for i, title, n, o, c, k, f, e, lt in PULL_REQUESTS],
        ),
        stories_pull_requests=frame("stories_pull_requests", STORY_PRS),
        stories_without_pull_requests=frame("stories_without_pull_requests", []),
        releases_without_stories=frame("releases_without_stories", []),
        pull_requests_fetch_failures=frame("pull_requests_fetch_failures", []),
    )


def run(store, name):
    return reports.run_report(name, store, AS_OF).collect()


def test_date_window_keeps_the_60_day_old_release(store):
    assert [r.project_key for r in run(store, "projects_without_releases")] == ["B"]


def test_negative_lead_time_needs_an_existing_project(store):
    rows = run(store, "zero_or_negative_lead_times")
    assert [(r.story_key, r.pr_title, r.lead_time, r.reason) for r in rows] == [
        ("S4", "P1", -13, "Earliest commit after release")
    ]


def test_open_pull_requests_include_stubs_and_missing_projects(store):
    rows = run(store, "releases_with_open_pull_requests")
    assert sorted((r.story_key, r.pr_title or "", r.days_open) for r in rows) == [
        ("S4", "", None),
        ("S4", "P1", None),
        ("S5", "P1", None),
    ]


def test_open_stories_use_the_utc_resolution_day(store):
    rows = run(store, "releases_with_open_stories")
    assert [(r.story_key, r.days_open, r.story_resolved) for r in rows] == [("S3", 5, d("2026-02-11"))]


def test_stories_created_after_release_use_the_utc_day(store):
    rows = run(store, "releases_modified_after_release_date")
    assert [(r.story_key, r.release_internal_id, r.days_after_release) for r in rows] in (
        [("S4", "R17", 1), ("S1", "R15", 6), ("S1", "R16", 6)],
        [("S4", "R17", 1), ("S1", "R16", 6), ("S1", "R15", 6)],
    )


def test_shared_stories_need_two_recent_days_and_list_old_releases(store):
    rows = run(store, "releases_with_shared_stories")
    assert [(r.story_key, r.release_internal_id) for r in rows] == [("S2", "R12"), ("S2", "R10"), ("S2", "R13")]


def test_old_commits(store):
    rows = run(store, "pull_requests_with_old_commits")
    assert sorted((r.story_key, r.days_between) for r in rows) == [(f"B{n}", 6) for n in range(2, 9)]


def test_pull_requests_in_multiple_stories(store):
    rows = run(store, "pull_requests_in_multiple_stories")
    assert [(r.pr_number, r.story_count) for r in rows] == [("4", 7), ("1", 2)]


def test_complex_pull_request_in_two_recent_releases_repeats(store):
    rows = run(store, "pull_requests_with_high_complexity")
    assert [(r.story_key, r.pr_title, r.complexity_score) for r in rows] == [("S2", "P3", 40), ("S2", "P3", 40)]


def test_stories_missing_pull_requests_include_links_to_missing_ones(store):
    rows = run(store, "stories_missing_pull_requests")
    assert sorted(r.story_key for r in rows) == ["B1", "S1", "S3", "S6"]


def test_share_rounds_half_away_from_zero(store):
    rows = run(store, "counts_of_stories_without_pull_requests")
    assert [(r.story_type, r.stories_without_prs, r.total_stories, r.percentage_stories_without_prs) for r in rows] == [
        ("Story", 1, 1, 100),
        ("Bug", 1, 8, 13),
    ]


def test_releases_missing_stories_keep_their_project(store):
    rows = run(store, "releases_missing_stories")
    assert [(r.release_internal_id, r.project_key) for r in rows] == [("R11", "C")]
