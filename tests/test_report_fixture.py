"""Exact rows of every report, the lead-time pairs and the store summaries on a
small store made up for the test.

Dates are written as days before ``as_of``. Harbour has two releases that share a
story, Lamp has three (one of them old, one empty), Moss has none.
"""

from __future__ import annotations

import datetime as dt

import pytest

from deliverylens.functions.dates import date_window_start, instant_window_start
from deliverylens.operators import metrics, reports
from deliverylens.sources.store import SCHEMAS, Store

AS_OF = dt.datetime(2025, 9, 18, 8, 30)
CREATED = dt.datetime(2025, 9, 18, 6, 0)


def day(n: int) -> dt.date:
    return AS_OF.date() - dt.timedelta(days=n)


def when(n: int) -> str:
    return (AS_OF - dt.timedelta(days=n)).strftime("%Y-%m-%d %H:%M:%S+00:00")


PROJECTS = [(1, "HBR", "Harbour"), (2, "LMP", "Lamp"), (3, "MOSS", "Moss")]
# (id, name, days old, project)
RELEASES = [(11, "spring", 40, 1), (12, "summer", 12, 1), (13, "bright", 30, 2), (14, "dim", 90, 2), (15, "void", 25, 2)]
# (id, key, type, created, resolved, releases, pull requests)
STORIES = [
    (21, "HBR-101", "Task", 70, 45, [11], [31]),
    (22, "HBR-102", "Bug", 60, 20, [11, 12], [32]),
    (23, "HBR-103", "Bug", 35, 14, [12], []),
    (24, "LMP-7", "Task", 20, 18, [13], [33]),
    (25, "LMP-8", "Task", 50, 33, [13], [33, 34]),
    (26, "LMP-9", "Bug", 120, 95, [14], [35]),
]
# (number, opened, closed, commits, files, first commit, last commit)
PULL_REQUESTS = [
    (31, 50, 46, 4, 3, 52, 47),
    (32, 30, 15, 12, 40, 65, 16),
    (33, 32, 31, 2, 1, 28, 28),
    (34, 45, 34, 1, 1, 46, 46),
    (35, 100, 96, 1, 2, 101, 97),
]


@pytest.fixture(scope="module")
def store(spark) -> Store:
    def frame(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])

    return Store(
        projects=frame("projects", [(i, f"p{i}", key, title, "software", CREATED) for i, key, title in PROJECTS]),
        releases=frame("releases", [(i, f"v-{name}", name, None, day(age), p, CREATED) for i, name, age, p in RELEASES]),
        stories=frame(
            "stories",
            [(i, f"s{i}", key, f"About {key}", kind, when(c), when(r), CREATED) for i, key, kind, c, r, _, _ in STORIES],
        ),
        releases_stories=frame("releases_stories", [(rel, s[0]) for s in STORIES for rel in s[5]]),
        pull_requests=frame(
            "pull_requests",
            [
                (n, f"Change {n}", "quay", "pier", str(n), day(o), day(c), k, f, day(e), day(last), CREATED)
                for n, o, c, k, f, e, last in PULL_REQUESTS
            ],
        ),
        stories_pull_requests=frame("stories_pull_requests", [(s[0], pr) for s in STORIES for pr in s[6]]),
        stories_without_pull_requests=frame("stories_without_pull_requests", []),
        releases_without_stories=frame("releases_without_stories", []),
        pull_requests_fetch_failures=frame("pull_requests_fetch_failures", []),
    )


def run(store, name):
    return reports.run_report(name, store, AS_OF).collect()


def test_projects_without_releases(store):
    assert [r.project_key for r in run(store, "projects_without_releases")] == ["MOSS"]


def test_zero_or_negative_lead_times(store):
    rows = run(store, "zero_or_negative_lead_times")
    assert sorted((r.story_key, r.pr_url, r.lead_time, r.reason) for r in rows) == [
        (key, "https://github.com/quay/pier/pull/33", -2, "Earliest commit after release") for key in ("LMP-7", "LMP-8")
    ]


def test_releases_with_open_pull_requests(store):
    rows = run(store, "releases_with_open_pull_requests")
    assert [(r.story_key, r.pr_title, r.release_title, r.days_open) for r in rows] == [("HBR-102", "Change 32", "spring", 25)]


def test_releases_with_open_stories(store):
    rows = run(store, "releases_with_open_stories")
    assert [(r.story_key, r.release_title, r.days_open) for r in rows] == [("HBR-102", "spring", 21), ("LMP-7", "bright", 13)]


def test_releases_modified_after_release_date(store):
    rows = run(store, "releases_modified_after_release_date")
    assert [(r.story_key, r.release_title, r.days_after_release, r.reason) for r in rows] == [
        ("LMP-7", "bright", 10, "Story created after release date")
    ]


def test_releases_with_shared_stories(store):
    rows = run(store, "releases_with_shared_stories")
    assert [(r.story_key, r.release_title) for r in rows] == [("HBR-102", "spring"), ("HBR-102", "summer")]


def test_pull_requests_with_old_commits(store):
    rows = run(store, "pull_requests_with_old_commits")
    assert [(r.story_key, r.pr_title, r.days_between) for r in rows] == [("HBR-102", "Change 32", 35)] * 2


def test_pull_requests_in_multiple_stories(store):
    assert [(r.pr_number, r.story_count) for r in run(store, "pull_requests_in_multiple_stories")] == [("33", 2)]


def test_pull_requests_with_high_complexity(store):
    rows = run(store, "pull_requests_with_high_complexity")
    assert [(r.story_key, r.pr_title, r.complexity_score) for r in rows] == [("HBR-102", "Change 32", 42)] * 2


def test_stories_missing_pull_requests(store):
    assert [r.story_key for r in run(store, "stories_missing_pull_requests")] == ["HBR-103"]


def test_counts_of_stories_without_pull_requests(store):
    rows = run(store, "counts_of_stories_without_pull_requests")
    assert [tuple(r) for r in rows] == [
        ("HBR", "Harbour", "Bug", 1, 2, 50),
        ("HBR", "Harbour", "Task", 0, 1, 0),
        ("LMP", "Lamp", "Task", 0, 2, 0),
    ]


def test_releases_missing_stories(store):
    assert [r.release_title for r in run(store, "releases_missing_stories")] == ["void"]


def test_lead_time_pairs_and_headline(store):
    pairs = sorted((r.release_id, r.pr_id, r.lead_time) for r in metrics.lead_times(store).collect())
    assert pairs == [(11, 31, 12.0), (11, 32, 25.0), (12, 32, 53.0), (13, 33, -2.0), (13, 34, 16.0), (14, 35, 11.0)]
    stats = metrics.lead_time_stats(store, None, day(200), day(0)).first()
    assert (stats.mean_lead_time, stats.median_lead_time, stats.pull_request_count) == (23.4, 16.0, 5)


def test_summary_and_progress(store):
    summary = {r.type: (r["count"], r.earliest_date, r.latest_date) for r in metrics.data_summary(store).collect()}
    assert summary == {
        "releases": (5, day(90), day(12)),
        "stories": (6, day(120), day(14)),
        "pull requests": (5, day(100), day(15)),
    }
    assert [r["count"] for r in metrics.load_progress(store).orderBy("id").collect()] == [1, 1, 0]


@pytest.mark.parametrize(
    ("as_of", "age", "instant_inside", "date_inside"),
    [
        (dt.datetime(2026, 3, 1, 12, 0), 59, True, True),
        (dt.datetime(2026, 3, 1, 12, 0), 60, False, True),
        (dt.datetime(2026, 3, 1, 12, 0), 61, False, False),
        (dt.datetime(2026, 3, 1, 0, 0), 60, True, True),
        (dt.datetime(2026, 3, 1, 12, 0), -3, True, True),
    ],
)
def test_window_edges(as_of, age, instant_inside, date_inside):
    release_day = as_of.date() - dt.timedelta(days=age)
    assert (release_day >= instant_window_start(as_of, 60)) == instant_inside
    assert (release_day >= date_window_start(as_of, 60)) == date_inside
