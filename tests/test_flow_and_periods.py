"""Work in progress, story groups and lead times over periods, held against plain loops over the odd tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from fractions import Fraction
from statistics import mean, median

import numpy as np
import pytest

from deliverylens import jobs
from deliverylens.operators import flow, periods
from deliverylens.plans.components import component_roots
from deliverylens.sources.store import empty_store, read_store

from .compare import as_multiset, duckdb_rows

START, END = dt.date(2024, 11, 15), dt.date(2025, 6, 20)
DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def store(spark, odd_dir):
    return read_store(spark, odd_dir)


@pytest.fixture(scope="module")
def tables(odd_dir):
    def rows(sql):
        names, found = duckdb_rows(odd_dir, sql)
        return [dict(zip(names, row, strict=True)) for row in found]

    utc = "(try_cast({0} as timestamptz) at time zone 'UTC')::date"
    stories = f"select *, {utc.format('story_created')} opened, {utc.format('story_resolved')} closed from stories"
    names = ("projects", "releases", "releases_stories", "pull_requests", "stories_pull_requests")
    found = {name: rows(f"select * from {name}") for name in names} | {"stories": rows(stories)}
    found["lookups"] = rows(f"select * from '{odd_dir}/pull_request_lookups.parquet'")
    return found


@pytest.fixture(scope="module")
def paths(tables):
    """(project, release, story, pull request) for every path through existing rows; stories without a pull request too."""
    projects = {row["id"]: row for row in tables["projects"]}
    releases = {row["id"]: row for row in tables["releases"] if row["project_id"] in projects}
    stories, prs = ({row["id"]: row for row in tables[name]} for name in ("stories", "pull_requests"))
    of_story = defaultdict(set)
    for link in tables["stories_pull_requests"]:
        if link["pr_id"] in prs:
            of_story[link["story_id"]].add(link["pr_id"])
    return [
        (projects[releases[link["release_id"]]["project_id"]], releases[link["release_id"]], stories[link["story_id"]], prs.get(pr))
        for link in tables["releases_stories"]
        if link["release_id"] in releases and link["story_id"] in stories
        for pr in of_story[link["story_id"]] | {None}
    ]


def _lead_times(paths, start=START, end=END):
    """Days of each (release, pull request), its project and release, and when it was known at first."""
    found = {}
    for project, release, story, pr in paths:
        if pr and pr["earliest_commit_date"] and start <= release["release_date"] <= end:
            days = (release["release_date"] - pr["earliest_commit_date"]).days
            if days > 0:
                found.setdefault((release["id"], pr["id"]), (days, project, release, pr, []))[-1].append(story["created_at"])
    return list(found.values())


def _month(day, later=0):
    month = day.year * 12 + day.month - 1 + later
    return dt.date(month // 12, month % 12 + 1, 1)


def test_open_work_by_day(store, tables, paths):
    items = {"stories": defaultdict(dict), "prs": defaultdict(dict)}
    for project, _, story, pr in paths:
        items["stories"][project["project_key"]][story["id"]] = story["opened"], story["closed"]
        if pr:
            items["prs"][project["project_key"]][pr["id"]] = pr["pr_open"], pr["pr_close"]

    def count(kind, key, day):
        return sum(a is not None and a <= day and (b is None or b > day) for a, b in items[kind][key].values())

    start, end = dt.date(2025, 2, 20), dt.date(2025, 3, 20)
    days = [start + at * DAY for at in range((end - start).days + 1)]
    keys = {row["project_key"] for row in tables["projects"]}
    want = [(key, day, count("stories", key, day), count("prs", key, day)) for key in keys for day in days]
    assert sum(row[2] for row in want) and sum(row[3] for row in want)
    assert as_multiset(flow.open_work_by_day(store, start, end).collect()) == as_multiset(want)
    assert flow.open_work_by_day(store, end, start).count() == 0


def test_time_to_close(store, tables):
    as_of, seen = dt.date(2025, 9, 1), defaultdict(list)
    for pr in tables["pull_requests"]:
        opened, closed = pr["pr_open"], pr["pr_close"]
        if opened and opened <= as_of and not (closed and closed < opened):
            done = closed is not None and closed <= as_of
            seen[pr["pr_owner"], pr["pr_repository"]].append((((closed if done else as_of) - opened).days, done))
    want = []
    for repository, rows in seen.items():
        left, reached = Fraction(1), [None] * 3
        for day in sorted({days for days, _ in rows}):
            closed = sum(done and days == day for days, done in rows)
            left *= 1 - Fraction(closed, sum(days >= day for days, _ in rows))
            for at, share in enumerate((Fraction(1, 2), Fraction(1, 4), Fraction(1, 10))):
                if reached[at] is None and left <= share:
                    reached[at] = day
        want.append((*repository, len(rows), sum(not done for _, done in rows), *reached))
    assert len(want) > 3
    assert as_multiset(flow.time_to_close(store, as_of).collect()) == as_multiset(want)


def test_linked_story_groups(store, tables):
    stories, prs = ({row["id"] for row in tables[name]} for name in ("stories", "pull_requests"))
    links = [(row["story_id"], row["pr_id"]) for row in tables["stories_pull_requests"]]
    links = {(story, pr) for story, pr in links if story in stories and pr in prs}
    group = {story: story for story, _ in links}
    changed = True
    while changed:
        least = defaultdict(lambda: math.inf)
        for story, pr in links:
            least[pr] = min(least[pr], group[story])
        lower = {story: min(least[pr] for one, pr in links if one == story) for story in group}
        changed, group = lower != group, lower
    dates = {row["id"]: row["release_date"] for row in tables["releases"]}
    want = []
    for root, size in Counter(group.values()).items():
        if size > 1:
            own = {story for story in group if group[story] == root}
            shipped = defaultdict(set)
            for row in tables["releases_stories"]:
                if row["story_id"] in own and row["release_id"] in dates:
                    shipped[row["release_id"]].add(row["story_id"])
            days = [dates[release] for release in shipped]
            together = any(found == own for found in shipped.values())
            n_prs = len({pr for story, pr in links if story in own})
            want.append((root, size, n_prs, len(shipped), min(days, default=None), max(days, default=None), together))
    assert want
    assert as_multiset(flow.linked_story_groups(store).collect()) == as_multiset(want)


def test_components_of_chains_stars_and_loops(spark):
    order = np.random.default_rng(2).permutation(400).tolist()
    edges = [*zip(order[:300], order[1:300], strict=False), *((order[300], order[at]) for at in range(301, 400))]
    edges += [(1000, 1001), (1001, 1002), (1002, 1000), (5000, 5000)]
    found = {row.node: row.root for row in component_roots(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = {node: min(part) for part in (order[:300], order[300:], [1000, 1001, 1002]) for node in part}
    assert found == want


def test_rolling_lead_time(store, paths, tmp_path):
    windows = defaultdict(list)
    for days, project, release, *_ in _lead_times(paths):
        kind = project["project_type"] or "unknown"
        for scope in (("project", project["project_key"]), ("project_type", kind), ("all", "all")):
            for size in (3, 12):
                for later in range(size):
                    month = _month(release["release_date"], later)
                    if month <= _month(END):
                        windows[*scope, month, size].append(days)
    want = []
    for key, days in windows.items():
        days.sort()
        want.append((*key, len(days), *(float(days[-(-percent * len(days) // 100) - 1]) for percent in (50, 85))))
    summaries = periods.write_monthly_summaries(store, START, END, str(tmp_path / "summaries"))
    assert want
    got = periods.rolling_lead_time(summaries, START, END)
    assert as_multiset(got.select("scope_type", "scope", "month", "window_months", "pull_request_count", "p50_lead_time", "p85_lead_time").collect()) == as_multiset(want)


def test_lead_time_revisions(spark, store, tables, odd_dir, paths):
    answered = {}
    for row in tables["lookups"]:
        if row["status"] == 200:
            answered[row["pr_id"]] = min(row["looked_up_at"], answered.get(row["pr_id"], row["looked_up_at"]))
    reports = defaultdict(list)
    for days, project, release, pr, stories in _lead_times(paths):
        known = max(release["created_at"], pr["created_at"], answered.get(pr["id"], pr["created_at"]), min(stories))
        month = _month(release["release_date"])
        for later in range(40):
            report = _month(month, later)
            if report <= _month(END) and known.date() < _month(report, 1):
                reports[project["project_key"], month, report].append(days)
    want = [(*key, len(days), mean(days), median(days)) for key, days in reports.items()]
    assert want
    got = periods.lead_time_revisions(store, jobs._lookups(spark, odd_dir), START, END)
    assert as_multiset(got.collect()) == as_multiset(want)


def test_change_check_matches_samples_drawn_one_by_one(store, paths):
    start, middle = dt.date(2023, 1, 1), dt.date(2024, 9, 1)
    sides = defaultdict(lambda: ([], []))
    for days, project, release, *_ in _lead_times(paths, start):
        sides[project["project_key"]][release["release_date"] >= middle].append(days)
    want = {key: side for key, side in sides.items() if all(side)}
    rows = {row.project_key: row for row in periods.lead_time_change_check(store, start, middle, END, seed=3).collect()}
    assert rows.keys() == want.keys() and want
    random = np.random.default_rng(1)
    for key, (before, after) in want.items():
        row = rows[key]
        assert (row.count_before, row.count_after) == (len(before), len(after))
        assert (row.median_before, row.median_after) == (median(before), median(after))
        assert row.median_change == row.median_after - row.median_before
        drawn = [np.median(random.choice(side, (4000, len(side))), axis=1) for side in (before, after)]
        change = drawn[1] - drawn[0]
        assert (change < row.low).mean() < 0.04 and (change <= row.low).mean() > 0.01
        assert (change < row.high).mean() < 0.99 and (change <= row.high).mean() > 0.96
        assert row.is_real == (row.low > 0 or row.high < 0)
    again = periods.lead_time_change_check(store, start, middle, END, seed=3).collect()
    assert {row.project_key: row for row in again} == rows


def test_empty_store(spark, tmp_path):
    store = empty_store(spark)
    assert flow.open_work_by_day(store, START, END).count() == 0
    assert flow.time_to_close(store, END).count() == 0
    assert flow.linked_story_groups(store).count() == 0
    summaries = periods.write_monthly_summaries(store, START, END, str(tmp_path / "none"))
    assert periods.rolling_lead_time(summaries, START, END).count() == 0
    assert periods.lead_time_change_check(store, START, END, END).count() == 0
