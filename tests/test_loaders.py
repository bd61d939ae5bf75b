"""Loaders against a sequential model of inserting one row at a time.

First write wins on two independent unique keys: a row is inserted unless its
first or its second key equals that of a stored row or of an earlier inserted
row.  The set-based rounds must keep exactly the rows the loop keeps.
"""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from deliverylens.operators import load
from deliverylens.operators.load import BatchRejected, first_writes
from deliverylens.sources.store import conform, empty_store

AS_OF = dt.datetime(2026, 1, 5, 12, 0)


def sequential(stored, batch):
    """The rows of ``batch`` (id, key, order) a one-at-a-time insert keeps."""
    ids = {i for i, _ in stored if i is not None}
    keys = {k for _, k in stored if k is not None}
    kept = []
    for i, k, _ in sorted(batch, key=lambda r: r[2]):
        if i is None or k is None or i in ids or k in keys:
            continue
        ids.add(i)
        keys.add(k)
        kept.append((i, k))
    return sorted(kept)


def set_based(spark, stored, batch):
    stored_df = spark.createDataFrame(stored, "a string, b string")
    batch_df = spark.createDataFrame(batch, "a string, b string, o int")
    got = first_writes(batch_df, stored_df, "a", "b", "o").select("a", "b").collect()
    return sorted(tuple(r) for r in got)


def test_chain_of_clashes_keeps_first_and_third(spark):
    # (1, A), (2, A), (2, B): a sequential insert keeps the first and the third.
    batch = [("1", "A", 1), ("2", "A", 2), ("2", "B", 3)]
    assert set_based(spark, [], batch) == sequential([], batch) == [("1", "A"), ("2", "B")]


def test_stored_keys_block_and_nulls_are_rejected(spark):
    stored = [("1", "A")]
    batch = [("1", "Z", 1), ("9", "A", 2), (None, "C", 3), ("4", None, 4), ("5", "a", 5), ("5 ", "E", 6)]
    assert set_based(spark, stored, batch) == sequential(stored, batch) == [("5", "a"), ("5 ", "E")]


small_ids = st.sampled_from(["1", "2", "3", "4", "5"])
small_keys = st.sampled_from(["A", "B", "C", "D", "E"])


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    stored=st.lists(st.tuples(small_ids, small_keys), max_size=2),
    pairs=st.lists(st.tuples(small_ids, small_keys), min_size=1, max_size=9),
)
def test_rounds_equal_sequential_inserts(spark, stored, pairs):
    batch = [(i, k, n) for n, (i, k) in enumerate(pairs)]
    assert set_based(spark, stored, batch) == sequential(stored, batch)


def _projects(spark, rows):
    df = spark.createDataFrame(
        rows, "project_internal_id string, project_key string, project_title string, project_type string"
    )
    return df


def test_load_projects_orders_by_title_and_replay_changes_nothing(spark):
    store = empty_store(spark)
    # Made-up projects for the test: two share a key; the one whose title sorts first wins it.
    batch = _projects(
        spark,
        [
            ("10", "CORE", "Zeta", "software"),
            ("11", "CORE", "Alpha", "software"),
            ("12", "WEB", "Web", "software"),
        ],
    )
    once = load.load_projects(store, batch, AS_OF)
    rows = sorted((r.project_internal_id, r.project_key) for r in once.projects.collect())
    assert rows == [("11", "CORE"), ("12", "WEB")]
    twice = load.load_projects(once, batch, AS_OF)
    assert twice.projects.count() == 2
    ids = [r.id for r in twice.projects.collect()]
    assert len(set(ids)) == 2


def _release_batch(spark, rows):
    return spark.createDataFrame(
        rows,
        "release_internal_id string, release_title string, release_description string, "
        "release_date date, project_key string",
    )


def test_load_releases_rejects_repeated_ids_and_drops_unknown_projects(spark):
    store = load.load_projects(
        empty_store(spark), _projects(spark, [("10", "CORE", "Core", "software")]), AS_OF
    )
    day = dt.date(2025, 3, 1)
    with pytest.raises(BatchRejected):
        load.load_releases(
            store,
            _release_batch(spark, [("r1", "v1", None, day, "CORE"), ("r1", "v1b", None, day, "CORE")]),
            AS_OF,
        )
    batch = _release_batch(spark, [("r1", "v1", None, day, "CORE"), ("r2", "v2", "", day, "NOPE")])
    once = load.load_releases(store, batch, AS_OF)
    assert [r.release_internal_id for r in once.releases.collect()] == ["r1"]
    assert load.load_releases(once, batch, AS_OF).releases.count() == 1


def _story_rows(spark, rows):
    """(release, story id, key, seq, pos) as extracted issue rows with times (made up for the tests)."""
    created = "2025-01-02T10:00:00.000+0100"
    full = [
        (rel, sid, key, f"title {key}", "Story", None, None, None, created, None, seq, pos)
        for rel, sid, key, seq, pos in rows
    ]
    df = spark.createDataFrame(
        full,
        "release_internal_id string, story_internal_id string, story_key string, story_title string, "
        "story_type string, story_created timestamp, story_resolved timestamp, "
        "story_resolved_local date, created_text string, resolved_text string, seq int, pos int",
    )
    return load.story_batch(df)


def test_renamed_story_keeps_its_first_key(spark):
    batch = _story_rows(spark, [("r1", "s1", "OLD-1", 1, 0), ("r2", "s1", "NEW-1", 1, 0)])
    stories = load.load_stories(empty_store(spark), batch, AS_OF).stories.collect()
    assert [(r.story_internal_id, r.story_key) for r in stories] == [("s1", "OLD-1")]
    assert stories[0].story_created == "2025-01-02 10:00:00+01:00"


def test_story_pair_repeated_in_a_release_fails_the_batch(spark):
    batch = _story_rows(spark, [("r1", "s1", "K-1", 1, 0), ("r1", "s2", "K-1", 1, 1)])
    with pytest.raises(BatchRejected):
        load.load_stories(empty_store(spark), batch, AS_OF)


def test_apply_pr_details_overwrites_with_nulls_and_replays_cleanly(spark):
    store = empty_store(spark)
    links = spark.createDataFrame(
        [("s1", [("o", "r", "1"), ("o", "r", "2")])],
        "story_internal_id string, pull_requests array<struct<pr_owner:string,pr_repository:string,pr_number:string>>",
    )
    store = load.load_story_links(store, links, AS_OF)
    assert store.pull_requests.count() == 2
    details = spark.createDataFrame(
        [("o", "r", "1", "Fix", dt.date(2025, 1, 1), None, 3, None, dt.date(2024, 12, 30), dt.date(2024, 12, 31))],
        "pr_owner string, pr_repository string, pr_number string, pr_title string, pr_open date, "
        "pr_close date, commit_count bigint, changed_files_count bigint, earliest_commit_date date, "
        "latest_commit_date date",
    )
    not_found = spark.createDataFrame([("o", "r", "2"), ("x", "y", "9")], "pr_owner string, pr_repository string, pr_number string")
    once = load.apply_pr_details(store, details, not_found, AS_OF)
    filled = {r.pr_number: r for r in once.pull_requests.collect()}
    assert filled["1"].pr_title == "Fix" and filled["1"].pr_close is None and filled["1"].commit_count == 3
    assert filled["2"].pr_title is None
    assert once.pull_requests_fetch_failures.count() == 1
    twice = load.apply_pr_details(once, details, not_found, AS_OF)
    assert sorted(map(tuple, twice.pull_requests.collect())) == sorted(map(tuple, once.pull_requests.collect()))
    assert twice.pull_requests_fetch_failures.count() == 1


def test_conform_keeps_stored_schema(spark):
    store = empty_store(spark)
    assert conform(store.projects, "projects").schema == store.projects.schema


def test_new_rows_never_take_an_id_an_orphan_link_points_at(spark):
    # Made-up store for the test: story 1 links to pull request 7, which does not exist.
    from deliverylens.sources.store import SCHEMAS

    store = empty_store(spark).with_tables(
        stories=spark.createDataFrame(
            [(1, "s1", "S-1", "t", "Story", "2025-01-01 00:00:00+00:00", None, AS_OF)], SCHEMAS["stories"]
        ),
        stories_pull_requests=spark.createDataFrame([(1, 7)], SCHEMAS["stories_pull_requests"]),
    )
    links = spark.createDataFrame(
        [("s1", [("o", "r", str(n)) for n in range(1, 6)])],
        "story_internal_id string, pull_requests array<struct<pr_owner:string,pr_repository:string,pr_number:string>>",
    )
    loaded = load.load_story_links(store, links, AS_OF)
    assert min(r.id for r in loaded.pull_requests.collect()) > 7
    assert loaded.stories_pull_requests.count() == 6


def test_pending_lists_with_a_limit_keep_the_first_by_natural_key(spark):
    # Made-up store for the test: 110 pending stories, one marked and one linked; five stubs, one marked.
    from deliverylens.sources.store import SCHEMAS

    stories = [(i, f"s{i}", f"K-{i:03d}", "t", "Story", "2025-01-01 00:00:00+00:00", None, AS_OF) for i in range(1, 113)]
    stubs = [(i, None, "o", "r", str(n), None, None, None, None, None, None, AS_OF) for i, n in enumerate([5, 3, 9, 1, 7], 1)]
    store = empty_store(spark).with_tables(
        stories=spark.createDataFrame(stories, SCHEMAS["stories"]),
        stories_without_pull_requests=spark.createDataFrame([(1, AS_OF)], SCHEMAS["stories_without_pull_requests"]),
        stories_pull_requests=spark.createDataFrame([(2, 99)], SCHEMAS["stories_pull_requests"]),
        pull_requests=spark.createDataFrame(stubs, SCHEMAS["pull_requests"]),
        pull_requests_fetch_failures=spark.createDataFrame([(4, AS_OF)], SCHEMAS["pull_requests_fetch_failures"]),
    )
    assert load.pending_stories(store, limit=None).count() == 110
    first = [r.story_key for r in load.pending_stories(store, limit=100).collect()]
    assert first == [f"K-{i:03d}" for i in range(3, 103)]
    assert [r.pr_number for r in load.pending_pull_requests(store, limit=2).collect()] == ["3", "5"]
    assert load.pending_pull_requests(store, limit=None).count() == 4
