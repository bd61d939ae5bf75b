"""Properties: loading a batch in two ordered halves equals loading it at once,
and the partitioning of the inputs never changes a result."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from deliverylens.operators import extract, load, metrics, reports
from deliverylens.sources.capture import latest_responses, read_capture
from deliverylens.sources.store import Store, read_store

from .compare import as_multiset

AS_OF = dt.datetime(2026, 1, 5, 12, 0)


def _rows(df):
    return as_multiset(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def odd_latest(spark, odd_dir):
    return latest_responses(read_capture(spark, f"{odd_dir}/api_responses.parquet"))


def test_two_half_loads_of_stories_equal_one_load(spark, odd_dir, odd_latest):
    store = read_store(spark, odd_dir)
    batch = load.story_batch(extract.with_story_times(extract.story_rows(odd_latest))).cache()
    releases = sorted(r[0] for r in batch.select("release_internal_id").distinct().collect())
    cut_at = releases[len(releases) // 2]
    first = batch.filter(F.col("release_internal_id") < cut_at)
    second = batch.filter(F.col("release_internal_id") >= cut_at)
    once = load.load_stories(store, batch, AS_OF).stories
    twice = load.load_stories(load.load_stories(store, first, AS_OF), second, AS_OF).stories
    cols = ["story_internal_id", "story_key", "story_title", "story_type", "story_created", "story_resolved"]
    assert _rows(twice.select(*cols)) == _rows(once.select(*cols))
    batch.unpersist()


def test_two_half_loads_of_story_links_equal_one_load(spark, odd_dir, odd_latest):
    store = read_store(spark, odd_dir)
    links = extract.extract_story_links(extract.choose_link_responses(odd_latest)).cache()
    first = links.filter(F.col("story_internal_id") < "500002000")
    second = links.filter(F.col("story_internal_id") >= "500002000")
    once = load.load_story_links(store, links, AS_OF)
    twice = load.load_story_links(load.load_story_links(store, first, AS_OF), second, AS_OF)
    assert _rows(load.story_pull_request_links(twice).drop("pr_id")) == _rows(
        load.story_pull_request_links(once).drop("pr_id")
    )
    keys = ["pr_owner", "pr_repository", "pr_number"]
    assert _rows(twice.pull_requests.select(*keys)) == _rows(once.pull_requests.select(*keys))
    links.unpersist()


def _repartitioned(store: Store, n: int) -> Store:
    return Store(**{name: df.repartition(n) for name, df in store.tables().items()})


@pytest.mark.parametrize("parts", [1, 13])
def test_partitioning_changes_no_result(spark, odd_dir, odd_latest, parts):
    store = read_store(spark, odd_dir)
    moved = _repartitioned(store, parts)
    start, end = dt.date(2023, 1, 1), dt.date(2026, 9, 30)
    for build in (
        lambda s: metrics.lead_times(s),
        lambda s: metrics.lead_time_by_scope(s, start, end),
        lambda s: metrics.monthly_lead_time(s, None, start, end),
        lambda s: reports.run_report("counts_of_stories_without_pull_requests", s, AS_OF),
        lambda s: reports.run_report("releases_with_shared_stories", s, AS_OF),
    ):
        assert _rows(build(moved)) == _rows(build(store))
    assert _rows(extract.summarize_commits(odd_latest.repartition(parts))) == _rows(
        extract.summarize_commits(odd_latest)
    )
