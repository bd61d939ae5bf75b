"""The resumable build: replaying a capture changes nothing, and a build stopped
after any stage and resumed gives the same tables as one uninterrupted run."""

from __future__ import annotations

import pytest

from deliverylens.plans import build
from deliverylens.sources.capture import capture_path
from deliverylens.sources.store import TABLE_NAMES, read_store

from .compare import as_multiset


def _counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def _store_rows(spark, folder):
    store = read_store(spark, folder)
    return {name: as_multiset(tuple(r) for r in store.table(name).collect()) for name in TABLE_NAMES}


def _final_folder(spark, build_root):
    return build.finished_stage(spark, build_root, build.STAGES[-1])


@pytest.fixture(scope="module")
def single_run(spark, odd_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("single"))
    counts = _counts(build.build_delivery_store(spark, odd_dir, capture_path(odd_dir), root))
    return root, counts


def test_build_adds_rows_and_keeps_stored_ones(spark, odd_dir, single_run):
    root, counts = single_run
    before = _store_rows(spark, odd_dir)
    after = _store_rows(spark, _final_folder(spark, root))
    assert set(counts) == set(TABLE_NAMES)
    for name in ("projects", "releases", "stories", "releases_stories", "stories_pull_requests"):
        assert not (before[name] - after[name]), name
        assert counts[name] >= sum(before[name].values())


def test_replaying_the_capture_changes_no_count(spark, odd_dir, single_run, tmp_path):
    root, counts = single_run
    again = build.build_delivery_store(
        spark, _final_folder(spark, root), capture_path(odd_dir), str(tmp_path / "again")
    )
    assert _counts(again) == counts


@pytest.mark.parametrize("stop_after", ["projects-and-releases", "story-links"])
def test_resumed_build_equals_single_run(spark, odd_dir, single_run, tmp_path, stop_after):
    root, _ = single_run
    resumed = str(tmp_path / "resumed")
    build.build_delivery_store(spark, odd_dir, capture_path(odd_dir), resumed, stop_after=stop_after)
    assert _final_folder(spark, resumed) is None
    build.build_delivery_store(spark, odd_dir, capture_path(odd_dir), resumed)
    assert _store_rows(spark, _final_folder(spark, resumed)) == _store_rows(
        spark, _final_folder(spark, root)
    )
