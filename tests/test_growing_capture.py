"""Loads and streams over a capture that grows.  Captures are made up for the tests or split from the odd tables."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from deliverylens import jobs
from deliverylens.operators import load, metrics
from deliverylens.plans import build
from deliverylens.sources.capture import CAPTURE_SCHEMA, latest_responses
from deliverylens.sources.store import empty_store, read_store, write_store
from deliverylens.streaming import streams
from .test_load_rules import NOW, capture, issue, page

PROJECTS = [{"id": "70", "key": "OAR", "name": "Oars", "projectTypeKey": "software"}]
VERSIONS = [{"id": name, "name": name, "released": True, "releaseDate": "2025-02-03"} for name in ("v1", "v2")]


def _later(df, hours):
    return df.withColumn("captured_at", df.captured_at + dt.timedelta(hours=hours))


@pytest.fixture(scope="module")
def growing(spark):
    """Version v1 is complete from the start; the issues of v2 are cut short at first and good two hours later."""
    first = capture(
        spark,
        ("projects", "", 1, 200, PROJECTS),
        ("versions", "OAR", 1, 200, VERSIONS),
        ("issues", "v1", 1, 200, page(issue("s1", "OAR-1", ["v1"]))),
        ("issues", "v2", 1, 200, '{"issues": [{"id": "s2"'),
    )
    return first, _later(capture(spark, ("issues", "v2", 1, 200, page(issue("s2", "OAR-2", ["v2"])))), 2)


def _links(store):
    rows = load.release_story_links(store).select("release_internal_id", "story_internal_id").collect()
    return sorted(map(tuple, rows), key=str)


def test_each_load_continues_on_the_store_before(spark, growing, tmp_path):
    raw = growing[0].unionByName(growing[1]).cache()
    start = str(tmp_path / "store")
    write_store(empty_store(spark), start)
    times = [NOW + dt.timedelta(hours=hours) for hours in (1, 2, 3)]
    root = str(tmp_path / "loads")
    first = build.successive_store_loads(spark, start, raw, root, times[:1])
    stages = build.finished_stage(spark, f"{root}/load-2025-03-03T04-03-03-000000", build.STAGES[-1])
    every = build.successive_store_loads(spark, start, raw, root, times)
    assert build.finished_stage(spark, f"{root}/load-2025-03-03T04-03-03-000000", build.STAGES[-1]) == stages
    got = {(row.load_time, row.table_name): (row.row_count, row.rows_added) for row in every.collect()}
    assert len(got) == 27 and {tuple(row) for row in first.collect()} <= {tuple(row) for row in every.collect()}
    assert [got[at, "releases"] for at in times] == [(2, 2), (2, 0), (2, 0)]
    assert [got[at, "releases_stories"] for at in times] == [(1, 1), (2, 1), (2, 0)]


def test_later_loads_read_only_what_came_since(spark, growing, tmp_path):
    raw = growing[0].unionByName(growing[1]).cache()
    start, root = str(tmp_path / "store"), tmp_path / "loads"
    write_store(empty_store(spark), start)
    build.successive_store_loads(spark, start, raw, str(root), [NOW + dt.timedelta(hours=hours) for hours in (1, 2, 3)])
    written = [spark.read.text(str(done)).first()[0] for done in sorted((root / "latest-responses").glob("*.done"))]
    assert [spark.read.parquet(folder).count() for folder in written if list(Path(folder).glob("endpoint=*"))] == [4, 1]
    # The issues that could not be read at first are no longer set aside once they came again.
    assert [spark.read.parquet(str(folder)).count() for folder in sorted(root.glob("load-*/quarantine"))] == [1, 0, 0]


def test_full_run_covers_chosen_projects(spark, tables_dir):
    keys = [row.project_key for row in metrics.list_projects(read_store(spark, tables_dir)).orderBy("id").take(2)]
    series = jobs.load_and_report(spark, tables_dir, [*keys, keys[0], "no such project"]).collect()
    assert {row.scope for row in series if row.scope_type == "project"} <= set(keys)
    totals = {(row.scope_type, row.scope): row.scope_pr_count for row in series}
    assert totals["all", "all"] == sum(count for (kind, _), count in totals.items() if kind == "project") > 0


def test_full_run_fails_before_writing_on_an_abort(spark, tmp_path):
    store = str(tmp_path / "store")
    write_store(empty_store(spark), store)
    capture(spark, ("versions", "OAR", 1, 401, "")).write.parquet(f"{store}/api_responses.parquet")
    assert spark.read.parquet(f"{store}/api_responses.parquet").columns == CAPTURE_SCHEMA.names
    with pytest.raises(Exception, match="401|abort"):
        jobs.load_and_report(spark, store)
