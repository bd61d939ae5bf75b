"""Store jobs without a SQL statement: round trips, brute-force models and
accuracy bounds."""

from __future__ import annotations

import datetime as dt
import json
import math
import shutil

import pyarrow.parquet as pq

from deliverylens import jobs
from deliverylens.operators import adhoc, load, metrics
from deliverylens.sources.store import TABLE_NAMES, initialize_store, read_store, table_path, write_store

from .compare import as_multiset


def _counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_initialize_store_creates_only_missing_tables(spark, odd_dir, tmp_path):
    folder = tmp_path / "store"
    folder.mkdir()
    for name in ("projects", "releases"):
        shutil.copy(table_path(odd_dir, name), table_path(str(folder), name))
    first = _counts(initialize_store(spark, str(folder)))
    assert set(first) == set(TABLE_NAMES)
    assert first["projects"] == pq.read_table(table_path(odd_dir, "projects")).num_rows
    assert first["stories"] == 0
    assert _counts(initialize_store(spark, str(folder))) == first
    assert read_store(spark, str(folder)).stories.schema == read_store(spark, odd_dir).stories.schema


def test_snapshot_round_trip_and_never_overwrites(spark, odd_dir, tmp_path):
    store = read_store(spark, odd_dir)
    copy = write_store(store, str(tmp_path / "snap"))
    for name in TABLE_NAMES:
        assert as_multiset(map(tuple, copy.table(name).collect())) == as_multiset(
            map(tuple, store.table(name).collect())
        ), name
    try:
        write_store(store, str(tmp_path / "snap"))
    except FileExistsError:
        pass
    else:
        raise AssertionError("a snapshot overwrote an existing folder")


def test_retag_changes_only_listed_projects(spark, odd_dir):
    store = read_store(spark, odd_dir)
    keys = [r.project_key for r in store.projects.orderBy("project_key").limit(2).collect()] + ["NO-SUCH"]
    before = {r.id: tuple(r) for r in store.projects.collect()}
    after = {r.id: r for r in load.retag_projects(store, keys, "library").projects.collect()}
    assert set(before) == set(after)
    for ident, row in after.items():
        if row.project_key in keys:
            assert row.project_type == "library"
        else:
            assert tuple(row) == before[ident]


def test_ad_hoc_sql_binds_parameters(spark, odd_dir):
    store = read_store(spark, odd_dir)
    got = adhoc.query(
        store,
        "SELECT count(*) AS n FROM lead_times WHERE lead_time >= :min AND project_key = :key",
        {"min": 5, "key": "CORE"},
    ).first().n
    lead = metrics.lead_times(store)
    assert got == lead.filter((lead.lead_time >= 5) & (lead.project_key == "CORE")).count()


def test_approximate_percentiles_are_within_one_percent_of_exact_ranks(spark, medium_dir):
    store = read_store(spark, medium_dir)
    approx = {r.project_key: r for r in metrics.approx_lead_time_percentiles(store).collect()}
    values: dict[str, list[float]] = {}
    for r in metrics.eligible_pairs(store).select("project_key", "lead_time").collect():
        values.setdefault(r.project_key, []).append(r.lead_time)
    assert set(approx) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        assert approx[key].pull_request_count == n
        for q, got in ((0.5, approx[key].p50_lead_time), (0.85, approx[key].p85_lead_time), (0.95, approx[key].p95_lead_time)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, (key, q)
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n), (key, q)


def _latest_pages(folder, endpoint):
    """Latest capture of every page of one endpoint, straight from the file."""
    rows = pq.read_table(f"{folder}/api_responses.parquet").to_pylist()
    latest = {}
    for r in rows:
        if r["endpoint"] != endpoint:
            continue
        key = (r["request_key"], r["seq"])
        if key not in latest or r["captured_at"] > latest[key]["captured_at"]:
            latest[key] = r
    return latest


def _parsed(body):
    try:
        return json.loads(body)
    except (TypeError, ValueError):
        return None


def test_load_projects_equals_sequential_inserts_over_the_capture(spark, odd_dir):
    batch = set()
    for page in _latest_pages(odd_dir, "projects").values():
        if page["status"] < 400 and isinstance(_parsed(page["body"]), list):
            for p in _parsed(page["body"]):
                if isinstance(p, dict) and p.get("projectTypeKey") == "software":
                    batch.add((p.get("id"), p.get("key"), p.get("name"), p.get("projectTypeKey")))
    stored = [tuple(r) for r in read_store(spark, odd_dir).projects.select(
        "project_internal_id", "project_key", "project_title", "project_type").collect()]
    ids = {s[0] for s in stored}
    keys = {s[1] for s in stored}
    want = list(stored)
    for row in sorted(batch, key=lambda r: (r[2], r[0])):
        if None in row[:2] or row[0] in ids or row[1] in keys:
            continue
        ids.add(row[0])
        keys.add(row[1])
        want.append(row)
    got = jobs.load_projects(spark, odd_dir).select(
        "project_internal_id", "project_key", "project_title", "project_type"
    ).collect()
    assert as_multiset(map(tuple, got)) == as_multiset(want)


def test_load_stories_equals_sequential_inserts_over_the_capture(spark, odd_dir):
    rows = []
    for (release, seq), page in _latest_pages(odd_dir, "issues").items():
        body = _parsed(page["body"])
        if page["status"] >= 400 or not isinstance(body, dict):
            continue
        for pos, issue in enumerate(body.get("issues") or []):
            fields = issue.get("fields") or {}
            fixes = [f.get("id") for f in fields.get("fixVersions") or []]
            kind = (fields.get("issuetype") or {}).get("name")
            if release in fixes and kind not in ("Sub-task", "Feature", "Epic"):
                rows.append(((release, seq, pos), issue.get("id"), issue.get("key")))
    stored = read_store(spark, odd_dir).stories.select("story_internal_id", "story_key").collect()
    ids = {r.story_internal_id for r in stored}
    keys = {r.story_key for r in stored}
    want = [(r.story_internal_id, r.story_key) for r in stored]
    for _, sid, key in sorted(rows, key=lambda r: r[0]):
        if sid is None or key is None or sid in ids or key in keys:
            continue
        ids.add(sid)
        keys.add(key)
        want.append((sid, key))
    got = jobs.load_stories(spark, odd_dir).select("story_internal_id", "story_key").collect()
    assert as_multiset(map(tuple, got)) == as_multiset(want)


def test_store_window_defaults(spark, odd_dir):
    w = jobs.store_window(read_store(spark, odd_dir))
    assert isinstance(w.as_of, dt.datetime) and w.start <= w.end


def test_load_story_links_equals_brute_force_over_the_capture(spark, odd_dir):
    """Joins keep every match, so repeated ids and repeated rows of the odd
    tables multiply rows here exactly as they do in the job."""
    from deliverylens.operators import result_statement

    from .compare import duckdb_rows

    _, chosen = duckdb_rows(odd_dir, result_statement("extract_story_links"))
    store = read_store(spark, odd_dir)
    stories = [(r.id, r.story_internal_id, r.story_key) for r in store.stories.collect()]
    prs = [(r.id, (r.pr_owner, r.pr_repository, r.pr_number)) for r in store.pull_requests.collect()]
    stored_pairs = [(r.story_id, r.pr_id) for r in store.stories_pull_requests.collect()]

    def ids_of(key):
        return [i for i, k in prs if k == key] or [("new", key)]

    pairs = set()
    for story_internal_id, links in chosen:
        for story_id, internal_id, _ in stories:
            if internal_id != story_internal_id:
                continue
            for link in links:
                key = (link["pr_owner"], link["pr_repository"], link["pr_number"])
                pairs.update((story_id, pr_id) for pr_id in ids_of(key))
    all_pairs = stored_pairs + sorted(pairs - set(stored_pairs), key=str)
    want = []
    for story_id, pr_id in all_pairs:
        story_keys = [k for i, _, k in stories if i == story_id] or [None]
        if isinstance(pr_id, tuple):
            pr_keys = [pr_id[1]]
        else:
            pr_keys = [k for i, k in prs if i == pr_id] or [(None, None, None)]
        want += [(story_id, sk, *pk) for sk in story_keys for pk in pr_keys]
    got = jobs.load_story_links(spark, odd_dir)
    assert as_multiset(
        (r.story_id, r.story_key, r.pr_owner, r.pr_repository, r.pr_number) for r in got.collect()
    ) == as_multiset(want)


def test_trend_series_are_written_one_folder_per_scope(spark, odd_dir, tmp_path):
    store = read_store(spark, odd_dir)
    w = jobs.store_window(store)
    trends = metrics.lead_time_trends(store, w.start, w.end)
    written = metrics.write_trend_series(trends, str(tmp_path / "series"))
    assert as_multiset(map(tuple, written.collect())) == as_multiset(map(tuple, trends.collect()))
    scopes = {(r.scope_type, r.scope) for r in trends.select("scope_type", "scope").distinct().collect()}
    folders = {
        (t.name.split("=", 1)[1], s.name.split("=", 1)[1])
        for t in (tmp_path / "series").iterdir()
        if t.is_dir()
        for s in t.iterdir()
        if s.is_dir()
    }
    assert len(folders) == len(scopes)


def test_integrity_check_writes_exactly_the_orphans_it_counts(spark, odd_dir, tmp_path):
    from deliverylens.operators import integrity

    store = read_store(spark, odd_dir)
    counts = {r.reference: r for r in integrity.referential_integrity_check(store, str(tmp_path)).collect()}
    assert len(counts) == len(integrity.REFERENCES)
    for table, column, referred in integrity.REFERENCES:
        name = integrity.reference_name(table, column)
        written = spark.read.parquet(str(tmp_path / name))
        ids = {r.id for r in store.table(referred).select("id").collect()}
        rows = store.table(table).select(column).collect()
        assert counts[name].rows == len(rows)
        assert counts[name].orphans == sum(1 for r in rows if r[0] is None or r[0] not in ids)
        assert written.count() == counts[name].orphans
