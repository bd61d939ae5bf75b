"""Lead-time metrics on small hand-built stores: de-duplication, interpolated
medians, half-to-even rounding, month spines and empty input."""

from __future__ import annotations

import datetime as dt

from deliverylens.operators import metrics
from deliverylens.sources.store import SCHEMAS, Store, empty_store

LOADED = dt.datetime(2024, 6, 1)


def store_with(spark, releases, links, prs, story_prs, projects=None) -> Store:
    """A store from (id, day, project) releases, (release, story) links,
    (pr id, earliest commit day) pull requests and (story, pr) links."""
    # Made-up rows for the test.
    projects = projects or [(1, "P", "software")]
    base = empty_store(spark)
    stories = sorted({s for _, s in links} | {s for s, _ in story_prs})
    return base.with_tables(
        projects=spark.createDataFrame(
            [(i, f"p{i}", key, key, kind, LOADED) for i, key, kind in projects], SCHEMAS["projects"]
        ),
        releases=spark.createDataFrame(
            [(i, f"r{i}", f"R{i}", None, d, p, LOADED) for i, d, p in releases], SCHEMAS["releases"]
        ),
        stories=spark.createDataFrame(
            [(s, f"s{s}", f"S-{s}", "t", "Story", "2024-01-01 00:00:00+00:00", None, LOADED) for s in stories],
            SCHEMAS["stories"],
        ),
        releases_stories=spark.createDataFrame(links, SCHEMAS["releases_stories"]),
        pull_requests=spark.createDataFrame(
            [(i, f"PR {i}", "o", "r", str(i), None, None, 1, 1, e, e, LOADED) for i, e in prs],
            SCHEMAS["pull_requests"],
        ),
        stories_pull_requests=spark.createDataFrame(story_prs, SCHEMAS["stories_pull_requests"]),
    )


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def test_pull_request_counts_once_per_release(spark):
    # Three stories ship on one day; all of them link to PR 8, one also to PR 9.
    store = store_with(
        spark,
        releases=[(4, d("2025-05-30"), 1)],
        links=[(4, 61), (4, 62), (4, 63)],
        prs=[(8, d("2025-05-27")), (9, d("2025-05-10"))],
        story_prs=[(61, 8), (62, 8), (63, 8), (63, 9)],
    )
    assert sorted(r.lead_time for r in metrics.lead_times(store).collect()) == [3.0, 20.0]
    row = metrics.lead_time_stats(store, ["P"], d("2025-05-01"), d("2025-06-30")).first()
    assert (row.mean_lead_time, row.median_lead_time, row.pull_request_count) == (11.5, 11.5, 2)


def test_median_interpolates_and_monthly_values_round_half_to_even(spark):
    # January: 10 and 11 (median 10.5 -> 10); February: 11 and 12 (11.5 -> 12).
    store = store_with(
        spark,
        releases=[(1, d("2023-01-20"), 1), (2, d("2023-02-20"), 1)],
        links=[(1, 1), (1, 2), (2, 3), (2, 4)],
        prs=[(1, d("2023-01-10")), (2, d("2023-01-09")), (3, d("2023-02-09")), (4, d("2023-02-08"))],
        story_prs=[(1, 1), (2, 2), (3, 3), (4, 4)],
    )
    stats = metrics.lead_time_stats(store, ["P"], d("2023-01-01"), d("2023-01-31")).first()
    assert stats.median_lead_time == 10.5 and stats.mean_lead_time == 10.5
    monthly = [tuple(r) for r in metrics.monthly_lead_time(store, ["P"], d("2023-01-01"), d("2023-03-31")).collect()]
    assert monthly == [("2023-1", 10, 10), ("2023-2", 12, 12), ("2023-3", 0, 0)]


def test_every_touched_month_has_a_row(spark):
    store = empty_store(spark)
    rows = metrics.monthly_lead_time(store, None, d("2027-08-31"), d("2027-10-01")).collect()
    assert [r.month for r in rows] == ["2027-8", "2027-9", "2027-10"]
    assert metrics.monthly_lead_time(store, None, d("2027-10-01"), d("2027-08-31")).count() == 0


def test_series_of_a_range_up_to_the_last_date(spark, tmp_path):
    """A placeholder date far ahead breaks nothing, and written series are in month order."""
    store = store_with(
        spark,
        releases=[(1, d("9999-02-03"), 1), (2, d("9999-12-31"), 1)],
        links=[(1, 1), (2, 2)],
        prs=[(1, d("9999-02-01")), (2, d("9999-12-01"))],
        story_prs=[(1, 1), (2, 2)],
    )
    assert metrics.monthly_lead_time(store, None, d("9999-02-03"), d("9999-12-31")).count() == 11
    trends = metrics.lead_time_trends(store, d("9999-02-03"), d("9999-12-31"))
    metrics.write_trend_series(trends, str(tmp_path / "series"))
    written = spark.read.parquet(str(tmp_path / "series/scope_type=all/scope=all"))
    assert [r.month for r in written.collect()] == [f"9999-{month}" for month in range(2, 13)]


def test_month_calendar_respects_leap_years(spark):
    store = store_with(
        spark,
        releases=[(1, d("2023-02-10"), 1), (2, d("2024-02-03"), 1)],
        links=[],
        prs=[],
        story_prs=[],
    )
    days = {(r.year, r.month): r.last_day for r in metrics.month_calendar(store).collect()}
    assert len(days) == 13
    assert days[(2023, 2)] == d("2023-02-28") and days[(2024, 2)] == d("2024-02-29")


def test_only_zero_negative_and_missing_lead_times(spark):
    store = store_with(
        spark,
        releases=[(1, d("2024-01-10"), 1)],
        links=[(1, 1)],
        prs=[(1, d("2024-01-10")), (2, d("2024-01-11")), (3, None)],
        story_prs=[(1, 1), (1, 2), (1, 3)],
    )
    assert metrics.lead_times(store).count() == 3
    row = metrics.lead_time_stats(store, ["P"], d("2024-01-01"), d("2024-01-31")).first()
    assert (row.mean_lead_time, row.median_lead_time, row.pull_request_count) == (0.0, 0.0, 0)
    assert metrics.lead_time_trends(store, d("2024-01-01"), d("2024-01-31")).count() == 0


def test_scopes_cover_projects_types_and_all_even_without_data(spark):
    store = store_with(
        spark,
        releases=[(1, d("2024-01-10"), 1)],
        links=[(1, 1)],
        prs=[(1, d("2024-01-01"))],
        story_prs=[(1, 1)],
        projects=[(1, "P", "software"), (2, "Q", None), (3, "R", "")],
    )
    got = {(r.scope_type, r.scope): r.pull_request_count for r in metrics.lead_time_by_scope(store).collect()}
    assert got == {
        ("project", "P"): 1,
        ("project", "Q"): 0,
        ("project", "R"): 0,
        ("project_type", "software"): 1,
        ("project_type", "unknown"): 0,
        ("all", "all"): 1,
    }


def test_empty_store_gives_zero_rows_and_zero_headline(spark):
    store = empty_store(spark)
    assert metrics.lead_times(store).count() == 0
    row = metrics.lead_time_stats(store, None, d("2024-01-01"), d("2024-12-31")).first()
    assert (row.mean_lead_time, row.median_lead_time, row.pull_request_count) == (0.0, 0.0, 0)
    assert [tuple(r) for r in metrics.lead_time_by_scope(store).collect()] == [("all", "all", 0.0, 0.0, 0)]
    assert [r["count"] for r in metrics.data_summary(store).orderBy("id").collect()] == [0, 0, 0]
