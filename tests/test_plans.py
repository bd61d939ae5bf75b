"""Plan checks: no Python evaluation anywhere, and date filters reach the scan."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from deliverylens import jobs
from deliverylens.operators import metrics
from deliverylens.sources.store import read_store

READ_ONLY_JOBS = (
    "latest_responses",
    "classify_responses",
    "capture_status_counts",
    "release_capture_completeness",
    "extract_releases",
    "extract_stories",
    "choose_link_responses",
    "extract_story_links",
    "summarize_commits",
    "extract_pr_details",
    "pending_releases",
    "pending_stories",
    "pending_pull_requests",
    "lead_times",
    "eligible_lead_times",
    "lead_time_stats",
    "monthly_lead_time",
    "lead_time_by_scope",
    "lead_time_by_release",
    "lead_time_by_repository",
    "pr_stage_durations",
    "approx_lead_time_percentiles",
    "data_summary",
    "load_progress",
    "projects_without_releases",
    "zero_or_negative_lead_times",
    "releases_with_open_pull_requests",
    "releases_with_open_stories",
    "releases_modified_after_release_date",
    "releases_with_shared_stories",
    "pull_requests_with_old_commits",
    "pull_requests_in_multiple_stories",
    "pull_requests_with_high_complexity",
    "stories_missing_pull_requests",
    "counts_of_stories_without_pull_requests",
    "releases_missing_stories",
)

WINDOWED = (
    "zero_or_negative_lead_times",
    "releases_with_open_pull_requests",
    "releases_with_open_stories",
    "releases_modified_after_release_date",
    "pull_requests_with_old_commits",
    "pull_requests_in_multiple_stories",
    "pull_requests_with_high_complexity",
    "stories_missing_pull_requests",
    "projects_without_releases",
)


def plan_text(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return str(jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted"))


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_evaluation(spark, tables_dir, name):
    text = plan_text(getattr(jobs, name)(spark, tables_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in text, (name, marker)


@pytest.mark.parametrize("name", WINDOWED)
def test_window_filter_reaches_the_release_scan(spark, tables_dir, name):
    text = plan_text(getattr(jobs, name)(spark, tables_dir))
    scans = re.findall(r"Scan parquet[^\n]*\n(?:[^\n]*\n){0,6}?PushedFilters: \[([^\]]*)\]", text)
    assert any("GreaterThanOrEqual(release_date" in s for s in scans), name


def test_metric_range_reaches_the_release_scan(spark, tables_dir):
    text = plan_text(jobs.monthly_lead_time(spark, tables_dir))
    assert "GreaterThanOrEqual(release_date" in text and "LessThanOrEqual(release_date" in text


@pytest.mark.parametrize("name", ("lead_times", "monthly_lead_time"))
def test_lead_times_are_deduplicated_without_sorting_text(spark, tables_dir, name):
    assert "SortAggregate" not in plan_text(getattr(jobs, name)(spark, tables_dir))


def test_equal_lead_times_are_counted_before_trends_repeat_them_for_each_scope(spark, tables_dir):
    trends = metrics.lead_time_trends(read_store(spark, tables_dir), dt.date(2024, 1, 1), dt.date(2025, 12, 31))
    assert re.search(r"Keys \[\d+\]: \[project_key[^\]]*lead_time", plan_text(trends))
