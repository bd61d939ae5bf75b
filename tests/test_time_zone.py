"""Jobs give the same rows whatever the time zone of the machine that runs the driver."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from deliverylens import jobs
from deliverylens.operators.metrics import write_trend_series

JOBS = (
    jobs.releases_with_open_stories,
    jobs.counts_of_stories_without_pull_requests,
    jobs.pending_releases,
    jobs.build_projects_and_releases,
    jobs.load_stories,
)


@pytest.fixture
def machine_zone(monkeypatch):
    def move(zone: str) -> None:
        monkeypatch.setenv("TZ", zone)
        time.tzset()

    yield move
    monkeypatch.undo()
    time.tzset()


def _text_rows(df) -> list[tuple]:
    """Rows as text, since timestamps reach Python in the machine's time zone."""
    return sorted(map(tuple, df.select(*(F.col(name).cast("string") for name in df.columns)).collect()), key=str)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_rows_do_not_depend_on_the_machine(spark, tables_dir, machine_zone, job):
    found = []
    for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
        machine_zone(zone)
        found.append(_text_rows(job(spark, tables_dir)))
    assert found[0] == found[1] == found[2]


def test_default_instants_do_not_depend_on_the_machine(spark, tables_dir, machine_zone):
    found = set()
    for zone in ("UTC", "America/Los_Angeles"):
        machine_zone(zone)
        found.add((jobs.store_window(jobs._open(spark, tables_dir)), jobs._capture_range(jobs._raw(spark, tables_dir))))
    assert len(found) == 1


def test_new_rows_carry_the_instant_in_utc(spark, tables_dir, machine_zone):
    found = []
    for zone in ("UTC", "America/Los_Angeles"):
        machine_zone(zone)
        times = jobs._capture_range(jobs._raw(spark, tables_dir)).as_of
        loads = jobs.successive_store_loads(spark, tables_dir, load_times=[times])
        found.append(_text_rows(loads))
        assert {row[0] for row in found[-1]} == {str(times).rstrip("0")}
    assert found[0] == found[1]


def test_scope_names_come_back_as_written(spark, tmp_path):
    rows = [("project_type", name, "2025-1", 1, 1, 1, 1) for name in ("", "007", "null", "a/b=c", "Ü")]
    schema = "scope_type string, scope string, month string, median_lead_time long, mean_lead_time long, scope_median long, scope_pr_count long"
    written = write_trend_series(spark.createDataFrame(rows, schema), str(tmp_path / "series"))
    assert sorted(row.scope for row in written.collect()) == sorted(row[1] for row in rows)
