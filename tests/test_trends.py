"""Anomaly reports by month, held against one run of each report per month."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from deliverylens.operators import reports
from deliverylens.operators.trends import anomaly_trends
from deliverylens.sources.store import read_store


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_each_month_equals_the_reports_of_its_end(spark, request, folder):
    store = read_store(spark, request.getfixturevalue(folder))
    got = anomaly_trends(store, dt.date(2024, 12, 31), dt.date(2025, 3, 1)).collect()
    assert len(got) == 4 * len(reports.REPORTS)
    expected = {}
    for month, end in ((dt.date(2024, 12, 1), dt.datetime(2025, 1, 1)), (dt.date(2025, 3, 1), dt.datetime(2025, 4, 1))):
        releases = store.releases.filter(F.col("release_date") < F.lit(end.date()))
        links = store.releases_stories.join(releases.select(F.col("id").alias("release_id")), "release_id", "left_semi")
        then = store.with_tables(releases=releases.cache(), releases_stories=links.cache())
        for name in reports.REPORTS:
            expected[month, name] = reports.run_report(name, then, end).count()
    assert {(row.month, row.report): row.row_count for row in got if (row.month, row.report) in expected} == expected
    assert sum(count > 0 for count in expected.values()) > 12


def test_reversed_range_has_no_months(spark, odd_dir):
    assert anomaly_trends(read_store(spark, odd_dir), dt.date(2025, 2, 1), dt.date(2025, 1, 1)).count() == 0
