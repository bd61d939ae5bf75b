"""The stored table of current responses, held against all captures taken at once.  Captures are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from deliverylens import jobs
from deliverylens.sources.capture import CAPTURE_SCHEMA, latest_responses
from deliverylens.sources.latest import LatestResponses, update_by_day

from .compare import as_multiset


def at(day, hour=0):
    return dt.datetime(2025, 3, day, hour)


ROWS = [
    ("pull", "a/b/1", 1, 200, "one", at(1)),
    ("pull", "a/b/1", 1, 200, "one", at(1)),
    ("pull", "a/b/2", 1, 500, None, at(1, 1)),
    ("issues", "v1", 1, 200, "x", at(1, 2)),
    ("pull", "a/b/1", 1, 200, "one", at(2)),
    ("pull", "a/b/2", 1, 500, "", at(2, 1)),
    ("pull", "a/b/2", 1, 500, None, at(2, 2)),
    ("pull", "a/b/3", 1, 404, "", at(2, 23)),
    ("pull", "a/b/3", 1, 404, None, at(4)),
    ("pull", "a/b/2", 1, 200, None, at(4)),
]
EXPECTED = {
    (at(1).date(), "pull", 2, 0, 0, 2),
    (at(1).date(), "issues", 1, 0, 0, 1),
    (at(2).date(), "pull", 1, 0, 2, 3),
    (at(4).date(), "pull", 0, 2, 0, 3),
}


@pytest.fixture
def raw(spark):
    return spark.createDataFrame(ROWS, CAPTURE_SCHEMA)


def test_each_day_changes_what_it_should(spark, raw, tmp_path):
    table = LatestResponses(spark, str(tmp_path / "table"))
    assert {tuple(row) for row in update_by_day(table, raw).collect()} == EXPECTED
    assert as_multiset(table.read().collect()) == as_multiset(latest_responses(raw).collect())


def test_stopping_and_repeating_days_changes_nothing(spark, raw, tmp_path):
    table = LatestResponses(spark, str(tmp_path / "table"))
    for last in (1, 2, 2, 4, 4):
        days = raw.filter(F.col("captured_at") < F.lit(at(last + 1)))
        update_by_day(table, days)
        assert as_multiset(table.read().collect()) == as_multiset(latest_responses(days).collect())
    assert {tuple(row) for row in update_by_day(table, raw).collect()} == EXPECTED
    assert table.log().count() == 3


def test_a_failed_day_leaves_the_table_and_untouched_buckets_stay(spark, raw, tmp_path):
    table = LatestResponses(spark, str(tmp_path / "table"))
    table.add(raw, at(2))
    before = as_multiset(table.read().collect())
    broken = raw.withColumn("body", F.when(F.col("captured_at") > F.lit(at(2)), F.raise_error(F.lit("lost"))).otherwise(F.col("body")))
    with pytest.raises(Exception, match="lost"):
        table.add(broken, at(5))
    assert as_multiset(table.read().collect()) == before
    table.add(raw.filter("request_key = 'a/b/3'"), at(5))
    assert len(table.log().orderBy("until").collect()[-1].buckets) == 1


def test_odd_captures_add_up(spark, odd_dir, tmp_path):
    counts = jobs.update_latest_responses(spark, odd_dir, str(tmp_path / "table"))
    latest = latest_responses(jobs._raw(spark, odd_dir))
    stored = LatestResponses(spark, str(tmp_path / "table")).read()
    assert as_multiset(stored.collect()) == as_multiset(latest.collect())
    added = {row.endpoint: row.n for row in counts.groupBy("endpoint").agg(F.sum("pages_added").alias("n")).collect()}
    assert added == {row.endpoint: row["count"] for row in latest.groupBy("endpoint").count().collect()}


def test_an_update_writes_only_what_it_adds(spark, raw, tmp_path):
    table = LatestResponses(spark, str(tmp_path / "table"))
    monthly = raw.filter("endpoint = 'issues'").selectExpr("endpoint", "explode(sequence(1, 300)) as n", "seq", "status", "body", "captured_at")
    table.add(raw.unionByName(monthly.selectExpr("endpoint", "concat('v-', n) as request_key", "seq", "status", "body", "captured_at")), at(1, 23))
    table.add(raw, at(2, 23))
    sizes = [spark.read.parquet(row.folder).count() for row in table.log().orderBy("until").collect()]
    assert sizes == [303, 3]
    assert table.read().count() == 304
    assert as_multiset(table.read(at(1, 23)).filter("endpoint = 'pull'").select("request_key", "body").collect()) == as_multiset(
        [("a/b/1", "one"), ("a/b/2", None)]
    )
