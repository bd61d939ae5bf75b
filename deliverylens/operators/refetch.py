"""What to ask the APIs for again: failed requests, and lookups that never succeed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverylens.operators.extract import choose_link_responses
from deliverylens.operators.load import pending_pull_requests
from deliverylens.operators.responses import problem, release_capture_completeness
from deliverylens.sources.store import Store

# Statuses that settle a detail lookup or stop a load; any other one is skipped and tried again.
SETTLING_STATUSES = (200, 404, 401, 403, 429)


def requests_to_fetch_again(latest: DataFrame) -> DataFrame:
    """Captured requests whose failure a load would store as an answer, or whose data it would miss.

    A pull request that isn't found is an answer.  A story's failed lookup doesn't
    matter if another one was believed.  A release is asked for again unless its
    issue pages were captured to the end.
    """
    failed = (F.col("status") != 200) | problem(F.col("endpoint"), F.col("status"), F.col("body")).isNotNull()
    final = (F.col("endpoint") == "pull") & (F.col("status") == 404)
    requests = latest.groupBy("endpoint", "request_key").agg(
        F.count_if(failed & ~final).alias("failed_responses"), F.max("captured_at").alias("last_captured_at")
    )
    settled = choose_link_responses(latest).filter(F.col("chosen_seq").isNotNull())
    settled = settled.select(F.lit("dev_status").alias("endpoint"), F.col("story_internal_id").alias("request_key"))
    complete = release_capture_completeness(latest).filter("complete")
    settled = settled.unionByName(
        complete.select(F.lit("issues").alias("endpoint"), F.col("release_internal_id").alias("request_key"))
    )
    some_failed = F.col("endpoint").isin("versions", "commits", "pull", "dev_status") & (F.col("failed_responses") > 0)
    wanted = requests.filter((F.col("endpoint") == "issues") | some_failed)
    return wanted.join(settled, ["endpoint", "request_key"], "left_anti")


def stale_stub_pull_requests(store: Store, lookups: DataFrame, raw: DataFrame) -> DataFrame:
    """Stubs whose detail lookup failed every time, so that they stay pending for good.

    ``lookups`` logs earlier loads (``pr_id``, ``status``, ``looked_up_at``); ``raw``
    is the capture with all its re-fetches.  Exact repeats count once.
    """
    stubs = pending_pull_requests(store)
    key = F.concat("pr_owner", F.lit("/"), "pr_repository", F.lit("/"), "pr_number")
    captured = (
        raw.filter(F.col("endpoint") == "pull")
        .select("request_key", "seq", "status", F.col("captured_at").alias("at"), F.xxhash64("body").alias("body"))
        .distinct()
        .join(stubs.select(F.col("id"), key.alias("request_key")), "request_key")
        .select("id", "status", "at")
    )
    logged = lookups.select(F.col("pr_id").alias("id"), "status", F.col("looked_up_at").alias("at")).distinct()
    figures = (
        captured.unionByName(logged)
        .groupBy("id")
        .agg(
            F.count("*").alias("failed_lookups"),
            F.min("at").alias("first_failed_at"),
            F.max("at").alias("last_failed_at"),
            F.max(F.struct("at", "status")).getField("status").alias("last_status"),
            F.max(F.col("status").isin(*SETTLING_STATUSES)).alias("settled"),
        )
        .filter(~F.col("settled"))
        .drop("settled")
    )
    return stubs.join(figures, "id")
