"""The capture streams: commit summaries, pull request details, story links, releases with their stories.

Each stream keeps what its pages contribute in a log (see
:mod:`deliverylens.streaming.pages`).  Once the capture has arrived, the
current results equal the batch extractors over the latest responses, because
both run the same per-page payload and combine functions.  The stores built
from them (stubs, links, markers, merged details) are derived by the batch
loaders from the current results after every micro-batch, so a rank-1 lookup
arriving after a rank-2 one replaces its links instead of adding to them.

Whether a release is complete depends on all of its issue pages, and which of two
stories is stored on all releases.  So the release stream keeps the responses
themselves and runs the first two build stages over the latest of them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.functions.urls import split_pr_key
from deliverylens.operators import extract, load
from deliverylens.plans.build import BuildRange, build_release_stories, load_captured_releases
from deliverylens.plans.lineage import cut
from deliverylens.sources.capture import CAPTURE_SCHEMA, latest_responses
from deliverylens.sources.store import Store, read_table
from deliverylens.streaming.pages import (
    StreamFolders,
    capture_stream,
    current_pages,
    latest_version,
    run_page_stream,
    write_version,
)

# Tables each stream's merge changes.
PR_DETAIL_TABLES = ("pull_requests", "pull_requests_fetch_failures")
STORY_LINK_TABLES = ("pull_requests", "stories_pull_requests", "stories_without_pull_requests")

RELEASE_TABLES = ("projects", "releases", "stories", "releases_stories", "releases_without_stories")

# What one response contributes to each stream.


def commit_payload() -> Column:
    return extract.commit_page(F.col("status"), F.col("body"))


def lookup_payload() -> Column:
    return extract.link_lookup_page(F.col("status"), F.col("body"))


def pull_request_payload() -> Column:
    pull = (F.col("endpoint") == "pull") & (F.col("status") == 200)
    return F.struct(
        F.col("status"),
        F.when(F.col("endpoint") == "commits", commit_payload()).alias("commits"),
        F.when(pull, extract.pull_page(F.col("body"))).alias("pull"),
    )


# --- commit summaries ------------------------------------------------------


def stream_commit_summaries(
    spark: SparkSession,
    capture: str,
    folders: StreamFolders,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the commit-summary stream over what has arrived; current summaries."""
    run_page_stream(
        capture_stream(spark, capture, max_files_per_trigger),
        ("commits",),
        commit_payload(),
        folders,
    )
    return commit_summaries(spark, folders)


def commit_summaries(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Current (request_key, commit_count, earliest and latest commit day)."""
    return extract.combine_commit_pages(current_pages(spark, folders, commit_payload()))


# --- pull request details --------------------------------------------------


def stream_pr_details(
    spark: SparkSession,
    capture: str,
    folders: StreamFolders,
    max_files_per_trigger: int | None = None,
    into: tuple[Store, dt.datetime] | None = None,
    after_batch: Callable[[int], None] | None = None,
) -> None:
    """Run the pull-request stream (pull and commits pages) over what has arrived.

    With ``into`` = (store, as_of), every micro-batch also upserts the current
    details into the store's pull requests and fetch-failure markers and writes
    them as a new version (see :func:`merged_store`).  Otherwise ``after_batch``
    gets the number of each batch once its pages are in the log.
    """
    after = after_batch
    if into is not None:
        store, as_of = into

        def after(batch_id: int) -> None:
            merged = upsert_streamed_details(store, folders, as_of)
            write_version(spark, folders, batch_id, {n: merged.table(n) for n in PR_DETAIL_TABLES})

    run_page_stream(
        capture_stream(spark, capture, max_files_per_trigger),
        ("pull", "commits"),
        pull_request_payload(),
        folders,
        after_batch=after,
    )


def streamed_pr_details(spark: SparkSession, folders: StreamFolders) -> tuple[DataFrame, DataFrame]:
    """(details, not_found) as :func:`extract.extract_pr_details` and
    :func:`extract.pull_requests_not_found` give them over the arrived capture."""
    pages = current_pages(spark, folders, pull_request_payload())
    commits = pages.filter(F.col("endpoint") == "commits").select("request_key", "seq", "commits.*")
    pulls = pages.filter(F.col("endpoint") == "pull")
    found = pulls.filter(F.col("status") == 200).select("request_key", "pull.*")
    details = extract.pr_details(found, extract.combine_commit_pages(commits)).select(*extract.PR_DETAIL_OUTPUT)
    return details, pulls.filter(F.col("status") == 404).select(*split_pr_key(F.col("request_key")))


def upsert_streamed_details(store: Store, folders: StreamFolders, as_of: dt.datetime) -> Store:
    """Merge the current streamed details into ``store`` and add not-found markers."""
    details, not_found = streamed_pr_details(store.spark, folders)
    return load.apply_pr_details(store, details, not_found, as_of)


# --- story links -----------------------------------------------------------


def stream_story_links(
    spark: SparkSession,
    capture: str,
    folders: StreamFolders,
    max_files_per_trigger: int | None = None,
    into: tuple[Store, dt.datetime] | None = None,
) -> None:
    """Run the development-status stream over what has arrived.

    With ``into`` = (store, as_of), every micro-batch also stores stubs, links
    and no-link markers from the current lookups and writes them as a new
    version (see :func:`merged_store`).
    """
    after = None
    if into is not None:
        store, as_of = into

        def after(batch_id: int) -> None:
            linked = store_streamed_links(store, folders, as_of)
            write_version(spark, folders, batch_id, {n: linked.table(n) for n in STORY_LINK_TABLES})

    run_page_stream(
        capture_stream(spark, capture, max_files_per_trigger),
        ("dev_status",),
        lookup_payload(),
        folders,
        after_batch=after,
    )


def streamed_story_links(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Current (story_internal_id, pull_requests), as :func:`extract.extract_story_links` gives."""
    return extract.choose_links(current_pages(spark, folders, lookup_payload()))


def store_streamed_links(store: Store, folders: StreamFolders, as_of: dt.datetime) -> Store:
    """Stubs, links and no-link markers from the current streamed story links."""
    links = streamed_story_links(store.spark, folders)
    store = load.load_story_links(store, links, as_of)
    return load.mark_unlinked_stories(store, links, as_of)


# --- releases and their stories --------------------------------------------


def stream_releases_and_stories(
    spark: SparkSession,
    capture: str,
    folders: StreamFolders,
    store: Store,
    rng: BuildRange,
    max_files_per_trigger: int | None = None,
) -> None:
    """Store releases and link their stories while project, version and issue pages arrive.

    Every micro-batch adds its responses to a log and writes the changed tables as a
    new version (see :func:`merged_store`), derived from ``store`` and the latest
    response of each page.  So a page that comes late, or again, completes or
    corrects its release.  A response that a load would abort on counts as a page
    not yet captured.
    """
    pages = capture_stream(spark, capture, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{folders.updates}/batch_id={batch_id}")
        log = spark.read.schema(CAPTURE_SCHEMA).parquet(folders.updates).select(*CAPTURE_SCHEMA.names)
        latest = cut(latest_responses(log))
        projects = extract.extract_projects(latest, check=False)  # their list may come later
        loaded = load_captured_releases(store, latest, projects, rng)
        loaded = build_release_stories(loaded.with_tables(releases=cut(loaded.releases)), latest, rng)
        write_version(spark, folders, batch_id, {name: loaded.table(name) for name in RELEASE_TABLES})

    writer = pages.filter(F.col("endpoint").isin("projects", "versions", "issues")).writeStream.foreachBatch(merge)
    writer.option("checkpointLocation", folders.checkpoint).trigger(availableNow=True).start().awaitTermination()


def merged_store(
    spark: SparkSession, folders: StreamFolders, store: Store, tables: tuple[str, ...]
) -> Store:
    """``store`` with ``tables`` replaced by the latest version a stream merged,
    or unchanged before the stream's first micro-batch."""
    folder = latest_version(spark, folders)
    if folder is None:
        return store
    return store.with_tables(**{name: read_table(spark, folder, name) for name in tables})
