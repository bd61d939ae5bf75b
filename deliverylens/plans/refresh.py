"""Full refresh of a store: what incremental loads leave wrong or out, since they never look twice.

Loads keep the first value they store and never ask again about items that are
linked, marked or filled in.  A refresh runs the stages of a build between two more:

1. ``corrections``: stored values that the capture contradicts take the captured value;
2. the four stages of a build;
3. ``late-rows``: stories, links and pull request details of items no longer
   pending are added, and markers that no longer hold are taken away.

Each stage writes to its own folder, so a stopped refresh continues after its last
finished stage.  The store it reads is never written to; the last stage's folder is
the new store.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.operators import extract, load
from deliverylens.operators.differences import apply_corrections, corrections_from_capture
from deliverylens.operators.responses import quarantine_responses, release_capture_completeness
from deliverylens.plans.build import (
    BUILD_STAGES,
    BuildRange,
    build_pr_details,
    build_store,
    complete_story_batch,
    store_lookups,
    written_once,
)
from deliverylens.sources.store import SCHEMAS, TABLE_NAMES, Store, read_store


def parsed_details(latest: DataFrame, root: str) -> DataFrame:
    """Details of all captured pull requests, kept under ``root``, since three stages need them."""
    return written_once(extract.requested_pr_details(latest), f"{root}/pull-request-details")


def correct_values(store: Store, latest: DataFrame, rng: BuildRange, root: str) -> Store:
    """First stage: captured values replace the stored ones they contradict; ``corrected-values`` keeps both."""
    failed = F.col("endpoint").isin("pull", "commits") & (F.col("status") != 200)
    failed = latest.filter(failed & ~((F.col("endpoint") == "pull") & (F.col("status") == 404))).select("request_key")
    unusable = written_once(quarantine_responses(latest), f"{root}/quarantine")
    unusable = unusable.filter(F.col("endpoint").isin("pull", "commits")).select("request_key")
    details = parsed_details(latest, root).join(failed.unionByName(unusable), "request_key", "left_anti")
    found = corrections_from_capture(store, latest, rng.start, rng.end, details)
    return apply_corrections(store, written_once(found, f"{root}/corrected-values"))


def fill_pending(store: Store, latest: DataFrame, rng: BuildRange, root: str) -> Store:
    """The last stage of a build, with the details that the first stage extracted."""
    return build_pr_details(store, latest, rng, parsed_details(latest, root))


def add_late_rows(store: Store, latest: DataFrame, rng: BuildRange, root: str) -> Store:
    """Last stage: what was captured for items that are no longer pending."""
    batch = complete_story_batch(latest, release_capture_completeness(latest))
    store = load.link_release_stories(load.load_stories(store, batch, rng.as_of), batch)
    store = store_lookups(store, latest.filter(F.col("endpoint") == "dev_status"), rng)
    return drop_outdated_markers(_fill_stubs(store, latest, rng, parsed_details(latest, root)))


def _fill_stubs(store: Store, latest: DataFrame, rng: BuildRange, details: DataFrame) -> Store:
    """Apply captured details to stubs, those marked as not found included; other pull requests stay."""
    stub = F.col("pr_title").isNull()
    filled = load.apply_pr_details(
        store.with_tables(pull_requests=store.pull_requests.filter(stub)),
        details,
        extract.pull_requests_not_found(latest),
        rng.as_of,
    )
    return filled.with_tables(pull_requests=store.pull_requests.filter(~stub).unionByName(filled.pull_requests))


def drop_outdated_markers(store: Store) -> Store:
    """Take markers from releases and stories that have a link and from pull requests that have a title."""
    titled = store.pull_requests.filter(F.col("pr_title").isNotNull()).select(F.col("id").alias("pr_id"))
    return store.with_tables(
        releases_without_stories=store.releases_without_stories.join(
            store.releases_stories.select("release_id"), "release_id", "left_anti"
        ),
        stories_without_pull_requests=store.stories_without_pull_requests.join(
            store.stories_pull_requests.select("story_id"), "story_id", "left_anti"
        ),
        pull_requests_fetch_failures=store.pull_requests_fetch_failures.join(titled, "pr_id", "left_anti"),
    )


def table_changes(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Row count of a stored table and how many rows were added, changed and removed.

    Rows with the same id are the same row; link tables are identified by both ids.
    Copies count one by one.  Both versions are shuffled once, by that key, with a hash of
    each row's values and of which are NULL instead of the values.
    """
    columns = SCHEMAS[name].names
    key = columns if "processed_at" not in columns and "id" not in columns else columns[:1]
    row = F.xxhash64(*columns, *[F.col(name).isNull() for name in columns]).alias("row")
    both = before.select(*key, row, F.lit(-1).alias("side")).unionByName(after.select(*key, row, F.lit(1).alias("side")))
    rows = both.repartition(*key).groupBy(*key, "row").agg(
        F.sum("side").alias("more"), F.count_if(F.col("side") == 1).alias("kept")
    )
    items = rows.groupBy(*key).agg(
        F.sum("kept").alias("kept"),
        F.sum(F.greatest("more", F.lit(0))).alias("new"),
        F.sum(F.greatest(-F.col("more"), F.lit(0))).alias("gone"),
    )
    changed = F.least("new", "gone")

    def total(value):
        return F.coalesce(F.sum(value), F.lit(0))

    return items.agg(
        total(F.col("kept")).alias("row_count"),
        total(F.col("new") - changed).alias("rows_added"),
        total(changed).alias("rows_changed"),
        total(F.col("gone") - changed).alias("rows_removed"),
    ).select(F.lit(name).alias("table_name"), "*")


def refresh_store(spark: SparkSession, store_root: str, raw: DataFrame, root: str, **options) -> DataFrame:
    """Refresh a store from the captured responses ``raw``; what changed in each table.

    ``options`` are those of :func:`~deliverylens.plans.build.build_store`.  The log of
    corrected values goes to ``corrected-values`` under ``root``.  A refresh that fails
    leaves no new store, and a second one on the same capture changes nothing.
    """
    at = {"root": root.rstrip("/")}
    stages = {"corrections": partial(correct_values, **at), **BUILD_STAGES, "late-rows": partial(add_late_rows, **at)}
    stages["pr-details"] = partial(fill_pending, **at)
    after = build_store(spark, store_root, raw, root, stages=stages, **options)
    before = read_store(spark, store_root)
    changes = [table_changes(name, before.table(name), after.table(name)) for name in TABLE_NAMES]
    return reduce(DataFrame.unionByName, changes)
