"""Incremental loading: adding captured batches to the store.

Inserts are first-write-wins: stored rows never change, and a batch row is
added only if its natural keys are new.  Replaying a batch therefore changes
nothing.  Every loader returns a new :class:`Store`, in which tables that get no
rows may stay the same frames; nothing is written in place.  Batches repeat rows
freely; every de-duplication is an aggregation that combines partially before
its shuffle, so a key holding a large share of a batch never lands whole in one
task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deliverylens.functions.dates import as_utc, stored_time_text
from deliverylens.functions.ids import max_id_in, with_new_ids
from deliverylens.operators.integrity import REFERENCES
from deliverylens.operators.extract import STORY_COLUMNS
from deliverylens.plans.lineage import cut, cut_to_join
from deliverylens.sources.store import PR_DETAIL_COLUMNS, Store, conform


def id_base(store: Store, table: str) -> int:
    """The largest id of ``table`` or of any column referring to it; new rows
    of ``table`` take ids above it, so no orphan link ever adopts a new row."""
    columns = [(store.table(table), "id")]
    columns += [(store.table(t), c) for t, c, referred in REFERENCES if referred == table]
    return max_id_in(columns)


class BatchRejected(ValueError):
    """A batch breaks a rule that makes the whole batch fail, so nothing is stored."""


def _ts(value: dt.datetime) -> Column:
    return F.lit(as_utc(value)).cast("timestamp")


def first_writes(
    batch: DataFrame, stored: DataFrame, key_a: str, key_b: str, order: str
) -> DataFrame:
    """Batch rows a sequential insert would keep, with two independent unique keys.

    Taken in ``order``, a row is inserted unless ``key_a`` or ``key_b`` equals
    that of a stored row or of an earlier inserted row.  Sequentially this is a
    loop; here it runs in rounds.  A row that is first among the remaining rows
    of both its ``key_a`` group and its ``key_b`` group is certainly inserted;
    rows clashing with it are certainly not.  Each round inserts the former,
    drops the latter and repeats on the rest, so clean data takes one round and
    every round makes progress.  Rows with a NULL key are rejected.  Of rows that
    tie in ``order`` one comes first, by a hash of the whole row.

    The candidates and each round's winners are checkpointed, so the stored
    keys are scanned once and no round recomputes the rounds before it.
    """
    place, others = F.col(order), [name for name in batch.columns if name != order]
    cand = cut(
        batch.withColumn(order, F.struct(place.alias("place"), F.xxhash64(*others).alias("tie")))
        .filter(F.col(key_a).isNotNull() & F.col(key_b).isNotNull())
        .join(stored.select(key_a).filter(F.col(key_a).isNotNull()).distinct(), key_a, "left_anti")
        .join(stored.select(key_b).filter(F.col(key_b).isNotNull()).distinct(), key_b, "left_anti")
    )
    accepted: DataFrame | None = None
    if cand.isEmpty():
        return cand.withColumn(order, F.col(order)["place"])
    while True:
        first_a = cand.groupBy(key_a).agg(F.min(order).alias(order))
        first_b = cand.groupBy(key_b).agg(F.min(order).alias(order))
        winners = cut(
            cand.join(first_a, [key_a, order], "left_semi").join(first_b, [key_b, order], "left_semi")
        )
        accepted = winners if accepted is None else accepted.unionByName(winners)
        cand = cut(
            cand.join(winners.select(key_a), key_a, "left_anti").join(
                winners.select(key_b), key_b, "left_anti"
            )
        )
        if cand.isEmpty():
            return accepted.withColumn(order, F.col(order)["place"])


# --- projects --------------------------------------------------------------


def load_projects(store: Store, batch: DataFrame, as_of: dt.datetime) -> Store:
    """Add captured software projects, first write wins on internal id and on key.

    The batch is taken in order of project title, then internal id, then key.
    """
    order = F.struct("project_title", "project_internal_id", "project_key")
    rows = batch.select(
        "project_internal_id", "project_key", "project_title", "project_type"
    ).distinct().withColumn("_order", order)
    new = first_writes(rows, store.projects, "project_internal_id", "project_key", "_order").drop("_order")
    if new.isEmpty():
        return store
    new = with_new_ids(new, ["project_internal_id"], id_base(store, "projects")).withColumn(
        "created_at", _ts(as_of)
    )
    return store.with_rows(projects=new)


def retag_projects(store: Store, keys: Iterable[str] | DataFrame, project_type: str) -> Store:
    """Set the type of the listed projects (exact key match); unknown keys do nothing."""
    projects = store.projects
    if isinstance(keys, DataFrame):
        listed = keys.select(F.col(keys.columns[0]).alias("project_key")).distinct().withColumn(
            "_listed", F.lit(True)
        )
        retagged = projects.join(listed, "project_key", "left").withColumn(
            "project_type",
            F.when(F.col("_listed"), F.lit(project_type)).otherwise(F.col("project_type")),
        )
    else:
        wanted = list(keys)
        retagged = projects.withColumn(
            "project_type",
            F.when(F.col("project_key").isin(wanted), F.lit(project_type)).otherwise(
                F.col("project_type")
            )
            if wanted
            else F.col("project_type"),
        )
    return store.with_tables(projects=conform(retagged, "projects"))


# --- releases --------------------------------------------------------------


def load_releases(store: Store, batch: DataFrame, as_of: dt.datetime) -> Store:
    """Add captured releases of known projects, new (internal id, project) pairs only.

    An internal id repeated in the batch fails it (:class:`BatchRejected`).
    """
    repeated = batch.groupBy("release_internal_id").count().filter(F.col("count") > 1).head(1)
    if repeated:
        raise BatchRejected(f"release {repeated[0]['release_internal_id']!r} repeats in the batch")
    projects = store.projects.select(F.col("id").alias("project_id"), "project_key")
    resolved = batch.join(projects, "project_key").drop("project_key")
    new = cut(resolved.join(
        store.releases.select("release_internal_id", "project_id"),
        ["release_internal_id", "project_id"],
        "left_anti",
    ))
    if new.isEmpty():
        return store
    new = with_new_ids(new, ["project_id", "release_internal_id"], id_base(store, "releases"))
    new = new.withColumn("created_at", _ts(as_of))
    return store.with_rows(releases=new)


# --- stories ---------------------------------------------------------------


def story_batch(rows: DataFrame) -> DataFrame:
    """Collapse repeats of extracted story rows, keeping their first position.

    ``rows`` are :func:`~deliverylens.operators.extract.story_rows` with times.  Rows
    that write the same instants with different UTC offsets are repeats; the text
    of the first position is kept.
    """
    position = ["release_internal_id", "seq", "pos"]
    first = F.min(F.struct(*position, "created_text", "resolved_text")).alias("first")
    return rows.groupBy(*STORY_COLUMNS).agg(first).select(
        *STORY_COLUMNS,
        "first.created_text",
        "first.resolved_text",
        F.struct(*[F.col("first")[name].alias(name) for name in position]).alias("_order"),
    )


def check_story_batch(batch: DataFrame) -> None:
    """Fail when a (story, release) pair repeats by internal id or by key.

    Both tests run in one job: the batch's (id, release) and (key, release)
    pairs are tagged and counted together, and one repeated pair is fetched.
    """
    pairs = batch.select(
        F.explode(
            F.array(
                F.struct(
                    F.lit("story_internal_id").alias("kind"),
                    F.col("story_internal_id").alias("value"),
                ),
                F.struct(F.lit("story_key").alias("kind"), F.col("story_key").alias("value")),
            )
        ).alias("p"),
        "release_internal_id",
    ).select("p.kind", "p.value", "release_internal_id")
    hit = (
        pairs.groupBy("kind", "value", "release_internal_id")
        .count()
        .filter(F.col("count") > 1)
        .head(1)
    )
    if hit:
        raise BatchRejected(
            f"story {hit[0]['value']!r} repeats in release {hit[0]['release_internal_id']!r}"
        )


def load_stories(store: Store, batch: DataFrame, as_of: dt.datetime) -> Store:
    """Add captured stories, one row per story, first write wins on internal id and on key.

    ``batch`` comes from :func:`story_batch`; rows are taken in order of release
    internal id, page and position, so a story renamed later keeps its first
    key.  Times are stored as text with their UTC offset.
    """
    check_story_batch(batch)
    new = first_writes(batch, store.stories, "story_internal_id", "story_key", "_order")
    if new.isEmpty():
        return store
    new = new.select(
        "story_internal_id",
        "story_key",
        "story_title",
        "story_type",
        stored_time_text(F.col("created_text")).alias("story_created"),
        stored_time_text(F.col("resolved_text")).alias("story_resolved"),
    )
    new = with_new_ids(new, ["story_internal_id"], id_base(store, "stories")).withColumn(
        "created_at", _ts(as_of)
    )
    return store.with_rows(stories=new)


def link_release_stories(store: Store, batch: DataFrame) -> Store:
    """Link every stored release with the batch row's release internal id to the
    stored story with its story internal id (never matched by key); new pairs only."""
    releases = store.releases.select(F.col("id").alias("release_id"), "release_internal_id")
    stories = store.stories.select(F.col("id").alias("story_id"), "story_internal_id")
    pairs = (
        batch.select("release_internal_id", "story_internal_id")
        .distinct()
        .join(releases, "release_internal_id")
        .join(stories, "story_internal_id")
        .select("release_id", "story_id")
        .distinct()
    )
    # Markers depend on the new links too, so these are computed once.
    new = cut(pairs.join(store.releases_stories, ["release_id", "story_id"], "left_anti"))
    return store.with_rows(releases_stories=new)


def release_story_links(store: Store) -> DataFrame:
    """Stored release-story links with both natural ids (NULL where a side is missing)."""
    releases = store.releases.select(F.col("id").alias("release_id"), "release_internal_id")
    stories = store.stories.select(F.col("id").alias("story_id"), "story_internal_id")
    return (
        store.releases_stories.join(releases, "release_id", "left")
        .join(stories, "story_id", "left")
        .select("release_id", "story_id", "release_internal_id", "story_internal_id")
    )


def mark_empty_releases(
    store: Store, batch: DataFrame, completeness: DataFrame, as_of: dt.datetime
) -> Store:
    """Mark stored releases whose issue listing was captured to the end and held
    none of their stories, unless linked or marked already."""
    complete = completeness.filter(F.col("complete")).select("release_internal_id")
    found = batch.select("release_internal_id").distinct()
    empty = (
        store.releases.select(F.col("id").alias("release_id"), "release_internal_id")
        .join(complete, "release_internal_id", "left_semi")
        .join(found, "release_internal_id", "left_anti")
        .join(store.releases_stories.select("release_id"), "release_id", "left_anti")
        .join(store.releases_without_stories.select("release_id"), "release_id", "left_anti")
        .select("release_id", _ts(as_of).alias("processed_at"))
    )
    return store.with_rows(releases_without_stories=empty)


def empty_release_markers(store: Store) -> DataFrame:
    """No-story markers with the release's internal id (NULL if the release is missing)."""
    releases = store.releases.select(F.col("id").alias("release_id"), "release_internal_id")
    return store.releases_without_stories.join(releases, "release_id", "left").select(
        "release_id", "release_internal_id", "processed_at"
    )


# --- story links and pull request stubs ------------------------------------

PR_KEY = ["pr_owner", "pr_repository", "pr_number"]


def load_story_links(store: Store, links: DataFrame, as_of: dt.datetime) -> Store:
    """Insert a stub for every unseen pull request of the links (even of unknown
    stories), then a link from each known story to each of its pull requests.

    The batch's distinct pull request keys are matched against the stored ones
    in one left join, which yields both the ids of known pull requests and the
    keys that need a stub; the large pull request table is shuffled once.
    """
    flat = links.select(
        "story_internal_id", F.explode("pull_requests").alias("p")
    ).select("story_internal_id", "p.pr_owner", "p.pr_repository", "p.pr_number").distinct()
    stored_keys = store.pull_requests.select(F.col("id").alias("pr_id"), *PR_KEY)
    matched = cut(flat.select(*PR_KEY).distinct().join(stored_keys, PR_KEY, "left"))
    stubs = with_new_ids(
        matched.filter(F.col("pr_id").isNull()).select(*PR_KEY), PR_KEY, id_base(store, "pull_requests")
    )
    for name in PR_DETAIL_COLUMNS:
        stubs = stubs.withColumn(name, F.lit(None))
    stubs = stubs.withColumn("created_at", _ts(as_of))
    batch_ids = matched.filter(F.col("pr_id").isNotNull()).unionByName(
        stubs.select(F.col("id").alias("pr_id"), *PR_KEY)
    )
    stories = store.stories.select(F.col("id").alias("story_id"), "story_internal_id")
    pairs = (
        flat.join(stories, "story_internal_id")
        .join(batch_ids, PR_KEY)
        .select("story_id", "pr_id")
        .distinct()
    )
    new = cut(pairs.join(store.stories_pull_requests, ["story_id", "pr_id"], "left_anti"))
    if not matched.filter(F.col("pr_id").isNull()).isEmpty():
        store = store.with_rows(pull_requests=stubs)
    return store.with_rows(stories_pull_requests=new)


def story_pull_request_links(store: Store) -> DataFrame:
    """Stored story-PR links with the story key and the PR's natural key."""
    stories = store.stories.select(F.col("id").alias("story_id"), "story_key")
    prs = store.pull_requests.select(F.col("id").alias("pr_id"), *PR_KEY)
    return (
        store.stories_pull_requests.join(stories, "story_id", "left")
        .join(prs, "pr_id", "left")
        .select("story_id", "pr_id", "story_key", *PR_KEY)
    )


def mark_unlinked_stories(store: Store, links: DataFrame, as_of: dt.datetime) -> Store:
    """Mark stored stories whose chosen lookup named no pull request, unless marked."""
    empty = links.filter(F.size("pull_requests") == 0).select("story_internal_id").distinct()
    marks = (
        store.stories.select(F.col("id").alias("story_id"), "story_internal_id")
        .join(empty, "story_internal_id", "left_semi")
        .join(store.stories_without_pull_requests.select("story_id"), "story_id", "left_anti")
        .select("story_id", _ts(as_of).alias("processed_at"))
    )
    return store.with_rows(stories_without_pull_requests=marks)


def unlinked_story_markers(store: Store) -> DataFrame:
    """No-link markers with the story key (NULL if the story is missing)."""
    stories = store.stories.select(F.col("id").alias("story_id"), "story_key")
    return store.stories_without_pull_requests.join(stories, "story_id", "left").select(
        "story_id", "story_key", "processed_at"
    )


# --- pull request details --------------------------------------------------


def apply_pr_details(
    store: Store, details: DataFrame, not_found: DataFrame, as_of: dt.datetime
) -> Store:
    """Overwrite the seven detail columns of stored pull requests from captured
    details (NULLs included; unknown pull requests do nothing) and add a
    fetch-failure marker for each stored pull request reported not found."""
    captured = cut_to_join(details.groupBy(*PR_KEY).agg(F.max(F.struct(*PR_DETAIL_COLUMNS)).alias("d")))
    captured = captured.withColumn("_matched", F.lit(True))
    prs = store.pull_requests.join(captured, PR_KEY, "left")
    for name in PR_DETAIL_COLUMNS:
        prs = prs.withColumn(
            name, F.when(F.col("_matched"), F.col(f"d.{name}")).otherwise(F.col(name))
        )
    prs = conform(prs, "pull_requests")
    failures = (
        store.pull_requests.select(F.col("id").alias("pr_id"), *PR_KEY)
        .join(cut_to_join(not_found.select(*PR_KEY).distinct()), PR_KEY, "left_semi")
        .join(store.pull_requests_fetch_failures.select("pr_id"), "pr_id", "left_anti")
        .select("pr_id", _ts(as_of).alias("processed_at"))
    )
    return store.with_tables(pull_requests=prs).with_rows(pull_requests_fetch_failures=failures)


PR_OUTPUT = ["id", *PR_KEY, *PR_DETAIL_COLUMNS]


def pull_request_rows(store: Store) -> DataFrame:
    return store.pull_requests.select(*PR_OUTPUT)


# --- what is still pending -------------------------------------------------


def pending_releases(store: Store, today: dt.date) -> DataFrame:
    """Releases dated before ``today`` with no story link and no no-story marker."""
    return (
        store.releases.filter(F.col("release_date") < F.lit(today))
        .join(store.releases_stories.select(F.col("release_id").alias("id")), "id", "left_anti")
        .join(store.releases_without_stories.select(F.col("release_id").alias("id")), "id", "left_anti")
        .select(F.col("id").alias("release_id"), "release_internal_id")
    )


def pending_stories(store: Store, limit: int | None = None) -> DataFrame:
    """Distinct (story_key, story_internal_id) with no PR link and no no-link marker.

    A link to a missing pull request still counts as a link.  With a limit the
    first rows by key, then internal id, are kept (a top-k, not a full sort).
    """
    pending = (
        store.stories.join(
            store.stories_pull_requests.select(F.col("story_id").alias("id")), "id", "left_anti"
        )
        .join(
            store.stories_without_pull_requests.select(F.col("story_id").alias("id")),
            "id",
            "left_anti",
        )
        .select("story_key", "story_internal_id")
        .distinct()
    )
    if limit is None:
        return pending
    return pending.orderBy("story_key", "story_internal_id").limit(limit)


def pending_pull_requests(store: Store, limit: int | None = None) -> DataFrame:
    """Stub pull requests without a fetch-failure marker; with a limit the first
    by owner, repository and number (as text)."""
    pending = (
        store.pull_requests.filter(F.col("pr_title").isNull())
        .join(store.pull_requests_fetch_failures.select(F.col("pr_id").alias("id")), "id", "left_anti")
        .select("id", *PR_KEY)
    )
    if limit is None:
        return pending
    return pending.orderBy(*PR_KEY).limit(limit)
