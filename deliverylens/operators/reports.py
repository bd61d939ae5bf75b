"""Anomaly reports over the store.

Every report except ``releases_missing_stories`` looks back from one instant
``as_of``.  Two window tests are in use, both turned into a first release day
on the driver so that the filter is a date literal that reaches the Parquet
scan of ``releases``:

* *instant window*: ``as_of`` minus midnight UTC of the release day is at most
  ``lookback_days`` days (:func:`instant_window_start`);
* *date window*: the day is on or after the UTC date of ``as_of`` minus
  ``lookback_days`` (:func:`date_window_start`).

Neither window has an upper bound, so future releases count.  A *path* is one
(release, story, pull request) row of the inner joins through both link
tables; reports that list paths keep repeated rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverylens.functions.dates import (
    date_window_start,
    instant,
    instant_window_start,
    utc_date,
    written_date,
)
from deliverylens.functions.urls import pr_url
from deliverylens.plans.lineage import cut
from deliverylens.sources.store import Store

LOOKBACK_DAYS = 60
# Reports with a threshold: days a story may stay open after release, days
# between first commit and opening a pull request, and the complexity score.
OPEN_STORY_GRACE_DAYS = 3
OLD_COMMIT_DAYS = 5
COMPLEXITY_THRESHOLD = 29


def releases_since(store: Store, first_day: dt.date | None) -> DataFrame:
    """Releases on or after a day, or all of them."""
    releases = store.releases.select(
        F.col("id").alias("release_id"),
        "release_internal_id",
        "release_title",
        "release_date",
        "project_id",
    )
    if first_day is not None:
        releases = releases.filter(F.col("release_date") >= F.lit(first_day))
    return releases


def with_project(releases: DataFrame, store: Store) -> DataFrame:
    """``releases`` of existing projects, with the project's columns."""
    projects = store.projects.select(
        F.col("id").alias("project_id"), "project_key", "project_title", "project_type"
    )
    return releases.join(projects, "project_id")


def _stories(store: Store) -> DataFrame:
    return store.stories.select(
        F.col("id").alias("story_id"),
        "story_key",
        "story_title",
        "story_type",
        "story_created",
        "story_resolved",
    )


def release_stories(store: Store, releases: DataFrame) -> DataFrame:
    """(release, story) links with both sides existing."""
    return releases.join(store.releases_stories.select("release_id", "story_id"), "release_id").join(
        _stories(store), "story_id"
    )


def paths(store: Store, releases: DataFrame) -> DataFrame:
    """(release, story, pull request) rows, all sides existing, repeats kept."""
    prs = store.pull_requests.select(
        F.col("id").alias("pr_id"),
        "pr_title",
        "pr_owner",
        "pr_repository",
        "pr_number",
        "pr_open",
        "pr_close",
        "commit_count",
        "changed_files_count",
        "earliest_commit_date",
    )
    return (
        release_stories(store, releases)
        .join(store.stories_pull_requests.select("story_id", "pr_id"), "story_id")
        .join(prs, "pr_id")
        .withColumn("pr_url", pr_url(F.col("pr_owner"), F.col("pr_repository"), F.col("pr_number")))
    )


def without_pull_requests(stories: DataFrame, store: Store) -> DataFrame:
    """Those of ``stories`` (``story_id``) with no pull request link, or with a link to a missing one.

    Links are cut down to these stories first, so a report over a few weeks doesn't
    shuffle the links of all years.
    """
    ids = stories.select("story_id").distinct()
    links = store.stories_pull_requests.select("story_id", "pr_id").join(ids, "story_id", "left_semi")
    unlinked = ids.join(links, "story_id", "left_anti")
    pull_requests = store.pull_requests.select(F.col("id").alias("pr_id"))
    broken = links.join(pull_requests, "pr_id", "left_anti").select("story_id")
    return unlinked.unionByName(broken).distinct()


def projects_without_releases(
    store: Store, as_of: dt.datetime, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Projects with no release on or after the date-window start (or none at all)."""
    recent = releases_since(store, date_window_start(as_of, lookback_days)).select(
        F.col("project_id").alias("id")
    )
    return (
        store.projects.join(recent, "id", "left_anti")
        .select("project_key", "project_title", "project_type")
        .orderBy("project_key")
    )


def zero_or_negative_lead_times(
    store: Store, as_of: dt.datetime, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Recent paths whose first commit is on or after the release day."""
    releases = with_project(releases_since(store, instant_window_start(as_of, lookback_days)), store)
    lead = F.datediff("release_date", "earliest_commit_date")
    return (
        paths(store, releases)
        .filter(F.col("earliest_commit_date") >= F.col("release_date"))
        .withColumn("lead_time", lead.cast("long"))
        .orderBy("lead_time", "earliest_commit_date")
        .select(
            "story_key",
            "story_title",
            "pr_title",
            "release_date",
            "earliest_commit_date",
            F.col("pr_open").alias("pr_created_date"),
            F.col("pr_close").alias("pr_closed_date"),
            "lead_time",
            F.when(F.col("lead_time") < 0, F.lit("Earliest commit after release"))
            .when(F.col("lead_time") == 0, F.lit("Same-day commit and release"))
            .otherwise(F.lit("Other issue"))
            .alias("reason"),
            "pr_url",
        )
    )


def releases_with_open_pull_requests(
    store: Store, as_of: dt.datetime, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Recent paths whose pull request closed on or after the release day, or
    never (stubs included).  Distinct rows, ordered by release day and then by
    the pull request's natural key, which is not among the outputs."""
    releases = releases_since(store, instant_window_start(as_of, lookback_days))
    outputs = [
        "story_key",
        "story_title",
        "pr_title",
        "release_title",
        "days_open",
        "release_date",
        "pr_close",
    ]
    return (
        paths(store, releases)
        .filter(F.col("pr_close").isNull() | (F.col("pr_close") >= F.col("release_date")))
        .withColumn("days_open", F.datediff("pr_close", "release_date").cast("long"))
        .groupBy(*outputs)
        .agg(F.min(F.struct("pr_owner", "pr_repository", "pr_number")).alias("pr_key"))
        .orderBy("release_date", "pr_key")
        .select(*outputs)
    )


def releases_with_open_stories(
    store: Store,
    as_of: dt.datetime,
    lookback_days: int = LOOKBACK_DAYS,
    grace_days: int = OPEN_STORY_GRACE_DAYS,
) -> DataFrame:
    """Recent (release, story) links where the story was resolved more than
    ``grace_days`` after the release.  Unresolved stories are never listed."""
    releases = releases_since(store, instant_window_start(as_of, lookback_days))
    resolved_day = utc_date(instant(F.col("story_resolved")))
    late = F.datediff(F.col("story_resolved_day"), F.col("release_date"))
    return (
        release_stories(store, releases)
        .withColumn("story_resolved_day", resolved_day)
        .filter(late > grace_days)
        .orderBy("release_date", "story_key")
        .select(
            "story_key",
            "story_title",
            "release_title",
            (late + 1).cast("long").alias("days_open"),
            "release_date",
            F.col("story_resolved_day").alias("story_resolved"),
        )
    )


def releases_modified_after_release_date(
    store: Store, as_of: dt.datetime, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Recent (release, story) links whose story was created after the release day."""
    releases = with_project(releases_since(store, instant_window_start(as_of, lookback_days)), store)
    after = F.datediff(F.col("story_created_day"), F.col("release_date")).cast("long")
    return (
        release_stories(store, releases)
        .withColumn("story_created_day", utc_date(instant(F.col("story_created"))))
        .filter(F.col("story_created_day") > F.col("release_date"))
        .withColumn("days_after_release", after)
        .orderBy("release_date", F.col("days_after_release").desc(), "story_key")
        .select(
            "project_key",
            "release_internal_id",
            "release_title",
            "release_date",
            "story_key",
            "story_title",
            F.col("story_created_day").alias("story_created"),
            "days_after_release",
            F.lit("Story created after release date").alias("reason"),
        )
    )


def releases_with_shared_stories(
    store: Store, as_of: dt.datetime, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Stories whose recent releases fall on more than one day, with all their
    releases, however old."""
    links = store.releases_stories.select("release_id", "story_id")
    recent = releases_since(store, date_window_start(as_of, lookback_days)).select(
        "release_id", "release_date"
    )
    shared = (
        links.join(recent, "release_id")
        .groupBy("story_id")
        .agg(F.countDistinct("release_date").alias("days"))
        .filter(F.col("days") > 1)
        .select("story_id")
    )
    releases = releases_since(store, None)
    return (
        release_stories(store, releases)
        .join(shared, "story_id", "left_semi")
        .orderBy("story_key", "release_date")
        .select("story_key", "story_title", "release_internal_id", "release_title", "release_date")
    )


def pull_requests_with_old_commits(
    store: Store,
    as_of: dt.datetime,
    lookback_days: int = LOOKBACK_DAYS,
    min_days: int = OLD_COMMIT_DAYS,
) -> DataFrame:
    """Recent paths whose pull request was opened more than ``min_days`` after its first commit."""
    releases = with_project(releases_since(store, instant_window_start(as_of, lookback_days)), store)
    return (
        paths(store, releases)
        .withColumn("days_between", F.datediff("pr_open", "earliest_commit_date").cast("long"))
        .filter(F.col("days_between") > min_days)
        .orderBy(F.col("days_between").desc(), "project_key", "story_key")
        .select(
            "story_key",
            "story_title",
            "pr_title",
            "days_between",
            "earliest_commit_date",
            F.col("pr_open").alias("pr_created_date"),
            "pr_url",
        )
    )


def pull_requests_in_multiple_stories(
    store: Store, as_of: dt.datetime, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Pull requests that recent releases reached through two or more stories."""
    releases = releases_since(store, instant_window_start(as_of, lookback_days))
    pr_cols = ["pr_owner", "pr_repository", "pr_number", "pr_title", "pr_open", "pr_url"]
    return (
        paths(store, releases)
        .groupBy("pr_id", *pr_cols)
        .agg(F.countDistinct("story_key").alias("story_count"))
        .filter(F.col("story_count") >= 2)
        .orderBy(F.col("story_count").desc(), F.col("pr_open").desc())
        .select(*pr_cols, "story_count")
    )


def complexity_score(commit_count, changed_files_count):
    """``3·√commits + 5·√changed files`` rounded half away from zero; NULL if either is NULL."""
    raw = F.lit(3.0) * F.sqrt(commit_count) + F.lit(5.0) * F.sqrt(changed_files_count)
    return F.round(raw, 0).cast("long")


def pull_requests_with_high_complexity(
    store: Store,
    as_of: dt.datetime,
    lookback_days: int = LOOKBACK_DAYS,
    threshold: int = COMPLEXITY_THRESHOLD,
) -> DataFrame:
    """Recent paths whose pull request scores above ``threshold``."""
    releases = with_project(releases_since(store, instant_window_start(as_of, lookback_days)), store)
    return (
        paths(store, releases)
        .withColumn("complexity_score", complexity_score(F.col("commit_count"), F.col("changed_files_count")))
        .filter(F.col("complexity_score") > threshold)
        .orderBy(F.col("complexity_score").desc())
        .select(
            "story_key",
            "story_title",
            "pr_title",
            "pr_url",
            "commit_count",
            "changed_files_count",
            "complexity_score",
        )
    )


def stories_missing_pull_requests(
    store: Store, as_of: dt.datetime, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Stories of recent releases (of existing projects) with no pull request
    behind them; no-link markers are not consulted."""
    releases = with_project(releases_since(store, instant_window_start(as_of, lookback_days)), store)
    stories = release_stories(store, releases)
    return (
        stories.join(without_pull_requests(stories, store), "story_id", "left_semi")
        .select(
            F.col("story_id"),
            "project_key",
            "project_title",
            "story_key",
            "story_type",
            "story_title",
        )
        .distinct()
        .orderBy("project_key", "story_type", "story_key")
    )


def counts_of_stories_without_pull_requests(
    store: Store, as_of: dt.datetime, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Share of recently resolved stories without pull requests, per project and type.

    A story counts when its written (local) resolution day is on or after the
    date-window start and it is linked to a release of an existing project.
    Stories are reduced to one row per (project, story) before counting, so a
    story in several releases of a project counts once.
    """
    first_day = date_window_start(as_of, lookback_days)
    resolved = _stories(store).filter(
        written_date(F.col("story_resolved")) >= F.lit(first_day)
    ).select("story_id", "story_type")
    # Only the links of recently resolved stories go on to the join with releases of all years.
    project_stories = (
        store.releases_stories.select("release_id", "story_id")
        .join(resolved.select("story_id"), "story_id", "left_semi")
        .join(with_project(releases_since(store, None), store), "release_id")
        .select("project_id", "project_key", "project_title", "story_id")
        .distinct()
    )
    flags = without_pull_requests(resolved, store).withColumn("missing", F.lit(1))
    counts = (
        project_stories.join(resolved, "story_id")
        .join(flags, "story_id", "left")
        .groupBy("project_id", "project_key", "project_title", "story_type")
        .agg(
            F.count("missing").alias("stories_without_prs"),
            F.count(F.lit(1)).alias("total_stories"),
        )
    )
    pct = F.round(F.lit(100.0) * F.col("stories_without_prs") / F.col("total_stories"), 0)
    return (
        counts.withColumn("percentage_stories_without_prs", pct.cast("long"))
        .orderBy(F.col("percentage_stories_without_prs").desc(), "project_key", "story_type")
        .select(
            "project_key",
            "project_title",
            "story_type",
            "stories_without_prs",
            "total_stories",
            "percentage_stories_without_prs",
        )
    )


def releases_missing_stories(store: Store) -> DataFrame:
    """Releases with no story link at any date, marked or not; project columns
    are NULL when the project is missing."""
    projects = store.projects.select(
        F.col("id").alias("project_id"), "project_key", "project_title"
    )
    return (
        store.releases.join(
            store.releases_stories.select(F.col("release_id").alias("id")), "id", "left_anti"
        )
        .join(projects, "project_id", "left")
        .orderBy("release_date", "release_internal_id")
        .select("release_internal_id", "release_title", "release_date", "project_key", "project_title")
    )


# The twelve reports in the order the report job runs them.
REPORTS = (
    "projects_without_releases",
    "releases_with_open_stories",
    "releases_modified_after_release_date",
    "releases_with_shared_stories",
    "releases_with_open_pull_requests",
    "counts_of_stories_without_pull_requests",
    "stories_missing_pull_requests",
    "pull_requests_with_old_commits",
    "zero_or_negative_lead_times",
    "pull_requests_in_multiple_stories",
    "pull_requests_with_high_complexity",
    "releases_missing_stories",
)


def run_report(name: str, store: Store, as_of: dt.datetime, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Run one report by name."""
    fn = globals()[name]
    if name == "releases_missing_stories":
        return fn(store)
    return fn(store, as_of, lookback_days)


# Reports that read only releases inside a look-back window and what those
# releases link to; the other three also read older releases.
WINDOWED_REPORTS = tuple(
    name
    for name in REPORTS
    if name
    not in (
        "releases_with_shared_stories",
        "counts_of_stories_without_pull_requests",
        "releases_missing_stories",
    )
)


def recent_store(store: Store, as_of: dt.datetime, lookback_days: int = LOOKBACK_DAYS) -> Store:
    """The part of the store the windowed reports read, checkpointed.

    Releases dated on or after the earlier of the two window starts, their
    story links, those stories, the stories' pull request links and those pull
    requests; projects and markers stay whole.  Each large table is scanned
    once with a semi-join against the recent keys, instead of once per report.
    Recent releases are a small share of the history, so the restricted tables
    are small, but nothing here assumes so: the semi-joins shuffle when their
    key sets are large.
    """
    first_day = min(
        instant_window_start(as_of, lookback_days), date_window_start(as_of, lookback_days)
    )
    releases = cut(store.releases.filter(F.col("release_date") >= F.lit(first_day)))
    links = cut(
        store.releases_stories.join(
            releases.select(F.col("id").alias("release_id")), "release_id", "left_semi"
        )
    )
    story_ids = links.select(F.col("story_id").alias("id")).distinct()
    stories = cut(store.stories.join(story_ids, "id", "left_semi"))
    story_prs = cut(
        store.stories_pull_requests.join(
            story_ids.select(F.col("id").alias("story_id")), "story_id", "left_semi"
        )
    )
    prs = cut(
        store.pull_requests.join(
            story_prs.select(F.col("pr_id").alias("id")).distinct(), "id", "left_semi"
        )
    )
    return store.with_tables(
        releases=releases,
        releases_stories=links,
        stories=stories,
        stories_pull_requests=story_prs,
        pull_requests=prs,
    )
