"""Turning captured responses into rows of the store's shape.

Each extractor reads the latest responses of one endpoint, parses bodies with
an explicit schema and flattens them with built-in array functions, so the work
stays inside Spark's generated code.  Extractors return batches; loaders in
:mod:`deliverylens.operators.load` decide what of a batch is stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deliverylens.functions.bodies import (
    COMMITS_BODY,
    DEV_STATUS_BODY,
    ISSUES_BODY,
    PROJECTS_BODY,
    PULL_BODY,
    VERSIONS_BODY,
    json_kind,
    once,
    parse,
)
from deliverylens.functions.dates import instant, written_date
from deliverylens.functions.urls import pr_from_url, split_pr_key
from deliverylens.operators.responses import has_pull_request_detail, with_action

# The only project type whose projects are loaded.
SOFTWARE = "software"
# Issue types left out of the stories, as the tracker query excludes them.
EXCLUDED_ISSUE_TYPES = ("Sub-task", "Feature", "Epic")

PR_LINK = "struct<pr_owner:string,pr_repository:string,pr_number:string>"


class NothingToLoad(RuntimeError):
    """The capture holds no software project, so there is nothing to load."""


def _used(latest: DataFrame, endpoint: str) -> DataFrame:
    return with_action(latest.filter(F.col("endpoint") == endpoint)).filter(
        F.col("action") == "use"
    )


def extract_projects(latest: DataFrame, *, check: bool = True) -> DataFrame:
    """Software projects of the project list: internal id, key, title and type.

    Values are kept as written.  With ``check`` an empty result raises
    :class:`NothingToLoad` (a one-row probe, not a collect).
    """
    items = _used(latest, "projects").select(
        F.explode(parse(F.col("body"), PROJECTS_BODY)).alias("p")
    )
    projects = (
        items.filter(F.col("p.projectTypeKey") == SOFTWARE)
        .select(
            F.col("p.id").alias("project_internal_id"),
            F.col("p.key").alias("project_key"),
            F.col("p.name").alias("project_title"),
            F.col("p.projectTypeKey").alias("project_type"),
        )
        .distinct()
    )
    if check and projects.isEmpty():
        raise NothingToLoad("the capture holds no software project")
    return projects


def extract_releases(
    latest: DataFrame,
    start: dt.date | None,
    end: dt.date | None,
    projects: DataFrame | None = None,
) -> DataFrame:
    """Released versions of software projects with a release day in ``[start, end]``.

    ``projects`` defaults to :func:`extract_projects` of the same capture, so the
    versions of freshly captured projects are taken (a retagged stored project
    still gets its releases).  ``None`` bounds are open.
    """
    if projects is None:
        projects = extract_projects(latest)
    keys = projects.select(F.col("project_key").alias("request_key")).distinct()
    versions = (
        _used(latest, "versions")
        .join(keys, "request_key", "left_semi")
        .select("request_key", F.explode(parse(F.col("body"), VERSIONS_BODY)).alias("v"))
    )
    day = written_date(F.col("v.releaseDate"))
    released = (
        versions.filter(F.coalesce(F.col("v.released"), F.lit(False)))
        .filter(F.col("v.releaseDate").isNotNull() & (F.col("v.releaseDate") != ""))
        .withColumn("release_date", day)
        .filter(F.col("release_date").isNotNull())
    )
    if start is not None:
        released = released.filter(F.col("release_date") >= F.lit(start))
    if end is not None:
        released = released.filter(F.col("release_date") <= F.lit(end))
    return released.select(
        F.col("v.id").alias("release_internal_id"),
        F.col("v.name").alias("release_title"),
        F.col("v.description").alias("release_description"),
        "release_date",
        F.col("request_key").alias("project_key"),
    ).distinct()


STORY_COLUMNS = (
    "release_internal_id",
    "story_internal_id",
    "story_key",
    "story_title",
    "story_type",
    "story_created",
    "story_resolved",
    "story_resolved_local",
)


def story_rows(latest: DataFrame) -> DataFrame:
    """Issue rows with their capture order (page ``seq`` and position ``pos``)
    and the tracker time texts, one per issue and requested fix version."""
    pages = _used(latest, "issues").select(
        "request_key", "seq", F.posexplode(parse(F.col("body"), ISSUES_BODY).getField("issues")).alias("pos", "i")
    )
    fix_ids = F.transform(F.coalesce(F.col("i.fields.fixVersions"), F.array()), lambda v: v.getField("id"))
    kept = pages.filter(F.array_contains(fix_ids, F.col("request_key"))).filter(
        ~F.coalesce(F.col("i.fields.issuetype.name").isin(*EXCLUDED_ISSUE_TYPES), F.lit(False))
    )
    return kept.select(
        F.col("request_key").alias("release_internal_id"),
        F.col("i.id").alias("story_internal_id"),
        F.col("i.key").alias("story_key"),
        F.col("i.fields.summary").alias("story_title"),
        F.col("i.fields.issuetype.name").alias("story_type"),
        F.col("i.fields.created").alias("created_text"),
        F.col("i.fields.resolutiondate").alias("resolved_text"),
        "seq",
        "pos",
    )


def with_story_times(rows: DataFrame) -> DataFrame:
    """Add instants and the written resolution day from the time texts."""
    return rows.select(
        "*",
        instant(F.col("created_text")).alias("story_created"),
        instant(F.col("resolved_text")).alias("story_resolved"),
        written_date(F.col("resolved_text")).alias("story_resolved_local"),
    )


def extract_stories(latest: DataFrame) -> DataFrame:
    """One row per issue and requested release: the fix version equal to the
    page's request key.  Sub-tasks, features and epics are left out; exact
    repeats collapse."""
    return with_story_times(story_rows(latest)).select(*STORY_COLUMNS).distinct()


def choose_link_responses(latest: DataFrame) -> DataFrame:
    """Per story, the first ranked development-status lookup that answered with
    a non-empty ``detail`` array; NULL seq and body when none did.

    One aggregation: the minimum of (seq, body) over usable lookups (``min``
    skips the NULLs of unusable ones).
    """
    lookups = latest.filter(F.col("endpoint") == "dev_status")
    usable = F.when(
        (F.col("status") == 200) & has_pull_request_detail(F.col("body")),
        F.struct("seq", "body"),
    )
    return lookups.groupBy(F.col("request_key").alias("story_internal_id")).agg(
        F.min(usable).alias("c")
    ).select("story_internal_id", F.col("c.seq").alias("chosen_seq"), F.col("c.body").alias("body"))


def pull_request_links(body: Column) -> Column:
    """Pull requests named by ``detail[].pullRequests[].url`` of a body, in
    document order with repeats; an empty array when there are none."""
    detail = F.coalesce(parse(body, DEV_STATUS_BODY).getField("detail"), F.array())
    urls = F.flatten(
        F.transform(detail, lambda d: F.coalesce(d.getField("pullRequests"), F.array()))
    )
    named = F.transform(urls, lambda u: pr_from_url(u.getField("url")))
    return F.coalesce(
        F.filter(named, lambda p: p.isNotNull()), F.array().cast(f"array<{PR_LINK}>")
    ).cast(f"array<{PR_LINK}>")


def extract_story_links(chosen: DataFrame) -> DataFrame:
    """(story_internal_id, pull_requests) for every story with a lookup."""
    return chosen.select(
        "story_internal_id", pull_request_links(F.col("body")).alias("pull_requests")
    )


def link_lookup_page(status: Column, body: Column) -> Column:
    """What one development-status response contributes: whether a load believes
    it (status 200 and a non-empty ``detail``) and the pull requests it names."""
    usable = (status == 200) & has_pull_request_detail(body)
    return F.struct(
        usable.alias("usable"),
        F.when(usable, pull_request_links(body)).alias("links"),
    )


def choose_links(pages: DataFrame) -> DataFrame:
    """(story_internal_id, pull_requests) from latest lookup pages carrying
    :func:`link_lookup_page` fields: the links of the smallest usable rank, an
    empty list when no rank is usable.  Equals :func:`extract_story_links` of
    :func:`choose_link_responses` over the same responses."""
    chosen = F.min(F.when(F.col("usable"), F.struct("seq", "links")))
    return pages.groupBy(F.col("request_key").alias("story_internal_id")).agg(
        chosen.alias("c")
    ).select(
        "story_internal_id",
        F.coalesce(F.col("c.links"), F.array().cast(f"array<{PR_LINK}>")).alias("pull_requests"),
    )


def _commit_day(commit: Column) -> Column:
    author = commit.getField("commit").getField("author").getField("date")
    committer = commit.getField("commit").getField("committer").getField("date")
    return written_date(F.coalesce(F.nullif(author, F.lit("")), committer))


def commit_page(status: Column, body: Column) -> Column:
    """What one commits page contributes: whether it is usable (status 200 and a
    JSON array), its commit count and its first and last commit day."""
    ok = (status == 200) & F.coalesce(json_kind(body) == "array", F.lit(False))

    def page(ok: Column, days: Column) -> Column:
        return F.struct(
            ok.alias("ok"),
            F.when(ok, F.size(days)).alias("n"),
            F.array_min(days).alias("first_day"),
            F.array_max(days).alias("last_day"),
        )

    def days(ok: Column) -> Column:
        return F.when(ok, F.transform(parse(body, COMMITS_BODY), _commit_day))

    return once(ok, lambda ok: once(days(ok), lambda days: page(ok, days)))


def combine_commit_pages(pages: DataFrame) -> DataFrame:
    """Per ``request_key``, roll up latest commit pages carrying :func:`commit_page`
    fields: only pages before the first unusable one count.  The window and the
    aggregate share one shuffle by ``request_key``."""
    first_failed = F.min(F.when(~F.col("ok"), F.col("seq"))).over(Window.partitionBy("request_key"))
    used = F.col("first_failed").isNull() | (F.col("seq") < F.col("first_failed"))
    per_page = pages.withColumn("first_failed", first_failed).select(
        "request_key",
        F.when(used, F.col("n")).alias("n"),
        F.when(used, F.col("first_day")).alias("first_day"),
        F.when(used, F.col("last_day")).alias("last_day"),
    )
    return per_page.groupBy("request_key").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("commit_count"),
        F.min("first_day").alias("earliest_commit_date"),
        F.max("last_day").alias("latest_commit_date"),
    )


def summarize_commits(latest: DataFrame) -> DataFrame:
    """Commit count and first and last commit day per pull request.

    Only pages before the first failed page (status other than 200, or a body
    that is not a JSON array) count.  Each page is reduced to its count and
    day range with array functions, then pages are combined per pull request.
    """
    pages = latest.filter(F.col("endpoint") == "commits").select(
        "request_key", "seq", commit_page(F.col("status"), F.col("body")).alias("p")
    )
    return combine_commit_pages(pages.select("request_key", "seq", "p.*"))


PR_DETAIL_OUTPUT = (
    "pr_owner",
    "pr_repository",
    "pr_number",
    "pr_title",
    "pr_open",
    "pr_close",
    "commit_count",
    "changed_files_count",
    "earliest_commit_date",
    "latest_commit_date",
)


def pull_page(body: Column) -> Column:
    """The detail fields of one pull response body."""
    return once(
        parse(body, PULL_BODY),
        lambda parsed: F.struct(
            parsed.getField("title").alias("pr_title"),
            written_date(parsed.getField("created_at")).alias("pr_open"),
            written_date(parsed.getField("closed_at")).alias("pr_close"),
            parsed.getField("changed_files").alias("changed_files_count"),
        ),
    )


def pr_details(pulls: DataFrame, commit_summary: DataFrame) -> DataFrame:
    """Detail rows, with their ``request_key``, from status-200 pull pages carrying
    :func:`pull_page` fields and commit summaries (0 and NULL days for a pull
    request without one)."""
    return (
        pulls.select(
            "request_key",
            *split_pr_key(F.col("request_key")),
            "pr_title",
            "pr_open",
            "pr_close",
            "changed_files_count",
        )
        .join(commit_summary, "request_key", "left")
        .withColumn("commit_count", F.coalesce("commit_count", F.lit(0)).cast("long"))
        .select("request_key", *PR_DETAIL_OUTPUT)
    )


def extract_pr_details(latest: DataFrame) -> DataFrame:
    """Detail columns of every pull request answered with status 200, with its
    commit summary (0 and NULL days when it has none)."""
    return requested_pr_details(latest).select(*PR_DETAIL_OUTPUT)


def requested_pr_details(latest: DataFrame) -> DataFrame:
    """:func:`extract_pr_details` with the ``request_key`` of each pull request."""
    pulls = latest.filter((F.col("endpoint") == "pull") & (F.col("status") == 200)).select(
        "request_key", pull_page(F.col("body")).alias("p")
    )
    return pr_details(pulls.select("request_key", "p.*"), summarize_commits(latest))


def pull_requests_not_found(latest: DataFrame) -> DataFrame:
    """Pull requests the code host answered with 404."""
    return latest.filter((F.col("endpoint") == "pull") & (F.col("status") == 404)).select(
        *split_pr_key(F.col("request_key"))
    )
