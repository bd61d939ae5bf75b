"""Flow of work: what is open on each day, how long pull requests take to close, and
which stories can only ship together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deliverylens.functions.dates import instant, utc_date
from deliverylens.plans.components import component_roots
from deliverylens.plans.lineage import cut
from deliverylens.sources.store import Store


def _open_days(items: DataFrame, opened: str, closed: str, start: dt.date, end: dt.date) -> DataFrame:
    """Items open at the end of a day of ``[start, end]``, with the days on which they open and close."""
    began, over = F.col(opened), F.col(closed)
    some_day = (began <= F.lit(end)) & (over.isNull() | ((over > began) & (over > F.lit(start))))
    return items.filter(some_day).select("id", F.greatest(began, F.lit(start)).alias("from_day"), over.alias("to_day"))


def _steps(open_items: DataFrame, name: str, end: dt.date) -> DataFrame:
    """By how much the number of open items of each project changes on a day, in column ``name``.

    Items become one step up and at most one down, added up before they are shuffled,
    so the size of the range doesn't multiply them.
    """
    up = F.struct(F.col("from_day").alias("day"), F.lit(1).alias("step"))
    down = F.when(F.col("to_day") <= F.lit(end), F.struct(F.col("to_day").alias("day"), F.lit(-1).alias("step")))
    steps = open_items.select("project_key", F.explode(F.array_compact(F.array(up, down))).alias("s"))
    return steps.groupBy("project_key", "s.day").agg(F.sum("s.step").alias(name))


def open_work_by_day(store: Store, start: dt.date, end: dt.date) -> DataFrame:
    """Stories and pull requests open at the end of each day of ``[start, end]``, per project.

    An item is open from the day it was opened until the day before it was closed, in
    UTC.  It belongs to every existing project with a release that a story leads to, and
    counts once for each.  Every project has a row for every day.  A range whose start is
    after its end has no days.
    """
    projects = store.projects.select("project_key").distinct()
    if start > end:
        return projects.limit(0).select("project_key", F.lit(start).alias("day"), *(F.lit(0).cast("long").alias(n) for n in ("open_stories", "open_pull_requests")))
    story_days = store.stories.select(
        "id", utc_date(instant(F.col("story_created"))).alias("opened"), utc_date(instant(F.col("story_resolved"))).alias("closed")
    )
    stories = _open_days(story_days, "opened", "closed", start, end)
    prs = _open_days(store.pull_requests, "pr_open", "pr_close", start, end)

    releases = store.releases.select(F.col("id").alias("release_id"), "project_id")
    releases = releases.join(store.projects.select(F.col("id").alias("project_id"), "project_key"), "project_id")
    of_project = (
        store.releases_stories.select("release_id", "story_id")
        .join(releases, "release_id")
        .select("story_id", "project_key")
        .distinct()
    )
    open_stories = of_project.join(stories.withColumnRenamed("id", "story_id"), "story_id")
    open_prs = (
        store.stories_pull_requests.select("story_id", "pr_id")
        .join(prs.withColumnRenamed("id", "pr_id"), "pr_id")
        .join(store.stories.select(F.col("id").alias("story_id")), "story_id", "left_semi")
        .join(of_project, "story_id")
        .select("project_key", "pr_id", "from_day", "to_day")
        .distinct()
    )
    grid = projects.select("project_key", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    steps = grid.join(_steps(open_stories, "stories", end), ["project_key", "day"], "left")
    steps = steps.join(_steps(open_prs, "prs", end), ["project_key", "day"], "left")
    so_far = Window.partitionBy("project_key").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = [F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast("long") for name in ("stories", "prs")]
    return steps.select("project_key", "day", running[0].alias("open_stories"), running[1].alias("open_pull_requests"))


#: Shares of pull requests still open that are looked for, and by how much a computed one may exceed them.
CLOSED_SHARES = ((50, 0.5), (75, 0.25), (90, 0.1))
ROUNDING = 1e-9


def time_to_close(store: Store, as_of: dt.date) -> DataFrame:
    """How many days pull requests of each repository take to close, counting those still open.

    The share still open after a number of days is the Kaplan-Meier estimate: those not
    closed by ``as_of`` count as open for as long as they have been seen, and then drop
    out.  ``days_to_50``, ``days_to_75`` and ``days_to_90`` are the days after which half,
    a quarter and a tenth are still open, NULL if that many never closed.  Pull requests
    opened after ``as_of``, or closed before they were opened, don't count.

    A repository is reduced to one row per number of days before it is shuffled.
    """
    prs = store.pull_requests.filter((F.col("pr_open") <= F.lit(as_of)) & (F.col("pr_close").isNull() | (F.col("pr_close") >= F.col("pr_open"))))
    closed = F.coalesce(F.col("pr_close") <= F.lit(as_of), F.lit(False))
    days = F.datediff(F.when(closed, F.col("pr_close")).otherwise(F.lit(as_of)), "pr_open")
    repository = ["pr_owner", "pr_repository"]
    by_days = prs.groupBy(*repository, days.alias("days")).agg(F.count("*").alias("n"), F.count_if(closed).alias("closed"))
    longer = Window.partitionBy(*repository).orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    sooner = Window.partitionBy(*repository).orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    steps = by_days.withColumn("at_risk", F.sum("n").over(longer))
    steps = steps.withColumn("still_open", F.product(1 - F.col("closed") / F.col("at_risk")).over(sooner))
    reached = [
        F.min(F.when(F.col("still_open") <= share + ROUNDING, F.col("days"))).cast("long").alias(f"days_to_{percent}")
        for percent, share in CLOSED_SHARES
    ]
    counts = [F.sum("n").alias("pull_request_count"), F.sum(F.col("n") - F.col("closed")).alias("open_count")]
    return steps.groupBy(*repository).agg(*counts, *reached)


def linked_story_groups(store: Store) -> DataFrame:
    """Groups of stories tied by shared pull requests, over chains of any length, and whether they shipped together.

    Only groups of two or more stories are returned, named after their smallest story id.
    ``shipped_together`` tells whether one release is linked to all stories of the group.
    Links to stories, pull requests or releases that don't exist are ignored.
    """
    stories = store.stories.select(F.col("id").alias("story_id"))
    links = (
        store.stories_pull_requests.select("story_id", "pr_id")
        .join(stories, "story_id", "left_semi")
        .join(store.pull_requests.select(F.col("id").alias("pr_id")), "pr_id", "left_semi")
        .distinct()
    )
    links = cut(links)
    # Tying each story to the first one of a pull request joins them all, without listing pairs.
    first = links.groupBy("pr_id").agg(F.min("story_id").alias("low"))
    ties = links.join(first, "pr_id").select("low", F.col("story_id").alias("high"))
    groups = cut(component_roots(ties).select(F.col("node").alias("story_id"), F.col("root").alias("group_id")))

    sizes = groups.groupBy("group_id").agg(F.count("*").alias("story_count"))
    prs = links.join(groups, "story_id").select("group_id", "pr_id").distinct()
    prs = prs.groupBy("group_id").agg(F.count("*").alias("pull_request_count"))
    shipped = (
        store.releases_stories.select("release_id", "story_id")
        .distinct()
        .join(groups, "story_id")
        .groupBy("group_id", "release_id")
        .agg(F.count("*").alias("stories"))
        .join(store.releases.select(F.col("id").alias("release_id"), "release_date"), "release_id")
        .groupBy("group_id")
        .agg(
            F.count("*").alias("release_count"),
            F.min("release_date").alias("first_release_date"),
            F.max("release_date").alias("last_release_date"),
            F.max("stories").alias("most"),
        )
    )
    return sizes.join(prs, "group_id").join(shipped, "group_id", "left").select(
        "group_id",
        "story_count",
        "pull_request_count",
        F.coalesce("release_count", F.lit(0)).cast("long").alias("release_count"),
        "first_release_date",
        "last_release_date",
        F.coalesce(F.col("most") == F.col("story_count"), F.lit(False)).alias("shipped_together"),
    )
