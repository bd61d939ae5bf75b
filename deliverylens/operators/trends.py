"""How many rows the anomaly reports have at every month's end.

A report for one instant reads the store once, so a report for each month would read it
as often as there are months.  But a row of a report stays on it for a known span: from
the first month's end after the release until the look-back period is over.  So the
tables are joined once for all months, rows are counted by release day, and the counts
are added up over the months that each day belongs to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deliverylens.functions.dates import instant, month_spine, utc_date, written_date
from deliverylens.operators import reports
from deliverylens.operators.metrics import months_of_range
from deliverylens.plans.lineage import cut
from deliverylens.sources.store import Store


def _month_end(day: dt.date) -> dt.date:
    """The first day after the month of ``day``."""
    return (day.replace(day=28) + dt.timedelta(days=4)).replace(day=1)


def _of_report(name: str, rows: DataFrame, count: Column) -> DataFrame:
    """One row per month with the report's ``count`` over ``rows``."""
    return rows.groupBy("month").agg(count.alias("row_count")).withColumn("report", F.lit(name))


def anomaly_trends(
    store: Store, start: dt.date, end: dt.date, lookback_days: int = reports.LOOKBACK_DAYS
) -> DataFrame:
    """Rows of each report at the end of every month touched by ``[start, end]``.

    A month's end sees only releases from before it, with their links; all else counts as
    stored today.  Releases without a day are never seen.  Returns ``month`` (its first
    day), ``report`` and ``row_count``, 0 where a report is empty.
    """
    months = store.spark.range(1).select(F.explode(months_of_range(start, end)).alias("month"))
    grid = months.select("month", F.explode(F.array(*map(F.lit, reports.REPORTS))).alias("report"))
    if start > end:
        return grid.withColumn("row_count", F.lit(0).cast("long"))

    def seen(after: Column, until: Column | None = None) -> Column:
        """The months that end after one day and, if given, not after another."""
        last = F.lit(end) if until is None else F.least(F.lit(end), F.add_months(F.trunc(until, "MM"), -1))
        return F.explode(month_spine(F.greatest(after, F.lit(start)), last)).alias("month")

    day = F.col("release_date")
    recently = seen(day, F.date_add(day, lookback_days))
    store = store.with_tables(releases=store.releases.filter(day < F.lit(_month_end(end))))
    first_day = _month_end(start) - dt.timedelta(days=lookback_days)
    # Reports that name a release's project repeat its rows if the project is stored twice.
    projects = store.projects.groupBy(F.col("id").alias("project_id")).agg(F.count("*").alias("n_projects"))
    recent = reports.releases_since(store, first_day).join(projects, "project_id", "left")
    every = reports.releases_since(store, None)
    stories = reports.release_stories(store, recent)
    paths = cut(reports.paths(store, recent))

    pr_key = ["pr_id", "pr_owner", "pr_repository", "pr_number", "pr_title", "pr_open"]
    open_row = F.struct("story_key", "story_title", "pr_title", "release_title", "pr_close")
    complexity = reports.complexity_score(F.col("commit_count"), F.col("changed_files_count"))
    path_counts = {
        "zero_or_negative_lead_times": F.sum(F.when(F.col("earliest_commit_date") >= day, F.col("n_projects"))),
        "pull_requests_with_old_commits": F.sum(
            F.when(F.datediff("pr_open", "earliest_commit_date") > reports.OLD_COMMIT_DAYS, F.col("n_projects"))
        ),
        "pull_requests_with_high_complexity": F.sum(
            F.when(complexity > reports.COMPLEXITY_THRESHOLD, F.col("n_projects"))
        ),
        "releases_with_open_pull_requests": F.count_distinct(
            F.when(F.col("pr_close").isNull() | (F.col("pr_close") >= day), open_row)
        ),
    }
    resolved, created = (utc_date(instant(F.col(name))) for name in ("story_resolved", "story_created"))
    story_counts = {
        "releases_with_open_stories": F.count_if(F.datediff(resolved, day) > reports.OPEN_STORY_GRACE_DAYS),
        "releases_modified_after_release_date": F.sum(F.when(created > day, F.col("n_projects"))),
    }
    counted = [
        rows.groupBy("release_date")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .unpivot("release_date", list(counts), "report", "row_count")
        .select(recently, "report", "row_count")
        for rows, counts in ((paths, path_counts), (stories, story_counts))
    ]

    covered = recent.filter("n_projects > 0").select("project_id", "n_projects", recently).distinct()
    name = "projects_without_releases"
    counted += [
        months.select("month", F.lit(name).alias("report"), F.lit(store.projects.count()).alias("row_count")),
        _of_report(name, covered, -F.sum("n_projects")),
    ]

    shared = stories.select("story_id", "release_date", recently).groupBy("month", "story_id")
    shared = shared.agg(F.count_distinct("release_date").alias("days")).filter("days > 1")
    shared = shared.join(reports.release_stories(store, every).select("story_id", "release_date"), "story_id")
    counted.append(_of_report("releases_with_shared_stories", shared.filter(day < F.add_months("month", 1)), F.count("*")))

    reached = paths.select(*pr_key, "story_key", recently).groupBy("month", *pr_key)
    reached = reached.agg(F.count_distinct("story_key").alias("n_stories")).filter("n_stories > 1")
    counted.append(_of_report("pull_requests_in_multiple_stories", reached, F.count("*")))

    missing = stories.join(reports.without_pull_requests(stories, store), "story_id", "left_semi")
    missing = reports.with_project(missing, store).select(
        "story_id", "project_key", "project_title", "story_key", "story_type", "story_title", recently
    )
    counted.append(_of_report("stories_missing_pull_requests", missing.distinct(), F.count("*")))

    # A project and story type have a row while one of their stories was resolved recently.
    until = F.date_add(written_date(F.col("story_resolved")), lookback_days)
    spans = reports.release_stories(store, reports.with_project(every, store)).select(
        *("project_id", "project_key", "project_title", "story_type"),
        F.trunc("release_date", "MM").alias("after"),
        F.trunc(until, "MM").alias("until"),
    )
    types = spans.filter("until is not null").distinct()
    types = types.select("project_id", "project_key", "project_title", "story_type", seen(F.col("after"), F.col("until")))
    counted.append(_of_report("counts_of_stories_without_pull_requests", types.distinct(), F.count("*")))

    links = store.releases_stories.select("release_id")
    unlinked = every.join(links, "release_id", "left_anti").join(projects, "project_id", "left").groupBy("release_date")
    unlinked = unlinked.agg(F.sum(F.coalesce("n_projects", F.lit(1))).alias("n")).select(seen(day), "n")
    counted.append(_of_report("releases_missing_stories", unlinked, F.sum("n")))

    total = counted[0]
    for rows in counted[1:]:
        total = total.unionByName(rows)
    total = total.groupBy("month", "report").agg(F.sum("row_count").alias("row_count"))
    return grid.join(total, ["month", "report"], "left").select(
        "month", "report", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")
    )
