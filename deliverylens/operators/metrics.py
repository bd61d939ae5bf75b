"""Lead time for changes and store summaries.

Lead time is counted per (release, pull request) pair: the days from the pull
request's first commit to the release day.  A pull request reached by a release
through several stories counts once for that release, and once more for every
other release it reached.  Zero and negative values are kept in the pairs and
left out of the metric.

Medians are exact (interpolated between the two middle values).  Spark's
``median`` aggregates partially: each task keeps a count per distinct value, and
lead times are whole days, so a scope holding a third of all rows still merges
small maps rather than gathering its rows in one task.  Medians do not compose,
so every scope is computed from base rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deliverylens.functions.dates import instant, month_spine, utc_date
from deliverylens.sources.store import Store

# Label of the scope holding every project, and of projects without a type.
ALL_SCOPE = "all"
UNKNOWN_TYPE = "unknown"

Keys = Iterable[str] | DataFrame | None


def release_projects(store: Store) -> DataFrame:
    """Releases of existing projects with the project columns."""
    releases = store.releases.select(
        F.col("id").alias("release_id"), "release_date", "project_id"
    )
    projects = store.projects.select(
        F.col("id").alias("project_id"), "project_key", "project_type"
    )
    return releases.join(projects, "project_id")


def release_pull_request_pairs(store: Store, releases: DataFrame | None = None) -> DataFrame:
    """One row per distinct (release, pull request) reached through a story.

    Inner joins release -> project -> releases_stories -> story (must exist) ->
    stories_pull_requests -> pull request (must exist).  Pairs are de-duplicated
    before they get the pull request columns, so no task sorts their text, and in the
    ``pr_id`` partitioning that the join needs anyway.
    """
    rel = releases if releases is not None else release_projects(store)
    links = store.releases_stories.select("release_id", "story_id")
    stories = store.stories.select(F.col("id").alias("story_id"))
    story_prs = store.stories_pull_requests.select("story_id", "pr_id")
    prs = store.pull_requests.select(
        F.col("id").alias("pr_id"),
        "pr_title",
        "pr_owner",
        "pr_repository",
        "pr_number",
        "pr_open",
        "pr_close",
        "earliest_commit_date",
    )
    paths = (
        rel.join(links, "release_id")
        .join(stories, "story_id", "left_semi")
        .join(story_prs, "story_id")
        .drop("story_id")
        .repartition("pr_id")
        .distinct()
    )
    return (
        paths.join(prs, "pr_id")
        .withColumn(
            "lead_time", F.datediff("release_date", "earliest_commit_date").cast("double")
        )
    )


LEAD_TIME_COLUMNS = (
    "release_id",
    "release_date",
    "project_key",
    "pr_id",
    "pr_title",
    "pr_owner",
    "pr_repository",
    "pr_number",
    "earliest_commit_date",
    "lead_time",
)


def lead_times(store: Store) -> DataFrame:
    """Lead time of every pull request in every release it reached.

    NULL when the pull request has no commit date; zero and negative values stay.
    """
    return release_pull_request_pairs(store).select(*LEAD_TIME_COLUMNS)


def _key_filter(df: DataFrame, keys: Keys, column: str = "project_key") -> DataFrame:
    if keys is None:
        return df
    if isinstance(keys, DataFrame):
        return df.join(keys.select(F.col(keys.columns[0]).alias(column)).distinct(), column, "left_semi")
    wanted = list(keys)
    if not wanted:
        return df.limit(0)
    return df.filter(F.col(column).isin(wanted))


def date_filter(df: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    if start is not None:
        df = df.filter(F.col("release_date") >= F.lit(start))
    if end is not None:
        df = df.filter(F.col("release_date") <= F.lit(end))
    return df


def eligible_pairs(
    store: Store, keys: Keys = None, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Pairs that count toward the metric: chosen projects (``None`` = every
    project), positive lead time, release day in ``[start, end]``.

    The project and date filters are applied to the release side before the
    joins, so they reach the Parquet scans.
    """
    rel = date_filter(_key_filter(release_projects(store), keys), start, end)
    return release_pull_request_pairs(store, rel).filter(F.col("lead_time") > 0)


def eligible_lead_times(
    store: Store, keys: Keys = None, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """(release_date, lead_time) of every pair that counts toward the metric."""
    return eligible_pairs(store, keys, start, end).select("release_date", "lead_time")


def counted_median(value: Column, n: Column) -> Column:
    """The exact median of values that occur ``n`` times each."""
    return F.percentile(value, F.lit(0.5), n)


def counted_mean(value: Column, n: Column) -> Column:
    """The mean of values that occur ``n`` times each, NULL values left out."""
    return F.sum(value * n) / F.sum(F.when(value.isNotNull(), n))


def _stat_columns() -> list[Column]:
    return [
        F.coalesce(F.avg("lead_time"), F.lit(0.0)).alias("mean_lead_time"),
        F.coalesce(F.median("lead_time"), F.lit(0.0)).cast("double").alias("median_lead_time"),
        F.count("lead_time").alias("pull_request_count"),
    ]


def lead_time_stats(
    store: Store, keys: Keys = None, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """One row: the range, mean and median lead time and the pair count.

    No eligible pair gives 0.0, 0.0 and 0 (a global aggregate always yields one row).
    """
    return (
        eligible_pairs(store, keys, start, end)
        .agg(*_stat_columns())
        .select(
            F.lit(start).cast("date").alias("start_date"),
            F.lit(end).cast("date").alias("end_date"),
            "mean_lead_time",
            "median_lead_time",
            "pull_request_count",
        )
    )


def _month_columns(first_day: Column) -> list[Column]:
    return [
        F.year(first_day).alias("year"),
        F.month(first_day).alias("month"),
        first_day.alias("first_day"),
        F.last_day(first_day).alias("last_day"),
    ]


def month_calendar(store: Store) -> DataFrame:
    """Every calendar month from each project's first to its last release."""
    spans = release_projects(store).groupBy("project_key").agg(
        F.min("release_date").alias("first"), F.max("release_date").alias("last")
    )
    months = spans.select(
        "project_key", F.explode(month_spine(F.col("first"), F.col("last"))).alias("first_day")
    )
    return months.select("project_key", *_month_columns(F.col("first_day")))


def months_of_range(start: dt.date, end: dt.date) -> Column:
    """First days of the months touched by ``[start, end]`` (empty if reversed)."""
    if start > end:
        return F.array().cast("array<date>")
    return month_spine(F.lit(start), F.lit(end))


def month_label(first_day: Column) -> Column:
    return F.date_format(first_day, "yyyy-M")


def rounded(col: Column) -> Column:
    """Round half to even, as an integer; an empty month is 0."""
    return F.bround(F.coalesce(col, F.lit(0.0)), 0).cast("long")


def monthly_lead_time(
    store: Store, keys: Keys, start: dt.date, end: dt.date
) -> DataFrame:
    """Monthly median and mean lead time, rounded half to even, empty months 0.

    Edge months only count days inside ``[start, end]``.  The month spine has
    one row per month of the parameter range and the monthly aggregate at most
    as many, so the join never shuffles the pairs.
    """
    spark = store.spark
    spine = spark.range(1).select(F.explode(months_of_range(start, end)).alias("first_day"))
    by_month = (
        eligible_pairs(store, keys, start, end)
        .groupBy(F.trunc("release_date", "MM").alias("first_day"))
        .agg(F.median("lead_time").alias("median"), F.avg("lead_time").alias("mean"))
    )
    return (
        spine.join(by_month, "first_day", "left")
        .orderBy("first_day")
        .select(
            month_label(F.col("first_day")).alias("month"),
            rounded(F.col("median")).alias("median_lead_time"),
            rounded(F.col("mean")).alias("mean_lead_time"),
        )
    )


def _type_scope(project_type: Column) -> Column:
    return F.when(
        project_type.isNull() | (project_type == ""), F.lit(UNKNOWN_TYPE)
    ).otherwise(project_type)


def _scopes_of(project_key: Column, project_type: Column) -> Column:
    """The three scopes a project belongs to."""
    return F.explode(
        F.array(
            F.struct(F.lit("project").alias("scope_type"), project_key.alias("scope")),
            F.struct(F.lit("project_type").alias("scope_type"), _type_scope(project_type).alias("scope")),
            F.struct(F.lit(ALL_SCOPE).alias("scope_type"), F.lit(ALL_SCOPE).alias("scope")),
        )
    )


def scope_list(store: Store) -> DataFrame:
    """Every scope: each stored project, each project type and ``all`` (present
    even when there are no projects)."""
    per_project = (
        store.projects.select(_scopes_of(F.col("project_key"), F.col("project_type")).alias("s"))
        .select("s.scope_type", "s.scope")
        .filter(F.col("scope_type") != ALL_SCOPE)
    )
    everything = store.spark.createDataFrame([(ALL_SCOPE, ALL_SCOPE)], "scope_type string, scope string")
    return per_project.unionByName(everything).distinct()


def scoped_pairs(store: Store, start: dt.date | None, end: dt.date | None, keys: Keys = None) -> DataFrame:
    """Eligible pairs of the chosen projects, once per scope they belong to."""
    return eligible_pairs(store, keys, start, end).select(
        _scopes_of(F.col("project_key"), F.col("project_type")).alias("s"),
        "release_date",
        "lead_time",
    ).select("s.scope_type", "s.scope", "release_date", "lead_time")


def lead_time_by_scope(
    store: Store, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Headline figures for every project, every project type and all projects.

    Each pair is expanded to its three scopes and aggregated once; the scope
    list (bounded by the project count) is joined back so that scopes without
    data get 0.0, 0.0 and 0.
    """
    stats = scoped_pairs(store, start, end).groupBy("scope_type", "scope").agg(
        F.avg("lead_time").alias("mean"),
        F.median("lead_time").alias("median"),
        F.count("lead_time").alias("n"),
    )
    return scope_list(store).join(stats, ["scope_type", "scope"], "left").select(
        "scope_type",
        "scope",
        F.coalesce("mean", F.lit(0.0)).alias("mean_lead_time"),
        F.coalesce("median", F.lit(0.0)).cast("double").alias("median_lead_time"),
        F.coalesce("n", F.lit(0)).cast("long").alias("pull_request_count"),
    )


def lead_time_trends(store: Store, start: dt.date, end: dt.date, keys: Keys = None) -> DataFrame:
    """Monthly series for every scope with data, plus its headline median and count.

    Only the projects in ``keys`` (``None`` = every project) belong to scopes.

    Equal lead times of a project and month are counted first.  From these counts one
    grouping-sets aggregation yields both the (scope, month) figures and
    the whole-range figures per scope.  Each scope with data gets every month
    of the range from a generator, and missing months are filled with 0.
    Scopes without data have only zero months and are left out.
    """
    counts = eligible_pairs(store, keys, start, end).groupBy(
        "project_key", "project_type", F.trunc("release_date", "MM").alias("first_day"), "lead_time"
    ).agg(F.count("*").alias("pairs"))
    scoped = counts.select(
        _scopes_of(F.col("project_key"), F.col("project_type")).alias("s"), "first_day", "lead_time", "pairs"
    ).select("s.scope_type", "s.scope", "first_day", "lead_time", "pairs")
    agg = scoped.groupingSets(
        [["scope_type", "scope", "first_day"], ["scope_type", "scope"]],
        "scope_type",
        "scope",
        "first_day",
    ).agg(
        counted_median(F.col("lead_time"), F.col("pairs")).alias("median"),
        counted_mean(F.col("lead_time"), F.col("pairs")).alias("mean"),
        F.sum("pairs").alias("n"),
        F.grouping_id().alias("level"),
    )
    totals = agg.filter(F.col("level") == 1).select(
        "scope_type",
        "scope",
        rounded(F.col("median")).alias("scope_median"),
        F.col("n").alias("scope_pr_count"),
    )
    monthly = agg.filter(F.col("level") == 0).select(
        "scope_type", "scope", "first_day", "median", "mean"
    )
    grid = totals.select(
        "scope_type", "scope", "scope_median", "scope_pr_count", F.explode(months_of_range(start, end)).alias("first_day")
    )
    return (
        grid.join(monthly, ["scope_type", "scope", "first_day"], "left")
        .orderBy("scope_type", "scope", "first_day")
        .select(
            "scope_type",
            "scope",
            month_label(F.col("first_day")).alias("month"),
            rounded(F.col("median")).alias("median_lead_time"),
            rounded(F.col("mean")).alias("mean_lead_time"),
            "scope_median",
            "scope_pr_count",
        )
    )


def lead_time_by_story_type(
    store: Store, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Count, mean and median lead time per story type: do fixes ship faster than features?

    A pull request counts once per release and type, however many stories of that
    type link it; one reached through two types counts in both.
    """
    stories = store.stories.select(F.col("id").alias("story_id"), "story_type")
    commits = store.pull_requests.select(F.col("id").alias("pr_id"), "earliest_commit_date")
    reached = (
        date_filter(release_projects(store), start, end)
        .select("release_id", "release_date")
        .join(store.releases_stories.select("release_id", "story_id"), "release_id")
        .join(stories, "story_id")
        .join(store.stories_pull_requests.select("story_id", "pr_id"), "story_id")
        .groupBy("pr_id", "release_id", "story_type")
        .agg(F.first("release_date").alias("release_date"))
    )
    days = F.datediff("release_date", "earliest_commit_date").cast("double")
    return (
        reached.join(commits, "pr_id")
        .select("story_type", days.alias("lead_time"))
        .filter(F.col("lead_time") > 0)
        .groupBy("story_type")
        .agg(
            F.count("lead_time").alias("pull_request_count"),
            F.avg("lead_time").alias("mean_lead_time"),
            F.median("lead_time").cast("double").alias("median_lead_time"),
        )
    )


def release_cadence(store: Store, start: dt.date, end: dt.date) -> DataFrame:
    """Releases per project and month of the range next to that month's lead time; gaps are 0."""
    month = F.trunc("release_date", "MM").alias("first_day")
    grid = store.projects.select("project_key").distinct()
    grid = grid.select("project_key", F.explode(months_of_range(start, end)).alias("first_day"))
    releases = date_filter(release_projects(store), start, end).groupBy("project_key", month)
    pairs = eligible_pairs(store, None, start, end).groupBy("project_key", month)
    figures = pairs.agg(F.count("lead_time").alias("pairs"), F.median("lead_time").alias("median"))
    return (
        grid.join(releases.agg(F.count("*").alias("releases")), ["project_key", "first_day"], "left")
        .join(figures, ["project_key", "first_day"], "left")
        .select(
            "project_key",
            month_label(F.col("first_day")).alias("month"),
            F.coalesce("releases", F.lit(0)).cast("long").alias("release_count"),
            F.coalesce("pairs", F.lit(0)).cast("long").alias("pull_request_count"),
            rounded(F.col("median")).alias("median_lead_time"),
        )
    )


# Splits whose squared differences exceed the smallest sum by this share of the unsplit sum count as equal.
TIED = 1e-9


def lead_time_shifts(
    store: Store, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """The month that best parts each project's lead times into an earlier and a later level.

    The best split leaves the least squared difference from the means of its two
    sides; of equal ones the earliest counts.  Projects need lead times in two
    months.  Pairs are reduced to a row per project and month before anything is
    compared.
    """
    month = F.trunc("release_date", "MM").alias("change_month")
    days = F.col("lead_time")
    months = eligible_pairs(store, None, start, end).filter("project_key is not null").groupBy("project_key", month).agg(
        F.count(days).alias("n"), F.sum(days).alias("total"), (F.var_pop(days) * F.count(days)).alias("inside")
    )
    project = Window.partitionBy("project_key")
    earlier = project.orderBy("change_month").rowsBetween(Window.unboundedPreceding, -1)
    splits = months.select(
        "*",
        F.sum("n").over(earlier).alias("count_before"),
        F.sum("total").over(earlier).alias("total_before"),
        F.sum("n").over(project).alias("n_all"),
        F.sum("total").over(project).alias("total_all"),
    )
    mean = F.col("total_all") / F.col("n_all")
    unsplit = F.sum(F.col("inside") + F.col("n") * F.pow(F.col("total") / F.col("n") - mean, 2)).over(project)
    splits = splits.select(
        "project_key",
        "change_month",
        "count_before",
        (F.col("n_all") - F.col("count_before")).alias("count_after"),
        (F.col("total_before") / F.col("count_before")).alias("mean_before"),
        ((F.col("total_all") - F.col("total_before")) / (F.col("n_all") - F.col("count_before"))).alias("mean_after"),
        unsplit.alias("unsplit"),
    ).filter("count_before is not null")
    # What a split takes off the squared differences is what lies between its sides.
    between = F.pow(F.col("mean_after") - F.col("mean_before"), 2) * F.col("count_before") * F.col("count_after")
    splits = splits.withColumn("explained", between / (F.col("count_before") + F.col("count_after")))
    best = F.max("explained").over(project)
    columns = ("change_month", "count_before", "count_after", "mean_before", "mean_after")
    share = F.when(F.col("unsplit") > 0, F.col("explained") / F.col("unsplit")).otherwise(0.0)
    return (
        splits.withColumn("tied", F.col("explained") >= best - TIED * F.col("unsplit"))
        .filter("tied")
        .groupBy("project_key")
        .agg(F.min(F.struct(*columns, share.alias("explained_share"))).alias("s"))
        .select("project_key", "s.*")
    )


# Upper bounds in days of the performance levels: a week, a month, six months.
LEVELS = (("high", 7), ("medium", 30), ("low", 180), ("beyond", None))


def lead_time_levels(
    store: Store, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """How many pull requests of each scope reached each performance level, and their share."""
    counts, above = [], 0
    for level, bound in LEVELS:
        inside = F.col("lead_time") > above
        if bound is not None:
            inside, above = inside & (F.col("lead_time") <= bound), bound
        counts.append(F.struct(F.lit(level).alias("level"), F.count_if(inside).alias("n")))
    scopes = scoped_pairs(store, start, end).groupBy("scope_type", "scope")
    levels = scopes.agg(F.count("*").alias("total"), F.array(*counts).alias("levels"))
    return levels.select("scope_type", "scope", "total", F.inline("levels")).select(
        "scope_type", "scope", "level", F.col("n").alias("pull_request_count"), (F.col("n") / F.col("total")).alias("share")
    )


def lead_time_by_release(
    store: Store, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Count, mean and median lead time of each release with eligible pairs."""
    return (
        eligible_pairs(store, None, start, end)
        .groupBy("release_id", "project_key", "release_date")
        .agg(
            F.count("lead_time").alias("pull_request_count"),
            F.avg("lead_time").alias("mean_lead_time"),
            F.median("lead_time").cast("double").alias("median_lead_time"),
        )
    )


def lead_time_by_repository(
    store: Store, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Count, mean and median lead time per code repository.

    A repository may hold a large share of all pull requests; count, mean and
    median all aggregate partially before the shuffle, so its group arrives as
    one small partial state per task.
    """
    return (
        eligible_pairs(store, None, start, end)
        .groupBy("pr_owner", "pr_repository")
        .agg(
            F.count("lead_time").alias("pull_request_count"),
            F.avg("lead_time").alias("mean_lead_time"),
            F.median("lead_time").cast("double").alias("median_lead_time"),
        )
    )


def pr_stage_durations(store: Store) -> DataFrame:
    """Each pair's lead time split into coding, review and waiting-to-ship days."""
    return release_pull_request_pairs(store).select(
        "release_id",
        "pr_id",
        F.datediff("pr_open", "earliest_commit_date").cast("long").alias("coding_days"),
        F.datediff("pr_close", "pr_open").cast("long").alias("review_days"),
        F.datediff("release_date", "pr_close").cast("long").alias("shipping_days"),
        "lead_time",
    )


# Relative accuracy of approximate percentiles: ranks within 1/ACCURACY of the count.
PERCENTILE_ACCURACY = 10_000


def approx_lead_time_percentiles(
    store: Store, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """p50, p85 and p95 lead time per project from mergeable quantile sketches.

    Every returned percentile is one of the project's lead times whose rank is
    within ``count / PERCENTILE_ACCURACY`` of the exact rank.
    """
    pct = F.percentile_approx("lead_time", [0.5, 0.85, 0.95], PERCENTILE_ACCURACY)
    return (
        eligible_pairs(store, None, start, end)
        .groupBy("project_key")
        .agg(F.count("lead_time").alias("pull_request_count"), pct.alias("p"))
        .select(
            "project_key",
            "pull_request_count",
            F.col("p")[0].alias("p50_lead_time"),
            F.col("p")[1].alias("p85_lead_time"),
            F.col("p")[2].alias("p95_lead_time"),
        )
    )


def list_projects(store: Store, types: Iterable[str] | None = None) -> DataFrame:
    """Stored projects, or only those whose type equals one of ``types``."""
    projects = store.projects.select(
        "id", "project_internal_id", "project_key", "project_title", "project_type"
    )
    if types is None:
        return projects
    wanted = list(types)
    if not wanted:
        return projects.limit(0)
    return projects.filter(F.col("project_type").isin(wanted))


def project_titles(store: Store, types: Iterable[str]) -> DataFrame:
    """(project_key, project_title) of the projects of the given types."""
    return list_projects(store, types).select("project_key", "project_title")


def data_summary(store: Store) -> DataFrame:
    """Counts and date spans of releases, stories and pull requests (three rows)."""
    releases = store.releases.agg(
        F.count(F.lit(1)).alias("count"),
        F.min("release_date").alias("earliest_date"),
        F.max("release_date").alias("latest_date"),
    ).select(F.lit(1).alias("id"), F.lit("releases").alias("type"), "*")
    stories = store.stories.agg(
        F.count(F.lit(1)).alias("count"),
        F.min(utc_date(instant(F.col("story_created")))).alias("earliest_date"),
        F.max(utc_date(instant(F.col("story_resolved")))).alias("latest_date"),
    ).select(F.lit(2).alias("id"), F.lit("stories").alias("type"), "*")
    prs = store.pull_requests.agg(
        F.count(F.lit(1)).alias("count"),
        F.min("pr_open").alias("earliest_date"),
        F.max("pr_close").alias("latest_date"),
    ).select(F.lit(3).alias("id"), F.lit("pull requests").alias("type"), "*")
    return releases.unionByName(stories).unionByName(prs)


def waiting_releases(store: Store) -> DataFrame:
    """Releases with no story link and no no-story marker, at any date."""
    return (
        store.releases.join(
            store.releases_stories.select(F.col("release_id").alias("id")), "id", "left_anti"
        ).join(
            store.releases_without_stories.select(F.col("release_id").alias("id")), "id", "left_anti"
        )
    )


def waiting_stories(store: Store) -> DataFrame:
    """Stories with no pull request link and no no-link marker."""
    return (
        store.stories.join(
            store.stories_pull_requests.select(F.col("story_id").alias("id")), "id", "left_anti"
        ).join(
            store.stories_without_pull_requests.select(F.col("story_id").alias("id")),
            "id",
            "left_anti",
        )
    )


def waiting_pull_requests(store: Store) -> DataFrame:
    """Stub pull requests (no title yet) with no fetch-failure marker."""
    return store.pull_requests.filter(F.col("pr_title").isNull()).join(
        store.pull_requests_fetch_failures.select(F.col("pr_id").alias("id")), "id", "left_anti"
    )


def load_progress(store: Store) -> DataFrame:
    """Items still waiting at each build stage (three rows)."""
    parts = [
        (1, "releases waiting for stories", waiting_releases(store)),
        (2, "stories waiting for pull requests", waiting_stories(store)),
        (3, "pull requests waiting for full details", waiting_pull_requests(store)),
    ]
    out = None
    for ident, label, df in parts:
        row = df.agg(F.count(F.lit(1)).alias("count")).select(
            F.lit(ident).alias("id"), F.lit(label).alias("type"), "count"
        )
        out = row if out is None else out.unionByName(row)
    return out


TREND_COLUMNS = (
    "scope_type",
    "scope",
    "month",
    "median_lead_time",
    "mean_lead_time",
    "scope_median",
    "scope_pr_count",
)


def write_trend_series(trends: DataFrame, folder: str) -> DataFrame:
    """Write one chart series per scope (a Parquet folder per scope type and
    scope) and return what was written.

    Besides naming the folders, both columns stay inside the files, as ``series_type``
    and ``series``.  So a name that is empty, or looks like a number, comes back as it was.
    """
    (
        trends.select(*TREND_COLUMNS, F.col("scope_type").alias("series_type"), F.col("scope").alias("series"))
        .repartition("scope_type", "scope")
        .sortWithinPartitions("scope_type", "scope", F.to_date("month", "yyyy-M"))
        .write.mode("errorifexists")
        .partitionBy("scope_type", "scope")
        .parquet(folder)
    )
    names = {"scope_type": "series_type", "scope": "series"}
    columns = [F.col(names.get(name, name)).alias(name) for name in TREND_COLUMNS]
    schema = trends.select(*(F.col(name).alias(names.get(name, name)) for name in TREND_COLUMNS)).schema
    return trends.sparkSession.read.schema(schema).parquet(folder).select(*columns)
