"""Lead times over periods: rolling windows, figures as they stood at earlier reports, and
whether a change between two periods is more than chance.

Lead times are whole days, so the lead times of any group are a *summary*: how often each
number of days occurs.  Summaries add up, have at most as many entries as there are
different days, and give exact counts, means and percentiles.
"""

from __future__ import annotations

import datetime as dt
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deliverylens.functions.dates import month_spine
from deliverylens.operators.metrics import eligible_pairs, scoped_pairs
from deliverylens.sources.store import Store

SCOPE = ["scope_type", "scope"]


def write_monthly_summaries(store: Store, start: dt.date | None, end: dt.date | None, folder: str) -> DataFrame:
    """Write one summary per scope and month of release to the new ``folder``; returns what was written.

    Columns are ``scope_type``, ``scope``, ``month`` and ``summary``, an array of
    ``days`` and how often they occur, ``n``.
    """
    days = scoped_pairs(store, start, end).groupBy(*SCOPE, F.trunc("release_date", "MM").alias("month"), F.col("lead_time").alias("days"))
    summary = F.sort_array(F.collect_list(F.struct("days", "n"))).alias("summary")
    summaries = days.agg(F.count("*").alias("n")).groupBy(*SCOPE, "month").agg(summary)
    summaries.write.mode("errorifexists").parquet(folder)
    return store.spark.read.schema(summaries.schema).parquet(folder)


def rolling_lead_time(
    summaries: DataFrame, start: dt.date | None, end: dt.date | None, windows: tuple[int, ...] = (3, 12)
) -> DataFrame:
    """Count, p50 and p85 of the lead times of each scope over windows of months, from stored summaries alone.

    ``month`` is a window's last, and lies in ``[start, end]``.  A percentile is the lead
    time at the exact rank, rounded up.  Windows without lead times are absent.
    """
    if start is None or end is None or start > end:
        start, end = dt.date(2000, 1, 2), dt.date(2000, 1, 1)
    sizes = F.explode(F.array(*map(F.lit, windows))).alias("window_months")
    entries = summaries.select(*SCOPE, F.col("month").alias("released"), sizes, "summary")
    reached = F.least(F.add_months("released", F.col("window_months") - 1), F.trunc(F.lit(end), "MM"))
    entries = entries.withColumn("month", F.explode(month_spine(F.greatest("released", F.trunc(F.lit(start), "MM")), reached)))
    entries = entries.select(*SCOPE, "month", "window_months", F.inline("summary"))
    group = [*SCOPE, "month", "window_months"]
    merged = entries.groupBy(*group, "days").agg(F.sum("n").alias("n"))
    up_to = Window.partitionBy(*group).orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    ranked = merged.select("*", F.sum("n").over(up_to).alias("rank"), F.sum("n").over(Window.partitionBy(*group)).alias("total"))

    def at(percent: int):
        # Whole numbers, as 0.85 times a count may fall just beside one.
        return F.min(F.when(F.col("rank") * 100 >= F.col("total") * percent, F.col("days"))).alias(f"p{percent}_lead_time")

    result = ranked.groupBy(*group).agg(F.sum("n").alias("pull_request_count"), at(50), at(85))
    return result.withColumn("window_months", F.col("window_months").cast("int"))


def lead_time_revisions(store: Store, lookups: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Each project's lead times per month of release as known at the end of that and every later month of the range.

    A pull request of a release is known once the release, the pull request, its details
    and a story that connects the two are stored.  Details came with the first lookup
    answered with status 200 (``lookups``: ``pr_id``, ``status``, ``looked_up_at``), or
    with the pull request if there was none.  Values are today's; only what was known
    differs.
    """
    releases = store.releases.filter(F.col("release_date").between(F.lit(start), F.lit(end)))
    releases = releases.select(F.col("id").alias("release_id"), "release_date", "project_id", F.col("created_at").alias("release_known"))
    projects = store.projects.select(F.col("id").alias("project_id"), "project_key")
    stories = store.stories.select(F.col("id").alias("story_id"), F.col("created_at").alias("story_known"))
    answered = lookups.filter("status = 200").groupBy("pr_id").agg(F.min("looked_up_at").alias("answered"))
    prs = store.pull_requests.select(F.col("id").alias("pr_id"), "earliest_commit_date", "created_at").join(answered, "pr_id", "left")
    paths = (
        releases.join(projects, "project_id")
        .join(store.releases_stories.select("release_id", "story_id"), "release_id")
        .join(stories, "story_id")
        .join(store.stories_pull_requests.select("story_id", "pr_id"), "story_id")
        .groupBy("pr_id", "release_id")
        .agg(*(F.first(name).alias(name) for name in ("project_key", "release_date", "release_known")), F.min("story_known").alias("story_known"))
    )
    known = F.greatest("release_known", "story_known", "created_at", F.coalesce("answered", "created_at"))
    month = F.trunc("release_date", "MM")
    pairs = paths.join(prs, "pr_id").select(
        "project_key",
        month.alias("release_month"),
        F.greatest(month, F.trunc(known, "MM")).alias("first_report"),
        F.datediff("release_date", "earliest_commit_date").alias("days"),
    )
    # Summaries, not pairs, are repeated for every later report.
    summaries = pairs.filter("days > 0").groupBy(*pairs.columns).agg(F.count("*").alias("n"))
    reports = summaries.withColumn("report_month", F.explode(month_spine(F.col("first_report"), F.lit(end))))
    return reports.groupBy("project_key", "release_month", "report_month").agg(
        F.sum("n").alias("pull_request_count"),
        (F.sum(F.col("days") * F.col("n")) / F.sum("n")).alias("mean_lead_time"),
        F.percentile("days", F.lit(0.5), F.col("n")).alias("median_lead_time"),
    )


#: Redrawn differences of medians for an interval, and the shares of them beside it.
REDRAWS = 20_000
BELOW, ABOVE = 0.025, 0.975


def redrawn_medians(days: np.ndarray, counts: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Medians of samples drawn with replacement, each as large as the summary they are drawn from.

    A sample's median depends only on its middle one or two values.  Their places among
    all values, as shares, follow a beta distribution, so each sample takes one or two
    random numbers whatever its size.
    """
    total = int(counts.sum())
    middle = (total + 1) // 2
    share = random.beta(middle, total - middle + 1, REDRAWS)
    places = [share]
    if total % 2 == 0:
        # The next value up is the smallest of those left above.
        places.append(1 - (1 - share) * random.random(REDRAWS) ** (1 / (total - middle)))
    up_to = np.cumsum(counts) / total
    drawn = [days[np.minimum(np.searchsorted(up_to, place), len(days) - 1)] for place in places]
    return np.mean(drawn, axis=0)


def _median(days: np.ndarray, counts: np.ndarray) -> float:
    up_to, total = np.cumsum(counts), int(counts.sum())
    return float(days[np.searchsorted(up_to, [(total + 1) // 2, total // 2 + 1])].mean())


def lead_time_change_check(store: Store, start: dt.date, middle: dt.date, end: dt.date, seed: int = 0) -> DataFrame:
    """Whether each project's median lead time changed between ``[start, middle)`` and ``[middle, end]``.

    ``low`` and ``high`` bound the 95 % bootstrap interval of the change: what it would be
    if the same lead times were drawn again at random.  The change ``is_real`` if the
    interval leaves out 0.  Projects without lead times in one of the periods are absent.
    The same input and ``seed`` give the same rows.
    """
    columns = (
        "count_before long, count_after long, median_before double, median_after double, "
        "median_change double, low double, high double, is_real boolean"
    )

    def compare(summary: pd.DataFrame) -> pd.DataFrame:
        key = summary["project_key"].iloc[0]
        random = np.random.default_rng([seed, zlib.crc32(str(key).encode())])
        summary = summary.sort_values("days")
        sides = [summary[summary["after"] == after] for after in (False, True)]
        if any(side.empty for side in sides):
            return pd.DataFrame()
        sides = [(side["days"].to_numpy(float), side["n"].to_numpy()) for side in sides]
        before, after = (_median(*side) for side in sides)
        first, second = (redrawn_medians(*side, random) for side in sides)
        low, high = np.quantile(second - first, [BELOW, ABOVE], method="inverted_cdf").tolist()
        row = (key, *(int(counts.sum()) for _, counts in sides), before, after, after - before, low, high, low > 0 or high < 0)
        return pd.DataFrame([row], columns=["project_key", *(part.split()[0] for part in columns.split(", "))])

    pairs = eligible_pairs(store, None, start, end).select("project_key", (F.col("release_date") >= F.lit(middle)).alias("after"), F.col("lead_time").alias("days"))
    summaries = pairs.groupBy("project_key", "after", "days").agg(F.count("*").alias("n"))
    return summaries.groupBy("project_key").applyInPandas(compare, f"project_key string, {columns}")
