"""Monthly lead time per project, kept current while pull request responses stream in.

A response can change or remove a pull request's first commit day, or bring the first
one.  That changes every month in which the pull request was released, also months
already published.  Which releases a pull request reached is read from the store once and
kept next to the stream.  After each micro-batch the months that its pull requests
reached are computed again, from all of their lead times, and published under the number
of the batch.  The figures of a month are those of its highest batch, so a batch that is
run twice after a restart changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.functions.urls import split_pr_key
from deliverylens.operators import metrics
from deliverylens.operators.load import PR_KEY
from deliverylens.plans.lineage import FEW_ROWS
from deliverylens.sources.store import PR_DETAIL_COLUMNS, Store, path_exists
from deliverylens.streaming.pages import StreamFolders
from deliverylens.streaming.streams import stream_pr_details, streamed_pr_details

GROUP = ["project_key", "first_day"]


def _reached(store: Store, start: dt.date, end: dt.date) -> DataFrame:
    """Each pull request with the releases of the range that it reached."""
    releases = metrics.date_filter(metrics.release_projects(store), start, end)
    pairs = metrics.release_pull_request_pairs(store, releases)
    return pairs.select(*PR_KEY, "earliest_commit_date", "release_date", "project_key", F.trunc("release_date", "MM").alias("first_day"))


def _figures(pairs: DataFrame) -> DataFrame:
    """The figures of each month in which some pair is ``new``; equal lead times are counted first."""
    days = F.datediff("release_date", "earliest_commit_date").cast("double")
    counts = pairs.groupBy(*GROUP, F.when(days > 0, days).alias("days")).agg(F.count("*").alias("n"), F.max("new").alias("new"))
    days, n = F.col("days"), F.col("n")
    return counts.groupBy(*GROUP).agg(
        metrics.counted_median(days, n).alias("median"),
        metrics.counted_mean(days, n).alias("mean"),
        F.coalesce(F.sum(F.when(days.isNotNull(), n)), F.lit(0)).alias("n"),
        F.max("new").alias("new"),
    ).filter("new").drop("new")


def stream_monthly_lead_time(
    spark: SparkSession,
    capture: str,
    folders: StreamFolders,
    store: Store,
    start: dt.date,
    end: dt.date,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the stream over what has arrived; the current figures of every project and month.

    Projects, releases, stories and links stay as stored.  A later call with the same
    ``folders``, store and range goes on where the last one stopped.
    """
    root = folders.root.rstrip("/")
    reached_path, published = f"{root}/reached", f"{root}/published"
    if not path_exists(spark, f"{reached_path}/_SUCCESS"):
        _reached(store, start, end).write.mode("append").parquet(reached_path)
    reached = spark.read.parquet(reached_path)
    if not path_exists(spark, f"{published}/batch_id=-1/_SUCCESS"):
        _figures(reached.withColumn("new", F.lit(True))).write.mode("append").parquet(f"{published}/batch_id=-1")

    def publish(batch_id: int) -> None:
        arrived = spark.read.schema("request_key string").parquet(f"{folders.updates}/batch_id={batch_id}")
        arrived = arrived.distinct().select(*split_pr_key(F.col("request_key")))
        pairs = reached
        if arrived.limit(FEW_ROWS + 1).count() <= FEW_ROWS:  # then they may have reached few months
            months = reached.join(F.broadcast(arrived), PR_KEY, "left_semi").select(*GROUP).distinct()
            pairs = reached.join(months, GROUP, "left_semi")
        details, _ = streamed_pr_details(spark, folders)
        answers = details.select(*PR_KEY, F.struct(*PR_DETAIL_COLUMNS).alias("d"), F.lit(False).alias("new"))
        answers = answers.unionByName(arrived.withColumn("new", F.lit(True)), allowMissingColumns=True)
        # The same choice as when details are stored, should two requests name one pull request.
        answers = answers.groupBy(*PR_KEY).agg(F.max("d").alias("d"), F.max("new").alias("new"))
        current = F.when(F.col("d").isNotNull(), F.col("d.earliest_commit_date")).otherwise(F.col("earliest_commit_date"))
        pairs = pairs.join(answers.hint("shuffle_hash"), PR_KEY, "left").select(
            *GROUP, "release_date", current.alias("earliest_commit_date"), F.coalesce("new", F.lit(False)).alias("new")
        )
        _figures(pairs).write.mode("append").parquet(f"{published}/batch_id={batch_id}")

    stream_pr_details(spark, capture, folders, max_files_per_trigger, after_batch=publish)
    return monthly_figures(spark, folders, store, start, end)


def monthly_figures(spark: SparkSession, folders: StreamFolders, store: Store, start: dt.date, end: dt.date) -> DataFrame:
    """What is published by now, with a row for every project and month of the range."""
    figures = spark.read.schema("project_key string, first_day date, median double, mean double, n long, batch_id long")
    figures = figures.parquet(f"{folders.root.rstrip('/')}/published").groupBy(*GROUP)
    figures = figures.agg(F.max_by(F.struct("median", "mean", "n"), "batch_id").alias("f")).select(*GROUP, "f.*")
    grid = store.projects.select("project_key").distinct()
    grid = grid.select("project_key", F.explode(metrics.months_of_range(start, end)).alias("first_day"))
    return grid.join(figures, GROUP, "left").select(
        "project_key",
        metrics.month_label(F.col("first_day")).alias("month"),
        metrics.rounded(F.col("median")).alias("median_lead_time"),
        metrics.rounded(F.col("mean")).alias("mean_lead_time"),
        F.coalesce("n", F.lit(0)).cast("long").alias("pull_request_count"),
    )
