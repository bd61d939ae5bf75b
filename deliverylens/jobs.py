"""Runnable jobs: each takes a Spark session and a store folder.

A store folder holds the nine stored tables and, for the build and capture
jobs, the captured API responses (``api_responses.parquet``).  Parameters a
job needs but a caller did not give default to the store itself:

* ``as_of`` (the instant reports look back from) is the last load instant of
  the store: the greatest ``created_at`` of its entities.  Build jobs use the
  greatest ``captured_at`` of the capture instead, since they load it.
* the metric range runs from the earliest to the latest release day, so the
  metric covers the whole history;
* metric jobs cover every stored project.

Every job returns a lazy DataFrame, except where its purpose is to write
(snapshots, report files, builds, streams); those write under a new folder of
the shared folder named by ``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.functions.dates import as_utc_naive, from_micros, utc_now
from deliverylens.operators import adhoc
from deliverylens.operators import export as _export
from deliverylens.operators import extract as _extract
from deliverylens.operators import integrity
from deliverylens.operators import load as _load
from deliverylens.operators import differences, flow, metrics, periods, refetch, reports, trends
from deliverylens.operators import responses as _responses
from deliverylens.plans import build as _build
from deliverylens.plans import refresh as _refresh
from deliverylens.plans.lineage import cut
from deliverylens.sources.capture import capture_path, read_capture
from deliverylens.sources.capture import latest_responses as _latest
from deliverylens.session import ensure_utc, fresh_dir
from deliverylens.sources import store as store_io
from deliverylens.sources.latest import LatestResponses, update_by_day
from deliverylens.sources.store import Store, conform, read_store, read_table, table_path
from deliverylens.streaming import monthly, streams
from deliverylens.streaming.pages import StreamFolders


@dataclass(frozen=True)
class StoreWindow:
    """Default parameters derived from a store."""

    as_of: dt.datetime
    start: dt.date | None
    end: dt.date | None


def store_window(store: Store) -> StoreWindow:
    """Last load instant and release-day span of a store, in one small job."""
    no_day = F.lit(None).cast("date").alias("release_date")
    rows = (
        store.projects.select("created_at", no_day)
        .unionByName(store.releases.select("created_at", "release_date"))
        .unionByName(store.stories.select("created_at", no_day))
        .unionByName(store.pull_requests.select("created_at", no_day))
    )
    got = rows.agg(
        F.unix_micros(F.max("created_at")).alias("as_of"),
        F.min("release_date").alias("start"),
        F.max("release_date").alias("end"),
    ).first()
    return StoreWindow(as_of=from_micros(got["as_of"]) or utc_now(), start=got["start"], end=got["end"])


def _span(store: Store, start: dt.date | None, end: dt.date | None) -> tuple[dt.date, dt.date]:
    """The given range, its open ends taken from the store's releases; empty if there are none."""
    if start is None or end is None:
        w = store_window(store)
        start, end = start or w.start or dt.date(2000, 1, 2), end or w.end or dt.date(2000, 1, 1)
    return start, end


def _lookups(spark: SparkSession, store_dir: str) -> DataFrame:
    """The log of how detail lookups of earlier loads were answered."""
    return spark.read.parquet(f"{store_dir.rstrip('/')}/pull_request_lookups.parquet")


def _open(spark: SparkSession, store_dir: str) -> Store:
    ensure_utc(spark)
    return read_store(spark, store_dir)


# --- store reads -----------------------------------------------------------


def pull_request_urls(spark: SparkSession, store_dir: str) -> DataFrame:
    """Stored pull requests with their web address."""
    return store_io.pull_request_urls(_open(spark, store_dir))


def write_store_snapshot(spark: SparkSession, store_dir: str) -> DataFrame:
    """Copy the store to a new folder of the shared folder; row counts read back."""
    store = _open(spark, store_dir)
    return store_io.write_store_snapshot(store, fresh_dir(spark, "store-snapshot"), source=store_dir)


def initialize_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Create any missing table of the store empty; row counts of all nine."""
    ensure_utc(spark)
    return store_io.initialize_store(spark, store_dir)


# --- metrics ---------------------------------------------------------------


def lead_times(spark: SparkSession, store_dir: str) -> DataFrame:
    """Lead time of every pull request in every release it reached."""
    return metrics.lead_times(_open(spark, store_dir))


def eligible_lead_times(spark: SparkSession, store_dir: str) -> DataFrame:
    """Lead times counting toward the metric, all projects, whole history."""
    store = _open(spark, store_dir)
    w = store_window(store)
    return metrics.eligible_lead_times(store, None, w.start, w.end)


def lead_time_stats(spark: SparkSession, store_dir: str) -> DataFrame:
    """Headline mean, median and count over all projects and the whole history."""
    store = _open(spark, store_dir)
    w = store_window(store)
    return metrics.lead_time_stats(store, None, w.start, w.end)


def month_calendar(spark: SparkSession, store_dir: str) -> DataFrame:
    """Month spine of every project with releases."""
    return metrics.month_calendar(_open(spark, store_dir))


def monthly_lead_time(spark: SparkSession, store_dir: str) -> DataFrame:
    """Monthly median and mean over all projects and the whole history."""
    store = _open(spark, store_dir)
    w = store_window(store)
    if w.start is None:
        return metrics.monthly_lead_time(store, None, dt.date(2000, 1, 2), dt.date(2000, 1, 1))
    return metrics.monthly_lead_time(store, None, w.start, w.end)


def lead_time_by_scope(spark: SparkSession, store_dir: str) -> DataFrame:
    """Headline figures per project, per project type and overall."""
    store = _open(spark, store_dir)
    w = store_window(store)
    return metrics.lead_time_by_scope(store, w.start, w.end)


def lead_time_trends(spark: SparkSession, store_dir: str) -> DataFrame:
    """Monthly series of every scope with data (the chart job): one series per
    scope written under a new folder of the shared folder, and read back."""
    store = _open(spark, store_dir)
    w = store_window(store)
    if w.start is None:
        trends = metrics.lead_time_trends(store, dt.date(2000, 1, 2), dt.date(2000, 1, 1))
    else:
        trends = metrics.lead_time_trends(store, w.start, w.end)
    return metrics.write_trend_series(trends, fresh_dir(spark, "lead-time-trends"))


def lead_time_by_release(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per-release lead-time figures over the whole history."""
    store = _open(spark, store_dir)
    w = store_window(store)
    return metrics.lead_time_by_release(store, w.start, w.end)


def lead_time_by_repository(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per-repository lead-time figures over the whole history."""
    store = _open(spark, store_dir)
    w = store_window(store)
    return metrics.lead_time_by_repository(store, w.start, w.end)


def lead_time_by_story_type(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per-story-type lead-time figures over the whole history."""
    store = _open(spark, store_dir)
    w = store_window(store)
    return metrics.lead_time_by_story_type(store, w.start, w.end)


def release_cadence(spark: SparkSession, store_dir: str) -> DataFrame:
    """Releases and lead time per project and month over the whole history."""
    store = _open(spark, store_dir)
    w = store_window(store)
    if w.start is None:
        return metrics.release_cadence(store, dt.date(2000, 1, 2), dt.date(2000, 1, 1))
    return metrics.release_cadence(store, w.start, w.end)


def lead_time_shifts(spark: SparkSession, store_dir: str) -> DataFrame:
    """The month in which each project's lead time changed most, over the whole history."""
    store = _open(spark, store_dir)
    w = store_window(store)
    return metrics.lead_time_shifts(store, w.start, w.end)


def lead_time_levels(spark: SparkSession, store_dir: str) -> DataFrame:
    """Spread of lead times over the performance levels, over the whole history."""
    store = _open(spark, store_dir)
    w = store_window(store)
    return metrics.lead_time_levels(store, w.start, w.end)


def rolling_lead_time(spark: SparkSession, store_dir: str) -> DataFrame:
    """Store monthly lead-time summaries and answer 3- and 12-month windows from them, over the whole history."""
    store = _open(spark, store_dir)
    w = store_window(store)
    summaries = periods.write_monthly_summaries(store, w.start, w.end, fresh_dir(spark, "monthly-summaries"))
    return periods.rolling_lead_time(summaries, w.start, w.end)


def lead_time_revisions(
    spark: SparkSession, store_dir: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """What each month's lead time looked like at later months' ends, by default over the whole history."""
    store = _open(spark, store_dir)
    start, end = _span(store, start, end)
    return periods.lead_time_revisions(store, _lookups(spark, store_dir), start, end)


def lead_time_change_check(
    spark: SparkSession,
    store_dir: str,
    start: dt.date | None = None,
    middle: dt.date | None = None,
    end: dt.date | None = None,
    seed: int = 0,
) -> DataFrame:
    """Whether projects' median lead times changed between two periods, by default the halves of the history."""
    store = _open(spark, store_dir)
    start, end = _span(store, start, end)
    return periods.lead_time_change_check(store, start, middle or start + (end - start) / 2, end, seed)


def open_work_by_day(
    spark: SparkSession, store_dir: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Stories and pull requests open on each day per project, by default over the whole history."""
    store = _open(spark, store_dir)
    return flow.open_work_by_day(store, *_span(store, start, end))


def time_to_close(spark: SparkSession, store_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """How long each repository's pull requests take to close, by default as of the store's last load."""
    store = _open(spark, store_dir)
    return flow.time_to_close(store, as_of or store_window(store).as_of.date())


def linked_story_groups(spark: SparkSession, store_dir: str) -> DataFrame:
    """Groups of stories tied by shared pull requests, and whether they shipped together."""
    return flow.linked_story_groups(_open(spark, store_dir))


def pr_stage_durations(spark: SparkSession, store_dir: str) -> DataFrame:
    """Coding, review and waiting-to-ship days of every (release, pull request)."""
    return metrics.pr_stage_durations(_open(spark, store_dir))


def approx_lead_time_percentiles(spark: SparkSession, store_dir: str) -> DataFrame:
    """Approximate p50, p85 and p95 lead time per project."""
    store = _open(spark, store_dir)
    w = store_window(store)
    return metrics.approx_lead_time_percentiles(store, w.start, w.end)


def list_projects(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every stored project."""
    return metrics.list_projects(_open(spark, store_dir))


def data_summary(spark: SparkSession, store_dir: str) -> DataFrame:
    """Counts and date spans of releases, stories and pull requests."""
    return metrics.data_summary(_open(spark, store_dir))


def load_progress(spark: SparkSession, store_dir: str) -> DataFrame:
    """Items still waiting at each build stage."""
    return metrics.load_progress(_open(spark, store_dir))


# --- reports ---------------------------------------------------------------


def _report(name: str):
    def job(spark: SparkSession, store_dir: str) -> DataFrame:
        store = _open(spark, store_dir)
        if name == "releases_missing_stories":
            return reports.releases_missing_stories(store)
        return reports.run_report(name, store, store_window(store).as_of)

    job.__name__ = name
    job.__doc__ = f"The {name.replace('_', ' ')} report, as of the store's last load."
    return job


projects_without_releases = _report("projects_without_releases")
zero_or_negative_lead_times = _report("zero_or_negative_lead_times")
releases_with_open_pull_requests = _report("releases_with_open_pull_requests")
releases_with_open_stories = _report("releases_with_open_stories")
releases_modified_after_release_date = _report("releases_modified_after_release_date")
releases_with_shared_stories = _report("releases_with_shared_stories")
pull_requests_with_old_commits = _report("pull_requests_with_old_commits")
pull_requests_in_multiple_stories = _report("pull_requests_in_multiple_stories")
pull_requests_with_high_complexity = _report("pull_requests_with_high_complexity")
stories_missing_pull_requests = _report("stories_missing_pull_requests")
counts_of_stories_without_pull_requests = _report("counts_of_stories_without_pull_requests")
releases_missing_stories = _report("releases_missing_stories")


# --- capture ---------------------------------------------------------------



def _raw(spark: SparkSession, store_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_capture(spark, capture_path(store_dir))


def _latest_of(spark: SparkSession, store_dir: str) -> DataFrame:
    return _latest(_raw(spark, store_dir))


def _capture_range(raw: DataFrame) -> _build.BuildRange:
    """Everything released up to the UTC day of the latest capture, as of that capture."""
    as_of = _build.capture_instant(raw) or utc_now()
    return _build.BuildRange(None, as_utc_naive(as_of).date(), as_of)


def latest_responses(spark: SparkSession, store_dir: str) -> DataFrame:
    """The latest capture of every requested page."""
    return _latest_of(spark, store_dir)


def update_latest_responses(
    spark: SparkSession, store_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Bring a stored table of current responses up to date, day by day; what each day changed.

    The table is new, or the one in ``table_dir``, which then reads only later captures.
    """
    table = LatestResponses(spark, table_dir or fresh_dir(spark, "latest-responses"))
    return update_by_day(table, _raw(spark, store_dir))


def classify_responses(spark: SparkSession, store_dir: str) -> DataFrame:
    """What a load does with each latest response."""
    return _responses.classify_responses(_latest_of(spark, store_dir))


def quarantine_responses(spark: SparkSession, store_dir: str) -> DataFrame:
    """Write the unusable responses to a quarantine table of their own and return it."""
    bad = _responses.quarantine_responses(_latest_of(spark, store_dir))
    folder = fresh_dir(spark, "quarantine")
    bad.write.mode("errorifexists").parquet(folder)
    return spark.read.schema(bad.schema).parquet(folder)


def capture_status_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Responses, distinct requests and duplicates per endpoint and status."""
    ensure_utc(spark)
    return _responses.capture_status_counts(read_capture(spark, capture_path(store_dir)))


def release_capture_completeness(spark: SparkSession, store_dir: str) -> DataFrame:
    """Whether each requested release's issue pages were captured to the end."""
    return _responses.release_capture_completeness(_latest_of(spark, store_dir))


def requests_to_fetch_again(spark: SparkSession, store_dir: str) -> DataFrame:
    """Captured requests to repeat before a load."""
    return refetch.requests_to_fetch_again(_latest_of(spark, store_dir))


def stale_stub_pull_requests(spark: SparkSession, store_dir: str) -> DataFrame:
    """Stubs whose lookups failed in every load logged in ``pull_request_lookups`` and in the capture."""
    return refetch.stale_stub_pull_requests(_open(spark, store_dir), _lookups(spark, store_dir), _raw(spark, store_dir))


def differences_from_capture(spark: SparkSession, store_dir: str) -> DataFrame:
    """Stored values that the capture contradicts, for releases up to the capture day."""
    store, raw = _open(spark, store_dir), _raw(spark, store_dir)
    rng = _capture_range(raw)
    return differences.differences_from_capture(store, _latest(raw), rng.start, rng.end)


def extract_projects(spark: SparkSession, store_dir: str) -> DataFrame:
    """Software projects of the captured project list."""
    return _extract.extract_projects(_latest_of(spark, store_dir))


def extract_releases(spark: SparkSession, store_dir: str) -> DataFrame:
    """Released versions of software projects up to the capture day."""
    rng = _capture_range(_raw(spark, store_dir))
    return _extract.extract_releases(_latest_of(spark, store_dir), rng.start, rng.end)


def extract_stories(spark: SparkSession, store_dir: str) -> DataFrame:
    """One story row per captured issue and requested release."""
    return _extract.extract_stories(_latest_of(spark, store_dir))


def choose_link_responses(spark: SparkSession, store_dir: str) -> DataFrame:
    """The development-status lookup believed for each story."""
    return _extract.choose_link_responses(_latest_of(spark, store_dir))


def extract_story_links(spark: SparkSession, store_dir: str) -> DataFrame:
    """Pull requests each story links to, from its chosen lookup."""
    return _extract.extract_story_links(_extract.choose_link_responses(_latest_of(spark, store_dir)))


def summarize_commits(spark: SparkSession, store_dir: str) -> DataFrame:
    """Commit count and day range per pull request from captured commit pages."""
    return _extract.summarize_commits(_latest_of(spark, store_dir))


def extract_pr_details(spark: SparkSession, store_dir: str) -> DataFrame:
    """Detail columns of every pull request found in the capture."""
    return _extract.extract_pr_details(_latest_of(spark, store_dir))


def pull_requests_not_found(spark: SparkSession, store_dir: str) -> DataFrame:
    """Pull requests the code host reported as not found."""
    return _extract.pull_requests_not_found(_latest_of(spark, store_dir))


# --- loaders ---------------------------------------------------------------


def _write_tables(spark: SparkSession, purpose: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write changed tables to a new folder of the shared folder and read them back."""
    folder = fresh_dir(spark, purpose)
    out = {}
    for name, df in tables.items():
        conform(df, name).write.mode("errorifexists").parquet(table_path(folder, name))
        out[name] = read_table(spark, folder, name)
    return out


def _loaded(spark: SparkSession, store_dir: str):
    """Store, latest responses and range of a load; a capture holding a response
    that must abort a load fails here, before anything is written."""
    store, raw = _open(spark, store_dir), _raw(spark, store_dir)
    _responses.check_capture(raw)
    return store, _latest(raw), _capture_range(raw)


def load_projects(spark: SparkSession, store_dir: str) -> DataFrame:
    """Add the captured software projects to the stored ones; write the table."""
    store, latest, rng = _loaded(spark, store_dir)
    new = _load.load_projects(store, _extract.extract_projects(latest), rng.as_of)
    out = _write_tables(spark, "projects", projects=new.projects)["projects"]
    return metrics.list_projects(store.with_tables(projects=out))


def retag_projects(spark: SparkSession, store_dir: str) -> DataFrame:
    """Give projects without a type (NULL or empty) the type ``unknown``; write the table."""
    store = _open(spark, store_dir)
    untyped = store.projects.filter(
        F.col("project_type").isNull() | (F.col("project_type") == "")
    ).select("project_key")
    new = _load.retag_projects(store, untyped, metrics.UNKNOWN_TYPE)
    out = _write_tables(spark, "projects", projects=new.projects)["projects"]
    return metrics.list_projects(store.with_tables(projects=out))


RELEASE_COLUMNS = ["id", "release_internal_id", "release_title", "release_description", "release_date", "project_id"]
STORY_OUTPUT = ["id", "story_internal_id", "story_key", "story_title", "story_type", "story_created", "story_resolved"]


def load_releases(spark: SparkSession, store_dir: str) -> DataFrame:
    """Add captured releases (up to the capture day) of stored projects; write the table."""
    store, latest, rng = _loaded(spark, store_dir)
    batch = _extract.extract_releases(latest, rng.start, rng.end)
    new = _load.load_releases(store, batch, rng.as_of)
    return _write_tables(spark, "releases", releases=new.releases)["releases"].select(*RELEASE_COLUMNS)


def _typed_stories(stories: DataFrame) -> DataFrame:
    from deliverylens.functions.dates import instant

    return stories.select(
        "id",
        "story_internal_id",
        "story_key",
        "story_title",
        "story_type",
        instant(F.col("story_created")).alias("story_created"),
        instant(F.col("story_resolved")).alias("story_resolved"),
    )


def _story_batch(latest: DataFrame) -> DataFrame:
    return _load.story_batch(_extract.with_story_times(_extract.story_rows(latest)))


def load_stories(spark: SparkSession, store_dir: str) -> DataFrame:
    """Add captured stories, first write wins on internal id and key; write the table."""
    store, latest, rng = _loaded(spark, store_dir)
    new = _load.load_stories(store, _story_batch(latest), rng.as_of)
    return _typed_stories(_write_tables(spark, "stories", stories=new.stories)["stories"])


def link_release_stories(spark: SparkSession, store_dir: str) -> DataFrame:
    """Load captured releases and stories, then link them; write the three tables."""
    store, latest, rng = _loaded(spark, store_dir)
    store = _load.load_releases(store, _extract.extract_releases(latest, rng.start, rng.end), rng.as_of)
    batch = cut(_story_batch(latest))
    store = _load.load_stories(store, batch, rng.as_of)
    store = _load.link_release_stories(store, batch)
    out = _write_tables(
        spark,
        "release-links",
        releases=store.releases,
        stories=store.stories,
        releases_stories=store.releases_stories,
    )
    return _load.release_story_links(store.with_tables(**out))


def load_story_links(spark: SparkSession, store_dir: str) -> DataFrame:
    """Store stubs and story links from the chosen lookups; write both tables."""
    store, latest, rng = _loaded(spark, store_dir)
    links = _extract.extract_story_links(_extract.choose_link_responses(latest))
    store = _load.load_story_links(store, links, rng.as_of)
    out = _write_tables(
        spark,
        "story-links",
        pull_requests=store.pull_requests,
        stories_pull_requests=store.stories_pull_requests,
    )
    return _load.story_pull_request_links(store.with_tables(**out))


def mark_empty_releases(spark: SparkSession, store_dir: str) -> DataFrame:
    """Mark releases whose complete listing held none of their stories; write the markers."""
    store, latest, rng = _loaded(spark, store_dir)
    batch = _extract.extract_stories(latest)
    completeness = _responses.release_capture_completeness(latest)
    store = _load.mark_empty_releases(store, batch, completeness, rng.as_of)
    out = _write_tables(spark, "release-markers", releases_without_stories=store.releases_without_stories)
    return _load.empty_release_markers(store.with_tables(**out))


def mark_unlinked_stories(spark: SparkSession, store_dir: str) -> DataFrame:
    """Mark stories whose chosen lookup named no pull request; write the markers."""
    store, latest, rng = _loaded(spark, store_dir)
    links = _extract.extract_story_links(_extract.choose_link_responses(latest))
    store = _load.mark_unlinked_stories(store, links, rng.as_of)
    out = _write_tables(
        spark, "story-markers", stories_without_pull_requests=store.stories_without_pull_requests
    )
    return _load.unlinked_story_markers(store.with_tables(**out))


def apply_pr_details(spark: SparkSession, store_dir: str) -> DataFrame:
    """Merge captured details into stored pull requests and record not-found ones."""
    store, latest, rng = _loaded(spark, store_dir)
    store = _load.apply_pr_details(
        store, _extract.extract_pr_details(latest), _extract.pull_requests_not_found(latest), rng.as_of
    )
    out = _write_tables(
        spark,
        "pr-details",
        pull_requests=store.pull_requests,
        pull_requests_fetch_failures=store.pull_requests_fetch_failures,
    )
    return _load.pull_request_rows(store.with_tables(**out))


def pending_releases(spark: SparkSession, store_dir: str) -> DataFrame:
    """Releases dated before the day of the store's last load still waiting for stories."""
    store = _open(spark, store_dir)
    today = _build.BuildRange(None, None, store_window(store).as_of).today
    return _load.pending_releases(store, today)


def pending_stories(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every story still waiting for a pull request lookup."""
    return _load.pending_stories(_open(spark, store_dir), limit=None)


def pending_pull_requests(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every stub pull request still waiting for details."""
    return _load.pending_pull_requests(_open(spark, store_dir), limit=None)


# --- build -----------------------------------------------------------------


def _build_until(spark: SparkSession, store_dir: str, stop_after: str) -> Store:
    store, latest, rng = _loaded(spark, store_dir)
    root = fresh_dir(spark, "build")
    return _build.run_stages(
        store, _build.materialized_capture(spark, latest, root), rng, root, stop_after, store_dir
    )


def build_projects_and_releases(spark: SparkSession, store_dir: str) -> DataFrame:
    """First build stage; every release after it."""
    return _build_until(spark, store_dir, "projects-and-releases").releases.select(*RELEASE_COLUMNS)


def build_release_stories(spark: SparkSession, store_dir: str) -> DataFrame:
    """First two build stages; every release-story link after them."""
    return _load.release_story_links(_build_until(spark, store_dir, "release-stories"))


def build_story_links(spark: SparkSession, store_dir: str) -> DataFrame:
    """First three build stages; every story-PR link after them."""
    return _load.story_pull_request_links(_build_until(spark, store_dir, "story-links"))


def build_pr_details(spark: SparkSession, store_dir: str) -> DataFrame:
    """All four build stages; every pull request after them."""
    return _load.pull_request_rows(_build_until(spark, store_dir, "pr-details"))


def build_delivery_store(
    spark: SparkSession, store_dir: str, build_dir: str | None = None
) -> DataFrame:
    """The whole build; row counts of the nine tables.

    It goes to a new folder, or continues in ``build_dir`` after the last stage
    that an earlier call finished there.
    """
    ensure_utc(spark)
    return _build.build_delivery_store(
        spark, store_dir, capture_path(store_dir), build_dir or fresh_dir(spark, "build")
    )


def successive_store_loads(
    spark: SparkSession,
    store_dir: str,
    build_dir: str | None = None,
    load_times: list[dt.datetime] | None = None,
) -> DataFrame:
    """Load after load while the capture grows; row counts of the nine tables after each.

    By default there is one load for each day with captured responses, at that day's
    last one.  It goes to a new folder, or continues in ``build_dir``.
    """
    raw = _raw(spark, store_dir)
    if load_times is None:
        days = raw.groupBy(F.to_date("captured_at")).agg(F.unix_micros(F.max("captured_at")).alias("at"))
        load_times = sorted(from_micros(row["at"]) for row in days.select("at").collect())
    return _build.successive_store_loads(spark, store_dir, raw, build_dir or fresh_dir(spark, "loads"), load_times)


def refresh_store(
    spark: SparkSession,
    store_dir: str,
    build_dir: str | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """Correct stored values and add late rows that loads never look at again; changes per table.

    The refreshed store goes to a new folder, or continues in ``build_dir``.
    """
    raw, root = _raw(spark, store_dir), build_dir or fresh_dir(spark, "refresh")
    return _refresh.refresh_store(spark, store_dir, raw, root, start=start, end=end, as_of=as_of)


def load_and_report(
    spark: SparkSession,
    store_dir: str,
    keys: list[str] | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """The full run: load the capture, then write anomaly reports and chart series from the new store.

    ``keys`` are the projects that the series cover, by default all; the load and the
    reports always cover every project.  Without ``start`` and ``end`` the series span
    the new store's whole release history.  Returns the series.
    """
    raw, root = _raw(spark, store_dir), fresh_dir(spark, "full-run")
    as_of = as_of or _capture_range(raw).as_of
    store = _build.build_store(spark, store_dir, raw, f"{root}/build", start, end, as_of)
    _export.export_outlier_reports(store, f"{root}/reports", as_of)
    first, last = store.releases.agg(F.min("release_date"), F.max("release_date")).first()
    start, end = start or first or dt.date(2000, 1, 2), end or last or dt.date(2000, 1, 1)
    return metrics.write_trend_series(metrics.lead_time_trends(store, start, end, keys), f"{root}/lead-time-trends")


# --- streams ---------------------------------------------------------------
#
# Each goes to a new folder, or continues in ``stream_dir`` with the files that
# have come since.


def stream_commit_summaries(
    spark: SparkSession, store_dir: str, stream_dir: str | None = None
) -> DataFrame:
    """Stream the capture's commit pages; current summary of every pull request."""
    ensure_utc(spark)
    folders = StreamFolders(stream_dir or fresh_dir(spark, "commit-summaries-stream"))
    return streams.stream_commit_summaries(spark, capture_path(store_dir), folders)


def stream_pr_details_upsert(
    spark: SparkSession, store_dir: str, stream_dir: str | None = None
) -> DataFrame:
    """Stream pull and commit pages, upserting the current details into the
    stored pull requests after every micro-batch; the pull requests of the
    last merged version."""
    store = _open(spark, store_dir)
    folders = StreamFolders(stream_dir or fresh_dir(spark, "pr-details-stream"))
    as_of = _capture_range(_raw(spark, store_dir)).as_of
    streams.stream_pr_details(spark, capture_path(store_dir), folders, into=(store, as_of))
    merged = streams.merged_store(spark, folders, store, streams.PR_DETAIL_TABLES)
    return _load.pull_request_rows(merged)


def stream_story_links(
    spark: SparkSession, store_dir: str, stream_dir: str | None = None
) -> DataFrame:
    """Stream development-status lookups, storing stubs, links and no-link
    markers after every micro-batch; every story-PR link of the last version."""
    store = _open(spark, store_dir)
    folders = StreamFolders(stream_dir or fresh_dir(spark, "story-links-stream"))
    as_of = _capture_range(_raw(spark, store_dir)).as_of
    streams.stream_story_links(spark, capture_path(store_dir), folders, into=(store, as_of))
    linked = streams.merged_store(spark, folders, store, streams.STORY_LINK_TABLES)
    return _load.story_pull_request_links(linked)


def stream_releases_and_stories(
    spark: SparkSession, store_dir: str, stream_dir: str | None = None
) -> DataFrame:
    """Stream version lists and issue pages, storing releases, stories, links and
    no-story markers after every micro-batch; every release-story link of the last version."""
    store, rng = _open(spark, store_dir), _capture_range(_raw(spark, store_dir))
    folders = StreamFolders(stream_dir or fresh_dir(spark, "release-stream"))
    streams.stream_releases_and_stories(spark, capture_path(store_dir), folders, store, rng)
    return _load.release_story_links(streams.merged_store(spark, folders, store, streams.RELEASE_TABLES))


def stream_monthly_lead_time(
    spark: SparkSession,
    store_dir: str,
    stream_dir: str | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Stream pull and commit pages, publishing corrected months after every micro-batch;
    current monthly lead time of every project, by default over the whole history."""
    store = _open(spark, store_dir)
    folders = StreamFolders(stream_dir or fresh_dir(spark, "monthly-lead-time-stream"))
    return monthly.stream_monthly_lead_time(spark, capture_path(store_dir), folders, store, *_span(store, start, end))


# --- store access and sinks ------------------------------------------------


def ad_hoc_sql(spark: SparkSession, store_dir: str) -> DataFrame:
    """A parameterised statement over the store's tables and views: lead time
    per project type over the whole history."""
    store = _open(spark, store_dir)
    w = store_window(store)
    params = {
        "min_lead_time": 1,
        "start": w.start or dt.date(1970, 1, 1),
        "end": w.end or dt.date(1970, 1, 1),
    }
    return adhoc.query(store, adhoc.LEAD_TIME_BY_PROJECT_TYPE, params)


def referential_integrity_check(spark: SparkSession, store_dir: str) -> DataFrame:
    """Rows and orphans of every reference; orphan rows written to a quarantine folder."""
    store = _open(spark, store_dir)
    return integrity.referential_integrity_check(store, fresh_dir(spark, "orphans"))


def anomaly_trends(
    spark: SparkSession, store_dir: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Rows of each anomaly report at every month's end, by default over the whole history."""
    store = _open(spark, store_dir)
    return trends.anomaly_trends(store, *_span(store, start, end))


def export_outlier_reports(spark: SparkSession, store_dir: str) -> DataFrame:
    """Run the twelve reports as of the store's last load and write the non-empty
    ones as CSV under a new folder of the shared folder."""
    store = _open(spark, store_dir)
    return _export.export_outlier_reports(
        store, fresh_dir(spark, "reports"), store_window(store).as_of
    )
