"""The resumable build: captured responses plus the stored tables give the next store.

Four stages run in order, each on the tables the one before left:

1. projects and releases (software projects, released versions in a range);
2. stories of releases still pending, their links, and no-story markers;
3. pull request links of stories still pending, stubs, and no-link markers;
4. details of stub pull requests still pending, and not-found markers.

Each stage writes the tables it changed to its own folder under the build
folder, with a manifest of where all nine tables of its store live; the last
stage writes all nine, so its folder is the new store.  That cuts the lineage
between stages and makes the build resumable: a stage whose folder is complete
is read back instead of recomputed.  The build never
writes to the folder it reads.  Before anything is written the capture is
checked for responses that must abort a load, and unusable responses are
copied aside to a quarantine table for inspection.  They stay in the capture
the stages read: an unusable lookup counts as "no pull request" and an unusable
commits page ends the pages that count, exactly as the extractors define.  A
release with an unusable issues page stays pending.

Each stage parses its batch from the capture once and checkpoints it, since
the loaders read a batch several times (duplicate checks, first-write rounds,
links, markers) and parsing response bodies is the expensive part.

Items are never looked up twice: once linked, marked or filled in, late data
for them is not applied (calling the loaders directly does apply it).  A
release whose issue listing was not captured to the end is left pending: its
stories are not linked and it is not marked empty, so a later capture can
complete it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.functions.dates import as_utc, as_utc_naive, from_micros, utc_now
from deliverylens.operators import extract, load
from deliverylens.plans.lineage import cut
from deliverylens.operators.responses import (
    check_capture,
    check_no_abort,
    quarantine_responses,
    release_capture_completeness,
)
from deliverylens.sources.capture import CAPTURE_SCHEMA, PAGE_KEY, latest_responses, read_capture
from deliverylens.sources.store import (
    TABLE_NAMES,
    Store,
    conform,
    given_rows,
    initialize_store,
    path_exists,
    read_store,
    read_table,
    store_row_counts,
    table_path,
)

STAGES = ("projects-and-releases", "release-stories", "story-links", "pr-details")

CAPTURE_DDL = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in CAPTURE_SCHEMA)

# A refresh runs two more stages, before and after those of a build.
STAGE_ORDER = ("corrections", *STAGES, "late-rows")


@dataclass(frozen=True)
class BuildRange:
    """What a build loads: released versions in ``[start, end]`` (``None`` = open)
    as of the instant ``as_of``; ``today`` is its UTC date."""

    start: dt.date | None
    end: dt.date | None
    as_of: dt.datetime

    @property
    def today(self) -> dt.date:
        return as_utc_naive(self.as_of).date()


def capture_instant(raw: DataFrame) -> dt.datetime | None:
    """The latest capture instant of a capture; reads that one column."""
    return from_micros(raw.agg(F.unix_micros(F.max("captured_at"))).first()[0])


def build_projects_and_releases(store: Store, latest: DataFrame, rng: BuildRange) -> Store:
    """Stage 1: load software projects, then their released versions in range.

    Versions are taken for the freshly extracted projects, so retagging a stored
    project does not stop its releases from loading.
    """
    check_no_abort(latest, ("projects", "versions"))
    return load_captured_releases(store, latest, extract.extract_projects(latest), rng)


def load_captured_releases(store: Store, latest: DataFrame, projects: DataFrame, rng: BuildRange) -> Store:
    """Load extracted projects and their released versions, whatever else was captured."""
    projects = cut(projects)
    store = load.load_projects(store, projects, rng.as_of)
    releases = cut(extract.extract_releases(latest, rng.start, rng.end, projects))
    return load.load_releases(store, releases, rng.as_of)


def build_release_stories(store: Store, latest: DataFrame, rng: BuildRange) -> Store:
    """Stage 2: stories of pending releases whose listing is complete; links; empty markers."""
    pending = load.pending_releases(store, rng.today).select("release_internal_id").distinct()
    completeness = cut(release_capture_completeness(
        latest.join(pending.withColumnRenamed("release_internal_id", "request_key"), "request_key", "left_semi")
    ))
    if completeness.isEmpty():
        return store
    batch = complete_story_batch(latest, completeness)
    store = load.link_release_stories(load.load_stories(store, batch, rng.as_of), batch)
    return load.mark_empty_releases(store, batch, completeness, rng.as_of)


def complete_story_batch(latest: DataFrame, completeness: DataFrame) -> DataFrame:
    """The stories of releases whose issue pages were captured to the end, checkpointed."""
    complete = completeness.filter(F.col("complete")).select(F.col("release_internal_id").alias("request_key"))
    pages = latest.filter(F.col("endpoint") == "issues").join(complete, "request_key", "left_semi")
    return cut(load.story_batch(extract.with_story_times(extract.story_rows(pages))))


def build_story_links(store: Store, latest: DataFrame, rng: BuildRange) -> Store:
    """Stage 3: links and stubs for stories still pending, or no-link markers."""
    pending = load.pending_stories(store, limit=None).select(
        F.col("story_internal_id").alias("request_key")
    )
    lookups = latest.filter(F.col("endpoint") == "dev_status").join(pending, "request_key", "left_semi")
    return store_lookups(store, lookups, rng)


def store_lookups(store: Store, lookups: DataFrame, rng: BuildRange) -> Store:
    """Store what development-status lookups found: links and stubs, or no-link markers."""
    links = cut(extract.extract_story_links(extract.choose_link_responses(lookups)))
    if links.isEmpty():
        return store
    store = load.load_story_links(store, links, rng.as_of)
    return load.mark_unlinked_stories(store, links, rng.as_of)


def build_pr_details(store: Store, latest: DataFrame, rng: BuildRange, parsed: DataFrame | None = None) -> Store:
    """Stage 4: details of stub pull requests still pending, and not-found markers.

    ``parsed`` has the details of all captured pull requests, if they were extracted before.
    """
    pending = load.pending_pull_requests(store, limit=None).select(
        F.concat_ws("/", "pr_owner", "pr_repository", "pr_number").alias("request_key")
    )
    pages = latest.filter(F.col("endpoint").isin("pull", "commits")).join(
        pending, "request_key", "left_semi"
    )
    if pages.filter((F.col("endpoint") == "pull") & F.col("status").isin(200, 404)).isEmpty():
        return store
    if parsed is None:
        details = extract.extract_pr_details(pages)
    else:
        details = parsed.join(pending, "request_key", "left_semi")
    not_found = extract.pull_requests_not_found(pages)
    return load.apply_pr_details(store, details, not_found, rng.as_of)


StageFunction = Callable[[Store, DataFrame, BuildRange], Store]

BUILD_STAGES: Mapping[str, StageFunction] = {
    "projects-and-releases": build_projects_and_releases,
    "release-stories": build_release_stories,
    "story-links": build_story_links,
    "pr-details": build_pr_details,
}


def materialized_capture(spark: SparkSession, latest: DataFrame, build_root: str) -> DataFrame:
    """The latest responses written once under the build folder,
    partitioned by endpoint, and read back.

    Every stage and every check reads this table instead of de-duplicating the
    raw capture again, and each stage's endpoint filter prunes partitions.
    """
    folder = f"{build_root.rstrip('/')}/latest-responses"
    return _current_responses(spark, folder, [_written_responses(spark, latest, f"{folder}/load=0")])


def _written_responses(spark: SparkSession, latest: DataFrame, folder: str) -> str:
    """Where ``latest`` is written, to a folder whose name begins with ``folder``; a finished one is kept."""
    done = f"{folder}.done"
    if not path_exists(spark, f"{done}/_SUCCESS"):
        attempt = f"{folder}-{uuid.uuid4().hex}"
        latest.write.partitionBy("endpoint").parquet(attempt)
        given_rows(spark, [(attempt,)], "value").write.text(done)
    return spark.read.text(done).first()[0]


def _current_responses(spark: SparkSession, root: str, folders: list[str]) -> DataFrame:
    """Responses written load by load under ``root``, without those of pages that a later load wrote again."""
    rows = spark.read.schema(f"{CAPTURE_DDL}, load string").option("basePath", root)
    every = rows.parquet(*folders)
    if len(folders) > 1:
        key = [F.col(f"r.{name}") == F.col(f"l.{name}") for name in PAGE_KEY]
        later = rows.parquet(*folders[1:]).select(*PAGE_KEY, "load").alias("l")
        every = every.alias("r").join(later, [*key, F.col("r.load") < F.col("l.load")], "left_anti")
    return every.select(*CAPTURE_SCHEMA.names)


def _stage_name(build_root: str, stage: str) -> str:
    return f"{build_root.rstrip('/')}/{STAGE_ORDER.index(stage)}-{stage}"


# Name of the small table, inside a stage folder, that says where each of the
# nine tables of the stage's store lives.
MANIFEST = "_tables"


def finished_stage(spark: SparkSession, build_root: str, stage: str) -> str | None:
    """Folder of a finished stage, or ``None``.

    A stage writes to a fresh attempt folder and only then records that folder
    in its ``.done`` marker, so a stage stopped half-way leaves no marker and is
    simply run again into a new attempt folder.
    """
    done = f"{_stage_name(build_root, stage)}.done"
    if not path_exists(spark, f"{done}/_SUCCESS"):
        return None
    return spark.read.text(done).first()[0]


def _write_stage(
    before: Store, after: Store, locations: dict[str, list[str]], folder: str, everything: bool
) -> dict[str, list[str]]:
    """Write the tables a stage changed (all nine when ``everything``) to
    ``folder`` and a manifest of where every table of the stage's store lives.

    A loader leaves the tables it does not touch as the very same DataFrames,
    so a table is unchanged exactly when it is the object the stage received.
    Intermediate stages therefore write two or three tables instead of nine, and of
    tables that only gained rows just these; the others stay where they are.  Tables
    are written side by side, since most are small.
    """
    changed = [name for name in TABLE_NAMES if everything or after.table(name) is not before.table(name)]
    added = {} if everything else {name: rows for name, rows in after.added.items() if rows is not None}

    def write(name: str) -> None:
        rows = added.get(name, after.table(name))
        conform(rows, name).write.mode("errorifexists").parquet(table_path(folder, name))

    with ThreadPoolExecutor(len(TABLE_NAMES)) as pool:
        list(pool.map(write, changed))
    out = locations | {name: [*(locations[name] if name in added else []), folder] for name in changed}
    roots = [(name, root) for name in TABLE_NAMES for root in out[name]]
    manifest = given_rows(after.spark, roots, "table_name", "root")
    manifest.write.mode("errorifexists").json(f"{folder}/{MANIFEST}")
    return out


def _read_stage(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    rows = spark.read.schema("table_name string, root string").json(f"{folder}/{MANIFEST}").collect()
    return {name: [r["root"] for r in rows if r["table_name"] == name] for name in TABLE_NAMES}


def _read_located(spark: SparkSession, locations: dict[str, list[str]]) -> Store:
    return Store(**{name: read_table(spark, roots[0], name, *roots[1:]) for name, roots in locations.items()})


def run_stages(
    store: Store,
    latest: DataFrame,
    rng: BuildRange,
    build_root: str,
    stop_after: str | None = None,
    source_root: str | None = None,
    stages: Mapping[str, StageFunction] = BUILD_STAGES,
) -> Store:
    """Run the stages in order, each written to its own folder; finished stages
    are read back instead of recomputed.  ``stop_after`` ends the run after a stage.

    ``store`` is read from ``source_root``.  Intermediate stages write only the
    tables they changed; the last stage writes all nine tables, so its folder
    is a complete new store.  Every stage reads the tables of the stage before
    from where they were written, which cuts the lineage between stages.
    """
    spark = store.spark
    locations = {name: [source_root] for name in TABLE_NAMES} if source_root else None
    for stage, run in stages.items():
        folder = finished_stage(spark, build_root, stage)
        if folder is not None:
            locations = _read_stage(spark, folder)
            store = _read_located(spark, locations)
        else:
            last = stage == list(stages)[-1]
            folder = f"{_stage_name(build_root, stage)}-{uuid.uuid4().hex}"
            after = run(store, latest, rng)
            locations = _write_stage(store, after, locations or {}, folder, last or locations is None)
            store = _read_located(spark, locations)
            given_rows(spark, [(folder,)], "value").write.text(f"{_stage_name(build_root, stage)}.done")
        if stage == stop_after:
            break
    return store


def build_store(
    spark: SparkSession,
    store_root: str,
    raw: DataFrame,
    build_root: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    as_of: dt.datetime | None = None,
    stop_after: str | None = None,
    stages: Mapping[str, StageFunction] = BUILD_STAGES,
) -> Store:
    """The whole resumable load of the captured responses ``raw``; returns the new store.

    ``as_of`` defaults to the latest capture instant and ``end`` to its UTC
    date.  The build folder gets one folder per stage and ``quarantine`` for
    the responses that were set aside; the last stage's folder is the new store.
    """
    if build_root.rstrip("/") == store_root.rstrip("/"):
        raise ValueError("the build folder must differ from the store it reads")
    check_capture(raw)
    initialize_store(spark, store_root)
    if as_of is None:
        as_of = capture_instant(raw) or utc_now()
    latest = materialized_capture(spark, latest_responses(raw), build_root)
    written_once(quarantine_responses(latest), f"{build_root.rstrip('/')}/quarantine")
    rng = _until_today(start, end, as_of)
    return run_stages(read_store(spark, store_root), latest, rng, build_root, stop_after, store_root, stages)


def _until_today(start: dt.date | None, end: dt.date | None, as_of: dt.datetime) -> BuildRange:
    """The range of a build; without ``end`` it ends on the UTC date of ``as_of``."""
    return BuildRange(start, end or BuildRange(start, None, as_of).today, as_of)


def written_once(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written to ``path`` and read back; just read back if an earlier call finished writing them."""
    spark = rows.sparkSession
    if not path_exists(spark, f"{path}/_SUCCESS"):
        if path_exists(spark, path):  # left by a build that was stopped while writing it
            path = f"{path}-{uuid.uuid4().hex}"
        rows.write.mode("errorifexists").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def build_delivery_store(spark: SparkSession, store_root: str, capture: str, build_root: str, **options) -> DataFrame:
    """:func:`build_store` over a capture's path; returns (table_name, row_count) of the new store."""
    return store_row_counts(build_store(spark, store_root, read_capture(spark, capture), build_root, **options))


def successive_store_loads(
    spark: SparkSession,
    store_root: str,
    raw: DataFrame,
    root: str,
    load_times: list[dt.datetime],
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """One build per instant, each on the store that the one before left.

    A load sees what was captured up to its instant.  Of that it reads, checks and sets
    aside only what came since the load before; the rest is kept from earlier loads.
    Each load has its own folder under ``root``, so a later call with the same ``root``
    continues after the last finished stage.  A load that fails stops the run; the
    stores of earlier loads stay.

    Returns ``load_time``, ``table_name``, ``row_count`` and ``rows_added``.
    """
    root = root.rstrip("/")
    before, rows = None, []
    responses, folders, unusable = f"{root}/latest-responses", [], None
    captured = F.lit(True)
    for as_of in load_times:
        stamp = as_utc_naive(as_of).strftime("%Y-%m-%dT%H-%M-%S-%f")
        folder, until = f"{root}/load-{stamp}", F.col("captured_at") <= F.lit(as_utc(as_of))
        new = raw.filter(captured & until)
        check_capture(new)
        if before is None:
            initialize_store(spark, store_root)
            before = _counts(read_store(spark, store_root))
        folders.append(_written_responses(spark, latest_responses(new), f"{responses}/load={stamp}"))
        new = _current_responses(spark, responses, folders[-1:])
        bad = quarantine_responses(new)
        if unusable is not None:
            bad = unusable.join(new.select(*PAGE_KEY), list(PAGE_KEY), "left_anti").unionByName(bad)
        unusable = written_once(bad, f"{folder}/quarantine")
        latest, rng = _current_responses(spark, responses, folders), _until_today(start, end, as_of)
        store = run_stages(read_store(spark, store_root), latest, rng, folder, source_root=store_root)
        counts = _counts(store)
        rows += [(as_utc(as_of), name, count, count - before[name]) for name, count in counts.items()]
        before, store_root, captured = counts, finished_stage(spark, folder, STAGES[-1]), ~until
    return spark.createDataFrame(rows, "load_time timestamp, table_name string, row_count long, rows_added long")


def _counts(store: Store) -> dict[str, int]:
    return {row["table_name"]: row["row_count"] for row in store_row_counts(store).collect()}
