"""Where the current capture contradicts the store: loads keep the first write and never correct it."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deliverylens.functions.dates import instant, stored_time_text
from deliverylens.operators import extract
from deliverylens.operators.refetch import requests_to_fetch_again
from deliverylens.sources.store import PR_DETAIL_COLUMNS, Store, conform

PROJECT_VALUES = ("project_key", "project_title")
RELEASE_VALUES = ("release_title", "release_description", "release_date")
STORY_VALUES = ("story_key", "story_title", "story_type", "story_created", "story_resolved")
PR_KEY = ("pr_owner", "pr_repository", "pr_number")
KEPT_VALUES = ("project_key", "story_key")
CORRECTED = {
    "projects": PROJECT_VALUES[1:],
    "releases": RELEASE_VALUES,
    "stories": STORY_VALUES[1:],
    "pull_requests": PR_DETAIL_COLUMNS,
}


def _as_text(df: DataFrame, name: str) -> Column:
    """A value as text; times lose their fractions of a second."""
    if df.schema[name].dataType.typeName() == "timestamp":
        return F.date_format(name, "yyyy-MM-dd HH:mm:ss")
    return F.col(name).cast("string")


def _matched(stored: DataFrame, captured: DataFrame, keys: tuple[str, ...], values: tuple[str, ...]) -> DataFrame:
    """Stored items next to each captured row of theirs: ``id``, and values as text in ``old`` and ``new``.

    ``written`` holds what a load would store for a captured value, where that is another text.
    """
    texts = [name for name in values if f"{name}_written" in captured.columns]
    written = [F.when(F.col(name).isNotNull(), F.col(f"{name}_written")).alias(name) for name in texts]
    old = stored.select("id", *keys, F.struct(*[_as_text(stored, name).alias(name) for name in values]).alias("old"))
    new = captured.select(
        *keys,
        F.struct(*[_as_text(captured, name).alias(name) for name in values]).alias("new"),
        *([F.struct(*written).alias("written")] if written else []),
    )
    return old.join(new.hint("shuffle_hash"), list(keys))


def _differing(table: str, matched: DataFrame) -> DataFrame:
    """One row per stored item, column and captured value unlike the stored one."""
    pairs = [
        F.struct(F.lit(name).alias("column_name"), F.col(f"old.{name}").alias("stored_value"), F.col(f"new.{name}").alias("captured_value"))
        for name in matched.schema["old"].dataType.names
    ]
    unlike = F.filter(F.array(*pairs), lambda pair: ~pair["stored_value"].eqNullSafe(pair["captured_value"]))
    return matched.select(F.lit(table).alias("table_name"), F.col("id").alias("item_id"), F.inline(unlike)).distinct()


def _agreed(table: str, matched: DataFrame) -> DataFrame:
    """As :func:`_differing`, but only where all captured values of the item and column agree,
    those equal to the stored one included, and with the value to store."""
    texts = matched.schema["written"].dataType.names if "written" in matched.columns else []
    names = [name for name in matched.schema["old"].dataType.names if name not in KEPT_VALUES]
    seen = [
        F.struct(
            F.min(f"new.{name}").alias("value"),
            (F.min(f"new.{name}").eqNullSafe(F.max(f"new.{name}"))
             & F.count(f"new.{name}").isin(F.lit(0), F.count(F.lit(1)))).alias("agreed"),
            F.min(f"written.{name}" if name in texts else f"new.{name}").alias("written"),
        ).alias(name)
        for name in names
    ]
    items = matched.groupBy("id", "old").agg(*seen)
    found = F.array(*[
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"old.{name}").alias("stored_value"),
            F.col(f"{name}.value").alias("captured_value"),
            F.col(f"{name}.written").alias("written_value"),
            F.col(f"{name}.agreed").alias("agreed"),
        )
        for name in names
    ])
    wrong = F.filter(found, lambda v: v["agreed"] & ~v["stored_value"].eqNullSafe(v["captured_value"]))
    return items.select(F.lit(table).alias("table_name"), F.col("id").alias("item_id"), F.inline(wrong)).drop("agreed")


def whole_details(latest: DataFrame) -> DataFrame:
    """Captured details of the pull requests none of whose requests failed."""
    failed = requests_to_fetch_again(latest.filter(F.col("endpoint").isin("pull", "commits"))).select("request_key")
    key = F.concat_ws("/", *PR_KEY)
    return extract.extract_pr_details(latest).withColumn("request_key", key).join(failed, "request_key", "left_anti")


def _matches(
    store: Store, latest: DataFrame, start: dt.date | None, end: dt.date | None, details: DataFrame
) -> dict[str, DataFrame]:
    """Per entity table, its stored items matched with the latest responses and pull request details."""
    listed = extract.extract_projects(latest, check=False)
    owners = store.projects.select(F.col("id").alias("project_id"), "project_key")
    stories = store.stories.withColumns({name: instant(F.col(name)) for name in ("story_created", "story_resolved")})
    issues = extract.with_story_times(extract.story_rows(latest)).withColumns({
        "story_created_written": stored_time_text(F.col("created_text")),
        "story_resolved_written": stored_time_text(F.col("resolved_text")),
    })
    releases = extract.extract_releases(latest, start, end, listed)
    return {
        "projects": _matched(store.projects, listed, ("project_internal_id",), PROJECT_VALUES),
        "releases": _matched(
            store.releases.join(owners, "project_id"), releases, ("release_internal_id", "project_key"), RELEASE_VALUES
        ),
        "stories": _matched(stories, issues, ("story_internal_id",), STORY_VALUES),
        "pull_requests": _matched(store.pull_requests.filter("pr_title is not null"), details, PR_KEY, PR_DETAIL_COLUMNS),
    }


def differences_from_capture(store: Store, latest: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Stored values that the latest responses contradict, as text, next to what was captured.

    Releases are compared if the captured one lies in ``[start, end]``.  Stubs have no
    details to compare yet, and pull requests whose requests partly failed are left
    out, since their captured figures are incomplete.
    """
    found = _matches(store, latest, start, end, whole_details(latest))
    return reduce(DataFrame.unionByName, [_differing(table, matched) for table, matched in found.items()])


def corrections_from_capture(
    store: Store, latest: DataFrame, start: dt.date | None, end: dt.date | None, details: DataFrame | None = None
) -> DataFrame:
    """The differences that a refresh may correct: those whose captured values all agree.

    Keys of projects and stories are left out, as other systems refer to them.
    ``written_value`` is the text to store; story times keep the UTC offset they were captured with.
    ``details`` are those of :func:`whole_details`, if they were extracted before.
    """
    found = _matches(store, latest, start, end, whole_details(latest) if details is None else details)
    return reduce(DataFrame.unionByName, [_agreed(table, matched) for table, matched in found.items()])


def apply_corrections(store: Store, corrections: DataFrame) -> Store:
    """The store with the ``written_value`` of each correction in place of the stored value."""
    changed = {}
    wrong = {row["table_name"] for row in corrections.select("table_name").distinct().collect()}
    for table, values in CORRECTED.items():
        if table not in wrong:
            continue
        ours = corrections.filter(F.col("table_name") == table)
        value = {name: F.when(F.col("column_name") == name, F.struct("written_value")) for name in values}
        new = ours.groupBy(F.col("item_id").alias("id")).agg(*[F.max(value[name]).alias(f"new_{name}") for name in values])
        rows = store.table(table).join(new, "id", "left")
        for name in values:
            text = F.col(f"new_{name}.written_value").cast(rows.schema[name].dataType)
            rows = rows.withColumn(name, F.when(F.col(f"new_{name}").isNotNull(), text).otherwise(F.col(name)))
        changed[table] = conform(rows, table)
    return store.with_tables(**changed)
