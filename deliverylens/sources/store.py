"""The delivery store: nine Parquet tables in one folder.

``projects``, ``releases``, ``stories`` and ``pull_requests`` hold entities;
``releases_stories`` and ``stories_pull_requests`` link them (many-to-many);
``stories_without_pull_requests``, ``releases_without_stories`` and
``pull_requests_fetch_failures`` are markers meaning "looked it up, found
nothing", which stop later builds from asking again.

Foreign keys are not enforced, so orphans may exist; queries keep inner joins
that contribute no output column because they filter.  A store is never updated
in place: a load produces new DataFrames and :func:`write_store` writes them to
a new folder.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deliverylens.functions.urls import pr_url

_ID = T.LongType()
_TEXT = T.StringType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in cols])


SCHEMAS: dict[str, T.StructType] = {
    "projects": _schema(
        ("id", _ID),
        ("project_internal_id", _TEXT),
        ("project_key", _TEXT),
        ("project_title", _TEXT),
        ("project_type", _TEXT),
        ("created_at", T.TimestampType()),
    ),
    "releases": _schema(
        ("id", _ID),
        ("release_internal_id", _TEXT),
        ("release_title", _TEXT),
        ("release_description", _TEXT),
        ("release_date", T.DateType()),
        ("project_id", _ID),
        ("created_at", T.TimestampType()),
    ),
    # Story times are stored as ISO text with the tracker's UTC offset, so that
    # both the instant and the local (written) date survive.
    "stories": _schema(
        ("id", _ID),
        ("story_internal_id", _TEXT),
        ("story_key", _TEXT),
        ("story_title", _TEXT),
        ("story_type", _TEXT),
        ("story_created", _TEXT),
        ("story_resolved", _TEXT),
        ("created_at", T.TimestampType()),
    ),
    "releases_stories": _schema(("release_id", _ID), ("story_id", _ID)),
    "pull_requests": _schema(
        ("id", _ID),
        ("pr_title", _TEXT),
        ("pr_owner", _TEXT),
        ("pr_repository", _TEXT),
        ("pr_number", _TEXT),
        ("pr_open", T.DateType()),
        ("pr_close", T.DateType()),
        ("commit_count", T.LongType()),
        ("changed_files_count", T.LongType()),
        ("earliest_commit_date", T.DateType()),
        ("latest_commit_date", T.DateType()),
        ("created_at", T.TimestampType()),
    ),
    "stories_pull_requests": _schema(("story_id", _ID), ("pr_id", _ID)),
    "stories_without_pull_requests": _schema(("story_id", _ID), ("processed_at", T.TimestampType())),
    "releases_without_stories": _schema(("release_id", _ID), ("processed_at", T.TimestampType())),
    "pull_requests_fetch_failures": _schema(("pr_id", _ID), ("processed_at", T.TimestampType())),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Columns a pull request detail fetch fills in; a stub has them all NULL.
PR_DETAIL_COLUMNS = (
    "pr_title",
    "pr_open",
    "pr_close",
    "commit_count",
    "changed_files_count",
    "earliest_commit_date",
    "latest_commit_date",
)


@dataclass(frozen=True)
class Store:
    """The nine stored tables as lazy DataFrames.

    ``added`` has, for each table that only gained rows since the store was read, these
    rows, and ``None`` for tables that changed in other ways.
    """

    projects: DataFrame
    releases: DataFrame
    stories: DataFrame
    releases_stories: DataFrame
    pull_requests: DataFrame
    stories_pull_requests: DataFrame
    stories_without_pull_requests: DataFrame
    releases_without_stories: DataFrame
    pull_requests_fetch_failures: DataFrame
    added: Mapping[str, DataFrame | None] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in TABLE_NAMES}

    def with_tables(self, **changed: DataFrame) -> "Store":
        return replace(self, **changed, added={**self.added, **dict.fromkeys(changed)})

    def with_rows(self, **new: DataFrame) -> "Store":
        """The store with rows added to some tables."""
        tables, added = {}, dict(self.added)
        for name, rows in new.items():
            rows = conform(rows, name)
            tables[name] = self.table(name).unionByName(rows)
            earlier = added.get(name)
            if earlier is not None:
                rows = earlier.unionByName(rows)
            added[name] = None if name in added and earlier is None else rows
        return replace(self, **tables, added=added)

    @property
    def spark(self) -> SparkSession:
        return self.projects.sparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, *more: str) -> DataFrame:
    """Typed scan of one stored table, which may have ``more`` rows under other roots;
    a missing table is an error."""
    return spark.read.schema(SCHEMAS[name]).parquet(*[table_path(each, name) for each in (root, *more)])


def read_store(spark: SparkSession, root: str) -> Store:
    """Typed scan of the nine tables under ``root``."""
    return Store(**{name: read_table(spark, root, name) for name in TABLE_NAMES})


def empty_store(spark: SparkSession) -> Store:
    """A store with nine empty tables."""
    return Store(**{name: empty_table(spark, name) for name in TABLE_NAMES})


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast a DataFrame to the stored schema of ``name``."""
    return df.select(
        [F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields]
    )


def _row_counts(spark: SparkSession, counts: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its row count, computed as one Spark job."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in counts.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def given_rows(spark: SparkSession, rows: list[tuple[str, ...]], *names: str) -> DataFrame:
    """A few rows of text in one partition, made without starting Python workers."""
    structs = [F.struct(*map(F.lit, row)) for row in rows]
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*structs)).alias(*names))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def initialize_store(spark: SparkSession, root: str) -> DataFrame:
    """Make sure all nine tables exist under ``root`` without touching existing data.

    A missing table is created empty with the stored schema (``mode('ignore')``
    writes nothing where data exists).  Returns (table_name, row_count).
    """
    for name in TABLE_NAMES:
        path = table_path(root, name)
        if not path_exists(spark, path):
            empty_table(spark, name).write.mode("ignore").parquet(path)
    return _row_counts(spark, {name: read_table(spark, root, name) for name in TABLE_NAMES})


def store_row_counts(store: Store) -> DataFrame:
    """(table_name, row_count) for every table of a store."""
    return _row_counts(store.spark, store.tables())


def write_store(store: Store, root: str, *, source: str | None = None) -> Store:
    """Write the nine tables to a new folder and return the store read back from it.

    The folder must not exist yet, so neither the folder being read nor an
    earlier snapshot is ever overwritten: a failed write leaves them intact.
    """
    spark = store.spark
    if source is not None and root.rstrip("/") == source.rstrip("/"):
        raise ValueError("a store snapshot must go to a new folder, not the one being read")
    if path_exists(spark, root):
        raise FileExistsError(f"snapshot folder already exists: {root}")
    for name, df in store.tables().items():
        conform(df, name).write.mode("errorifexists").parquet(table_path(root, name))
    return read_store(spark, root)


def write_store_snapshot(store: Store, root: str, *, source: str | None = None) -> DataFrame:
    """Persist the nine tables to a new folder; (table_name, row_count) read back."""
    return store_row_counts(write_store(store, root, source=source))


def pull_request_urls(store: Store) -> DataFrame:
    """Stored pull requests with their web address (NULL when a part is NULL)."""
    prs = store.pull_requests
    return prs.select(
        "id",
        "pr_owner",
        "pr_repository",
        "pr_number",
        pr_url(F.col("pr_owner"), F.col("pr_repository"), F.col("pr_number")).alias("pr_url"),
    )
