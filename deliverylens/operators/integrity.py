"""Referential integrity of the store.

Foreign keys are declared by the data model but never enforced, so a link may
point at a row that does not exist.  :func:`referential_integrity_check` counts,
for each of the eight references, the referring rows and the orphans among
them, and writes the orphan rows aside so they can be inspected or repaired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverylens.sources.store import Store

# The references between stored tables: (referring table, column, referred table).
REFERENCES = (
    ("releases", "project_id", "projects"),
    ("releases_stories", "release_id", "releases"),
    ("releases_stories", "story_id", "stories"),
    ("stories_pull_requests", "story_id", "stories"),
    ("stories_pull_requests", "pr_id", "pull_requests"),
    ("stories_without_pull_requests", "story_id", "stories"),
    ("releases_without_stories", "release_id", "releases"),
    ("pull_requests_fetch_failures", "pr_id", "pull_requests"),
)


def reference_name(table: str, column: str) -> str:
    return f"{table}.{column}"


def orphans(store: Store, table: str, column: str, referred: str) -> DataFrame:
    """Rows of ``table`` whose ``column`` matches no ``id`` of ``referred``.

    A NULL value matches nothing, so it is an orphan.  The anti-join shuffles
    both sides by the id (or broadcasts the referred ids when they are small).
    """
    ids = store.table(referred).select(F.col("id").alias("_ref")).filter(F.col("_ref").isNotNull())
    return store.table(table).join(ids, F.col(column) == F.col("_ref"), "left_anti")


def referential_integrity_check(store: Store, quarantine_root: str) -> DataFrame:
    """(reference, rows, orphans) for all eight references, clean ones with 0.

    The orphan rows of each reference are written under ``quarantine_root`` in
    a folder named after the reference, with the referring table's schema.
    Counts of orphans are read back from what was written, so each anti-join
    runs once.
    """
    spark = store.spark
    parts = []
    for table, column, referred in REFERENCES:
        name = reference_name(table, column)
        folder = f"{quarantine_root.rstrip('/')}/{name}"
        orphans(store, table, column, referred).write.mode("errorifexists").parquet(folder)
        written = spark.read.schema(store.table(table).schema).parquet(folder)
        ref = F.lit(name).alias("reference")
        parts.append(store.table(table).select(ref, F.lit(1).alias("r"), F.lit(0).alias("o")))
        parts.append(written.select(ref, F.lit(0).alias("r"), F.lit(1).alias("o")))
    names = spark.createDataFrame(
        [(reference_name(t, c), 0, 0) for t, c, _ in REFERENCES], "reference string, r int, o int"
    )
    rows = names
    for part in parts:
        rows = rows.unionByName(part)
    return rows.groupBy("reference").agg(
        F.sum("r").cast("long").alias("rows"), F.sum("o").cast("long").alias("orphans")
    )
