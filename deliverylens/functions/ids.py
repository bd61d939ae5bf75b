"""Surrogate ids for newly inserted rows.

New ids must be unused, deterministic (a retried task must produce the same
ids) and assigned without a global sort in one task.  Rows are spread over
``ID_BUCKETS`` buckets by a hash of their natural key and ranked inside their
bucket by that key; the id is ``base + 1 + rank * ID_BUCKETS + bucket``, which
is unique and above ``base``: the largest id stored or referred to by a link
(:func:`max_id_in`).  Ids are therefore not dense.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ID_BUCKETS = 4096


def max_id_in(columns: list[tuple[DataFrame, str]]) -> int:
    """Largest value over several id columns, 0 when all are empty.

    New ids start above the ids a table holds *and* above every value that
    refers to it: a link may point at a row that does not exist, and a new row
    taking that id would silently adopt the orphan link.  One job computes all
    the maxima.
    """
    parts = [df.select(F.col(column).cast("long").alias("v")) for df, column in columns]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    got = union.agg(F.max("v")).first()[0]
    return int(got) if got is not None else 0


def with_new_ids(df: DataFrame, key_columns: list[str], base: int, column: str = "id") -> DataFrame:
    """Add unique ids above ``base``, ranked by the natural key within hash buckets."""
    keys = [F.col(c) for c in key_columns]
    bucket = F.pmod(F.xxhash64(*keys), F.lit(ID_BUCKETS))
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy(*keys)) - 1
    return (
        df.withColumn("_bucket", bucket)
        .withColumn(column, F.lit(base + 1) + rank * F.lit(ID_BUCKETS) + F.col("_bucket"))
        .drop("_bucket")
    )
