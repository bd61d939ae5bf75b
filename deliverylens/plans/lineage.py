"""Cutting lineage between iterative steps.

Iterative plans (rounds of first-write-wins, build stages) would otherwise grow
a query plan that re-joins everything before it.  ``cut`` writes a reliable
checkpoint to the shared folder named by ``spark.checkpoint.dir`` so a lost
executor never forces recomputation from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverylens.session import shared_dir


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the checkpointed frame."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


#: Rows that a join sends to all tasks rather than shuffle a large table.
FEW_ROWS = 50_000


def cut_to_join(df: DataFrame) -> DataFrame:
    """:func:`cut`, for joining to a larger table: that table isn't sorted, and with few rows not shuffled."""
    df = cut(df)
    return F.broadcast(df) if df.count() <= FEW_ROWS else df.hint("shuffle_hash")
