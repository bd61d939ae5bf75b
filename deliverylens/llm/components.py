"""Connected components of a graph of any size, as rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverylens.session import fresh_dir


def _written(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The edges, from the shared folder, and a digest of them that tells whether a round changed any."""
    path = fresh_dir(edges.sparkSession, "edges")
    edges.write.parquet(path)
    edges = edges.sparkSession.read.parquet(path)
    return edges, tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for each node of the edges ``low < high``.

    Each round hangs the larger neighbours of every node on its smallest one, then
    does the same with the smaller neighbours. This halves distances, and edges
    never grow in number; what is left are stars around the roots. Each round is
    written to the shared folder, so lost executors repeat one round at most.
    """
    edges, last = _written(edges.select("low", "high").where("low < high").distinct())
    while True:
        both = edges.unionAll(edges.select(F.col("high").alias("low"), F.col("low").alias("high"))).toDF("node", "near")
        least = both.groupBy("node").agg(F.least("node", F.min("near")).alias("root"))
        larger = both.where("near > node").join(least, "node").select(F.col("root").alias("low"), F.col("near").alias("high"))
        larger = larger.distinct()
        least = larger.groupBy("high").agg(F.min("low").alias("root"))
        smaller = larger.join(least, "high").select(
            F.col("root").alias("low"), F.when(F.col("low") == F.col("root"), F.col("high")).otherwise(F.col("low")).alias("high")
        )
        edges, now = _written(smaller.distinct())
        if now == last:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        last = now
