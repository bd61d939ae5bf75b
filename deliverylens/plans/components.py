"""Connected parts of a graph that may be larger than any machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverylens.plans.lineage import cut


def component_roots(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every node with an edge to another.

    ``edges`` has two columns of numbers.  Every round first joins the neighbours of a node
    to the smallest of them, larger neighbours only, and then to each node the smallest
    one it is joined with.  Paths get shorter by a constant factor, and a node with very
    many neighbours never has them gathered: only their minimum is computed.  The rounds
    end when each node is joined with its root alone.
    """
    one, other = edges.columns
    pairs = edges.select(F.least(one, other).alias("low"), F.greatest(one, other).alias("high"))
    pairs = cut(pairs.filter("low < high").distinct())
    while True:
        around = pairs.unionByName(pairs.select(F.col("high").alias("low"), F.col("low").alias("high")))
        smallest = around.groupBy(F.col("low").alias("node")).agg(F.least("node", F.min("high")).alias("root"))
        raised = around.filter("high > low").join(smallest, F.col("low") == F.col("node"))
        raised = raised.select(F.col("root").alias("low"), "high").distinct()

        # What a node is joined with below it: all of it goes to the smallest.
        lowest = raised.groupBy("high").agg(F.min("low").alias("root"))
        joined = raised.join(lowest, "high")
        direct = joined.select(F.col("root").alias("low"), "high")
        moved = joined.filter("low > root").select(F.col("root").alias("low"), F.col("low").alias("high"))
        pairs = cut(direct.unionByName(moved).distinct())

        # Done when no node is both a root and below another, and each has one root.
        ends = pairs.groupBy("high").agg(F.count("*").alias("n"))
        open_ends = ends.filter("n > 1").select("high").unionByName(
            pairs.select("high").join(pairs.select(F.col("low").alias("high")), "high", "left_semi")
        )
        if open_ends.isEmpty():
            roots = pairs.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
            return pairs.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(roots)
