"""K-means clustering of embedding vectors in whole numbers.

Components become integers, so sums, centroids and distances are exact, and the
result is the same however the rows are spread. The vectors' distances to a few fixed
*pivots* are stored once, in a table next to the vectors. In each round the distance
of a vector to a centroid is at least the difference of their distances to any pivot.
Centroids whose bound is above a distance already found are left out; only the others
get an exact distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.session import fresh_dir

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Components are held within this bound, so that squared distances of up to 64 components fit in 64 bits.
LARGEST = 1 << 27
PIVOTS = 12
#: Rows worked on at once.
ROWS = 4096


def whole_vectors(vectors: DataFrame, size: int) -> DataFrame:
    """``vec_id`` and the integer components of vectors with ``size`` components, none null or non-finite."""
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = vectors.where((F.size("embedding") == size) & ~odd)
    scaled = F.transform("embedding", lambda x: F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST))))
    return kept.select("vec_id", F.transform(scaled, lambda x: F.floor(x)).cast("array<int>").alias("point"))


def first_centroids(points: DataFrame, count: int, seed: int) -> np.ndarray:
    """The points whose ``vec_id`` comes first by the SHA-256 digest of ``seed:vec_id``."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = points.select(order.alias("order"), "point").orderBy("order", "point").limit(count).collect()
    return np.array([row.point for row in chosen], np.int64)


def choose_pivots(centroids: np.ndarray, count: int) -> np.ndarray:
    """Centroids far apart from each other: the first one, then always the one farthest from all chosen."""
    chosen = [0]
    nearest = _lengths(centroids - centroids[0])
    while len(chosen) < min(count, len(centroids)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _lengths(centroids - centroids[chosen[-1]]))
    return centroids[chosen]


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("...i,...i->...", vectors, vectors).astype(float))


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy().astype(kind).reshape(len(column), -1)


def with_pivot_distances(points: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``points`` with their distances to each pivot."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            point = _matrix(batch["point"], np.int64)
            table = np.stack([_lengths(point - pivot) for pivot in pivots], 1)
            column = pa.ListArray.from_arrays(np.arange(len(table) + 1, dtype=np.int32) * len(pivots), table.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, column], ["vec_id", "point", "to_pivots"])

    kind = points.schema["vec_id"].dataType.simpleString()
    return points.mapInArrow(measure, f"vec_id {kind}, point array<int>, to_pivots array<double>")


def nearest(point: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each point, the first of equal ones, and its squared distance."""
    known = _lengths(centroids[:, None] - pivots)
    bound = np.zeros((len(point), len(centroids)))
    for pivot in range(len(pivots)):
        np.maximum(bound, np.abs(to_pivots[:, pivot, None] - known[:, pivot]), out=bound)
    likely = bound.argmin(1)
    reached = _squared(point, centroids[likely])
    # The margin covers the rounding of distances to pivots.
    row, centroid = np.nonzero(bound <= (np.sqrt(reached.astype(float)) * (1 + 1e-9) + 1e-3)[:, None])
    distance = np.full(bound.shape, np.iinfo(np.int64).max)
    distance[row, centroid] = _squared(point[row], centroids[centroid])
    best = distance.argmin(1)
    return best, distance[np.arange(len(point)), best]


def _squared(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    apart = one - other
    return np.einsum("ij,ij->i", apart, apart)


def _assigned(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, ROWS):
                batch = whole.slice(first, ROWS)
                best, distance = nearest(_matrix(batch["point"], np.int64), _matrix(batch["to_pivots"], float), centroids, pivots)
                columns = [batch["vec_id"], pa.array(best, pa.int32()), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    kind = table.schema["vec_id"].dataType.simpleString()
    return table.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long")


def moved_centroids(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each centroid at the mean of the points nearest to it, rounded down; one without points stays."""
    size = centroids.shape[1]
    names = [f"s{at}" for at in range(size)]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for whole in batches:
            for first in range(0, whole.num_rows, ROWS):
                batch = whole.slice(first, ROWS)
                point = _matrix(batch["point"], np.int64)
                best, _ = nearest(point, _matrix(batch["to_pivots"], float), centroids, pivots)
                np.add.at(sums, best, point)
                counts += np.bincount(best, minlength=len(centroids))
        used = np.flatnonzero(counts)
        columns = [pa.array(used, pa.int32()), pa.array(counts[used]), *map(pa.array, sums[used].T)]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "n", *names])

    schema = ", ".join(["cluster int", "n long", *(f"{name} long" for name in names)])
    # Decimal sums can't overflow. Each task sends a row for each centroid, and one for each comes to the driver.
    totals = table.mapInArrow(add_up, schema).groupBy("cluster").agg(
        F.sum("n").alias("n"), *(F.sum(F.col(name).cast("decimal(38,0)")).alias(name) for name in names)
    )
    moved = centroids.copy()
    for row in totals.collect():
        moved[row.cluster] = [int(row[name]) // row.n for name in names]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int, size: int, rounds: int, seed: int) -> DataFrame:
    """Cluster ``vectors`` (``vec_id``, ``embedding``); other columns are ignored.

    Vectors are kept if they have ``size`` components, none of them null or
    non-finite. The first centroids are ``clusters`` kept vectors chosen by a digest of
    ``vec_id`` and ``seed``, or all if there are fewer. After ``rounds`` rounds the
    vectors are assigned once more. Components beyond plus or minus 2**27 after scaling
    count as that bound. Repeated rows are clustered each; no kept vectors give no rows.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all; null beyond 64 bits)
    and ``centroid_sha256``, the digest of the final centroid.
    """
    spark = vectors.sparkSession
    points = whole_vectors(vectors, size)
    centroids = first_centroids(points, clusters, seed)
    kind = vectors.schema["vec_id"].dataType.simpleString()
    if not len(centroids):
        schema = f"vec_id {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        return spark.createDataFrame([], schema)
    pivots, stored = choose_pivots(centroids, PIVOTS), fresh_dir(spark, "pivot-table")
    with_pivot_distances(points, pivots).write.parquet(stored)
    table = spark.read.parquet(stored)
    for _ in range(rounds):
        centroids = moved_centroids(table, centroids, pivots)

    path = fresh_dir(spark, "clusters")
    _assigned(table, centroids, pivots).write.parquet(path)
    assigned = spark.read.parquet(path)
    sums = {row.cluster: int(row.sum) for row in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    facts = [(cluster, _fitting(of), _fitting(sum(sums.values())), digests[cluster]) for cluster, of in sums.items()]
    facts = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _fitting(total: int) -> int | None:
    return total if total < 1 << 63 else None


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The ``embeddings`` of a folder with 64 components, in 40 clusters after 5 rounds."""
    return cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), clusters=40, size=64, rounds=5, seed=2)
