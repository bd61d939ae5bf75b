"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint has 64 bits, each the majority of that bit over the hashes of a
text's shingles. Two documents are linked if few bits differ. To find all links
without comparing all pairs, fingerprints are put in buckets by their bits under a
fixed family of masks. Each bit position has a vector of ``radius + 1`` bits, and
mask ``v`` keeps the positions whose vector has an odd overlap with ``v``. For any
``radius`` positions some ``v`` other than 0 overlaps evenly with all of them, so
that mask hides every difference: two fingerprints within the radius always meet in
some bucket.

Buckets that outgrow a limit are parted again by the same rule over the bits that
their mask hides. That keeps the promise, and after three steps no bucket can have
more than some hundred different fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.llm.components import connected_components
from deliverylens.llm.rows import free_name, numbered
from deliverylens.session import fresh_dir

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
#: Different fingerprints that are compared with each other in one bucket at most. From 128 on, three steps are enough.
BUCKET = 1024
#: Shingles whose bits are counted in one step.
STEP = 100_000

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text in UTF-8; 0 if it has no words."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    runs = zip(*(words[first:] for first in range(min(shingle_words, len(words)))), strict=False)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), ">u8")
    ones = np.zeros(64, np.int64)
    for first in range(0, len(hashes), STEP):
        bits = np.unpackbits(hashes[first : first + STEP].view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">u8")[0])


def cover_masks(depth: int, radius: int = RADIUS) -> list[int]:
    """The masks of step ``depth``, for each mask of the step before; step 0 has one that keeps no bit."""
    masks = [0]
    for _ in range(depth):
        finer = []
        for mask in masks:
            hidden = [bit for bit in range(64) if not mask >> bit & 1]
            for chosen in range(1, 2 << radius):
                vectors = ((bit, place % ((2 << radius) - 1) + 1) for place, bit in enumerate(hidden))
                finer.append(mask | sum(1 << bit for bit, vector in vectors if (vector & chosen).bit_count() % 2))
        masks = finer
    return masks


def _links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is connected within the radius among these fingerprints."""
    near = np.bitwise_count((prints[:, None] ^ prints[None, :]).view(np.uint64)) <= radius
    root = np.arange(len(prints))
    while (lower := np.where(near, root, len(prints)).min(1)).tolist() != root.tolist():
        root = lower
    member = np.flatnonzero(root != np.arange(len(prints)))
    return prints[root[member]], prints[member]


def _compare_buckets(buckets: DataFrame, radius: int, limit: int) -> DataFrame:
    """Links (``mask`` null) within buckets of up to ``limit`` fingerprints, and the rows of larger ones as they are."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), np.int64)
        large = None

        def rows(part: np.ndarray) -> pa.RecordBatch:
            none = pa.nulls(part.shape[1], pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(part[0]), pa.array(part[2]), none], ["mask", "low", "high"])

        def groups(part: np.ndarray, last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal held, large
            cuts = np.flatnonzero((part[:2, 1:] != part[:2, :-1]).any(0)) + 1
            first, end = np.concatenate([[0], cuts]), np.concatenate([cuts, [part.shape[1]]])
            if not last:
                held = part[:, first[-1] :]
                if held.shape[1] > limit:
                    large = tuple(held[:2, 0].tolist())
                    yield rows(held)
                    held = held[:, :0]
                first, end = first[:-1], end[:-1]
            found = [(np.zeros(0, np.int64),) * 2]
            for one, other in zip(first[end - first > 1].tolist(), end[end - first > 1].tolist(), strict=True):
                if other - one > limit:
                    yield rows(part[:, one:other])
                else:
                    found.append(_links(part[2, one:other], radius))
            low, high = (np.concatenate(side) for side in zip(*found, strict=True))
            none = pa.nulls(len(low), pa.int64())
            ends = [pa.array(np.minimum(low, high)), pa.array(np.maximum(low, high))]
            yield pa.RecordBatch.from_arrays([none, *ends], ["mask", "low", "high"])

        for batch in batches:
            part = np.stack([column.to_numpy() for column in batch.columns])
            if large:
                more = (part[:2] == np.array(large)[:, None]).all(0)
                if more.any():
                    yield rows(part[:, more])
                part = part[:, ~more]
            part = np.concatenate([held, part], 1)
            if part.shape[1]:
                yield from groups(part, last=False)
        if held.shape[1]:
            yield from groups(held, last=True)

    ordered = buckets.select("mask", "kept", "print").repartition("mask", "kept").sortWithinPartitions("mask", "kept")
    return ordered.mapInArrow(compare, "mask long, low long, high long")


def near_links(prints: DataFrame, radius: int = RADIUS, limit: int = BUCKET) -> DataFrame:
    """Links ``low < high`` that connect all different fingerprints (column ``print``) within ``radius`` bits.

    Not every pair within the radius is a link, but its two ends are always connected.
    """
    spark, links, depth = prints.sparkSession, None, 0
    left = prints.select(F.lit(0).cast("long").alias("mask"), "print")
    while True:
        depth += 1
        fan = (2 << radius) - 1
        masks = [mask - (mask >> 63 << 64) for mask in cover_masks(depth, radius)]
        first = F.col("mask") * fan
        finer = left.select(F.explode(F.sequence(first, first + (fan - 1))).alias("mask"), "print")
        kept = F.col("print").bitwiseAND(F.get(F.lit(masks), F.col("mask").cast("int")))
        path = fresh_dir(spark, "links")
        _compare_buckets(finer.withColumn("kept", kept), radius, limit).write.parquet(path)
        found = spark.read.parquet(path)
        here = found.where("mask is null").select("low", "high")
        links = here if links is None else links.unionAll(here)
        left = found.where("mask is not null").select("mask", F.col("low").alias("print"))
        if left.isEmpty():
            return links


def near_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS, row: str | None = None
) -> DataFrame:
    """Group ``docs`` whose fingerprints are linked, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts
    without words, null ones too, have fingerprint 0 and are linked like any other.

    Returns ``row`` (a unique number, that of column ``row`` if named), ``doc_id``,
    ``fingerprint`` (16 hexadecimal digits), ``component_id`` (the smallest
    ``doc_id`` of the group; null if all are null) and ``first_row`` (the row that
    stands for the group: smallest ``doc_id``, null last, then ``row``).
    """
    spark = docs.sparkSession

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            prints = np.fromiter((fingerprint(text.as_py() or b"", shingle_words) for text in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], pa.array(prints.view(np.int64))], ["row", "doc_id", "print"])

    path = fresh_dir(spark, "fingerprints")
    number = F.col(row) if row else F.monotonically_increasing_id()
    docs.select(number.alias("row"), F.col("doc_id").cast("long"), "text").mapInArrow(
        hash_texts, "row long, doc_id long, print long"
    ).write.parquet(path)
    rows = spark.read.parquet(path)

    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")
    prints = rows.groupBy("print").agg(first)
    roots = connected_components(near_links(prints.select("print"), radius)).toDF("print", "root")
    prints = prints.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    groups = prints.groupBy("root").agg(F.min("first").alias("first"))
    named = prints.select("print", "root").join(groups, "root").select("print", "first")
    return rows.join(named, "print").select(
        "row",
        "doc_id",
        F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
        F.col("first.row").alias("first_row"),
    )


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs``, all columns, with one document of each group of :func:`near_groups`."""
    row = free_name(docs, "row")
    docs = numbered(docs, row)
    kept = near_groups(docs, shingle_words, radius, row).where("row = first_row").select(F.col("row").alias(row))
    return docs.join(kept, row, "left_semi").drop(row)


def near_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicates among the ``documents`` of a folder."""
    groups = near_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.select("doc_id", "fingerprint", "component_id")
