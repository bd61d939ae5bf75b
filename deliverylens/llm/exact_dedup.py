"""Removing documents whose texts are the same but for white space.

Texts are compared by the SHA-256 digest of their characters without white space.
A *history* holds every distinct digest of the earlier rows, each with the row that
stays of them. It is cut into shards by digest, and each shard is a minimal perfect
hash: slot by slot, the full digest and the place of the row that stays. All rows are
looked up; a slot counts only if its digest is equal byte by byte. Rows that meet in a
slot are copies of one text. What no slot holds is new, and is grouped separately.

Rows of one shard pass by its slots in a stream. The few digests that many rows ask for
have a small perfect hash of their own, which every task gets, so their rows stay where
they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.llm.perfect_hash import SlotFinder, build, words
from deliverylens.llm.rows import free_name, numbered
from deliverylens.session import fresh_dir

#: Digests in a shard of the history at most, on average.
SHARD_ROWS = 500_000
#: A digest is frequent if it makes up this share of the earlier rows, so at most 1,000 are.
FREQUENT = 0.001
#: The shard number of the frequent digests.
EVERYWHERE = -1
SLOTS = "levels binary, level_sizes array<int>, digests binary, places binary"


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]+", ""), 256))


def _best() -> Column:
    """The row that stays of a group: most characters, then smallest id (null last), then first row."""
    order = F.struct((-F.col("n_points")).alias("fewer"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    return F.min(order).alias("best")


def _shard(n_shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(n_shards)).cast("int")


def history_slots(earlier: DataFrame, n_shards: int) -> DataFrame:
    """The history of all distinct digests in ``earlier``: one row of slots per shard."""

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        digests = words(b"".join(group["digest"]))
        levels = build(digests)
        order = np.argsort(SlotFinder(levels)(digests))
        slots = {
            "shard": group["shard"].iloc[0],
            "levels": np.packbits(np.concatenate(levels)).tobytes(),
            "level_sizes": [len(level) for level in levels],
            "digests": digests[order].tobytes(),
            "places": group["place"].to_numpy(np.int64)[order].tobytes(),
        }
        return pd.DataFrame([slots])

    known = earlier.groupBy("digest").agg(_best(), F.count("*").alias("size"))
    frequent = F.col("size") >= F.lit(max(FREQUENT * earlier.count(), 2))
    shard = F.when(frequent, EVERYWHERE).otherwise(_shard(n_shards)).alias("shard")
    known = known.select(shard, "digest", F.col("best.row").alias("place"))
    return known.groupBy("shard").applyInPandas(fill, f"shard int, {SLOTS}")


class _Slots:
    """One shard's slots, read from its row."""

    def __init__(self, row: pa.RecordBatch):
        sizes = row["level_sizes"][0].as_py()
        bits = np.unpackbits(np.frombuffer(row["levels"][0].as_py(), np.uint8), count=sum(sizes)).astype(bool)
        self.find = SlotFinder(np.split(bits, np.cumsum(sizes)[:-1]))
        self.digests = words(row["digests"][0].as_py())
        self.places = pa.array(np.frombuffer(row["places"][0].as_py(), np.int64))


def _answer(rows: pa.RecordBatch, slots: _Slots | None) -> pa.RecordBatch:
    """``rows`` with the ``place`` in the slot of each digest; null where no slot holds it."""
    places = pa.nulls(rows.num_rows, pa.int64())
    if slots is not None and rows.num_rows:
        asked = words(b"".join(rows["digest"].to_pylist()))
        slot = slots.find(asked)
        slot[(slots.digests[slot] != asked).any(1)] = -1
        places = slots.places.take(pa.array(slot, mask=slot < 0))
    return pa.RecordBatch.from_arrays([*rows.columns, places], [*rows.schema.names, "place"])


def look_up(rows: DataFrame, slots: DataFrame, n_shards: int) -> DataFrame:
    """``rows`` with the ``place`` that the history holds for their digests; null for new ones."""
    columns = rows.columns
    answer = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in rows.schema) + ", place long"
    everywhere = slots.where(F.col("shard") == EVERYWHERE).toArrow().to_batches()

    def ask_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = next((_Slots(row) for row in everywhere if row.num_rows), None)
        for batch in batches:
            yield _answer(batch, table)

    def ask_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, table = None, None
        for batch in batches:
            shard = batch["shard"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(shard)) + 1).tolist(), batch.num_rows]
            for first, last in zip(cuts[:-1], cuts[1:], strict=True):
                part = batch.slice(first, last - first)
                if not part.num_rows:
                    continue
                if current != shard[first]:
                    current, table = shard[first], None
                if part["levels"][0].is_valid:
                    table, part = _Slots(part), part.slice(1)
                yield _answer(part.select(columns), table)

    path = fresh_dir(rows.sparkSession, "frequent")
    rows.mapInArrow(ask_frequent, answer).write.parquet(path)
    asked = rows.sparkSession.read.parquet(path)
    rare = asked.where("place is null").select(_shard(n_shards).alias("shard"), F.lit(1).alias("turn"), *columns)
    shards = slots.where(F.col("shard") != EVERYWHERE).withColumn("turn", F.lit(0))
    both = shards.unionByName(rare, allowMissingColumns=True).repartition("shard").sortWithinPartitions("shard", "turn")
    return asked.where("place is not null").unionByName(both.mapInArrow(ask_shards, answer))


def _settled(rows: DataFrame, text: str, n_rows: int) -> DataFrame:
    """``rows`` with the row that stays and the number of rows of each ``text``.

    Counts are combined before the shuffle. What is known of frequent texts, 1,000 at
    most, goes to all tasks, so their rows stay where they are.
    """
    groups = rows.groupBy(text).agg(_best(), F.count("*").alias("group_size"))
    frequent = F.broadcast(groups.where(F.col("group_size") >= F.lit(max(FREQUENT * n_rows, 2))))
    rare = rows.join(frequent.select(text), text, "left_anti").join(groups, text)
    return rows.join(frequent, text).unionByName(rare).select(
        "row",
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_groups(docs: DataFrame, row: str | None = None) -> DataFrame:
    """Group ``docs`` by equal text; one row per document, dropped ones too.

    ``docs`` needs ``doc_id``, of any type that sorts, and ``text``; other columns are
    ignored. A null text counts as empty. Of equal texts the one with most characters
    stays, then the smallest ``doc_id`` (null last). Of rows that tie in all of this, one
    stays. Every other row, by a hash of its number, counts as earlier and makes the history.

    Returns ``row`` (a unique number, that of column ``row`` if named), ``doc_id``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "digests")
    number = F.col(row) if row else F.monotonically_increasing_id()
    docs.select(
        number.alias("row"),
        "doc_id",
        F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("n_points"),
        _digest(F.col("text")).alias("digest"),
    ).write.parquet(path)
    rows = spark.read.parquet(path)
    n_rows = rows.count()
    n_shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_rows // SHARD_ROWS + 1)

    slots, answers = fresh_dir(spark, "history"), fresh_dir(spark, "answers")
    history_slots(rows.where(F.pmod(F.xxhash64("row"), F.lit(2)) == 0), n_shards).write.parquet(slots)
    look_up(rows, spark.read.parquet(slots), n_shards).write.parquet(answers)
    looked = spark.read.parquet(answers)
    known, new = looked.where("place is not null"), looked.where("place is null")
    return _settled(known, "place", n_rows).unionByName(_settled(new, "digest", n_rows))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs``, all columns, with one row for each text; see :func:`exact_groups` for which."""
    row = free_name(docs, "row")
    docs = numbered(docs, row)
    kept = exact_groups(docs, row).where("kept").select(F.col("row").alias(row))
    return docs.join(kept, row, "left_semi").drop(row)


def exact_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts among the ``documents`` of a folder."""
    return exact_groups(spark.read.parquet(f"{folder}/documents.parquet")).drop("row")
