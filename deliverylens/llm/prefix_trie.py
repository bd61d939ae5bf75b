"""A trie of conversations that begin with the same turns.

Conversations are *rebuilt*: each takes its first turns, its head, from another
conversation and goes on with its own. Rebuilt texts are never put together. A
sequence of turns has a fingerprint, the sum of its turns' hashes, each times a power
of a base that tells its place. Fingerprints compose: that of a sequence after another
is shifted by the other's length and added. So a head's and an own suffix's fingerprints,
taken from sums along the stored conversations, give those of all rebuilt beginnings.

Conversations with equal fingerprints after ``d`` turns share a node of depth ``d``.
Each keeps a reference to the stored turn it ends with; if the digests behind the
references of a node differ, or its members come from different nodes, the job fails
instead of merging them.

Sums along a conversation, and the lists of a node's members, are computed in ranges of
rows, so one conversation or node may hold any share of the table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deliverylens.session import fresh_dir

#: Prime and bases of the four parts of a fingerprint, which together have 124 bits.
PRIME = (1 << 31) - 1
BASES = (1_103_515_245, 69_069_133, 1_664_525_711, 22_695_477)
NODE = ["depth", "high", "low"]


def _saved(df: DataFrame, purpose: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def running_sums(df: DataFrame, group: str, order: dict[str, Column], sums: dict[str, Column]) -> DataFrame:
    """``df`` with sums over the rows of its ``group`` up to each row, in the ``order`` of some columns.

    The order's expressions may be shortened to compare beginnings only. Rows are dealt
    to tasks in ranges, and each range adds what the ranges before it hold of its first
    group, so a large group is spread over many tasks.
    """
    ranged = df.select("*", *(value.alias(f"_{name}") for name, value in sums.items()))
    ranged = _saved(ranged.repartitionByRange(group, *order.values()).withColumn("_part", F.spark_partition_id()), "ranges")
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy(group, "_part").agg(*(F.sum(f"_{name}").alias(name) for name in sums))
    parts = parts.select(
        F.col(group).alias("_group"), F.col("_part").alias("_of"), *(F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_before_{name}") for name in sums)
    )
    inside = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged.select("*", *(F.sum(f"_{name}").over(inside).alias(f"_inside_{name}") for name in sums))
    summed = summed.join(parts, (F.col(group) == F.col("_group")) & (F.col("_part") == F.col("_of")))
    return summed.select(*df.columns, *((F.col(f"_before_{name}") + F.col(f"_inside_{name}")).alias(name) for name in sums))


@F.arrow_udf(T.ArrayType(T.LongType()))
def _powers(exponent: pa.Array) -> pa.Array:
    """Each base to this power, modulo the prime; negative powers are inverses."""
    left = exponent.to_numpy(zero_copy_only=False) % (PRIME - 1)
    result = np.ones((len(left), len(BASES)), np.int64)
    square = np.array(BASES, np.int64)
    while left.any():
        result = np.where((left & 1 == 1)[:, None], result * square % PRIME, result)
        square, left = square * square % PRIME, left >> 1
    return pa.ListArray.from_arrays(np.arange(len(result) + 1, dtype=np.int32) * len(BASES), result.ravel())


def _number(lane: int) -> Column:
    """One part of a turn's hash, from its digest."""
    return F.conv(F.hex(F.substring("digest", 1 + 7 * lane, 7)), 16, 10).cast("long") % PRIME


def _lanes(function: Callable[[int], Column]) -> Column:
    """An array with ``function`` of the number of each part of a fingerprint."""
    return F.array(*(function(lane) for lane in range(len(BASES))))


def stored_turns(turns: DataFrame) -> DataFrame:
    """Each turn's ``place`` in its conversation from 1 on, digest, characters, and the fingerprint up to it."""
    clean = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    order = {"turn": F.col("turn"), "role": F.left("role", F.lit(32)), "text": F.left("text", F.lit(32))}
    placed = running_sums(clean, "conv_id", order, {"place": F.lit(1)})
    digest = F.unhex(F.sha2(F.concat(F.char_length("role").cast("string"), F.lit("\n"), "role", "text"), 256))
    placed = placed.select("conv_id", "place", digest.alias("digest"), F.char_length("text").cast("long").alias("n_points"))
    placed = placed.withColumn("power", _powers(F.col("place")))
    terms = {f"sum{lane}": _number(lane) * F.col("power")[lane] % PRIME for lane in range(len(BASES))}
    summed = running_sums(placed, "conv_id", {"place": F.col("place")}, terms)
    sums = _lanes(lambda lane: F.col(f"sum{lane}") % PRIME).alias("sums")
    return _saved(summed.select("conv_id", "place", "digest", "n_points", sums), "turns")


def rebuilt_beginnings(stored: DataFrame, source: Column, head: Column) -> DataFrame:
    """For each conversation and depth from 0 on: the node it is in, the node above, and the turn it ends with."""
    sizes = stored.groupBy("conv_id").agg(F.max("place").alias("own"))
    convs = sizes.select("conv_id", "own", source.cast("long").alias("source"), head.cast("long").alias("head"))
    given = sizes.select(F.col("conv_id").alias("source"), F.col("own").alias("given"))
    convs = convs.join(given, "source", "left").withColumn("given", F.least("head", F.coalesce("given", F.lit(0))))
    none = _lanes(lambda lane: F.lit(0).cast("long"))

    # What the two ends of the seam have summed up, and the shift where the head is shorter than what it replaces.
    at_seam = stored.select(F.col("conv_id").alias("source"), F.col("place").alias("given"), F.col("sums").alias("head_sums"))
    cut_off = stored.select("conv_id", F.col("place").alias("head"), F.col("sums").alias("cut_sums"))
    convs = convs.join(at_seam, ["source", "given"], "left").join(cut_off, ["conv_id", "head"], "left").select(
        "conv_id",
        "source",
        "head",
        "given",
        (F.col("given") + F.greatest(F.col("own") - F.col("head"), F.lit(0))).alias("length"),
        F.coalesce("head_sums", none).alias("head_sums"),
        F.coalesce("cut_sums", none).alias("cut_sums"),
        _powers(F.col("given") - F.col("head")).alias("shift"),
    )
    convs = _saved(convs, "seams")

    heads = convs.where("given > 0").select("conv_id", "length", "source", F.explode(F.sequence(F.lit(1).cast("long"), "given")).alias("depth"))
    turns = stored.withColumnsRenamed({"conv_id": "source", "place": "depth"})
    heads = heads.join(turns, ["source", "depth"])
    tails = stored.join(convs, "conv_id").where("place > head").withColumn("depth", F.col("place") - F.col("head") + F.col("given"))
    tail_sums = _lanes(
        lambda lane: (F.col("head_sums")[lane] + F.pmod(F.col("sums")[lane] - F.col("cut_sums")[lane], F.lit(PRIME)) * F.col("shift")[lane]) % PRIME
    )
    empty = convs.select("conv_id", "length", F.lit(0).cast("long").alias("depth"), none.alias("sums"))
    columns = ["conv_id", "length", "depth", "sums", "digest", "n_points"]
    every = heads.select(columns).unionByName(tails.withColumn("sums", tail_sums).select(columns))
    every = every.unionByName(empty, allowMissingColumns=True)

    # Taking the last turn away again gives the fingerprint of the node above.
    above = _lanes(lambda lane: F.pmod(F.col("sums")[lane] - _number(lane) * F.col("power")[lane] % PRIME, F.lit(PRIME)))
    every = every.withColumn("power", _powers(F.col("depth"))).withColumn("above", F.when(F.col("depth") > 0, above))

    def halves(sums: str, *names: str) -> list[Column]:
        return [(F.col(sums)[2 * at] * F.lit(1 << 31) + F.col(sums)[2 * at + 1]).alias(name) for at, name in enumerate(names)]

    return every.select("conv_id", "length", "depth", *halves("sums", "high", "low"), *halves("above", "up_high", "up_low"), "digest", "n_points")


def member_digests(members: DataFrame) -> DataFrame:
    """The digest of each node's members, ascending and joined by commas; ``members`` holds :data:`NODE` and ``conv_id``.

    Ranges of members are joined side by side, so a node with very many passes to its
    last task as few long texts.
    """

    def cut(batch: pa.RecordBatch) -> list[tuple[tuple, pa.RecordBatch]]:
        key = np.stack([batch[name].to_numpy() for name in NODE])
        cuts = [0, *(np.flatnonzero((key[:, 1:] != key[:, :-1]).any(0)) + 1).tolist(), batch.num_rows]
        return [(tuple(key[:, a].tolist()), batch.slice(a, b - a)) for a, b in zip(cuts, cuts[1:], strict=False) if a < b]

    def rows(kind: pa.DataType, name: str, found: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64()] * 4 + [kind]
        columns = zip(*found, strict=True) if found else [[]] * 5
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [*NODE, "first", name])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for node, part in cut(batch):
                convs = part["conv_id"].to_pylist()
                found.append((*node, convs[0], ",".join(map(str, convs))))
            yield rows(pa.string(), "joined", found)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, first, whole = None, 0, hashlib.sha256()
        for batch in batches:
            found = []
            for node, part in cut(batch):
                for start, joined in zip(part["first"].to_pylist(), part["joined"], strict=True):
                    if node == current:
                        whole.update(b",")
                    else:
                        if current:
                            found.append((*current, first, whole.hexdigest()))
                        current, first, whole = node, start, hashlib.sha256()
                    whole.update(joined.as_py().encode())
            yield rows(pa.string(), "sha256", found)
        if current:
            yield rows(pa.string(), "sha256", [(*current, first, whole.hexdigest())])

    key = "depth long, high long, low long, first long"
    ranged = members.select(*NODE, "conv_id").repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
    joined = ranged.mapInArrow(join, f"{key}, joined string")
    joined = joined.repartition(*NODE).sortWithinPartitions(*NODE, "first")
    return joined.mapInArrow(digest, f"{key}, sha256 string").drop("first")


def prefix_trie(turns: DataFrame, source: Column, head: Column) -> DataFrame:
    """The nodes of the trie over all rebuilt conversations.

    ``turns`` needs ``conv_id`` (whole numbers), ``turn``, ``role`` and ``text``; other
    columns are ignored. A conversation's turns go by ``turn`` (null first), then role,
    then text. ``source`` and ``head`` are expressions of ``conv_id``: the first ``head``
    turns come from conversation ``source`` (fewer if it has fewer, none if it doesn't
    exist) and replace as many of the conversation's own. Null roles and texts are empty.
    Rows without ``conv_id`` belong to no conversation. Without rows there are no nodes.

    Returns for each node: ``conv_id``, its smallest member; ``depth``;
    ``parent_conv_id``; ``n_convs``, its members; ``n_children``; ``n_leaves`` in its
    subtree; ``saved_tokens``, the characters that the subtree stores once instead of for
    each member; and ``ends_sha256``, the digest of the members that end there.
    """
    rebuilt = _saved(rebuilt_beginnings(stored_turns(turns), source, head), "beginnings")
    one_of_each = F.min("digest").eqNullSafe(F.max("digest"))
    for half in ("up_high", "up_low"):
        one_of_each &= F.min(half).eqNullSafe(F.max(half))
    nodes = rebuilt.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.min("up_high").alias("up_high"),
        F.min("up_low").alias("up_low"),
        F.coalesce(F.min("n_points"), F.lit(0)).alias("n_points"),
        one_of_each.alias("same"),
    )
    clash = F.raise_error(F.lit("two different beginnings have the same fingerprint"))
    nodes = _saved(nodes.withColumn("n_convs", F.when(F.col("same"), F.col("n_convs")).otherwise(clash.cast("long"))).drop("same"), "nodes")

    above = [(F.col("depth") - 1).alias("depth"), F.col("up_high").alias("high"), F.col("up_low").alias("low")]
    children = nodes.where("depth > 0").groupBy(*above).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, NODE, "left").fillna(0, ["n_children"])
    nodes = nodes.withColumn("saving", (F.col("n_convs") - 1) * F.col("n_points")).withColumn("leaf", (F.col("n_children") == 0).cast("long"))
    nodes = _saved(nodes, "counted-nodes")

    # A conversation is the smallest member of the last nodes on its way. Below a node, all nodes
    # whose smallest member is another of its members count whole, and of its own the deeper ones.
    first_of = nodes.groupBy("conv_id").agg(F.sum("saving").alias("saving"), F.sum("leaf").alias("leaves"))
    below = rebuilt.join(first_of, "conv_id").groupBy(*NODE).agg(F.sum("saving").alias("all_saving"), F.sum("leaves").alias("n_leaves"))
    higher = running_sums(nodes.select(*NODE, "conv_id", "saving"), "conv_id", {"depth": F.col("depth")}, {"up_to": F.col("saving")})
    higher = higher.select(*NODE, (F.col("up_to") - F.col("saving")).alias("higher"))
    ends = member_digests(rebuilt.where("depth = length"))

    result = nodes.join(below, NODE).join(higher, NODE).join(ends, NODE, "left")
    return _with_parents(result, nodes).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        (F.col("all_saving") - F.col("higher")).alias("saved_tokens"),
        F.coalesce("sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )


#: Nodes with at least this share of all nodes as children are looked up apart.
BUSY = 1 / 1000


def _with_parents(result: DataFrame, nodes: DataFrame) -> DataFrame:
    """``result`` with ``parent_conv_id``.

    At most ``1 / BUSY`` nodes have so many children that a join by parent would send a
    large share of all rows to one task. These few go to every worker.
    """
    bound = nodes.count() * BUSY
    parents = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("high").alias("up_high"), F.col("low").alias("up_low"), "n_children", F.col("conv_id").alias("parent_conv_id")
    )
    key = ["depth", "up_high", "up_low"]
    busy = parents.where(F.col("n_children") >= bound).drop("n_children")
    known = result.join(F.broadcast(busy), key, "left")
    found, open_ones = known.where("parent_conv_id is not null or depth = 0"), known.where("parent_conv_id is null and depth > 0")
    others = parents.where(F.col("n_children") < bound).drop("n_children")
    return found.unionByName(open_ones.drop("parent_conv_id").join(others, key))


def conversation_trie(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of the ``conversations`` of a folder.

    Each takes its first 0 to 5 turns, by a checksum of its number, from the first
    conversation of its hundred.
    """
    conv = F.col("conv_id")
    turns = spark.read.parquet(f"{folder}/conversations.parquet")
    return prefix_trie(turns, source=conv - conv % 100, head=F.crc32(conv.cast("string")) % 6)
