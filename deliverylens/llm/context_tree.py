"""Scoring texts with a language model by context-tree weighting.

The model predicts a text byte by byte, and each byte bit by bit. Every context of 0
to :data:`DEPTH` bytes, together with the bits of the byte already known, is a node of
a tree, and each node counts the zeros and ones that followed it in the texts learned
from. A Krichevsky-Trofimov estimate turns the counts of a node into a probability. The
estimates of all depths are mixed by how well each node would have coded what it saw,
against its longer contexts. Minus the logarithm of the probability of a text is the
length of its code.

Counts cover all texts learned from, so the tree grows with them. No worker needs all
of it. Texts lie in *chunks*. Each chunk sends the different byte strings and words in
it, with their counts, to *shards* and gets their values back, so a frequent one costs
once for each chunk, not for each use. On the way they are packed, sorted, as
differences.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.llm.quality import is_held_out
from deliverylens.session import fresh_dir

#: Bytes of the longest context.
DEPTH = 5
#: Bytes of text after which a chunk ends; a longer text is a chunk of its own.
CHUNK_BYTES = 1 << 25
#: Bytes whose contexts are taken at once.
PIECE_BYTES = 1 << 20
#: A-Z in lower case.
LOWER = bytes(byte + 32 if 0x41 <= byte <= 0x5A else byte for byte in range(256))
#: Stand before and after each text; neither occurs in UTF-8. The end is a token, too.
START, END = b"\xff", b"\xfe"
#: What the base model adds to the count of each token.
ADDED = 0.1
#: The value of a word that no text learned from holds.
UNKNOWN = math.log10(ADDED)
#: Kinds of rows about a chunk: byte strings, words, and texts.
STRINGS, WORDS, TEXTS = range(3)
#: Spreads keys over shards.
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def split_text(text: bytes | None) -> list[bytes]:
    """The words of a text, A-Z in lower case, and the end."""
    return [*(text or b"").translate(LOWER).split(), END]


def strings(tokens: list[bytes]) -> Iterator[np.ndarray]:
    """Each byte of a text with the bytes before it, as one number: the oldest byte is the highest.

    The text is its words with single spaces between, and the end.
    """
    text = START * DEPTH + b" ".join(tokens[:-1]) + END
    room = text + bytes(8 - DEPTH)
    last = len(text) - DEPTH
    for first in range(0, last, PIECE_BYTES):
        windows = np.ndarray((min(PIECE_BYTES, last - first),), ">u8", room, first, (1,))
        yield (windows >> np.uint64(8 * (7 - DEPTH))).astype(np.int64)


def word_keys(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word.

    Among a billion different words, the chance that any two share one is 3 %; their
    counts would then be added.
    """
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)


def pack(keys: np.ndarray) -> bytes:
    """Sorted numbers as differences, their highest bytes first together, deflated."""
    steps = np.diff(keys, prepend=np.int64(0))
    return zlib.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.int64).ravel())


def _counted(parts: list[np.ndarray], learn: bool) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.unique(np.concatenate(parts), return_counts=True)
    return keys, counts * learn


class Counts:
    """Different keys and their summed counts; what comes in waits until merging it pays."""

    def __init__(self):
        self.keys, self.counts, self.waiting, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64), [], 0
        self.seen = {True: [], False: []}

    def see(self, keys: np.ndarray, learn: bool) -> None:
        """Count each of the ``keys`` once, or not at all if they are only to be known."""
        self.seen[learn].append(keys)
        if len(self.seen[learn]) >= 512 or len(keys) >= PIECE_BYTES // 8:
            parts, self.seen[learn] = self.seen[learn], []
            self.add(*_counted(parts, learn))

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.size += len(keys)
        if self.size > PIECE_BYTES + len(self.keys):
            self.merge()

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        waiting, self.seen = self.seen, {True: [], False: []}
        for learn, parts in waiting.items():
            if parts:
                self.waiting.append(_counted(parts, learn))
        keys, counts = (np.concatenate(column) for column in zip((self.keys, self.counts), *self.waiting, strict=True))
        self.keys, place = np.unique(keys, return_inverse=True)
        # Sums in floating point are exact below 2**53.
        self.counts = np.bincount(place, counts, len(self.keys)).astype(np.int64)
        self.waiting, self.size = [], 0
        return self.keys, self.counts


FACTS = "chunk long, kind int, shard int, keys binary, amounts binary"


def _facts(chunk: int, kind: int, shards: int, keys: np.ndarray, amounts: np.ndarray) -> pa.RecordBatch:
    """One row for each shard with its part of the sorted ``keys`` and their counts or values."""
    shard = ((keys.view(np.uint64) * SPREAD >> np.uint64(33)) % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    ends = np.cumsum(np.bincount(shard, minlength=shards))
    found = [(at, order[first:last]) for at, (first, last) in enumerate(zip([0, *ends[:-1]], ends, strict=True)) if first < last]
    columns = [
        pa.array(np.full(len(found), chunk)),
        pa.array(np.full(len(found), kind, np.int32)),
        pa.array([at for at, _ in found], pa.int32()),
        pa.array([pack(keys[part]) for _, part in found], pa.binary()),
        pa.array([zlib.compress(amounts[part].tobytes(), 1) for _, part in found], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["chunk", "kind", "shard", "keys", "amounts"])


def _amounts(packed: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), kind)


def _write_chunks(docs: DataFrame, learned: Column, shards: int, path: str) -> None:
    """Write the texts, dealt to chunks, and for each chunk what occurs in it, counted in texts learned from."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, held = TaskContext.get().partitionId() << 32, 0
        found, words, other_words, id_kind = Counts(), Counter(), Counter(), None

        def texts(part: pa.RecordBatch) -> pa.RecordBatch:
            size = part.num_rows
            whole = [np.full(size, chunk), np.full(size, TEXTS, np.int32)]
            none = [pa.nulls(size, kind) for kind in (pa.int32(), pa.binary(), pa.binary())]
            return pa.RecordBatch.from_arrays([*map(pa.array, whole), *none, part["doc_id"], part["text"].cast(pa.binary())], names)

        def facts() -> Iterator[pa.RecordBatch]:
            counted = Counts()
            counted.add(word_keys(list(words)), np.fromiter(words.values(), np.int64, len(words)))
            counted.add(word_keys(list(other_words)), np.zeros(len(other_words), np.int64))
            for kind, counts in ((STRINGS, found), (WORDS, counted)):
                part = _facts(chunk, kind, shards, *counts.merge())
                none = [pa.nulls(part.num_rows, id_kind), pa.nulls(part.num_rows, pa.binary())]
                yield pa.RecordBatch.from_arrays([*part.columns, *none], names)

        for batch in batches:
            id_kind, first = batch["doc_id"].type, 0
            for at, (text, learn) in enumerate(zip(batch["text"].cast(pa.binary()), batch["learned"].to_pylist(), strict=True)):
                tokens = split_text(text.as_py())
                for part in strings(tokens):
                    found.see(part, bool(learn))
                (words if learn else other_words).update(tokens)
                held += len(text.as_py() or b"")
                if held >= CHUNK_BYTES:
                    yield texts(batch.slice(first, at + 1 - first))
                    yield from facts()
                    first, chunk, held = at + 1, chunk + 1, 0
                    found, words, other_words = Counts(), Counter(), Counter()
            yield texts(batch.slice(first))
        if id_kind is not None:
            yield from facts()

    names = ["chunk", "kind", "shard", "keys", "amounts", "doc_id", "text"]
    schema = f"{FACTS}, doc_id {docs.schema['doc_id'].dataType.simpleString()}, text binary"
    rows = docs.select("doc_id", "text", F.coalesce(learned, F.lit(False)).alias("learned")).mapInArrow(deal, schema)
    rows.write.option("compression", "zstd").parquet(path)


def _runs(batch: pa.RecordBatch, *names: str) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Parts of a batch whose rows agree in these whole numbers."""
    if batch.num_rows:
        key = np.stack([batch[name].to_numpy() for name in names])
        cuts = [0, *(np.flatnonzero((key[:, 1:] != key[:, :-1]).any(0)) + 1).tolist(), batch.num_rows]
        for first, last in zip(cuts, cuts[1:], strict=False):
            yield tuple(key[:, first].tolist()), batch.slice(first, last - first)


def _merged(facts: DataFrame) -> DataFrame:
    """One row for each kind and shard, with counts over all chunks."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            keys, amounts = counts.merge()
            columns = [[current[0]], [current[1]], [int(amounts.sum())], [int((amounts > 0).sum())], [pack(keys)], [zlib.compress(amounts.tobytes(), 1)]]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        names, current, counts = ["kind", "shard", "n", "different", "keys", "amounts"], None, Counts()
        for batch in batches:
            for key, part in _runs(batch, "kind", "shard"):
                if current not in (None, key):
                    yield row()
                    counts = Counts()
                current = key
                for keys, amounts in zip(part["keys"], part["amounts"], strict=True):
                    counts.add(unpack(keys.as_py()), _amounts(amounts.as_py(), np.int64))
        if current:
            yield row()

    dealt = facts.select("kind", "shard", "keys", "amounts").repartition("kind", "shard").sortWithinPartitions("kind", "shard")
    return dealt.mapInArrow(merge, "kind int, shard int, n long, different long, keys binary, amounts binary")


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after six steps up that make it exact to about 12 digits."""
    up = x + 6
    steps = x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5)
    return (up - 0.5) * np.log(up) - up + 0.5 * math.log(2 * math.pi) + 1 / (12 * up) - 1 / (360 * up**3) + 1 / (1260 * up**5) - np.log(steps)


def _own(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Logarithm of the Krichevsky-Trofimov probability of sequences with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


class Level:
    """The nodes of one depth for one bit of the next byte, from what lies below them."""

    def __init__(self, below: np.ndarray, zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray | None, depth: int, bit: int):
        self.node, self.of = np.unique(below & ((1 << (8 * depth + bit)) - 1), return_inverse=True)
        self.zeros, self.ones = (np.bincount(self.of, part, len(self.node)) for part in (zeros, ones))
        self.mixed = own = _own(self.zeros, self.ones)
        if longer is not None:
            self.mixed = np.logaddexp(own, np.bincount(self.of, longer, len(self.node))) - math.log(2)
        #: The weight of the node's own estimate; the deepest nodes have no other.
        self.share = np.exp(own - self.mixed) / 2 if longer is not None else np.ones(len(own))
        self.chance = (self.ones + 0.5) / (self.zeros + self.ones + 1)

    def mix(self, p: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For what lies below: the probability of a one mixed down to here, and the weight left for longer contexts."""
        return (p + left * self.share * self.chance)[self.of], (left * (1 - self.share))[self.of]


def _levels(keys: np.ndarray, counts: np.ndarray, bit: int) -> list[Level]:
    """The nodes of ``keys`` from the deepest contexts up to those of two bytes."""
    one = keys >> (7 - bit) & 1
    levels = [Level(keys >> (8 - bit), counts * (1 - one), counts * one, None, DEPTH, bit)]
    for depth in range(DEPTH - 1, 1, -1):
        below = levels[-1]
        levels.append(Level(below.node, below.zeros, below.ones, below.mixed, depth, bit))
    return levels


def _top(nodes: DataFrame) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each bit, the nodes of one byte of context with the probability and weight mixed down to what lies below.

    ``nodes`` are summed up over longer contexts. There are at most 256 * 255 of them.
    """
    rows = nodes.toPandas()
    result = []
    for bit in range(8):
        own = rows[rows["bit"] == bit]
        parts = (own[name].to_numpy() for name in ("node", "zeros", "ones", "mixed"))
        one = Level(*parts, 1, bit)
        root = Level(one.node, one.zeros, one.ones, one.mixed, 0, bit)
        p, left = root.mix(np.zeros(len(root.node)), np.ones(len(root.node)))
        result.append((one.node, p + left * one.share * one.chance, left * (1 - one.share)))
    return result


def _string_values(merged: DataFrame, shards: int) -> DataFrame:
    """The model's log10 probability of the last byte of each string after the others, packed by shard.

    Strings that only texts not learned from hold have count 0. They are scored, too, and
    change nothing in the model. Tasks hold strings by their last two bytes of context;
    shorter contexts are few and summed up over all tasks.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, amounts in zip(batch["keys"], batch["amounts"], strict=True):
                columns = [pa.array(unpack(keys.as_py())), pa.array(_amounts(amounts.as_py(), np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["string", "n"])

    def whole(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
        found = [(batch["string"].to_numpy(), batch["n"].to_numpy()) for batch in batches if batch.num_rows]
        keys, counts = (np.concatenate(column) for column in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2
        order = np.argsort(keys)
        return keys[order], counts[order]

    def lower_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = whole(batches)
        for bit in range(8 if len(keys) else 0):
            level = _levels(keys, counts, bit)[-1]
            columns = [np.full(len(level.node), bit, np.int32), level.node, level.zeros, level.ones, level.mixed]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["bit", "node", "zeros", "ones", "mixed"])

    by_context = merged.where(F.col("kind") == STRINGS).select("keys", "amounts").mapInArrow(rows, "string long, n long")
    by_context = _saved(by_context, "strings")
    by_context = by_context.repartition(F.expr("shiftright(string, 8) & 65535"))
    nodes = by_context.mapInArrow(lower_nodes, "bit int, node long, zeros double, ones double, mixed double")
    shorter = nodes.groupBy("bit", F.expr("node & (shiftleft(1L, 8 + bit) - 1)").alias("node"))
    top = _top(shorter.agg(*(F.sum(name).alias(name) for name in ("zeros", "ones", "mixed"))))

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = whole(batches)
        if not len(keys):
            return
        value = np.zeros(len(keys))
        for bit, (above, p, left) in enumerate(top):
            levels = _levels(keys, counts, bit)
            place = np.searchsorted(above, levels[-1].node & ((1 << (8 + bit)) - 1))
            mixed = p[place], left[place]
            for level in reversed(levels):
                mixed = level.mix(*mixed)
            value += np.log10(np.where(keys >> (7 - bit) & 1, mixed[0], 1 - mixed[0]))
        yield _facts(-1, STRINGS, shards, keys, value)

    return by_context.mapInArrow(values, FACTS)


def _word_values(merged: DataFrame) -> DataFrame:
    """The logarithm of each word's raised count, packed by shard."""

    def raised(counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, np.log10(counts + ADDED), UNKNOWN)

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = [zlib.compress(raised(_amounts(n.as_py(), np.int64)).tobytes(), 1) for n in batch["amounts"]]
            columns = [pa.array(np.full(len(value), -1)), batch["kind"], batch["shard"], batch["keys"], pa.array(value, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["chunk", "kind", "shard", "keys", "amounts"])

    return merged.where(F.col("kind") == WORDS).select("kind", "shard", "keys", "amounts").mapInArrow(values, FACTS)


class Values:
    """Values of keys, from packed parts."""

    def __init__(self):
        self.parts, self.keys = [], None

    def add(self, keys: bytes, values: bytes) -> None:
        self.parts.append((unpack(keys), _amounts(values, float)))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        if self.keys is None:
            self.keys, self.values = (np.concatenate(column) for column in zip(*self.parts, strict=True))
            order = np.argsort(self.keys)
            self.keys, self.values, self.parts = self.keys[order], self.values[order], []
        return self.values[np.searchsorted(self.keys, keys)]


class StringTable:
    """Values of strings in a table with room for twice as many, found by hash in a few steps."""

    EMPTY = -1

    def __init__(self, values: Values):
        keys, found = (np.concatenate(column) for column in zip(*values.parts, strict=True))
        bits = (2 * len(keys)).bit_length()
        self.shift, self.last = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.values = np.full(1 << bits, self.EMPTY), np.zeros(1 << bits)
        slot, left = self._slots(keys), np.arange(len(keys))
        while len(left):
            free = self.keys[slot] == self.EMPTY
            self.keys[slot[free]] = keys[left[free]]
            placed = self.keys[slot] == keys[left]
            self.values[slot[placed]] = found[left[placed]]
            slot, left = slot[~placed] + 1 & self.last, left[~placed]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * SPREAD >> self.shift).view(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        slot = self._slots(keys)
        other = np.flatnonzero(self.keys[slot] != keys)
        while len(other):
            if (self.keys[slot[other]] == self.EMPTY).any():
                raise KeyError("a string of this chunk has no value")
            slot[other] = slot[other] + 1 & self.last
            other = other[self.keys[slot[other]] != keys[other]]
        return self.values[slot]


def _answered(facts: DataFrame, values: DataFrame) -> DataFrame:
    """``facts`` with values in place of counts. Chunks pass by the values of a shard in a stream."""

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, known = None, Values()
        for batch in batches:
            for key, part in _runs(batch, "kind", "shard"):
                if current != key:
                    current, known = key, Values()
                asked = part.filter(pa.array(part["chunk"].to_numpy() >= 0))
                for row in range(part.num_rows - asked.num_rows):
                    known.add(part["keys"][row].as_py(), part["amounts"][row].as_py())
                found = [zlib.compress(known(unpack(keys.as_py())).tobytes(), 1) for keys in asked["keys"]]
                yield pa.RecordBatch.from_arrays([*asked.columns[:4], pa.array(found, pa.binary())], asked.schema.names)

    none = F.lit(None).cast("binary").alias("amounts")
    both = values.unionByName(facts.select("chunk", "kind", "shard", "keys", none))
    return both.repartition("kind", "shard").sortWithinPartitions("kind", "shard", "chunk").mapInArrow(answer, FACTS)


def _saved(df: DataFrame, purpose: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def score_texts(docs: DataFrame, learned: Column) -> DataFrame:
    """Score all texts of ``docs`` (``doc_id``, ``text``) with a model of those where ``learned`` is true.

    Other columns are ignored, except by ``learned``. A text is its words, A-Z in lower
    case, with single spaces between, and an end; a null text has no words. Words are
    what white space of ASCII parts. Repeated rows are learned from and scored each.

    Returns ``doc_id``; ``n_tokens``, words and the end; ``n_known``, those that texts
    learned from hold; ``train_tokens``, all of those texts; ``base_score``, the log10
    probability by counts of tokens alone; ``score``, that of the context tree; and
    ``bits_per_byte``, the code length. Without any text to learn from, all bits are
    equally likely.
    """
    spark, path = docs.sparkSession, fresh_dir(docs.sparkSession, "chunks")
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    _write_chunks(docs, learned, shards, path)
    chunks = spark.read.parquet(path)
    facts = chunks.where(F.col("kind") != TEXTS).select("chunk", "kind", "shard", "keys", "amounts")
    merged = _saved(_merged(facts), "counts")
    tokens, different = merged.where(F.col("kind") == WORDS).agg(F.sum("n"), F.sum("different")).first()
    tokens, different = tokens or 0, different or 0
    answers = _answered(facts, _string_values(merged, shards).unionByName(_word_values(merged)))

    every = chunks.where(F.col("kind") == TEXTS).select("chunk", "kind", "keys", "amounts", "doc_id", "text")
    every = every.unionByName(answers.drop("shard"), allowMissingColumns=True)
    every = every.repartition("chunk").sortWithinPartitions("chunk", "kind")
    scale, id_type = math.log10(tokens + ADDED * (different + 1)), docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, scorer = None, None
        for batch in batches:
            for (at, kind), part in _runs(batch, "chunk", "kind"):
                if chunk != at:
                    chunk, scorer = at, ChunkScorer(scale)
                if kind == TEXTS:
                    yield pa.RecordBatch.from_arrays([part["doc_id"], *map(pa.array, scorer(part["text"]))], names)
                else:
                    for keys, values in zip(part["keys"], part["amounts"], strict=True):
                        (scorer.strings if kind == STRINGS else scorer.words).add(keys.as_py(), values.as_py())

    names = ["doc_id", "n_tokens", "n_known", "base_score", "score", "bits_per_byte"]
    schema = f"doc_id {id_type}, n_tokens long, n_known long, base_score double, score double, bits_per_byte double"
    total = F.lit(tokens).cast("long").alias("train_tokens")
    return every.mapInArrow(score, schema).select("doc_id", "n_tokens", "n_known", total, "base_score", "score", "bits_per_byte")


class ChunkScorer:
    """Scores the texts of one chunk from the values of what occurs in it."""

    def __init__(self, scale: float):
        self.strings, self.words, self.scale, self.known, self.table = Values(), Values(), scale, {}, None

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Tokens, known tokens, base score, score and bits per byte of each text."""
        self.table = self.table or StringTable(self.strings)
        tokens, known, sizes = np.zeros((3, len(texts)), np.int64)
        base, score = np.zeros((2, len(texts)))
        waiting, owners = [], []

        def look_up() -> None:
            if waiting:
                lengths = np.array([*map(len, waiting)])
                sums = np.add.reduceat(self.table(np.concatenate(waiting)), np.cumsum(lengths) - lengths)
                np.add.at(score, owners, sums)
                np.add.at(sizes, owners, lengths)
                waiting.clear(), owners.clear()

        for at, text in enumerate(texts):
            found = split_text(text.as_py())
            for part in strings(found):
                waiting.append(part)
                owners.append(at)
                if len(waiting) >= 64 or len(part) >= PIECE_BYTES // 8:
                    look_up()
            fresh = list(set(found).difference(self.known))
            if fresh:
                self.known.update(zip(fresh, self.words(word_keys(fresh)).tolist(), strict=True))
            values = [*map(self.known.__getitem__, found)]
            tokens[at], known[at] = len(found), len(found) - values.count(UNKNOWN)
            base[at] = sum(values) - len(found) * self.scale
        look_up()
        return tokens, known, base, score, -score * math.log2(10) / sizes


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the ``documents`` of a folder by a model of nine tenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = is_held_out(10, 0)
    scores = score_texts(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
