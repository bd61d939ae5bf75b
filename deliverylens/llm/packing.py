"""Packing tokenised documents into training windows of a fixed length.

Each task packs the documents it reads, online and in one pass. A *level array*
counts the open windows at each fill level. A document goes on the level that
leaves the least sum of squared counts, which keeps the levels even and so leaves
a partner for whatever length comes next (the sum-of-squares rule of online bin
packing). What is longer than a window is cut; only the rest is placed.

When the input ends, the open windows fill each other up: the emptiest are cut to
fill the fullest. Of the one window then left over, pieces of power-of-two length
are cut, so that no window needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.llm.tokens import encoder, tokenizer_file

WINDOW = 2048
#: Open windows that a task holds at most; beyond them, half are made to fill each other up.
MAX_OPEN = 2048
#: Windows that a task numbers at most.
TASK_IDS = 1 << 33
#: Bytes of ids in one batch of results.
BATCH_BYTES = 8_000_000

#: (document, its ids before this piece, its ids in all, the ids of this piece)
Piece = tuple[object, int, int, bytes]


class WindowPacker:
    """Packs pieces into windows; each method returns the windows it has filled."""

    def __init__(self, size: int = WINDOW, max_open: int = MAX_OPEN):
        self.size, self.max_open, self.n_open = size, max_open, 0
        self.counts = np.zeros(size, np.int64)
        self.levels: list[list[list[Piece]]] = [[] for _ in range(size)]

    def add(self, doc: object, ids: bytes) -> list[list[Piece]]:
        total, width = len(ids) // 4, 4 * self.size
        pieces = [(doc, at // 4, total, ids[at : at + width]) for at in range(0, len(ids), width)]
        filled = [[piece] for piece in pieces if len(piece[3]) == width]
        if len(filled) < len(pieces):
            filled += self._place(pieces[-1])
        if self.n_open > self.max_open:
            filled += self._fill_up(self.max_open // 2)
        return filled

    def _best_level(self, length: int) -> int:
        """The fill level (0: a new window) on which a piece leaves the least sum of squared counts."""
        below = self.counts[: self.size - length + 1]
        change = np.empty(len(below), np.int64)
        change[:-1] = 2 * (self.counts[length:] - below[:-1]) + 2
        change[-1] = 1 - 2 * below[-1]
        change[below == 0] = np.iinfo(np.int64).max
        change[0] = 2 * self.counts[length] + 1
        return len(change) - 1 - int(change[::-1].argmin())

    def _place(self, piece: Piece) -> list[list[Piece]]:
        length = len(piece[3]) // 4
        level = self._best_level(length)
        window = self._take(level) if level else []
        return self._put([*window, piece], level + length)

    def _take(self, level: int) -> list[Piece]:
        self.counts[level] -= 1
        self.n_open -= 1
        return self.levels[level].pop()

    def _put(self, window: list[Piece], level: int) -> list[list[Piece]]:
        if level == self.size:
            return [window]
        if level:
            self.counts[level] += 1
            self.n_open += 1
            self.levels[level].append(window)
        return []

    def _fill_up(self, leave: int) -> list[list[Piece]]:
        """Cut the emptiest windows to fill the fullest until so many are left open."""
        filled = []
        while self.n_open > max(leave, 1):
            used = np.flatnonzero(self.counts)
            window, spare = self._take(int(used[-1])), None
            room = self.size - int(used[-1])
            low = int(np.flatnonzero(self.counts)[0])
            spare = self._take(low)
            rest = []
            for doc, start, total, ids in spare:
                taken = min(room, len(ids) // 4)
                if taken:
                    window.append((doc, start, total, ids[: 4 * taken]))
                if 4 * taken < len(ids):
                    rest.append((doc, start + taken, total, ids[4 * taken :]))
                room -= taken
            filled += self._put(window, self.size - room)
            self._put(rest, sum(len(piece[3]) for piece in rest) // 4)
        return filled

    def finish(self) -> list[list[Piece]]:
        """Close all windows: the last one in parts whose lengths are powers of two."""
        filled = self._fill_up(1)
        if not self.n_open:
            return filled
        rest = self._take(int(np.flatnonzero(self.counts)[0]))
        left = sum(len(piece[3]) for piece in rest) // 4
        while left:
            room, part = 1 << (left.bit_length() - 1), []
            left -= room
            while room:
                doc, start, total, ids = rest.pop(0)
                taken = min(room, len(ids) // 4)
                part.append((doc, start, total, ids[: 4 * taken]))
                if 4 * taken < len(ids):
                    rest.insert(0, (doc, start + taken, total, ids[4 * taken :]))
                room -= taken
            filled.append(part)
        return filled


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, window: int = WINDOW) -> DataFrame:
    """One row per piece of a document in a window.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A text is
    encoded by the ``tokenizer`` file, then ``end_id`` follows. A null or empty
    text is a document of that one id. Repeated rows are packed each for itself.

    Returns ``doc_id``; ``start`` (the document's ids before this piece);
    ``length``; ``doc_tokens`` (ids of the whole document); ``sequence_id``;
    ``offset`` (where the piece begins in that window) and ``ids``, the token ids
    as little-endian unsigned 32-bit integers. Pieces fill a window without gaps.
    """
    end = int(end_id).to_bytes(4, "little")
    key = docs.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, encode = WindowPacker(window), encoder(tokenizer).encode
        number, rows, held, kind = TaskContext.get().partitionId() * TASK_IDS, [], 0, pa.int64()

        def table() -> pa.RecordBatch:
            names = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids")
            kinds = (kind, *[pa.int64()] * 5, pa.binary())
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        def windows() -> Iterator[list[list[Piece]]]:
            nonlocal kind
            for batch in batches:
                kind = batch.column(0).type
                texts = batch.column(1).to_pylist()
                for doc, ids in zip(batch.column(0).to_pylist(), encode(texts), strict=True):
                    yield packer.add(doc, ids + end)
            yield packer.finish()

        for filled in windows():
            for pieces in filled:
                offset = 0
                for doc, start, total, ids in pieces:
                    rows.append((doc, start, len(ids) // 4, total, number, offset, ids))
                    offset += len(ids) // 4
                number += 1
                held += 4 * offset
            if held >= BATCH_BYTES:
                yield table()
                rows, held = [], 0
        yield table()

    schema = f"doc_id {key}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return docs.select("doc_id", "text").mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the ``documents`` of a folder, each ended by id 1, and return the pieces with checksums."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
