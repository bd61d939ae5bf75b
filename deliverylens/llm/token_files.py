"""Compressed files of token ids, in ascending order of document.

A set of files is a Parquet folder. Each row is a *segment*: some millions of ids
of consecutive documents, coded by range asymmetric numeral systems. The bytes of
its ``stream`` are, with little-endian integers:

    magic "TOKS", then unsigned 32-bit: symbols in the table, bytes of the table, blocks
    the frequency table, deflated: all symbols, then all frequencies, 32 bits each
    a checkpoint for each block, 32 bits each: ids, lanes, words, CRC-32 of the ids
    each block: its lanes' states (64 bits each), then its words (32 bits each)

All blocks of a segment share the table, and each decodes by itself from its
checkpoint, so readers work on segments and blocks in parallel. A wrong checksum
raises an error.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deliverylens.llm import ans
from deliverylens.llm.tokens import encoder, tokenizer_file
from deliverylens.session import fresh_dir

MAGIC = b"TOKS"
#: Ids in a block and, but for a longer last document, in a segment.
BLOCK_IDS = 1 << 20
SEGMENT_IDS = 1 << 22


def write_stream(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> bytes:
    """Code the ids of one segment."""
    freq = ans.frequencies(np.bincount(ids, minlength=1))
    start, used = ans.starts(freq), np.flatnonzero(freq)
    table = zlib.compress(used.astype("<u4").tobytes() + freq[used].astype("<u4").tobytes(), 6)
    checkpoints, blocks = [], []
    for first in range(0, len(ids), block_ids):
        part = ids[first : first + block_ids]
        state, words = ans.encode(part, freq, start)
        checkpoints.append((len(part), len(state), len(words), zlib.crc32(part.astype("<u4").tobytes())))
        blocks += [state.astype("<u8").tobytes(), words.astype("<u4").tobytes()]
    head = MAGIC + struct.pack("<3I", len(used), len(table), len(checkpoints))
    return b"".join([head, table, np.array(checkpoints, "<u4").tobytes(), *blocks])


def read_stream(stream: bytes) -> Iterator[np.ndarray]:
    """The ids of each block of a segment."""
    if stream[:4] != MAGIC:
        raise ValueError("not a stream of token ids")
    n_used, table_bytes, n_blocks = struct.unpack_from("<3I", stream, 4)
    at = 16 + table_bytes
    used, counts = np.frombuffer(zlib.decompress(stream[16:at]), "<u4").reshape(2, n_used)
    freq = np.zeros(int(used.max(initial=0)) + 1, np.uint64)
    freq[used] = counts
    start, slots = ans.starts(freq), ans.slot_symbols(freq)
    checkpoints = np.frombuffer(stream, "<u4", 4 * n_blocks, at).reshape(n_blocks, 4).tolist()
    at += 16 * n_blocks
    for count, lanes, n_words, checksum in checkpoints:
        state, words = np.frombuffer(stream, "<u8", lanes, at), np.frombuffer(stream, "<u4", n_words, at + 8 * lanes)
        at += 8 * lanes + 4 * n_words
        ids = ans.decode(count, state, words, freq, start, slots)
        if zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
            raise ValueError("a block of token ids is damaged: its checksum differs")
        yield ids


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, segment_ids: int = SEGMENT_IDS) -> None:
    """Encode all texts and write their ids, each document ended by ``end_id``, to the new folder ``path``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Documents are
    written in ascending order of ``doc_id`` (null first), then of text. A null or
    empty text is a document of one id. Repeated rows are written each.
    """
    end, key = int(end_id).to_bytes(4, "little"), docs.schema["doc_id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        docs_held, ids_held, held = [], [], 0

        def segment(kind: pa.DataType) -> pa.RecordBatch:
            stream = write_stream(np.frombuffer(b"".join(ids_held), "<u4"))
            lengths = [len(ids) // 4 for ids in ids_held]
            columns = [[part], [before], [sum(lengths)], [docs_held], [lengths], [stream]]
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(kind), pa.list_(pa.int64()), pa.binary()]
            names = ["part", "before", "n_ids", "doc_ids", "doc_tokens", "stream"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        kind = pa.int64()
        for batch in batches:
            kind = batch.column(0).type
            for doc, ids in zip(batch.column(0).to_pylist(), encoder(tokenizer).encode(batch.column(1).to_pylist()), strict=True):
                docs_held.append(doc)
                ids_held.append(ids + end)
                held += len(ids) // 4 + 1
                if held >= segment_ids:
                    yield segment(kind)
                    before, docs_held, ids_held, held = before + held, [], [], 0
        if held:
            yield segment(kind)

    # The hash parts repeated ids, so that one frequent id doesn't fill a partition.
    ordered = docs.select("doc_id", "text", F.xxhash64("text").alias("spread"))
    ordered = ordered.repartitionByRange("doc_id", "spread").sortWithinPartitions("doc_id", "spread")
    schema = f"part int, before long, n_ids long, doc_ids array<{key}>, doc_tokens array<long>, stream binary"
    ordered.select("doc_id", "text").mapInArrow(write, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, the end id included.
    """
    files = spark.read.parquet(path)
    key = files.schema["doc_ids"].dataType.elementType.simpleString()
    # One row of 12 bytes per task that wrote the set, so few that they can go to every worker.
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("in_part"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("in_part").over(earlier), F.lit(0)).alias("base"))
    segments = files.join(F.broadcast(parts), "part").select(
        (F.col("base") + F.col("before")).alias("start"), "doc_ids", "doc_tokens", "stream"
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, docs, lengths, stream = (column[row] for column in batch.columns)
                ids = b"".join(part.astype("<u4").tobytes() for part in read_stream(stream.as_py()))
                lengths = lengths.values.to_numpy()
                ends = np.cumsum(lengths)
                cut = [ids[4 * (end - length) : 4 * end] for end, length in zip(ends.tolist(), lengths.tolist(), strict=True)]
                columns = [docs.values, pa.array(start.as_py() + ends - lengths), pa.array(lengths), pa.array(cut, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    return segments.mapInArrow(read, f"doc_id {key}, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ``documents`` of a folder as token files, each ended by id 2, and read them back with checksums."""
    path = fresh_dir(spark, "token-files")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    write_token_files(docs, path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
