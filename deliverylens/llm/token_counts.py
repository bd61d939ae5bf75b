"""Counting the tokens of each text without keeping its ids.

Most words of a corpus are few. A first pass finds them: each task counts its
pre-tokens in a summary of bounded size, and the summaries merge in a tree. The
token lengths of the most frequent pre-tokens then go to every worker as one
small hash table. In the second pass a worker looks each pre-token up there, and
encodes only those it misses, which it remembers in a cache of its own. No
pre-token is ever shuffled; a summary only decides what is quick, not what is
counted.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.llm.tokens import PieceEncoder, encoder, steps, tokenizer_file

#: Pre-tokens in the table that every worker gets, and the longest among them. This bounds the table to a few MB.
TABLE_SIZE = 40_000
TABLE_CHARS = 64
#: Lengths that a worker remembers, those of the table included.
MAX_LENGTHS = 600_000


def _most_frequent(counts: Counter[str], size: int) -> Counter[str]:
    """The ``size`` highest counts; ties go to the first in the alphabet."""
    if len(counts) <= size:
        return counts
    return Counter(dict(sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:size]))


def frequent_pieces(docs: DataFrame, tokenizer: str, size: int = TABLE_SIZE) -> list[str]:
    """The most frequent pre-tokens of all texts, by summaries of bounded size."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, counts = encoder(tokenizer).pieces, Counter()
        for batch in batches:
            for step in steps(batch.column(0).to_pylist()):
                for text in step:
                    counts.update(split(text or "") or ())
                if len(counts) > 8 * size:
                    counts = _most_frequent(counts, 4 * size)
        short = Counter({piece: count for piece, count in counts.items() if len(piece) <= TABLE_CHARS})
        yield pa.RecordBatch.from_pydict({"summary": [pickle.dumps(_most_frequent(short, size))]})

    def merge(one: bytes, other: bytes) -> bytes:
        return pickle.dumps(_most_frequent(pickle.loads(one) + pickle.loads(other), size))

    summaries = docs.select("text").mapInArrow(summarise, "summary binary").rdd.map(lambda row: bytes(row.summary))
    return sorted(pickle.loads(summaries.treeAggregate(pickle.dumps(Counter()), merge, merge, depth=3)))


class PieceLengths:
    """Token lengths of pre-tokens: those of the table, then those this worker has met."""

    def __init__(self, coder: PieceEncoder, table: dict[str, int], max_lengths: int = MAX_LENGTHS):
        self.coder, self.table, self.max_lengths = coder, table, max_lengths
        self.lengths = dict(table)

    def _learn(self, pieces: set[str]) -> None:
        if len(self.lengths) > self.max_lengths:
            self.lengths = dict(self.table)
        for piece in pieces.difference(self.lengths):
            self.lengths[piece] = len(self.coder.piece_ids(piece)) // 4

    def count(self, texts: list[str | None]) -> Iterator[int]:
        for step in steps(texts):
            split = [self.coder.pieces(text or "") for text in step]
            self._learn(set().union(*filter(None, split)))
            length = self.lengths.__getitem__
            for text, pieces in zip(step, split, strict=True):
                yield len(self.coder.ids_of([text or ""])[0]) if pieces is None else sum(map(length, pieces))


def count_tokens(docs: DataFrame, tokenizer: str, table_size: int = TABLE_SIZE) -> DataFrame:
    """``doc_id``, ``n_bytes`` (of the text in UTF-8) and ``n_tokens`` of each row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null text
    counts as empty: no bytes and no tokens. Repeated rows each get a row.
    """
    coder = PieceEncoder(tokenizer)
    table = {piece: len(coder.piece_ids(piece)) // 4 for piece in frequent_pieces(docs, tokenizer, table_size)}
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = PieceLengths(encoder(tokenizer), shared.value)
        for batch in batches:
            ids, texts = batch.columns
            n_bytes = pc.fill_null(pc.cast(pc.binary_length(texts), pa.int64()), 0)
            n_tokens = pa.array(lengths.count(texts.to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([ids, n_bytes, n_tokens], ["doc_id", "n_bytes", "n_tokens"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {key}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Token counts of the ``documents`` of a folder, and whether each has more than ``limit``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = count_tokens(docs, tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
