"""A text quality classifier with subword embeddings.

A word is the sum of learned vectors: its own and those of its character n-grams,
all found by hash. A document is the average over its words, together with two
vectors that say how many of its word triples repeat earlier ones. A softmax layer
turns the average into class probabilities. Vectors and layer are learned by
stochastic gradient descent from a bounded sample of labelled texts.

With two classes only the difference of their weights counts, so after training
each hashed vector is folded into one number. A worker scores a word once and
remembers it.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.llm.words import labelled_texts

BUCKETS = 1 << 18
DIMENSIONS = 16
GRAMS = (2, 3, 4)
GRAM_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Labelled texts learned from at most.
SAMPLE_ROWS = 6000
EPOCHS = 6
RATE = 0.5
#: The two vectors for word triples: seen earlier in the text, and new.
AGAIN, NEW = BUCKETS, BUCKETS + 1
#: Words whose scores a worker remembers.
MAX_WORDS = 400_000


def subwords(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words and of their character n-grams, and the number of the word each belongs to."""
    marked = np.frombuffer(b"".join(b"<%b>" % word for word in words), np.uint8).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    of = np.repeat(np.arange(len(words)), sizes)
    room = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(of))
    buckets, owners = [np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % BUCKETS], [np.arange(len(words))]
    grams = np.zeros(len(marked), np.uint64)
    for size in range(1, max(GRAMS) + 1):
        grams[: len(marked) - size + 1] = grams[: len(marked) - size + 1] * GRAM_FACTOR + marked[size - 1 :] + np.uint64(1)
        if size in GRAMS:
            whole = np.flatnonzero(room >= size)
            buckets.append(((grams[whole] * GRAM_FACTOR >> np.uint64(20)) % np.uint64(BUCKETS)).astype(np.int64))
            owners.append(of[whole])
    return np.concatenate(buckets), np.concatenate(owners)


def repeats(words: list[bytes]) -> tuple[int, int]:
    """How many word triples repeat an earlier one of the text, and how many don't."""
    triples = max(len(words) - 2, 0)
    new = len(set(zip(words, words[1:], words[2:], strict=False)))
    return triples - new, new


def _features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text and their weights: words share one half, triples the other."""
    words = text.split()
    counts = Counter(words)
    buckets, of = subwords(list(counts))
    shares = np.fromiter(counts.values(), float, len(counts)) / np.bincount(of, minlength=len(counts)) / max(len(words), 1)
    again, new = repeats(words)
    buckets, same = np.unique(np.append(buckets, [AGAIN, NEW]), return_inverse=True)
    triples = np.array([again, new]) / max(again + new, 1)
    return buckets.astype(np.int32), np.bincount(same, np.append(shares[of], triples)).astype(np.float32)


@dataclass
class QualityModel:
    """``weights`` of the buckets towards label 1, and the ``bias``."""

    weights: np.ndarray
    bias: float


def train(texts: list[tuple[bytes, int]], epochs: int = EPOCHS, seed: int = 7) -> QualityModel:
    """Learn from texts in UTF-8 with labels 0 and 1."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS + 2, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    seen = [(*_features(text), label) for text, label in texts]
    for epoch in range(epochs):
        rate = RATE * (1 - epoch / epochs)
        for at in rng.permutation(len(seen)):
            buckets, weights, label = seen[at]
            average = weights @ vectors[buckets]
            scores = average @ layer + bias
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[label] -= 1
            back = layer @ error
            layer -= rate * np.outer(average, error)
            bias -= 0.1 * rate * error
            # Weights are shares of a text, so rare buckets take larger steps to learn at all.
            vectors[buckets] -= rate * np.sqrt(weights)[:, None] * back
    towards = (layer[:, 1] - layer[:, 0]).astype(np.float32)
    return QualityModel(vectors @ towards, float(bias[1] - bias[0]))


class QualityScorer:
    """Scores texts with a model, remembering the words."""

    def __init__(self, model: QualityModel):
        self.model, self.known = model, {}

    def __call__(self, text: bytes | None) -> float:
        words, weights = (text or b"").split(), self.model.weights
        if len(self.known) > MAX_WORDS:
            self.known = {}
        fresh = list(set(words).difference(self.known))
        if fresh:
            buckets, of = subwords(fresh)
            means = np.bincount(of, weights[buckets]) / np.bincount(of)
            self.known.update(zip(fresh, means.tolist(), strict=True))
        again, new = repeats(words)
        score = self.model.bias + sum(map(self.known.__getitem__, words)) / max(len(words), 1)
        score += float(again * weights[AGAIN] + new * weights[NEW]) / max(again + new, 1)
        return float(1 / (1 + np.exp(-score)))


def learn_quality(docs: DataFrame, labels: DataFrame, usable: Column) -> Callable[[Column], Column]:
    """Train on the ``usable`` labels (column ``quality``) and return the function that scores a text column.

    Scores are probabilities of label 1. Texts without words, null ones too, get
    the score of the bias alone. Without any usable labels all scores are 0.5.
    """
    model = train(labelled_texts(docs, labels, "quality", usable, SAMPLE_ROWS))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = QualityScorer(shared.value)
        for part in texts:
            yield pa.array([scorer(text.as_py()) for text in part.cast(pa.binary())], pa.float64())

    return score


def keep_good(docs: DataFrame, labels: DataFrame, usable: Column, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs``, all columns, that score at least ``threshold``."""
    return docs.where(learn_quality(docs, labels, usable)(F.col("text")) >= threshold)


def is_held_out(folds: int, fold: int) -> Column:
    """Whether the CRC-32 of ``doc_id`` as text falls in the fold never learned from; rows without an id do."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(True))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of the ``documents`` of a folder, learned from three quarters of its ``labels``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    score = learn_quality(docs, labels, ~is_held_out(4, 2))
    scored = docs.select("doc_id", is_held_out(4, 2).alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
