"""A toxicity classifier: a small convolutional network over hashed word embeddings.

A word's embedding is the sum of learned vectors found by hash: its own and those of
its beginnings, so an insult is known with endings never seen before. Filters of
several widths slide over the embeddings; the strongest response of each filter in the whole text feeds a logistic
unit.

The network learns from every labelled text. These are dealt to shards of some thousand.
In each round all shards go on from the same network, each in a task of its own, and the
next network is the average of theirs. A vector is averaged over the shards whose texts
changed it, so that words found in few shards are learned as well.

Texts kept apart from those learned from set, for each language, the threshold that errs
least. Scores are shifted by it, so 0.5 is the right border in every language. The language is
guessed from the text's own frequent words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.llm.quality import is_held_out
from deliverylens.llm.words import guess_language, number_words, split_words
from deliverylens.plans.lineage import cut

BUCKETS = 1 << 17
DIMENSIONS = 12
#: Bytes of the beginnings that have a vector.
BEGINNINGS = (5, 6, 7)
WIDTHS = (1, 2, 3)
FILTERS = 16
#: Labelled texts of a shard, about.
SHARD_TEXTS = 2000
#: With up to so many labels, texts without one are not shuffled.
BROADCAST_LABELS = 2_000_000
#: Passes over all texts, and after how many of them the shards' networks are averaged.
EPOCHS = 4
ROUND_EPOCHS = 2
RATE = 0.3
#: Texts that a bucket's log-odds count besides those it occurs in, so that rare ones start near 0.
PRIOR_TEXTS = 20
#: Added to the squared gradients that steps are divided by, so that words seen once don't take full steps.
DAMPING = 1.0
#: A text whose score is this close to its label changes nothing, as its step would be too small to matter.
LEAST_ERROR = 0.001
#: One in so many labelled texts sets thresholds instead of weights; a language needs some of either label.
CALIBRATION = 5
LEAST_LABELS = 10
#: Bytes of text scored in one step, and prepared at once for training.
STEP_BYTES = 1_000_000
TRAINING_BYTES = 8_000_000
#: Words of a text that training holds as vectors at once.
PIECE_WORDS = 20_000
#: Averages are taken of whole numbers of this fraction, whose sum is the same in any order.
FRACTION = 1 << 20
#: Thresholds are set to this fraction, among scores up to a limit.
SCORE_STEPS, SCORE_LIMIT = 1000, 50

_FILTER_ENDS = np.cumsum([width * DIMENSIONS * FILTERS for width in WIDTHS])
_OUTPUTS = len(WIDTHS) * FILTERS
_ROWS = BUCKETS + (int(_FILTER_ENDS[-1]) + 2 * _OUTPUTS) // DIMENSIONS + 1


@dataclass
class ToxicityModel:
    """All that is learned, in rows of ``DIMENSIONS`` numbers: the buckets' vectors, then the rest."""

    rows: np.ndarray = field(default_factory=lambda: np.zeros((_ROWS, DIMENSIONS), np.float32))
    thresholds: dict[str, float] = field(default_factory=dict)
    #: How many texts changed each row since shards were last averaged.
    changes: np.ndarray = field(default_factory=lambda: np.zeros(_ROWS, np.int64))

    @property
    def vectors(self) -> np.ndarray:
        return self.rows[:BUCKETS]

    @cached_property
    def filters(self) -> list[np.ndarray]:
        """For each width: width x dimensions x filters."""
        parts = np.split(self.rows[BUCKETS:].reshape(-1), _FILTER_ENDS)
        return [part.reshape(width, DIMENSIONS, FILTERS) for width, part in zip(WIDTHS, parts[:-1], strict=True)]

    @property
    def bias(self) -> np.ndarray:
        """Of all filters."""
        return self.rows[BUCKETS:].reshape(-1)[_FILTER_ENDS[-1] :][:_OUTPUTS]

    @property
    def output(self) -> np.ndarray:
        """Weight of each filter, and a last number to add."""
        return self.rows[BUCKETS:].reshape(-1)[_FILTER_ENDS[-1] + _OUTPUTS :][: _OUTPUTS + 1]


def _buckets(words: list[bytes]) -> np.ndarray:
    """The buckets of each word and of its beginnings; a word too short for one counts itself instead."""
    keys = [words, *([word[:size] + b"-" if len(word) > size else word for word in words] for size in BEGINNINGS)]
    hashes = [np.fromiter(map(xxhash.xxh64_intdigest, each), np.uint64, len(words)) for each in keys]
    return (np.stack(hashes, 1) % np.uint64(BUCKETS)).astype(np.int64)


def _embedded(vectors: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    return sum(np.take(vectors, each, 0) for each in buckets.T)


def _responses(embedded: np.ndarray, filters: list[np.ndarray]) -> list[np.ndarray]:
    """Each width's filter responses at every place of one text, padded with zeros to the longest width."""
    padded = np.concatenate([embedded, np.zeros((max(WIDTHS) - 1, embedded.shape[1]), embedded.dtype)])
    return [sum(padded[at : at + len(embedded)] @ part for at, part in enumerate(each)) for each in filters]


def _strongest(model: ToxicityModel, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each filter responds most in a text, and how much; a long text goes by in pieces."""
    places, most = np.zeros(_OUTPUTS, np.int64), np.full(_OUTPUTS, -np.inf, np.float32)
    vectors, filters = model.vectors, model.filters
    for first in range(0, len(buckets), PIECE_WORDS):
        # Filters reach into the next piece.
        part = buckets[first : first + PIECE_WORDS + max(WIDTHS) - 1]
        found = [each[:PIECE_WORDS] for each in _responses(_embedded(vectors, part), filters)]
        at = [each.argmax(0) for each in found]
        here = np.concatenate([each[row, np.arange(FILTERS)] for each, row in zip(found, at, strict=True)])
        places = np.where(here > most, first + np.concatenate(at), places)
        most = np.maximum(most, here)
    return places, most


def _step(params: np.ndarray, sums: np.ndarray, change: np.ndarray, rate: float) -> None:
    """An Adagrad step."""
    sums += change * change
    params -= rate * change / np.sqrt(sums + DAMPING)


def _prepared(texts: Iterable[tuple[bytes, int]]) -> Iterator[tuple[np.ndarray, list[tuple[np.ndarray, int]]]]:
    """Texts that have words, in blocks of bounded size: the buckets of the block's different words,
    and each text as numbers of these, with its label."""

    def block(held: list[tuple[bytes, int]]):
        split = [split_words(text) for text, _ in held]
        different, numbers = number_words(split)
        owns = np.split(numbers, np.cumsum([len(words) for words in split])[:-1])
        return _buckets(different), [(own, label) for own, (_, label) in zip(owns, held, strict=True) if len(own)]

    held, size = [], 0
    for text, label in texts:
        held.append((text, label))
        size += len(text)
        if size > TRAINING_BYTES:
            yield block(held)
            held, size = [], 0
    if held:
        yield block(held)


def train(
    texts: Iterable[tuple[bytes, int]], epochs: int = ROUND_EPOCHS, start: ToxicityModel | None = None, done: int = 0
) -> ToxicityModel:
    """Learn from texts in UTF-8 with labels 0 and 1, going on from ``start`` after ``done`` passes."""
    model, sums = ToxicityModel((start or new_model()).rows.copy()), ToxicityModel()
    rng = np.random.default_rng(done)
    for table, numbered in _prepared(texts):
        for epoch in range(done, done + epochs):
            rate = RATE * (1 - epoch / EPOCHS)
            for at in rng.permutation(len(numbered)):
                own, label = numbered[at]
                model.changes[_learn(model, sums, table[own], label, rate)] += 1
                model.changes[BUCKETS:] += 1
    return model


def _learn(model: ToxicityModel, sums: ToxicityModel, buckets: np.ndarray, label: int, rate: float) -> np.ndarray:
    """One step towards the label of a text; the buckets whose vectors changed."""
    places, most = _strongest(model, buckets)
    pooled, output = most + model.bias, model.output
    active = np.maximum(pooled, 0)
    error = 1 / (1 + np.exp(-(active @ output[:-1] + output[-1]))) - label
    if abs(error) < LEAST_ERROR:
        return np.zeros(0, np.int64)
    back = (error * output[:-1] * (pooled > 0)).astype(np.float32)
    _step(output, sums.output, np.append(error * active, error).astype(np.float32), rate)
    _step(model.bias, sums.bias, back, rate)
    hashed, moved = [], []
    for number, (each, of_each) in enumerate(zip(model.filters, sums.filters, strict=True)):
        own = slice(number * FILTERS, (number + 1) * FILTERS)
        place = places[own] + np.arange(len(each))[:, None]
        share = back[own] * (place < len(buckets))
        there = buckets[np.minimum(place, len(buckets) - 1)]
        hashed.append(there.reshape(-1, there.shape[2]))
        moved.append((each * share[:, None]).transpose(0, 2, 1).reshape(-1, DIMENSIONS))
        _step(each, of_each, (model.vectors[there].sum(2) * share[:, :, None]).transpose(0, 2, 1), rate)
    hashed, moved = np.concatenate(hashed), np.concatenate(moved)
    hashed, moved = hashed[moved.any(1)], moved[moved.any(1)]
    rows, of = np.unique(hashed, return_inverse=True)
    change = np.zeros((len(rows), DIMENSIONS), np.float32)
    np.add.at(change, of.reshape(-1), np.repeat(moved, hashed.shape[1], 0))
    sums.vectors[rows] += change * change
    model.vectors[rows] -= rate * change / np.sqrt(sums.vectors[rows] + DAMPING)
    return rows


def new_model(seed: int = 11) -> ToxicityModel:
    """A network that has learned nothing yet."""
    rng, model = np.random.default_rng(seed), ToxicityModel()
    model.vectors[:] = rng.normal(0, 0.03, (BUCKETS, DIMENSIONS))
    for each in model.filters:
        each[:] = rng.normal(0, 0.3, each.shape)
    model.output[:-1] = rng.normal(0, 0.3, _OUTPUTS)
    return model


def _start_from_counts(model: ToxicityModel, counts: np.ndarray, totals: np.ndarray) -> None:
    """Let the first dimension start as the log-odds of label 1 where a bucket occurs, and one filter read it.

    ``counts`` has the texts of either label that each bucket occurs in. From random
    vectors alone, training on a few hundred texts may never find the rarer insults.
    """
    if totals.min() > 0:
        prior = PRIOR_TEXTS * totals / totals.sum()
        odds = np.log((counts[1] + prior[1]) / prior[1]) - np.log((counts[0] + prior[0]) / prior[0])
        model.vectors[:, 0] = odds / len(BEGINNINGS)
        model.filters[0][0, :, 0], model.output[0] = np.eye(DIMENSIONS)[0], 1


def _least_errors(scores: np.ndarray, counts: np.ndarray) -> float:
    """The middle of the widest gap between different scores, in ascending order, that parts the labels
    with the fewest errors; ``counts`` has the texts of either label with each score."""
    if len(scores) == 1:
        return float(scores[0])
    errors = np.cumsum(counts[1])[:-1] + counts[0].sum() - np.cumsum(counts[0])[:-1]
    best = np.flatnonzero(errors == errors.min())
    at = best[np.argmax(scores[best + 1] - scores[best])]
    return float((scores[at] + scores[at + 1]) / 2)


def raw_scores(model: ToxicityModel, texts: list[list[bytes]]) -> np.ndarray:
    """The network's output for each text, before thresholds. A text without words has no response anywhere."""
    different, numbers = number_words(texts)
    embedded = _embedded(model.vectors, _buckets(different))
    # Each word's share in the response of each filter, for each place in it.
    shares = [[embedded @ part for part in each] for each in model.filters]
    bias, output = model.bias, model.output
    out, first = np.empty(len(texts)), 0
    for at, words in enumerate(texts):
        own = numbers[first : first + len(words)]
        first += len(words)
        pooled = []
        for parts in shares:
            if not len(own):
                pooled.append(np.zeros(FILTERS, np.float32))
                continue
            found = np.take(parts[0], own, 0)
            for offset, part in enumerate(parts[1:], 1):
                found[: len(own) - offset] += np.take(part, own[offset:], 0)
            pooled.append(found.max(0))
        out[at] = np.maximum(np.concatenate(pooled) + bias, 0) @ output[:-1] + output[-1]
    return out


def scores(model: ToxicityModel, texts: list[bytes | None]) -> np.ndarray:
    """Scores from 0 to 1, with the border at 0.5 in every language."""
    split = [split_words(text) for text in texts]
    overall = model.thresholds.get("", 0.0)
    border = np.array([model.thresholds.get(guess_language(words), overall) for words in split])
    return 1 / (1 + np.exp(np.clip(border - raw_scores(model, split), -500, 500)))


def _labelled_shards(docs: DataFrame, labels: DataFrame, usable: Column) -> DataFrame:
    """Every text with a usable label (``text``, ``label``), dealt to shards, one a partition, in an order
    that tells nothing of the text. ``calibrates`` marks those that set thresholds."""
    chosen = labels.where(usable & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.min("toxic").alias("label"))
    count = chosen.count()
    shards = max(1, round(count / SHARD_TEXTS))
    if count <= BROADCAST_LABELS:
        chosen = F.broadcast(chosen)
    texts = docs.where("text is not null").select("doc_id", "text").join(chosen, "doc_id").repartition(shards, "doc_id")
    texts = texts.groupBy("doc_id").agg(F.min("text").alias("text"), F.min("label").cast("int").alias("label"))
    mixed = F.xxhash64("doc_id")
    texts = texts.sortWithinPartitions(mixed, "doc_id")
    return cut(texts.select(F.encode("text", "UTF-8").alias("text"), "label", (F.pmod(mixed, F.lit(CALIBRATION)) == 0).alias("calibrates")))


def _pairs(parts: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, int]]:
    for part in parts:
        for text, label in zip(part["text"], part["label"], strict=True):
            yield text.as_py(), label.as_py()


def _bucket_counts(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """For either label, in how many texts each bucket occurs, and how many texts there are."""

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS + 1), np.int64)
        for table, numbered in _prepared(_pairs(parts)):
            for own, label in numbered:
                counts[label, np.unique(table[own])] += 1
                counts[label, BUCKETS] += 1
        found = np.flatnonzero(counts.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(each) for each in (found, *counts[:, found])], ["bucket", "zeros", "ones"])

    found = texts.mapInArrow(count, "bucket long, zeros long, ones long").groupBy("bucket")
    found = found.agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones")).toArrow()
    counts = np.zeros((2, BUCKETS + 1), np.int64)
    counts[:, found["bucket"].to_numpy()] = found["zeros"].to_numpy(), found["ones"].to_numpy()
    return counts[:, :-1], counts[:, -1]


def _round(texts: DataFrame, model: ToxicityModel, done: int) -> ToxicityModel:
    """Let each shard go on from ``model`` and average what they learn."""
    shared, columns = texts.sparkSession.sparkContext.broadcast(model), [f"p{at}" for at in range(DIMENSIONS)]

    def learn(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = train(_pairs(parts), start=shared.value, done=done)
        rows = np.flatnonzero(learned.changes)
        changes = learned.changes[rows]
        sums = np.rint(learned.rows[rows].astype(float) * FRACTION).astype(np.int64) * changes[:, None]
        yield pa.RecordBatch.from_arrays([pa.array(each) for each in (rows, changes, *sums.T)], ["row", "changes", *columns])

    found = texts.mapInArrow(learn, ", ".join(f"{name} long" for name in ("row", "changes", *columns))).groupBy("row")
    found = found.agg(*(F.sum(name).alias(name) for name in ("changes", *columns))).toArrow()
    after = ToxicityModel(model.rows.copy())
    sums = np.stack([found[name].to_numpy() for name in columns], 1)
    after.rows[found["row"].to_numpy()] = sums / FRACTION / found["changes"].to_numpy()[:, None]
    shared.unpersist()
    return after


def _thresholds(texts: DataFrame, model: ToxicityModel) -> dict[str, float]:
    """The threshold of each language, and of all together for those with few labels."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def score(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = [(guess_language(words), raw_scores(shared.value, [words])[0], label) for text, label in _pairs([part]) if (words := split_words(text))]
            languages, scores, labels = zip(*found, strict=True) if found else ([], [], [])
            steps = np.rint(np.clip(scores, -SCORE_LIMIT, SCORE_LIMIT) * SCORE_STEPS).astype(np.int64)
            columns = [pa.array(languages, pa.string()), pa.array(steps), pa.array(labels, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["language", "score", "label"])

    found = texts.mapInArrow(score, "language string, score long, label long").groupBy("language", "score")
    found = found.agg(F.count_if(F.col("label") == 0).alias("zeros"), F.count_if(F.col("label") == 1).alias("ones")).toPandas()
    thresholds = {}
    for language in ["", *sorted(set(found["language"]))]:
        own = found[(found["language"] == language) | (language == "")].groupby("score")[["zeros", "ones"]].sum()
        if len(own) and own.sum().min() >= LEAST_LABELS:
            thresholds[language] = _least_errors(own.index.to_numpy() / SCORE_STEPS, own.to_numpy().T)
    return thresholds


def learn_toxicity(docs: DataFrame, labels: DataFrame, usable: Column) -> Callable[[Column], Column]:
    """Train on all ``usable`` labels (column ``toxic``) and return the function that scores a text column.

    Null texts and texts without words are scored like a text in which no filter
    responds. Without any usable labels all scores are 0.5.
    """
    texts = _labelled_shards(docs, labels, usable)
    learned, model = texts.where("not calibrates"), new_model()
    counts, totals = _bucket_counts(learned)
    if totals.sum():
        _start_from_counts(model, counts, totals)
        for done in range(0, EPOCHS, ROUND_EPOCHS):
            model = _round(learned, model, done)
        model.thresholds = _thresholds(texts.where("calibrates"), model)
    else:
        model.output[:] = 0
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in texts:
            part, found, run, held = part.cast(pa.binary()), [], [], 0
            for text in part:
                run.append(text.as_py())
                held += len(run[-1] or b"")
                if held > STEP_BYTES:
                    found.append(scores(shared.value, run))
                    run, held = [], 0
            yield pa.array(np.concatenate([*found, scores(shared.value, run)]))

    return score


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of the ``documents`` of a folder, learned from four fifths of its ``labels``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    score = learn_toxicity(docs, labels, ~is_held_out(5, 0))
    scored = docs.select("doc_id", is_held_out(5, 0).alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
