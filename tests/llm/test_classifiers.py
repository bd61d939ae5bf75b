"""Held-out accuracy of the classifiers, and their scores of odd rows."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from deliverylens.llm import quality, toxicity
from deliverylens.llm.words import guess_language
from tests.llm.odd_rows import no_documents, odd_documents

LABELS = "doc_id long, quality int, toxic int"


def invented(count: int, seed: int) -> list[tuple[int, str, int, int]]:
    """Made-up texts of random words: bad ones shout or repeat, nasty ones hold a made-up insult."""
    rng, rows = random.Random(seed), []
    syllables = "ba de fi go lu ma ne ri so tu".split()
    for doc in range(count):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(20, 80))]
        good, toxic = int(rng.random() < 0.7), int(rng.random() < 0.3)
        if not good:
            words = [word.upper() + "!!" for word in words] if rng.random() < 0.5 else words[:3] * 20
        if toxic:
            for insult in rng.sample(["zwarg", "qwolp"], rng.randint(1, 2)):
                words.insert(rng.randint(0, len(words)), insult)
        rows.append((doc, " ".join(words), good, toxic))
    return rows


@pytest.fixture(scope="module")
def labelled(spark):
    rows = invented(1500, 4)
    docs = spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string")
    return docs, spark.createDataFrame([(row[0], *row[2:]) for row in rows], LABELS)


@pytest.mark.parametrize(
    ("learn", "label", "border"), [(quality.learn_quality, "quality", 0.7), (toxicity.learn_toxicity, "toxic", 0.5)]
)
def test_held_out_accuracy(labelled, learn, label, border):
    docs, labels = labelled
    score = learn(docs, labels, F.col("doc_id") % 3 != 0)
    held = docs.where("doc_id % 3 = 0").withColumn("score", score(F.col("text"))).join(labels, "doc_id")
    right = held.where((F.col("score") >= border) == (F.col(label) == 1)).count()
    assert right / held.count() > 0.95


@pytest.mark.parametrize("learn", [quality.learn_quality, toxicity.learn_toxicity])
def test_odd_rows_get_scores(spark, labelled, learn):
    score = learn(*labelled, F.lit(True))
    scored = odd_documents(spark).withColumn("found", score(F.col("text")))
    assert scored.where("found between 0 and 1").count() == odd_documents(spark).count()
    assert no_documents(spark).withColumn("found", score(F.col("text"))).count() == 0


@pytest.mark.parametrize("learn", [quality.learn_quality, toxicity.learn_toxicity])
def test_without_labels_every_score_is_even(spark, learn):
    labels = spark.createDataFrame([(1, None, None), (None, 1, 1)], LABELS)
    score = learn(odd_documents(spark), labels, F.lit(True))
    assert odd_documents(spark).select(score(F.col("text")).alias("found")).where("abs(found - 0.5) < 1e-6").count() == 12


def test_good_documents_keep_all_columns(spark, labelled):
    kept = quality.keep_good(odd_documents(spark), labelled[1].limit(0), F.lit(True), threshold=0.4)
    assert kept.columns == odd_documents(spark).columns
    assert kept.count() == odd_documents(spark).count()


def test_language_by_frequent_words():
    assert guess_language(b"das ist nicht der hund".split()) == "de"
    assert guess_language(b"the dog is in the house".split()) == "en"
    assert guess_language([]) == guess_language(b"zupa pomidorowa".split()) == ""


def test_held_out_rows_follow_the_checksum_of_their_id(spark):
    rows = spark.createDataFrame([(doc,) for doc in [*range(-5, 200), None]], "doc_id long")
    for row in rows.select("doc_id", quality.is_held_out(5, 3).alias("held_out")).collect():
        assert row.held_out == (row.doc_id is None or zlib.crc32(str(row.doc_id).encode()) % 5 == 3)


@pytest.mark.parametrize(
    ("learn", "label", "border"), [(quality.learn_quality, "quality", 0.7), (toxicity.learn_toxicity, "toxic", 0.5)]
)
def test_learns_from_long_texts_alone(spark, monkeypatch, learn, label, border):
    monkeypatch.setattr(toxicity, "PIECE_WORDS", 700)
    rows = [(doc, f"{text} " * (21_000 // len(text) + 1), *of) for doc, text, *of in invented(450, 8)]
    docs = spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(row[0], *row[2:]) for row in rows], LABELS).where(f"{label} = 1 or doc_id % 2 = 0")
    if label == "quality":  # repeated texts all repeat word triples, so only shouting ones tell
        docs = docs.where("text = lower(text) or text = upper(text)")
        labels = labels.drop("quality").join(docs.select("doc_id", (F.col("text") == F.lower("text")).cast("int").alias("quality")), "doc_id")
    score = learn(docs, labels, F.col("doc_id") % 3 != 0)
    held = docs.where("doc_id % 3 = 0").withColumn("score", score(F.col("text"))).join(labels, "doc_id")
    assert held.where((F.col("score") >= border) == (F.col(label) == 1)).count() / held.count() > 0.9


def test_toxicity_counts_every_labelled_text(spark):
    docs = spark.range(9000).selectExpr("id as doc_id", "if(id % 3 = 0, 'zwarg bade', 'bade figo') as text")
    texts = toxicity._labelled_shards(docs, docs.selectExpr("doc_id", "int(doc_id % 3 = 0) as toxic"), F.lit(True))
    counts, totals = toxicity._bucket_counts(texts)
    assert texts.count() == 9000 and texts.select(F.spark_partition_id()).distinct().count() > 1
    assert totals.tolist() == [6000, 3000]
    assert counts[:, toxicity._buckets([b"bade", b"zwarg"])[:, 0]].tolist() == [[6000, 0], [3000, 3000]]


def test_shards_learn_together_what_few_of_them_see(labelled, monkeypatch):
    monkeypatch.setattr(toxicity, "SHARD_TEXTS", 150)
    docs, labels = labelled
    score = toxicity.learn_toxicity(docs, labels, F.col("doc_id") % 3 != 0)
    held = docs.where("doc_id % 3 = 0").withColumn("score", score(F.col("text"))).join(labels, "doc_id")
    assert held.where((F.col("score") >= 0.5) == (F.col("toxic") == 1)).count() / held.count() > 0.95


def test_long_texts_respond_alike_in_pieces(monkeypatch):
    texts = [(text.encode(), toxic) for _, text, _, toxic in invented(60, 2)]
    model = toxicity.train(texts, epochs=1)
    buckets = toxicity._buckets(b" ".join(text for text, _ in texts).split())
    whole = toxicity._strongest(model, buckets)
    monkeypatch.setattr(toxicity, "PIECE_WORDS", 37)
    pieces = toxicity._strongest(model, buckets)
    assert (whole[0] == pieces[0]).all() and np.allclose(whole[1], pieces[1])
