"""Scores held against a context tree built text by text in plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from deliverylens.llm import context_tree
from deliverylens.llm.context_tree import DEPTH, score_texts
from tests.llm.odd_rows import no_documents, odd_documents


def plain_words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\x20\x09-\x0d]+", lower)


def plain_scores(rows, learned) -> list[tuple]:
    """Scores of all ``rows`` after learning from the ``learned`` ones."""

    def steps(words):
        text = [255] * DEPTH + list(" ".join(words).encode()) + [254]
        for at in range(DEPTH, len(text)):
            bits = f"{text[at]:08b}"
            for bit in range(8):
                yield tuple(text[at - DEPTH : at]), bits[:bit], int(bits[bit])

    counts, longer, tokens = defaultdict(lambda: [0, 0]), defaultdict(set), Counter()
    for _, text in learned:
        tokens.update([*plain_words(text), None])
        for context, bits, one in steps(plain_words(text)):
            for depth in range(DEPTH + 1):
                counts[context[DEPTH - depth :], bits][one] += 1
                if depth:
                    longer[context[DEPTH - depth + 1 :], bits].add(context[DEPTH - depth :])

    def own(node):
        zeros, ones = counts[node] if node in counts else (0, 0)
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    @cache
    def mixed(node):
        if len(node[0]) == DEPTH:
            return own(node)
        below = sum(mixed((context, node[1])) for context in sorted(longer.get(node, ())))
        most = max(own(node), below)
        return most + math.log(math.exp(own(node) - most) / 2 + math.exp(below - most) / 2)

    @cache
    def chance(context, bits, depth):
        node = context[DEPTH - depth :], bits
        zeros, ones = counts[node] if node in counts else (0, 0)
        share = 1 if depth == DEPTH else math.exp(own(node) - mixed(node)) / 2
        estimate = share * (ones + 0.5) / (zeros + ones + 1)
        return estimate + ((1 - share) * chance(context, bits, depth + 1) if depth < DEPTH else 0)

    result, total = [], sum(tokens.values())
    for doc, text in rows:
        words = [*plain_words(text), None]
        base = sum(math.log10((tokens[w] + 0.1) / (total + 0.1 * (len(tokens) + 1))) for w in words)
        score = sum(math.log10(chance(c, b, 0) if one else 1 - chance(c, b, 0)) for c, b, one in steps(words[:-1]))
        result.append((doc, len(words), sum(w in tokens for w in words), total, pytest.approx(base), pytest.approx(score)))
    return result


ROWS = [
    (1, "The cat sat on the mat.\n\nThe  cat SAT."),
    (2, "the cat sat on the hat"),
    (2, "the cat sat on the hat"),
    (3, None),
    (4, ""),
    (5, "Über den Dächern, der cat \x1f 日本"),
    (6, "zzz qqq"),
    (7, "the mat the mat the mat " * 30),
]


@pytest.mark.parametrize("chunk_bytes", [10, 1 << 25])
def test_scores_equal_those_of_a_plain_tree(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(context_tree, "CHUNK_BYTES", chunk_bytes)
    docs = spark.createDataFrame([(*row, "x") for row in ROWS], "doc_id long, text string, word string").repartition(2)
    found = score_texts(docs, F.col("doc_id") % 3 != 0).collect()
    expected = plain_scores(ROWS, [row for row in ROWS if row[0] % 3])
    assert sorted((tuple(row)[:6] for row in found), key=lambda row: row[:2]) == expected


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    for row in score_texts(docs, F.lit(False)).collect():
        assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0)
        assert row.bits_per_byte == pytest.approx(8)


def test_odd_rows(spark):
    found = score_texts(odd_documents(spark), F.col("doc_id") != 7).collect()
    assert len(found) == odd_documents(spark).count()
    assert all(row.score < 0 for row in found)
    assert next(row for row in found if row.doc_id == 8).n_tokens == 60_002
    assert score_texts(no_documents(spark), F.lit(True)).count() == 0


def test_known_language_costs_less_than_by_counts_of_words(spark):
    words = "river mill window water stone bridge valley winter summer road".split()
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(40)), lambda i: F.element_at(
        F.array(*map(F.lit, words)), (F.pmod(F.xxhash64("doc_id", i), F.lit(10)) + 1).cast("int"))), " ")
    docs = spark.range(400).select(F.col("id").alias("doc_id")).withColumn("text", text)
    scores = score_texts(docs, F.col("doc_id") % 10 != 0).where("doc_id % 10 = 0")
    base, score = scores.agg(F.sum("base_score"), F.sum("score")).first()
    assert score > 1.1 * base
