"""Passages of test items, held against a comparison of all windows."""

from __future__ import annotations

import random
import re
import tracemalloc

import pytest
from pyspark.sql import functions as F

from deliverylens.llm import decontamination
from deliverylens.llm.decontamination import drop_contaminated, find_matches, match_finder, prepare_items
from tests.llm.odd_rows import STORY, no_documents, odd_documents


def words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda found: found[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_hits(items, text, window):
    own, hit, names = words(text), set(), set()
    for name, item in items:
        item = words(item)
        size = min(window, len(item))
        for first in range(len(item) - size + 1) if item else ():
            for at in range(len(own) - size + 1):
                if own[at : at + size] == item[first : first + size]:
                    hit.update(range(at, at + size))
                    names.add(name)
    return len(own), len(hit), names


@pytest.mark.parametrize("seed", range(6))
def test_hits_are_those_of_all_windows(seed):
    rng = random.Random(seed)

    def invent(most):
        return " ".join(rng.choice(["a", "B", "é", "c3", "d,"]) for _ in range(rng.randint(0, most)))

    items = [(str(number), invent(12)) for number in range(6)] + [("0", "b b b")]
    texts = [invent(60) for _ in range(8)] + [None, "", "a"]
    prepared = prepare_items([(name, text.encode(), 0) for name, text in items], window=4)
    found = find_matches(prepared, [None if text is None else text.encode() for text in texts])
    for text, row in zip(texts, found, strict=True):
        names = {match["item_id"] for match in row["matches"]}
        assert (row["n_words"], row["n_hit"], names) == plain_hits(items, text, 4)
        for match in row["matches"]:
            there = words(text)[match["doc_word"] : match["doc_word"] + match["n_words"]]
            options = [words(item) for name, item in items if name == match["item_id"]]
            assert there in [item[match["item_word"] : match["item_word"] + match["n_words"]] for item in options]


def test_longest_match_and_its_place():
    prepared = prepare_items([("7", b"one two three four five six", 0)], window=3)
    row = find_matches(prepared, [b"zero two three four five nine"])[0]
    assert row["matches"] == [{"item_id": "7", "item_word": 1, "doc_word": 1, "n_words": 4}]


def test_repeated_words_take_little_memory():
    prepared = prepare_items([("7", b"ha " * 1000, 0)])
    tracemalloc.start()
    row = find_matches(prepared, [b"ha " * 60_000])[0]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (row["n_words"], row["n_hit"]) == (60_000, 60_000)
    assert max(match["n_words"] for match in row["matches"]) == 1000
    assert peak < 100_000_000


def test_odd_rows(spark):
    items = spark.createDataFrame([(1, STORY), (1, STORY), (2, None), (3, " ... "), (None, "word")], "item_id long, text string")
    docs = odd_documents(spark)
    found = docs.withColumn("found", match_finder(items)(F.col("text")))
    hit = {row.doc_id for row in found.where("found.n_hit > 0").collect()}
    assert hit == {1, 2, 6, 9}
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns and kept.count() == 7
    assert drop_contaminated(docs, items.limit(0)).count() == docs.count()
    assert drop_contaminated(no_documents(spark), items).count() == 0


def test_large_test_sets_are_taken_in_parts(spark, monkeypatch):
    own = words(STORY)
    items = [(number, " ".join(own[first : first + 14])) for number, first in enumerate([0, 5, 9, 0])] + [(9, None), (8, "word")]
    items = spark.createDataFrame(items, "item_id long, text string")
    docs = odd_documents(spark).select("doc_id", "text")

    def found():
        return sorted(map(repr, docs.select("doc_id", match_finder(items)(F.col("text")).alias("found")).collect()))

    whole = found()
    monkeypatch.setattr(decontamination, "MAX_ITEM_BYTES", 200)
    assert len(list(decontamination._item_parts(items, 10))) > 2
    assert found() == whole and any("n_hit=1" in row for row in whole)


def test_a_large_item_is_found_in_pieces(spark, monkeypatch):
    text = " ".join(f"word{number}" for number in range(200))
    items = spark.createDataFrame([(1, text)], "item_id long, text string")
    docs = spark.createDataFrame([("start " + text + " end",), (text[400:900],), ("word7 word8",)], "text string")

    def found():
        return [row.found for row in docs.select(match_finder(items)(F.col("text")).alias("found")).collect()]

    whole = found()
    assert [row.n_hit for row in whole][::2] == [200, 0] and len(whole[1].matches) == 1
    monkeypatch.setattr(decontamination, "MAX_ITEM_BYTES", 300)
    assert found() == whole
