"""Words of texts, numbered for work in numpy, and labelled texts to learn from."""

from __future__ import annotations

from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Maps bytes of a text in UTF-8 so that ``split`` finds runs of letters and digits, in lower case.
_KEPT = set(range(0x30, 0x3A)) | set(range(0x61, 0x7B)) | set(range(0x80, 0x100))
TO_WORDS = bytes(byte + 32 if 0x41 <= byte <= 0x5A else byte if byte in _KEPT else 0x20 for byte in range(256))
#: Languages told apart by their most frequent words.
FREQUENT_WORDS = {
    "de": "der die das und ist nicht ein eine mit von zu für auf den im",
    "en": "the of and to in is that it for was with as on be by",
    "es": "el los las y del que en un por con para una su no se",
    "fr": "le les des et est que dans un pour sur une du qui pas au",
}


def split_words(text: bytes | None) -> list[bytes]:
    """Runs of letters and digits of a text in UTF-8, A to Z in lower case."""
    return text.translate(TO_WORDS).split() if text else []


def number_words(texts: list[list[bytes]]) -> tuple[list[bytes], np.ndarray]:
    """The different words of these texts, and for all texts in a row the number of each word."""
    different = list(set(chain.from_iterable(texts)))
    number = dict(zip(different, range(len(different)), strict=True))
    return different, np.fromiter(map(number.__getitem__, chain.from_iterable(texts)), np.int64, sum(map(len, texts)))


_LANGUAGE_OF = {}
for _language, _words in FREQUENT_WORDS.items():
    for _word in _words.split():
        _LANGUAGE_OF.setdefault(_word.encode(), []).append(_language)


def guess_language(words: list[bytes]) -> str:
    """The language most of whose frequent words a text has, the first in the alphabet if several; empty if it has none."""
    votes = dict.fromkeys(FREQUENT_WORDS, 0)
    for word in _LANGUAGE_OF.keys() & set(words):
        for language in _LANGUAGE_OF[word]:
            votes[language] += 1
    return max(votes, key=votes.get) if any(votes.values()) else ""


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, usable: Column, rows: int) -> list[tuple[bytes, int]]:
    """Up to ``rows`` whole texts, of any length, with their labels 0 or 1, for training on the driver.

    The sample is drawn by a hash of ``doc_id`` from the labels that are ``usable``,
    so it is the same on every run.
    """
    chosen = labels.where(usable & F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("label"))
    chosen = chosen.groupBy("doc_id").agg(F.min("label").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    texts = texts.groupBy("doc_id").agg(F.min("text").alias("text"), F.min("label").alias("label"))
    found = texts.select(F.encode("text", "UTF-8").alias("text"), "label").toLocalIterator()
    return sorted((bytes(row.text), row.label) for row in found)
