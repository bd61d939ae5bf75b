"""Small tables with odd rows, made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: More columns than operators need, under names that they use themselves.
SCHEMA = "doc_id long, text string, row string, score string, ids string, size string, digest string, start string"

STORY = "The river rose, slowly at first, and the old mill stood in it up to the second window. "
ROWS = [
    (1, STORY * 3),
    (2, STORY * 3 + " "),
    (2, STORY * 3 + " "),
    (3, None),
    (4, ""),
    (5, " \n\t "),
    (6, "word"),
    (7, "It's 10 o'clock — <|endoftext|> \n\n  said İpek, 日本語 é é ½"),
    (8, "long " * 60_000 + "tail"),
    (None, "no id"),
    (None, "no id"),
    (9, STORY * 2 + "Nobody had seen it like that, and nobody would again."),
]


def odd_documents(spark: SparkSession) -> DataFrame:
    rows = [(doc, text, *["x"] * 6) for doc, text in ROWS]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
