"""From raw documents to packed training windows, in five stages.

Each stage reads what the one before it kept, written as Parquet, and returns the
documents that go on; the last returns the pieces of packed windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deliverylens.llm.decontamination import drop_contaminated
from deliverylens.llm.exact_dedup import drop_exact_copies
from deliverylens.llm.packing import pack_documents
from deliverylens.llm.quality import is_held_out, keep_good
from deliverylens.llm.simhash import drop_near_copies
from deliverylens.llm.tokens import tokenizer_file
from deliverylens.session import fresh_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return keep_good(docs, labels, ~is_held_out(4, 2))


def drop_equal_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of those whose texts differ in white space only."""
    return drop_exact_copies(docs)


def drop_similar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_copies(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training windows."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("quality", keep_good_documents),
    ("exact copies", drop_equal_documents),
    ("near copies", drop_similar_documents),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"stage-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
