"""The stages of the corpus pipeline on small tables made up for the tests."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.odd_rows import STORY, no_documents, odd_documents
from tests.llm.test_classifiers import LABELS, invented


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = invented(600, 9)
    clean = [(doc, text) for doc, text, _, _ in rows]
    copies = [(1000 + doc, text + " ") for doc, text in clean[:50]]
    leaked = [(2000, f"{clean[0][1]} {STORY}")]
    spark.createDataFrame(clean + copies + leaked, "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(row[0], *row[2:]) for row in rows], LABELS).write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, STORY)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_run_keeps_each_good_text_once(spark, folder):
    kept = {row.doc_id for row in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    texts = {row.doc_id: row.text.split() for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    good = {doc for doc, _, quality, _ in invented(600, 9) if quality}
    assert 2000 not in kept
    assert len({" ".join(texts[doc]) for doc in kept}) == len(kept)
    assert len({doc % 1000 for doc in kept} & good) > 0.95 * len(good)
    assert len({doc % 1000 for doc in kept} - good) < 0.05 * 600


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_take_odd_and_no_rows(spark, folder, name, stage, tmp_path):
    for number, docs in enumerate((odd_documents(spark), no_documents(spark))):
        docs.write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        found = stage(spark, docs, folder)
        assert found.count() >= 0
        if name != "packing":
            assert found.columns == docs.columns
