"""Streams equal the batch extractors once the whole capture has arrived.

The capture is shuffled and split into files that arrive in two runs of the
same stream (a stop and a restart in between), one file per micro-batch, so
re-fetches often arrive before the page they replace.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from deliverylens.operators import extract, load
from deliverylens.sources.capture import CAPTURE_SCHEMA, latest_responses, read_capture
from deliverylens.streaming import streams

from .compare import as_multiset

MERGE_AS_OF = dt.datetime(2026, 6, 30, 12, 0)


def _rows(df):
    return as_multiset(tuple(r) for r in df.collect())


def _write_chunks(table, folder, parts, start=0):
    for i, part in enumerate(parts):
        pq.write_table(table.take(part), f"{folder}/part-{start + i:03d}.parquet")


@pytest.fixture(scope="module")
def split_capture(odd_dir, tmp_path_factory):
    """The odd capture shuffled into six files, plus a helper adding the last two."""
    table = pq.read_table(f"{odd_dir}/api_responses.parquet")
    order = np.random.default_rng(7).permutation(table.num_rows)
    parts = np.array_split(order, 6)
    folder = tmp_path_factory.mktemp("capture")
    _write_chunks(table, folder, parts[:4])

    def arrive_rest():
        _write_chunks(table, folder, parts[4:], start=4)

    return str(folder), f"{odd_dir}/api_responses.parquet", arrive_rest


@pytest.fixture(scope="module")
def latest(spark, split_capture):
    return latest_responses(read_capture(spark, split_capture[1]))


def _lookup(story, seq, status, body, minute):
    return ("dev_status", story, seq, status, body, dt.datetime(2026, 1, 5, 12, minute))


def test_bodies_are_parsed_once(spark):
    responses = spark.createDataFrame([], CAPTURE_SCHEMA)
    for payload in (streams.commit_payload(), extract.pull_page(F.col("body"))):
        plan = responses.select(payload.alias("p")).select("p.*")._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json") == 1
