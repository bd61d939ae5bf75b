"""Captured API responses: one row per fetched page of a tracker or code-host endpoint.

A capture is read with an explicit schema.  The same page may be captured more
than once (exact copies and later re-fetches); :func:`latest_responses` keeps
the latest capture of every page, and every later job reads that result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CAPTURE_SCHEMA = T.StructType(
    [
        T.StructField("endpoint", T.StringType()),
        T.StructField("request_key", T.StringType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("captured_at", T.TimestampType()),
    ]
)

PAGE_KEY = ("endpoint", "request_key", "seq")


def capture_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/api_responses.parquet"


def read_capture(spark: SparkSession, path: str) -> DataFrame:
    """Typed scan of captured responses (never schema-inferred)."""
    return spark.read.schema(CAPTURE_SCHEMA).parquet(path)


def latest_statuses(raw: DataFrame) -> DataFrame:
    """The status of the latest capture of every page, without reading any body."""
    return raw.groupBy(*PAGE_KEY).agg(F.max_by("status", "captured_at").alias("status"))


def latest_responses(raw: DataFrame) -> DataFrame:
    """One row per (endpoint, request_key, seq): the one captured last.

    Exact copies collapse.  ``max_by`` aggregates partially, so each task sends
    at most one response per page to the shuffle.  A filter on the endpoint
    applied to the result is pushed below the aggregate into the scan.
    """
    latest = F.max_by(F.struct("status", "body", "captured_at"), "captured_at")
    return (
        raw.groupBy(*PAGE_KEY)
        .agg(latest.alias("r"))
        .select(*PAGE_KEY, "r.status", "r.body", "r.captured_at")
    )

