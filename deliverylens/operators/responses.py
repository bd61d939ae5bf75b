"""Health and routing of captured responses.

``classify_responses`` decides what a load does with each response,
``quarantine_responses`` sets aside responses that cannot be used, and
``release_capture_completeness`` tells whether a release's issue pages were
captured to the end, so that a half-captured release is never closed for good.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverylens.functions.bodies import (
    ARRAY_ENDPOINTS,
    DEV_STATUS_BODY,
    ENDPOINTS,
    ISSUES_BODY,
    OBJECT_ENDPOINTS,
    is_valid_json,
    json_kind,
    once,
    parse,
)
from deliverylens.sources.capture import latest_statuses

# Statuses that stop a load whatever the endpoint: not authorised, forbidden, rate-limited.
FATAL_STATUSES = (401, 403, 429)
# Endpoints where any error status stops a load.
STRICT_ENDPOINTS = ("projects", "issues")
# Endpoints whose non-200 responses are skipped.
SKIPPABLE_ENDPOINTS = ("versions", "pull", "commits")


def has_pull_request_detail(body) -> "F.Column":
    """A development-status body that is valid JSON with a non-empty ``detail`` array."""
    detail = F.when(is_valid_json(body), parse(body, DEV_STATUS_BODY).getField("detail"))
    return F.coalesce(F.size(detail) > 0, F.lit(False))


def is_abort(endpoint, status) -> "F.Column":
    """Whether a response must stop a load; its body doesn't matter."""
    return F.coalesce(
        status.isin(*FATAL_STATUSES) | (endpoint.isin(*STRICT_ENDPOINTS) & (status >= 400)), F.lit(False)
    )


def action(endpoint, status, body) -> "F.Column":
    """What a load does with a response: use, skip, empty, not_found or abort."""
    return (
        F.when(is_abort(endpoint, status), F.lit("abort"))
        .when(~endpoint.isin(*ENDPOINTS), F.lit("skip"))
        .when((endpoint == "pull") & (status == 404), F.lit("not_found"))
        .when(endpoint.isin(*SKIPPABLE_ENDPOINTS) & (status != 200), F.lit("skip"))
        .when(
            endpoint == "dev_status",
            F.when((status == 200) & has_pull_request_detail(body), F.lit("use")).otherwise(
                F.lit("empty")
            ),
        )
        .otherwise(F.lit("use"))
    )


def classify_responses(latest: DataFrame) -> DataFrame:
    """(endpoint, request_key, seq, status, action) for every latest response."""
    return latest.select(
        "endpoint",
        "request_key",
        "seq",
        "status",
        action(F.col("endpoint"), F.col("status"), F.col("body")).alias("action"),
    )


def with_action(latest: DataFrame) -> DataFrame:
    """Latest responses with their action column added."""
    return latest.withColumn("action", action(F.col("endpoint"), F.col("status"), F.col("body")))


def aborts(latest: DataFrame) -> DataFrame:
    """Responses that must stop a load. ``latest`` needs no body."""
    return latest.filter(is_abort(F.col("endpoint"), F.col("status"))).select(
        "endpoint", "request_key", "seq", "status", F.lit("abort").alias("action")
    )


class CaptureAborted(RuntimeError):
    """The capture holds a response that must stop the load before anything is written."""


def check_no_abort(latest: DataFrame, endpoints: tuple[str, ...] | None = None) -> None:
    """Raise :class:`CaptureAborted` when the capture holds an abort."""
    bad = aborts(latest)
    if endpoints is not None:
        bad = bad.filter(F.col("endpoint").isin(*endpoints))
    first = bad.select("endpoint", "request_key", "seq", "status").head(1)
    if first:
        r = first[0]
        raise CaptureAborted(
            f"status {r['status']} for {r['endpoint']} {r['request_key']!r} page {r['seq']}"
        )


def check_capture(raw: DataFrame) -> None:
    """:func:`check_no_abort` of the latest response of every page; reads no bodies.

    Pages are compared only if the capture has a response that would stop a load.
    """
    if not aborts(raw).isEmpty():
        check_no_abort(latest_statuses(raw))


def problem(endpoint, status, body) -> "F.Column":
    """Why a response cannot be used, or NULL when it is fine."""
    expected = F.when(endpoint.isin(*ARRAY_ENDPOINTS), F.lit("array")).when(
        endpoint.isin(*OBJECT_ENDPOINTS), F.lit("object")
    )
    return (
        F.when(~endpoint.isin(*ENDPOINTS), F.lit("unknown_endpoint"))
        .when(status != 200, F.lit(None).cast("string"))
        .when(body.isNull() | (body == ""), F.lit("no_body"))
        .otherwise(
            once(
                json_kind(body),
                lambda kind: F.when(kind.isNull(), F.lit("invalid_json")).when(kind != expected, F.lit("wrong_shape")),
            )
        )
    )


def quarantine_responses(latest: DataFrame) -> DataFrame:
    """Responses that cannot be used, with the first problem found."""
    return (
        latest.select(
            "endpoint",
            "request_key",
            "seq",
            "captured_at",
            problem(F.col("endpoint"), F.col("status"), F.col("body")).alias("problem"),
        )
        .filter(F.col("problem").isNotNull())
    )


def capture_status_counts(raw: DataFrame) -> DataFrame:
    """Responses, distinct requests, duplicate rows and latest capture per (endpoint, status).

    Counted in three partial-aggregating levels instead of two distinct counts,
    so a hot (endpoint, status) group never holds its distinct keys in one task.
    """
    captures = raw.groupBy("endpoint", "status", "request_key", "seq", "captured_at").agg(
        F.count(F.lit(1)).alias("rows")
    )
    requests = captures.groupBy("endpoint", "status", "request_key", "seq").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("captures"),
        F.max("captured_at").alias("latest"),
    )
    return requests.groupBy("endpoint", "status").agg(
        F.sum("rows").alias("responses"),
        F.count(F.lit(1)).alias("distinct_requests"),
        (F.sum("rows") - F.sum("captures")).alias("duplicates"),
        F.max("latest").alias("latest_capture"),
    )


def release_capture_completeness(latest: DataFrame) -> DataFrame:
    """Per requested release: status-200 issue pages, issues on readable ones, and
    whether the listing was captured to the end.

    It was if every captured page can be read (status 200, an object with an
    ``issues`` array), no page is missing from 1 on, and one page closes the
    listing (``isLast`` true, or no issues).  A release that isn't complete must not
    be closed: its missing stories would never be asked for again.
    """
    pages = latest.filter(F.col("endpoint") == "issues")
    body = parse(F.col("body"), ISSUES_BODY)
    ok = F.coalesce(F.col("status") == 200, F.lit(False))
    issues = body.getField("issues")
    readable = ok & F.coalesce(json_kind(F.col("body")) == "object", F.lit(False)) & issues.isNotNull()
    closing = readable & (F.coalesce(body.getField("isLast"), F.lit(False)) | (F.size(issues) == 0))
    unbroken = (F.min("seq") == 1) & (F.max("seq") == F.count("*"))
    return pages.groupBy(F.col("request_key").alias("release_internal_id")).agg(
        F.count(F.when(ok, F.lit(1))).alias("pages"),
        F.coalesce(F.sum(F.when(readable, F.size(issues))), F.lit(0)).cast("long").alias("issues"),
        (F.min(readable) & F.max(closing) & unbroken).alias("complete"),
    )
