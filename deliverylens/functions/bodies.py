"""Shapes of captured API response bodies.

Bodies are parsed with explicit schemas, never inferred.  Validity is judged
separately with ``try_parse_json`` because ``from_json`` turns malformed text
into a row of NULLs rather than NULL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROJECTS_BODY = T.ArrayType(
    T.StructType(
        [
            T.StructField("id", T.StringType()),
            T.StructField("key", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("projectTypeKey", T.StringType()),
        ]
    )
)

VERSIONS_BODY = T.ArrayType(
    T.StructType(
        [
            T.StructField("id", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("description", T.StringType()),
            T.StructField("releaseDate", T.StringType()),
            T.StructField("released", T.BooleanType()),
        ]
    )
)

ISSUES_BODY = T.StructType(
    [
        T.StructField("isLast", T.BooleanType()),
        T.StructField(
            "issues",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.StringType()),
                        T.StructField("key", T.StringType()),
                        T.StructField(
                            "fields",
                            T.StructType(
                                [
                                    T.StructField("summary", T.StringType()),
                                    T.StructField(
                                        "issuetype",
                                        T.StructType([T.StructField("name", T.StringType())]),
                                    ),
                                    T.StructField("created", T.StringType()),
                                    T.StructField("resolutiondate", T.StringType()),
                                    T.StructField(
                                        "fixVersions",
                                        T.ArrayType(
                                            T.StructType([T.StructField("id", T.StringType())])
                                        ),
                                    ),
                                ]
                            ),
                        ),
                    ]
                )
            ),
        ),
    ]
)

DEV_STATUS_BODY = T.StructType(
    [
        T.StructField(
            "detail",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField(
                            "pullRequests",
                            T.ArrayType(T.StructType([T.StructField("url", T.StringType())])),
                        )
                    ]
                )
            ),
        )
    ]
)

PULL_BODY = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("closed_at", T.StringType()),
        T.StructField("changed_files", T.LongType()),
    ]
)

COMMITS_BODY = T.ArrayType(
    T.StructType(
        [
            T.StructField(
                "commit",
                T.StructType(
                    [
                        T.StructField("author", T.StructType([T.StructField("date", T.StringType())])),
                        T.StructField(
                            "committer", T.StructType([T.StructField("date", T.StringType())])
                        ),
                    ]
                ),
            )
        ]
    )
)

# Endpoints whose body is a JSON array; the others answer with a JSON object.
ARRAY_ENDPOINTS = ("projects", "versions", "commits")
OBJECT_ENDPOINTS = ("issues", "dev_status", "pull")
ENDPOINTS = ("projects", "versions", "issues", "dev_status", "pull", "commits")

_JSON_OPTIONS = {"mode": "PERMISSIVE"}


def parse(body: Column, schema: T.DataType) -> Column:
    """Parse a body with an explicit schema."""
    return F.from_json(body, schema, _JSON_OPTIONS)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it.

    Spark may otherwise parse a body again for each field that is taken from it.
    """
    return F.get(F.transform(F.array(value), use), 0)


def json_kind(body: Column) -> Column:
    """``array``, ``object`` or ``scalar`` for valid JSON of any size, NULL otherwise.

    Repeated keys are valid. Text after the first document is not. Spark's parsers stop
    at its end, so the body is read as the one element of an array and as the first of
    two values of an object: whatever follows it breaks one of the two.
    """
    text = F.ltrim(body, F.lit(" \t\r\n"))
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    closed = F.get_json_object(F.concat(F.lit('{"body":'), body, F.lit(',"end":1}')), "$.end") == "1"
    kind = F.when(text.startswith("["), F.lit("array")).when(text.startswith("{"), F.lit("object"))
    return F.when(alone & closed, kind.otherwise(F.lit("scalar")))


def is_valid_json(body: Column) -> Column:
    """True when the body is well-formed JSON; false for NULL, empty or broken text."""
    return json_kind(body).isNotNull()
