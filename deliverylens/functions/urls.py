"""Pull request addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Web address prefix of the code host.
CODE_HOST_URL = "https://github.com/"


def pr_url(owner: Column, repository: Column, number: Column) -> Column:
    """``https://github.com/<owner>/<repository>/pull/<number>``; NULL if any part is NULL."""
    return F.concat(F.lit(CODE_HOST_URL), owner, F.lit("/"), repository, F.lit("/pull/"), number)


def pr_from_url(url: Column) -> Column:
    """The (pr_owner, pr_repository, pr_number) a pull request URL names, or NULL.

    The URL path, after dropping empty segments, needs at least four segments,
    the third exactly ``pull`` and the fourth only ASCII digits.  Host, query
    and further segments are ignored.
    """
    path = F.try_parse_url(url, F.lit("PATH"))
    segments = F.filter(F.split(F.coalesce(path, F.lit("")), "/"), lambda s: s != "")
    valid = (
        (F.size(segments) >= 4)
        & (F.get(segments, 2) == "pull")
        & F.get(segments, 3).rlike("^[0-9]+$")
    )
    return F.when(
        valid,
        F.struct(
            F.get(segments, 0).alias("pr_owner"),
            F.get(segments, 1).alias("pr_repository"),
            F.get(segments, 3).alias("pr_number"),
        ),
    )


def split_pr_key(request_key: Column) -> list[Column]:
    """``owner/repository/number`` split into the three natural-key columns."""
    parts = F.split(request_key, "/")
    return [
        F.get(parts, 0).alias("pr_owner"),
        F.get(parts, 1).alias("pr_repository"),
        F.get(parts, 2).alias("pr_number"),
    ]
