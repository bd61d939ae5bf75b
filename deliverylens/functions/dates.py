"""Date and instant conventions.

Three day conventions are in use:

* release, pull request and commit days are the date as written (first ten
  characters of the text);
* story times are ISO text with a UTC offset; most reports take their UTC date;
* the share-of-stories report compares the written (local) resolution date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def written_date(text: Column) -> Column:
    """The first ten characters of an ISO text as a date, NULL when not a date."""
    return F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")


def instant(text: Column) -> Column:
    """An ISO date-time with offset as a UTC instant, NULL when unparseable.

    Accepts both the stored form ``2025-03-04 23:30:00-05:00`` and the tracker
    form ``2025-03-04T23:30:00.000-0500``.
    """
    return F.try_to_timestamp(F.trim(text))


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of an instant (session time zone is UTC)."""
    return F.to_date(ts)


def stored_time_text(tracker_text: Column) -> Column:
    """Tracker time text (``2025-03-04T23:30:00.000-0500``) in the stored form
    (``2025-03-04 23:30:00-05:00``), keeping the local time and its offset."""
    return F.when(
        tracker_text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?[+-]\d{2}:?\d{2}$"),
        F.regexp_replace(
            tracker_text,
            r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(\.\d+)?([+-]\d{2}):?(\d{2})$",
            "$1 $2$4:$5",
        ),
    ).otherwise(tracker_text)


def as_utc_naive(value: dt.datetime) -> dt.datetime:
    """A datetime as naive UTC (aware values are converted, naive ones taken as UTC)."""
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def as_utc(value: dt.datetime) -> dt.datetime:
    """The same as an aware datetime, which Spark reads alike on every machine.

    Spark takes naive datetimes to be in the time zone of the machine that runs the
    driver, whatever the session's time zone.
    """
    return as_utc_naive(value).replace(tzinfo=dt.timezone.utc)


def from_micros(micros: int | None) -> dt.datetime | None:
    """Naive UTC from ``unix_micros`` of an instant.

    Instants are fetched to Python this way, because Spark hands out timestamps in the
    driver machine's time zone.
    """
    return None if micros is None else dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)


def utc_now() -> dt.datetime:
    """The present instant as naive UTC."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def instant_window_start(as_of: dt.datetime, days: int) -> dt.date:
    """First release day inside the *instant* window.

    A release is inside when ``as_of`` minus midnight UTC of its day is at most
    ``days`` days, i.e. when midnight of its day is at or after ``as_of - days``.
    """
    edge = as_utc_naive(as_of) - dt.timedelta(days=days)
    first = edge.date()
    if edge != dt.datetime.combine(first, dt.time()):
        first += dt.timedelta(days=1)
    return first


def date_window_start(as_of: dt.datetime, days: int) -> dt.date:
    """First day inside the *date* window: the UTC date of ``as_of`` minus ``days``."""
    return as_utc_naive(as_of).date() - dt.timedelta(days=days)


def month_spine(first: Column, last: Column) -> Column:
    """Array of the first days of every month touched by ``[first, last]``;
    empty when ``first`` falls in a later month than ``last``."""
    start = F.trunc(first, "MM")
    stop = F.trunc(last, "MM")
    return F.when(
        start <= stop, F.sequence(start, stop, F.expr("INTERVAL 1 MONTH"))
    ).otherwise(F.array().cast("array<date>"))
