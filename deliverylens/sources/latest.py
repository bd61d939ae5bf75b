"""A stored table of current responses that new captures keep up to date.

The table holds the responses that each update brought, the latest of every page, dealt
to buckets by a hash of the page.  An update reads only captures that came since the last
one and writes only these; a page's earlier rows stay, and readers leave them out.
So the table is never larger than the captures, and an update costs what it adds.
A log has one row per update: the folder it wrote, its buckets and what changed.  An
update counts from the moment its row is in the log, so one that fails leaves the table
as it was.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deliverylens.functions.dates import as_utc, from_micros
from deliverylens.sources.capture import CAPTURE_SCHEMA, PAGE_KEY, latest_responses
from deliverylens.sources.store import path_exists

#: Buckets of a new table. More of them make files smaller.
BUCKETS = 64

#: A digest tells whether a body differs from an earlier one without reading both.
ROW_SCHEMA = T.StructType([*CAPTURE_SCHEMA.fields, T.StructField("digest", T.StringType()), T.StructField("bucket", T.IntegerType())])

_COUNTS = "array<struct<endpoint string, added long, changed long, confirmed long, stored long>>"
LOG_SCHEMA = f"until timestamp, folder string, bucket_count int, buckets array<int>, counts {_COUNTS}"


@dataclass(frozen=True)
class LatestResponses:
    """The table under the folder ``root``."""

    spark: SparkSession
    root: str

    def log(self) -> DataFrame:
        """One row per finished update."""
        path = f"{self.root.rstrip('/')}/log"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(path)

    def stored_until(self) -> dt.datetime | None:
        """The instant up to which captures are in the table, as naive UTC."""
        return from_micros(self.log().agg(F.unix_micros(F.max("until"))).first()[0])

    def updated_at(self, until: dt.datetime) -> bool:
        """Whether an update ended at this instant."""
        return not self.log().filter(F.col("until") == F.lit(as_utc(until))).isEmpty()

    def read(self, until: dt.datetime | None = None) -> DataFrame:
        """The current responses, or those that were current at the instant ``until`` of an update."""
        return self._current(until).select(*CAPTURE_SCHEMA.names)

    def _current(self, until: dt.datetime | None = None) -> DataFrame:
        """All written rows but those of pages that a later update wrote again.

        Only the keys of the later rows are compared, so no body is shuffled.
        """
        log = self.log() if until is None else self.log().filter(F.col("until") <= F.lit(as_utc(until)))
        updates = log.filter(F.size("buckets") > 0).orderBy("until").select("folder").collect()
        folders = [row.folder for row in updates]
        if not folders:
            return self.spark.createDataFrame([], ROW_SCHEMA)
        if len(folders) == 1:
            return self._rows(folders)
        later = self._rows(folders[1:]).select(*PAGE_KEY, F.col("captured_at").alias("later"))
        rows, key = self._rows(folders).alias("r"), [F.col(f"r.{name}") == F.col(f"l.{name}") for name in PAGE_KEY]
        return rows.join(later.alias("l"), [*key, F.col("captured_at") < F.col("later")], "left_anti")

    def _rows(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(ROW_SCHEMA).option("basePath", self._responses).parquet(*folders)

    @property
    def _responses(self) -> str:
        return f"{self.root.rstrip('/')}/responses"

    def add(self, raw: DataFrame, until: dt.datetime) -> None:
        """Bring in the captures of ``raw`` up to ``until`` that the table doesn't have yet.

        Repeating an update changes nothing, as all its captures are in the table.
        """
        before = self.stored_until()
        if before is not None and as_utc(until) <= as_utc(before):
            return
        captures = raw.filter(F.col("captured_at") <= F.lit(as_utc(until)))
        if before is not None:
            captures = captures.filter(F.col("captured_at") > F.lit(as_utc(before)))
        count = self.log().agg(F.max("bucket_count")).first()[0] or BUCKETS
        bucket = F.pmod(F.xxhash64(*PAGE_KEY), F.lit(count)).cast("int").alias("bucket")

        touched = sorted(row.bucket for row in captures.select(bucket).distinct().collect())
        folder = f"{self._responses}/update={uuid.uuid4().hex}"
        counts = []
        if touched:
            new = latest_responses(captures).withColumn("digest", F.sha2("body", 256)).withColumn("bucket", bucket)
            new = new.repartition("bucket").sortWithinPartitions("bucket", "endpoint", "request_key")
            new.write.partitionBy("bucket").parquet(folder)
            counts = self._counts(self._current().filter(F.col("bucket").isin(touched)), self._rows([folder]))
        row = self.spark.createDataFrame([(as_utc(until), folder, count, touched, counts)], LOG_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(f"{self.root.rstrip('/')}/log")

    def _counts(self, stored: DataFrame, new: DataFrame) -> list[tuple]:
        """Pages of each endpoint by what the new responses change, and all pages stored by then."""
        pages = new.select(*PAGE_KEY, F.struct("status", "digest").alias("new"))
        old = stored.join(pages, list(PAGE_KEY), "left_semi").select(*PAGE_KEY, F.struct("status", "digest").alias("old"))
        change = F.when(F.col("old").isNull(), "added").when(F.col("old") == F.col("new"), "confirmed").otherwise("changed")
        changes = pages.join(old, list(PAGE_KEY), "left").select("endpoint", change.alias("change")).groupBy("endpoint").agg(
            *(F.count_if(F.col("change") == name).alias(name) for name in ("added", "changed", "confirmed"))
        )
        earlier = self.log().select(F.inline("counts")).groupBy("endpoint").agg(F.sum("added").alias("before"))
        total = F.coalesce("before", F.lit(0)) + F.col("added")
        rows = changes.join(earlier, "endpoint", "left").select("endpoint", "added", "changed", "confirmed", total)
        return [tuple(row) for row in rows.collect()]


def update_by_day(table: LatestResponses, raw: DataFrame) -> DataFrame:
    """Bring in the captures of each UTC day that the table lacks, oldest first.

    Returns for every day and endpoint: ``pages_added``, ``pages_changed`` (status or
    body differ), ``pages_confirmed`` and ``pages_stored``, all pages by the day's end.
    """
    days = raw.select(F.to_date("captured_at").alias("day")).distinct()
    for day in sorted(row.day for row in days.collect()):
        table.add(raw, dt.datetime.combine(day, dt.time.max))
    counts = table.log().select(F.to_date("until").alias("capture_day"), F.inline("counts"))
    return counts.select(
        "capture_day",
        "endpoint",
        F.col("added").alias("pages_added"),
        F.col("changed").alias("pages_changed"),
        F.col("confirmed").alias("pages_confirmed"),
        F.col("stored").alias("pages_stored"),
    )
