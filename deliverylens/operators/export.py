"""Writing report results as files.

:func:`export_outlier_reports` is the report job: it runs all twelve anomaly
reports for one instant and writes each non-empty one as CSV with a header
under ``outlier_reports_<yyyy-MM-dd-HH-mm-ss>``, in a folder named after the
report.  Executors write the files; nothing passes through the driver.

CSV options keep text exactly as stored: quotes inside values are doubled
(RFC 4180) instead of backslash-escaped, and leading and trailing white space is
kept.  Values holding quotes, delimiters or line breaks are quoted, so
multi-line titles survive a round trip (read them back with ``multiLine``).
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from deliverylens.functions.dates import as_utc_naive
from deliverylens.operators import reports
from deliverylens.sources.store import Store

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


def report_folder(root: str, as_of: dt.datetime) -> str:
    """``<root>/outlier_reports_<yyyy-MM-dd-HH-mm-ss of as_of>``."""
    stamp = as_utc_naive(as_of).strftime("%Y-%m-%d-%H-%M-%S")
    return f"{root.rstrip('/')}/outlier_reports_{stamp}"


def write_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as CSV with a header, keeping its row order across part files."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(folder)


def read_csv(spark, folder: str, schema) -> DataFrame:
    """Read a report written by :func:`write_csv`.

    The writer leaves a NULL field empty and writes an empty string as ``""``.
    The reader is given a NULL marker that never occurs, so an empty quoted
    field stays an empty string while an empty unquoted field reads as NULL.
    """
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("nullValue", "\u0000")
        .csv(folder)
    )


def export_outlier_reports(
    store: Store,
    root: str,
    as_of: dt.datetime,
    lookback_days: int = reports.LOOKBACK_DAYS,
    parallelism: int = 4,
) -> DataFrame:
    """Run the twelve reports with one ``as_of`` and write the non-empty ones.

    The windowed reports run on :func:`~deliverylens.operators.reports.recent_store`,
    so the large tables are scanned once for all of them.  Up to
    ``parallelism`` reports run as concurrent Spark jobs.  Each report is
    computed once: it is persisted, counted, written if it has rows, and
    released.  Returns (report, row_count, written) in run order.
    """
    spark = store.spark
    folder = report_folder(root, as_of)
    recent = reports.recent_store(store, as_of, lookback_days)

    def run(name: str) -> tuple[str, int, bool]:
        source = recent if name in reports.WINDOWED_REPORTS else store
        df = reports.run_report(name, source, as_of, lookback_days)
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            count = df.count()
            if count > 0:
                write_csv(df, f"{folder}/{name}")
        finally:
            df.unpersist()
        return name, count, count > 0

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        rows = list(pool.map(run, reports.REPORTS))
    return spark.createDataFrame(rows, "report string, row_count bigint, written boolean")
