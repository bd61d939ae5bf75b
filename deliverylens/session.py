"""Session settings the library relies on.

All date logic assumes the session time zone is UTC: stored instants are UTC and
"the UTC date of" an instant is simply ``to_date`` of it.  Entry points call
:func:`ensure_utc` on the session they are given.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job output.

    It is the folder named by ``spark.checkpoint.dir`` (or the context's
    checkpoint folder).  Where neither is set, a local session uses a folder under
    its warehouse directory and sets it as the checkpoint folder; on a cluster
    this is an error, since the executors might not share that folder.  A job that must write somewhere of
    its own (a snapshot, a report folder, a streaming checkpoint) takes a fresh
    sub-folder of it, so it never writes to a machine-local path.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        master = spark.conf.get("spark.master", "local")
        if not re.match(r"local($|\[)", master):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all executors of {master} share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/deliverylens-shared"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared folder."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
