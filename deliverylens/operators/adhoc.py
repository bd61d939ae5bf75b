"""Ad hoc SQL over the store.

:func:`query` registers the nine stored tables and three views as temporary
views of the session and runs a parameterised statement in Spark's SQL
dialect.  Named parameters (``:name``) are bound by Spark, never pasted into
the text.  The views are lazy, so Catalyst plans the statement together with
them: filters and column choices reach the Parquet scans.

Views:

* ``lead_times``: one row per (release, pull request) with its lead time;
* ``summary``: counts and date spans of releases, stories and pull requests;
* ``progress``: items still waiting at each build stage.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

from deliverylens.operators import metrics
from deliverylens.sources.store import Store


def register_views(store: Store) -> list[str]:
    """Register the tables and views of ``store`` under their names; returns the names."""
    views = dict(store.tables())
    views["lead_times"] = metrics.lead_times(store)
    views["summary"] = metrics.data_summary(store)
    views["progress"] = metrics.load_progress(store)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def query(store: Store, sql: str, params: Mapping[str, Any] | None = None) -> DataFrame:
    """Run ``sql`` over the store's tables and views with named parameters."""
    register_views(store)
    return store.spark.sql(sql, args=dict(params) if params else None)


# Lead time per project type: an example of a parameterised statement over the
# lead_times view joined back to the projects table.
LEAD_TIME_BY_PROJECT_TYPE = """
SELECT coalesce(nullif(p.project_type, ''), 'unknown') AS project_type,
       count(*) AS pull_request_count,
       avg(lt.lead_time) AS mean_lead_time,
       max(lt.lead_time) AS max_lead_time
FROM lead_times lt
JOIN projects p ON p.project_key = lt.project_key
WHERE lt.lead_time >= :min_lead_time
  AND lt.release_date BETWEEN :start AND :end
GROUP BY 1
"""
