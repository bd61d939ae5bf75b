"""Software-delivery analytics on Spark.

The library keeps a store of tracker projects, releases and stories and the
code-review pull requests linked to them, loads captured API responses into it
incrementally, measures lead time for changes (days from a pull request's first
commit to the release that shipped it) and runs anomaly reports over it.
Everything is expressed as DataFrame operations so that Catalyst and adaptive
query execution plan the work on a cluster.
"""

__version__ = "0.1.0"
