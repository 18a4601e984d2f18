"""Subscription and engagement analytics on Spark.

The package is organised by what a piece of code is for:

* ``sources``   - declared schemas and readers for the raw business tables and
                  landed API responses.
* ``functions`` - pure ``Column -> Column`` helpers (dates, labels, text, JSON).
* ``operators`` - reusable ``DataFrame -> DataFrame`` building blocks
                  (exact distributed ranking and medians, null-safe anti-joins,
                  interval merging, idempotent sinks).
* ``plans``     - the named analytics pipelines (experiments, segment reach,
                  subscription lifecycle, event-log reports, sign-up ingest,
                  social metrics).
* ``streaming`` - Structured Streaming jobs for the incremental feeds.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
