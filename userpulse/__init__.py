"""userpulse: per-user activity analytics for a daily REST-to-warehouse ELT, on Spark.

The package ingests JSON collections of users, carts, posts and todos (from logged
REST responses or landed NDJSON files), validates and unnests them, appends them to
raw tables in batch or with Structured Streaming, and builds per-user summaries,
segments, rankings, data-quality reports and dashboard metrics from those tables.

Layout:
    sources/    reading and writing tables, NDJSON staging, REST fetching, landing files
    functions/  reusable column expressions (JSON typing, DDL parsing, "high" flags)
    operators/  DataFrame -> DataFrame transformations (the query logic)
    plans/      end-to-end jobs that read a table folder, run operators and write results
    streaming/  Structured Streaming versions of the continuous jobs
"""

__version__ = "0.1.0"
