"""plancast: retail sales-plan analytics on Spark.

The package turns raw plan exports (digests, store clusters, planned sales),
forecasts and actual store sales into a checked warehouse and a set of
plan-versus-forecast and plan-versus-last-year reports.  Every operator is a
function from DataFrames to a DataFrame, so Catalyst plans each report as one
query and the work is spread over the cluster's executors.

Sub-packages:

* ``functions``  column expressions (compact date parsing, ISO weeks, rounding)
* ``operators``  reusable DataFrame operators (version resolution, calendar,
  fact alignment, duplicate flags, sized broadcasts)
* ``plans``      the reports and data-quality checks, one function per report
* ``sources``    readers and writers: raw tables, CSV exports, JDBC, and the
  committed table store used by the jobs
* ``jobs``       batch jobs: warehouse ingest, merge of new plan versions,
  report job, audit history, guarded appends
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

from plancast.sources.tables import RawTables, read_raw_tables

__all__ = ["RawTables", "read_raw_tables"]
