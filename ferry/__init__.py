"""Governed replication of business-system tables on Spark.

The package lands source tables (full loads with staged swaps), applies change
data capture by key (batch and Structured Streaming), purges rows by retention
rules, publishes redacted and pseudonymised views, and builds a timezone and
daylight-saving dimension.  Every operator is a plain DataFrame function, so a
caller can chain them, inspect the plan with ``explain`` and let Catalyst push
filters and projections into the scans.

Layout:

* ``ferry.sources``   declared schemas and strict readers (files, JDBC, streams)
* ``ferry.functions`` column expressions (offsets, weekday remap, hashing, UTC dates)
* ``ferry.operators`` DataFrame operators (extract, cdc, retention, masking, timezones, reports)
* ``ferry.sinks``     landed tables: staged writes, swaps, added columns
* ``ferry.plans``     composed jobs over the order header and item tables
* ``ferry.streaming`` Structured Streaming versions of the change jobs
"""

__version__ = "0.1.0"
