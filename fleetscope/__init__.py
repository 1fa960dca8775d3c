"""fleetscope: CPU telemetry analytics for large VM fleets on Apache Spark.

The package turns raw CPU readings (historical CSV traces, broker messages
carrying JSON, landed reading tables) into event-time results: sliding
moving averages, cross-VM pairings inside time buckets, sample-and-hold
series, dashboard series and rankings, data-quality reports and fleet-level
statistics.  Every operator is a plain ``DataFrame -> DataFrame`` function
built from Spark's own DataFrame API, so the same code runs in batch and,
where Spark allows, in Structured Streaming.

Sub-packages:

* ``functions`` - column expressions (time buckets, JSON codec, bands).
* ``sources``   - readers for traces, broker messages and stored tables.
* ``operators`` - windows, pair joins, reports, checks, trace and fleet jobs.
* ``sinks``     - partitioned table writers, message publishing, JDBC.
* ``streaming`` - Structured Streaming queries and their idempotent sinks.
* ``plans``     - named end-to-end jobs over a folder of input tables.
"""

__version__ = "0.1.0"
