"""dimflow: dimensional history and feed ingestion on Apache Spark.

The library is a set of ``DataFrame -> DataFrame`` operators with I/O at the
edges:

* ``operators`` — cumulative yearly snapshots, type-2 history (backfill and
  increment), audits, join strategies, feed polling/validation and document
  normalization, all expressed with built-in Spark SQL functions.
* ``sources`` — readers and writers: tables by name, CSV/JSON with quarantine,
  JDBC range reads, catalog and bucketed tables, version and date partitions,
  and a Python streaming source for head polling.
* ``streaming`` — Structured Streaming jobs over the feed.
* ``plans`` — ready-made jobs over a folder of Parquet tables, one function of
  ``(spark, folder)`` per job.
"""

__version__ = "0.1.0"
