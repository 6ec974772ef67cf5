"""Ready-made jobs over a folder of Parquet tables.

Every job is a function ``(spark, folder) -> DataFrame`` that reads the
tables it needs from ``folder`` (``<folder>/<table>.parquet``), runs on Spark
and returns its result. Jobs that store output write under a fresh folder in
the session's shared checkpoint folder and return the stored rows.
"""
