"""Reading tables by name, and storing partitioned outputs safely.

Outputs are written partition by partition so that a rerun replaces exactly
the partition it writes and nothing else, and a completion marker is written
only after a partition is fully stored, so a restarted job can tell finished
periods from an interrupted one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from dimflow.session import join_path

MARKERS = "_complete"
WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 40
# Rows differ much in size, so the size of a row group is looked at often.
SMALL_ROW_GROUPS = {"parquet.block.size": str(16 << 20), "parquet.block.size.row.check.max": "500", "compression": "zstd"}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<folder>/<name>.parquet`` (a file or folder)."""
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def read_table(spark: SparkSession, name_or_path: str, fmt: str | None = None) -> DataFrame:
    """A catalog table by name, or a lake/file table by path and format.

    ``fmt`` is any installed data source (``parquet``, ``orc``, ``delta``,
    ``iceberg``...); without it the name is looked up in the catalog.
    """
    if fmt is None:
        return spark.table(name_or_path)
    return spark.read.format(fmt).load(name_or_path)


def store_partition(df: DataFrame, path: str, column: str, value, sort_by: list[str] | None = None) -> None:
    """Replace the single partition ``column=value`` of the table at ``path``.

    The partition folder is overwritten as a whole, so a rerun with fewer (or
    no) rows leaves no stale files behind and other partitions are untouched.
    ``sort_by`` orders rows within each file (no global sort), which keeps
    readers' min/max statistics tight for those columns.
    """
    part = join_path(path, f"{column}={value}")
    rows = df.where(F.col(column) == F.lit(value)).drop(column)
    if sort_by:
        rows = rows.sortWithinPartitions(*sort_by)
    rows.write.mode("overwrite").parquet(part)


def store_partitions(df: DataFrame, path: str, column: str) -> None:
    """Write ``df`` partitioned by ``column``, replacing only the partitions present.

    No shuffle by ``column``: every task writes its own rows of each partition,
    so a large period is written by many tasks, not one. A task keeps a file open for
    each of up to ``OPEN_FILES`` partitions, instead of sorting all its rows by
    ``column`` first, which would spill every row to disk. Small row groups bound what
    the open files hold in memory.
    """
    with open_files(df.sparkSession, OPEN_FILES):
        (df.write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic").options(**SMALL_ROW_GROUPS)
           .partitionBy(column).parquet(path))


@contextmanager
def open_files(spark: SparkSession, files: int) -> Iterator[None]:
    """Tasks of writes in this block may write to ``files`` partitions at once."""
    before = spark.conf.get(WRITERS, None)
    spark.conf.set(WRITERS, str(files))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(WRITERS)
        else:
            spark.conf.set(WRITERS, before)


def mark_complete(spark: SparkSession, path: str, column: str, value) -> None:
    """Record that partition ``column=value`` of ``path`` is fully stored."""
    (spark.range(1).select(F.lit(True).alias("done")).write.mode("overwrite")
          .parquet(join_path(path, MARKERS, f"{column}={value}")))


def clear_mark(spark: SparkSession, path: str, column: str, value) -> None:
    """Mark a partition as not complete, before it is rewritten."""
    (spark.range(1).select(F.lit(False).alias("done")).write.mode("overwrite")
          .parquet(join_path(path, MARKERS, f"{column}={value}")))


def completed(spark: SparkSession, path: str, column: str) -> list:
    """Values of ``column`` whose partitions carry a completion marker (small: one per period)."""
    try:
        marks = spark.read.parquet(join_path(path, MARKERS))
    except AnalysisException:
        return []
    if column not in marks.columns:
        return []
    done = marks.where(F.col("done")).select(column).distinct()
    return sorted(r[0] for r in done.collect())


def read_partitioned(spark: SparkSession, path: str, columns: Iterable[str],
                     casts: dict | None = None) -> DataFrame:
    """Read a partitioned table back with columns in the given order and types."""
    df = spark.read.parquet(path)
    casts = casts or {}
    return df.select(*[F.col(c).cast(casts[c]).alias(c) if c in casts else F.col(c) for c in columns])
