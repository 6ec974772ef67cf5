"""Row identity helpers: exact-duplicate removal and per-key conflict detection.

Snapshot rows carry a films array that can be large. Deduplicating on the
whole row would shuffle every array, so the array is reduced to a fingerprint
(a SHA-256 digest of its JSON form, NULL fields included) while the small
columns are compared as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def fingerprint(cols: Sequence[str]) -> list[Column]:
    """Columns that identify the values of ``cols`` without carrying them.

    Spark's own hashes skip NULLs, so ``[]`` and ``[{NULL}]`` would be one;
    the JSON form names every field and keeps them apart.
    """
    return [digest([c]).alias(f"_fp_{c}") for c in cols]


def digest(cols: Sequence[str]) -> Column:
    """SHA-256 of the values of ``cols``, NULLs and nested NULLs included."""
    return F.sha2(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}), 256)


def distinct_with_fingerprint(df: DataFrame, keep: Sequence[str], heavy: Sequence[str],
                              cluster_by: Sequence[str]) -> DataFrame:
    """Distinct rows of ``df`` judged on all of ``keep`` and ``heavy``.

    Returns ``keep`` plus a ``_row_fp`` struct standing for the heavy columns.
    The frame is clustered by ``cluster_by`` once, so later windows and
    groupings on those keys reuse that partitioning.
    """
    fp_cols = fingerprint(heavy)
    slim = df.select(*[F.col(c) for c in keep], (F.struct(*fp_cols) if fp_cols else F.lit("")).alias("_row_fp"))
    return slim.repartition(*cluster_by).dropDuplicates()


def flag_conflicts(df: DataFrame, entity: Sequence[str], grain: Sequence[str],
                   name: str = "_conflict") -> DataFrame:
    """Add ``name``: true for every row of an entity that has two rows at one grain.

    ``df`` must already hold distinct rows. Both windows are partitioned by a
    superset of ``entity``, so an input clustered by ``entity`` is not shuffled.
    """
    per_grain = Window.partitionBy(*entity, *grain)
    per_entity = Window.partitionBy(*entity)
    many = (F.count(F.lit(1)).over(per_grain) > 1).cast("int")
    return (df.withColumn("_many", many)
              .withColumn(name, F.max("_many").over(per_entity) > 0)
              .drop("_many"))
