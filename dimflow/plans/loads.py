"""Loading snapshots into a typed table under its declared constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from dimflow.functions.ratings import TIER_LABELS
from dimflow.plans.chains import append_by_name, create_partitioned
from dimflow.plans.dimension import states
from dimflow.schemas import SNAPSHOT_COLUMNS
from dimflow.session import join_path, work_dir

KEY = ["actorid", "filmid", "current_year"]


def checked_snapshots(rows: DataFrame) -> DataFrame:
    """The distinct rows with ``refused``: why a row may not be loaded, NULL if it may.

    The first reason counts: ``null_key``, ``bad_class``, then ``duplicate_key`` for all
    rows of a key that several rows without the first two have. Rows move once,
    clustered by their key.
    """
    distinct = rows.select(*SNAPSHOT_COLUMNS).repartition(*KEY).dropDuplicates()
    null_key = F.greatest(*[F.col(c).isNull() for c in KEY])
    own = F.when(null_key, "null_key").when(~allowed_class(), "bad_class")
    others = F.count_if(F.col("refused").isNull()).over(Window.partitionBy(*KEY))
    return distinct.withColumn("refused", own).withColumn("_free", others).withColumn(
        "refused", F.coalesce("refused", F.when(F.col("_free") > 1, "duplicate_key"))).drop("_free")


def allowed_class() -> F.Column:
    return F.col("quality_class").isNull() | F.col("quality_class").isin(*TIER_LABELS)


def enforced(rows: DataFrame) -> DataFrame:
    """``rows`` as they may be written: reading a row without a full key or with a class
    that is not declared raises an error, so the write that reads it fails as a whole."""
    def or_fail(column: str, fine: F.Column, message: str) -> F.Column:
        told = F.concat(F.lit(message), F.coalesce(F.col(column).cast("string"), F.lit("NULL")))
        return F.when(fine, F.col(column)).otherwise(F.raise_error(told).cast(rows.schema[column].dataType)).alias(column)

    checked = {c: or_fail(c, F.col(c).isNotNull(), f"{c} must not be ") for c in KEY}
    checked["quality_class"] = or_fail("quality_class", allowed_class(), "undeclared quality_class: ")
    return rows.select(*[checked.get(c, F.col(c)) for c in rows.columns])


def load_snapshots(rows: DataFrame, name: str, location: str, quarantine: str) -> DataFrame:
    """Load the rows that keep all constraints into the new catalog table ``name`` and
    store the others with their reason at ``quarantine``; returns the table."""
    spark = rows.sparkSession
    staged = join_path(quarantine, "checked")
    checked_snapshots(rows).write.parquet(staged)
    checked = spark.read.parquet(staged)
    checked.where(F.col("refused").isNotNull()).write.parquet(join_path(quarantine, "refused"))
    create_partitioned(spark, name, location)
    append_by_name(spark, enforced(checked.where(F.col("refused").isNull()).select(*SNAPSHOT_COLUMNS)), name)
    return spark.table(name).select(*SNAPSHOT_COLUMNS)


def snapshot_enforced_load(spark: SparkSession, folder: str) -> DataFrame:
    """All stored snapshots that keep the table's constraints, loaded and read back by name."""
    base = work_dir(spark, "snapshot_enforced_load")
    name = "enforced_snapshots_" + base.rsplit("/", 1)[-1][:12]
    return load_snapshots(states(spark, folder), name, join_path(base, "table"), join_path(base, "quarantine"))


SNAPSHOT_ENFORCED_LOAD_SQL = """
WITH d AS (SELECT DISTINCT * FROM actor_states),
g AS (SELECT * FROM d WHERE actorid IS NOT NULL AND filmid IS NOT NULL AND current_year IS NOT NULL
      AND (quality_class IS NULL OR quality_class IN ('bad', 'average', 'good', 'star')))
SELECT actorid, filmid, current_year, quality_class, films, is_active FROM g
QUALIFY count(*) OVER (PARTITION BY actorid, filmid, current_year) = 1
"""
