"""Data audits: declared-constraint checks on snapshots and a per-period
profile of credit facts. Each check is an aggregate; violating rows can be
listed for quarantine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import ArrayType

from dimflow.functions.ratings import TIER_LABELS


def constraint_violations(snapshots: DataFrame, key: str = "actorid", item: str = "filmid",
                          period: str = "current_year") -> DataFrame:
    """Violating rows tagged with the check they fail (a row can fail several).

    Checks: null_key, duplicate_key (key, item, period), duplicate_actor_year
    (key, period), bad_class (not one of the labels, exactly), null_class,
    null_active. A row is listed with its plain columns; arrays stay behind, so
    finding repeated keys moves none of them.
    """
    pk = [key, item, period]
    ay = [key, period]
    rows = snapshots.select(*[f.name for f in snapshots.schema.fields if not isinstance(f.dataType, ArrayType)])
    n_pk = F.count(F.lit(1)).over(Window.partitionBy(*pk))
    n_ay = F.count(F.lit(1)).over(Window.partitionBy(*ay))
    checks = F.array_compact(F.array(
        F.when(~_filled(pk), F.lit("null_key")),
        F.when(_filled(pk) & (n_pk > 1), F.lit("duplicate_key")),
        F.when(_filled(ay) & (n_ay > 1), F.lit("duplicate_actor_year")),
        *[F.when(wrong, F.lit(name)) for name, wrong in _row_checks().items()]))
    tagged = rows.withColumn("checks", checks)
    return tagged.where(F.size("checks") > 0).select("*", F.explode("checks").alias("check")).drop("checks")


def _filled(columns: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def _row_checks() -> dict[str, Column]:
    return {"bad_class": F.col("quality_class").isNotNull() & ~F.col("quality_class").isin(*TIER_LABELS),
            "null_class": F.col("quality_class").isNull(), "null_active": F.col("is_active").isNull()}


def constraint_audit(snapshots: DataFrame, key: str = "actorid", item: str = "filmid",
                     period: str = "current_year") -> DataFrame:
    """One row per check, always present: violating rows and keys (0 when clean).

    One scan: rows are counted by key, item and period, those counts by key and
    period, those by key, and those in all. Each step combines within its tasks
    first, so a key with many rows loads none of them.
    """
    pk = [key, item, period]
    ay = [key, period]
    wrong = {"null_key": ~_filled(pk), **_row_checks()}
    by_pk = snapshots.groupBy(*pk).agg(F.count(F.lit(1)).alias("n"), *[F.count_if(c).alias(f"r_{k}") for k, c in wrong.items()])
    repeated = _filled(pk) & (F.col("n") > 1)
    sums = [F.sum(f"r_{k}").alias(f"r_{k}") for k in wrong]
    by_ay = by_pk.groupBy(*ay).agg(
        F.sum("n").alias("n"), F.count_if(repeated).alias("k_duplicate_key"),
        F.sum(F.when(repeated, F.col("n")).otherwise(0)).alias("r_duplicate_key"), *sums)
    repeated = _filled(ay) & (F.col("n") > 1)
    pairs = [F.sum(f"{x}_duplicate_key").alias(f"{x}_duplicate_key") for x in "kr"]
    by_key = by_ay.groupBy(key).agg(
        F.count_if(repeated).alias("k_duplicate_actor_year"),
        F.sum(F.when(repeated, F.col("n")).otherwise(0)).alias("r_duplicate_actor_year"), *pairs, *sums)
    pairs += [F.sum(f"{x}_duplicate_actor_year").alias(f"{x}_duplicate_actor_year") for x in "kr"]
    total = by_key.agg(*pairs, *sums, *[F.count_if(F.col(key).isNotNull() & (F.col(f"r_{k}") > 0)).alias(f"k_{k}")
                                        for k in wrong])
    names = ["null_key", "duplicate_key", "duplicate_actor_year", "bad_class", "null_class", "null_active"]
    return total.select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("check"), F.coalesce(f"r_{k}", F.lit(0)).cast("long").alias("n_rows"),
                 F.coalesce(f"k_{k}", F.lit(0)).cast("long").alias("n_keys")) for k in names])))


def facts_profile(facts: DataFrame, key: str = "actorid", period: str = "year",
                  item: str = "filmid", fields: tuple = ("film", "votes", "rating")) -> DataFrame:
    """Per period: rows, untitled, unrated, repeated rows, items with conflicting
    non-NULL fields, distinct keys and the largest share of rows held by one key.

    One scan: the facts are grouped once into distinct rows with their counts
    (a partial aggregate, so repeats and a key holding many rows are combined
    before the shuffle); every figure is then computed from those groups, and
    the three branches reuse the one exchange.
    """
    rows = facts.groupBy(*facts.columns).agg(F.count(F.lit(1)).alias("_c"))
    per_key = rows.groupBy(period, key).agg(
        F.sum("_c").alias("_n"),
        F.sum(F.when(F.col("film").isNull(), F.col("_c")).otherwise(0)).alias("_untitled"),
        F.sum(F.when(F.col("rating").isNull(), F.col("_c")).otherwise(0)).alias("_unrated"),
        F.sum(F.col("_c") - 1).alias("_repeated"))
    per_period = per_key.groupBy(period).agg(
        F.sum("_n").alias("rows"), F.sum("_untitled").alias("untitled"), F.sum("_unrated").alias("unrated"),
        F.sum("_repeated").alias("repeated"), F.count(F.lit(1)).alias("actors"), F.max("_n").alias("_top"))
    conflict = reduce(lambda a, b: a | b, [F.min(c) != F.max(c) for c in fields])
    conflicting = (rows.groupBy(period, item).agg(conflict.alias("_x"))
                       .groupBy(period).agg(F.count_if(F.col("_x")).alias("conflicting_films")))
    out = per_period.join(conflicting, period, "left")
    return out.select(
        F.col(period).cast("int"), F.col("rows").cast("long"), F.col("untitled").cast("long"),
        F.col("unrated").cast("long"), F.col("repeated").cast("long"),
        F.coalesce(F.col("conflicting_films"), F.lit(0)).cast("long").alias("conflicting_films"),
        F.col("actors").cast("long"),
        (F.col("_top") / F.col("rows")).cast("double").alias("top_actor_share"))
