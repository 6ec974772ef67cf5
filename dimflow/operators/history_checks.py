"""Checks and lookups over one stored history version.

None of these emits all pairs of an entity's rows: pair counts (overlaps,
touching intervals) come from sweeps over sorted bounds and from joins of
per-key counts, so an entity with many rows costs rows, not rows squared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from dimflow.operators.scd import ScdSpec, scd2_backfill

DEFAULT = ScdSpec()
INTERVAL = ["quality_class", "is_active", "start_date", "end_date"]


def version_rows(history: DataFrame, version: int, distinct: bool = True) -> DataFrame:
    rows = history.where(F.col("current_year") == version)
    return rows.dropDuplicates() if distinct else rows


def open_closed_split(history: DataFrame, version: int) -> DataFrame:
    """Every row of ``version`` (repeats kept) labelled open, closed or invalid."""
    rows = history.where(F.col("current_year") == version)
    state = (F.when((F.col("start_date") > F.col("end_date")) | (F.col("end_date") > version), "invalid")
              .when(F.col("end_date") == version, "open").otherwise("closed"))
    return rows.withColumn("state", state)


def as_of_lookup(history: DataFrame, version: int, key: str = "actorid") -> DataFrame:
    """One row per key and covered year: the covering row's attributes when
    exactly one distinct row covers it, else NULLs, and the covering count."""
    rows = version_rows(history, version).where(F.col("start_date") <= F.col("end_date"))
    years = rows.select(key, "quality_class", "is_active",
                        F.explode(F.sequence("start_date", "end_date")).alias("year"))
    one = F.count(F.lit(1)) == 1
    return (years.groupBy(key, "year")
                 .agg(F.count(F.lit(1)).alias("covering"),
                      F.first("quality_class").alias("_c"), F.first("is_active").alias("_a"))
                 .select(key, F.col("year").cast("int"),
                         F.when(F.col("covering") == 1, F.col("_c")).alias("quality_class"),
                         F.when(F.col("covering") == 1, F.col("_a")).alias("is_active"),
                         "covering"))


def transition_counts(history: DataFrame, version: int, key: str = "actorid") -> DataFrame:
    """Class-to-class moves between consecutive intervals, with distinct keys per move."""
    rows = version_rows(history, version)
    order = ["start_date", "end_date", "quality_class", "is_active"]
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    pairs = rows.select(key, F.lag("quality_class").over(w).alias("from_class"),
                        F.col("quality_class").alias("to_class"),
                        (F.row_number().over(w) > 1).alias("_has_prev"))
    return (pairs.where("_has_prev").groupBy("from_class", "to_class")
                 .agg(F.count(F.lit(1)).alias("transitions"), F.countDistinct(key).alias("actors")))


def interval_audit(history: DataFrame, version: int, key: str = "actorid") -> DataFrame:
    """Per key: repeated rows, overlapping pairs, reversed rows, touching
    equal pairs and open rows; only keys with a problem are returned.

    The version's rows are clustered by key once; every count below is an
    aggregate or window over that one partitioning, so the audit shuffles
    once. Pair counts never emit pairs (see ``_overlap_pairs`` and
    ``_touching_pairs``).
    """
    rows = history.where(F.col("current_year") == version).repartition(key)
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_c"))
    dist = counted.drop("_c")
    per = counted.groupBy(key).agg(
        F.sum(F.col("_c") - 1).alias("repeated"),
        F.count_if(F.col("start_date") > F.col("end_date")).alias("reversed"),
        F.count_if(F.col("end_date") == version).alias("open_rows"))
    out = per.join(_overlap_pairs(dist, key), key, "left").join(_touching_pairs(dist, key), key, "left")
    cols = ["repeated", "overlaps", "reversed", "touching", "open_rows"]
    out = out.select(key, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])
    return out.where((F.col("repeated") > 0) | (F.col("overlaps") > 0) | (F.col("reversed") > 0)
                     | (F.col("touching") > 0) | (F.col("open_rows") > 1))


def _overlap_pairs(dist: DataFrame, key: str) -> DataFrame:
    """Unordered pairs of valid intervals sharing a year, by a sweep over bounds.

    For a pair with different starts, the later one overlaps the earlier iff
    the earlier has not ended before it starts, so a start event at ``s`` adds
    (#starts before s) - (#ends before s). Intervals with equal starts always
    overlap: k of them add k(k-1)/2. Bound events come from one ``explode``,
    which keeps the key partitioning.
    """
    valid = dist.where(F.col("start_date") <= F.col("end_date"))
    ev = valid.select(key, F.inline(F.array(
        F.struct(F.col("start_date").alias("pos"), F.lit(1).alias("is_start")),
        F.struct(F.col("end_date").alias("pos"), F.lit(0).alias("is_start")))))
    before = Window.partitionBy(key).orderBy("pos").rangeBetween(Window.unboundedPreceding, -1)
    same = Window.partitionBy(key, "pos")
    swept = ev.select(
        key, "is_start",
        F.coalesce(F.sum("is_start").over(before), F.lit(0)).alias("starts_before"),
        F.coalesce(F.sum(1 - F.col("is_start")).over(before), F.lit(0)).alias("ends_before"),
        F.sum("is_start").over(same).alias("ties"))
    return (swept.where(F.col("is_start") == 1).groupBy(key)
                 .agg((F.sum(F.col("starts_before") - F.col("ends_before"))
                       + F.sum(F.col("ties") - 1) / 2).cast("long").alias("overlaps")))


def _touching_pairs(dist: DataFrame, key: str) -> DataFrame:
    """Ordered pairs where one interval ends the year before the other starts
    with equal attributes (NULL equal to NULL): per position and attributes,
    the intervals ending just before times those starting there, minus rows
    that meet themselves (start = end + 1). Grouping treats NULLs as equal."""
    ev = dist.select(key, "quality_class", "is_active",
                     (F.col("start_date") == F.col("end_date") + 1).cast("int").alias("_self"),
                     F.inline(F.array(
                         F.struct((F.col("end_date") + 1).alias("pos"), F.lit(1).alias("is_end")),
                         F.struct(F.col("start_date").alias("pos"), F.lit(0).alias("is_end")))))
    per_pos = ev.groupBy(key, "pos", "quality_class", "is_active").agg(
        F.sum("is_end").alias("_ne"), F.sum(1 - F.col("is_end")).alias("_ns"),
        F.sum(F.col("_self") * F.col("is_end")).alias("_self"))
    return per_pos.groupBy(key).agg(
        F.sum(F.col("_ne") * F.col("_ns") - F.col("_self")).cast("long").alias("touching"))


def reconcile(stored_history: DataFrame, snapshots: DataFrame, version: int,
              spec: ScdSpec = DEFAULT) -> DataFrame:
    """Per key: does the stored version equal a fresh backfill of the snapshots?

    Interval sets are compared with a null-safe full outer join; status is
    match, differ, missing_stored, missing_expected or quarantined.
    """
    key = spec.key
    expected, quarantined = scd2_backfill(snapshots, version, spec)
    stored = version_rows(stored_history, version).select(key, *INTERVAL)
    exp = expected.select(key, *INTERVAL).join(quarantined, key, "left_anti")
    s = stored.withColumn("_in_s", F.lit(True)).alias("s")
    x = exp.withColumn("_in_x", F.lit(True)).alias("x")
    cond = F.col(f"s.{key}") == F.col(f"x.{key}")
    for c in INTERVAL:
        cond = cond & F.col(f"s.{c}").eqNullSafe(F.col(f"x.{c}"))
    j = s.join(x, cond, "full").select(
        F.coalesce(F.col(f"s.{key}"), F.col(f"x.{key}")).alias(key), "_in_s", "_in_x")
    per = j.groupBy(key).agg(
        F.count_if(F.col("_in_s").isNotNull()).alias("n_s"),
        F.count_if(F.col("_in_x").isNotNull()).alias("n_x"),
        F.count_if(F.col("_in_s").isNotNull() & F.col("_in_x").isNull()).alias("only_stored"),
        F.count_if(F.col("_in_x").isNotNull() & F.col("_in_s").isNull()).alias("only_expected"))
    q = quarantined.withColumn("_q", F.lit(True))
    full = per.join(q, key, "full")
    status = (F.when(F.col("_q"), "quarantined")
               .when(F.coalesce(F.col("n_s"), F.lit(0)) == 0, "missing_stored")
               .when(F.col("n_x") == 0, "missing_expected")
               .when((F.col("only_stored") == 0) & (F.col("only_expected") == 0), "match")
               .otherwise("differ"))
    return full.select(key, status.alias("status"),
                       F.coalesce(F.col("only_stored"), F.lit(0)).cast("long").alias("only_stored"),
                       F.coalesce(F.col("only_expected"), F.lit(0)).cast("long").alias("only_expected"))


def held_in_period(facts: DataFrame, history: DataFrame, period: str = "year", spec: ScdSpec = DEFAULT) -> DataFrame:
    """Every fact with what its entity's history says about the fact's period.

    ``covering`` counts the distinct history rows that cover the period; the tracked
    columns and ``since`` (the row's start) are set when there is exactly one. The
    history is first laid out by entity and period, within the periods that facts
    have, so that the lookup is one equality join: it neither drops nor multiplies
    facts, and an entity with very many facts is spread over its periods.
    """
    first, last = facts.agg(F.min(period), F.max(period)).first()
    rows = history.select(spec.key, *spec.tracked, "start_date", "end_date").distinct()
    start, end = F.greatest("start_date", F.lit(first)), F.least("end_date", F.lit(last))
    laid_out = rows.where(start <= end).withColumn("_period", F.explode(F.sequence(start, end)))
    per = laid_out.groupBy(F.col(spec.key).alias("_key"), "_period").agg(
        F.count(F.lit(1)).alias("covering"), F.first(F.struct(*spec.tracked, F.col("start_date").alias("since"))).alias("_row"))
    joined = facts.join(per, (F.col(spec.key) == F.col("_key")) & (F.col(period) == F.col("_period")), "left")
    one = F.col("covering") == 1
    return joined.select(*facts.columns, F.coalesce("covering", F.lit(0)).cast("long").alias("covering"),
                         *[F.when(one, F.col(f"_row.{c}")).alias(c) for c in (*spec.tracked, "since")])
