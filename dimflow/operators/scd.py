"""Type-2 slowly changing dimension built from periodic snapshots.

A history row is one run of constant tracked attributes for an entity:
``start_date`` and ``end_date`` are inclusive periods and ``current_year`` is
the version the row belongs to. A row is open when ``end_date`` equals its
version.

* ``change_streaks`` — marks changes between consecutive snapshot rows and
  numbers the streaks (gaps and islands).
* ``scd2_backfill`` — collapses snapshots into intervals (corrected: null-safe,
  split at missing periods, all tracked columns).
* ``scd2_backfill_literal`` — the streak rule that looks at the first tracked
  column only, treats a NULL predecessor as a change and bridges gaps.
* ``scd2_increment`` — next version from the previous one and one snapshot.
* ``scd2_increment_literal`` — the plain-equality increment that re-reads every
  stored row.

Snapshot item arrays never enter these plans: exact-repeat checks use a
fingerprint of the other columns (see ``rows``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from dimflow.operators.joins import shuffle_partitions
from dimflow.operators.rows import digest, distinct_with_fingerprint, flag_conflicts


@dataclass(frozen=True)
class ScdSpec:
    key: str = "actorid"
    period: str = "current_year"
    tracked: tuple = ("quality_class", "is_active")
    # Snapshot columns that take part in exact-repeat checks but not in history.
    other: tuple = ("filmid", "films")


DEFAULT = ScdSpec()


def same_tracked(spec: ScdSpec, left: str, right: str) -> Column:
    """Null-safe equality of every tracked column between two prefixes."""
    cond = F.lit(True)
    for c in spec.tracked:
        cond = cond & F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}"))
    return cond


def distinct_snapshots(snapshots: DataFrame, spec: ScdSpec = DEFAULT) -> DataFrame:
    """Exact-distinct snapshot rows (slim: key, period, tracked) with ``_conflict``
    flagging keys that have two different rows in one period. Clustered by key."""
    keep = [spec.key, spec.period, *spec.tracked]
    present_other = [c for c in spec.other if c in snapshots.columns]
    light = [c for c in present_other if c != "films"]
    heavy = [c for c in present_other if c == "films"]
    rows = distinct_with_fingerprint(snapshots, keep + light, heavy, [spec.key])
    flagged = flag_conflicts(rows, [spec.key], [spec.period])
    return flagged.select(*keep, "_conflict")


def change_streaks(snapshots: DataFrame, spec: ScdSpec = DEFAULT) -> DataFrame:
    """Per key and period: previous period, change flag and streak number.

    Exact repeats count once and keys with two different rows in one period
    are left out. ``changed`` is true at the first row, after a missing period,
    or when any tracked column differs from the previous row (NULL equals
    NULL); ``streak`` is the running count of changes.
    """
    rows = distinct_snapshots(snapshots, spec).where(~F.col("_conflict")).drop("_conflict")
    return _mark_streaks(rows, spec)


def _mark_streaks(rows: DataFrame, spec: ScdSpec) -> DataFrame:
    w = Window.partitionBy(spec.key).orderBy(spec.period)
    prev_period = F.lag(spec.period).over(w)
    staged = rows.select("*", prev_period.alias("prev_year"),
                         *[F.lag(c).over(w).alias(f"_prev_{c}") for c in spec.tracked])
    changed = (F.col("prev_year").isNull()
               | (F.col(spec.period) != F.col("prev_year") + 1)
               | ~same_tracked(spec, "", "_prev_"))
    marked = staged.withColumn("changed", changed)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (marked.withColumn("streak", F.sum(F.col("changed").cast("int")).over(running).cast("int"))
                  .drop(*[f"_prev_{c}" for c in spec.tracked]))


def scd2_backfill(snapshots: DataFrame, as_of: int, spec: ScdSpec = DEFAULT,
                  unique: bool = False) -> tuple[DataFrame, DataFrame]:
    """Corrected history version ``as_of`` from all snapshots up to ``as_of``.

    Returns ``(history, quarantined_keys)``. One interval per streak: a streak
    starts at a key's first row, after a missing period, and where any tracked
    column changes (NULL equals NULL). Keys with two different rows in one
    period are quarantined. One shuffle: the slim rows are clustered by key and
    the distinct step, windows and the interval aggregate reuse it.

    With ``unique`` the caller states that there is one row per key and period, as in
    every built snapshot table. Rows are then not compared, and are dealt over twice as
    many tasks as a shuffle has: small when shuffled, they take much more memory when sorted.
    """
    upto = snapshots.where(F.col(spec.period) <= as_of)
    flagged = (upto.select(spec.key, spec.period, *spec.tracked, F.lit(False).alias("_conflict"))
               .repartition(2 * shuffle_partitions(upto), spec.key) if unique else distinct_snapshots(upto, spec))
    quarantined = flagged.where("_conflict").select(spec.key).distinct()
    marked = _mark_streaks(flagged.where(~F.col("_conflict")).drop("_conflict"), spec)
    hist = (marked.groupBy(spec.key, "streak", *spec.tracked)
                  .agg(F.min(spec.period).alias("start_date"), F.max(spec.period).alias("end_date"))
                  .select(spec.key, *spec.tracked,
                          F.col("start_date").cast("int"), F.col("end_date").cast("int"),
                          F.lit(as_of).cast("int").alias("current_year")))
    return hist, quarantined


def scd2_backfill_literal(snapshots: DataFrame, as_of: int, spec: ScdSpec = DEFAULT) -> DataFrame:
    """The plain backfill: all rows, repeats and later periods included.

    A row starts a streak when it is the key's first row, the previous row's
    first tracked column is NULL, or both are non-NULL and differ. Streak
    numbers use the default RANGE frame, so rows of one period count together.
    Intervals group by key, all tracked columns and streak, so they can overlap.
    """
    first = spec.tracked[0]
    rows = snapshots.select(spec.key, spec.period, *spec.tracked)
    w = Window.partitionBy(spec.key).orderBy(spec.period)
    prev = F.lag(first).over(w)
    start = F.when(prev.isNull() | (prev != F.col(first)), 1).otherwise(0)
    marked = rows.withColumn("_start", start).withColumn("_streak", F.sum("_start").over(w))
    return (marked.groupBy(spec.key, *spec.tracked, "_streak")
                  .agg(F.min(spec.period).alias("start_date"), F.max(spec.period).alias("end_date"))
                  .select(spec.key, *spec.tracked, F.col("start_date").cast("int"),
                          F.col("end_date").cast("int"), F.lit(as_of).cast("int").alias("current_year")))


INTERVALS = "array<struct<quality_class:string,is_active:boolean,start_date:int,end_date:int>>"


def _interval(cls: Column, active: Column, start: Column, end: Column) -> Column:
    return F.struct(cls.alias("quality_class"), active.alias("is_active"),
                    start.cast("int").alias("start_date"), end.cast("int").alias("end_date"))


def increment_frame(history: DataFrame, snapshot: DataFrame, period: int,
                    spec: ScdSpec = DEFAULT) -> DataFrame:
    """History rows of version ``period - 1`` and snapshot rows of ``period``,
    co-grouped by key in one shuffle.

    Both sides are unioned (``_src`` is ``h`` or ``s``), clustered by key once
    and made exact-distinct (snapshot rows compare their item array by
    fingerprint). Per-key windows over that one partitioning add ``_n_open``
    and ``_n_snap`` (distinct open and snapshot rows) and ``_snap`` (the
    snapshot's tracked values when there is exactly one).
    """
    key, prev = spec.key, period - 1
    c0, c1 = spec.tracked
    present_other = [c for c in spec.other if c in snapshot.columns]
    h = history.select(key, c0, c1, F.col("start_date").cast("int"), F.col("end_date").cast("int"),
                       F.lit("h").alias("_src"), F.lit(None).cast("string").alias("_s_other"),
                       F.lit(None).cast("string").alias("_s_heavy"))
    snap = snapshot.where(F.col(spec.period) == period)
    light = [c for c in present_other if c != "films"]
    heavy = [c for c in present_other if c == "films"]
    s = snap.select(key, c0, c1, F.lit(None).cast("int").alias("start_date"), F.lit(None).cast("int").alias("end_date"),
                    F.lit("s").alias("_src"),
                    F.to_json(F.struct(*[F.col(c) for c in light], *[F.size(c).alias(f"n_{c}") for c in heavy]))
                     .alias("_s_other"),
                    (digest(heavy) if heavy else F.lit(None).cast("string")).alias("_s_heavy"))
    u = h.unionByName(s).repartition(key).dropDuplicates()
    w = Window.partitionBy(key)
    is_open = (F.col("_src") == "h") & (F.col("end_date") == prev)
    return (u.withColumn("_n_open", F.sum(is_open.cast("int")).over(w))
             .withColumn("_n_snap", F.sum((F.col("_src") == "s").cast("int")).over(w))
             .withColumn("_snap", F.max(F.when(F.col("_src") == "s", F.struct(F.col(c0).alias("c0"), F.col(c1).alias("c1"))))
                         .over(w)))


def scd2_increment(history: DataFrame, snapshot: DataFrame, period: int,
                   spec: ScdSpec = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """Corrected history version ``period`` from version ``period - 1`` and the snapshot.

    Closed rows are copied. An open row whose snapshot is unchanged (null-safe)
    is extended to ``period``; a changed one is kept and a new row opens; an
    open row with no snapshot stays as it is; a new key opens a row. Keys with
    two different open rows or snapshot rows are quarantined (second frame).
    One shuffle: every output row is decided from its key's co-grouped rows.
    """
    key, prev = spec.key, period - 1
    c0, c1 = spec.tracked
    u = increment_frame(history, snapshot, period, spec)
    ok = (F.col("_n_open") <= 1) & (F.col("_n_snap") <= 1)
    quarantined = u.where(~ok).select(key).distinct()
    p = F.lit(period)
    same = F.col(c0).eqNullSafe(F.col("_snap.c0")) & F.col(c1).eqNullSafe(F.col("_snap.c1"))
    kept = _interval(F.col(c0), F.col(c1), F.col("start_date"), F.col("end_date"))
    extended = _interval(F.col(c0), F.col(c1), F.col("start_date"), p)
    opened = _interval(F.col("_snap.c0"), F.col("_snap.c1"), p, p)
    own = _interval(F.col(c0), F.col(c1), p, p)
    is_h = F.col("_src") == "h"
    rows = (F.when(is_h & (F.col("end_date") < prev), F.array(kept))
             .when(is_h & (F.col("end_date") == prev) & (F.col("_n_snap") == 1) & same, F.array(extended))
             .when(is_h & (F.col("end_date") == prev) & (F.col("_n_snap") == 1), F.array(kept, opened))
             .when(is_h & (F.col("end_date") == prev), F.array(kept))
             .when(~is_h & (F.col("_n_open") == 0), F.array(own))
             .otherwise(F.array().cast(INTERVALS)))
    out = u.where(ok).select(key, F.inline(rows)).withColumn("current_year", p.cast("int"))
    return out.select(key, "quality_class", "is_active", "start_date", "end_date", "current_year"), quarantined


def change_kinds(history: DataFrame, snapshot: DataFrame, period: int,
                 spec: ScdSpec = DEFAULT) -> DataFrame:
    """Each key of an increment sorted into unchanged, changed, new or absent.

    Keys with conflicting open or snapshot rows are left out.
    """
    key, prev = spec.key, period - 1
    c0, c1 = spec.tracked
    u = increment_frame(history, snapshot, period, spec)
    ok = (F.col("_n_open") <= 1) & (F.col("_n_snap") <= 1)
    is_open = (F.col("_src") == "h") & (F.col("end_date") == prev)
    lead = is_open | ((F.col("_src") == "s") & (F.col("_n_open") == 0))
    has_s = F.col("_n_snap") == 1
    same = F.col(c0).eqNullSafe(F.col("_snap.c0")) & F.col(c1).eqNullSafe(F.col("_snap.c1"))
    kind = (F.when(is_open & has_s & same, "unchanged").when(is_open & has_s, "changed")
             .when(is_open, "absent").otherwise("new"))
    return u.where(ok & lead).select(
        key, kind.alias("kind"),
        F.when(is_open, F.col(c0)).alias("old_class"), F.when(is_open, F.col(c1)).alias("old_active"),
        F.when(is_open, F.col("start_date")).cast("int").alias("old_start"),
        F.col("_snap.c0").alias("new_class"), F.col("_snap.c1").alias("new_active"))


def scd2_increment_literal(history: DataFrame, snapshot: DataFrame, period: int,
                           spec: ScdSpec = DEFAULT) -> DataFrame:
    """The plain increment: every stored row re-read and restamped, plus
    extended, split and new rows from plain-equality comparisons.

    A pair whose comparison meets a NULL is neither unchanged nor changed and
    gives no row, as plain SQL equality does.
    """
    key = spec.key
    prev = period - 1
    c0, c1 = spec.tracked
    all_rows = history.select(key, c0, c1, "start_date", "end_date")
    open_rows = history.where((F.col("current_year") == prev) & (F.col("end_date") == prev)).select(
        key, F.col(c0).alias("o_c0"), F.col(c1).alias("o_c1"),
        F.col("start_date").alias("o_start"), F.col("end_date").alias("o_end"))
    snap = snapshot.where(F.col(spec.period) == period).select(
        key, F.col(c0).alias("s_c0"), F.col(c1).alias("s_c1"))
    pairs = open_rows.join(snap, key, "inner")
    same = (F.col("o_c0") == F.col("s_c0")) & (F.col("o_c1") == F.col("s_c1"))
    diff = (F.col("o_c0") != F.col("s_c0")) | (F.col("o_c1") != F.col("s_c1"))
    p = F.lit(period)
    rows = (F.when(same, F.array(_interval(F.col("o_c0"), F.col("o_c1"), F.col("o_start"), p)))
             .when(diff, F.array(_interval(F.col("o_c0"), F.col("o_c1"), F.col("o_start"), F.col("o_end")),
                                 _interval(F.col("s_c0"), F.col("s_c1"), p, p)))
             .otherwise(F.array().cast(INTERVALS)))
    from_pairs = pairs.select(key, F.inline(rows))
    new = snap.join(open_rows.select(key).distinct(), key, "left_anti").select(
        key, F.inline(F.array(_interval(F.col("s_c0"), F.col("s_c1"), p, p))))
    new_cols = [key, "quality_class", "is_active", "start_date", "end_date"]
    out = (all_rows.select(key, F.col(c0).alias("quality_class"), F.col(c1).alias("is_active"),
                           "start_date", "end_date")
           .unionByName(from_pairs.select(*new_cols))
           .unionByName(new.select(*new_cols)))
    return out.withColumn("current_year", F.lit(period).cast("int"))
