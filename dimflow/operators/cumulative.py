"""Cumulative yearly snapshots of entities with an accumulating item array.

A snapshot row holds an entity's state as of one period: its class (tier of
the period's mean rating, carried forward while inactive), an activity flag,
its first item ID, and every item so far, oldest period first.

* ``yearly_rollup`` — one row per entity and period (the set form of the
  one-item append, so several facts in a period give one snapshot row).
* ``snapshot_step`` — one corrected period step from the previous snapshot.
* ``snapshot_step_literal`` — the plain full-outer-join step with its
  row fan-out when an entity has several facts in a period.
* ``snapshot_range`` — every snapshot that repeated corrected steps would give,
  computed in one pass with window functions instead of one job per period.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, functions as F

from dimflow.functions.ratings import classify_rating, classify_sum, tenths
from dimflow.operators.joins import shuffle_partitions
from dimflow.operators.rows import flag_conflicts
from dimflow.schemas import FILMS, SNAPSHOT_COLUMNS


@dataclass(frozen=True)
class CumulativeSpec:
    """Column names of the facts and snapshots."""
    key: str = "actorid"
    period: str = "year"
    item_id: str = "filmid"
    title: str = "film"
    votes: str = "votes"
    rating: str = "rating"
    snapshot_period: str = "current_year"
    item_fields: tuple = field(default=("film", "votes", "rating", "filmid"))


DEFAULT = CumulativeSpec()
# Facts of one key and period that one task joins with the key's snapshot rows.
FACTS_A_TASK = 1000


def _item(spec: CumulativeSpec, sort_first: bool) -> Column:
    """The item struct; for sorting, the item ID leads."""
    if sort_first:
        return F.struct(F.col(spec.item_id).alias("s_id"), F.col(spec.title).alias("s_title"),
                        F.col(spec.votes).alias("s_votes"), F.col(spec.rating).alias("s_rating"))
    return F.struct(*[F.col(c) for c in spec.item_fields])


def _reorder_items(arr: Column) -> Column:
    """Sorted (id, title, votes, rating) structs back to the item layout."""
    return F.transform(arr, lambda x: F.struct(
        x["s_title"].alias("film"), x["s_votes"].alias("votes"),
        x["s_rating"].alias("rating"), x["s_id"].alias("filmid"))).cast(FILMS)


def yearly_rollup(facts: DataFrame, spec: CumulativeSpec = DEFAULT, films: bool = True) -> DataFrame:
    """One row per (key, period) with the period's titled items and rating sums.

    Columns: key, period, films (titled facts ordered by item ID, title, votes,
    rating, NULLs first, repeats kept), n_facts, n_titled, n_rated, sum_tenths,
    first_item (smallest titled item ID). Counts and sums aggregate partially
    before the shuffle. Without ``films`` no item array is built, and a key with
    very many facts costs each task one small row per period.
    """
    titled = F.col(spec.title).isNotNull()
    t = tenths(spec.rating)
    items = [_reorder_items(F.array_sort(F.collect_list(F.when(titled, _item(spec, True))))).alias("films")] if films else []
    return facts.groupBy(spec.key, spec.period).agg(
        *items,
        F.count(F.lit(1)).alias("n_facts"),
        F.count(F.when(titled, F.lit(1))).alias("n_titled"),
        F.count(F.when(titled & t.isNotNull(), F.lit(1))).alias("n_rated"),
        F.sum(F.when(titled, t)).alias("sum_tenths"),
        F.min(F.when(titled, F.col(spec.item_id))).alias("first_item"),
    )


def rollup_class() -> Column:
    """Tier of a rollup row, NULL when it has no titled fact."""
    return F.when(F.col("n_titled") > 0,
                  classify_sum(F.coalesce(F.col("sum_tenths"), F.lit(0)), F.col("n_rated")))


def rollup_mean() -> Column:
    """Exact mean rating of a rollup row as a double (correctly rounded)."""
    return F.when(F.col("n_rated") > 0,
                  F.col("sum_tenths").cast("double") / (F.col("n_rated").cast("double") * 10.0))


def _empty_films() -> Column:
    return F.array().cast(FILMS)


def flag_snapshot_conflicts(prev: DataFrame, spec: CumulativeSpec = DEFAULT) -> DataFrame:
    """Exact-distinct snapshot rows with ``_conflict`` set on keys that still
    have several rows in one period.

    The rows are clustered by key once; the distinct step and both windows
    reuse that partitioning, and so does a later join on the key.
    """
    key, per = spec.key, spec.snapshot_period
    rows = prev.select(*SNAPSHOT_COLUMNS).repartition(key).dropDuplicates()
    return flag_conflicts(rows, [key], [per])


def snapshot_step(prev: DataFrame, facts: DataFrame, period: int, spec: CumulativeSpec = DEFAULT,
                  unique_prev: bool = False) -> tuple[DataFrame, DataFrame]:
    """Corrected snapshot of ``period`` from the previous snapshot and this period's facts.

    ``prev`` holds snapshot rows (only those of ``period - 1`` are used);
    ``facts`` the facts (only those of ``period`` are used). Exact repeats of
    ``prev`` count once; keys with several ``prev`` rows are quarantined: they
    get no row and are returned as the second frame. One full outer join on
    the key, one-to-one because facts are rolled up per key first.

    With ``unique_prev`` the caller states that ``prev`` has one row per key and
    period, as every stored result of this step has. Rows are then not compared, so
    an item array of millions of items is not held several times over.
    """
    key = spec.key
    before = prev.where(F.col(spec.snapshot_period) == period - 1)
    flagged = before.withColumn("_conflict", F.lit(False)) if unique_prev else flag_snapshot_conflicts(before, spec)
    quarantined = flagged.where("_conflict").select(key).distinct()
    cur = yearly_rollup(facts.where(F.col(spec.period) == period), spec)
    p = flagged.select(key, "_conflict", F.col("filmid").alias("p_filmid"),
                       F.col("quality_class").alias("p_class"), F.col("films").alias("p_films"))
    c = cur.select(key, F.col("films").alias("c_films"), "n_titled", "n_rated", "sum_tenths", "first_item")
    j = p.join(c, key, "full").where(~F.coalesce(F.col("_conflict"), F.lit(False)))
    active = F.coalesce(F.col("n_titled"), F.lit(0)) > 0
    cls = F.when(active, classify_sum(F.coalesce(F.col("sum_tenths"), F.lit(0)), F.col("n_rated"))) \
           .otherwise(F.col("p_class"))
    out = j.select(
        F.col(key),
        F.coalesce(F.col("p_filmid"), F.col("first_item")).alias("filmid"),
        F.lit(period).cast("int").alias("current_year"),
        cls.alias("quality_class"),
        F.concat(F.coalesce(F.col("p_films"), _empty_films()),
                 F.coalesce(F.col("c_films"), _empty_films())).alias("films"),
        active.alias("is_active"),
    )
    return out, quarantined


def snapshot_step_literal(prev: DataFrame, facts: DataFrame, period: int,
                          spec: CumulativeSpec = DEFAULT) -> DataFrame:
    """The uncorrected step: full outer join of snapshot rows and fact rows on the key.

    Every (prev row, fact) pair of a key gives one row, classified by that
    fact's rating alone; the old item ID wins. Repeats on either side multiply.

    A key's facts times its items so far can be far more than the input. So facts are
    the side that a task reads row by row, and those of a key with more than
    ``FACTS_A_TASK`` are dealt over several tasks, each with a copy of the key's rows.
    """
    key = spec.key
    p = prev.where(F.col(spec.snapshot_period) == period - 1).select(
        key, F.col("filmid").alias("p_filmid"), F.col("quality_class").alias("p_class"),
        F.col("films").alias("p_films"))
    f = facts.where(F.col(spec.period) == period).select(
        key, F.col(spec.item_id).alias("f_filmid"), F.col(spec.title).alias("f_film"),
        F.col(spec.votes).alias("f_votes"), F.col(spec.rating).alias("f_rating"),
        F.lit(True).alias("f_present"))
    many = f.groupBy(key).count().where(F.col("count") > FACTS_A_TASK)
    shares = F.broadcast(many.select(key, F.ceil(F.col("count") / FACTS_A_TASK).cast("int").alias("_shares")))
    share = F.coalesce(F.pmod(F.xxhash64(*f.columns), "_shares").cast("int"), F.lit(0))
    dealt = f.join(shares, key, "left").withColumn("_share", share).drop("_shares")
    copies = p.join(shares, key, "left").withColumn(
        "_share", F.explode(F.sequence(F.lit(0), F.coalesce("_shares", F.lit(1)) - 1))).drop("_shares")
    without_facts = p.join(f.select(key), key, "left_anti")
    # A fixed number of tasks: by the size of its input, the join would get few.
    dealt, copies = (side.repartition(shuffle_partitions(p), key, "_share") for side in (dealt, copies))
    j = dealt.join(copies, [key, "_share"], "left").unionByName(without_facts, allowMissingColumns=True)
    active = F.coalesce(F.col("f_present") & F.col("f_film").isNotNull(), F.lit(False))
    item = F.struct(F.col("f_film").alias("film"), F.col("f_votes").alias("votes"),
                    F.col("f_rating").alias("rating"), F.col("f_filmid").alias("filmid"))
    return j.select(
        F.col(key),
        F.coalesce(F.col("p_filmid"), F.col("f_filmid")).alias("filmid"),
        F.lit(period).cast("int").alias("current_year"),
        F.when(active, classify_rating(F.col("f_rating"))).otherwise(F.col("p_class")).alias("quality_class"),
        F.concat(F.coalesce(F.col("p_films"), _empty_films()),
                 F.when(active, F.array(item).cast(FILMS)).otherwise(_empty_films())).alias("films"),
        active.alias("is_active"),
    )


def snapshot_range(facts: DataFrame, first: int, last: int,
                   spec: CumulativeSpec = DEFAULT, films: bool = True) -> DataFrame:
    """All corrected snapshots from ``first`` to ``last`` starting from nothing.

    Equal to applying ``snapshot_step`` once per period in order. Plan: one
    roll-up per (key, period), one window per key ordered by period that
    carries the class, first item and accumulated items, then each roll-up row
    is expanded over the periods up to the key's next fact period (those
    periods are inactive copies). One row per key and period from the key's
    first fact period through ``last``. Without ``films`` the rows hold only how
    many items there are so far, in ``n_films``.
    """
    key, per = spec.key, spec.period
    facts = facts.where(F.col(per).between(first, last))
    r = yearly_rollup(facts, spec, films)
    w = Window.partitionBy(key).orderBy(per)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    active = F.col("n_titled") > 0
    staged = r.select(
        key, per, active.alias("_active"),
        F.last(rollup_class(), ignorenulls=True).over(upto).alias("quality_class"),
        F.first(F.col("first_item"), ignorenulls=True).over(upto).alias("filmid"),
        (F.flatten(F.collect_list("films").over(upto)).alias("films") if films
         else F.sum("n_titled").over(upto).alias("n_films")),
        (F.coalesce(F.lead(per).over(w) - 1, F.lit(last))).alias("_until"),
    )
    expanded = staged.select(
        "*", F.explode(F.sequence(F.col(per), F.col("_until"))).alias("current_year"))
    return expanded.select(
        F.col(key),
        F.col("filmid"),
        F.col("current_year").cast("int").alias("current_year"),
        F.col("quality_class"),
        F.col("films").cast(FILMS).alias("films") if films else F.col("n_films"),
        (F.col("_active") & (F.col("current_year") == F.col(per))).alias("is_active"),
    )
