"""Join jobs between credit facts, stored snapshots, history and tiers.

The facts-to-snapshots join is offered four ways: a plain sort-merge join, a
salted join for a skewed actor key, a hot/cold split join, and a bucketed join
between stored tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from dimflow.operators import joins as jn
from dimflow.operators.history_checks import held_in_period, version_rows
from dimflow.plans.dimension import facts, history, states
from dimflow.session import join_path, work_dir
from dimflow.sources.tables import table

HOT_SHARE = 0.01


def _n_films() -> F.Column:
    return F.when(F.col("films").isNotNull(), F.size("films")).cast("int")


def _fact_side(spark: SparkSession, folder: str) -> DataFrame:
    return facts(spark, folder).select("actorid", "year", "filmid", "film", "rating")


def _state_side(spark: SparkSession, folder: str) -> DataFrame:
    return states(spark, folder).select(
        F.col("actorid").alias("s_actorid"), "current_year", F.col("filmid").alias("state_filmid"),
        "quality_class", "is_active", _n_films().alias("n_films"))


OUT = ["actorid", "year", "filmid", "film", "rating", "state_filmid", "quality_class", "is_active", "n_films"]


def _facts_states(l_df: DataFrame, r_df: DataFrame, strategy: str) -> DataFrame:
    cond = (l_df["actorid"] == r_df["s_actorid"]) & (l_df["year"] == r_df["current_year"])
    if strategy == "merge":
        return l_df.join(r_df.hint("merge"), cond, "inner").select(*OUT)
    return l_df.join(r_df, cond, "inner").select(*OUT)


def facts_states_merge_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every credit fact with every stored snapshot row of the same actor and
    year, as a sort-merge join of two large tables."""
    return _facts_states(_fact_side(spark, folder), _state_side(spark, folder), "merge")


FACTS_STATES_JOIN_SQL = """
SELECT f.actorid, f.year, f.filmid, f.film, f.rating, s.filmid AS state_filmid, s.quality_class,
       s.is_active, CAST(len(s.films) AS INTEGER) AS n_films
FROM actor_films f JOIN actor_states s ON f.actorid = s.actorid AND f.year = s.current_year
"""
FACTS_STATES_MERGE_JOIN_SQL = FACTS_STATES_JOIN_SQL
FACTS_SKEW_JOIN_SQL = FACTS_STATES_JOIN_SQL


def facts_skew_join(spark: SparkSession, folder: str) -> DataFrame:
    """The facts-to-snapshots join with hot actors salted over many tasks.

    Hot actors (at least 1% of fact rows, so at most 100 of them) are found
    first; their fact rows are spread over salt buckets and their snapshot
    rows replicated per bucket. Adaptive skew splitting stays on as well.
    """
    f = _fact_side(spark, folder)
    hot = jn.hot_keys(f, ["actorid"], HOT_SHARE)
    joined = jn.salted_join(f, _state_side(spark, folder),
                            [("actorid", "s_actorid"), ("year", "current_year")], hot, "actorid")
    return joined.select(*OUT)


def hot_key_split_join(spark: SparkSession, folder: str) -> DataFrame:
    """Facts-to-snapshots join with hot actors split off and joined on their own.

    The optimizer picks the join of the hot part by the size of its snapshot
    rows; the cold part is an ordinary sort-merge join. ``hot`` flags the rows of the hot part.
    """
    f = _fact_side(spark, folder)
    s = _state_side(spark, folder)
    hot = jn.hot_keys(f, ["actorid"], HOT_SHARE).select("actorid")
    f_hot, f_cold = jn.split_hot(f, hot, ["actorid"])
    s_hot = s.join(F.broadcast(hot.withColumnRenamed("actorid", "s_actorid")), "s_actorid", "left_semi")
    s_cold = s.join(F.broadcast(hot.withColumnRenamed("actorid", "s_actorid")), "s_actorid", "left_anti")
    cond_h = (f_hot["actorid"] == s_hot["s_actorid"]) & (f_hot["year"] == s_hot["current_year"])
    hot_part = f_hot.join(s_hot, cond_h, "inner").select(*OUT, F.lit(True).alias("hot"))
    cold_part = _facts_states(f_cold, s_cold, "merge").withColumn("hot", F.lit(False))
    return hot_part.unionByName(cold_part)


HOT_KEY_SPLIT_JOIN_SQL = """
WITH hot AS (SELECT actorid FROM actor_films GROUP BY actorid
             HAVING count(*) >= 0.01 * (SELECT count(*) FROM actor_films))
SELECT f.actorid, f.year, f.filmid, f.film, f.rating, s.filmid AS state_filmid, s.quality_class,
       s.is_active, CAST(len(s.films) AS INTEGER) AS n_films, f.actorid IN (SELECT actorid FROM hot) AS hot
FROM actor_films f JOIN actor_states s ON f.actorid = s.actorid AND f.year = s.current_year
"""


def state_tier_broadcast_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored snapshot row with its tier rank from the tier table,
    which has four rows and is broadcast."""
    s = states(spark, folder).select("actorid", "current_year", "quality_class")
    tiers = table(spark, folder, "quality_tiers").select(
        F.col("tier").alias("quality_class"), "tier_rank", "above_rating")
    j = jn.join_with(s, tiers, "quality_class", "left", strategy="broadcast")
    return j.select("actorid", "current_year", "quality_class", "tier_rank", "above_rating")


STATE_TIER_BROADCAST_JOIN_SQL = """
SELECT s.actorid, s.current_year, s.quality_class, t.tier_rank, t.above_rating
FROM actor_states s LEFT JOIN quality_tiers t ON s.quality_class = t.tier
"""


def states_history_bucket_join(spark: SparkSession, folder: str) -> DataFrame:
    """Stored 2021 snapshots joined with open rows of history version 2021 on
    actorid, both first stored as tables bucketed by actorid with equal bucket
    counts, so the join reads co-located buckets with no shuffle. There are as
    many buckets as the session has shuffle partitions."""
    base = work_dir(spark, "states_history_bucket_join")
    tag = uuid.uuid4().hex[:12]
    s = states(spark, folder).where(F.col("current_year") == 2021).select(
        "actorid", "quality_class", "is_active")
    h = history(spark, folder).where((F.col("current_year") == 2021) & (F.col("end_date") == 2021)).select(
        "actorid", F.col("quality_class").alias("hist_class"), F.col("is_active").alias("hist_active"),
        "start_date")
    sb = jn.write_bucketed(s, f"snap_2021_{tag}", ["actorid"], jn.shuffle_partitions(s), join_path(base, "snapshots"))
    hb = jn.write_bucketed(h, f"hist_open_2021_{tag}", ["actorid"], jn.shuffle_partitions(s), join_path(base, "history"))
    j = sb.join(hb, "actorid", "inner")
    agrees = F.col("quality_class").eqNullSafe(F.col("hist_class")) & F.col("is_active").eqNullSafe(F.col("hist_active"))
    return j.select("actorid", "quality_class", "is_active", "hist_class", "hist_active", "start_date",
                    agrees.alias("agrees"))


STATES_HISTORY_BUCKET_JOIN_SQL = """
SELECT s.actorid, s.quality_class, s.is_active, h.quality_class AS hist_class, h.is_active AS hist_active,
       h.start_date, (s.quality_class IS NOT DISTINCT FROM h.quality_class
                      AND s.is_active IS NOT DISTINCT FROM h.is_active) AS agrees
FROM actor_states s JOIN actor_history h ON s.actorid = h.actorid
WHERE s.current_year = 2021 AND h.current_year = 2021 AND h.end_date = 2021
"""


def credit_history_join(spark: SparkSession, folder: str, version: int = 2021) -> DataFrame:
    """Every credit with the class and activity that its actor held in its year."""
    credits = facts(spark, folder).select("actorid", "filmid", "film", "year", "rating")
    held = held_in_period(credits, version_rows(history(spark, folder), version))
    return held.withColumnRenamed("since", "class_since")


CREDIT_HISTORY_JOIN_SQL = """
WITH h AS (SELECT DISTINCT * FROM actor_history WHERE current_year = 2021),
y AS (SELECT DISTINCT actorid, year FROM actor_films),
c AS (SELECT y.actorid, y.year, count(*) AS covering, any_value(h.start_date) AS start_date,
             first({'q': h.quality_class, 'a': h.is_active}) AS held
      FROM y JOIN h ON h.actorid = y.actorid AND y.year BETWEEN h.start_date AND h.end_date GROUP BY ALL)
SELECT f.actorid, f.filmid, f.film, f.year, f.rating, coalesce(c.covering, 0) AS covering,
       CASE WHEN c.covering = 1 THEN c.held.q END AS quality_class, CASE WHEN c.covering = 1 THEN c.held.a END AS is_active,
       CASE WHEN c.covering = 1 THEN c.start_date END AS class_since
FROM actor_films f LEFT JOIN c ON c.actorid = f.actorid AND c.year = f.year
"""
