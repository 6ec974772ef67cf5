"""History checks, data audits and approximate summaries over the actor tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from dimflow.operators import audits, history_checks as hc, sketches
from dimflow.operators.joins import hot_keys
from dimflow.plans.dimension import ACTOR_HISTORY_BACKFILL_SQL, facts, history, states
from dimflow.session import join_path, work_dir

VERSION = 2021


def history_open_closed_split(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of stored history version 2021 labelled open, closed or invalid."""
    return hc.open_closed_split(history(spark, folder), VERSION)


HISTORY_OPEN_CLOSED_SPLIT_SQL = """
SELECT *, CASE WHEN start_date > end_date OR end_date > 2021 THEN 'invalid'
               WHEN end_date = 2021 THEN 'open' ELSE 'closed' END AS state
FROM actor_history WHERE current_year = 2021
"""


def history_as_of_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each actor's class and activity in every year covered by version 2021."""
    return hc.as_of_lookup(history(spark, folder), VERSION)


HISTORY_AS_OF_LOOKUP_SQL = """
WITH d AS (SELECT DISTINCT * FROM actor_history WHERE current_year = 2021),
y AS (SELECT d.*, CAST(g.y AS INTEGER) AS year FROM d, generate_series(d.start_date, d.end_date) g(y))
SELECT actorid, year,
       CASE WHEN count(*) = 1 THEN any_value(quality_class) END AS quality_class,
       CASE WHEN count(*) = 1 THEN any_value(is_active) END AS is_active,
       count(*) AS covering
FROM y GROUP BY actorid, year
"""


def class_transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often actors move between classes across consecutive intervals of version 2021."""
    return hc.transition_counts(history(spark, folder), VERSION)


CLASS_TRANSITION_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM actor_history WHERE current_year = 2021),
p AS (SELECT actorid, quality_class AS to_class,
             lag(quality_class) OVER w AS from_class, row_number() OVER w AS rn
      FROM d WINDOW w AS (PARTITION BY actorid ORDER BY start_date NULLS FIRST, end_date NULLS FIRST,
                          quality_class NULLS FIRST, is_active NULLS FIRST))
SELECT from_class, to_class, count(*) AS transitions, count(DISTINCT actorid) AS actors
FROM p WHERE rn > 1 GROUP BY from_class, to_class
"""


def history_interval_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Actors of version 2021 with repeats, overlaps, reversed bounds, unmerged
    runs or several open rows."""
    return hc.interval_audit(history(spark, folder), VERSION)


HISTORY_INTERVAL_AUDIT_SQL = """
WITH r AS (SELECT * FROM actor_history WHERE current_year = 2021),
d AS (SELECT *, row_number() OVER () AS rid FROM (SELECT DISTINCT * FROM r)),
rep AS (SELECT actorid, sum(c - 1) AS repeated FROM (SELECT *, count(*) AS c FROM r GROUP BY ALL) GROUP BY actorid),
ov AS (SELECT a.actorid, count(*) AS "overlaps" FROM d a JOIN d b ON a.actorid = b.actorid AND a.rid < b.rid
       AND a.start_date <= a.end_date AND b.start_date <= b.end_date
       AND greatest(a.start_date, b.start_date) <= least(a.end_date, b.end_date)
       GROUP BY a.actorid),
tc AS (SELECT a.actorid, count(*) AS touching FROM d a JOIN d b ON a.actorid = b.actorid
       AND a.end_date + 1 = b.start_date
       AND a.quality_class IS NOT DISTINCT FROM b.quality_class AND a.is_active IS NOT DISTINCT FROM b.is_active
       AND a.rid <> b.rid
       GROUP BY a.actorid),
s AS (SELECT actorid, count(*) FILTER (WHERE start_date > end_date) AS reversed,
             count(*) FILTER (WHERE end_date = 2021) AS open_rows FROM d GROUP BY actorid),
a AS (SELECT s.actorid, coalesce(rep.repeated, 0) AS repeated, coalesce(ov."overlaps", 0) AS "overlaps",
             s.reversed, coalesce(tc.touching, 0) AS touching, s.open_rows
      FROM s LEFT JOIN rep USING (actorid) LEFT JOIN ov USING (actorid) LEFT JOIN tc USING (actorid))
SELECT actorid, CAST(repeated AS BIGINT) AS repeated, CAST("overlaps" AS BIGINT) AS "overlaps",
       CAST(reversed AS BIGINT) AS reversed, CAST(touching AS BIGINT) AS touching,
       CAST(open_rows AS BIGINT) AS open_rows
FROM a WHERE repeated > 0 OR "overlaps" > 0 OR reversed > 0 OR touching > 0 OR open_rows > 1
"""


def history_snapshot_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Stored version 2021 against a fresh backfill of the stored snapshots, per actor."""
    return hc.reconcile(history(spark, folder), states(spark, folder), VERSION)


def snapshot_constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Declared-constraint checks over the stored snapshots; violating rows are
    written to a quarantine table tagged with their check."""
    s = states(spark, folder)
    bad = audits.constraint_violations(s)
    bad.write.mode("overwrite").parquet(join_path(work_dir(spark, "snapshot_constraint_audit"), "quarantine"))
    return audits.constraint_audit(s)


SNAPSHOT_CONSTRAINT_AUDIT_SQL = """
WITH s AS (SELECT * FROM actor_states),
dk AS (SELECT count(*) AS k, coalesce(sum(c), 0) AS r FROM (SELECT count(*) AS c FROM s
       WHERE actorid IS NOT NULL AND filmid IS NOT NULL AND current_year IS NOT NULL
       GROUP BY actorid, filmid, current_year HAVING count(*) > 1)),
da AS (SELECT count(*) AS k, coalesce(sum(c), 0) AS r FROM (SELECT count(*) AS c FROM s
       WHERE actorid IS NOT NULL AND current_year IS NOT NULL
       GROUP BY actorid, current_year HAVING count(*) > 1))
SELECT 'null_key' AS "check",
       count(*) FILTER (WHERE actorid IS NULL OR filmid IS NULL OR current_year IS NULL) AS n_rows,
       count(DISTINCT actorid) FILTER (WHERE actorid IS NULL OR filmid IS NULL OR current_year IS NULL) AS n_keys
FROM s
UNION ALL SELECT 'duplicate_key', r, k FROM dk
UNION ALL SELECT 'duplicate_actor_year', r, k FROM da
UNION ALL SELECT 'bad_class',
       count(*) FILTER (WHERE quality_class IS NOT NULL AND quality_class NOT IN ('bad', 'average', 'good', 'star')),
       count(DISTINCT actorid) FILTER (WHERE quality_class IS NOT NULL
                                       AND quality_class NOT IN ('bad', 'average', 'good', 'star'))
FROM s
UNION ALL SELECT 'null_class', count(*) FILTER (WHERE quality_class IS NULL),
       count(DISTINCT actorid) FILTER (WHERE quality_class IS NULL) FROM s
UNION ALL SELECT 'null_active', count(*) FILTER (WHERE is_active IS NULL),
       count(DISTINCT actorid) FILTER (WHERE is_active IS NULL) FROM s
"""


def facts_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per-year profile of the credit facts: gaps, repeats, conflicts and actor skew."""
    return audits.facts_profile(facts(spark, folder))


FACTS_QUALITY_AUDIT_SQL = """
WITH f AS (SELECT * FROM actor_films),
b AS (SELECT year, count(*) AS rows, count(*) FILTER (WHERE film IS NULL) AS untitled,
             count(*) FILTER (WHERE rating IS NULL) AS unrated, count(DISTINCT actorid) AS actors
      FROM f GROUP BY year),
r AS (SELECT year, sum(c - 1) AS repeated FROM (SELECT *, count(*) AS c FROM f GROUP BY ALL) GROUP BY year),
c AS (SELECT year, count(*) FILTER (WHERE nf > 1 OR nv > 1 OR nr > 1) AS conflicting_films
      FROM (SELECT year, filmid, count(DISTINCT film) nf, count(DISTINCT votes) nv, count(DISTINCT rating) nr
            FROM f GROUP BY year, filmid) GROUP BY year),
t AS (SELECT year, max(n) AS top FROM (SELECT year, actorid, count(*) AS n FROM f GROUP BY year, actorid)
      GROUP BY year)
SELECT b.year, b.rows, b.untitled, b.unrated, CAST(r.repeated AS BIGINT) AS repeated,
       c.conflicting_films, b.actors, t.top / b.rows AS top_actor_share
FROM b JOIN r USING (year) JOIN c USING (year) JOIN t USING (year)
"""


def hot_actor_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Actors holding at least one percent of all credit fact rows."""
    return hot_keys(facts(spark, folder), ["actorid"], 0.01)


HOT_ACTOR_KEYS_SQL = """
SELECT actorid, count(*) AS rows, count(*) / (SELECT count(*) FROM actor_films) AS share
FROM actor_films GROUP BY actorid
HAVING count(*) >= 0.01 * (SELECT count(*) FROM actor_films)
"""


def hot_actor_keys_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate heavy hitters (at least 5% of rows) in one bounded-memory pass."""
    return sketches.heavy_hitters(facts(spark, folder), "actorid", min_share=0.05, max_error=0.01)


def rating_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of credit ratings per year."""
    q = sketches.approx_quantiles(facts(spark, folder), "year", "rating")
    return q.select("year", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


HISTORY_SNAPSHOT_RECONCILE_SQL = """
WITH d AS (SELECT DISTINCT * FROM actor_states WHERE current_year <= 2021),
bad AS (SELECT DISTINCT actorid FROM d GROUP BY actorid, current_year HAVING count(*) > 1),
ex AS (SELECT actorid, quality_class, is_active, start_date, end_date FROM (
""" + ACTOR_HISTORY_BACKFILL_SQL + """
)),
st AS (SELECT DISTINCT actorid, quality_class, is_active, start_date, end_date
       FROM actor_history WHERE current_year = 2021),
j AS (SELECT coalesce(st.actorid, ex.actorid) AS a, st.actorid IS NOT NULL AS ins, ex.actorid IS NOT NULL AS inx
      FROM st FULL JOIN ex ON st.actorid = ex.actorid AND st.start_date = ex.start_date
       AND st.end_date = ex.end_date AND st.quality_class IS NOT DISTINCT FROM ex.quality_class
       AND st.is_active IS NOT DISTINCT FROM ex.is_active),
per AS (SELECT a, count(*) FILTER (WHERE ins) AS ns, count(*) FILTER (WHERE inx) AS nx,
               count(*) FILTER (WHERE ins AND NOT inx) AS os, count(*) FILTER (WHERE inx AND NOT ins) AS ox
        FROM j GROUP BY a)
SELECT coalesce(per.a, bad.actorid) AS actorid,
       CASE WHEN bad.actorid IS NOT NULL THEN 'quarantined' WHEN coalesce(ns, 0) = 0 THEN 'missing_stored'
            WHEN nx = 0 THEN 'missing_expected' WHEN os = 0 AND ox = 0 THEN 'match' ELSE 'differ' END AS status,
       coalesce(os, 0) AS only_stored, coalesce(ox, 0) AS only_expected
FROM per FULL JOIN bad ON per.a = bad.actorid
"""
