"""Actor dimension jobs: tiers, roll-ups, snapshots and type-2 history.

Tables read: ``actor_films`` (credit facts), ``actor_states`` (stored yearly
snapshots), ``actor_history`` (stored history versions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from dimflow.functions.ratings import classify_rating, tier_rank
from dimflow.operators import cumulative as cu
from dimflow.operators import scd
from dimflow.schemas import FILMS, HISTORY_COLUMNS, SNAPSHOT_COLUMNS
from dimflow.session import join_path, work_dir
from dimflow.sources.tables import read_partitioned, store_partition, store_partitions, table

FIRST_YEAR, LAST_YEAR = 2000, 2023
# History files are written ordered by entity, then interval start.
HISTORY_ORDER = ["actorid", "start_date"]
SNAPSHOT_TYPES = {"current_year": "int", "films": FILMS}
HISTORY_TYPES = {"current_year": "int"}


def facts(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "actor_films")


def states(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "actor_states")


def history(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "actor_history")


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, SNAPSHOT_COLUMNS, SNAPSHOT_TYPES)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, HISTORY_COLUMNS, HISTORY_TYPES)


# ---------------------------------------------------------------- tiers, roll-up

def film_quality_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Every credit fact with the tier of its own rating and the tier's rank."""
    f = facts(spark, folder)
    tier = classify_rating(F.col("rating"))
    return f.select("actorid", "filmid", "year", "rating", tier.alias("tier"),
                    tier_rank(tier).alias("tier_rank"))


FILM_QUALITY_TIERS_SQL = """
SELECT actorid, filmid, year, rating,
       CASE WHEN round(rating * 10) > 80 THEN 'star' WHEN round(rating * 10) > 70 THEN 'good'
            WHEN round(rating * 10) > 60 THEN 'average' ELSE 'bad' END AS tier,
       CASE WHEN round(rating * 10) > 80 THEN 4 WHEN round(rating * 10) > 70 THEN 3
            WHEN round(rating * 10) > 60 THEN 2 ELSE 1 END AS tier_rank
FROM actor_films
"""


def yearly_film_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per actor and year: titled films, counts, exact mean rating and class."""
    r = cu.yearly_rollup(facts(spark, folder))
    return r.select(
        "actorid", "year", "films", "n_facts", "n_titled", "n_rated",
        cu.rollup_mean().alias("mean_rating"), cu.rollup_class().alias("quality_class"))


YEARLY_FILM_ROLLUP_SQL = """
SELECT actorid, year,
       coalesce(list({'film': film, 'votes': votes, 'rating': rating, 'filmid': filmid}
                     ORDER BY filmid NULLS FIRST, film NULLS FIRST, votes NULLS FIRST, rating NULLS FIRST)
                FILTER (WHERE film IS NOT NULL), []) AS films,
       count(*) AS n_facts,
       count(*) FILTER (WHERE film IS NOT NULL) AS n_titled,
       count(rating) FILTER (WHERE film IS NOT NULL) AS n_rated,
       sum(round(rating * 10)) FILTER (WHERE film IS NOT NULL)
         / (10.0 * count(rating) FILTER (WHERE film IS NOT NULL)) AS mean_rating,
       CASE WHEN count(*) FILTER (WHERE film IS NOT NULL) = 0 THEN NULL
            WHEN coalesce(sum(round(rating * 10)) FILTER (WHERE film IS NOT NULL), 0)
                 > 80 * count(rating) FILTER (WHERE film IS NOT NULL)
                 AND count(rating) FILTER (WHERE film IS NOT NULL) > 0 THEN 'star'
            WHEN coalesce(sum(round(rating * 10)) FILTER (WHERE film IS NOT NULL), 0)
                 > 70 * count(rating) FILTER (WHERE film IS NOT NULL)
                 AND count(rating) FILTER (WHERE film IS NOT NULL) > 0 THEN 'good'
            WHEN coalesce(sum(round(rating * 10)) FILTER (WHERE film IS NOT NULL), 0)
                 > 60 * count(rating) FILTER (WHERE film IS NOT NULL)
                 AND count(rating) FILTER (WHERE film IS NOT NULL) > 0 THEN 'average'
            ELSE 'bad' END AS quality_class
FROM actor_films GROUP BY actorid, year
"""


# ---------------------------------------------------------------- snapshots

def actor_snapshot_step(spark: SparkSession, folder: str, period: int = 2016) -> DataFrame:
    """Corrected snapshot of ``period`` from the stored snapshot of the year
    before and this year's facts, stored as partition ``current_year=period``.

    Actors with several stored rows for the year before are quarantined to a
    side table and get no row.
    """
    out, quarantined = cu.snapshot_step(states(spark, folder), facts(spark, folder), period)
    base = work_dir(spark, "actor_snapshot_step")
    snaps = join_path(base, "snapshots")
    store_partition(out, snaps, "current_year", period)
    quarantined.write.mode("overwrite").parquet(join_path(base, "quarantine"))
    return read_snapshots(spark, snaps)


def actor_snapshot_step_literal(spark: SparkSession, folder: str, period: int = 2016) -> DataFrame:
    """The uncorrected step from ``period - 1`` to ``period``, row fan-out included."""
    return cu.snapshot_step_literal(states(spark, folder), facts(spark, folder), period)


ACTOR_SNAPSHOT_STEP_LITERAL_SQL = """
WITH p AS (SELECT * FROM actor_states WHERE current_year = 2015),
     f AS (SELECT *, true AS present FROM actor_films WHERE year = 2016)
SELECT coalesce(p.actorid, f.actorid) AS actorid,
       coalesce(p.filmid, f.filmid) AS filmid,
       2016 AS current_year,
       CASE WHEN coalesce(f.present AND f.film IS NOT NULL, false) THEN
              CASE WHEN round(f.rating * 10) > 80 THEN 'star' WHEN round(f.rating * 10) > 70 THEN 'good'
                   WHEN round(f.rating * 10) > 60 THEN 'average' ELSE 'bad' END
            ELSE p.quality_class END AS quality_class,
       list_concat(coalesce(p.films, []),
                   CASE WHEN coalesce(f.present AND f.film IS NOT NULL, false)
                        THEN [{'film': f.film, 'votes': f.votes, 'rating': f.rating, 'filmid': f.filmid}]
                        ELSE [] END) AS films,
       coalesce(f.present AND f.film IS NOT NULL, false) AS is_active
FROM p FULL OUTER JOIN f ON p.actorid = f.actorid
"""


def snapshot_range_stored(spark: SparkSession, folder: str, first: int = FIRST_YEAR,
                          last: int = LAST_YEAR) -> str:
    """Build every snapshot from ``first`` to ``last`` and store one partition
    per year; returns the table path."""
    snaps = join_path(work_dir(spark, "actor_snapshot_range"), "snapshots")
    store_partitions(cu.snapshot_range(facts(spark, folder), first, last), snaps, "current_year")
    return snaps


def actor_snapshot_range(spark: SparkSession, folder: str) -> DataFrame:
    """Every yearly snapshot 2000–2023 from the credit facts alone, as repeated
    corrected steps would build them; stored one partition per year."""
    return read_snapshots(spark, snapshot_range_stored(spark, folder))


def snapshot_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Actors and films per year, class and activity in the built snapshots."""
    s = cu.snapshot_range(facts(spark, folder), FIRST_YEAR, LAST_YEAR, films=False)
    return (s.groupBy("current_year", "quality_class", "is_active")
             .agg(F.count(F.lit(1)).alias("actors"), F.sum("n_films").cast("long").alias("films_total")))


def snapshot_films_unnest(spark: SparkSession, folder: str) -> DataFrame:
    """Stored snapshot film arrays flattened to one row per element and position."""
    s = states(spark, folder)
    return s.select("actorid", "current_year", "quality_class", "is_active",
                    F.posexplode("films").alias("pos", "item")).select(
        "actorid", "current_year", "quality_class", "is_active", F.col("pos").cast("int"),
        F.col("item.film").alias("film"), F.col("item.votes").alias("votes"),
        F.col("item.rating").alias("rating"), F.col("item.filmid").alias("item_filmid"))


SNAPSHOT_FILMS_UNNEST_SQL = """
SELECT actorid, current_year, quality_class, is_active, CAST(u.pos - 1 AS INTEGER) AS pos,
       u.item.film AS film, u.item.votes AS votes, u.item.rating AS rating, u.item.filmid AS item_filmid
FROM actor_states, LATERAL (SELECT unnest(films) AS item, generate_subscripts(films, 1) AS pos) u
"""


# ---------------------------------------------------------------- history

def class_change_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Change flags and streak numbers over the stored snapshots."""
    s = scd.change_streaks(states(spark, folder))
    return s.select("actorid", "current_year", "quality_class", "is_active",
                    F.col("prev_year").cast("int"), "changed", "streak")


def actor_history_backfill(spark: SparkSession, folder: str, as_of: int = 2021) -> DataFrame:
    """Corrected type-2 history as of ``as_of`` from the stored snapshots,
    stored as version partition ``current_year=as_of``; conflicting actors go
    to a quarantine table."""
    hist, quarantined = scd.scd2_backfill(states(spark, folder), as_of)
    base = work_dir(spark, "actor_history_backfill")
    path = join_path(base, "history")
    store_partition(hist, path, "current_year", as_of, sort_by=HISTORY_ORDER)
    quarantined.write.mode("overwrite").parquet(join_path(base, "quarantine"))
    return read_history(spark, path)


def actor_history_backfill_literal(spark: SparkSession, folder: str, as_of: int = 2021) -> DataFrame:
    """The plain backfill: class-only streaks, NULL runs split, gaps bridged,
    later years included."""
    return scd.scd2_backfill_literal(states(spark, folder), as_of)


def actor_history_from_facts(spark: SparkSession, folder: str, last: int = LAST_YEAR) -> DataFrame:
    """Snapshots 2000..``last`` from the facts alone (one partition per year)
    and the corrected history as of ``last`` (version partition ``last``)."""
    snaps = snapshot_range_stored(spark, folder, FIRST_YEAR, last)
    # Built snapshots have one row per actor and year, so their films need no comparison.
    hist, _ = scd.scd2_backfill(read_snapshots(spark, snaps).drop("films"), last, unique=True)
    path = join_path(work_dir(spark, "actor_history_from_facts"), "history")
    store_partition(hist, path, "current_year", last, sort_by=HISTORY_ORDER)
    return read_history(spark, path)


def actor_history_increment(spark: SparkSession, folder: str, period: int = 2022) -> DataFrame:
    """History version ``period`` from stored version ``period - 1`` and the
    snapshot of ``period``, stored as its own version partition."""
    h = history(spark, folder).where(F.col("current_year") == period - 1)
    out, quarantined = scd.scd2_increment(h, states(spark, folder), period)
    base = work_dir(spark, "actor_history_increment")
    path = join_path(base, "history")
    store_partition(out, path, "current_year", period, sort_by=HISTORY_ORDER)
    quarantined.write.mode("overwrite").parquet(join_path(base, "quarantine"))
    return read_history(spark, path)


def actor_history_increment_literal(spark: SparkSession, folder: str, period: int = 2022) -> DataFrame:
    """The plain increment over every stored history row."""
    return scd.scd2_increment_literal(history(spark, folder), states(spark, folder), period)


ACTOR_HISTORY_INCREMENT_LITERAL_SQL = """
WITH o AS (SELECT * FROM actor_history WHERE current_year = 2021 AND end_date = 2021),
     s AS (SELECT * FROM actor_states WHERE current_year = 2022)
SELECT actorid, quality_class, is_active, start_date, end_date, 2022 AS current_year FROM actor_history
UNION ALL
SELECT o.actorid, o.quality_class, o.is_active, o.start_date, 2022, 2022
FROM o JOIN s ON o.actorid = s.actorid
WHERE o.quality_class = s.quality_class AND o.is_active = s.is_active
UNION ALL
SELECT o.actorid, o.quality_class, o.is_active, o.start_date, o.end_date, 2022
FROM o JOIN s ON o.actorid = s.actorid
WHERE o.quality_class <> s.quality_class OR o.is_active <> s.is_active
UNION ALL
SELECT s.actorid, s.quality_class, s.is_active, 2022, 2022, 2022
FROM o JOIN s ON o.actorid = s.actorid
WHERE o.quality_class <> s.quality_class OR o.is_active <> s.is_active
UNION ALL
SELECT s.actorid, s.quality_class, s.is_active, 2022, 2022, 2022
FROM s WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.actorid = s.actorid)
"""


def history_change_kinds(spark: SparkSession, folder: str, period: int = 2022) -> DataFrame:
    """Each actor of the increment to ``period``: unchanged, changed, new or absent."""
    h = history(spark, folder).where(F.col("current_year") == period - 1)
    return scd.change_kinds(h, states(spark, folder), period)


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Snapshots 2000..2023 stated directly: each (actor, year) gathers every roll-up
# row of the same actor up to that year.
_SNAPSHOT_RANGE_CTE = """
f AS (SELECT * FROM actor_films WHERE year BETWEEN 2000 AND 2023),
r AS (SELECT actorid, year,
        coalesce(list({'film': film, 'votes': votes, 'rating': rating, 'filmid': filmid}
                      ORDER BY filmid NULLS FIRST, film NULLS FIRST, votes NULLS FIRST, rating NULLS FIRST)
                 FILTER (WHERE film IS NOT NULL), []) AS films,
        count(*) FILTER (WHERE film IS NOT NULL) AS nt,
        count(rating) FILTER (WHERE film IS NOT NULL) AS nr,
        sum(round(rating * 10)) FILTER (WHERE film IS NOT NULL) AS st,
        min(filmid) FILTER (WHERE film IS NOT NULL) AS fi
      FROM f GROUP BY actorid, year),
c AS (SELECT *, CASE WHEN nt = 0 THEN NULL
                     WHEN nr > 0 AND st > 80 * nr THEN 'star' WHEN nr > 0 AND st > 70 * nr THEN 'good'
                     WHEN nr > 0 AND st > 60 * nr THEN 'average' ELSE 'bad' END AS cls FROM r),
grid AS (SELECT actorid, unnest(generate_series(fy, 2023)) AS y
         FROM (SELECT actorid, min(year) AS fy FROM r GROUP BY actorid)),
snap AS (
  SELECT g.actorid,
         arg_min(c.fi, c.year) FILTER (WHERE c.nt > 0) AS filmid,
         CAST(g.y AS INTEGER) AS current_year,
         arg_max(c.cls, c.year) FILTER (WHERE c.nt > 0) AS quality_class,
         flatten(list(c.films ORDER BY c.year)) AS films,
         coalesce(bool_or(c.year = g.y AND c.nt > 0), false) AS is_active
  FROM grid g JOIN c ON c.actorid = g.actorid AND c.year <= g.y
  GROUP BY g.actorid, g.y)
"""

ACTOR_SNAPSHOT_RANGE_SQL = "WITH " + _SNAPSHOT_RANGE_CTE + """
SELECT actorid, filmid, current_year, quality_class, films, is_active FROM snap
"""

SNAPSHOT_CLASS_COUNTS_SQL = "WITH " + _SNAPSHOT_RANGE_CTE + """
SELECT current_year, quality_class, is_active, count(*) AS actors, sum(len(films)) AS films_total
FROM snap GROUP BY ALL
"""

# Gaps-and-islands over distinct rows of actors with one row per year.
_BACKFILL_TAIL = """
m AS (SELECT *, lag(current_year) OVER w AS py, lag(quality_class) OVER w AS pc, lag(is_active) OVER w AS pa
      FROM g WINDOW w AS (PARTITION BY actorid ORDER BY current_year)),
s AS (SELECT *, sum(CASE WHEN py IS NULL OR current_year <> py + 1 OR pc IS DISTINCT FROM quality_class
                          OR pa IS DISTINCT FROM is_active THEN 1 ELSE 0 END)
                 OVER (PARTITION BY actorid ORDER BY current_year ROWS UNBOUNDED PRECEDING) AS st FROM m)
SELECT actorid, quality_class, is_active, CAST(min(current_year) AS INTEGER) AS start_date,
       CAST(max(current_year) AS INTEGER) AS end_date, CAST({as_of} AS INTEGER) AS current_year
FROM s GROUP BY actorid, st, quality_class, is_active
"""

ACTOR_HISTORY_BACKFILL_SQL = """
WITH d AS (SELECT DISTINCT * FROM actor_states WHERE current_year <= 2021),
bad AS (SELECT actorid FROM d GROUP BY actorid, current_year HAVING count(*) > 1),
g AS (SELECT actorid, current_year, quality_class, is_active FROM d
      WHERE actorid NOT IN (SELECT actorid FROM bad)),
""" + _BACKFILL_TAIL.format(as_of=2021)

ACTOR_HISTORY_FROM_FACTS_SQL = "WITH " + _SNAPSHOT_RANGE_CTE + """,
g AS (SELECT actorid, current_year, quality_class, is_active FROM snap),
""" + _BACKFILL_TAIL.format(as_of=2023)

CLASS_CHANGE_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT * FROM actor_states),
bad AS (SELECT actorid FROM d GROUP BY actorid, current_year HAVING count(*) > 1),
g AS (SELECT actorid, current_year, quality_class, is_active FROM d
      WHERE actorid NOT IN (SELECT actorid FROM bad)),
m AS (SELECT *, lag(current_year) OVER w AS py, lag(quality_class) OVER w AS pc, lag(is_active) OVER w AS pa
      FROM g WINDOW w AS (PARTITION BY actorid ORDER BY current_year)),
x AS (SELECT *, (py IS NULL OR current_year <> py + 1 OR pc IS DISTINCT FROM quality_class
                 OR pa IS DISTINCT FROM is_active) AS changed FROM m)
SELECT actorid, current_year, quality_class, is_active, CAST(py AS INTEGER) AS prev_year, changed,
       CAST(sum(CASE WHEN changed THEN 1 ELSE 0 END)
            OVER (PARTITION BY actorid ORDER BY current_year ROWS UNBOUNDED PRECEDING) AS INTEGER) AS streak
FROM x
"""

ACTOR_HISTORY_INCREMENT_SQL = """
WITH h AS (SELECT DISTINCT actorid, quality_class, is_active, start_date, end_date
           FROM actor_history WHERE current_year = 2021),
s AS (SELECT DISTINCT * FROM actor_states WHERE current_year = 2022),
o AS (SELECT * FROM h WHERE end_date = 2021),
bad AS (SELECT actorid FROM o GROUP BY actorid HAVING count(*) > 1
        UNION SELECT actorid FROM s GROUP BY actorid HAVING count(*) > 1),
oo AS (SELECT * FROM o WHERE actorid NOT IN (SELECT actorid FROM bad)),
ss AS (SELECT * FROM s WHERE actorid NOT IN (SELECT actorid FROM bad))
SELECT actorid, quality_class, is_active, start_date, end_date, 2022 AS current_year
FROM h WHERE end_date < 2021 AND actorid NOT IN (SELECT actorid FROM bad)
UNION ALL
SELECT oo.actorid, oo.quality_class, oo.is_active, oo.start_date, 2022, 2022 FROM oo JOIN ss USING (actorid)
WHERE oo.quality_class IS NOT DISTINCT FROM ss.quality_class AND oo.is_active IS NOT DISTINCT FROM ss.is_active
UNION ALL
SELECT oo.actorid, oo.quality_class, oo.is_active, oo.start_date, oo.end_date, 2022 FROM oo JOIN ss USING (actorid)
WHERE oo.quality_class IS DISTINCT FROM ss.quality_class OR oo.is_active IS DISTINCT FROM ss.is_active
UNION ALL
SELECT ss.actorid, ss.quality_class, ss.is_active, 2022, 2022, 2022 FROM oo JOIN ss USING (actorid)
WHERE oo.quality_class IS DISTINCT FROM ss.quality_class OR oo.is_active IS DISTINCT FROM ss.is_active
UNION ALL
SELECT oo.actorid, oo.quality_class, oo.is_active, oo.start_date, oo.end_date, 2022 FROM oo
WHERE actorid NOT IN (SELECT actorid FROM ss)
UNION ALL
SELECT ss.actorid, ss.quality_class, ss.is_active, 2022, 2022, 2022 FROM ss
WHERE actorid NOT IN (SELECT actorid FROM oo)
"""

HISTORY_CHANGE_KINDS_SQL = """
WITH h AS (SELECT DISTINCT actorid, quality_class, is_active, start_date, end_date
           FROM actor_history WHERE current_year = 2021),
s AS (SELECT DISTINCT * FROM actor_states WHERE current_year = 2022),
o AS (SELECT * FROM h WHERE end_date = 2021),
bad AS (SELECT actorid FROM o GROUP BY actorid HAVING count(*) > 1
        UNION SELECT actorid FROM s GROUP BY actorid HAVING count(*) > 1)
SELECT coalesce(o.actorid, s.actorid) AS actorid,
       CASE WHEN o.actorid IS NOT NULL AND s.actorid IS NOT NULL
                 AND o.quality_class IS NOT DISTINCT FROM s.quality_class
                 AND o.is_active IS NOT DISTINCT FROM s.is_active THEN 'unchanged'
            WHEN o.actorid IS NOT NULL AND s.actorid IS NOT NULL THEN 'changed'
            WHEN s.actorid IS NOT NULL THEN 'new' ELSE 'absent' END AS kind,
       o.quality_class AS old_class, o.is_active AS old_active, o.start_date AS old_start,
       s.quality_class AS new_class, s.is_active AS new_active
FROM o FULL OUTER JOIN s ON o.actorid = s.actorid
WHERE coalesce(o.actorid, s.actorid) NOT IN (SELECT actorid FROM bad)
"""

ACTOR_SNAPSHOT_STEP_SQL = """
WITH p0 AS (SELECT DISTINCT * FROM actor_states WHERE current_year = 2015),
bad AS (SELECT actorid FROM p0 GROUP BY actorid HAVING count(*) > 1),
p AS (SELECT * FROM p0 WHERE actorid NOT IN (SELECT actorid FROM bad)),
r AS (SELECT actorid,
        coalesce(list({'film': film, 'votes': votes, 'rating': rating, 'filmid': filmid}
                      ORDER BY filmid NULLS FIRST, film NULLS FIRST, votes NULLS FIRST, rating NULLS FIRST)
                 FILTER (WHERE film IS NOT NULL), []) AS films,
        count(*) FILTER (WHERE film IS NOT NULL) AS nt,
        count(rating) FILTER (WHERE film IS NOT NULL) AS nr,
        sum(round(rating * 10)) FILTER (WHERE film IS NOT NULL) AS st,
        min(filmid) FILTER (WHERE film IS NOT NULL) AS fi
      FROM actor_films WHERE year = 2016 AND actorid NOT IN (SELECT actorid FROM bad) GROUP BY actorid)
SELECT coalesce(p.actorid, r.actorid) AS actorid, coalesce(p.filmid, r.fi) AS filmid, 2016 AS current_year,
       CASE WHEN coalesce(r.nt, 0) > 0 THEN
              CASE WHEN r.nr > 0 AND r.st > 80 * r.nr THEN 'star' WHEN r.nr > 0 AND r.st > 70 * r.nr THEN 'good'
                   WHEN r.nr > 0 AND r.st > 60 * r.nr THEN 'average' ELSE 'bad' END
            ELSE p.quality_class END AS quality_class,
       list_concat(coalesce(p.films, []), coalesce(r.films, [])) AS films,
       coalesce(r.nt, 0) > 0 AS is_active
FROM p FULL OUTER JOIN r ON p.actorid = r.actorid
"""

# The plain backfill for actors with at most one stored row per year (the rows
# of other actors have no defined predecessor, so only these are stated).
ACTOR_HISTORY_BACKFILL_LITERAL_FIXED_SQL = """
WITH fixed AS (SELECT actorid FROM actor_states GROUP BY actorid HAVING count(*) = count(DISTINCT current_year)),
s AS (SELECT actorid, current_year, quality_class, is_active FROM actor_states WHERE actorid IN (SELECT actorid FROM fixed)),
m AS (SELECT *, CASE WHEN lag(quality_class) OVER w IS NULL OR lag(quality_class) OVER w <> quality_class
                     THEN 1 ELSE 0 END AS st
      FROM s WINDOW w AS (PARTITION BY actorid ORDER BY current_year)),
k AS (SELECT *, sum(st) OVER (PARTITION BY actorid ORDER BY current_year) AS streak FROM m)
SELECT actorid, quality_class, is_active, CAST(min(current_year) AS INTEGER) AS start_date,
       CAST(max(current_year) AS INTEGER) AS end_date, 2021 AS current_year
FROM k GROUP BY actorid, quality_class, is_active, streak
"""
