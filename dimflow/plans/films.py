"""Jobs about films: the film dimension, pairs of co-stars, and the credits as a star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from dimflow.operators import cumulative as cu
from dimflow.operators import films as fm
from dimflow.operators import scd
from dimflow.plans.dimension import FIRST_YEAR, LAST_YEAR, facts
from dimflow.session import join_path, work_dir


def film_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One master record per film, with gaps filled and conflicts between its credits settled."""
    return fm.film_records(facts(spark, folder))


FILM_DIMENSION_SQL = ("WITH d AS (SELECT DISTINCT * FROM actor_films), " + ", ".join(
    f"{c}_n AS (SELECT filmid, {c}, row_number() OVER (PARTITION BY filmid ORDER BY count(*) DESC, {c}) AS place "
    f"FROM d WHERE {c} IS NOT NULL GROUP BY filmid, {c})" for c in fm.SETTLED) + """,
f AS (SELECT filmid, count(DISTINCT actorid) AS actors, list_filter([
        CASE WHEN count(DISTINCT film) > 1 THEN 'film' END, CASE WHEN count(DISTINCT rating) > 1 THEN 'rating' END,
        CASE WHEN count(DISTINCT votes) > 1 THEN 'votes' END, CASE WHEN count(DISTINCT year) > 1 THEN 'year' END],
        lambda x: x IS NOT NULL) AS conflicts FROM d GROUP BY filmid)
SELECT f.filmid, film, year, votes, rating, actors, conflicts FROM f
""" + "\n".join(f"LEFT JOIN {c}_n ON {c}_n.filmid = f.filmid AND {c}_n.place = 1" for c in fm.SETTLED))


def costar_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Who has worked with whom, on how many films and when."""
    return fm.costars(facts(spark, folder))


COSTAR_PAIRS_SQL = """
SELECT a.actorid AS actor_a, b.actorid AS actor_b, count(DISTINCT a.filmid) AS films,
       min(least(a.year, b.year)) AS first_year, max(greatest(a.year, b.year)) AS last_year
FROM actor_films a JOIN actor_films b ON a.filmid = b.filmid AND a.actorid < b.actorid
GROUP BY ALL
"""


def load_star(credits: DataFrame, as_of: int, target: str, before: str | None = None) -> None:
    """Store both dimensions and the keyed facts of ``credits`` under ``target``.

    Films and intervals that the load in ``before`` has stored keep their keys.
    """
    spark = credits.sparkSession
    snapshots = cu.snapshot_range(credits, FIRST_YEAR, as_of, films=False)
    history, _ = scd.scd2_backfill(snapshots, as_of, unique=True)
    dimensions = {"films": (fm.film_records(credits), ["filmid"], "film_key"),
                  "actors": (history, ["actorid", "start_date"], "actor_key")}
    for name, (rows, by, key) in dimensions.items():
        stored = spark.read.parquet(join_path(before, name)) if before else None
        fm.with_lasting_keys(rows, by, key, stored).write.parquet(join_path(target, name))
    fm.keyed_credits(credits, *(spark.read.parquet(join_path(target, name)) for name in dimensions)).write.parquet(
        join_path(target, "facts"))


def read_star(spark: SparkSession, target: str) -> DataFrame:
    """The stored facts with what their keys say about film and actor."""
    rows, films, actors = (spark.read.parquet(join_path(target, name)) for name in ("facts", "films", "actors"))
    return (rows.join(films.select("film_key", "film"), "film_key", "left")
            .join(actors.select("actor_key", "quality_class", "is_active", "start_date"), "actor_key", "left")
            .select("actorid", "filmid", "year", "votes", "rating", "film_key", "film", "actor_key", "quality_class",
                    "is_active", "start_date"))


def credit_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """All credits as a star schema, loaded up to the year before the last, then in full with keys kept."""
    base = work_dir(spark, "credit_star_schema")
    first, second = join_path(base, "first"), join_path(base, "second")
    credits = facts(spark, folder)
    load_star(credits.where(F.col("year") < LAST_YEAR), LAST_YEAR - 1, first)
    load_star(credits, LAST_YEAR, second, before=first)
    return read_star(spark, second)
