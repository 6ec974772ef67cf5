"""The film side of the credits: one settled record per film, and who worked with whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

SETTLED = ["film", "year", "votes", "rating"]


def film_records(credits: DataFrame) -> DataFrame:
    """One record per film from all its credits.

    Each field takes the value that most of the film's distinct credits carry (the
    smallest of several), so a record can combine fields of different credits.
    ``conflicts`` names the fields with more than one value. Values are counted only for
    films with conflicts: in all others, each field has one value at most.
    """
    # Credits of one actor are folded first, so that actors need no distinct count.
    by_actor = credits.repartition("filmid").groupBy("filmid", "actorid").agg(
        *[f(c).alias(f"{end}_{c}") for c in SETTLED for end, f in (("low", F.min), ("high", F.max))])
    found = by_actor.groupBy("filmid").agg(
        *[f(f"{end}_{c}").alias(f"{end}_{c}") for c in SETTLED for end, f in (("low", F.min), ("high", F.max))],
        F.count("actorid").alias("actors"))
    settled = F.lit(True)
    for c in SETTLED:
        settled = settled & F.col(f"low_{c}").eqNullSafe(F.col(f"high_{c}"))
    plain = found.where(settled).select("filmid", *[F.col(f"low_{c}").alias(c) for c in SETTLED], "actors",
                                        F.array().cast("array<string>").alias("conflicts"))
    unsettled = found.where(~settled).select(F.col("filmid").alias("_unsettled"))
    return plain.unionByName(counted_records(
        credits.join(unsettled, F.col("filmid").eqNullSafe(F.col("_unsettled")), "left_semi")))


def counted_records(credits: DataFrame) -> DataFrame:
    """The records of ``film_records``, with the values of every field counted."""
    settled = [F.mode(c, True).alias(c) for c in SETTLED]
    differs = F.array(*[F.when(F.min(c) < F.max(c), F.lit(c)) for c in sorted(SETTLED)])
    distinct = credits.select("actorid", "filmid", *SETTLED).distinct()
    return distinct.groupBy("filmid").agg(*settled, F.count_distinct("actorid").alias("actors"),
                                          F.array_compact(differs).alias("conflicts"))


def costars(credits: DataFrame) -> DataFrame:
    """Every pair of actors with a common film: how many films, and their first and last year.

    Repeated credits are folded before the join, so a film gives each of its pairs once;
    pairs are counted within each task before they are shuffled.
    """
    cast = credits.groupBy("filmid", "actorid").agg(F.min("year").alias("first"), F.max("year").alias("last"))
    a, b = cast.alias("a"), cast.alias("b")
    pairs = a.join(b, (F.col("a.filmid") == F.col("b.filmid")) & (F.col("a.actorid") < F.col("b.actorid")))
    return pairs.groupBy(F.col("a.actorid").alias("actor_a"), F.col("b.actorid").alias("actor_b")).agg(
        F.count(F.lit(1)).alias("films"), F.min(F.least("a.first", "b.first")).alias("first_year"),
        F.max(F.greatest("a.last", "b.last")).alias("last_year"))


def with_lasting_keys(rows: DataFrame, by: list[str], key: str, stored: DataFrame | None = None) -> DataFrame:
    """``rows`` with an integer ``key``: the stored one where the values of ``by`` have one, else a new one.

    New keys are above all stored ones, unique but not dense. They depend on how the rows
    are spread over tasks, so write the result before using its keys.
    """
    if stored is None:
        return rows.withColumn(key, F.monotonically_increasing_id())
    above = stored.agg(F.coalesce(F.max(key), F.lit(-1))).first()[0] + 1
    return rows.join(stored.select(*by, key), by, "left").withColumn(
        key, F.coalesce(F.col(key), F.monotonically_increasing_id() + above))


def keyed_credits(credits: DataFrame, films: DataFrame, intervals: DataFrame) -> DataFrame:
    """Each credit with the keys of its film and of its actor's interval that covers its year.

    Intervals of an actor do not overlap. They are laid out by year, so the lookup is a
    join by equality whose hottest key is one actor's credits of one year.
    """
    years = intervals.select("actorid", F.explode(F.sequence("start_date", "end_date")).alias("year"), "actor_key")
    return (credits.select("actorid", "filmid", "year", "votes", "rating")
            .join(films.select("filmid", "film_key"), "filmid", "left").join(years, ["actorid", "year"], "left"))
