"""Film records, co-stars, the star schema and daily reports on rows worked out by hand."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from dimflow.operators import films as fm
from dimflow.operators import trends
from dimflow.plans import films, news
from tests.compare import assert_same
from tests.conftest import data_root

CREDIT = "actorid string, filmid string, film string, year int, votes int, rating float"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", [(films, "film_dimension"), (films, "costar_pairs"), (news, "source_daily_report"),
                                         (news, "daily_term_trends")], ids=lambda v: v if isinstance(v, str) else "")
def test_matches_reference_sql(spark, module, name, scale):
    folder = os.path.join(data_root(), scale)
    assert_same(getattr(module, name)(spark, folder), folder, getattr(module, name.upper() + "_SQL"))


def test_film_fields_are_settled_one_by_one(spark):
    rows = [("a", "f", "B", 2001, None, 5.0)] * 3 + [("b", "f", "A", 2002, 7, 5.0), ("c", "f", "A", 2001, None, None),
                                                   ("d", "f", "B", None, None, None), ("a", "g", None, None, None, None)]
    got = {r.filmid: tuple(r)[1:] for r in fm.film_records(spark.createDataFrame(rows, CREDIT)).collect()}
    assert got == {"f": ("A", 2001, 7, 5.0, 4, ["film", "year"]), "g": (None, None, None, None, 1, [])}


def test_star_keeps_keys_and_credits(spark, sf_small, tmp_path):
    credits = spark.read.parquet(sf_small + "/actor_films.parquet")
    odd = spark.createDataFrame([("a", "f", "old", 1990, 1, 1.0)], CREDIT)
    credits = credits.unionByName(odd)
    one, two = str(tmp_path / "one"), str(tmp_path / "two")
    films.load_star(credits.where("year < 2023"), 2022, one)
    films.load_star(credits, 2023, two, before=one)
    for name, by, key in (("films", ["filmid"], "film_key"), ("actors", ["actorid", "start_date"], "actor_key")):
        old, new = (spark.read.parquet(f"{p}/{name}") for p in (one, two))
        assert new.select(key).distinct().count() == new.select(*by).distinct().count() == new.count() > old.count()
        assert old.join(new, [*by, key], "left_anti").count() == 0
    star = films.read_star(spark, two)
    columns = ["actorid", "filmid", "year", "votes", "rating"]
    assert star.select(*columns).exceptAll(credits.select(*columns)).count() == 0 and star.count() == credits.count()
    assert star.where("film_key IS NULL OR start_date > year").count() == 0
    outside = ~F.col("year").between(2000, 2023)
    assert star.where(F.col("actor_key").isNull() != outside).count() == 0


def test_rises_compare_with_the_calendar_day_before(spark):
    rows = [(" 2024-03-01T10:00:00Z", "Rain rain, RAIN"), ("2024-03-01 11:00:00", "sun"), ("2024-03-02", "Rain"),
            ("2024-03-02", "N/A"), ("2024-03-04", "rain"), ("2024-02-30", "never"), (None, "never")]
    got = trends.rising_terms(spark.createDataFrame(rows, "published_at string, title string")).orderBy("day", "rank").collect()
    day = lambda d: datetime.date(2024, 3, d)
    assert [tuple(r) for r in got] == [(day(1), 1, "rain", 1, 0.5, 0.5), (day(1), 2, "sun", 1, 0.5, 0.5),
                                       (day(2), 1, "rain", 1, 1.0, 0.5), (day(4), 1, "rain", 1, 1.0, 1.0)]


def test_values_are_counted_only_for_films_with_conflicts(spark, tmp_path):
    rows = [("a", "f", "A", 2001, None, 5.0), ("b", "f", "A", 2001, 7, 5.0), ("b", "f", "A", 2001, 7, None),
            (None, "f", None, 2001, 7, 5.0), ("a", None, "X", 2001, 1, 1.0), ("b", None, "Y", 2001, 1, 1.0),
            ("c", None, "Y", 2001, 1, 1.0)]
    credits = spark.createDataFrame(rows, CREDIT)
    got = {r.filmid: tuple(r)[1:] for r in fm.film_records(credits).collect()}
    assert got == {"f": ("A", 2001, 7, 5.0, 2, []), None: ("Y", 2001, 1, 1.0, 3, ["film"])}
    plan = fm.film_records(credits)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan.split("mode(")[-1]
