"""Golden cases of the snapshot and history operators on small built rows."""

from pyspark.sql import functions as F

from dimflow.operators import cumulative as cu
from dimflow.operators import scd
from dimflow.schemas import ACTOR_FILMS, HISTORY, SNAPSHOT


def _facts(spark, rows):
    return spark.createDataFrame([(a, f, "t" if t else None, y, 1, r) for a, f, y, r, t in rows], ACTOR_FILMS)


LIFE = [("a1", "f1", 2019, 8.5, 1), ("a1", "f2", 2021, 9.0, 1), ("a2", "f3", 2019, 8.0, 1),
        ("a2", "f4", 2020, 7.0, 1), ("a2", "f5", 2021, 6.0, 1), ("a2", "f6", 2022, None, 1),
        ("a3", "f7", 2022, 7.1, 1)]


def _snap_rows(df):
    return sorted((r.actorid, r.filmid, r.current_year, r.quality_class, tuple(x.filmid for x in r.films), r.is_active)
                  for r in df.collect())


def test_range_life_cycle(spark):
    snaps = cu.snapshot_range(_facts(spark, LIFE), 2019, 2022)
    assert _snap_rows(snaps) == [
        ("a1", "f1", 2019, "star", ("f1",), True), ("a1", "f1", 2020, "star", ("f1",), False),
        ("a1", "f1", 2021, "star", ("f1", "f2"), True), ("a1", "f1", 2022, "star", ("f1", "f2"), False),
        ("a2", "f3", 2019, "good", ("f3",), True), ("a2", "f3", 2020, "average", ("f3", "f4"), True),
        ("a2", "f3", 2021, "bad", ("f3", "f4", "f5"), True), ("a2", "f3", 2022, "bad", ("f3", "f4", "f5", "f6"), True),
        ("a3", "f7", 2022, "good", ("f7",), True)]


def test_repeated_steps_equal_range(spark):
    facts = _facts(spark, LIFE)
    prev = spark.createDataFrame([], SNAPSHOT)
    got = []
    for year in range(2019, 2023):
        step, q = cu.snapshot_step(prev, facts, year)
        assert q.count() == 0
        prev = spark.createDataFrame(step.collect(), SNAPSHOT)
        got += _snap_rows(prev)
    assert sorted(got) == _snap_rows(cu.snapshot_range(facts, 2019, 2022))


def _hist(df):
    return sorted((r.actorid, r.quality_class, r.is_active, r.start_date, r.end_date) for r in df.collect())


def test_backfill_corrected_and_literal(spark):
    snaps = cu.snapshot_range(_facts(spark, LIFE), 2019, 2022)
    corrected, _ = scd.scd2_backfill(snaps, 2021)
    assert _hist(corrected) == [
        ("a1", "star", False, 2020, 2020), ("a1", "star", True, 2019, 2019), ("a1", "star", True, 2021, 2021),
        ("a2", "average", True, 2020, 2020), ("a2", "bad", True, 2021, 2021), ("a2", "good", True, 2019, 2019)]
    literal = scd.scd2_backfill_literal(snaps.where("current_year <= 2021"), 2021)
    assert ("a1", "star", True, 2019, 2021) in _hist(literal)
    assert len(_hist(literal)) == 5


def test_increment_equals_backfill(spark):
    snaps = cu.snapshot_range(_facts(spark, LIFE), 2019, 2022)
    h2021, _ = scd.scd2_backfill(snaps, 2021)
    h2022, q = scd.scd2_increment(h2021, snaps, 2022)
    direct, _ = scd.scd2_backfill(snaps, 2022)
    assert q.count() == 0
    assert _hist(h2022) == _hist(direct)
    assert len(_hist(h2022)) == 8
    literal = scd.scd2_increment_literal(h2021, snaps, 2022)
    assert len(literal.collect()) == 10


def test_several_films_in_a_year(spark):
    facts = spark.createDataFrame([("x", "g1", "t", 2019, 1, 9.0), ("x", "g2", "t", 2019, 1, 5.0),
                                   ("x", "g3", "t", 2020, 1, 7.5), ("x", "g4", "t", 2020, 1, 6.5)], ACTOR_FILMS)
    snaps = cu.snapshot_range(facts, 2019, 2020)
    assert _snap_rows(snaps) == [("x", "g1", 2019, "average", ("g1", "g2"), True),
                                 ("x", "g1", 2020, "average", ("g1", "g2", "g3", "g4"), True)]
    first = cu.snapshot_step_literal(spark.createDataFrame([], SNAPSHOT), facts, 2019)
    assert sorted((r.filmid, r.quality_class) for r in first.collect()) == [("g1", "star"), ("g2", "bad")]
    second = cu.snapshot_step_literal(first, facts, 2020)
    assert len(second.collect()) == 4


def test_nulls_gaps_and_departures(spark):
    # Made-up snapshot rows covering NULL runs and a missing year.
    rows = [("n", None, 2020, None, [], False), ("n", None, 2021, None, [], False),
            ("g", "f", 2019, "good", [], True), ("g", "f", 2021, "good", [], True)]
    snaps = spark.createDataFrame(rows, SNAPSHOT)
    corrected, _ = scd.scd2_backfill(snaps, 2021)
    assert _hist(corrected) == [("g", "good", True, 2019, 2019), ("g", "good", True, 2021, 2021),
                                ("n", None, False, 2020, 2021)]
    literal = scd.scd2_backfill_literal(snaps, 2021)
    assert ("g", "good", True, 2019, 2021) in _hist(literal)
    assert ("n", None, False, 2020, 2020) in _hist(literal)


def test_null_comparison_in_increment(spark):
    hist = spark.createDataFrame([("n", None, False, 2021, 2021, 2021), ("d", "good", True, 2020, 2021, 2021)], HISTORY)
    snap = spark.createDataFrame([("n", None, 2022, None, [], False)], SNAPSHOT)
    out, _ = scd.scd2_increment(hist, snap, 2022)
    assert _hist(out) == [("d", "good", True, 2020, 2021), ("n", None, False, 2021, 2022)]
    literal = scd.scd2_increment_literal(hist, snap, 2022)
    assert _hist(literal) == [("d", "good", True, 2020, 2021), ("n", None, False, 2021, 2021)]


def test_conflicting_snapshot_rows_are_quarantined(spark):
    rows = [("q", "f1", 2020, "good", [], True), ("q", "f2", 2020, "bad", [], True),
            ("q", "f1", 2020, "good", [], True), ("ok", "f", 2020, "bad", [], True)]
    snaps = spark.createDataFrame(rows, SNAPSHOT)
    hist, quarantined = scd.scd2_backfill(snaps, 2020)
    assert [r.actorid for r in quarantined.collect()] == ["q"]
    assert _hist(hist) == [("ok", "bad", True, 2020, 2020)]


def test_tier_boundaries_are_exact(spark):
    from dimflow.functions.ratings import classify_rating
    df = spark.createDataFrame([(8.0,), (8.1,), (7.0,), (7.1,), (6.0,), (6.1,), (None,)], "rating float")
    got = [r.t for r in df.select(classify_rating(F.col("rating")).alias("t")).collect()]
    assert got == ["good", "star", "average", "good", "bad", "average", "bad"]


def test_arrays_that_differ_only_by_nulls_conflict(spark):
    from dimflow.operators import scd
    none = (None, None, None, None)
    rows = [("a", []), ("a", [none]), ("b", [("x", None, None, None)]), ("b", [(None, None, None, "x")]), ("c", []), ("c", [])]
    df = spark.createDataFrame([(a, 2020, None, "bad", films, True) for a, films in rows],
                               "actorid string, current_year int, filmid string, quality_class string, "
                               "films array<struct<film:string,votes:int,rating:float,filmid:string>>, is_active boolean")
    history, quarantined = scd.scd2_backfill(df, 2020)
    assert sorted(r.actorid for r in quarantined.collect()) == ["a", "b"] and [r.actorid for r in history.collect()] == ["c"]


def test_literal_step_deals_the_facts_of_a_key_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(cu, "FACTS_A_TASK", 5)
    facts = spark.createDataFrame([("a", f"t{i}", "F", 2020, 1, 8.5) for i in range(40)] + [("b", "t1", None, 2020, 1, 8.5)], ACTOR_FILMS)
    old = [("a", "t0", 2019, "good", [], True), ("a", "t0", 2019, "bad", [], True), ("c", "t2", 2019, "star", [], False)]
    out = cu.snapshot_step_literal(spark.createDataFrame(old, SNAPSHOT), facts, 2020)
    assert out.groupBy("actorid").count().orderBy("actorid").collect() == [("a", 80), ("b", 1), ("c", 1)]
    assert out.where("actorid = 'a'").select(F.spark_partition_id()).distinct().count() > 1
