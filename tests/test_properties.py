"""Properties of the corrected dimension on random credit facts."""

from hypothesis import HealthCheck, given, settings, strategies as st

from dimflow.operators import cumulative as cu
from dimflow.operators import history_checks as hc
from dimflow.operators import scd
from dimflow.schemas import ACTOR_FILMS, SNAPSHOT

FACT = st.tuples(
    st.sampled_from(["a", "b", "c", "d"]),                     # actor
    st.integers(1, 6),                                          # film number
    st.booleans(),                                              # titled
    st.integers(2001, 2004),                                    # year
    st.one_of(st.none(), st.integers(10, 99).map(lambda t: t / 10)))  # rating

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


def _facts(spark, rows):
    return spark.createDataFrame([(a, f"f{f}", "t" if titled else None, y, 1, r)
                                  for a, f, titled, y, r in rows], ACTOR_FILMS)


def _hist(df):
    return sorted((tuple(r) for r in df.select("actorid", "quality_class", "is_active", "start_date",
                                               "end_date").collect()), key=repr)


def _snaps(df):
    return sorted(((r.actorid, r.filmid, r.current_year, r.quality_class, tuple(tuple(f) for f in r.films),
                    r.is_active) for r in df.collect()), key=repr)


@SETTINGS
@given(st.lists(FACT, min_size=1, max_size=25))
def test_increment_equals_backfill(spark, rows):
    snaps = spark.createDataFrame(cu.snapshot_range(_facts(spark, rows), 2001, 2004).collect(), SNAPSHOT)
    prev, _ = scd.scd2_backfill(snaps, 2003)
    inc, _ = scd.scd2_increment(prev, snaps, 2004)
    direct, _ = scd.scd2_backfill(snaps, 2004)
    assert _hist(inc) == _hist(direct)
    assert hc.interval_audit(direct, 2004).count() == 0


@SETTINGS
@given(st.lists(FACT, min_size=1, max_size=25))
def test_steps_equal_range_and_partitioning_does_not_matter(spark, rows):
    facts = _facts(spark, rows)
    prev = spark.createDataFrame([], SNAPSHOT)
    stepped = []
    for year in range(2001, 2005):
        step, _ = cu.snapshot_step(prev, facts, year)
        prev = spark.createDataFrame(step.collect(), SNAPSHOT)
        stepped += _snaps(prev)
    ranged = _snaps(cu.snapshot_range(facts, 2001, 2004))
    assert sorted(stepped, key=repr) == ranged
    assert _snaps(cu.snapshot_range(facts.repartition(3, "year"), 2001, 2004)) == ranged
