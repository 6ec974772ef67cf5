"""Sweeps and sketches against brute force on small built rows."""

import itertools
import random

from dimflow.operators import history_checks as hc
from dimflow.schemas import HISTORY


def _brute(rows, version):
    out = {}
    for a in sorted({r[0] for r in rows}):
        mine = [r for r in rows if r[0] == a]
        dist = sorted(set(mine), key=repr)
        valid = [r for r in dist if r[3] <= r[4]]
        overlaps = sum(1 for x, y in itertools.combinations(valid, 2) if max(x[3], y[3]) <= min(x[4], y[4]))
        touching = sum(1 for x, y in itertools.permutations(dist, 2)
                       if x[4] + 1 == y[3] and x[1] == y[1] and x[2] == y[2])
        rec = (len(mine) - len(dist), overlaps, sum(r[3] > r[4] for r in dist), touching,
               sum(r[4] == version for r in dist))
        if rec[0] or rec[1] or rec[2] or rec[3] or rec[4] > 1:
            out[a] = rec
    return out


def test_interval_audit_equals_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for a in range(40):
        for _ in range(rnd.randint(1, 7)):
            s = rnd.randint(2010, 2021)
            e = s + rnd.randint(-1, 4)
            rows.append((f"a{a}", rnd.choice(["good", "bad", None]), rnd.choice([True, False, None]), s, min(e, 2021), 2021))
        if a % 5 == 0:
            rows.append(rows[-1])
    df = spark.createDataFrame(rows, HISTORY)
    got = {r.actorid: (r.repeated, r.overlaps, r.reversed, r.touching, r.open_rows)
           for r in hc.interval_audit(df, 2021).collect()}
    assert got == _brute(rows, 2021)


def test_approximate_jobs_within_bounds(spark):
    import bisect
    import os

    from pyspark.sql import functions as F

    from dimflow.functions.text import hour_start
    from dimflow.operators import feed as fd
    from dimflow.plans import checks, feed
    from tests.conftest import data_root
    folder = os.path.join(data_root(), "sf0.01")
    approx = {r.hour_start: r.authors for r in feed.feed_distinct_authors_approx(spark, folder).collect()}
    v = fd.validate_items(feed.items(spark, folder))
    exact = {r.h: r.n for r in v.where(F.col("valid") & (F.col("by") != ""))
             .groupBy(hour_start(F.col("fetched_at")).alias("h")).agg(F.countDistinct("by").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[h] - exact[h]) <= 0.05 * exact[h] for h in exact)
    facts = checks.facts(spark, folder)
    ratings = {}
    for r in facts.where("rating is not null").select("year", "rating").collect():
        ratings.setdefault(r.year, []).append(r.rating)
    for r in checks.rating_quantiles_approx(spark, folder).collect():
        vals = sorted(ratings[r.year])
        n = len(vals)
        assert r.n == n
        for value, target in [(r.p50, 0.5 * n), (r.p90, 0.9 * n)]:
            lo, hi = bisect.bisect_left(vals, value), bisect.bisect_right(vals, value)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_constraint_audit_counts_by_hand(spark):
    from dimflow.operators import audits
    rows = [("a", "f", 2000, "good", True, [1]), ("a", "f", 2000, "Good", True, [1]), ("a", "g", 2000, None, None, [2]),
            (None, "f", 2000, "star", True, []), ("b", None, 2001, "bad", None, None), ("c", "h", 2001, "average", False, [3])]
    s = spark.createDataFrame(rows, "actorid string, filmid string, current_year int, quality_class string, "
                                    "is_active boolean, films array<int>")
    got = {r.check: (r.n_rows, r.n_keys) for r in audits.constraint_audit(s).collect()}
    assert got == {"null_key": (2, 1), "duplicate_key": (2, 1), "duplicate_actor_year": (3, 1),
                   "bad_class": (1, 1), "null_class": (1, 1), "null_active": (2, 2)}
    listed = audits.constraint_violations(s)
    assert "films" not in listed.columns
    assert {r["check"]: r["count"] for r in listed.groupBy("check").count().collect()} == {k: n for k, (n, _) in got.items()}
    assert {tuple(r)[1:] for r in audits.constraint_audit(s.limit(0)).collect()} == {(0, 0)}
