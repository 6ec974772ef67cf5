import random

import pytest

from dimflow.llm import source_mix
from tests.llm.helpers import words


def brute_force_targets(sizes, repeats=3):
    """Give out the budget by weight again and again until no source is above its limit."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    full, left = {}, float(sum(sizes.values()))
    while True:
        open_ = [s for s in names if s not in full]
        total = sum(weight[s] for s in open_)
        targets = {s: left * weight[s] / total for s in open_}
        over = [s for s in open_ if targets[s] > repeats * sizes[s]]
        if not over:
            return full | targets
        for s in over:
            full[s] = float(repeats * sizes[s])
            left -= full[s]


def sample(seed):
    rng = random.Random(seed)
    sources = ["big"] * 30 + ["a", "b", "z", "É", None, "tiny"]
    return [(i, rng.choice(sources), "w " * rng.choice([0, 5, 30, 200]) if rng.random() > 0.05 else None) for i in range(3000)]


@pytest.mark.parametrize("seed", [1, 2])
def test_mix_meets_its_targets(spark, monkeypatch, seed):
    monkeypatch.setattr(source_mix, "RANGE_ROWS", 200)
    rows = sample(seed)
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(4)
    run = lambda: {r.doc_id: r for r in source_mix.queue_documents(source_mix.count_words(docs)).collect()}
    got = run()
    sizes, taken, longest = {}, {}, 0
    for i, source, text in rows:
        n = len(words(text))
        assert got[i]["size"] == n and 0 <= got[i].copies <= 3
        sizes[source] = sizes.get(source, 0) + n
        taken[source] = taken.get(source, 0) + got[i].copies * n
    targets = brute_force_targets(sizes)
    for i, source, _ in rows:
        assert got[i].source_size == sizes[source] and got[i].target == pytest.approx(targets[source])
    assert all(abs(taken[s] - targets[s]) <= 400 for s in sizes), (taken, targets)
    assert {i: r.copies for i, r in run().items()} == {i: r.copies for i, r in got.items()}


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, text string")
    assert source_mix.mixed(empty).count() == 0
    nothing = spark.createDataFrame([(1, None, None), (1, None, None), (None, "a", "")], "doc_id long, source string, text string")
    assert source_mix.queue_documents(source_mix.count_words(nothing)).count() == 3
    one = spark.createDataFrame([(1, "a", "x y", 7)], "doc_id long, source string, text string, copies int")
    assert [tuple(r) for r in source_mix.mixed(one).collect()] == [(1, "a", "x y", 7)]
