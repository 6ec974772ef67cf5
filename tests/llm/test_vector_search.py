import numpy as np
import pytest
from pyspark.sql import functions as F

from dimflow.llm import vector_search


def brute_force(rows, k):
    usable = [(i, np.floor(64 * np.array(v, np.float64))) for i, v in rows
              if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    width = max((len(v) for _, v in usable), default=0)
    usable = [(i, np.pad(v, (0, width - len(v)))) for i, v in usable]
    out = set()
    for q, v in usable:
        if q % 20 == 0:
            scores = sorted((-int(v @ w), i) for i, w in usable if i != q)[:k]
            out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)}
    return out


@pytest.mark.parametrize("spread", [0.0, 1.0])
def test_equals_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(vector_search, "PART_ROWS", 300)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 30)
    rng = np.random.default_rng(3)
    near = rng.normal(size=(900, 6)) * 0.2 + np.array([1, 0, 0, 2, 0, 0]) * rng.integers(0, 2, size=(900, 1))
    near *= np.exp(spread * rng.normal(size=(900, 1)))
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(near)]
    rows += [(1000 + i, rows[40][1]) for i in range(200)]                       # ties
    rows += [(1300, None), (1320, [None] * 6), (1340, [float("nan")] * 6), (1341, [float("inf")] * 6),
             (1360, [0.0] * 6), (1380, []), (1400, [0.5, -0.5])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(6)
    got = vector_search.largest_products(df, F.col("vec_id") % 20 == 0, k=7)
    assert {tuple(r) for r in got.collect()} == brute_force(rows, 7)


def test_few_rows_and_empty_table(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in vector_search.largest_products(df, F.col("vec_id") % 20 == 0).collect()] == [(0, 1, 1, 64 * 128)]
    assert vector_search.largest_products(df.limit(0), F.col("vec_id") % 20 == 0).count() == 0
