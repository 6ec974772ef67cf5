import random

import pytest

from dimflow.llm import repeated_passages as rp


def brute_force(rows):
    texts = [(d, (t or "").encode()) for d, t in rows]
    first = {}
    for d, t in texts:
        for i in range(len(t) - 49):
            s = t[i:i + 50]
            first[s] = min(first.get(s, d), d)
    out = []
    for d, t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - 49):
            if first[t[i:i + 50]] < d:
                gone[i:i + 50] = b"\1" * 50
        spans, i = [], 0
        while i < len(t):
            j = i
            while j < len(t) and gone[j]:
                j += 1
            if j > i:
                spans.append((i, j))
            i = j + 1
        out.append((d, len(t), tuple(spans), bytes(c for c, g in zip(t, gone) if not g)))
    return sorted(out)


def sample(seed, n_passages):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeéüt ") for _ in range(rng.randrange(1, 9)))
    passages = [" ".join(word() for _ in range(rng.randrange(8, 40))) for _ in range(n_passages)]
    texts = [None, "", "x" * 49, "x" * 50, "x" * 51, "x" * 300, "ab" * 100, "ab" * 90 + "c"]
    for _ in range(150):
        parts = [" ".join(word() for _ in range(rng.randrange(30)))]
        for _ in range(rng.randrange(3)):
            p = rng.choice(passages)
            a = rng.randrange(20)
            p = p[a:len(p) - rng.randrange(20)]
            if rng.random() < 0.3:
                cut = rng.randrange(len(p) + 1)
                p = p[:cut] + "Z" + p[cut:]
            parts += [p, " ".join(word() for _ in range(rng.randrange(10)))]
        texts.append("".join(parts))
    texts += texts[20:40]
    rng.shuffle(texts)
    return [(7 * i % 1009, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("seed,block,ranges,n_passages", [(1, 1 << 22, 1 << 25, 12), (2, 3000, 4000, 1)])
def test_equals_brute_force(spark, monkeypatch, seed, block, ranges, n_passages):
    monkeypatch.setattr(rp, "BLOCK_BYTES", block)
    monkeypatch.setattr(rp, "RANGE_BYTES", ranges)
    # A single passage gives its anchors more contexts than one suffix array takes.
    rows = sample(seed, n_passages)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = sorted((r.doc_id, r.n_bytes, tuple((s.start, s.end) for s in r.removed), bytes(r.kept))
                 for r in rp.without_repeats(docs).collect())
    assert got == brute_force(rows)


def test_null_and_equal_ids(spark):
    text = "a passage that is longer than fifty bytes and stands in every row"
    docs = spark.createDataFrame([(5, text), (5, text), (None, text)], "doc_id long, text string")
    got = {(r.doc_id, len(r.kept)) for r in rp.without_repeats(docs).collect()}
    assert got == {(5, len(text)), (None, 0)}


def test_empty_table(spark):
    assert rp.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
