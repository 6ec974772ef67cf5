import random

import pytest

from dimflow.llm import jaccard_join
from dimflow.llm.graph import components
from tests.llm.helpers import invented, near_copy, words


def brute_force(rows):
    lower = lambda t: (t or "").translate({c: c + 32 for c in range(65, 91)})
    sets = {}
    for doc, text in rows:
        w = words(lower(text))
        sets[doc] = {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else ({tuple(w)} if w else set())
    label = {d: d for d in sets}

    def root(d):
        while label[d] != d:
            d = label[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            both, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
            if either and 100 * both >= 80 * either:
                x, y = sorted((root(a), root(b)))
                label[y] = x
    return {d: (len(sets[d]), root(d)) for d in ids}


def sample(seed: int):
    rng = random.Random(seed)
    texts = [None, "", "  \n ", "one two three", "ONE two\tthree", "one two three four", "É É É É É É", "é é é é é é"]
    for _ in range(6):
        base = invented(rng, rng.choice([12, 60, 300]))
        texts += [" ".join(near_copy(rng, base, rng.randrange(8))) for _ in range(12)]
    texts += [" ".join(invented(rng, 5000)), "word " * 3000, "a" * 50_000]
    texts += texts[8:12]
    rng.shuffle(texts)
    return [(3 * i + 1, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("seed,tile", [(1, 1_000_000), (2, 400)])
def test_equals_brute_force(spark, monkeypatch, seed, tile):
    # With small tiles every group is cut into bands and parts.
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", tile)
    rows = sample(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_texts(docs).collect()}
    assert got == brute_force(rows)


def test_one_of_each_group_stays(spark):
    rng = random.Random(5)
    base = invented(rng, 200)
    rows = [(i, " ".join(near_copy(rng, base, i % 3)), "s", 1) for i in range(10)] + [
        (20, "alone here with some other words", "s", 1), (21, None, None, None), (21, None, None, None), (None, "x", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string, bands int")
    kept = jaccard_join.without_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [0, 20, 21]
    assert kept.where("doc_id IS NULL").count() == 1


def test_empty_table(spark):
    assert jaccard_join.similar_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, 500 + i) for i in range(50)] + [(3, 3), (9, 8)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == ({i: 100 for i in range(100, 161)} | {500 + i: 7 for i in range(50)} | {7: 7, 3: 3, 9: 8, 8: 8})
