import random
from collections import Counter

import numpy as np

from dimflow.llm import quality_rules as qr
from tests.llm.helpers import invented, words


def brute_force(text):
    w = words(text)
    windows = Counter(tuple(w[i:i + 3]) for i in range(len(w) - 2))
    covered = set()
    for i in range(len(w) - 2):
        if windows[tuple(w[i:i + 3])] > 1:
            covered |= {i, i + 1, i + 2}
    seen, again = set(), 0
    for line in (text or "").split("\n"):
        if words(line):
            again += line in seen
            seen.add(line)
    return (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), again, len(covered))


def sample(seed):
    rng = random.Random(seed)
    texts = [None, "", "\n\n", " a\n a\na\n a ", "a b c a b c a", "é é\n" * 3, "# $ % < >", "x\r\nx\r\n", "w " * 30_000]
    for _ in range(200):
        lines = [" ".join(invented(rng, rng.randrange(8), 12)) + rng.choice(["", " ", "#", "é"]) for _ in range(rng.randrange(20))]
        texts.append("\n".join(lines))
    return texts


def test_measures_equal_brute_force(spark):
    texts = sample(1)
    got = qr.measure_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)).collect()
    assert {r.doc_id: tuple(r[m] for m in qr.MEASURES[:5]) for r in got} == {i: brute_force(t) for i, t in enumerate(texts)}


def test_cutoffs_keep_their_promise():
    """Over many draws, more than the allowed share of good texts is lost at most as often as allowed."""
    rng, broken = np.random.default_rng(1), 0
    for _ in range(300):
        good, bad = rng.beta(2, 12, 400), rng.beta(4, 6, 200)
        counts = lambda x: np.bincount(np.ceil(x * qr.LEVELS).astype(int), minlength=qr.LEVELS + 1)
        level = qr.choose_level(counts(good), counts(bad), risk=0.05, error=0.05)
        if level is not None:
            broken += (rng.beta(2, 12, 20_000) > level / qr.LEVELS).mean() > 0.05
    assert broken <= 0.05 * 300 + 10


def test_rare_strata_are_judged(spark):
    rng, rows = random.Random(3), []
    for lang in ("en", "fr", None):
        for i in range(240):
            text = " ".join(invented(rng, 80, 10**6))
            rows.append((len(rows), lang, int(i >= 40), text if i >= 40 else text.replace("w", "#" if i % 2 else "W")))
    docs = spark.createDataFrame(rows, "doc_id long, lang string, quality int, text string")
    kept = {r.doc_id for r in qr.keep_good(docs, docs.select("doc_id", "quality")).collect()}
    assert kept == {i for i, _, good, _ in rows if good}


def test_few_labels_give_no_cutoff_and_rows_stay_whole(spark):
    text = " ".join(f"w{i}" for i in range(80))
    docs = spark.createDataFrame([(1, text, None, 3), (2, None, "en", 4), (3, "short", "en", 5)], "doc_id long, text string, lang string, kept int")
    labels = spark.createDataFrame([(1, 1), (2, 0), (9, None)], "doc_id long, quality int")
    kept = qr.keep_good(docs, labels)
    assert kept.columns == docs.columns and [tuple(r) for r in kept.collect()] == [(1, text, None, 3)]
    assert qr.keep_good(docs.limit(0), labels.limit(0)).count() == 0
