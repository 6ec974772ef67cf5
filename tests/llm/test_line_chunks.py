import random
from collections import Counter

import pytest

from dimflow.llm import line_chunks
from tests.llm.helpers import words


def passages(text):
    """All neighbouring lines with words, and long single ones: (their contents, first line, last line)."""
    lines = (text or "").split("\n")
    filled = [i for i, line in enumerate(lines) if words(line)]
    pairs = [((lines[a], lines[b]), a, b) for a, b in zip(filled, filled[1:])]
    return pairs + [((lines[i],), i, i) for i in filled if len(words(lines[i])) >= 50]


def brute_force(rows):
    """Take out the lines of repeated passages unless a first place needs them."""
    times, seen, left = Counter(p for _, text in rows for p, *_ in passages(text)), set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        gone, kept = set(), set()
        for passage, a, b in sorted(passages(text), key=lambda p: p[1]):
            if times[passage] > 1:
                (gone if passage in seen else kept).update(range(a, b + 1))
            seen.add(passage)
        left[doc] = text and "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone - kept)
    return left


def sample(seed):
    rng = random.Random(seed)
    line = lambda: "".join(rng.choice("abcé ") for _ in range(rng.randrange(12)))
    shared = [[line() + str(i) for _ in range(12)] for i in range(5)]
    texts = [None, "", "\n", "\n\n\n\n", "one line", "a\nb"]
    for _ in range(150):
        texts.append("\n".join([line() for _ in range(rng.randrange(6))] + rng.choice(shared) + [line() for _ in range(rng.randrange(6))]))
    rng.shuffle(texts)
    return [(5 * i % 997, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_brute_force(spark, seed):
    rows = sample(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.text for r in line_chunks.drop_repeated_lines(docs).collect()}
    assert got == brute_force(rows)
    # Whatever the rule: each repeated passage still stands somewhere.
    before, after = (Counter(p for text in texts for p, *_ in passages(text)) for texts in ((t for _, t in rows), got.values()))
    assert {p for p, n in before.items() if n > 1} <= after.keys()
    assert sum(len(t or "") for t in got.values()) < 0.7 * sum(len(t or "") for _, t in rows)


def test_short_passages_and_long_lines_go_whatever_is_beside_them(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = []
    for n in range(2, 6):
        for i in range(20):
            shared = [f"passage {n} {i} line {k}" for k in range(n)]
            rows += [(len(rows) + k, "\n".join([f"before {n} {i} {k}", *shared, f"after {n} {i} {k}"])) for k in range(2)]
    rows += [(900, f"x\n{long}\ny"), (901, f"z\n{long}\n\nshort"), (902, "u\n\n\nv\nshort")]
    got = {r.doc_id: r.text for r in line_chunks.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i] == text for i, text in rows if i < 900 and i % 2 == 0)
    assert all(got[i].split("\n") == [text.split("\n")[0], text.split("\n")[-1]] for i, text in rows if i < 900 and i % 2)
    assert (got[900], got[901], got[902]) == (rows[-3][1], "z\n\nshort", rows[-1][1])


def test_odd_rows_stay(spark):
    text = "\n".join(f"line {i}" for i in range(30))
    docs = spark.createDataFrame([(None, text, 1), (4, text, 2), (4, None, 3)], "doc_id long, text string, key int")
    out = line_chunks.drop_repeated_lines(docs)
    assert out.columns == docs.columns and out.count() == 3
    assert out.where("key = 2").first().text == text and len(out.where("key = 1").first().text) < len(text)
    assert line_chunks.drop_repeated_lines(docs.limit(0)).count() == 0


def test_overlapping_passages_keep_one_whole_copy_each(spark):
    rows = [(1, "q\nr"), (2, "p\nq\nr"), (3, "p\nq")]
    got = {r.doc_id: r.text for r in line_chunks.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: "q\nr", 2: "p\nq", 3: ""}


def test_rows_with_equal_or_no_ids_keep_their_own_lines(spark):
    rows = [(None, "a\nb\nonly here"), (None, "mine 1\nmine 2\nmine 3\na\nb"), (7, "a\nb"), (7, "x\na\nb\ny"), (7, "own 1\nown 2\nown 3")]
    got = sorted(r.text for r in line_chunks.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert "own 1\nown 2\nown 3" in got and "only here" in got and "mine 1\nmine 2\nmine 3" in got
    assert sum("a\nb" in text for text in got) == 1
