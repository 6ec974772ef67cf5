import math
import random

import numpy as np
import pytest

from dimflow.llm import language_id as li
from dimflow.llm.textblocks import string_bytes
import pyarrow as pa

WORDS = {"en": "the and with that from this have been were which", "de": "der und mit dass von dies haben sind für über",
         "es": "el y con que desde esto haber sido niño año"}


def sentence(rng, lang, n=30):
    return " ".join(rng.choice(WORDS[lang].split()) for _ in range(n))


def plain_bits(text: bytes, counts: dict) -> float:
    """Code length by following the escapes one by one; ``counts`` maps contexts to followers."""
    total, padded = 0.0, b"\n\n\n" + text
    for i in range(3, len(padded)):
        for length in (3, 2, 1, 0):
            seen = counts.get(padded[i - length:i], {})
            if not seen:
                continue
            size = sum(seen.values()) + len(seen)
            if padded[i] in seen:
                total -= math.log2(seen[padded[i]] / size)
                break
            total -= math.log2(len(seen) / size)
        else:
            total += 8
    return total


def test_code_lengths_equal_the_plain_method():
    rng = random.Random(2)
    grams, trees = {}, [{}, {}]
    for lang, name in enumerate(("en", "de")):
        text = b"\n\n\n" + sentence(rng, name, 200).encode()
        for i in range(3, len(text)):
            key = (lang, int.from_bytes(text[i - 3:i + 1], "big"))
            grams[key] = grams.get(key, 0) + 1
            for length in range(4):
                seen = trees[lang].setdefault(text[i - length:i], {})
                seen[text[i]] = seen.get(text[i], 0) + 1
    tables = li.code_lengths(2, np.array([(a, b, n) for (a, b), n in grams.items()]))
    texts = ["the und", "", "q", "über that\n\nhaben", sentence(rng, "de")]
    got = li.text_bits(*string_bytes(pa.array(texts)), *tables)
    assert got == pytest.approx(np.array([[plain_bits(t.encode(), tree) for tree in trees] for t in texts]), rel=1e-5)


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(3)
    rows = [(i, sentence(rng, lang), lang) for i in range(300) for lang in [rng.choice(list(WORDS))]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = li.learn(docs.where("doc_id < 200"))
    got = li.tell(docs.where("doc_id >= 200"), *model).collect()
    assert len(got) == 100 and all(r.lang == r.lang_pred and 0.5 < r.score <= 1 for r in got)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 …!"), (4, "é"), (None, "with " * 50_000)], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in li.tell(odd, *model).collect()}
    assert [got[i] for i in (1, 2, 3)] == ["und"] * 3 and got[4] != "und" and got[None] == "en"


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert [(r.lang_pred, r.score) for r in li.tell(docs, *li.learn(docs)).collect()] == [("und", 0.0)]


def test_a_tree_does_not_depend_on_other_languages():
    rng = random.Random(5)
    grams = np.array(sorted(rng.sample(range(1 << 32), 2000)))
    own = np.column_stack([np.zeros(2000, np.int64), grams, np.arange(2000) % 9 + 1])
    many = np.concatenate([own + [lang, 0, 0] for lang in range(100)])
    texts = string_bytes(pa.array(["some words", "\x01\x02\x03\x04" * 9]))
    alone, among = li.text_bits(*texts, *li.code_lengths(1, own)), li.text_bits(*texts, *li.code_lengths(100, many))
    assert among.shape == (2, 100) and (among == alone).all()


def test_rare_languages_are_learned_beside_frequent_ones(spark):
    rng = random.Random(6)
    rows = [(i, sentence(rng, "en" if i % 50 else "de"), "en" if i % 50 else "de") for i in range(3000)]
    langs, counts = li.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample_rows=60)
    assert langs == ["de", "en"] and (counts[:, 0] == 0).sum() > 50
