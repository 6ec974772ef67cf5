import os
import random
from collections import defaultdict

import numpy as np
import pytest

from dimflow.llm import sequence_packing as sp

PATH = os.path.join(os.environ["TOKENIZER_DIR"], sp.VOCABULARY_FILE)


def check(rows, expected, window):
    """Every token lies in exactly one piece and sequences have no gaps; returns the padding."""
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert set(documents) == set(expected)
    for doc_id, pieces in documents.items():
        pieces.sort(key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.tokens, "<u4") for r in pieces]).tolist()
        assert ids == expected[doc_id]
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    padding = 0
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        ends = np.cumsum([0, *(r.length for r in pieces)]).tolist()
        assert [r.offset for r in pieces] == ends[:-1] and ends[-1] <= window
        padding += 0 if ends[-1] & (ends[-1] - 1) == 0 else window - ends[-1]
    return padding


def test_every_token_once_with_little_padding(spark):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(PATH)
    rng = random.Random(3)
    letters = "abcDEF éüß́  \n\t'.,012😀漢字 "
    texts = [None, "", " ", "One one. ONE, x.. é. A<|endoftext|>. 'S. it's! a1. H\u0331. <|ENDOFTEXT|>?", "I'm  we'll it's", "<|endoftext|> x", "a" * 5000, "Σ ΑΣ ΣΑ"]
    texts += ["".join(rng.choice(letters) for _ in range(rng.choice([5, 200, 3000]))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    expected = {i: plain.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    rows = sp.packed_documents(docs.repartition(3), PATH, window=256).collect()
    total = sum(map(len, expected.values()))
    assert check(rows, expected, 256) <= sp.LOOSE * total


def test_blocks_hand_their_rest_on(spark, monkeypatch):
    pieces = [(i, 0, 150) for i in range(40)]
    sequences, rest = sp.pack_block(pieces, 256, last=False)
    assert all(sum(p[2] for p in s) == 256 for s in sequences)
    assert sum(p[2] for s in sequences for p in s) + sum(p[2] for p in rest) == 6000
    final, none = sp.pack_block(rest, 256, last=True)
    assert not none and all((n := sum(p[2] for p in s)) & (n - 1) == 0 for s in final)


def test_best_fit_equals_a_plain_search():
    rng = random.Random(5)
    for _ in range(50):
        lengths = [rng.randrange(1, 65) for _ in range(rng.randrange(1, 80))]
        free: list[int] = []
        for n in sorted(lengths, reverse=True):
            fitting = [i for i, f in enumerate(free) if f >= n]
            if fitting:
                free[min(fitting, key=lambda i: free[i])] -= n
            else:
                free.append(64 - n)
        packed = sp.best_fit([(i, 0, n) for i, n in enumerate(lengths)], 64)
        assert sorted(64 - sum(p[2] for p in w) for w in packed) == sorted(free)


@pytest.mark.parametrize("rows", [[], [(None, "one two"), (None, "one two"), (4, None)]])
def test_odd_tables(spark, rows):
    got = sp.packed_documents(spark.createDataFrame(rows, "doc_id long, text string"), PATH).collect()
    assert sum(r.length for r in got) == (7 if rows else 0)


def test_words_in_other_case_or_with_marks_are_not_encoded_again():
    known = sp.word_ids(open(PATH, encoding="utf-8").read())
    plain, encoded = known.encode, []
    fresh = sp.KnownIds(lambda words: encoded.extend(words) or plain(words), any_case=known.any_case, ends=known.ends)
    words = ["word", "Word", "word.", "WORD,", "word..", "é."]
    ids = np.frombuffer(fresh.join(words), "<u4").tolist()
    assert ids == [i for part in plain(words) for i in part]
    assert sorted(filter(None, encoded)) == sorted(["word", ".", ",", "word..", "é."])
