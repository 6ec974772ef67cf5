import os
import random

import pytest

from dimflow.llm import byte_pairs


def test_equals_tiktoken_and_returns_the_bytes(spark):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = byte_pairs.read_ranks(byte_pairs.rank_path())
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    letters = "abcdefghij éüßñ  \n\t'.,0123😀漢字\u0000 ا"
    texts = [None, "", " ", "\n\n  \n x", "I'm we'll  it's", "<|endoftext|>", "a" * 3000, " " * 500, "é" * 999, "=" * 700]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randrange(200))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    path = byte_pairs.rank_path(os.environ["TOKENIZER_DIR"])
    got = {r.doc_id: r for r in byte_pairs.decode_ids(byte_pairs.encode_texts(docs, path), path).collect()}
    for i, text in enumerate(texts):
        assert got[i].ids == plain.encode_ordinary(text or "")
        assert bytes(got[i].decoded) == (text or "").encode()


def test_other_columns_stay(spark):
    docs = spark.createDataFrame([(1, "a b", None, 5)], "doc_id long, text string, decoded string, ids int")
    encoded = byte_pairs.encode_texts(docs, byte_pairs.rank_path())
    assert encoded.columns == ["doc_id", "decoded", "ids"] and encoded.first().ids
    assert byte_pairs.encode_texts(docs.limit(0), byte_pairs.rank_path()).count() == 0
