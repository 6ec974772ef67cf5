import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from dimflow.llm import phrase_mining as pm
from dimflow.llm.phrase_automata import PhraseAutomaton


def expected_rows(docs, least, reported):
    counts, n = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in found.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and p in (q[:2], q[1:]) for q, b in found.items()):
                continue
            score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:reported], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


def test_equals_plain_counts(spark, monkeypatch):
    rng = random.Random(8)
    vocabulary = ["the", "The", "of", "new", "york", "New York", "ÉTÉ", "été", "a,b", "x.", "\n", "\t", "é", "😀", "z z", "to be", "or not"]
    docs = [(rng.choice(["en", "fr", None, "und"]), " ".join(rng.choice(vocabulary) for _ in range(rng.randrange(60)))) for _ in range(400)]
    docs += [("en", None), (None, ""), ("de", "nur einmal"), ("en", "new york city " * 40)]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "lang string, text string, words string").repartition(5)
    expected = expected_rows(docs, 10, 25)
    assert expected
    for bytes_per_range, gathered in ((32 << 20, 4_000_000), (2000, 500)):
        monkeypatch.setattr(pm, "RANGE_BYTES", bytes_per_range)
        monkeypatch.setattr(pm, "GATHERED", gathered)
        assert sorted(map(tuple, pm.phrases(frame, reported=25).collect())) == expected


def test_no_rows(spark):
    assert pm.phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert pm.phrases(spark.createDataFrame([("en", None), ("en", " ,")], "lang string, text string")).count() == 0


def test_automata_count_every_path():
    rng = random.Random(4)
    total, automata = Counter(), []
    for _ in range(6):
        words = [rng.choice("abcde") + rng.choice(["", "é"]) for _ in range(200)]
        joined = [rng.random() < 0.8 for _ in words[1:]] + [False]
        for i in range(len(words)):
            for size in (1, 2, 3):
                if i + size <= len(words) and all(joined[i:i + size - 1]):
                    total[tuple(words[i:i + size])] += 1
        automata.append(PhraseAutomaton.of_sequence(pa.array(words, pa.large_string()), np.array(joined), 3))
    parts = [part for a in automata for _, part in a.split([r % 5 for r in pm.state_ranges(a, 4)], 5)]
    whole = PhraseAutomaton.union([PhraseAutomaton.from_bytes(p.to_bytes()) for p in parts])
    spelled = [whole.words.to_pylist()[i] for i in range(len(whole.words))]
    got = {tuple(spelled[w[i]] for w in whole.paths(d)): int(n) for d in range(3) for i, n in enumerate(whole.depths[d][2])}
    assert got == dict(total)
    asked = [*total, ("zz",), ("a", "zz"), ("a", "b", "zz")]
    columns = [pa.array([p[i] if len(p) > i else None for p in asked], pa.large_string()) for i in range(3)]
    assert whole.weights(columns).tolist() == [total[p] for p in asked]


def test_counting_holds_little_memory():
    rng = random.Random(6)
    texts = [" ".join(f"w{rng.randrange(20_000)}" for _ in range(1000)) for _ in range(1500)]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * len(texts), "text": texts})
    tracemalloc.start()
    words = sum(int(automaton.depths[0][2].sum()) for _, automaton in pm.gathered_phrases([batch], pm.GATHERED))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert words == 1_500_000 and peak < 200 << 20
