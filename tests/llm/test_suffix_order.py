import random

import numpy as np

from dimflow.llm.suffix_order import suffix_orders


def test_equals_sorting():
    rng = random.Random(4)
    texts = [b"", b"a", b"aaaaaaa", b"banana", b"mississippi", b"abababab", b"bababab", b"zyxw"]
    texts += [bytes(rng.choice(b"ab") for _ in range(rng.randrange(60))) for _ in range(300)]
    texts += [bytes(rng.choice(b"abcdefgh") for _ in range(rng.randrange(200))) for _ in range(50)]
    ended = [[c + 1 for c in t] + [0] for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in ended])])
    got = suffix_orders(np.concatenate([np.array(t) for t in ended]), offsets)
    for t, a, b in zip(ended, offsets[:-1], offsets[1:]):
        assert (got[a:b] - a).tolist() == sorted(range(len(t)), key=lambda i: t[i:])


def test_no_text():
    assert len(suffix_orders(np.zeros(0, np.int64), np.zeros(1, np.int64))) == 0
