import random
import re

from dimflow.llm import personal_data as pd_

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        v = int(c) * (1 + i % 2)
        total += v - 9 if v > 9 else v
    return total % 10 == 0


def brute_force(text):
    out = []
    for n, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m.group().split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 10 <= len(digits) <= 15):
                out.append((m.start(), n, m.end()))
    return sorted(out)


def with_checksum(rng, n):
    start = "".join(rng.choice("0123456789") for _ in range(n - 1))
    return next(start + c for c in "0123456789" if luhn(start + c))


# All addresses and numbers are made up for the test.
def invented(rng):
    n = lambda k: "".join(rng.choice("0123456789") for _ in range(k))
    return rng.choice([
        lambda: f"ann.{n(2)}@mail{n(1)}.example.com", lambda: f"a@b.c_d@e.f", lambda: "x@@y.z", lambda: f"{n(2)}.{n(2)}.{n(3)}.{n(1)}",
        lambda: "1.2.3.4.5.6.7.8.9", lambda: with_checksum(rng, 16), lambda: " ".join(re.findall("....", with_checksum(rng, 16))),
        lambda: n(16), lambda: n(25), lambda: f"+1 ({n(3)}) 555-{n(4)}", lambda: f"+{n(9)}", lambda: f"+{n(3)}..{n(8)}) ",
        lambda: f"({n(3)}) 555-{n(4)}", lambda: "größe …", lambda: "word", lambda: "1 2-3  4", lambda: "😀é"])()


def test_base_spans_equal_plain_matching(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice([" ", "", ", ", "\n"]).join(invented(rng) for _ in range(rng.randrange(12)))) for i in range(400)]
    rows += [(1000, None), (1001, ""), (1002, "a" * 200_000), (1003, "1" * 50_000), (1004, "1 " * 20_000), (1005, "+1" * 5000),
             (None, "ann@example.com")]
    got = pd_.find_spans(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {r.doc_id: [tuple(s) for s in r.base] for r in got} == {i: brute_force(t) for i, t in rows}


def test_trees_add_likely_spans_and_keep_the_base(spark):
    rng = random.Random(8)
    n = lambda k: "".join(rng.choice("0123456789") for _ in range(k))
    rows = [(i, f"please call +1 ({n(3)}) 555-{n(4)} now") for i in range(200)]
    rows += [(1000 + i, f"total {n(7)} and {n(8)} of it") for i in range(200)]
    rows += [(5000, "please call (269) 555-3296 now")]
    got = {r.doc_id: r for r in pd_.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(set(r.base) <= set(r.spans) for r in got.values())
    assert [tuple(s) for s in got[5000].spans] == [(12, 3, 26)] and not got[5000].base
    assert not any(r.spans for i, r in got.items() if 1000 <= i < 5000)


def test_common_forms_and_cards_side_by_side_are_found(spark):
    """All numbers and addresses are made up for the test."""
    rng = random.Random(9)
    n = lambda k: "".join(rng.choice("0123456789") for _ in range(k))
    rows = [(i, f"please call +1 ({n(3)}) 555-{n(4)} now, or pay by card {with_checksum(rng, 16)} here") for i in range(200)]
    rows += [(1000 + i, f"please call ({n(3)}) 555-{n(4)} now") for i in range(200)]
    rows += [(2000 + i, f"write to ann{n(3)}@example.com today") for i in range(100)]
    rows += [(3000 + i, f"write to ann{n(3)} (at) example.com today") for i in range(100)]
    rows += [(4000 + i, f"total {n(7)} and {n(8)} of it") for i in range(200)]
    rows += [(5000, "pay by card 7536784127813050 4845168114407329 here")]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in pd_.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i] == [(12, 3, 26)] for i in range(1000, 1200))
    assert all([s[:2] for s in got[i]] == [(9, 0)] for i in range(3000, 3100))
    assert not any(got[i] for i in range(4000, 4200))
    assert got[5000] == [(12, 2, 28), (29, 2, 45)]


def test_a_lone_card_without_a_cue_is_found_by_its_format(spark):
    """All numbers are made up for the test."""
    rng = random.Random(10)
    rows = [(i, f"pay by card {with_checksum(rng, 16)} here") for i in range(200)]
    wrong = lambda card: card[:-1] + str((int(card[-1]) + 1) % 10)
    rows += [(1000 + i, f"order {wrong(with_checksum(rng, 16))} here") for i in range(200)]
    rows += [(5000, "see 7536/7841/2781/3050 here"), (5001, "see 7536/7841/2781/3051 here")]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in pd_.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[5000] == [(4, 2, 23)] and not got[5001] and not any(got[i] for i in range(1000, 1200))


def test_empty_table(spark):
    assert pd_.personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
