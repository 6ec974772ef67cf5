"""Find personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Strict patterns with their checks (byte ranges, checksum, number of digits) give
the base spans, which always stay. Loose patterns propose many more spans, such as
numbers written with other separators or addresses with "(at)". Boosted decision
trees, some for each kind, judge those by their format and the words around them. The trees learn from
the proposals themselves: one that meets a base span is a good example, one that
fails the check of its kind a bad one. All others are unproven and teach nothing, so
the trees do not learn to reject what the strict patterns miss. Half of
the documents train the trees; the other half calibrates the score from which on
a proposal is taken, so that nine in ten examples taken there are good ones. In half of
the examples the word before, such as "card", is hidden, so that a good format can do without it.

Numbers can stand side by side, so parts of a run of digits that pass the checksum of
cards are proposed too, from any group of four digits or more on. Of proposals that overlap, the
first one taken stays.

Everything runs as DataFrame expressions. Features are bits, so the trees train on
counts of at most ``2 ** len(FEATURES)`` combinations, whatever the size of the data.

Null texts are empty. Rows with equal ids are judged one by one. Positions count
code points from 0; ends are exclusive.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from dimflow.llm.textblocks import stored
from dimflow.sources.tables import table

KINDS = ["email", "ip", "card", "phone"]

# Possessive repeats never step back, so that long runs of one kind of character stay cheap.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?=(?:[0-9][\x20-]?){13}[0-9])[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "address": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:\x20?@\x20?|\x20?[(\[]at[)\]]\x20?)[A-Za-z0-9-]++"
               r"(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]++)++",
    "number": r"(?<![A-Za-z0-9])[+(]?[0-9](?:[\x20()./-]{0,2}[0-9]){6,}+",
}
# Cards by length, from a group of four digits or more to the end of a group. A match is the first group only, so that they can overlap.
PARTS = {f"part_{n}": rf"(?<![0-9])(?=[0-9]{{4}})(?=([0-9](?:[\x20./-]{{0,2}}[0-9]){{{n - 1}}})(?![0-9]))[0-9]++" for n in range(14, 20)}
# Texts without these hold no match, and looking for them is cheap.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]{2}|[0-9][ -][0-9]", "phone": r"\+[0-9]",
         "address": r"@|[(\[]at[)\]]", "number": "[0-9]"} | {
    part: r"[0-9](?:[\x20./-]{0,2}[0-9]){13}" for part in PARTS}
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
_CUES = r"(?i)(?:phone|tel|call|fax|mobile|card|mail|contact|address|\bip)\W*$"
BEFORE = 16

ROUNDS, STEP, SHRINK = 20, 0.5, 1.0
PRECISION = 0.9


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_checksum(digits: Column) -> Column:
    """Luhn: from the right, every second digit counts double, less 9 if above 9."""
    value = lambda i: F.substring(F.reverse(digits), i, 1).cast("int")
    doubled = lambda v: F.when(v > 4, 2 * v - 9).otherwise(2 * v)
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0),
                        lambda n, i: n + F.when(i % 2 == 0, doubled(value(i))).otherwise(value(i)))
    return total % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    digits = _digits(found)
    if kind == "ip":
        return found.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), passes_checksum(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _placed(hits: str, gaps: str) -> Column:
    """Start, end and text of each match, from the matches and what lies between them."""
    empty = F.array().cast("array<struct<start:int,end:int,found:string>>")
    step = lambda done, x: F.struct(
        (done["at"] + F.length(x["gap"]) + F.length(x["hit"])).alias("at"),
        F.concat(done["spans"], F.array(F.struct(
            (done["at"] + F.length(x["gap"])).alias("start"),
            (done["at"] + F.length(x["gap"]) + F.length(x["hit"])).alias("end"), x["hit"].alias("found")))).alias("spans"))
    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(hits)), hits, lambda g, h: F.struct(g.alias("gap"), h.alias("hit")))
    return F.when(F.size(hits) > 0, F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step,
                                                lambda done: done["spans"])).otherwise(empty)


def _checked(kind: str) -> Column:
    number = F.lit(KINDS.index(kind)).alias("kind")
    return F.transform(F.filter(kind, lambda s: _valid(kind, s["found"])), lambda s: F.struct(s["start"], number, s["end"]))


FEATURES = {
    "address": lambda s, before: s.rlike(r"@|[(\[]at[)\]]"),
    "spaces": lambda s, before: s.contains(" "),
    "brackets": lambda s, before: s.contains("("),
    "four_parts": lambda s, before: s.rlike(r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$"),
    "ends_in_four": lambda s, before: s.rlike("[^0-9][0-9]{4}$"),
    "phone_length": lambda s, before: F.length(_digits(s)).between(10, 12),
    "card_length": lambda s, before: F.length(_digits(s)).between(14, 19),
    "checksum": lambda s, before: F.when(F.length(_digits(s)).between(1, 19), passes_checksum(_digits(s))).otherwise(False),
    "cue": lambda s, before: before.rlike(_CUES),
    "after_space": lambda s, before: before.rlike(r"(?:^|\s)$"),
}


def _kind(found: Column) -> Column:
    """The kind that a proposal would be, as its number in ``KINDS``."""
    return (F.when(FEATURES["address"](found, None), 0).when(FEATURES["four_parts"](found, None), 1)
            .when(FEATURES["card_length"](found, None), 2).otherwise(3))


def _refuted(found: Column) -> Column:
    """Does a proposal fail the check of the kind that it would be?"""
    kind = _kind(found)
    return ~F.when(kind == 0, True).when(kind == 1, _valid("ip", found)).when(kind == 2, _valid("card", found)).otherwise(
        _valid("phone", found))


def find_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, the ``base`` spans and the ``proposed`` ones with the ``bits`` of their features and whether a check refutes them."""
    patterns = STRICT | LOOSE | PARTS
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    none = F.array().cast("array<string>")
    rows = rows.select("*", *[F.when(F.col("text").rlike(HINTS[k]), F.regexp_extract_all("text", F.lit(p), F.lit(0)))
                              .otherwise(none).alias(f"{k}_hits") for k, p in patterns.items()])
    rows = rows.select("*", *[F.when(F.size(f"{k}_hits") > 0, F.split("text", p, -1)).otherwise(none).alias(f"{k}_gaps")
                              for k, p in patterns.items()])
    rows = rows.select("doc_id", "text", *[_placed(f"{k}_hits", f"{k}_gaps").alias(k) for k in patterns])
    rows = rows.select("*", F.array_sort(F.concat(*map(_checked, KINDS))).alias("base"))
    whole = lambda part: F.zip_with(part, F.when(F.size(part) > 0, F.regexp_extract_all("text", F.lit(PARTS[part]), F.lit(1))).otherwise(none),
                                    lambda s, found: F.struct(s["start"], (s["start"] + F.length(found)).alias("end"), found.alias("found")))
    parts = F.filter(F.concat(*map(whole, PARTS)), lambda s: _valid("card", s["found"]) & ~meets("base", s))
    before = lambda s: F.substring("text", F.greatest(F.lit(1), s["start"] - BEFORE + 1), F.least(F.lit(BEFORE), s["start"]))
    bits = lambda s: sum((F.when(f(s["found"], before(s)), 1 << i).otherwise(0) for i, f in enumerate(FEATURES.values())), F.lit(0))
    proposed = F.transform(F.concat(*LOOSE, parts), lambda s: F.struct(
        s["start"], _kind(s["found"]).alias("kind"), s["end"], bits(s).alias("bits"), _refuted(s["found"]).alias("refuted")))
    return rows.select("doc_id", "base", proposed.alias("proposed"))


def meets(spans: str, one: Column) -> Column:
    return F.exists(spans, lambda b: (b["start"] < one["end"]) & (one["start"] < b["end"]))


def count_examples(found: DataFrame) -> list[tuple[int, int, bool, int, int]]:
    """``(kind, bits, held out, good, bad)`` of all proven proposals: one row for each combination of features."""
    cue = 1 << list(FEATURES).index("cue")
    each = found.select("doc_id", (F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1).alias("held"), F.explode(F.transform(
        "proposed", lambda p: F.struct(p["start"].alias("start"), p["kind"].alias("kind"), p["bits"].alias("bits"), p["refuted"].alias("refuted"),
                                       meets("base", p).cast("long").alias("good")))).alias("p")).where("p.good = 1 OR p.refuted")
    hidden = F.pmod(F.xxhash64("doc_id", "p.start"), F.lit(2)) == 1
    bits = F.when(hidden, F.col("p.bits").bitwiseAND(F.lit(~cue))).otherwise(F.col("p.bits"))
    rows = each.groupBy("p.kind", bits.alias("bits"), "held").agg(
        F.sum("p.good").alias("good"), F.sum(1 - F.col("p.good")).alias("bad")).collect()
    return sorted((r.kind, r.bits, r.held, r.good, r.bad) for r in rows)


def boost(examples: list[tuple[int, int, int]]) -> list[tuple[int, int, list[float]]]:
    """Trees of two features each, ``(a, b, leaves)``, fitted one after another to the logistic loss.

    A leaf that no example reaches takes the value of all examples together.
    """
    trees: list[tuple[int, int, list[float]]] = []
    scores = [0.0] * len(examples)
    for _ in range(ROUNDS if examples else 0):
        slopes = []
        for (bits, good, bad), score in zip(examples, scores):
            chance = 1 / (1 + math.exp(-score))
            slopes.append((bits, good - (good + bad) * chance, (good + bad) * chance * (1 - chance)))
        best = None
        for a, b in combinations(range(len(FEATURES)), 2):
            slope, curve, reached = [0.0] * 4, [SHRINK] * 4, [False] * 4
            for bits, g, h in slopes:
                leaf = 2 * (bits >> a & 1) + (bits >> b & 1)
                slope[leaf] += g
                curve[leaf] += h
                reached[leaf] = True
            gain = sum(g * g / h for g, h in zip(slope, curve))
            if best is None or gain > best[0]:
                common = sum(slope) / (sum(curve) - 3 * SHRINK)
                best = (gain, a, b, [STEP * (g / h if seen else common) for g, h, seen in zip(slope, curve, reached)])
        trees.append(best[1:])
        scores = [s + leaf_of(best[1:], bits) for s, (bits, _, _) in zip(scores, examples)]
    return trees


def leaf_of(tree: tuple[int, int, list[float]], bits: int) -> float:
    a, b, leaves = tree
    return leaves[2 * (bits >> a & 1) + (bits >> b & 1)]


def calibrate(trees: list, examples: list[tuple[int, int, int]], precision: float = PRECISION) -> float:
    """The lowest score from which on the share of good examples is at least ``precision``."""
    scored = sorted(((sum(leaf_of(t, bits) for t in trees), good, bad) for bits, good, bad in examples), reverse=True)
    cutoff, all_good, all_bad = math.inf, 0, 0
    for i, (score, good, bad) in enumerate(scored):
        all_good, all_bad = all_good + good, all_bad + bad
        last_of_score = i + 1 == len(scored) or scored[i + 1][0] < score
        if last_of_score and all_good and all_good >= precision * (all_good + all_bad):
            cutoff = score
    return cutoff


def judge(found: DataFrame, models: dict[int, tuple[list, float]]) -> DataFrame:
    """``found`` with ``spans``: the base and the proposals that meet none of them and that the
    trees of their kind take. ``models`` has the trees and the cutoff of each kind."""
    def score(trees: list, bits: Column) -> Column:
        bit = lambda i: F.shiftright(bits, i).bitwiseAND(F.lit(1))
        return sum((F.get(F.array(*map(F.lit, leaves)), 2 * bit(a) + bit(b)) for a, b, leaves in trees), F.lit(0.0))

    def likely(p: Column) -> Column:
        out = F.lit(False)
        for kind, (trees, cutoff) in models.items():
            if trees and not math.isinf(cutoff):
                out = F.when(p["kind"] == kind, score(trees, p["bits"]) >= cutoff - 1e-9).otherwise(out)
        return out

    taken = F.filter("proposed", lambda p: ~p["refuted"] & ~meets("base", p) & likely(p))
    ordered = F.array_sort(F.transform(taken, lambda p: F.struct(p["start"], p["kind"], p["end"])))
    none = F.array().cast(found.schema["base"].dataType)
    apart = F.aggregate(ordered, F.struct(F.lit(0).alias("end"), none.alias("spans")), lambda done, p: F.when(
        p["start"] >= done["end"], F.struct(p["end"].alias("end"), F.concat(done["spans"], F.array(p)).alias("spans"))).otherwise(done),
        lambda done: done["spans"])
    return found.withColumn("spans", F.array_sort(F.concat("base", apart)))


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, base, proposed, spans`` of every row; spans are (start, number in ``KINDS``, end)."""
    found = stored(find_spans(docs), "personal-spans")
    examples = count_examples(found)
    models = {}
    for kind in range(len(KINDS)):
        training, rest = ([(bits, good, bad) for k, bits, held, good, bad in examples if k == kind and held == h] for h in (False, True))
        trees = boost(training)
        models[kind] = (trees, calibrate(trees, rest))
    return judge(found, models)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the base spans, and all spans."""
    named = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(F.array(*map(F.lit, KINDS)), s["kind"]), s["start"], s["end"])), ",")
    count = lambda n: F.size(F.filter("base", lambda s: s["kind"] == n)).cast("long")
    return personal_data(table(spark, folder, "documents")).select(
        "doc_id", *[count(n).alias(f"n_{k}") for n, k in enumerate(KINDS)],
        F.sha2(named("base"), 256).alias("base_sha256"), named("spans").alias("spans"))
