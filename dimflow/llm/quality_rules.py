"""Quality rules whose cutoffs carry a guarantee on falsely rejected documents.

Each rule is a share of a text that junk drives up (symbols, repeated words,
capitals, ...). A document is rejected when a share exceeds the cutoff of its
stratum (by default its language). Cutoffs come from labelled documents, for all
rules together. One in ``ORDERING`` good documents and the bad ones put joint
settings of all rules in order, from lenient to strict: for a falling price of lost
good documents, each rule takes the cutoff that is worth most. The other good
documents certify: a setting holds while an exact binomial test shows that all its
rules together reject fewer than ``risk`` of the good documents, at level
``error / strata``. Testing in a fixed order needs no further correction for the
number of settings, and the division by strata (Bonferroni) covers all the tests
together: with probability ``1 - error`` no stratum loses more than ``risk`` of its
good documents. Among the certified settings the one that separates bad from good
best is taken, so a setting that gains nothing is not used up to its limit.

A stratum with too few labelled documents to certify anything (under about 115 good
ones for four strata) gets no cutoff and only the fixed base rules. Null and empty texts have zero words and fail
the base rules; a null stratum is a stratum of its own.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructField

from dimflow.llm.textblocks import (hash_sums, line_spans, mix, numbered, repeated, span_hashes, stored,
                                    with_measures, word_spans)
from dimflow.sources.tables import table

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks"]
SYMBOLS = b"#*$%&|<>"
LEVELS = 100                        # cutoffs lie at 0.00, 0.01, ..., 0.99
ORDERING = 4
PRICES = [2 ** (k / 4) for k in range(40, -1, -1)]

# name: (numerator, denominator)
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "exclamations": ("n_marks", "word_chars"),
}


def _measure(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    texts = len(offsets) - 1
    starts, ends, first = word_spans(data, offsets)
    sums = hash_sums(data)

    def per_text(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[offsets[1:]] - total[offsets[:-1]]

    solid = ~((data == 32) | ((data >= 9) & (data <= 13)))
    n_words = np.diff(first)

    lines, line_ends, _ = line_spans(data, offsets)
    filled = np.searchsorted(starts, lines) < np.searchsorted(starts, line_ends)
    lines, line_ends = lines[filled], line_ends[filled]
    owner = np.searchsorted(offsets, lines, "right") - 1
    _, again = repeated(mix(span_hashes(sums, lines, line_ends) + mix(owner.astype(np.uint64) + np.uint64(1))))

    words = span_hashes(sums, starts, ends)
    text_of = np.repeat(np.arange(texts), n_words)
    covered = np.zeros(len(words), bool)
    if len(words) >= 3:
        whole = np.flatnonzero(text_of[2:] == text_of[:-2])
        keys = mix(mix(mix(words[whole]) + words[whole + 1]) + words[whole + 2] + mix(text_of[whole].astype(np.uint64) + np.uint64(1)))
        hits = whole[repeated(keys)[0]]
        for step in range(3):
            covered[hits + step] = True
    return [n_words, per_text(solid & ((data & 0xC0) != 0x80)), per_text(np.isin(data, list(SYMBOLS))),
            np.bincount(owner[again], minlength=texts), np.bincount(text_of[covered], minlength=texts),
            per_text((data >= 65) & (data <= 90)), per_text(data == 33)]


def measure_texts(docs: DataFrame, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Per row: words, characters in words, symbols, repeated lines and words, capitals, ``!``.

    A repeated line holds a word and equals an earlier line of its text; a
    repeated word lies in a window of three words that its text has twice.
    """
    return with_measures(docs, text, [StructField(m, LongType()) for m in MEASURES], _measure, keep_text)


def _shares() -> list:
    return [F.least(F.lit(1.0), F.col(a) / F.greatest(F.col(b), F.lit(1))) for a, b in RULES.values()]


def chance_at_most(k: int, n: int, p: float) -> float:
    """P(X <= k) for X binomial with ``n`` trials of chance ``p``, summed exactly."""
    if k >= n:
        return 1.0
    logs = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
            + i * math.log(p) + (n - i) * math.log1p(-p) for i in range(k + 1)]
    return min(1.0, math.fsum(map(math.exp, logs)))


def choose_level(good: np.ndarray, bad: np.ndarray, risk: float, error: float) -> int | None:
    """The certified level that separates best, or None.

    ``good[i]`` and ``bad[i]`` count labelled documents that level ``i`` and those
    above keep and all below reject. The highest level is tested first.
    """
    n_good, n_bad = int(good.sum()), int(bad.sum())
    best, chosen = 0.0, None
    lost = caught = 0
    for level in range(len(good) - 2, -1, -1):
        lost, caught = lost + int(good[level + 1]), caught + int(bad[level + 1])
        if lost >= risk * n_good or chance_at_most(lost, n_good, risk) > error:
            break
        gain = caught / max(n_bad, 1) - lost / max(n_good, 1)
        if gain > best:
            best, chosen = gain, level
    return chosen


def order_settings(good: np.ndarray, bad: np.ndarray) -> list[list[float | None]]:
    """For each of ``PRICES`` a cutoff or None for every rule; each setting rejects all that the one before does.

    ``good[rule, i]`` and ``bad[rule, i]`` count documents whose share lies above
    cutoff ``i - 1`` and not above ``i``.
    """
    above = lambda counts: counts[:, ::-1].cumsum(axis=1)[:, :-1]       # by cutoff, the most lenient first
    lost = (above(good) + 1) / (good[0].sum() + 1)
    caught = above(bad) / max(bad[0].sum(), 1)
    settings = []
    for price in PRICES:
        worth = caught - price * lost
        settings.append([(LEVELS - 1 - int(w.argmax())) / LEVELS if w.max() > 0 else None for w in worth])
    return settings


def _exceeded(cutoffs) -> list:
    """For each rule: does the share exceed its cutoff? Null without one."""
    return [share > F.get(cutoffs, F.lit(i)) for i, share in enumerate(_shares())]


def learn_cutoffs(measures: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.05,
                  error: float = 0.05) -> DataFrame:
    """One row per stratum: ``_stratum`` and ``_cutoffs``, a cutoff or null for each rule.

    ``measures`` has doc_id, the stratum and the measures; ``labels`` doc_id and
    quality (1 good, 0 bad; other rows are left out).
    """
    marked = measures.join(labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").alias("_good")),
                           "doc_id").withColumn("_orders", F.pmod(F.xxhash64("doc_id"), F.lit(ORDERING)) == 0)
    sums = [F.sum("_good").cast("long").alias("good"), F.sum(1 - F.col("_good")).cast("long").alias("bad")]
    kind = measures.schema[stratum].dataType.simpleString()

    def order(frame):
        import pandas as pd
        good, bad = np.zeros((len(RULES), LEVELS + 1)), np.zeros((len(RULES), LEVELS + 1))
        np.add.at(good, (frame.rule.to_numpy(), frame.level.to_numpy()), frame.good.to_numpy())
        np.add.at(bad, (frame.rule.to_numpy(), frame.level.to_numpy()), frame.bad.to_numpy())
        return pd.DataFrame({"_stratum": frame._stratum.iloc[:1].to_numpy(), "_settings": [order_settings(good, bad)]})

    levels = [F.ceil(s * LEVELS).cast("int") for s in _shares()]
    counts = (marked.where("_orders OR _good = 0")
              .select(F.col(stratum).alias("_stratum"), "_good", F.posexplode(F.array(*levels)).alias("rule", "level"))
              .groupBy("_stratum", "rule", "level").agg(*sums))
    settings = stored(counts.groupBy("_stratum").applyInPandas(order, f"_stratum {kind}, _settings array<array<double>>"),
                      "quality-settings")

    passes = lambda cutoffs: ~F.coalesce(F.array_max(F.array(*_exceeded(cutoffs))), F.lit(False))
    verdicts = (marked.where("NOT _orders OR _good = 0").join(F.broadcast(settings), F.col(stratum).eqNullSafe(F.col("_stratum")))
                .groupBy("_stratum", F.size(F.filter("_settings", passes)).alias("passed")).agg(*sums))
    verdicts = stored(verdicts, "quality-verdicts")
    strata = max(1, settings.count())

    def choose(frame):
        import pandas as pd
        good, bad = np.zeros(len(PRICES) + 1), np.zeros(len(PRICES) + 1)
        np.add.at(good, len(PRICES) - frame.passed.to_numpy(), frame.good.to_numpy())
        np.add.at(bad, len(PRICES) - frame.passed.to_numpy(), frame.bad.to_numpy())
        level = choose_level(good, bad, risk, error / strata)
        return pd.DataFrame({"_of": frame._stratum.iloc[:1].to_numpy(), "_setting": [-1 if level is None else len(PRICES) - 1 - level]})

    chosen = verdicts.groupBy("_stratum").applyInPandas(choose, f"_of {kind}, _setting int")
    return stored(settings.join(chosen, F.col("_stratum").eqNullSafe(F.col("_of")))
                  .select("_stratum", F.get("_settings", F.col("_setting")).alias("_cutoffs")), "quality-cutoffs")


def judge(measures: DataFrame, cutoffs: DataFrame, stratum: str = "lang", min_words: int = 50) -> DataFrame:
    """Add ``base_failed``, ``failed_rules`` (names) and ``kept`` to measured rows."""
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    failed = [F.when(exceeded, F.lit(name)) for name, exceeded in zip(RULES, _exceeded(F.col("_cutoffs")))]
    return (measures.join(cutoffs, F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
            .withColumn("base_failed", base)
            .withColumn("failed_rules", F.array_compact(F.array(*failed)))
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
            .drop("_stratum", "_cutoffs"))


def keep_good(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The rows of ``docs`` that pass the base rules and the learned cutoffs, unchanged."""
    measures = stored(measure_texts(docs.select("doc_id", stratum, "text")), "quality-measures")
    cutoffs = learn_cutoffs(measures, labels, stratum)
    plain = numbered(docs)
    at = dict(zip(docs.columns, plain.columns))
    measured = measure_texts(plain, at["text"], keep_text=True)
    return judge(measured, cutoffs, at[stratum]).where("kept").select(*plain.columns).toDF(*docs.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document, with cutoffs learned per language."""
    docs = table(spark, folder, "documents").select("doc_id", "lang", "text")
    measures = stored(measure_texts(docs), "quality-measures")
    cutoffs = learn_cutoffs(measures, table(spark, folder, "labels"))
    return judge(measures, cutoffs).select("doc_id", *MEASURES[:5], "base_failed", "kept", "failed_rules")
