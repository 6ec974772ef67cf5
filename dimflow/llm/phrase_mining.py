"""Mines phrases whose words occur together far more often than apart.

Each task counts the phrases of its documents in one automaton per language,
cuts it by prefix and sends the cuts on. They are united in two steps, first
those of some tasks, then all of a prefix range, so the number of messages stays
in proportion to the text. How often the parts of a phrase occur comes from
running the parts through the automaton of their range. Nothing is sampled; only
phrases below the least count leave, once all of the corpus is counted.

Words are runs of characters without spaces and tabs, with A to Z in lower case.
Phrases do not reach over line ends or any of ``.,;:!?``. A null text is empty and
a null language counts as ``und``. Repeated rows count each time. Only the text and
the language are read, so other columns cannot clash.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from dimflow.llm.phrase_automata import PhraseAutomaton, word_hashes
from dimflow.llm.textblocks import mix, stored, text_slices
from dimflow.sources.tables import table

BREAKS = b".,;:!?\n\v\f\r"
BLANKS = b" \t"
LONGEST = 3
LEAST_COUNT = 10
REPORTED = 2000
# A phrase inside a longer one leaves if the longer one has this share of its occurrences.
INSIDE_PERCENT = 50
# Text per prefix range, and phrases that a task gathers before it sends them on. Every core
# holds one of each at a time, and its process keeps that memory, so both are small.
RANGE_BYTES = 8 << 20
GATHERED = 1_000_000
SLICE_BYTES = 1 << 20
# Parts of a language that are ranked on their own first.
RANKED_PARTS = 256

KINDS = np.zeros(256, np.uint8)
KINDS[list(BLANKS)] = 1
KINDS[list(BREAKS)] = 2


def phrase_words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All words of some texts, and whether the next word goes on in the same piece."""
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    kinds = KINDS[data]
    solid = kinds == 0
    first = solid & ~np.append(False, solid[:-1])
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = solid[edges]
    starts = np.flatnonzero(first)
    sizes = np.bincount(np.cumsum(first)[solid] - 1, minlength=len(starts))
    ends = np.append(0, np.cumsum(sizes)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data[solid])])
    piece = np.cumsum(kinds == 2)[starts] + np.searchsorted(offsets, starts, "right") * (len(data) + 1)
    return words, np.append(piece[1:] == piece[:-1], False)[:len(starts)]


def state_ranges(automaton: PhraseAutomaton, side: int) -> list[np.ndarray]:
    return [(h % np.uint64(side * side)).astype(np.int64) for h in automaton.part_hashes()]


def gathered_phrases(batches: Iterable[pa.RecordBatch], most: int) -> Iterator[tuple[str, PhraseAutomaton]]:
    """The phrases of all texts by language, in automata sent on as soon as they count over ``most`` phrases."""
    gathered: dict[str, list[PhraseAutomaton]] = defaultdict(list)
    held = 0
    for batch in batches:
        for lang in pc.unique(batch.column("lang")).to_pylist():
            rows = batch.filter(pc.equal(batch.column("lang"), lang))
            for _, data, offsets in text_slices(iter([rows]), "text", SLICE_BYTES):
                gathered[lang].append(PhraseAutomaton.of_sequence(*phrase_words(data, offsets), LONGEST))
                held += gathered[lang][-1].states()
                if held > most:
                    while gathered:
                        known, automata = gathered.popitem()
                        yield known, PhraseAutomaton.union(automata)
                    held = 0
    for lang, automata in gathered.items():
        yield lang, PhraseAutomaton.union(automata)


def counted_phrases(texts: DataFrame, side: int, least: int) -> DataFrame:
    """One automaton per language and prefix range with all phrases that occur ``least`` times."""
    cut = "lang string, prefix int, shard int, automaton binary"

    def count(batches):
        shard = TaskContext.get().partitionId() % side
        for lang, whole in gathered_phrases(batches, GATHERED):
            for prefix, part in whole.split([r // side for r in state_ranges(whole, side)], side):
                yield row(lang, prefix, shard, part)

    def row(lang, prefix, shard, automaton):
        return pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([prefix], pa.int32()), pa.array([shard], pa.int32()),
                                           pa.array([automaton.to_bytes()])], ["lang", "prefix", "shard", "automaton"])

    def united(rows: pa.Table) -> PhraseAutomaton:
        return PhraseAutomaton.union([PhraseAutomaton.from_bytes(a.as_py()) for a in rows.column("automaton")])

    def unite_shards(rows: pa.Table) -> pa.Table:
        whole, lang = united(rows), rows.column("lang")[0].as_py()
        return pa.Table.from_batches([row(lang, prefix, 0, part)
                                      for prefix, part in whole.split(state_ranges(whole, side), side * side)]
                                     or [row(lang, 0, 0, whole)])

    def unite_range(rows: pa.Table) -> pa.Table:
        whole = united(rows)
        often = whole.keep([np.flatnonzero(weight >= least) for *_, weight in whole.depths])
        return pa.table({"lang": rows.column("lang").slice(0, 1), "prefix": rows.column("prefix").slice(0, 1),
                         "words": pa.array([int(whole.depths[0][2].sum())]), "automaton": pa.array([often.to_bytes()])})

    return (texts.mapInArrow(count, cut)
            .groupBy("lang", "prefix", "shard").applyInArrow(unite_shards, cut)
            .groupBy("lang", "prefix").applyInArrow(unite_range, "lang string, prefix int, words long, automaton binary"))


def spelled(automata: DataFrame, least: int) -> DataFrame:
    """All phrases of two words or more that occur ``least`` times, and how often."""
    def spell(batches):
        for batch in batches:
            for lang, data in zip(batch.column("lang"), batch.column("automaton")):
                automaton = PhraseAutomaton.from_bytes(data.as_py())
                for depth in range(1, LONGEST):
                    weight = automaton.depths[depth][2]
                    often = np.flatnonzero(weight >= least)
                    words = [automaton.words.take(pa.array(w[often])).cast(pa.string()) for w in automaton.paths(depth)]
                    words += [pa.nulls(len(often), pa.string())] * (LONGEST - len(words))
                    yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(often)), *words, pa.array(weight[often])],
                                                     ["lang", *WORDS, "a"])

    columns = ", ".join(f"{w} string" for w in WORDS)
    rows = automata.select("lang", "automaton").mapInArrow(spell, f"lang string, {columns}, a long")
    return rows.select("lang", F.array_compact(F.array(*WORDS)).alias("words"), "a")


WORDS = [f"word{i}" for i in range(1, LONGEST + 1)]


def part_counts(parts: DataFrame, automata: DataFrame, side: int) -> DataFrame:
    """How often each part (one or two words) occurs, from the automaton of its prefix range."""
    def place(batches):
        for batch in batches:
            one, two = (word_hashes(batch.column(w)) for w in WORDS[:2])
            prefix = np.where(batch.column(WORDS[1]).is_valid().to_numpy(zero_copy_only=False), mix(mix(one) + two), mix(one))
            yield batch.append_column("prefix", pa.array((prefix % np.uint64(side * side)).astype(np.int32)))

    def compose(asked: pa.Table, found: pa.Table) -> pa.Table:
        columns = [asked.column(w).combine_chunks().cast(pa.large_string()) for w in WORDS[:2]]
        automaton = PhraseAutomaton.from_bytes(found.column("automaton")[0].as_py()) if found.num_rows else None
        times = automaton.weights(columns) if automaton else np.zeros(asked.num_rows, np.int64)
        return asked.select(["lang", *WORDS[:2]]).append_column("times", pa.array(times))

    fields = f"lang string, {WORDS[0]} string, {WORDS[1]} string"
    asked = parts.select("lang", F.col("part")[0].alias(WORDS[0]), F.try_element_at("part", F.lit(2)).alias(WORDS[1]))
    answers = (asked.mapInArrow(place, f"{fields}, prefix int").groupBy("lang", "prefix")
               .cogroup(automata.groupBy("lang", "prefix")).applyInArrow(compose, f"{fields}, times long"))
    return answers.select("lang", F.array_compact(F.array(*WORDS[:2])).alias("part"), "times")


def phrases(docs: DataFrame, least: int = LEAST_COUNT, reported: int = REPORTED, text: str = "text",
            lang: str = "lang") -> DataFrame:
    """The strongest phrases of each language, ranked by score.

    ``a`` is how often a phrase occurs, ``l`` and ``r`` its two parts at the cut
    where the score ``1000000 * a * a / (l * r)``, rounded down, is lowest; ``n``
    counts all words of the language.
    """
    texts = docs.select(F.coalesce(F.col(f"`{lang}`"), F.lit("und")).alias("lang"), F.col(f"`{text}`").alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    side = max(1, math.ceil(math.sqrt(total / RANGE_BYTES)))
    automata = stored(counted_phrases(texts, side, least), "phrase-automata")
    found = stored(spelled(automata, least), "phrases")

    size = F.size("words")
    cuts = found.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "words", "a", "k", F.slice("words", 1, F.col("k")).alias("first"),
        F.slice("words", F.col("k") + 1, size - F.col("k")).alias("rest"))
    parts = cuts.select("lang", F.explode(F.array("first", "rest")).alias("part")).distinct()
    counts = stored(part_counts(parts, automata, side), "phrase-parts")
    scored = (cuts.join(counts.select("lang", F.col("part").alias("first"), F.col("times").alias("l")), ["lang", "first"])
              .join(counts.select("lang", F.col("part").alias("rest"), F.col("times").alias("r")), ["lang", "rest"]))
    exact = {c: F.col(c).cast("decimal(16,0)") for c in ("a", "l", "r")}
    scored = scored.withColumn("above", exact["a"] * exact["a"] * F.lit(1_000_000).cast("decimal(7,0)"))
    scored = scored.withColumn("below", exact["l"] * exact["r"]).withColumn("score", F.expr("above div below"))
    lowest = scored.groupBy("lang", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    longer = (found.where(size == LONGEST).select("lang", "a", F.explode(F.array(F.slice("words", 1, 2), F.slice("words", 2, 2)))
                                                  .alias("words")).groupBy("lang", "words").agg(F.max("a").alias("longer")))
    own = lowest.join(longer, ["lang", "words"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < INSIDE_PERCENT * F.col("a")))
    named = own.select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))
    for keys in (["lang", part], ["lang"]):
        named = named.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best))).where(
            F.col("rank") <= reported)
    words = automata.groupBy("lang").agg(F.sum("words").alias("n"))
    return named.join(words, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases in all documents, per language."""
    return phrases(table(spark, folder, "documents"))
