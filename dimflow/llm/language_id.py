"""Tell the language of texts by prediction by partial matching over bytes.

For every language a tree of byte contexts (up to three bytes) holds how often
each byte followed. The chance of a byte is its share in the longest context that
the tree has; a byte that never followed there costs an escape, whose chance is
the share of distinct followers, and is then looked up in the next shorter
context. The code length of a text is the sum over all its bytes, with the counts
as they were learned. The language with the shortest code wins; ``score`` is its
share of the likelihood of all languages.

Trees are learned from about ``SAMPLE_ROWS`` labelled rows of each language, picked by
hash, and keep its ``TREE_ROWS`` most frequent counts, so a language's tree does not
depend on how many others there are. Code lengths are looked up once for each distinct
string of four bytes in a slice of texts. Texts to tell are read whole.

Texts that are null or without a letter, and all texts if there is nothing to learn
from, are ``und`` with score 0. Equal code lengths go to the first language by code point.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from dimflow.llm.textblocks import text_slices, with_measures
from dimflow.sources.tables import table

SAMPLE_ROWS = 5_000
TREE_ROWS = 125_000
UNKNOWN = "und"


def previous_bytes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The three bytes before each byte as one number; before a text stand line breaks."""
    starts = offsets[:-1][np.diff(offsets) > 0]
    near, before = data, np.zeros(len(data), np.int64)
    for shift in (0, 8, 16):
        near = np.concatenate([[10], near[:-1]]) if len(near) else near
        near[starts] = 10
        before |= near.astype(np.int64) << shift
    return before


def count_contexts(docs: DataFrame) -> DataFrame:
    """``lang``, ``gram`` (three bytes and the one that follows) and ``times`` over ``docs(text, lang)``."""
    def run(batches):
        for rows, data, offsets in text_slices(batches, "text", 1 << 22):
            langs = rows.column(rows.schema.get_field_index("lang")).dictionary_encode()
            code = np.repeat(langs.indices.to_numpy(), np.diff(offsets)).astype(np.int64)
            grams, times = np.unique(code << 32 | previous_bytes(data, offsets) << 8 | data, return_counts=True)
            yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(grams >> 32)), pa.array(grams & 0xFFFFFFFF),
                                              pa.array(times.astype(np.int64))], ["lang", "gram", "times"])

    return (docs.select("text", "lang").mapInArrow(run, "lang string, gram bigint, times bigint")
            .groupBy("lang", "gram").agg(F.sum("times").alias("times")))


def learn(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[list[str], np.ndarray]:
    """Languages, and rows of (language number, gram, times), from ``docs(doc_id, text, lang)``."""
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    # One number per language: the share of its rows to learn from.
    shares = {r.lang: min(1.0, sample_rows / r.n) for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not shares:
        return [], np.zeros((0, 3), np.int64)
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
    picked = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) <= share * (1 << 20))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("times"), "gram"))
    rows = count_contexts(picked).withColumn("place", place).where(F.col("place") <= TREE_ROWS).drop("place").toArrow()
    langs = sorted(pc.unique(rows["lang"]).to_pylist())
    number = pc.index_in(rows["lang"], value_set=pa.array(langs, pa.string()))
    return langs, np.column_stack([c.to_numpy().astype(np.int64) for c in (number, rows["gram"], rows["times"])])


def code_lengths(n_langs: int, counts: np.ndarray) -> tuple[list]:
    """The tree of each language: for contexts of no byte to three bytes, the sorted pairs of
    context and next byte with their bits, and the sorted contexts with the bits of an escape."""
    trees = []
    for lang in range(n_langs):
        _, gram, times = counts[counts[:, 0] == lang].T
        levels = []
        for length in range(4):
            pairs, at = np.unique(gram & ((1 << 8 * length + 8) - 1), return_inverse=True)
            seen = np.bincount(at, times, len(pairs))
            contexts, at = np.unique(pairs >> 8, return_inverse=True)
            kinds = np.bincount(at, minlength=len(contexts))
            room = np.bincount(at, seen, len(contexts)) + kinds
            levels.append((pairs, -np.log2(seen / room[at]), contexts, -np.log2(kinds / room)))
        trees.append(levels)
    return (trees,)


@functools.lru_cache(maxsize=1)
def _trees(n_langs: int, counts: bytes) -> tuple[list]:
    return code_lengths(n_langs, np.frombuffer(counts, np.int64).reshape(-1, 3))


def _found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


def gram_bits(grams: np.ndarray, levels: list) -> np.ndarray:
    """Bits of the last byte of each gram after the three before it, from the shortest context up."""
    bits = np.full(len(grams), 8.0)
    for length, (pairs, known, contexts, escape) in enumerate(levels):
        if len(pairs):
            pair = grams & ((1 << 8 * length + 8) - 1)
            context, met = _found(contexts, pair >> 8)
            bits[met] += escape[context[met]]
            place, seen = _found(pairs, pair)
            bits[seen] = known[place[seen]]
    return bits


def text_bits(data: np.ndarray, offsets: np.ndarray, trees: list) -> np.ndarray:
    """Code length of each text under each language."""
    out = np.zeros((len(offsets) - 1, len(trees)))
    filled = np.diff(offsets) > 0
    if filled.any():
        grams, at = np.unique(previous_bytes(data, offsets) << 8 | data, return_inverse=True)
        for lang, levels in enumerate(trees):
            out[filled, lang] = np.add.reduceat(gram_bits(grams, levels)[at], offsets[:-1][filled])
    return out


def has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    lower = data | 32
    plain = np.concatenate([[0], np.cumsum((lower >= 97) & (lower <= 122))])
    found = plain[offsets[1:]] > plain[offsets[:-1]]
    for i in np.flatnonzero(~found).tolist():
        found[i] = any(c.isalpha() for c in data[offsets[i]:offsets[i + 1]].tobytes().decode())
    return found


def tell(docs: DataFrame, langs: list[str], counts: np.ndarray) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` in place of the text."""
    packed, size = counts.tobytes(), len(langs)

    def measure(data: np.ndarray, offsets: np.ndarray) -> list:
        if not size:
            return [pa.array([UNKNOWN] * (len(offsets) - 1)), np.zeros(len(offsets) - 1)]
        lengths = text_bits(data, offsets, *_trees(size, packed))
        best = lengths.argmin(axis=1)
        score = 1 / np.exp2(np.maximum(lengths.min(axis=1, keepdims=True) - lengths, -1000)).sum(axis=1)
        letters = has_letter(data, offsets)
        return [pa.array([langs[b] if ok else UNKNOWN for b, ok in zip(best.tolist(), letters.tolist())], pa.string()),
                np.where(letters, score, 0.0)]

    return with_measures(docs, "text", [StructField("lang_pred", StringType()), StructField("score", DoubleType())], measure)


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, by a checksum of the id, that nothing is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of those not held out."""
    docs = table(spark, folder, "documents")
    model = learn(docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text", "lang"))
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return tell(rows, *model).select("doc_id", "held_out", "lang_pred", "score")
