"""Remove passages of several lines that the corpus has already had.

A hash rolls over every two neighbouring lines of every text, so a passage is
known wherever it stands, however far it has shifted and whatever is beside it.
Two neighbours that occur again are repeated; so are single lines of
``LONG_LINE`` words or more. The first place of all that is repeated is kept: its
lines are never removed, whatever else they are part of. All other lines in
repeated neighbours go, so every passage that is taken out still stands whole in
one document. A chunk is a run of removed lines that also follow one another in
the document that keeps them; it begins and ends where that shared passage does.
Places are ordered by document id, then by line.

Lines without words are no neighbours: they go with the passage around them and
are never a passage of their own.

Lines are matched by 64-bit hashes, and those that occur in repeated neighbours are
then compared byte by byte: a hash that stands for two different lines removes
nothing. Counting combines within each task first, so a passage found in a third
of all documents is no hot spot. What is repeated grows with the corpus, so it is
joined by sorting at every size and never sent whole to all tasks.

Null texts stay null. A row is known by its id and a hash of its text, so rows
with equal or null ids lose only what they repeat themselves; equal rows count as
one document. Rows with a null id come after all others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window as W, functions as F

from dimflow.llm.textblocks import hash_sums, line_spans, numbered, span_hashes, stored, text_slices, word_spans
from dimflow.sources.tables import table

LONG_LINE = 50
FILTER_BITS = 27
ROW = ["doc_id", "text_mark"]


def text_mark() -> Column:
    return F.xxhash64("text").alias("text_mark")


def filled_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """All lines with words of a slice: text number, line in it, words, hash (never 0), first byte and end."""
    lines, ends, first = line_spans(data, offsets)
    starts, _, _ = word_spans(data, offsets)
    n_words = np.searchsorted(starts, ends) - np.searchsorted(starts, lines)
    filled = np.flatnonzero(n_words)
    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(first))[filled]
    hashes = np.maximum(span_hashes(hash_sums(data), lines[filled], ends[filled]), np.uint64(1))
    return text_of, filled - first[text_of], n_words[filled], hashes.view(np.int64), lines[filled], ends[filled]


def key_filter(keys: DataFrame) -> np.ndarray:
    """Which of ``2 ** FILTER_BITS`` places the keys fall on, as bits of 64-bit words: a set of
    fixed size that holds every key and, as it fills up, more and more others."""
    place = F.col("key").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))
    words = keys.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(1 << FILTER_BITS - 6, np.int64)
    out[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return out


def line_contents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``key`` and ``bytes`` of every line whose key is in ``keys``, and of some others."""
    wanted = docs.sparkSession.sparkContext.broadcast(key_filter(keys))

    def run(batches):
        for _, data, offsets in text_slices(batches, "text"):
            *_, hashes, start, end = filled_lines(data, offsets)
            place = hashes & ((1 << FILTER_BITS) - 1)
            near = wanted.value[place >> 6] >> (place & 63) & 1 == 1
            hashes, start, end = hashes[near], start[near], end[near]
            raw = data.tobytes()
            yield pa.RecordBatch.from_pydict({"key": pa.array(hashes), "bytes": pa.array(
                [raw[a:b] for a, b in zip(start.tolist(), end.tolist())], pa.binary())})

    return docs.select("text").mapInArrow(run, "key bigint, bytes binary")


def neighbours(docs: DataFrame) -> DataFrame:
    """Every two neighbouring lines and every long line: their row, first_line, last_line and the hashes of both.

    A long line on its own has 0 as its second hash.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        for rows, data, offsets in text_slices(batches, "text"):
            text_of, line, n_words, hashes, _, _ = filled_lines(data, offsets)
            two = np.flatnonzero(text_of[1:] == text_of[:-1])
            one = np.flatnonzero(n_words >= LONG_LINE)
            first, last = np.concatenate([two, one]), np.concatenate([two + 1, one])
            yield pa.RecordBatch.from_pydict({
                **{c: rows.column(rows.schema.get_field_index(c)).take(pa.array(text_of[first])) for c in ROW},
                "first_line": pa.array(line[first].astype(np.int32)), "last_line": pa.array(line[last].astype(np.int32)),
                "key": pa.array(hashes[first]), "next_key": pa.array(np.where(first < last, hashes[last], 0))})

    return docs.select("doc_id", text_mark(), "text").mapInArrow(
        run, f"doc_id {kind}, text_mark bigint, first_line int, last_line int, key bigint, next_key bigint")


def repeated_neighbours(docs: DataFrame) -> DataFrame:
    """``key``, ``next_key`` and the ``first`` place of all neighbours that occur more than once with equal bytes."""
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), *ROW, "first_line")
    again = stored(neighbours(docs).groupBy("key", "next_key").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("times"))
                   .where("times > 1").drop("times"), "repeated-neighbours")
    keys = again.select(F.explode(F.array("key", "next_key")).alias("key")).distinct()
    unclear = stored(line_contents(docs, keys).groupBy("key", "bytes").agg(F.count(F.lit(1)).alias("times")).groupBy("key")
                     .agg(F.count(F.lit(1)).alias("contents")).where("contents > 1").select("key"), "unclear-lines")
    return again.join(unclear, "key", "left_anti").join(unclear.withColumnRenamed("key", "next_key"), "next_key", "left_anti")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Per row that repeats passages kept elsewhere: ``spans`` of (first_line, n_lines) to remove."""
    places = neighbours(docs).join(repeated_neighbours(docs).hint("merge"), ["key", "next_key"])
    is_first = F.col("first_line") == F.col("first.first_line")
    for c in ROW:
        is_first = is_first & F.col(c).eqNullSafe(F.col(f"first.{c}"))
    source = F.struct(*[F.col(f"first.{c}").alias(c) for c in ROW], (F.col("first.first_line") - F.col("first_line")).alias("shift"))
    lines = places.select(*ROW, is_first.alias("is_first"), source.alias("source"),
                          F.explode(F.sequence("first_line", "last_line")).alias("line"))
    removed = lines.groupBy(*ROW, "line").agg(F.bool_or("is_first").alias("kept"), F.min("source").alias("source")).where("NOT kept")
    # Lines in a row from one source have one difference to their number in it.
    of_source = W.partitionBy(*ROW, "source").orderBy("line")
    chunks = (removed.withColumn("run", F.col("line") - F.row_number().over(of_source)).groupBy(*ROW, "source", "run")
              .agg(F.min("line").alias("first_line"), F.count(F.lit(1)).cast("int").alias("n_lines")))
    return chunks.groupBy(*ROW).agg(F.sort_array(F.collect_list(F.struct("first_line", "n_lines"))).alias("spans"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with texts shortened, and the ``removed_spans`` of each (null if none)."""
    spans = stored(repeated_lines(docs), "repeated-lines").select(
        F.col("doc_id").alias("_id"), F.col("text_mark").alias("_mark"), F.col("spans").alias("removed_spans"))
    gone = lambda i: F.exists("removed_spans", lambda s: (i >= s["first_line"]) & (i < s["first_line"] + s["n_lines"]))
    lines = F.filter(F.split("text", "\n", -1), lambda line, i: ~gone(i))
    same_row = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_mark"))
    return (docs.join(spans.hint("merge"), same_row, "left").drop("_id", "_mark")
            .withColumn("text", F.when(F.col("removed_spans").isNull(), F.col("text")).otherwise(F.array_join(lines, "\n"))))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with repeated chunks removed from ``text``, other columns as they were."""
    plain = numbered(docs)
    names = dict(zip(docs.columns, plain.columns))
    plain = plain.withColumnsRenamed({names["doc_id"]: "doc_id", names["text"]: "text"})
    order = [n if n in ("doc_id", "text") else names[n] for n in docs.columns]
    return without_repeated_lines(plain).select(*order).toDF(*docs.columns)


def deduplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its repeated chunks removed, and what was removed."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return without_repeated_lines(docs).select(
        "doc_id", F.coalesce(F.size("removed_spans"), F.lit(0)).alias("n_removed_chunks"),
        F.coalesce(F.aggregate("removed_spans", F.lit(0), lambda n, s: n + s["n_lines"]), F.lit(0)).alias("n_removed_lines"),
        "removed_spans", "text")
