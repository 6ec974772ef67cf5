"""Mix sources to target weights by weighted fair queueing.

Every document copy gets a virtual finish time: the words its source has sent
up to and including it, in shuffled order, divided by the source's target. At
any virtual time all sources have then sent the same fraction of their targets.
Copies are taken in order of finish time until the total budget is full.

Running totals are two-level sums: totals of hash ranges within a source first,
then within each range, so a source holding most rows is many tasks. The order
is a hash of the document id, so reruns and retried tasks agree.

Null texts and sources count: a null text has no words, a null source is one
source of its own. Documents without words are taken as they fall in the order
and add nothing. Rows repeated exactly are separate documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window as W, functions as F
from pyspark.sql.types import LongType, StructField

from dimflow.llm.textblocks import numbered, stored, with_measures, word_spans
from dimflow.sources.tables import table

RANGE_ROWS = 50_000


def count_words(docs: DataFrame, text: str = "text", name: str = "size", keep_text: bool = False) -> DataFrame:
    """``docs`` with the number of words of each text (runs without ASCII white space)."""
    import numpy as np
    return with_measures(docs, text, [StructField(name, LongType())],
                         lambda data, offsets: [np.diff(word_spans(data, offsets)[2])], keep_text)


def source_targets(sizes: DataFrame, budget: float = 1.0, max_repeats: int = 3) -> DataFrame:
    """Per source: ``source_size``, weight and ``target`` words.

    Sources in code point order, null last, weigh 1, 2, 3, 1, ... and share
    ``budget`` times all words. No target exceeds ``max_repeats`` times its
    source; what is cut off goes to the others by weight. The level at which
    the shares settle follows from sources sorted by limit per weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
    named = W.orderBy(F.col("source").asc_nulls_last())
    fill = W.orderBy("_limit_rate", F.col("source").asc_nulls_last())
    everything = W.partitionBy()
    rated = (totals.withColumn("weight", (F.row_number().over(named) - 1) % 3 + 1)
             .withColumn("_limit", F.lit(float(max_repeats)) * F.col("source_size"))
             .withColumn("_limit_rate", F.col("_limit") / F.col("weight"))
             .withColumn("_budget", F.least(F.sum("source_size").over(everything) * F.lit(float(budget)),
                                            F.sum("_limit").over(everything)))
             .withColumn("_full", F.coalesce(F.sum("_limit").over(fill.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0)))
             .withColumn("_open", F.sum("weight").over(fill.rowsBetween(0, W.unboundedFollowing)))
             .withColumn("_level", (F.col("_budget") - F.col("_full")) / F.col("_open")))
    level = F.max("_level").over(everything)        # it rises while sources fill up, then falls
    return rated.select("source", "source_size", "weight",
                        F.least(F.col("weight") * level, F.col("_limit")).alias("target"))


def running_total(df: DataFrame, keys: list[str], part: str, order: list, value: Column, name: str) -> DataFrame:
    """Add the running total of ``value`` within ``keys`` by (``part``, ``order``).

    ``part`` numbers consecutive ranges of the order: their totals are summed
    first and each range is then a window of its own.
    """
    totals = df.groupBy(*keys, part).agg(F.sum(value).alias("_sum"))
    before = W.partitionBy(*keys).orderBy(part).rowsBetween(W.unboundedPreceding, -1)
    starts = totals.select(*[F.col(k).alias(f"_{k}") for k in [*keys, part]],
                           F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    match = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in [*keys, part]]
    inside = W.partitionBy(*keys, part).orderBy(*order).rowsBetween(W.unboundedPreceding, 0)
    return (df.withColumn("_inside", F.sum(value).over(inside)).join(starts, match)
            .withColumn(name, F.col("_before") + F.col("_inside"))
            .drop("_inside", "_before", *[f"_{k}" for k in [*keys, part]]))


def queue_documents(sizes: DataFrame, budget: float = 1.0, max_repeats: int = 3, seed: int = 17,
                    key: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``copies`` of every document that the mix takes, 0 to ``max_repeats``.

    ``sizes`` has source, size and the columns of the ``key``. The result adds
    source_size, target and copies.
    """
    rows = sizes.count()
    parts = max(1, rows // RANGE_ROWS)
    targets = stored(source_targets(sizes, budget, max_repeats), "mix-targets")
    by_source = targets.select(F.col("source").alias("_s"), "source_size", "target")
    order = F.xxhash64(F.lit(seed), *key)
    placed = (sizes.withColumn("_order", order)
              .withColumn("_range", F.floor((F.shiftright("_order", 32) + 2**31) * parts / 2**32).cast("int")))
    queued = running_total(placed, ["source"], "_range", ["_order", *key], F.col("size"), "_sent")
    queued = queued.join(by_source, F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s")
    finish = lambda sent: F.when(F.col("target") > 0, sent / F.col("target")).otherwise(F.lit(0.0))
    passes = F.sequence(F.lit(0), F.lit(max_repeats - 1))
    queued = stored(queued.withColumn(
        "_finish", F.transform(passes, lambda p: finish(p * F.col("source_size") + F.col("_sent")))), "mix-queue")

    # Finish times in ranges, their totals, and the range in which the budget runs out.
    copies = queued.select("size", F.explode("_finish").alias("finish")).withColumn("_part", F.floor(F.col("finish") * parts * 16))
    total = queued.agg(F.sum("size")).first()[0] or 0
    limit = min(total * budget, total * float(max_repeats))
    ranges = copies.groupBy("_part").agg(F.sum("size").alias("words"))
    upto = ranges.withColumn("_upto", F.sum("words").over(W.orderBy("_part")))
    edge = upto.where(F.col("_upto") > limit).orderBy("_part").limit(1).first()
    if edge is None:
        last = float("inf")
    else:
        done = edge["_upto"] - edge["words"]
        inside = (copies.where(F.col("_part") == edge["_part"]).groupBy("finish").agg(F.sum("size").alias("words"))
                  .withColumn("_upto", F.sum("words").over(W.orderBy("finish")) + done))
        fits = inside.where(F.col("_upto") <= limit).agg(F.max("finish")).first()[0]
        last = fits if fits is not None else edge["_part"] / (parts * 16) - 1e-12
    taken = F.size(F.filter("_finish", lambda f: f <= F.lit(last)))
    return queued.withColumn("copies", taken).drop("_finish", "_sent", "_order", "_range")


def mixed(docs: DataFrame, budget: float = 1.0, max_repeats: int = 3) -> DataFrame:
    """The rows of ``docs`` in the mix: each as often as it is taken.

    A row is known by its id, source and text, so rows that share an id or have
    none are queued one by one. Equal rows come out as often as all of them
    together are taken.
    """
    plain = numbered(docs)
    at = dict(zip(docs.columns, plain.columns))
    key = {"doc_id": F.col(at["doc_id"]), "mark": F.xxhash64(at["source"], at["text"])}
    named = [column.alias(name) for name, column in key.items()]
    sizes = stored(count_words(plain.select(*named, F.col(at["source"]).alias("source"), F.col(at["text"]).alias("text"))), "mix-sizes")
    copies = queue_documents(sizes, budget, max_repeats, key=tuple(key)).groupBy(*key).agg(F.sum("copies").alias("copies")).where("copies > 0")
    once = plain.select(*named, *plain.columns).dropDuplicates(list(key))
    match = [once[name].eqNullSafe(copies[name]) for name in key]
    return (once.join(copies, match).select(*plain.columns, F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
            .select(*plain.columns).toDF(*docs.columns))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    sizes = stored(count_words(docs), "mix-sizes")
    return queue_documents(sizes).select("doc_id", "size", "source_size", "target",
                                         (F.col("copies") * F.col("size")).cast("long").alias("taken"), "source")
