"""Connected components of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from dimflow.llm.textblocks import stored


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in ``links(a, b)``.

    In each round every node moves to the neighbour (or itself) that comes first
    in an order, links are carried over to the new nodes, and links within a node
    vanish. The order changes between ids and their hashes, so that stars and
    long chains both shrink fast. A round costs one aggregation and two joins of
    the links that are left; a node with very many links combines them first.
    """
    named = links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a IS NOT NULL AND b IS NOT NULL")
    labels = stored(named.select(F.explode(F.array("a", "b")).alias("id")).distinct()
                    .withColumn("label", F.col("id")), "component-labels")
    left = stored(named.where("a != b").distinct(), "component-links")
    turn = 0
    while not left.isEmpty():
        order = (lambda c: c) if turn % 2 == 0 else (lambda c, t=turn: F.xxhash64(c, F.lit(t)))
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = stored(both.groupBy("a").agg(F.min_by("b", order(F.col("b"))).alias("near"))
                       .select(F.col("a").alias("node"),
                               F.when(order(F.col("near")) < order(F.col("a")), F.col("near"))
                               .otherwise(F.col("a")).alias("to")), "component-moves")
        labels = stored(labels.join(moves, F.col("label") == F.col("node"), "left")
                        .select("id", F.coalesce("to", "label").alias("label")), "component-labels")
        ends = moves.select(F.col("node").alias("_b"), F.col("to").alias("to_b"))
        left = stored(left.join(moves, F.col("a") == F.col("node")).join(ends, F.col("b") == F.col("_b"))
                      .select(F.least("to", "to_b").alias("a"), F.greatest("to", "to_b").alias("b"))
                      .where("a != b").distinct(), "component-links")
        turn += 1
    least = labels.groupBy("label").agg(F.min("id").alias("component"))
    return labels.join(least, "label").select("id", "component")
