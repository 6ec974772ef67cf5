"""Parent chains of feed items: root resolution and descendant counts.

Every item keeps a pointer to an item further up its chain. A round joins each
open pointer with the pointer of the item it has reached, so the links covered
double and a chain of a thousand links takes about ten rounds. Rows hold a few
numbers whatever the length of a chain, and each round is stored once before
the next reads it. When a round ends no chain, all that are left run into a
cycle; those few are walked link by link up to the first item met again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from dimflow.session import join_path

CHAIN_TYPES = ("comment", "pollopt")


def root_chains(known: DataFrame, out: str) -> DataFrame:
    """For each known comment or poll option with a parent: the last known item
    reached (``root_id``), links followed (``depth``), its type and whether it
    is a true root (``complete``: it has no parent).

    ``known`` holds one row per item ``id`` with at least ``parent`` and
    ``type``. A chain ends at an item without parent, before an unknown parent
    or before an item it has met already. Results are stored under ``out``.
    """
    spark = known.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = join_path(out, name)
        df.write.mode("overwrite").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    items = stored(known.select("id", "parent", "type"), "known")
    parents = items.select(F.col("id").alias("parent"), F.lit(True).alias("_known"))
    ended = F.col("_known").isNull()
    links = stored(items.join(parents, "parent", "left").select(
        "id", F.when(ended, F.col("id")).otherwise(F.col("parent")).alias("root_id"),
        F.when(ended, 0).otherwise(1).alias("depth"), F.when(ended, F.col("type")).alias("root_type"),
        F.when(ended, F.col("parent").isNull()).alias("complete")), "links=0")
    starts = items.where(F.col("type").isin(*CHAIN_TYPES) & F.col("parent").isNotNull()).select("id")
    done, still_open = links.where("complete IS NOT NULL"), links.where("complete IS NULL")
    round_no = 0
    while not still_open.isEmpty():
        round_no += 1
        reached = done.unionByName(still_open).select(
            F.col("id").alias("at"), F.col("root_id").alias("next"), F.col("depth").alias("further"),
            F.col("root_type").alias("next_type"), F.col("complete").alias("next_complete"))
        links = stored(still_open.drop("root_type", "complete").join(reached, F.col("root_id") == F.col("at")).select(
            "id", F.col("next").alias("root_id"), (F.col("depth") + F.col("further")).alias("depth"),
            F.col("next_type").alias("root_type"), F.col("next_complete").alias("complete")), f"links={round_no}")
        newly = links.where("complete IS NOT NULL")
        if newly.isEmpty():
            done = done.unionByName(_cycle_ends(items, still_open.select("id"), stored))
            break
        done, still_open = done.unionByName(newly), links.where("complete IS NULL")
    return stored(done.join(starts, "id", "left_semi"), "chains")


def _cycle_ends(items: DataFrame, ids: DataFrame, stored) -> DataFrame:
    """The ends of chains that run into a cycle: the last item before one met already."""
    members = stored(items.join(ids, "id", "left_semi"), "cyclic")
    parents = members.select(F.col("id").alias("root_id"), "parent", F.col("type").alias("root_type"))
    walks = members.select("id", F.col("id").alias("root_id"), F.lit(0).alias("depth"), F.array("id").alias("met"))
    ends, step = None, 0
    while ends is None or not walks.isEmpty():
        moved = stored(walks.join(parents, "root_id"), f"walks={step}")
        again = F.array_contains("met", F.col("parent"))
        stopped = moved.where(again).select("id", "root_id", "depth", "root_type", F.lit(False).alias("complete"))
        ends = stopped if ends is None else ends.unionByName(stopped)
        walks = moved.where(~again).select("id", F.col("parent").alias("root_id"), (F.col("depth") + 1).alias("depth"),
                                           F.concat("met", F.array("parent")).alias("met"))
        step += 1
    return ends


def descendant_check(known: DataFrame, chains: DataFrame) -> DataFrame:
    """Each known story's stated descendant count against complete chains ending at it."""
    found = chains.where("complete").groupBy(F.col("root_id").alias("id")).agg(F.count(F.lit(1)).alias("found"))
    stories = known.where(F.col("type") == "story").select("id", F.col("descendants").alias("stated"))
    j = stories.join(found, "id", "left").withColumn("found", F.coalesce(F.col("found"), F.lit(0)).cast("long"))
    differs = F.col("stated").isNull() | (F.col("stated") != F.col("found"))
    return j.select("id", "stated", "found", differs.alias("differs"))


def top_discussions(known: DataFrame, chains: DataFrame, top: int = 10) -> DataFrame:
    """Per day, the stories with the most comments beneath them, ties to the smaller id.

    Comments are first counted by story and author, so a story that everyone
    discusses and an author who comments everywhere load no single task. Each
    task keeps its own ``top`` stories of a day before they meet.
    """
    comments = known.where(F.col("type") == "comment").select("id", F.when(F.col("by") != "", F.col("by")).alias("by"))
    beneath = chains.where(F.col("complete") & (F.col("root_type") == "story")).select("id", "root_id")
    counted = (beneath.join(comments, "id").groupBy("root_id", "by").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("root_id").agg(F.sum("n").alias("comments"), F.count("by").alias("authors")))
    stories = known.where((F.col("type") == "story") & (F.col("time") != 0)).select(
        "id", "title", "score", F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("time") / 86400).cast("int")).alias("day"))
    of_day = Window.partitionBy("day").orderBy(F.desc("comments"), "id")
    ranked = stories.join(counted, F.col("id") == F.col("root_id")).withColumn("rank", F.row_number().over(of_day))
    return ranked.where(F.col("rank") <= top).select("day", "rank", "id", "title", "score", "comments", "authors")
