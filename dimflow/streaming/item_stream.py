"""Known feed items as a stream, and what is built on them: aggregates and replies.

An item is known from its first valid fetch; its later fetches change nothing.
Whether an id is known is one flag in a state store on disk, so a micro-batch looks
up only the ids that it holds and costs the same however old the stream is. Fetches
arrive in fetch-time order across micro-batches, those of one time in one of them.
No watermark drops anything: an item whose time lies far behind its neighbours is
still counted in its own hour, and a reply finds its parent however late it comes.

Each micro-batch writes the partial aggregates of its new items under its
batch ID; the current result sums the partials, so it is up to date after
every batch and a retried batch replaces only its own partials.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from dimflow.functions.items import repeated_keys_allowed, with_item
from dimflow.schemas import FEED_ITEMS
from dimflow.streaming.feed_stream import write_batches, write_stream

DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the stored rows would look each key up again before it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
KNOWN_ITEM = "id long, fetched_at timestamp_ntz, type string, by string, parent string, time string"


@contextmanager
def disk_state(spark: SparkSession) -> Iterator[None]:
    """Streams started in this block keep their state on disk and store only its changes."""
    before = {name: spark.conf.get(name, None) for name in DISK_STATE}
    for name, value in DISK_STATE.items():
        spark.conf.set(name, value)
    try:
        with repeated_keys_allowed(spark):
            yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def read_item_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Fetch results landing as Parquet files in ``landing``, read as a stream."""
    return spark.readStream.schema(FEED_ITEMS).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def known_items(items: DataFrame) -> DataFrame:
    """Streaming ``id, fetched_at, type, by, parent, time``: each id once, from its first valid
    fetch (of several at one time, the one with the greatest payload)."""
    def first(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = None
        for fetches in frames:
            best = pd.concat([best, fetches]).sort_values(["fetched_at", "payload"], ascending=[True, False]).drop_duplicates("id")
        if best is not None:
            yield best.drop(columns="payload")

    # Spark would move a filter below the typing of the fields and type each of them many times over.
    valid = F.explode(F.when(F.col("_i.reason").isNull(), F.array("_i")))
    # Numbers travel as text: pandas would round large ones where others are NULL.
    # A micro-batch is often one file; its payloads are typed by all cores.
    i = with_item(items.repartition("item_id", "fetched_at"), out="_i").select("fetched_at", "payload", valid.alias("_i")).select(
        "_i.id", "fetched_at", "_i.type", "_i.by", F.col("_i.parent").cast("string").alias("parent"),
        F.col("_i.time").cast("string").alias("time"), "payload")
    # A task settles which fetch of a micro-batch is first; the state only has to know the id.
    found = i.repartition("id").mapInPandas(first, KNOWN_ITEM).dropDuplicates(["id"])
    return found.withColumns({c: F.col(c).cast("long") for c in ("parent", "time")})


def _hour(seconds: F.Column) -> F.Column:
    start = F.floor(seconds / 3600) * 3600
    return F.timestamp_add("SECOND", start, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def hourly_type_partials(known: DataFrame) -> DataFrame:
    timed = known.where(F.col("time").isNotNull() & (F.col("time") != 0))
    return timed.groupBy(_hour(F.col("time")).alias("window_start"), "type").agg(
        F.count(F.lit(1)).alias("items"))


def author_partials(known: DataFrame) -> DataFrame:
    named = known.where(F.col("by").isNotNull() & (F.col("by") != ""))
    t = F.when(F.col("time") != 0, F.timestamp_add("SECOND", F.col("time"),
                                                   F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")))
    return named.groupBy(F.col("by").alias("author")).agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("type") == "story").alias("stories"),
        F.count_if(F.col("type") == "comment").alias("comments"),
        F.min(t).alias("first_time"), F.max(t).alias("last_time"))


def start_aggregate(items: DataFrame, partials, sink: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Stream new items into per-batch partial aggregates stored at ``sink``."""
    with disk_state(items.sparkSession):
        return write_batches(known_items(items), {sink: partials}, checkpoint, trigger or {"availableNow": True})


def start_known_items(items: DataFrame, known: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every item to ``known`` when it is first fetched."""
    with disk_state(items.sparkSession):
        return write_stream(known_items(items), known, checkpoint, trigger=trigger)


def replies(known: DataFrame) -> DataFrame:
    """Each comment in ``known`` with the item it answers, whichever of the two comes first."""
    c, p = known.where("type = 'comment'").alias("c"), known.alias("p")
    seconds = lambda side: F.nullif(F.col(f"{side}.time"), F.lit(0))
    return c.join(p, F.col("c.parent") == F.col("p.id")).select(
        F.col("c.id").alias("comment_id"), F.col("p.id").alias("parent_id"), F.col("p.type").alias("parent_type"),
        F.nullif("c.by", F.lit("")).alias("replier"), F.nullif("p.by", F.lit("")).alias("recipient"),
        (seconds("c") - seconds("p")).alias("delay_seconds"), F.greatest("c.fetched_at", "p.fetched_at").alias("matched_at"))


def start_replies(spark: SparkSession, known: str, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each reply to ``sink`` as soon as both of its items are in ``known``.

    Both sides of the join wait in a state store on disk; none is ever given up.
    """
    stream = spark.readStream.schema(spark.read.parquet(known).schema).parquet(known)
    with disk_state(spark):
        return write_stream(replies(stream), sink, checkpoint, trigger=trigger)


def hourly_type_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Current distinct-item counts per hour of item time and type."""
    return (spark.read.parquet(sink).groupBy("window_start", "type")
                 .agg(F.sum("items").cast("long").alias("items")))


def author_activity(spark: SparkSession, sink: str) -> DataFrame:
    """Current per-author activity."""
    return (spark.read.parquet(sink).groupBy("author").agg(
        F.sum("items").cast("long").alias("items"), F.sum("stories").cast("long").alias("stories"),
        F.sum("comments").cast("long").alias("comments"),
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time")))
