"""Streaming feed ingestion.

Polls arrive as a stream (files landing in a folder, one row per head poll).
Each shard keeps one piece of state, its cursor, in the query's checkpoint:
``applyInPandasWithState`` keyed by shard sees only the shard's polls of one
micro-batch (bounded by the trigger interval), emits ID ranges above the
cursor and moves it forward. Ranges are exploded; each micro-batch reads only
the fetches within its own ID ranges, validates and maps them in the JVM, and is
written idempotently under its batch ID, so a retried batch replaces its own
output and a restart on the same checkpoint neither loses nor repeats an ID.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from dimflow.functions.items import repeated_keys_allowed
from dimflow.operators.feed import INGEST_COLUMNS, expand_ranges, fetch_emitted, ingest_rows
from dimflow.schemas import FEED_POLLS
from dimflow.session import join_path

RANGE_SCHEMA = "shard int, polled_at timestamp_ntz, after long, through long"
CURSOR_STATE = "cursor long, has_cursor boolean"


def read_poll_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Head polls landing as Parquet files in ``landing``, read as a stream."""
    return (spark.readStream.schema(FEED_POLLS).option("maxFilesPerTrigger", files_per_batch)
                 .parquet(landing))


def cursor_ranges(polls: DataFrame, starts: dict | None = None) -> DataFrame:
    """Streaming ``(shard, polled_at, after, through)``: the ID range each poll emits.

    ``starts`` optionally maps a shard to ``(head, polled_at)`` of its start
    poll: the cursor begins at that head and the shard's earlier polls are
    ignored. Other shards start at their first non-NULL head, which emits
    nothing.
    """
    starts = dict(starts or {})

    def advance(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        shard = int(key[0])
        if state.exists:
            cursor, has_cursor = state.get
        elif shard in starts:
            cursor, has_cursor = int(starts[shard][0]), True
        else:
            cursor, has_cursor = None, False
        pdf = pd.concat(list(batches)).drop_duplicates()
        pdf = pdf.sort_values(["polled_at", "head"], na_position="first", kind="stable")
        gate = starts.get(shard)
        out = []
        for polled_at, head in zip(pdf["polled_at"], pdf["head"]):
            if gate is not None and (polled_at, -1 if pd.isna(head) else head) < (pd.Timestamp(gate[1]), gate[0]):
                continue
            if pd.isna(head):
                continue
            head = int(head)
            if not has_cursor:
                cursor, has_cursor = head, True
            elif head > cursor:
                out.append((shard, polled_at, cursor, head))
                cursor = head
        state.update((cursor, has_cursor))
        yield pd.DataFrame(out, columns=["shard", "polled_at", "after", "through"])

    return polls.groupBy("shard").applyInPandasWithState(
        advance, RANGE_SCHEMA, CURSOR_STATE, "append", GroupStateTimeout.NoTimeout)


def emitted_ids(polls: DataFrame, starts: dict | None = None) -> DataFrame:
    """Streaming ``(shard, polled_at, item_id)`` under the per-shard cursor."""
    return expand_ranges(cursor_ranges(polls, starts), "after", "through").select("shard", "polled_at", "item_id")


def write_batches(df: DataFrame, sinks: dict, checkpoint: str, trigger: dict,
                  query_name: str | None = None,
                  prepare: Callable[[DataFrame, int], DataFrame] | None = None) -> StreamingQuery:
    """Write each micro-batch to several tables, each under ``batch_id=<id>``.

    ``prepare`` makes the batch's rows from the batch frame and its ID (default:
    the frame as it is); ``sinks`` maps a sink folder to a function from those
    rows to the ones it stores. Both frames are persisted so all sinks see one
    evaluation; overwriting the batch's own partition makes a retried batch
    idempotent.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        held = [batch.persist()]
        try:
            with repeated_keys_allowed(batch.sparkSession):
                if prepare:
                    held.append(prepare(batch, batch_id).persist())
                for path, pick in sinks.items():
                    pick(held[-1]).write.mode("overwrite").parquet(join_path(path, f"batch_id={batch_id}"))
        finally:
            for frame in held:
                frame.unpersist()

    w = df.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(**trigger)
    if query_name:
        w = w.queryName(query_name)
    return w.start()


def fetch_batch(emitted: DataFrame, items: DataFrame) -> DataFrame:
    """Each emitted ID of one batch with its latest fetch. ``items`` is read only
    between the batch's lowest and highest ID of each shard."""
    spans = emitted.groupBy("shard").agg(F.min("item_id"), F.max("item_id")).collect()
    near = reduce(lambda a, b: a | b, [F.col("item_id").between(low, high) for _, low, high in spans], F.lit(False))
    return fetch_emitted(emitted, items.where(near))


def ingest_stream(polls: DataFrame, items: DataFrame, run_ts: str, documents: str, rejects: str,
                  checkpoint: str, trigger: dict | None = None, starts: dict | None = None) -> StreamingQuery:
    """Start streaming ingestion of the IDs that recorded polls emit (see ``ingest_ids``)."""
    return ingest_ids(emitted_ids(polls, starts), items, run_ts, documents, rejects, checkpoint, trigger)


def ingest_ids(ids: DataFrame, items: DataFrame, run_ts: str, documents: str, rejects: str,
               checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start streaming ingestion of ``(shard, item_id)``: their latest fetch from the
    (static) fetch table, validation and mapping; documents and rejects are
    appended to their tables per micro-batch. Default trigger: every 15 seconds."""
    trigger = trigger or {"processingTime": "15 seconds"}
    sinks = {documents: lambda b: b.where(F.col("outcome") == "document"),
             rejects: lambda b: b.where(F.col("outcome") != "document")}
    return write_batches(ids, sinks, checkpoint, trigger,
                         prepare=lambda batch, _: ingest_rows(fetch_batch(batch, items), run_ts))


def write_stream(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                 trigger: dict | None = None) -> StreamingQuery:
    """Append a stream to files at ``path`` (``fmt="console"`` prints instead)."""
    w = df.writeStream.outputMode("append").format(fmt).option("checkpointLocation", checkpoint)
    if fmt != "console":
        w = w.option("path", path)
    return w.trigger(**(trigger or {"processingTime": "15 seconds"})).start()


def read_sink(spark: SparkSession, path: str, columns: list[str] = INGEST_COLUMNS) -> DataFrame:
    """All rows a streaming sink has stored, across its batches."""
    return spark.read.parquet(path).select(*columns)


def run_to_end(query: StreamingQuery) -> None:
    """Process everything available, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()

