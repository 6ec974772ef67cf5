"""Streaming cursor state across restarts, on small landed poll files."""

import datetime
import os
import tempfile

from dimflow.functions.items import END_MARK
from dimflow.schemas import FEED_ITEMS, FEED_POLLS
from dimflow.streaming import feed_stream as fs
from dimflow.streaming import item_stream as its

T0 = datetime.datetime(2024, 1, 1)


def _land(spark, landing, rows):
    spark.createDataFrame([(s, T0 + datetime.timedelta(minutes=m), h) for s, m, h in rows], FEED_POLLS) \
         .coalesce(1).write.mode("append").parquet(landing)


def test_cursor_survives_restart_and_start_positions(spark):
    d = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    landing, ckpt, out = (os.path.join(d, n) for n in ("landing", "ckpt", "out"))
    starts = {1: (50, T0 + datetime.timedelta(minutes=2))}

    def run():
        ids = fs.emitted_ids(fs.read_poll_stream(spark, landing), starts)
        fs.write_stream(ids.select("shard", "item_id"), out, ckpt, trigger={"availableNow": True}).awaitTermination()

    # Shard 0 starts at its first head; shard 1 starts after head 50 of its
    # third poll, so its earlier polls (head 60) emit nothing.
    _land(spark, landing, [(0, 0, 10), (0, 1, 12), (0, 1, 12), (1, 0, 60), (1, 1, None), (1, 2, 50), (1, 3, 52)])
    run()
    _land(spark, landing, [(0, 10, 11), (0, 11, 14), (1, 10, 51), (1, 11, None), (1, 12, 53)])
    run()
    got = sorted((r.shard, r.item_id) for r in spark.read.parquet(out).collect())
    assert got == [(0, 11), (0, 12), (0, 13), (0, 14), (1, 51), (1, 52), (1, 53)]


def test_items_count_once_across_restarts(spark, tmp_path):
    landing, ckpt, sink = (str(tmp_path / n) for n in ("landing", "ckpt", "sink"))

    def fetch(minute, item_id, payload):
        row = {"item_id": item_id, "fetched_at": T0 + datetime.timedelta(minutes=minute), "status": "ok", "payload": payload}
        return tuple(row[f.name] for f in fields)

    fields = spark.createDataFrame([], FEED_ITEMS).schema.fields
    # Made-up items: repeats within and across batches, a correction of the type, invalid payloads.
    batches = [[fetch(1, 1, '{"id":1,"type":"story","by":"ann","time":10}'), fetch(0, 1, '{"id":1,"type":"job","by":"ann"}'),
                fetch(0, 2, "broken"), fetch(0, 3, None)],
               [fetch(5, 1, '{"id":1,"type":"story","by":"bob","time":10}'), fetch(5, 2, '{"id":2,"type":"comment","by":"bob","time":7200}')]]
    for rows in batches:
        spark.createDataFrame(rows, FEED_ITEMS).coalesce(1).write.mode("append").parquet(landing)
        its.start_aggregate(its.read_item_stream(spark, landing), its.author_partials, sink, ckpt).awaitTermination()
    got = {r.author: (r["items"], r.stories, r.comments) for r in its.author_activity(spark, sink).collect()}
    assert got == {"ann": (1, 0, 0), "bob": (1, 0, 1)}


def test_replies_match_in_either_order(spark, tmp_path):
    landing, known, sink = (str(tmp_path / n) for n in ("landing", "known", "sink"))
    fields = spark.createDataFrame([], FEED_ITEMS).schema.fields
    # Made-up items: a comment before its parent, a second fetch that names another parent, a reply to oneself.
    batches = [[(2, '{"id":2,"type":"comment","by":"bob","parent":1,"time":50}'), (4, '{"id":4,"type":"job"}')],
               [(2, '{"id":2,"type":"comment","by":"bob","parent":4}'), (1, '{"id":1,"type":"story","by":"","time":60}')],
               [(3, '{"id":3,"type":"comment","by":"bob","parent":2}'), (5, '{"id":5,"type":"comment","parent":99}')]]
    for minute, rows in enumerate(batches):
        made = [{"item_id": i, "fetched_at": T0 + datetime.timedelta(minutes=minute), "status": "ok", "payload": p} for i, p in rows]
        spark.createDataFrame([tuple(r[f.name] for f in fields) for r in made], FEED_ITEMS).coalesce(1) \
             .write.mode("append").parquet(landing)
        its.start_known_items(its.read_item_stream(spark, landing), known, str(tmp_path / "a"), {"availableNow": True}).awaitTermination()
        its.start_replies(spark, known, sink, str(tmp_path / "b"), {"availableNow": True}).awaitTermination()
    at = lambda m: T0 + datetime.timedelta(minutes=m)
    assert sorted(tuple(r) for r in spark.read.parquet(sink).collect()) == [
        (2, 1, "story", "bob", None, -10, at(1)), (3, 2, "comment", "bob", "bob", None, at(2))]


def test_a_batch_reads_only_its_own_fetches(spark, tmp_path, sf_small):
    items = spark.read.parquet(sf_small + "/feed_items.parquet")
    low = items.agg({"item_id": "min"}).first()[0]
    ids = spark.createDataFrame([(0, low), (0, low + 1)], "shard int, item_id long")
    plan = fs.fetch_batch(ids, items)._jdf.queryExecution().executedPlan().toString()
    assert f"GreaterThanOrEqual(item_id,{low})" in plan and f"LessThanOrEqual(item_id,{low + 1})" in plan


def test_payloads_are_parsed_once_per_fetch(spark, tmp_path):
    landing = str(tmp_path / "landing")
    spark.createDataFrame([], FEED_ITEMS).write.parquet(landing)
    known = its.known_items(spark.read.schema(FEED_ITEMS).parquet(landing))
    # The parsing compares with its end mark once, and appends it once.
    assert known._jdf.queryExecution().optimizedPlan().toString().count(END_MARK) <= 2


def test_payloads_of_one_file_are_typed_by_several_tasks(spark, tmp_path):
    landing = str(tmp_path / "landing")
    spark.createDataFrame([], FEED_ITEMS).write.parquet(landing)
    plan = its.known_items(spark.read.schema(FEED_ITEMS).parquet(landing))._jdf.queryExecution().optimizedPlan().toString()
    # The plan reads upwards: fetches are dealt by item before anything parses them.
    assert plan.rindex("RepartitionByExpression [item_id") > plan.rindex(END_MARK)
