"""Head-polling stream source, executor-side fetch, and file readers."""

import json
import os
import tempfile

from dimflow.operators import feed as fd
from dimflow.schemas import ACTOR_FILMS
from dimflow.sources.files import read_csv
from dimflow.sources.head_source import file_heads, head_source, read_heads, recorded_heads


def _run_polls(spark, heads_seq, start, shard=0):
    d = tempfile.mkdtemp(prefix="heads-", dir="/tmp")
    path = os.path.join(d, "heads.json")
    seen = []
    for head in heads_seq:
        with open(path, "w", encoding="utf-8") as fh:
            json.dump({str(shard): head}, fh)
        src = head_source(file_heads(path), [shard], start_after={shard: start} if start != "none" else None,
                          backoff_seconds=0.0, name=f"heads_{abs(hash(d)) % 10**8}")
        q = (read_heads(spark, src).writeStream.format("parquet").option("path", os.path.join(d, "out"))
             .option("checkpointLocation", os.path.join(d, "ck")).trigger(availableNow=True).start())
        q.awaitTermination()
        seen.append(sorted(r.item_id for r in spark.read.parquet(os.path.join(d, "out")).collect()))
    return seen


def test_cursor_across_restarts(spark):
    got = _run_polls(spark, [103, 103, 102, 105], 100)
    assert got[0] == [101, 102, 103] and got[2] == [101, 102, 103]
    assert got[3] == [101, 102, 103, 104, 105]


def test_start_positions(spark):
    assert _run_polls(spark, [2], 0)[-1] == [1, 2]
    assert _run_polls(spark, [300, 301], 300)[-1] == [301]


def test_failed_requests_are_tried_again_a_limited_number_of_times(spark):
    """Two shards with recorded answers; shard 1 fails more often than it may be asked."""
    d = tempfile.mkdtemp(prefix="answers-", dir="/tmp")
    answers = {0: [5, None, None, 7, 6, 9], 1: [None, None, None, 3, 2, None, None, None, 4]}
    rows = [(shard, i, head) for shard, heads in answers.items() for i, head in enumerate(heads)]
    spark.createDataFrame(rows, "shard int, request int, head long").write.partitionBy("shard").parquet(os.path.join(d, "in"))
    for polls, expected in ((2, {(0, 6), (0, 7)}), (10, {(0, 6), (0, 7), (0, 8), (0, 9), (1, 4)})):
        source = head_source(recorded_heads(os.path.join(d, "in")), [0, 1], tries=3, backoff_seconds=0.0,
                             polls_per_batch=polls, name="answers_" + os.path.basename(d).replace("-", "_"))
        query = (read_heads(spark, source).writeStream.format("parquet").option("path", os.path.join(d, "out"))
                 .option("checkpointLocation", os.path.join(d, "ck")).trigger(availableNow=True).start())
        query.awaitTermination()
        got = [tuple(r) for r in spark.read.parquet(os.path.join(d, "out")).select("shard", "item_id").collect()]
        assert len(got) == len(set(got)) and set(got) == expected


def test_fetch_by_id_retries_and_statuses(spark):
    ids = spark.createDataFrame([(i,) for i in range(1, 7)], "item_id long")

    def make_fetcher():
        calls = {}

        # Made-up transport for the test: 3 fails once, 5 always fails, 4 is a JSON null.
        def fetch(item_id):
            calls[item_id] = calls.get(item_id, 0) + 1
            if item_id == 5 or (item_id == 3 and calls[item_id] == 1):
                raise OSError("transport error")
            if item_id == 4:
                return "null"
            return json.dumps({"id": item_id, "type": "story"})
        return fetch

    got = {r.item_id: r.status for r in fd.fetch_by_id(ids, "item_id", make_fetcher, 2, backoff_seconds=0).collect()}
    assert got == {1: "ok", 2: "ok", 3: "ok", 4: "missing", 5: "error", 6: "ok"}


def test_csv_reader_keeps_nulls_blanks_and_quarantines(spark):
    d = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    with open(os.path.join(d, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write('"actorid","filmid","film","year","votes","rating"\n')
        fh.write('"nm1","tt1",,2001,5,7.1\n"nm1","tt2","",2002,,\n"nm2","tt3"," pad ""q"" ",2003,1,8.0\n')
        fh.write('"nm3","tt4","x","year?",1,1.0\n')
    rows, bad = read_csv(spark, d, ACTOR_FILMS)
    got = sorted(tuple(r) for r in rows.collect())
    assert got[0][2] is None and got[1][2] == "" and got[2][2] == ' pad "q" '
    assert abs(got[0][5] - 7.1) < 1e-6 and got[1][4] is None
    assert [r.line for r in bad.collect()] == ['"nm3","tt4","x","year?",1,1.0']


def test_ingest_through_a_fetcher(spark):
    ids = spark.createDataFrame([(0, 1), (0, 2), (0, 3)], "shard int, item_id long")

    def make_fetcher():
        # Made-up transport for the test.
        bodies = {1: '{"id":1,"type":"story","title":"T"}', 2: "null"}

        def fetch(item_id):
            if item_id not in bodies:
                raise OSError("unreachable")
            return bodies[item_id]
        return fetch

    rows = {r.item_id: (r.outcome, r.reason, r.title)
            for r in fd.ingest_fetched(ids, make_fetcher, "2024-01-01 00:00:00", 2, retries=0).collect()}
    assert rows == {1: ("document", None, "T"), 2: ("rejected", "missing", None), 3: ("rejected", "error", None)}
    urls = fd.item_urls(ids, "item_id", "https://example.org/item/%d.json").select("url").collect()
    assert sorted(r.url for r in urls)[0] == "https://example.org/item/1.json"


def test_read_table_by_path_and_name(spark):
    import uuid

    from dimflow.sources.tables import read_table
    d = tempfile.mkdtemp(prefix="table-", dir="/tmp")
    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    df.write.mode("overwrite").parquet(os.path.join(d, "t"))
    assert sorted(tuple(r) for r in read_table(spark, os.path.join(d, "t"), "parquet").collect()) == [(1, "a"), (2, None)]
    name = "t_" + uuid.uuid4().hex[:8]
    df.write.option("path", os.path.join(d, "cat")).saveAsTable(name)
    assert read_table(spark, name).count() == 2
