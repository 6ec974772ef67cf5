"""Payload validation, document mapping and cursor cases of the feed operators."""

import datetime

from pyspark.sql import functions as F

from dimflow.operators import feed as fd
from dimflow.schemas import FEED_ITEMS, FEED_POLLS

RUN_TS = "2024-02-01 00:00:00"
T0 = datetime.datetime(2024, 1, 1)

# Made-up payloads, one per rule of the item model.
PAYLOADS = [
    ('{"id":1,"type":"story","by":"u1","time":1700000000,"title":"T","url":"https://example.org/1"}', None),
    ('{"id":2,"type":"comment","text":"<p>x","kids":[3]}', None),
    ('{"id":3,"type":"job","by":"","time":0,"title":"","text":" "}', None),
    ('{"id":"12","type":"story"}', None), ('{"id":12.0,"type":"story"}', None),
    ('{"id":4,"type":"","time":-1}', None), ('{"id":5,"type":"story","time":1710037800}', None),
    ('{"id":12.5,"type":"story"}', "type"), ('{"id":6,"type":5}', "type"), ('{"id":7}', "required"),
    ("null", "missing"), ("{}", "missing"), ("{bad", "error"), ('{"id":true,"type":"x"}', None),
    ('{"id":99999999999999999999,"type":"x"}', "type"), ('{"id":1,"type":"x","time":253402300800}', "type"),
]


def _items(spark, payloads):
    rows = [(i, T0, "ok", p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, FEED_ITEMS)


def test_validation_reasons(spark):
    v = fd.validate_items(_items(spark, [p for p, _ in PAYLOADS])).orderBy("item_id").collect()
    assert [r.reason for r in v] == [r for _, r in PAYLOADS]
    assert [r.id for r in v][:5] == [1, 2, 3, 12, 12]


def test_documents_follow_defaults(spark):
    valid = [p for p, r in PAYLOADS if r is None and "true" not in p]
    v = fd.validate_items(_items(spark, valid)).where("valid")
    docs = {r.article_id: r for r in fd.to_documents(v, RUN_TS).collect()}
    assert docs["1"].published_at == "2023-11-14 22:13:20" and docs["1"].content == "N/A"
    assert docs["2"].title == "N/A" and docs["2"].url == "N/A" and docs["2"].published_at == RUN_TS
    assert docs["2"].author is None and docs["2"].content == "<p>x"
    assert docs["3"].title == "N/A" and docs["3"].content == " " and docs["3"].author is None
    assert docs["4"].published_at == "1969-12-31 23:59:59"
    assert docs["5"].published_at == "2024-03-10 02:30:00"


def test_time_zone_does_not_change_documents(spark):
    v = fd.validate_items(_items(spark, ['{"id":5,"type":"story","time":1710037800}'])).where("valid")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = fd.to_documents(v, RUN_TS).collect()[0].published_at
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == "2024-03-10 02:30:00"


def _polls(spark, heads):
    rows = [(0, T0 + datetime.timedelta(minutes=i), h) for i, h in enumerate(heads)]
    return spark.createDataFrame(rows, FEED_POLLS)


def _emitted(df):
    return sorted(r.item_id for r in df.collect())


def test_cursor_never_moves_back(spark):
    assert _emitted(fd.poll_ids(_polls(spark, [100, 103, 103, 102, 105]))) == [101, 102, 103, 104, 105]
    assert _emitted(fd.poll_ids(_polls(spark, [200, 200, 202]))) == [201, 202]
    assert _emitted(fd.poll_ids(_polls(spark, [300, 250, 301]))) == [301]
    assert _emitted(fd.poll_ids(_polls(spark, [None, 5, None, 4, 7]))) == [6, 7]


def test_wide_ranges_are_chunked_exactly(spark):
    ids = fd.poll_ids(_polls(spark, [0, 10_000, 10_001]))
    got = ids.agg(F.count("*"), F.min("item_id"), F.max("item_id"), F.countDistinct("item_id")).collect()[0]
    assert tuple(got) == (10_001, 1, 10_001, 10_001)


def test_latest_fetch_prefers_ok_at_equal_times(spark):
    rows = [(1, T0, "error", None), (1, T0, "ok", '{"id":1,"type":"x"}'), (1, T0, "missing", "null"),
            (2, T0, "ok", '{"id":2,"type":"a"}'), (2, T0 + datetime.timedelta(seconds=1), "error", None)]
    latest = {r.item_id: r.status for r in fd.latest_fetch(spark.createDataFrame(rows, FEED_ITEMS)).collect()}
    assert latest == {1: "ok", 2: "error"}


def test_every_emitted_id_once(spark):
    polls = _polls(spark, [0, 3])
    items = spark.createDataFrame([(1, T0, "ok", '{"id":1,"type":"story"}'), (2, T0, "ok", '{"id":2}')], FEED_ITEMS)
    rows = sorted((r.item_id, r.outcome, r.reason) for r in fd.ingest_batch(polls, items, RUN_TS).collect())
    assert rows == [(1, "document", None), (2, "rejected", "required"), (3, "not_fetched", "not_fetched")]


def _brute_chains(items):
    known = {i: (p, t) for i, p, t in items}
    out = {}
    for i, (p, t) in known.items():
        if t not in ("comment", "pollopt") or p is None:
            continue
        cur, depth, seen = i, 0, {i}
        while True:
            parent = known[cur][0]
            if parent is None or parent not in known or parent in seen:
                break
            cur, depth = parent, depth + 1
            seen.add(cur)
        out[i] = (cur, depth, known[cur][1], known[cur][0] is None)
    return out


def test_root_chains_equal_brute_force(spark):
    import tempfile

    from dimflow.operators import threads
    # Made-up items: a deep chain, a cycle, an unknown parent and a poll option.
    items = [(1, None, "story"), (2, 1, "comment"), (3, 2, "comment"), (4, 3, "comment"), (5, 4, "comment"),
             (10, 12, "comment"), (11, 10, "comment"), (12, 11, "comment"), (13, 12, "comment"),
             (20, 999, "comment"), (21, 20, "comment"), (30, None, "poll"), (31, 30, "pollopt"),
             (40, None, "comment"), (41, 41, "comment")]
    known = spark.createDataFrame(items, "id long, parent long, type string")
    got = {r.id: (r.root_id, r.depth, r.root_type, r.complete)
           for r in threads.root_chains(known, tempfile.mkdtemp(prefix="chains-", dir="/tmp")).collect()}
    assert got == _brute_chains(items)


def test_long_chains_take_few_rounds(spark, tmp_path):
    from dimflow.operators import threads
    known = spark.range(1, 1002).selectExpr("id", "if(id = 1, null, id - 1) AS parent", "if(id = 1, 'story', 'comment') AS type")
    got = threads.root_chains(known, str(tmp_path))
    assert got.where("root_id = 1 AND depth = id - 1 AND complete").count() == got.count() == 1000
    assert len(list(tmp_path.glob("links=*"))) <= 12


def test_poll_health_gaps_cross_hours(spark):
    import datetime
    from dimflow.operators import feed as fd
    from dimflow.schemas import FEED_POLLS
    start = datetime.datetime(2024, 1, 1)
    # Made-up polls of one shard: a repeat, a failure, a quiet spell over two hour boundaries.
    polls = [(1, 0, 5), (1, 10, None), (1, 10, None), (1, 50, 7), (1, 185, 6), (1, 190, 7)]
    df = spark.createDataFrame([(s, start + datetime.timedelta(minutes=m), h) for s, m, h in polls], FEED_POLLS)
    r = fd.poll_health(df).first()
    assert (r.polls, r.repeated, r.failed, r.backward, r.stalled, r.emitted) == (5, 1, 1, 1, 1, 2)
    assert r.max_gap_seconds == 135 * 60


def test_payload_edge_cases(spark):
    from dimflow.functions.items import with_item
    cases = {'{"id":1,"type":"x"} trailing': "error", '{"id":1,"id":2,"type":"x"}': None, '{"id":1e-20,"type":"x"}': "type",
             '{"id":2.0,"type":"x"}': None, '{"id":1,"type":"x"},"end of payload"': "error", "null": "missing", "": "error"}
    df = spark.createDataFrame([(p, "ok") for p in cases], "payload string, status string")
    got = {r.payload: r._item for r in with_item(df).collect()}
    assert {p: i.reason for p, i in got.items()} == cases
    assert got['{"id":1,"id":2,"type":"x"}'].id == 2


def test_fail_fast_names_the_item_and_writes_nothing(spark, sf_small):
    import glob
    import pytest
    from dimflow.plans import feed
    from dimflow.session import ensure_checkpoint_dir
    with pytest.raises(feed.RejectedItem) as error:
        feed.feed_ingest_fail_fast(spark, sf_small)
    rejected = {(r.item_id, r.reason) for r in feed.feed_ingest_batch(spark, sf_small).where("outcome = 'rejected'").collect()}
    assert (error.value.item_id, error.value.reason) in rejected
    assert not glob.glob(ensure_checkpoint_dir(spark) + "/dimflow-runs/feed_ingest_fail_fast/*")


def test_fetch_lags_by_hand(spark, tmp_path):
    import datetime
    from dimflow.plans import feed
    from dimflow.schemas import FEED_ITEMS, FEED_POLLS
    start = datetime.datetime(1970, 1, 1)
    # Made-up feed: items 2 to 4 are emitted, item 3 arrives valid only at its second fetch, item 4 has no time.
    spark.createDataFrame([(0, start, 1), (0, start + datetime.timedelta(hours=1), 4)], FEED_POLLS) \
         .write.parquet(str(tmp_path / "feed_polls.parquet"))
    fetches = [(2, 150, '{"id":2,"type":"story","time":100}'), (2, 900, '{"id":2,"type":"story","time":100}'),
               (3, 110, "broken"), (3, 190, '{"id":3,"type":"story","time":100}'), (4, 120, '{"id":4,"type":"story"}')]
    spark.createDataFrame([(i, start + datetime.timedelta(seconds=s), "ok", p) for i, s, p in fetches], FEED_ITEMS) \
         .write.parquet(str(tmp_path / "feed_items.parquet"))
    assert [tuple(r) for r in feed.feed_fetch_lag_quantiles(spark, str(tmp_path)).collect()] == [(0, 2, 50.0, 90.0, 90.0)]


def test_quarantine_holds_every_reject(spark, sf_small):
    import glob
    from dimflow.plans import feed
    from dimflow.session import ensure_checkpoint_dir
    runs = ensure_checkpoint_dir(spark) + "/dimflow-runs/feed_ingest_batch/*"
    before = set(glob.glob(runs))
    rows = feed.feed_ingest_batch(spark, sf_small)
    out, = set(glob.glob(runs)) - before
    rejects = rows.where("outcome <> 'document'").select("item_id", "shard", "outcome", "reason")
    stored = spark.read.parquet(out + "/quarantine")
    assert rejects.count() == stored.count() > 0 and rejects.exceptAll(stored).isEmpty()
    assert spark.read.parquet(out + "/documents").count() == rows.where("outcome = 'document'").count()
