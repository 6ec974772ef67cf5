"""Hand-worked rows for the enforced load, the interval lookup, item versions and top discussions."""

import datetime
import tempfile
import uuid

import pytest

from dimflow.operators import feed as fd
from dimflow.operators import threads
from dimflow.operators.history_checks import held_in_period
from dimflow.plans import loads
from dimflow.schemas import SNAPSHOT

FEED_ITEM = "item_id long, fetched_at timestamp_ntz, status string, payload string"


def test_refused_rows_have_their_first_reason_and_others_load(spark):
    base = tempfile.mkdtemp(prefix="load-", dir="/tmp")
    rows = [("a", "t1", 2001, "good", [], True), ("a", "t1", 2001, "good", [], True),
            ("a", None, 2001, "Good", [], True), ("b", "t1", 2001, "Good", [], True),
            ("c", "t1", 2001, "bad", [], True), ("c", "t1", 2001, None, [], True),
            ("d", "t1", 2001, None, None, None), ("d", "t1", 2001, "star ", [], True)]
    name = "loaded_" + uuid.uuid4().hex[:8]
    table = loads.load_snapshots(spark.createDataFrame(rows, SNAPSHOT), name, base + "/table", base + "/quarantine")
    assert sorted(r.actorid for r in table.collect()) == ["a", "d"] and spark.table(name).count() == 2
    refused = spark.read.parquet(base + "/quarantine/refused").collect()
    assert sorted((r.actorid, r.refused) for r in refused) == [
        ("a", "null_key"), ("b", "bad_class"), ("c", "duplicate_key"), ("c", "duplicate_key"), ("d", "bad_class")]


@pytest.mark.parametrize("row,message", [(("b", "t1", 2001, "Good", [], True), "undeclared quality_class: Good"),
                                         (("b", None, 2001, "good", [], True), "filmid must not be NULL")])
def test_the_write_itself_fails_on_a_bad_row(spark, row, message):
    path = tempfile.mkdtemp(prefix="load-", dir="/tmp") + "/table"
    rows = spark.createDataFrame([("a", "t1", 2001, "good", [], True), row], SNAPSHOT)
    with pytest.raises(Exception, match=message):
        loads.enforced(rows).write.parquet(path)


def test_facts_are_neither_dropped_nor_multiplied(spark):
    history = spark.createDataFrame([("a", "good", True, 2000, 2004), ("a", "bad", True, 2004, 2006), ("a", "bad", True, 2004, 2006),
                                     ("a", "bad", None, 2009, 2008), ("b", None, True, -2**31, 2**31 - 1)],
                                    "actorid string, quality_class string, is_active boolean, start_date int, end_date int")
    facts = spark.createDataFrame([("a", 2003), ("a", 2003), ("a", 2004), ("a", 2006), ("a", 2009), ("b", 2003), ("c", 2003)],
                                  "actorid string, year int")
    assert sorted(map(tuple, held_in_period(facts, history).collect()), key=str) == sorted([
        ("a", 2003, 1, "good", True, 2000), ("a", 2003, 1, "good", True, 2000), ("a", 2004, 2, None, None, None),
        ("a", 2006, 1, "bad", True, 2004), ("a", 2009, 0, None, None, None), ("b", 2003, 1, None, True, -2**31),
        ("c", 2003, 0, None, None, None)], key=str)
    assert held_in_period(facts.limit(0), history).count() == 0


def test_returning_states_and_ties_of_an_item(spark):
    at = lambda hour: datetime.datetime(2024, 3, 4, hour)
    item = lambda score, extra="": f'{{"id": 1, "type": "story", "score": {score}{extra}}}'
    rows = [(1, at(1), "ok", item(5)), (1, at(2), "ok", item(5, ', "unknown": 1')), (1, at(3), "ok", item(6)),
            (1, at(4), "error", None), (1, at(5), "ok", item(5)), (1, at(5), "ok", item(4)), (1, at(5), "ok", "broken"),
            (2, at(1), "missing", "null")]
    path = tempfile.mkdtemp(prefix="items-", dir="/tmp") + "/v"
    got = fd.item_versions(fd.store_validated(spark.createDataFrame(rows, FEED_ITEM), path, keep=["payload"]))
    assert sorted((r.item_id, r.version, r.first_seen.hour, r.last_seen.hour, r.fetches, r.is_open, r.score) for r in got.collect()) == [
        (1, 1, 1, 2, 2, False, 5), (1, 2, 3, 3, 1, False, 6), (1, 3, 5, 5, 1, True, 5)]


def test_most_discussed_stories_are_cut_before_they_meet(spark):
    day = 86400
    items = [(1, None, "story", "x", day, "one", 3), (2, None, "story", "x", 2 * day - 1, "two", None), (3, None, "story", "x", day, "three", 1),
             (4, None, "story", "x", 0, "no time", 1), (5, None, "story", "x", 5 * day, "silent", 1),
             (10, 1, "comment", "a", 9 * day, None, None), (11, 10, "comment", "a", 1, None, None), (12, 1, "pollopt", "b", 1, None, None),
             (20, 2, "comment", "", 1, None, None), (21, 2, "comment", "b", 1, None, None), (30, 3, "comment", None, 1, None, None),
             (40, 4, "comment", "a", 1, None, None), (50, 99, "comment", "a", 1, None, None)]
    known = spark.createDataFrame(items, "id long, parent long, type string, by string, time long, title string, score long")
    chains = threads.root_chains(known, tempfile.mkdtemp(prefix="chains-", dir="/tmp"))
    top = threads.top_discussions(known, chains, top=2)
    assert sorted((str(r.day), r.rank, r.id, r.comments, r.authors) for r in top.collect()) == [
        ("1970-01-02", 1, 1, 2, 1), ("1970-01-02", 2, 2, 2, 1)]
    assert "WindowGroupLimit" in top._jdf.queryExecution().executedPlan().toString()
