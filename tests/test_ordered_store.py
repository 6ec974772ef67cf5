"""History stored in actor order, repeated JSON keys in a plain session, and skewed joins split at run time."""

import datetime
import os
import tempfile

from pyspark.sql import functions as F

from dimflow.operators import feed as fd
from dimflow.operators import joins as jn
from dimflow.plans.dimension import ACTOR_HISTORY_FROM_FACTS_SQL


def test_payloads_that_repeat_a_key_are_read_in_a_plain_session(spark):
    plain = spark.newSession()
    plain.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    rows = [(1, datetime.datetime(2024, 3, 4), "ok", '{"id": 1, "type": "story", "score": 1, "score": 2}')]
    items = plain.createDataFrame(rows, "item_id long, fetched_at timestamp_ntz, status string, payload string")
    got = fd.store_validated(items, os.path.join(tempfile.mkdtemp(prefix="items-", dir="/tmp"), "v")).first()
    assert got.valid and got.score == 2
    assert plain.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_a_skewed_join_is_split_while_it_runs(spark):
    session = spark.newSession()
    for name, value in {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "true",
                        "spark.sql.adaptive.skewJoin.enabled": "true", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
                        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128k",
                        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2", "spark.sql.shuffle.partitions": "8"}.items():
        session.conf.set(name, value)
    # One key holds nine in ten rows; the filling does not compress.
    facts = session.range(0, 60_000, 1, 8).select(F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id")).alias("k"),
                                                  F.sha2(F.col("id").cast("string"), 256).alias("filling"))
    names = session.range(60_000).select(F.col("id").alias("k"), (F.col("id") * 2).alias("twice"))
    joined = jn.join_with(facts, names, ["k"], strategy="auto")
    rows = joined.collect()
    assert len(rows) == 60_000 and all(r.twice == 2 * r.k for r in rows)
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
