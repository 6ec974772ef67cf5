"""Physical plans: join strategies, bucketed co-location and no Python in the core."""

import os

from dimflow.plans import dimension, feed, joins
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_join_strategies(spark):
    folder = os.path.join(data_root(), "sf0.001")
    assert "SortMergeJoin" in _plan(joins.facts_states_merge_join(spark, folder))
    assert "BroadcastHashJoin" in _plan(joins.state_tier_broadcast_join(spark, folder))


def test_bucketed_join_has_no_exchange(spark):
    folder = os.path.join(data_root(), "sf0.001")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(joins.states_history_bucket_join(spark, folder))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_core_jobs_stay_in_the_jvm(spark):
    folder = os.path.join(data_root(), "sf0.001")
    for df in [dimension.actor_snapshot_range(spark, folder), dimension.actor_history_backfill(spark, folder),
               feed.feed_ingest_batch(spark, folder)]:
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_filters_reach_the_scan(spark):
    folder = os.path.join(data_root(), "sf0.001")
    df = dimension.actor_history_increment_literal(spark, folder)
    assert "PushedFilters: [IsNotNull(current_year), EqualTo(current_year,2022)]" in _plan(df)


def _exchanges(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange")


def test_dimension_operators_aggregate_facts_before_they_cluster_by_actor(spark):
    from dimflow.operators import cumulative as cu
    from dimflow.operators import scd
    folder = os.path.join(data_root(), "sf0.001")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        facts, states, hist = (dimension.facts(spark, folder), dimension.states(spark, folder),
                               dimension.history(spark, folder).where("current_year = 2021"))
        # Facts combine by actor and year within each task; then the few yearly rows meet.
        assert _exchanges(cu.snapshot_range(facts, 2000, 2023)) == 2
        slim = cu.snapshot_range(facts, 2000, 2023, films=False)
        plan = slim._jdf.queryExecution().executedPlan().toString()
        assert "collect_list" not in plan and "partial_sum" in plan and "REPARTITION" not in plan
        assert _exchanges(scd.scd2_backfill(states, 2021)[0]) == 1
        assert _exchanges(scd.scd2_increment(hist, states, 2022)[0]) == 1
        assert _exchanges(cu.snapshot_step(states, facts, 2016)[0]) == 3
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_a_step_from_stored_snapshots_does_not_compare_film_arrays(spark, sf_small):
    from dimflow.operators import cumulative as cu
    states = dimension.states(spark, sf_small).dropDuplicates(["actorid", "current_year"])
    facts = dimension.facts(spark, sf_small)
    step, refused = cu.snapshot_step(states, facts, 2016, unique_prev=True)
    # Two windows and a distinct step would each hold the largest array again.
    assert "Window" not in _plan(step) and refused.isEmpty()
    assert step.exceptAll(cu.snapshot_step(states, facts, 2016)[0]).isEmpty()


def test_history_of_built_snapshots_spreads_rows_and_does_not_compare_them(spark, sf_small):
    from dimflow.operators import cumulative as cu
    from dimflow.operators import scd
    snapshots = cu.snapshot_range(dimension.facts(spark, sf_small), 2000, 2023, films=False)
    history, refused = scd.scd2_backfill(snapshots, 2023, unique=True)
    assert "REPARTITION_BY_NUM" in _plan(history) and "_many" not in _plan(history) and refused.isEmpty()
    assert history.exceptAll(scd.scd2_backfill(snapshots, 2023)[0]).isEmpty()


def test_a_store_by_period_does_not_sort_its_rows(spark, tmp_path):
    from dimflow.sources import tables
    spark.sql(f"CREATE TABLE by_period (id LONG, period LONG) USING parquet PARTITIONED BY (period) LOCATION '{tmp_path}/table'")
    insert = "EXPLAIN INSERT INTO by_period SELECT id, id % 5 FROM range(50)"
    assert "Sort" in spark.sql(insert).first()[0]
    with tables.open_files(spark, tables.OPEN_FILES):
        assert "Sort" not in spark.sql(insert).first()[0]
    assert "Sort" in spark.sql(insert).first()[0]
    tables.store_partitions(spark.range(50).selectExpr("id", "id % 5 AS period"), str(tmp_path / "stored"), "period")
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "stored")).collect())) == [(i, i % 5) for i in range(50)]
