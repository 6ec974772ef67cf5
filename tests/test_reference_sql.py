"""Every job that has reference SQL agrees with DuckDB on the small and the odd tables."""

import os

import pytest
from pyspark.sql import functions as F

from dimflow.plans import dimension, loads
from tests.compare import assert_same
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_literal_backfill_on_fixed_actors(spark, scale):
    folder = os.path.join(data_root(), scale)
    states = dimension.states(spark, folder)
    fixed = states.groupBy("actorid").agg(F.count("*").alias("n"), F.countDistinct("current_year").alias("y")) \
                  .where("n = y").select("actorid")
    got = dimension.actor_history_backfill_literal(spark, folder).join(fixed, "actorid", "left_semi")
    assert_same(got, folder, dimension.ACTOR_HISTORY_BACKFILL_LITERAL_FIXED_SQL)
