"""Partitioning and broadcast helpers."""

from wordloom.operators.joins import small_side
from wordloom.sources.corpus import spread


def _join_plan(spark, side):
    joined = spark.range(1000).join(side, "id")
    return joined._jdf.queryExecution().executedPlan().toString()


def test_spread_only_narrow_inputs(spark):
    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(100).coalesce(1)
    assert spread(narrow).rdd.getNumPartitions() == 2 * cores
    wide = spark.range(100).repartition(cores)
    assert spread(wide).rdd.getNumPartitions() == cores


def test_small_side_broadcasts_within_the_bound(spark):
    assert "BroadcastHashJoin" in _join_plan(spark, small_side(spark.range(10), max_bytes=240))
    assert "BroadcastHashJoin" not in _join_plan(spark, small_side(spark.range(11), max_bytes=240))


def test_small_side_can_materialise(spark):
    side = small_side(spark.range(5).selectExpr("id * 2 AS v"), max_bytes=240, materialize=True)
    assert sorted(r.v for r in side.collect()) == [0, 2, 4, 6, 8]
