"""Sizing, numbering and folder helpers."""

import random

from pyspark.sql import functions as F

from fareclock.operators.sizing import bounded_broadcast, materialized_broadcast, spread, with_global_position


def _is_broadcast(df):
    plan = df._jdf.queryExecution().analyzed().toString()
    return "ResolvedHint" in plan and "broadcast" in plan.lower()


def test_global_position_numbers_rows_in_order(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(20), rng.randrange(5), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "a int, b int, c int").repartition(7)
    got = with_global_position(df, ["a", "b", "c"], "pos").orderBy("pos").collect()
    assert [r.pos for r in got] == list(range(1, len(rows) + 1))
    assert [(r.a, r.b, r.c) for r in got] == sorted(rows)


def test_broadcast_only_below_the_limit(spark):
    small = spark.range(10)
    large = spark.range(1000)
    assert _is_broadcast(bounded_broadcast(small, limit=100))
    assert not _is_broadcast(bounded_broadcast(large, limit=100))
    assert _is_broadcast(materialized_broadcast(small, limit=100))
    assert not _is_broadcast(materialized_broadcast(large, limit=100))


def test_spread_only_widens_narrow_inputs(spark):
    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(100).coalesce(1)
    wide = spark.range(100).repartition(cores * 2)
    assert spread(narrow).rdd.getNumPartitions() == cores
    assert spread(wide).rdd.getNumPartitions() == cores * 2


def test_spread_range_deals_rows_of_one_split(spark):
    from pyspark.sql import functions as F

    from fareclock.operators.sizing import spread_range

    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(0, 4000 * cores, 1, cores).where("id < 1000")
    assert rows.select(F.spark_partition_id()).distinct().count() == 1
    assert spread_range(rows).select(F.spark_partition_id()).distinct().count() == cores
