"""Cheapest connections between places over the quoted routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareclock.operators.sizing import materialized_broadcast
from fareclock.plans.common import merged_table


def route_edges(table: DataFrame, first_day: int = 1, last_day: int = 30) -> DataFrame:
    """One edge per exact (origin, destination): the lowest per-day plain mean
    fare over lead days first_day..last_day."""
    per_day = table.where(F.col("days_to_departure").between(first_day, last_day)).groupBy(
        "origin", "destination", "days_to_departure"
    ).agg(F.avg(F.col("min_price").cast("double")).alias("_mean"))
    return per_day.groupBy("origin", "destination").agg(F.min("_mean").alias("weight"))


def cheapest_paths(edges: DataFrame) -> DataFrame:
    """Least total weight between every ordered pair of different places over
    paths of 1 to 3 edges that visit no place twice; ties go to fewer legs.
    Paths are grown by joining on the shared place; the edge set is one row
    per distinct route, an aggregate of the data rather than the data. Only
    the two cheapest middle places between a start and an end get a third leg:
    at most one of them can be the final place, so the best path remains."""
    e1 = edges.select(F.col("origin").alias("a"), F.col("destination").alias("b"), F.col("weight").alias("w1"))
    e2 = edges.select(F.col("origin").alias("b"), F.col("destination").alias("c"), F.col("weight").alias("w2"))
    e3 = edges.select(F.col("origin").alias("c"), F.col("destination").alias("d"), F.col("weight").alias("w3"))
    one = e1.where(F.col("a") != F.col("b")).select(
        F.col("a").alias("origin"), F.col("b").alias("destination"), F.col("w1").alias("total"), F.lit(1).alias("legs")
    )
    two_full = e1.join(e2, "b").where(
        (F.col("a") != F.col("b")) & (F.col("b") != F.col("c")) & (F.col("a") != F.col("c"))
    )
    two = two_full.select(
        F.col("a").alias("origin"), F.col("c").alias("destination"), (F.col("w1") + F.col("w2")).alias("total"),
        F.lit(2).alias("legs"),
    )
    by_price = Window.partitionBy("a", "c").orderBy(F.col("w1") + F.col("w2"), "b")
    cheap_middles = two_full.withColumn("_rank", F.row_number().over(by_price)).where(F.col("_rank") <= 2)
    three = cheap_middles.join(e3, "c").where(
        (F.col("c") != F.col("d")) & (F.col("a") != F.col("d")) & (F.col("b") != F.col("d"))
    ).select(
        F.col("a").alias("origin"), F.col("d").alias("destination"),
        (F.col("w1") + F.col("w2") + F.col("w3")).alias("total"), F.lit(3).alias("legs"),
    )
    best = one.unionByName(two).unionByName(three).groupBy("origin", "destination").agg(
        F.min(F.struct("total", "legs")).alias("_b")
    )
    return best.select(
        "origin", "destination", F.col("_b.total").alias("total_price"), F.col("_b.legs").cast("int").alias("legs")
    )


def cheapest_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheapest way between any two places using up to three quoted routes.
    The edge table (one row per distinct route) is cached and size-checked
    once, then broadcast into the path joins when small."""
    table = merged_table(spark, data_dir, (1, 30))
    return cheapest_paths(materialized_broadcast(route_edges(table)))
