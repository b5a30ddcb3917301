"""Cheap answers at any size: distinct-count and quantile sketches, and
exact heavy-hitter routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareclock.plans.common import decoded, watched

ROUTE = ["origin", "destination"]


def approx_distinct_keys(spark: SparkSession, data_dir: str, lg_config_k: int = 16) -> DataFrame:
    """HyperLogLog estimate of distinct (query_date, lead day) pairs per route,
    with the exact message count beside it. The DataSketches sketch keeps a
    small set of hash coupons until it grows, so small routes are counted
    almost exactly and large ones within about 0.4% (2^16 buckets), in
    mergeable partial aggregates of bounded size."""
    msgs = decoded(spark, data_dir)
    pair = F.xxhash64("query_date", "days_to_departure")
    return msgs.groupBy(*ROUTE).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(pair, lg_config_k)).cast("double").alias("est_keys"),
        F.count(F.lit(1)).alias("n_messages"),
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile fare per watched route, days 1..30,
    from a mergeable quantile summary per task."""
    rows = watched(spark, data_dir).where(F.col("days_to_departure").between(1, 30))
    q = F.percentile_approx(F.col("min_price").cast("double"), [0.5, 0.9], accuracy)
    return rows.groupBy("route_rank").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q")).select(
        "route_rank", "n_rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def heavy_routes(spark: SparkSession, data_dir: str, share: float = 0.05, floor_share: float = 0.04) -> DataFrame:
    """Routes carrying a large share of all messages, counted exactly: every
    one with at least ``share``, none below ``floor_share``. Partial counts per
    task keep the shuffle to one row per task and route."""
    counts = decoded(spark, data_dir).groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    total = counts.agg(F.sum("_n")).first()[0] or 0
    cut = (share + floor_share) / 2 * total
    return counts.where(F.col("_n") >= F.lit(cut)).select(*ROUTE, F.col("_n").cast("double").alias("est_messages"))
