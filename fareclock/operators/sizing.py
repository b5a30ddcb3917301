"""Broadcast only what is proven small, and global positions without one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest side, in rows, that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 100_000


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores before CPU-heavy row work (JSON parsing)
    when it has fewer input splits than the cluster has cores; a large input
    already has more splits than cores and is left as it is."""
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        return df
    return df.repartition(cores) if splits < cores else df


def spread_range(df: DataFrame) -> DataFrame:
    """Spread a range of a table over all cores before CPU-heavy row work.

    The scan may have many splits and yet find the range in only one or two."""
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()))


def materialized_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """For a small table derived from large inputs: cache it, count it once
    (which fills the cache), and broadcast it only if it holds at most
    ``limit`` rows. The count does not re-run the derivation later."""
    df = df.persist()
    n = df.count()
    return F.broadcast(df) if n <= limit else df


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for a broadcast join only after counting that it holds at
    most ``limit`` rows; a larger side is left to the planner (sort-merge or
    shuffled hash join), so the broadcast never grows with the data."""
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def with_global_position(df: DataFrame, order_cols: list, name: str = "position") -> DataFrame:
    """Add a 1-based position in the total order ``order_cols`` (ties broken by
    the order columns only, so they must be unique).

    The rows are range-partitioned by a sort; each row's index inside its sort
    partition comes from ``monotonically_increasing_id`` and the partition's
    offset from a per-partition count (one row per partition, a proven bound),
    so no single task ever sees all rows. The sorted rows are checkpointed to
    the session's checkpoint folder first: the counts and the rows then come
    from one materialized copy, never from two sorts whose sampled range
    bounds could differ, and a lost executor cannot change them either.
    """
    ordered = df.orderBy(*order_cols).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    ordered = ordered.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    # One row per sort partition: bounded by the shuffle partition count.
    out = ordered.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("long")).drop(
        "_mid", "_part", "_local", "_offset"
    )
