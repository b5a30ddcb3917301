"""Connected components, inside a task and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def local_labels(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Least node of each node's component, for edges ``a[i] - b[i]`` on nodes 0 to n - 1."""
    label = np.arange(n)
    while True:
        one, two = label[a], label[b]
        apart = one != two
        if not apart.any():
            return label
        a, b, one, two = a[apart], b[apart], one[apart], two[apart]
        np.minimum.at(label, np.maximum(one, two), np.minimum(one, two))
        while not np.array_equal(label, shorter := label[label]):
            label = shorter


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component: the least node reachable.

    Alternates two rewritings of the edges until they form stars around each
    component's least node: every node passes its least neighbour on to its
    larger neighbours, then to its smaller ones. Minima are combined before the
    shuffle and joined back, so that Spark can split a node with very many
    edges. Each step is checkpointed. Edges with a null end and loops are
    ignored.
    """
    e = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    e = e.where("a > b").distinct().checkpoint()
    before = None
    while True:
        both = e.union(e.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        e = small.select("e.a", "e.b").where("a > b").distinct().checkpoint()
        now = e.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before:
            break
        before = now
    return e.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        e.select("b", "b").distinct())
