"""Merkle manifests: one root digest for a dataset, and proofs that a row belongs to it.

Every row is a leaf. Each source has a tree of its own, in which up to 16
neighbours become one node, and the tops of these trees are the leaves of one
more tree. A node's digest is that of its children's digests, so a manifest is a
store of records from a digest to its children. Proofs come from descending in
that store: the digits of a row's rank say which child to follow, and the other
children are what a verifier needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareclock.operators.sizing import with_global_position

FAN_OUT = 16
_STEP = "struct<before: string, after: string>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each as its number of UTF-8 bytes, a colon and itself (null: -)."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def siblings_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, from the leaf upwards and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def fold_path(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings of ``path``."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


@dataclass
class Trees:
    """Trees over ranked leaves: ``levels[i]`` has the children of all nodes at height i + 1, ``tops`` (tree, height, digest)."""

    levels: list[DataFrame]
    tops: DataFrame


def grow(leaves: DataFrame, largest: int) -> Trees:
    """Trees over ``leaves`` (tree, size, rank, digest); size is the tree's number of leaves, ``largest`` the greatest size."""
    levels, nodes = [], leaves.select("tree", "size", "rank", "digest")
    tops = nodes.where("size = 1").select("tree", F.lit(0).alias("height"), "digest")
    while largest > 1:
        runs = nodes.where("size > 1").groupBy(
            "tree", F.ceil(F.col("size") / FAN_OUT).alias("size"), F.floor(F.col("rank") / FAN_OUT).alias("rank"))
        nodes = runs.agg(F.array_sort(F.collect_list(F.struct("rank", "digest")))["digest"].alias("children")).withColumn(
            "digest", F.sha2(F.array_join("children", ""), 256)).checkpoint()
        # Equal contents have equal digests and need one record.
        levels.append(nodes.select("digest", "children").dropDuplicates(["digest"]))
        tops = tops.union(nodes.where("size = 1").select("tree", F.lit(len(levels)), "digest"))
        largest = -(-largest // FAN_OUT)
    return Trees(levels, tops)


def descend(trees: Trees, starts: DataFrame, requests: DataFrame) -> DataFrame:
    """``requests`` (tree, rank, ...) with their leaf's ``digest`` and the ``path`` down to it.

    ``starts`` has the path that leads to each tree. Requests that share digits of
    their rank travel together, so a node is opened once however many leaves below
    it are asked for.
    """
    tops = trees.tops.join(starts, "tree")
    found = requests.join(tops.where("height = 0").drop("height"), "tree")
    at = None
    for height in range(len(trees.levels), 0, -1):
        begin = tops.where(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("up"), "digest", "path")
        at = begin if at is None else begin.union(at)
        opened = at.join(trees.levels[height - 1], "digest").select("tree", "up", "children", "path")
        if height > 1:
            asked = requests.select("tree", F.floor(F.col("rank") / FAN_OUT ** (height - 1)).alias("rank")).distinct()
        else:
            asked = requests
        place = F.col("rank") % FAN_OUT
        step = F.struct(
            F.array_join(F.expr(f"slice(children, 1, int(rank % {FAN_OUT}))"), "").alias("before"),
            F.array_join(F.expr(f"slice(children, int(rank % {FAN_OUT}) + 2, {FAN_OUT})"), "").alias("after"))
        at = asked.withColumn("up", F.floor(F.col("rank") / FAN_OUT)).join(opened, ["tree", "up"]).select(
            *asked.columns, F.get("children", place.cast("int")).alias("digest"), F.concat("path", F.array(step)).alias("path"))
        if height > 1:
            at = at.select("tree", F.col("rank").alias("up"), "digest", "path")
    return found if at is None else found.unionByName(at)


def prove_rows(rows: DataFrame) -> DataFrame:
    """Proofs for ``rows`` (source, id, leaf, ...): adds subroot, root and ``path``, the siblings from the leaf to the root.

    ``leaf`` is the row's digest, as from ``row_digest``. Leaves of a source are
    ordered by id, those without an id first and equal ids by digest; sources are
    ordered by their UTF-8 bytes, rows without a source first. A source may hold
    any share of the rows. Repeated rows are leaves of their own, further columns
    are carried along, and an empty table gives an empty result. Column names
    must not be tree, rank, size, digest or path.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    placed = with_global_position(rows.withColumn("_source", named).checkpoint(), ["_source", "id", "leaf"], "_at")
    sources = placed.groupBy("_source").agg(F.min("_at").alias("_first"), F.count("*").alias("size")).checkpoint()
    sources = with_global_position(sources, ["_first"], "tree").withColumn("tree", F.col("tree") - 1).checkpoint()
    count, largest = sources.agg(F.count("*"), F.max("size")).first()
    leaves = placed.join(sources, "_source").withColumn("rank", F.col("_at") - F.col("_first")).drop("_source", "_at", "_first").checkpoint()
    own = grow(leaves.withColumnRenamed("leaf", "digest"), largest or 0)
    above = grow(own.tops.select(F.lit(0).cast("long").alias("tree"), F.lit(count).cast("long").alias("size"),
                                 F.col("tree").alias("rank"), "digest"), count)
    none = F.array().cast(f"array<{_STEP}>")
    root = above.tops.select("tree", none.alias("path"))
    wanted = own.tops.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("rank"))
    subroots = descend(above, root, wanted).select(F.col("rank").alias("tree"), F.col("digest").alias("subroot"), "path").checkpoint()
    proofs = descend(own, subroots.select("tree", "path"), leaves.drop("size"))
    return proofs.join(subroots.select("tree", "subroot"), "tree").crossJoin(
        F.broadcast(above.tops.select(F.col("digest").alias("root")))).withColumn("path", F.reverse("path")).drop("tree", "rank", "digest")
