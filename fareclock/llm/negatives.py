"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Candidates lie in cover trees of bounded size. A node has a centre and a
covering radius, the greatest distance from the centre to a row below it, so an
anchor's inner products with all these rows lie within the anchor's length times
the radius of its product with the centre. A search opens the most promising
nodes first, leaves out those that lie outside of all its score windows, and
computes exact products for the rows that remain.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TREE_ROWS = 4096
ANCHOR_ROWS = 1024
# Each level's radius is the one above divided by this.
_SHRINK = 1.3
_LEAF_ROWS = 32
_OPENED_AT_ONCE = 64


@dataclass
class CoverTree:
    """Rows in tree order. Node i has rows ``first[i]`` to ``last[i]`` and nodes ``child[i]`` to ``child_end[i]`` below it."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    first: np.ndarray
    last: np.ndarray
    child: np.ndarray
    child_end: np.ndarray


def _net(points: np.ndarray, radius: float) -> np.ndarray:
    """For each point the nearest of some centres, of which the first point is one.

    Centres lie further than ``radius`` from each other, and every point within it of one.
    """
    squares = (points * points).sum(axis=1)
    nearest, owner, at = np.full(len(points), np.inf), np.zeros(len(points), np.int64), 0
    while True:
        away = np.maximum(squares + squares[at] - 2 * (points @ points[at]), 0)
        away[at] = 0
        closer = away < nearest
        nearest[closer], owner[closer] = away[closer], at
        at = int(nearest.argmax())
        if nearest[at] <= radius * radius:
            return owner


def build_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> CoverTree:
    """A cover tree over ``vectors``, one row each.

    A further coordinate gives all rows the same length, so that the rows nearest
    to a query are also those with the highest inner products.
    """
    squares = (vectors * vectors).sum(axis=1)
    points = np.column_stack([vectors, np.sqrt(squares.max(initial=0) - squares)])
    order, nodes = np.arange(len(ids)), []

    def node(first: int, last: int) -> list:
        rows = points[order[first:last]]
        # Rounding must not make a radius too short.
        far = np.sqrt(((rows - rows[0]) ** 2).sum(axis=1).max()) * (1 + 1e-9)
        return [order[first], far, first, last, 0, 0]

    if len(ids):
        nodes.append(node(0, len(ids)))
    at = 0
    while at < len(nodes):
        _, radius, first, last, _, _ = nodes[at]
        nodes[at][4] = nodes[at][5] = len(nodes)
        if last - first > _LEAF_ROWS and radius > 0:
            rows = order[first:last]
            owner = _net(points[rows], radius / _SHRINK)
            # Every centre comes first among its own rows.
            sort = np.lexsort((np.arange(len(rows)) != owner, owner))
            order[first:last] = rows[sort]
            cuts = np.flatnonzero(np.diff(owner[sort], prepend=-1, append=-1))
            nodes += [node(first + a, first + b) for a, b in zip(cuts, cuts[1:], strict=False)]
            nodes[at][5] = len(nodes)
        at += 1
    centre, radius, first, last, child, child_end = (np.array(c) for c in zip(*nodes, strict=True)) if nodes else [np.zeros(0, int)] * 6
    return CoverTree(ids[order], labels[order], vectors[order], vectors[centre], radius, first, last, child, child_end)


def _ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers from each ``first`` to before its ``last``."""
    sizes = last - first
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def search_tree(tree: CoverTree, query: np.ndarray, wanted: Callable[[np.ndarray, np.ndarray], np.ndarray],
                low: np.ndarray, high: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """(ids, scores) of the ``k`` best rows within each window ``low[i]`` to ``high[i]``, ties to the smaller id.

    ``wanted(ids, labels)`` says which rows count.
    """
    found = [(np.zeros(0, np.int64), np.zeros(0))] * len(low)
    # An empty window never gets a row.
    least = np.where(low <= high, low, np.inf).astype(float)
    length = np.sqrt(query @ query)
    nodes, above = np.zeros(min(1, len(tree.first)), np.int64), np.full(1, np.inf)
    while len(nodes):
        some = np.argsort(-above)[:_OPENED_AT_ONCE]
        opened, keep = nodes[some], np.ones(len(nodes), bool)
        keep[some] = False
        inner = tree.child_end[opened] > tree.child[opened]
        rows = _ranges(tree.first[opened[~inner]], tree.last[opened[~inner]])
        below = _ranges(tree.child[opened[inner]], tree.child_end[opened[inner]])
        if len(rows):
            rows = rows[wanted(tree.ids[rows], tree.labels[rows])]
            scores = tree.vectors[rows] @ query
            for i in range(len(low)):
                inside = (scores >= least[i]) & (scores <= high[i])
                if not inside.any():
                    continue
                ids, best = np.concatenate([found[i][0], tree.ids[rows[inside]]]), np.concatenate([found[i][1], scores[inside]])
                order = np.lexsort((ids, -best))[:k]
                found[i] = ids[order], best[order]
                if len(order) == k:
                    least[i] = best[order[-1]]
        middle, reach = tree.centre[below] @ query, length * tree.radius[below]
        reach += 1e-9 * (np.abs(middle) + reach)
        nodes = np.concatenate([nodes[keep], below])
        above = np.concatenate([above[keep], middle + reach])
        under = np.concatenate([np.full(keep.sum(), -np.inf), middle - reach])
        # A window still needs a node if it reaches from the window's least useful score up to its top.
        use = ((above[:, None] >= least) & (under[:, None] <= high)).any(axis=1)
        nodes, above = nodes[use], above[use]
    return found


def _best(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _blocks(column: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int")


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 10,
                   percent: tuple[int, int] = (30, 90), tree_rows: int = TREE_ROWS) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has (id, label, vector) with whole numbers; ``is_anchor`` is an SQL
    condition on id that picks the anchors. Scores are inner products, higher ones
    come first, ties by id. An anchor's positives are its best other rows of the
    same label. For each of them come the best rows of other labels that score
    between ``percent`` of the positive's score; a negative score has none. Rows
    with a null id, label or vector take no part, shorter vectors count as filled
    up with zeros, equal rows count once, other columns are ignored, and an empty
    table gives an empty result. Scores are exact up to 2^53.

    Anchors meet all candidates, tree by tree; the number of anchors times
    candidates is what the work grows with.
    """
    rows = vectors.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").select(
        F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>")).distinct()
    n, asked, width = rows.agg(F.count("*"), F.count_if(F.expr(is_anchor)), F.max(F.size("vector"))).first()
    across, down, width = max(1, -(-asked // ANCHOR_ROWS)), max(1, -(-n // tree_rows)), width or 0
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))))

    def matrix(column: pd.Series) -> np.ndarray:
        return np.array(column.tolist(), float).reshape(len(column), width)

    def plant(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["id", "label"])
        tree = build_tree(block["id"].to_numpy(), block["label"].to_numpy(), matrix(block["vector"]))
        return pd.DataFrame({"c": block["c"].iloc[:1], "tree": [pickle.dumps(vars(tree))]})

    trees = rows.withColumn("c", _blocks("id", down)).groupBy("c").applyInPandas(plant, "c int, tree binary").checkpoint()
    trees = trees.withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(across - 1))))
    anchors = rows.where(is_anchor).withColumn("q", _blocks("id", across))

    def meet(asking: DataFrame, search: Callable[[CoverTree, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
        every = asking.withColumn("c", F.explode(F.sequence(F.lit(0), F.lit(down - 1))))
        def run(some: pd.DataFrame, tree: pd.DataFrame) -> pd.DataFrame:
            found = [search(CoverTree(**pickle.loads(tree["tree"].iloc[0])), some)] if len(tree) and len(some) else []
            return found[0] if found else pd.DataFrame({name.split()[0]: [] for name in schema.split(", ")})
        return every.groupBy("q", "c").cogroup(trees.groupBy("q", "c")).applyInPandas(run, schema)

    def near(tree: CoverTree, some: pd.DataFrame) -> pd.DataFrame:
        out = []
        for own, label, query in zip(some["id"], some["label"], matrix(some["vector"]), strict=True):
            ids, scores = search_tree(tree, query, lambda i, t, own=own, label=label: (t == label) & (i != own),
                                      np.array([-np.inf]), np.array([np.inf]), positives)[0]
            out.append(pd.DataFrame({"anchor_id": own, "label": label, "id": ids, "score": scores.astype(np.int64)}))
        return pd.concat(out)

    def other(tree: CoverTree, some: pd.DataFrame) -> pd.DataFrame:
        out = []
        for own, label, query, chosen, tops in zip(*(some[c] for c in ("id", "label")), matrix(some["vector"]),
                                                   some["positive_ids"], some["positive_scores"], strict=True):
            # Whole numbers on either side, so that no window loses its edge to rounding.
            low, high = -(-percent[0] * tops // 100), percent[1] * tops // 100
            for positive, top, (ids, scores) in zip(chosen, tops, search_tree(
                    tree, query, lambda i, t, label=label: t != label, low, high, negatives), strict=True):
                out.append(pd.DataFrame({"anchor_id": own, "positive_id": positive, "positive_score": top,
                                         "id": ids, "score": scores.astype(np.int64)}))
        return pd.concat(out)

    best = _best(meet(anchors, near, "anchor_id long, label long, id long, score long"), ["anchor_id", "label"], positives)
    chosen = best.groupBy("anchor_id", "label").agg(F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("p")).select(
        F.col("anchor_id").alias("id"), "label", F.col("p.id").alias("positive_ids"), F.col("p.score").alias("positive_scores"))
    found = meet(anchors.join(chosen, ["id", "label"]), other,
                 "anchor_id long, positive_id long, positive_score long, id long, score long")
    return _best(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
