"""Exact search for the vectors with the highest inner products.

Distances to a fixed set of pivot vectors are computed once for every vector.
By the triangle inequality each pivot bounds the distance of a query and a
candidate from below, and with it their inner product from above. Candidates
are evaluated in the order of these bounds until no bound reaches the k-th
score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 32
BLOCK_ROWS = 4096
_STEP, _MOST_STEP = 256, 1024


def _matrix(column: pa.Array | pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of equal length, shorter ones filled up with zeros."""
    rows = column.to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else column.to_numpy()
    if all(len(r) == width for r in rows):
        return np.stack(rows).astype(float) if len(rows) else np.zeros((0, width))
    return np.stack([np.pad(np.asarray(r, float), (0, width - len(r))) for r in rows])


def best_of_block(query: np.ndarray, to_pivots: np.ndarray, vectors: np.ndarray, distances: np.ndarray, norms: np.ndarray,
                  ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(positions, scores) of a query's ``k`` best vectors in a block, ties to the smaller id.

    ``distances`` has a row for each pivot, ``norms`` the squared lengths.
    """
    least, gap = np.zeros(len(norms), distances.dtype), np.empty(len(norms), distances.dtype)
    for row, own in zip(distances, to_pivots, strict=True):
        np.maximum(least, np.abs(np.subtract(row, own, out=gap), out=gap), out=least)
    # Rounding must not lower a bound.
    least = np.maximum(least - 1e-6 * max(distances.max(), to_pivots.max()), 0).astype(float)
    bounds = (query @ query + norms - least * least) / 2
    bounds += 1e-9 * (1 + query @ query + norms)
    order = np.argsort(-bounds)
    found, scores = order[:0], np.zeros(0)
    at, step = 0, _STEP
    while at < len(order) and not (len(found) == k and bounds[order[at]] < scores[-1]):
        some = order[at:at + step]
        new = vectors[some] @ query
        at, step = at + step, min(2 * step, _MOST_STEP)
        if len(new) > k:
            good = new >= max(np.partition(new, -k)[-k], scores[-1] if len(found) == k else -np.inf)
            some, new = some[good], new[good]
        found, scores = np.concatenate([found, some]), np.concatenate([scores, new])
        best = np.lexsort((ids[found], -scores))[:k]
        found, scores = found[best], scores[best]
    return found, scores


def _with_distances(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    width = pivots.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("vector"), width)
            square = (x * x).sum(axis=1)[:, None] + (pivots * pivots).sum(axis=1) - 2 * x @ pivots.T
            distances = pa.array(np.sqrt(np.maximum(square, 0)).reshape(-1))
            ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * len(pivots))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("vector"), pa.ListArray.from_arrays(ends, distances)], ["id", "vector", "distances"])

    return rows.mapInArrow(run, "id long, vector array<long>, distances array<double>")


def top_k(vectors: DataFrame, is_query: str, k: int = 20, pivots: int = PIVOTS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` highest inner products.

    ``vectors`` has (id, vector) with whole numbers; ``is_query`` is an SQL
    condition on id that picks the queries. All other rows are candidates, equal
    scores rank by id, and a query with fewer than ``k`` candidates gets all.
    Null ids and vectors take no part; shorter vectors count as filled up with
    zeros; equal rows count once; other columns are ignored. Scores are exact
    up to 2^53. Blocks of queries meet blocks of candidates in tasks of bounded
    size.
    """
    rows = vectors.where("id IS NOT NULL AND vector IS NOT NULL").select("id", "vector").distinct()
    some = [r["vector"] for r in rows.orderBy(F.xxhash64("id"), "id").limit(pivots).collect()]
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    rows = _with_distances(rows, _matrix(pd.Series(some or [[]], dtype=object), width)).checkpoint()
    n, asked = rows.agg(F.count("*"), F.count_if(F.expr(is_query))).first()
    across, down = max(1, -(-asked // block_rows)), max(1, -(-n // block_rows))

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        candidates = candidates.sort_values("id")
        ids, x = candidates["id"].to_numpy(), _matrix(candidates["vector"], width)
        distances = np.ascontiguousarray(_matrix(candidates["distances"], len(some) or 1).T, np.float32)
        asking, norms = _matrix(queries["vector"], width), (x * x).sum(axis=1)
        if max(norms.max(initial=0), (asking * asking).sum(axis=1).max(initial=0)) < 1 << 24:
            # No sum of products passes 2^24, so 32 bits hold all of them exactly.
            asking, x = asking.astype(np.float32), x.astype(np.float32)
        owners, places, products = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        for own, query, to_pivots in zip(queries["id"], asking, queries["distances"], strict=True) if len(ids) else ():
            at, scores = best_of_block(query, to_pivots.astype(np.float32), x, distances, norms, ids, k + 1)
            other = ids[at] != own
            owners.append(np.full(other.sum(), own))
            places.append(at[other])
            products.append(scores[other])
        return pd.DataFrame({"query_id": np.concatenate(owners), "vec_id": ids[np.concatenate(places)],
                             "score": np.concatenate(products).astype(np.int64)})

    def block(blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    queries = rows.where(is_query).select("*", block(across).alias("q")).select("*", every(down).alias("c"))
    candidates = rows.select("*", block(down).alias("c")).select("*", every(across).alias("q"))
    found = queries.groupBy("q", "c").cogroup(candidates.groupBy("q", "c")).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
