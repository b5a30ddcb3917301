"""Near-duplicate documents by fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareclock.llm.graph import connected_components, local_labels

TILE_ROWS = 8192
_LINKS_HELD = 1 << 20


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """64 bits of a text: each is set where over half of its shingles' hashes set it.

    A-Z are lower-cased. A text of fewer words is one shingle; without words
    the fingerprint is zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(words) < shingle_words:
        return digest(b" ".join(words), 42)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    n = len(words) - shingle_words + 1
    hashes = np.fromiter((digest(s, 42) for s in shingles), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fp) of every row; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words)
                     for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, fp long")


def close_pairs(left: np.ndarray, right: np.ndarray, most_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of fingerprints that differ in at most ``most_bits`` bits.

    Both sides are ordered by the population count of their upper half. The
    counts of the two halves together differ by no more than the bits do, so
    each run of equal counts meets only a slice of the other side.
    """
    if not len(left) or not len(right):
        return
    shift = np.uint64(32)
    high_l, high_r = np.bitwise_count(left >> shift).astype(np.int64), np.bitwise_count(right >> shift).astype(np.int64)
    all_l, all_r = np.bitwise_count(left).astype(np.int64), np.bitwise_count(right).astype(np.int64)
    order_l, order_r = np.lexsort((all_l, high_l)), np.lexsort((all_r, high_r))
    sorted_r, counts_r = right[order_r], high_r[order_r]
    counts_l = high_l[order_l]
    apart = all_l.max() - all_r.min() + most_bits, all_l.min() - all_r.max() - most_bits
    for high in np.unique(counts_l):
        rows = order_l[np.searchsorted(counts_l, high):np.searchsorted(counts_l, high, "right")]
        low, top = np.searchsorted(counts_r, high - apart[0] // 2), np.searchsorted(counts_r, high - -(-apart[1] // 2), "right")
        for at in range(0, len(rows), 128):
            some = rows[at:at + 128]
            for b in range(low, top, 4096):
                other = sorted_r[b:min(b + 4096, top)]
                i, j = np.nonzero(np.bitwise_count(left[some, None] ^ other) <= most_bits)
                if len(i):
                    yield some[i], order_r[b + j]


def tile_links(tile: pd.DataFrame, most_bits: int) -> pd.DataFrame:
    """Links that join what two tiles of fingerprints hold within the radius.

    Instead of every pair it returns one link per linked row, to the least
    document of its component within these tiles.
    """
    fp, doc = tile["fp"].to_numpy(np.int64).view(np.uint64), tile["doc"].to_numpy(np.int64)
    order = np.argsort(doc, kind="stable")
    fp, doc, side = fp[order], doc[order], tile["side"].to_numpy()[order]
    one, two = np.flatnonzero(side <= 0), np.flatnonzero(side >= 0)
    a, b, held = [], [], 0
    label = np.arange(len(doc))
    for i, j in close_pairs(fp[one], fp[two], most_bits):
        i, j = one[i], two[j]
        new = label[i] != label[j]
        if new.any():
            a.append(i[new])
            b.append(j[new])
            held += int(new.sum())
        if held > _LINKS_HELD:
            label = local_labels(np.concatenate([*a, np.arange(len(doc))]), np.concatenate([*b, label]), len(doc))
            a, b, held = [], [], 0
    if a:
        label = local_labels(np.concatenate([*a, np.arange(len(doc))]), np.concatenate([*b, label]), len(doc))
    linked = np.flatnonzero(label != np.arange(len(doc)))
    return pd.DataFrame({"a": doc[linked], "b": doc[label[linked]]})


def near_duplicates(docs: DataFrame, shingle_words: int = 4, most_bits: int = 4, tile_rows: int = TILE_ROWS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs`` (doc_id, text).

    Documents are linked where their fingerprints differ in at most
    ``most_bits`` bits; component_id is the least doc_id reachable over links,
    the row's own included. Copies share a fingerprint, so only distinct
    fingerprints are compared: exactly, tile against tile, leaving out tiles
    whose population counts lie further apart than the radius. Texts that are
    null, empty or without words have fingerprint zero and are linked like any
    other. Repeated rows come back as often as they stand in the input, an empty
    table gives an empty result, and other columns are ignored.
    """
    prints = fingerprints(docs, shingle_words).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("doc")).withColumn("ones", F.bit_count("fp")).checkpoint()
    # At most 65 rows: how many tiles each population count needs.
    tiles = [1] * 65
    for ones, n in distinct.groupBy("ones").count().collect():
        tiles[ones] = -(-n // tile_rows)
    per_count = F.array(*map(F.lit, tiles))
    own = F.struct("ones", F.pmod(F.xxhash64("fp"), F.get(per_count, "ones")).cast("int").alias("part"))
    others = F.flatten(F.transform(
        F.sequence(F.greatest(F.col("ones") - most_bits, F.lit(0)), F.least(F.col("ones") + most_bits, F.lit(64))),
        lambda n: F.transform(F.sequence(F.lit(0), F.get(per_count, n) - 1), lambda p: F.struct(n.alias("ones"), p.alias("part")))))
    tiled = distinct.withColumn("own", own).withColumn("other", F.explode(others)).select(
        "fp", "doc", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        F.expr("CASE WHEN own = other THEN 0 WHEN own < other THEN -1 ELSE 1 END").alias("side"))
    links = tiled.groupBy("low", "high").applyInPandas(
        lambda tile: tile_links(tile, most_bits), "a long, b long")
    labels = connected_components(links)
    classes = distinct.join(labels, distinct["doc"] == labels["node"], "left").select(
        "fp", F.coalesce("component", "doc").alias("component_id"))
    return prints.join(classes, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
