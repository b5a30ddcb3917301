"""Mixing sources to target weights by dependent rounding of copy counts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
GROUP_ROWS = 8192
FAN_IN = 64


def source_targets(sizes: Sequence[int], weights: Sequence[float], most_repeats: float) -> list[float]:
    """Words to take from each source.

    Sources share the words of all in proportion to their weights. No target
    exceeds ``most_repeats`` times its source's size; what lies above goes to
    the other sources by weight, until none is above.
    """
    targets, left = [0.0] * len(sizes), float(sum(sizes))
    free = [i for i in range(len(sizes)) if sizes[i]]
    while free:
        total = sum(weights[i] for i in free)
        full = [i for i in free if left * weights[i] / total > most_repeats * sizes[i]]
        for i in full or free:
            targets[i] = float(most_repeats * sizes[i]) if full else left * weights[i] / total
        if not full:
            break
        left -= sum(targets[i] for i in full)
        free = [i for i in free if i not in set(full)]
    return targets


def pair_up(sizes: np.ndarray, chances: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Round chances in pairs until at most one is neither 0 nor 1.

    Of two documents one gains words and the other loses as many, as far as one
    of the two chances reaches 0 or 1. The direction is drawn so that each
    chance keeps its expected value; the expected words of the group stay as
    they are.
    """
    chance, size = chances.tolist(), sizes.tolist()
    draws, held = rng.random(len(chance)).tolist(), -1
    for i, b in enumerate(chance):
        if not 0 < b < 1:
            continue
        if held < 0:
            held = i
            continue
        a, ratio = chance[held], size[i] / size[held]
        up, down = min(1 - a, b * ratio), min(a, (1 - b) * ratio)
        if draws[i] * (up + down) < down:
            filled = 1 - a <= b * ratio
            a, b = (1.0, b - up / ratio) if filled else (a + up, 0.0)
        else:
            filled = a <= (1 - b) * ratio
            a, b = (0.0, b + down / ratio) if filled else (a - down, 1.0)
        chance[held], chance[i] = a, b
        if filled:
            held = i if 0 < b < 1 else -1
        elif not 0 < a < 1:
            held = -1
    return np.clip(np.array(chance), 0, 1)


def _settler(seed: int, last: bool) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Rounds one group of a source; in the last round the document left over is drawn by its chance."""

    def settle(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        # Long documents first: the one left undecided at the end is then a short one.
        group = group.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
        rng = np.random.default_rng(xxhash.xxh64_intdigest(repr((seed, *map(str, key), last)).encode()))
        part = pair_up(group["size"].to_numpy(), group["part"].to_numpy(), rng)
        if last:
            part = np.where((part > 0) & (part < 1), rng.random(len(part)) < part, part).astype(float)
        return group.assign(part=part)

    return settle


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3, seed: int = 0) -> DataFrame:
    """How often a mix takes each row of ``docs`` (doc_id, text, source).

    Returns (doc_id, source, size, source_size, target, copies, taken). size is the
    number of words in the text (null: none); taken is copies times size. The
    sources, by code point with null last, weigh ``weights`` in turn; see
    ``source_targets``. A source's taken words miss its target by less than one
    document. Rounding runs as a tree: groups of documents leave one undecided
    document each, and these meet in fewer groups, so a source of any size is
    spread over many tasks. Groups depend on doc_id alone, so that reruns agree.
    Documents without words are taken zero times; an empty table gives an empty
    result; other columns are ignored. One row per source comes to the driver.
    """
    spark = docs.sparkSession
    sized = docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"),
        F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).checkpoint()
    sources = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sources.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    targets = source_targets([r["size"] for r in sources], [weights[i % len(weights)] for i in range(len(sources))], most_repeats)
    table = spark.createDataFrame(
        [(r["source"], r["size"], t, t / r["size"] if r["size"] else 0.0) for r, t in zip(sources, targets, strict=True)],
        "of string, source_size long, target double, rate double")
    groups = -(-max((r["n"] for r in sources), default=1) // GROUP_ROWS)
    rows = sized.join(table, sized["source"].eqNullSafe(table["of"])).select(
        "doc_id", "source", "size", "source_size", "target", F.floor("rate").alias("whole"),
        F.when(F.col("size") > 0, F.col("rate") - F.floor("rate")).otherwise(0.0).alias("part"),
        F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("group"))
    decided = []
    while True:
        last = groups == 1
        rows = rows.groupBy("source", "group").applyInPandas(_settler(seed, last), rows.schema).checkpoint()
        decided.append(rows.where("part = 0 OR part = 1"))
        if last:
            break
        groups = -(-groups // FAN_IN)
        rows = rows.where("part > 0 AND part < 1").withColumn("group", F.pmod("group", F.lit(groups)))
    every = decided[0]
    for more in decided[1:]:
        every = every.union(more)
    copies = F.when(F.col("size") > 0, F.col("whole") + F.col("part")).otherwise(0).cast("int")
    return every.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))
