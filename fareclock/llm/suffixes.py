"""Byte strings that stand more than once in a corpus, found with suffix arrays.

Documents are cut into snippets around content-defined anchors, so that every
window of the wanted length lies in one snippet, together in one group with its
equals elsewhere. A suffix array over each group's distinct snippets brings equal
windows next to each other. Where too many snippets differ for one task, their
windows are counted one by one instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareclock.llm.filters import choose_documents, hash_filter, passes
from fareclock.llm.sharing import share
from fareclock.llm.text import Bytes, mix, pieces, text_bytes, window_minima, within_rows

WINDOW_BYTES = 200
GRAM_BYTES = 32
STEP = 128
BLOCK = 8
GROUP_SNIPPETS = 4096
_PLACE = np.uint64((1 << 28) - 1)


def _leave(group: int, some: list[int], order: list[int], where: list[int], start: list[int], size: list[int]) -> None:
    """Make ``some`` members of a group a group of their own, just above the rest."""
    stay = size[group] - len(some)
    if not stay:
        return
    new = free = group + stay
    size[group], size[new] = stay, len(some)
    for p in some:
        start[p] = new
    for p in some:
        at = where[p]
        if at < new:
            while start[order[free]] == new:
                free += 1
            other = order[free]
            order[at], order[free] = other, p
            where[other], where[p] = at, free


def suffix_array(text: Sequence[int]) -> list[int]:
    """Start positions of all suffixes in ascending order.

    First, groups of suffixes are split until each holds those with the same
    longest Lyndon prefix. Groups are taken from the greatest down. Each member
    points to the nearest earlier suffix of a smaller group; suffixes that get
    more pointers from one group are greater, so they leave their own group
    upwards. Second, a pass over the order that is already known appends to its
    group every suffix whose Lyndon prefix ends where the current one starts.
    """
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    where, start, size = [0] * n, [0] * n, [0] * (n + 1)
    first = 0
    for i, s in enumerate(order):
        if text[s] != text[order[first]]:
            first = i
        where[s], start[s] = i, first
        size[first] += 1
    smaller = [-1] * n
    top = n
    while top:
        low = start[order[top - 1]]
        if top - low == 1:
            s = order[low]
            p = s - 1
            while p >= 0 and start[p] >= low:
                p = smaller[p]
            smaller[s] = p
            if p >= 0 and size[group := start[p]] > 1:
                _leave(group, [p], order, where, start, size)
        else:
            counts: dict[int, int] = {}
            for s in sorted(order[low:top]):
                p = s - 1
                while p >= 0 and start[p] >= low:
                    p = smaller[p]
                smaller[s] = p
                if p >= 0 and size[start[p]] > 1:
                    counts[p] = counts.get(p, 0) + 1
            levels: dict[tuple[int, int], list[int]] = {}
            for p, k in counts.items():
                levels.setdefault((-k, start[p]), []).append(p)
            for _, group in sorted(levels):
                _leave(group, levels[_, group], order, where, start, size)
        top = low
    out, placed = [0] * n, [False] * n
    front = list(range(n))

    for i in range(-1, n):
        s = out[i] - 1 if i >= 0 else n - 1
        while s >= 0 and not placed[s]:
            placed[s] = True
            group = start[s]
            out[front[group]] = s
            front[group] += 1
            s = smaller[s]
    return out


def repeated_windows(snippets: list[bytes], leads: list[int], counts: list[int], window: int) -> list[list[tuple[int, int]]]:
    """For each distinct snippet, the merged (start, end) of its windows that occur more than once.

    The suffix array runs over blocks of bytes, laid from each snippet's lead so
    that equal windows have equal blocks. Suffixes that share all blocks of a
    window are neighbours in it; their first and last bytes then decide.
    """
    text: list[bytes] = []
    owner: list[int] = []
    for i, snippet in enumerate(snippets):
        blocks = [snippet[o:o + BLOCK] for o in range(leads[i] % BLOCK, len(snippet) - BLOCK + 1, BLOCK)]
        text += [*blocks, b""]
        owner += [i] * (len(blocks) + 1)
    ranks = {b: r for r, b in enumerate(sorted(set(text)))}
    begins = {}
    for at, i in enumerate(owner):
        begins.setdefault(i, at)
    core = (window - BLOCK + 1) // BLOCK * BLOCK
    hits: list[set[int]] = [set() for _ in snippets]

    def settle(same: list[tuple[int, int]]) -> None:
        seen: dict[bytes, int] = {}
        starts = [(i, s) for i, o in same for s in range(max(0, o - BLOCK + 1), min(o, len(snippets[i]) - window) + 1)]
        for i, s in starts:
            own = snippets[i][s:s + window]
            seen[own] = seen.get(own, 0) + counts[i]
        for i, s in starts:
            if seen[snippets[i][s:s + window]] > 1:
                hits[i].add(s)

    same: list[tuple[int, int]] = []
    held = b""
    for at in suffix_array([ranks[b] for b in text]):
        i = owner[at]
        o = leads[i] % BLOCK + (at - begins[i]) * BLOCK
        own = snippets[i][o:o + core]
        if len(own) < core:
            continue
        if own != held:
            if len(same) > 1 or same and counts[same[0][0]] > 1:
                settle(same)
            same, held = [], own
        same.append((i, o))
    if same:
        settle(same)
    out = []
    for starts in hits:
        spans: list[tuple[int, int]] = []
        for s in sorted(starts):
            if spans and s <= spans[-1][1]:
                spans[-1] = spans[-1][0], s + window
            else:
                spans.append((s, s + window))
        out.append(spans)
    return out


def _snippets(docs: DataFrame, window: int, shared: np.ndarray | None) -> DataFrame:
    """(key, doc_id, at, lead, snippet): the windows of each document, cut around anchors.

    Every window belongs to the gram in it with the least hash. Windows of one
    gram that begin in the same step before it share some bytes, whose hash is
    the key. Without ``shared`` only keys are returned; with it, snippets whose
    key may occur more than once.
    """
    load = share(docs.sparkSession, shared)
    core = window - STEP + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = load()
        # A dozen numbers for each byte are held at once, so pieces are small.
        for batch in (p for b in batches for p in pieces(b, most_bytes=1 << 18)):
            texts = text_bytes(batch.column("text"))
            eight = _eights(texts)
            count = len(texts.data) - window + 1
            grams = sum((eight[j:][:count + window - GRAM_BYTES] * np.uint64(2 * j + 0x9E3779B97F4A7C15) for j in range(0, GRAM_BYTES, 8)), np.uint64(0))
            place = np.arange(len(grams), dtype=np.uint64) if count > 0 else np.zeros(0, np.uint64)
            anchor = (window_minima(mix(grams) & ~_PLACE | place, window - GRAM_BYTES + 1) & _PLACE).astype(np.int64) if count > 0 else place.astype(np.int64)
            at = np.flatnonzero(within_rows(texts.offsets, window, len(anchor)))
            shared_from = anchor[at] - (anchor[at] - at) // STEP * STEP
            new = np.ones(len(at), bool)
            new[1:] = (shared_from[1:] != shared_from[:-1]) | (np.diff(at) > 1)
            first = np.flatnonzero(new)
            last = at[np.append(first[1:], len(at)) - 1] if len(at) else at
            first, begin = at[first], shared_from[first]
            key = np.zeros(len(first), np.uint64)
            for j in [*range(0, core - 8, 8), core - 8]:
                key = mix(key + eight[begin + j])
            if bitmap is None:
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64))], ["key"])
                continue
            keep = passes(bitmap, key)
            first, last, begin, key = first[keep], last[keep], begin[keep], key[keep]
            row = np.searchsorted(texts.offsets, first, "right") - 1
            data = texts.data.tobytes()
            yield pa.RecordBatch.from_arrays([
                pa.array(key.view(np.int64)), batch.column("doc_id").take(pa.array(row)), pa.array(first - texts.offsets[row]),
                pa.array(begin - first), pa.array([data[a:b + window] for a, b in zip(first.tolist(), last.tolist(), strict=True)], pa.binary())],
                ["key", "doc_id", "at", "lead", "snippet"])

    return docs.mapInArrow(run, "key long" if shared is None else "key long, doc_id long, at long, lead long, snippet binary")


def _distinct(docs: DataFrame, window: int, keys: np.ndarray) -> DataFrame:
    """(key, snippet_id, snippet, n, lead) of each different snippet of some keys."""
    return _snippets(docs, window, keys).groupBy("key", F.xxhash64("snippet").alias("snippet_id"), "snippet").agg(
        F.count("*").alias("n"), F.min("lead").alias("lead"))


def _eights(texts: Bytes) -> np.ndarray:
    """Each byte with the seven after it, as one number."""
    out = np.concatenate([texts.data, np.zeros(8, np.uint8)]).astype(np.uint64)
    for width in (1, 2, 4):
        out[:-width] |= out[width:] << np.uint64(8 * width)
    return out


def _repeats_of_group(window: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Where the distinct snippets of some keys hold repeated windows."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        whole = group["n"] > 1
        # A key needs the suffix array only if it has several snippets, one of them unique.
        several = group.groupby("key")["n"].transform("size") > 1
        mixed = several & group.groupby("key")["n"].transform("min").eq(1)
        some = group[mixed]
        spans = pd.Series([[(0, len(s))] if w else [] for s, w in zip(group["snippet"], whole, strict=True)], index=group.index, dtype=object)
        for i, found, w in zip(some.index, repeated_windows(
                some["snippet"].tolist(), some["lead"].tolist(), some["n"].tolist(), window), whole[mixed], strict=True):
            if not w:
                spans[i] = found
        out = group[["key", "snippet_id"]].assign(span=spans).explode("span").dropna(subset=["span"])
        return pd.DataFrame({"key": out["key"], "snippet_id": out["snippet_id"],
                             "start": [s[0] for s in out["span"]], "end": [s[1] for s in out["span"]]})

    return run


def _repeats_by_window(distinct: DataFrame, window: int) -> DataFrame:
    """(key, snippet_id, start, end): what ``_repeats_of_group`` finds, for keys of any number of snippets.

    Equal windows meet in an aggregate, as 128 bits of hashes, so no task holds
    a key's snippets together.
    """
    own = F.substring("snippet", F.col("start") + 1, F.lit(window))
    windows = distinct.withColumn("start", F.explode(F.sequence(F.lit(0), F.length("snippet") - window))).select(
        "key", "snippet_id", "start", "n", F.xxhash64(own).alias("one"), F.xxhash64(F.lit(1), own).alias("two"))
    repeated = windows.groupBy("one", "two").agg(F.sum("n").alias("times")).where("times > 1").select("one", "two")
    # Starts in a row have the same distance from their rank, and become one span.
    rank = F.row_number().over(Window.partitionBy("key", "snippet_id").orderBy("start"))
    return windows.join(repeated, ["one", "two"]).withColumn("run", F.col("start") - rank).groupBy("key", "snippet_id", "run").agg(
        F.min("start").cast("long").alias("start"), (F.max("start") + window).cast("long").alias("end")).drop("run")


def _cut(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text, spans) without the bytes in their spans."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist(), strict=True):
                data, kept, end, removed, runs = (text.as_py() or "").encode(), [], 0, 0, 0
                for span in sorted(spans or (), key=lambda s: s["start"]):
                    if span["start"] > end or not runs:
                        runs += 1
                    kept.append(data[end:span["start"]])
                    removed += max(0, span["end"] - max(end, span["start"]))
                    end = max(end, span["end"])
                out.append((len(data), removed, runs, b"".join([*kept, data[end:]])))
            columns = list(zip(*out, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of every row of ``docs`` (doc_id, text).

    A byte goes if some ``window`` bytes of UTF-8 around it also start anywhere
    else, in the same document or another; every copy goes. Repeats are judged
    on the input; n_spans counts the maximal runs removed. Null texts are empty.
    Repeated rows repeat each other's texts. An empty table gives an empty
    result; other columns are ignored. ``window`` is at least 160.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    keys = _snippets(docs, window, None).groupBy("key").count().where("count > 1")
    shared = hash_filter(keys, "key")
    # Where snippets stand is kept; their texts are cut again rather than written.
    members = _snippets(docs, window, shared).select("key", F.xxhash64("snippet").alias("snippet_id"), "doc_id", "at").checkpoint()
    groups = 1 + members.count() // GROUP_SNIPPETS
    crowded = hash_filter(members.groupBy("key").count().where(F.col("count") > GROUP_SNIPPETS), "key")
    repeats = _distinct(docs, window, shared & ~crowded).groupBy(F.pmod("key", F.lit(groups)).alias("group")).applyInPandas(
        _repeats_of_group(window), "key long, snippet_id long, start long, end long")
    if crowded.any():
        repeats = repeats.union(_repeats_by_window(_distinct(docs, window, crowded).checkpoint(), window))
    spans = members.join(repeats, ["key", "snippet_id"])
    by_doc = spans.groupBy("doc_id").agg(F.collect_set(F.struct(
        (F.col("at") + F.col("start")).alias("start"), (F.col("at") + F.col("end")).alias("end"))).alias("spans")).checkpoint()
    cut = hash_filter(by_doc.select(F.xxhash64("doc_id").alias("id")), "id")
    return _cut(choose_documents(docs, cut, True).join(by_doc, "doc_id", "left").select("doc_id", "text", "spans").union(
        choose_documents(docs, cut, False).select("doc_id", "text", F.lit(None).cast("array<struct<start:bigint,end:bigint>>").alias("spans"))))
