"""Passages that an earlier document already holds, removed word by word.

Suffix automata of reference documents find them: a document streams through
the automaton of each reference that shares a long enough passage with it.
Which references those are comes from hashes of word windows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareclock.llm.filters import choose_documents, hash_filter, passes
from fareclock.llm.sharing import share
from fareclock.llm.text import pieces, split_words, text_bytes, window_hashes, window_minima, within_rows

WINDOW_WORDS = 50
GRAM_WORDS = 12
SHARD_WORDS = 20_000


class SuffixAutomaton:
    """All runs of consecutive words of a text."""

    def __init__(self, words: Sequence[bytes]) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        nexts, link, length, last = self.next, self.link, self.length, 0
        for word in words:
            state = len(nexts)
            nexts.append({})
            length.append(length[last] + 1)
            link.append(0)
            at = last
            while at >= 0 and word not in nexts[at]:
                nexts[at][word] = state
                at = link[at]
            if at >= 0:
                to = nexts[at][word]
                if length[to] == length[at] + 1:
                    link[state] = to
                else:
                    copy = len(nexts)
                    nexts.append(nexts[to].copy())
                    length.append(length[at] + 1)
                    link.append(link[to])
                    link[to] = link[state] = copy
                    while at >= 0 and nexts[at].get(word) == to:
                        nexts[at][word] = copy
                        at = link[at]
            last = state

    def shared(self, words: Sequence[bytes], least: int) -> list[tuple[int, int]]:
        """Maximal (start, end) of runs of at least ``least`` words that the text holds."""
        nexts, link, length = self.next, self.link, self.length
        found: list[tuple[int, int]] = []
        state = run = 0
        for i, word in enumerate(words):
            while word not in nexts[state]:
                state = link[state]
                if state < 0:
                    state = run = 0
                    break
                run = length[state]
            else:
                state, run = nexts[state][word], run + 1
            if run >= least:
                start = i + 1 - run
                while found and found[-1][1] >= start:
                    start = min(start, found.pop()[0])
                found.append((start, i + 1))
        return found


def reference_shards(words: Sequence[bytes], least: int, size: int = SHARD_WORDS) -> list[SuffixAutomaton]:
    """Automata of overlapping parts of a text; every run of ``least`` words is in one of them."""
    return [SuffixAutomaton(words[at:at + size + least - 1]) for at in range(0, max(1, len(words) - least + 1), size)]


def _grams(docs: DataFrame, window: int, gram: int) -> DataFrame:
    """(gram, doc_id): the grams with the least hash in some window of a document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for b in batches for p in pieces(b)):
            words = split_words(text_bytes(batch.column("text")))
            least = window_minima(window_hashes(words.hashes, gram), window - gram + 1)
            rows, ok = words.rows()[:len(least)], within_rows(words.offsets, window, len(least))
            least, rows = least[ok], rows[ok]
            new = np.ones(len(least), bool)
            new[1:] = (least[1:] != least[:-1]) | (rows[1:] != rows[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(least[new].view(np.int64)), batch.column("doc_id").take(pa.array(rows[new]))], ["gram", "doc_id"])

    return docs.mapInArrow(run, "gram long, doc_id long")


def _windows(docs: DataFrame, shared: np.ndarray, window: int, gram: int) -> DataFrame:
    """(hash, doc_id), once per document, of the windows whose least gram may be in several documents."""
    load = share(docs.sparkSession, shared)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = load()
        for batch in (p for b in batches for p in pieces(b)):
            words = split_words(text_bytes(batch.column("text")))
            least = window_minima(window_hashes(words.hashes, gram), window - gram + 1)
            at = np.flatnonzero(within_rows(words.offsets, window, len(least)) & passes(bitmap, least))
            hashes, rows = window_hashes(words.hashes, window)[at], words.rows()[at]
            order = np.lexsort((hashes, rows))
            hashes, rows = hashes[order], rows[order]
            new = np.ones(len(at), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[new].view(np.int64)), batch.column("doc_id").take(pa.array(rows[new]))], ["hash", "doc_id"])

    return docs.mapInArrow(run, "hash long, doc_id long")


def _shared_spans(pairs: DataFrame, least: int) -> DataFrame:
    """(doc_id, start, end) of what each document shares with its reference."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, automata = None, []
        for batch in batches:
            out = []
            for i, reference in enumerate(batch.column("reference").to_pylist()):
                if reference != held:
                    held = reference
                    automata = reference_shards(batch.column("reference_text")[i].as_py().encode().split(), least)
                words = batch.column("text")[i].as_py().encode().split()
                doc = batch.column("doc_id")[i].as_py()
                out += [(doc, *span) for automaton in automata for span in automaton.shared(words, least)]
            columns = [pa.array(c, pa.int64()) for c in zip(*out, strict=True)] or [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "end"])

    return pairs.sortWithinPartitions("reference").mapInArrow(run, "doc_id long, start long, end long")


def _without(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text, spans) without the words in their spans."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist(), strict=True):
                words = (text.as_py() or "").encode().split()
                gone = np.zeros(len(words), bool)
                for span in spans or ():
                    gone[span["start"]:span["end"]] = True
                counts.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g] if gone.any() else words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"])

    return docs.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept string")


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) of every row of ``docs`` (doc_id, text).

    A word goes if ``window`` consecutive words around it also stand in a
    document with a smaller doc_id; kept is the rest, joined by one space.
    Repeats are judged on the input, so the first document with a passage keeps
    it whole. Null texts have no words. Repeated rows of a doc_id count as one
    document. An empty table gives an empty result; other columns are ignored.

    Only documents that share a window of equal hash with an earlier one meet
    its automaton; a passage in very many documents refers them all to the
    first, whose rows Spark can split among tasks.
    """
    gram = max(1, min(GRAM_WORDS, window // 2))
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    grams = _grams(docs, window, gram).groupBy("gram").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    shared = hash_filter(grams.where("low < high"), "gram")
    windows = _windows(docs, shared, window, gram)
    first = windows.groupBy("hash").agg(F.min("doc_id").alias("reference"), F.max("doc_id").alias("last")).where("reference < last")
    pairs = windows.join(first.drop("last"), "hash").where("reference < doc_id").select("doc_id", "reference").distinct().checkpoint()
    ends = pairs.select(F.explode(F.array("doc_id", "reference")).alias("id")).select(F.xxhash64("id").alias("id"))
    texts = choose_documents(docs, hash_filter(ends, "id"), True).where("text IS NOT NULL")
    spans = _shared_spans(
        pairs.join(texts, "doc_id").join(texts.select(F.col("doc_id").alias("reference"), F.col("text").alias("reference_text")), "reference"),
        window)
    by_doc = spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans")).checkpoint()
    cut = hash_filter(by_doc.select(F.xxhash64("doc_id").alias("id")), "id")
    return _without(choose_documents(docs, cut, True).join(by_doc, "doc_id", "left").select("doc_id", "text", "spans").union(
        choose_documents(docs, cut, False).select("doc_id", "text", F.lit(None).cast("array<struct<start:bigint,end:bigint>>").alias("spans"))))
