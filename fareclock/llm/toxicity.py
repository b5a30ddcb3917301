"""Toxic documents by a convolutional classifier over hashed word embeddings."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareclock.llm.convnet import ConvNet, best_cut, cut_to_score, padded
from fareclock.llm.sharing import lend, share
from fareclock.llm.text import Bytes, Words, column_pieces, pieces, split_words, text_bytes

TABLE_BITS = 18
TABLES = 2
SIZE = 4
LANGUAGE_BITS = 14
LEAST_CALIBRATION = 20


def _rows_of(words: Words) -> list[np.ndarray]:
    """Each word's row in every embedding table."""
    mask = np.uint64((1 << TABLE_BITS) - 1)
    return [((words.hashes >> np.uint64(k * TABLE_BITS)) & mask).astype(np.int64) for k in range(TABLES)]


def _joined(docs: list[np.ndarray]) -> Words:
    """Documents given by the hashes of their words."""
    empty = np.zeros(0, np.int64)
    hashes = np.concatenate(docs) if docs else np.zeros(0, np.uint64)
    return Words(hashes, empty, empty, np.cumsum([0, *map(len, docs)]))


def _language_rows(words: Words) -> np.ndarray:
    return (words.hashes >> np.uint64(64 - LANGUAGE_BITS)).astype(np.int64)


@dataclass
class ToxicityModel:
    """Word embeddings, the network over them, and a cut for each language.

    A word has one row in each of two hashed tables, so that two words count as
    one only if they meet in both. The language that picks the cut is guessed
    from the words themselves.
    """

    tables: list[np.ndarray]
    net: ConvNet
    languages: np.ndarray
    cuts: np.ndarray

    def items(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        places, offsets = padded(words.offsets, self.net.pad)
        x = np.zeros((offsets[-1], TABLES * SIZE), np.float32)
        x[places] = np.concatenate([t[r] for t, r in zip(self.tables, _rows_of(words), strict=True)], axis=1)
        return x, offsets

    def language(self, words: Words) -> np.ndarray:
        sums = np.concatenate([np.zeros((1, self.languages.shape[1])), np.cumsum(self.languages[_language_rows(words)], axis=0, dtype=np.float64)])
        return (sums[words.offsets[1:]] - sums[words.offsets[:-1]]).argmax(axis=1)

    def scores(self, texts: Bytes) -> np.ndarray:
        words = split_words(texts.lower())
        return cut_to_score(self.net.logits(*self.items(words)), self.cuts[self.language(words)])


def _holders(rows: np.ndarray, docs: np.ndarray, labels: np.ndarray, size: int) -> np.ndarray:
    """Numbers of documents that hold each table row, for label 0 and label 1."""
    seen = np.unique(docs * size + rows)
    row, label = seen % size, labels[seen // size]
    return np.stack([np.bincount(row[label == value], minlength=size) for value in (0, 1)])


def _evidence(holders: np.ndarray, share: float) -> np.ndarray:
    """Shrunken log odds of label 1 for documents that hold a table row; ``share`` is that of label 1 in all documents."""
    (zero, one), prior = holders, max(share, 1e-3)
    return np.log((one + 8 * prior) / (zero + 8 * (1 - prior)) * (1 - prior) / prior)


def _language_logs(counts: np.ndarray) -> np.ndarray:
    return np.log(counts / counts.sum(axis=0)).astype(np.float32)


def _untrained(languages: np.ndarray, rng: np.random.Generator) -> ToxicityModel:
    tables = [(rng.normal(size=(1 << TABLE_BITS, SIZE)) * 0.05).astype(np.float32) for _ in range(TABLES)]
    return ToxicityModel(tables, ConvNet.create(TABLES * SIZE, (1, 2, 3), 8, rng), languages, np.full(languages.shape[1], 5.0))


def _start(model: ToxicityModel, evidence: list[np.ndarray]) -> None:
    """Let one filter of each width begin as the mean evidence of its words."""
    for table, found in zip(model.tables, evidence, strict=True):
        table[:, 0] = found
    for width, f in model.net.filters.items():
        f[0, ::SIZE, 0] = 0.5 / width
    model.net.weights[::8] = 1.0


def _learn(model: ToxicityModel, words: Words, labels: np.ndarray, some: np.ndarray, rate: float, weights: np.ndarray | float = 1.0) -> None:
    """One step on ``some`` of the documents."""
    part = _joined([words.hashes[words.offsets[d]:words.offsets[d + 1]] for d in some])
    x, offsets = model.items(part)
    grad = model.net.step(x, offsets, labels[some], rate, weights)
    places, _ = padded(part.offsets, model.net.pad)
    moved = np.flatnonzero(np.abs(grad[places]).sum(axis=1))
    for k, (table, rows) in enumerate(zip(model.tables, _rows_of(part), strict=True)):
        np.add.at(table, rows[moved], -0.5 * grad[places[moved], k * SIZE:(k + 1) * SIZE])


def fit_toxicity(sample: pd.DataFrame, epochs: int = 8, batch: int = 64, seed: int = 7) -> ToxicityModel:
    """Fit on documents that one process can hold; ``learn_toxicity`` takes any number.

    A quarter of them only calibrates the cuts. Embeddings start from how often
    their words occur in documents of either label. Without both labels every
    document scores low.
    """
    rng = np.random.default_rng(seed)
    labels = sample["label"].to_numpy(np.int64)
    parts = [split_words(texts.lower()) for texts in column_pieces(sample["text"])]
    words = _joined([w.hashes[a:b] for w in parts for a, b in zip(w.offsets[:-1], w.offsets[1:], strict=True)])
    names = sorted(sample["lang"].dropna().unique())
    langs = sample["lang"].map({v: i for i, v in enumerate(names)}).fillna(-1).to_numpy(np.int64)
    counts = np.full((1 << LANGUAGE_BITS, max(1, len(names))), 0.5)
    rows = words.rows()
    for i in range(len(names)):
        counts[:, i] += np.bincount(_language_rows(words)[langs[rows] == i], minlength=len(counts))
    languages = _language_logs(counts)
    hold = rng.random(len(sample)) < 0.25
    model = _untrained(languages, rng)
    train = np.flatnonzero(~hold)
    if len(np.unique(labels[train])) < 2 or len(np.unique(labels[hold])) < 2:
        return model
    fitted = ~hold[rows]
    size = 1 << TABLE_BITS
    _start(model, [_evidence(_holders(of[fitted], rows[fitted], labels, size), labels.mean()) for of in _rows_of(words)])
    del rows, fitted
    for epoch in range(epochs):
        for some in np.array_split(order := rng.permutation(train), -(-len(order) // batch)):
            _learn(model, words, labels, some, 0.01 / (1 + epoch))
    net = model.net
    net.forget()
    weights = sample["weight"].to_numpy()
    logits = np.concatenate([net.logits(*model.items(_joined([words.hashes[words.offsets[d]:words.offsets[d + 1]] for d in some])))
                             for some in np.array_split(np.arange(len(labels)), -(-len(labels) // batch))])
    model.cuts[:] = best_cut(logits[hold], labels[hold], weights[hold])
    guessed = model.language(words)
    for k in range(len(model.cuts)):
        own = hold & (guessed == k)
        if labels[own].sum() >= LEAST_CALIBRATION and (labels[own] == 0).sum() >= LEAST_CALIBRATION:
            model.cuts[k] = best_cut(logits[own], labels[own], weights[own])
    return model


def _word_counts(rows: DataFrame) -> pa.Table:
    """(lang, place, n): words by language, and documents by label and table row (``lang`` is null) outside the calibrating part."""
    size = 1 << TABLE_BITS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, langs = np.zeros((TABLES, 2, size), np.int64), {}
        for batch in (p for b in batches for p in pieces(b, most_bytes=1 << 20)):
            words = split_words(text_bytes(batch.column("text")).lower())
            docs, labels = words.rows(), batch.column("label").to_numpy()
            fitted = ~batch.column("hold").to_numpy(zero_copy_only=False)[docs]
            for k, of in enumerate(_rows_of(words)):
                holders[k] += _holders(of[fitted], docs[fitted], labels, size)
            names = batch.column("lang").dictionary_encode()
            own = names.indices.fill_null(-1).to_numpy()[docs]
            for i, name in enumerate(names.dictionary.to_pylist()):
                langs[name] = langs.get(name, 0) + np.bincount(_language_rows(words)[own == i], minlength=1 << LANGUAGE_BITS)
        for name, counts in [(None, holders.ravel()), *langs.items()]:
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(counts[at])], ["lang", "place", "n"])

    # A task gives at most the model's size: with few tasks the counts stay small beside the texts.
    few = rows.coalesce(2 * rows.sparkSession.sparkContext.defaultParallelism)
    return few.mapInArrow(run, "lang string, place long, n long").groupBy("lang", "place").agg(F.sum("n").alias("n")).toArrow()


def _improve(rows: DataFrame, model: ToxicityModel, rate: float, repeats: int, weights: np.ndarray, batch_size: int, seed: int) -> None:
    """Let every task train on its documents, and move the model by the mean of what they changed.

    A word's embedding moves by the mean over the tasks that changed it."""
    names = [f"c{i}" for i in range(SIZE)]

    def flat(some: ToxicityModel) -> np.ndarray:
        net = some.net.parameters()
        return np.concatenate([*some.tables, np.pad(net, (0, -len(net) % SIZE)).reshape(-1, SIZE)])

    def run(batches: Iterator[pa.RecordBatch], load: Callable[[], ToxicityModel]) -> Iterator[pa.RecordBatch]:
        own, rng, seen = load(), np.random.default_rng(seed), 0
        before = flat(own)
        for batch in (p for b in batches for p in pieces(b, most_bytes=1 << 20)):
            words, labels = split_words(text_bytes(batch.column("text")).lower()), batch.column("label").to_numpy()
            for _ in range(repeats):
                for some in np.array_split(rng.permutation(len(labels)), -(-len(labels) // batch_size)):
                    _learn(own, words, labels, some, rate, weights[labels[some]])
            seen += len(labels)
        change = flat(own) - before
        at = np.flatnonzero(change.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(np.full(len(at), seen, np.int32)), *(
            pa.array(c.astype(np.float32)) for c in change[at].T)], ["place", "docs", *names])

    with lend(rows.sparkSession, model) as load:
        changes = rows.mapInArrow(lambda batches: run(batches, load), f"place int, docs int, {', '.join(f'{c} float' for c in names)}")
        # At most one row for each row of the model.
        found = changes.groupBy("place").agg(
            *[(F.sum(F.col(c) * F.col("docs").cast("double")) / F.sum("docs")).alias(c) for c in names]).toArrow()
    mean = np.zeros((TABLES * (1 << TABLE_BITS) + -(-len(model.net.parameters()) // SIZE), SIZE))
    mean[found["place"].to_numpy()] = np.column_stack([found[c].to_numpy() for c in names])
    for k, table in enumerate(model.tables):
        table += mean[k << TABLE_BITS:(k + 1) << TABLE_BITS].astype(np.float32)
    model.net.move(mean[TABLES << TABLE_BITS:].ravel())


def _calibrate(rows: DataFrame, model: ToxicityModel) -> None:
    """Set the cuts from all of ``rows``, whose logits are counted in steps of 1/1024."""

    def run(batches: Iterator[pa.RecordBatch], load: Callable[[], ToxicityModel]) -> Iterator[pa.RecordBatch]:
        own = load()
        for batch in (p for b in batches for p in pieces(b, most_bytes=1 << 20)):
            words = split_words(text_bytes(batch.column("text")).lower())
            steps = np.rint(np.clip(own.net.logits(*own.items(words)), -30, 30) * 1024).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(own.language(words)), pa.array(steps), batch.column("label")], ["guessed", "step", "label"])

    with lend(rows.sparkSession, model) as load:
        found = rows.mapInArrow(lambda batches: run(batches, load), "guessed long, step long, label int").groupBy(
            "guessed", "step", "label").agg(F.count("*").alias("n")).toArrow()
    guessed, steps, labels, n = (found[c].to_numpy() for c in ("guessed", "step", "label", "n"))
    if len(np.unique(labels)) < 2:
        return
    model.cuts[:] = best_cut(steps / 1024, labels, n)
    for k in range(len(model.cuts)):
        own = guessed == k
        if min(n[own & (labels == 0)].sum(), n[own & (labels == 1)].sum()) >= LEAST_CALIBRATION:
            model.cuts[k] = best_cut(steps[own] / 1024, labels[own], n[own])


def learn_toxicity(rows: DataFrame, rounds: int = 3, batch: int = 64, seed: int = 7) -> ToxicityModel:
    """Learn from every document of ``labelled.training_rows``, whole and however many there are.

    Spark counts words and trains in ``rounds``: tasks improve copies of one model on
    their own documents, and the model takes the mean. A quarter of the documents,
    chosen by doc_id, only calibrates the cuts. Only the model's size reaches Spark's
    driver. Both labels weigh the same in training. Without both, every document scores low.
    """
    rows = rows.withColumn("hold", F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0).persist(StorageLevel.DISK_ONLY)
    try:
        sizes = {(r["hold"], r["label"]): r["n"] for r in rows.groupBy("hold", "label").agg(F.count("*").alias("n")).collect()}
        found, size = _word_counts(rows), TABLES * 2 << TABLE_BITS
        langs, places, n = found["lang"].to_pandas(), found["place"].to_numpy(), found["n"].to_numpy()
        names = sorted(langs.dropna().unique())
        counts = np.full((1 << LANGUAGE_BITS, max(1, len(names))), 0.5)
        for i, name in enumerate(names):
            counts[places[langs == name], i] += n[langs == name]
        model = _untrained(_language_logs(counts), np.random.default_rng(seed))
        both = np.array([sizes.get((False, value), 0) for value in (0, 1)])
        if not both.all():
            return model
        holders = np.zeros(size, np.int64)
        holders[places[langs.isna()]] = n[langs.isna()]
        _start(model, [_evidence(h, both[1] / both.sum()) for h in holders.reshape(TABLES, 2, -1)])
        # Few documents are read more often.
        repeats = int(np.clip(16_000 // both.sum(), 1, 3))
        for i in range(rounds):
            _improve(rows.where(~F.col("hold")), model, 0.01 / (1 + i), repeats, both.sum() / (2 * both), batch, seed + i)
        _calibrate(rows.where("hold"), model)
        return model
    finally:
        rows.unpersist()


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) of every row, from its whole text alone.

    A score of 0.3 is the cut of the text's language. Null and empty texts get
    the score of a text without words. Repeated rows are scored each; other
    columns are ignored.
    """
    load = share(docs.sparkSession, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = load()
        for batch in (p for b in batches for p in pieces(b, most_bytes=1 << 20)):
            scores = shared.scores(text_bytes(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores.astype(float))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")
