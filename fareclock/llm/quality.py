"""Document quality by a convolutional network over bytes.

Learned filters read every few neighbouring bytes. Their mean responses in
overlapping chunks describe the chunks, together with how much of a chunk repeats
what stands shortly before it, which no short filter can see. A second set of
filters reads the chunks, and each one's maximum over the whole document goes
into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareclock.llm.convnet import Adam, ConvNet, best_cut, cut_to_score, padded
from fareclock.llm.sharing import share
from fareclock.llm.text import Bytes, column_pieces, pieces, text_bytes

WIDTH = 4
BYTE_FILTERS = 16
STEP = 16
CHUNK = 2 * STEP

LAGS = range(2, 25)

# Bytes of one kind share a part of their weights, so that a few labelled texts
# teach something about all of them. Each byte has a learned part of its own too.
KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\r", b".,;:!?'\"()-",
         bytes(range(128, 192)), bytes(range(192, 256))]
_KIND = np.zeros(256, np.int64)
for _i, _bytes in enumerate(KINDS):
    _KIND[list(_bytes)] = _i + 1
_OWN_RATE = 0.3

_BLOCK = STEP << 10


def spaced_bytes(texts: Bytes, pad: int) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets in steps): every row begins at a whole step and has ``pad`` steps of zeros after it."""
    counts = -(-np.diff(texts.offsets) // STEP)
    _, spaced = padded(np.concatenate([[0], np.cumsum(counts)]), pad)
    data = np.zeros(spaced[-1] * STEP, np.uint8)
    data[np.arange(len(texts.data)) + np.repeat(spaced[:-1] * STEP - texts.offsets[:-1], np.diff(texts.offsets))] = texts.data
    return data, spaced


def repeats(data: np.ndarray) -> np.ndarray:
    """Share of each step's bytes that stand also a fixed short distance earlier, for the distance with most, as part of a chunk."""
    most, same = np.zeros(len(data) // STEP, np.uint8), np.zeros(len(data), bool)
    some = data > 0
    for lag in LAGS:
        np.equal(data[lag:], data[:-lag], out=same[lag:])
        same[lag:] &= some[lag:]
        np.maximum(most, np.bitwise_count(same.view(np.uint64)).reshape(-1, STEP // 8).sum(axis=1, dtype=np.uint8), out=most)
    return most.astype(np.float32) / CHUNK


@dataclass
class ByteFilters:
    """What each byte value adds to each filter at each place of its window: (WIDTH, 256, BYTE_FILTERS)."""

    tables: np.ndarray
    _adam: Adam = field(default_factory=Adam, repr=False)

    @classmethod
    def create(cls, rng: np.random.Generator) -> ByteFilters:
        shared, own = rng.normal(size=(WIDTH, len(KINDS) + 1, BYTE_FILTERS)), rng.normal(size=(WIDTH, 256, BYTE_FILTERS))
        return cls(((shared[:, _KIND] + _OWN_RATE * own) / np.sqrt(WIDTH)).astype(np.float32))._silent()

    def _silent(self) -> ByteFilters:
        # Windows that begin in the zeros after a text say nothing.
        self.tables[0, 0] = -1e6
        return self

    def responses(self, windows: list[np.ndarray]) -> np.ndarray:
        """(window, filter) responses; ``windows`` holds the first byte of each window, then the second, and so on."""
        out = self.tables[0].take(windows[0], axis=0)
        for table, column in zip(self.tables[1:], windows[1:], strict=True):
            out += table.take(column, axis=0)
        return np.maximum(out, 0, out=out)

    def chunks(self, data: np.ndarray) -> np.ndarray:
        """Mean responses and share of repeats in each chunk; one begins at every step and reaches over the next."""
        ends, mean = np.concatenate([data, np.zeros(WIDTH, np.uint8)]), np.full(STEP, 1 / CHUNK, np.float32)
        steps = np.concatenate([
            mean @ self.responses([ends[i + j:min(i + _BLOCK, len(data)) + j] for j in range(WIDTH)]).reshape(-1, STEP, BYTE_FILTERS)
            for i in range(0, len(data), _BLOCK)] or [np.zeros((0, BYTE_FILTERS), np.float32)])
        steps = np.column_stack([steps, repeats(data)])
        steps[:-1] += steps[1:]
        return steps

    def learn(self, data: np.ndarray, grad: np.ndarray, rate: float) -> None:
        """One step against the loss gradient at the chunks; only chunks that count have one."""
        grad = grad[:, :BYTE_FILTERS]
        some = np.flatnonzero(grad.any(axis=1))
        places = (some[:, None] * STEP + np.arange(CHUNK)).ravel()
        ends = np.concatenate([data, np.zeros(CHUNK + WIDTH, np.uint8)])
        windows = [ends[places + j] for j in range(WIDTH)]
        inner = np.repeat(grad[some] / CHUNK, CHUNK, axis=0) * (self.responses(windows) > 0)
        found = np.stack([np.bincount((column.astype(np.int64)[:, None] * BYTE_FILTERS + np.arange(BYTE_FILTERS)).ravel(), inner.ravel(),
                                      256 * BYTE_FILTERS) for column in windows]).reshape(self.tables.shape)
        shared = np.stack([found[:, _KIND == kind].sum(axis=1) for kind in range(len(KINDS) + 1)], axis=1)
        change = self._adam.step("shared", shared)[:, _KIND] + _OWN_RATE * self._adam.step("own", found)
        self.tables -= (rate * change).astype(np.float32)
        self._silent()

    def forget(self) -> None:
        self._adam = Adam()


@dataclass
class QualityModel:
    filters: ByteFilters
    net: ConvNet
    cut: float = 5.0

    def logits(self, texts: Bytes) -> np.ndarray:
        data, offsets = spaced_bytes(texts, self.net.pad)
        return self.net.logits(self.filters.chunks(data), offsets)

    def scores(self, texts: Bytes) -> np.ndarray:
        return cut_to_score(self.logits(texts), self.cut)


def fit_quality(sample: pd.DataFrame, epochs: int = 6, least_steps: int = 400, batch: int = 64, seed: int = 11) -> QualityModel:
    """Fit on a sample from ``labelled.training_sample``.

    Small samples are read more often, for ``least_steps`` steps in all. A
    quarter of the sample only sets the cut. With one label alone, every
    document scores like it.
    """
    rng = np.random.default_rng(seed)
    labels = sample["label"].to_numpy(np.int64)
    model = QualityModel(ByteFilters.create(rng), ConvNet.create(BYTE_FILTERS + 1, (1, 3), 12, rng))
    hold = rng.random(len(sample)) < 0.25
    train = np.flatnonzero(~hold)
    if len(np.unique(labels[train])) < 2 or len(np.unique(labels[hold])) < 2:
        model.net.weights[:] = 0
        model.cut = -5.0 if len(labels) and labels.mean() > 0.5 else 5.0
        return model
    texts = sample["text"].to_numpy()
    batches = -(-len(train) // batch)
    epochs = max(epochs, -(-least_steps // batches))
    for epoch in range(epochs):
        for some in np.array_split(rng.permutation(train), batches):
            data, offsets = spaced_bytes(text_bytes(pa.array(texts[some], pa.large_string())), model.net.pad)
            rate = 0.02 / (1 + 3 * epoch / epochs)
            model.filters.learn(data, model.net.step(model.filters.chunks(data), offsets, labels[some], rate), rate)
    model.net.forget()
    model.filters.forget()
    logits = np.concatenate([model.logits(piece) for piece in column_pieces(texts[hold])])
    model.cut = best_cut(logits, labels[hold], sample["weight"].to_numpy()[hold])
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) of every row, from all bytes of its text.

    Scores run from 0 to 1, higher for good texts; 0.3 is the cut. Null texts
    score like empty ones. Repeated rows are scored each; other columns are
    ignored.
    """
    load = share(docs.sparkSession, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = load()
        for batch in (p for b in batches for p in pieces(b, most_bytes=1 << 20)):
            scores = shared.scores(text_bytes(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores.astype(float))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")
