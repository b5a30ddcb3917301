"""Whole Arrow text columns as byte and word arrays.

Tasks see texts as one byte buffer with document offsets, so that hashing and
windows run over many documents in one numpy call. A word is a run of bytes
other than space and 0x09-0x0D; null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SEPARATORS = np.zeros(256, bool)
SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True
_POWER_COUNT = 4096


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(0x9E3779B97F4A7C15, _POWER_COUNT)
_BYTE_CODES = np.random.default_rng(20250301).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the result depends on all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Bytes:
    """Texts of some rows: ``data[offsets[i]:offsets[i + 1]]`` is row ``i``."""

    data: np.ndarray
    offsets: np.ndarray

    def lower(self) -> Bytes:
        """A-Z as a-z; other bytes stay."""
        return Bytes(_LOWER[self.data], self.offsets)


@dataclass
class Words:
    """Words of some rows: those of row ``i`` are ``offsets[i]`` to ``offsets[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def column_pieces(texts: Sequence[str], most_bytes: int = 1 << 20) -> Iterator[Bytes]:
    """Texts outside of Spark, in pieces like those of ``pieces``."""
    for piece in pieces(pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string())], ["text"]), most_bytes=most_bytes):
        yield text_bytes(piece.column(0))


def text_bytes(column: pa.Array) -> Bytes:
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return Bytes(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, n + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return Bytes(data[offsets[0]:offsets[-1]], offsets - offsets[0])


def pieces(batch: pa.RecordBatch, column: str = "text", most_bytes: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with up to ``most_bytes`` of text each (or one longer row).

    Splitting words takes some 40 times a slice's size in memory.
    """
    offsets = text_bytes(batch.column(column)).offsets
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def split_words(texts: Bytes, separators: np.ndarray = SEPARATORS) -> Words:
    """Every word of every row with a 64-bit hash of its bytes.

    ``separators`` says for each byte value whether it ends words.
    """
    data, offsets = texts.data, texts.offsets
    inside = ~separators[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        empty = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), empty, empty, np.zeros(len(offsets), np.int64))
    # Bytes of all words in a row; a word ends where the next one begins there.
    first = np.flatnonzero(begins[inside])
    lengths = np.diff(first, append=int(inside.sum()))
    place = np.arange(int(lengths.sum()), dtype=np.int32) - np.repeat(first.astype(np.int32), lengths)
    codes = _BYTE_CODES[data[inside]] * _POWERS[place & (_POWER_COUNT - 1)]
    hashes = mix(np.add.reduceat(codes, first) + lengths.astype(np.uint64))
    return Words(hashes, starts, lengths, np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive items, by doubling.

    Result ``i`` covers items ``i`` to ``i + length - 1``; the caller leaves out
    runs that cross rows.
    """
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, done, power, width = np.zeros(n, np.uint64), 0, hashes, 1
    while done < length:
        if length & width:
            out = mix(out * np.uint64(0xD6E8FEB86659FD93) + power[done:done + n])
            done += width
        if done < length:
            power = mix(power[:-width] * np.uint64(0xA0761D6478BD642F) + power[width:])
            width *= 2
    return out


def window_minima(values: np.ndarray, length: int) -> np.ndarray:
    """Least of each run of ``length`` consecutive values."""
    if len(values) < length:
        return values[:0]
    width = 1
    while width * 2 <= length:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:len(values) - (length - width)], values[length - width:]) if length > width else values


def within_rows(offsets: np.ndarray, length: int, count: int) -> np.ndarray:
    """Which of the first ``count`` positions begin a run of ``length`` items inside one row."""
    ends = np.repeat(offsets[1:], np.diff(offsets))[:count]
    return np.arange(count) + length <= ends
