"""Benchmark questions in documents, also with other numbers, names and units.

Texts become templates: numbers, names (capitalised words) and units that
follow a number turn into typed slots. Slots of one type that only a single
character separates become one. Template windows of documents and benchmark items are joined by hash; the
slots of aligned windows must then agree: one value of the item stands for one
value in the document, and windows with another value do not count. Windows of plain words in lower case are joined
as well: they find word-for-word copies of texts in capitals, of short items and
of items made mostly of names and numbers.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareclock.llm.filters import hash_filter, passes
from fareclock.llm.sharing import share
from fareclock.llm.text import Bytes, Words, pieces, split_words, text_bytes, window_hashes, within_rows

WINDOW_WORDS = 5
LEAST_SHARE = 0.8
LEAST_AGREEING = 0.5
LEAST_LITERALS = 3

# Units of measure, time and money that may follow a number.
UNITS = """mm cm m km in ft yd mi inch inches foot feet yard yards mile miles metre metres meter meters kilometre
kilometres kilometer kilometers g kg mg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons
tonne tonnes l ml litre litres liter liters gallon gallons pint pints cup cups s sec second seconds min minute minutes
h hr hour hours day days week weeks month months year years cent cents dollar dollars euro euros usd eur gbp percent
degree degrees kmh mph volt volts watt watts kw kwh joule joules newton newtons""".split()

_ENDS_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_ENDS_PHRASE = np.isin(np.arange(256), list(b".:;!?\"()[]{}<>|\n"))
_NUMBER, _NAME, _UNIT = 1, 2, 3
_SLOT_CODES = np.array([0, 0x5851F42D4C957F2D, 0x14057B7EF767814F, 0x27BB2EE687B0B0FD], np.uint64)


def _hashes_of(words: list[str]) -> np.ndarray:
    return np.sort(split_words(text_bytes(pa.array(words))).hashes)


_UNIT_HASHES = _hashes_of(UNITS)


def small_letters(texts: Bytes) -> Bytes:
    """The texts with A-Z and the capitals of Latin-1 in lower case."""
    out = texts.lower()
    after = np.flatnonzero(texts.data[:-1] == 0xC3) + 1
    after = after[(texts.data[after] <= 0x9E) & (texts.data[after] != 0x97)]
    out.data[after] += 0x20
    return out


def templates(texts: Bytes, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(codes, slot values, offsets) of every row's template; ``words`` are those of the texts in lower case.

    A literal word's code is its hash in lower case and its slot value is 0. A
    slot's code is that of its type, its value the hash of what filled it.
    """
    if not len(words.hashes):
        return words.hashes, words.hashes, words.offsets
    first = texts.data[words.starts]
    second = texts.data[np.minimum(words.starts + 1, len(texts.data) - 1)]
    kind = np.zeros(len(first), np.int8)
    # A-Z, and the capitals of the Latin-1 letters in UTF-8.
    kind[((first >= 65) & (first <= 90)) | ((first == 0xC3) & (second >= 0x80) & (second <= 0x9E))] = _NAME
    kind[(first >= 48) & (first <= 57)] = _NUMBER
    unit = np.zeros(len(first), bool)
    unit[1:] = (kind[:-1] == _NUMBER) & (kind[1:] != _NUMBER)
    kind[unit & np.isin(words.hashes, _UNIT_HASHES)] = _UNIT
    begins = np.ones(len(kind), bool)
    begins[1:] = (kind[1:] == 0) | (kind[1:] != kind[:-1]) | (np.diff(words.starts) != words.lengths[:-1] + 1)
    begins[words.offsets[:-1][np.diff(words.offsets) > 0]] = True
    at = np.flatnonzero(begins)
    place = np.arange(len(kind)) - np.repeat(at, np.diff(at, append=len(kind)))
    values = np.add.reduceat(words.hashes * (2 * place + 1).astype(np.uint64), at)
    slot = kind[at] > 0
    return np.where(slot, _SLOT_CODES[kind[at]], values), np.where(slot, values | np.uint64(1), 0), np.searchsorted(at, words.offsets)


def phrase_edges(texts: Bytes, words: Words) -> np.ndarray:
    """Whether a phrase begins at each word; one more value at the end. Texts' ends and marks such as full stops part phrases."""
    marks = np.concatenate([[0], np.cumsum(_ENDS_PHRASE[texts.data])])
    edges = np.ones(len(words.starts) + 1, bool)
    edges[1:-1] = marks[words.starts[1:]] > marks[words.starts[:-1]]
    edges[words.offsets] = True
    return edges


def text_windows(docs: DataFrame, key: str, wanted: np.ndarray | None = None, window: int = WINDOW_WORDS,
                 lengths: Sequence[int] = ()) -> DataFrame:
    """(key, plain, place, hash, slots) of template windows with enough literal words, and of windows of plain words.

    Windows outside the set of hashes ``wanted`` are left out. ``slots`` holds the value in each of the window's words.
    Plain windows have the given ``lengths``; without ``wanted`` they have ``window`` words, or a shorter text's own number.
    Those of fewer than ``window`` words count only as whole phrases.
    """
    load = share(docs.sparkSession, wanted)
    schema = pa.schema([("key", pa.int64()), ("plain", pa.bool_()), ("place", pa.int64()), ("hash", pa.int64()), ("slots", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = load()
        for batch in (p for b in batches for p in pieces(b)):
            texts = text_bytes(batch.column("text"))
            words = split_words(small_letters(texts), _ENDS_WORD)
            none, edges = np.zeros(len(words.hashes), np.uint64), phrase_edges(texts, words)
            for plain, length, (codes, values, offsets) in [(False, window, templates(texts, words)), *(
                    (True, n, (words.hashes, none, words.offsets)) for n in (range(1, window + 1) if wanted is None else lengths))]:
                hashes = window_hashes(codes, length)
                good = within_rows(offsets, length, len(hashes))
                if not plain:
                    literal = np.concatenate([[0], np.cumsum(values == 0)])
                    good &= literal[window:][:len(hashes)] - literal[:len(hashes)] >= LEAST_LITERALS
                elif length < window:
                    good &= (np.repeat(np.diff(offsets), np.diff(offsets))[:len(hashes)] == length if wanted is None
                             else edges[:len(hashes)] & edges[length:][:len(hashes)])
                if wanted is not None:
                    good &= passes(bitmap, hashes)
                at = np.flatnonzero(good)
                row = np.searchsorted(offsets, at, "right") - 1
                slots = values[at[:, None] + np.arange(length)].view(np.int64).reshape(-1)
                yield pa.RecordBatch.from_arrays([
                    batch.column("key").take(pa.array(row)), pa.array(np.full(len(at), plain)), pa.array(at - offsets[row]),
                    pa.array(hashes[at].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * length), pa.array(slots))], schema=schema)

    return docs.select(F.col(key).cast("long").alias("key"), F.col("text").cast("string")).mapInArrow(
        run, "key long, plain boolean, place long, hash long, slots array<long>")


def contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, least_share: float = LEAST_SHARE) -> DataFrame:
    """(doc_id, item_id, share, verbatim) of documents that hold a benchmark item.

    share is the part of the item's template windows that the document holds, or
    of its plain windows if that is more. Within an alignment each value of the
    item has a most frequent counterpart; windows with another one count neither
    as held nor as missing, but half of all the item's windows must be held. Pairs
    below ``least_share`` are left out. verbatim says that all slots also have
    the item's own values. Template windows with fewer than three literal words
    are no evidence. An item of fewer than ``window`` words is found where exactly
    these words stand as a phrase, between full stops or similar marks or the
    text's ends; null or empty texts are never found. Repeated rows of a document
    or an item count once; other columns are ignored. Documents are filtered by
    a bitmap of fixed size before the join, whatever the benchmark's size.
    """
    items = text_windows(benchmark, "item_id", window=window).where("key IS NOT NULL").distinct().checkpoint()
    # At most ``window`` rows.
    lengths = [r["n"] for r in items.where("plain").select(F.size("slots").alias("n")).distinct().collect()]
    found = text_windows(docs, "doc_id", hash_filter(items, "hash"), window, lengths)
    sizes = items.groupBy("key", "plain").agg(F.countDistinct("place").alias("windows")).withColumnRenamed("key", "item_id")
    aligned = found.select(F.col("key").alias("doc_id"), "plain", F.col("place").alias("at"), "hash", F.col("slots").alias("own")).join(
        items.select(F.col("key").alias("item_id"), "plain", "place", "hash", "slots"), ["hash", "plain"]).select(
        "doc_id", "item_id", "plain", "place", (F.col("at") - F.col("place")).alias("shift"), "slots", "own")
    where = ["doc_id", "item_id", "plain", "shift"]
    pairs = aligned.select(*where, "place", F.explode(F.arrays_zip("slots", "own")).alias("slot"))
    # One row per pair of values, then per item value, then per alignment.
    by_own = pairs.groupBy(*where, "slot.slots", "slot.own").agg(F.collect_set("place").alias("places"))
    by_value = by_own.groupBy(*where, "slots").agg(
        F.max(F.struct(F.size("places"), F.expr("own = slots"), "own")).getField("own").alias("most"),
        F.collect_list(F.struct("own", "places")).alias("found"))
    by_shift = by_value.groupBy(*where).agg(
        F.bool_and(F.expr("forall(found, x -> x.own = slots)")).alias("verbatim"),
        F.flatten(F.collect_list(F.expr("flatten(found.places)"))).alias("places"),
        F.flatten(F.collect_list(F.expr("flatten(filter(found, x -> x.own != most).places)"))).alias("apart"),
    ).withColumn("places", F.array_except("places", "apart"))
    shares = by_shift.groupBy("doc_id", "item_id", "plain").agg(
        F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"), F.flatten(F.collect_list("apart")).alias("apart"),
        F.bool_and("verbatim").alias("verbatim"),
    ).withColumn("held", F.size("places")).withColumn("apart", F.size(F.array_except("apart", "places"))).join(sizes, ["item_id", "plain"]).withColumn(
        "share", F.expr("try_divide(held, windows - apart)")).where((F.col("share") >= least_share) & (F.col("held") >= LEAST_AGREEING * F.col("windows")))
    # Templates know the slots, so they decide on verbatim where they found the item.
    return shares.groupBy("doc_id", "item_id").agg(
        F.max("share").alias("share"), F.min_by(F.expr("verbatim AND (NOT plain OR held = windows)"), "plain").alias("verbatim"))
