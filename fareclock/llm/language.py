"""Language of texts by interpolated Kneser-Ney models of their characters."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareclock.llm.sharing import share
from fareclock.llm.text import Bytes, pieces, text_bytes

ORDER = 4
CHARACTER_BITS = 6
DISCOUNT = 0.75
NO_LANGUAGE = "und"

_PIECE_BYTES = 1 << 20
_LETTERS_FROM, _OTHERS_FROM, _OTHER_LETTERS = 3, 29, 35


# In UTF-8, a character's bytes read as digits of base 64 exceed its code point by this much, by number of bytes.
_EXCESS = np.array([0, 0, 0xC0 * 64 + 0x80, (0xE0 * 64 + 0x80) * 64 + 0x80, ((0xF0 * 64 + 0x80) * 64 + 0x80) * 64 + 0x80], np.uint32)


@cache
def _classes() -> np.ndarray:
    """Class of every code point."""
    out = np.full(sys.maxunicode + 1, 2, np.uint8)
    out[[*range(9, 14), 32]] = 1
    for point in range(len(out)):
        if chr(point).isalpha():
            small = ord(chr(point).lower()[0])
            out[point] = small - 97 + _LETTERS_FROM if 97 <= small <= 122 else _OTHERS_FROM + small % _OTHER_LETTERS
    return out


def characters(texts: Bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(classes, letters, offsets) of every row's characters.

    There are 64 classes: the end of the text, space, digits and other signs,
    each of a-z, and 35 for all other letters of any script, by their lower case.
    """
    data = texts.data
    at = np.flatnonzero((data & 0xC0) != 0x80)
    size = np.diff(at, append=len(data))
    code = data[at].astype(np.uint32)
    for j in range(1, 4):
        more = np.flatnonzero(size > j)
        code[more] = code[more] * 64 + data[at[more] + j]
    out = _classes()[code - _EXCESS[size]].astype(np.int64)
    return out, out >= _LETTERS_FROM, np.searchsorted(at, texts.offsets)


def grams(texts: Bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(codes, letters per row, offsets): each character with those before it, as one number."""
    classes, letters, offsets = characters(texts)
    # ORDER - 1 ends before each text keep its first characters apart from the last text's.
    spaced = offsets + (ORDER - 1) * np.arange(len(offsets))
    line = np.zeros(spaced[-1] + ORDER - 1, np.int64)
    at = np.arange(len(classes)) + np.repeat(spaced[:-1] - offsets[:-1], np.diff(offsets)) + ORDER - 1
    line[at] = classes
    codes = np.zeros(len(classes), np.int64)
    for back in range(ORDER - 1, -1, -1):
        codes = codes << CHARACTER_BITS | line[at - back]
    count = np.concatenate([[0], np.cumsum(letters)])
    return codes, np.diff(count[offsets]), offsets


def gram_counts(docs: DataFrame) -> DataFrame:
    """(lang, code, n) over all documents with a language; counts are summed before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in (p for b in batches for p in pieces(b, most_bytes=_PIECE_BYTES)):
            codes, _, offsets = grams(text_bytes(batch.column("text")))
            langs = batch.column("lang").dictionary_encode()
            of = np.repeat(langs.indices.to_numpy(), np.diff(offsets))
            for i, lang in enumerate(langs.dictionary.to_pylist()):
                found, n = np.unique(codes[of == i], return_counts=True)
                known = total.get(lang)
                if known is not None:
                    both = np.concatenate([known[0], found])
                    found, place = np.unique(both, return_inverse=True)
                    n = np.bincount(place, np.concatenate([known[1], n])).astype(np.int64)
                total[lang] = np.stack([found, n])
        for lang, (codes, n) in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(n)], ["lang", "code", "n"])

    rows = docs.where("lang IS NOT NULL AND text IS NOT NULL").select(F.col("text").cast("string"), F.col("lang").cast("string"))
    return rows.mapInArrow(run, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))


@dataclass
class LanguageModels:
    """Log probabilities of all languages in arrays sorted by gram.

    ``codes[k]`` holds the grams of k + 1 characters that some language has,
    ``logs[k]`` their log probabilities by language. ``contexts[k]`` and
    ``backoffs[k]`` say what a language keeps for grams that it has not seen.
    Texts above a language's cross-entropy in ``limits`` are none of its own.
    """

    names: list[str]
    codes: list[np.ndarray]
    logs: list[np.ndarray]
    contexts: list[np.ndarray]
    backoffs: list[np.ndarray]
    limits: dict[str, float] = field(default_factory=dict)

    def gram_logs(self, codes: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Log probability by language of each gram's last character after the others."""
        if not order:
            return np.full((len(codes), len(self.names)), -CHARACTER_BITS * np.log(2), np.float32)
        known = self.codes[order - 1]
        at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
        out = self.logs[order - 1][at]
        new = np.flatnonzero(known[at] != codes)
        if len(new):
            lower = self.gram_logs(codes[new] & ((1 << CHARACTER_BITS * (order - 1)) - 1), order - 1)
            context = codes[new] >> CHARACTER_BITS
            at = np.minimum(np.searchsorted(self.contexts[order - 1], context), len(self.contexts[order - 1]) - 1)
            seen = self.contexts[order - 1][at] == context
            out[new] = lower + np.where(seen[:, None], self.backoffs[order - 1][at], 0)
        return out

    def entropies(self, texts: Bytes) -> tuple[np.ndarray, np.ndarray]:
        """(cross-entropy per character by row and language, letters per row)."""
        codes, letters, offsets = grams(texts)
        kinds, place = np.unique(codes, return_inverse=True)
        logs = self.gram_logs(kinds)
        rows = len(offsets) - 1
        of = np.repeat(np.arange(rows), np.diff(offsets))
        sums = np.zeros((rows, len(self.names)))
        for i in range(len(self.names)):
            sums[:, i] = np.bincount(of, logs[place, i], rows)
        return -sums / np.maximum(np.diff(offsets), 1)[:, None], letters


def fit_languages(docs: DataFrame, kept_out: int = 20, accepted: float = 0.99) -> LanguageModels:
    """Models of every language in ``lang``, from the whole texts of all rows, with limits for rejection.

    One text in ``kept_out``, by its hash, stays out of the counts. These texts
    set the limits instead: of those that a language's model explains best, the
    share ``accepted`` lies below its limit. A language that explains none of
    them takes the limit over all.
    """
    rows = docs.where("text IS NOT NULL AND lang IS NOT NULL").withColumn("_part", F.expr(f"pmod(xxhash64(text), {int(kept_out)})"))
    models = _fit(rows.where("_part > 0"))
    judged = identify_languages(rows.where("_part = 0"), models).where(F.col("lang_pred") != NO_LANGUAGE)
    limits = {r["lang_pred"]: r["most"] for r in judged.rollup("lang_pred").agg(F.percentile_approx("entropy", accepted, 1000).alias("most")).collect()}
    models.limits = {name: limits.get(name, limits.get(None)) for name in models.names if limits.get(None) is not None}
    return models


def _fit(docs: DataFrame) -> LanguageModels:
    """Models from the whole texts of all rows.

    There are at most 2^24 grams of four character classes, so the tables that
    come to the driver are bounded for each language; texts have a small part
    of them.
    """
    table = gram_counts(docs).toPandas()
    names = sorted(table["lang"].unique())
    per_order: list[list[pd.DataFrame]] = [[] for _ in range(ORDER)]
    keep: list[list[pd.DataFrame]] = [[] for _ in range(ORDER)]
    for i, name in enumerate(names):
        own = table[table["lang"] == name]
        code, n = own["code"].to_numpy(), own["n"].to_numpy(float)
        levels = []
        for order in range(ORDER, 0, -1):
            levels.append((code, n))
            # Shorter grams count the different characters that come before them.
            code, n = np.unique(code & ((1 << CHARACTER_BITS * (order - 1)) - 1), return_counts=True)
            n = n.astype(float)
        lower_codes, lower = np.zeros(1, np.int64), np.array([2.0 ** -CHARACTER_BITS])
        for order, (code, n) in enumerate(reversed(levels), 1):
            context, place = np.unique(code >> CHARACTER_BITS, return_inverse=True)
            total, kinds = np.bincount(place, n), np.bincount(place)
            rest = DISCOUNT * kinds / total
            below = lower[np.searchsorted(lower_codes, code & ((1 << CHARACTER_BITS * (order - 1)) - 1))]
            p = (n - DISCOUNT) / total[place] + rest[place] * below
            rank = np.argsort(code)
            lower_codes, lower = code[rank], p[rank]
            per_order[order - 1].append(pd.DataFrame({"code": lower_codes, "lang": i, "log": np.log(lower)}))
            keep[order - 1].append(pd.DataFrame({"code": context, "lang": i, "log": np.log(rest)}))
    models = LanguageModels(names, [], [], [], [])
    for order in range(ORDER):
        contexts = pd.concat(keep[order]) if names else pd.DataFrame({"code": [0], "lang": [0], "log": [0.0]})
        models.contexts.append(np.unique(contexts["code"].to_numpy(np.int64)))
        backoffs = np.zeros((len(models.contexts[-1]), len(names)), np.float32)
        if names:
            backoffs[np.searchsorted(models.contexts[-1], contexts["code"]), contexts["lang"]] = contexts["log"]
        models.backoffs.append(backoffs)
        rows = pd.concat(per_order[order]) if names else contexts
        codes = np.unique(rows["code"].to_numpy(np.int64))
        # Where only other languages have a gram, this one falls back on shorter ones.
        lower = models.gram_logs(codes & ((1 << CHARACTER_BITS * order) - 1), order)
        context = codes >> CHARACTER_BITS
        at = np.minimum(np.searchsorted(models.contexts[-1], context), len(models.contexts[-1]) - 1)
        logs = (lower + np.where((models.contexts[-1][at] == context)[:, None], backoffs[at], 0)).astype(np.float32)
        if names:
            logs[np.searchsorted(codes, rows["code"]), rows["lang"]] = rows["log"]
        models.codes.append(codes)
        models.logs.append(logs)
    return models


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """(doc_id, lang_pred, score, entropy, rejected) of every row, from its whole text alone.

    The language with the lowest cross-entropy per character wins, ties going
    to the first name. score is its probability against the others, judged on
    up to 100 characters' worth of evidence. rejected marks texts that no model
    explains: those above the limit of the winning language. Texts that are null
    or have no letter get ``und`` and score 0, and are rejected. Repeated rows are judged each; other columns are
    ignored.
    """
    load = share(docs.sparkSession, models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = load()
        names = np.array([*shared.names, NO_LANGUAGE], object)
        limits = np.array([shared.limits.get(name, np.inf) for name in names])
        for batch in (p for b in batches for p in pieces(b, most_bytes=_PIECE_BYTES)):
            texts = text_bytes(batch.column("text"))
            entropy, letters = shared.entropies(texts)
            some = (letters > 0) & bool(shared.names)
            if shared.names:
                best, least = entropy.argmin(axis=1), entropy.min(axis=1)
                length = np.minimum(np.diff(texts.offsets), 100)
                score = 1 / np.exp(-(entropy - least[:, None]) * length[:, None]).sum(axis=1)
            else:
                best, least, score = np.zeros(len(letters), int), np.zeros(len(letters)), np.zeros(len(letters))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(names[np.where(some, best, -1)], pa.string()), pa.array(np.where(some, score, 0.0)),
                pa.array(np.where(some, least, 0.0)), pa.array(~some | (least > limits[best]))],
                ["doc_id", "lang_pred", "score", "entropy", "rejected"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, lang_pred string, score double, entropy double, rejected boolean")
