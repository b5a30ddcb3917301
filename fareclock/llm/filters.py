"""Sets of hashes as bitmaps of one fixed size, for dropping rows before a shuffle.

A bitmap may let rows pass that are not in the set, never the reverse, so an
exact step has to follow. However large the set, at most 16 MB go to the driver and
the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareclock.llm.sharing import share

BITS = 27
_PART = 1 << 17


def hash_filter(rows: DataFrame, column: str) -> np.ndarray:
    """Bitmap of a column of 64-bit hashes; a hash's upper bits are its place."""

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(_PART, bool)
        bits[part["bit"].to_numpy() % _PART] = True
        return pd.DataFrame({"part": part["bit"].iloc[:1] // _PART, "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    bit = F.shiftrightunsigned(column, 64 - BITS).alias("bit")
    packed = rows.select(bit).distinct().groupBy(F.floor(F.col("bit") / _PART)).applyInPandas(pack, "part long, bits binary")
    out = np.zeros((1 << BITS) // _PART * (_PART // 64), np.uint64).reshape(-1, _PART // 64)
    for part, bits in packed.toPandas().itertuples(index=False):
        out[part] = np.frombuffer(bits, np.uint64)
    return out.reshape(-1)


def passes(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be in the set."""
    bit = hashes.view(np.uint64) >> np.uint64(64 - BITS)
    return (bitmap[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def choose_documents(docs: DataFrame, bitmap: np.ndarray, inside: bool) -> DataFrame:
    """The documents that may be in a set of hashed ids, or those that are not."""
    load, columns = share(docs.sparkSession, bitmap), docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = load()
        for batch in batches:
            keep = passes(ids, batch.column("id_hash").to_numpy()) == inside
            yield batch.filter(pa.array(keep)).select(columns)

    return docs.withColumn("id_hash", F.xxhash64("doc_id")).mapInArrow(run, docs.schema)
