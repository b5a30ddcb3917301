"""Labelled documents for fitting classifiers: all of them, or bounded samples."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from fareclock.llm.filters import choose_documents, hash_filter, passes
from fareclock.llm.sharing import share

TRAIN_DOCS = 6000
TRAIN_BYTES = 10_000


def fold(key: Column, folds: int) -> Column:
    """Fold of a row, from 0: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def _guessed(docs: DataFrame, known: Callable[[], np.ndarray], doubtful: Callable[[], np.ndarray] | None = None) -> DataFrame:
    """The rows of ``docs`` that have a label by the bitmap ``known``, with that label, or 2 where it allows both.

    Documents in the bitmap ``doubtful`` are left out."""
    columns = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, out = known(), doubtful and doubtful()
        for batch in batches:
            zero, one = (passes(pairs, batch.column(f"pair_{value}").to_numpy()) for value in (0, 1))
            keep = zero | one
            if out is not None:
                keep &= ~passes(out, batch.column("id_hash").to_numpy())
            rows = batch.select(columns).filter(pa.array(keep))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array((one.astype(np.int32) + (zero & one))[keep])], [*columns, "label"])

    hashed = {"id_hash": F.xxhash64("doc_id")} | {f"pair_{value}": F.xxhash64("doc_id", F.lit(value)) for value in (0, 1)}
    return docs.withColumns(hashed).mapInArrow(run, StructType([*docs.schema.fields, StructField("label", IntegerType())]))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, train: Column) -> DataFrame:
    """(doc_id, text, lang, label) of every document with a label where ``train`` holds, with its whole text.

    Texts are not shuffled to their labels: a bitmap of (doc_id, label) brings the
    labels to them. It may take a document for labelled that is not, so doc_ids are
    first compared with ``labels``; only documents that the bitmap gets wrong, and
    those with several labels, are joined.
    """
    marked = labels.where(train & F.col(label).isin(0, 1)).select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label")).where(
        "doc_id IS NOT NULL")
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), lang.cast("string").alias("lang")).where("doc_id IS NOT NULL")
    known = share(docs.sparkSession, hash_filter(marked.select(F.xxhash64("doc_id", "label").alias("pair")), "pair"))
    held = marked.groupBy("doc_id").agg(F.count("*").alias("n"))
    wrong = _guessed(docs.select("doc_id"), known).distinct().join(held, "doc_id", "left").where("label = 2 OR n IS NULL OR n > 1")
    doubtful = hash_filter(wrong.select(F.xxhash64("doc_id").alias("id")), "id")
    sure = _guessed(docs, known, share(docs.sparkSession, doubtful))
    return sure.union(choose_documents(docs, doubtful, True).join(marked, "doc_id")) if doubtful.any() else sure


def _sampled(docs: DataFrame, labels: DataFrame, label: str, train: Column, most_docs: int, most_bytes: int) -> tuple[DataFrame, dict]:
    """The sample's rows, and how many labelled documents there are of either label."""
    marked = labels.where(train & F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("label"))
    shares = {r["label"]: r["n"] for r in marked.groupBy("label").agg(F.count("*").alias("n")).collect()}
    picked = None
    for value in (0, 1):
        some = marked.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_docs // 2)
        picked = some if picked is None else picked.union(some)
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), lang.alias("lang")).where(
        F.octet_length("text") <= most_bytes)
    return rows.join(F.broadcast(picked), "doc_id"), shares


def _weighted(sample: pd.DataFrame, shares: dict) -> pd.DataFrame:
    sample = sample.sort_values(["doc_id", "text", "label"], ignore_index=True)
    counts = sample["label"].value_counts()
    sample["weight"] = [shares[v] / counts[v] for v in sample["label"]]
    return sample


def training_sample(docs: DataFrame, labels: DataFrame, label: str, train: Column,
                    most_docs: int = TRAIN_DOCS, most_bytes: int = TRAIN_BYTES) -> pd.DataFrame:
    """Up to ``most_docs`` labelled documents (text, lang, label, weight) on the driver.

    Takes up to half of them from either label, by the hash of doc_id, from
    rows of ``labels`` where ``train`` holds. ``weight`` restores the labels'
    shares. Texts over ``most_bytes`` are left out; the fitted classifier still
    reads such documents whole.
    """
    rows, shares = _sampled(docs, labels, label, train, most_docs, most_bytes)
    return _weighted(rows.toPandas(), shares)


def fit_in_task(fit: Callable[[pd.DataFrame], Any], docs: DataFrame, labels: DataFrame, label: str, train: Column,
                most_docs: int = TRAIN_DOCS, most_bytes: int = TRAIN_BYTES) -> Any:
    """What ``fit`` makes of ``training_sample``, worked out in one task so that only the model comes to the driver."""
    rows, shares = _sampled(docs, labels, label, train, most_docs, most_bytes)

    def run(sample: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"model": [cloudpickle.dumps(fit(_weighted(sample, shares)))]})

    packed = rows.groupBy().applyInPandas(run, "model binary").first()
    return pickle.loads(packed["model"]) if packed else fit(_weighted(rows.limit(0).toPandas(), shares))
