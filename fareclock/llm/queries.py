"""The operators applied to whole tables of a data folder.

Each function takes (spark, data_dir), where data_dir holds ``documents``,
``labels``, ``benchmark``, ``embeddings`` and ``pages`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareclock.llm import (
    decontamination, extraction, labelled, language, manifest, mixing, negatives, quality, search, simhash, substrings, suffixes, toxicity, weighted,
)


# Embeddings without null or non-finite components.
FINITE = "embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _judged(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best inner products of every twentieth embedding, on vectors in steps of 1/64."""
    rows = _table(spark, data_dir, "embeddings").where(FINITE).select(
        F.col("vec_id").alias("id"), F.expr("transform(embedding, x -> floor(64 * double(x)))").alias("vector"))
    return search.top_k(rows, "id % 20 = 0").select(F.col("query_id"), "rank", "vec_id", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the first document of its near-duplicate group."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps once passages of earlier documents are removed."""
    return substrings.remove_repeats(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = labelled.fold(F.col("doc_id"), 4) == 2
    model = toxicity.learn_toxicity(labelled.training_rows(docs, labels, "toxic", ~held_out))
    return _judged(toxicity.score_toxicity(docs, model), held_out)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by models of two thirds of them."""
    docs = _table(spark, data_dir, "documents")
    held_out = labelled.fold(F.col("doc_id"), 3) == 1
    found = language.identify_languages(docs, language.fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = labelled.fold(F.col("doc_id"), 5) == 0
    model = quality.fit_quality(labelled.training_sample(docs, labels, "quality", ~held_out))
    return _judged(quality.score_quality(docs, model), held_out)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names or units."""
    return decontamination.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix by source weights takes of every document."""
    return mixing.mix_sources(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extraction.extract_pages(_table(spark, data_dir, "pages"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps once every repeated string of 200 bytes is removed."""
    return suffixes.remove_repeated_bytes(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def checked_copies(docs: DataFrame) -> DataFrame:
    """Digests and proofs of every document, and whether a copy still leads to the root.

    ``docs`` has the columns of ``documents`` and ``copy_text``, the text as it
    stands in the copy.
    """

    def digest(text: str) -> Column:
        return manifest.row_digest(*map(F.col, ["doc_id", "source", "lang", "n_chars", text]))

    rows = docs.select("source", F.col("doc_id").alias("id"), digest("text").alias("leaf"), digest("copy_text").alias("copy_leaf"))
    return manifest.prove_rows(rows).select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", manifest.siblings_digest(F.col("path")).alias("proof_sha256"),
        manifest.fold_path(F.col("copy_leaf"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def compared_versions(docs: DataFrame, keys: list[str]) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they are.

    ``docs`` has doc_id, next_id (another document to compare with), text and
    edited_text. ``keys`` identify a row and are not null; see
    ``weighted.fingerprints`` for how they save a shuffle.
    """
    versions = docs.select(*keys, F.explode(F.array(
        F.struct(F.lit(False).alias("edited"), F.col("text").alias("text")),
        F.struct(F.lit(True).alias("edited"), F.col("edited_text").alias("text")))).alias("v")).select(*keys, "v.*")
    prints = weighted.fingerprints(versions, [*keys, "edited"]).groupBy(*keys).agg(
        F.max(F.when(~F.col("edited"), F.col("fingerprint"))).alias("fingerprint"),
        F.max(F.when(F.col("edited"), F.col("fingerprint"))).alias("edited_fingerprint"))
    # The texts are read again from the same shuffle: carried along, these columns would be copied for every word.
    about = docs.select(*keys, "doc_id", "next_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
                        F.sha2("edited_text", 256).alias("edited_sha256"))
    both = about.join(prints, keys).checkpoint()
    other = both.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint")).dropDuplicates(["next_id"])
    return both.join(other, "next_id", "left").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        weighted.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        weighted.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Ten hard negatives for each of five positives of every hundredth embedding, on vectors in steps of 1/256."""
    rows = embeddings.where(FINITE).select(
        F.col("vec_id").alias("id"), "label", F.expr("transform(embedding, x -> floor(256 * double(x)))").alias("vector"))
    return negatives.hard_negatives(rows, "id % 100 = 0")
