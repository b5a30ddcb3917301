"""Prepares documents for training a language model, stage by stage.

``run(spark, data_dir)`` reads ``documents`` and sends them through STAGES. Each
stage takes (spark, docs, data_dir) and works on all that the one before kept;
its result is written as Parquet in the session's shared work folder and read
again. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareclock.llm import decontamination, labelled, mixing, simhash, substrings, toxicity
from fareclock.session import new_run_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the toxicity classifier rejects."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = toxicity.learn_toxicity(labelled.training_rows(docs, labels, "toxic", labelled.fold(F.col("doc_id"), 4) != 2))
    toxic = toxicity.score_toxicity(docs, model).where("score >= 0.3").select("doc_id")
    return docs.select(COLUMNS).join(toxic, "doc_id", "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group, and one row of each doc_id; rows without one all stay."""
    known = docs.select(COLUMNS).where("doc_id IS NOT NULL")
    later = simhash.near_duplicates(known).where("doc_id > component_id").select("doc_id")
    return known.join(later, "doc_id", "left_anti").dropDuplicates(["doc_id"]).union(docs.select(COLUMNS).where("doc_id IS NULL"))


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages that an earlier document holds; other texts stay as they are."""
    cut = substrings.remove_repeats(docs).where("n_removed > 0").select("doc_id", "kept").dropDuplicates(["doc_id"])
    text = F.when(F.col("kept").isNull(), F.col("text")).otherwise(F.col("kept"))
    n_chars = F.when(F.col("kept").isNull(), F.col("n_chars")).otherwise(F.length("kept").cast("long"))
    return docs.join(cut, "doc_id", "left").select("doc_id", text.alias("text"), "lang", "source", n_chars.alias("n_chars"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    leaks = decontamination.contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).select("doc_id")
    return docs.select(COLUMNS).join(leaks, "doc_id", "left_anti")


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mix takes, each with its number of copies; a doc_id stands once or is null."""
    mix = mixing.mix_sources(docs).checkpoint()
    decided = ["copies", "size", "source_size", "target", "taken"]
    known = docs.select(COLUMNS).join(mix.where("copies > 0").select("doc_id", *decided), "doc_id")
    # Rows without doc_id that agree in source and size can swap their copies, so they are paired by rank.
    alike = Window.partitionBy("mix_source", "size")
    size = F.coalesce(F.regexp_count("text", F.lit(mixing.WORD)), F.lit(0)).cast("long")
    rows = docs.select(COLUMNS).where("doc_id IS NULL").withColumn("mix_source", F.col("source")).withColumn("size", size).withColumn(
        "rank", F.row_number().over(alike.orderBy(F.xxhash64("text"))))
    own = mix.where("doc_id IS NULL").select(F.col("source").alias("mix_source"), *decided).withColumn(
        "rank", F.row_number().over(alike.orderBy("copies"))).where("copies > 0").withColumnRenamed("mix_source", "of")
    unnamed = rows.join(own, ["size", "rank"]).where(F.col("mix_source").eqNullSafe(F.col("of"))).select(*COLUMNS, *decided)
    return known.select(*COLUMNS, *decided).union(unnamed)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send ``documents`` through all stages and return the mix."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = new_run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{i}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
