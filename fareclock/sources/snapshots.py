"""A quote table as sets of files that change all at once.

Data files lie in ``data/run=<id>/day_part=<day>`` and are never changed. Each
version of ``files`` lists the files that make up the table, with their sizes. A
version counts only once Spark has marked it as complete, so a reader sees the
table before a change or after it, never between the two, and readers of an older
version keep its files. Files that no version needs any more can be removed by
age; this module removes none.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareclock import schemas
from fareclock.functions.timeparse import is_real_date
from fareclock.sources import folders

TARGET_BYTES = 128 << 20
DAY = "day_part"
_FILES = "path string, day_part string, bytes long"


def day_part(query_date):
    """Partition of a query date: itself if it is a real date."""
    return F.when(is_real_date(query_date), query_date).otherwise(F.lit("unparsed"))


def _write_files(df: DataFrame, root: str) -> DataFrame:
    """Write rows that have a day_part into a new folder and list its files."""
    folder = f"{root}/data/run={uuid.uuid4().hex}"
    df.write.partitionBy(DAY).parquet(folder)
    if not folders.has_data(df.sparkSession, folder):
        return df.sparkSession.createDataFrame([], _FILES)
    # Only names and sizes are read, not the contents.
    files = df.sparkSession.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(folder)
    return files.select("path", F.col(DAY).cast("string").alias(DAY), F.col("length").alias("bytes"))


def _commit(files: DataFrame, root: str, version: int) -> int:
    # Two writers cannot both add the same version: the second one fails.
    files.coalesce(1).write.parquet(folders.version_path(f"{root}/files", version))
    return version


def table_files(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """(path, day_part, bytes) of the files of a version, the newest by default."""
    version = folders.latest_version(spark, f"{root}/files") if version is None else version
    if version is None:
        return spark.createDataFrame([], _FILES)
    return folders.read_version(spark, f"{root}/files", version, _FILES)


def append_rows(root: str, *batches: DataFrame) -> int:
    """Add rows of the quote table, one file per query day and batch, and return the new version."""
    spark = batches[0].sparkSession
    latest = folders.latest_version(spark, f"{root}/files")
    parts = [b.withColumn(DAY, day_part(F.col("query_date"))).repartition(DAY) for b in batches]
    new = _write_files(reduce(DataFrame.union, parts), root)
    return _commit(table_files(spark, root, latest).union(new), root, 0 if latest is None else latest + 1)


def replace_days(df: DataFrame, root: str) -> int:
    """Put ``df`` in place of all rows of the query days that it holds; files of other days stay.

    Only for real dates: other texts share one partition."""
    spark = df.sparkSession
    latest = folders.latest_version(spark, f"{root}/files")
    new = _write_files(df.withColumn(DAY, day_part(F.col("query_date"))).repartition(DAY), root)
    kept = table_files(spark, root, latest).join(new.select(DAY), DAY, "left_anti").select("path", DAY, "bytes")
    return _commit(kept.union(new), root, 0 if latest is None else latest + 1)


def read_table(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """The rows of a version in the quote table's columns; ``_metadata`` tells their files."""
    paths = [r.path for r in table_files(spark, root, version).select("path").collect()]
    if not paths:
        return spark.createDataFrame([], schemas.QUOTE_TABLE)
    return spark.read.schema(schemas.QUOTE_TABLE).parquet(*paths)


def compact(spark: SparkSession, root: str, target_bytes: int = TARGET_BYTES) -> int | None:
    """Merge each day's files into as few as hold ``target_bytes`` each.

    Returns the new version, or None if every day is compact already; such days
    are neither read nor written. A day of any size is spread over several tasks,
    one for each new file."""
    latest = folders.latest_version(spark, f"{root}/files")
    files = table_files(spark, root, latest)
    wanted = F.greatest(F.ceil(F.sum("bytes") / target_bytes), F.lit(1))
    loose = files.groupBy(DAY).agg(wanted.alias("wanted"), F.count("*").alias("n")).where("n > wanted").drop("n").persist()
    try:
        paths = [r.path for r in files.join(loose, DAY, "left_semi").select("path").collect()]
        if not paths:
            return None
        rows = spark.read.schema(schemas.QUOTE_TABLE).parquet(*paths).withColumn(DAY, day_part(F.col("query_date")))
        share = F.pmod(F.xxhash64(*schemas.KEY), F.col("wanted")).alias("share")
        rows = rows.join(loose, DAY).select(*schemas.QUOTE_TABLE.fieldNames(), DAY, share)
        merged = _write_files(rows.repartition(DAY, "share").drop("share"), root)
        return _commit(files.join(loose, DAY, "left_anti").select("path", DAY, "bytes").union(merged), root, latest + 1)
    finally:
        loose.unpersist()
