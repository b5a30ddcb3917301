"""Fixed-schema readers for the landed Parquet tables.

Every reader passes an explicit schema, so no file is sampled for inference
and a drifted file fails at the boundary instead of deep inside a job.
Column pruning and filter pushdown still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareclock import schemas


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_route_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered watch list: one row per route, ``route_rank`` 0 first."""
    return _read(spark, data_dir, "route_list", schemas.ROUTE_LIST)


def read_quote_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed quote table as it stood before the topic is merged."""
    return _read(spark, data_dir, "quote_store", schemas.QUOTE_STORE)


def read_fare_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per collection cycle."""
    return _read(spark, data_dir, "fare_polls", schemas.FARE_POLLS)


def read_fare_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw search responses as landed, repeats and failed fetches included."""
    return _read(spark, data_dir, "fare_responses", schemas.FARE_RESPONSES)


def read_quote_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed message topic, one row per record landing."""
    return _read(spark, data_dir, "quote_topic", schemas.TOPIC)
