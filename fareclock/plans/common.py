"""Inputs shared by many plans: decoded messages, the merged quote table and
the watched rows of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareclock.operators import analysis, fold, messages, responses
from fareclock.sources import tables


def decoded(spark: SparkSession, data_dir: str, keep_produced_at: bool = False) -> DataFrame:
    """message_decode rows of the landed topic."""
    return messages.decode_messages(tables.read_quote_topic(spark, data_dir), keep_produced_at)


def merged_table(spark: SparkSession, data_dir: str, days: tuple[int, int] | None = None) -> DataFrame:
    """The quote table after merging the whole topic into the stored table;
    with ``days``, only the keys whose lead day is in that inclusive range
    (filtered before the fold, which is exact because lead day is part of
    the key)."""
    store = tables.read_quote_store(spark, data_dir)
    msgs = decoded(spark, data_dir)
    if days is not None:
        lead = F.col("days_to_departure").between(*days)
        store, msgs = store.where(lead), msgs.where(lead)
    return fold.upsert(store, msgs)


def watched(spark: SparkSession, data_dir: str, days: tuple[int, int] | None = None) -> DataFrame:
    """Merged quote rows of the watched routes, with their rank; with ``days``,
    only lead days in that inclusive range.

    Route and lead day are part of the quote key, and the fold works key by
    key, so both filters are applied before the fold rather than after it:
    the lead-day range reaches the stored table's Parquet scan, the route
    filter is a broadcast semi-join on the map side, and the fold shuffles
    only the rows the analysis needs."""
    routes = tables.read_route_list(spark, data_dir)
    watch = analysis.watch_list(routes)
    store = tables.read_quote_store(spark, data_dir)
    msgs = decoded(spark, data_dir)
    if days is not None:
        lead = F.col("days_to_departure").between(*days)
        store, msgs = store.where(lead), msgs.where(lead)
    store = store.join(watch, ["origin", "destination"], "left_semi")
    msgs = msgs.join(watch, ["origin", "destination"], "left_semi")
    return fold.upsert(store, msgs).join(watch, ["origin", "destination"])


def parsed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-failed responses with parse results."""
    return (
        tables.read_fare_responses(spark, data_dir)
        .transform(responses.parse_responses)
    )


def quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """quote_explode rows with their response columns."""
    return parsed_responses(spark, data_dir).transform(responses.explode_quotes)
