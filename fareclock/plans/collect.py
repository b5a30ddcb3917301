"""Collect: landed search responses -> fare quote messages on a topic folder.

``fare_collect`` is the job: it reads the responses with a fixed schema,
skips failed fetches, quarantines malformed bodies with a reason, and writes
one JSON record per direct quote to a topic folder, range-partitioned and
sorted by log position so the records keep (response_seq, quote_pos) order.
The other functions expose each step as its own table.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareclock.operators import messages, responses
from fareclock.operators.sizing import with_global_position
from fareclock.plans.common import decoded, parsed_responses, quotes
from fareclock.schemas import MESSAGE_FIELDS
from fareclock.session import new_run_folder
from fareclock.sources import folders, tables

# Bits of a collected message's log position that hold its place in the
# response's quote list; the rest hold the response_seq.
QUOTE_POS_BITS = 20

# Collection cycle date used when none is given.
DEFAULT_AS_OF = dt.date(2025, 4, 1)


def response_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses with a body, one row per response_seq."""
    return tables.read_fare_responses(spark, data_dir).transform(responses.scan_responses).select(
        *responses.RESPONSE_COLUMNS
    )


def response_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per response: quote and carrier counts, or the reason it is malformed."""
    return parsed_responses(spark, data_dir).select("response_seq", "n_quotes", "n_carriers", "reject_reason")


def quote_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per quote of every accepted response."""
    return quotes(spark, data_dir).select(*responses.QUOTE_COLUMNS)


def direct_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the non-stop quotes."""
    return quotes(spark, data_dir).transform(responses.direct_quotes).select(*responses.QUOTE_COLUMNS)


def lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quote with its days from fetch to departure."""
    return quotes(spark, data_dir).transform(responses.with_lead_time).select(
        "response_seq", "quote_pos", "fetched_at", "departure_date", "days_to_departure"
    )


def quote_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-field messages, one per direct quote, without writing anything."""
    return quotes(spark, data_dir).transform(responses.to_messages).select(*responses.MESSAGE_ROW)


def carrier_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each quote's first carrier id and that carrier's name."""
    return quotes(spark, data_dir).transform(responses.lookup_carrier).select(
        "response_seq", "quote_pos", "carrier_id", "carrier_name"
    )


def request_plan(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The searches one collection cycle issues on ``as_of``."""
    return responses.plan_requests(tables.read_route_list(spark, data_dir), as_of)


def horizon_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near- then far-horizon messages of each cycle, duplicates kept, with
    their 1-based publishing position."""
    msgs = quotes(spark, data_dir).transform(responses.to_messages)
    ordered = with_global_position(msgs, ["poll_id", "months_offset", "response_seq", "quote_pos"], "publish_order")
    return ordered.select(
        "response_seq", "quote_pos", "months_offset", "publish_order",
        "query_date", "days_to_departure", "origin", "destination", "min_price", "unique_count", "cached_timestamp",
    )


def message_seq(response_seq, quote_pos):
    """Log position of a collected message: response order, then quote order."""
    guard = F.when(
        quote_pos >= F.lit(1 << QUOTE_POS_BITS), F.raise_error(F.lit("response holds too many quotes"))
    )
    return F.coalesce(guard.cast("long"), F.shiftleft(response_seq, QUOTE_POS_BITS) + quote_pos)


def to_records(msgs: DataFrame) -> DataFrame:
    """Messages to topic records ordered by (response_seq, quote_pos)."""
    with_seq = msgs.withColumn("seq", message_seq(F.col("response_seq"), F.col("quote_pos")))
    return messages.encode_records(with_seq).withColumn("produced_at", F.current_timestamp())


def write_topic(records: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Append records to a topic folder, range-partitioned and sorted by seq."""
    records.repartitionByRange("seq").sortWithinPartitions("seq").write.mode(mode).parquet(path)


def collect_fares(raw: DataFrame, topic_dir: str, quarantine_dir: str, mode: str = "overwrite") -> None:
    """The collect job over a DataFrame of landed responses."""
    parsed = raw.transform(responses.parse_responses)
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        responses.rejected_responses(parsed).write.mode(mode).parquet(quarantine_dir)
        msgs = parsed.transform(responses.explode_quotes).transform(responses.to_messages)
        write_topic(to_records(msgs), topic_dir, mode)
    finally:
        parsed.unpersist()


def read_collected(spark: SparkSession, topic_dir: str) -> DataFrame:
    """Collected messages read back from a topic folder, with their origin."""
    decoded = messages.decode_messages(folders.read_topic(spark, topic_dir))
    mask = (1 << QUOTE_POS_BITS) - 1
    return decoded.select(
        F.shiftright("seq", QUOTE_POS_BITS).alias("response_seq"),
        F.col("seq").bitwiseAND(F.lit(mask)).cast("int").alias("quote_pos"),
        "query_date", "days_to_departure", "origin", "destination", "min_price", "unique_count", "cached_timestamp",
    )


def fare_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collect job into a fresh run folder and read the topic back."""
    run = new_run_folder(spark, "fare_collect")
    collect_fares(tables.read_fare_responses(spark, data_dir), f"{run}/topic", f"{run}/quarantine")
    return read_collected(spark, f"{run}/topic")


def response_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the malformed responses to a quarantine folder and read it back."""
    run = new_run_folder(spark, "response_rejects")
    rejected = responses.rejected_responses(parsed_responses(spark, data_dir))
    rejected.write.mode("overwrite").parquet(f"{run}/quarantine")
    return spark.read.parquet(f"{run}/quarantine")


def publish_messages(msgs: DataFrame, topic_dir: str, mode: str = "overwrite") -> None:
    """Write decoded messages as keyed JSON records to a topic folder. Each
    key's records are kept together and in seq order by range-partitioning on
    (record_key, seq) and sorting within files, which also splits a hot key
    over several consecutive files instead of one."""
    records = messages.encode_records(msgs).withColumn("produced_at", F.current_timestamp())
    (
        records.repartitionByRange("record_key", "seq")
        .sortWithinPartitions("record_key", "seq")
        .write.mode(mode)
        .parquet(topic_dir)
    )


def message_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the decoded topic to a fresh topic folder and read it back."""
    run = new_run_folder(spark, "message_publish")
    publish_messages(decoded(spark, data_dir), f"{run}/topic")
    return folders.read_topic(spark, f"{run}/topic").select("seq", "record_key", "record_value")


def send_fares(raw: DataFrame, quarantine_dir: str, topic_dir: str | None = None, servers: str | None = None, topic: str | None = None) -> None:
    """The collect job with a broker as its target, or a topic folder without ``servers``.

    Each quote key's records are in one task and in publishing order: cycle,
    horizon, response, then quote. The broker puts equal keys in one partition, so
    their order lasts. Rejected responses go to ``quarantine_dir``."""
    parsed = raw.transform(responses.parse_responses).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        responses.rejected_responses(parsed).write.mode("overwrite").parquet(quarantine_dir)
        order = ["poll_id", "months_offset", "response_seq", "quote_pos"]
        value = F.to_json(F.struct(*MESSAGE_FIELDS), {"ignoreNullFields": "false"})
        msgs = parsed.transform(responses.explode_quotes).transform(responses.to_messages)
        records = msgs.select(*order, messages.record_key().alias("key"), value.alias("value"))
        records = records.repartition("key").sortWithinPartitions(*order)
        if servers:
            # The broker source is an extra package of Spark's.
            records.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
        if topic_dir:
            records.select("response_seq", "quote_pos", "key", "value").write.mode("overwrite").parquet(topic_dir)
    finally:
        parsed.unpersist()


def kafka_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send all collected messages to the broker named in ``spark.fareclock.broker.servers`` and
    ``spark.fareclock.broker.topic``, if any, and return the records from the topic folder beside it."""
    run = new_run_folder(spark, "kafka_publish")
    send_fares(tables.read_fare_responses(spark, data_dir), f"{run}/quarantine", f"{run}/topic",
               spark.conf.get("spark.fareclock.broker.servers", None), spark.conf.get("spark.fareclock.broker.topic", "fare-quotes"))
    return spark.read.parquet(f"{run}/topic")
