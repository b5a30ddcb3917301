"""Topic records <-> typed fare quote messages.

Decoding parses each record value once into a VARIANT and checks the JSON
type of every field, so that a quoted price, a missing field and a JSON null
are told apart. Copies of a log position are collapsed by an aggregate
with map-side combining, so even a position landed millions of times costs
one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareclock.functions.jsontypes import is_integer_type, is_json_object_text, is_number_type, json_type, with_parsed_json
from fareclock.operators.sizing import spread
from fareclock.schemas import KEY, MESSAGE_FIELDS

_REQUIRED = ["query_date", "days_to_departure", "origin", "destination", "min_price", "unique_count"]
_TEXT = ["query_date", "origin", "destination"]
_INTEGER = ["days_to_departure", "unique_count"]


def _typed(v: Column, field: str) -> Column:
    return json_type(v, f"$.{field}")


def classify_records(topic: DataFrame) -> DataFrame:
    """Add the decoded message fields and ``reason`` (null for a valid record).

    Reasons, first that applies: ``null_value``, ``not_json`` (not a JSON
    object: cut off, prefixed, plain text), ``missing_field`` (one of the six
    required fields absent or null), ``bad_type`` (a required field of the
    wrong JSON type, an integer out of INT range, or a cache time that is not
    text)."""
    v = F.col("_v")
    rows = with_parsed_json(topic, "record_value", "_v")
    rows = rows.withColumn("_obj", is_json_object_text(F.col("record_value"), v))
    kinds = {f: _typed(v, f) for f in MESSAGE_FIELDS}
    rows = rows.select("*", *[kinds[f].alias(f"_t_{f}") for f in MESSAGE_FIELDS])
    t = {f: F.col(f"_t_{f}") for f in MESSAGE_FIELDS}
    missing = F.lit(False)
    for f in _REQUIRED:
        missing = missing | t[f].isNull() | (t[f] == F.lit("VOID"))
    ok_types = F.lit(True)
    for f in _TEXT:
        ok_types = ok_types & (t[f] == F.lit("STRING"))
    for f in _INTEGER:
        ok_types = ok_types & is_integer_type(t[f]) & F.try_variant_get(v, f"$.{f}", "int").isNotNull()
    ok_types = ok_types & is_number_type(t["min_price"])
    ok_types = ok_types & (t["cached_timestamp"].isNull() | t["cached_timestamp"].isin("STRING", "VOID"))
    reason = (
        F.when(F.col("record_value").isNull(), F.lit("null_value"))
        .when(~F.col("_obj"), F.lit("not_json"))
        .when(missing, F.lit("missing_field"))
        .when(~F.coalesce(ok_types, F.lit(False)), F.lit("bad_type"))
    )
    rows = rows.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    fields = [
        F.when(valid, F.variant_get(v, "$.query_date", "string")).alias("query_date"),
        F.when(valid, F.variant_get(v, "$.days_to_departure", "int")).alias("days_to_departure"),
        F.when(valid, F.variant_get(v, "$.origin", "string")).alias("origin"),
        F.when(valid, F.variant_get(v, "$.destination", "string")).alias("destination"),
        F.when(valid, F.variant_get(v, "$.min_price", "double")).alias("min_price"),
        F.when(valid, F.variant_get(v, "$.unique_count", "int")).alias("unique_count"),
        F.when(valid, F.try_variant_get(v, "$.cached_timestamp", "string")).alias("cached_timestamp"),
    ]
    keep = [c for c in topic.columns]
    return rows.select(*keep, "reason", *fields)


def distinct_classified(topic: DataFrame, columns: list[str]) -> DataFrame:
    """Classify records and keep one row per log position.

    The de-duplication comes before any filter on ``reason`` on purpose: the
    aggregate stops the optimizer from pushing such a filter below the
    projections, where it would inline the parsed value once per field and
    parse every record many times over. Of valid records only the decoded
    fields go on: ``record_value`` is null for them.
    """
    classified = classify_records(spread(topic.select("seq", *columns)))
    if "record_value" in columns:
        classified = classified.withColumn("record_value", F.when(F.col("reason").isNotNull(), F.col("record_value")))
    return classified.dropDuplicates(["seq"])


def valid_messages(classified: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The decoded messages among classified records."""
    return classified.where(F.col("reason").isNull()).select("seq", *MESSAGE_FIELDS, *(extra or []))


def invalid_records(classified: DataFrame) -> DataFrame:
    """The quarantine rows among classified records."""
    return classified.where(F.col("reason").isNotNull()).select("seq", "produced_at", "reason", "record_value")


def decode_messages(topic: DataFrame, keep_produced_at: bool = False) -> DataFrame:
    """One typed message per distinct log position with a valid value."""
    extra = ["produced_at"] if keep_produced_at else []
    return valid_messages(distinct_classified(topic, ["record_value", *extra]), extra)


def reject_records(topic: DataFrame) -> DataFrame:
    """One quarantine row per distinct log position that fails to decode."""
    return invalid_records(distinct_classified(topic, ["produced_at", "record_value"]))


def record_key(cols=KEY) -> Column:
    """Record key text: equal for two messages exactly when their quote keys are equal."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def encode_records(messages: DataFrame) -> DataFrame:
    """Messages to topic records (seq, record_key, record_value). Null fields
    are written as JSON null, never left out, so decoding gives them back."""
    value = F.to_json(F.struct(*[F.col(c) for c in MESSAGE_FIELDS]), {"ignoreNullFields": "false"})
    return messages.select("seq", record_key().alias("record_key"), value.alias("record_value"))


def replayed_positions(topic: DataFrame) -> DataFrame:
    """Log positions that landed more than once, with the number of copies."""
    return (
        topic.groupBy("seq").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    )
