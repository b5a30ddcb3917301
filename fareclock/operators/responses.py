"""From landed search responses to fare quote messages.

The chain is ``scan -> parse -> explode -> (direct filter, lead time) ->
messages``. Each response body is parsed once into a VARIANT; malformed
bodies get a reject reason instead of stopping the job. Nothing here
shuffles except the de-duplication of repeated landings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareclock.functions.jsontypes import (
    is_decimal_text,
    is_integer_type,
    is_json_object_text,
    is_number_type,
    json_type,
    with_parsed_json,
)
from fareclock.functions.timeparse import lead_days
from fareclock.operators.sizing import spread

RESPONSE_COLUMNS = ["response_seq", "poll_id", "months_offset", "origin", "destination", "fetched_at", "body"]

# Horizons of one collection cycle; a "month" is 28 days and a request names one day.
HORIZONS = [0, 1]
DAYS_PER_HORIZON = 28


def scan_responses(responses: DataFrame) -> DataFrame:
    """One row per response_seq with a body: repeated landings (identical
    copies) count once and null bodies (failed fetches) are skipped."""
    return responses.where(F.col("body").isNotNull()).dropDuplicates(["response_seq"])


def _price_ok(q: Column) -> Column:
    kind = json_type(q, "$.MinPrice")
    text = F.variant_get(q, "$.MinPrice", "string")
    return is_number_type(kind) | ((kind == F.lit("STRING")) & is_decimal_text(text))


def _bad_quote(q: Column) -> Column:
    direct_is_bool = F.coalesce(json_type(q, "$.Direct") == F.lit("BOOLEAN"), F.lit(False))
    direct = F.coalesce(F.try_variant_get(q, "$.Direct", "boolean"), F.lit(False))
    return ~direct_is_bool | (direct & ~_price_ok(q))


def parse_responses(landed: DataFrame) -> DataFrame:
    """One row per response_seq with a body, with ``quotes`` and ``carriers``
    (arrays of VARIANT), ``reject_reason`` and the array lengths. Reasons,
    first that applies: ``not_json``, ``no_quotes``, ``no_carriers``,
    ``bad_quote``.

    Repeated landings are collapsed after parsing: the aggregate keeps later
    filters on ``reject_reason`` from being pushed below the parse, where the
    optimizer would inline the parsed body into each reference."""
    parsed = with_parsed_json(spread(landed.where(F.col("body").isNotNull())), "body", "_v")
    parsed = parsed.withColumn("_is_object", is_json_object_text(F.col("body"), F.col("_v")))
    parsed = parsed.withColumn(
        "quotes", F.when(F.col("_is_object"), F.try_variant_get("_v", "$.Quotes", "array<variant>"))
    ).withColumn(
        "carriers", F.when(F.col("_is_object"), F.try_variant_get("_v", "$.Carriers", "array<variant>"))
    )
    reason = (
        F.when(~F.col("_is_object"), F.lit("not_json"))
        .when(F.col("quotes").isNull(), F.lit("no_quotes"))
        .when(F.col("carriers").isNull(), F.lit("no_carriers"))
        .when(F.exists("quotes", _bad_quote), F.lit("bad_quote"))
    )
    parsed = parsed.withColumn("reject_reason", reason)
    accepted = F.col("reject_reason").isNull()
    parsed = parsed.withColumn("n_quotes", F.when(accepted, F.size("quotes"))).withColumn(
        "n_carriers", F.when(accepted, F.size("carriers"))
    ).drop("_v", "_is_object")
    return parsed.dropDuplicates(["response_seq"])


def rejected_responses(parsed: DataFrame) -> DataFrame:
    """The quarantine rows: every parsed response that has a reject reason."""
    return parsed.where(F.col("reject_reason").isNotNull()).select(
        "response_seq", "poll_id", "origin", "destination", "fetched_at", "reject_reason", "body"
    )


def _min_price(q: Column) -> Column:
    kind = json_type(q, "$.MinPrice")
    text = F.variant_get(q, "$.MinPrice", "string")
    return (
        F.when(is_number_type(kind), F.variant_get(q, "$.MinPrice", "double"))
        .when((kind == F.lit("STRING")) & is_decimal_text(text), text.try_cast("double"))
    )


def explode_quotes(parsed: DataFrame) -> DataFrame:
    """One row per quote of every accepted response, in list order, with its
    flag, price, departure text, cache time and carrier ids; response
    columns and the carrier list ride along."""
    accepted = parsed.where(F.col("reject_reason").isNull())
    rows = accepted.select(
        "response_seq", "poll_id", "months_offset", "origin", "destination", "fetched_at", "carriers",
        F.posexplode("quotes").alias("quote_pos", "_q"),
    )
    q = F.col("_q")
    return rows.select(
        "response_seq",
        F.col("quote_pos").cast("int").alias("quote_pos"),
        F.try_variant_get(q, "$.Direct", "boolean").alias("direct"),
        _min_price(q).alias("min_price"),
        F.try_variant_get(q, "$.OutboundLeg.DepartureDate", "string").alias("departure_date"),
        F.try_variant_get(q, "$.QuoteDateTime", "string").alias("quote_date_time"),
        F.try_variant_get(q, "$.OutboundLeg.CarrierIds", "array<bigint>").alias("carrier_ids"),
        "poll_id", "months_offset", "origin", "destination", "fetched_at", "carriers",
    )


QUOTE_COLUMNS = ["response_seq", "quote_pos", "direct", "min_price", "departure_date", "quote_date_time", "carrier_ids"]


def direct_quotes(quotes: DataFrame) -> DataFrame:
    """Only the non-stop quotes."""
    return quotes.where(F.col("direct"))


def with_lead_time(quotes: DataFrame) -> DataFrame:
    """Add ``days_to_departure`` from the fetch time and the departure text."""
    return quotes.withColumn("days_to_departure", lead_days(F.col("fetched_at"), F.col("departure_date")))


MESSAGE_ROW = ["response_seq", "quote_pos", "query_date", "days_to_departure", "origin", "destination",
               "min_price", "unique_count", "cached_timestamp"]


def to_messages(quotes: DataFrame) -> DataFrame:
    """Seven-field fare quote messages, one per direct quote, keyed by
    (response_seq, quote_pos). The query date is the fetch text before 'T';
    origin and destination come from the request row, not the body."""
    return (
        direct_quotes(quotes)
        .transform(with_lead_time)
        .select(
            "response_seq", "quote_pos",
            F.substring_index("fetched_at", "T", 1).alias("query_date"),
            "days_to_departure", "origin", "destination", "min_price",
            F.lit(1).cast("int").alias("unique_count"),
            F.col("quote_date_time").alias("cached_timestamp"),
            "poll_id", "months_offset",
        )
    )


def messages_from_responses(responses: DataFrame) -> DataFrame:
    """Raw landed responses straight to messages (plus poll and horizon)."""
    return responses.transform(parse_responses).transform(explode_quotes).transform(to_messages)


def lookup_carrier(quotes: DataFrame) -> DataFrame:
    """Name the operating carrier of each quote: the first id of its carrier
    list looked up in its response's Carriers, first entry wins. A matching
    entry with a null name gives null; no match (or no id) gives 'NULL'.
    Runs row by row with array functions, so it needs no join or shuffle."""
    carrier_id = F.get(F.col("carrier_ids"), 0)

    def same_id(c: Column) -> Column:
        return is_integer_type(json_type(c, "$.CarrierId")) & (
            F.try_variant_get(c, "$.CarrierId", "bigint") == carrier_id
        )

    match = F.get(F.filter("carriers", same_id), 0)
    name = F.when(carrier_id.isNull() | match.isNull(), F.lit("NULL")).otherwise(
        F.try_variant_get(match, "$.Name", "string")
    )
    return quotes.withColumn("carrier_id", carrier_id).withColumn("carrier_name", name)


def plan_requests(routes: DataFrame, as_of) -> DataFrame:
    """The searches of one collection cycle: every route at both horizons,
    with the departure date (as_of + 28 days per horizon) and the request
    path market/currency/locale/origin/destination/date."""
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    plan = routes.withColumn("months_offset", F.explode(F.array(*[F.lit(h) for h in HORIZONS])))
    plan = plan.withColumn("departure_date", F.date_add(as_of_col, F.col("months_offset") * DAYS_PER_HORIZON))
    path = F.concat_ws(
        "/", "market", "currency", "locale", "origin", "destination",
        F.date_format("departure_date", "yyyy-MM-dd"),
    )
    return plan.select(
        "route_rank", "origin", "destination", F.col("months_offset").cast("int").alias("months_offset"),
        "departure_date", path.alias("path"),
    )
