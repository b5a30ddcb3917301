"""Fixed schemas of every table the engine reads or writes."""

from pyspark.sql import types as T

# The four columns that identify one stored quote row.
KEY = ["query_date", "days_to_departure", "origin", "destination"]

ROUTE_LIST = T.StructType([
    T.StructField("route_rank", T.IntegerType()),
    T.StructField("origin", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("locale", T.StringType()),
])

QUOTE_STORE = T.StructType([
    T.StructField("query_date", T.StringType()),
    T.StructField("days_to_departure", T.IntegerType()),
    T.StructField("origin", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("min_price", T.FloatType()),
    T.StructField("unique_count", T.IntegerType()),
    T.StructField("cached_timestamp", T.StringType()),
])

# The quote table as this engine writes it: the stored columns plus the last
# log position merged into each key, which makes re-runs and replays no-ops.
QUOTE_TABLE = T.StructType(QUOTE_STORE.fields + [T.StructField("last_seq", T.LongType())])

FARE_POLLS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("as_of_date", T.DateType()),
])

FARE_RESPONSES = T.StructType([
    T.StructField("response_seq", T.LongType()),
    T.StructField("poll_id", T.LongType()),
    T.StructField("months_offset", T.IntegerType()),
    T.StructField("origin", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("fetched_at", T.StringType()),
    T.StructField("body", T.StringType()),
])

# A topic record: log position, optional key, JSON value and producer time.
TOPIC = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("record_key", T.StringType()),
    T.StructField("record_value", T.StringType()),
    T.StructField("produced_at", T.TimestampType()),
])

# Records as a broker source delivers them.
BROKER_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The seven fields of one fare quote message.
MESSAGE_FIELDS = [
    "query_date", "days_to_departure", "origin", "destination",
    "min_price", "unique_count", "cached_timestamp",
]

MESSAGE = T.StructType([
    T.StructField("query_date", T.StringType()),
    T.StructField("days_to_departure", T.IntegerType()),
    T.StructField("origin", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("min_price", T.DoubleType()),
    T.StructField("unique_count", T.IntegerType()),
    T.StructField("cached_timestamp", T.StringType()),
])
