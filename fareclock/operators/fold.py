"""The running-mean upsert, as a set-based fold.

Messages of one quote key apply in log order. A message blends into the
stored mean, ``(count * old + new) / (count + 1)``, unless its cache
timestamp equals the one stored before it, in which case it resets the row
to itself. In closed form: the *anchor* is the key's last element that is
its first or repeats its predecessor's cache timestamp (two nulls are equal);
elements before it are dropped, the anchor weighs its own count and every
later element weighs 1.

Skew: one key may hold a large share of all messages, so the fold never puts
a whole key into one task. Elements are cut into (key, seq-bucket) groups of
at most ``bucket_width`` log positions; a window per group finds inner
anchors and per-group sums, and only one small summary row per group is
shuffled by key to stitch the groups together. The whole fold costs one
exchange of the elements, on (key, bucket). The summaries can also be stored:
those of ranges that arrive in any order join into the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareclock.operators.ordered import with_previous
from fareclock.schemas import KEY

# Log positions per fold group; bounds the rows any one window task holds.
DEFAULT_BUCKET_WIDTH = 1 << 20

# Order value of a stored row: before every message of its key.
_FIRST = -(1 << 63)

ELEMENT_COLUMNS = KEY + ["seq", "price", "weight", "ct", "mark"]


def message_elements(messages: DataFrame) -> DataFrame:
    """Decoded messages as fold elements (price, weight, cache time, log mark)."""
    return messages.select(
        *KEY,
        F.col("seq").cast("long").alias("seq"),
        F.col("min_price").cast("double").alias("price"),
        F.col("unique_count").cast("int").alias("weight"),
        F.col("cached_timestamp").alias("ct"),
        F.col("seq").cast("long").alias("mark"),
    )


def stored_elements(table: DataFrame) -> DataFrame:
    """Stored quote rows as fold elements that come before all messages."""
    mark = F.col("last_seq") if "last_seq" in table.columns else F.lit(None)
    return table.select(
        *KEY,
        F.lit(None).cast("long").alias("seq"),
        F.col("min_price").cast("double").alias("price"),
        F.col("unique_count").cast("int").alias("weight"),
        F.col("cached_timestamp").alias("ct"),
        mark.cast("long").alias("mark"),
    )


def summarize(elements: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """One summary for each key and range of ``bucket_width`` log positions.

    A summary has all that later folding can ask of its elements, in a fixed size:
    the first element, the last cache time, the number of elements, the prices
    after the first one, and the state since the last reset inside the range (null
    without one). ``at`` is the range's number."""
    order = F.coalesce(F.col("seq"), F.lit(_FIRST))
    e = elements.withColumn("_ord", order).withColumn("at", F.floor(F.col("_ord") / F.lit(float(bucket_width))).cast("long"))
    group = KEY + ["at"]
    in_order = Window.partitionBy(*group).orderBy("_ord")
    pos = F.col("_pos")
    e = e.withColumn("_pos", F.row_number().over(in_order)).withColumn("_prev_ct", F.lag("ct").over(in_order))
    e = e.withColumn("_reset", F.when((pos > 1) & F.col("ct").eqNullSafe(F.col("_prev_ct")), pos))
    e = e.withColumn("_reset", F.max("_reset").over(Window.partitionBy(*group)))
    reset = F.col("_reset")
    return e.groupBy(*group).agg(
        F.max(F.when(pos == 1, F.col("price"))).alias("first_price"),
        F.max(F.when(pos == 1, F.col("weight"))).alias("first_weight"),
        F.min_by("ct", "_ord").alias("first_ct"),
        F.max_by("ct", "_ord").alias("last_ct"),
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.when(pos > 1, F.col("price"))), F.lit(0.0)).alias("later_sum"),
        F.max(F.when(pos == reset, F.col("price"))).alias("reset_price"),
        (F.max(F.when(pos == reset, F.col("weight"))) + F.count(F.when(pos > reset, F.lit(1)))).alias("reset_count"),
        F.sum(F.when(pos == reset, F.col("price") * F.col("weight")).when(pos > reset, F.col("price"))).alias("reset_sum"),
        F.max("mark").alias("mark"),
        F.min("seq").alias("first_seq"),
    )


def join_summaries(parts: DataFrame, keys: list | None = None) -> DataFrame:
    """One summary for each value of ``keys`` (the quote key) from those of its parts.

    Parts follow each other by ``at``, and their log positions must not overlap.
    Joining gives the same result however the parts are grouped on the way. The
    result's ``at`` is that of the first part."""
    keys = keys or KEY
    in_order = Window.partitionBy(*keys).orderBy("at")
    parts = parts.withColumn("_pos", F.row_number().over(in_order)).withColumn("_prev_ct", F.lag("last_ct").over(in_order))
    first, inner = F.col("_pos") == 1, F.col("reset_count").isNotNull()
    opens = ~first & F.col("first_ct").eqNullSafe(F.col("_prev_ct"))
    parts = parts.withColumn("_last", F.max(F.when(inner | opens, F.col("_pos"))).over(Window.partitionBy(*keys)))
    here, after = F.col("_pos") == F.col("_last"), F.col("_pos") > F.col("_last")
    price = F.when(inner, F.col("reset_price")).otherwise(F.col("first_price"))
    count = F.when(inner, F.col("reset_count")).otherwise(F.col("first_weight") + F.col("n") - 1)
    total = F.when(inner, F.col("reset_sum")).otherwise(F.col("first_price") * F.col("first_weight") + F.col("later_sum"))
    whole = F.col("first_price") + F.col("later_sum")
    return parts.groupBy(*keys).agg(
        F.min("at").alias("at"),
        F.max(F.when(first, F.col("first_price"))).alias("first_price"),
        F.max(F.when(first, F.col("first_weight"))).alias("first_weight"),
        F.min_by("first_ct", "_pos").alias("first_ct"),
        F.max_by("last_ct", "_pos").alias("last_ct"),
        F.sum("n").alias("n"),
        F.sum(F.when(first, F.col("later_sum")).otherwise(whole)).alias("later_sum"),
        F.max(F.when(here, price)).alias("reset_price"),
        F.sum(F.when(here, count).when(after, F.col("n"))).alias("reset_count"),
        F.sum(F.when(here, total).when(after, whole)).alias("reset_sum"),
        F.max("mark").alias("mark"),
        F.min("first_seq").alias("first_seq"),
    )


def summarized_rows(summaries: DataFrame) -> DataFrame:
    """The quote table's rows from one summary per key: min_price (FLOAT),
    unique_count, the last element's cached_timestamp and the greatest mark as last_seq."""
    inner = F.col("reset_count").isNotNull()
    count = F.when(inner, F.col("reset_count")).otherwise(F.col("first_weight") + F.col("n") - 1)
    total = F.when(inner, F.col("reset_sum")).otherwise(F.col("first_price") * F.col("first_weight") + F.col("later_sum"))
    last = F.when(inner, F.col("reset_price")).otherwise(F.col("first_price"))
    return summaries.select(
        *KEY,
        # A row that counts no fares keeps its price until a message follows.
        F.coalesce(F.try_divide(total, count), last).cast("float").alias("min_price"),
        count.cast("int").alias("unique_count"),
        F.col("last_ct").alias("cached_timestamp"),
        F.col("mark").cast("long").alias("last_seq"),
    )


def fold_elements(elements: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Fold elements into one quote table row per key."""
    return summarized_rows(join_summaries(summarize(elements, bucket_width)))


def history(table: DataFrame, messages: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """What the quote table held for each message's key right after that message.

    Returns (seq, key, min_price, unique_count, cached_timestamp, next_seq), where
    next_seq is the key's next message. Each range of a key is scanned on its own,
    starting from the state that the ranges before it add up to, so that a key of
    any size is spread over many tasks."""
    elements = stored_elements(table).unionByName(message_elements(drop_replays(messages, table))).checkpoint()
    parts = Window.partitionBy(*KEY).orderBy("at")
    so_far = parts.rowsBetween(Window.unboundedPreceding, 0)
    inner = F.col("reset_count").isNotNull()
    s = summarize(elements, bucket_width).withColumn("_before_ct", F.lag("last_ct").over(parts)).withColumn("_at", F.row_number().over(parts))
    begins = inner | (F.col("_at") == 1) | F.col("first_ct").eqNullSafe(F.col("_before_ct"))
    s = s.withColumn("_n", F.sum("n").over(so_far)).withColumn("_sum", F.sum(F.col("first_price") + F.col("later_sum")).over(so_far))
    state = F.struct(
        F.when(inner, F.col("reset_count")).otherwise(F.col("first_weight") + F.col("n") - 1).alias("count"),
        F.when(inner, F.col("reset_sum")).otherwise(F.col("first_price") * F.col("first_weight") + F.col("later_sum")).alias("total"),
        F.col("_n").alias("n"), F.col("_sum").alias("sum"))
    s = s.withColumn("_state", F.last(F.when(begins, state), ignorenulls=True).over(so_far))
    s = s.select(*KEY, "at", "_before_ct", F.lead("first_seq").over(parts).alias("_next_part"), F.lag(F.struct(
        (F.col("_state.count") + F.col("_n") - F.col("_state.n")).alias("count"),
        (F.col("_state.total") + F.col("_sum") - F.col("_state.sum")).alias("total"))).over(parts).alias("_before"))

    e = elements.withColumn("_ord", F.coalesce("seq", F.lit(_FIRST))).withColumn(
        "at", F.floor(F.col("_ord") / F.lit(float(bucket_width))).cast("long")).join(s, KEY + ["at"])
    in_order = Window.partitionBy(*KEY, "at").orderBy("_ord")
    running = in_order.rowsBetween(Window.unboundedPreceding, 0)
    e = e.withColumn("_pos", F.row_number().over(in_order)).withColumn("_sum", F.sum("price").over(running)).withColumn(
        "_prev_ct", F.lag("ct").over(in_order)).withColumn("next_seq", F.coalesce(F.lead("seq").over(in_order), "_next_part"))
    opens = F.when(F.col("_pos") > 1, F.col("ct").eqNullSafe(F.col("_prev_ct"))).otherwise(
        F.col("_before").isNull() | F.col("ct").eqNullSafe(F.col("_before_ct")))
    since = F.struct("weight", "price", F.col("_pos").alias("n"), F.col("_sum").alias("sum"))
    e = e.withColumn("_since", F.last(F.when(opens, since), ignorenulls=True).over(running))
    fresh = F.col("_since").isNotNull()
    count = F.when(fresh, F.col("_since.weight") + F.col("_pos") - F.col("_since.n")).otherwise(F.col("_before.count") + F.col("_pos"))
    total = F.when(fresh, F.col("_since.price") * F.col("_since.weight") + F.col("_sum") - F.col("_since.sum")).otherwise(
        F.col("_before.total") + F.col("_sum"))
    return e.where(F.col("seq").isNotNull()).select(
        "seq", *KEY, F.coalesce(F.try_divide(total, count), "price").cast("float").alias("min_price"),
        count.cast("int").alias("unique_count"), F.col("ct").alias("cached_timestamp"), "next_seq")


def fold_messages(messages: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """A fresh quote table from decoded messages alone."""
    return fold_elements(message_elements(messages), bucket_width)


def drop_replays(messages: DataFrame, table: DataFrame) -> DataFrame:
    """Drop messages at or before the last log position already merged into
    their key. A table without ``last_seq`` (a first import) drops nothing.
    The join is on the key; a hot key on the message side is split by
    adaptive skew-join handling because the table holds one row per key."""
    if "last_seq" not in table.columns:
        return messages
    merged = table.where(F.col("last_seq").isNotNull()).select(*KEY, F.col("last_seq").alias("_merged_seq"))
    return (
        messages.join(merged, KEY, "left")
        .where(F.col("_merged_seq").isNull() | (F.col("seq") > F.col("_merged_seq")))
        .drop("_merged_seq")
    )


def upsert(table: DataFrame, messages: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Merge decoded messages into a stored quote table: each key's stored row
    is its first element, then its new messages by seq. Untouched rows come
    back unchanged; ``last_seq`` is the key's last merged message."""
    fresh = drop_replays(messages, table)
    elements = stored_elements(table).unionByName(message_elements(fresh))
    return fold_elements(elements, bucket_width)


def classify_outcomes(table: DataFrame, messages: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Label each message an ``insert`` (first element of its key), a
    ``reset`` (repeats the previous element's cache time) or a ``blend``."""
    fresh = drop_replays(messages, table)
    elements = stored_elements(table).unionByName(message_elements(fresh)).withColumn(
        "_ord", F.coalesce(F.col("seq"), F.lit(_FIRST))
    )
    # Rows and bucket summaries both come from one copy, so messages are decoded once.
    elements = elements.select(*KEY, "_ord", "seq", "ct").checkpoint()
    marked = with_previous(elements, KEY, "_ord", ["ct"], bucket_width).where(F.col("seq").isNotNull())
    outcome = (
        F.when(F.col("is_first"), F.lit("insert"))
        .when(F.col("ct").eqNullSafe(F.col("prev_ct")), F.lit("reset"))
        .otherwise(F.lit("blend"))
    )
    return marked.select("seq", outcome.alias("outcome"))


def lookup_stored(messages: DataFrame, table: DataFrame) -> DataFrame:
    """Attach the stored row with exactly the message's key, if any."""
    stored = table.select(
        *KEY,
        F.col("min_price").cast("float").alias("stored_min_price"),
        F.col("unique_count").alias("stored_unique_count"),
        F.col("cached_timestamp").alias("stored_cached_timestamp"),
    )
    return messages.select("seq", *KEY, "min_price").join(stored, KEY, "left").select(
        "seq", *KEY, "min_price", "stored_min_price", "stored_unique_count", "stored_cached_timestamp"
    )
