"""Watch the collection as it runs: which searches got no answer in time?

Sent searches and landed responses are two streams that meet in keyed state, one
entry per collection cycle, with the cycle's open searches. A search waits until its
time is over, then leaves the state, with a report if nothing answered. A cycle sends
each watched route a few searches, so an entry is as small as the watch list, and
Python is called once per cycle and batch instead of once per search. Only keys and
times go there; the bodies of responses stay on the JVM side.

Time is that of the search log: it stands ``delay`` before the latest start seen,
so searches and responses may land that much out of order. A log that falls quiet
should get a heartbeat now and then, a row with a start time and no poll_id, or its
last searches are never over.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fareclock.functions.timeparse import strict_timestamp
from fareclock.streaming.upsert import DEFAULT_TRIGGER

SEARCH = ["poll_id", "origin", "destination", "months_offset"]
SEARCH_LOG = "poll_id bigint, origin string, destination string, months_offset int, started_at timestamp"
UNANSWERED = "poll_id bigint, origin string, destination string, months_offset int, reason string"

ANSWER_MINUTES = 10

# How long a response waits for a search that hasn't landed yet.
EARLY_RESPONSE_HOURS = 24

# The searches of a cycle, with one value of each list per search. ``due`` is when its time is over, in milliseconds.
_STATE = ("origin array<string>, destination array<string>, months_offset array<int>, sent array<boolean>, started array<bigint>, "
          "answered array<bigint>, failed array<boolean>, due array<bigint>")
_NEVER = (1 << 63) - 1


def _least(old: int | None, new: int | None) -> int | None:
    return new if old is None else old if new is None else min(old, new)


def _due(sent: bool, started: int | None, answered: int | None, wait: int, now: int) -> int:
    if sent:
        return max(((started or 0) + wait) // 1000, now) + 1
    return max(now, (answered or 0) // 1000) + EARLY_RESPONSE_HOURS * 3_600_000 if now or answered else _NEVER


def _settle(answer_minutes: int):
    wait = answer_minutes * 60_000_000

    def settle(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = {row[:3]: row[3:] for row in zip(*state.get, strict=True)} if state.exists else {}
        now, landed = state.getCurrentWatermarkMs(), {}
        for rows in () if state.hasTimedOut or pd.isna(key[0]) else frames:  # no cycle: a heartbeat
            places = [rows[c].astype(object).where(rows[c].notna(), None) for c in ("origin", "destination")]
            # Whole numbers come as floats where some are null.
            months, starts, answers = ([None if pd.isna(v) else int(v) for v in rows[c]] for c in ("months_offset", "started", "answered"))
            for *search, is_sent, start, answer, is_failed in zip(
                    *places, months, rows["sent"].tolist(), starts, answers, rows["failed"].tolist(), strict=True):
                search = tuple(search)
                sent, started, answered, failed = landed.get(search) or known.get(search, (False, None, None, False))[:4]
                landed[search] = sent or is_sent, _least(started, start), _least(answered, answer), failed or is_failed
        known |= {search: (*row, _due(*row[:3], wait, now)) for search, row in landed.items()}
        over = {search: row for search, row in known.items() if row[4] < now}
        waiting = [(*search, *row) for search, row in known.items() if search not in over]
        if waiting:
            state.update(tuple(map(list, zip(*waiting, strict=True))))
            first = min(row[-1] for row in waiting)
            if first < _NEVER:
                state.setTimeoutTimestamp(max(first, now + 1))
        elif state.exists:
            state.remove()
        lost = [(*key, *search, "failed" if failed else "missing") for search, (sent, started, answered, failed, _) in over.items()
                if sent and (started is None or answered is None or answered > started + wait)]
        if lost:
            yield pd.DataFrame(lost, columns=[*SEARCH, "reason"])

    return settle


def unanswered(searches: DataFrame, responses: DataFrame, answer_minutes: int = ANSWER_MINUTES,
               delay: str = "30 minutes") -> DataFrame:
    """Stream of the searches that no response answered within ``answer_minutes``.

    ``searches`` has the columns of SEARCH_LOG, ``responses`` those of landed responses.
    A response with a body answers its search, well formed or not, if its fetch time
    can be read and isn't too late. ``reason`` is ``failed`` if a response without a
    body landed, else ``missing``. A search without a start time can't be answered.
    Repeated landings change nothing."""
    none = F.lit(None)
    sent = searches.select(
        *SEARCH, "started_at", F.lit(True).alias("sent"), F.unix_micros("started_at").alias("started"),
        none.cast("long").alias("answered"), F.lit(False).alias("failed"))
    fetched = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), strict_timestamp(F.col("fetched_at"))) * 1_000_000
    landed = responses.select(
        *SEARCH, none.cast("timestamp").alias("started_at"), F.lit(False).alias("sent"), none.cast("long").alias("started"),
        F.when(F.col("body").isNotNull(), fetched).alias("answered"), F.col("body").isNull().alias("failed"))
    return sent.unionByName(landed).withWatermark("started_at", delay).groupBy(SEARCH[0]).applyInPandasWithState(
        _settle(answer_minutes), UNANSWERED, _STATE, "append", GroupStateTimeout.EventTimeTimeout)


def start_search_watch(searches: DataFrame, responses: DataFrame, out: str, checkpoint: str, bounded: bool = False, **limits):
    """Append each unanswered search once to the Parquet folder ``out``.

    ``bounded`` processes what has landed and stops. ``limits`` are those of ``unanswered``."""
    writer = unanswered(searches, responses, **limits).writeStream.format("parquet").outputMode("append")
    writer = writer.option("path", out).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if bounded else writer.trigger(processingTime=DEFAULT_TRIGGER)
    return writer.start()
