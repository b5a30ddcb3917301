"""Strict, zone-free parsing of fetch and departure times.

Fare responses carry times as ``yyyy-MM-ddTHH:mm:ss`` text without a zone.
A text counts as a time only when it has a four-digit year, one- or
two-digit other fields, a literal ``T``, nothing before or after (no zone
suffix, no fraction, no bare date), and names a real calendar date and clock
time. Everything is computed on ``TIMESTAMP_NTZ`` so the session time zone
never changes a result, daylight-saving changes included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of an accepted time text; \z anchors at the true end of the text.
TIME_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"

SECONDS_PER_DAY = 86400


def strict_timestamp(text: Column) -> Column:
    """``TIMESTAMP_NTZ`` of a strict time text, null when it does not parse."""
    part = [F.regexp_extract(text, TIME_PATTERN, i).cast("int") for i in range(1, 7)]
    year, month, day, hour, minute, second = part
    built = F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
    # make_timestamp rolls second 60 into the next minute; a clock never reads 60.
    valid = text.rlike(TIME_PATTERN) & (year >= 1) & (second < 60)
    return F.when(valid, built)


def lead_days(fetched_at: Column, departure: Column) -> Column:
    """Days from fetch to departure: floor((departure + 1 day - fetch) / 1 day).

    A departure later on the fetch day gives 1, one at midnight 28 days on
    after a 10:00 fetch gives 28 and a midnight fetch 29; a departure the day
    before gives -1. Any text that fails :func:`strict_timestamp`, or a null,
    gives -1 as well.
    """
    start = strict_timestamp(fetched_at)
    end = strict_timestamp(departure)
    seconds = F.timestamp_diff("SECOND", start, end) + F.lit(SECONDS_PER_DAY)
    days = F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.coalesce(days, F.lit(-1))


def minutes_between(earlier: Column, later: Column) -> Column:
    """Whole minutes from one strict time text to another, floored; null if either fails."""
    seconds = F.timestamp_diff("SECOND", strict_timestamp(earlier), strict_timestamp(later))
    return F.floor(seconds / F.lit(60)).cast("long")


def is_real_date(text: Column) -> Column:
    """True when ``text`` is a real ``yyyy-MM-dd`` calendar date."""
    return F.coalesce(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.try_to_date(text, "yyyy-MM-dd").isNotNull(),
        F.lit(False),
    )


def real_date(text: Column) -> Column:
    """The ``DATE`` of a real ``yyyy-MM-dd`` text, else null."""
    return F.when(is_real_date(text), F.try_to_date(text, "yyyy-MM-dd"))
