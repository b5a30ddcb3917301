"""Compaction and archived segments on small made-up tables."""

import json
import random

from fareclock import schemas
from fareclock.operators import fold
from fareclock.sources import snapshots


def quotes(spark, days, per_day=3):
    rows = [(d, i, "A", "b " * i, float(i), i, None if i % 2 else "t", i) for d in days for i in range(1, per_day + 1)]
    return spark.createDataFrame(rows, schemas.QUOTE_TABLE)


def rows_of(df):
    return sorted(map(repr, df.select(*schemas.QUOTE_TABLE.fieldNames()).collect()))


def test_compact_days_are_left_alone(spark, scratch):
    snapshots.append_rows(scratch, quotes(spark, ["2025-01-01", "2025-01-02"]))
    assert snapshots.compact(spark, scratch) is None
    snapshots.append_rows(scratch, quotes(spark, ["2025-01-02"]))
    quiet = {r.path for r in snapshots.table_files(spark, scratch).where("day_part = '2025-01-01'").collect()}
    assert snapshots.compact(spark, scratch) == 2
    after = {r.path for r in snapshots.table_files(spark, scratch).collect()}
    assert quiet < after and len(after) == 2
    assert snapshots.compact(spark, scratch) is None
