"""Queries whose output is defined by purpose rather than by exact rows."""

import glob

import numpy as np
import pandas as pd

from fareclock.operators import messages
from fareclock.plans import collect
from fareclock.sources import tables

TOPIC = "seq long, record_key string, record_value string, produced_at timestamp"


def value(day, lead, price):
    # A made-up topic record for the tests.
    return ('{"query_date": "%s", "days_to_departure": %d, "origin": "A", "destination": "B", '
            '"min_price": %s, "unique_count": 1, "cached_timestamp": null}' % (day, lead, price))


def test_publish_keeps_each_key_together_and_in_order(spark, small, scratch):
    msgs = messages.decode_messages(tables.read_quote_topic(spark, small))
    collect.publish_messages(msgs, f"{scratch}/topic")
    parts = sorted(glob.glob(f"{scratch}/topic/part-*.parquet"))
    rows = pd.concat([pd.read_parquet(p, columns=["seq", "record_key"]) for p in parts], ignore_index=True)
    assert len(rows) == msgs.count()
    # Reading the files in order, every key forms one run, in seq order.
    run_id = (rows["record_key"] != rows["record_key"].shift()).cumsum()
    assert (run_id.groupby(rows["record_key"]).nunique() == 1).all()
    assert rows.groupby("record_key")["seq"].apply(lambda s: s.is_monotonic_increasing).all()
    back = messages.decode_messages(spark.read.parquet(f"{scratch}/topic"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, msgs.collect()))
