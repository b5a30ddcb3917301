from fareclock.operators import messages

TOPIC = "seq long, record_key string, record_value string, produced_at timestamp"

# Made-up topic records for the tests, including deliberately broken ones.
GOOD = '{"query_date": "2025-03-03", "days_to_departure": 4, "origin": "A", "destination": "B", "min_price": 602.0, "unique_count": 1, "cached_timestamp": "t"}'
RECORDS = [
    (1, GOOD, None),
    (2, None, "null_value"),
    (3, GOOD[:40], "not_json"),
    (4, "﻿" + GOOD, "not_json"),
    (5, "plain text", "not_json"),
    (6, GOOD.replace('"min_price": 602.0', '"min_price": "602.0"'), "bad_type"),
    (7, GOOD.replace('"unique_count": 1, ', ''), "missing_field"),
    (8, GOOD.replace('"min_price": 602.0', '"min_price": null'), "missing_field"),
    (9, GOOD.replace('"cached_timestamp": "t"', '"cached_timestamp": null'), None),
    (10, GOOD.replace(', "cached_timestamp": "t"', ''), None),
    (11, GOOD.replace('}', ', "extra": [1]}'), None),
    (12, GOOD.replace('"destination": "B"', '"destination": "B "'), None),
    (13, GOOD.replace('"days_to_departure": 4', '"days_to_departure": 4.5'), "bad_type"),
    (14, GOOD.replace('}', ', "extra": 1, "extra": 2, "min_price": 7.5}'), None),
    (1, GOOD, None),
]


def frame(spark):
    return spark.createDataFrame([(s, None, v, None) for s, v, _ in RECORDS], TOPIC)


def test_decode_and_reject_reasons(spark):
    df = frame(spark)
    decoded = {r.seq: r for r in messages.decode_messages(df).collect()}
    rejected = {r.seq: r.reason for r in messages.reject_records(df).collect()}
    want_rejects = {s: why for s, _, why in RECORDS if why}
    assert rejected == want_rejects
    assert set(decoded) == {s for s, _, why in RECORDS if not why}
    assert decoded[9].cached_timestamp is None and decoded[10].cached_timestamp is None
    assert decoded[12].destination == "B "
    # Of a repeated name the last value counts.
    assert decoded[14].min_price == 7.5 and decoded[11].min_price == 602.0


def test_publish_round_trip(spark):
    decoded = messages.decode_messages(frame(spark))
    records = messages.encode_records(decoded).withColumn("produced_at", decoded["seq"].cast("timestamp"))
    back = messages.decode_messages(records.select("seq", "record_key", "record_value", "produced_at"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, decoded.collect()))
    keys = {r.seq: r.record_key for r in records.collect()}
    assert keys[1] == keys[9] and keys[1] != keys[12]


def test_replays_counted(spark):
    got = {r.seq: r.copies for r in messages.replayed_positions(frame(spark)).collect()}
    assert got == {1: 2}


def test_only_rejected_records_keep_their_text(spark):
    rows = messages.distinct_classified(frame(spark), ["record_value"]).collect()
    text = {s: v for s, v, why in RECORDS if why}
    assert {r.seq: r.record_value for r in rows} == {s: text.get(s) for s, _, _ in RECORDS}
