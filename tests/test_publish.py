"""Fare records for a broker keep their values and each key's order."""

from fareclock.operators import messages
from fareclock.plans import collect


def test_records_decode_to_their_messages(spark, odd):
    sent = collect.kafka_publish(spark, odd)
    keyed = {(r.response_seq, r.quote_pos): r for r in sent.collect()}
    want = collect.horizon_union(spark, odd).collect()
    assert len(keyed) == sent.count() == len(want)
    topic = sent.selectExpr("response_seq * 1048576 + quote_pos AS seq", "value AS record_value")
    decoded = {r.seq: r for r in messages.decode_messages(topic).collect()}
    keys = {}
    for r in want:
        assert tuple(decoded[r.response_seq * (1 << 20) + r.quote_pos])[1:] == tuple(r)[4:]
        keys.setdefault(tuple(r)[4:8], set()).add(keyed[r.response_seq, r.quote_pos].key)
    assert all(len(k) == 1 for k in keys.values()) and len(set.union(*keys.values())) == len(keys)
    # A key's records lie in one file, in publishing order.
    order = {(r.response_seq, r.quote_pos): r.publish_order for r in want}
    placed = {}
    for r in sent.selectExpr("key", "response_seq", "quote_pos", "_metadata.file_path AS f").collect():
        placed.setdefault(r.key, []).append((r.f, order[r.response_seq, r.quote_pos]))
    for rows in placed.values():
        assert len({f for f, _ in rows}) == 1 and rows == sorted(rows)
