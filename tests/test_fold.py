import random

import pytest
from pyspark.sql import functions as F

from fareclock.operators import fold
from fareclock.schemas import KEY

MESSAGE = "seq long, query_date string, days_to_departure int, origin string, destination string, " \
          "min_price double, unique_count int, cached_timestamp string"
STORE = "query_date string, days_to_departure int, origin string, destination string, " \
        "min_price float, unique_count int, cached_timestamp string"


def sequential(elements):
    """The upsert applied one message at a time, as a plain Python model."""
    price = count = ts = None
    for i, (p, c, t) in enumerate(elements):
        if i == 0 or t == ts:
            price, count = p, c
        else:
            price, count = (count * price + p) / (count + 1), count + 1
        ts = t
    return price, count, ts


def messages_df(spark, seqs, key=("2024-01-01", 7, "ATL", "LAX")):
    rows = [(i + 1, *key, float(p), c, t) for i, (p, c, t) in enumerate(seqs)]
    return spark.createDataFrame(rows, MESSAGE)


# Made-up message streams for one key:
# (messages as price, count, timestamp) -> (price, count, timestamp)
CASES = {
    "insert": ([(100, 1, "A")], (100, 1, "A")),
    "blend": ([(100, 1, "A"), (200, 1, "B")], (150, 2, "B")),
    "weighting": ([(100, 1, "A"), (200, 1, "B"), (600, 1, "C")], (300, 3, "C")),
    "reset": ([(100, 1, "A"), (200, 1, "B"), (200, 1, "B")], (200, 1, "B")),
    "older_blends": ([(100, 1, "B"), (200, 1, "A")], (150, 2, "A")),
    "only_adjacent_resets": ([(100, 1, "A"), (200, 1, "B"), (300, 1, "A")], (200, 3, "A")),
    "blend_after_reset": ([(100, 1, "A"), (200, 1, "B"), (200, 1, "B"), (400, 1, "C")], (300, 2, "C")),
    "anchor_count": ([(100, 3, "A"), (200, 5, "B")], (125, 4, "B")),
    "nulls_equal": ([(100, 1, None), (200, 1, None)], (200, 1, None)),
    "null_differs": ([(100, 1, "A"), (200, 1, None)], (150, 2, None)),
}


@pytest.mark.parametrize("width", [1, 2, 1 << 20])
@pytest.mark.parametrize("case", sorted(CASES))
def test_fold_cases(spark, case, width):
    msgs, want = CASES[case]
    row = fold.fold_messages(messages_df(spark, msgs), bucket_width=width).first()
    assert row.min_price == pytest.approx(want[0])
    assert (row.unique_count, row.cached_timestamp) == want[1:]
    assert row.last_seq == len(msgs)


@pytest.mark.parametrize("width", [1, 3, 8, 1 << 20])
def test_fold_matches_sequential_model_on_random_streams(spark, width):
    rng = random.Random(width)
    rows, expected = [], {}
    seq = 0
    for k in range(40):
        key = ("2024-01-%02d" % (k % 5 + 1), k % 7, "ATL", f"D{k}")
        elems = []
        for _ in range(rng.randint(1, 25)):
            seq += rng.randint(1, 4)
            e = (float(rng.randint(50, 500)), rng.randint(1, 3), rng.choice(["A", "B", None]))
            elems.append(e)
            rows.append((seq, *key, *e))
        expected[key] = sequential(elems)
    df = spark.createDataFrame(rows, MESSAGE).repartition(5)
    got = {tuple(r[c] for c in KEY): r for r in fold.fold_messages(df, bucket_width=width).collect()}
    assert set(got) == set(expected)
    for key, (p, c, t) in expected.items():
        r = got[key]
        assert r.unique_count == c and r.cached_timestamp == t
        assert r.min_price == pytest.approx(p, rel=1e-6)


def test_upsert_puts_stored_row_first_and_ignores_replays(spark):
    key = ("2024-01-01", 7, "ATL", "LAX")
    store = spark.createDataFrame([(*key, 100.0, 2, "A"), ("2024-01-01", 8, "ATL", "LAX", 50.0, 1, "Z")], STORE)
    msgs = messages_df(spark, [(400, 1, "B")])
    merged = {r.days_to_departure: r for r in fold.upsert(store, msgs).collect()}
    assert merged[7].min_price == pytest.approx(200.0) and merged[7].unique_count == 3 and merged[7].last_seq == 1
    assert merged[8].min_price == pytest.approx(50.0) and merged[8].last_seq is None
    again = {r.days_to_departure: r for r in fold.upsert(fold.upsert(store, msgs), msgs).collect()}
    assert again[7].min_price == merged[7].min_price and again[7].unique_count == 3


def test_split_batches_equal_one_fold(spark):
    rng = random.Random(5)
    rows = [(i + 1, "2024-01-01", i % 3, "ATL", "LAX", float(rng.randint(1, 9) * 10), 1, rng.choice("AB"))
            for i in range(60)]
    whole = spark.createDataFrame(rows, MESSAGE)
    empty = spark.createDataFrame([], fold.fold_messages(whole).schema)
    table = empty
    for start in range(0, 60, 17):
        table = spark.createDataFrame(fold.upsert(table, spark.createDataFrame(rows[start:start + 17], MESSAGE)).collect(),
                                      empty.schema)
    one = sorted(map(tuple, fold.fold_messages(whole).collect()))
    assert sorted(map(tuple, table.collect())) == one


def test_outcomes_label_insert_blend_reset(spark):
    msgs = messages_df(spark, [(100, 1, "A"), (200, 1, "B"), (200, 1, "B"), (400, 1, "C")])
    store = spark.createDataFrame([], STORE)
    for width in (1, 1 << 20):
        got = {r.seq: r.outcome for r in fold.classify_outcomes(store, msgs, width).collect()}
        assert got == {1: "insert", 2: "blend", 3: "reset", 4: "blend"}


def test_lookup_attaches_exact_key_only(spark):
    store = spark.createDataFrame([("2024-01-01", 7, "ATL", "LAX", 100.0, 2, "A")], STORE)
    msgs = spark.createDataFrame(
        [(1, "2024-01-01", 7, "ATL", "LAX", 1.0, 1, "A"), (2, "2024-01-01", 7, "ATL", "LAX ", 1.0, 1, "A")], MESSAGE
    )
    got = {r.seq: r.stored_unique_count for r in fold.lookup_stored(msgs, store).collect()}
    assert got == {1: 2, 2: None}


def test_history_keeps_every_state(spark):
    """Made-up fares of one key, with ranges of every width."""
    fares = [(100.0, "A"), (200.0, "B"), (200.0, "B"), (300.0, "A"), (50.0, None), (70.0, None), (80.0, "A"), (90.0, "C")]
    msgs = spark.createDataFrame([("d", 1, "X", "Y", p, 1, t, s) for s, (p, t) in enumerate(fares)],
                                 "query_date string, days_to_departure int, origin string, destination string, min_price double, "
                                 "unique_count int, cached_timestamp string, seq long")
    none = spark.createDataFrame([], STORE)
    stored = spark.createDataFrame([("d", 1, "X", "Y", 10.0, 3, "A")], STORE)
    for width in (1, 2, 3, 100):
        got = fold.history(none, msgs, width).orderBy("seq").collect()
        assert [r.min_price for r in got][:4] == [100, 150, 200, 250] and [r.unique_count for r in got] == [1, 2, 1, 2, 3, 1, 2, 3]
        assert [r.next_seq for r in got] == [1, 2, 3, 4, 5, 6, 7, None]
        for table in (none, stored):
            last = [r for r in fold.history(table, msgs, width).collect() if r.next_seq is None]
            want = fold.upsert(table, msgs).collect()
            assert [(r.min_price, r.unique_count, r.cached_timestamp, r.seq) for r in last] == [
                (r.min_price, r.unique_count, r.cached_timestamp, r.last_seq) for r in want]
