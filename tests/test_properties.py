"""Properties of the fold, with generated message streams."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fareclock.operators import fold
from fareclock.schemas import KEY
from test_fold import MESSAGE, sequential

ELEMENT = st.tuples(
    st.integers(0, 2),  # key
    st.integers(1, 500),  # price
    st.integers(1, 3),  # count
    st.sampled_from(["A", "B", None]),  # cache time
)
STREAMS = st.lists(ELEMENT, min_size=1, max_size=30)
RUN = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def rows_of(stream, start=0):
    return [(start + i + 1, "2024-01-01", k, "ATL", "LAX", float(p), c, t) for i, (k, p, c, t) in enumerate(stream)]


def as_table(df):
    return sorted((r.days_to_departure, round(r.min_price, 3), r.unique_count, r.cached_timestamp, r.last_seq)
                  for r in df.collect())


@RUN
@given(stream=STREAMS, width=st.sampled_from([1, 2, 5, 1 << 20]))
def test_fold_equals_sequential_model(spark, stream, width):
    got = {r.days_to_departure: r for r in fold.fold_messages(spark.createDataFrame(rows_of(stream), MESSAGE),
                                                                bucket_width=width).collect()}
    for k in {k for k, *_ in stream}:
        p, c, t = sequential([(float(p), c, t) for kk, p, c, t in stream if kk == k])
        assert got[k].unique_count == c and got[k].cached_timestamp == t
        assert abs(got[k].min_price - p) <= 1e-4 * max(1.0, abs(p))


@RUN
@given(stream=STREAMS, cut=st.integers(0, 30))
def test_any_split_into_batches_gives_the_same_table(spark, stream, cut):
    rows = rows_of(stream)
    cut = min(cut, len(rows))
    first = fold.fold_messages(spark.createDataFrame(rows, MESSAGE).limit(0))
    if cut:
        first = fold.fold_messages(spark.createDataFrame(rows[:cut], MESSAGE))
    table = spark.createDataFrame(first.collect(), first.schema)
    if cut < len(rows):
        table = fold.upsert(table, spark.createDataFrame(rows[cut:], MESSAGE))
    assert as_table(table) == as_table(fold.fold_messages(spark.createDataFrame(rows, MESSAGE)))


@RUN
@given(stream=STREAMS)
def test_replaying_merged_messages_changes_nothing(spark, stream):
    msgs = spark.createDataFrame(rows_of(stream), MESSAGE)
    once = fold.fold_messages(msgs)
    frozen = spark.createDataFrame(once.collect(), once.schema)
    assert as_table(fold.upsert(frozen, msgs)) == as_table(frozen)
    assert set(once.columns) >= set(KEY)


TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)
MESSAGES = st.lists(
    st.tuples(TEXT, st.integers(-1, 75), TEXT, TEXT,
              st.floats(min_value=0, max_value=1e6, allow_nan=False, allow_infinity=False),
              st.integers(1, 5), st.one_of(st.none(), TEXT)),
    min_size=1, max_size=15,
)


@RUN
@given(rows=MESSAGES)
def test_decoding_undoes_publishing(spark, rows):
    from fareclock.operators import messages

    msgs = spark.createDataFrame(
        [(i + 1, *r) for i, r in enumerate(rows)],
        "seq long, query_date string, days_to_departure int, origin string, destination string, "
        "min_price double, unique_count int, cached_timestamp string",
    )
    records = messages.encode_records(msgs).selectExpr("seq", "record_key", "record_value",
                                                       "CAST(NULL AS TIMESTAMP) AS produced_at")
    back = messages.decode_messages(records)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, msgs.collect()))


def _time_text(y, mo, d, h, mi, s, pad):
    f = "{:02d}" if pad else "{}"
    return f"{y:04d}-" + "-".join(f.format(v) for v in (mo, d)) + "T" + ":".join(f.format(v) for v in (h, mi, s))


def _python_lead(fetch, dep):
    import datetime as dt
    import re

    def parse(t):
        m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})", t)
        if not m:
            return None
        try:
            return dt.datetime(*map(int, m.groups()))
        except ValueError:
            return None

    a, b = parse(fetch), parse(dep)
    if a is None or b is None:
        return -1
    return int(((b + dt.timedelta(days=1)) - a).total_seconds() // 86400)


TIMES = st.builds(_time_text, st.integers(2023, 2025), st.integers(0, 13), st.integers(0, 32),
                  st.integers(0, 24), st.integers(0, 60), st.integers(0, 60), st.booleans())


@RUN
@given(pairs=st.lists(st.tuples(TIMES, TIMES), min_size=1, max_size=25))
def test_lead_days_match_a_python_model(spark, pairs):
    from pyspark.sql import functions as F

    from fareclock.functions.timeparse import lead_days

    df = spark.createDataFrame(pairs, "fetch string, dep string")
    got = [r[0] for r in df.select(lead_days(F.col("fetch"), F.col("dep"))).collect()]
    assert got == [_python_lead(a, b) for a, b in pairs]


def _python_reason(body):
    import json
    import re

    try:
        doc = json.loads(body)
    except ValueError:
        return "not_json"
    if not isinstance(doc, dict):
        return "not_json"
    if not isinstance(doc.get("Quotes"), list):
        return "no_quotes"
    if not isinstance(doc.get("Carriers"), list):
        return "no_carriers"
    for q in doc["Quotes"]:
        direct = q.get("Direct") if isinstance(q, dict) else None
        if not isinstance(direct, bool):
            return "bad_quote"
        price = q.get("MinPrice")
        number = isinstance(price, (int, float)) and not isinstance(price, bool)
        text = isinstance(price, str) and re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)", price)
        if direct and not (number or text):
            return "bad_quote"
    return None


PRICE = st.one_of(st.integers(0, 999), st.floats(0, 999, allow_nan=False).map(lambda x: round(x, 2)),
                  st.sampled_from(["412.50", "12", "abc", "", "1e3"]), st.none(), st.booleans())
QUOTE = st.fixed_dictionaries({}, optional={"Direct": st.one_of(st.booleans(), st.sampled_from(["true", 1])),
                                            "MinPrice": PRICE})
BODY = st.fixed_dictionaries({}, optional={"Quotes": st.one_of(st.lists(QUOTE, max_size=4), st.just({})),
                                           "Carriers": st.one_of(st.just([]), st.just("x"))})


@RUN
@given(docs=st.lists(st.tuples(BODY, st.sampled_from(["keep", "cut", "prefix"])), min_size=1, max_size=12))
def test_reject_reasons_match_a_python_model(spark, docs):
    import json

    from fareclock.operators import responses

    bodies = []
    for doc, how in docs:
        text = json.dumps(doc)
        # Deliberately corrupted bodies, made up for the test.
        bodies.append(text[: len(text) // 2] if how == "cut" else ("x" + text if how == "prefix" else text))
    rows = [(i + 1, 1, 0, "A", "B", "2024-01-01T00:00:00", b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "response_seq long, poll_id long, months_offset int, origin string, "
                                     "destination string, fetched_at string, body string")
    got = {r.response_seq: r.reject_reason for r in responses.parse_responses(df).collect()}
    assert got == {i + 1: _python_reason(b) for i, b in enumerate(bodies)}
