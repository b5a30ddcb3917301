from pyspark.sql import functions as F

from fareclock.operators import responses

RESP = "response_seq long, poll_id long, months_offset int, origin string, destination string, fetched_at string, body string"

# A made-up search response for the tests.
BODY = """{"Quotes": [
  {"Direct": true, "MinPrice": 120, "QuoteDateTime": "2023-12-31T08:00:00", "OutboundLeg": {"CarrierIds": [1], "DepartureDate": "2024-01-29T00:00:00"}},
  {"Direct": false, "MinPrice": 80, "QuoteDateTime": "2023-12-31T08:30:00", "OutboundLeg": {"CarrierIds": [2], "DepartureDate": "2024-01-29T00:00:00"}},
  {"Direct": true, "MinPrice": "99.5", "QuoteDateTime": "2023-12-31T09:00:00", "OutboundLeg": {"CarrierIds": [9], "DepartureDate": "soon"}}],
 "Carriers": [{"CarrierId": 1, "Name": "Alpha"}, {"CarrierId": 1, "Name": "Dup"}, {"CarrierId": 2, "Name": null}]}"""


def frame(spark, bodies):
    rows = [(i + 1, 1, 0, "ATL", "LAX", "2024-01-01T10:00:00", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, RESP)


def test_messages_from_a_body(spark):
    got = responses.messages_from_responses(frame(spark, [BODY])).orderBy("quote_pos").collect()
    assert [(r.query_date, r.days_to_departure, r.min_price) for r in got] == [
        ("2024-01-01", 28, 120.0), ("2024-01-01", -1, 99.5)
    ]
    assert all(r.origin == "ATL" and r.unique_count == 1 for r in got)


def test_reject_reasons_and_failed_fetches(spark):
    bodies = [BODY, None, '{"Quotes": [], "Carriers": []}', '{"message": "x"}', "oops", "",
              '{"Quotes": [{"MinPrice": 1}], "Carriers": []}', '{"Quotes": [], "Carriers": 3}',
              '{"Quotes": [{"Direct": true, "MinPrice": "abc"}], "Carriers": []}', "[1, 2]",
              '﻿{"Quotes": [], "Carriers": []}']
    parsed = frame(spark, bodies).transform(responses.scan_responses).transform(responses.parse_responses)
    got = {r.response_seq: (r.reject_reason, r.n_quotes) for r in parsed.collect()}
    assert 2 not in got
    assert got[1] == (None, 3)
    assert got[3] == (None, 0)
    assert got[4][0] == "no_quotes"
    assert got[5][0] == "not_json" and got[6][0] == "not_json"
    assert got[7][0] == "bad_quote"
    assert got[8][0] == "no_carriers"
    assert got[9][0] == "bad_quote"
    assert got[10][0] == "not_json" and got[11][0] == "not_json"


def test_carrier_lookup_first_match_null_name_and_missing(spark):
    quotes = frame(spark, [BODY]).transform(responses.scan_responses).transform(responses.parse_responses)
    got = quotes.transform(responses.explode_quotes).transform(responses.lookup_carrier).orderBy("quote_pos").collect()
    assert [r.carrier_name for r in got] == ["Alpha", None, "NULL"]


def test_repeated_landings_count_once(spark):
    df = frame(spark, [BODY]).unionByName(frame(spark, [BODY]))
    assert responses.messages_from_responses(df).count() == 2


def test_request_plan_uses_28_day_horizons(spark):
    routes = spark.createDataFrame([(0, "ATL", "LAX", "US", "USD", "en-US")],
                                   "route_rank int, origin string, destination string, market string, currency string, locale string")
    got = responses.plan_requests(routes, "2024-01-31").orderBy("months_offset").collect()
    assert [str(r.departure_date) for r in got] == ["2024-01-31", "2024-02-28"]
    assert got[1].path == "US/USD/en-US/ATL/LAX/2024-02-28"


def test_last_value_of_a_repeated_name_counts(spark):
    body = BODY.replace('"MinPrice": 120', '"MinPrice": 1, "MinPrice": 130').replace('"Carriers": [', '"Carriers": 5, "Carriers": [')
    got = responses.messages_from_responses(frame(spark, [body])).orderBy("quote_pos").collect()
    assert [r.min_price for r in got] == [130.0, 99.5]
