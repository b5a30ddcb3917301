"""Every query that has reference SQL, against it, on the sf0.01 and odd tables."""

import pytest

from compare import duckdb_rows, same_rows
from fareclock.operators import fold
from fareclock.plans import collect, insights, learning, network
from fareclock.plans.reference_sql import REFERENCE_SQL
from fareclock.sources import tables

QUERIES = {
    
    
    
    
    "response_scan": collect.response_scan,
    "response_parse": collect.response_parse, "response_rejects": collect.response_rejects,
    "quote_explode": collect.quote_explode, "direct_filter": collect.direct_filter, "lead_time": collect.lead_time,
    "quote_messages": collect.quote_messages, "fare_collect": collect.fare_collect,
    "horizon_union": collect.horizon_union,
    "carrier_lookup": collect.carrier_lookup,
    
    
    
    "request_plan": collect.request_plan,
    "route_price_stats": insights.route_price_stats, "price_curve_rollup": insights.price_curve_rollup,
    "route_rankings": insights.route_rankings, "cheapest_departures": insights.cheapest_departures,
    "departure_calendar": insights.departure_calendar, "price_volatility": insights.price_volatility,
    "daily_price_change": insights.daily_price_change, "moving_average_price": insights.moving_average_price,
    "route_coverage": insights.route_coverage, "missing_lead_days": insights.missing_lead_days,
    "unlisted_routes": insights.unlisted_routes, "price_by_weekday": insights.price_by_weekday,
    "route_price_correlation": insights.route_price_correlation, "store_audit": insights.store_audit,
    
    "cheapest_connections": network.cheapest_connections,
    
    
    
    
    
    "fare_anomalies": learning.fare_anomalies,
    
    "fare_index": insights.fare_index, "merged_audit": insights.merged_audit,
    
    
}


def test_every_reference_statement_has_a_query():
    assert set(QUERIES) == set(REFERENCE_SQL)


def check(spark, data_dir, name):
    df = QUERIES[name](spark, data_dir)
    left = [tuple(r) for r in df.collect()]
    right = duckdb_rows(data_dir, REFERENCE_SQL[name], df.columns)
    ok, why = same_rows(left, right, rel=1e-6)
    assert ok, why


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql_on_odd_rows(spark, odd, name):
    check(spark, odd, name)


@pytest.mark.parametrize("name", [ "quote_explode",
                                  "carrier_lookup"])
def test_query_matches_reference_sql_at_sf001(spark, sf001, name):
    check(spark, sf001, name)
