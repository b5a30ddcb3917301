"""Reference SQL (DuckDB dialect) for the core results, stated directly from
the rules rather than from the Spark plans: it numbers each key's elements
with one window per key, which is exact but puts a whole key in one place,
so it serves as a check of the distributed fold on test-sized tables.

Tables are expected as views named after the landed tables.
"""

# Decoded topic messages: one per distinct seq whose value is a JSON object
# with typed fields (quoted numbers and missing or null required fields are
# rejected; cached_timestamp may be a string, null or absent).
_DECODED = """
decoded_raw AS (
  SELECT DISTINCT seq, record_value AS v FROM quote_topic
  WHERE record_value IS NOT NULL AND json_valid(record_value)
    AND NOT starts_with(record_value, chr(65279)) AND json_type(record_value) = 'OBJECT'
),
typed AS (
  SELECT seq, v,
    json_type(v, '$.query_date') AS tq, json_type(v, '$.days_to_departure') AS td,
    json_type(v, '$.origin') AS tor, json_type(v, '$.destination') AS tde,
    json_type(v, '$.min_price') AS tp, json_type(v, '$.unique_count') AS tu,
    json_type(v, '$.cached_timestamp') AS tc
  FROM decoded_raw
),
decoded AS (
  SELECT seq,
    json_extract_string(v, '$.query_date') AS query_date,
    CAST(json_extract(v, '$.days_to_departure') AS INTEGER) AS days_to_departure,
    json_extract_string(v, '$.origin') AS origin,
    json_extract_string(v, '$.destination') AS destination,
    CAST(json_extract(v, '$.min_price') AS DOUBLE) AS min_price,
    CAST(json_extract(v, '$.unique_count') AS INTEGER) AS unique_count,
    json_extract_string(v, '$.cached_timestamp') AS cached_timestamp
  FROM typed
  WHERE tq = 'VARCHAR' AND tor = 'VARCHAR' AND tde = 'VARCHAR'
    AND td IN ('BIGINT', 'UBIGINT') AND tu IN ('BIGINT', 'UBIGINT')
    AND tp IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND (tc IS NULL OR tc IN ('VARCHAR', 'NULL'))
    AND TRY_CAST(json_extract(v, '$.days_to_departure') AS INTEGER) IS NOT NULL
    AND TRY_CAST(json_extract(v, '$.unique_count') AS INTEGER) IS NOT NULL
)"""


def _fold(elements: str) -> str:
    return f"""
elements AS ({elements}),
numbered AS (
  SELECT *,
    row_number() OVER k AS rn,
    lag(ct) OVER k AS prev_ct,
    last_value(ct) OVER (k ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_ct
  FROM elements
  WINDOW k AS (PARTITION BY query_date, days_to_departure, origin, destination ORDER BY ord)
),
anchored AS (
  SELECT *, max(CASE WHEN rn = 1 OR ct IS NOT DISTINCT FROM prev_ct THEN rn END)
    OVER (PARTITION BY query_date, days_to_departure, origin, destination) AS arn
  FROM numbered
),
merged AS (
  SELECT query_date, days_to_departure, origin, destination,
    CAST(sum(CASE WHEN rn = arn THEN price * weight ELSE price END)
         / sum(CASE WHEN rn = arn THEN weight ELSE 1 END) AS FLOAT) AS min_price,
    CAST(sum(CASE WHEN rn = arn THEN weight ELSE 1 END) AS INTEGER) AS unique_count,
    any_value(last_ct) AS cached_timestamp,
    max(mark) AS last_seq
  FROM anchored WHERE rn >= arn
  GROUP BY query_date, days_to_departure, origin, destination
)"""


_MESSAGE_ELEMENTS = """
  SELECT query_date, days_to_departure, origin, destination, seq AS ord,
         min_price AS price, unique_count AS weight, cached_timestamp AS ct, seq AS mark
  FROM decoded"""

_STORED_ELEMENTS = """
  SELECT query_date, days_to_departure, origin, destination, -9223372036854775808 AS ord,
         CAST(min_price AS DOUBLE) AS price, unique_count AS weight, cached_timestamp AS ct,
         CAST(NULL AS BIGINT) AS mark
  FROM quote_store"""

# The analysis chain over ``merged`` for look-ahead days 1..30.
_ANALYSIS = """
scan AS (
  SELECT r.route_rank, m.* FROM merged m JOIN route_list r USING (origin, destination)
),
curve AS (
  SELECT route_rank, origin, destination, days_to_departure,
         avg(CAST(min_price AS DOUBLE)) AS avg_price, count(*) AS n_rows
  FROM scan WHERE days_to_departure BETWEEN 1 AND 30
  GROUP BY route_rank, origin, destination, days_to_departure
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY route_rank ORDER BY avg_price, days_to_departure) AS pick,
         sum(n_rows) OVER (PARTITION BY route_rank) AS route_rows
  FROM curve
),
winners AS (
  SELECT route_rank, origin, destination, days_to_departure AS best_day,
         avg_price AS best_avg_price, CAST(route_rows AS BIGINT) AS n_rows
  FROM ranked WHERE pick = 1
),
votes AS (
  SELECT best_day, count(*) AS votes, min(route_rank) AS first_rank, CAST(sum(n_rows) AS BIGINT) AS n_rows
  FROM winners GROUP BY best_day
),
elected AS (
  SELECT best_day, (SELECT CAST(sum(n_rows) AS BIGINT) FROM votes) AS total_rows
  FROM votes ORDER BY votes DESC, first_rank LIMIT 1
)"""

MESSAGE_DECODE_SQL = f"WITH {_DECODED}\nSELECT * FROM decoded"

QUOTE_FOLD_SQL = f"WITH {_DECODED},{_fold(_MESSAGE_ELEMENTS)}\nSELECT * FROM merged"

QUOTE_UPSERT_SQL = (
    f"WITH {_DECODED},{_fold(_STORED_ELEMENTS + ' UNION ALL ' + _MESSAGE_ELEMENTS)}\nSELECT * FROM merged"
)

_UPSERT_ANALYSIS = f"WITH {_DECODED},{_fold(_STORED_ELEMENTS + ' UNION ALL ' + _MESSAGE_ELEMENTS)},{_ANALYSIS}\n"

PRICE_CURVE_SQL = _UPSERT_ANALYSIS + "SELECT * FROM curve"

ROUTE_BEST_DAY_SQL = _UPSERT_ANALYSIS + "SELECT * FROM winners"

DAY_VOTES_SQL = _UPSERT_ANALYSIS + "SELECT * FROM votes"

BEST_DAY_SQL = _UPSERT_ANALYSIS + "SELECT * FROM elected"

_REPORT_SELECT = """
SELECT e.best_day, e.total_rows,
  CASE WHEN e.best_day IS NULL THEN 'Failed to find the best day'
       ELSE 'Based on ' || e.total_rows || ' unique routes and dates collected,' || chr(10)
            || 'the best day to buy a ticket before departure is: ' || e.best_day || ' days before.'
  END AS message
FROM (SELECT 1 AS one) d LEFT JOIN elected e ON TRUE"""

BOOKING_REPORT_SQL = _UPSERT_ANALYSIS + _REPORT_SELECT

def _strict_ts(text: str) -> str:
    """A strict yyyy-M-dTH:m:s text as a timestamp, else NULL (DuckDB)."""
    pattern = "'^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$'"
    part = [f"CAST(regexp_extract({text}, {pattern}, {i}) AS INTEGER)" for i in range(1, 7)]
    return (
        f"(CASE WHEN regexp_full_match(coalesce({text}, ''), {pattern}) AND {part[5]} < 60 AND {part[0]} >= 1 "
        f"THEN try(make_timestamp({', '.join(part)})) END)"
    )


def _lead(fetch: str, dep: str) -> str:
    return (
        f"coalesce(CAST(floor((epoch({_strict_ts(dep)}) - epoch({_strict_ts(fetch)}) + 86400) / 86400) AS INTEGER), -1)"
    )


_REAL_DATE = "(regexp_full_match(coalesce({d}, ''), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST({d} AS DATE) IS NOT NULL)"

# Responses: one row per response_seq, parsed and classified; then quotes.
_RESPONSES = """
resp AS (SELECT DISTINCT response_seq, poll_id, months_offset, origin, destination, fetched_at, body FROM fare_responses),
fetched AS (
  SELECT *, (json_valid(body) AND NOT starts_with(body, chr(65279))
             AND regexp_matches(body, '^[ \\t\\n\\r]*[{]')) AS is_obj
  FROM resp WHERE body IS NOT NULL
),
arrays AS (
  SELECT *,
    CASE WHEN is_obj THEN coalesce(json_type(body, '$.Quotes') = 'ARRAY', false) ELSE false END AS has_quotes,
    CASE WHEN is_obj THEN coalesce(json_type(body, '$.Carriers') = 'ARRAY', false) ELSE false END AS has_carriers
  FROM fetched
),
quote_idx AS (
  SELECT response_seq, body, unnest(range(CAST(json_array_length(body, '$.Quotes') AS BIGINT))) AS qi
  FROM arrays WHERE has_quotes AND has_carriers
),
quote_json AS (
  SELECT response_seq, CAST(qi AS INTEGER) AS quote_pos, json_extract(body, '$.Quotes[' || qi || ']') AS q
  FROM quote_idx
),
quote_typed AS (
  SELECT *,
    coalesce(json_type(q, '$.Direct') = 'BOOLEAN', false) AS direct_ok,
    json_type(q, '$.MinPrice') AS price_type,
    json_extract_string(q, '$.MinPrice') AS price_text
  FROM quote_json
),
quote_vals AS (
  SELECT *,
    CASE WHEN direct_ok THEN CAST(json_extract(q, '$.Direct') AS BOOLEAN) END AS direct,
    (coalesce(price_type IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false)
      OR (coalesce(price_type = 'VARCHAR', false)
          AND regexp_full_match(coalesce(price_text, ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))) AS price_ok
  FROM quote_typed
),
bad AS (
  SELECT response_seq, bool_or(NOT direct_ok OR (direct AND NOT price_ok)) AS bad FROM quote_vals GROUP BY response_seq
),
parsed AS (
  SELECT a.*,
    CASE WHEN NOT a.is_obj THEN 'not_json' WHEN NOT a.has_quotes THEN 'no_quotes'
         WHEN NOT a.has_carriers THEN 'no_carriers' WHEN coalesce(b.bad, false) THEN 'bad_quote' END AS reject_reason
  FROM arrays a LEFT JOIN bad b USING (response_seq)
),
quotes AS (
  SELECT v.response_seq, v.quote_pos, v.direct,
    CASE WHEN v.price_ok THEN CAST(v.price_text AS DOUBLE) END AS min_price,
    json_extract_string(v.q, '$.OutboundLeg.DepartureDate') AS departure_date,
    json_extract_string(v.q, '$.QuoteDateTime') AS quote_date_time,
    TRY_CAST(json_extract(v.q, '$.OutboundLeg.CarrierIds') AS BIGINT[]) AS carrier_ids,
    p.poll_id, p.months_offset, p.origin, p.destination, p.fetched_at, p.body
  FROM quote_vals v JOIN parsed p USING (response_seq)
  WHERE p.reject_reason IS NULL
),
msgs AS (
  SELECT response_seq, quote_pos, split_part(fetched_at, 'T', 1) AS query_date,
    """ + _lead("fetched_at", "departure_date") + """ AS days_to_departure,
    origin, destination, min_price, 1 AS unique_count, quote_date_time AS cached_timestamp, poll_id, months_offset
  FROM quotes WHERE direct
)"""

_WITH_RESPONSES = f"WITH {_RESPONSES}\n"

RESPONSE_SCAN_SQL = _WITH_RESPONSES + "SELECT response_seq, poll_id, months_offset, origin, destination, fetched_at, body FROM fetched"

RESPONSE_PARSE_SQL = _WITH_RESPONSES + """
SELECT response_seq,
  CASE WHEN reject_reason IS NULL THEN CAST(json_array_length(body, '$.Quotes') AS INTEGER) END AS n_quotes,
  CASE WHEN reject_reason IS NULL THEN CAST(json_array_length(body, '$.Carriers') AS INTEGER) END AS n_carriers,
  reject_reason
FROM parsed"""

RESPONSE_REJECTS_SQL = _WITH_RESPONSES + """
SELECT response_seq, poll_id, origin, destination, fetched_at, reject_reason, body FROM parsed WHERE reject_reason IS NOT NULL"""

QUOTE_EXPLODE_SQL = _WITH_RESPONSES + """
SELECT response_seq, quote_pos, direct, min_price, departure_date, quote_date_time, carrier_ids FROM quotes"""

DIRECT_FILTER_SQL = QUOTE_EXPLODE_SQL + " WHERE direct"

LEAD_TIME_SQL = _WITH_RESPONSES + f"""
SELECT response_seq, quote_pos, fetched_at, departure_date, {_lead("fetched_at", "departure_date")} AS days_to_departure
FROM quotes"""

QUOTE_MESSAGES_SQL = _WITH_RESPONSES + """
SELECT response_seq, quote_pos, query_date, days_to_departure, origin, destination, min_price, unique_count,
  cached_timestamp FROM msgs"""

HORIZON_UNION_SQL = _WITH_RESPONSES + """
SELECT response_seq, quote_pos, months_offset,
  row_number() OVER (ORDER BY poll_id, months_offset, response_seq, quote_pos) AS publish_order,
  query_date, days_to_departure, origin, destination, min_price, unique_count, cached_timestamp
FROM msgs"""

_CARRIERS = """,
carrier_idx AS (
  SELECT response_seq, body, unnest(range(CAST(json_array_length(body, '$.Carriers') AS BIGINT))) AS ci
  FROM parsed WHERE reject_reason IS NULL
),
carrier_vals AS (
  SELECT response_seq, ci, json_extract(body, '$.Carriers[' || ci || ']') AS c FROM carrier_idx
),
carrier_ids AS (
  SELECT response_seq, ci,
    CASE WHEN json_type(c, '$.CarrierId') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(c, '$.CarrierId') AS BIGINT) END AS cid,
    CASE WHEN json_type(c, '$.Name') = 'VARCHAR' THEN json_extract_string(c, '$.Name') END AS text_name,
    json_extract_string(c, '$.Name') AS name
  FROM carrier_vals
),
first_entry AS (
  SELECT response_seq, cid, name FROM (
    SELECT *, row_number() OVER (PARTITION BY response_seq, cid ORDER BY ci) AS k FROM carrier_ids WHERE cid IS NOT NULL
  ) WHERE k = 1
),
named AS (
  SELECT q.response_seq, q.quote_pos, q.direct, q.min_price, q.carrier_ids[1] AS carrier_id,
    CASE WHEN q.carrier_ids[1] IS NULL OR f.cid IS NULL THEN 'NULL' ELSE f.name END AS carrier_name
  FROM quotes q LEFT JOIN first_entry f ON f.response_seq = q.response_seq AND f.cid = q.carrier_ids[1]
)"""

CARRIER_LOOKUP_SQL = _WITH_RESPONSES + _CARRIERS + """
SELECT response_seq, quote_pos, carrier_id, carrier_name FROM named"""

CARRIER_QUOTES_SQL = _WITH_RESPONSES + _CARRIERS + """
SELECT carrier_name, count(*) AS n_quotes, min(min_price) AS low_price, avg(min_price) AS avg_price
FROM named WHERE direct GROUP BY carrier_name"""

CARRIER_CONFLICTS_SQL = _WITH_RESPONSES + _CARRIERS + """
SELECT response_seq, cid AS carrier_id, count(*) AS n_entries, count(DISTINCT text_name) AS n_names
FROM carrier_ids WHERE cid IS NOT NULL GROUP BY response_seq, cid HAVING count(*) >= 2"""

DIRECT_SHARE_SQL = _WITH_RESPONSES + """
SELECT origin, destination, months_offset, count(*) AS n_quotes, count(*) FILTER (WHERE direct) AS n_direct,
  count(*) FILTER (WHERE direct) / count(*) AS direct_share
FROM quotes GROUP BY origin, destination, months_offset"""

QUOTE_FRESHNESS_SQL = _WITH_RESPONSES + f""",
aged AS (
  SELECT *, CAST(floor((epoch({_strict_ts("fetched_at")}) - epoch({_strict_ts("quote_date_time")})) / 60) AS BIGINT) AS age
  FROM quotes WHERE direct
)
SELECT origin, destination, months_offset, count(*) AS n_quotes, count(age) AS n_aged,
  avg(age) AS avg_age_minutes, max(age) AS max_age_minutes
FROM aged GROUP BY origin, destination, months_offset"""

DEPARTURE_PARSE_AUDIT_SQL = _WITH_RESPONSES + f""",
marked AS (
  SELECT *, {_strict_ts("departure_date")} IS NOT NULL AS parses,
    {_lead("fetched_at", "departure_date")} AS days FROM quotes
)
SELECT origin, destination, count(*) AS n_quotes, count(*) FILTER (WHERE NOT parses) AS n_unparsed,
  count(*) FILTER (WHERE parses AND days <= 0) AS n_past
FROM marked GROUP BY origin, destination"""

_STATUS = """,
status AS (
  SELECT r.response_seq, r.poll_id, r.origin, r.destination, r.months_offset,
    r.body IS NULL AS failed,
    coalesce(p.reject_reason IS NOT NULL, false) AS rejected,
    coalesce(CASE WHEN p.reject_reason IS NULL THEN json_array_length(p.body, '$.Quotes') = 0 END, false) AS empty
  FROM resp r LEFT JOIN parsed p USING (response_seq)
)"""

FETCH_FAILURE_RATE_SQL = _WITH_RESPONSES + _STATUS + """
SELECT origin, destination, months_offset, count(*) AS n_responses, count(*) FILTER (WHERE failed) AS n_failed,
  count(*) FILTER (WHERE rejected) AS n_rejected, count(*) FILTER (WHERE empty) AS n_empty,
  (count(*) FILTER (WHERE failed) + count(*) FILTER (WHERE rejected)) / count(*) AS fail_share
FROM status GROUP BY origin, destination, months_offset"""

POLL_HEALTH_SQL = _WITH_RESPONSES + _STATUS + """
SELECT p.poll_id, p.finished_at IS NULL AS crashed,
  coalesce(s.n, 0) AS n_responses, coalesce(s.f, 0) AS n_failed, coalesce(s.r, 0) AS n_rejected
FROM fare_polls p LEFT JOIN (
  SELECT poll_id, count(*) AS n, count(*) FILTER (WHERE failed) AS f, count(*) FILTER (WHERE rejected) AS r
  FROM status GROUP BY poll_id
) s USING (poll_id)"""

POLL_COUNTS_SQL = _WITH_RESPONSES + """
SELECT p.poll_id, coalesce(m.n, 0) AS n_messages
FROM fare_polls p LEFT JOIN (SELECT poll_id, count(*) AS n FROM msgs GROUP BY poll_id) m USING (poll_id)"""

REQUEST_PLAN_SQL = """
SELECT route_rank, origin, destination, h AS months_offset,
  CAST(DATE '2025-04-01' + INTERVAL (28 * h) DAY AS DATE) AS departure_date,
  concat_ws('/', market, currency, locale, origin, destination,
            strftime(CAST(DATE '2025-04-01' + INTERVAL (28 * h) DAY AS DATE), '%Y-%m-%d')) AS path
FROM route_list, (SELECT unnest([0, 1]) AS h)"""

# Collected messages folded in collection order, then the report.
_COLLECTED_FOLD = _RESPONSES + "," + _fold("""
  SELECT query_date, days_to_departure, origin, destination, response_seq * 1048576 + quote_pos AS ord,
         min_price AS price, unique_count AS weight, cached_timestamp AS ct, response_seq * 1048576 + quote_pos AS mark
  FROM msgs""") + "," + _ANALYSIS

COLLECT_AND_REPORT_SQL = f"WITH {_COLLECTED_FOLD}\n" + _REPORT_SELECT

_UPSERT_CHAIN = f"WITH {_DECODED},{_fold(_STORED_ELEMENTS + ' UNION ALL ' + _MESSAGE_ELEMENTS)},{_ANALYSIS}"
_DAYS = "days_to_departure BETWEEN 1 AND 30"

ROUTE_SCAN_SQL = _UPSERT_CHAIN + """
SELECT route_rank, query_date, days_to_departure, origin, destination, min_price, unique_count, cached_timestamp FROM scan"""

ROUTE_PRICE_STATS_SQL = _UPSERT_CHAIN + f"""
SELECT route_rank, count(*) AS n_rows, min(CAST(min_price AS DOUBLE)) AS low_price, max(CAST(min_price AS DOUBLE)) AS high_price,
  avg(CAST(min_price AS DOUBLE)) AS avg_price, stddev_samp(CAST(min_price AS DOUBLE)) AS std_price,
  count(DISTINCT days_to_departure) AS n_days, count(DISTINCT query_date) AS n_dates
FROM scan WHERE {_DAYS} GROUP BY route_rank"""

PRICE_CURVE_ROLLUP_SQL = _UPSERT_CHAIN + f"""
SELECT CASE grouping(origin, destination, days_to_departure) WHEN 0 THEN 0 WHEN 2 THEN 1 WHEN 6 THEN 2 ELSE 3 END AS grouping_level,
  origin, destination, days_to_departure, avg(CAST(min_price AS DOUBLE)) AS avg_price, count(*) AS n_rows
FROM scan WHERE {_DAYS}
GROUP BY GROUPING SETS ((origin, destination, days_to_departure), (origin, days_to_departure), (days_to_departure), ())"""

ROUTE_RANKINGS_SQL = _UPSERT_CHAIN + """
SELECT route_rank, origin, destination, best_day, best_avg_price,
  CAST(rank() OVER (ORDER BY best_avg_price) AS INTEGER) AS price_rank FROM winners"""

_DEPARTURES = f""",
dated AS (
  SELECT *, CAST(query_date AS DATE) + days_to_departure AS departure_date
  FROM (SELECT * FROM scan WHERE days_to_departure >= 0 AND {_REAL_DATE.format(d="query_date")})
)"""

CHEAPEST_DEPARTURES_SQL = _UPSERT_CHAIN + _DEPARTURES + """
SELECT route_rank, CAST(date_rank AS INTEGER) AS date_rank, departure_date, lowest_price FROM (
  SELECT route_rank, departure_date, lowest_price,
    row_number() OVER (PARTITION BY route_rank ORDER BY lowest_price, departure_date) AS date_rank
  FROM (SELECT route_rank, departure_date, min(min_price) AS lowest_price FROM dated GROUP BY route_rank, departure_date)
) WHERE date_rank <= 5"""

DEPARTURE_CALENDAR_SQL = _UPSERT_CHAIN + _DEPARTURES + """
SELECT route_rank, departure_date, min(min_price) AS lowest_price,
  CAST(arg_min(days_to_departure, (min_price, -days_to_departure)) AS INTEGER) AS lead_day, count(*) AS n_rows
FROM dated GROUP BY route_rank, departure_date"""

PRICE_VOLATILITY_SQL = _UPSERT_CHAIN + f"""
SELECT route_rank, days_to_departure, count(*) AS n_rows, avg(CAST(min_price AS DOUBLE)) AS avg_price,
  stddev_samp(CAST(min_price AS DOUBLE)) AS std_price,
  stddev_samp(CAST(min_price AS DOUBLE)) / avg(CAST(min_price AS DOUBLE)) AS cv
FROM scan WHERE {_DAYS} GROUP BY route_rank, days_to_departure HAVING count(*) >= 2"""

_DAILY = f""",
daily AS (
  SELECT route_rank, query_date, avg(CAST(min_price AS DOUBLE)) AS avg_price,
    sum(CAST(min_price AS DOUBLE)) AS s, count(*) AS n
  FROM scan WHERE {_DAYS} GROUP BY route_rank, query_date
)"""

DAILY_PRICE_CHANGE_SQL = _UPSERT_CHAIN + _DAILY + """
SELECT route_rank, query_date, avg_price,
  lag(query_date) OVER w AS prev_query_date, avg_price - lag(avg_price) OVER w AS price_change
FROM daily WINDOW w AS (PARTITION BY route_rank ORDER BY query_date)"""

MOVING_AVERAGE_PRICE_SQL = _UPSERT_CHAIN + _DAILY + f"""
SELECT route_rank, query_date, sum(s) OVER w / sum(n) OVER w AS avg_price_7d, CAST(sum(n) OVER w AS BIGINT) AS n_rows_7d
FROM (SELECT *, CAST(query_date AS DATE) AS d FROM daily WHERE {_REAL_DATE.format(d="query_date")})
WINDOW w AS (PARTITION BY route_rank ORDER BY d RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)"""

ROUTE_COVERAGE_SQL = _UPSERT_CHAIN + """
SELECT r.route_rank, coalesce(s.n_rows, 0) AS n_rows, coalesce(s.n_dates, 0) AS n_dates, coalesce(s.n_days, 0) AS n_days,
  s.first_query_date, s.last_query_date
FROM route_list r LEFT JOIN (
  SELECT route_rank, count(*) AS n_rows, count(DISTINCT query_date) AS n_dates, count(DISTINCT days_to_departure) AS n_days,
    min(query_date) AS first_query_date, max(query_date) AS last_query_date
  FROM scan GROUP BY route_rank
) s USING (route_rank)"""

MISSING_LEAD_DAYS_SQL = _UPSERT_CHAIN + f"""
SELECT r.route_rank, d.days_to_departure
FROM route_list r, (SELECT CAST(unnest(range(1, 31)) AS INTEGER) AS days_to_departure) d
WHERE NOT EXISTS (SELECT 1 FROM scan s WHERE s.route_rank = r.route_rank AND s.days_to_departure = d.days_to_departure)"""

UNLISTED_ROUTES_SQL = _UPSERT_CHAIN + """
SELECT origin, destination, count(*) AS n_rows, count(DISTINCT query_date) AS n_dates
FROM merged m WHERE NOT EXISTS (SELECT 1 FROM route_list r WHERE r.origin = m.origin AND r.destination = m.destination)
GROUP BY origin, destination"""

PRICE_BY_WEEKDAY_SQL = _UPSERT_CHAIN + f"""
SELECT route_rank, CAST(isodow(CAST(query_date AS DATE) + days_to_departure) AS INTEGER) AS departure_weekday,
  avg(CAST(min_price AS DOUBLE)) AS avg_price, count(*) AS n_rows
FROM (SELECT * FROM scan WHERE {_DAYS} AND {_REAL_DATE.format(d="query_date")})
GROUP BY route_rank, departure_weekday"""

ROUTE_PRICE_CORRELATION_SQL = _UPSERT_CHAIN + _DAILY + """
SELECT a.route_rank AS route_rank_a, b.route_rank AS route_rank_b, count(*) AS n_dates,
  CASE WHEN min(a.avg_price) = max(a.avg_price) OR min(b.avg_price) = max(b.avg_price) THEN NULL
       ELSE corr(a.avg_price, b.avg_price) END AS price_corr
FROM daily a JOIN daily b ON a.query_date = b.query_date AND a.route_rank < b.route_rank
GROUP BY a.route_rank, b.route_rank HAVING count(*) >= 10"""

def _audit(source: str) -> str:
    return """
s AS (
  SELECT q.*, EXISTS (SELECT 1 FROM route_list r WHERE r.origin = q.origin AND r.destination = q.destination) AS listed
  FROM """ + source + """ q
)
SELECT * FROM (
  SELECT 'unlisted_route' AS rule_name, count(*) FILTER (WHERE NOT listed) AS n_rows FROM s
  UNION ALL SELECT 'unparsed_lead', count(*) FILTER (WHERE days_to_departure = -1) FROM s
  UNION ALL SELECT 'past_lead', count(*) FILTER (WHERE days_to_departure = 0 OR days_to_departure < -1) FROM s
  UNION ALL SELECT 'null_cached_timestamp', count(*) FILTER (WHERE cached_timestamp IS NULL) FROM s
  UNION ALL SELECT 'bad_count', count(*) FILTER (WHERE unique_count < 1) FROM s
  UNION ALL SELECT 'bad_price', count(*) FILTER (WHERE min_price IS NULL OR isnan(min_price) OR min_price <= 0) FROM s
  UNION ALL SELECT 'bad_query_date', count(*) FILTER (WHERE NOT """ + _REAL_DATE.format(d="query_date") + """) FROM s
)"""


STORE_AUDIT_SQL = "WITH " + _audit("quote_store")

MERGED_AUDIT_SQL = _UPSERT_CHAIN + "," + _audit("merged")


def _by(col: str, source: str) -> str:
    """The recommendation rule repeated per value of ``col`` of ``source``."""
    return f""",
g_curve AS (
  SELECT {col} AS g, route_rank, days_to_departure, avg(CAST(min_price AS DOUBLE)) AS avg_price, count(*) AS n_rows
  FROM {source} GROUP BY g, route_rank, days_to_departure
),
g_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY g, route_rank ORDER BY avg_price, days_to_departure) AS pick,
    sum(n_rows) OVER (PARTITION BY g, route_rank) AS route_rows FROM g_curve
),
g_votes AS (
  SELECT g, days_to_departure AS best_day, count(*) AS votes, min(route_rank) AS first_rank, sum(route_rows) AS n_rows
  FROM g_ranked WHERE pick = 1 GROUP BY g, days_to_departure
),
g_best AS (
  SELECT g, best_day, CAST(sum(n_rows) OVER (PARTITION BY g) AS BIGINT) AS total_rows,
    row_number() OVER (PARTITION BY g ORDER BY votes DESC, first_rank) AS k
  FROM g_votes
)"""


BEST_DAY_BY_ORIGIN_SQL = _UPSERT_CHAIN + _by("origin", f"(SELECT * FROM scan WHERE {_DAYS})") + """
SELECT g AS origin, best_day, total_rows FROM g_best WHERE k = 1"""

BEST_DAY_BY_MONTH_SQL = _UPSERT_CHAIN + _by("substr(query_date, 1, 7)", f"(SELECT * FROM scan WHERE {_DAYS})") + """
SELECT g AS query_month, best_day, total_rows FROM g_best WHERE k = 1"""

BEST_DAY_SWEEP_SQL = _UPSERT_CHAIN + _by(
    "timeframe",
    "(SELECT * FROM scan, (SELECT unnest([7, 14, 30, 60]) AS timeframe) t "
    "WHERE days_to_departure BETWEEN 1 AND timeframe)",
) + """
SELECT CAST(g AS INTEGER) AS timeframe, best_day, total_rows FROM g_best WHERE k = 1"""

CHEAPEST_CONNECTIONS_SQL = _UPSERT_CHAIN + f""",
edges AS (
  SELECT origin, destination, min(m) AS w FROM (
    SELECT origin, destination, days_to_departure, avg(CAST(min_price AS DOUBLE)) AS m
    FROM merged WHERE {_DAYS} GROUP BY origin, destination, days_to_departure
  ) GROUP BY origin, destination
),
paths AS (
  SELECT origin AS a, destination AS z, w AS total, 1 AS legs FROM edges WHERE origin <> destination
  UNION ALL
  SELECT e1.origin, e2.destination, e1.w + e2.w, 2 FROM edges e1 JOIN edges e2 ON e1.destination = e2.origin
  WHERE e1.origin <> e1.destination AND e2.origin <> e2.destination AND e1.origin <> e2.destination
  UNION ALL
  SELECT e1.origin, e3.destination, e1.w + e2.w + e3.w, 3
  FROM edges e1 JOIN edges e2 ON e1.destination = e2.origin JOIN edges e3 ON e2.destination = e3.origin
  WHERE e1.origin <> e1.destination AND e2.origin <> e2.destination AND e3.origin <> e3.destination
    AND e1.origin <> e2.destination AND e1.origin <> e3.destination AND e1.destination <> e3.destination
)
SELECT a AS origin, z AS destination, arg_min(total, (total, legs)) AS total_price,
  CAST(arg_min(legs, (total, legs)) AS INTEGER) AS legs
FROM paths GROUP BY a, z"""

# Producer times as zone-free UTC timestamps, so results do not depend on the
# SQL session's time zone.
_UTC = "timezone('UTC', produced_at)"

_TOPIC_ROWS = f"topic_rows AS (SELECT DISTINCT seq, record_key, record_value, {_UTC} AS produced_at FROM quote_topic)"

TOPIC_REPLAYS_SQL = "SELECT seq, count(*) AS copies FROM quote_topic GROUP BY seq HAVING count(*) >= 2"

KEY_OVERLAP_SQL = f"""WITH {_DECODED},
s AS (SELECT DISTINCT query_date, days_to_departure, origin, destination FROM quote_store),
m AS (SELECT DISTINCT query_date, days_to_departure, origin, destination FROM decoded)
SELECT (SELECT count(*) FROM (SELECT * FROM s EXCEPT SELECT * FROM m)) AS n_store_only,
       (SELECT count(*) FROM (SELECT * FROM m EXCEPT SELECT * FROM s)) AS n_topic_only,
       (SELECT count(*) FROM (SELECT * FROM s INTERSECT SELECT * FROM m)) AS n_both"""

QUOTE_LOOKUP_SQL = f"""WITH {_DECODED}
SELECT d.seq, d.query_date, d.days_to_departure, d.origin, d.destination, d.min_price,
  q.min_price AS stored_min_price, q.unique_count AS stored_unique_count, q.cached_timestamp AS stored_cached_timestamp
FROM decoded d LEFT JOIN quote_store q USING (query_date, days_to_departure, origin, destination)"""

FOLD_OUTCOMES_SQL = f"WITH {_DECODED},{_fold(_STORED_ELEMENTS + ' UNION ALL ' + _MESSAGE_ELEMENTS)}" + """
SELECT CAST(ord AS BIGINT) AS seq,
  CASE WHEN rn = 1 THEN 'insert' WHEN ct IS NOT DISTINCT FROM prev_ct THEN 'reset' ELSE 'blend' END AS outcome
FROM numbered WHERE mark IS NOT NULL"""

LATE_MESSAGES_SQL = f"""WITH {_TOPIC_ROWS},
marked AS (
  SELECT seq, produced_at,
    max(produced_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
  FROM topic_rows
)
SELECT seq, produced_at, CAST(floor((epoch_us(high) - epoch_us(produced_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM marked WHERE epoch_us(high) - epoch_us(produced_at) > 3600000000"""

_DECODED_AT = f"""WITH {_DECODED},
dat AS (SELECT d.*, t.produced_at FROM decoded d
        JOIN (SELECT DISTINCT seq, timezone('UTC', produced_at) AS produced_at FROM quote_topic) t USING (seq))"""

IDLE_KEYS_SQL = _DECODED_AT + """
SELECT query_date, days_to_departure, origin, destination, max(produced_at) AS last_produced_at
FROM dat GROUP BY query_date, days_to_departure, origin, destination
HAVING max(produced_at) < (SELECT max(produced_at) FROM dat) - INTERVAL 7 DAY"""

POLL_SESSIONS_SQL = _DECODED_AT + """,
gaps AS (
  SELECT *, CASE WHEN lag(produced_at) OVER w IS NULL
                   OR produced_at - lag(produced_at) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS opens
  FROM dat WINDOW w AS (PARTITION BY origin, destination ORDER BY produced_at)
),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY origin, destination ORDER BY produced_at ROWS UNBOUNDED PRECEDING) AS sid FROM gaps
)
SELECT origin, destination, min(produced_at) AS session_start, max(produced_at) + INTERVAL 30 MINUTE AS session_end,
  count(*) AS n_messages
FROM numbered GROUP BY origin, destination, sid"""

PRICE_DROP_ALERTS_SQL = f"""WITH {_DECODED},
dated AS (
  SELECT *, CAST(query_date AS DATE) + days_to_departure AS departure_date
  FROM decoded WHERE days_to_departure >= 0 AND {_REAL_DATE.format(d="query_date")}
),
prev AS (
  SELECT *, lag(min_price) OVER (PARTITION BY origin, destination, departure_date ORDER BY seq) AS prev_price FROM dated
)
SELECT seq, origin, destination, departure_date, prev_price, min_price, 1 - min_price / prev_price AS drop_share
FROM prev WHERE prev_price IS NOT NULL AND min_price <= 0.8 * prev_price"""

MESSAGE_STREAM_SQL = f"SELECT seq, record_key, record_value, {_UTC} AS produced_at FROM quote_topic"

STREAM_DEDUP_SQL = f"WITH {_TOPIC_ROWS} SELECT seq, record_key, record_value, produced_at FROM topic_rows"

STREAM_ROUTE_TOTALS_SQL = f"""WITH {_DECODED}
SELECT origin, destination, count(*) AS n_messages, avg(min_price) AS avg_price, min(min_price) AS low_price,
  max(seq) AS last_seq FROM decoded GROUP BY origin, destination"""

STREAM_WINDOW_COUNTS_SQL = f"""WITH {_DECODED}, {_TOPIC_ROWS}
SELECT date_trunc('hour', t.produced_at) AS window_start, count(*) AS n_records, count(d.seq) AS n_valid
FROM topic_rows t LEFT JOIN decoded d USING (seq) GROUP BY window_start"""

STREAM_SLIDING_MEAN_SQL = _DECODED_AT + """
SELECT r.route_rank, date_trunc('hour', d.produced_at) - INTERVAL (h) HOUR AS window_start,
  count(*) AS n_messages, avg(d.min_price) AS avg_price
FROM dat d JOIN route_list r USING (origin, destination), (SELECT unnest(range(24)) AS h) hs
GROUP BY r.route_rank, window_start"""


MESSAGE_REJECTS_SQL = """
WITH t AS (SELECT DISTINCT seq, timezone('UTC', produced_at) AS produced_at, record_value FROM quote_topic),
shaped AS (
  SELECT *, coalesce(CASE WHEN json_valid(record_value) AND NOT starts_with(record_value, chr(65279))
                     THEN json_type(record_value) = 'OBJECT' END, false) AS is_obj FROM t
),
typed AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(record_value, '$.query_date') END AS tq,
    CASE WHEN is_obj THEN json_type(record_value, '$.days_to_departure') END AS td,
    CASE WHEN is_obj THEN json_type(record_value, '$.origin') END AS tor,
    CASE WHEN is_obj THEN json_type(record_value, '$.destination') END AS tde,
    CASE WHEN is_obj THEN json_type(record_value, '$.min_price') END AS tp,
    CASE WHEN is_obj THEN json_type(record_value, '$.unique_count') END AS tu,
    CASE WHEN is_obj THEN json_type(record_value, '$.cached_timestamp') END AS tc,
    CASE WHEN is_obj THEN TRY_CAST(json_extract(record_value, '$.days_to_departure') AS INTEGER) END AS dv,
    CASE WHEN is_obj THEN TRY_CAST(json_extract(record_value, '$.unique_count') AS INTEGER) END AS uv
  FROM shaped
),
reasoned AS (
  SELECT seq, produced_at, record_value,
    CASE WHEN record_value IS NULL THEN 'null_value'
         WHEN NOT is_obj THEN 'not_json'
         WHEN coalesce(tq, 'NULL') = 'NULL' OR coalesce(td, 'NULL') = 'NULL' OR coalesce(tor, 'NULL') = 'NULL'
           OR coalesce(tde, 'NULL') = 'NULL' OR coalesce(tp, 'NULL') = 'NULL' OR coalesce(tu, 'NULL') = 'NULL'
           THEN 'missing_field'
         WHEN NOT (tq = 'VARCHAR' AND tor = 'VARCHAR' AND tde = 'VARCHAR'
                   AND td IN ('BIGINT', 'UBIGINT') AND dv IS NOT NULL AND tu IN ('BIGINT', 'UBIGINT') AND uv IS NOT NULL
                   AND tp IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND (tc IS NULL OR tc IN ('VARCHAR', 'NULL')))
           THEN 'bad_type' END AS reason
  FROM typed
)
SELECT seq, produced_at, reason, record_value FROM reasoned WHERE reason IS NOT NULL"""

FARE_ANOMALIES_SQL = f"""WITH {_DECODED},
listed AS (
  SELECT d.*, r.route_rank FROM decoded d JOIN route_list r USING (origin, destination)
  WHERE d.days_to_departure BETWEEN 1 AND 30
),
med AS (SELECT route_rank, days_to_departure, median(min_price) AS median_price FROM listed GROUP BY ALL),
dev AS (SELECT l.*, m.median_price, abs(l.min_price - m.median_price) AS dv FROM listed l JOIN med m USING (route_rank, days_to_departure)),
mad AS (SELECT route_rank, days_to_departure, median(dv) AS mad FROM dev GROUP BY ALL)
SELECT seq, route_rank, days_to_departure, min_price, median_price, mad, dv / mad AS score
FROM dev JOIN mad USING (route_rank, days_to_departure)
WHERE mad > 0 AND dv / mad > 5"""


REJECT_SUMMARY_SQL = (
    "WITH rejects AS (" + MESSAGE_REJECTS_SQL.strip() + "),\n" + _RESPONSES + """
SELECT source, reason, count(*) AS n_rejected FROM (
  SELECT 'quote_topic' AS source, reason FROM rejects
  UNION ALL SELECT 'fare_responses', reject_reason FROM parsed WHERE reject_reason IS NOT NULL
) GROUP BY source, reason"""
)

BEST_DAY_BY_WEEKDAY_SQL = _UPSERT_CHAIN + _by(
    "CAST(isodow(CAST(query_date AS DATE) + days_to_departure) AS INTEGER)",
    f"(SELECT * FROM scan WHERE {_DAYS} AND {_REAL_DATE.format(d='query_date')})",
) + """
SELECT g AS departure_weekday, best_day, total_rows FROM g_best WHERE k = 1"""

FARE_INDEX_SQL = _UPSERT_CHAIN + f"""
SELECT query_date, avg(CAST(min_price AS DOUBLE)) AS avg_price, count(*) AS n_rows, count(DISTINCT route_rank) AS n_routes
FROM scan WHERE {_DAYS} GROUP BY query_date"""


# Every reference statement, by the query it checks. Jobs that write and
# read back, and streams run to completion, share their batch statement.

QUOTE_HISTORY_SQL = f"WITH {_DECODED},{_fold(_STORED_ELEMENTS + ' UNION ALL ' + _MESSAGE_ELEMENTS)}," + """
states AS (
  SELECT *, max(CASE WHEN rn = 1 OR ct IS NOT DISTINCT FROM prev_ct THEN rn END) OVER (k ROWS UNBOUNDED PRECEDING) AS since,
    lead(mark) OVER k AS next_seq
  FROM numbered
  WINDOW k AS (PARTITION BY query_date, days_to_departure, origin, destination ORDER BY ord)
)
SELECT s.mark AS seq, s.query_date, s.days_to_departure, s.origin, s.destination,
  CAST(sum(CASE WHEN e.rn = s.since THEN e.price * e.weight ELSE e.price END)
       / sum(CASE WHEN e.rn = s.since THEN e.weight ELSE 1 END) AS FLOAT) AS min_price,
  CAST(sum(CASE WHEN e.rn = s.since THEN e.weight ELSE 1 END) AS INTEGER) AS unique_count,
  any_value(s.ct) AS cached_timestamp, any_value(s.next_seq) AS next_seq
FROM states s JOIN states e ON e.query_date = s.query_date AND e.days_to_departure = s.days_to_departure
  AND e.origin = s.origin AND e.destination = s.destination AND e.rn BETWEEN s.since AND s.rn
WHERE s.mark IS NOT NULL GROUP BY ALL"""

QUOTE_BACKFILL_SQL = f"WITH {_RESPONSES},\ninside AS (SELECT * FROM msgs WHERE {_REAL_DATE.format(d='query_date')} AND query_date BETWEEN '2025-03-01' AND '2025-03-31')," + _fold("""
  SELECT query_date, days_to_departure, origin, destination, response_seq * 1048576 + quote_pos AS ord,
         min_price AS price, unique_count AS weight, cached_timestamp AS ct, 0 AS mark FROM inside""") + """
SELECT * EXCLUDE last_seq FROM merged
UNION ALL SELECT * FROM quote_store WHERE query_date NOT IN (SELECT query_date FROM inside)"""

MESSAGE_LINEAGE_SQL = f"WITH {_DECODED},\n{_RESPONSES}," + """
times AS (SELECT seq, any_value(produced_at) AS produced_at FROM quote_topic GROUP BY seq),
cycles AS (
  SELECT DISTINCT p.poll_id, p.started_at, m.origin, m.destination
  FROM fare_polls p JOIN msgs m USING (poll_id) WHERE p.finished_at IS NOT NULL
),
found AS (
  SELECT d.seq, t.produced_at, max((c.started_at, c.poll_id)) AS c
  FROM decoded d JOIN times t USING (seq)
  LEFT JOIN cycles c ON c.origin = d.origin AND c.destination = d.destination AND c.started_at <= t.produced_at
  GROUP BY ALL
)
SELECT seq, c[2] AS poll_id, CAST(floor((epoch_us(produced_at) - epoch_us(c[1])) / 1000000) AS BIGINT) AS delay_seconds FROM found"""

_DATED_ROWS = _UPSERT_CHAIN + f""",
dated AS (
  SELECT route_rank, days_to_departure AS d, CAST(min_price AS DOUBLE) AS price, CAST(query_date AS DATE) AS q,
    substr(query_date, 1, 7) AS month FROM scan WHERE {_DAYS} AND {_REAL_DATE.format(d='query_date')}
)"""

ADVICE_BACKTEST_SQL = _DATED_ROWS + """,
months AS (SELECT DISTINCT month AS m FROM dated),
days AS (SELECT m, route_rank, d, avg(price) AS p FROM dated JOIN months ON month < m GROUP BY ALL),
won AS (SELECT m, route_rank, arg_min(d, (p, d)) AS d FROM days GROUP BY ALL),
voted AS (SELECT m, d, count(*) AS n, min(route_rank) AS first FROM won GROUP BY ALL),
advice AS (SELECT m, arg_min(d, (-n, first)) AS best_day FROM voted GROUP BY m),
flights AS (
  SELECT m, best_day, max(price) FILTER (d = best_day) AS paid, avg(price) FILTER (d <> best_day) AS usual
  FROM dated JOIN advice ON m = month GROUP BY m, best_day, route_rank, q + CAST(d AS INTEGER)
)
SELECT m AS query_month, best_day, count(*) AS n_flights, avg(paid / usual) AS cost_ratio
FROM flights WHERE paid IS NOT NULL AND usual > 0 GROUP BY ALL"""

BOOKING_PLAN_SQL = _DATED_ROWS + """,
past AS (SELECT *, q + CAST(d AS INTEGER) AS departs FROM dated WHERE q <= DATE '2025-05-15' AND price > 0 AND isfinite(price)),
costs AS (SELECT route_rank, d, avg(price) AS p FROM past GROUP BY ALL),
flights AS (SELECT route_rank, departs, arg_max(price, q) AS price, arg_max(d, q) AS d FROM past WHERE departs > DATE '2025-05-15' GROUP BY ALL),
buys AS (
  SELECT f.route_rank, departs, arg_min(c.d, (c.p, c.d)) AS buy_lead, min(c.p) AS p
  FROM flights f JOIN costs c ON c.route_rank = f.route_rank AND c.d <= departs - DATE '2025-05-15' GROUP BY ALL
)
SELECT route_rank, departs AS departure_date, CAST(f.price AS FLOAT) AS current_price, buy_lead,
  departs - CAST(buy_lead AS INTEGER) AS buy_on, f.price * b.p / c.p AS expected_price
FROM flights f LEFT JOIN buys b USING (route_rank, departs) JOIN costs c USING (route_rank, d)"""

ROUTE_LEAD_DAY_TREND_SQL = _DATED_ROWS + """,
weekly AS (SELECT route_rank, CAST(date_trunc('week', q) AS DATE) AS w, d, avg(price) AS p FROM dated GROUP BY ALL),
best AS (SELECT route_rank, w, arg_min(d, (p, d)) AS b FROM weekly GROUP BY ALL)
SELECT c.route_rank, c.w AS week_start, c.d AS days_to_departure, c.p AS avg_price,
  CASE WHEN o.p <> 0 THEN c.p / o.p END AS price_ratio, n.b AS best_day, n.b - l.b AS best_day_shift
FROM weekly c JOIN best n USING (route_rank, w)
LEFT JOIN weekly o ON o.route_rank = c.route_rank AND o.w = c.w - 7 AND o.d = c.d
LEFT JOIN best l ON l.route_rank = c.route_rank AND l.w = c.w - 7"""


REFERENCE_SQL = {
    "response_scan": RESPONSE_SCAN_SQL,
    "response_parse": RESPONSE_PARSE_SQL,
    "response_rejects": RESPONSE_REJECTS_SQL,
    "quote_explode": QUOTE_EXPLODE_SQL,
    "direct_filter": DIRECT_FILTER_SQL,
    "lead_time": LEAD_TIME_SQL,
    "quote_messages": QUOTE_MESSAGES_SQL,
    "fare_collect": QUOTE_MESSAGES_SQL,
    "horizon_union": HORIZON_UNION_SQL,
    "carrier_lookup": CARRIER_LOOKUP_SQL,
    "request_plan": REQUEST_PLAN_SQL,
    "route_price_stats": ROUTE_PRICE_STATS_SQL,
    "price_curve_rollup": PRICE_CURVE_ROLLUP_SQL,
    "route_rankings": ROUTE_RANKINGS_SQL,
    "cheapest_departures": CHEAPEST_DEPARTURES_SQL,
    "departure_calendar": DEPARTURE_CALENDAR_SQL,
    "price_volatility": PRICE_VOLATILITY_SQL,
    "daily_price_change": DAILY_PRICE_CHANGE_SQL,
    "moving_average_price": MOVING_AVERAGE_PRICE_SQL,
    "route_coverage": ROUTE_COVERAGE_SQL,
    "missing_lead_days": MISSING_LEAD_DAYS_SQL,
    "unlisted_routes": UNLISTED_ROUTES_SQL,
    "price_by_weekday": PRICE_BY_WEEKDAY_SQL,
    "route_price_correlation": ROUTE_PRICE_CORRELATION_SQL,
    "store_audit": STORE_AUDIT_SQL,
    "cheapest_connections": CHEAPEST_CONNECTIONS_SQL,
    "fare_anomalies": FARE_ANOMALIES_SQL,
    "fare_index": FARE_INDEX_SQL,
    "merged_audit": MERGED_AUDIT_SQL,
}
