from fareclock.operators import analysis

# Made-up routes and stored fares for the tests.
ROUTES = [("TRD", "OSL", 0), ("TRD", "BOO", 1), ("TRD", "AES", 2), ("TRD", "KRS", 3), ("TRD", "SVG", 4)]
ROWS = [("TRD", "OSL", 7, 100.0, 9), ("TRD", "OSL", 7, 200.0, 1), ("TRD", "OSL", 14, 140.0, 1),
        ("TRD", "BOO", 7, 90.0, 1), ("TRD", "BOO", 14, 90.0, 1), ("TRD", "AES", 0, 10.0, 1),
        ("TRD", "AES", 1, 85.0, 1), ("TRD", "AES", 30, 80.0, 1), ("TRD", "AES", 31, 10.0, 1),
        ("TRD", "KRS", -1, 5.0, 1), ("TRD", "HAU", 7, 1.0, 1), ("BGO", "OSL", 7, 1.0, 1)]
TABLE = "query_date string, days_to_departure int, origin string, destination string, min_price float, unique_count int, cached_timestamp string"


def table(spark, rows):
    data = [(f"2024-01-{i % 28 + 1:02d}", d, o, t, p, c, None) for i, (o, t, d, p, c) in enumerate(rows)]
    return spark.createDataFrame(data, TABLE)


def routes(spark):
    return spark.createDataFrame(ROUTES, "origin string, destination string, route_rank int")


def report(spark, rows):
    _, winners, votes = analysis.recommend(table(spark, rows), routes(spark))
    return analysis.booking_report(votes).first(), winners


def test_plain_mean_and_route_order_tie_break(spark):
    row, winners = report(spark, ROWS)
    assert (row.best_day, row.total_rows) == (14, 7)
    best = {r.route_rank: r.best_day for r in winners.collect()}
    assert best == {0: 14, 1: 7, 2: 30}
    assert row.message == ("Based on 7 unique routes and dates collected,\n"
                           "the best day to buy a ticket before departure is: 14 days before.")


def test_more_votes_beat_first_route(spark):
    row, _ = report(spark, ROWS + [("TRD", "SVG", 7, 50.0, 1)])
    assert (row.best_day, row.total_rows) == (7, 8)


def test_no_votes_gives_not_found_row(spark):
    row, _ = report(spark, [("TRD", "KRS", -1, 5.0, 1)])
    assert row.best_day is None and row.total_rows is None
    assert row.message == "Failed to find the best day"
    _, _, votes = analysis.recommend(table(spark, [("TRD", "KRS", -1, 5.0, 1)]), routes(spark))
    assert analysis.best_day(votes).count() == 0
