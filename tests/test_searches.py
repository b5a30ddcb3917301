"""Unanswered searches over several batches and restarts, on made-up logs."""

import datetime as dt

from fareclock import schemas
from fareclock.streaming.searches import SEARCH_LOG, UNANSWERED, start_search_watch

START = dt.datetime(2025, 3, 3, 10, 0, 0)


def test_searches_without_an_answer_are_reported_once(spark, scratch):
    landed = [0]

    def watch(searches, responses):
        """Land both lists as files of their own and process them."""
        landed[0] += 1
        rows = [(i, "KRN-ap", "ONY-ap", 0, at) for i, at in searches]
        spark.createDataFrame(rows, SEARCH_LOG).coalesce(1).write.parquet(f"{scratch}/searches/{landed[0]}")
        rows = [(1, i, 0, "KRN-ap", "ONY-ap", at, body) for i, at, body in responses]
        spark.createDataFrame(rows, schemas.FARE_RESPONSES).coalesce(1).write.parquet(f"{scratch}/responses/{landed[0]}")
        start_search_watch(
            spark.readStream.schema(SEARCH_LOG).parquet(f"{scratch}/searches/*"),
            spark.readStream.schema(schemas.FARE_RESPONSES).parquet(f"{scratch}/responses/*"),
            f"{scratch}/out", f"{scratch}/checkpoint", bounded=True).awaitTermination()
        return sorted((r.poll_id, r.reason) for r in spark.read.schema(UNANSWERED).parquet(f"{scratch}/out").collect())

    at = "2025-03-03T10:{}".format
    first = watch(
        [(i, START) for i in range(1, 9)] + [(1, START), (9, None)],
        [(1, at("10:00"), "not JSON"), (2, at("10:01"), "{}"), (3, at("01:00"), None), (4, at("01:00"), None), (4, at("02:00"), ""),
         (5, "soon", "{}"), (6, at("11:00"), "{}"), (6, at("09:00"), "{}"), (9, at("01:00"), "{}"), (20, at("21:00"), "{}")])
    assert first == [(9, "missing")]  # without a start time, its time is over at once
    # An answer in time may land late, as may the search that an early response waits for.
    later = START + dt.timedelta(minutes=20)
    assert watch([(20, later), (21, later)], [(7, at("05:00"), "{}")]) == first
    end = [(None, START + dt.timedelta(days=1))]
    expected = [(2, "missing"), (3, "failed"), (5, "missing"), (8, "missing"), (9, "missing"), (21, "missing")]
    assert watch(end, []) == expected
    # What lands again after the report doesn't bring a second one.
    assert watch([(2, START), (8, START)], [(3, at("01:00"), None)]) == expected
    assert watch([(None, START + dt.timedelta(days=9))], []) == expected


def test_searches_of_a_cycle_share_one_entry(spark, scratch):
    """A cycle made up for the test, with 300 searches; every third one is answered, in two batches."""
    searches = [(1, "KRN-ap", f"D{i}", i % 2, START) for i in range(300)]
    spark.createDataFrame(searches, SEARCH_LOG).write.parquet(f"{scratch}/searches/1")

    def watch(answered):
        rows = [(i, 1, i % 2, "KRN-ap", f"D{i}", "2025-03-03T10:01:00", "{}") for i in answered]
        spark.createDataFrame(rows, schemas.FARE_RESPONSES).write.parquet(f"{scratch}/responses/{len(rows)}")
        query = start_search_watch(
            spark.readStream.schema(SEARCH_LOG).parquet(f"{scratch}/searches/*"),
            spark.readStream.schema(schemas.FARE_RESPONSES).parquet(f"{scratch}/responses/*"),
            f"{scratch}/out", f"{scratch}/checkpoint", bounded=True)
        query.awaitTermination()
        return max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"])

    assert watch(range(0, 150, 3)) == 1
    assert watch(range(150, 303, 3)) == 1
    spark.createDataFrame([(None, None, None, None, START + dt.timedelta(days=1))], SEARCH_LOG).write.parquet(f"{scratch}/searches/2")
    watch([])
    found = sorted(int(r.destination[1:]) for r in spark.read.schema(UNANSWERED).parquet(f"{scratch}/out").collect())
    assert found == [i for i in range(300) if i % 3]
