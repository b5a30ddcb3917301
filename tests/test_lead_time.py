import pytest
from pyspark.sql import functions as F

from fareclock.functions.timeparse import lead_days, minutes_between, strict_timestamp

# (fetch, departure, expected days)
CASES = [
    ("2024-01-01T10:00:00", "2024-01-29T00:00:00", 28),
    ("2024-01-01T00:00:00", "2024-01-29T00:00:00", 29),
    ("2024-01-01T10:00:00", "2024-01-01T00:00:00", 0),
    ("2024-01-01T10:00:00", "2023-12-31T00:00:00", -1),
    ("2024-01-01T10:00:00", "2023-12-30T00:00:00", -2),
    ("2024-01-01T10:00:00", "2024-01-02T18:00:00", 2),
    ("2024-01-01T10:00:00", "2024-01-29", -1),
    ("2024-01-01T10:00:00", None, -1),
    ("2024-01-01T10:00:00", "2024-01-29T00:00:00Z", -1),
    ("2024-01-01T10:00:00", "2024-02-30T00:00:00", -1),
    ("2024-01-01T10:00:00", "2024-1-29T0:0:0", 28),
    ("2024-03-09T00:00:00", "2024-03-11T00:00:00", 3),
    ("2024-01-01T10:00:00", "2024-01-29T00:00:60", -1),
    ("2024-01-01T10:00:00", "2024-01-29T00:00:00.5", -1),
    ("2024-01-01T10:00:00", "2024-01-29T00:00:00\n", -1),
    (None, "2024-01-29T00:00:00", -1),
    ("garbage", "2024-01-29T00:00:00", -1),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_lead_days_match_the_floor_plus_one_rule(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(CASES, "fetch string, dep string, want int")
        got = df.select("want", lead_days(F.col("fetch"), F.col("dep")).alias("got")).collect()
        assert [r.got for r in got] == [r.want for r in got]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_strict_timestamp_rejects_bad_shapes(spark):
    df = spark.createDataFrame(
        [("2024-01-01T10:00:00", True), ("2024-1-1T1:2:3", True), ("24-01-01T10:00:00", False),
         ("2024-01-01 10:00:00", False), ("2024-13-01T10:00:00", False), ("2024-01-01T24:00:00", False)],
        "t string, ok boolean",
    )
    rows = df.select("ok", strict_timestamp(F.col("t")).isNotNull().alias("parsed")).collect()
    assert all(r.ok == r.parsed for r in rows)


def test_minutes_between_floors(spark):
    df = spark.createDataFrame([("2024-01-01T10:00:30", "2024-01-01T10:02:00")], "a string, b string")
    assert df.select(minutes_between(F.col("a"), F.col("b"))).first()[0] == 1
    assert df.select(minutes_between(F.col("b"), F.col("a"))).first()[0] == -2
