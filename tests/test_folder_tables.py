"""Jobs over landed tables stored as folders, and runs that follow each other."""

import json

import pytest
from fareclock.operators import fold
from fareclock.sources import tables

TABLE = ("query_date string, days_to_departure int, origin string, destination string, min_price float, "
         "unique_count int, cached_timestamp string")


@pytest.fixture(scope="module")
def folders_of_parts(spark, data_root, tmp_path_factory):
    """The small tables, each as a folder of three part files."""
    root = tmp_path_factory.mktemp("landed")
    for name in ("quote_topic", "fare_responses", "quote_store", "route_list", "fare_polls"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def test_stored_row_without_fares_keeps_its_price(spark):
    stored = spark.createDataFrame([("2025-03-01", 7, "TRD", "OSL", 90.0, 0, None)], TABLE)
    none = spark.createDataFrame([], TABLE + ", seq long")
    row = fold.upsert(stored, none).first()
    assert (row.min_price, row.unique_count) == (90.0, 0)
    one = spark.createDataFrame([("2025-03-01", 7, "TRD", "OSL", 50.0, 1, "x", 5)], TABLE + ", seq long")
    row = fold.upsert(stored, one).first()
    assert (row.min_price, row.unique_count) == (50.0, 1)
