"""fareclock: find how many days before departure a flight is cheapest, on Spark.

The package turns landed fare-search responses into typed quote messages,
publishes them to a topic folder, folds them (in batch or with Structured
Streaming) into a keyed table of running mean fares, and analyses that table:
price curves by lead day, each watched route's cheapest day, and one
recommendation voted across routes.

Layout:

* ``sources``    fixed-schema readers for the landed tables and topic folders
* ``functions``  column expressions: strict time parsing, JSON type checks
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      whole jobs and reports that take ``(spark, data_dir)``
* ``streaming``  Structured Streaming versions of the ingest and monitors
"""

__all__ = ["schemas"]
