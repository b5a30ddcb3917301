"""From the merged quote table to a recommendation.

``route_scan -> price_curve -> route_best_day -> day_votes -> best_day``.
Every step is a partial+final hash aggregate; the route list joins by a
bounded broadcast, so the quote table is scanned once and never shuffled
whole. Each step takes optional ``by`` columns, which repeat the whole
recommendation per group (per origin, per month, per look-ahead window)
in the same single pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareclock.operators.sizing import bounded_broadcast

DEFAULT_TIMEFRAME = 30
ROUTE = ["route_rank", "origin", "destination"]
FARE_SUMS = ("origin string, destination string, days_to_departure int, total double, n_prices bigint, n_rows bigint, "
             "day_part string")


def watch_list(routes: DataFrame) -> DataFrame:
    """The (origin, destination, route_rank) list, broadcast once its size is checked."""
    return bounded_broadcast(routes.select("origin", "destination", "route_rank"))


def scan_routes(table: DataFrame, routes: DataFrame) -> DataFrame:
    """Quote rows whose (origin, destination) exactly equal a watched route,
    tagged with the route's rank. All lead days are kept."""
    return table.join(watch_list(routes), ["origin", "destination"])


def price_curve(scanned: DataFrame, timeframe: int = DEFAULT_TIMEFRAME, by: list | None = None) -> DataFrame:
    """Plain mean fare and row count per route and lead day 1..timeframe;
    each stored row counts once whatever its unique_count."""
    by = by or []
    return (
        scanned.where(F.col("days_to_departure").between(1, timeframe))
        .groupBy(*by, *ROUTE, "days_to_departure")
        .agg(
            F.avg(F.col("min_price").cast("double")).alias("avg_price"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def fare_sums(table: DataFrame, by: list) -> DataFrame:
    """What a price curve needs of each part ``by`` of the table: sums and counts per place pair and lead day."""
    price = F.col("min_price").cast("double")
    return table.groupBy("origin", "destination", "days_to_departure", *by).agg(
        F.sum(price).alias("total"), F.count(price).alias("n_prices"), F.count(F.lit(1)).alias("n_rows"))


def curve_of_sums(sums: DataFrame, routes: DataFrame, timeframe: int = DEFAULT_TIMEFRAME) -> DataFrame:
    """The price curve of a table from the ``fare_sums`` of its parts."""
    return scan_routes(sums, routes).where(F.col("days_to_departure").between(1, timeframe)).groupBy(*ROUTE, "days_to_departure").agg(
        F.try_divide(F.sum("total"), F.sum("n_prices")).alias("avg_price"), F.sum("n_rows").alias("n_rows"))


def route_best_day(curve: DataFrame, by: list | None = None) -> DataFrame:
    """Per route: the lowest-mean day (ties to the smaller day), its mean, and
    the rows behind all the route's days."""
    by = by or []
    best = F.min(F.struct(F.col("avg_price"), F.col("days_to_departure")))
    return curve.groupBy(*by, *ROUTE).agg(best.alias("_best"), F.sum("n_rows").alias("n_rows")).select(
        *by, *ROUTE,
        F.col("_best.days_to_departure").alias("best_day"),
        F.col("_best.avg_price").alias("best_avg_price"),
        F.col("n_rows").cast("long").alias("n_rows"),
    )


def day_votes(winners: DataFrame, by: list | None = None) -> DataFrame:
    """Per winning day: routes won, the lowest rank among them, their rows."""
    by = by or []
    return winners.groupBy(*by, "best_day").agg(
        F.count(F.lit(1)).alias("votes"),
        F.min("route_rank").alias("first_rank"),
        F.sum("n_rows").cast("long").alias("n_rows"),
    )


def _elect(votes: DataFrame, by: list) -> DataFrame:
    # Most votes first; among tied days the one won by the earliest-listed route.
    pick = F.min(F.struct((-F.col("votes")).alias("v"), F.col("first_rank"), F.col("best_day")))
    agg = votes.groupBy(*by) if by else votes.groupBy()
    return agg.agg(pick.alias("_pick"), F.sum("n_rows").alias("_total")).select(
        *by,
        F.col("_pick.best_day").cast("int").alias("best_day"),
        F.col("_total").cast("long").alias("total_rows"),
    )


def best_day(votes: DataFrame, by: list | None = None) -> DataFrame:
    """The elected day and the rows of all voting routes; no row without votes."""
    by = by or []
    return _elect(votes, by).where(F.col("best_day").isNotNull())


def report_message(best: str = "best_day", total: str = "total_rows"):
    """The two-line report sentence, or the not-found line."""
    found = F.concat(
        F.lit("Based on "), F.col(total).cast("string"), F.lit(" unique routes and dates collected,\n"),
        F.lit("the best day to buy a ticket before departure is: "), F.col(best).cast("string"),
        F.lit(" days before."),
    )
    return F.when(F.col(best).isNull(), F.lit("Failed to find the best day")).otherwise(found)


def booking_report(votes: DataFrame) -> DataFrame:
    """Exactly one row: best_day, total_rows and the report message (nulls and
    'Failed to find the best day' when no route votes). A global aggregate
    always yields one row, so no join with a constant row is needed."""
    elected = _elect(votes, [])
    total = F.when(F.col("best_day").isNotNull(), F.col("total_rows"))
    return elected.select("best_day", total.cast("long").alias("total_rows")).withColumn("message", report_message())


def recommend(table: DataFrame, routes: DataFrame, timeframe: int = DEFAULT_TIMEFRAME, by: list | None = None):
    """All steps at once; returns (curve, winners, votes)."""
    curve = price_curve(scan_routes(table, routes), timeframe, by)
    winners = route_best_day(curve, by)
    return curve, winners, day_votes(winners, by)
