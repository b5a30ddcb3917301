"""Analyses of the merged quote table beyond the single recommendation:
spread, rankings, calendars, trends, coverage and data-quality audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareclock.functions.timeparse import is_real_date, real_date
from fareclock.operators import analysis, fold
from fareclock.operators.sizing import bounded_broadcast
from fareclock.plans.common import decoded, merged_table, watched
from fareclock.sources import tables

DAYS = (1, 30)


def _price():
    return F.col("min_price").cast("double")


def route_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread, centre and coverage of each watched route's fares, days 1..30."""
    return watched(spark, data_dir, DAYS).groupBy("route_rank").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(_price()).alias("low_price"),
        F.max(_price()).alias("high_price"),
        F.avg(_price()).alias("avg_price"),
        F.stddev_samp(_price()).alias("std_price"),
        F.countDistinct("days_to_departure").alias("n_days"),
        F.countDistinct("query_date").alias("n_dates"),
    )


def price_curve_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price curve per route, per origin, per day over all routes, and
    overall, as one grouping-sets aggregate (a single pass)."""
    rows = watched(spark, data_dir, DAYS)
    sets = [
        [F.col("origin"), F.col("destination"), F.col("days_to_departure")],
        [F.col("origin"), F.col("days_to_departure")],
        [F.col("days_to_departure")],
        [],
    ]
    grouped = rows.groupingSets(sets, "origin", "destination", "days_to_departure").agg(
        F.avg(_price()).alias("avg_price"),
        F.count(F.lit(1)).alias("n_rows"),
        F.grouping_id().alias("_gid"),
    )
    # grouping_id bits: origin 4, destination 2, day 1 (set when rolled up).
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 2, 1).when(F.col("_gid") == 6, 2).otherwise(3)
    return grouped.select(
        level.cast("int").alias("grouping_level"), "origin", "destination",
        F.col("days_to_departure").cast("int").alias("days_to_departure"), "avg_price", "n_rows",
    )


def route_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watched routes ranked by the price of their cheapest lead day; equal
    prices share a rank. One row per watched route, so the ranking window
    holds at most the (size-checked) route list."""
    curve = analysis.price_curve(watched(spark, data_dir, DAYS))
    winners = analysis.route_best_day(curve)
    return winners.select(
        "route_rank", "origin", "destination", "best_day", "best_avg_price",
        F.rank().over(Window.orderBy("best_avg_price")).cast("int").alias("price_rank"),
    )


# Lead days of 0 or more: a departure on or after the query date.
AHEAD = (0, 2**31 - 1)


def _with_departure(df: DataFrame) -> DataFrame:
    return df.where((F.col("days_to_departure") >= 0) & is_real_date(F.col("query_date"))).withColumn(
        "departure_date", F.date_add(real_date(F.col("query_date")), F.col("days_to_departure"))
    )


def cheapest_departures(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Per watched route, the five departure dates with the lowest fare seen."""
    per_date = _with_departure(watched(spark, data_dir, AHEAD)).groupBy("route_rank", "departure_date").agg(
        F.min("min_price").alias("lowest_price")
    )
    ranked = per_date.withColumn(
        "date_rank",
        F.row_number().over(Window.partitionBy("route_rank").orderBy("lowest_price", "departure_date")),
    )
    return ranked.where(F.col("date_rank") <= top).select(
        "route_rank", F.col("date_rank").cast("int").alias("date_rank"), "departure_date",
        F.col("lowest_price").cast("float").alias("lowest_price"),
    )


def departure_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per watched route and departure date: the lowest fare, the latest lead
    day it was seen at, and the rows for that date."""
    lowest = F.min(F.struct(F.col("min_price"), (-F.col("days_to_departure")).alias("neg_day")))
    per_date = _with_departure(watched(spark, data_dir, AHEAD)).groupBy("route_rank", "departure_date").agg(
        lowest.alias("_low"), F.count(F.lit(1)).alias("n_rows")
    )
    return per_date.select(
        "route_rank", "departure_date",
        F.col("_low.min_price").cast("float").alias("lowest_price"),
        (-F.col("_low.neg_day")).cast("int").alias("lead_day"),
        "n_rows",
    )


def price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much a route's fare for one lead day moves across query dates."""
    stats = watched(spark, data_dir, DAYS).groupBy("route_rank", "days_to_departure").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(_price()).alias("avg_price"),
        F.stddev_samp(_price()).alias("std_price"),
    )
    return stats.where(F.col("n_rows") >= 2).withColumn("cv", F.try_divide("std_price", "avg_price"))


def _daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return watched(spark, data_dir, DAYS).groupBy("route_rank", "query_date").agg(
        F.avg(_price()).alias("avg_price"), F.sum(_price()).alias("_sum"), F.count(F.lit(1)).alias("_n")
    )


def daily_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day change of each watched route's mean fare; the window runs
    over one row per (route, date), never over raw quote rows."""
    daily = _daily_means(spark, data_dir)
    w = Window.partitionBy("route_rank").orderBy("query_date")
    return daily.select(
        "route_rank", "query_date", "avg_price",
        F.lag("query_date").over(w).alias("prev_query_date"),
        (F.col("avg_price") - F.lag("avg_price").over(w)).alias("price_change"),
    )


def moving_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-calendar-day moving mean fare of each watched route."""
    daily = _daily_means(spark, data_dir).where(is_real_date(F.col("query_date")))
    daily = daily.withColumn("_day", F.unix_date(real_date(F.col("query_date"))))
    w = Window.partitionBy("route_rank").orderBy("_day").rangeBetween(-6, 0)
    return daily.select(
        "route_rank", "query_date",
        (F.sum("_sum").over(w) / F.sum("_n").over(w)).alias("avg_price_7d"),
        F.sum("_n").over(w).cast("long").alias("n_rows_7d"),
    )


def route_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each watched route is covered, routes without rows included."""
    routes = tables.read_route_list(spark, data_dir)
    stats = watched(spark, data_dir).groupBy("route_rank").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("query_date").alias("n_dates"),
        F.countDistinct("days_to_departure").alias("n_days"),
        F.min("query_date").alias("first_query_date"),
        F.max("query_date").alias("last_query_date"),
    )
    joined = routes.select("route_rank").join(stats, "route_rank", "left")
    return joined.select(
        "route_rank",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_rows", "n_dates", "n_days")],
        "first_query_date", "last_query_date",
    )


def missing_lead_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead days 1..30 for which a watched route has no merged quote."""
    routes = tables.read_route_list(spark, data_dir)
    grid = routes.select("route_rank", F.explode(F.sequence(F.lit(DAYS[0]), F.lit(DAYS[1]))).alias("days_to_departure"))
    seen = watched(spark, data_dir, DAYS).select("route_rank", "days_to_departure").distinct()
    return grid.join(seen, ["route_rank", "days_to_departure"], "left_anti")


def unlisted_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes in the merged table that are not exactly on the watch list. The
    route is part of the quote key, so unlisted rows are picked out before
    the fold (a broadcast anti-join on each input) and only they are folded."""
    watch = bounded_broadcast(tables.read_route_list(spark, data_dir).select("origin", "destination"))
    store = tables.read_quote_store(spark, data_dir).join(watch, ["origin", "destination"], "left_anti")
    msgs = decoded(spark, data_dir).join(watch, ["origin", "destination"], "left_anti")
    rows = fold.upsert(store, msgs)
    return rows.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("query_date").alias("n_dates")
    )


def price_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare per watched route and weekday of departure (1 = Monday)."""
    rows = watched(spark, data_dir, DAYS).where(is_real_date(F.col("query_date")))
    rows = rows.withColumn(
        "departure_weekday",
        (F.weekday(F.date_add(real_date(F.col("query_date")), F.col("days_to_departure"))) + 1).cast("int"),
    )
    return rows.groupBy("route_rank", "departure_weekday").agg(
        F.avg(_price()).alias("avg_price"), F.count(F.lit(1)).alias("n_rows")
    )


def route_price_correlation(spark: SparkSession, data_dir: str, min_dates: int = 10) -> DataFrame:
    """Pearson correlation of two watched routes' daily mean fares over the
    query dates they share. The self-join is on query_date over one row per
    (route, date), so it emits exactly one row per route pair and shared date,
    the inputs of the per-pair result."""
    daily = _daily_means(spark, data_dir).select("route_rank", "query_date", "avg_price")
    a = daily.select(F.col("route_rank").alias("route_rank_a"), "query_date", F.col("avg_price").alias("x"))
    b = daily.select(F.col("route_rank").alias("route_rank_b"), "query_date", F.col("avg_price").alias("y"))
    pairs = a.join(b, "query_date").where(F.col("route_rank_a") < F.col("route_rank_b"))
    x, y = F.col("x"), F.col("y")
    stats = pairs.groupBy("route_rank_a", "route_rank_b").agg(
        F.count(F.lit(1)).alias("n_dates"),
        F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"), F.sum(y * y).alias("syy"), F.sum(x * y).alias("sxy"),
        (F.min(x) == F.max(x)).alias("_flat_x"),
        (F.min(y) == F.max(y)).alias("_flat_y"),
    )
    n = F.col("n_dates").cast("double")
    cov = n * F.col("sxy") - F.col("sx") * F.col("sy")
    var_x = n * F.col("sxx") - F.col("sx") * F.col("sx")
    var_y = n * F.col("syy") - F.col("sy") * F.col("sy")
    corr = F.try_divide(cov, F.sqrt(var_x * var_y))
    return stats.where(F.col("n_dates") >= min_dates).select(
        "route_rank_a", "route_rank_b", "n_dates",
        F.when(F.col("_flat_x") | F.col("_flat_y"), F.lit(None)).otherwise(corr).cast("double").alias("price_corr"),
    )


def audit_quotes(table: DataFrame, routes: DataFrame) -> DataFrame:
    """Count quote rows breaking each expectation of the quote table, zero
    counts included: one aggregate pass, then the counts unpivoted."""
    watch = bounded_broadcast(routes.select("origin", "destination", F.lit(True).alias("_listed")))
    rows = table.join(watch, ["origin", "destination"], "left")
    d = F.col("days_to_departure")
    price = F.col("min_price")
    rules = [
        ("unlisted_route", F.col("_listed").isNull()),
        ("unparsed_lead", d == -1),
        ("past_lead", (d == 0) | (d < -1)),
        ("null_cached_timestamp", F.col("cached_timestamp").isNull()),
        ("bad_count", F.col("unique_count") < 1),
        ("bad_price", price.isNull() | F.isnan(price) | (price <= 0)),
        ("bad_query_date", ~is_real_date(F.col("query_date"))),
    ]
    counts = rows.agg(*[F.count(F.when(cond, 1)).alias(name) for name, cond in rules])
    stacked = ", ".join(f"'{name}', `{name}`" for name, _ in rules)
    return counts.selectExpr(f"stack({len(rules)}, {stacked}) as (rule_name, n_rows)").select(
        "rule_name", F.col("n_rows").cast("long").alias("n_rows")
    )


def store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule violations in the stored quote table before ingest."""
    return audit_quotes(tables.read_quote_store(spark, data_dir), tables.read_route_list(spark, data_dir))


def merged_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same rules over the quote table after the topic is merged in, to
    see what an ingest added (unparsed lead days, unlisted routes, ...)."""
    return audit_quotes(merged_table(spark, data_dir), tables.read_route_list(spark, data_dir))


def sampled_price_curve(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """The price curve estimated from a 10% random sample of the merged quote
    rows it uses (watched routes, lead days 1..30): sampling is the feature, a
    cheap preview of the full curve."""
    sample = watched(spark, data_dir, DAYS).sample(fraction=fraction, seed=seed)
    curve = analysis.price_curve(sample)
    return curve.select("route_rank", "origin", "destination", "days_to_departure", "avg_price", "n_rows")
def fare_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """A daily fare index: per query date, the plain mean fare over all
    watched routes at lead days 1..30, the rows behind it and how many
    routes were quoted that day."""
    return watched(spark, data_dir, DAYS).groupBy("query_date").agg(
        F.avg(_price()).alias("avg_price"),
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("route_rank").alias("n_routes"),
    )
