"""Models over the fares: monotone curves, curve-shape clusters, a fare
forecast, a buy-or-wait classifier and robust anomaly scores. Training and
scoring run as Spark aggregates and Spark ML; only per-route curves of at
most 30 points ever reach pandas."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareclock.functions.timeparse import is_real_date, real_date
from fareclock.operators import analysis
from fareclock.operators.ordered import median_and_mad, with_min_after
from fareclock.operators.sizing import bounded_broadcast, materialized_broadcast
from fareclock.plans.common import decoded, watched
from fareclock.sources import tables

TEST_DAYS = 14


def _curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.price_curve(watched(spark, data_dir, (1, analysis.DEFAULT_TIMEFRAME)))


def isotonic_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each watched route's price curve smoothed to never rise with lead day:
    the weighted (by rows) least-squares fit by pooling adjacent violators.
    One pandas call per route over at most 30 curve points. The per-route
    function is self-contained, so workers need only numpy and pandas."""

    def fit_route(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("days_to_departure")
        blocks: list[list[float]] = []
        for y, w in zip(pdf["avg_price"].to_numpy(), pdf["n_rows"].to_numpy()):
            blocks.append([float(y), float(w), 1])
            # A later day may not be dearer than an earlier one: pool them.
            while len(blocks) > 1 and blocks[-2][0] < blocks[-1][0]:
                v2, w2, c2 = blocks.pop()
                v1, w1, c1 = blocks.pop()
                blocks.append([(v1 * w1 + v2 * w2) / (w1 + w2), w1 + w2, c1 + c2])
        fitted = np.concatenate([np.full(int(c), v) for v, _, c in blocks]) if blocks else np.array([])
        return pdf.assign(fitted_price=fitted)[["route_rank", "days_to_departure", "avg_price", "fitted_price"]]

    curve = _curve(spark, data_dir).select("route_rank", "days_to_departure", "avg_price", "n_rows")
    return curve.groupBy("route_rank").applyInPandas(
        fit_route, "route_rank int, days_to_departure int, avg_price double, fitted_price double"
    )


def _distances(centroids: list) -> list:
    """The distance of column ``v`` from each centroid."""
    return [
        F.sqrt(F.aggregate(F.zip_with("v", F.array(*[F.lit(x) for x in c]), lambda a, b: (a - b) * (a - b)),
                           F.lit(0.0), lambda acc, x: acc + x))
        for c in centroids
    ]


def settle_clusters(rows: DataFrame, k: int, tolerance: float = 1e-12) -> DataFrame:
    """Lloyd's rounds on Spark from any first labels to a fixed point.

    ``rows`` has (id, v, cluster_id) and at least ``k`` rows. At the end all
    ``k`` clusters have members, each centroid is the mean of its members, and
    no row is closer to another centroid. An empty cluster takes the row
    farthest from its centroid among clusters of several rows; a row changes
    cluster only for a closer centroid. Either step lowers the total squared
    distance or fills a cluster, so the rounds end. Only the ``k`` centroids
    come to the driver."""
    rows = rows.checkpoint()
    width = rows.agg(F.max(F.size("v"))).first()[0]
    while True:
        found = {r["cluster_id"]: (list(r["c"]), r["n"]) for r in rows.groupBy("cluster_id").agg(
            F.array(*[F.avg(F.col("v")[i]) for i in range(width)]).alias("c"), F.count(F.lit(1)).alias("n")).collect()}
        names = sorted(found)
        dists = _distances([found[name][0] for name in names])
        own = F.coalesce(*[F.when(F.col("cluster_id") == name, d) for name, d in zip(names, dists, strict=True)])
        rows = rows.withColumn("distance", own)
        if len(names) < k:
            empty = min(set(range(k)) - set(names))
            shared = [name for name in names if found[name][1] > 1]
            moved = rows.where(F.col("cluster_id").isin(shared)).orderBy(F.desc("distance"), "id").first()["id"]
            label = F.when(F.col("id") == moved, F.lit(empty)).otherwise(F.col("cluster_id"))
        else:
            least = F.least(*dists) if k > 1 else dists[0]
            nearest = F.coalesce(*[F.when(d == least, F.lit(name)) for name, d in zip(names, dists, strict=True)])
            label = F.when(F.col("distance") - least > tolerance, nearest).otherwise(F.col("cluster_id"))
        after = rows.select("id", "v", label.cast("int").alias("cluster_id"), "distance",
                            (label != F.col("cluster_id")).alias("moved")).checkpoint()
        if after.where("moved").isEmpty():
            return after.drop("moved")
        rows = after.select("id", "v", "cluster_id")


def curve_clusters(spark: SparkSession, data_dir: str, k_max: int = 4, days: int = 30, seed: int = 3) -> DataFrame:
    """Cluster watched routes by the shape of their 30-day price curve
    (curve divided by its own mean) with k-means: Spark ML k-means|| to start,
    then rounds until no route changes cluster (see ``settle_clusters``)."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    curve = _curve(spark, data_dir)
    full = curve.groupBy("route_rank").agg(
        F.count(F.lit(1)).alias("_n"),
        F.array_sort(F.collect_list(F.struct("days_to_departure", "avg_price"))).alias("_pts"),
    ).where(F.col("_n") == days)
    raw = F.transform("_pts", lambda p: p["avg_price"])
    vectors = full.select("route_rank", raw.alias("_raw")).select(
        F.col("route_rank").alias("id"),
        F.transform("_raw", lambda x: x / (F.aggregate("_raw", F.lit(0.0), lambda a, b: a + b) / days)).alias("v"),
    ).checkpoint()
    k = min(k_max, vectors.count())
    first = vectors.withColumn("cluster_id", F.lit(0))
    if k == 0:
        return first.select(F.col("id").alias("route_rank"), "cluster_id", F.lit(0.0).alias("distance"))
    if k > 1:
        points = vectors.withColumn("features", array_to_vector("v"))
        model = KMeans(k=k, seed=seed, maxIter=100, featuresCol="features", predictionCol="cluster_id").fit(points)
        first = model.transform(points).select("id", "v", "cluster_id")
    return settle_clusters(first, k).select(F.col("id").alias("route_rank"), "cluster_id", "distance")


def _test_split(msgs: DataFrame):
    """Split messages into training rows and the last 14 query dates; also
    return the last query date of each part."""
    msgs = msgs.withColumn("_qd", real_date(F.col("query_date")))
    last = msgs.agg(F.max("_qd")).first()[0]
    if last is None:
        return msgs.limit(0), msgs.limit(0), None, None
    cutoff = last - dt.timedelta(days=TEST_DAYS - 1)
    is_test = F.coalesce(F.col("_qd") >= F.lit(cutoff), F.lit(False))
    return msgs.where(~is_test), msgs.where(is_test), cutoff - dt.timedelta(days=1), last


def _listed_messages(spark: SparkSession, data_dir: str, max_day: int) -> DataFrame:
    watch = bounded_broadcast(tables.read_route_list(spark, data_dir).select("origin", "destination", "route_rank"))
    return decoded(spark, data_dir).join(watch, ["origin", "destination"]).where(
        F.col("days_to_departure").between(1, max_day)
    )


def price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each fare of the last 14 query dates from the earlier ones with
    a multiplicative model: the route's training mean fare times a lead-day
    factor shared by all routes (the mean of fare / route mean at that lead
    day). Pooling the curve shape over routes keeps it steady where one route
    has few quotes per lead day. Fitting is two small grouped aggregates."""
    msgs = _listed_messages(spark, data_dir, 60).select("seq", "query_date", "route_rank", "days_to_departure", "min_price")
    train, test, _, _ = _test_split(msgs.checkpoint())
    levels = train.groupBy("route_rank").agg(F.avg("min_price").alias("_level"))
    overall = train.agg(F.avg("min_price")).first()[0]
    shape = (
        train.join(levels, "route_rank")
        .groupBy("days_to_departure")
        .agg(F.avg(F.try_divide("min_price", "_level")).alias("_factor"))
    )
    scored = test.join(levels, "route_rank", "left").join(shape, "days_to_departure", "left")
    pred = F.coalesce(F.col("_level"), F.lit(overall)) * F.coalesce(F.col("_factor"), F.lit(1.0))
    return scored.select("seq", pred.cast("double").alias("predicted_price"))


def buy_or_wait(spark: SparkSession, data_dir: str, seed: int = 17, rounds: int = 20) -> DataFrame:
    """Probability that a later quote for the same route and departure date is
    cheaper. Labels come from a suffix minimum in log order. Features: the
    lead day, the fare relative to its route and lead day's training mean,
    the cheapest training mean at the lead days still ahead relative to the
    fare, how often the route is quoted, the fare relative to the
    flight's lowest so far, and how many later quotes such
    flights had in training. All of it is known when the quote arrives. A
    gradient-boosted classifier (Spark ML) scores the last 14 query dates."""
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    msgs = _listed_messages(spark, data_dir, 60).where(is_real_date(F.col("query_date")))
    msgs = msgs.withColumn("departure_date", F.date_add(real_date(F.col("query_date")), F.col("days_to_departure")))
    keys = ["origin", "destination", "departure_date"]
    # Rows and bucket summaries both come from one copy, so messages are decoded once.
    msgs = msgs.select("seq", "query_date", *keys, "route_rank", "days_to_departure", "min_price").checkpoint()
    # The lowest fare so far: the least "after" each message in reversed log order.
    msgs = with_min_after(msgs.withColumn("_back", -F.col("seq")), keys, "_back", "min_price", "_low").drop("_back")
    # The split, the training rows and the rows to score are read from here.
    msgs = msgs.checkpoint()
    train, test, last, _ = _test_split(msgs)
    # Training runs over past periods as long as the one to be scored, so that
    # the day within the period says how much time is left for a lower fare.
    ago = F.datediff(F.lit(last), F.col("_qd"))
    train = train.withColumn("_period", F.floor(ago / 14)).withColumn("f_day", (13 - ago % 14).cast("double"))
    test = test.withColumn("f_day", (-ago - 1).cast("double"))
    train = with_min_after(train, [*keys, "_period"], "seq", "min_price", "_later_min", count="_later").withColumn(
        "label", F.coalesce((F.col("_later_min") < F.col("min_price")).cast("double"), F.lit(0.0))
    )
    # Both sets of means and the features come from one copy.
    train = train.select("seq", "query_date", "route_rank", "days_to_departure", "min_price", "_low", "f_day", "_later", "label").checkpoint()
    # One row per route and lead day: the training curve and what lies ahead of it.
    curve = train.groupBy("route_rank", "days_to_departure").agg(
        F.avg("min_price").alias("_norm"), F.count(F.lit(1)).alias("_n"), F.avg("_later").alias("_later_n")
    )
    ahead = Window.partitionBy("route_rank").orderBy("days_to_departure").rowsBetween(Window.unboundedPreceding, -1)
    curve = curve.withColumn("_ahead_min", F.min("_norm").over(ahead)).withColumn(
        "_ahead_n", F.sum("_n").over(ahead)
    ).checkpoint()
    route = train.groupBy("route_rank").agg(
        F.avg("min_price").alias("_rnorm"),
        (F.count(F.lit(1)) / F.countDistinct("query_date")).alias("_per_day"),
    ).checkpoint()

    def features(df: DataFrame) -> DataFrame:
        df = df.join(curve, ["route_rank", "days_to_departure"], "left").join(route, "route_rank", "left")
        norm = F.coalesce(F.col("_norm"), F.col("_rnorm"), F.col("min_price"))
        return df.select(
            F.coalesce(F.col("_later_n"), F.lit(0.0)).alias("f_later"), "f_day",
            F.coalesce(F.try_divide("min_price", "_low"), F.lit(1.0)).alias("f_low"),
            "seq", *([c for c in ["label"] if c in df.columns]),
            F.coalesce(F.try_divide(F.col("min_price"), norm), F.lit(1.0)).alias("f_ratio"),
            F.coalesce(F.try_divide("_ahead_min", "min_price"), F.lit(2.0)).alias("f_ahead"),
            F.coalesce(F.col("_ahead_n"), F.lit(0)).cast("double").alias("f_ahead_n"),
            F.col("days_to_departure").cast("double").alias("f_days"),
            F.coalesce(F.col("_per_day"), F.lit(0.0)).cast("double").alias("f_per_day"),
        )

    assembler = VectorAssembler(
        inputCols=["f_ratio", "f_ahead", "f_ahead_n", "f_days", "f_per_day", "f_later", "f_low", "f_day"],
        outputCol="features", handleInvalid="keep",
    )
    # Boosting passes over its input many times: build the features once.
    training = assembler.transform(features(train)).select("features", "label").persist()
    model = GBTClassifier(maxIter=rounds, maxDepth=2, seed=seed).fit(training)
    training.unpersist()
    scored = model.transform(assembler.transform(features(test)))
    return scored.select("seq", vector_to_array("probability")[1].alias("p_drop"))


def fare_anomalies(spark: SparkSession, data_dir: str, threshold: float = 5.0) -> DataFrame:
    """Messages whose fare is more than 5 median absolute deviations from the
    median of its route and lead day. Medians are exact, from value counts."""
    # Read for the medians and again for the scores: decoded once.
    msgs = _listed_messages(spark, data_dir, 30).select("seq", "route_rank", "days_to_departure", "min_price").checkpoint()
    group = ["route_rank", "days_to_departure"]
    # One row per (route, lead day): cached, counted and then broadcast.
    stats = materialized_broadcast(median_and_mad(msgs, group, "min_price"))
    scored = msgs.join(stats, group).withColumnRenamed("median", "median_price").withColumn(
        "score", F.abs(F.col("min_price") - F.col("median_price")) / F.col("mad")
    )
    return scored.where((F.col("mad") > 0) & (F.col("score") > threshold)).select(
        "seq", "route_rank", "days_to_departure", "min_price", "median_price", "mad", "score"
    )
