"""Laws that sketch and model results must meet, checked against exact answers."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareclock.plans import learning, sketches
from fareclock.plans.common import decoded, watched


@pytest.fixture(params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_approx_distinct_keys_within_five_percent(spark, tables_dir):
    got = {(r.origin, r.destination): r for r in sketches.approx_distinct_keys(spark, tables_dir).collect()}
    exact = decoded(spark, tables_dir).groupBy("origin", "destination").agg(
        F.countDistinct("query_date", "days_to_departure").alias("k"), F.count(F.lit(1)).alias("n")
    ).collect()
    for r in exact:
        g = got[(r.origin, r.destination)]
        assert g.n_messages == r.n
        assert abs(g.est_keys - r.k) <= 0.05 * r.k


def test_price_quantiles_are_rank_exact_within_one_percent(spark, tables_dir):
    rows = watched(spark, tables_dir).where(F.col("days_to_departure").between(1, 30))
    prices = {}
    for r in rows.select("route_rank", F.col("min_price").cast("double").alias("p")).collect():
        prices.setdefault(r.route_rank, []).append(r.p)
    for r in sketches.approx_price_quantiles(spark, tables_dir).collect():
        values = np.array(prices[r.route_rank])
        n = len(values)
        assert r.n_rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in set(values)
            assert (values <= v).sum() >= (q - 0.01) * n
            assert (values < v).sum() <= (q + 0.01) * n


def test_heavy_routes_law(spark, tables_dir):
    counts = decoded(spark, tables_dir).groupBy("origin", "destination").count().collect()
    total = sum(r["count"] for r in counts)
    got = {(r.origin, r.destination): r.est_messages for r in sketches.heavy_routes(spark, tables_dir).collect()}
    for r in counts:
        key, share = (r.origin, r.destination), r["count"] / total
        if share >= 0.05:
            assert key in got
        if share < 0.04:
            assert key not in got
        if key in got:
            assert abs(got[key] - r["count"]) <= 0.005 * total


def test_equal_curves_fill_all_clusters(spark):
    rows = [(i, [1.0, 2.0], 0) for i in range(4)] + [(9, [5.0, 1.0], 2)]
    got = learning.settle_clusters(spark.createDataFrame(rows, "id int, v array<double>, cluster_id int"), 4).toPandas()
    assert sorted(got["cluster_id"].unique()) == [0, 1, 2, 3]
    assert got["distance"].tolist() == [0.0] * 5


def _test_rows(spark, data_dir):
    from fareclock.plans.learning import _listed_messages, _test_split

    train, test, _, _ = _test_split(_listed_messages(spark, data_dir, 60))
    return train, test


def test_price_forecast_beats_route_mean(spark, tables_dir):
    train, test = _test_rows(spark, tables_dir)
    means = {r.route_rank: r.m for r in train.groupBy("route_rank").agg(F.avg("min_price").alias("m")).collect()}
    truth = {r.seq: (r.route_rank, r.min_price) for r in test.select("seq", "route_rank", "min_price").collect()}
    pred = {r.seq: r.predicted_price for r in learning.price_forecast(spark, tables_dir).collect()}
    assert set(pred) == set(truth)
    model = np.mean([abs(pred[s] - p) for s, (_, p) in truth.items()])
    base = np.mean([abs(means[rk] - p) for s, (rk, p) in truth.items()])
    assert model <= 0.85 * base


def test_buy_or_wait_auc(spark, tables_dir):
    from fareclock.functions.timeparse import is_real_date, real_date

    msgs = decoded(spark, tables_dir)
    rows = learning._listed_messages(spark, tables_dir, 60).where(is_real_date(F.col("query_date"))).withColumn(
        "dep", F.date_add(real_date(F.col("query_date")), F.col("days_to_departure"))
    ).select("seq", "origin", "destination", "dep", "min_price").toPandas()
    rows = rows.sort_values("seq")
    rows["later_min"] = rows.iloc[::-1].groupby(["origin", "destination", "dep"])["min_price"].transform(
        lambda s: s.cummin().shift(1)
    )
    label = dict(zip(rows["seq"], (rows["later_min"] < rows["min_price"]).astype(int)))
    scores = learning.buy_or_wait(spark, tables_dir).toPandas()
    assert scores["p_drop"].between(0, 1).all()
    y = np.array([label[s] for s in scores["seq"]])
    p = scores["p_drop"].to_numpy()
    pos, neg = p[y == 1], p[y == 0]
    auc = np.mean([(a > b) + 0.5 * (a == b) for a in pos for b in neg]) if len(pos) and len(neg) else math.nan
    assert auc >= 0.60
    assert msgs is not None
