"""Segmentation and forecast invariants: k-means recovers planted clusters, the split has an exact size."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from basketry.config import spread_rows
from basketry.operators import forecast, rfm


def _blobs(spark, n_per=60, seed=3):
    rnd = random.Random(seed)
    centers = [(-5, -5, -5), (5, 5, 5), (-5, 5, 0), (5, -5, 0)]
    rows, cid = [], 1
    for cx, cy, cz in centers:
        for _ in range(n_per):
            rows.append((cid, cx + rnd.gauss(0, 0.3), cy + rnd.gauss(0, 0.3), cz + rnd.gauss(0, 0.3)))
            cid += 1
    return spark.createDataFrame(rows, "customer_id bigint, recency_z double, frequency_z double, monetary_z double")


def test_kmeans_recovers_separated_blobs_and_is_converged(spark):
    points = _blobs(spark)
    cents = rfm.kmeans_centroids(spark, points, k=4, restarts=3, seed=42).collect()
    assert sorted(r["members"] for r in cents) == [60, 60, 60, 60]
    assigned = rfm.nearest_centroid(points, [(r["cluster"], [r[c] for c in rfm.Z_FEATURES]) for r in cents])
    means = {r["cluster"]: r for r in assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in rfm.Z_FEATURES]).collect()}
    for r in cents:
        for c in rfm.Z_FEATURES:
            assert r[c] == pytest.approx(means[r["cluster"]][c], abs=1e-6)
    assert cents[0]["cost"] == pytest.approx(assigned.agg(F.sum("distance")).first()[0])


def test_labels_follow_mean_monetary_value(spark):
    profile = spark.createDataFrame(
        [(0, 5, 10.0, 1.0, 50.0), (1, 5, 20.0, 2.0, 500.0), (2, 5, 30.0, 3.0, 50.0), (3, 5, 1.0, 9.0, 5000.0)],
        "cluster int, customers bigint, avg_recency double, avg_frequency double, avg_monetary double",
    )
    got = {r["cluster"]: r["segment"] for r in rfm.label_segments(profile).collect()}
    assert got == {3: "Champions / VIPs", 1: "Loyal / Regular", 0: "Active - Low Spend", 2: "At Risk / Churned"}


def test_standardize_uses_population_deviation_and_zero_for_constants(spark):
    df = spark.createDataFrame([(1, 1.0, 7.0, 2.0), (2, 3.0, 7.0, 4.0)], "customer_id bigint, recency double, frequency double, monetary double")
    got = {r["customer_id"]: (r["recency_z"], r["frequency_z"]) for r in rfm.standardize(df).collect()}
    assert got == {1: (-1.0, 0.0), 2: (1.0, 0.0)}


@pytest.mark.parametrize("n", [0, 1, 5, 15, 781, 1001])
def test_holdout_has_exact_size(spark, n):
    df = spark.range(n).select((F.col("id") * 7919 + 3).alias("customer_id"))
    flagged = forecast.holdout_flags(df, "customer_id", 0.2, 42)
    assert flagged.where("is_test").count() == -(-n // 5)


def test_holdout_ignores_partitioning_and_order(spark):
    df = spark.range(997).select((F.col("id") * 31 + 11).alias("customer_id"))
    a = {r[0] for r in forecast.holdout_flags(df, "customer_id").where("is_test").collect()}
    b = {r[0] for r in forecast.holdout_flags(df.repartition(7).orderBy(F.rand(1)), "customer_id").where("is_test").collect()}
    assert a == b


def test_forest_is_the_same_however_rows_are_spread(spark):
    train = spark.range(300).selectExpr(
        "id customer_id", "int(20 + id % 50) age", "if(id % 3 = 0, null, 'North') region", "'Search' acquisition_channel",
        "id % 90 recency", "id % 7 frequency", "double(id * 37 % 1000) monetary", "double(id * 37 % 1000 + id % 7) future_spend",
    )
    scores = []
    for parts in (1, 7):
        model = forecast.clv_fit(spark, train.repartition(parts), trees=5, max_depth=4)
        scores.append({r[0]: r[1] for r in model.predict(train).select("customer_id", "predicted_future_spend").collect()})
    assert scores[0] == pytest.approx(scores[1])


def test_few_bytes_are_still_spread_over_all_cores(spark):
    spread = spread_rows(spark.range(1000).withColumnRenamed("id", "customer_id"), "customer_id", 1000)
    assert spread.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_metrics_agree_with_regression_evaluator(spark):
    from pyspark.ml.evaluation import RegressionEvaluator

    df = spark.createDataFrame([(1.0, 1.5), (2.0, 1.0), (3.0, 3.5), (4.0, 3.0)], "y double, p double")
    m = forecast.regression_metrics(df, "y", "p").first()
    ev = RegressionEvaluator(labelCol="y", predictionCol="p")
    assert m["rmse"] == pytest.approx(ev.evaluate(df, {ev.metricName: "rmse"}))
    assert m["r2"] == pytest.approx(ev.evaluate(df, {ev.metricName: "r2"}))
    same = spark.createDataFrame([(2.0, 1.0), (2.0, 3.0)], "y double, p double")
    assert forecast.regression_metrics(same, "y", "p").first()["r2"] is None
    assert math.isclose(forecast.regression_metrics(same, "y", "p").first()["rmse"], 1.0)


def test_segment_migration_counts_every_customer_once(spark):
    before = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "customer_id long, segment string")
    after = spark.createDataFrame([(1, "a"), (2, "b"), (4, "b")], "customer_id long, segment string")
    moves = {(r[0], r[1]): (r[2], r[3]) for r in rfm.segment_migration(before, after).collect()}
    assert moves == {("a", "a"): (1, 0.5), ("a", "b"): (1, 0.5), ("b", None): (1, 1.0), (None, "b"): (1, 1.0)}
