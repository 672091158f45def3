import math

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from pickcast.operators.features import minmax_scale, range_row
from pickcast.operators.metrics import compare_models, error_summary
from pickcast.operators.neural import (
    Network, batch_gradient, fit_network, forward_column, init_network)
from pickcast.operators.trees import fit_forest, forest_partitions


def test_error_metrics(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 6.0)], "boxes double, prediction double")
    row = error_summary(df).first()
    assert row["mse"] == pytest.approx(3) and row["rmse"] == pytest.approx(math.sqrt(3))
    both = df.withColumn("other", F.lit(2.0))
    by_model = {r["model"]: r["mse"] for r in compare_models(both, "boxes", {"m": "prediction", "flat": "other"}).collect()}
    assert by_model == pytest.approx({"m": 3.0, "flat": 2 / 3})


def test_scaling_maps_training_range_and_constant_columns(spark):
    train = spark.createDataFrame([(10.0, 1.0), (20.0, 1.0)], "x double, k double")
    test = spark.createDataFrame([(25.0, 1.0), (None, 1.0)], "x double, k double")
    out = minmax_scale(test, range_row(train, ["x", "k"]), ["x", "k"]).collect()
    assert out[0]["x"] == pytest.approx(1.5) and out[0]["k"] == 0.5
    assert out[1]["x"] is None


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    net = init_network([3, 4, 2, 1], seed=3)
    x, y = rng.random((20, 3)), rng.random(20)
    flat = net.flat()
    grad, _ = batch_gradient(Network.unflatten(net.sizes, flat), x, y)
    eps = 1e-6
    for k in range(0, flat.size, 5):
        up, down = flat.copy(), flat.copy()
        up[k] += eps
        down[k] -= eps
        num = (batch_gradient(Network.unflatten(net.sizes, up), x, y)[1]
               - batch_gradient(Network.unflatten(net.sizes, down), x, y)[1]) / (2 * eps)
        assert grad[k] == pytest.approx(num, rel=1e-4, abs=1e-7)


def test_forward_expression_equals_numpy_and_training_lowers_error(spark):
    rng = np.random.default_rng(4)
    x = rng.random((200, 2))
    y = 0.2 + 0.6 * (x[:, 0] > 0.5)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for (a, b), c in zip(x, y)], "a double, b double, y double")
    net = fit_network(df, ["a", "b"], "y", [3], seed=5, max_steps=60)
    assert net.history[-1] < net.history[0]
    got = np.array([r[0] for r in df.select(forward_column(net.weights, [F.col("a"), F.col("b")])).collect()])
    acts = x
    for w in net.weights:
        acts = 1 / (1 + np.exp(-(w[0] + acts @ w[1:])))
    assert got == pytest.approx(acts[:, 0])


def test_forest_tasks_grow_with_rows_times_trees():
    assert [forest_partitions(*x) for x in [(10, 5), (2000, 500), (0, 5)]] == [1, 4, 1]


def test_forest_fit_on_spread_rows_predicts_a_step(spark):
    # Made-up rows for the test: boxes jump from 1 to 9 at x = 5.
    rows = [(float(x), 1.0 if x < 5 else 9.0) for x in range(10) for _ in range(20)]
    df = VectorAssembler(inputCols=["x"], outputCol="features").transform(
        spark.createDataFrame(rows, "x double, label double")).coalesce(1).cache()
    model = fit_forest(df, 1, trees=20, min_leaf=2, max_depth=3)
    got = {r["x"]: r["prediction"] for r in model.transform(df).select("x", "prediction").distinct().collect()}
    assert got[0.0] < 3 and got[9.0] > 7
    df.unpersist()


def test_tasks_that_share_rows_train_the_same_network(spark):
    # Made-up scaled rows for the test.
    rng = np.random.default_rng(3)
    rows = [tuple(map(float, r)) for r in rng.uniform(size=(60, 4))]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    one, two = (fit_network(df, ["a", "b", "c"], "y", [4, 2], seed=5, max_steps=4, tasks=n) for n in (1, 2))
    x = np.array(rows)
    net = init_network([3, 4, 2, 1], seed=5)
    assert one.history[0] == pytest.approx(batch_gradient(net.weights, x[:, :3], x[:, 3])[1])
    assert two.history == pytest.approx(one.history) and two.flat() == pytest.approx(one.flat())


def test_network_takes_rows_with_the_same_features_together(spark):
    # Made-up scaled rows for the test: four places, each with many labels.
    rng = np.random.default_rng(6)
    rows = [(float(i % 4) / 3, float(y)) for i, y in enumerate(rng.uniform(size=400))]
    df = spark.createDataFrame(rows, "a double, y double")
    x, y = np.array(rows).T
    net = init_network([1, 2, 1], seed=5)
    grad, error = batch_gradient(net.weights, x[:, None], y)
    places = np.unique(x)
    means = np.array([y[x == p].mean() for p in places])
    assert batch_gradient(net.weights, places[:, None], means, np.full(4, 100.0))[0] == pytest.approx(grad)
    assert fit_network(df, ["a"], "y", [2], seed=5, max_steps=1).history == pytest.approx([error])
